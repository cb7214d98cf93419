"""Words, shingles and hashes of whole Arrow batches of text, computed with array operations.

A word is a maximal run of the bytes that a ``bool[256]`` table marks.  The
letters A-Z count as a-z.  A word's 64-bit hash is a polynomial over its
bytes, so all words of a block come from one prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]


def byte_table(other: bytes) -> np.ndarray:
    """The table of word bytes: all but those in ``other``."""
    table = np.ones(256, dtype=bool)
    table[list(other)] = False
    return table


# Words between white space, and words of letters, digits and non-ASCII characters.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, log_size: int) -> np.ndarray:
    powers = np.full(1 << log_size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    first: np.ndarray
    prefix: np.ndarray  # running polynomial, for hashes of parts of words

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        inverse = _powers(_INVERSE, _log_size(len(self.data)))
        return mix((self.prefix[ends] - self.prefix[self.starts]) * inverse[self.starts])

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _log_size(n: int) -> int:
    return max(BLOCK_BYTES.bit_length(), int(n).bit_length())


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit values."""
    size = _log_size(len(values))
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _powers(_INVERSE, size)[starts])


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]  # a word ends where its text does
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, _log_size(n))[:n], out=prefix[1:])
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), prefix)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts (null: empty) into (start, stop, bytes, bounds) of about ``limit`` bytes.

    A text is never cut: one longer than the limit makes a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        stop = min(stop, len(texts))
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs begin.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = np.flatnonzero((counts > 0) & (counts < size))
    n_runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    runs_first = np.concatenate([[0], np.cumsum(n_runs)])
    at = np.arange(runs_first[-1]) + np.repeat(first[:-1] - runs_first[:-1], n_runs)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    for k in range(size):
        total[:-1] = total[:-1] * np.uint64(_BASE) + padded[k : k + len(hashes)]
    runs = total[at]
    for i in short:
        value = 0
        for h in hashes[first[i] : first[i + 1]].tolist():
            value = (value * _BASE + h) & (1 << 64) - 1
        runs[runs_first[i]] = value ^ int(counts[i])
    return mix(runs), runs_first
