"""Byte-level BPE: encode texts by replaying the merges over a block's distinct words, and decode ids."""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.words import mix, run_hashes, text_blocks
from fleetwise.sources.tables import read_table

# What ``split_words`` follows.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGN, LETTER, NUMBER, WHITE = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_REMEMBERED_WORDS = 1 << 20
_TEXTS_AT_ONCE = 64


@dataclass
class Vocabulary:
    """A rank file's entries, with the ranks of byte pairs and the entries' sizes by rank."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        self.byte_pairs = np.array([self.ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)])
        self.entries = {rank: entry for entry, rank in self.ranks.items()}
        spelled = [self.entries.get(rank, b"") for rank in range(max(self.entries) + 1)]
        sizes = np.array([len(entry) for entry in spelled])
        # All entries in a row, with each one's start and size by rank.
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(sizes) - sizes, sizes


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The class of each code point that the split pattern tells apart, and a random value for hashes.

    White space is Unicode's, as in the library that the rank files are made for.
    """
    classes = np.full(0x110000, SIGN, dtype=np.uint8)
    for start, stop in ((0, 0xD800), (0xE000, 0x110000)):  # all but the surrogates
        every = "".join(map(chr, range(start, stop)))
        for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\p{White_Space}")):
            for run in regex.finditer(f"{name}+", every):
                classes[start + run.start() : start + run.end()] = kind
    return classes, mix(np.arange(1, 0x110001, dtype=np.uint64))


def split_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the matches of the split pattern start, for texts that lie side by side as code points.

    A run of one class is a match, and a single blank before it belongs to it.
    Other white space before it stands alone, apart from what comes earlier.
    An apostrophe that opens a match takes the ending after it along.
    """
    kind, n = _characters()[0][codes], len(codes)
    first = np.zeros(n + 1, dtype=bool)  # of a text
    first[bounds] = True
    starts = np.concatenate([[True], kind[1:] != kind[:-1]]) | first[:n]
    white = kind == WHITE
    ahead = np.flatnonzero(white[:-1] & ~white[1:] & ~first[1:n])  # the last white space before something else
    starts[ahead] = True
    blank = ahead[codes[ahead] == ord(" ")]
    starts[blank + 1] = False
    marks = np.flatnonzero((codes == ord("'")) & starts)
    padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
    for ending in ENDINGS:
        letters = [ord(c) for c in ending]
        found = marks[np.all([padded[marks + 1 + k] == c for k, c in enumerate(letters)], axis=0)]
        found = found[np.searchsorted(bounds, found, side="right") == np.searchsorted(bounds, found + len(letters), side="right")]
        starts[found + 1] = False
        rest = found + 1 + len(letters)
        rest = rest[rest < n]
        starts[rest[kind[rest] == LETTER]] = True
    return np.flatnonzero(starts)


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """Split each word into vocabulary entries, as byte-pair encoding does.

    All words lie in one buffer.  An index leads from the rank of each pair of
    neighbouring tokens to the places where it stands.  The lowest rank is
    taken next, merged at all its places from left to right, and only the
    pairs around a merged token are ranked anew.
    """
    text = b"\n".join([*words, b""])
    data = np.frombuffer(text, dtype=np.uint8)
    stops = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
    inner = np.ones(len(text), dtype=bool)  # all but the gaps between words
    inner[stops] = False
    end = np.where(inner, np.arange(1, len(text) + 1), 0).tolist()  # where the token that starts here ends; 0: none starts
    before = np.where(np.concatenate([[False], inner[:-1]]), np.arange(-1, len(text) - 1), -1).tolist()  # -1: none before
    rank = vocabulary.byte_pairs[data[:-1].astype(np.int64) * 256 + data[1:]]
    paired = np.flatnonzero(inner[:-1] & inner[1:] & (rank >= 0))
    paired = paired[np.argsort(rank[paired], kind="stable")]
    waiting, cuts = np.unique(rank[paired], return_index=True)
    waiting = waiting.tolist()
    places = {r: p.tolist() for r, p in zip(waiting, np.split(paired, cuts[1:]))}
    ranks, entries = vocabulary.ranks, vocabulary.entries
    get, stops = ranks.get, stops.tolist()
    while waiting:
        rank = heappop(waiting)
        size, later, hold = len(entries[rank]), [], -1
        for i in sorted(places.pop(rank)):
            middle = end[i]
            if not middle:
                continue
            stop = end[middle]
            if stop - i != size:
                continue
            if i < hold:
                later.append(i)
                continue
            end[i], end[middle] = stop, 0
            after, left = end[stop], before[i]
            if after:
                before[stop] = i
                new = get(text[i:after])
                if new is not None:
                    if new < rank:
                        hold = stops[bisect_right(stops, i)]
                    if new in places:
                        places[new].append(i)
                    else:
                        places[new] = [i]
                        heappush(waiting, new)
            if left >= 0:
                new = get(text[left:stop])
                if new is not None:
                    if new < rank:  # the rest of this word waits for the lower rank
                        hold = stops[bisect_right(stops, i)]
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heappush(waiting, new)
        if later:
            if rank not in places:
                places[rank] = []
                heappush(waiting, rank)
            places[rank] += later
    out, at = [], 0
    for word in words:
        ids, i = [], at
        while end[i]:
            ids.append(ranks[text[i : end[i]]])
            i = end[i]
        out.append(ids)
        at += len(word) + 1
    return out


@lru_cache(maxsize=2)
def read_vocabulary(ranks_file: bytes) -> Vocabulary:
    """Read a rank file's content: a token in base64 and its rank per line."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())})


def _gather(items: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Join slices of an array: each from ``first`` on, ``sizes`` long."""
    ends = np.cumsum(sizes)
    return items[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes blocks of texts; remembers the ids of a bounded number of words by their hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        joined, bounds = "".join(texts), np.cumsum([0, *map(len, texts)])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, "<u4"), np.zeros(len(bounds), np.int64)
        starts = split_words(codes, bounds)
        ends = np.append(starts[1:], len(codes))
        hashes = run_hashes(_characters()[1][codes], starts, ends)
        # Sorted hashes are looked up several times faster than hashes in the order of the text.
        order = np.argsort(hashes)
        ranked = hashes[order]
        opens = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        distinct, at = ranked[opens], order[opens]
        places = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[np.minimum(places, len(self.known) - 1)] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            at = at[new]
            self._learn([joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], distinct[new], places[new])
            places = np.searchsorted(self.known, distinct)
        own = np.empty(len(hashes), np.int64)  # each word's place
        own[order] = places[np.cumsum(opens) - 1]
        sizes = self.sizes[own]
        ids = _gather(self.ids, self.first[own], sizes)
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]
        if len(self.known) > _REMEMBERED_WORDS:
            self._forget()
        return ids, cuts

    def _learn(self, words: list[str], hashes: np.ndarray, at: np.ndarray) -> None:
        """Take in new words, in the order of their hashes; ``at`` are their places among the known ones."""
        spelled = [word.encode() for word in words]
        ids = [[rank] if (rank := self.vocabulary.ranks.get(data)) is not None else [] for data in spelled]  # a whole entry is never split
        merged = [i for i, own in enumerate(ids) if not own]
        for i, own in zip(merged, replay_merges([spelled[i] for i in merged], self.vocabulary)):
            ids[i] = own
        sizes = np.array([len(own) for own in ids])
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.known = np.insert(self.sizes, at, sizes), np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, np.array([i for own in ids for i in own], dtype="<u4")])


def _binary_column(items: np.ndarray, ends: np.ndarray, null: pa.Array | None = None) -> pa.Array:
    """A column of binary values that lie side by side in memory; ``ends`` are in bytes."""
    values = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(items))])
    return values if null is None else pc.if_else(null, pa.scalar(None, pa.binary()), values)


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> Encoder:
    """The worker's encoder: later tasks start with the words it knows."""
    return Encoder(read_vocabulary(ranks_file))


def encode_batches(batches: Iterator[pa.RecordBatch], ranks_file: bytes) -> Iterator[pa.RecordBatch]:
    """What ``encode`` does inside a task, for tasks that go on with the ids at once."""
    encoder = _encoder(ranks_file)
    for batch in batches:
        for start, stop, _, _ in text_blocks(batch.column("text")):
            rows = batch.slice(start, stop - start)
            ids, cuts = encoder.encode([text or "" for text in rows.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(cuts)), _binary_column(ids, cuts * 4)], ["doc_id", "n_tokens", "token_ids"])


def encode(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """Encode whole texts without special tokens; ``ranks_file`` is the vocabulary file's content.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids`` (packed little-endian
    unsigned 32-bit integers), one row per row of ``docs``.  A null text counts
    as empty and has no tokens.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encode_batches(batches, ranks_file), "doc_id long, n_tokens long, token_ids binary")


def decode(tokens: DataFrame, ranks_file: bytes) -> DataFrame:
    """Turn packed ``token_ids`` back into the bytes they stand for.

    Returns the columns of ``tokens`` with ``decoded`` added (null where there
    are no ids).  An id outside the vocabulary fails the job.
    """
    schema = tokens.drop("decoded").withColumn("decoded", F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, first, sizes = read_vocabulary(ranks_file).spelled
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                rows = batch.slice(start, _TEXTS_AT_ONCE)
                packed = rows.column("token_ids")
                ids = np.frombuffer(b"".join(packed.drop_null().to_pylist()), "<u4")
                if len(ids) and (ids.max() >= len(sizes) or not sizes[ids].all()):
                    raise ValueError("token_ids hold an id that the vocabulary lacks")
                counts = np.array([len(x or b"") // 4 for x in packed.to_pylist()])
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
                texts = _binary_column(_gather(spelled, first[ids], sizes[ids]), ends, packed.is_null())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "decoded"])

    return tokens.drop("decoded").mapInArrow(run, schema)


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, with digests of the ids and of the decoded bytes."""
    ranks = vocabulary()
    there_and_back = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return there_and_back.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
