"""Document fingerprints: one-permutation MinHash with optimal densification, kept as low-order bits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm.components import materialise
from fleetwise.llm.words import SPACED, find_words, mix, shingles, text_blocks
from fleetwise.sources.tables import read_table

BINS, BITS = 512, 2
_EMPTY = np.iinfo(np.uint64).max
_TEXTS_AT_ONCE = 512
_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


@lru_cache(maxsize=4096)
def _donors(attempt: int) -> np.ndarray:
    """The bin that each empty bin asks in its n-th attempt."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64((attempt + 1) * BINS)) % np.uint64(BINS)).astype(np.int64)


def fingerprint(texts: list[str]) -> np.ndarray:
    """The low-order bits of each text's bins, as an array of ``texts`` by ``BINS``.

    Each five-word shingle is hashed once: the hash picks a bin and competes
    there to be the least.  An empty bin asks others in a fixed random order
    of its own and copies the first that had a shingle.  A text without words
    has zeros.
    """
    made = []
    for _, _, data, bounds in text_blocks(pa.array(texts, pa.large_string())):
        words = find_words(data, bounds, SPACED)
        runs, first = shingles(words.hashes(), words.first)
        n = len(first) - 1
        hashes = mix(runs ^ np.uint64(0x5851F42D4C957F2D))
        least = np.full(n * BINS, _EMPTY, dtype=np.uint64)
        place = np.repeat(np.arange(n), np.diff(first)) * BINS + (hashes >> np.uint64(55)).astype(np.int64)
        np.minimum.at(least, place, hashes & np.uint64((1 << 55) - 1))
        least = least.reshape(n, BINS)
        filled = least != _EMPTY
        row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
        attempt = 0
        while len(row):
            donor = _donors(attempt)[column]
            found = filled[row, donor]
            least[row[found], column[found]] = least[row[found], donor[found]]
            row, column, attempt = row[~found], column[~found], attempt + 1
        least[~filled.any(axis=1)] = 0
        # Copies of one shingle get other bits in each bin, so that few shingles don't agree by chance everywhere.
        spread = mix(least + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        made.append((spread & np.uint64((1 << BITS) - 1)).astype(np.uint8))
    return np.concatenate(made) if made else np.zeros((0, BINS), np.uint8)


def pack(bits: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, four bins a byte."""
    packed = np.packbits(np.unpackbits(bits[:, :, None], axis=2)[:, :, -BITS:].reshape(len(bits), -1), axis=1)
    return [row.tobytes().hex() for row in packed]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated Jaccard similarity: equal bins, less those that agree by chance in so few bits."""
    chance = 0.5**BITS
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _edit(text: str, following: str) -> str:
    part = len(text) // 3
    return text[: len(text) - part] + following[:part]


def _fingerprint_rows(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    edited = [_edit(t, n) for t, n in zip(texts, following)]
    own, changed, after = fingerprint(texts), fingerprint(edited), fingerprint(following)
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array(pack(own)), pa.array(pack(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, after))]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint a sorted partition; its first text and its last row go along for the neighbouring partitions."""
    part, names = TaskContext.get().partitionId(), [c.split()[0] for c in _COLUMNS.split(", ")] + ["part", "head", "tail"]
    head, ids, texts = None, [], []

    def rows(count: int, last: bool = False) -> pa.RecordBatch:
        columns = _fingerprint_rows(ids[:count], texts[:count], texts[1 : count + 1] + [""] * last)
        edge = lambda text: pa.array([None] * (count - 1) + [text], pa.string())
        return pa.RecordBatch.from_arrays([*columns, pa.array([part] * count, pa.int32()), edge(head if last else None), edge(texts[count - 1] if last else None)], names)

    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            some = batch.slice(start, _TEXTS_AT_ONCE)
            ids += some.column("doc_id").to_pylist()
            texts += [t or "" for t in some.column("text").to_pylist()]
            head = texts[0] if head is None else head
            if len(texts) > 1:
                yield rows(len(texts) - 1)
                ids, texts = ids[-1:], texts[-1:]
    if texts:
        yield rows(1, last=True)


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = [batch.column(c)[k].as_py() for c in ("doc_id", "tail", "following")]
            yield pa.RecordBatch.from_arrays(_fingerprint_rows(*[[x] for x in row]), [c.split()[0] for c in _COLUMNS.split(", ")])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint whole texts (null: empty) and see how the fingerprints react to an edit.

    The edit replaces the last third of a text by as much of the start of the
    next document's, in descending order of doc_id; after the last comes the
    first.  Returns a row per row of ``docs``: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness to the edited text's and to the next
    document's fingerprint.  Rows without a doc_id come last.

    Texts are range-partitioned once.  A partition's last document needs the
    first text of the next partition: those few rows are done afterwards.
    """
    order = F.col("doc_id").desc_nulls_last()
    sorted_docs = docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order, "text")
    done = materialise(sorted_docs.mapInArrow(_in_order, f"{_COLUMNS}, part int, head string, tail string"), "fingerprints")
    edges = done.where("tail IS NOT NULL").select("doc_id", "part", "head", "tail")
    # One row per partition, without the texts.
    parts = edges.select("part").withColumn("next_part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())))
    heads = edges.select(F.col("part").alias("next_part"), F.col("head").alias("following"))
    pairs = edges.select("doc_id", "part", "tail").join(parts, "part").join(heads, "next_part").select("doc_id", "tail", "following")
    whole = done.where("tail IS NULL").drop("part", "head", "tail")
    return whole.unionByName(pairs.mapInArrow(_at_edges, _COLUMNS))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
