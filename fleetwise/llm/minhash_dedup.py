"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.components import connected_components, materialise
from fleetwise.llm.similar_sets import candidate_families, links_within
from fleetwise.llm.words import SPACED, find_words, mix, shingles, text_blocks
from fleetwise.sources.tables import read_table

# 20 bands of 5 ranks: a pair at 0.85 is missed once in about 120,000 times,
# while a pair at 0.4 becomes a candidate in one case of five.
BANDS, BAND_ROWS = 20, 5
LINK_PERCENT = 85


def superminhash(items: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures of many sets of 64-bit hashes; set ``i`` is ``items[first[i]:first[i + 1]]``.

    Every item visits the ``size`` slots in an order of its own.  A slot keeps
    the smallest (step, draw) that reached it.  All sets advance step by step
    together; a set stops as soon as no later step could lower a slot, which
    for a set much larger than its signature is after two or three steps.
    Repeated items change nothing.  An empty set's slots keep the largest value.
    """
    n = len(first) - 1
    best = np.full(n * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(first))
    order = None
    for step in range(size):
        if not len(items):
            break
        draw = mix(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = step + (((draw >> np.uint64(32)) * np.uint64(size - step)) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(items))
        slot = pick if order is None else order[rows, pick].astype(np.int64)
        value = np.uint64(step << 32) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(best, owner * size + slot, value)
        unsettled = best.reshape(n, size).max(axis=1) >= np.uint64(step + 1 << 32)
        going = unsettled[owner]
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint16), (int(going.sum()), 1))
            order[np.arange(len(order)), pick[going]] = 0
        else:
            order[rows, pick] = order[:, step]
            order = order[going]
        items, owner = items[going], owner[going]
    return best.reshape(n, size)


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket per signature and band."""
    parts = signatures.reshape(len(signatures), bands, -1)
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        total = mix(total * np.uint64(31) + parts[:, :, k])
    return total.view(np.int64)


def _list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, data, bounds in text_blocks(batch.column("text")):
            words = find_words(data, bounds, SPACED)
            runs, first = shingles(words.hashes(), words.first)
            buckets = band_buckets(superminhash(runs, first, BANDS * BAND_ROWS), BANDS)
            sets = [np.unique(runs[a:b]) for a, b in zip(first, first[1:])]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, stop - start), pa.array(sizes),
                 pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                 _list_column(buckets[sizes > 0].ravel(), np.where(sizes > 0, BANDS, 0))],
                ["doc_id", "n_shingles", "digest", "buckets"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, data, bounds in text_blocks(batch.column("text")):
            words = find_words(data, bounds, SPACED)
            runs, first = shingles(words.hashes(), words.first)
            members = pa.array([np.unique(runs[a:b]).tobytes() for a, b in zip(first, first[1:])], pa.binary())
            rows = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays(
                [rows.column("node"), rows.column("node"), rows.column("family"), rows.column("blocks"), members],
                ["node", "owner", "family", "blocks", "members"])


def near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Group documents that share most of their five-word shingles.

    Words are cut at white space and compare without regard to the case of
    A-Z.  Two documents are linked if ``100 * intersection >= percent * union``
    of their distinct shingles; a text of fewer than five words is one shingle,
    and a text without words (or null) is linked with nothing.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable by links, itself included)
    and ``kept`` (whether that is the document itself).  A row without a
    doc_id has no component and is kept.  Other columns are ignored.
    """
    signed = materialise(docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, buckets array<long>"), "signatures")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = known.groupBy("digest").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n")).where("n > 1")
    copies = materialise(copies.select("digest", "copy_of"), "copies")
    classed = signed.join(copies, "digest", "left").select("doc_id", "n_shingles", "buckets", F.coalesce("copy_of", "doc_id").alias("node"))
    buckets = classed.where("doc_id = node").select("node", F.explode("buckets").alias("bucket"))
    families = materialise(candidate_families(buckets), "families")
    # Families grow with the corpus, so they are never broadcast, not even while they are few.
    texts = docs.select("doc_id", "text").join(families.hint("merge"), F.col("doc_id") == F.col("node")).select("node", "family", "blocks", "text")
    sets = texts.mapInArrow(_full_sets, "node long, owner long, family long, blocks int, members binary")
    found = connected_components(links_within(sets, percent))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
    return (classed.join(found, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    Rows that repeat a doc_id are one document: one of them stays.
    """
    groups = materialise(near_duplicates(docs, percent), "groups")
    rest = docs.join(groups.where("NOT kept").select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
