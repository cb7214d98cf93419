"""Exact Jaccard links inside families of candidates, found tile by tile.

Signatures propose candidates; this module confirms them on the full sets.
Candidates that share buckets form a family.  A family is cut into blocks of
bounded size, and each pair of blocks is one tile, so a family of any size
spreads over many tasks and no list of pairs is ever written: a tile returns
only as many links as connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.components import connected_components, materialise

BLOCK = 128
_CELLS_AT_ONCE = 1 << 22


def candidate_families(buckets: DataFrame) -> DataFrame:
    """Group nodes that share buckets, directly or through others.

    ``buckets`` has a long ``node`` and a long ``bucket``, many rows per node.
    Returns ``node``, ``family`` and the family's number of ``blocks``, for
    nodes that share a bucket with another node.
    """
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    links = buckets.join(materialise(heads.select("bucket", "head"), "buckets"), "bucket").select("node", "head")
    found = connected_components(links)
    families = found.select("node", F.col("component").alias("family"))
    families = families.unionByName(found.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct())
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    return families.join(materialise(blocks, "blocks"), "family").select("node", "family", "blocks")


def links_within(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all members of a family whose sets are similar enough.

    ``sets`` has ``node``, ``family``, ``blocks``, a long ``owner`` and
    ``members``: the set's distinct 64-bit hashes, sorted and packed.  Two
    sets of different owners are linked if ``100 * intersection >= percent *
    union``.  Returns edges ``a``, ``b`` with the same components as all
    links have.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("sequence(0, blocks - 1)")
    tiles = (sets.withColumn("block", block).withColumn("other", F.explode(others))
             .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "owner", "members"))
    dealt = tiles.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, ["family", "low", "high"]):
            node, owner, block = (tile[c].to_numpy() for c in ("node", "owner", "block"))
            members = [np.frombuffer(x, dtype=np.uint64) for x in tile["members"].to_pylist()]
            sizes = np.array([len(x) for x in members])
            common = intersections(members)
            linked = common * 100 >= percent * (sizes[:, None] + sizes[None, :] - common)
            linked &= (owner[:, None] != owner[None, :]) & (common > 0)
            if tile["low"][0] != tile["high"][0]:
                linked &= block[:, None] != block[None, :]
            roots = smallest_reachable(linked)
            moved = np.flatnonzero(roots != np.arange(len(roots)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[roots[moved]])], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``keys``, one table each."""
    pending: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            key = tuple(c[start] for c in columns)
            if pending and key != last:
                yield pa.Table.from_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
            last = key
    if pending:
        yield pa.Table.from_batches(pending)


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common members of each pair of sets, as one matrix product per slice of members."""
    n = len(sets)
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(places, minlength=len(values)) > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[places]
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((n, n), dtype=np.int64), max(1, _CELLS_AT_ONCE // n)
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((n, min(width, int(shared.sum()) - start)), dtype=np.float32)
        has[row[low:high], column[low:high] - start] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it reaches by links."""
    n = len(linked)
    roots = np.arange(n)
    while True:
        near = np.where(linked, roots[None, :], n).min(axis=1, initial=n)
        new = np.minimum(roots, near)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new
