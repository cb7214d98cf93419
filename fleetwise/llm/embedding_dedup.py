"""Near-duplicate vectors by int8 tile products with error bounds; only close calls are computed in full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.components import connected_components, materialise
from fleetwise.llm.similar_sets import sorted_groups
from fleetwise.sources.tables import read_table

LINK_COSINE = 0.95
BLOCK = 2048
_ROWS_AT_ONCE = 256
_PAIRS_AT_ONCE = 1 << 15


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values and a scale per unit vector, with the length of what rounding lost."""
    scale = np.abs(unit).max(axis=1, initial=0) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    return values, scale, np.linalg.norm(unit - values * scale[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, at_least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows of ``a`` and ``b`` whose cosine, in double precision, is ``at_least`` that.

    For unit vectors the scaled int8 product is off by at most ``ea + eb + ea * eb``,
    where ``ea`` and ``eb`` are the lengths that rounding lost.  Pairs that
    can't reach the threshold within that bound are settled; the rest are
    computed anew from the full vectors.

    With the scales ``sa`` and ``sb``, a pair stays open if
    ``sa * sb * product + ea + eb * (1 + ea) >= at_least``.  Divided by
    ``sa * sb``, all but the product is a sum of two terms, each a factor of
    the one row times a factor of the other.  They stand in two more columns,
    so the matrix product gives the whole difference and only its sign is read.
    """
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    qa, sa, ea = quantise(a / length_a[:, None])
    qb, sb, eb = quantise(b / length_b[:, None])
    margin = 5e-7 * (a.shape[1] + 4)  # more than float32 sums of so many terms can be off
    left = np.column_stack([qa, (ea + margin - at_least) / sa, (1 + ea) / sa]).astype(np.float32)
    right = np.column_stack([qb, 1 / sb, eb / sb]).astype(np.float32).T
    for start in range(0, len(a), _ROWS_AT_ONCE):
        open_pairs = np.flatnonzero(left[start : start + _ROWS_AT_ONCE] @ right >= 0)
        i, j = np.divmod(open_pairs, len(b))
        for k in range(0, len(i), _PAIRS_AT_ONCE):
            x, y = i[k : k + _PAIRS_AT_ONCE] + start, j[k : k + _PAIRS_AT_ONCE]
            close = np.einsum("ij,ij->i", a[x], b[y]) / (length_a[x] * length_b[y]) >= at_least
            yield x[close], y[close]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each comparable vector as packed doubles with a digest; null for the others."""
    for batch in batches:
        packed = []
        for vector in batch.column("embedding"):
            values = np.zeros(0)
            if vector.is_valid and not vector.values.null_count:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0  # -0.0 equals 0.0
            largest = np.abs(values).max(initial=0)
            # Scaling by a power of two is exact and keeps squares in range.
            packed.append(np.ldexp(values, -int(np.frexp(largest)[1])).tobytes() if 0 < largest < np.inf else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array([p and xxhash.xxh3_128_digest(p) for p in packed], pa.binary()), pa.array(packed, pa.binary())],
            ["vec_id", "digest", "vector"])


def _compare(at_least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, ["bytes", "low", "high"]):
            node, copies, block = (tile[c].to_numpy() for c in ("node", "copies", "block"))
            vectors = np.frombuffer(b"".join(tile["vector"].to_pylist())).reshape(len(node), -1)
            same = tile["low"][0] == tile["high"][0]
            left = np.arange(len(node)) if same else np.flatnonzero(block == tile["low"][0].as_py())
            right = left if same else np.flatnonzero(block != tile["low"][0].as_py())
            links, roots = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
            if not len(left) or not len(right):
                continue
            for x, y in linked_pairs(vectors[left], vectors[right], at_least):
                x, y = left[x], right[y]
                x, y = x[x != y], y[x != y]
                np.add.at(links, x, copies[y])
                if not same:
                    np.add.at(links, y, copies[x])
                _join(roots, x, y)
            met = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[met]), pa.array(links[met]), pa.array(node[roots[met]])], ["node", "links", "root"])

    return run


def _join(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Union the sets of each pair; afterwards every row points straight at its set's first row."""
    while len(x):
        a, b = roots[x], roots[y]
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def near_duplicate_vectors(vectors: DataFrame, at_least: float = LINK_COSINE) -> DataFrame:
    """Compare all vectors with each other by cosine and group those that links connect.

    Equal vectors are compared once.  The rest are dealt into blocks, and each
    pair of blocks is one task's tile, so the work is quadratic but no list
    of pairs leaves a tile.  Vectors of different lengths aren't comparable.

    ``vectors`` has a long ``vec_id`` and ``embedding``, an array of floats or
    doubles.  Returns a row per row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest vec_id reachable, itself
    included) and ``kept``.  A vector that is null, empty or zero, or has null
    or non-finite components, is linked with nothing; so is a row without a
    vec_id, which has no component and is kept.
    """
    read = materialise(vectors.select("vec_id", "embedding").mapInArrow(_read, "vec_id long, digest binary, vector binary"), "vectors")
    known = read.where("digest IS NOT NULL AND vec_id IS NOT NULL")
    classes = materialise(known.groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "classes")
    blocks = max(1, -(-classes.count() // BLOCK))
    tiles = (classes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select(F.length("vector").alias("bytes"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "copies", "vector"))
    dealt = tiles.repartition("bytes", "low", "high").sortWithinPartitions("bytes", "low", "high")
    links = materialise(dealt.mapInArrow(_compare(at_least), "node long, links long, root long"), "links")
    found = connected_components(links.select("node", "root"))
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = materialise(classes.select("digest", "node", "copies").join(linked, "node", "left").join(found, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "groups")
    own = F.col("vec_id").isNotNull()
    return (read.select("vec_id", "digest").join(groups, "digest", "left")
            .select("vec_id", F.when(own, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                    F.when(own, F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
