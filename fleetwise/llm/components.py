"""Connected components of a graph of any size, held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.session import scratch_path

# Parts that a node's edges are dealt into; one with very many edges spreads over as many tasks.
PARTS = 64


def materialise(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def _with_least(edges: DataFrame) -> DataFrame:
    """Add to each edge the smallest neighbour ``m`` of its end ``a``.

    A node's edges are dealt into parts.  Each part has its own minimum, and
    the few minima of a node meet before they are joined back, part by part.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    least = dealt.groupBy("a", "part").agg(F.min("b").alias("m")).withColumn("m", F.min("m").over(Window.partitionBy("a")))
    return dealt.join(least, ["a", "part"]).drop("part")


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node near it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return _with_least(edges).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has two columns of longs, the ends of each edge; self-links,
    repeats and edges with a null end add nothing.  Returns ``node`` and
    ``component`` for every node with an edge to another one that isn't its
    component's smallest.  Large-star and small-star steps alternate until
    every edge points at a smallest node: a few rounds even for long chains.
    A node with very many edges spreads over ``PARTS`` tasks.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = materialise(edges.where("a <> b").distinct(), "edges")
    before = None
    while True:
        size = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if size == before or not size[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = size
        for step in (_larger_neighbours, _smaller_neighbours):
            edges = step(edges).where("a <> b").distinct()
        edges = materialise(edges, "edges")
