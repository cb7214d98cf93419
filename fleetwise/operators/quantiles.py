"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer.  Here the exact order statistics are found by narrowing instead:

1. A bounded approximate-quantile sketch gives each group a few cut values,
   one just below and one just above each wanted quantile.  They divide the
   group's values into zones.
2. An aggregate counts each zone exactly.  The counts tell in which zone the
   wanted ranks lie, so the result never depends on the sketch's error: a
   sketch that is off only leaves more values for the next step.
3. A window over the distinct values of those zones turns multiplicities
   into exact ranks; the two ranks around ``(n - 1) * q`` are interpolated.
   A zone spans about ``2 * margin`` of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000
MARGIN = 1e-4


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float],
                    accuracy: int = ACCURACY, margin: float = MARGIN) -> DataFrame:
    """Linear-interpolated exact quantiles of ``value`` per ``key``.

    ``long`` holds one row per value (nulls are ignored).  Returns one row per
    key with columns ``q0, q1, ...`` in the order of ``probs``.
    """
    values = long.select(key, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    near = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    cuts = values.groupBy(key).agg(F.percentile_approx("_v", near, accuracy).alias("_cuts"))
    # One row per group; the planner broadcasts it when the groups are few.
    zone = sum((F.col("_v") > F.col("_cuts")[i]).cast("int") for i in range(len(near)))
    zoned = values.join(cuts, key).select(key, zone.alias("_zone"), "_v")

    # A group has at most one zone more than cuts, so these windows hold a few rows.
    by_zone = Window.partitionBy(key).orderBy("_zone")
    ranks = F.explode(F.array(*[F.struct(F.lit(i).alias("_q"), ((F.col("_n") - 1) * F.lit(float(p))).alias("_pos"))
                                for i, p in enumerate(probs)]))
    wanted = (zoned.groupBy(key, "_zone").agg(F.count("*").alias("_size"))
              .select(key, "_zone", "_size", (F.sum("_size").over(by_zone) - F.col("_size")).alias("_below"),
                      F.sum("_size").over(Window.partitionBy(key)).alias("_n"))
              .select(key, "_zone", "_size", "_below", ranks.alias("_rank")).select("*", "_rank.*")
              .filter((F.ceil("_pos") >= F.col("_below")) & (F.floor("_pos") < F.col("_below") + F.col("_size")))
              .select(key, "_zone", "_below", "_q", "_pos"))

    smaller = Window.partitionBy(key, "_zone").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (zoned.join(wanted.select(key, "_zone"), [key, "_zone"], "left_semi")
              .groupBy(key, "_zone", "_v").agg(F.count("*").alias("_times"))
              .withColumn("_smaller", F.coalesce(F.sum("_times").over(smaller), F.lit(0)))
              .join(wanted, [key, "_zone"])
              .withColumn("_from", F.col("_below") + F.col("_smaller")))

    def at(i: int, rank: Column) -> Column:
        return F.max(F.when((F.col("_q") == i) & (rank >= F.col("_from")) & (rank < F.col("_from") + F.col("_times")), F.col("_v")))

    picked = ranked.groupBy(key).agg(*[
        c for i in range(len(probs))
        for c in (at(i, F.floor("_pos")).alias(f"_low{i}"), at(i, F.ceil("_pos")).alias(f"_high{i}"),
                  F.max(F.when(F.col("_q") == i, F.col("_pos") - F.floor("_pos"))).alias(f"_part{i}"))])
    return picked.select(key, *[
        (F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
        for i in range(len(probs))])


def approx_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key from a bounded sketch: each result is a
    value of the column whose rank is within ``n / accuracy`` of the exact."""
    vals = long.select(key, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    out = vals.groupBy(key).agg(F.percentile_approx("_v", list(probs), accuracy).alias("_a"))
    return out.select(key, *[F.col("_a")[i].alias(f"q{i}") for i in range(len(probs))])
