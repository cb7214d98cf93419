"""Per-reading risk scores and their per-aircraft roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.bands import risk_band

# Stand-in model output used where a trained model is not the point: EGT
# mapped linearly from 800 °C (probability 0) to 1000 °C (probability 1).
STAND_IN_EGT_RANGE = (800.0, 1000.0)


def stand_in_probability(egt: Column) -> Column:
    """Anomaly probability made from EGT alone, clamped to [0, 1]."""
    lo, hi = STAND_IN_EGT_RANGE
    p = (egt - F.lit(lo)) / F.lit(hi - lo)
    return F.when(egt.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    return F.when(probability > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def risk_score(probability: Column) -> Column:
    """0-100 risk score: 100 x probability, two places, half away from zero."""
    return F.round(probability * F.lit(100.0), 2)


def with_stand_in_scores(readings: DataFrame) -> DataFrame:
    p = stand_in_probability(F.col("egt_celsius"))
    return readings.withColumns({"probability": p, "prediction": predicted_class(p)})


def risk_summary(scored: DataFrame, score: str = "risk_score") -> DataFrame:
    """Per aircraft: mean and maximum risk score, labelled anomalies (true
    labels, not predictions) and the risk band of the mean.

    Scores carry two decimals, so they are summed as exact decimals and the
    mean is one division; partial aggregation keeps a hot aircraft cheap.
    """
    s = F.col(score)
    return (scored.filter(F.col("aircraft_id").isNotNull())
            .groupBy("aircraft_id")
            .agg(F.try_divide(F.sum(s.cast("decimal(20,2)")).cast("double"), F.count(s).cast("double"))
                 .alias("avg_risk_score"),
                 F.max(s).alias("max_risk_score"),
                 F.coalesce(F.sum("anomaly_flag"), F.lit(0)).cast("bigint").alias("total_anomalies"))
            .withColumn("risk_category", risk_band(F.col("avg_risk_score"))))


def fleet_risk_cards(summary: DataFrame) -> DataFrame:
    """Total labelled anomalies and the unweighted mean of aircraft means."""
    return summary.agg(F.sum("total_anomalies").cast("bigint").alias("total_anomalies"),
                       F.avg("avg_risk_score").alias("fleet_avg_risk_score"))


def risk_category_counts(summary: DataFrame) -> DataFrame:
    """Aircraft per risk category (null included) with percentage share."""
    counts = summary.groupBy("risk_category").agg(F.count(F.lit(1)).alias("aircraft"))
    total = counts.agg(F.sum("aircraft").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select("risk_category", "aircraft",
                    (F.lit(100.0) * F.col("aircraft").cast("double") / F.col("_all").cast("double")).alias("share_pct")))


def rank_descending(df: DataFrame, value: str, key: str, lo: float = 0.0, hi: float = 100.0,
                    buckets: int = 1000) -> DataFrame:
    """Global 1-based rank by ``value`` descending (nulls last), ties by
    ``key``, without sorting everything in one task.

    Rows fall into equal-width value buckets over [lo, hi] (nulls in a last
    bucket); bucket sizes fold into offsets over at most ``buckets + 1``
    entries, and each bucket ranks its own rows in a partitioned window.
    """
    v = F.col(value)
    width = (hi - lo) / buckets
    # Bucket 0 holds the highest values; nulls go after every value bucket.
    b = F.when(v.isNull(), F.lit(buckets + 1)).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(buckets), F.floor((F.lit(hi) - v) / F.lit(width))))).cast("int")
    tagged = df.withColumn("_b", b)
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    folded = sizes.agg(F.sort_array(F.collect_list(F.struct("_b", "_n"))).alias("_arr"))
    offsets = folded.select(F.inline(F.transform(
        "_arr",
        lambda x, i: F.struct(
            x["_b"].alias("_b"),
            F.aggregate(F.slice("_arr", 1, i), F.lit(0).cast("bigint"), lambda a, y: a + y["_n"]).alias("_off")))))
    w = Window.partitionBy("_b").orderBy(F.desc_nulls_last(value), F.asc(key))
    return (tagged.join(F.broadcast(offsets), "_b")
            .withColumn("rank_position", (F.col("_off") + F.row_number().over(w)).cast("int"))
            .drop("_b", "_off"))


def risk_by_airline(summary: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Aircraft risk per airline, each aircraft counting once; aircraft
    without a known airline form the null row."""
    known = summary.join(aircraft.select("aircraft_id", "airline"), "aircraft_id", "left")
    bands = [F.count_if(F.col("risk_category") == f"{b} Risk").alias(f"{b.lower()}_risk") for b in ("Low", "Medium", "High")]
    return known.groupBy("airline").agg(
        F.count("*").alias("aircraft"), F.avg("avg_risk_score").alias("avg_risk_score"),
        F.coalesce(F.sum("total_anomalies"), F.lit(0)).alias("total_anomalies"), *bands)


def risk_table(summary: DataFrame, n: int | None = None) -> DataFrame:
    """Risk rows in aircraft order; the first ``n`` if given (a top-k)."""
    ordered = summary.orderBy("aircraft_id")
    return ordered.limit(n) if n is not None else ordered


def risk_ranking(summary: DataFrame, k: int | None = None) -> DataFrame:
    """Aircraft by mean risk score, highest first; the first ``k`` if given."""
    ranked = rank_descending(summary.select("aircraft_id", "avg_risk_score"), "avg_risk_score", "aircraft_id")
    if k is not None:
        ranked = ranked.filter(F.col("rank_position") <= k)
    return ranked.select("aircraft_id", "avg_risk_score", "rank_position").orderBy("rank_position")


def aircraft_risk_comparison(delay_summary: DataFrame, risk: DataFrame) -> DataFrame:
    """Delay-based band beside sensor-based band for every registered aircraft."""
    r = risk.select("aircraft_id", "avg_risk_score", "risk_category")
    out = delay_summary.select("aircraft_id", "airline", "avg_delay_days", "performance_category") \
                       .join(r, "aircraft_id", "left")
    return out.withColumn("bands_agree", F.when(F.col("risk_category").isNotNull(),
                                                F.col("performance_category") == F.col("risk_category")))
