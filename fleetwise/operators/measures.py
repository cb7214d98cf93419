"""Business measures over clean work orders: cards, breakdowns, KPIs.

Every measure is one aggregate pass with partial (map-side) aggregation;
``by`` optionally names grouping columns, standing in for a dashboard filter
context such as airline or year.  Money totals stay exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.cleaning import is_plain_number
from fleetwise.functions.numeric import pct, round_ratio
from fleetwise.operators.views import is_aog, mean_of, with_airline

CLOSED = "Closed"
SUM_MONEY = "decimal(25,2)"


def money_total(c: str) -> Column:
    """Sum of the non-null values, 0.00 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0).cast(SUM_MONEY))


def _agg(wo: DataFrame, by: Sequence[str], *exprs: Column) -> DataFrame:
    return wo.groupBy(*by).agg(*exprs) if by else wo.agg(*exprs)


def _with_share(counts: DataFrame, count_col: str, out_col: str, places: int | None) -> DataFrame:
    """Attach each group's share of the total; the total is a one-row
    aggregate of the (already small) grouped table, broadcast back."""
    total = counts.agg(F.sum(count_col).alias("_total"))
    out = counts.crossJoin(F.broadcast(total))
    share = (pct(F.col(count_col), F.col("_total")) if places is None
             else round_ratio(F.col(count_col), F.col("_total"), 100, places))
    return out.withColumn(out_col, share).drop("_total")


def delay_by_type(wo: DataFrame) -> DataFrame:
    """Mean delay per job type over all jobs, shortest first."""
    return (wo.filter(F.col("wo_type").isNotNull())
              .groupBy("wo_type").agg(mean_of("delay_days").alias("avg_delay_days"))
              .orderBy(F.asc_nulls_last("avg_delay_days"), "wo_type"))


def delay_by_reason(wo: DataFrame) -> DataFrame:
    """Mean delay per delay reason, ``No Delay`` and null reasons included."""
    return wo.groupBy("delay_reason").agg(
        F.count(F.lit(1)).alias("job_count"), mean_of("delay_days").alias("avg_delay_days"))


def labour_by_type(wo: DataFrame) -> DataFrame:
    """Mean labour cost per job type."""
    return wo.groupBy("wo_type").agg(
        F.count(F.lit(1)).alias("job_count"), mean_of("labour_cost_inr").alias("avg_labour_cost"))


def total_mro_cost(wo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Labour plus overhead; parts are deliberately excluded from this card."""
    out = _agg(wo, by, money_total("labour_cost_inr").alias("total_labour_cost"),
               money_total("overhead_cost_inr").alias("total_overhead_cost"))
    return out.withColumn("total_mro_cost", F.col("total_labour_cost") + F.col("total_overhead_cost"))


def closed_pct(wo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _agg(wo, by, pct(F.count_if(F.col("status") == CLOSED), F.count(F.lit(1))).alias("closed_pct"))


def fleet_health_overview(wo: DataFrame, ac: DataFrame) -> DataFrame:
    """Overview cards for the whole fleet and for each airline slice.

    One pass over the jobs produces additive partial sums per (known
    aircraft, airline); the fleet total is then merged from those few rows,
    so the fact table is read once.  Jobs of unknown aircraft count only in
    the total; a null airline of a known aircraft is its own slice.
    """
    parts = (with_airline(wo, ac, "left")
             .groupBy("_known", "airline")
             .agg(F.sum("labour_cost_inr").alias("_labour"),
                  F.sum("overhead_cost_inr").alias("_overhead"),
                  F.count_if(is_aog()).alias("_aog"),
                  F.sum("delay_days").alias("_delay_sum"),
                  F.count("delay_days").alias("_delay_n"),
                  F.count_if(F.col("status") == CLOSED).alias("_closed"),
                  F.count(F.lit(1)).alias("_jobs")))

    def cards(df: DataFrame, keys: list[Column]) -> DataFrame:
        return df.select(
            *keys,
            (F.coalesce(F.col("_labour"), F.lit(0)).cast(SUM_MONEY)
             + F.coalesce(F.col("_overhead"), F.lit(0)).cast(SUM_MONEY)).alias("total_mro_cost"),
            F.col("_aog").alias("aog_count"),
            F.try_divide(F.col("_delay_sum"), F.col("_delay_n").cast("double")).alias("avg_delay_days"),
            pct(F.col("_closed"), F.col("_jobs")).alias("closed_pct"),
        )

    slices = cards(parts.filter(F.col("_known")), [F.col("airline"), F.lit(False).alias("is_total")])
    total = parts.agg(
        F.sum("_labour").alias("_labour"), F.sum("_overhead").alias("_overhead"),
        F.sum("_aog").alias("_aog"), F.sum("_delay_sum").alias("_delay_sum"),
        F.sum("_delay_n").alias("_delay_n"), F.sum("_closed").alias("_closed"),
        F.sum("_jobs").alias("_jobs"),
    )
    total = cards(total.withColumn("_aog", F.coalesce("_aog", F.lit(0)).cast("bigint")),
                  [F.lit(None).cast("string").alias("airline"), F.lit(True).alias("is_total")])
    return total.unionByName(slices)


def work_order_cards(wo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deep-dive cards: AOG count, total labour cost, total delay days."""
    return _agg(
        wo, by,
        F.count_if(is_aog()).alias("aog_count"),
        money_total("labour_cost_inr").alias("total_labour_cost"),
        F.coalesce(F.sum("delay_days"), F.lit(0.0)).alias("total_delay_days"),
    )


def spend_breakdown(wo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Labour, parts and overhead totals and their sum."""
    out = _agg(wo, by, money_total("labour_cost_inr").alias("total_labour_cost"),
               money_total("parts_cost_inr").alias("total_parts_cost"),
               money_total("overhead_cost_inr").alias("total_overhead_cost"))
    return out.withColumn(
        "total_spend", F.col("total_labour_cost") + F.col("total_parts_cost") + F.col("total_overhead_cost"))


def kpi_summary(wo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ten headline KPIs: jobs, closed jobs and share, AOG jobs, mean and
    longest delay, the three cost totals and total spend."""
    jobs = F.count(F.lit(1))
    nonempty = jobs > 0

    def total(c: str) -> Column:
        return F.when(nonempty, money_total(c))

    out = _agg(
        wo, by,
        jobs.alias("job_count"),
        F.count_if(F.col("status") == CLOSED).alias("closed_count"),
        pct(F.count_if(F.col("status") == CLOSED), jobs).alias("closed_pct"),
        F.count_if(is_aog()).alias("aog_count"),
        mean_of("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        total("labour_cost_inr").alias("total_labour_cost"),
        total("parts_cost_inr").alias("total_parts_cost"),
        total("overhead_cost_inr").alias("total_overhead_cost"),
    )
    return out.withColumn(
        "total_spend", F.col("total_labour_cost") + F.col("total_parts_cost") + F.col("total_overhead_cost"))


def kpi_by_airline_year(wo: DataFrame, ac: DataFrame) -> DataFrame:
    """The headline KPIs per airline and year of opening."""
    jobs = with_airline(wo, ac, "left").withColumn("open_year", F.year("open_date"))
    return kpi_summary(jobs, by=("airline", "open_year"))


def numeric_only_sum(raw_wo: DataFrame, column: str = "parts_cost_inr") -> DataFrame:
    """Sum the raw text cells that are already plain numbers; other text is
    counted separately and nulls count in neither."""
    c = F.col(column)
    numeric = is_plain_number(c)
    return raw_wo.agg(
        F.coalesce(F.sum(F.when(numeric, c.try_cast("decimal(28,2)"))), F.lit(0)).cast(SUM_MONEY).alias("numeric_parts_total"),
        F.count_if(numeric).alias("numeric_rows"),
        F.count_if(c.isNotNull() & ~numeric).alias("text_rows"),
    )


def type_counts(wo: DataFrame) -> DataFrame:
    """Jobs per type, most frequent first, with each type's share."""
    counts = wo.filter(F.col("wo_type").isNotNull()).groupBy("wo_type").agg(F.count(F.lit(1)).alias("job_count"))
    return _with_share(counts, "job_count", "share_pct", None).orderBy(F.desc("job_count"), "wo_type")


def status_share(wo: DataFrame) -> DataFrame:
    """Jobs per status with their percentage to one place."""
    counts = wo.filter(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("job_count"))
    return _with_share(counts, "job_count", "pct", 1).orderBy(F.desc("job_count"), "status")
