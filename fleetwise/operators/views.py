"""The star-schema views: work-order KPIs, aircraft delay risk, delay patterns.

Joins name no strategy: the dimension tables grow with the fleet, so the
planner broadcasts them only when their measured size is under the session's
broadcast threshold and otherwise uses a shuffle join, which adaptive
execution splits when one aircraft or technician is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.bands import delay_band

AOG = "Unscheduled AOG"
NO_DELAY = "No Delay"

JOB_FIELDS = [
    "work_order_id", "wo_type", "status", "open_date", "close_date",
    "planned_duration_days", "actual_duration_days", "delay_days", "delay_reason",
    "labour_hours", "nrc_raised", "defect_code", "ata_chapter",
]
COST_FIELDS = ["labour_cost_inr", "parts_cost_inr", "overhead_cost_inr"]
AIRCRAFT_FIELDS = [
    "tail_number", "aircraft_type", "airline", "mro_base", "manufacture_year",
    "total_flight_hours", "engine_health_score", "airframe_condition",
]


def mean_of(c: str | Column) -> Column:
    """Mean of the non-null values as a double (null if there are none).

    Decimals are summed exactly and divided once, so the result does not
    depend on how rows are split across tasks.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def is_aog(wo_type: Column | None = None) -> Column:
    return (F.col("wo_type") if wo_type is None else wo_type) == F.lit(AOG)


def total_cost(labour: Column, parts: Column, overhead: Column) -> Column:
    """Labour + parts + overhead, exact to the cent; null if any is null."""
    return (labour + parts + overhead).cast("decimal(17,2)")


def overrun_pct(actual: Column, planned: Column) -> Column:
    """Duration overrun in percent of planned days, rounded half away from
    zero to two places; null when planned days are 0 or null.  Computed in
    decimals so the rounding sees the exact ratio."""
    diff = (actual - planned).cast("decimal(20,0)") * F.lit(100)
    return F.round(F.try_divide(diff, planned.cast("decimal(20,0)")), 2).cast("double")


def work_order_kpi(wo: DataFrame, ac: DataFrame, tech: DataFrame) -> DataFrame:
    """Each clean work order with its aircraft and lead technician.

    Inner joins: jobs whose aircraft or technician is unknown (null ids
    included) drop out.  ``aircraft_id`` itself is not output.
    """
    jobs = wo.select(
        "aircraft_id", "lead_technician_id", *JOB_FIELDS, *COST_FIELDS,
        total_cost(F.col("labour_cost_inr"), F.col("parts_cost_inr"), F.col("overhead_cost_inr")).alias("total_cost_inr"),
        overrun_pct(F.col("actual_duration_days"), F.col("planned_duration_days")).alias("cost_overrun_pct"),
    )
    aircraft = ac.select("aircraft_id", *AIRCRAFT_FIELDS)
    techs = tech.select(
        F.col("technician_id").alias("lead_technician_id"),
        F.col("name").alias("technician_name"),
        F.col("grade").alias("technician_grade"),
        "license_type", "years_experience",
    )
    joined = jobs.join(aircraft, "aircraft_id", "inner").join(techs, "lead_technician_id", "inner")
    return joined.select(
        *JOB_FIELDS, *COST_FIELDS, "total_cost_inr", "cost_overrun_pct", *AIRCRAFT_FIELDS,
        "technician_name", "technician_grade", "license_type", "years_experience",
    )


def aircraft_risk_summary(ac: DataFrame, wo: DataFrame) -> DataFrame:
    """Per aircraft: job and AOG counts, delay and labour cost, delay band.

    Work orders are aggregated per aircraft first (map-side partial sums, so
    a hot aircraft costs no more than a cold one), then the small aggregate
    is left-joined to the register: aircraft without jobs get zero counts.
    """
    per_aircraft = wo.groupBy("aircraft_id").agg(
        F.count(F.lit(1)).alias("total_work_orders"),
        F.count_if(is_aog()).alias("aog_count"),
        mean_of("delay_days").alias("avg_delay_days"),
        F.sum("labour_cost_inr").alias("total_labour_cost"),
        mean_of("labour_cost_inr").alias("avg_labour_cost"),
    )
    base = ac.select("aircraft_id", "tail_number", "aircraft_type", "airline", "mro_base", "engine_health_score")
    out = base.join(per_aircraft, "aircraft_id", "left")
    return out.select(
        "aircraft_id", "tail_number", "aircraft_type", "airline", "mro_base", "engine_health_score",
        F.coalesce("total_work_orders", F.lit(0).cast("bigint")).alias("total_work_orders"),
        F.coalesce("aog_count", F.lit(0).cast("bigint")).alias("aog_count"),
        "avg_delay_days", "total_labour_cost", "avg_labour_cost",
        delay_band(F.col("avg_delay_days")).alias("performance_category"),
    )


def delayed_orders(wo: DataFrame) -> DataFrame:
    """Jobs with a stated delay reason other than ``No Delay``."""
    return wo.filter(F.col("delay_reason") != F.lit(NO_DELAY))


def delay_analysis(wo: DataFrame) -> DataFrame:
    """Per job type and delay reason over delayed jobs: occurrences and delay
    statistics, longest mean delay first."""
    return (delayed_orders(wo)
            .groupBy("wo_type", "delay_reason")
            .agg(F.count(F.lit(1)).alias("total_occurrences"),
                 mean_of("delay_days").alias("avg_delay_days"),
                 F.max("delay_days").alias("max_delay_days"),
                 F.sum("delay_days").alias("total_delay_days"),
                 mean_of("labour_cost_inr").alias("avg_labour_cost"))
            .orderBy(F.desc_nulls_last("avg_delay_days"), F.asc_nulls_first("wo_type"),
                     F.asc_nulls_first("delay_reason")))


def slice_by_airline(fact: DataFrame, ac: DataFrame, airlines: Sequence[str] = ()) -> DataFrame:
    """Rows of a fact table whose aircraft flies for one of ``airlines``.

    A semi join: each fact row appears at most once whatever the register
    holds.  No airlines means no slicing, unknown aircraft included.
    """
    if not airlines:
        return fact
    chosen = ac.filter(F.col("airline").isin(list(airlines))).select("aircraft_id")
    return fact.join(chosen, "aircraft_id", "left_semi").select(*fact.columns)


def with_airline(wo: DataFrame, ac: DataFrame, how: str = "left") -> DataFrame:
    """Attach the register's airline to each job (``known`` marks a match)."""
    reg = ac.select("aircraft_id", "airline", F.lit(True).alias("_known"))
    out = wo.join(reg, "aircraft_id", how)
    return out.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def delay_by_airline(wo: DataFrame, ac: DataFrame) -> DataFrame:
    """Mean delay per airline, over jobs of aircraft in the register."""
    return (with_airline(wo, ac, "inner")
            .groupBy("airline")
            .agg(F.count(F.lit(1)).alias("job_count"), mean_of("delay_days").alias("avg_delay_days")))
