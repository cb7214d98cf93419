"""Data-quality reports: rule violation counts over the raw exports.

Both reports first collapse exact repeats by their key while counting them
(one shuffle with map-side combining), attach the register with a join on
the collapsed rows, and finish with a single global aggregate, so the raw
table is read and shuffled once whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.cleaning import nan_to_null, parse_money

CLOSED = "Closed"


def _rule_rows(counts: DataFrame, rules: list[str], total_col: str) -> DataFrame:
    """Turn a one-row table of rule counts into one row per rule."""
    return (counts.unpivot([total_col], rules, "rule", "violating_rows")
                  .select("rule", F.col("violating_rows").cast("bigint"), F.col(total_col).cast("bigint")))


def _known(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    ids = dim.select(F.col(dim_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


WORK_ORDER_RULES = [
    "lowercase_id_prefix", "unparseable_parts_cost", "unknown_aircraft", "unknown_technician",
    "null_delay", "closed_without_close_date", "open_with_close_date", "repeated_row",
]


def work_order_quality_report(raw_wo: DataFrame, ac: DataFrame, tech: DataFrame) -> DataFrame:
    """Raw work-order rows breaking each validation rule (repeats counted
    each time); exactly one row per rule."""
    grouped = raw_wo.groupBy("work_order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in ("aircraft_id", "lead_technician_id", "parts_cost_inr",
                                         "delay_days", "status", "close_date")])
    grouped = _known(grouped, "aircraft_id", ac, "aircraft_id", "_ac")
    grouped = _known(grouped, "lead_technician_id", tech, "technician_id", "_tech")
    prefix = F.substring("work_order_id", 1, 2)
    closed = F.col("status") == F.lit(CLOSED)
    flags: dict[str, Column] = {
        "lowercase_id_prefix": (prefix != F.lit("WO")) & (F.lower(prefix) == F.lit("wo")),
        "unparseable_parts_cost": parse_money("parts_cost_inr").isNull(),
        "unknown_aircraft": ~F.col("_ac"),
        "unknown_technician": ~F.col("_tech"),
        "null_delay": F.col("delay_days").isNull(),
        "closed_without_close_date": closed & F.col("close_date").isNull(),
        "open_with_close_date": ~F.coalesce(closed, F.lit(False)) & F.col("close_date").isNotNull(),
    }
    n = F.col("_n")
    counts = grouped.agg(
        *[F.sum(F.when(f, n).otherwise(0)).alias(r) for r, f in flags.items()],
        F.sum(n - 1).alias("repeated_row"),
        F.sum(n).alias("total_rows"),
    ).na.fill(0)
    return _rule_rows(counts, WORK_ORDER_RULES, "total_rows")


SENSOR_RULES = [
    "repeated_reading", "unknown_aircraft", "missing_egt", "missing_vibration",
    "missing_oil_pressure", "late_arrival",
]


def arrival_deadline_passed(received_at: Column, reading_date: Column, days: int = 3) -> Column:
    """True when a reading arrived after 00:00 UTC of the ``days``-th day
    after its reading date.  Compared as epoch microseconds, so the session
    time zone plays no part."""
    deadline = (F.unix_date(F.date_add(reading_date, days)).cast("bigint") * F.lit(86_400_000_000))
    return F.unix_micros(received_at) > deadline


def sensor_quality_report(raw_readings: DataFrame, ac: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Readings that are repeated, unmatched, missing measures or late;
    exactly one row per rule, each counted over distinct readings."""
    grouped = raw_readings.groupBy("sensor_record_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in ("aircraft_id", "reading_date", "received_at",
                                         "egt_celsius", "vibration_ips", "oil_pressure_psi")])
    grouped = _known(grouped, "aircraft_id", ac, "aircraft_id", "_ac")
    flags: dict[str, Column] = {
        "unknown_aircraft": ~F.col("_ac"),
        "missing_egt": nan_to_null("egt_celsius").isNull(),
        "missing_vibration": nan_to_null("vibration_ips").isNull(),
        "missing_oil_pressure": nan_to_null("oil_pressure_psi").isNull(),
        "late_arrival": arrival_deadline_passed(F.col("received_at"), F.col("reading_date"), late_after_days),
    }
    counts = grouped.agg(
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_reading"),
        *[F.count_if(f).alias(r) for r, f in flags.items()],
        F.count(F.lit(1)).alias("total_readings"),
    ).na.fill(0)
    return _rule_rows(counts, SENSOR_RULES, "total_readings")
