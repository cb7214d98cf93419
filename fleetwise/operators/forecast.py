"""Forecast engine anomalies from past readings, and price what acting on the forecast would have brought."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.operators.history import utc_date
from fleetwise.operators.maintenance import AOG_DAY_COST, DAYS_AHEAD
from fleetwise.operators.risk import rank_descending
from fleetwise.operators.views import is_aog

INSPECTION_COST = Decimal("500000.00")
THRESHOLDS_PCT = tuple(range(10, 100, 10))


def test_period(readings: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The first and last day of the last fifth of the readings' period; None without readings."""
    first, last = readings.agg(F.min("reading_date"), F.max("reading_date")).first()
    return None if first is None else (last - dt.timedelta(days=(last - first).days // 5), last)


def before_test(start: dt.date, days: int = DAYS_AHEAD):
    """Whether the days that a reading's label looks ahead to end before the test period starts."""
    return F.date_add("reading_date", days) < F.lit(start)


def latest_readings(readings: DataFrame) -> DataFrame:
    """The latest reading of each aircraft, by ``reading_date`` and then ``sensor_record_id``."""
    row, place = F.struct(*readings.columns), F.struct("reading_date", "sensor_record_id")
    return readings.groupBy("aircraft_id").agg(F.max_by(row, place).alias("last")).select("last.*")


def rank_aircraft(scored: DataFrame) -> DataFrame:
    """Each aircraft judged by its latest reading, the likeliest to show an anomaly first."""
    latest = scored.groupBy("aircraft_id").agg(F.max(F.struct("reading_date", "sensor_record_id", "probability")).alias("last"))
    judged = latest.select("aircraft_id", F.col("last.reading_date").alias("last_reading_date"), F.col("last.probability").alias("failure_probability"))
    return rank_descending(judged, "failure_probability", "aircraft_id", 0.0, 1.0).select(
        "aircraft_id", "last_reading_date", "failure_probability", F.col("rank_position").cast("long").alias("risk_rank"))


def inspections(scored: DataFrame, start: dt.date, last: dt.date, thresholds: Sequence[int] = THRESHOLDS_PCT, days: int = DAYS_AHEAD) -> DataFrame:
    """The days on which each aircraft is inspected, per warning threshold.

    A reading warns on the day it arrives.  An aircraft inspected less than
    ``days`` before isn't inspected again.  Warnings are reduced to one per
    aircraft and day first, so a list never exceeds the period's days.
    """
    warned = (scored.withColumn("day", utc_date("received_at")).where(F.col("reading_date").between(start, last) & F.col("day").between(start, last))
              .groupBy("aircraft_id", "day").agg(F.max("probability").alias("probability"))
              .withColumn("threshold_pct", F.explode(F.array(*map(F.lit, thresholds)))).where(F.col("probability") * 100 >= F.col("threshold_pct")))
    by_aircraft = warned.groupBy("aircraft_id", "threshold_pct").agg(F.array_sort(F.collect_list("day")).alias("warnings"))
    spaced = F.aggregate("warnings", F.array().cast("array<date>"), lambda taken, day: F.when(
        (F.size(taken) == 0) | (F.date_diff(day, F.try_element_at(taken, F.lit(-1))) >= days), F.concat(taken, F.array(day))).otherwise(taken))
    return by_aircraft.select("threshold_pct", "aircraft_id", F.explode(spaced).alias("inspected"))


def price_inspections(inspected: DataFrame, wo: DataFrame, start: dt.date, last: dt.date, thresholds: Sequence[int] = THRESHOLDS_PCT,
                      days: int = DAYS_AHEAD, inspection_cost: Decimal = INSPECTION_COST, day_cost: Decimal = AOG_DAY_COST) -> DataFrame:
    """Per threshold, the cost of the inspections against the AOG days they avoid: those of events up to ``days`` later."""
    events = (wo.where(is_aog() & F.col("open_date").between(start, last))
              .groupBy("aircraft_id", "open_date").agg(F.count("*").alias("events"), F.coalesce(F.sum("actual_duration_days"), F.lit(0)).alias("days")))
    # Inspections are at least ``days`` apart, so no event is avoided twice.
    covered = inspected.select("threshold_pct", "aircraft_id", F.explode(F.sequence(F.date_add("inspected", 1), F.date_add("inspected", days))).alias("open_date"))
    avoided = covered.join(events, ["aircraft_id", "open_date"]).groupBy("threshold_pct").agg(
        F.sum("events").alias("avoided_events"), F.sum("days").alias("avoided_days"))
    every = wo.sparkSession.createDataFrame([(t,) for t in thresholds], "threshold_pct int")
    total = events.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("aog_events"), F.coalesce(F.sum("days"), F.lit(0)).alias("aog_days"))
    counts = (every.join(inspected.groupBy("threshold_pct").agg(F.count("*").alias("inspections")), "threshold_pct", "left")
              .join(avoided, "threshold_pct", "left").na.fill(0).crossJoin(F.broadcast(total)))

    def money(n: str, price: Decimal):
        return (F.col(n).cast("decimal(12,0)") * F.lit(price).cast("decimal(12,2)")).cast("decimal(25,2)")

    net = (F.col("avoided_cost") - F.col("inspection_cost")).cast("decimal(25,2)")
    return (counts.withColumn("inspection_cost", money("inspections", inspection_cost)).withColumn("avoided_cost", money("avoided_days", day_cost))
            .withColumn("net_benefit", net)
            .withColumn("roi_pct", F.try_divide(F.lit(100.0) * F.col("net_benefit").cast("double"), F.col("inspection_cost").cast("double")))
            .select("threshold_pct", "inspections", "aog_events", "aog_days", "avoided_events", "avoided_days", "inspection_cost", "avoided_cost",
                    "net_benefit", "roi_pct"))
