"""What happened when: states before a job, loads per day, series of defects and times between events.

Jobs and readings are first reduced to one row per aircraft and calendar day.
So the windows per aircraft hold at most a row a day, however many jobs or
readings a busy aircraft has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.operators.views import is_aog

STATE = ("sensor_record_id", "reading_date", "egt_celsius", "oil_pressure_psi", "vibration_ips", "anomaly_flag")
CHECK_INTERVAL_MONTHS = 24
SERIES_GAP_DAYS = 30
C_CHECK = "Scheduled C-Check"


def utc_date(timestamp: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def engine_state_before_job(wo: DataFrame, readings: DataFrame) -> DataFrame:
    """Each work order beside the last reading that was known when it opened.

    A reading counts from the day after both its date and its arrival.  Jobs
    without an aircraft, an opening date or such a reading keep nulls.
    """
    known = F.date_add(F.greatest("reading_date", utc_date("received_at")), 1)
    state = F.struct("reading_date", "sensor_record_id", *(c for c in STATE if c not in ("reading_date", "sensor_record_id")))
    news = (readings.where("aircraft_id IS NOT NULL AND reading_date IS NOT NULL AND received_at IS NOT NULL")
            .groupBy("aircraft_id", known.alias("day")).agg(F.max(state).alias("state"), F.lit(False).alias("asked")))
    asked = (wo.where("aircraft_id IS NOT NULL AND open_date IS NOT NULL").select("aircraft_id", F.col("open_date").alias("day")).distinct()
             .select("aircraft_id", "day", F.lit(None).cast(news.schema["state"].dataType).alias("state"), F.lit(True).alias("asked")))
    so_far = Window.partitionBy("aircraft_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (news.unionByName(asked).withColumn("state", F.max("state").over(so_far)).where("asked")
              .select("aircraft_id", F.col("day").alias("open_date"), "state"))
    jobs = wo.select("work_order_id", "aircraft_id", "wo_type", "open_date")
    return jobs.join(latest, ["aircraft_id", "open_date"], "left").select(
        *jobs.columns, *(F.col(f"state.{c}").alias(c) for c in STATE),
        F.date_diff("open_date", "state.reading_date").alias("reading_age_days"))


def base_load_by_day(wo: DataFrame, aircraft: DataFrame, technicians: DataFrame) -> DataFrame:
    """Jobs, AOG jobs and aircraft in work per base and day, beside the base's active technicians.

    A sweep: each job adds to its base on its first day and takes away after
    its last, and running sums give the days in between.  An aircraft's
    overlapping jobs are first merged into one stay, so it counts once.
    """
    register = aircraft.select("aircraft_id", "mro_base")
    placed = (wo.where("open_date IS NOT NULL AND actual_duration_days > 0").join(register, "aircraft_id")
              .select("aircraft_id", "mro_base", F.col("open_date").alias("start"),
                      F.date_add("open_date", F.col("actual_duration_days")).alias("stop"), is_aog().cast("long").alias("aog")))
    by_start = placed.groupBy("aircraft_id", "mro_base", "start").agg(F.max("stop").alias("stop"))
    own = Window.partitionBy("aircraft_id").orderBy("start")
    before = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stays = (by_start.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
             .withColumn("stay", F.sum("new").over(own))
             .groupBy("aircraft_id", "mro_base", "stay").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))

    def changes(spans: DataFrame, jobs: Column, aog: Column, stay: Column) -> DataFrame:
        ends = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("stop").alias("day"), F.lit(-1).alias("sign")))
        return spans.select("mro_base", jobs.alias("jobs"), aog.alias("aog_jobs"), stay.alias("aircraft"), F.inline(ends)).select(
            "mro_base", "day", *((F.col(c) * F.col("sign")).alias(c) for c in ("jobs", "aog_jobs", "aircraft")))

    counted = changes(placed, F.lit(1), F.col("aog"), F.lit(0)).unionByName(changes(stays, F.lit(0), F.lit(0), F.lit(1)))
    counts = ("jobs", "aog_jobs", "aircraft")
    by_day = counted.groupBy("mro_base", "day").agg(*(F.sum(c).alias(c) for c in counts))
    base = Window.partitionBy("mro_base").orderBy("day")
    levels = by_day.select("mro_base", "day", F.lead("day").over(base).alias("until"), *(F.sum(c).over(base).cast("long").alias(c) for c in counts))
    days = levels.where("jobs > 0").select("mro_base", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), *counts)
    staff = technicians.where("is_active AND mro_base IS NOT NULL").groupBy("mro_base").agg(F.count("*").alias("active_technicians"))
    return days.join(staff, "mro_base", "left").select("mro_base", "day", *counts, F.coalesce("active_technicians", F.lit(0)).alias("active_technicians"))


def repeat_defects(wo: DataFrame, gap_days: int = SERIES_GAP_DAYS) -> DataFrame:
    """Series of jobs on one aircraft and ATA chapter, each at most ``gap_days`` after the one before."""
    cost = sum((F.coalesce(F.col(c), F.lit(0).cast("decimal(15,2)")) for c in ("labour_cost_inr", "parts_cost_inr", "overhead_cost_inr")), F.lit(0).cast("decimal(15,2)"))
    key = ["aircraft_id", "ata_chapter"]
    days = wo.where(" AND ".join(f"{c} IS NOT NULL" for c in (*key, "open_date", "defect_code"))).groupBy(*key, "open_date").agg(
        F.count("*").alias("jobs"), F.count_if(is_aog()).alias("aog"), F.sum(cost.cast("decimal(17,2)")).alias("cost"))
    own = Window.partitionBy(*key).orderBy("open_date")
    new = F.coalesce(F.date_diff("open_date", F.lag("open_date").over(own)) > gap_days, F.lit(True))
    series = days.withColumn("new", new.cast("int")).withColumn("series", F.sum("new").over(own)).groupBy(*key, "series").agg(
        F.min("open_date").alias("first_open_date"), F.max("open_date").alias("last_open_date"), F.sum("jobs").alias("job_count"),
        F.sum("aog").alias("aog_count"), F.sum("cost").cast("decimal(27,2)").alias("total_cost"))
    return series.where("job_count > 1").drop("series")


def time_to_next_aog(wo: DataFrame, aircraft: DataFrame) -> DataFrame:
    """How long aircraft stay free of a further AOG event after one, per aircraft type.

    The share still free is the product-limit estimate: aircraft without a
    further event count as free for as long as the data reaches.
    """
    end = wo.agg(F.max("open_date").alias("end"))  # one row
    events = wo.where(is_aog() & F.col("aircraft_id").isNotNull() & F.col("open_date").isNotNull()).select("aircraft_id", "open_date").distinct()
    following = F.lead("open_date").over(Window.partitionBy("aircraft_id").orderBy("open_date"))
    intervals = events.withColumn("next", following).crossJoin(F.broadcast(end)).select(
        "aircraft_id", F.date_diff(F.coalesce("next", "end"), "open_date").alias("days"), F.col("next").isNotNull().alias("finished"))
    by_length = (intervals.join(aircraft.select("aircraft_id", "aircraft_type"), "aircraft_id", "left").groupBy("aircraft_type", "days")
                 .agg(F.count("*").alias("intervals"), F.count_if("finished").alias("events")))
    own = Window.partitionBy("aircraft_type")
    at_risk = by_length.withColumn("at_risk", F.sum("intervals").over(own.orderBy(F.desc("days")))).where("events > 0")
    return at_risk.select("aircraft_type", "days", "at_risk", "events",
                          F.product(1 - F.col("events") / F.col("at_risk")).over(own.orderBy("days")).alias("free_share"))


def c_check_due_list(aircraft: DataFrame, wo: DataFrame, months: int = CHECK_INTERVAL_MONTHS) -> DataFrame:
    """When each aircraft's next C-check is due, from the register or a later closed C-check job."""
    done = (wo.where((F.col("wo_type") == C_CHECK) & (F.col("status") == "Closed") & F.col("aircraft_id").isNotNull())
            .groupBy("aircraft_id").agg(F.max("close_date").alias("job_date")))
    today = wo.agg(F.max("open_date").alias("today"))  # one row
    last = F.greatest("register_date", "job_date")  # skips nulls
    return (aircraft.select("aircraft_id", "airline", "mro_base", F.col("last_c_check_date").alias("register_date"))
            .join(done, "aircraft_id", "left").withColumn("last_check_date", last)
            .withColumn("due_date", F.add_months("last_check_date", months)).crossJoin(F.broadcast(today))
            .withColumn("overdue", F.when(F.col("due_date").isNotNull(), F.coalesce(F.col("due_date") < F.col("today"), F.lit(False))))
            .drop("today"))
