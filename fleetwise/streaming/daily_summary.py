"""Daily per-aircraft summaries of the sensor feed, each final once due.

A reading counts for its day only if it arrives by 00:00 UTC of the third
day after its reading date (the day's deadline).  Each micro-batch N runs
JVM-side in ``foreachBatch``:

1. Readings that no earlier batch had are stored under ``readings/batch=N``;
   the steps below read them from there.
2. Those on time are reduced to partial sums per aircraft and day under
   ``pending/deadline_week=W/batch=N``.
3. The arrival clock, the latest ``received_at`` of any reading so far, is
   written under ``clock/batch=N``.
4. Days whose deadline (plus the allowed disorder) the clock passed during the
   batch are merged from their partial sums and written under ``out/batch=N``.

Files may come in any order.  If a day gets on-time readings after it was
written, it is written again and readers take the later version; a feed in
order of arrival never does that.

Batch N reads only state of batches <= N and overwrites only folders named
after its own number, so replaying a batch after a stop rewrites the same
files.  Days still open when the input ends can be flushed explicitly once
the feed is known to be complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwise.streaming.ingest import store_new
from fleetwise.streaming.source import finished, numbered_folders

OUTPUT_SCHEMA = ("aircraft_id string, reading_date date, readings bigint, avg_egt double, "
                 "max_vibration double, avg_oil_pressure double, anomalies bigint")
OUTPUT_COLUMNS = ["aircraft_id", "reading_date", "readings", "avg_egt", "max_vibration", "avg_oil_pressure",
                  "anomalies"]
DAY_US = 86_400_000_000
WEEK_US = 7 * DAY_US
DISORDER = "1 hour"
# Flushed days stand below every batch, so a later batch's version replaces them.
FLUSH_BATCH = -1


def deadline_us(reading_date: Column, days: int = 3) -> Column:
    """Epoch microseconds of 00:00 UTC, ``days`` days after the reading date."""
    return (F.unix_date(reading_date).cast("bigint") + F.lit(days)) * F.lit(DAY_US)


def _disorder_us(spark: SparkSession, delay: str) -> int:
    return spark.sql(f"SELECT unix_micros(TIMESTAMP'2000-01-01' + INTERVAL {delay}) - unix_micros(TIMESTAMP'2000-01-01')").first()[0]


def _partials(on_time: DataFrame) -> DataFrame:
    return on_time.groupBy("aircraft_id", "reading_date", "_deadline").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("egt_celsius").alias("egt_sum"), F.count("egt_celsius").alias("egt_n"),
        F.max("vibration_ips").alias("vib_max"),
        F.sum("oil_pressure_psi").alias("oil_sum"), F.count("oil_pressure_psi").alias("oil_n"),
        F.sum("anomaly_flag").alias("anomalies"),
    ).withColumn("deadline_week", F.expr(f"_deadline div {WEEK_US}"))


def _finish(merged: DataFrame) -> DataFrame:
    return merged.select(
        "aircraft_id", "reading_date", F.col("readings").cast("bigint"),
        F.try_divide(F.col("egt_sum"), F.col("egt_n").cast("double")).alias("avg_egt"),
        "max_vibration",
        F.try_divide(F.col("oil_sum"), F.col("oil_n").cast("double")).alias("avg_oil_pressure"),
        F.col("anomalies").cast("bigint"))


def _pending_days(spark: SparkSession, root: str, first_us: int | None, last_us: int | None) -> DataFrame | None:
    """Merged partial sums of the days due between two times, reading only the weeks concerned."""
    weeks = [w for w in numbered_folders(spark, f"{root}/pending", "deadline_week")
             if (first_us is None or w >= first_us // WEEK_US) and (last_us is None or w <= last_us // WEEK_US)]
    if not weeks:
        return None
    pending = spark.read.option("basePath", f"{root}/pending").parquet(*[f"{root}/pending/deadline_week={w}" for w in weeks])
    if last_us is not None:
        pending = pending.where(F.col("_deadline") <= last_us)
    return pending.groupBy("aircraft_id", "reading_date", "_deadline").agg(
        F.sum("readings").alias("readings"), F.sum("egt_sum").alias("egt_sum"), F.sum("egt_n").alias("egt_n"),
        F.max("vib_max").alias("max_vibration"), F.sum("oil_sum").alias("oil_sum"),
        F.sum("oil_n").alias("oil_n"), F.sum("anomalies").alias("anomalies"), F.max("batch").alias("last_batch"))


def _clock(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Arrival clock after ``batch_id``: the latest arrival seen so far."""
    path = f"{root}/clock/batch={batch_id}"
    return spark.read.schema("clock bigint").parquet(path).first()["clock"] if finished(spark, path) else None


def apply_batch(batch: DataFrame, batch_id: int, root: str, disorder_us: int, due_after_days: int = 3) -> None:
    """Fold one micro-batch into the pending partial sums and write the days
    that became final (see module notes)."""
    spark = batch.sparkSession
    new = store_new(batch, batch_id, f"{root}/readings").withColumn("_deadline", deadline_us(F.col("reading_date"), due_after_days))
    arrived = F.unix_micros("received_at")
    on_time = arrived <= F.col("_deadline")
    (_partials(new.where(on_time)).withColumn("batch", F.lit(batch_id))
     .repartition("deadline_week", "aircraft_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("deadline_week", "batch").parquet(f"{root}/pending"))
    seen, first_due = new.agg(F.max(arrived), F.min(F.when(on_time, F.col("_deadline")))).first()
    before = _clock(spark, root, batch_id - 1)
    now = max((c for c in (before, seen) if c is not None), default=None)
    spark.createDataFrame([(now,)], "clock bigint").coalesce(1).write.mode("overwrite").parquet(f"{root}/clock/batch={batch_id}")
    if now is None:
        return
    closed = None if before is None else before - disorder_us
    days = _pending_days(spark, root, None if closed is None else min(closed, first_due or closed), now - disorder_us)
    if days is None:
        return
    if closed is not None:  # days that became due, and closed ones that this batch adds to
        days = days.where((F.col("_deadline") > closed) | (F.col("last_batch") == batch_id))
    _finish(days).write.mode("overwrite").parquet(f"{root}/out/batch={batch_id}")


def flush_open_days(spark: SparkSession, root: str, allowed_disorder: str = DISORDER) -> None:
    """Write the days still open; call only once the feed is complete."""
    batches = [b for b in numbered_folders(spark, f"{root}/clock", "batch") if finished(spark, f"{root}/clock/batch={b}")]
    now = _clock(spark, root, max(batches)) if batches else None
    if now is None:
        return
    closed = now - _disorder_us(spark, allowed_disorder)
    days = _pending_days(spark, root, closed, None)
    if days is not None:
        _finish(days.where(F.col("_deadline") > closed)).write.mode("overwrite").parquet(f"{root}/out/batch={FLUSH_BATCH}")


def start_daily_summary(stream: DataFrame, root: str, checkpoint_path: str, due_after_days: int = 3,
                        allowed_disorder: str = DISORDER, available_now: bool = True,
                        processing_time: str = "1 second") -> StreamingQuery:
    """Maintain the finished-day table under ``root/out``."""
    disorder_us = _disorder_us(stream.sparkSession, allowed_disorder)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, root, disorder_us, due_after_days))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """All finished days written so far, each in its latest version."""
    if not numbered_folders(spark, f"{root}/out", "batch"):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    written = spark.read.schema(f"{OUTPUT_SCHEMA}, batch bigint").parquet(f"{root}/out")
    latest = written.groupBy("aircraft_id", "reading_date").agg(F.max_by(F.struct(*OUTPUT_COLUMNS[2:]), "batch").alias("day"))
    return latest.select("aircraft_id", "reading_date", "day.*")
