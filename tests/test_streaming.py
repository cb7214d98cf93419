"""Streaming jobs: restarts from a checkpoint neither lose nor double rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, run_spark, run_sql, sf_dir
from fleetwise.operators.cleaning import readings_with_nulls
from fleetwise.plans import streaming
from fleetwise.sources.tables import read_table
from fleetwise.streaming import daily_summary, ingest
from fleetwise.streaming.source import reading_stream

PARTS = 6


def arrival_files(spark, data_dir: str, extra_repeats: bool = False) -> str:
    """The readings split into files in arrival order, as a feed delivers
    them; optionally a slice of rows is delivered a second time."""
    folder = tempfile.mkdtemp(prefix="fleetwise-feed-")
    raw = read_table(spark, data_dir, "sensor_flight_data")
    ordered = raw.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("received_at", "sensor_record_id")))
    for i in range(1, PARTS + 1):
        part = ordered.filter(F.col("_part") == i).drop("_part")
        part.coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, f"part-{i:03d}.sensor.parquet"))
    if extra_repeats:
        again = ordered.filter(F.col("_part") == 3).drop("_part").limit(50)
        again.coalesce(1).write.parquet(os.path.join(folder, "tmpx"))
        src = [f for f in os.listdir(os.path.join(folder, "tmpx")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, "tmpx", src), os.path.join(folder, f"part-{PARTS + 1:03d}.sensor.parquet"))
    return folder


def stop_after_batches(q, batches: int) -> None:
    """Let a running query finish ``batches`` non-empty micro-batches, then
    stop it, as an operator or a lost driver would."""
    while q.isActive and len([p for p in q.recentProgress if p["numInputRows"] > 0]) < batches:
        q.awaitTermination(1)
    q.stop()


def test_ingest_survives_restarts(spark):
    data = sf_dir("sf0.001")
    feed = arrival_files(spark, data, extra_repeats=True)
    root = tempfile.mkdtemp(prefix="fleetwise-ingest-")
    table, ckpt = f"{root}/table", f"{root}/ckpt"
    for limit in (2, 4, None):
        stream = reading_stream(spark, feed, "*.sensor.parquet", max_files_per_trigger=1)
        q = ingest.start_ingest(stream, table, ckpt, available_now=limit is None, processing_time="1 second")
        if limit is None:
            q.awaitTermination()
        else:
            stop_after_batches(q, limit // 2)
    out = ingest.read_ingested(spark, table)
    expected = read_table(spark, data, "sensor_flight_data").dropDuplicates(["sensor_record_id"])
    assert out.count() == expected.count()
    assert out.select("sensor_record_id").distinct().count() == out.count()
    assert out.select("sensor_record_id").exceptAll(expected.select("sensor_record_id")).count() == 0


def test_daily_summary_restart_matches_single_run(spark):
    data = sf_dir("sf0.001")
    feed = arrival_files(spark, data)
    single = tempfile.mkdtemp(prefix="fleetwise-daily-")
    q = daily_summary.start_daily_summary(reading_stream(spark, feed, "*.sensor.parquet", 1),
                                          f"{single}/t", f"{single}/c")
    q.awaitTermination()
    daily_summary.flush_open_days(spark, f"{single}/t")
    expected = daily_summary.read_summaries(spark, f"{single}/t")

    steps = tempfile.mkdtemp(prefix="fleetwise-daily-")
    for stop_after in (2, None):
        q = daily_summary.start_daily_summary(reading_stream(spark, feed, "*.sensor.parquet", 1),
                                              f"{steps}/t", f"{steps}/c", available_now=stop_after is None)
        if stop_after is None:
            q.awaitTermination()
        else:
            stop_after_batches(q, stop_after)
    daily_summary.flush_open_days(spark, f"{steps}/t")
    got = daily_summary.read_summaries(spark, f"{steps}/t")
    assert got.count() == expected.count()
    assert got.select("aircraft_id", "reading_date").distinct().count() == got.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Every finished day agrees with a batch computation over on-time readings.
    raw = read_table(spark, data, "sensor_flight_data").dropDuplicates(["sensor_record_id"])
    due = (F.unix_date("reading_date").cast("bigint") + 3) * 86_400_000
    batch = (raw.filter(F.unix_millis("received_at") <= due)
             .groupBy("aircraft_id", "reading_date").agg(F.count(F.lit(1)).alias("readings")))
    assert got.select("aircraft_id", "reading_date", "readings").exceptAll(batch).count() == 0


def test_ingest_loses_nothing_whatever_the_file_order(spark, tmp_path):
    readings = spark.read.parquet(f"{sf_dir('sf0.001')}/sensor_flight_data.parquet")
    days = readings.select(F.to_date("received_at").alias("d")).distinct().orderBy(F.desc("d")).limit(400).collect()
    cuts = [days[len(days) // 3].d, days[2 * len(days) // 3].d]
    folder = f"{tmp_path}/feed/sensor_flight_data.parquet"
    day = F.to_date("received_at")
    parts = [readings.where(day >= cuts[0]), readings.where((day < cuts[0]) & (day >= cuts[1])), readings.where(day < cuts[1]), readings.limit(50)]
    for part in parts:  # newest readings first, then some of them again; the job restarts for each
        part.coalesce(2).write.mode("append").parquet(folder)
        got = streaming.sensor_stream_ingest(spark, f"{tmp_path}/feed", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    expected = readings_with_nulls(readings).distinct().select(got.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def newest_first(spark, data_dir: str, folder: str):
    """Add the readings to a feed's folder in three steps, the latest arrivals first."""
    readings = spark.read.parquet(f"{data_dir}/sensor_flight_data.parquet")
    for low, high in (("2024-03-01", "2100-01-01"), ("2023-01-01", "2024-03-01"), ("1970-01-01", "2023-01-01")):
        part = readings.where((F.col("received_at") >= low) & (F.col("received_at") < high))
        part.coalesce(2).write.mode("append").parquet(f"{folder}/sensor_flight_data.parquet")
        yield


def test_daily_summaries_are_complete_whatever_the_file_order(spark, tmp_path):
    data = sf_dir("sf0.001")
    for _ in newest_first(spark, data, f"{tmp_path}/feed"):  # the job restarts for each step
        got = streaming.streaming_daily_sensor_summary(spark, f"{tmp_path}/feed", f"{tmp_path}/table", f"{tmp_path}/checkpoint", flush_at_end=True)
    assert_same_rows(run_spark(got), run_sql(data, streaming.STREAMING_DAILY_SENSOR_SUMMARY_SQL))
