"""Streaming jobs over the sensor feed.

Each job streams the readings file of ``data_dir`` until everything
available is consumed (an available-now trigger), then returns the table it
maintains.  Output tables and checkpoints live in new folders under the
checkpoint root unless paths are given; passing the same paths again
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetwise.operators.features import spike_threshold
from fleetwise.session import scratch_path
from fleetwise.streaming import daily_summary, ingest, risk_scoring
from fleetwise.streaming.source import reading_stream


def sensor_stream_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         checkpoint_path: str | None = None) -> DataFrame:
    """Stream readings into a clean table: repeats dropped, NaN as null,
    exactly once across restarts."""
    root = scratch_path(spark, "sensor_stream_ingest")
    table = table_path or f"{root}/table"
    q = ingest.start_ingest(reading_stream(spark, data_dir), table, checkpoint_path or f"{root}/checkpoint")
    q.awaitTermination()
    return ingest.read_ingested(spark, table)


SENSOR_STREAM_INGEST_SQL = """
SELECT DISTINCT sensor_record_id, aircraft_id, reading_date,
       CASE WHEN isnan(flight_hours_at_reading) THEN NULL ELSE flight_hours_at_reading END AS flight_hours_at_reading,
       CASE WHEN isnan(egt_celsius) THEN NULL ELSE egt_celsius END AS egt_celsius,
       CASE WHEN isnan(oil_pressure_psi) THEN NULL ELSE oil_pressure_psi END AS oil_pressure_psi,
       CASE WHEN isnan(vibration_ips) THEN NULL ELSE vibration_ips END AS vibration_ips,
       CASE WHEN isnan(fuel_flow_kgh) THEN NULL ELSE fuel_flow_kgh END AS fuel_flow_kgh,
       CASE WHEN isnan(bleed_air_temp_c) THEN NULL ELSE bleed_air_temp_c END AS bleed_air_temp_c,
       anomaly_flag, received_at
FROM sensor_flight_data
"""


def streaming_daily_sensor_summary(spark: SparkSession, data_dir: str, root: str | None = None,
                                   checkpoint_path: str | None = None, flush_at_end: bool | None = None) -> DataFrame:
    """Per aircraft and reading day, summaries of readings that arrived by
    the third day; each day is appended once final.  Days still open at the
    feed's end are flushed if ``flush_at_end``, by default only for a table
    that no later run goes on with (no ``root`` given)."""
    base = scratch_path(spark, "streaming_daily_sensor_summary")
    table_root = root or f"{base}/table"
    q = daily_summary.start_daily_summary(reading_stream(spark, data_dir), table_root,
                                          checkpoint_path or f"{base}/checkpoint")
    q.awaitTermination()
    if root is None if flush_at_end is None else flush_at_end:
        daily_summary.flush_open_days(spark, table_root)
    return daily_summary.read_summaries(spark, table_root)


STREAMING_DAILY_SENSOR_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_flight_data),
r AS (SELECT aircraft_id, reading_date,
             CASE WHEN isnan(egt_celsius) THEN NULL ELSE egt_celsius END AS egt,
             CASE WHEN isnan(vibration_ips) THEN NULL ELSE vibration_ips END AS vib,
             CASE WHEN isnan(oil_pressure_psi) THEN NULL ELSE oil_pressure_psi END AS oil, anomaly_flag
      FROM d WHERE received_at <= ((reading_date + 3)::TIMESTAMP AT TIME ZONE 'UTC'))
SELECT aircraft_id, reading_date, count(*)::BIGINT AS readings, avg(egt) AS avg_egt, max(vib) AS max_vibration,
       avg(oil) AS avg_oil_pressure, sum(anomaly_flag)::BIGINT AS anomalies
FROM r GROUP BY aircraft_id, reading_date
"""


def streaming_risk_scoring(spark: SparkSession, data_dir: str, root: str | None = None,
                           checkpoint_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score readings as they arrive with the trained weighted classifier
    (saved, then loaded for the run) and keep each aircraft's risk current;
    the vibration spike threshold comes from the training readings."""
    from fleetwise.plans import model as model_jobs

    base = scratch_path(spark, "streaming_risk_scoring")
    path = model_jobs.save_weighted_model(spark, data_dir, model_path or f"{base}/model")
    trained = PipelineModel.load(path)
    train = model_jobs.split_features(spark, data_dir).filter(~F.col("is_test"))
    threshold = spike_threshold(train).first()["_spike_thr"]
    table_root = root or f"{base}/state"
    q = risk_scoring.start_risk_scoring(reading_stream(spark, data_dir), trained, float(threshold), table_root,
                                        checkpoint_path or f"{base}/checkpoint")
    q.awaitTermination()
    return risk_scoring.current_risk(spark, table_root)
