"""Failure forecasts: which engines are likely to show an anomaly in the next two weeks, and what inspecting them would bring."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import forecast as ops
from fleetwise.operators import model
from fleetwise.operators.evaluation import roc_auc
from fleetwise.operators.features import LABEL, sensor_features, spike_threshold
from fleetwise.operators.maintenance import anomaly_days_ahead
from fleetwise.plans import common
from fleetwise.plans.model import input_state
from fleetwise.plans.sensors import write_feature_table
from fleetwise.session import checkpoint_root, scratch_path

ROUNDS = 40

_FORECASTS: dict[tuple, tuple[str, PipelineModel | None]] = {}


def write_labelled_features(spark: SparkSession, data_dir: str, start: dt.date, path: str) -> DataFrame:
    """Engine features with a label of the days ahead in place of the reading's own, written once.

    The spike threshold is that of the training readings, so the test period
    leaves no trace in what the model learns from.
    """
    readings = common.raw(spark, data_dir, "sensor_flight_data")
    threshold = spike_threshold(common.readings(spark, data_dir).where(ops.before_test(start)))
    table = write_feature_table(sensor_features(readings, spike_threshold_df=threshold), scratch_path(spark, "forecast_features"))
    ahead = anomaly_days_ahead(table).withColumnRenamed("anomaly_ahead", LABEL)
    table.drop(LABEL).join(ahead, ["aircraft_id", "reading_date"], "left").write.parquet(path)
    return spark.read.parquet(path)


def fitted_forecast(spark: SparkSession, data_dir: str, start: dt.date) -> tuple[DataFrame, PipelineModel | None]:
    """The labelled features and the model fitted on the readings before the test period.

    The same input files give the same model within one application.  There is
    no model if no reading before the period has a label.
    """
    checkpoint_root(spark)  # boosting checkpoints need the shared folder
    key = (spark.sparkContext.applicationId, data_dir, input_state(common.raw(spark, data_dir, "sensor_flight_data")))
    if key not in _FORECASTS:
        path = scratch_path(spark, "forecast_labels")
        features = write_labelled_features(spark, data_dir, start, path)
        train = features.where(ops.before_test(start) & F.col(LABEL).isNotNull())
        fitted = None if train.isEmpty() else model.fit_anomaly_model(train, ROUNDS, weighted=False)
        _FORECASTS[key] = path, fitted
    path, fitted = _FORECASTS[key]
    return spark.read.parquet(path), fitted


def _scored(fitted: PipelineModel | None, features: DataFrame) -> DataFrame:
    return features.withColumn("probability", F.lit(None).cast("double")) if fitted is None else model.predict_anomaly(fitted, features)


def engine_failure_forecast(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Rank aircraft by the risk of an engine anomaly in the 14 days after their latest reading.

    The model learns from readings whose 14 days end before the last fifth of
    the period.  Its ROC AUC on the readings of that last fifth goes to
    ``report_path``, by default a new folder.
    """
    period = ops.test_period(common.raw(spark, data_dir, "sensor_flight_data"))
    if period is None:
        return spark.createDataFrame([], "aircraft_id string, last_reading_date date, failure_probability double, risk_rank long")
    features, fitted = fitted_forecast(spark, data_dir, period[0])
    tested = features.where((F.col("reading_date") >= F.lit(period[0])) & F.col(LABEL).isNotNull())
    roc_auc(_scored(fitted, tested), "probability", LABEL).write.parquet(report_path or scratch_path(spark, "forecast_quality"))
    # Scoring costs far more than finding the latest readings, so only those are scored.
    latest = write_feature_table(ops.latest_readings(features), scratch_path(spark, "latest_readings"))
    return ops.rank_aircraft(_scored(fitted, latest))


def predictive_maintenance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What inspecting on the forecast's warnings would have cost and saved in the last fifth of the period, per threshold."""
    wo = common.work_orders(spark, data_dir)
    readings = common.readings(spark, data_dir)
    start, last = ops.test_period(readings) or (dt.date.min, dt.date.min)
    if start == dt.date.min:
        none = spark.createDataFrame([], "threshold_pct int, aircraft_id string, inspected date")
        return ops.price_inspections(none, wo, start, last)
    features, fitted = fitted_forecast(spark, data_dir, start)
    tested = _scored(fitted, features.where(F.col("reading_date") >= F.lit(start))).select("sensor_record_id", "probability")
    arrived = readings.select("sensor_record_id", "aircraft_id", "reading_date", "received_at").join(tested, "sensor_record_id")
    return ops.price_inspections(ops.inspections(arrived, start, last), wo, start, last)
