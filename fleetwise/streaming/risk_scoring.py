"""Score the sensor feed as it arrives and keep per-aircraft risk current.

A fixed, already trained classifier scores each micro-batch.  Features need
each aircraft's previous readings, so the job keeps, per aircraft, the last
``n - 1`` readings received so far (in reading order) as state.  Per batch:

1. Readings that no earlier batch had are stored; late ones count too.
2. Their rolling features are computed together with the stored last readings,
   by aircraft and day, so that an aircraft with very many readings spreads
   over many tasks.
3. The model scores the new readings; per-aircraft partial sums of risk
   score and labels are merged into the running totals.
4. Updated last readings and totals are written as ``tails/batch=N`` and
   ``totals/batch=N``, computed only from state of batch N-1.

Replaying batch N after a stop rewrites the same folders, so a restart from
the checkpoint neither loses nor double-counts a reading.  State older than the
batch before last is removed, if the same run wrote it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwise.functions.bands import risk_band
from fleetwise.operators.features import release, sensor_features
from fleetwise.operators.model import predict_anomaly
from fleetwise.operators.risk import risk_score
from fleetwise.streaming.ingest import store_new
from fleetwise.streaming.source import OwnFolders, finished, numbered_folders

TAIL_SCHEMA = ("aircraft_id string, reading_date date, sensor_record_id string, egt_celsius double, "
               "vibration_ips double, oil_pressure_psi double")
TOTALS_SCHEMA = ("aircraft_id string, score_sum decimal(30,2), score_n bigint, score_max double, "
                 "anomalies bigint")
TAIL_COLUMNS = ["aircraft_id", "reading_date", "sensor_record_id", "egt_celsius", "vibration_ips",
                "oil_pressure_psi"]


def _state(spark: SparkSession, root: str, kind: str, batch_id: int, schema: str) -> DataFrame:
    path = f"{root}/{kind}/batch={batch_id - 1}"
    if finished(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def next_tails(new: DataFrame, tails: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n - 1`` readings of every aircraft after this batch."""
    combined = new.select(*TAIL_COLUMNS).unionByName(tails.select(*TAIL_COLUMNS))
    w = Window.partitionBy("aircraft_id").orderBy(F.desc("reading_date"), F.desc("sensor_record_id"))
    return combined.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") < n).drop("_r")


def merge_totals(totals: DataFrame, scored: DataFrame) -> DataFrame:
    partial = scored.groupBy("aircraft_id").agg(
        F.sum(F.col("risk_score").cast("decimal(20,2)")).alias("score_sum"),
        F.count("risk_score").alias("score_n"), F.max("risk_score").alias("score_max"),
        F.coalesce(F.sum("anomaly_flag"), F.lit(0)).alias("anomalies"))
    return (totals.unionByName(partial.select(
                "aircraft_id", F.col("score_sum").cast("decimal(30,2)"), "score_n", "score_max",
                F.col("anomalies").cast("bigint")))
            .groupBy("aircraft_id")
            .agg(F.sum("score_sum").cast("decimal(30,2)").alias("score_sum"),
                 F.sum("score_n").cast("bigint").alias("score_n"),
                 F.max("score_max").alias("score_max"),
                 F.sum("anomalies").cast("bigint").alias("anomalies")))


def apply_batch(batch: DataFrame, batch_id: int, root: str, model: PipelineModel, spike_threshold: float,
                n: int = 5) -> None:
    spark = batch.sparkSession
    new = store_new(batch, batch_id, f"{root}/readings").filter(F.col("aircraft_id").isNotNull())
    tails = _state(spark, root, "tails", batch_id, TAIL_SCHEMA)
    totals = _state(spark, root, "totals", batch_id, TOTALS_SCHEMA)
    threshold = spark.createDataFrame([(spike_threshold,)], "_spike_thr double")
    together = new.select(*TAIL_COLUMNS, "anomaly_flag").unionByName(tails, allowMissingColumns=True)
    features = sensor_features(together, n, spike_threshold_df=threshold)
    unscored = features.join(tails.select("sensor_record_id"), "sensor_record_id", "left_anti")
    scored = predict_anomaly(model, unscored).withColumn("risk_score", risk_score(F.col("probability")))
    merge_totals(totals, scored).write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")
    next_tails(new, tails, n).write.mode("overwrite").parquet(f"{root}/tails/batch={batch_id}")
    release(features)


def start_risk_scoring(stream: DataFrame, model: PipelineModel, spike_threshold: float, root: str,
                       checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    states = OwnFolders(stream.sparkSession)

    def score(batch: DataFrame, batch_id: int) -> None:
        states.note(batch_id, [f"{root}/{kind}/batch={batch_id}" for kind in ("tails", "totals")])
        apply_batch(batch, batch_id, root, model, spike_threshold)
        states.remove_before(batch_id - 1)  # a batch that runs again needs the state before it

    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_risk(spark: SparkSession, root: str) -> DataFrame:
    """The per-aircraft risk summary after the latest batch whose totals are complete."""
    batches = sorted(numbered_folders(spark, f"{root}/totals", "batch"), reverse=True)
    last = next((b for b in batches if finished(spark, f"{root}/totals/batch={b}")), -1)
    totals = _state(spark, root, "totals", last + 1, TOTALS_SCHEMA)
    avg = F.try_divide(F.col("score_sum").cast("double"), F.col("score_n").cast("double"))
    return totals.select("aircraft_id", avg.alias("avg_risk_score"), F.col("score_max").alias("max_risk_score"),
                         F.col("anomalies").alias("total_anomalies"), risk_band(avg).alias("risk_category"))
