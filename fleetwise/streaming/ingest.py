"""Ingest the sensor feed into a clean readings table.

Each micro-batch is written to a folder of its own and holds only readings
that earlier batches haven't stored.  A repeat is an exact copy and shares the
arrival time, so only stored readings from the batch's own span of arrival
times are compared; the files' statistics skip the others.  A batch that runs
again after a stop replaces its folder.  So nothing is lost or doubled, in
whatever order files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwise.schemas import SENSOR_COLUMNS, SENSOR_FLIGHT_DATA_RAW

_KEY = ["sensor_record_id", "received_at"]


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    schema = f"{SENSOR_FLIGHT_DATA_RAW.toDDL()}, batch long"
    return spark.read.schema(schema).parquet(table_path)


def store_new(batch: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """Store the readings of a micro-batch that earlier ones haven't, and return them as stored."""
    rows = batch.select(*SENSOR_COLUMNS).dropDuplicates(_KEY)
    if batch_id:
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        earlier = _stored(batch.sparkSession, table_path).where((F.col("batch") < batch_id) & F.col("received_at").between(first, last))
        rows = rows.join(earlier.select(*_KEY), _KEY, "left_anti")
    path = f"{table_path}/batch={batch_id}"
    rows.select(*SENSOR_COLUMNS).write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(SENSOR_FLIGHT_DATA_RAW).parquet(path)


def start_ingest(stream: DataFrame, table_path: str, checkpoint_path: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start adding distinct readings of ``stream`` to ``table_path``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_new(batch, batch_id, table_path)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The readings stored so far."""
    return _stored(spark, table_path).select(*SENSOR_COLUMNS)
