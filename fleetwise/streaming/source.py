"""The sensor feed as a stream of Parquet files, and the folders that streaming jobs keep per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators.cleaning import readings_with_nulls
from fleetwise.schemas import SENSOR_FLIGHT_DATA_RAW

READINGS_FILE = "sensor_flight_data.parquet"
# So a backlog is worked off in steps instead of one huge batch.
FILES_PER_BATCH = 1000


def reading_stream(spark: SparkSession, folder: str, pattern: str = READINGS_FILE,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Readings arriving as Parquet files in ``folder``, with NaN measures as
    null.  ``pattern`` matches the files, or folders of part files."""
    reader = spark.readStream.schema(SENSOR_FLIGHT_DATA_RAW).option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(c in pattern for c in "*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"  # only a glob may name a file and a folder alike
    return readings_with_nulls(reader.parquet(f"{folder.rstrip('/')}/{pattern}"))


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished(spark: SparkSession, path: str) -> bool:
    """Whether the write of a table has ended: Spark then leaves a marker in its folder."""
    files, marker = _hadoop_path(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


class OwnFolders:
    """The folders that one run of a streaming job makes per batch, so that it can remove them once they are out of use.

    Folders that were there before the run stay, whoever made them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: dict[int, list[str]] = {}

    def note(self, batch_id: int, paths: list[str]) -> None:
        """Call before the batch writes to ``paths``."""
        new = []
        for path in paths:
            files, folder = _hadoop_path(self.spark, path)
            if not files.exists(folder):
                new.append(path)
        self.made.setdefault(batch_id, new)

    def remove_before(self, batch_id: int) -> None:
        for old in [b for b in self.made if b < batch_id]:
            for path in self.made.pop(old):
                files, folder = _hadoop_path(self.spark, path)
                files.delete(folder, True)


def numbered_folders(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers N of the folders ``key=N`` under a path, which need not exist."""
    files, base = _hadoop_path(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(base)] if files.exists(base) else []
    return [int(name.split("=", 1)[1]) for name in names if name.startswith(f"{key}=")]
