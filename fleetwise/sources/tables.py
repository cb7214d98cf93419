"""Read the maintenance tables from a folder of Parquet files.

Each table is one Parquet dataset named after the table.  Readers pass the
declared schema so that no footer inference is needed and a drifted file
fails loudly; Catalyst then prunes columns and pushes filters into the scan.

In place of a folder, ``catalog:<database>`` names a database whose clean
tables were stored by ``plans.reporting.build_reporting_layer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


CATALOG = "catalog:"


def is_clean_layer(data_dir: str) -> bool:
    """Whether the tables come from a database that holds them clean and without repeats."""
    return data_dir.startswith(CATALOG)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name from ``data_dir``."""
    if is_clean_layer(data_dir):
        return spark.table(f"`{data_dir.removeprefix(CATALOG)}`.`{name}`")
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))

