"""Catalog tables: load the raw exports into a database for SQL users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetwise.sources.csv import csv_scan_typed


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def save_tables(tables: Mapping[str, DataFrame], database: str, location: str | None = None,
                partition_by: Mapping[str, str] | None = None, bucket_by: Mapping[str, tuple[int, str]] | None = None) -> None:
    """Store each table under its name, replacing an earlier table.

    With ``location`` the tables keep their files in ``location/<name>``
    (external tables), so a rerun in a fresh session replaces them in place.
    ``partition_by`` names a table's partition column, ``bucket_by`` its
    number of buckets and their column.
    """
    for name, df in tables.items():
        writer = df.write.mode("overwrite")
        if name in (partition_by or {}):
            writer = writer.partitionBy(partition_by[name])
        if name in (bucket_by or {}):
            buckets, column = bucket_by[name]
            writer = writer.bucketBy(buckets, column).sortBy(column)
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{name}")
        writer.saveAsTable(f"`{database}`.`{name}`")


def load_raw_tables(spark: SparkSession, csv_paths: Mapping[str, str], database: str,
                    location: str | None = None) -> DataFrame:
    """Read each table's CSV with its declared schema (stopping on malformed
    rows), store it as a catalog table and report the rows stored, which are
    counted while they are written."""
    create_database(spark, database)
    stored = {name: Observation() for name in csv_paths}
    total_rows = F.count(F.lit(1)).alias("total_rows")
    save_tables({name: csv_scan_typed(spark, path, name).observe(stored[name], total_rows)
                 for name, path in csv_paths.items()}, database, location)
    return spark.createDataFrame([(name, rows.get["total_rows"]) for name, rows in stored.items()],
                                 "table_name string, total_rows bigint")


def catalog_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> None:
    """Create or replace named views for SQL users."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def store_views(spark: SparkSession, database: str, views: Mapping[str, str]) -> None:
    """Create or replace views that stay in the catalog; each is given by its query."""
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")


def view_row_counts(spark: SparkSession, names) -> DataFrame:
    """One (view_name, row_count) row per named view or table."""
    out = None
    for name in names:
        c = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out
