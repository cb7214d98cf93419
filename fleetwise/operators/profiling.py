"""Profiling of raw tables: shapes, column types, null counts, numeric
summaries, a histogram, key audits and row counts.

Each profile is one aggregate pass over its table (one ``count`` per column
in a single ``agg``), reshaped with ``unpivot``; column names and types come
from the schema, never from the data.  NaN counts as missing throughout.
The tables joined back to profiles have one row per column, so they are
bounded by the table's width and broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwise.functions.cleaning import nan_to_null
from fleetwise.operators.quantiles import approx_quantiles, exact_quantiles


def _present(df: DataFrame, name: str) -> Column:
    """The column with NaN read as null, for counting non-missing values."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    return nan_to_null(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c


def _schema_table(spark: SparkSession, df: DataFrame, table: str | None = None) -> DataFrame:
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    out = spark.createDataFrame(rows, "position int, column_name string, data_type string")
    return out.withColumn("table_name", F.lit(table)) if table is not None else out


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, non_null_count, plus row_count."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(_present(df, c)).alias(c) for c in df.columns])
    return counts.unpivot(["__rows"], df.columns, "column_name", "non_null_count").withColumnRenamed("__rows", "row_count")


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, stored type and non-null count of every column."""
    spark = df.sparkSession
    return (_schema_table(spark, df)
            .join(F.broadcast(non_null_counts(df)), "column_name")
            .select("position", "column_name", "data_type", F.col("non_null_count").cast("bigint"))
            .orderBy("position"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null (or NaN) count of every column, in table order."""
    cols = list(columns) if columns else df.columns
    counts = df.agg(*[F.count_if(_present(df, c).isNull()).alias(c) for c in cols])
    positions = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(cols)], "_pos int, column_name string")
    return (counts.unpivot([], cols, "column_name", "null_count")
            .join(F.broadcast(positions), "column_name")
            .orderBy("_pos").select("column_name", F.col("null_count").cast("bigint")))


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: table, name, position, type, rows, non-null and null count."""
    spark = df.sparkSession
    counts = non_null_counts(df)
    return (_schema_table(spark, df, table)
            .join(F.broadcast(counts), "column_name")
            .select("table_name", "column_name", "position", "data_type",
                    F.col("row_count").cast("bigint"), F.col("non_null_count").cast("bigint"),
                    (F.col("row_count") - F.col("non_null_count")).cast("bigint").alias("null_count")))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = table_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count per table."""
    out = None
    for name, df in tables.items():
        s = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        out = s if out is None else out.unionByName(s)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, total_rows) row per table, stacked."""
    out = None
    for name, df in tables.items():
        s = df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")
        out = s if out is None else out.unionByName(s)
    return out


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the chosen columns, as doubles."""
    return df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")


def describe_numeric(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column over
    its non-null values; quartiles interpolate between the closest ranks
    (exact) or come from a bounded sketch (``exact=False``)."""
    spark = df.sparkSession
    long = _long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    probs = (0.25, 0.5, 0.75)
    quart = (exact_quantiles if exact else approx_quantiles)(long, "column_name", "value", probs)
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "_pos int, column_name string")
    return (F.broadcast(names).join(stats, "column_name", "left").join(quart, "column_name", "left")
            .orderBy("_pos")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                    F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram from min to max, empty bins kept.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)``, the maximum going to the last
    bin; equal extremes are widened by half a unit.  The range is a one-row
    aggregate broadcast back; the bins are a generated range of ``bins`` rows.
    """
    spark = df.sparkSession
    x = nan_to_null(F.col(column).cast("double"))
    vals = df.select(x.alias("_x")).filter(F.col("_x").isNotNull())
    rng = vals.agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx")).filter(F.col("_mn").isNotNull())
    rng = rng.select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = (vals.crossJoin(F.broadcast(rng))
              .select(F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins))
                      .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(binned, "bin", "left")
            .select("bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy("bin"))


def key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Key values that are null or occur in more than one row, per table.

    Counting uses partial aggregation, so even a key repeated in a third of
    the rows is merged map-side before the shuffle.
    """
    out = None
    for name, key in keys.items():
        v = (tables[name].groupBy(F.col(key).cast("string").alias("key_value"))
             .agg(F.count(F.lit(1)).alias("occurrences"))
             .filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))
             .select(F.lit(name).alias("table_name"), "key_value", "occurrences"))
        out = v if out is None else out.unionByName(v)
    return out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a column, null first."""
    return df.select(column).distinct().orderBy(F.asc_nulls_first(column))
