"""Profiling jobs over the raw exports (repeated rows count each time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import measures, profiling
from fleetwise.plans import common
from pyspark.sql import types as T

from fleetwise.schemas import MAINTENANCE_TABLES, PRIMARY_KEYS, RAW_SCHEMAS
from fleetwise.session import scratch_path

DESCRIBED = ("labour_cost_inr", "overhead_cost_inr", "delay_days")


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: common.raw(spark, data_dir, t) for t in MAINTENANCE_TABLES}


def raw_profile_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every first-look report of the raw tables: per-column profile, table
    shapes, numeric description of costs and delay, jobs per type and
    status, and the labour-cost histogram."""
    wo = tables["work_orders"]
    return {
        "columns": profiling.profile_tables(tables),
        "shapes": profiling.table_shapes(tables),
        "describe": profiling.describe_numeric(wo, DESCRIBED),
        "type_counts": measures.type_counts(wo),
        "status_counts": measures.status_share(wo),
        "labour_histogram": profiling.histogram(wo, "labour_cost_inr", 30),
    }


def profile_raw_tables(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Profile the five raw tables; the side reports are written as Parquet
    under ``report_dir`` (a new folder in the checkpoint root by default)
    and the per-column profile is returned."""
    reports = raw_profile_reports(_raw_tables(spark, data_dir))
    out = report_dir or scratch_path(spark, "raw_profile")
    for name, df in reports.items():
        if name != "columns":
            df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return reports["columns"]


def _nonnull_sql(table: str, column: str) -> str:
    """SQL count of the column's non-missing values (NaN is missing)."""
    dtype = RAW_SCHEMAS[table][column].dataType
    if isinstance(dtype, T.DoubleType):
        return f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT isnan({column}))"
    return f"count({column})"


PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1}::INTEGER AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*)::BIGINT AS row_count, "
    f"{_nonnull_sql(t, f.name)}::BIGINT AS non_null_count, "
    f"(count(*) - {_nonnull_sql(t, f.name)})::BIGINT AS null_count FROM {t}"
    for t in MAINTENANCE_TABLES for i, f in enumerate(RAW_SCHEMAS[t].fields))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw work-order export with type and non-null count."""
    return profiling.column_info(common.raw(spark, data_dir, "work_orders"))


COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"{_nonnull_sql('work_orders', f.name)}::BIGINT AS non_null_count FROM work_orders"
    for i, f in enumerate(RAW_SCHEMAS["work_orders"].fields))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw engine readings."""
    return profiling.null_counts(common.raw(spark, data_dir, "sensor_flight_data"))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, "
    f"(count(*) - {_nonnull_sql('sensor_flight_data', f.name)})::BIGINT AS null_count FROM sensor_flight_data"
    for f in RAW_SCHEMAS["sensor_flight_data"].fields)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour cost, overhead and delay: count, mean, deviation, extremes and
    exact quartiles."""
    return profiling.describe_numeric(common.raw(spark, data_dir, "work_orders"), DESCRIBED, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same description with quartiles from a bounded sketch."""
    return profiling.describe_numeric(common.raw(spark, data_dir, "work_orders"), DESCRIBED, exact=False)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM work_orders)
""" for c in DESCRIBED)


def labour_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour cost in thirty equal-width bins, empty bins kept."""
    return profiling.histogram(common.raw(spark, data_dir, "work_orders"), "labour_cost_inr", 30)


LABOUR_COST_HISTOGRAM_SQL = """
WITH v AS (SELECT labour_cost_inr::DOUBLE AS x FROM work_orders WHERE labour_cost_inr IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, hi, (hi - lo) / 30.0 AS w FROM r),
b AS (SELECT least(floor((x - lo) / w)::BIGINT + 1, 30) AS bin, count(*) AS n FROM v, w GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end,
       coalesce(b.n, 0)::BIGINT AS row_count
FROM w, range(1, 31) g(bin) LEFT JOIN b ON b.bin = g.bin ORDER BY g.bin
"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated values of the four declared primary keys."""
    tables = {t: common.raw(spark, data_dir, t) for t in PRIMARY_KEYS}
    return profiling.key_violations(tables, PRIMARY_KEYS)


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, {k}::VARCHAR AS key_value, count(*)::BIGINT AS occurrences
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1""" for t, k in PRIMARY_KEYS.items())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row-count row per raw maintenance table."""
    return profiling.table_row_counts(_raw_tables(spark, data_dir))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS total_rows FROM {t}" for t in MAINTENANCE_TABLES)

