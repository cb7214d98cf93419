"""Cleaning jobs: the cleaned tables, their checks, and the idempotent merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import cleaning
from fleetwise.operators.merge import id_range, merge_work_orders
from fleetwise.operators.profiling import distinct_values
from fleetwise.plans import common
from fleetwise.plans.common import CLEAN_AIRCRAFT_SQL
from fleetwise.schemas import MAINTENANCE_TABLES, WORK_ORDERS_CLEAN
from fleetwise.session import scratch_path
from fleetwise.sources import versioned

# Airframe conditions a cleaned register may hold (besides null).
CONDITIONS = ("Excellent", "Fair", "Good", "Poor")


def clean_aircraft_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet register with unified condition case and parsed check dates."""
    return common.aircraft(spark, data_dir)


CLEAN_AIRCRAFT_MASTER_SQL = CLEAN_AIRCRAFT_SQL


def clean_parts_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts catalogue with missing costs and shelf lives filled."""
    return cleaning.clean_parts_inventory(common.raw(spark, data_dir, "parts_inventory"))


CLEAN_PARTS_INVENTORY_SQL = """
WITH m AS (SELECT CASE WHEN count(unit_cost_usd) > 0 THEN
             CAST(CAST((CAST(sum(unit_cost_usd) * 100 AS HUGEINT) * 2 + count(unit_cost_usd))
                       // (2 * count(unit_cost_usd)) AS DOUBLE) / 100 AS DECIMAL(15,2)) END AS mean_cost
           FROM parts_inventory)
SELECT part_id, part_number, description, category, coalesce(unit_cost_usd, (SELECT mean_cost FROM m)) AS unit_cost_usd,
       qty_on_hand, reorder_level, supplier, lead_time_days, is_rotable,
       coalesce(shelf_life_months, 24.0) AS shelf_life_months
FROM parts_inventory
"""


def distinct_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct airframe conditions after cleaning, null first."""
    return distinct_values(common.aircraft(spark, data_dir), "airframe_condition")


DISTINCT_CONDITIONS_SQL = f"""
SELECT DISTINCT airframe_condition FROM ({CLEAN_AIRCRAFT_SQL}) ORDER BY airframe_condition NULLS FIRST
"""


def write_clean_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each cleaned table as Parquet under ``out_dir`` (a new folder;
    existing data there is never replaced)."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def verify_clean_tables(spark: SparkSession, raw: dict[str, DataFrame], paths: dict[str, str]) -> None:
    """Raise if a table changed its row count, a unit cost or shelf life is
    still null, or an airframe condition is not one of the four classes."""
    counts = None
    for name, df in raw.items():
        c = df.agg(F.count(F.lit(1)).alias("raw")).crossJoin(
            spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("clean"))
        ).select(F.lit(name).alias("table_name"), "raw", "clean")
        counts = c if counts is None else counts.unionByName(c)
    changed = [r["table_name"] for r in counts.filter(F.col("raw") != F.col("clean")).collect()]
    if changed:
        raise ValueError(f"cleaning changed the row count of {changed}")
    parts = spark.read.parquet(paths["parts_inventory"])
    left = parts.agg(F.count_if(F.col("unit_cost_usd").isNull()).alias("cost"),
                     F.count_if(F.col("shelf_life_months").isNull()).alias("shelf"),
                     F.count("unit_cost_usd").alias("any_cost")).first()
    if left["shelf"] or (left["cost"] and left["any_cost"]):
        raise ValueError(f"nulls remain after cleaning parts: {left.asDict()}")
    bad = (spark.read.parquet(paths["aircraft_master"]).select("airframe_condition").distinct()
           .filter(F.col("airframe_condition").isNotNull() & ~F.col("airframe_condition").isin(*CONDITIONS))
           .limit(5).collect())
    if bad:
        raise ValueError(f"unexpected airframe conditions after cleaning: {[r[0] for r in bad]}")


def clean_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every table, write the cleaned tables, verify them and return
    the cleaned work orders (repeated rows kept)."""
    raw = {t: common.raw(spark, data_dir, t) for t in MAINTENANCE_TABLES}
    out = out_dir or scratch_path(spark, "clean_tables")
    paths = write_clean_tables(cleaning.clean_tables(raw), out)
    verify_clean_tables(spark, raw, paths)
    return spark.read.schema(WORK_ORDERS_CLEAN).parquet(paths["work_orders"])


CLEAN_TABLES_SQL = """
SELECT CASE WHEN lower(substr(work_order_id, 1, 2)) = 'wo'
            THEN 'WO' || substr(work_order_id, 3) ELSE work_order_id END AS work_order_id,
       aircraft_id, primary_part_id, lead_technician_id, wo_type, status, open_date,
       close_date, planned_duration_days, actual_duration_days, delay_days, delay_reason,
       labour_hours, labour_cost_inr,
       TRY_CAST(regexp_replace(parts_cost_inr, '[₹,]', '', 'g') AS DECIMAL(15,2)) AS parts_cost_inr,
       overhead_cost_inr, defect_code, ata_chapter, findings_summary, nrc_raised
FROM work_orders
"""


def merge_export(spark: SparkSession, export: DataFrame, table_root: str) -> DataFrame:
    """Upsert ``export`` into the versioned clean work-order table at
    ``table_root`` and return the new version.

    The table is kept in parts by range of id.  As ids rise over time, an
    export of recent jobs reads and writes a few parts and leaves the others.
    """
    ids = cleaning.clean_work_orders(export).where("work_order_id IS NOT NULL")
    changed = {r[0] for r in ids.select(id_range("work_order_id")).distinct().collect()}  # three digits, so about 1,000 at most
    target = versioned.read_latest(spark, table_root, WORK_ORDERS_CLEAN, changed)
    merged = merge_work_orders(target, export).withColumn(versioned.PART, id_range("work_order_id"))
    versioned.write_next(merged, table_root)
    return versioned.read_latest(spark, table_root, WORK_ORDERS_CLEAN)


def work_order_merge(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the work-order export into the clean table twice, as a rerun
    would, and return the table: one row per cleaned work-order id."""
    root = table_root or scratch_path(spark, "work_orders_merged")
    export = common.raw(spark, data_dir, "work_orders")
    merge_export(spark, export, root)
    return merge_export(spark, export, root)
