"""The reporting layer: clean tables and KPI views, stored for SQL users and later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import cleaning
from fleetwise.plans import common
from fleetwise.plans.common import OPEN_YEAR
from fleetwise.schemas import MAINTENANCE_TABLES
from fleetwise.session import scratch_path
from fleetwise.sources.catalog import create_database, save_tables, store_views

DATABASE = "fleet_reporting"

# The views' definitions over the stored tables, in Spark SQL.
KPI_VIEWS = {
    "vw_work_order_kpi": """
        SELECT w.work_order_id, w.wo_type, w.status, w.open_date, w.close_date, w.planned_duration_days, w.actual_duration_days,
               w.delay_days, w.delay_reason, w.labour_hours, w.nrc_raised, w.defect_code, w.ata_chapter,
               w.labour_cost_inr, w.parts_cost_inr, w.overhead_cost_inr,
               CAST(w.labour_cost_inr + w.parts_cost_inr + w.overhead_cost_inr AS DECIMAL(17,2)) AS total_cost_inr,
               CAST(round(try_divide(CAST(w.actual_duration_days - w.planned_duration_days AS DECIMAL(20,0)) * 100,
                                     CAST(w.planned_duration_days AS DECIMAL(20,0))), 2) AS DOUBLE) AS cost_overrun_pct,
               a.tail_number, a.aircraft_type, a.airline, a.mro_base, a.manufacture_year, a.total_flight_hours,
               a.engine_health_score, a.airframe_condition,
               t.name AS technician_name, t.grade AS technician_grade, t.license_type, t.years_experience
        FROM {db}.work_orders w JOIN {db}.aircraft_master a ON w.aircraft_id = a.aircraft_id
             JOIN {db}.technicians t ON w.lead_technician_id = t.technician_id""",
    "vw_aircraft_risk_summary": """
        SELECT a.aircraft_id, a.tail_number, a.aircraft_type, a.airline, a.mro_base, a.engine_health_score,
               coalesce(j.jobs, 0) AS total_work_orders, coalesce(j.aog, 0) AS aog_count, j.avg_delay_days,
               j.total_labour_cost, j.avg_labour_cost,
               CASE WHEN j.avg_delay_days > 5 THEN 'High Risk' WHEN j.avg_delay_days > 2 THEN 'Medium Risk' ELSE 'Low Risk' END
                 AS performance_category
        FROM {db}.aircraft_master a LEFT JOIN (
             SELECT aircraft_id, count(*) AS jobs, count_if(wo_type = 'Unscheduled AOG') AS aog, avg(delay_days) AS avg_delay_days,
                    sum(labour_cost_inr) AS total_labour_cost,
                    try_divide(CAST(sum(labour_cost_inr) AS DOUBLE), count(labour_cost_inr)) AS avg_labour_cost
             FROM {db}.work_orders GROUP BY aircraft_id) j ON a.aircraft_id = j.aircraft_id""",
    "vw_delay_analysis": """
        SELECT wo_type, delay_reason, count(*) AS total_occurrences, avg(delay_days) AS avg_delay_days, max(delay_days) AS max_delay_days,
               sum(delay_days) AS total_delay_days,
               try_divide(CAST(sum(labour_cost_inr) AS DOUBLE), count(labour_cost_inr)) AS avg_labour_cost
        FROM {db}.work_orders WHERE delay_reason <> 'No Delay' GROUP BY wo_type, delay_reason""",
}


def clean_layer(tables: dict[str, DataFrame], buckets: int) -> dict[str, DataFrame]:
    """The tables as the layer stores them: clean, and repeated jobs and readings once.

    Work orders are dealt out by id, one task per bucket, so each bucket is
    one file a year and removing repeats needs no further shuffle.
    """
    clean = cleaning.clean_tables(tables)
    orders = clean["work_orders"].repartition(buckets, "work_order_id").distinct()
    return clean | {"work_orders": orders.withColumn(OPEN_YEAR, F.year("open_date")),
                    "sensor_flight_data": cleaning.distinct_readings(tables["sensor_flight_data"])}


def build_reporting_layer(spark: SparkSession, data_dir: str, database: str = DATABASE, location: str | None = None) -> DataFrame:
    """Store the clean tables and the three KPI views over them, and report their sizes.

    Later sessions on the same catalog query them by name, and jobs read the
    tables if they get ``catalog:<database>`` in place of a folder.  Work
    orders are partitioned by opening year (null: not opened) and bucketed by
    id, so one year reads one partition and a join on the id needs no shuffle.
    Running the job again replaces the layer; each run writes new files under
    ``location``, by default the shared scratch folder.
    """
    raw = {t: common.raw(spark, data_dir, t) for t in MAINTENANCE_TABLES}
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_database(spark, database)
    save_tables(clean_layer(raw, buckets), database, location or scratch_path(spark, "reporting_layer"),
                partition_by={"work_orders": OPEN_YEAR}, bucket_by={"work_orders": (buckets, "work_order_id")})
    store_views(spark, database, {name: query.format(db=f"`{database}`") for name, query in KPI_VIEWS.items()})
    report = None
    for name in (*MAINTENANCE_TABLES, *KPI_VIEWS):
        source = raw[name].agg(F.count("*").alias("source_rows")) if name in raw else spark.range(1).select(F.lit(None).cast("long").alias("source_rows"))
        stored = spark.table(f"`{database}`.`{name}`").agg(F.count("*").alias("stored_rows"))
        row = source.crossJoin(stored).select(F.lit(name).alias("object_name"), F.lit("table" if name in raw else "view").alias("object_type"), "source_rows", "stored_rows")
        report = row if report is None else report.unionByName(row)
    return report


BUILD_REPORTING_LAYER_SQL = common.with_clean("""
, orders AS (SELECT DISTINCT * FROM wo)
SELECT 'aircraft_master' AS object_name, 'table' AS object_type, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS stored_rows FROM aircraft_master
UNION ALL SELECT 'parts_inventory', 'table', count(*), count(*) FROM parts_inventory
UNION ALL SELECT 'technicians', 'table', count(*), count(*) FROM technicians
UNION ALL SELECT 'work_orders', 'table', (SELECT count(*) FROM work_orders), count(*) FROM orders
UNION ALL SELECT 'sensor_flight_data', 'table', (SELECT count(*) FROM sensor_flight_data), count(DISTINCT sensor_record_id) FROM sensor_flight_data
UNION ALL SELECT 'vw_work_order_kpi', 'view', NULL, count(*) FROM orders JOIN ac ON orders.aircraft_id = ac.aircraft_id
                 JOIN technicians t ON orders.lead_technician_id = t.technician_id
UNION ALL SELECT 'vw_aircraft_risk_summary', 'view', NULL, count(*) FROM ac
UNION ALL SELECT 'vw_delay_analysis', 'view', NULL, count(*) FROM (SELECT DISTINCT wo_type, delay_reason FROM orders WHERE delay_reason <> 'No Delay')
""")
