"""Jobs over the star-schema views of work orders, aircraft and technicians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import views as ops
from fleetwise.operators.views import mean_of
from fleetwise.plans import common
from fleetwise.plans.common import with_clean
from fleetwise.sources.catalog import catalog_views, view_row_counts


def kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.work_order_kpi(common.work_orders(spark, data_dir), common.aircraft(spark, data_dir),
                              common.technicians(spark, data_dir))


def work_order_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work order with its aircraft and lead technician, total cost and
    duration overrun: the main KPI view."""
    return kpi_view(spark, data_dir)


_KPI_SELECT = """
SELECT wo.work_order_id, wo.wo_type, wo.status, wo.open_date, wo.close_date,
       wo.planned_duration_days, wo.actual_duration_days, wo.delay_days, wo.delay_reason,
       wo.labour_hours, wo.nrc_raised, wo.defect_code, wo.ata_chapter,
       wo.labour_cost_inr, wo.parts_cost_inr, wo.overhead_cost_inr,
       CAST(wo.labour_cost_inr + wo.parts_cost_inr + wo.overhead_cost_inr AS DECIMAL(17,2)) AS total_cost_inr,
       -- 100 x (actual - planned) / planned, rounded half away from zero in integers
       CASE WHEN wo.planned_duration_days <> 0 THEN
         sign(wo.actual_duration_days - wo.planned_duration_days)
         * ((2 * 10000 * abs(CAST(wo.actual_duration_days AS BIGINT) - wo.planned_duration_days)
             + abs(wo.planned_duration_days)) // (2 * abs(wo.planned_duration_days)))
         * sign(wo.planned_duration_days) / 100.0::DOUBLE END::DOUBLE AS cost_overrun_pct,
       ac.tail_number, ac.aircraft_type, ac.airline, ac.mro_base, ac.manufacture_year,
       ac.total_flight_hours, ac.engine_health_score, ac.airframe_condition,
       t.name AS technician_name, t.grade AS technician_grade, t.license_type, t.years_experience
FROM wo JOIN ac ON wo.aircraft_id = ac.aircraft_id
        JOIN technicians t ON wo.lead_technician_id = t.technician_id
"""

WORK_ORDER_KPI_SQL = with_clean(_KPI_SELECT)


def type_delay_overrun_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which work-order types cause the most delay and overrun: per type,
    jobs, mean delay, mean duration overrun and total cost."""
    return kpi_view(spark, data_dir).groupBy("wo_type").agg(
        F.count(F.lit(1)).alias("job_count"),
        mean_of("delay_days").alias("avg_delay_days"),
        mean_of(F.col("cost_overrun_pct").cast("decimal(20,2)")).alias("avg_cost_overrun_pct"),
        F.sum("total_cost_inr").alias("total_cost_inr"),
    )


TYPE_DELAY_OVERRUN_SUMMARY_SQL = with_clean(f"""
, kpi AS ({_KPI_SELECT})
SELECT wo_type, count(*)::BIGINT AS job_count,
       sum(delay_days) / count(delay_days) AS avg_delay_days,
       sum(CAST(cost_overrun_pct AS DECIMAL(20,2)))::DOUBLE / count(cost_overrun_pct) AS avg_cost_overrun_pct,
       CAST(sum(total_cost_inr) AS DECIMAL(27,2)) AS total_cost_inr
FROM kpi GROUP BY wo_type
""")


def aircraft_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft of the register: job and AOG counts, delay, labour cost
    and the delay-based risk band."""
    return ops.aircraft_risk_summary(common.aircraft(spark, data_dir), common.work_orders(spark, data_dir))


_RISK_SUMMARY_SELECT = """
SELECT ac.aircraft_id, ac.tail_number, ac.aircraft_type, ac.airline, ac.mro_base, ac.engine_health_score,
       count(wo.aircraft_id)::BIGINT AS total_work_orders,
       count(*) FILTER (WHERE wo.wo_type = 'Unscheduled AOG')::BIGINT AS aog_count,
       sum(wo.delay_days) / count(wo.delay_days) AS avg_delay_days,
       CAST(sum(wo.labour_cost_inr) AS DECIMAL(25,2)) AS total_labour_cost,
       sum(wo.labour_cost_inr)::DOUBLE / count(wo.labour_cost_inr) AS avg_labour_cost,
       CASE WHEN sum(wo.delay_days) / count(wo.delay_days) > 5 THEN 'High Risk'
            WHEN sum(wo.delay_days) / count(wo.delay_days) > 2 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS performance_category
FROM ac LEFT JOIN wo ON ac.aircraft_id = wo.aircraft_id
GROUP BY ac.aircraft_id, ac.tail_number, ac.aircraft_type, ac.airline, ac.mro_base, ac.engine_health_score
"""

AIRCRAFT_RISK_SUMMARY_SQL = with_clean(_RISK_SUMMARY_SELECT)


def delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay patterns per job type and delay reason over delayed jobs."""
    return ops.delay_analysis(common.work_orders(spark, data_dir))


_DELAY_ANALYSIS_SELECT = """
SELECT wo_type, delay_reason, count(*)::BIGINT AS total_occurrences,
       sum(delay_days) / count(delay_days) AS avg_delay_days,
       max(delay_days) AS max_delay_days, sum(delay_days) AS total_delay_days,
       sum(labour_cost_inr)::DOUBLE / count(labour_cost_inr) AS avg_labour_cost
FROM wo WHERE delay_reason <> 'No Delay'
GROUP BY wo_type, delay_reason
"""

DELAY_ANALYSIS_SQL = with_clean(_DELAY_ANALYSIS_SELECT + "ORDER BY avg_delay_days DESC NULLS LAST, wo_type NULLS FIRST, delay_reason NULLS FIRST")


def kpi_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten KPI rows with the smallest work-order ids, for a visual check."""
    return (kpi_view(spark, data_dir)
            .select("work_order_id", "wo_type", "airline", "total_cost_inr", "cost_overrun_pct",
                    "technician_name", "technician_grade")
            .orderBy("work_order_id").limit(n))


KPI_SAMPLE_SQL = with_clean(f"""
, kpi AS ({_KPI_SELECT})
SELECT work_order_id, wo_type, airline, total_cost_inr, cost_overrun_pct, technician_name, technician_grade
FROM kpi ORDER BY work_order_id LIMIT 10
""")


def delay_by_technician_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and AOG share per technician grade over the KPI view."""
    return kpi_view(spark, data_dir).groupBy("technician_grade").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(ops.is_aog()).alias("aog_count"),
        mean_of("delay_days").alias("avg_delay_days"),
        mean_of("years_experience").alias("avg_years_experience"),
    )


DELAY_BY_TECHNICIAN_GRADE_SQL = with_clean(f"""
, kpi AS ({_KPI_SELECT})
SELECT technician_grade, count(*)::BIGINT AS job_count,
       count(*) FILTER (WHERE wo_type = 'Unscheduled AOG')::BIGINT AS aog_count,
       sum(delay_days) / count(delay_days) AS avg_delay_days,
       sum(years_experience)::DOUBLE / count(years_experience) AS avg_years_experience
FROM kpi GROUP BY technician_grade
""")

# Airlines the slicer job selects when none are given.
DEFAULT_AIRLINES = ("Zephyra Air", "Saranga Jet")


def slice_by_airline(spark: SparkSession, data_dir: str, airlines: Sequence[str] = DEFAULT_AIRLINES) -> DataFrame:
    """Clean work orders of aircraft flying for the chosen airlines."""
    return ops.slice_by_airline(common.work_orders(spark, data_dir), common.aircraft(spark, data_dir), airlines)


SLICE_BY_AIRLINE_SQL = with_clean("""
SELECT * FROM wo WHERE aircraft_id IN
  (SELECT aircraft_id FROM ac WHERE airline IN ('Zephyra Air', 'Saranga Jet'))
""")


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per airline through the aircraft register."""
    return ops.delay_by_airline(common.work_orders(spark, data_dir), common.aircraft(spark, data_dir))


DELAY_BY_AIRLINE_SQL = with_clean("""
SELECT ac.airline, count(*)::BIGINT AS job_count, sum(delay_days) / count(delay_days) AS avg_delay_days
FROM wo JOIN ac ON wo.aircraft_id = ac.aircraft_id GROUP BY ac.airline
""")


# Names of the three published views and the jobs behind them.
VIEW_NAMES = ("vw_work_order_kpi", "vw_aircraft_risk_summary", "vw_delay_analysis")


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the three KPI views for SQL users, take the ten-row
    sample of the KPI view as a check, and report each view's row count;
    rerunning leaves the same views."""
    wo = common.work_orders(spark, data_dir)
    ac = common.aircraft(spark, data_dir)
    tech = common.technicians(spark, data_dir)
    views = {
        "vw_work_order_kpi": ops.work_order_kpi(wo, ac, tech),
        "vw_aircraft_risk_summary": ops.aircraft_risk_summary(ac, wo),
        "vw_delay_analysis": ops.delay_analysis(wo),
    }
    catalog_views(spark, views)
    kpi_view_sample(spark).collect()
    return view_row_counts(spark, views)


def kpi_view_sample(spark: SparkSession, n: int = 10) -> DataFrame:
    """Ten rows of the published KPI view, as SQL users would query it."""
    return spark.sql(
        "SELECT work_order_id, wo_type, airline, total_cost_inr, cost_overrun_pct, technician_name, "
        f"technician_grade FROM vw_work_order_kpi ORDER BY work_order_id LIMIT {int(n)}")


PUBLISH_KPI_VIEWS_SQL = with_clean(f"""
, kpi AS ({_KPI_SELECT}), risk AS ({_RISK_SUMMARY_SELECT}), delays AS ({_DELAY_ANALYSIS_SELECT})
SELECT 'vw_work_order_kpi' AS view_name, (SELECT count(*) FROM kpi)::BIGINT AS row_count
UNION ALL SELECT 'vw_aircraft_risk_summary', (SELECT count(*) FROM risk)::BIGINT
UNION ALL SELECT 'vw_delay_analysis', (SELECT count(*) FROM delays)::BIGINT
""")
