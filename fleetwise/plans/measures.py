"""Dashboard and workbook measures over the clean work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import measures as ops
from fleetwise.plans import common
from fleetwise.plans.common import with_clean


def delay_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per job type, shortest first, zero delays included."""
    return ops.delay_by_type(common.work_orders(spark, data_dir))


DELAY_BY_TYPE_SQL = with_clean("""
SELECT wo_type, sum(delay_days) / count(delay_days) AS avg_delay_days
FROM wo WHERE wo_type IS NOT NULL GROUP BY wo_type
ORDER BY avg_delay_days NULLS LAST, wo_type
""")


def delay_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per delay reason, ``No Delay`` included."""
    return ops.delay_by_reason(common.work_orders(spark, data_dir))


DELAY_BY_REASON_SQL = with_clean("""
SELECT delay_reason, count(*)::BIGINT AS job_count, sum(delay_days) / count(delay_days) AS avg_delay_days
FROM wo GROUP BY delay_reason
""")


def labour_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean labour cost per job type."""
    return ops.labour_by_type(common.work_orders(spark, data_dir))


LABOUR_BY_TYPE_SQL = with_clean("""
SELECT wo_type, count(*)::BIGINT AS job_count,
       sum(labour_cost_inr)::DOUBLE / count(labour_cost_inr) AS avg_labour_cost
FROM wo GROUP BY wo_type
""")


def total_mro_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Total MRO Cost card: labour plus overhead, parts excluded."""
    return ops.total_mro_cost(common.work_orders(spark, data_dir))


TOTAL_MRO_COST_SQL = with_clean("""
SELECT CAST(coalesce(sum(labour_cost_inr), 0) AS DECIMAL(25,2)) AS total_labour_cost,
       CAST(coalesce(sum(overhead_cost_inr), 0) AS DECIMAL(25,2)) AS total_overhead_cost,
       CAST(coalesce(sum(labour_cost_inr), 0) + coalesce(sum(overhead_cost_inr), 0) AS DECIMAL(26,2)) AS total_mro_cost
FROM wo
""")


def fleet_health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four overview cards for the whole fleet and each airline."""
    return ops.fleet_health_overview(common.work_orders(spark, data_dir), common.aircraft(spark, data_dir))


_CARDS = """
       CAST(coalesce(sum(labour_cost_inr), 0) + coalesce(sum(overhead_cost_inr), 0) AS DECIMAL(26,2)) AS total_mro_cost,
       count(*) FILTER (WHERE wo_type = 'Unscheduled AOG')::BIGINT AS aog_count,
       sum(delay_days) / count(delay_days) AS avg_delay_days,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'Closed') / count(*) AS closed_pct
"""

FLEET_HEALTH_OVERVIEW_SQL = with_clean(f"""
SELECT NULL::VARCHAR AS airline, true AS is_total, {_CARDS} FROM wo
UNION ALL
SELECT ac.airline, false AS is_total, {_CARDS}
FROM wo JOIN ac ON wo.aircraft_id = ac.aircraft_id GROUP BY ac.airline
""")


def work_order_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """AOG count, total labour cost and total delay days."""
    return ops.work_order_cards(common.work_orders(spark, data_dir))


WORK_ORDER_CARDS_SQL = with_clean("""
SELECT count(*) FILTER (WHERE wo_type = 'Unscheduled AOG')::BIGINT AS aog_count,
       CAST(coalesce(sum(labour_cost_inr), 0) AS DECIMAL(25,2)) AS total_labour_cost,
       coalesce(sum(delay_days), 0)::DOUBLE AS total_delay_days
FROM wo
""")


def spend_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend split into labour, parts and overhead."""
    return ops.spend_breakdown(common.work_orders(spark, data_dir))


_TOTALS = """
       CAST(coalesce(sum(labour_cost_inr), 0) AS DECIMAL(25,2)) AS total_labour_cost,
       CAST(coalesce(sum(parts_cost_inr), 0) AS DECIMAL(25,2)) AS total_parts_cost,
       CAST(coalesce(sum(overhead_cost_inr), 0) AS DECIMAL(25,2)) AS total_overhead_cost,
       CAST(coalesce(sum(labour_cost_inr), 0) + coalesce(sum(parts_cost_inr), 0)
            + coalesce(sum(overhead_cost_inr), 0) AS DECIMAL(27,2)) AS total_spend
"""

SPEND_BREAKDOWN_SQL = with_clean(f"SELECT {_TOTALS} FROM wo")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten headline KPIs in one row."""
    return ops.kpi_summary(common.work_orders(spark, data_dir))


_KPIS = f"""
       count(*)::BIGINT AS job_count,
       count(*) FILTER (WHERE status = 'Closed')::BIGINT AS closed_count,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'Closed') / count(*) AS closed_pct,
       count(*) FILTER (WHERE wo_type = 'Unscheduled AOG')::BIGINT AS aog_count,
       sum(delay_days) / count(delay_days) AS avg_delay_days,
       max(delay_days) AS max_delay_days, {_TOTALS}
"""

KPI_SUMMARY_SQL = with_clean(f"SELECT {_KPIS} FROM wo")


def kpi_by_airline_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs per airline and year of opening."""
    return ops.kpi_by_airline_year(common.work_orders(spark, data_dir), common.aircraft(spark, data_dir))


KPI_BY_AIRLINE_YEAR_SQL = with_clean(f"""
SELECT ac.airline, year(wo.open_date)::INTEGER AS open_year, {_KPIS}
FROM wo LEFT JOIN ac ON wo.aircraft_id = ac.aircraft_id
GROUP BY ac.airline, year(wo.open_date)
""")


def numeric_only_parts_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw parts costs summed over the cells that are already plain numbers."""
    return ops.numeric_only_sum(common.raw(spark, data_dir, "work_orders"), "parts_cost_inr")


NUMERIC_ONLY_PARTS_SUM_SQL = """
SELECT CAST(coalesce(sum(CASE WHEN regexp_full_match(parts_cost_inr, '-?[0-9]+(\\.[0-9]{1,2})?')
                               THEN TRY_CAST(parts_cost_inr AS DECIMAL(15,2)) END), 0) AS DECIMAL(25,2))
         AS numeric_parts_total,
       count(*) FILTER (WHERE regexp_full_match(parts_cost_inr, '-?[0-9]+(\\.[0-9]{1,2})?'))::BIGINT AS numeric_rows,
       count(*) FILTER (WHERE NOT regexp_full_match(parts_cost_inr, '-?[0-9]+(\\.[0-9]{1,2})?'))::BIGINT AS text_rows
FROM work_orders
"""


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per type, most frequent first, with share of all typed jobs."""
    return ops.type_counts(common.work_orders(spark, data_dir))


TYPE_COUNTS_SQL = with_clean("""
SELECT wo_type, count(*)::BIGINT AS job_count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM wo WHERE wo_type IS NOT NULL GROUP BY wo_type ORDER BY job_count DESC, wo_type
""")


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per status with their percentage to one place."""
    return ops.status_share(common.work_orders(spark, data_dir))


STATUS_SHARE_SQL = with_clean("""
SELECT status, count(*)::BIGINT AS job_count,
       ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::DOUBLE / 10 AS pct
FROM wo WHERE status IS NOT NULL GROUP BY status ORDER BY job_count DESC, status
""")
