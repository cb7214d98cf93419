"""Rule checks and data-quality reports on the work-order and sensor feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import derivations, quality
from fleetwise.plans import common
from fleetwise.plans.common import with_clean


def delay_reason_gate(spark: SparkSession, data_dir: str, threshold: float = 3) -> DataFrame:
    """Each job's delay reason re-derived: a reason stands only past 3 days."""
    return derivations.delay_reason_gate(common.work_orders(spark, data_dir), threshold)


DELAY_REASON_GATE_SQL = with_clean("""
SELECT work_order_id, delay_days, delay_reason,
       CASE WHEN delay_days > 3 THEN delay_reason ELSE 'No Delay' END AS gated_delay_reason
FROM wo
""")


def close_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose recorded close date disagrees with open date + duration."""
    return derivations.close_date_check(common.work_orders(spark, data_dir))


CLOSE_DATE_CHECK_SQL = with_clean("""
SELECT work_order_id, status, open_date, actual_duration_days, close_date, expected_close_date
FROM (SELECT *, CASE WHEN status = 'Closed' THEN (open_date + actual_duration_days)::DATE END AS expected_close_date
      FROM wo)
WHERE close_date IS DISTINCT FROM expected_close_date
""")


def cost_buildup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose labour rate or overhead share breaks the cost build-up."""
    return derivations.cost_buildup_check(common.work_orders(spark, data_dir))


COST_BUILDUP_CHECK_SQL = with_clean("""
SELECT * FROM (
  SELECT work_order_id, labour_hours, labour_cost_inr, parts_cost_inr, overhead_cost_inr,
         implied_rate, overhead_share,
         implied_rate BETWEEN 1799.99 AND 4500.01 AS rate_ok,
         overhead_share BETWEEN 0.0999 AND 0.2001 AS share_ok
  FROM (SELECT *,
          CASE WHEN labour_hours <> 0 THEN labour_cost_inr::DOUBLE / labour_hours END AS implied_rate,
          CASE WHEN (labour_cost_inr + parts_cost_inr) <> 0
               THEN overhead_cost_inr::DOUBLE / (labour_cost_inr + parts_cost_inr)::DOUBLE END AS overhead_share
        FROM wo))
WHERE NOT rate_ok OR NOT share_ok
""")


def schedule_delay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose planned days or delay disagree with their type's range."""
    return derivations.schedule_delay_check(common.work_orders(spark, data_dir),
                                            common.raw(spark, data_dir, "maintenance_standards"))


SCHEDULE_DELAY_CHECK_SQL = with_clean("""
SELECT work_order_id, wo_type, actual_duration_days, planned_duration_days, expected_planned_days,
       delay_days, expected_delay_days
FROM (SELECT wo.*, floor((s.min_days + s.max_days) / 2.0)::INTEGER AS expected_planned_days,
             CASE WHEN actual_duration_days IS NOT NULL
                  THEN greatest(0.0, actual_duration_days::DOUBLE - (s.min_days + s.max_days)::DOUBLE / 2.0) END
               AS expected_delay_days
      FROM wo JOIN maintenance_standards s ON wo.wo_type = s.wo_type)
WHERE planned_duration_days IS DISTINCT FROM expected_planned_days
   OR delay_days IS DISTINCT FROM expected_delay_days
""")


def work_order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw work-order rows breaking each of eight validation rules."""
    return quality.work_order_quality_report(common.raw(spark, data_dir, "work_orders"),
                                             common.raw(spark, data_dir, "aircraft_master"),
                                             common.raw(spark, data_dir, "technicians"))


WORK_ORDER_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM work_orders),
t AS (SELECT count(*) AS n FROM r)
SELECT rule, violating_rows::BIGINT AS violating_rows, (SELECT n FROM t)::BIGINT AS total_rows FROM (
  SELECT 'lowercase_id_prefix' AS rule, count(*) FILTER (WHERE substr(work_order_id, 1, 2) <> 'WO'
        AND lower(substr(work_order_id, 1, 2)) = 'wo') AS violating_rows FROM r
  UNION ALL SELECT 'unparseable_parts_cost', count(*) FILTER (WHERE
        TRY_CAST(regexp_replace(parts_cost_inr, '[₹,]', '', 'g') AS DECIMAL(15,2)) IS NULL) FROM r
  UNION ALL SELECT 'unknown_aircraft', count(*) FILTER (WHERE aircraft_id IS NULL
        OR aircraft_id NOT IN (SELECT aircraft_id FROM aircraft_master WHERE aircraft_id IS NOT NULL)) FROM r
  UNION ALL SELECT 'unknown_technician', count(*) FILTER (WHERE lead_technician_id IS NULL
        OR lead_technician_id NOT IN (SELECT technician_id FROM technicians WHERE technician_id IS NOT NULL)) FROM r
  UNION ALL SELECT 'null_delay', count(*) FILTER (WHERE delay_days IS NULL) FROM r
  UNION ALL SELECT 'closed_without_close_date', count(*) FILTER (WHERE status = 'Closed' AND close_date IS NULL) FROM r
  UNION ALL SELECT 'open_with_close_date', count(*) FILTER (WHERE (status IS NULL OR status <> 'Closed')
        AND close_date IS NOT NULL) FROM r
  UNION ALL SELECT 'repeated_row', (SELECT n FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r))
)
"""


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that are repeated, unmatched, missing measures or late."""
    return quality.sensor_quality_report(common.raw(spark, data_dir, "sensor_flight_data"),
                                         common.raw(spark, data_dir, "aircraft_master"))


SENSOR_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_flight_data),
t AS (SELECT count(*) AS n FROM d)
SELECT rule, violating_rows::BIGINT AS violating_rows, (SELECT n FROM t)::BIGINT AS total_readings FROM (
  SELECT 'repeated_reading' AS rule, (SELECT count(*) FROM sensor_flight_data) - (SELECT n FROM t) AS violating_rows
  UNION ALL SELECT 'unknown_aircraft', count(*) FILTER (WHERE aircraft_id IS NULL
        OR aircraft_id NOT IN (SELECT aircraft_id FROM aircraft_master WHERE aircraft_id IS NOT NULL)) FROM d
  UNION ALL SELECT 'missing_egt', count(*) FILTER (WHERE egt_celsius IS NULL OR isnan(egt_celsius)) FROM d
  UNION ALL SELECT 'missing_vibration', count(*) FILTER (WHERE vibration_ips IS NULL OR isnan(vibration_ips)) FROM d
  UNION ALL SELECT 'missing_oil_pressure', count(*) FILTER (WHERE oil_pressure_psi IS NULL OR isnan(oil_pressure_psi)) FROM d
  UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE received_at >
        ((reading_date + 3)::TIMESTAMP AT TIME ZONE 'UTC')) FROM d
)
"""
