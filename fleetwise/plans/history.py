"""Reports on the order of events: engine states before jobs, base loads, repeat defects, AOG intervals, due checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import history as ops
from fleetwise.plans import common
from fleetwise.plans.common import with_clean


def engine_state_before_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last engine reading known when each work order was opened."""
    return ops.engine_state_before_job(common.work_orders(spark, data_dir), common.readings(spark, data_dir))


ENGINE_STATE_BEFORE_JOB_SQL = with_clean("""
, j AS (SELECT row_number() OVER () AS n, work_order_id, aircraft_id, wo_type, open_date FROM wo),
c AS (SELECT j.n, rd.*, row_number() OVER (PARTITION BY j.n ORDER BY rd.reading_date DESC, rd.sensor_record_id DESC) AS place
      FROM j JOIN rd ON rd.aircraft_id = j.aircraft_id AND rd.reading_date < j.open_date
        AND rd.received_at < (j.open_date::TIMESTAMP AT TIME ZONE 'UTC'))
SELECT j.work_order_id, j.aircraft_id, j.wo_type, j.open_date, c.sensor_record_id, c.reading_date, c.egt_celsius, c.oil_pressure_psi,
       c.vibration_ips, c.anomaly_flag, (j.open_date - c.reading_date)::INTEGER AS reading_age_days
FROM j LEFT JOIN c ON c.n = j.n AND c.place = 1
""")


def base_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs and aircraft in work per base and day, to find overbooked days."""
    return ops.base_load_by_day(common.work_orders(spark, data_dir), common.aircraft(spark, data_dir), common.technicians(spark, data_dir))


BASE_LOAD_BY_DAY_SQL = with_clean("""
, d AS (SELECT ac.mro_base, wo.aircraft_id, wo.wo_type, wo.open_date + unnest(range(wo.actual_duration_days))::INTEGER AS day
        FROM wo JOIN ac ON wo.aircraft_id = ac.aircraft_id WHERE wo.open_date IS NOT NULL AND wo.actual_duration_days > 0)
SELECT mro_base, day, count(*)::BIGINT AS jobs, count(*) FILTER (WHERE wo_type = 'Unscheduled AOG')::BIGINT AS aog_jobs,
       count(DISTINCT aircraft_id)::BIGINT AS aircraft,
       (SELECT count(*) FROM technicians t WHERE t.mro_base = d.mro_base AND t.is_active)::BIGINT AS active_technicians
FROM d GROUP BY mro_base, day
""")


def repeat_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of jobs on the same aircraft and ATA chapter in quick succession."""
    return ops.repeat_defects(common.work_orders(spark, data_dir))


REPEAT_DEFECTS_SQL = with_clean("""
, w AS (SELECT *, open_date - lag(open_date) OVER (PARTITION BY aircraft_id, ata_chapter ORDER BY open_date) AS gap FROM wo
        WHERE aircraft_id IS NOT NULL AND ata_chapter IS NOT NULL AND open_date IS NOT NULL AND defect_code IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 30) OVER (PARTITION BY aircraft_id, ata_chapter ORDER BY open_date) AS series FROM w)
SELECT aircraft_id, ata_chapter, min(open_date) AS first_open_date, max(open_date) AS last_open_date, count(*)::BIGINT AS job_count,
       count(*) FILTER (WHERE wo_type = 'Unscheduled AOG')::BIGINT AS aog_count,
       CAST(sum(coalesce(labour_cost_inr, 0) + coalesce(parts_cost_inr, 0) + coalesce(overhead_cost_inr, 0)) AS DECIMAL(27,2)) AS total_cost
FROM s GROUP BY aircraft_id, ata_chapter, series HAVING count(*) > 1
""")


def time_to_next_aog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long aircraft of each type stay free of a further AOG event."""
    return ops.time_to_next_aog(common.work_orders(spark, data_dir), common.aircraft(spark, data_dir))


TIME_TO_NEXT_AOG_SQL = with_clean("""
, e AS (SELECT DISTINCT aircraft_id, open_date FROM wo WHERE wo_type = 'Unscheduled AOG' AND aircraft_id IS NOT NULL AND open_date IS NOT NULL),
n AS (SELECT *, lead(open_date) OVER (PARTITION BY aircraft_id ORDER BY open_date) AS next FROM e),
i AS (SELECT ac.aircraft_type, (coalesce(next, (SELECT max(open_date) FROM wo)) - n.open_date)::INTEGER AS days, next IS NOT NULL AS finished
      FROM n LEFT JOIN ac ON n.aircraft_id = ac.aircraft_id),
r AS (SELECT x.aircraft_type, x.days, count(*)::BIGINT AS at_risk, count(*) FILTER (WHERE i.finished AND i.days = x.days)::BIGINT AS events
      FROM (SELECT DISTINCT aircraft_type, days FROM i WHERE finished) x JOIN i ON i.aircraft_type IS NOT DISTINCT FROM x.aircraft_type AND i.days >= x.days
      GROUP BY ALL)
SELECT a.aircraft_type, a.days, a.at_risk, a.events, product(1 - b.events::DOUBLE / b.at_risk ORDER BY b.days) AS free_share
FROM r a JOIN r b ON a.aircraft_type IS NOT DISTINCT FROM b.aircraft_type AND b.days <= a.days GROUP BY ALL
""")


def c_check_due_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each aircraft's next C-check is due, to plan hangar slots."""
    return ops.c_check_due_list(common.aircraft(spark, data_dir), common.raw(spark, data_dir, "work_orders"))


C_CHECK_DUE_LIST_SQL = with_clean("""
, j AS (SELECT aircraft_id, max(close_date) AS job_date FROM wo WHERE wo_type = 'Scheduled C-Check' AND status = 'Closed' GROUP BY aircraft_id),
l AS (SELECT ac.aircraft_id, airline, mro_base, last_c_check_date AS register_date, job_date, greatest(last_c_check_date, job_date) AS last_check_date
      FROM ac LEFT JOIN j ON ac.aircraft_id = j.aircraft_id)
SELECT *, (last_check_date + INTERVAL 24 MONTH)::DATE AS due_date,
       (last_check_date + INTERVAL 24 MONTH)::DATE < (SELECT max(open_date) FROM wo) AS overdue FROM l
""")
