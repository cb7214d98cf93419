"""Maintenance business-case jobs over the clean work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import economics as ops
from fleetwise.plans import common
from fleetwise.plans.common import with_clean


def _scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.maintenance_scenarios(common.work_orders(spark, data_dir))


def maintenance_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactive against proactive cost per aircraft and year."""
    return _scenarios(spark, data_dir)


_SCENARIOS = """
SELECT aircraft_id, year(open_date)::INTEGER AS open_year, count(*)::BIGINT AS job_count,
       count(*) FILTER (WHERE wo_type = 'Unscheduled AOG')::BIGINT AS aog_events,
       coalesce(sum(actual_duration_days) FILTER (WHERE wo_type = 'Unscheduled AOG'), 0)::BIGINT AS aog_days,
       CAST(coalesce(sum(actual_duration_days) FILTER (WHERE wo_type = 'Unscheduled AOG'), 0) * 2000000
            AS DECIMAL(25,2)) AS reactive_cost,
       CAST(500000 AS DECIMAL(25,2)) AS proactive_cost,
       CAST(coalesce(sum(actual_duration_days) FILTER (WHERE wo_type = 'Unscheduled AOG'), 0) * 2000000 - 500000
            AS DECIMAL(25,2)) AS savings
FROM wo GROUP BY aircraft_id, year(open_date)
"""

MAINTENANCE_SCENARIOS_SQL = with_clean(_SCENARIOS)


def maintenance_business_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario, NPV/ROI/break-even and payback sheets, one row per year."""
    return ops.business_case(_scenarios(spark, data_dir))


MAINTENANCE_BUSINESS_CASE_SQL = with_clean(f"""
, sc AS ({_SCENARIOS}),
y AS (SELECT open_year, count(*)::BIGINT AS aircraft_years, sum(aog_events)::BIGINT AS aog_events,
             sum(aog_days)::BIGINT AS aog_days, CAST(sum(reactive_cost) AS DECIMAL(25,2)) AS reactive_cost,
             CAST(sum(proactive_cost) AS DECIMAL(25,2)) AS proactive_cost,
             CAST(sum(savings) AS DECIMAL(25,2)) AS savings
      FROM sc GROUP BY open_year)
SELECT open_year, aircraft_years, aog_events, aog_days, reactive_cost, proactive_cost, savings,
       savings::DOUBLE * (1.0::DOUBLE / pow(1.1::DOUBLE, 1) + 1.0::DOUBLE / pow(1.1::DOUBLE, 2)
                          + 1.0::DOUBLE / pow(1.1::DOUBLE, 3)) AS npv_3yr,
       100.0::DOUBLE * savings::DOUBLE / nullif(proactive_cost::DOUBLE, 0) AS roi_pct,
       proactive_cost::DOUBLE / nullif(reactive_cost::DOUBLE / nullif(aog_events::DOUBLE, 0), 0) AS break_even_events,
       proactive_cost::DOUBLE / 2000000.0::DOUBLE AS break_even_days,
       reactive_cost AS expected_saving,
       reactive_cost::DOUBLE / nullif(aircraft_years::DOUBLE, 0) AS saving_per_aircraft,
       CAST(reactive_cost - proactive_cost AS DECIMAL(25,2)) AS net_benefit,
       12.0::DOUBLE * proactive_cost::DOUBLE / nullif(reactive_cost::DOUBLE, 0) AS payback_months
FROM y
""")


def sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net savings per year over AOG day cost and share of days prevented."""
    return ops.sensitivity_grid(_scenarios(spark, data_dir))


SENSITIVITY_GRID_SQL = with_clean(f"""
, sc AS ({_SCENARIOS}),
y AS (SELECT open_year, sum(aog_days) AS aog_days, sum(proactive_cost) AS proactive_cost FROM sc GROUP BY open_year),
g AS (SELECT c::BIGINT AS aog_day_cost, s::DOUBLE AS prevented_share
      FROM (VALUES (1800000), (2000000), (2500000)) a(c), (VALUES (0.25), (0.50), (0.75)) b(s)),
n AS (SELECT open_year, aog_day_cost, prevented_share,
             prevented_share * aog_days::DOUBLE * aog_day_cost::DOUBLE - proactive_cost::DOUBLE AS net_savings,
             proactive_cost FROM y, g)
SELECT open_year, aog_day_cost, prevented_share, net_savings,
       100.0::DOUBLE * net_savings / nullif(proactive_cost::DOUBLE, 0) AS roi_pct,
       CASE WHEN 100.0::DOUBLE * net_savings / nullif(proactive_cost::DOUBLE, 0) < 0 THEN 'red'
            WHEN 100.0::DOUBLE * net_savings / nullif(proactive_cost::DOUBLE, 0) < 100 THEN 'yellow'
            WHEN proactive_cost <> 0 THEN 'green' END AS band
FROM n
""")


def investment_recovery_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection investment, expected saving, net benefit and payback per
    airline."""
    return ops.investment_recovery(_scenarios(spark, data_dir), common.aircraft(spark, data_dir))


INVESTMENT_RECOVERY_BY_AIRLINE_SQL = with_clean(f"""
, sc AS ({_SCENARIOS}),
a AS (SELECT ac.airline, count(DISTINCT sc.aircraft_id)::BIGINT AS aircraft,
             CAST(sum(sc.proactive_cost) AS DECIMAL(25,2)) AS investment,
             sum(sc.reactive_cost)::DOUBLE AS react
      FROM sc LEFT JOIN ac ON sc.aircraft_id = ac.aircraft_id GROUP BY ac.airline)
SELECT airline, aircraft, investment, 1.0::DOUBLE * react AS expected_saving,
       1.0::DOUBLE * react / nullif(aircraft::DOUBLE, 0) AS saving_per_aircraft,
       1.0::DOUBLE * react - investment::DOUBLE AS net_benefit,
       12.0::DOUBLE * investment::DOUBLE / nullif(1.0::DOUBLE * react, 0) AS payback_months
FROM a
""")
