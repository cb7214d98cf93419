"""Table loading shared by the jobs, and the matching SQL building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import cleaning
from fleetwise.sources.tables import is_clean_layer, read_table

OPEN_YEAR = "open_year"  # by which the clean work orders are partitioned


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean work orders, each exact repeat counted once."""
    if is_clean_layer(data_dir):
        return raw(spark, data_dir, "work_orders").drop(OPEN_YEAR)
    return cleaning.clean_distinct_work_orders(raw(spark, data_dir, "work_orders"))


def aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned fleet register."""
    if is_clean_layer(data_dir):
        return raw(spark, data_dir, "aircraft_master")
    return cleaning.clean_aircraft_master(raw(spark, data_dir, "aircraft_master"))


def technicians(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "technicians")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine readings, one row per sensor_record_id, NaN as null."""
    if is_clean_layer(data_dir):
        return raw(spark, data_dir, "sensor_flight_data")
    return cleaning.distinct_readings(raw(spark, data_dir, "sensor_flight_data"))


# SQL building blocks (DuckDB).  ``CLEAN_WORK_ORDERS_SQL`` is the cleaned,
# de-duplicated work-order table; ``CLEAN_AIRCRAFT_SQL`` the cleaned register;
# ``DISTINCT_READINGS_SQL`` the readings with repeats once and NaN as null.
CLEAN_WORK_ORDERS_SQL = """
SELECT CASE WHEN lower(substr(work_order_id, 1, 2)) = 'wo'
            THEN 'WO' || substr(work_order_id, 3) ELSE work_order_id END AS work_order_id,
       aircraft_id, primary_part_id, lead_technician_id, wo_type, status, open_date,
       close_date, planned_duration_days, actual_duration_days, delay_days, delay_reason,
       labour_hours, labour_cost_inr,
       TRY_CAST(regexp_replace(parts_cost_inr, '[₹,]', '', 'g') AS DECIMAL(15,2)) AS parts_cost_inr,
       overhead_cost_inr, defect_code, ata_chapter, findings_summary, nrc_raised
FROM (SELECT DISTINCT * FROM work_orders)
"""

CLEAN_AIRCRAFT_SQL = """
SELECT aircraft_id, tail_number, msn, aircraft_type, airline, mro_base, manufacture_year,
       total_flight_hours, total_cycles,
       CASE WHEN regexp_full_match(last_c_check_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 THEN try_strptime(last_c_check_date, '%d-%m-%Y')::DATE
            WHEN regexp_full_match(last_c_check_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN try_strptime(last_c_check_date, '%Y/%m/%d')::DATE
            WHEN regexp_full_match(last_c_check_date, '[0-9]{2} [A-Za-z]{3} [0-9]{4}')
                 THEN try_strptime(last_c_check_date, '%d %b %Y')::DATE
            WHEN regexp_full_match(last_c_check_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
                 THEN try_strptime(last_c_check_date, '%d-%b-%y')::DATE
       END AS last_c_check_date,
       engine_health_score,
       CASE WHEN airframe_condition IS NULL THEN NULL
            ELSE upper(substr(airframe_condition, 1, 1)) || lower(substr(airframe_condition, 2)) END
         AS airframe_condition
FROM aircraft_master
"""

DISTINCT_READINGS_SQL = """
SELECT sensor_record_id, aircraft_id, reading_date,
       CASE WHEN isnan(flight_hours_at_reading) THEN NULL ELSE flight_hours_at_reading END AS flight_hours_at_reading,
       CASE WHEN isnan(egt_celsius) THEN NULL ELSE egt_celsius END AS egt_celsius,
       CASE WHEN isnan(oil_pressure_psi) THEN NULL ELSE oil_pressure_psi END AS oil_pressure_psi,
       CASE WHEN isnan(vibration_ips) THEN NULL ELSE vibration_ips END AS vibration_ips,
       CASE WHEN isnan(fuel_flow_kgh) THEN NULL ELSE fuel_flow_kgh END AS fuel_flow_kgh,
       CASE WHEN isnan(bleed_air_temp_c) THEN NULL ELSE bleed_air_temp_c END AS bleed_air_temp_c,
       anomaly_flag, received_at
FROM (SELECT DISTINCT * FROM sensor_flight_data)
"""


def with_clean(sql: str) -> str:
    """Prefix a statement with the cleaned tables as common table expressions
    ``wo`` (work orders), ``ac`` (register) and ``rd`` (readings).  A
    statement that starts with ``, name AS (...)`` adds further expressions
    to the same list."""
    body = sql.lstrip()
    sep = " " if body.startswith(",") else "\n"
    return (f"WITH wo AS ({CLEAN_WORK_ORDERS_SQL}), ac AS ({CLEAN_AIRCRAFT_SQL}), "
            f"rd AS ({DISTINCT_READINGS_SQL}){sep}{body}")
