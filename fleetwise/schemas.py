"""Declared raw and clean schemas of the six maintenance tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIRCRAFT_MASTER_RAW = _schema(
    ("aircraft_id", T.StringType()),
    ("tail_number", T.StringType()),
    ("msn", T.StringType()),
    ("aircraft_type", T.StringType()),
    ("airline", T.StringType()),
    ("mro_base", T.StringType()),
    ("manufacture_year", T.IntegerType()),
    ("total_flight_hours", T.IntegerType()),
    ("total_cycles", T.IntegerType()),
    ("last_c_check_date", T.StringType()),
    ("engine_health_score", T.DoubleType()),
    ("airframe_condition", T.StringType()),
)

PARTS_INVENTORY_RAW = _schema(
    ("part_id", T.StringType()),
    ("part_number", T.StringType()),
    ("description", T.StringType()),
    ("category", T.StringType()),
    ("unit_cost_usd", MONEY),
    ("qty_on_hand", T.IntegerType()),
    ("reorder_level", T.IntegerType()),
    ("supplier", T.StringType()),
    ("lead_time_days", T.IntegerType()),
    ("is_rotable", T.BooleanType()),
    ("shelf_life_months", T.DoubleType()),
)

TECHNICIANS_RAW = _schema(
    ("technician_id", T.StringType()),
    ("name", T.StringType()),
    ("grade", T.StringType()),
    ("mro_base", T.StringType()),
    ("annual_salary_inr", MONEY),
    ("license_type", T.StringType()),
    ("years_experience", T.IntegerType()),
    ("is_active", T.BooleanType()),
)

WORK_ORDERS_RAW = _schema(
    ("work_order_id", T.StringType()),
    ("aircraft_id", T.StringType()),
    ("primary_part_id", T.StringType()),
    ("lead_technician_id", T.StringType()),
    ("wo_type", T.StringType()),
    ("status", T.StringType()),
    ("open_date", T.DateType()),
    ("close_date", T.DateType()),
    ("planned_duration_days", T.IntegerType()),
    ("actual_duration_days", T.IntegerType()),
    ("delay_days", T.DoubleType()),
    ("delay_reason", T.StringType()),
    ("labour_hours", T.DoubleType()),
    ("labour_cost_inr", MONEY),
    ("parts_cost_inr", T.StringType()),
    ("overhead_cost_inr", MONEY),
    ("defect_code", T.StringType()),
    ("ata_chapter", T.IntegerType()),
    ("findings_summary", T.StringType()),
    ("nrc_raised", T.BooleanType()),
)

SENSOR_FLIGHT_DATA_RAW = _schema(
    ("sensor_record_id", T.StringType()),
    ("aircraft_id", T.StringType()),
    ("reading_date", T.DateType()),
    ("flight_hours_at_reading", T.DoubleType()),
    ("egt_celsius", T.DoubleType()),
    ("oil_pressure_psi", T.DoubleType()),
    ("vibration_ips", T.DoubleType()),
    ("fuel_flow_kgh", T.DoubleType()),
    ("bleed_air_temp_c", T.DoubleType()),
    ("anomaly_flag", T.IntegerType()),
    ("received_at", T.TimestampType()),
)

MAINTENANCE_STANDARDS = _schema(
    ("wo_type", T.StringType()),
    ("min_days", T.IntegerType()),
    ("max_days", T.IntegerType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "aircraft_master": AIRCRAFT_MASTER_RAW,
    "parts_inventory": PARTS_INVENTORY_RAW,
    "technicians": TECHNICIANS_RAW,
    "work_orders": WORK_ORDERS_RAW,
    "sensor_flight_data": SENSOR_FLIGHT_DATA_RAW,
    "maintenance_standards": MAINTENANCE_STANDARDS,
}

# The five maintenance exports, in the order reports list them.
MAINTENANCE_TABLES = (
    "aircraft_master",
    "parts_inventory",
    "technicians",
    "work_orders",
    "sensor_flight_data",
)

# Declared primary keys of the raw tables (work orders have none).
PRIMARY_KEYS = {
    "aircraft_master": "aircraft_id",
    "parts_inventory": "part_id",
    "technicians": "technician_id",
    "sensor_flight_data": "sensor_record_id",
}

# Clean work orders: parts cost parsed from text into money.
WORK_ORDERS_CLEAN = T.StructType(
    [T.StructField("parts_cost_inr", MONEY, True) if f.name == "parts_cost_inr" else f
     for f in WORK_ORDERS_RAW.fields]
)

# Clean fleet register: check date parsed into a date.
AIRCRAFT_MASTER_CLEAN = T.StructType(
    [T.StructField("last_c_check_date", T.DateType(), True) if f.name == "last_c_check_date" else f
     for f in AIRCRAFT_MASTER_RAW.fields]
)

WORK_ORDER_COLUMNS = [f.name for f in WORK_ORDERS_RAW.fields]
SENSOR_COLUMNS = [f.name for f in SENSOR_FLIGHT_DATA_RAW.fields]
