"""Cleaning operators: one rule per column, applied as projections.

Every rule is a ``select``/``withColumn`` over the input, so Catalyst fuses
successive rules into one projection and the scan reads each column once.
Cleaning never adds, drops or merges rows; de-duplication is a separate,
explicit step because only some analyses want it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwise.functions import cleaning as fc

SENSOR_MEASURES = (
    "flight_hours_at_reading",
    "egt_celsius",
    "oil_pressure_psi",
    "vibration_ips",
    "fuel_flow_kgh",
    "bleed_air_temp_c",
)


def update_where(df: DataFrame, column: str, value: Column, condition: Column) -> DataFrame:
    """Rewrite ``column`` with ``value`` where ``condition`` is true; a false
    or null condition keeps the old value (an SQL ``UPDATE ... WHERE``)."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def normalize_case(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, fc.normalize_case(column))


def normalize_id_prefix(df: DataFrame, column: str, prefix: str = "WO") -> DataFrame:
    return df.withColumn(column, fc.normalize_id_prefix(column, prefix))


def strip_currency(df: DataFrame, column: str, symbol: str = fc.RUPEE) -> DataFrame:
    return update_where(df, column, fc.strip_currency(column, symbol), F.col(column).contains(symbol))


def parse_money(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, fc.parse_money(column))


def parse_iso_date(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.try_to_date(F.col(column), "yyyy-MM-dd"))


def parse_mixed_dates(df: DataFrame, column: str, formats: tuple[str, ...] = fc.CHECK_DATE_FORMATS) -> DataFrame:
    return df.withColumn(column, fc.parse_mixed_dates(column, formats))


def impute_constant(df: DataFrame, column: str, value) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def impute_mean(df: DataFrame, column: str, scale: int = 2) -> DataFrame:
    """Fill nulls with the whole-table mean of the non-null values, rounded
    half away from zero to ``scale`` places; an all-null column stays null.

    The mean is a one-row global aggregate (partial sums per task, one tiny
    final merge) joined back as a broadcast scalar, so no task ever holds
    more than its own partition.  The sum is exact decimal arithmetic.
    """
    dtype = df.schema[column].dataType
    stat = df.agg(
        F.round(F.try_divide(F.sum(column), F.count(column)), scale).cast(dtype).alias("_fill")
    )
    return (df.crossJoin(F.broadcast(stat))
              .withColumn(column, F.coalesce(F.col(column), F.col("_fill")))
              .drop("_fill"))


def clean_work_orders(raw: DataFrame) -> DataFrame:
    """Canonical ``WO`` id prefix and parts cost parsed into money; nulls and
    every other column unchanged, repeated rows kept."""
    return raw.withColumns({
        "work_order_id": fc.normalize_id_prefix("work_order_id", "WO"),
        "parts_cost_inr": fc.parse_money("parts_cost_inr"),
    })


def distinct_work_orders(raw: DataFrame) -> DataFrame:
    """Collapse exact repeats of a work order into one row.

    The export only repeats a job as an exact copy under the same raw
    ``work_order_id``, so de-duplicating on that key is the same as a
    full-row distinct while hashing one short column; the other columns are
    carried through ``first`` aggregates that Catalyst prunes when unused.
    """
    return raw.dropDuplicates(["work_order_id"])


def clean_distinct_work_orders(raw: DataFrame) -> DataFrame:
    """Work orders as most analyses want them: repeats once, then cleaned."""
    return clean_work_orders(distinct_work_orders(raw))


def clean_aircraft_master(raw: DataFrame) -> DataFrame:
    """Unified airframe condition case and check dates parsed from four
    day-first text formats; everything else unchanged.  Cleaning an already
    clean register changes nothing (dates that are dates stay as they are)."""
    dates = F.col("last_c_check_date")
    if isinstance(raw.schema["last_c_check_date"].dataType, T.StringType):
        dates = fc.parse_mixed_dates(dates)
    return raw.withColumns({
        "last_c_check_date": dates,
        "airframe_condition": fc.normalize_case("airframe_condition"),
    })


def clean_parts_inventory(raw: DataFrame, shelf_life_default: float = 24) -> DataFrame:
    """Missing unit costs take the catalogue mean, missing shelf lives 24."""
    out = impute_mean(raw, "unit_cost_usd")
    return impute_constant(out, "shelf_life_months", shelf_life_default).select(*raw.columns)


def readings_with_nulls(raw: DataFrame) -> DataFrame:
    """Engine readings with NaN measures turned into nulls."""
    return raw.withColumns({c: fc.nan_to_null(c) for c in SENSOR_MEASURES if c in raw.columns})


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per ``sensor_record_id`` (repeats are exact copies), NaN as null.

    The short text columns join the de-duplication key (copies agree on
    them anyway), so every other column is fixed-width and Spark can
    de-duplicate with a hash aggregate instead of sorting.
    """
    return readings_with_nulls(raw.dropDuplicates(["sensor_record_id", "aircraft_id", "reading_date"]))


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply every cleaning rule to its table; row counts never change.

    Technicians are kept as loaded, and so are readings unless their dates are
    still text; work orders keep their
    repeated rows so that the cleaned table still reconciles with the export.
    """
    out = dict(raw)
    if "work_orders" in raw:
        out["work_orders"] = clean_work_orders(raw["work_orders"])
    if "aircraft_master" in raw:
        out["aircraft_master"] = clean_aircraft_master(raw["aircraft_master"])
    if "parts_inventory" in raw:
        out["parts_inventory"] = clean_parts_inventory(raw["parts_inventory"])
    if "sensor_flight_data" in raw and isinstance(raw["sensor_flight_data"].schema["reading_date"].dataType, T.StringType):
        out["sensor_flight_data"] = parse_iso_date(raw["sensor_flight_data"], "reading_date")
    return out
