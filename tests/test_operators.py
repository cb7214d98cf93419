"""Edge cases and laws of the operators, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetwise.functions import bands, cleaning as fc
from fleetwise.operators import cleaning, derivations, economics, measures, profiling, risk, views
from fleetwise.operators.quantiles import approx_quantiles, exact_quantiles
from fleetwise.schemas import WORK_ORDERS_RAW


def col_values(df, c):
    if isinstance(c, int):
        c = df.columns[c]
    return [r[0] for r in df.select(c).collect()]


def test_normalize_case(spark):
    df = spark.createDataFrame([("FAIR",), ("good",), ("VERY GOOD",), ("",), (None,), ("gOOD",)], "c string")
    assert col_values(df.select(fc.normalize_case("c")), 0) == ["Fair", "Good", "Very good", "", None, "Good"]


def test_normalize_id_prefix(spark):
    df = spark.createDataFrame([("wo01",), ("Wo0a",), ("xx01",), (None,), ("WO7",)], "c string")
    assert col_values(df.select(fc.normalize_id_prefix("c")), 0) == ["WO01", "WO0a", "xx01", None, "WO7"]


def test_strip_currency_and_parse_money(spark):
    df = spark.createDataFrame([("₹1,234,567.89",), ("₹1,20,000",), ("n/a",), ("",), ("-",), (None,),
                                ("1951573",), ("882,522.10",)], "c string")
    assert col_values(df.select(fc.strip_currency("c")), 0)[0] == "1,234,567.89"
    got = col_values(df.select(fc.parse_money("c")), 0)
    assert got == [Decimal("1234567.89"), Decimal("120000.00"), None, None, None, None,
                   Decimal("1951573.00"), Decimal("882522.10")]


def test_parse_mixed_dates(spark):
    vals = ["29-01-2024", "2024/01/29", "29 Jan 2024", "29-Jan-24", "06-07-2023", "31-02-2024", None,
            "", "N/A", "2023-13-05"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    d = dt.date(2024, 1, 29)
    assert col_values(df.select(fc.parse_mixed_dates("c")), 0) == [d, d, d, d, dt.date(2023, 7, 6)] + [None] * 5


def test_impute_mean_and_constant(spark):
    df = spark.createDataFrame([(1, Decimal("10")), (2, None), (3, Decimal("30.01"))], "k int, v decimal(15,2)")
    out = cleaning.impute_mean(df, "v").orderBy("k")
    # mean of 10 and 30.01 is 20.005, rounded half away from zero
    assert col_values(out, "v") == [Decimal("10.00"), Decimal("20.01"), Decimal("30.01")]
    empty = spark.createDataFrame([(1, None), (2, None)], "k int, v decimal(15,2)")
    assert col_values(cleaning.impute_mean(empty, "v"), "v") == [None, None]
    shelf = spark.createDataFrame([(None,), (12.0,)], "s double")
    assert col_values(cleaning.impute_constant(shelf, "s", 24), "s") == [24.0, 12.0]


def _wo(spark, rows):
    base = {f.name: None for f in WORK_ORDERS_RAW.fields}
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], WORK_ORDERS_RAW)


def test_clean_work_orders_is_idempotent_and_keeps_rows(spark):
    raw = _wo(spark, [{"work_order_id": "wo000000001", "parts_cost_inr": "₹12,34,567.89"},
                      {"work_order_id": "wo000000001", "parts_cost_inr": "₹12,34,567.89"},
                      {"work_order_id": None, "parts_cost_inr": "TBC"}])
    once = cleaning.clean_work_orders(raw)
    twice = cleaning.clean_work_orders(once.withColumn("parts_cost_inr", F.col("parts_cost_inr").cast("string")))
    assert once.count() == 3
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert col_values(cleaning.distinct_work_orders(raw), "work_order_id").count("wo000000001") == 1


def test_total_cost_and_overrun(spark):
    df = spark.createDataFrame([(Decimal(100), Decimal(200), Decimal(30), 5, 3),
                                (Decimal(100), None, Decimal(30), 1, 4),
                                (Decimal(1), Decimal(1), Decimal(1), 5, 0)],
                               "l decimal(15,2), p decimal(15,2), o decimal(15,2), a int, pl int")
    out = df.select(views.total_cost(F.col("l"), F.col("p"), F.col("o")).alias("t"),
                    views.overrun_pct(F.col("a"), F.col("pl")).alias("r")).collect()
    assert [r.t for r in out] == [Decimal("330.00"), None, Decimal("3.00")]
    assert [r.r for r in out] == [66.67, -75.0, None]


def test_bands(spark):
    df = spark.createDataFrame([(2.0,), (2.01,), (5.0,), (5.01,), (None,)], "v double")
    assert col_values(df.select(bands.delay_band(F.col("v"))), 0) == [
        "Low Risk", "Medium Risk", "Medium Risk", "High Risk", "Low Risk"]
    df = spark.createDataFrame([(0.0,), (30.0,), (30.01,), (60.0,), (100.0,), (100.01,)], "v double")
    assert col_values(df.select(bands.risk_band(F.col("v"))), 0) == [
        None, "Low Risk", "Medium Risk", "Medium Risk", "High Risk", None]


def test_delayed_orders_and_joins(spark):
    wo = _wo(spark, [{"work_order_id": "A", "aircraft_id": "AC1", "lead_technician_id": "T1",
                      "delay_reason": "No Delay"},
                     {"work_order_id": "B", "aircraft_id": "AC1", "lead_technician_id": "T9",
                      "delay_reason": "Weather Hold", "delay_days": 4.0, "wo_type": "Unscheduled AOG"},
                     {"work_order_id": "C", "aircraft_id": "AC1", "lead_technician_id": None, "delay_reason": None}])
    wo = cleaning.clean_work_orders(wo)
    assert col_values(views.delayed_orders(wo), "work_order_id") == ["B"]
    ac = spark.createDataFrame([("AC1", "VT-1", "M", "Air", "B", 70.0, "Good"),
                                ("AC2", "VT-2", "M", "Air", "B", 80.0, "Fair")],
                               "aircraft_id string, tail_number string, aircraft_type string, airline string, "
                               "mro_base string, engine_health_score double, airframe_condition string") \
        .withColumns({"manufacture_year": F.lit(2010), "total_flight_hours": F.lit(1000)})
    tech = spark.createDataFrame([("T1", "N", "L1", "Cat A", 3)],
                                 "technician_id string, name string, grade string, license_type string, "
                                 "years_experience int")
    assert col_values(views.work_order_kpi(wo, ac, tech), "work_order_id") == ["A"]
    risk = {r.aircraft_id: r for r in views.aircraft_risk_summary(ac, wo).collect()}
    assert len(risk) == 2
    assert (risk["AC2"].total_work_orders, risk["AC2"].aog_count, risk["AC2"].avg_delay_days,
            risk["AC2"].total_labour_cost, risk["AC2"].avg_labour_cost, risk["AC2"].performance_category) == \
        (0, 0, None, None, None, "Low Risk")
    assert risk["AC1"].total_work_orders == 3 and risk["AC1"].aog_count == 1


def test_describe_quartiles_and_histogram(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    d = profiling.describe_numeric(df, ["x"]).first()
    assert (d["count"], d.p25, d.p50, d.p75, d["min"], d["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    h = profiling.histogram(spark.createDataFrame([(0.0,), (1.0,), (30.0,), (None,)], "x double"), "x", 3)
    assert col_values(h, "row_count") == [2, 0, 1]
    same = profiling.histogram(spark.createDataFrame([(5.0,), (5.0,)], "x double"), "x", 30)
    assert sum(col_values(same, "row_count")) == 2 and same.count() == 30
    assert profiling.histogram(spark.createDataFrame([(None,)], "x double"), "x", 30).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 10, 101, 4000, 200_000])
def test_exact_quantiles_of_any_number_of_values(spark, n):
    rng = np.random.default_rng(n)
    groups = {"spread": rng.normal(size=n), "tied": rng.integers(0, 4, n).astype(float), "tailed": np.exp(rng.normal(size=n) * 9)}
    rows = pd.DataFrame({"k": np.repeat(list(groups), n), "v": np.concatenate(list(groups.values()))})
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    got = {r.k: r for r in exact_quantiles(spark.createDataFrame(rows), "k", "v", probs).collect()}
    for name, values in groups.items():
        assert [got[name][f"q{i}"] for i in range(len(probs))] == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-9)


def test_quantiles_stay_exact_with_a_coarse_sketch(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.zeros(800), rng.exponential(size=200) * 50]).round(3)
    df = spark.createDataFrame([("a", float(v)) for v in values], "k string, v double")
    probs = (0.1, 0.25, 0.5, 0.75, 0.999)
    got = exact_quantiles(df, "k", "v", probs, accuracy=20, margin=0.0001).first()
    for i, w in enumerate(np.quantile(values, probs)):
        assert got[f"q{i}"] == pytest.approx(w, abs=1e-9)
    approx = approx_quantiles(df, "k", "v", (0.25, 0.5, 0.75)).first()
    s = np.sort(values)
    for i, q in enumerate((0.25, 0.5, 0.75)):
        ranks = np.nonzero(s == approx[f"q{i}"])[0]
        assert ranks.size and np.min(np.abs(ranks - q * len(s))) <= 0.01 * len(s)


def test_schedule_rules(spark):
    std = spark.createDataFrame([("Line Maintenance", 1, 8)], "wo_type string, min_days int, max_days int")
    wo = spark.createDataFrame([("A", "Line Maintenance", 8, 4, 3.5), ("B", "Line Maintenance", 7, 4, 2.5)],
                               "work_order_id string, wo_type string, actual_duration_days int, "
                               "planned_duration_days int, delay_days double")
    out = derivations.schedule_delay(wo, std).orderBy("work_order_id").collect()
    assert [(r.expected_planned_days, r.expected_delay_days) for r in out] == [(4, 3.5), (4, 2.5)]
    assert derivations.schedule_delay_check(wo, std).count() == 0
    gate = spark.createDataFrame([(3.5, "Part AOG"), (2.5, "Part AOG"), (None, "Part AOG"), (4.0, None)],
                                 "d double, r string")
    assert col_values(gate.select(derivations.gate_delay_reason(F.col("r"), F.col("d"))), 0) == [
        "Part AOG", "No Delay", "No Delay", None]


def test_business_case_vectors(spark):
    sc = spark.createDataFrame([(2024, Decimal("24000000"), Decimal("5000000"), Decimal("19000000"), 12, 12)],
                               "open_year int, reactive_cost decimal(25,2), proactive_cost decimal(25,2), "
                               "savings decimal(25,2), aog_events bigint, aog_days bigint")
    r = economics.business_case(sc).first()
    assert round(r.npv_3yr, 2) == 47250187.83 and r.roi_pct == pytest.approx(380.0)
    ten = spark.createDataFrame([(f"AC{i}", 2024, Decimal("500000"), Decimal("4500000")) for i in range(10)],
                                "aircraft_id string, open_year int, proactive_cost decimal(25,2), "
                                "reactive_cost decimal(25,2)")
    reg = spark.createDataFrame([(f"AC{i}", "Air") for i in range(10)], "aircraft_id string, airline string")
    rec = economics.investment_recovery(ten, reg).first()
    assert round(rec.payback_months, 2) == 1.33 and rec.net_benefit == 40_000_000


def test_measures_on_empty_input(spark):
    wo = cleaning.clean_work_orders(_wo(spark, []))
    k = measures.kpi_summary(wo).first()
    assert (k.job_count, k.closed_count, k.closed_pct, k.total_labour_cost) == (0, 0, None, None)
    assert measures.closed_pct(wo).first().closed_pct is None


def test_numeric_only_sum(spark):
    raw = _wo(spark, [{"parts_cost_inr": "100.50"}, {"parts_cost_inr": "₹200.00"}, {"parts_cost_inr": None},
                      {"parts_cost_inr": "-7"}, {"parts_cost_inr": "1.234"}])
    r = measures.numeric_only_sum(raw).first()
    assert (r.numeric_parts_total, r.numeric_rows, r.text_rows) == (Decimal("93.50"), 2, 2)


def test_cleaning_register_and_parts_twice_changes_nothing(spark):
    from conftest import sf_dir
    from fleetwise.sources.tables import read_table
    data = sf_dir("odd")
    ac = cleaning.clean_aircraft_master(read_table(spark, data, "aircraft_master"))
    again = cleaning.clean_aircraft_master(ac)
    assert ac.exceptAll(again).count() == 0 and again.exceptAll(ac).count() == 0
    conds = {r[0] for r in ac.select("airframe_condition").distinct().collect()}
    assert conds <= {None, "Excellent", "Good", "Fair", "Poor"}
    parts = cleaning.clean_parts_inventory(read_table(spark, data, "parts_inventory"))
    assert parts.exceptAll(cleaning.clean_parts_inventory(parts)).count() == 0
    assert parts.filter("unit_cost_usd is null or shelf_life_months is null").count() == 0


def test_risk_ranking_ties_nulls_and_k(spark):
    from fleetwise.operators import risk
    rows = [("AC5", 50.0), ("AC1", 50.0), ("AC2", None), ("AC3", 100.0), ("AC4", 0.0), ("AC6", 49.999),
            ("AC0", None), ("AC7", 100.0)]
    summary = spark.createDataFrame(rows, "aircraft_id string, avg_risk_score double")
    got = [(r.aircraft_id, r.rank_position) for r in risk.risk_ranking(summary).collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(a, i + 1) for i, (a, _) in enumerate(want)]
    assert [r.aircraft_id for r in risk.risk_ranking(summary, k=3).collect()] == ["AC3", "AC7", "AC1"]


def test_risk_by_airline_counts_each_aircraft_once(spark):
    summary = spark.createDataFrame(
        [("A1", 10.0, 2, "Low Risk"), ("A2", 50.0, None, "Medium Risk"), ("A3", None, 1, None)],
        "aircraft_id string, avg_risk_score double, total_anomalies long, risk_category string")
    register = spark.createDataFrame([("A1", "North"), ("A2", "North"), ("A4", "South")], "aircraft_id string, airline string")
    got = {r.airline: tuple(r)[1:] for r in risk.risk_by_airline(summary, register).collect()}
    assert got == {"North": (2, 30.0, 2, 1, 1, 0), None: (1, None, 1, 0, 0, 0)}


def year_of_readings(spark):
    """Two made-up readings a day of one aircraft, for 300 days."""
    return spark.range(600).selectExpr(
        "concat('SNS', 1000 + id) AS sensor_record_id", "'AC1' AS aircraft_id", "date_add(date'2024-01-01', int(id / 2)) AS reading_date",
        "800.0D + id AS egt_celsius", "0.1D AS vibration_ips", "50.0D AS oil_pressure_psi", "0 AS anomaly_flag")
