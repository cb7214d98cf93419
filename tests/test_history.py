"""Reports on the order of events, on rows made up for each test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, run_spark, sf_dir
from fleetwise.operators import forecast, history
from fleetwise.operators import views as view_ops
from fleetwise.plans import common, measures, reporting
from fleetwise.plans.common import OPEN_YEAR

WO = "work_order_id string, aircraft_id string, wo_type string, status string, open_date date, close_date date, actual_duration_days int"
READINGS = ("sensor_record_id string, aircraft_id string, reading_date date, received_at timestamp, egt_celsius double, "
            "oil_pressure_psi double, vibration_ips double, anomaly_flag int")
START = dt.date(2024, 1, 1)
AOG = view_ops.AOG


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def jobs(spark, rows):
    """Work orders from (aircraft, opening day, type, duration)."""
    return spark.createDataFrame([(f"WO{i}", a, t, "Closed", None if d is None else day(d), None, n) for i, (a, d, t, n) in enumerate(rows)], WO)


def test_state_before_job_equals_brute_force(spark):
    rnd = random.Random(3)
    readings = []
    for i in range(400):  # one very busy aircraft, late arrivals and readings of one day
        taken = rnd.randrange(60)
        late = dt.timedelta(days=rnd.choice((0, 0, 0, 1, 20)), hours=rnd.randrange(24))
        readings.append((f"S{i:03}", rnd.choice("aaab"), day(taken), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=taken) + late,
                         rnd.choice((None, 800.0 + i)), 1.0, None, i % 2))
    asked = [(rnd.choice(("a", "b", "c", None)), rnd.choice((None, *range(70))), AOG, 1) for _ in range(200)]
    wo = jobs(spark, asked)
    got = {r.work_order_id: (r.sensor_record_id, r.egt_celsius, r.reading_age_days)
           for r in history.engine_state_before_job(wo, spark.createDataFrame(readings, READINGS)).collect()}
    for i, (aircraft, opened, _, _) in enumerate(asked):
        midnight = None if opened is None else dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=opened)
        known = [r for r in readings if opened is not None and r[1] == aircraft and r[2] < day(opened) and r[3] < midnight]
        best = max(known, key=lambda r: (r[2], r[0]), default=None)
        assert got[f"WO{i}"] == ((None, None, None) if best is None else (best[0], best[4], (day(opened) - best[2]).days))


def test_base_load_equals_brute_force(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("aaabcx"), rnd.choice((None, *range(40))), rnd.choice((AOG, "Line")), rnd.choice((None, -1, 0, 1, 2, 9))) for _ in range(150)]
    bases = {"a": "north", "b": "north", "c": None}
    register = spark.createDataFrame(list(bases.items()), "aircraft_id string, mro_base string")
    staff = spark.createDataFrame([("north", True), ("north", False), (None, True)], "mro_base string, is_active boolean")
    expected = {}
    for aircraft, opened, kind, length in rows:
        for n in range(length or 0) if opened is not None and aircraft in bases else ():
            jobs_, aog, craft = expected.setdefault((bases[aircraft], day(opened + n)), [0, 0, set()])
            expected[bases[aircraft], day(opened + n)] = [jobs_ + 1, aog + (kind == AOG), craft | {aircraft}]
    got = history.base_load_by_day(jobs(spark, rows), register, staff).collect()
    assert {(r.mro_base, r.day): (r.jobs, r.aog_jobs, r.aircraft, r.active_technicians) for r in got} == {
        k: (n, aog, len(craft), int(k[0] == "north")) for k, (n, aog, craft) in expected.items()}
    assert len(got) == len(expected)


def test_a_gap_of_thirty_days_continues_a_series(spark):
    rows = [("a", 21, day(d), code, Decimal("1.50"), None, Decimal("2.00"), AOG) for d, code in ((0, "x"), (30, "y"), (60, "x"), (91, "x"), (10, None))]
    wo = spark.createDataFrame(rows, "aircraft_id string, ata_chapter int, open_date date, defect_code string, labour_cost_inr decimal(15,2), "
                                     "parts_cost_inr decimal(15,2), overhead_cost_inr decimal(15,2), wo_type string")
    assert [tuple(r) for r in history.repeat_defects(wo).collect()] == [("a", 21, day(0), day(60), 3, 3, Decimal("10.50"))]


def test_survival_curve_worked_by_hand(spark):
    # Lengths 3 and 5 end with an event; the data end after 4 days of the third.
    wo = jobs(spark, [("a", 0, AOG, 1), ("a", 3, AOG, 1), ("a", 3, AOG, 2), ("a", 8, AOG, 1), ("a", 12, "Line", 1), (None, 1, AOG, 1)])
    got = history.time_to_next_aog(wo, spark.createDataFrame([("a", "T")], "aircraft_id string, aircraft_type string")).orderBy("days").collect()
    assert [(r.aircraft_type, r.days, r.at_risk, r.events) for r in got] == [("T", 3, 3, 1), ("T", 5, 1, 1)]
    assert [r.free_share for r in got] == pytest.approx([2 / 3, 0])


def test_checks_fall_due_on_the_last_day_of_short_months(spark):
    register = spark.createDataFrame([("a", None, None, dt.date(2024, 2, 29)), ("b", None, None, None), ("c", None, None, dt.date(2020, 1, 5))],
                                     "aircraft_id string, airline string, mro_base string, last_c_check_date date")
    wo = spark.createDataFrame([("c", history.C_CHECK, "Closed", day(0), dt.date(2021, 5, 6)), ("b", history.C_CHECK, "Deferred", day(0), day(3))],
                               "aircraft_id string, wo_type string, status string, open_date date, close_date date")
    got = {r.aircraft_id: (r.last_check_date, r.due_date, r.overdue) for r in history.c_check_due_list(register, wo).collect()}
    assert got == {"a": (dt.date(2024, 2, 29), dt.date(2026, 2, 28), False), "b": (None, None, None), "c": (dt.date(2021, 5, 6), dt.date(2023, 5, 6), True)}


def test_training_never_looks_into_the_test_period(spark):
    readings = spark.createDataFrame([(day(n),) for n in range(0, 101)], "reading_date date")
    start, last = forecast.test_period(readings)
    assert (start, last) == (day(80), day(100))
    assert readings.where(forecast.before_test(start)).agg(F.max("reading_date")).first()[0] == day(65)
    assert forecast.test_period(readings.limit(0)) is None


def test_aircraft_are_judged_by_their_latest_reading_alone(spark):
    rows = [("S2", "a", day(3), None, 1.0, None, None, 1), ("S10", "a", day(3), None, 2.0, None, None, 1), ("S9", "a", day(1), None, 3.0, None, None, 0),
            ("S1", "b", day(0), None, None, None, None, None)]
    latest = forecast.latest_readings(spark.createDataFrame(rows, READINGS))
    assert {tuple(r) for r in latest.collect()} == {rows[0], rows[3]} and latest.count() == 2


def test_inspections_keep_their_distance_and_avoid_later_events(spark):
    scored = [(f"S{n}", "a", day(n), dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n), p)
              for n, p in ((0, 0.95), (5, 0.95), (13, 0.95), (14, 0.5), (27, 0.95), (28, 0.35))]
    readings = spark.createDataFrame(scored, "sensor_record_id string, aircraft_id string, reading_date date, received_at timestamp, probability double")
    found = forecast.inspections(readings, day(0), day(60), thresholds=(30, 90))
    assert sorted((r.threshold_pct, r.inspected) for r in found.collect()) == [(30, day(0)), (30, day(14)), (30, day(28)), (90, day(0)), (90, day(27))]
    wo = jobs(spark, [("a", 0, AOG, 3), ("a", 14, AOG, 3), ("a", 15, AOG, None), ("a", 43, AOG, 7), (None, 9, AOG, 1), ("a", 9, "Line", 1)])
    got = {r.threshold_pct: r for r in forecast.price_inspections(found, wo, day(0), day(60), thresholds=(30, 90, 99)).collect()}
    assert tuple(got[30])[1:6] == (3, 5, 14, 2, 3) and tuple(got[90])[1:6] == (2, 5, 14, 1, 3)
    assert got[30].net_benefit == Decimal("4500000.00") and got[30].roi_pct == 300.0
    assert tuple(got[99])[1:6] == (0, 5, 14, 0, 0) and got[99].roi_pct is None


@pytest.fixture(scope="module")
def layer(spark):
    data = sf_dir("sf0.01")
    for _ in range(2):  # a second run replaces the first
        counts = reporting.build_reporting_layer(spark, data, "test_reporting", tempfile.mkdtemp(prefix="fleetwise-layer-")).collect()
    assert len(counts) == 8
    return data, "test_reporting"


def test_stored_views_equal_the_reports(spark, layer):
    data, database = layer
    later = spark.newSession()
    wo, ac, tech = common.work_orders(spark, data), common.aircraft(spark, data), common.technicians(spark, data)
    expected = {"vw_work_order_kpi": view_ops.work_order_kpi(wo, ac, tech), "vw_aircraft_risk_summary": view_ops.aircraft_risk_summary(ac, wo),
                "vw_delay_analysis": view_ops.delay_analysis(wo)}
    for name, report in expected.items():
        assert_same_rows(run_spark(later.table(f"{database}.{name}")), run_spark(report))


def test_jobs_run_on_the_stored_tables(spark, layer):
    data, database = layer
    assert_same_rows(run_spark(measures.kpi_by_airline_year(spark, f"catalog:{database}")), run_spark(measures.kpi_by_airline_year(spark, data)))


def test_stored_work_orders_prune_years_and_join_on_the_id_without_a_shuffle(spark, layer):
    orders = spark.table(f"{layer[1]}.work_orders")
    year = orders.where(F.col(OPEN_YEAR) == 2023)
    assert 0 < len(year.inputFiles()) and year.select("open_date").where("year(open_date) <> 2023").isEmpty()
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(open_year" in plan
    joined = orders.hint("merge").join(orders.select("work_order_id", F.col("status").alias("other")), "work_order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
