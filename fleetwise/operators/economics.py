"""Maintenance economics: reactive against proactive maintenance.

Reactive cost is the revenue lost while aircraft are on ground (AOG days
times a day cost); proactive cost is one planned inspection per aircraft and
year with any job.  The scenario table has one row per aircraft-year, so it
is bounded by the fleet size times the years covered, and every sheet below
is a small aggregate of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.bands import roi_band
from fleetwise.operators.views import is_aog

AOG_DAY_COST = 2_000_000
INSPECTION_COST = 500_000
DISCOUNT_RATE = 0.10
NPV_YEARS = 3
# What-if grid: AOG day costs (INR) and shares of AOG days prevented.
DAY_COSTS = (1_800_000, 2_000_000, 2_500_000)
PREVENTED_SHARES = (0.25, 0.50, 0.75)

MONEY_TOTAL = "decimal(25,2)"


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def maintenance_scenarios(wo: DataFrame, aog_day_cost: int = AOG_DAY_COST,
                          inspection_cost: int = INSPECTION_COST) -> DataFrame:
    """Per aircraft and year of opening: AOG events and days, reactive cost,
    proactive cost and the saving of going proactive (may be negative)."""
    per = wo.groupBy("aircraft_id", F.year("open_date").alias("open_year")).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(is_aog()).alias("aog_events"),
        F.coalesce(F.sum(F.when(is_aog(), F.col("actual_duration_days"))), F.lit(0)).cast("bigint").alias("aog_days"),
    )
    reactive = (F.col("aog_days").cast("decimal(20,0)") * F.lit(aog_day_cost)).cast(MONEY_TOTAL)
    proactive = F.lit(inspection_cost).cast(MONEY_TOTAL)
    return per.select(
        "aircraft_id", "open_year", "job_count", "aog_events", "aog_days",
        reactive.alias("reactive_cost"), proactive.alias("proactive_cost"),
        (reactive - proactive).cast(MONEY_TOTAL).alias("savings"),
    )


def annuity_factor(rate: float = DISCOUNT_RATE, years: int = NPV_YEARS) -> Column:
    """Sum of 1 / (1 + rate)^t for t = 1..years, as a Column."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(years)), F.lit(0.0),
                       lambda acc, t: acc + F.lit(1.0) / F.pow(F.lit(1.0 + rate), t))


def savings_npv(savings: Column, rate: float = DISCOUNT_RATE, years: int = NPV_YEARS) -> Column:
    return _d(savings) * annuity_factor(rate, years)


def roi_pct(savings: Column, proactive: Column) -> Column:
    return F.try_divide(F.lit(100.0) * _d(savings), _d(proactive))


def payback_months(investment: Column, expected_saving: Column) -> Column:
    """Months to recover the investment from the gross expected saving."""
    return F.try_divide(F.lit(12.0) * _d(investment), _d(expected_saving))


def break_even_events(proactive: Column, reactive: Column, events: Column) -> Column:
    """AOG events that must be avoided to pay for the inspections."""
    return F.try_divide(_d(proactive), F.try_divide(_d(reactive), _d(events)))


def break_even_days(proactive: Column, aog_day_cost: int = AOG_DAY_COST) -> Column:
    return F.try_divide(_d(proactive), F.lit(float(aog_day_cost)))


def business_case(scenarios: DataFrame, by: Sequence[str] = ("open_year",),
                  aog_day_cost: int = AOG_DAY_COST, prevented: float = 1.0) -> DataFrame:
    """Scenario, NPV/ROI/break-even and investment-recovery sheets per group."""
    sums = scenarios.groupBy(*by).agg(
        F.count(F.lit(1)).alias("aircraft_years"),
        F.sum("aog_events").cast("bigint").alias("aog_events"),
        F.sum("aog_days").cast("bigint").alias("aog_days"),
        F.sum("reactive_cost").cast(MONEY_TOTAL).alias("reactive_cost"),
        F.sum("proactive_cost").cast(MONEY_TOTAL).alias("proactive_cost"),
        F.sum("savings").cast(MONEY_TOTAL).alias("savings"),
    )
    expected = (F.col("reactive_cost") * F.lit(prevented)).cast(MONEY_TOTAL)
    return sums.select(
        *by, "aircraft_years", "aog_events", "aog_days", "reactive_cost", "proactive_cost", "savings",
        savings_npv(F.col("savings")).alias("npv_3yr"),
        roi_pct(F.col("savings"), F.col("proactive_cost")).alias("roi_pct"),
        break_even_events(F.col("proactive_cost"), F.col("reactive_cost"), F.col("aog_events")).alias("break_even_events"),
        break_even_days(F.col("proactive_cost"), aog_day_cost).alias("break_even_days"),
        expected.alias("expected_saving"),
        F.try_divide(_d(expected), _d("aircraft_years")).alias("saving_per_aircraft"),
        (expected - F.col("proactive_cost")).cast(MONEY_TOTAL).alias("net_benefit"),
        payback_months(F.col("proactive_cost"), expected).alias("payback_months"),
    )


def sensitivity_grid(scenarios: DataFrame, day_costs: Sequence[int] = DAY_COSTS,
                     prevented_shares: Sequence[float] = PREVENTED_SHARES) -> DataFrame:
    """Net savings per year over AOG day cost x share of AOG days prevented,
    with a red/yellow/green ROI band.  The grid is a fixed small table."""
    per_year = scenarios.groupBy("open_year").agg(
        F.sum("aog_days").alias("aog_days"), F.sum("proactive_cost").alias("proactive_cost"))
    spark = scenarios.sparkSession
    grid = spark.createDataFrame([(int(c), float(s)) for c in day_costs for s in prevented_shares],
                                 "aog_day_cost bigint, prevented_share double")
    net = (F.col("prevented_share") * _d("aog_days") * _d("aog_day_cost")) - _d("proactive_cost")
    out = per_year.crossJoin(F.broadcast(grid)).withColumn("net_savings", net)
    roi = F.try_divide(F.lit(100.0) * F.col("net_savings"), _d("proactive_cost"))
    return out.select("open_year", "aog_day_cost", "prevented_share", "net_savings",
                      roi.alias("roi_pct"), roi_band(roi).alias("band"))


def investment_recovery(scenarios: DataFrame, ac: DataFrame, prevented: float = 1.0) -> DataFrame:
    """Per airline: inspection investment, expected saving in total and per
    aircraft, net benefit and payback; unknown aircraft form the null group."""
    reg = ac.select("aircraft_id", "airline")
    per_aircraft = (scenarios.join(reg, "aircraft_id", "left")
                    .groupBy("airline", "aircraft_id")
                    .agg(F.sum("proactive_cost").alias("_inv"), F.sum("reactive_cost").alias("_react")))
    per = per_aircraft.groupBy("airline").agg(
        F.count("aircraft_id").alias("aircraft"),
        F.sum("_inv").cast(MONEY_TOTAL).alias("investment"),
        F.sum("_react").alias("_react"))
    expected = F.lit(prevented) * _d("_react")
    return per.select(
        "airline", "aircraft", "investment",
        expected.alias("expected_saving"),
        F.try_divide(expected, _d("aircraft")).alias("saving_per_aircraft"),
        (expected - _d("investment")).alias("net_benefit"),
        payback_months(F.col("investment"), expected).alias("payback_months"),
    )
