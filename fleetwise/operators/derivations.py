"""Business rules that derive work-order columns, and checks against them.

The export carries planned days, delay, delay reason, close date and cost
figures that should follow from a job's type, duration and hours.  Each rule
is a Column expression; each check keeps the jobs whose recorded values
disagree with the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.operators.views import NO_DELAY

CLOSED = "Closed"


def midpoint(min_days: Column, max_days: Column) -> Column:
    return (min_days + max_days).cast("double") / F.lit(2.0)


def planned_days(min_days: Column, max_days: Column) -> Column:
    """Planned duration: the floor of the midpoint of the type's day range."""
    return F.floor(midpoint(min_days, max_days)).cast("int")


def schedule_delay_days(actual: Column, min_days: Column, max_days: Column) -> Column:
    """Delay: actual days past the exact midpoint, at least 0 (half days
    occur).  Never actual minus planned days, which uses the floored value."""
    return F.when(actual.isNotNull(), F.greatest(F.lit(0.0), actual.cast("double") - midpoint(min_days, max_days)))


def schedule_delay(wo: DataFrame, standards: DataFrame) -> DataFrame:
    """Attach expected planned days and delay from each job type's range.

    The standards table has one row per job type; the planner broadcasts it
    by its measured size.  Jobs of unlisted types drop out.
    """
    std = standards.select("wo_type", "min_days", "max_days")
    return (wo.join(std, "wo_type", "inner")
              .withColumn("expected_planned_days", planned_days(F.col("min_days"), F.col("max_days")))
              .withColumn("expected_delay_days",
                          schedule_delay_days(F.col("actual_duration_days"), F.col("min_days"), F.col("max_days"))))


def gate_delay_reason(reason: Column, delay: Column, threshold: float = 3) -> Column:
    """A reason stands only when the delay exceeds ``threshold`` days;
    otherwise (null delay included) the job reads ``No Delay``."""
    return F.when(delay > F.lit(threshold), reason).otherwise(F.lit(NO_DELAY))


def derive_close_date(status: Column, open_date: Column, actual: Column) -> Column:
    """Closed jobs close ``actual`` days after opening; others have no date."""
    return F.when(status == F.lit(CLOSED), F.date_add(open_date, actual))


def differs(recorded: Column, expected: Column) -> Column:
    """True when the values differ, a null on one side only included."""
    return ~recorded.eqNullSafe(expected)


def schedule_delay_check(wo: DataFrame, standards: DataFrame) -> DataFrame:
    """Jobs whose planned days or delay disagree with their type's range."""
    out = schedule_delay(wo, standards)
    bad = (differs(F.col("planned_duration_days"), F.col("expected_planned_days"))
           | differs(F.col("delay_days"), F.col("expected_delay_days")))
    return out.filter(bad).select(
        "work_order_id", "wo_type", "actual_duration_days", "planned_duration_days",
        "expected_planned_days", "delay_days", "expected_delay_days")


def close_date_check(wo: DataFrame) -> DataFrame:
    """Jobs whose recorded close date disagrees with open date + duration."""
    out = wo.withColumn("expected_close_date",
                        derive_close_date(F.col("status"), F.col("open_date"), F.col("actual_duration_days")))
    return out.filter(differs(F.col("close_date"), F.col("expected_close_date"))).select(
        "work_order_id", "status", "open_date", "actual_duration_days", "close_date", "expected_close_date")


def delay_reason_gate(wo: DataFrame, threshold: float = 3) -> DataFrame:
    """Each job's delay reason re-derived under the threshold rule."""
    return wo.select("work_order_id", "delay_days", "delay_reason",
                     gate_delay_reason(F.col("delay_reason"), F.col("delay_days"), threshold).alias("gated_delay_reason"))


# Hourly labour rate and overhead share the cost build-up should follow, with
# margins that absorb rounding to whole cents.
RATE_RANGE = (1799.99, 4500.01)
SHARE_RANGE = (0.0999, 0.2001)


def implied_rate(labour_cost: Column, labour_hours: Column) -> Column:
    return F.when(labour_hours != 0, labour_cost.cast("double") / labour_hours)


def overhead_share(overhead: Column, labour_cost: Column, parts_cost: Column) -> Column:
    base = (labour_cost + parts_cost).cast("double")
    return F.when(base != 0, overhead.cast("double") / base)


def cost_buildup_check(wo: DataFrame) -> DataFrame:
    """Jobs whose labour rate or overhead share falls outside the rule."""
    out = wo.withColumns({
        "implied_rate": implied_rate(F.col("labour_cost_inr"), F.col("labour_hours")),
        "overhead_share": overhead_share(F.col("overhead_cost_inr"), F.col("labour_cost_inr"), F.col("parts_cost_inr")),
    }).withColumns({
        "rate_ok": F.col("implied_rate").between(*RATE_RANGE),
        "share_ok": F.col("overhead_share").between(*SHARE_RANGE),
    })
    return out.filter(~F.col("rate_ok") | ~F.col("share_ok")).select(
        "work_order_id", "labour_hours", "labour_cost_inr", "parts_cost_inr", "overhead_cost_inr",
        "implied_rate", "overhead_share", "rate_ok", "share_ok")
