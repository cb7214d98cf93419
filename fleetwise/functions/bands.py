"""Banding rules that turn a measure into a category label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW, MEDIUM, HIGH = "Low Risk", "Medium Risk", "High Risk"


def delay_band(avg_delay: Column, medium: float = 2, high: float = 5) -> Column:
    """Delay-based performance band: above ``high`` days High Risk, above
    ``medium`` Medium Risk, anything else (null included) Low Risk."""
    return (F.when(avg_delay > high, F.lit(HIGH))
            .when(avg_delay > medium, F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))


def risk_band(score: Column, edges: tuple[float, float, float, float] = (0, 30, 60, 100)) -> Column:
    """Model risk band over right-closed intervals (0,30], (30,60], (60,100];
    exactly the lowest edge, out-of-range and null scores get no band."""
    e0, e1, e2, e3 = edges
    return (F.when((score > e0) & (score <= e1), F.lit(LOW))
            .when((score > e1) & (score <= e2), F.lit(MEDIUM))
            .when((score > e2) & (score <= e3), F.lit(HIGH)))


def roi_band(roi_pct: Column) -> Column:
    """Three-colour band of a return on investment in percent."""
    return (F.when(roi_pct < 0, F.lit("red"))
            .when(roi_pct < 100, F.lit("yellow"))
            .when(roi_pct.isNotNull(), F.lit("green")))
