"""Exact rounding helpers.

Shares and percentages are ratios of integer counts; rounding the double
quotient would let binary representation error decide ties.  These helpers
round the exact rational value with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, scale: Column | float, places: int) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimal
    places, for non-negative integer ``num`` and positive integer ``den``;
    null when ``den`` is 0 or null."""
    unit = 10 ** places
    factor = F.lit(int(scale * unit)) if not isinstance(scale, Column) else scale * F.lit(unit)
    a = F.lit(2) * factor * num.cast("bigint") + den.cast("bigint")
    b = F.lit(2) * den.cast("bigint")
    # floor(a / b) without a rounded quotient: a - (a mod b) is an exact
    # multiple of b, so the division below is exact.
    units = F.when(den != 0, (a - F.pmod(a, b)) / b)
    return units / F.lit(float(unit))


def pct(num: Column, den: Column) -> Column:
    """Unrounded percentage ``100 * num / den`` as a double; null if den is 0."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))
