"""Column-level cleaning rules for the raw maintenance exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwise.schemas import MONEY

# Day-first formats found in the fleet register's check dates, tried in this
# order; MMM is an English month abbreviation and yy means 20yy.
CHECK_DATE_FORMATS = ("dd-MM-yyyy", "yyyy/MM/dd", "dd MMM yyyy", "dd-MMM-yy")

# Currency symbol and digit-grouping separator found in parts costs.
RUPEE = "₹"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_case(c: str | Column) -> Column:
    """First character upper case, the rest lower case; null and '' kept."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def normalize_id_prefix(c: str | Column, prefix: str = "WO") -> Column:
    """Canonicalise an id prefix written in any case; other ids unchanged."""
    c = _col(c)
    n = len(prefix)
    return F.when(
        F.lower(F.substring(c, 1, n)) == prefix.lower(),
        F.concat(F.lit(prefix), F.substring(c, n + 1, 1 << 30)),
    ).otherwise(c)


def strip_currency(c: str | Column, symbol: str = RUPEE) -> Column:
    """Remove a currency symbol from money text; the result is still text."""
    return F.replace(_col(c), F.lit(symbol), F.lit(""))


def parse_money(c: str | Column) -> Column:
    """Money text to decimal(15,2): drop the rupee sign and grouping commas.

    Western (1,234,567.89) and Indian (12,34,567.89) grouping both parse;
    anything that is then not a number becomes null instead of failing.
    """
    cleaned = F.regexp_replace(_col(c), f"[{RUPEE},]", "")
    return cleaned.try_cast(MONEY)


def parse_mixed_dates(c: str | Column, formats: tuple[str, ...] = CHECK_DATE_FORMATS) -> Column:
    """Parse text with the first format that fits the whole text and names a
    real calendar date; anything else (junk, impossible dates) is null."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def nan_to_null(c: str | Column) -> Column:
    """Treat a floating-point NaN as a missing value."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_plain_number(c: str | Column) -> Column:
    """True for text that is already a plain number: optional minus, digits,
    optionally a point and one or two digits; nothing else."""
    return _col(c).rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z")
