"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.  Calendar keys are computed from epoch values so
that they mean UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrition.schema import TIER_HIGH, TIER_MEDIUM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int = 4) -> Column:
    """Round a double to ``places`` decimals, halves away from zero on the binary value.

    ``floor(x * 10^p + 0.5) / 10^p`` gives the same answer in Spark, DuckDB and
    Python for the binary double, unlike ``round`` which rounds the decimal text.
    """
    scale = float(10**places)
    x = _col(c).cast("double")
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def clamp(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to ``[lo, hi]`` keeping NULL as NULL (``greatest``/``least`` would not)."""
    x = _col(c)
    out = x
    if lo is not None and hi is not None:
        out = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
    elif lo is not None:
        out = F.when(x < lo, F.lit(lo)).otherwise(x)
    elif hi is not None:
        out = F.when(x > hi, F.lit(hi)).otherwise(x)
    return out


def risk_tier(score: str | Column) -> Column:
    """'high' at 0.65 or more, 'medium' at 0.35 or more, else 'low'; NULL score gives NULL."""
    s = _col(score)
    return (
        F.when(s >= TIER_HIGH, F.lit("high"))
        .when(s >= TIER_MEDIUM, F.lit("medium"))
        .when(s.isNotNull(), F.lit("low"))
    )


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3600))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of ``ts``, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """UTC calendar month of ``ts`` as ``yyyy-MM``."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def month_key(window_id: str | Column) -> Column:
    """First day of a ``yyyy-MM`` window id, as a date."""
    return F.to_date(F.concat(_col(window_id), F.lit("-01")), "yyyy-MM-dd")


def next_month_key(window_id: str | Column) -> Column:
    """The ``yyyy-MM`` id of the calendar month after ``window_id``."""
    return F.date_format(F.add_months(month_key(window_id), 1), "yyyy-MM")
