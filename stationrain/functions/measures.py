"""Measure handling: NaN as missing, exact one-decimal rounding, rain flags.

Daily means of one-decimal readings often land exactly on a rounding tie, and
a floating-point mean then rounds differently depending on summation order,
i.e. on partitioning.  The aggregates here sum readings as scaled integers,
which is exact and order independent, and round half to even in integer
arithmetic.  Digits beyond the eighth decimal are rounded off first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings are summed as integers in units of 1/SCALE.
SCALE = 100_000_000
_PER_TENTH = SCALE // 10


def nan_to_null(col: Column) -> Column:
    """NaN is treated as a missing value everywhere."""
    return F.nanvl(col, F.lit(None).cast("double"))


def _scaled(col: Column) -> Column:
    return F.rint(nan_to_null(col) * SCALE).cast("long")


def _half_even_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, for long ``num`` and positive long ``den``."""
    rem = F.pmod(num, den)
    quot = F.call_function("div", num - rem, den)
    twice = rem * 2
    return (F.when(twice > den, quot + 1)
            .when(twice < den, quot)
            .otherwise(quot + F.pmod(quot, F.lit(2))))


def round_tenth(col: Column) -> Column:
    """One decimal, half to even, from the value's decimal digits; never -0.0."""
    return _half_even_div(_scaled(col), F.lit(_PER_TENTH).cast("long")) / 10.0


def tenths_mean(col: Column) -> Column:
    """Aggregate: exact mean of the non-null values, rounded to one decimal
    half to even; null when there is no value."""
    total = F.sum(_scaled(col))
    n = F.count(nan_to_null(col)).cast("long")
    return F.when(n > 0, _half_even_div(total, n * _PER_TENTH) / 10.0)


def tenths_sum(col: Column, empty: float | None = 0.0) -> Column:
    """Aggregate: exact sum rounded to one decimal half to even; ``empty`` when
    there is no value (a day without precipitation readings is dry)."""
    total = F.sum(_scaled(col))
    rounded = _half_even_div(total, F.lit(_PER_TENTH).cast("long")) / 10.0
    return F.coalesce(rounded, F.lit(empty).cast("double"))


def round_elevation(col: Column) -> Column:
    """Nearest whole metre, half to even (920.5 -> 920, 921.5 -> 922)."""
    return F.rint(nan_to_null(col)).cast("int")


def temp_range(max_temp: Column, min_temp: Column) -> Column:
    """Daily temperature range from the stored values, not rounded again."""
    return max_temp - min_temp


def rain_flag(amount: Column, threshold: float = 1.0) -> Column:
    """1 when the amount is strictly above ``threshold`` mm, 0 otherwise,
    null when the amount is missing."""
    clean = nan_to_null(amount)
    return F.when(clean.isNull(), F.lit(None).cast("int")).otherwise(
        (clean > F.lit(threshold)).cast("int"))


def rain_verdict(prediction: Column, threshold: float = 0.0) -> Column:
    """Human-readable verdict on a predicted amount."""
    return F.when(prediction > F.lit(threshold), "Rain Expected").otherwise("No Rain")
