"""Rounding and null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN means missing: turn it into null so aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even on the scaled double: ``rint(x * 10^n) / 10^n``.

    22848.125 becomes 22848.12 and 0.545 becomes 0.55, because the scaled
    binary value decides, not the decimal text.  Spark's ``round`` rounds half
    up and ``bround`` rounds the decimal text, so neither gives these results.
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def sum0(c: Column) -> Column:
    """Sum that is 0.0 instead of null when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """Division that gives null on a zero denominator instead of failing."""
    return F.try_divide(num, den)
