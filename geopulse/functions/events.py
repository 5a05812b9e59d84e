"""Event scoring, code families, the region box and trend labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_family(code: Column) -> Column:
    """First two characters of the event code; leading zeros matter."""
    return F.substring(code, 1, 2)


def event_intensity(mentions: Column, goldstein: Column) -> Column:
    """``mentions * |goldstein|``; null when either input is null."""
    return mentions * F.abs(goldstein)


def family_predicate(code: Column, families: Sequence[str]) -> Column:
    """True when the code starts with one of the family prefixes.

    Written as an OR of ``startswith`` so the predicate reaches the Parquet
    scan as ``StringStartsWith`` filters; ``substring(...) IN (...)`` would not.
    """
    if not families:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [code.startswith(f) for f in families])


def in_box(lat: Column, lon: Column, lat_range: tuple[float, float], lon_range: tuple[float, float]) -> Column:
    """Point inside the box, all four edges included."""
    return lat.between(lat_range[0], lat_range[1]) & lon.between(lon_range[0], lon_range[1])


def trend_label(curr: Column, prev: Column, up: float = 1.15, down: float = 0.85) -> Column:
    """'up', 'down' or 'flat' from the current and previous totals.

    With no previous total the trend is 'up' when there is a current total and
    'flat' otherwise.  Otherwise the ratio is computed first and compared
    strictly with the thresholds (115/100 is 'flat', 116/100 is 'up').
    """
    r = F.try_divide(curr, prev)
    return (
        F.when(prev == 0, F.when(curr > 0, F.lit("up")).otherwise(F.lit("flat")))
        .when(r > up, F.lit("up"))
        .when(r < down, F.lit("down"))
        .otherwise(F.lit("flat"))
    )
