"""Intensity rollups, trailing-window totals and period comparisons.

All rollups read the enriched event table, or totals of it.  They aggregate with Spark's
partial (map-side) aggregation, so a district or week holding a third of the
rows costs one partial row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import ratio, round_half_even, sum0, trend_label


TOTALS = ["intensity_sum", "events", "goldstein_sum", "goldstein_count"]


def as_totals(source: DataFrame) -> DataFrame:
    """Enriched events as totals of one event each; totals stay as they are."""
    if "intensity_sum" in source.columns:
        return source
    return source.withColumns(
        {
            "intensity_sum": F.col("intensity"),
            "events": F.col("intensity").isNotNull().cast("long"),
            "goldstein_sum": F.col("GoldsteinScale"),
            "goldstein_count": F.col("GoldsteinScale").isNotNull().cast("long"),
        }
    )


def totals(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unrounded sums and counts per group, from which every coarser rollup follows."""
    return as_totals(source).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTALS])


def intensity_measures() -> list[Column]:
    """The four standard measures of totals, rounded.

    ``event_count`` counts rows with an intensity; ``total_intensity`` is 0.0
    when none has one; ``mean_goldstein`` skips nulls; ``intensity_per_event``
    divides the unrounded total and is null for 0/0.  Totals round to 2
    places, the others to 3, half to even.
    """
    total, count = sum0(F.col("intensity_sum")), F.sum("events")
    return [
        round_half_even(total, 2).alias("total_intensity"),
        count.alias("event_count"),
        round_half_even(ratio(F.sum("goldstein_sum"), F.sum("goldstein_count")), 3).alias("mean_goldstein"),
        round_half_even(ratio(total, count), 3).alias("intensity_per_event"),
    ]


def intensity_rollup(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Standard measures per group of ``keys``, from enriched events or their totals."""
    return as_totals(source).groupBy(*keys).agg(*intensity_measures())


def count_and_intensity(source: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows with an intensity and their 2-place summed intensity per group, from events or their totals."""
    return as_totals(source).groupBy(*keys).agg(
        F.sum("events").alias(count_name),
        round_half_even(sum0(F.col("intensity_sum")), 2).alias("intensity"),
    )


def anchor_date(enriched: DataFrame) -> Column:
    """The latest event date over all rows, as a scalar subquery.

    Spark runs the one-value aggregate once and inlines it, so using it in a
    filter adds neither a join nor a shuffle of the events.
    """
    return enriched.agg(F.max("date")).scalar()


def with_anchor(enriched: DataFrame) -> DataFrame:
    """Adds the anchor date as a column ``anchor``."""
    return enriched.withColumn("anchor", anchor_date(enriched))


def period_flags(anchor: Column, day: Column, days: int = 30) -> tuple[Column, Column]:
    """Membership in the current and previous windows.

    Current: ``anchor - days < day <= anchor``; previous:
    ``anchor - 2*days < day <= anchor - days``.  Start days are excluded.
    """
    curr = (day > F.date_sub(anchor, days)) & (day <= anchor)
    prev = (day > F.date_sub(anchor, 2 * days)) & (day <= F.date_sub(anchor, days))
    return curr, prev


def period_comparison(enriched: DataFrame, keys: Sequence[str], days: int = 30) -> DataFrame:
    """Current versus previous window per group, in one aggregation pass.

    Equivalent to a full outer join of two window totals with zero fill, but
    expressed as one ``groupBy`` over the last ``2*days`` days, which needs a
    single shuffle.  Only groups with a row in either window appear.
    """
    e = with_anchor(enriched)
    curr, prev = period_flags(F.col("anchor"), F.col("date"), days)
    scoped = e.where(curr | prev).withColumns({"_curr": curr, "_prev": prev})
    i = F.col("intensity")
    agg = scoped.groupBy(*keys).agg(
        sum0(F.when(F.col("_curr"), i)).alias("_ci"),
        F.count(F.when(F.col("_curr"), i)).alias("curr_events"),
        sum0(F.when(F.col("_prev"), i)).alias("_pi"),
        F.count(F.when(F.col("_prev"), i)).alias("prev_events"),
    )
    return agg.select(
        *keys,
        round_half_even(F.col("_ci"), 2).alias("curr_intensity"),
        "curr_events",
        round_half_even(F.col("_pi"), 2).alias("prev_intensity"),
        "prev_events",
        round_half_even(F.col("_ci") - F.col("_pi"), 2).alias("intensity_change"),
    )


def trailing_totals(enriched: DataFrame, keys: Sequence[str], days: int = 7) -> DataFrame:
    """Count and 2-place intensity per group over ``anchor - days < date <= anchor``."""
    e = with_anchor(enriched)
    window = (F.col("date") > F.date_sub(F.col("anchor"), days)) & (F.col("date") <= F.col("anchor"))
    return count_and_intensity(e.where(window), keys, count_name="events")


def with_trend(df: DataFrame, curr: str = "curr_intensity", prev: str = "prev_intensity") -> DataFrame:
    """Adds the up/down/flat ``trend`` label from two rounded totals."""
    return df.withColumn("trend", trend_label(F.col(curr), F.col(prev)))
