"""Data products built from the enriched events, as DataFrame transforms.

Every function takes DataFrames and returns a DataFrame, so the same logic
serves batch jobs, tests on hand-built rows and the streaming maintainers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions import iso_label, round_half_even, short_label
from geopulse.operators import rollups, series
from geopulse.operators.cleaning import DEFAULT_FAMILIES

MEASURES = ["total_intensity", "event_count", "mean_goldstein", "intensity_per_event"]


def _r2(c):
    return round_half_even(c, 2)


# -- rollups of enriched events ---------------------------------------------
def weekly_province_index(enriched: DataFrame) -> DataFrame:
    return rollups.intensity_rollup(enriched, ["week", "province_name"]).select("week", "province_name", *MEASURES)


def district_summary(enriched: DataFrame) -> DataFrame:
    keys = ["pcode", "district_name", "province_name"]
    return rollups.intensity_rollup(enriched, keys).select(*keys, *MEASURES)


def weekly_district_index(enriched: DataFrame) -> DataFrame:
    keys = ["week", "pcode", "district_name", "province_name"]
    return rollups.intensity_rollup(enriched, keys).select(*keys, *MEASURES)


def province_summary(enriched: DataFrame) -> DataFrame:
    return rollups.intensity_rollup(enriched, ["province_name"]).select("province_name", *MEASURES)


def weekly_province_family_index(enriched: DataFrame) -> DataFrame:
    keys = ["week", "province_name", "event_family"]
    return rollups.intensity_rollup(enriched, keys).select(*keys, *MEASURES)


def district_family_summary(enriched: DataFrame) -> DataFrame:
    keys = ["pcode", "district_name", "province_name", "event_family"]
    return rollups.intensity_rollup(enriched, keys).select(*keys, *MEASURES)


def map_comparison(enriched: DataFrame, days: int = 30) -> DataFrame:
    return rollups.period_comparison(enriched, ["pcode"], days)


def province_period_comparison(enriched: DataFrame, days: int = 30) -> DataFrame:
    return rollups.with_trend(rollups.period_comparison(enriched, ["province_name"], days))


def district_weekly(enriched: DataFrame) -> DataFrame:
    return rollups.count_and_intensity(enriched, ["week", "district_name"]).select(
        "week", "district_name", "count", "intensity"
    )


def family_weekly(enriched: DataFrame) -> DataFrame:
    return rollups.count_and_intensity(enriched, ["event_family", "week"], count_name="events").select(
        "event_family", "week", "events", "intensity"
    )


def family_district_weekly(enriched: DataFrame) -> DataFrame:
    return rollups.count_and_intensity(enriched, ["event_family", "week", "district_name"]).select(
        "event_family", "week", "district_name", "count", "intensity"
    )


# -- national and axis -------------------------------------------------------
def national_weekly(weekly: DataFrame) -> DataFrame:
    """Re-aggregates the rounded province index by week (rounding before summing)."""
    return weekly.groupBy("week").agg(
        _r2(F.sum("total_intensity")).alias("intensity"),
        F.sum("event_count").cast("long").alias("events"),
    )


def week_axis(weekly: DataFrame) -> DataFrame:
    return series.week_axis(weekly)


def week_axis_labels(axis: DataFrame) -> DataFrame:
    return axis.select("position", iso_label(F.col("week")).alias("week"))


def national_trend(national: DataFrame) -> DataFrame:
    """Axis position, week label, intensity and a partial 4-row rolling mean."""
    w = Window.orderBy("week")
    ranked = national.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select(
        "position",
        iso_label(F.col("week")).alias("week"),
        "intensity",
        _r2(series.rolling_mean(F.col("intensity"), "week")).alias("rolling4"),
    )


def national_by_family(enriched: DataFrame, axis: DataFrame, families: Sequence[str] = DEFAULT_FAMILIES) -> DataFrame:
    """Dense weekly count and intensity per family with partial 4-row means."""
    sparse = rollups.totals(enriched, ["event_family", "week"]).select(
        "event_family", "week", F.col("events").cast("double").alias("events"), F.coalesce("intensity_sum", F.lit(0.0)).alias("intensity")
    )
    fams = axis.select(F.explode(F.array(*[F.lit(f) for f in families])).alias("event_family")).distinct()
    sparse = sparse.join(fams, "event_family", "left_semi")
    dense = series.dense_long(sparse, ["event_family"], ["events", "intensity"], axis, entities=fams)
    w = ["event_family"]
    return dense.select(
        "event_family",
        iso_label(F.col("week")).alias("week"),
        F.col("events").cast("long").alias("events"),
        _r2(F.col("intensity")).alias("intensity"),
        _r2(series.rolling_mean(F.col("events"), "position", w)).alias("rolling4_count"),
        _r2(series.rolling_mean(F.col("intensity"), "position", w)).alias("rolling4_intens"),
    )


def national_trend_chart(weekly: DataFrame) -> DataFrame:
    """Weekly intensity, strict 4-row mean, all-week baseline and peak flag; unrounded."""
    nat = weekly.groupBy("week").agg(F.sum("total_intensity").alias("intensity"))
    peak = Window.orderBy(F.col("intensity").desc(), F.col("week").asc())
    return nat.select(
        "week",
        "intensity",
        series.rolling_mean(F.col("intensity"), "week", strict=True).alias("rolling4"),
        F.avg("intensity").over(Window.partitionBy()).alias("baseline"),
        (F.row_number().over(peak) == 1).alias("is_peak"),
    )


def grand_mean(national: DataFrame) -> DataFrame:
    return national.agg(F.avg("intensity").alias("grand_mean"))


def peak_week(national: DataFrame) -> DataFrame:
    top = series.top_k(national, [F.col("intensity").desc(), F.col("week").asc()], 1)
    return top.select("week", "intensity")


# -- matrices and rolling means ----------------------------------------------
def province_week_matrix(weekly: DataFrame, axis: DataFrame) -> DataFrame:
    dense = series.dense_long(weekly, ["province_name"], "total_intensity", axis)
    return dense.select("week", "province_name", F.col("value").alias("total_intensity"))


def province_rolling_intensity(weekly: DataFrame, axis: DataFrame) -> DataFrame:
    dense = series.dense_long(weekly, ["province_name"], "total_intensity", axis)
    return dense.select(
        "province_name",
        "week",
        F.col("value").alias("total_intensity"),
        _r2(series.rolling_mean(F.col("value"), "position", ["province_name"])).alias("rolling4"),
    )


def district_rolling_intensity(weekly_district: DataFrame, axis: DataFrame) -> DataFrame:
    dense = series.dense_long(weekly_district, ["pcode"], "total_intensity", axis)
    return dense.select(
        "pcode",
        "week",
        F.col("value").alias("total_intensity"),
        _r2(series.rolling_mean(F.col("value"), "position", ["pcode"])).alias("rolling4"),
    )


# -- rankings and series -------------------------------------------------------
def top_provinces(weekly: DataFrame, k: int = 8) -> DataFrame:
    totals = weekly.groupBy("province_name").agg(_r2(F.sum("total_intensity")).alias("total_intensity"))
    top = series.top_k(totals, [F.col("total_intensity").desc(), F.col("province_name").asc()], k)
    return top.select("rank", "province_name", "total_intensity")


def province_series(weekly: DataFrame, axis: DataFrame, k: int = 8) -> DataFrame:
    return series.ranked_series(weekly, "province_name", "total_intensity", axis, k)


def district_series(district_weekly_df: DataFrame, axis: DataFrame, measure: str, k: int = 25) -> DataFrame:
    """Top-k district names by ``count`` or ``intensity`` with dense series."""
    return series.ranked_series(district_weekly_df, "district_name", measure, axis, k)


def family_district_series(fdw: DataFrame, axis: DataFrame, measure: str, k: int = 20) -> DataFrame:
    return series.ranked_series(fdw, "district_name", measure, axis, k, keys=["event_family"])


def top_districts(summary: DataFrame, measure: str, k: int = 25) -> DataFrame:
    """Top-k district codes by ``event_count`` or ``total_intensity``, ties by code."""
    top = series.top_k(summary, [F.col(measure).desc(), F.col("pcode").asc()], k)
    return top.select("rank", "district_name", "province_name", measure)


# -- district table, lookups and metadata -------------------------------------
def district_table(summary: DataFrame, comparison: DataFrame, last7: DataFrame) -> DataFrame:
    """Per district code: all-period, windows and last-7-day figures with a trend."""
    cmp_cols = comparison.select("pcode", "curr_events", "curr_intensity", "prev_events", "prev_intensity")
    week = last7.select("pcode", F.col("events").alias("week_events"), F.col("intensity").alias("week_intensity"))
    joined = summary.join(cmp_cols, "pcode", "left").join(week, "pcode", "left")
    filled = joined.fillna(0, ["curr_events", "prev_events", "week_events"]).fillna(
        0.0, ["curr_intensity", "prev_intensity", "week_intensity"]
    )
    filled = rollups.with_trend(filled)
    order = Window.orderBy(F.col("total_intensity").desc(), F.col("pcode").asc())

    def r1(c: str):
        return round_half_even(F.col(c), 1).alias(c)

    return filled.select(
        F.row_number().over(order).cast("int").alias("position"),
        "district_name",
        "province_name",
        "event_count",
        r1("total_intensity"),
        "curr_events",
        r1("curr_intensity"),
        "prev_events",
        r1("prev_intensity"),
        "week_events",
        r1("week_intensity"),
        "trend",
    )


def map_lookup(comparison: DataFrame) -> DataFrame:
    return comparison.select(
        "pcode",
        F.col("curr_intensity").alias("curr"),
        F.col("prev_intensity").alias("prev"),
        F.col("intensity_change").alias("change"),
        F.col("curr_events").alias("currEv"),
        F.col("prev_events").alias("prevEv"),
    )


def map_lookup_by_family(enriched: DataFrame, days: int = 30) -> DataFrame:
    """The map lookup per event family, with the anchor of all families."""
    cmp = rollups.period_comparison(enriched, ["event_family", "pcode"], days)
    return cmp.select(
        "event_family",
        "pcode",
        F.col("curr_intensity").alias("curr"),
        F.col("prev_intensity").alias("prev"),
        F.col("intensity_change").alias("change"),
        F.col("curr_events").alias("currEv"),
        F.col("prev_events").alias("prevEv"),
    )


def dashboard_meta(
    national: DataFrame,
    axis: DataFrame,
    weekly: DataFrame,
    summary: DataFrame,
    enriched: DataFrame,
    days: int = 30,
) -> DataFrame:
    """One-row header: totals, grand mean, week range, counts and window labels."""
    nat = national.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("totalEvents"),
        _r2(F.coalesce(F.sum("intensity"), F.lit(0.0))).cast("long").alias("totalIntensity"),
        _r2(F.avg("intensity")).alias("grandMean"),
    )
    span = axis.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min("week").alias("lo"),
        F.max("week").alias("hi"),
    )
    prov = (
        weekly.groupBy("province_name")
        .agg(F.sum("total_intensity").alias("t"))
        .agg(F.count_if(F.col("t") > 0).cast("long").alias("n"))
    )
    anchor = rollups.anchor_date(enriched)
    return nat.select(
        "totalEvents",
        "totalIntensity",
        "grandMean",
        span.select("n").scalar().alias("weekCount"),
        iso_label(span.select("lo").scalar()).alias("dateMin"),
        iso_label(span.select("hi").scalar()).alias("dateMax"),
        prov.select("n").scalar().alias("provinceCount"),
        summary.agg(F.count(F.lit(1)).cast("long")).scalar().alias("districtCount"),
        short_label(F.date_sub(anchor, days)).alias("mapCurrStart"),
        short_label(anchor).alias("mapCurrEnd"),
        short_label(F.date_sub(anchor, 2 * days)).alias("mapPrevStart"),
        short_label(F.date_sub(anchor, days)).alias("mapPrevEnd"),
    )
