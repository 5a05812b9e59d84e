"""Forecasts of weekly event counts by exponential smoothing, with a backtest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.operators import series
from geopulse.plans import products
from geopulse.plans.pipeline import pipeline_for

#: Shares of a new week in the smoothed level that are tried.
FACTORS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.6)


def smoothed_levels(history: DataFrame, key: str, horizon: int = 8, factors: Sequence[float] = FACTORS) -> DataFrame:
    """Expected value of each series in the weeks after its history: ``key, forecast``.

    history has one row per key and position, without gaps, and a value. A level is the
    mean of all weeks so far, in which older weeks count less by a factor. The factor
    is the one whose levels, at every earlier week, came closest to the following
    ``horizon`` weeks over all series; it is learned from history alone.
    """
    tried = history.select(key, "position", "value", F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor"))
    own = Window.partitionBy(key, "factor")
    so_far = own.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    ahead = own.orderBy("position").rowsBetween(1, horizon)
    weight = F.pow(1 - F.col("factor"), F.max("position").over(own) - F.col("position"))
    levels = tried.withColumn("weight", weight).select(
        key,
        "position",
        "factor",
        F.try_divide(F.sum(F.col("value") * F.col("weight")).over(so_far), F.sum("weight").over(so_far)).alias("level"),
        F.count("value").over(ahead).alias("n"),
        F.sum("value").over(ahead).alias("sum"),
        F.sum(F.col("value") * F.col("value")).over(ahead).alias("squares"),
    )
    error = F.when(F.col("n") == horizon, F.col("squares") - 2 * F.col("level") * F.col("sum") + horizon * F.col("level") * F.col("level"))
    best = levels.groupBy("factor").agg(F.sum(error).alias("error")).agg(F.min_by("factor", F.struct(F.coalesce("error", F.lit(0.0)), "factor"))).scalar()
    last = levels.where((F.col("n") == 0) & (F.col("factor") == best))
    return last.select(key, F.greatest("level", F.lit(0.0)).alias("forecast"))


def forecast_weeks(weekly: DataFrame, key: str, count: str, axis: DataFrame, weeks: int = 8) -> DataFrame:
    """Forecasts for the last ``weeks`` weeks of the axis and the calendar weeks after it: ``key, week, forecast, actual``.

    The former use only the weeks before them and stand beside the actual counts, 0
    where a key has no row; the latter use all weeks and have no actual count.
    """
    last = axis.agg(F.max("position").alias("position"), F.max("week").alias("week")).first()
    if last["week"] is None:
        return weekly.select(key, "week", F.lit(0.0).alias("forecast"), F.lit(0).cast("long").alias("actual")).limit(0)
    dense = series.dense_long(weekly, [key], count, axis)
    tested = F.col("position") > last["position"] - weeks
    past = dense.where(tested).join(smoothed_levels(dense.where(~tested), key, weeks), key, "left")
    past = past.select(key, "week", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.col("value").cast("long").alias("actual"))
    following = F.explode(F.array(*[F.date_add(F.lit(last["week"]), 7 * i) for i in range(1, weeks + 1)]))
    return past.unionByName(smoothed_levels(dense, key, weeks).select(key, following.alias("week"), "forecast", F.lit(None).cast("long").alias("actual")))


def forecast_province_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's expected events in the next eight weeks, and a backtest on the last eight complete ones.

    A week is complete once an event of its Sunday or later is known.
    """
    pl = pipeline_for(spark, data_dir)
    weekly = pl.weekly_province_index()
    newest = pl.clean().agg(F.max("date")).first()[0]
    axis = products.week_axis(weekly).where(F.date_add("week", 6) <= F.lit(newest))
    return forecast_weeks(weekly, "province_name", "event_count", axis)
