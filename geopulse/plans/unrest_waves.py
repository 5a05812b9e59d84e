"""Traces how unrest spreads: surges of districts, joined over time and common borders into waves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.operators import series
from geopulse.plans import products
from geopulse.plans.district_reports import neighbours
from geopulse.plans.pipeline import pipeline_for

#: A surge exceeds each of this many weeks before it.
WEEKS_BEFORE = 12


def surges(weekly: DataFrame, axis: DataFrame, weeks_before: int = WEEKS_BEFORE) -> DataFrame:
    """Districts and weeks with a higher intensity than in each of the weeks before: ``pcode, position, week, intensity``."""
    dense = series.dense_long(weekly, ["pcode"], "total_intensity", axis).withColumnRenamed("value", "intensity")
    before = Window.partitionBy("pcode").orderBy("position").rowsBetween(-weeks_before, -1)
    highest = dense.withColumn("highest", F.max("intensity").over(before))
    return highest.where((F.col("position") > weeks_before) & (F.col("intensity") > F.col("highest"))).drop("highest")


def surge_links(found: DataFrame, borders: DataFrame) -> DataFrame:
    """Pairs of surges in the same or adjoining weeks and districts, in both orders: ``surge, other``."""
    surge = F.struct("position", "pcode")
    around = borders.unionByName(found.select("pcode", F.col("pcode").alias("neighbour")).distinct())
    reach = found.join(around, "pcode").select(
        surge.alias("surge"), F.col("neighbour").alias("pcode"), F.explode(F.expr("sequence(position - 1, position + 1)")).alias("position")
    )
    return reach.join(found.select("pcode", "position"), ["pcode", "position"]).select("surge", surge.alias("other")).where("surge != other")


def first_surges(found: DataFrame, links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The earliest surge that each surge is connected to, by week and then code: ``surge, first``.

    In each round every surge, and the first surge it knows of, takes over the earliest
    one that its links know of; then each looks up what its own first surge has found.
    Known chains double in length this way, so long waves take few rounds. ``keep``
    writes a round's result and reads it back.
    """
    surge = F.struct("position", "pcode")
    known, rounds = keep(found.select(surge.alias("surge"), surge.alias("first")), "waves_0"), 0
    while True:
        rounds += 1
        told = links.join(known.select(F.col("surge").alias("other"), F.col("first").alias("news")), "other")
        told = told.groupBy("surge").agg(F.min("news").alias("news")).join(known, "surge")
        offers = known.unionByName(told.select("surge", F.col("news").alias("first")))
        offers = offers.unionByName(told.select(F.col("first").alias("surge"), F.col("news").alias("first")))
        better = keep(offers.groupBy("surge").agg(F.min("first").alias("first")), f"waves_{rounds}_told")
        ahead = better.select(F.col("surge").alias("first"), F.col("first").alias("further"))
        latest = keep(better.join(ahead, "first").select("surge", F.col("further").alias("first")), f"waves_{rounds}")
        if latest.join(known, ["surge", "first"], "left_anti").isEmpty():
            return latest
        known = latest


def trace_unrest_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every surge of a district's weekly intensity, with the start and the extent of the wave it belongs to.

    A surge exceeds each of the 12 weeks before. Surges of the same or neighbouring
    districts in the same or successive weeks belong to one wave. It starts in its
    earliest week, in the district of the smallest code that surged then.
    """
    pl = pipeline_for(spark, data_dir)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return pl.materialize(name, lambda: df)

    axis = products.week_axis(pl.weekly_province_index())
    weekly = products.weekly_district_index(pl.totals()).where(F.col("pcode") != "UNKNOWN")
    found = keep(surges(weekly, axis), "surges")
    links = keep(surge_links(found, neighbours(pl.district_bounds())), "surge_links")
    rows = found.join(first_surges(found, links, keep).select("surge.*", "first"), ["position", "pcode"])
    extent = rows.groupBy("first").agg(F.count_distinct("pcode").cast("int").alias("wave_districts"))
    starts = axis.select(F.col("position").alias("start"), F.col("week").alias("start_week"))
    named = rows.join(extent, "first").join(starts, F.col("first.position") == F.col("start"))
    return named.select("pcode", "week", "intensity", "start_week", F.col("first.pcode").alias("start_pcode"), "wave_districts")
