"""Weekly reports per province: intensity quartiles of any period, and unrest as a share of all news."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.operators import series
from geopulse.plans import products
from geopulse.plans.pipeline import enrich, pipeline_for

#: Accuracy of the sketches: about 0.4 % of the rows in rank, in at most some 20 kB each.
SKETCH_SIZE = 1000


def intensity_sketches(enriched: DataFrame) -> DataFrame:
    """A mergeable quantile summary (KLL) of event intensity per province and week, with the exact count."""
    known = enriched.where(F.col("intensity").isNotNull())
    return known.groupBy("province_name", "week").agg(
        F.count(F.lit(1)).alias("count"), F.kll_sketch_agg_double("intensity", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def period_quartiles(sketches: DataFrame, axis: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Quartiles of the last ``n`` axis weeks at every week, for each ``n`` in periods, from weekly sketches alone."""
    provinces = sketches.select("province_name").distinct().withColumn("axis", series.axis_array(axis))
    grid = provinces.select("province_name", F.posexplode("axis").alias("position", "week"))
    rows = grid.join(sketches, ["province_name", "week"], "left")
    out = []
    for n in periods:
        period = Window.partitionBy("province_name").orderBy("position").rowsBetween(1 - n, 0)
        merged = rows.select(
            "province_name",
            F.lit(n).cast("int").alias("weeks"),
            "week",
            F.sum("count").over(period).alias("count"),
            F.kll_merge_agg_double("sketch").over(period).alias("merged"),
        ).where(F.col("count") > 0)
        quartiles = [F.kll_sketch_get_quantile_double("merged", F.lit(p)).alias(f"q{int(100 * p)}") for p in (0.25, 0.5, 0.75)]
        out.append(merged.select("province_name", "weeks", "week", "count", *quartiles))
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result


def period_intensity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of event intensity per province over 1, 4, 13 and 52 weeks, from written weekly summaries."""
    pl = pipeline_for(spark, data_dir)
    sketches = pl.materialize("intensity_sketches", lambda: intensity_sketches(pl.enriched()))
    return period_quartiles(sketches, products.week_axis(pl.weekly_province_index()), (1, 4, 13, 52))


def volume_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's weekly unrest events as a share of all its events, which tells unrest from wider coverage."""
    pl = pipeline_for(spark, data_dir)
    every = enrich(pl.clean_rows(pl.event_records(), dataclasses.replace(pl.params, families=None)))
    unrest = F.count_if(F.col("intensity").isNotNull() & F.col("event_family").isin(*pl.params.families))
    counted = every.groupBy("week", "province_name").agg(unrest.alias("unrest_events"), F.count("intensity").alias("all_events"))
    return counted.withColumn("share", F.try_divide("unrest_events", "all_events"))
