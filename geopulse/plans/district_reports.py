"""Reports on districts: changed boundaries, hot spots, imprecise locations and a drill-down series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import event_intensity, round_half_even, sum0
from geopulse.operators import rollups, series, spatial
from geopulse.plans import products
from geopulse.plans.pipeline import MONTH_COLUMN, EventPipeline, enrich, pipeline_for
from geopulse.schemas import CLEAN_COLUMNS, DISTRICT_COLUMNS
from geopulse.sources import read_district_bounds, table_path

POINT = ["ActionGeo_Lat", "ActionGeo_Long"]


def _revised_bounds(pl: EventPipeline) -> DataFrame:
    return read_district_bounds(pl.spark, table_path(pl.data_dir, "district_bounds_revised"))


def _both_lookups(pl: EventPipeline) -> DataFrame:
    """Every event point with its districts in both versions of the boundaries."""
    known = pl.point_lookup()

    def build() -> DataFrame:
        return spatial.point_lookup(known.select(*POINT, "events"), _revised_bounds(pl), pl.band_degrees)

    revised = pl.materialize("point_lookup_revised", build)
    old = known.select(*POINT, "events", F.col("pcodes").alias("old_pcodes"))
    return old.join(revised.select(*POINT, F.col("pcodes").alias("new_pcodes")), POINT)


def point_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event points whose containing districts differ between the boundaries and their revision."""
    both = _both_lookups(pipeline_for(spark, data_dir))
    return both.where(F.col("old_pcodes") != F.col("new_pcodes")).select(*POINT, "old_pcodes", "new_pcodes", "events")


def restate_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each old district's events spread over the revised districts; also writes the restated clean table.

    Districts depend on the point alone, so events are summed per point before
    the points are spread over pairs of districts.
    """
    pl = pipeline_for(spark, data_dir)
    both = _both_lookups(pl)

    def restated() -> DataFrame:
        lookup = both.select(*POINT, F.col("new_pcodes").alias("pcodes"), F.size("new_pcodes").alias("districts"))
        joined = spatial.attach_districts(pl.deduped(), spatial.lookup_matches(lookup, _revised_bounds(pl)))
        return pl.as_clean_table(joined)

    pl.materialize("clean_restated", restated, (MONTH_COLUMN,))
    kept = pl.deduped().withColumn("intensity", event_intensity(F.col("NumMentions"), F.col("GoldsteinScale")))
    points = kept.groupBy(*POINT).agg(F.count("intensity").alias("n"), sum0(F.col("intensity")).alias("total")).join(both, POINT)

    def codes(pcodes: str) -> Column:
        return F.explode(F.when(F.size(pcodes) > 0, F.col(pcodes)).otherwise(F.array(F.lit("UNKNOWN"))))

    by_old = points.withColumn("old_pcode", codes("old_pcodes"))
    all_old = by_old.groupBy("old_pcode").agg(F.sum("n").alias("old_events"))
    pairs = by_old.withColumn("new_pcode", codes("new_pcodes")).groupBy("old_pcode", "new_pcode")
    pairs = pairs.agg(F.sum("n").alias("events"), round_half_even(F.sum("total"), 2).alias("intensity"))
    share = F.when(F.col("old_events") > 0, F.col("events") / F.col("old_events"))
    return pairs.join(all_old, "old_pcode").select("old_pcode", "new_pcode", "events", "intensity", share.alias("old_share"))


def neighbours(bounds: DataFrame) -> DataFrame:
    """Pairs of districts that share a ring edge, in both orders: ``pcode, neighbour``."""
    a, b = F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")), F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))
    edges = spatial.ring_edges(bounds).select(F.col("ADM2_PCODE").alias("pcode"), F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    other = edges.withColumnRenamed("pcode", "neighbour")
    return edges.join(other, ["a", "b"]).where(F.col("pcode") != F.col("neighbour")).select("pcode", "neighbour").distinct()


def district_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord Gi* of each district's intensity in the last 30 days, over itself and its neighbours."""
    pl = pipeline_for(spark, data_dir)
    recent = pl.map_comparison().select("pcode", F.col("curr_intensity").alias("intensity"))
    own = pl.district_bounds().select(F.col("ADM2_PCODE").alias("pcode")).join(recent, "pcode", "left").fillna(0.0, ["intensity"])
    around = neighbours(pl.district_bounds()).join(own.withColumnRenamed("pcode", "neighbour"), "neighbour")
    around = around.groupBy("pcode").agg(F.count(F.lit(1)).alias("k"), F.sum("intensity").alias("near"))
    every = own.agg(F.count(F.lit(1)).alias("n"), F.avg("intensity").alias("mean"), F.stddev_pop("intensity").alias("sd"))
    n, mean, sd, m = F.col("n"), F.col("mean"), F.col("sd"), F.col("neighbours") + 1
    table = own.join(around, "pcode", "left").fillna(0, ["k", "near"]).withColumn("neighbours", F.col("k").cast("int"))
    table = table.withColumn("all", F.struct(*[every.select(c).scalar().alias(c) for c in ("n", "mean", "sd")])).select("*", "all.*")
    score = (F.col("near") + F.col("intensity") - m * mean) / (sd * F.sqrt(m * (n - m) / (n - 1)))
    return table.select("pcode", "neighbours", "intensity", F.when((sd > 0) & (m < n), score).alias("score"))


def district_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's totals beside those of the events located to a city."""
    pl = pipeline_for(spark, data_dir)
    city = pl.clean_rows(pl.event_records().where(F.col("ActionGeo_Type") == 4))
    precise = rollups.intensity_rollup(enrich(city), ["pcode"]).select(
        "pcode", F.col("event_count").alias("precise_events"), F.col("total_intensity").alias("precise_intensity")
    )
    totals = pl.district_summary().select("pcode", "district_name", "province_name", "event_count", "total_intensity")
    return totals.join(precise, "pcode", "left").fillna(0, ["precise_events", "precise_intensity"])


def weekly_district_family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly intensity of every district code within each event family, one value per observed week."""
    pl = pipeline_for(spark, data_dir)
    keys = ["event_family", "pcode"]
    weekly = rollups.count_and_intensity(pl.totals(), [*keys, "week"])
    return series.dense_arrays(weekly, keys, "intensity", products.week_axis(pl.weekly_province_index()))


def assign_nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest district of every event point that lies in none, with its distance in degrees.

    Also writes the completed clean table: events without a district get that of their
    point, and ``distance`` tells how far away it is (null for events inside a district).
    """
    pl = pipeline_for(spark, data_dir)
    outside = pl.clean().where(F.col("ADM2_PCODE").isNull()).groupBy(*POINT).agg(F.count(F.lit(1)).alias("events"))
    outside = pl.materialize("unmatched_points", lambda: outside)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return pl.materialize(name, lambda: df)

    nearest = pl.materialize("nearest_districts", lambda: spatial.nearest_districts(outside, pl.district_bounds(), keep))

    def completed() -> DataFrame:
        names = pl.district_bounds().select(*DISTRICT_COLUMNS)
        found = nearest.join(names, "ADM2_PCODE").select(*POINT, "distance", *[F.col(c).alias(f"near_{c}") for c in DISTRICT_COLUMNS])
        joined = pl.clean_table().join(found, POINT, "left")
        inside = F.col("ADM2_PCODE").isNotNull()
        filled = [F.when(inside, F.col(c)).otherwise(F.col(f"near_{c}")).alias(c) for c in DISTRICT_COLUMNS]
        distance = F.when(~inside, F.col("distance")).alias("distance")
        return joined.select(*[c for c in CLEAN_COLUMNS if c not in DISTRICT_COLUMNS], *filled, distance, MONTH_COLUMN)

    pl.materialize("clean_completed", completed, (MONTH_COLUMN,))
    result = outside.join(nearest, POINT)
    return result.select(*POINT, "events", F.col("ADM2_PCODE").alias("pcode"), round_half_even(F.col("distance"), 6).alias("distance"))
