"""How events that arrive late change weeks that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions import parse_date_key, week_start
from geopulse.operators import cleaning, merge
from geopulse.plans import products
from geopulse.plans.pipeline import EventPipeline, enrich, pipeline_for
from geopulse.schemas import INDEX_RUN_SCHEMA, SOURCE_COLUMNS
from geopulse.sources import table_path


def first_publications(runs: DataFrame) -> DataFrame:
    """When each week was first published; weeks that only failed runs hold are left out."""
    return runs.where(F.col("published_at").isNotNull()).groupBy("week").agg(F.min("published_at").alias("first_published"))


def event_versions(pl: EventPipeline) -> DataFrame:
    """One row per version of an event id that the extract accepts, with its place among all versions.

    ``next_added`` is when the following version arrived (null for the newest) and
    ``first_added`` when the id was first seen.  Copies of a version collapse before
    versions of one id meet, so an id delivered very often does not fill one task.
    """
    rows = merge.tag(pl.event_records(), merge.BASE).unionByName(merge.tag(pl.event_updates(), merge.UPDATE))
    columns = [*SOURCE_COLUMNS, "ActionGeo_CountryCode"]
    qualifies = cleaning.extract_predicate(pl.params) & parse_date_key(F.col("SQLDATE")).isNotNull()
    row = F.struct(qualifies.alias("qualifies"), F.when(qualifies, F.struct(*columns)).alias("event"))
    versions = rows.groupBy("GLOBALEVENTID", "DATEADDED").agg(F.max_by(row, F.col("_src")).alias("v"))
    by_id = Window.partitionBy("GLOBALEVENTID").orderBy("DATEADDED")
    placed = versions.select(
        "DATEADDED",
        "v",
        F.lead("DATEADDED").over(by_id).alias("next_added"),
        F.first("DATEADDED").over(by_id).alias("first_added"),
    )
    accepted = placed.where(F.col("v.qualifies")).select("v.event.*", "DATEADDED", "next_added", "first_added")
    return accepted.withColumn("week", week_start(parse_date_key(F.col("SQLDATE"))))


def _national(pl: EventPipeline, events: DataFrame, name: str) -> DataFrame:
    totals = products.national_weekly(products.weekly_province_index(enrich(pl.clean_rows(events))))
    return totals.select("week", F.col("events").alias(f"{name}_events"), F.col("intensity").alias(f"{name}_intensity"))


def late_arrival_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published week: late events, and the national totals at first publication and now.

    A late event is one whose id was first seen after the week's first publication.
    The totals at publication use each id's newest version of that time.
    """
    pl = pipeline_for(spark, data_dir)
    runs = spark.read.schema(INDEX_RUN_SCHEMA).parquet(table_path(data_dir, "index_runs"))
    published = first_publications(runs)
    versions = pl.materialize("event_versions", lambda: event_versions(pl).join(published, "week"))
    newest = versions.where(F.col("next_added").isNull())
    at_publication = versions.where(
        (F.col("DATEADDED") <= F.col("first_published"))
        & (F.col("next_added").isNull() | (F.col("next_added") > F.col("first_published")))
    )
    late = newest.groupBy("week").agg(F.count_if(F.col("first_added") > F.col("first_published")).alias("late_events"))
    totals = _national(pl, at_publication, "published").join(_national(pl, newest, "current"), "week", "full")
    return (
        totals.join(published, "week")
        .join(late, "week", "left")
        .select("week", "first_published", "late_events", "published_events", "published_intensity", "current_events", "current_intensity")
        .fillna(0, ["late_events", "published_events", "published_intensity", "current_events", "current_intensity"])
    )
