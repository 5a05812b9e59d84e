"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the ``event_records``, ``event_updates`` and
``district_bounds`` Parquet tables.  Jobs in one session share a pipeline per
folder, so the extract, the spatial join and the clean table are written once
and every rollup reads the written clean table.  Jobs that publish a product
(CSV, JSON) write it into the pipeline's product folder as well as returning it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.operators import cleaning, geometry, merge, profile, rollups
from geopulse.plans import products, publish
from geopulse.plans.pipeline import MATCH_COLUMN, EventPipeline, pipeline_for
from geopulse.schemas import RAW_COLUMNS, SOURCE_COLUMNS

LOG = logging.getLogger(__name__)


def _pl(spark: SparkSession, data_dir: str) -> EventPipeline:
    return pipeline_for(spark, data_dir)


# -- extract -------------------------------------------------------------------
def extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, code families and 24-month look-back, invalid dates quarantined; replaces the raw table of the last run."""
    pl = _pl(spark, data_dir)
    pl.keep_tables("raw_extract")
    return pl.raw_extract()


def sample_events(spark: SparkSession, data_dir: str, days: int = 7, n: int = 500) -> DataFrame:
    """Up to ``n`` qualifying rows of the last ``days`` days, for a first look.

    The limit is the feature here.  Rows are taken in a fixed order of all
    columns so the sample repeats; Spark keeps only ``n`` rows per task.
    """
    pl = _pl(spark, data_dir)
    params = cleaning.ExtractParams(
        as_of=pl.params.as_of, country=pl.params.country, families=pl.params.families, months=None, days=days
    )
    rows = cleaning.project_source(pl.event_records().where(cleaning.extract_predicate(params)))
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in SOURCE_COLUMNS]).limit(n)


def extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the source left after each extract predicate, in one scan."""
    pl = _pl(spark, data_dir)
    p = pl.params
    country = F.col("ActionGeo_CountryCode") == F.lit(p.country)
    family = country & cleaning.family_predicate(F.col("EventCode"), p.families)
    lookback = family & (F.col("SQLDATE") >= F.lit(p.cutoff_key()))
    valid = lookback & cleaning.parse_date_key(F.col("SQLDATE")).isNotNull()
    counts = pl.event_records().agg(
        F.count(F.lit(1)).alias("source"),
        F.count_if(country).alias("country"),
        F.count_if(family).alias("family"),
        F.count_if(lookback).alias("lookback"),
        F.count_if(valid).alias("valid_date"),
    )
    stages = ["source", "country", "family", "lookback", "valid_date"]
    cells = F.array(
        *[F.struct(F.lit(s).alias("stage"), F.lit(i).cast("int").alias("stage_order"), F.col(s).cast("long").alias("rows")) for i, s in enumerate(stages, 1)]
    )
    return counts.select(F.inline(cells))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_span(_pl(spark, data_dir).raw_extract())


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null event codes with their 1-based place in string order."""
    codes = _pl(spark, data_dir).raw_extract().where(F.col("EventCode").isNotNull()).select("EventCode").distinct()
    return codes.select(F.row_number().over(Window.orderBy("EventCode")).cast("int").alias("position"), "EventCode")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(_pl(spark, data_dir).raw_extract(), RAW_COLUMNS)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from event day to arrival day, as counts and shares of extract rows.

    Arrival day is the first eight digits of ``DATEADDED``.  One scan groups
    by lag; the share divides by a total taken over the (small) grouped frame.
    """
    pl = _pl(spark, data_dir)
    src = pl.event_records().where(cleaning.extract_predicate(pl.params))
    day = cleaning.parse_date_key(F.col("SQLDATE"))
    added = F.try_to_date(F.substring(F.col("DATEADDED").cast("string"), 1, 8), "yyyyMMdd")
    lags = src.where(day.isNotNull()).select(F.datediff(added, day).cast("int").alias("lag_days"))
    per = lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select("lag_days", "rows", (F.col("rows") / total).alias("share"))


# -- clean and geocode ---------------------------------------------------------------
def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, which replaces that of the last run; the rows left after each cleaning stage go to the log."""
    for row in cleaning_funnel(spark, data_dir).orderBy("stage_order").collect():
        LOG.info("clean_events: %d rows after %s", row["rows"], row["stage"])
    pl = _pl(spark, data_dir)
    pl.keep_tables()
    return pl.clean()


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after load, null drop, box, dedup and the spatial join.

    The written clean table numbers the districts of each event, so its first
    ones count the events after dedup without running dedup again.
    """
    pl = _pl(spark, data_dir)
    lat, lon = F.col("ActionGeo_Lat"), F.col("ActionGeo_Long")
    has_point = lat.isNotNull() & lon.isNotNull()
    boxed = has_point & cleaning.in_box(lat, lon, pl.lat_range, pl.lon_range)
    raw = pl.raw_extract().agg(
        F.count(F.lit(1)).alias("load"), F.count_if(has_point).alias("null_drop"), F.count_if(boxed).alias("box")
    )
    written = pl.clean_table().agg(F.count_if(F.col(MATCH_COLUMN) == 0).alias("dedup"), F.count(F.lit(1)).alias("joined"))
    dedup, joined = written.select("dedup").scalar(), written.select("joined").scalar()
    stages = [("load", F.col("load")), ("null_drop", F.col("null_drop")), ("box", F.col("box")), ("dedup", dedup), ("spatial_join", joined)]
    cells = F.array(
        *[F.struct(F.lit(s).alias("stage"), F.lit(i).cast("int").alias("stage_order"), c.cast("long").alias("rows")) for i, (s, c) in enumerate(stages, 1)]
    )
    return raw.select(F.inline(cells))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _pl(spark, data_dir).clean()
    agg = c.agg(F.count(F.lit(1)).alias("total"), F.count("ADM2_PCODE").alias("matched"))
    return agg.select("total", "matched", (F.col("total") - F.col("matched")).alias("unmatched"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_groups(_pl(spark, data_dir).dedup_groups())


def district_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pl(spark, data_dir).point_lookup()


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _pl(spark, data_dir).clean().where(F.col("ADM2_PCODE").isNull())
    keys = ["ActionGeo_FullName", "ActionGeo_Lat", "ActionGeo_Long"]
    return c.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))


def overlap_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _pl(spark, data_dir).clean().where(F.col("ADM2_PCODE").isNotNull())
    g = c.groupBy(*cleaning.DEDUP_KEYS).agg(F.array_sort(F.collect_list("ADM2_PCODE")).alias("pcodes"))
    g = g.withColumn("districts", F.size("pcodes"))
    return g.where(F.col("districts") >= 2).select(*cleaning.DEDUP_KEYS, "districts", "pcodes")


# -- rollups ------------------------------------------------------------------------
def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pl(spark, data_dir).enriched()


def weekly_province_index(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    return publish.publish_csv(pl, pl.weekly_province_index(), "weekly_province.csv")


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    return publish.publish_csv(pl, pl.district_summary(), "district_summary.csv")


def map_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    return publish.publish_csv(pl, pl.map_comparison(), "map_comparison.csv")


def weekly_district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.weekly_district_index(_pl(spark, data_dir).totals())


def province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.province_summary(_pl(spark, data_dir).totals())


def province_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.province_period_comparison(_pl(spark, data_dir).recent_enriched(60))


def district_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.district_weekly(_pl(spark, data_dir).totals())


def family_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.family_weekly(_pl(spark, data_dir).totals())


def family_district_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pl(spark, data_dir).family_district_weekly()


def weekly_province_family_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.weekly_province_family_index(_pl(spark, data_dir).totals())


def district_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.district_family_summary(_pl(spark, data_dir).totals())


# -- national series and dashboard ---------------------------------------------------
def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pl(spark, data_dir).weekly_province_index()


def _axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.week_axis(_weekly(spark, data_dir))


def _national(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.national_weekly(_weekly(spark, data_dir))


def week_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.week_axis_labels(_axis(spark, data_dir))


def national_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _national(spark, data_dir)


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = products.national_trend(_national(spark, data_dir))
    publish.publish_documents(_pl(spark, data_dir), {"national.json": publish.trend_document(trend)})
    return trend


def national_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    fam = pl.materialize(
        "national_by_family", lambda: products.national_by_family(pl.totals(), _axis(spark, data_dir), pl.params.families)
    )
    publish.publish_documents(pl, {"national_by_code.json": publish.family_trend_document(fam, pl.params.families)})
    return fam


def national_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.national_trend_chart(_weekly(spark, data_dir))


def grand_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.grand_mean(_national(spark, data_dir))


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.peak_week(_national(spark, data_dir))


def province_week_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.province_week_matrix(_weekly(spark, data_dir), _axis(spark, data_dir))


def province_rolling_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.province_rolling_intensity(_weekly(spark, data_dir), _axis(spark, data_dir))


def district_rolling_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    wd = products.weekly_district_index(_pl(spark, data_dir).totals())
    return products.district_rolling_intensity(wd, _axis(spark, data_dir))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_provinces(_weekly(spark, data_dir))


def province_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.province_series(_weekly(spark, data_dir), _axis(spark, data_dir))


def district_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    dw = products.district_weekly(_pl(spark, data_dir).totals())
    return products.district_series(dw, _axis(spark, data_dir), "count")


def district_series_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    dw = products.district_weekly(_pl(spark, data_dir).totals())
    return products.district_series(dw, _axis(spark, data_dir), "intensity")


def family_district_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    fdw = _pl(spark, data_dir).family_district_weekly()
    return products.family_district_series(fdw, _axis(spark, data_dir), "count")


def family_district_series_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    fdw = _pl(spark, data_dir).family_district_weekly()
    return products.family_district_series(fdw, _axis(spark, data_dir), "intensity")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pl(spark, data_dir).district_summary()


def top25_districts_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_districts(_summary(spark, data_dir), "event_count")


def top25_districts_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_districts(_summary(spark, data_dir), "total_intensity")


def district_table(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    last7 = rollups.trailing_totals(pl.recent_enriched(60), ["pcode"], 7)
    return products.district_table(pl.district_summary(), pl.map_comparison(), last7)


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    lookup = products.map_lookup(pl.map_comparison())
    publish.publish_documents(pl, {"map_lookup.json": publish.map_document(lookup)})
    return lookup


def map_lookup_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    publish.publish_documents(pl, publish.family_map_documents(pl))
    return pl.map_lookup_by_family()


def dashboard_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _pl(spark, data_dir)
    weekly = pl.weekly_province_index()
    return products.dashboard_meta(
        products.national_weekly(weekly), products.week_axis(weekly), weekly, pl.district_summary(), pl.enriched()
    )


# -- profiles ---------------------------------------------------------------------------
def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(_weekly(spark, data_dir), {"weeks": "week", "provinces": "province_name"})


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_statistics(_weekly(spark, data_dir), products.MEASURES)


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quartiles(_pl(spark, data_dir).enriched(), ["province_name"], "intensity")


# -- boundaries and merged event table ---------------------------------------------------
def validate_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district ring defects, read with the declared boundary schema."""
    return geometry.ring_defects(_pl(spark, data_dir).district_bounds())


def merge_event_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event id's newest version across the event table and its updates.

    The merged table is written to the workspace (replacing any earlier
    merge there) and returned as read back.
    """
    pl = _pl(spark, data_dir)
    return pl.materialize("merged_events", lambda: merge.newest_versions(pl.event_records(), pl.event_updates()))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying rows held back because their date key is not a calendar date.

    One row per malformed ``SQLDATE`` with the number of held-back rows and
    the event codes they carry, so the feed's date errors can be traced.
    """
    q = _pl(spark, data_dir).quarantine()
    return q.groupBy("SQLDATE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("EventCode")).alias("codes"),
    )
