"""With no qualifying events every job returns empty frames instead of failing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geopulse.plans import publish, queries
from geopulse.sources import table_path, write_parquet


def test_jobs_on_an_event_table_without_qualifying_rows(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    events = spark.read.parquet(table_path(small_dir, "event_records"))
    # Only rows of other countries remain, so nothing passes the extract.
    write_parquet(events.where(F.col("ActionGeo_CountryCode") != "ID"), table_path(data, "event_records"))
    write_parquet(spark.read.parquet(table_path(small_dir, "event_updates")).limit(0), table_path(data, "event_updates"))
    write_parquet(spark.read.parquet(table_path(small_dir, "district_bounds")), table_path(data, "district_bounds"))

    for name in ("extract_events", "clean_events", "weekly_province_index", "district_summary", "map_comparison",
                 "national_trend", "province_series", "district_table", "week_axis", "peak_week", "date_span"):
        df = getattr(queries, name)(spark, data)
        rows = df.collect()
        if name == "date_span":
            assert rows[0]["earliest"] is None and rows[0]["days"] is None
        else:
            assert rows == [], name
    meta = queries.dashboard_meta(spark, data).first()
    assert (meta["totalEvents"], meta["weekCount"], meta["districtCount"]) == (0, 0, 0)
    assert meta["grandMean"] is None and meta["dateMin"] is None and meta["mapCurrStart"] is None
    assert queries.grand_mean(spark, data).first()["grand_mean"] is None
    assert publish.publish_summary_csv(spark, data).collect() == []


def test_streaming_jobs_on_an_event_table_without_qualifying_rows(spark, small_dir, scratch):
    from geopulse.streaming import updates

    data = os.path.join(scratch, "data")
    events = spark.read.parquet(table_path(small_dir, "event_records"))
    write_parquet(events.where(F.col("ActionGeo_CountryCode") != "ID"), table_path(data, "event_records"))
    ups = spark.read.parquet(table_path(small_dir, "event_updates"))
    write_parquet(ups.where(F.col("ActionGeo_CountryCode") != "ID"), table_path(data, "event_updates"))
    write_parquet(spark.read.parquet(table_path(small_dir, "district_bounds")), table_path(data, "district_bounds"))
    assert updates.stream_clean_events(spark, data).collect() == []
    assert updates.stream_weekly_province_index(spark, data).collect() == []
    assert updates.stream_map_comparison(spark, data).collect() == []


def test_statistics_of_an_empty_table_have_a_row_per_measure(spark):
    from geopulse.operators.profile import summary_statistics

    rows = summary_statistics(spark.createDataFrame([], "a double, b long"), ["a", "b"]).collect()
    assert {(r["measure"], r["count"], r["mean"], r["q50"]) for r in rows} == {("a", 0, None, None), ("b", 0, None, None)}
