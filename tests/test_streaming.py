"""Streaming maintenance: many batches, a restart, and the batch result at the end."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from geopulse.operators import merge
from geopulse.operators.cleaning import ExtractParams
from geopulse.plans import products
from geopulse.plans.pipeline import EventPipeline
from geopulse.schemas import EVENT_RECORD_COLUMNS, EVENT_RECORD_SCHEMA
from geopulse.sources import read_event_updates, table_path, write_parquet
from geopulse.streaming.updates import (
    StreamState,
    base_versions,
    current_in_months,
    stream_clean_events,
    stream_ingest_updates,
)


def _split_updates(spark, small_dir, folder, parts=4):
    """Writes the update table as several files, in DATEADDED order, to stream in batches."""
    ups = read_event_updates(spark, table_path(small_dir, "event_updates"))
    ranked = ups.withColumn("_part", F.ntile(parts).over(Window.orderBy("DATEADDED", "GLOBALEVENTID")))
    files = []
    for i in range(1, parts + 1):
        out = os.path.join(folder, f"part{i}")
        write_parquet(ranked.where(F.col("_part") == i).drop("_part").coalesce(1), out)
        files += glob.glob(os.path.join(out, "part-*.parquet"))
    return files


def test_stream_with_restart_equals_batch_merge(spark, small_dir, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    parts = _split_updates(spark, small_dir, os.path.join(scratch, "staged"))
    pl = EventPipeline(spark, small_dir, workspace=os.path.join(scratch, "ws"))
    state = StreamState(pl, name="s", maintain_clean=True, compact_every=3)
    # First run sees two deliveries, the restarted run the other two.
    for i, p in enumerate(parts[:2]):
        os.rename(p, os.path.join(incoming, f"delivery{i}.parquet"))
    state.run(incoming, max_files_per_trigger=1)
    # Fold the first deliveries into a base snapshot; later batches apply to it.
    state.compact()
    for i, p in enumerate(parts[2:], start=2):
        os.rename(p, os.path.join(incoming, f"delivery{i}.parquet"))
    restarted = StreamState(
        EventPipeline(spark, small_dir, workspace=pl.workspace), name="s", maintain_clean=True, compact_every=3
    )
    restarted.run(incoming, max_files_per_trigger=1)

    batches = restarted.log.read().select("batch_id").distinct().count()
    assert batches >= 4
    assert restarted.deliveries().select("batch_id").distinct().count() < batches
    assert restarted._compacted_version() >= 2
    want = merge.newest_versions(pl.event_records(), pl.event_updates())
    assert sorted(restarted.events().collect()) == sorted(want.collect())

    merged_dir = os.path.join(scratch, "merged")
    write_parquet(want, table_path(merged_dir, "event_records"))
    for name in ("district_bounds",):
        write_parquet(spark.read.parquet(table_path(small_dir, name)), table_path(merged_dir, name))
    batch = EventPipeline(spark, merged_dir, workspace=os.path.join(scratch, "batch"))
    assert sorted(restarted.clean().collect()) == sorted(batch.clean().collect())
    assert sorted(restarted.weekly().collect()) == sorted(products.weekly_province_index(batch.enriched()).collect())
    assert sorted(restarted.comparison().collect()) == sorted(products.map_comparison(batch.enriched()).collect())


def test_replaced_sources_start_afresh_and_added_files_resume(spark, small_dir, scratch):
    def put(rows, path):
        """Writes rows as one file, over the one that is there."""
        out = os.path.join(scratch, f"staged{len(os.listdir(scratch))}")
        write_parquet(rows.coalesce(1), out)
        shutil.copyfile(glob.glob(os.path.join(out, "part-*.parquet"))[0], path)

    def want(data):
        pl = EventPipeline(spark, data, workspace=os.path.join(scratch, "ws"))
        return sorted(merge.newest_versions(pl.event_records(), pl.event_updates()).collect())

    base = spark.read.parquet(table_path(small_dir, "event_records"))
    ups = read_event_updates(spark, table_path(small_dir, "event_updates"))
    early = F.col("GLOBALEVENTID") % 2 == 0
    single, folder = os.path.join(scratch, "single"), os.path.join(scratch, "folder")
    for data in (single, folder):
        os.makedirs(data)
        shutil.copyfile(table_path(small_dir, "district_bounds"), table_path(data, "district_bounds"))
        put(base.where(early), table_path(data, "event_records"))

    put(ups.where(early), table_path(single, "event_updates"))
    assert sorted(stream_ingest_updates(spark, single).collect()) == want(single)
    cleaned = stream_clean_events(spark, single).count()
    put(ups, table_path(single, "event_updates"))
    assert sorted(stream_ingest_updates(spark, single).collect()) == want(single)
    put(base, table_path(single, "event_records"))
    assert sorted(stream_ingest_updates(spark, single).collect()) == want(single)
    assert stream_clean_events(spark, single).count() > cleaned

    os.makedirs(table_path(folder, "event_updates"))
    put(ups.where(early), os.path.join(table_path(folder, "event_updates"), "a.parquet"))
    before = stream_ingest_updates(spark, folder).inputFiles()[0]
    put(ups.where(~early), os.path.join(table_path(folder, "event_updates"), "b.parquet"))
    after = stream_ingest_updates(spark, folder)
    assert sorted(after.collect()) == want(folder)
    assert before.split("/base/")[0] == after.inputFiles()[0].split("/base/")[0]


def test_weeks_of_months_skips_malformed_months(spark):
    from geopulse.streaming.updates import weeks_of_months

    months = spark.createDataFrame([(202513,), (202402,)], "event_month long")
    weeks = sorted(r[0].isoformat() for r in weeks_of_months(months).collect())
    assert weeks[0] == "2024-01-29" and weeks[-1] == "2024-02-26" and len(weeks) == 5


def test_current_versions_move_only_what_the_extract_keeps(spark):
    def rows(*events):
        """Made-up events: id, day, arrival, country, place; the rest is the same in all."""
        alike = {"EventCode": "141", "ActionGeo_Lat": -6.2, "ActionGeo_Long": 106.8, "SOURCEURL": "https://news.example/a"}
        keys = ("GLOBALEVENTID", "SQLDATE", "DATEADDED", "ActionGeo_CountryCode", "ActionGeo_FullName")
        full = [alike | dict(zip(keys, e, strict=True)) for e in events]
        return spark.createDataFrame([tuple(e.get(c) for c in EVENT_RECORD_COLUMNS) for e in full], EVENT_RECORD_SCHEMA)

    base = rows(
        (1, 20260110, 5, "ID", "untouched"),
        (2, 20260110, 5, "ID", "replaced"),
        (3, 20260110, 5, "ID", "newer than its delivery"),
        (4, 20260110, 5, "ID", "moves abroad"),
        (5, 20260110, 5, "ID", "as new as its delivery"),
        (6, 20260110, 5, "MY", "moves in"),
        (7, 20251110, 5, "ID", "in another month"),
    )
    log = rows(
        (2, 20260111, 7, "ID", "second delivery"),
        (2, 20260110, 6, "ID", "first delivery"),
        (3, 20260110, 4, "ID", "late"),
        (4, 20260110, 6, "MY", "abroad"),
        (5, 20260110, 5, "ID", "delivery of the same time"),
        (6, 20260110, 6, "ID", "moved in"),
        (8, 20260112, 6, "ID", "new"),
    )
    months = spark.createDataFrame([(202601,)], "event_month long")
    got = current_in_months(base, base_versions(base, log), log, months, ExtractParams())
    names = ["untouched", "second delivery", "newer than its delivery", "delivery of the same time", "moved in", "new"]
    assert sorted(r["ActionGeo_FullName"] for r in got.collect()) == sorted(names)
    assert not {"SOURCEURL", "AvgTone", "NumArticles"} & set(got.columns)
