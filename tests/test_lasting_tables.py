"""The raw and clean tables keep one place that every session finds, and streams survive half-written snapshots."""

from __future__ import annotations

import os

from geopulse.plans import queries
from geopulse.plans.pipeline import EventPipeline, forget_pipelines, lasting_folder
from geopulse.sources import write_parquet
from geopulse.streaming.updates import StreamState


def test_second_session_replaces_the_same_tables(spark, small_dir):
    for _ in range(2):
        forget_pipelines()
        clean, raw = queries.clean_events(spark, small_dir), queries.extract_events(spark, small_dir)
        folder = lasting_folder(spark, "tables", small_dir)
        assert spark.read.parquet(f"{folder}/clean").select(clean.columns).exceptAll(clean).isEmpty()
        assert spark.read.parquet(f"{folder}/clean").count() == clean.count()
        assert spark.read.parquet(f"{folder}/raw_extract").count() == raw.count()


def test_unfinished_snapshot_is_passed_over(spark, small_dir, scratch):
    state = StreamState(EventPipeline(spark, small_dir, workspace=scratch), name="s", maintain_clean=False)
    state.compact()
    events = sorted(state.base().collect())
    # A later snapshot that lost half its rows when the writer stopped.
    unfinished = f"{state.folder('base')}/version=7"
    write_parquet(state.base().limit(3), unfinished)
    os.remove(f"{unfinished}/_SUCCESS")
    assert state._compacted_version() == -1 and sorted(state.base().collect()) == events
