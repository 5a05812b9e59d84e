"""Upsert rules: newest DATEADDED wins, updates win ties, copies collapse."""

from __future__ import annotations

from geopulse.operators import merge
from geopulse.schemas import EVENT_RECORD_SCHEMA


def _row(i, added, name, mentions=1):
    return (i, 20250101, "141", 4, name, "ID", 1.0, 100.0, float("nan"), mentions, 1, 1, 0.0, added, "u")


def test_newest_version_per_id(spark):
    records = spark.createDataFrame(
        [_row(1, 100, "old"), _row(1, 100, "old"), _row(2, 100, "base"), _row(3, 300, "kept")], EVENT_RECORD_SCHEMA
    )
    updates = spark.createDataFrame(
        [_row(1, 200, "new", 5), _row(2, 100, "update"), _row(3, 200, "late"), _row(4, 100, "inserted")],
        EVENT_RECORD_SCHEMA,
    )
    got = {r["GLOBALEVENTID"]: r["ActionGeo_FullName"] for r in merge.newest_versions(records, updates).collect()}
    assert got == {1: "new", 2: "update", 3: "kept", 4: "inserted"}
