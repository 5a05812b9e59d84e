"""District reports against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from geopulse.plans import district_reports as reports
from geopulse.plans.pipeline import pipeline_for


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_boundary_changes_and_restated_events_agree(spark, folder):
    pl = pipeline_for(spark, folder)
    changed = {(r[0], r[1]): (r["old_pcodes"], r["new_pcodes"]) for r in reports.point_lookup_changes(spark, folder).collect()}
    assert changed and all(old != new for old, new in changed.values())
    lookup = {(r[0], r[1]): r["pcodes"] for r in pl.point_lookup().collect()}
    pairs, olds = defaultdict(lambda: [0, 0.0]), defaultdict(int)
    for r in pl.deduped().collect():
        point = (r["ActionGeo_Lat"], r["ActionGeo_Long"])
        old, new = changed.get(point, (lookup[point], lookup[point]))
        value = None if r["NumMentions"] is None or r["GoldsteinScale"] is None else r["NumMentions"] * abs(r["GoldsteinScale"])
        for o in old or ["UNKNOWN"]:
            olds[o] += value is not None
            for n in new or ["UNKNOWN"]:
                pairs[o, n][0] += value is not None
                pairs[o, n][1] += value or 0.0
    got = {(r["old_pcode"], r["new_pcode"]): r for r in reports.restate_districts(spark, folder).collect()}
    assert set(got) == set(pairs)
    for (o, n), (events, total) in pairs.items():
        row = got[o, n]
        assert row["events"] == events and abs(row["intensity"] - total) < 0.006
        assert row["old_share"] == (events / olds[o] if olds[o] else None)


def test_hotspot_scores_follow_from_shared_edges(spark, folder):
    pl = pipeline_for(spark, folder)
    owners = defaultdict(set)
    for r in pl.district_bounds().collect():
        for ring in (ring for part in r["geometry"] for ring in part):
            points = [tuple(p) for p in ring]
            for a, b in zip(points, points[1:] + points[:1]):
                if a != b:
                    owners[frozenset((a, b))].add(r["ADM2_PCODE"])
    near = defaultdict(set)
    for codes in owners.values():
        for code in codes:
            near[code] |= codes
    got = {r["pcode"]: r for r in reports.district_hotspots(spark, folder).collect()}
    values = np.array([r["intensity"] for r in got.values()])
    n, mean, sd = len(values), values.mean(), values.std()
    assert n == pl.district_bounds().count() and sd > 0
    for code, row in got.items():
        group = near[code] | {code}
        m = len(group)
        score = (sum(got[c]["intensity"] for c in group) - m * mean) / (sd * math.sqrt(m * (n - m) / (n - 1)))
        assert row["neighbours"] == m - 1 and row["score"] == pytest.approx(score, abs=1e-9)
