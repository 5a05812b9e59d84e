"""Waves of unrest against a plain search over the same weekly index."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from geopulse.plans import queries, unrest_waves
from geopulse.plans.district_reports import neighbours
from geopulse.plans.pipeline import EventPipeline, pipeline_for


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_waves_equal_a_search_over_all_surges(spark, data_root, name):
    folder = os.path.join(data_root, name)
    index = queries.weekly_district_index(spark, folder).collect()
    weeks = sorted({r["week"] for r in index})
    values = defaultdict(lambda: [0.0] * len(weeks))
    for r in index:
        if r["pcode"] != "UNKNOWN":
            values[r["pcode"]][weeks.index(r["week"])] = r["total_intensity"]
    near = defaultdict(set)
    for r in neighbours(pipeline_for(spark, folder).district_bounds()).collect():
        near[r["pcode"]].add(r["neighbour"])
    left = {(t, p) for p, v in values.items() for t in range(12, len(weeks)) if v[t] > max(v[t - 12 : t])}
    expected = {}
    while left:
        wave, queue = set(), [min(left)]
        while queue:
            t, p = at = queue.pop()
            if at in left:
                left.remove(at)
                wave.add(at)
                queue += [(s, q) for s in (t - 1, t, t + 1) for q in near[p] | {p}]
        start, code = min(wave)
        for t, p in wave:
            expected[p, weeks[t]] = (values[p][t], weeks[start], code, len({q for _, q in wave}))
    got = unrest_waves.trace_unrest_waves(spark, folder).collect()
    assert len(got) == len(expected) and expected
    assert {(r["pcode"], r["week"]): tuple(r)[2:] for r in got} == expected


def test_a_long_chain_of_surges_has_one_start(spark, small_dir, scratch):
    pl = EventPipeline(spark, small_dir, workspace=scratch)
    found = spark.range(200).selectExpr("cast(id as int) position", "concat('D', id % 7) pcode")
    borders = spark.sql("select concat('D', a.id) pcode, concat('D', (a.id + b.id) % 7) neighbour from range(7) a, values 1, 6 b(id)")
    links = unrest_waves.surge_links(found, borders)
    first = unrest_waves.first_surges(found, links, lambda df, name: pl.materialize(name, lambda: df)).collect()
    assert len(first) == 200 and {tuple(r["first"]) for r in first} == {(0, "D0")}
