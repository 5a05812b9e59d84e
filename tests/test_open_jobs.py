"""Jobs whose output is not fixed row for row: checked against their laws."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from geopulse.operators import cleaning, geometry
from geopulse.plans import queries
from geopulse.plans.pipeline import EventPipeline


def test_sample_is_a_sub_multiset_of_the_qualifying_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    got = queries.sample_events(spark, folder).collect()
    pl = EventPipeline(spark, folder, workspace=scratch)
    params = cleaning.ExtractParams(months=None, days=7)
    qualifying = cleaning.project_source(pl.event_records().where(cleaning.extract_predicate(params))).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    have, pool = Counter(map(key, got)), Counter(map(key, qualifying))
    assert len(got) == min(500, len(qualifying))
    assert all(pool[k] >= n for k, n in have.items())


def test_approximate_quartiles_stay_within_one_percent_rank(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["province_name"]: r for r in queries.approx_summary_statistics(spark, folder).collect()}
    pl = EventPipeline(spark, folder, workspace=scratch)
    values = {}
    for r in pl.enriched().where(F.col("intensity").isNotNull()).select("province_name", "intensity").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[name]
        assert (row["count"], row["min"], row["max"]) == (n, vals[0], vals[-1])
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            ranks = [k + 1 for k, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n), (name, p)


def test_simplified_districts_never_cross_more_than_their_input(spark, small_dir):
    from geopulse.sources import read_district_bounds, table_path

    for r in read_district_bounds(spark, table_path(small_dir, "district_bounds")).collect():
        geom = [[[list(v) for v in ring] for ring in part] for part in r["geometry"]]
        out = geometry.simplify_geometry(geom, 0.01)
        flat_in = [geometry._without_repeats(geometry._close(np.array(ring, dtype=float))) for part in geom for ring in part]
        flat_out = [np.array(ring, dtype=float) for part in out for ring in part]
        assert geometry._contacts(flat_out) <= geometry._contacts(flat_in), r["ADM2_PCODE"]
