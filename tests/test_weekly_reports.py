"""Quartiles of periods from weekly summaries, and unrest as a share of all events."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import random

from geopulse.plans import products, queries, weekly_reports

MONDAY = dt.date(2025, 1, 6)


def test_period_quartiles_are_within_one_percent_of_rank(spark):
    pick = random.Random(3)
    # One busy province, one with gaps, and a week that nobody reports.
    rows = [(MONDAY + dt.timedelta(weeks=i), "busy", round(pick.expovariate(0.01), 1)) for i in range(9) if i != 4 for _ in range(3000)]
    rows += [(MONDAY + dt.timedelta(weeks=i), "quiet", float(i)) for i in (1, 7)] + [(MONDAY, "quiet", None)]
    events = spark.createDataFrame(rows, "week date, province_name string, intensity double")
    axis = products.week_axis(events)
    found = weekly_reports.period_quartiles(weekly_reports.intensity_sketches(events), axis, (1, 4)).collect()
    weeks = sorted({w for w, _, _ in rows})
    got = {(r["province_name"], r["weeks"], r["week"]): r for r in found}
    want = {}
    for province in ("busy", "quiet"):
        for n in (1, 4):
            for i, week in enumerate(weeks):
                values = sorted(v for w, p, v in rows if p == province and v is not None and w in weeks[max(0, i - n + 1) : i + 1])
                if values:
                    want[province, n, week] = values
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key]["count"] == len(values)
        for share, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            first, last = bisect.bisect_left(values, got[key][name]) + 1, bisect.bisect_right(values, got[key][name])
            allowed = max(1, 0.01 * len(values))
            assert first <= last and first - allowed <= share * len(values) <= last + allowed


def test_unrest_share_agrees_with_the_weekly_index(spark, data_root):
    folder = os.path.join(data_root, "odd")
    shares = {(r["week"], r["province_name"]): r for r in weekly_reports.volume_adjusted_index(spark, folder).collect()}
    index = {(r["week"], r["province_name"]): r["event_count"] for r in queries.weekly_province_index(spark, folder).collect()}
    assert index.keys() <= shares.keys()
    for key, r in shares.items():
        assert r["unrest_events"] == index.get(key, 0) <= r["all_events"]
        assert r["share"] == (r["unrest_events"] / r["all_events"] if r["all_events"] else None)
