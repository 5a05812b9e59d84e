"""Rollup semantics: null groups, windows, rounding order, labels and series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geopulse.operators import rollups, series
from geopulse.plans import products
from geopulse.plans.pipeline import enrich
from geopulse.schemas import CLEAN_COLUMNS, RAW_EXTRACT_SCHEMA
from pyspark.sql import types as T

CLEAN_SCHEMA = T.StructType(
    RAW_EXTRACT_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ["ADM2_EN", "ADM2_PCODE", "ADM1_EN", "ADM1_PCODE"]]
)


def _clean(spark, rows):
    """rows: (date, mentions, goldstein, pcode, district, province)."""
    out = []
    for i, (d, m, g, pcode, district, province) in enumerate(rows):
        key = d.year * 10000 + d.month * 100 + d.day
        out.append((key, "141", f"p{i}", 1.0 + i / 1000, 100.0, g, m, 1, d, district, pcode, province,
                    None if province is None else "P" + province))
    return spark.createDataFrame(out, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def test_all_null_group_has_zero_total_and_null_means(spark):
    d = dt.date(2025, 6, 2)
    e = enrich(_clean(spark, [(d, 3, None, "A", "a", "X"), (d, 5, None, "A", "a", "X")]))
    r = products.weekly_province_index(e).first()
    assert (r["total_intensity"], r["event_count"], r["mean_goldstein"], r["intensity_per_event"]) == (0.0, 0, None, None)


def test_comparison_windows_exclude_their_start(spark):
    anchor = dt.date(2025, 6, 30)
    offsets = [0, 6, 7, 29, 30, 59, 60]
    rows = [(anchor - dt.timedelta(days=o), 1, 1.0, f"D{o}", "d", "P") for o in offsets]
    e = enrich(_clean(spark, rows))
    cmp = {r["pcode"]: r for r in products.map_comparison(e).collect()}
    assert sorted(cmp) == ["D0", "D29", "D30", "D59", "D6", "D7"]
    assert {k for k, r in cmp.items() if r["curr_events"] == 1} == {"D0", "D6", "D7", "D29"}
    assert {k for k, r in cmp.items() if r["prev_events"] == 1} == {"D30", "D59"}
    last7 = {r["pcode"] for r in rollups.trailing_totals(e, ["pcode"], 7).collect()}
    assert last7 == {"D0", "D6"}


def test_national_sums_rounded_province_totals(spark):
    weekly = spark.createDataFrame(
        [(dt.date(2025, 6, 2), "A", 0.0, 1, None, None), (dt.date(2025, 6, 2), "B", 0.0, 1, None, None)],
        "week date, province_name string, total_intensity double, event_count long, mean_goldstein double, intensity_per_event double",
    )
    d = dt.date(2025, 6, 2)
    e = enrich(_clean(spark, [(d, 1, 0.004, "A1", "a", "A"), (d, 1, 0.004, "B1", "b", "B")]))
    w = products.weekly_province_index(e)
    assert sorted(r["total_intensity"] for r in w.collect()) == [0.0, 0.0]
    assert products.national_weekly(w).first()["intensity"] == 0.0
    assert weekly.count() == 2


def test_unknown_is_an_ordinary_group_and_namesakes_split_by_code(spark):
    d = dt.date(2025, 6, 2)
    rows = [(d, 1, 2.0, None, None, None), (d, 1, 2.0, "C1", "Same", "P"), (d, 1, 2.0, "C2", "Same", "P")]
    e = enrich(_clean(spark, rows))
    summary = {(r["pcode"], r["district_name"]) for r in products.district_summary(e).collect()}
    assert summary == {("UNKNOWN", "Unknown"), ("C1", "Same"), ("C2", "Same")}
    weekly_names = {r["district_name"]: r["count"] for r in products.district_weekly(e).collect()}
    assert weekly_names == {"Unknown": 1, "Same": 2}


def test_rolling_means_step_over_absent_weeks(spark):
    weeks = [dt.date(2025, 6, 2), dt.date(2025, 6, 9), dt.date(2025, 6, 16), dt.date(2025, 6, 30)]
    vals = [27204.0, 20025.0, 39.0, 12328.5]
    nat = spark.createDataFrame(list(zip(weeks, vals, [1, 1, 1, 1])), "week date, intensity double, events long")
    trend = products.national_trend(nat).orderBy("position").collect()
    assert [r["week"] for r in trend] == ["2025-06-02", "2025-06-09", "2025-06-16", "2025-06-30"]
    assert trend[-1]["rolling4"] == 14899.12


def test_partial_and_strict_rolling_means(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 20, 30, 40])], "k int, x double")
    got = df.select(
        series.rolling_mean(F.col("x"), "k").alias("a"), series.rolling_mean(F.col("x"), "k", strict=True).alias("b")
    ).orderBy("a").collect()
    assert [r["a"] for r in got] == [10.0, 15.0, 20.0, 25.0]
    assert [r["b"] for r in got] == [None, None, None, 25.0]


def test_dense_series_fill_missing_weeks_with_zero(spark):
    sparse = spark.createDataFrame(
        [("a", dt.date(2025, 6, 2), 3.0), ("b", dt.date(2025, 6, 9), 5.0), ("b", dt.date(2025, 6, 2), 1.0)],
        "name string, week date, v double",
    )
    axis = series.week_axis(sparse)
    out = series.ranked_series(sparse, "name", "v", axis, k=5).orderBy("rank").collect()
    assert [(r["rank"], r["label"], r["data"]) for r in out] == [(1, "b", [1.0, 5.0]), (2, "a", [3.0, 0.0])]


def test_meta_truncates_total_and_handles_no_events(spark):
    d = dt.date(2025, 6, 2)
    e = enrich(_clean(spark, [(d, 1, 1995523.5, "A1", "a", "A")]))
    w = products.weekly_province_index(e)
    meta = products.dashboard_meta(products.national_weekly(w), products.week_axis(w), w, products.district_summary(e), e).first()
    assert meta["totalIntensity"] == 1995523 and meta["mapCurrEnd"] == "02 Jun 2025" and meta["mapCurrStart"] == "03 May 2025"
    empty = e.limit(0)
    w0 = products.weekly_province_index(empty)
    m0 = products.dashboard_meta(products.national_weekly(w0), products.week_axis(w0), w0, products.district_summary(empty), empty).first()
    assert (m0["totalEvents"], m0["totalIntensity"], m0["weekCount"], m0["districtCount"]) == (0, 0, 0, 0)
    assert m0["grandMean"] is None and m0["dateMin"] is None and m0["mapCurrEnd"] is None


def test_quartiles_interpolate(spark):
    from geopulse.operators import profile

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.summary_statistics(df, ["x"]).first()
    assert (r["q25"], r["q50"], r["q75"], r["std"]) == (1.75, 2.5, 4.75, 4.082)


def test_approx_quartiles_are_actual_values_within_rank_error(spark):
    from geopulse.operators import profile

    vals = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([("A", v) for v in vals], "province_name string, intensity double")
    r = profile.approx_quartiles(df, ["province_name"], "intensity").first()
    for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
        k = vals.index(q) + 1
        assert abs(k - p * len(vals)) <= max(1, 0.01 * len(vals))
    assert (r["count"], r["min"], r["max"]) == (1000, 1.0, 1000.0)
