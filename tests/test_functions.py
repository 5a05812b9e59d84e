"""Column functions: rounding, dates, families, box and trend labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geopulse.functions import (
    event_family,
    event_intensity,
    family_predicate,
    format_date_key,
    in_box,
    parse_date_key,
    round_half_even,
    short_label,
    trend_label,
    week_start,
)


def test_round_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(22848.125,), (22847.375,), (0.545,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [22848.12, 22847.38, 0.55, 1.01]


def test_date_keys_parse_and_invalid_dates_are_null(spark):
    df = spark.createDataFrame([(20250229,), (20260000,), (20240701,), (2024070,), (20241231,)], "k long")
    got = [r[0] for r in df.select(parse_date_key(F.col("k"))).collect()]
    assert got == [None, None, dt.date(2024, 7, 1), None, dt.date(2024, 12, 31)]
    back = df.where(parse_date_key(F.col("k")).isNotNull()).select(format_date_key(parse_date_key(F.col("k"))))
    assert sorted(r[0] for r in back.collect()) == [20240701, 20241231]


def test_week_start_is_monday_on_or_before(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 22),), (dt.date(2025, 6, 23),)], "d date")
    got = [r[0] for r in df.select(week_start(F.col("d"))).collect()]
    assert got == [dt.date(2025, 6, 16), dt.date(2025, 6, 23)]


def test_short_label_uses_english_months(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 1),)], "d date")
    assert df.select(short_label(F.col("d"))).first()[0] == "01 Jun 2026"


def test_family_keeps_leading_zeros(spark):
    df = spark.createDataFrame([("141",), ("1823",), ("014",), (None,)], "c string")
    kept = [r[0] for r in df.where(family_predicate(F.col("c"), ["14", "18", "19"])).collect()]
    assert kept == ["141", "1823"]
    assert [r[0] for r in df.select(event_family(F.col("c"))).collect()] == ["14", "18", "01", None]


def test_box_includes_its_edges(spark):
    df = spark.createDataFrame([(-11.0, 95.0), (6.0, 141.0), (6.0001, 100.0)], "lat double, lon double")
    kept = df.where(in_box(F.col("lat"), F.col("lon"), (-11.0, 6.0), (95.0, 141.0))).count()
    assert kept == 2


def test_intensity_is_null_when_an_input_is_null(spark):
    df = spark.createDataFrame([(3, -2.5), (None, 1.0), (4, None)], "m long, g double")
    got = [r[0] for r in df.select(event_intensity(F.col("m"), F.col("g"))).collect()]
    assert got == [7.5, None, None]


def test_trend_thresholds_are_strict_on_the_ratio(spark):
    pairs = [(0.0, 0.0), (1.0, 0.0), (115.0, 100.0), (116.0, 100.0), (85.0, 100.0), (84.0, 100.0)]
    df = spark.createDataFrame(pairs, "c double, p double")
    got = [r[0] for r in df.select(trend_label(F.col("c"), F.col("p"))).collect()]
    assert got == ["flat", "up", "flat", "up", "flat", "down"]
