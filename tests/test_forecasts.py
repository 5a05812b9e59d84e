"""Forecasts of weekly counts: laws of the backtest, and a series whose future is known."""

from __future__ import annotations

import datetime as dt

from geopulse.plans import forecasts, products

MONDAY = dt.date(2025, 1, 6)


def _forecast(spark, counts):
    """counts: weekly numbers by province; weeks without any event are absent, as in the index."""
    rows = [(MONDAY + dt.timedelta(weeks=i), p, n) for p, own in counts.items() for i, n in enumerate(own) if n]
    weekly = spark.createDataFrame(rows, "week date, province_name string, event_count long")
    found = forecasts.forecast_weeks(weekly, "province_name", "event_count", products.week_axis(weekly)).collect()
    return {(r["province_name"], r["week"]): (r["forecast"], r["actual"]) for r in found}


def test_later_events_do_not_change_the_backtest(spark):
    steady, rising = [5, 7] * 20, list(range(1, 41))
    first = _forecast(spark, {"A": steady, "B": rising})
    second = _forecast(spark, {"A": steady[:32] + [90, 1] * 4, "B": rising[:32] + [2] * 8})
    tested = [MONDAY + dt.timedelta(weeks=i) for i in range(32, 40)]
    assert len(first) == len(second) == 32
    assert all(first[p, w][0] == second[p, w][0] for p in "AB" for w in tested)
    assert [first["B", w][1] for w in tested] == rising[32:]
    assert all(first["A", MONDAY + dt.timedelta(weeks=i)] != second["A", MONDAY + dt.timedelta(weeks=i)] for i in range(40, 48))


def test_levels_follow_a_step_and_average_noise(spark):
    found = _forecast(spark, {"step": [10] * 20 + [50] * 28})
    assert all(abs(f - 50) < 1 for (_, w), (f, _) in found.items() if w >= MONDAY + dt.timedelta(weeks=48))
    found = _forecast(spark, {"noise": [30, 50, 40, 20, 60] * 10})
    assert all(abs(f - 40) < 4 for f, _ in found.values())


def test_short_and_empty_series(spark):
    assert {f for f, _ in _forecast(spark, {"A": [3, 4]}).values()} >= {0.0}
    empty = spark.createDataFrame([], "week date, province_name string, event_count long")
    assert forecasts.forecast_weeks(empty, "province_name", "event_count", products.week_axis(empty)).collect() == []
