"""Nearest districts against a search of every edge."""

from __future__ import annotations

import os
import random

import numpy as np

from geopulse.operators import spatial
from geopulse.plans import district_reports
from geopulse.plans.pipeline import pipeline_for
from geopulse.schemas import DISTRICT_BOUNDS_SCHEMA


def _nearest(bounds, x, y):
    best = {}
    for code, _, _, _, parts in bounds:
        for ring in (r for part in parts for r in part):
            closed = np.array([*ring, ring[0]], float)
            a, d = closed[:-1], np.diff(closed, axis=0)
            along = np.clip(((x - a[:, 0]) * d[:, 0] + (y - a[:, 1]) * d[:, 1]) / np.maximum((d**2).sum(axis=1), 1e-300), 0, 1)
            best[code] = min(best.get(code, np.inf), np.hypot(x - a[:, 0] - along * d[:, 0], y - a[:, 1] - along * d[:, 1]).min())
    low = min(best.values())
    return min(c for c, d in best.items() if d < low + spatial.SAME_DISTANCE), low


def test_near_far_and_equally_near_points(spark):
    def square(x, y, side):
        return [[[[x, y], [x + side, y], [x + side, y + side], [x, y + side]]]]

    bounds = [("D2", "b", "P", "p", square(100.0, 0.0, 1.0)), ("D1", "a", "P", "p", square(102.0, 0.0, 1.0)), ("D3", "c", "P", "p", square(130.0, 3.0, 0.01))]
    pick = random.Random(1)
    points = [(0.5, 101.5), (0.0, 100.5), (-11.0, 141.0), (3.005, 130.005), (0.5, 101.5000001)]
    points += [(pick.uniform(-11, 6), pick.uniform(95, 141)) for _ in range(60)]
    table = spark.createDataFrame(points, "ActionGeo_Lat double, ActionGeo_Long double")
    found = spatial.nearest_districts(table, spark.createDataFrame(bounds, DISTRICT_BOUNDS_SCHEMA), lambda df, name: df.cache())
    got = {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}
    assert got.keys() == set(points)
    for lat, lon in points:
        code, distance = _nearest(bounds, lon, lat)
        assert got[lat, lon][0] == code and abs(got[lat, lon][1] - distance) < 1e-9
    assert got[0.5, 101.5][0] == "D1" and got[0.0, 100.5] == ("D2", 0.0)


def test_completed_table_places_every_event(spark, data_root):
    folder = os.path.join(data_root, "odd")
    report = district_reports.assign_nearest_district(spark, folder).collect()
    pl = pipeline_for(spark, folder)
    completed = spark.read.parquet(pl.path("clean_completed"))
    assert completed.count() == pl.clean().count() and completed.where("ADM2_PCODE is null").isEmpty()
    assert sum(r["events"] for r in report) == completed.where("distance is not null").count() == pl.clean().where("ADM2_PCODE is null").count()
