"""Point-in-polygon join: edge cases and a brute-force comparison."""

from __future__ import annotations

import numpy as np

from geopulse.operators import spatial
from geopulse.schemas import DISTRICT_BOUNDS_SCHEMA


def _square(x0, y0, x1, y1, clockwise=False, close=True):
    ring = [[float(x0), float(y0)], [float(x1), float(y0)], [float(x1), float(y1)], [float(x0), float(y1)]]
    if clockwise:
        ring = ring[::-1]
    return ring + [ring[0]] if close else ring


def _bounds(spark):
    rows = [
        # A: square 100..102 x 0..2 with a hole 100.5..101 x 0.5..1, and a detached part.
        ("A", "Alpha", "P1", "One", [[_square(100, 0, 102, 2), _square(100.5, 0.5, 101, 1, clockwise=True)],
                                    [_square(105, 0, 106, 1)]]),
        # B overlaps A on 101..103 x 1..3, given unclosed and clockwise with a repeated vertex.
        ("B", "Beta", "P1", "One", [[[[101.0, 1.0], [101.0, 3.0], [101.0, 3.0], [103.0, 3.0], [103.0, 1.0]]]]),
        # C fills A's hole exactly (an enclave).
        ("C", "Gamma", "P2", "Two", [[_square(100.5, 0.5, 101, 1)]]),
    ]
    return spark.createDataFrame(rows, DISTRICT_BOUNDS_SCHEMA)


def _match(spark, points):
    pts = spark.createDataFrame(points, "ActionGeo_Lat double, ActionGeo_Long double")
    got = spatial.points_in_districts(pts, _bounds(spark), band_degrees=0.3)
    out = {}
    for r in got.collect():
        out.setdefault((r[0], r[1]), []).append(r[2])
    return {k: sorted(v) for k, v in out.items()}


def test_edges_vertices_holes_parts_and_overlaps(spark):
    pts = [
        (0.0, 101.0),    # on A's bottom edge
        (0.0, 100.0),    # on A's corner
        (0.7, 100.7),    # in A's hole, inside C
        (0.5, 105.5),    # in A's second part
        (1.5, 101.5),    # in A and B
        (1.5, 101.0),    # on B's west edge, inside A
        (0.5, 100.7),    # on the hole's edge (A) and C's edge
        (5.0, 120.0),    # nowhere
    ]
    got = _match(spark, pts)
    assert got == {(0.7, 100.7): ["C"], (0.5, 105.5): ["A"], (1.5, 101.5): ["A", "B"], (1.5, 101.0): ["A"]}


def _inside_brute(px, py, rings):
    """Even-odd over all rings with the point on an edge counted as outside."""
    crossings = 0
    for ring in rings:
        r = ring if ring[0] == ring[-1] else ring + [ring[0]]
        for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
            cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and ((cross > 0) == (y2 > y1)):
                crossings += 1
    return crossings % 2 == 1


def test_matches_brute_force_on_a_grid(spark):
    bounds = _bounds(spark)
    geoms = {r["ADM2_PCODE"]: [ring for part in r["geometry"] for ring in part] for r in bounds.collect()}
    # Points on a 1/8 degree grid hit edges, vertices and interiors alike.
    xs = np.arange(99.5, 106.6, 0.125)
    ys = np.arange(-0.5, 3.6, 0.125)
    pts = [(float(y), float(x)) for x in xs for y in ys]
    got = _match(spark, pts)
    want = {}
    for lat, lon in pts:
        codes = sorted(c for c, rings in geoms.items() if _inside_brute(lon, lat, [[list(v) for v in r] for r in rings]))
        if codes:
            want[(lat, lon)] = codes
    assert got == want


def test_band_width_does_not_change_the_result(spark):
    pts = spark.createDataFrame([(0.25 * i, 100 + 0.25 * j) for i in range(-2, 14) for j in range(-2, 26)],
                                "ActionGeo_Lat double, ActionGeo_Long double")
    a = spatial.points_in_districts(pts, _bounds(spark), band_degrees=0.05)
    b = spatial.points_in_districts(pts, _bounds(spark), band_degrees=2.0)
    assert sorted(a.collect()) == sorted(b.collect())


def test_plan_has_no_cartesian_product_or_python(spark):
    pts = spark.createDataFrame([(0.5, 100.2)], "ActionGeo_Lat double, ActionGeo_Long double")
    plan = spatial.points_in_districts(pts, _bounds(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unmatched_events_keep_a_row(spark):
    events = spark.createDataFrame([(1, 0.7, 100.7), (2, 9.0, 99.0)], "k int, ActionGeo_Lat double, ActionGeo_Long double")
    matches = spatial.points_in_districts(events.select("ActionGeo_Lat", "ActionGeo_Long").distinct(), _bounds(spark))
    out = spatial.attach_districts(events, matches).orderBy("k").collect()
    assert [(r["k"], r["ADM2_PCODE"]) for r in out] == [(1, "C"), (2, None)]
