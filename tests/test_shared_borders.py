"""The simplified map against the laws of its borders, checked edge by edge in plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from geopulse.operators import shared_borders
from geopulse.plans import publish
from geopulse.plans.pipeline import EventPipeline, pipeline_for

TOLERANCE = 100_000  # 0.01 degrees


def open_rings(rows, code):
    """Vertices of every ring as integers, closed and without repeated ones, its last vertex left out."""
    rings = {}
    for r in rows:
        for i, part in enumerate(r["geometry"] or []):
            for j, ring in enumerate(part):
                points = [tuple(round(c * 10_000_000) for c in v) for v in ring]
                points = [p for k, p in enumerate(points) if k == 0 or p != points[k - 1]]
                rings[r[code], i, j] = points[:-1] if points[0] == points[-1] else points
    return rings


def edge_rings(rings):
    found = defaultdict(set)
    for name, points in rings.items():
        for a, b in zip(points, points[1:] + points[:1]):
            found[min(a, b), max(a, b)].add(name)
    return found


def side(a, b, p):
    return np.sign((b[0] - a[0]) * (p[..., 1] - a[1]) - (b[1] - a[1]) * (p[..., 0] - a[0]))


def met(edge, a, b):
    """Which edges from a to b have a point in common with ``edge``, other than a shared end."""
    u, w = edge
    box = (np.minimum(a, b) <= np.maximum(u, w)).all(1) & (np.maximum(a, b) >= np.minimum(u, w)).all(1)
    across = np.sign((b - a)[:, 0] * (u[1] - a[:, 1]) - (b - a)[:, 1] * (u[0] - a[:, 0]))
    across = across * np.sign((b - a)[:, 0] * (w[1] - a[:, 1]) - (b - a)[:, 1] * (w[0] - a[:, 0]))
    touching = box & (side(u, w, a) * side(u, w, b) <= 0) & (across <= 0)
    shared = [(x == np.array(e)).all(1) for x in (a, b) for e in edge]
    one_end = np.logical_or.reduce(shared)
    ahead = np.zeros(len(a), bool)
    for at_a, end, far in ((True, u, w), (True, w, u), (False, u, w), (False, w, u)):
        here, there = (a, b) if at_a else (b, a)
        ahead |= (here == np.array(end)).all(1) & (side(u, w, there) == 0) & ((there - here) @ (np.array(far) - np.array(end)) > 0)
    return np.where(one_end, ahead, touching)


def distance(p, u, w):
    p, u, w = (np.array(x, float) for x in (p, u, w))
    t = np.clip((p - u) @ (w - u) / ((w - u) @ (w - u)), 0, 1)
    return np.hypot(*(p - u - t * (w - u)))


def within(point, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > point[1]) != (by > point[1]) and point[0] < (bx - ax) * (point[1] - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def runs(before, after):
    """For every output edge the input vertices between its ends, checked to be successive in the ring."""
    kept = set(after)
    assert [p for p in before if p in kept] == after and len(after) >= 3
    start = before.index(after[0])
    turned = before[start:] + before[: start + 1]
    places = [k for k, p in enumerate(turned) if p in kept]
    return [turned[i : j + 1] for i, j in zip(places, places[1:])]


def check_laws(before, after):
    assert set(before) == set(after)
    old, new = edge_rings(before), edge_rings(after)
    dropped = {}
    for name, ring in before.items():
        for run in runs(ring, after[name]):
            edge = (min(run[0], run[-1]), max(run[0], run[-1]))
            owners = {frozenset(old[min(p, q), max(p, q)]) for p, q in zip(run, run[1:])}
            assert owners == {frozenset(new[edge])}
            assert all(distance(p, *edge) <= TOLERANCE + 1e-3 for p in run[1:-1])
            dropped[edge] = run[1:-1]
    edges = list(new)
    a, b = np.array([e[0] for e in edges]), np.array([e[1] for e in edges])
    for k, edge in enumerate(edges):
        hits = met(edge, a, b)
        hits[k] = False
        assert not hits.any()
    boxes = {n: (np.min(r, axis=0), np.max(r, axis=0)) for n, r in before.items()}
    for n, ring in before.items():
        for m, other in before.items():
            if n != m and (boxes[n][0] <= boxes[m][1]).all() and (boxes[m][0] <= boxes[n][1]).all():
                apart = [p for p in after[n] if p not in other]
                if apart:
                    assert within(apart[0], other) == within(apart[0], after[m])
    around = defaultdict(list)
    for edge in edges:
        for end in edge:
            around[end].append(edge)
    points = np.array(sorted(around))
    for v, (first, *rest) in around.items():
        if len(rest) != 1 or new[first] != new[rest[0]] or any(len(after[n]) <= 3 for n in new[first]):
            continue
        u, w = (e[0] if e[1] == v else e[1] for e in (first, rest[0]))
        if any(distance(p, u, w) > TOLERANCE - 1e-3 for p in [v, *dropped[first], *dropped[rest[0]]]):
            continue
        others = np.array([e not in (first, rest[0]) for e in edges])
        turns = np.stack([side(u, v, points), side(v, w, points), side(w, u, points)])
        enclosed = ((turns > 0).all(0) | (turns < 0).all(0)).any()
        assert enclosed or (met((u, w), a, b) & others).any() or (min(u, w), max(u, w)) in new, f"{v} could go"


@pytest.mark.parametrize("table", ["district_bounds", "district_bounds_revised"])
def test_the_district_map_keeps_its_laws(spark, small_dir, scratch, table):
    pl = EventPipeline(spark, small_dir, workspace=scratch)
    bounds = spark.read.schema(pl.district_bounds().schema).parquet(f"{small_dir}/{table}.parquet")
    result = shared_borders.simplify_map(bounds, 0.01, lambda df, name: pl.materialize(name, lambda: df)).collect()
    before, after = open_rings(bounds.collect(), "ADM2_PCODE"), open_rings(result, "ADM2_PCODE")
    assert sum(map(len, after.values())) < sum(map(len, before.values()))
    assert all(ring[0] == ring[-1] for r in result for part in r["geometry"] for ring in part)
    check_laws(before, after)


def test_an_islet_stays_on_its_side_and_an_empty_map_stays_empty(spark, scratch, small_dir):
    pl = EventPipeline(spark, small_dir, workspace=scratch)
    coast = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.5, 1.008], [0.0, 1.0]]  # not closed
    islet = [[0.499, 1.002], [0.501, 1.002], [0.5, 1.004], [0.499, 1.002]]
    bay = [[2.0, 0.0], [2.5, 0.005], [2.5, 0.005], [3.0, 0.0], [3.0, 1.0], [2.0, 0.0]]
    rows = [("A", "a", "P", "p", [[coast, islet]]), ("B", "b", "P", "p", [[bay]]), ("C", "c", "P", "p", [])]
    schema = pl.district_bounds().select("ADM2_PCODE", "ADM2_EN", "ADM1_PCODE", "ADM1_EN", "geometry").schema
    bounds = spark.createDataFrame(rows, schema)
    got = {r["ADM2_PCODE"]: r["geometry"] for r in shared_borders.simplify_map(bounds, 0.01, lambda df, name: pl.materialize(name, lambda: df)).collect()}
    assert got == {"A": [[coast + coast[:1], islet]], "B": [[[[2.0, 0.0], [3.0, 0.0], [3.0, 1.0], [2.0, 0.0]]]], "C": None}
    empty = shared_borders.simplify_map(bounds.limit(0), 0.01, lambda df, name: pl.materialize(f"none_{name}", lambda: df))
    assert empty.count() == 0


def test_the_published_file_holds_every_district(spark, small_dir):
    rows = {r["pcode"]: r for r in publish.seamless_boundaries(spark, small_dir).collect()}
    pl = pipeline_for(spark, small_dir)
    text = spark.read.json(f"{pl.product_dir}-seamless/{publish.BOUNDARY_FILE}", multiLine=True)
    features = text.selectExpr("inline(features)").select("properties.*", "geometry.coordinates").collect()
    assert len(features) == len(rows) == pl.district_bounds().count()
    for f in features:
        row = rows[f["pcode"]]
        assert (f["district"], f["province"], f["coordinates"]) == (row["district"], row["province"], row["geometry"])
