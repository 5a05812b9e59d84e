"""Boundary checks and simplification laws."""

from __future__ import annotations

import numpy as np

from geopulse.operators import geometry
from geopulse.schemas import DISTRICT_BOUNDS_SCHEMA

OCTAGON = [(-1.5, -1), (1.5, -1), (2, -0.5), (2, 0.5), (1.5, 1), (-1.5, 1), (-2, 0.5), (-2, -0.5), (-1.5, -1)]


def test_midpoints_within_tolerance_are_dropped():
    ring = []
    pts = np.array(OCTAGON, dtype=float)
    for a, b in zip(pts[:-1], pts[1:]):
        mid = (a + b) / 2
        inward = -mid / np.linalg.norm(mid) / 256
        ring += [a.tolist(), (mid + inward).tolist()]
    ring.append(pts[0].tolist())
    out = geometry.simplify_geometry([[ring]], 0.01)
    assert out == [[pts.tolist()]]


def test_simplified_rings_keep_laws(spark, small_dir):
    from geopulse.sources import read_district_bounds, table_path

    rows = read_district_bounds(spark, table_path(small_dir, "district_bounds")).limit(40).collect()
    for r in rows:
        geom = [[[list(v) for v in ring] for ring in part] for part in r["geometry"]]
        out = geometry.simplify_geometry(geom, 0.01)
        assert [len(p) for p in out] == [len(p) for p in geom]
        for part_in, part_out in zip(geom, out):
            for ring_in, ring_out in zip(part_in, part_out):
                closed = ring_in if ring_in[0] == ring_in[-1] else ring_in + [ring_in[0]]
                assert ring_out[0] == closed[0] and ring_out[-1] == ring_out[0] and len(ring_out) >= 4
                it = iter(map(tuple, closed))
                assert all(any(v == w for w in it) for v in map(tuple, ring_out))
                arr = np.array(ring_out)
                for v in closed:
                    d = min(geometry._seg_dist(np.array([v]), arr[i], arr[i + 1])[0] for i in range(len(arr) - 1))
                    assert d <= 0.01 + 1e-12


def test_ring_defects(spark):
    geom = [
        [[[0.0, 0.0], [1.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]], [[0.2, 0.2], [0.3, 0.2], [0.3, 0.3]]],
        [[[5.0, 5.0], [6.0, 5.0], [5.0, 5.0]]],
    ]
    df = spark.createDataFrame([("X1", "x", "P", " p ", geom)], DISTRICT_BOUNDS_SCHEMA)
    r = geometry.ring_defects(df).first()
    got = (r["parts"], r["rings"], r["holes"], r["vertices"], r["unclosed_rings"], r["repeated_vertices"], r["short_rings"])
    assert got == (2, 3, 1, 11, 1, 1, 1) and r["ADM1_EN"] == " p "


def test_thin_rings_with_a_repeated_vertex_do_not_cross_themselves():
    random = np.random.default_rng(4)
    for _ in range(200):
        x = np.arange(40) / 100
        wave = np.cumsum(random.uniform(-0.01, 0.01, 40))
        lower, upper = np.stack([x, wave], axis=1), np.stack([x, wave + 0.004], axis=1)
        ring = np.concatenate([lower, lower[-1:], upper[::-1], lower[:1]])
        out = [np.array(r) for r in geometry.simplify_geometry([[ring.tolist()]], 0.01)[0]]
        assert not geometry._contacts(out)


def test_contacts_of_a_large_ring_are_found_without_comparing_all_segments():
    angle = np.linspace(0, 2 * np.pi, 50_001)
    ring = np.stack([np.cos(angle), np.sin(angle)], axis=1)
    ring[-1] = ring[0]
    assert not geometry._contacts([ring])
    ring[10_000] = [0, -2]  # a spike through the opposite side
    assert (0, 0, True) in geometry._contacts([ring])
    assert len(geometry.simplify_geometry([[ring[:9000].tolist()]], 0.01)[0][0]) < 100
