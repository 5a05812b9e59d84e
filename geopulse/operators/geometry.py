"""Boundary checks and simplification.

``ring_defects`` reports, per district, the ring defects the spatial join
tolerates, using only Spark's array functions.  ``simplify_boundaries``
thins each district's rings for the map; it runs a small NumPy routine per
district inside ``mapInPandas``, since the boundary table has one row per
district and a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 0.01  # degrees


def _total(arr, zero=None):
    return F.aggregate(arr, F.lit(0) if zero is None else zero, lambda acc, x: acc + x)


def ring_defects(bounds: DataFrame) -> DataFrame:
    """Per district: parts, rings, holes, vertices, unclosed, repeated and short rings.

    Pairs are compared exactly.  A ring is unclosed when its last pair differs
    from its first; a repeated vertex equals the pair just before it; a short
    ring has fewer than 4 pairs once an unclosed ring is closed.
    """
    rings = F.flatten(F.col("geometry"))

    def unclosed(r):
        return (F.size(r) > 0) & ~F.try_element_at(r, F.lit(-1)).eqNullSafe(F.try_element_at(r, F.lit(1)))

    def repeats(r):
        n = F.greatest(F.size(r) - 1, F.lit(0))
        same = F.zip_with(F.slice(r, 2, n), F.slice(r, 1, n), lambda a, b: (a == b).cast("int"))
        return _total(same)

    return bounds.select(
        "ADM2_PCODE",
        "ADM2_EN",
        "ADM1_PCODE",
        "ADM1_EN",
        F.size("geometry").alias("parts"),
        F.size(rings).alias("rings"),
        (F.size(rings) - F.size("geometry")).alias("holes"),
        _total(F.transform(rings, lambda r: F.size(r).cast("long")), F.lit(0).cast("long")).alias("vertices"),
        _total(F.transform(rings, lambda r: unclosed(r).cast("int"))).alias("unclosed_rings"),
        _total(F.transform(rings, repeats)).alias("repeated_vertices"),
        _total(
            F.transform(rings, lambda r: ((F.size(r) + unclosed(r).cast("int")) < 4).cast("int"))
        ).alias("short_rings"),
    )


# -- simplification (per district, NumPy) ------------------------------------
def _close(ring: np.ndarray) -> np.ndarray:
    if len(ring) and not np.array_equal(ring[0], ring[-1]):
        ring = np.vstack([ring, ring[:1]])
    return ring


def _seg_dist(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of points ``p`` (n x 2) to the segment ``a``-``b``."""
    ab = b - a
    den = float(ab @ ab)
    if den == 0.0:
        return np.hypot(*(p - a).T)
    t = np.clip(((p - a) @ ab) / den, 0.0, 1.0)
    proj = a + t[:, None] * ab
    return np.hypot(*(p - proj).T)


def _douglas_peucker(pts: np.ndarray, lo: int, hi: int, tol: float, keep: np.ndarray) -> None:
    stack = [(lo, hi)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        d = _seg_dist(pts[i + 1 : j], pts[i], pts[j])
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))


def simplify_ring(ring: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker on a closed ring, keeping its first vertex and >= 4 pairs.

    The ring is split at the vertex farthest from its first vertex so both
    halves are ordinary open lines.  Each dropped vertex lies within ``tol``
    of the segment that replaced it.
    """
    ring = _close(ring)
    n = len(ring)
    if n <= 4 or tol <= 0:
        return ring
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    far = int(np.argmax(np.hypot(*(ring - ring[0]).T)))
    if far in (0, n - 1):
        return ring
    keep[far] = True
    _douglas_peucker(ring, 0, far, tol, keep)
    _douglas_peucker(ring, far, n - 1, tol, keep)
    while keep.sum() < 4:
        # Restore the dropped vertex farthest from the kept ring.
        kept = ring[keep]
        cand = np.flatnonzero(~keep)
        dist = np.min([_seg_dist(ring[cand], kept[s], kept[s + 1]) for s in range(len(kept) - 1)], axis=0)
        keep[cand[int(np.argmax(dist))]] = True
    return ring[keep]


def _orient(a, b, c):
    return np.sign((b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0]))


def _on_segment(a, b, c):
    """c lies within the bounding box of a-b (used when collinear)."""
    return (
        (np.minimum(a[..., 0], b[..., 0]) <= c[..., 0])
        & (c[..., 0] <= np.maximum(a[..., 0], b[..., 0]))
        & (np.minimum(a[..., 1], b[..., 1]) <= c[..., 1])
        & (c[..., 1] <= np.maximum(a[..., 1], b[..., 1]))
    )


def _contacts(rings: list[np.ndarray]) -> set[tuple[int, int, bool]]:
    """Pairs of rings with segments that meet though they are not neighbours: ring, ring, whether they cross.

    Segments are visited by their least x, and each is compared with those that begin
    before it ends, a bounded number of pairs at a time.
    """
    a, b = np.concatenate([r[:-1] for r in rings]), np.concatenate([r[1:] for r in rings])
    sizes = np.array([len(r) - 1 for r in rings])
    owner = np.repeat(np.arange(len(rings)), sizes)
    place = np.arange(len(a)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    low, high = np.minimum(a, b), np.maximum(a, b)
    order = np.argsort(low[:, 0], kind="stable")
    reach = np.searchsorted(low[order, 0], high[order, 0], side="right") - np.arange(len(order)) - 1
    found = set()
    done = np.cumsum(reach)
    start = 0
    while start < len(order):
        stop = max(start + 1, int(np.searchsorted(done, (done[start - 1] if start else 0) + 1_000_000, side="right")))
        n = reach[start:stop]
        first = np.repeat(np.arange(start, stop), n)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
        i, j = order[first], order[second]
        near = (low[i, 1] <= high[j, 1]) & (low[j, 1] <= high[i, 1])
        i, j = i[near], j[near]
        gap = np.abs(place[i] - place[j])
        apart = (owner[i] != owner[j]) | ((gap != 1) & (gap != sizes[owner[i]] - 1))
        i, j = i[apart], j[apart]
        pa, pb, qa, qb = a[i], b[i], a[j], b[j]
        o1, o2, o3, o4 = _orient(pa, pb, qa), _orient(pa, pb, qb), _orient(qa, qb, pa), _orient(qa, qb, pb)
        cross = (o1 * o2 < 0) & (o3 * o4 < 0)
        touch = (
            ((o1 == 0) & _on_segment(pa, pb, qa))
            | ((o2 == 0) & _on_segment(pa, pb, qb))
            | ((o3 == 0) & _on_segment(qa, qb, pa))
            | ((o4 == 0) & _on_segment(qa, qb, pb))
        )
        hit = cross | touch
        rings_hit = np.sort(np.stack([owner[i[hit]], owner[j[hit]]], axis=1), axis=1)
        found |= {(int(p), int(q), bool(c)) for p, q, c in zip(*rings_hit.T, cross[hit], strict=True)}
        start = stop
    return found


def _without_repeats(ring: np.ndarray) -> np.ndarray:
    """The ring without vertices equal to the one before; a ring with fewer than three others stays as it is."""
    kept = ring[np.concatenate([[True], (np.diff(ring, axis=0) != 0).any(axis=1)])] if len(ring) else ring
    return kept if len(kept) >= 4 else ring


def simplify_geometry(geometry: list, tol: float = DEFAULT_TOLERANCE) -> list:
    """Simplifies every ring of a multipolygon, repairing crossings.

    Rings whose simplified form crosses or touches itself or another ring of the
    same district, where the input does not, are simplified again with half the
    tolerance, at last not at all. Each round moves a ring closer to its input, whose
    contacts are allowed, so the rounds end.
    """
    originals = [[_close(np.asarray([np.asarray(v, dtype=float)[:2] for v in ring], dtype=float).reshape(-1, 2)) for ring in part] for part in geometry]
    flat = [_without_repeats(r) for part in originals for r in part]
    tols = [tol] * len(flat)
    out = [simplify_ring(r, tol) for r in flat]
    allowed = _contacts(flat) if flat else set()
    while bad := {ring for *pair, cross in (_contacts(out) if flat else set()) - allowed for ring in pair if tols[ring] > 0}:
        for k in bad:
            tols[k] = tols[k] / 2 if tols[k] > 1e-9 else 0.0
            out[k] = simplify_ring(flat[k], tols[k])
    result, pos = [], 0
    for part in originals:
        result.append([out[pos + k].tolist() for k in range(len(part))])
        pos += len(part)
    return result


def simplify_boundaries(bounds: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """``pcode, district, province, geometry`` with each district simplified on its own."""
    src = bounds.select(
        F.col("ADM2_PCODE").alias("pcode"),
        F.col("ADM2_EN").alias("district"),
        F.col("ADM1_EN").alias("province"),
        "geometry",
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            geoms = [simplify_geometry(_as_lists(g), tolerance) for g in pdf["geometry"]]
            yield pd.DataFrame(
                {"pcode": pdf["pcode"], "district": pdf["district"], "province": pdf["province"], "geometry": geoms}
            )

    tasks = int(bounds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return src.repartition(tasks, "pcode").mapInPandas(run, src.schema)


def _as_lists(geom) -> list:
    return [[[list(v) for v in ring] for ring in part] for part in geom]
