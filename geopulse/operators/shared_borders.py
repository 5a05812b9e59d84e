"""Simplifies a map of polygons as a whole, so that neighbours keep their common borders.

The map is held as a graph of distinct edges, each with the rings that run along it. A
vertex can go when exactly two edges meet in it and the same rings use both; one new edge
then takes their place in all these rings at once, so no gap or overlap can arise.

Spark cuts the map into square tiles. A task changes only edges that lie wholly in its
tile, and sees all others that reach into it; new edges stay inside the tile as well, so
tiles cannot disturb one another. Four passes with shifted tiles reach every vertex, and
the passes repeat until all four leave the map as it is.

Vertices that agree to 1e-7 degrees are the same; this module computes with such integers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.operators.spatial import FIXED_POINT_SCALE, closed_rings, fixed_point, ring_edges

EDGE_SCHEMA = "ax long, ay long, bx long, by long, rings array<string>, dropped array<long>"


def border_graph(bounds: DataFrame) -> DataFrame:
    """Distinct edges of the map, with the rings along them and no dropped vertices yet."""
    ends = [F.struct(fixed_point(F.col(x)).alias("x"), fixed_point(F.col(y)).alias("y")) for x, y in (("ax", "ay"), ("bx", "by"))]
    ring = F.concat_ws("/", "part", "ring", "ADM2_PCODE").alias("ring")
    edges = ring_edges(bounds).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"), ring).where("a != b")
    shared = edges.groupBy("a", "b").agg(F.array_sort(F.collect_set("ring")).alias("rings"))
    return shared.selectExpr("a.x ax", "a.y ay", "b.x bx", "b.y by", "rings", "cast(array() as array<long>) dropped")


def _sides(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Side of the line from a to b on which p lies: -1, 0 or 1."""
    return np.sign((b[..., 0] - a[..., 0]) * (p[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (p[..., 0] - a[..., 0]))


def _near(points: np.ndarray, u: np.ndarray, w: np.ndarray, tolerance: float) -> bool:
    """Whether all points lie within the tolerance of the segment from u to w."""
    line, to = (w - u).astype(float), (points - u).astype(float)
    along = to @ line
    length = line @ line
    beside = np.abs(line[0] * to[:, 1] - line[1] * to[:, 0]) / np.sqrt(length)
    ends = np.minimum(np.hypot(*to.T), np.hypot(*(points - w).astype(float).T))
    return bool((np.where((along >= 0) & (along <= length), beside, ends) <= tolerance).all())


class _Tile:
    """The edges that reach into one tile; ``thin`` drops vertices until none can go."""

    def __init__(self, edges: pd.DataFrame, tolerance: float):
        self.a = edges[["ax", "ay"]].to_numpy(np.int64)
        self.b = edges[["bx", "by"]].to_numpy(np.int64)
        self.rings = [tuple(r) for r in edges["rings"]]
        self.dropped = [list(d) for d in edges["dropped"]]
        self.inner = edges["inner"].to_numpy(bool)
        self.live = np.ones(len(edges), bool)
        self.tolerance = tolerance
        self.at = defaultdict(set)
        self.ring_size = defaultdict(int)
        for i, rings in enumerate(self.rings):
            self.at[tuple(self.a[i].tolist())].add(i)
            self.at[tuple(self.b[i].tolist())].add(i)
            for ring in rings:
                self.ring_size[ring] += 1
        # A ring that leaves the tile keeps the edges at the tile's border, so it cannot get too short here.
        for i in np.flatnonzero(~self.inner):
            for ring in self.rings[i]:
                self.ring_size[ring] = np.inf

    def thin(self) -> None:
        found = True
        while found:
            found = False
            for vertex in sorted(self.at):
                found |= self._drop(vertex)

    def _drop(self, vertex: tuple[int, int]) -> bool:
        if len(self.at[vertex]) != 2:
            return False
        i, j = sorted(self.at[vertex])
        rings = self.rings[i]
        if not (self.inner[i] and self.inner[j]) or rings != self.rings[j] or any(self.ring_size[r] <= 3 for r in rings):
            return False
        v = np.array(vertex)
        u, w = (self.b[k] if (self.a[k] == v).all() else self.a[k] for k in (i, j))
        run = [*self.dropped[i], *self.dropped[j], *vertex]
        if not _near(np.array(run).reshape(-1, 2), u, w, self.tolerance) or self._blocked(i, j, u, v, w):
            return False
        self.at[tuple(w.tolist())].remove(j)
        self.at[tuple(w.tolist())].add(i)
        self.at[vertex].clear()
        self.live[j] = False
        self.a[i], self.b[i], self.dropped[i] = u, w, run
        for ring in rings:
            self.ring_size[ring] -= 1
        return True

    def _blocked(self, i: int, j: int, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> bool:
        """Whether another edge meets the new one, or anything lies in the triangle that changes sides."""
        corners = np.stack([u, v, w])
        low, high = corners.min(axis=0), corners.max(axis=0)
        near = self.live & (np.minimum(self.a, self.b) <= high).all(axis=1) & (np.maximum(self.a, self.b) >= low).all(axis=1)
        near[[i, j]] = False
        p, q = self.a[near], self.b[near]

        def new_end(x: np.ndarray) -> np.ndarray:
            return (x == u).all(axis=1) | (x == w).all(axis=1)

        def inside(x: np.ndarray) -> np.ndarray:
            sides = np.stack([_sides(u, v, x), _sides(v, w, x), _sides(w, u, x)])
            within = (x >= low).all(axis=1) & (x <= high).all(axis=1)
            return within & ((sides >= 0).all(axis=0) | (sides <= 0).all(axis=0)) & ~new_end(x)

        crosses = (_sides(u, w, p) * _sides(u, w, q) < 0) & (_sides(p, q, u) * _sides(p, q, w) < 0)
        return bool((crosses | inside(p) | inside(q) | (new_end(p) & new_end(q))).any())

    def inner_edges(self) -> pd.DataFrame:
        kept = np.flatnonzero(self.live & self.inner)
        ends = {"ax": self.a[kept, 0], "ay": self.a[kept, 1], "bx": self.b[kept, 0], "by": self.b[kept, 1]}
        lists = {"rings": [list(self.rings[k]) for k in kept], "dropped": [self.dropped[k] for k in kept]}
        return pd.DataFrame({**ends, **{name: pd.Series(values, dtype=object) for name, values in lists.items()}})


def thin_in_tiles(edges: DataFrame, size: int, shift: tuple[int, int], tolerance: float) -> DataFrame:
    """One pass over tiles of the given size, in units of 1e-7 degrees, moved by ``shift``."""

    def tile(function, axis: str):
        return F.floor((function(f"a{axis}", f"b{axis}") + shift[axis == "y"]) / F.lit(size))

    reach = {f"{name}_{axis}": tile(f, axis) for axis in "xy" for name, f in (("first", F.least), ("last", F.greatest))}
    placed = edges.withColumns(reach).withColumn("inner", F.expr("first_x = last_x and first_y = last_y"))
    columns = edges.columns
    tiles = placed.select(*columns, "inner", F.explode(F.sequence("first_x", "last_x")).alias("tx"), "first_y", "last_y")
    tiles = tiles.select(*columns, "inner", "tx", F.explode(F.sequence("first_y", "last_y")).alias("ty"))

    def thin(rows: pd.DataFrame) -> pd.DataFrame:
        work = _Tile(rows, tolerance)
        work.thin()
        return work.inner_edges()

    # The map is small in bytes but slow to thin, so Spark must not merge its tiles into few tasks.
    tiles = tiles.repartition(edges.sparkSession.sparkContext.defaultParallelism, "tx", "ty")
    return tiles.groupBy("tx", "ty").applyInPandas(thin, EDGE_SCHEMA).unionByName(placed.where("not inner").select(*columns))


def thinned_graph(edges: DataFrame, tolerance_degrees: float, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The border graph without every vertex that can go; ``keep`` writes a pass's result and reads it back.

    Tiles are four times as wide as the longest edge, so that any two edges that meet
    lie in one tile in at least one of four passes.
    """
    tolerance = tolerance_degrees * FIXED_POINT_SCALE
    longest = F.max(F.greatest(F.abs(F.col("ax") - F.col("bx")), F.abs(F.col("ay") - F.col("by")))).alias("longest")
    edges, passes = keep(edges, "borders_0"), 0
    while True:
        before = edges.agg(F.count(F.lit(1)).alias("n"), longest).first()
        if not before["n"]:
            return edges
        half = 2 * before["longest"] + 1
        for shift in ((0, 0), (half, 0), (0, half), (half, half)):
            passes += 1
            edges = keep(thin_in_tiles(edges, 2 * half, shift, tolerance), f"borders_{passes}")
        if edges.count() == before["n"]:
            return edges


def _array_of(rows: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """The values of each group as one array, in the given order."""
    listed = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(order, value))).alias("listed"))
    return listed.select(*keys, F.col("listed")[value].alias(value))


def without_vertices(bounds: DataFrame, dropped: DataFrame) -> DataFrame:
    """The districts with closed rings that lack the dropped vertices (columns x, y) and repeated ones."""
    rings = closed_rings(bounds).where(F.size("pts") > 0)
    changed = F.filter("pts", lambda p, i: (i == 0) | (p != F.get("pts", i - 1)))
    open_ring = F.when(F.size("pts") > 1, F.slice("pts", 1, F.size("pts") - 1)).otherwise(F.col("pts"))
    keys = ["ADM2_PCODE", "part", "ring"]
    points = rings.withColumn("pts", changed).select(*keys, F.posexplode(open_ring).alias("place", "point"))
    points = points.withColumns({"x": fixed_point(F.col("point")[0]), "y": fixed_point(F.col("point")[1])})
    kept = _array_of(points.join(dropped, ["x", "y"], "left_anti"), keys, "place", "point")
    closed = kept.select(*keys, F.concat("point", F.slice("point", 1, 1)).alias("points"))
    geometry = _array_of(_array_of(closed, keys[:2], "ring", "points"), keys[:1], "part", "points")
    return bounds.drop("geometry").join(geometry.withColumnRenamed("points", "geometry"), "ADM2_PCODE", "left")


def simplify_map(bounds: DataFrame, tolerance_degrees: float, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The districts with fewer vertices and the same common borders.

    Every dropped vertex lies within the tolerance of the edge that replaces it. Rings
    keep their order, direction and at least three different vertices, and no edge meets
    another where the input's did not. Districts without a ring get a null geometry.
    """
    graph = thinned_graph(border_graph(bounds), tolerance_degrees, keep)
    pairs = F.expr("transform(sequence(0, size(dropped) - 2, 2), i -> struct(dropped[i] as x, dropped[i + 1] as y))")
    return without_vertices(bounds, graph.where(F.size("dropped") > 0).select(F.inline(pairs)).distinct())
