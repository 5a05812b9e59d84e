"""Point-in-polygon join of event points to district polygons.

Spark has no spatial predicate, and testing every point against every polygon
would be a cross join.  The join is instead written relationally:

1. Each ring of each polygon part becomes a list of edges; a ring that does
   not repeat its first vertex is closed, and zero-length edges are dropped.
2. Every edge is copied into each horizontal latitude band it touches.  The
   edge table depends only on the boundaries, not on the events; it is counted
   and broadcast when it is under a limit, and shuffled on the band otherwise.
3. Distinct points (never raw events, so a hot place costs one row) join the
   edges of their band whose latitude range covers them and that lie to their
   right inside the polygon's bounding box.
4. A horizontal ray to the right crosses an edge when the edge's end points
   lie on opposite sides of the point's latitude (half-open rule) and the
   crossing lies right of the point.  The point is inside a district when the
   number of crossings over all rings of all parts is odd (even-odd rule, so
   holes and detached parts need no special case) and the point touches no
   edge or vertex.

Coordinates are compared in fixed point (1e-7 degree, about 1 cm) with 64-bit
integer arithmetic, so "on the edge" is decided exactly instead of by a
floating-point cross product.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIXED_POINT_SCALE = 10_000_000  # integer units per degree
DEFAULT_BAND_DEGREES = 0.05


def fixed_point(degrees: Column) -> Column:
    """Degrees as an integer count of 1e-7 degree units."""
    return F.round(degrees * F.lit(float(FIXED_POINT_SCALE))).cast("long")


def closed_rings(bounds: DataFrame) -> DataFrame:
    """One row per ring: ``ADM2_PCODE, part, ring, pts`` with the ring closed.

    ``part`` and ``ring`` are 0-based positions; ``pts`` repeats its first
    vertex at the end when the stored ring did not.
    """
    parts = bounds.select("ADM2_PCODE", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("ADM2_PCODE", "part", F.posexplode("rings").alias("ring", "pts"))
    first = F.try_element_at(F.col("pts"), F.lit(1))
    last = F.try_element_at(F.col("pts"), F.lit(-1))
    closed = F.when(
        (F.size("pts") > 0) & ~last.eqNullSafe(first), F.concat(F.col("pts"), F.array(first))
    ).otherwise(F.col("pts"))
    return rings.select("ADM2_PCODE", "part", "ring", closed.alias("pts"))


def ring_edges(bounds: DataFrame) -> DataFrame:
    """Edges of every closed ring in degrees, zero-length edges dropped.

    Columns: ``ADM2_PCODE, part, ring, ax, ay, bx, by``.
    """
    rings = closed_rings(bounds).where(F.size("pts") >= 2)
    pts = F.col("pts")
    segs = F.transform(
        F.sequence(F.lit(2), F.size(pts)),
        lambda i: F.struct(
            F.element_at(pts, i - 1)[0].alias("ax"),
            F.element_at(pts, i - 1)[1].alias("ay"),
            F.element_at(pts, i)[0].alias("bx"),
            F.element_at(pts, i)[1].alias("by"),
        ),
    )
    edges = rings.select("ADM2_PCODE", "part", "ring", F.explode(segs).alias("s")).select(
        "ADM2_PCODE", "part", "ring", "s.ax", "s.ay", "s.bx", "s.by"
    )
    return edges.where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))


def banded_edges(bounds: DataFrame, band_degrees: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Fixed-point edges copied into every latitude band they touch.

    Columns: ``e_pcode, e_band, x1, y1, x2, y2, e_xmin, e_xmax, e_ymin, e_ymax,
    e_pxmin`` where ``e_pxmin`` is the west edge of the whole district.
    """
    band = int(round(band_degrees * FIXED_POINT_SCALE))
    e = ring_edges(bounds).select(
        F.col("ADM2_PCODE").alias("e_pcode"),
        fixed_point(F.col("ax")).alias("x1"),
        fixed_point(F.col("ay")).alias("y1"),
        fixed_point(F.col("bx")).alias("x2"),
        fixed_point(F.col("by")).alias("y2"),
    )
    e = e.withColumns(
        {
            "e_xmin": F.least("x1", "x2"),
            "e_xmax": F.greatest("x1", "x2"),
            "e_ymin": F.least("y1", "y2"),
            "e_ymax": F.greatest("y1", "y2"),
        }
    ).where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    e = e.withColumn("e_pxmin", F.min("e_xmin").over(Window.partitionBy("e_pcode")))
    lo = F.floor(F.col("e_ymin") / F.lit(band))
    hi = F.floor(F.col("e_ymax") / F.lit(band))
    return e.withColumn("e_band", F.explode(F.sequence(lo, hi)))


def _edge_hits(
    points: DataFrame, bounds: DataFrame, band_degrees: float, how: str
) -> DataFrame:
    """Points joined to the candidate edges of their band, with per-edge tests.

    Adds ``e_pcode``, ``crossing`` (the rightward ray crosses the edge) and
    ``on_edge`` (the point lies on the edge).  With ``how="left"`` a point
    without candidate edges keeps one row with null edge columns.
    """
    band = int(round(band_degrees * FIXED_POINT_SCALE))
    p = points.withColumns(
        {
            "px": fixed_point(F.col("ActionGeo_Long")),
            "py": fixed_point(F.col("ActionGeo_Lat")),
        }
    ).withColumn("p_band", F.floor(F.col("py") / F.lit(band)))
    edges = banded_edges(bounds, band_degrees)

    px, py = F.col("px"), F.col("py")
    cond = (
        (F.col("p_band") == F.col("e_band"))
        & (F.col("e_ymin") <= py)
        & (py <= F.col("e_ymax"))
        & (px <= F.col("e_xmax"))
        & (px >= F.col("e_pxmin"))
    )
    pairs = p.join(edges, cond, how)
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    dy = y2 - y1
    cross = (x2 - x1) * (py - y1) - (px - x1) * dy
    crossing = ((y1 > py) != (y2 > py)) & (((cross > 0) & (dy > 0)) | ((cross < 0) & (dy < 0)))
    on_edge = (cross == 0) & px.between(F.col("e_xmin"), F.col("e_xmax"))
    return pairs.withColumns({"crossing": crossing.cast("int"), "on_edge": on_edge})


def _inside() -> Column:
    return ((F.col("crossings") % 2) == 1) & ~F.col("touches")


def points_in_districts(
    points: DataFrame,
    bounds: DataFrame,
    band_degrees: float = DEFAULT_BAND_DEGREES,
) -> DataFrame:
    """Pairs ``(ActionGeo_Lat, ActionGeo_Long, ADM2_PCODE)`` strictly inside.

    ``points`` must hold distinct, non-null ``ActionGeo_Lat`` and
    ``ActionGeo_Long``; a point in two overlapping districts gives two rows and
    a point in none gives no row.
    """
    hits = _edge_hits(points.select("ActionGeo_Lat", "ActionGeo_Long"), bounds, band_degrees, "inner")
    per_district = hits.groupBy("ActionGeo_Lat", "ActionGeo_Long", "e_pcode").agg(
        F.sum("crossing").alias("crossings"), F.max("on_edge").alias("touches")
    )
    return per_district.where(_inside()).select(
        "ActionGeo_Lat", "ActionGeo_Long", F.col("e_pcode").alias("ADM2_PCODE")
    )


def point_lookup(
    point_counts: DataFrame,
    bounds: DataFrame,
    band_degrees: float = DEFAULT_BAND_DEGREES,
) -> DataFrame:
    """Per distinct point: containing district codes (sorted), their number
    and the number of events at the point.

    ``point_counts`` has one row per point with an ``events`` column, as
    produced by a ``groupBy`` on the point.  Every point is kept (a left join
    to the edges), and both aggregations group by the point plus
    further columns, so they reuse the point partitioning of ``point_counts``
    instead of shuffling again.
    """
    point = ["ActionGeo_Lat", "ActionGeo_Long", "events"]
    hits = _edge_hits(point_counts.select(*point), bounds, band_degrees, "left")
    per_district = hits.groupBy(*point, "e_pcode").agg(
        F.sum("crossing").alias("crossings"), F.max("on_edge").alias("touches")
    )
    per_point = per_district.groupBy(*point).agg(
        F.array_sort(F.collect_list(F.when(_inside(), F.col("e_pcode")))).alias("pcodes")
    )
    return per_point.select(
        "ActionGeo_Lat",
        "ActionGeo_Long",
        "pcodes",
        F.size("pcodes").alias("districts"),
        F.col("events").cast("long").alias("events"),
    )


def lookup_matches(lookup: DataFrame, bounds: DataFrame) -> DataFrame:
    """Explodes a point lookup into one row per (point, district) with names; ``match`` numbers a point's districts from 0."""
    attrs = bounds.select("ADM2_PCODE", "ADM2_EN", "ADM1_PCODE", "ADM1_EN")
    pairs = lookup.where(F.col("districts") > 0).select(
        "ActionGeo_Lat", "ActionGeo_Long", F.posexplode("pcodes").alias("match", "ADM2_PCODE")
    )
    return pairs.join(attrs, "ADM2_PCODE")


def attach_districts(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join of events to their districts on the exact point.

    Each event gets one row per containing district, or one row with null
    district columns.  The match table has one row per distinct point and
    district; Spark broadcasts it if its size in bytes allows, and otherwise
    shuffles, where adaptive execution splits a hot point's partition.
    """
    return events.join(matches, ["ActionGeo_Lat", "ActionGeo_Long"], "left")


#: Distances, in degrees, that differ by less count as equal.
SAME_DISTANCE = 1e-9


def _cells(low: Column, high: Column, size: float) -> Column:
    return F.sequence(F.floor(low / F.lit(size)), F.floor(high / F.lit(size)))


def _near_edges(points: DataFrame, edges: DataFrame, reach: float) -> DataFrame:
    """The nearest district of every point that has an edge within reach.

    Edges are listed under each square of side ``reach`` that they may touch, and a
    point looks into its own square and the eight around it, which hold every edge
    within reach.
    """
    x, y = F.col("ActionGeo_Long"), F.col("ActionGeo_Lat")
    listed = edges.withColumn("cx", F.explode(_cells(F.least("ax", "bx"), F.greatest("ax", "bx"), reach)))
    listed = listed.withColumn("cy", F.explode(_cells(F.least("ay", "by"), F.greatest("ay", "by"), reach)))
    asking = points.withColumn("cx", F.explode(_cells(x - reach, x + reach, reach)))
    asking = asking.withColumn("cy", F.explode(_cells(y - reach, y + reach, reach)))
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((x - F.col("ax")) * dx + (y - F.col("ay")) * dy) / (dx * dx + dy * dy)))
    distance = F.hypot(x - F.col("ax") - along * dx, y - F.col("ay") - along * dy)
    pairs = asking.join(listed, ["cx", "cy"]).select("ActionGeo_Lat", "ActionGeo_Long", "ADM2_PCODE", distance.alias("distance"))
    per_district = pairs.groupBy("ActionGeo_Lat", "ActionGeo_Long", "ADM2_PCODE").agg(F.min("distance").alias("distance"))
    found = per_district.groupBy("ActionGeo_Lat", "ActionGeo_Long").agg(
        F.min("distance").alias("distance"), F.collect_list(F.struct("ADM2_PCODE", "distance")).alias("near")
    )
    equal = F.filter("near", lambda d: d["distance"] < F.col("distance") + SAME_DISTANCE)
    nearest = F.array_min(F.transform(equal, lambda d: d["ADM2_PCODE"]))
    return found.where(F.col("distance") + SAME_DISTANCE < reach).select("ActionGeo_Lat", "ActionGeo_Long", nearest.alias("ADM2_PCODE"), "distance")


def nearest_districts(
    points: DataFrame, bounds: DataFrame, keep: Callable[[DataFrame, str], DataFrame], first_reach: float = 0.1
) -> DataFrame:
    """The nearest district of each distinct point, however far: point, ``ADM2_PCODE`` and distance in degrees.

    The distance is that to the closest place on any ring edge. Equally near districts
    give the smallest code. Each round looks four times as far for the points that
    found nothing, so near points never meet distant edges, and the rounds depend on
    the map's extent, not on the number of points. ``keep`` writes a round's result
    and reads it back.
    """
    edges = ring_edges(bounds).select("ADM2_PCODE", "ax", "ay", "bx", "by")
    left, reach, found = points.select("ActionGeo_Lat", "ActionGeo_Long"), first_reach, []
    if edges.isEmpty():
        return left.limit(0).selectExpr("*", "cast(null as string) ADM2_PCODE", "cast(null as double) distance")
    while True:
        near = keep(_near_edges(left, edges, reach), f"nearest_{len(found)}")
        found.append(near)
        left = keep(left.join(near, ["ActionGeo_Lat", "ActionGeo_Long"], "left_anti"), f"unplaced_{len(found)}")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        reach *= 4
