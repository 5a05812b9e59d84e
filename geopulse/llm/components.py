"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns node, root.

    links has two columns of comparable ids; null ends and self-links are ignored,
    and nodes without a link are not returned. Each round points the larger
    neighbours of every node, then its smaller ones, at the smallest neighbour
    (alternating large-star and small-star steps), which flattens each component
    into a star in a logarithmic number of rounds. Minima are combined before the
    shuffle and stored, so a hub's links can be split over tasks.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = stored(edges.distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")), "hubs")
        large = stored(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "links")
        low = stored(large.groupBy("u").agg(F.min("v").alias("low")), "hubs")
        small = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        last, state = state, _state(edges)
        if state == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
