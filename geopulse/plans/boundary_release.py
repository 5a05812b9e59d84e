"""Takes a new release of the district boundaries, delivered as GeoJSON, into use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.operators import spatial
from geopulse.plans.pipeline import EventPipeline
from geopulse.sources import read_boundaries_geojson


def import_boundaries(pl: EventPipeline, geojson: str) -> DataFrame:
    """Stores the districts of a GeoJSON file as a boundary table and counts the clean events of each.

    The table lies in the pipeline's workspace and has the columns of the boundary
    table that event cleaning reads, so it can take that one's place; the pipeline
    itself keeps its boundaries. Returns the stored districts with ``events``.
    """
    districts = pl.materialize("boundaries_imported", lambda: read_boundaries_geojson(pl.spark, geojson))
    known = pl.point_lookup().select("ActionGeo_Lat", "ActionGeo_Long", "events")
    lookup = pl.materialize("point_lookup_imported", lambda: spatial.point_lookup(known, districts, pl.band_degrees))
    events = pl.deduped().groupBy("ActionGeo_Lat", "ActionGeo_Long").agg(F.count(F.lit(1)).alias("events"))
    placed = events.join(lookup.select("ActionGeo_Lat", "ActionGeo_Long", F.explode("pcodes").alias("ADM2_PCODE")), ["ActionGeo_Lat", "ActionGeo_Long"])
    counts = placed.groupBy("ADM2_PCODE").agg(F.sum("events").alias("events"))
    return districts.join(counts, "ADM2_PCODE", "left").select(*districts.columns, F.coalesce("events", F.lit(0)).cast("long").alias("events"))
