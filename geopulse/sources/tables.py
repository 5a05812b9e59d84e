"""Input tables, always read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.schemas import DISTRICT_BOUNDS_SCHEMA, EVENT_RECORD_SCHEMA, GEOMETRY_TYPE


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_event_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw event table (15 source columns)."""
    return spark.read.schema(EVENT_RECORD_SCHEMA).parquet(path)


def read_event_updates(spark: SparkSession, path: str) -> DataFrame:
    """Later deliveries to the event table; same 15 columns."""
    return spark.read.schema(EVENT_RECORD_SCHEMA).parquet(path)


def read_district_bounds(spark: SparkSession, path: str) -> DataFrame:
    """District polygons: codes, names and a multipolygon coordinate array."""
    return spark.read.schema(DISTRICT_BOUNDS_SCHEMA).parquet(path)


_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    # Kept as text: its depth depends on the type.
                                    T.StructField("coordinates", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def read_boundaries_geojson(
    spark: SparkSession,
    path: str,
    code: str = "ADM2_PCODE",
    name: str = "ADM2_EN",
    parent_code: str = "ADM1_PCODE",
    parent_name: str = "ADM1_EN",
) -> DataFrame:
    """District polygons from a GeoJSON FeatureCollection.

    Polygon and MultiPolygon features are both returned in multipolygon form
    (parts, rings, vertices, ``[long, lat]``).  The property names that hold
    the codes and names are parameters.
    """
    doc = spark.read.schema(_FEATURE_SCHEMA).option("multiLine", True).json(path)
    feats = doc.select(F.explode("features").alias("f"))
    ring_type = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
    coords = F.col("f.geometry.coordinates")
    geom = F.when(
        F.col("f.geometry.type") == "Polygon", F.array(F.from_json(coords, ring_type))
    ).otherwise(F.from_json(coords, GEOMETRY_TYPE))
    return feats.select(
        F.col("f.properties")[code].alias("ADM2_PCODE"),
        F.col("f.properties")[name].alias("ADM2_EN"),
        F.col("f.properties")[parent_code].alias("ADM1_PCODE"),
        F.col("f.properties")[parent_name].alias("ADM1_EN"),
        geom.alias("geometry"),
    )
