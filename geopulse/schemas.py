"""Declared schemas for every table the library reads or writes.

Tables are always read with these schemas instead of inferred ones, so that a
file with an unexpected type fails loudly and CSV names such as ``NA`` stay
strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw event table as the warehouse holds it (15 columns, source mixed case).
EVENT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("GLOBALEVENTID", T.LongType()),
        T.StructField("SQLDATE", T.LongType()),
        T.StructField("EventCode", T.StringType()),
        T.StructField("ActionGeo_Type", T.LongType()),
        T.StructField("ActionGeo_FullName", T.StringType()),
        T.StructField("ActionGeo_CountryCode", T.StringType()),
        T.StructField("ActionGeo_Lat", T.DoubleType()),
        T.StructField("ActionGeo_Long", T.DoubleType()),
        T.StructField("GoldsteinScale", T.DoubleType()),
        T.StructField("NumMentions", T.LongType()),
        T.StructField("NumSources", T.LongType()),
        T.StructField("NumArticles", T.LongType()),
        T.StructField("AvgTone", T.DoubleType()),
        T.StructField("DATEADDED", T.LongType()),
        T.StructField("SOURCEURL", T.StringType()),
    ]
)
EVENT_RECORD_COLUMNS = [f.name for f in EVENT_RECORD_SCHEMA.fields]

# The eight source columns carried into the extract.
SOURCE_COLUMNS = [
    "SQLDATE",
    "EventCode",
    "ActionGeo_FullName",
    "ActionGeo_Lat",
    "ActionGeo_Long",
    "GoldsteinScale",
    "NumMentions",
    "NumSources",
]

RAW_EXTRACT_SCHEMA = T.StructType(
    [EVENT_RECORD_SCHEMA[c] for c in SOURCE_COLUMNS] + [T.StructField("date", T.DateType())]
)
RAW_COLUMNS = [f.name for f in RAW_EXTRACT_SCHEMA.fields]

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

DISTRICT_BOUNDS_SCHEMA = T.StructType(
    [
        T.StructField("ADM2_PCODE", T.StringType()),
        T.StructField("ADM2_EN", T.StringType()),
        T.StructField("ADM1_PCODE", T.StringType()),
        T.StructField("ADM1_EN", T.StringType()),
        T.StructField("geometry", GEOMETRY_TYPE),
    ]
)

# The log of index publications: one row per publishing run and week.
INDEX_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("week", T.DateType()),
        T.StructField("published_at", T.LongType()),
    ]
)

DISTRICT_COLUMNS = ["ADM2_EN", "ADM2_PCODE", "ADM1_EN", "ADM1_PCODE"]
CLEAN_COLUMNS = RAW_COLUMNS + DISTRICT_COLUMNS

#: The clean table as streams maintain it, partitioned by event month.
CLEAN_SCHEMA = T.StructType(
    RAW_EXTRACT_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in DISTRICT_COLUMNS] + [T.StructField("event_month", T.LongType())]
)

POINT_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("ActionGeo_Lat", T.DoubleType()),
        T.StructField("ActionGeo_Long", T.DoubleType()),
        T.StructField("pcodes", T.ArrayType(T.StringType())),
        T.StructField("districts", T.IntegerType()),
        T.StructField("events", T.LongType()),
    ]
)

ENRICHED_COLUMNS = CLEAN_COLUMNS + [
    "week",
    "intensity",
    "district_name",
    "province_name",
    "pcode",
    "event_family",
]

WEEKLY_PROVINCE_SCHEMA = T.StructType(
    [
        T.StructField("week", T.DateType()),
        T.StructField("province_name", T.StringType()),
        T.StructField("total_intensity", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("mean_goldstein", T.DoubleType()),
        T.StructField("intensity_per_event", T.DoubleType()),
    ]
)

DISTRICT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pcode", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("province_name", T.StringType()),
        T.StructField("total_intensity", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("mean_goldstein", T.DoubleType()),
        T.StructField("intensity_per_event", T.DoubleType()),
    ]
)

MAP_COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("pcode", T.StringType()),
        T.StructField("curr_intensity", T.DoubleType()),
        T.StructField("curr_events", T.LongType()),
        T.StructField("prev_intensity", T.DoubleType()),
        T.StructField("prev_events", T.LongType()),
        T.StructField("intensity_change", T.DoubleType()),
    ]
)
