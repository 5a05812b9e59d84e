"""Sinks: CSV round trip keeps names intact; JSON documents parse back."""

from __future__ import annotations

import json
import os

from geopulse.plans import documents
from geopulse.schemas import DISTRICT_SUMMARY_SCHEMA
from geopulse.sources import read_csv, write_csv


def test_csv_round_trip_keeps_awkward_names(spark, scratch):
    rows = [
        ("ID0001", "NA", "Café, Utara", 1.5, 2, None, 0.75),
        ("ID0002", 'Say "hi"', "Trailing ", 0.0, 0, -2.5, None),
        ("ID0003", "O'Brien", "", 1e7, 3, 1.0, 2.0),
        ("ID0004", None, "  lead", 2.25, 1, 0.125, 2.25),
    ]
    df = spark.createDataFrame(rows, DISTRICT_SUMMARY_SCHEMA)
    path = os.path.join(scratch, "summary.csv")
    write_csv(df, path)
    back = read_csv(spark, path, DISTRICT_SUMMARY_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_documents_parse_back(spark):
    df = spark.createDataFrame([("b", 2, 1.5), ("a", 1, 0.5)], "k string, pos int, v double")
    lookup, records = documents.lookup_document(df, "k", ["pos", "v"]), documents.records_document(df, ["pos"], ["k", "v"])
    assert json.loads(lookup.first()[0]) == {"a": {"pos": 1, "v": 0.5}, "b": {"pos": 2, "v": 1.5}}
    assert json.loads(records.first()[0]) == [{"k": "a", "v": 0.5}, {"k": "b", "v": 1.5}]


def test_geojson_boundaries_read_polygons_and_multipolygons(spark, scratch):
    from geopulse.sources import read_boundaries_geojson

    square = [[100.0, 0.0], [101.0, 0.0], [101.0, 1.0], [100.0, 1.0], [100.0, 0.0]]
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"ADM2_PCODE": "ID0101", "ADM2_EN": "Kota Satu", "ADM1_PCODE": "ID01", "ADM1_EN": "Satu "},
             "geometry": {"type": "Polygon", "coordinates": [square]}},
            {"type": "Feature", "properties": {"ADM2_PCODE": "ID0102", "ADM2_EN": "NA", "ADM1_PCODE": "ID01", "ADM1_EN": "Satu "},
             "geometry": {"type": "MultiPolygon", "coordinates": [[square], [[[102.0, 0.0], [103.0, 0.0], [103.0, 1.0], [102.0, 0.0]]]]}},
        ],
    }
    path = os.path.join(scratch, "bounds.geojson")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(doc, f)
    rows = {r["ADM2_PCODE"]: r for r in read_boundaries_geojson(spark, path).collect()}
    assert rows["ID0101"]["geometry"] == [[square]]
    assert len(rows["ID0102"]["geometry"]) == 2 and rows["ID0102"]["ADM2_EN"] == "NA"
    assert rows["ID0101"]["ADM1_EN"] == "Satu "


def test_published_geojson_reads_back(spark, small_dir, scratch):
    from geopulse.plans.pipeline import EventPipeline
    from geopulse.plans.publish import BOUNDARY_FILE, publish_boundaries
    from geopulse.sources import read_boundaries_geojson

    pl = EventPipeline(spark, small_dir, workspace=scratch)
    simplified = publish_boundaries(pl)
    back = read_boundaries_geojson(spark, f"{pl.product_dir}/{BOUNDARY_FILE}", code="pcode", name="district",
                                   parent_name="province")
    got = {r["ADM2_PCODE"]: (r["ADM2_EN"], r["ADM1_EN"], r["geometry"]) for r in back.collect()}
    want = {r["pcode"]: (r["district"], r["province"], r["geometry"]) for r in simplified.collect()}
    assert got == want and len(got) > 300
