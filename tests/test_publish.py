"""Published files: fixed names in a lasting folder, replaced by the next release."""

from __future__ import annotations

import json
import os

from geopulse.plans import publish, queries
from geopulse.plans.pipeline import EventPipeline


def _visible(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith("."))


def test_release_replaces_the_same_files_with_readable_documents(spark, small_dir):
    listed = {r["file"]: r["entries"] for r in publish.release_dashboard(spark, small_dir).collect()}
    pl = queries.pipeline_for(spark, small_dir)
    assert _visible(pl.product_dir) == sorted(listed) and len(listed) == 20
    docs = {}
    for name in listed:
        if name.endswith("json"):
            with open(os.path.join(pl.product_dir, name), encoding="utf-8") as f:
                docs[name] = json.load(f)
    for name, doc in docs.items():
        assert listed[name] == len(doc["features"] if name.endswith(".geojson") else doc), name
    assert listed["indonesia_adm2.geojson"] == pl.district_bounds().count()
    assert listed["meta.json"] == 12
    assert listed["weekly_province.csv"] == queries.weekly_province_index(spark, small_dir).count()
    assert docs["weeks.json"] == [r["week"] for r in docs["national.json"]]
    assert list(docs["dist_trend_count_by_code.json"]) == ["14", "18", "19"]
    again = EventPipeline(spark, small_dir)
    assert again.product_dir == pl.product_dir and again.workspace != pl.workspace
    publish.publish_dashboard(again)
    assert _visible(pl.product_dir) == sorted(listed)


def test_families_without_rows_keep_an_empty_list(spark):
    from geopulse.plans.documents import grouped_records_document

    df = spark.createDataFrame([("14", 2, "b"), ("14", 1, "a"), ("18", 1, "c")], "family string, rank int, label string")
    text = grouped_records_document(df, "family", ["14", "18", "19"], ["rank"], ["label"]).first()[0]
    assert json.loads(text) == {"14": [{"label": "a"}, {"label": "b"}], "18": [{"label": "c"}], "19": []}
