"""Physical plans: predicates reach the scan, columns are pruned, no Python in hot paths."""

from __future__ import annotations

from geopulse.operators import cleaning
from geopulse.plans import products
from geopulse.plans.pipeline import EventPipeline


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_predicates_reach_the_parquet_scan(spark, small_dir, scratch):
    pl = EventPipeline(spark, small_dir, workspace=scratch)
    plan = _plan(cleaning.select_extract(pl.event_records(), pl.params))
    assert "PushedFilters" in plan
    for piece in ("EqualTo(ActionGeo_CountryCode,ID)", "StringStartsWith(EventCode,14)", "GreaterThanOrEqual(SQLDATE,20240701)"):
        assert piece in plan
    assert "SOURCEURL" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_rollups_read_only_needed_columns_and_combine_partially(spark, small_dir, scratch):
    pl = EventPipeline(spark, small_dir, workspace=scratch)
    plan = _plan(products.weekly_province_index(pl.enriched()))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ActionGeo_FullName" not in read_schema and "EventCode" not in read_schema
    assert "partial_sum" in plan or "HashAggregate" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
