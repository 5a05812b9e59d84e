"""Publishing jobs: summary CSVs, dashboard JSON documents and the boundary GeoJSON.

Every product is one plain file of a fixed name in the pipeline's product folder,
which is the same in every run over a data folder, and replaces its earlier version.
Products hold aggregated rows (weeks, districts, families), never raw events, so a
single task writes each of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.operators import geometry, rollups, shared_borders
from geopulse.plans import documents, products
from geopulse.plans.pipeline import EventPipeline, new_workspace, pipeline_for
from geopulse.schemas import DISTRICT_SUMMARY_SCHEMA, MAP_COMPARISON_SCHEMA, WEEKLY_PROVINCE_SCHEMA
from geopulse.session import ship_package
from geopulse.sources import read_csv, release_file, write_csv

SERIES_FIELDS = ["label", "data"]
LOOKUP_FIELDS = ["curr", "prev", "change", "currEv", "prevEv"]
CSV_SCHEMAS = {
    "weekly_province.csv": WEEKLY_PROVINCE_SCHEMA,
    "district_summary.csv": DISTRICT_SUMMARY_SCHEMA,
    "map_comparison.csv": MAP_COMPARISON_SCHEMA,
}
BOUNDARY_FILE = "indonesia_adm2.geojson"


def publish_csv(pl: EventPipeline, df: DataFrame, name: str) -> DataFrame:
    """Replaces a CSV product and returns its rows."""
    staged = new_workspace(pl.spark, "staged")
    write_csv(df, staged)
    release_file(pl.spark, staged, f"{pl.product_dir}/{name}")
    return df


def publish_documents(pl: EventPipeline, docs: dict[str, DataFrame]) -> None:
    """Replaces JSON products, given as one-row frames by file name; one job writes them all."""
    staged = new_workspace(pl.spark, "staged")
    rows = [doc.select(F.lit(name).alias("document"), "value") for name, doc in docs.items()]
    stacked = reduce(DataFrame.unionByName, rows)
    stacked.repartition("document").write.partitionBy("document").text(staged)
    for name in docs:
        release_file(pl.spark, f"{staged}/document={name}", f"{pl.product_dir}/{name}")


def publish_summary_csvs(pl: EventPipeline) -> dict[str, DataFrame]:
    """Writes the three summary CSVs and reads them back with declared schemas."""
    publish_csv(pl, pl.weekly_province_index(), "weekly_province.csv")
    publish_csv(pl, pl.district_summary(), "district_summary.csv")
    publish_csv(pl, pl.map_comparison(), "map_comparison.csv")
    return {name: read_csv(pl.spark, f"{pl.product_dir}/{name}", schema) for name, schema in CSV_SCHEMAS.items()}


def trend_document(trend: DataFrame) -> DataFrame:
    return documents.records_document(trend, ["position"], ["week", "intensity", "rolling4"])


def family_trend_document(by_family: DataFrame, families: Sequence[str]) -> DataFrame:
    fields = ["week", "events", "intensity", "rolling4_count", "rolling4_intens"]
    return documents.grouped_records_document(by_family, "event_family", families, ["week"], fields)


def map_document(lookup: DataFrame) -> DataFrame:
    return documents.lookup_document(lookup, "pcode", LOOKUP_FIELDS)


def family_map_documents(pl: EventPipeline) -> dict[str, DataFrame]:
    lookup = pl.map_lookup_by_family()
    return {f"map_lookup_{f}.json": map_document(lookup.where(F.col("event_family") == f)) for f in pl.params.families}


def dashboard_documents(pl: EventPipeline) -> dict[str, DataFrame]:
    """Every dashboard document as a one-row, one-column JSON frame, by file name."""
    totals, families = pl.totals(), pl.params.families
    weekly, summary, comparison, fdw = pl.weekly_province_index(), pl.district_summary(), pl.map_comparison(), pl.family_district_weekly()
    dw = pl.materialize("district_weekly", lambda: products.district_weekly(totals))
    axis = pl.materialize("week_axis", lambda: products.week_axis(weekly))
    national = products.national_weekly(weekly)
    table = products.district_table(summary, comparison, rollups.trailing_totals(pl.recent_enriched(60), ["pcode"], 7))

    def series(df: DataFrame) -> DataFrame:
        return documents.records_document(df, ["rank"], SERIES_FIELDS)

    def family_series(measure: str) -> DataFrame:
        ranked = products.family_district_series(fdw, axis, measure)
        return documents.grouped_records_document(ranked, "event_family", families, ["rank"], SERIES_FIELDS)

    def top(measure: str) -> DataFrame:
        names = ["district_name", "province_name", measure]
        return documents.records_document(products.top_districts(summary, measure), ["rank"], names)

    return {
        "weeks.json": documents.values_document(products.week_axis_labels(axis), "position", "week"),
        "national.json": trend_document(products.national_trend(national)),
        "national_by_code.json": family_trend_document(products.national_by_family(totals, axis, families), families),
        "province_datasets.json": series(products.province_series(weekly, axis)),
        "district_trend_count.json": series(products.district_series(dw, axis, "count")),
        "district_trend_intens.json": series(products.district_series(dw, axis, "intensity")),
        "dist_trend_count_by_code.json": family_series("count"),
        "dist_trend_intens_by_code.json": family_series("intensity"),
        "top25_count.json": top("event_count"),
        "top25_intensity.json": top("total_intensity"),
        "map_lookup.json": map_document(products.map_lookup(comparison)),
        **family_map_documents(pl),
        "district_table.json": documents.records_document(table, ["position"], [c for c in table.columns if c != "position"]),
        "meta.json": documents.row_document(products.dashboard_meta(national, axis, weekly, summary, pl.enriched())),
    }


def published_text(pl: EventPipeline, pattern: str) -> DataFrame:
    """Name and whole text of the published files whose names match a pattern."""
    text = pl.spark.read.option("pathGlobFilter", pattern).text(pl.product_dir, wholetext=True)
    return text.select(F.col("_metadata.file_name").alias("file"), "value")


def publish_dashboard(pl: EventPipeline) -> DataFrame:
    """Writes every dashboard document; returns ``document, bytes`` per file."""
    publish_documents(pl, dashboard_documents(pl))
    return published_text(pl, "*.json").select(F.col("file").alias("document"), F.octet_length("value").cast("long").alias("bytes"))


def geojson_lines(simplified: DataFrame) -> DataFrame:
    """The lines of a GeoJSON FeatureCollection of districts, one feature to a line, with their order."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct("pcode", "district", "province").alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry"),
    )
    return collection_lines(simplified.select("pcode", F.to_json(feature).alias("value")))


def collection_lines(features: DataFrame) -> DataFrame:
    """The lines of a GeoJSON FeatureCollection, given the code and text of each feature, with their order."""
    place = F.row_number().over(Window.orderBy("pcode"))  # one row per district
    features = features.select(place.alias("line"), "value")
    features = features.select("line", F.concat(F.when(F.col("line") > 1, ",").otherwise(""), "value").alias("value"))
    frame = features.sparkSession.createDataFrame(
        [(0, '{"type":"FeatureCollection","features":['), (2**31 - 1, "]}")], "line int, value string"
    )
    return frame.unionByName(features)


def publish_boundaries(pl: EventPipeline, tolerance: float = geometry.DEFAULT_TOLERANCE) -> DataFrame:
    """Simplifies the districts, writes the GeoJSON and returns the simplified rows."""
    ship_package(pl.spark, pl.path("python"))
    simplified = pl.materialize(
        "boundaries_simplified", lambda: geometry.simplify_boundaries(pl.district_bounds(), tolerance)
    )
    publish_geojson(pl, simplified, f"{pl.product_dir}/{BOUNDARY_FILE}")
    return simplified


def publish_geojson(pl: EventPipeline, districts: DataFrame, target: str) -> None:
    """Writes the districts as one GeoJSON FeatureCollection, replacing the file at ``target``."""
    staged = new_workspace(pl.spark, "staged")
    geojson_lines(districts).repartition(1).sortWithinPartitions("line").select("value").write.text(staged)
    release_file(pl.spark, staged, target)


def released_files(pl: EventPipeline) -> DataFrame:
    """Every published file with its number of entries, as a reader finds them.

    Entries are the data rows of a CSV, the features of a GeoJSON, and otherwise the
    elements or keys at the top of the document.
    """
    text = published_text(pl, "*json")
    top = F.when(F.col("file").endswith(".geojson"), F.get_json_object("value", "$.features")).otherwise(F.col("value"))
    entries = F.coalesce(F.json_array_length(top), F.size(F.json_object_keys(top)))
    out = text.select("file", entries.cast("long").alias("entries"))
    for name, schema in CSV_SCHEMAS.items():
        rows = read_csv(pl.spark, f"{pl.product_dir}/{name}", schema)
        out = out.unionByName(rows.agg(F.lit(name).alias("file"), F.count(F.lit(1)).alias("entries")))
    return out


# -- jobs of (spark, data_dir) --------------------------------------------------------
def publish_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three summary CSVs; returns the district summary as read back."""
    return publish_summary_csvs(pipeline_for(spark, data_dir))["district_summary.csv"]


def publish_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_dashboard(pipeline_for(spark, data_dir))


def boundary_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_boundaries(pipeline_for(spark, data_dir))


def seamless_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplifies the district map as a whole, so that neighbours keep one border, and publishes it.

    The file has the name of the separately simplified boundaries and lies in a folder
    of its own beside the dashboard's files, so a map can use either.
    """
    pl = pipeline_for(spark, data_dir)
    ship_package(spark, pl.path("python"))

    def simplified() -> DataFrame:
        thinned = shared_borders.simplify_map(
            pl.district_bounds(), geometry.DEFAULT_TOLERANCE, lambda df, name: pl.materialize(name, lambda: df)
        )
        return thinned.selectExpr("ADM2_PCODE as pcode", "ADM2_EN as district", "ADM1_EN as province", "geometry")

    districts = pl.materialize("boundaries_seamless", simplified)
    publish_geojson(pl, districts, f"{pl.product_dir}-seamless/{BOUNDARY_FILE}")
    return districts


def release_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces every file that the dashboard loads and lists the files with their entries."""
    pl = pipeline_for(spark, data_dir)
    publish_summary_csvs(pl)
    publish_dashboard(pl)
    publish_boundaries(pl)
    return released_files(pl)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every stage in order in a fresh workspace, overwriting every product.

    Extract, clean (with the spatial join), summary CSVs, dashboard documents
    and the boundary GeoJSON.  Returns ``product, rows`` for each product.
    """
    pl = EventPipeline(spark, data_dir)
    stages = [
        ("raw_extract", pl.raw_extract()),
        ("quarantine", pl.quarantine()),
        ("district_point_lookup", pl.point_lookup()),
        ("clean", pl.clean()),
    ]
    stages += [(name, df) for name, df in publish_summary_csvs(pl).items()]
    docs = publish_dashboard(pl)
    bounds = publish_boundaries(pl)
    pl.keep_tables()
    counts = [df.agg(F.lit(name).alias("product"), F.count(F.lit(1)).alias("rows")) for name, df in stages]
    counts.append(docs.agg(F.lit("dashboard_documents").alias("product"), F.count(F.lit(1)).alias("rows")))
    counts.append(bounds.agg(F.lit(BOUNDARY_FILE).alias("product"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
