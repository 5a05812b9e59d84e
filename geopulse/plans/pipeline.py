"""The event pipeline: extract, clean, geocode and enrich, with shared stages.

``EventPipeline`` reads the three input tables from a data folder and
materialises the expensive stages once per pipeline: the raw extract (with its
quarantine of invalid dates), the point-to-district lookup and the clean
table.  They are written as Parquet tables into the pipeline's workspace, a
fresh folder under the cluster's shared checkpoint folder, which cuts the
lineage: every rollup then starts from a small columnar table instead of
re-running the spatial join, and a lost executor recomputes from the written
table, not from the source.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions import event_family, event_intensity, month_key, week_start
from geopulse.operators import cleaning, rollups, spatial
from geopulse.plans import products
from geopulse.schemas import CLEAN_COLUMNS, RAW_COLUMNS, RAW_EXTRACT_SCHEMA
from geopulse.sources import (
    read_district_bounds,
    read_event_records,
    read_event_updates,
    table_path,
    write_parquet,
)


MONTH_COLUMN = "event_month"
#: Numbers the districts of each event in the clean table from 0.
MATCH_COLUMN = "match"
#: What all rollups of the events group by.
TOTAL_KEYS = ["week", "event_family", "pcode", "district_name", "province_name"]


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    On a local master with no folder configured, a fresh temporary folder is
    created and set as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    # The setting comes first: getCheckpointDir() adds a folder of its own for every application.
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="geopulse-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/geopulse/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, kind: str, data_dir: str) -> str:
    """The folder that every run and session over ``data_dir`` uses for one kind of output."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/geopulse/{kind}/{name}"


@dataclass
class EventPipeline:
    """Stages of the event pipeline over one data folder.

    ``data_dir`` holds ``event_records``, ``event_updates`` and
    ``district_bounds`` as Parquet; ``workspace`` receives the materialised
    stages and ``product_dir`` the published files.  By default the workspace
    is new, and the product folder is the same in every run over ``data_dir``.
    """

    spark: SparkSession
    data_dir: str
    workspace: str = ""
    product_dir: str = ""
    params: cleaning.ExtractParams = field(default_factory=cleaning.ExtractParams)
    lat_range: tuple[float, float] = cleaning.DEFAULT_LAT_RANGE
    lon_range: tuple[float, float] = cleaning.DEFAULT_LON_RANGE
    band_degrees: float = spatial.DEFAULT_BAND_DEGREES
    events_table: str = "event_records"
    _stages: dict[str, str] = field(default_factory=dict, repr=False)
    _schemas: dict[str, T.StructType] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.product_dir:
            self.product_dir = f"{self.workspace}/products" if self.workspace else lasting_folder(self.spark, "products", self.data_dir)
        self.table_dir = f"{self.workspace}/tables" if self.workspace else lasting_folder(self.spark, "tables", self.data_dir)
        if not self.workspace:
            self.workspace = new_workspace(self.spark)

    # -- inputs -----------------------------------------------------------
    def event_records(self) -> DataFrame:
        return read_event_records(self.spark, table_path(self.data_dir, self.events_table))

    def event_updates(self) -> DataFrame:
        return read_event_updates(self.spark, table_path(self.data_dir, "event_updates"))

    def district_bounds(self) -> DataFrame:
        return read_district_bounds(self.spark, table_path(self.data_dir, "district_bounds"))

    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def materialize(self, name: str, build: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Writes a stage once per pipeline and reads it back with its own schema.

        The schema is kept from the built frame, so an empty stage (a
        partitioned write of no rows leaves no data files) still reads back.
        """
        if name not in self._stages:
            df = build()
            write_parquet(df, self.path(name), partition_by)
            self._stages[name] = self.path(name)
            self._schemas[name] = df.schema
        return self.spark.read.schema(self._schemas[name]).parquet(self._stages[name])

    def resume(self, name: str, schema: T.StructType) -> None:
        """Takes a stage that an earlier application completed in this workspace as it is."""
        self._stages[name], self._schemas[name] = self.path(name), schema

    # -- extract ----------------------------------------------------------
    def extract_selection(self) -> DataFrame:
        """Qualifying rows with ``date`` parsed; invalid dates have null ``date``."""
        return cleaning.select_extract(self.event_records(), self.params)

    def _extract_table(self) -> DataFrame:
        if "extract" not in self._stages:
            sel = self.extract_selection().withColumn(
                "date_status", F.when(F.col("date").isNull(), F.lit("quarantined")).otherwise(F.lit("valid"))
            )
            # One scan of the source writes both the extract and its quarantine.
            write_parquet(sel, self.path("extract"), ("date_status",))
            self._stages["extract"] = self.path("extract")
        schema = T.StructType(RAW_EXTRACT_SCHEMA.fields + [T.StructField("date_status", T.StringType())])
        return self.spark.read.schema(schema).parquet(self._stages["extract"])

    def raw_extract(self) -> DataFrame:
        """The raw extract: qualifying rows with a calendar date."""
        return self._extract_table().where(F.col("date_status") == "valid").select(*RAW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Qualifying rows left out because ``SQLDATE`` is not a calendar date."""
        return self._extract_table().where(F.col("date_status") == "quarantined").select(*RAW_COLUMNS)

    # -- clean ------------------------------------------------------------
    def not_null_points(self) -> DataFrame:
        return cleaning.drop_null_coords(self.raw_extract())

    def located(self) -> DataFrame:
        """Extract rows with both coordinates, inside the box."""
        return cleaning.filter_bbox(self.not_null_points(), self.lat_range, self.lon_range)

    def dedup_groups(self) -> DataFrame:
        return cleaning.dedup_groups(self.located())

    def deduped(self) -> DataFrame:
        return cleaning.kept_rows(self.dedup_groups())

    def point_lookup(self) -> DataFrame:
        """Every distinct located point with its containing districts."""

        def build() -> DataFrame:
            counts = self.located().groupBy("ActionGeo_Lat", "ActionGeo_Long").agg(F.count(F.lit(1)).alias("events"))
            return spatial.point_lookup(counts, self.district_bounds(), self.band_degrees)

        return self.materialize("point_lookup", build)

    def clean_table(self) -> DataFrame:
        """The written clean table with its ``event_month`` partition column.

        Deduplicated events, one row per containing district (or one row
        without a district).  Partitioning by event month lets jobs that only
        need recent events skip older partitions.
        """

        def build() -> DataFrame:
            matches = spatial.lookup_matches(self.point_lookup(), self.district_bounds())
            return self.as_clean_table(spatial.attach_districts(self.deduped(), matches))

        return self.materialize("clean", build, (MONTH_COLUMN,))

    @staticmethod
    def as_clean_table(joined: DataFrame) -> DataFrame:
        """Events with their districts in the columns of the written clean table."""
        match = F.coalesce(MATCH_COLUMN, F.lit(0)).alias(MATCH_COLUMN)
        return joined.select(*CLEAN_COLUMNS, match, month_key(F.col("SQLDATE")).alias(MONTH_COLUMN))

    def keep_tables(self, *names: str) -> None:
        """Replaces the lasting raw and clean tables (or those named) by this pipeline's, once per pipeline.

        They lie in table_dir, one folder per data folder that every session finds. The
        old table stays until the new one is complete in the workspace.
        """
        for name in names or ("raw_extract", "clean"):
            if f"kept {name}" not in self._stages:
                rows, parts = (self.clean_table(), (MONTH_COLUMN,)) if name == "clean" else (self.raw_extract(), ())
                write_parquet(rows, f"{self.table_dir}/{name}", parts)
                self._stages[f"kept {name}"] = self.table_dir

    def clean(self) -> DataFrame:
        """Deduplicated events, one row per containing district (or one unmatched)."""
        return self.clean_table().select(*CLEAN_COLUMNS)

    def enriched(self) -> DataFrame:
        return enrich(self.clean())

    def recent_enriched(self, days: int) -> DataFrame:
        """Enriched events of the months that can hold the last ``days`` days.

        The newest event date is read first (one value), so the month filter
        is a literal that prunes partitions.  Rows older than ``days`` may
        remain; window logic on the newest date still applies.
        """
        table = self.clean_table()
        newest = table.agg(F.max("date")).first()[0]
        if newest is None:
            return self.enriched()
        start = newest - dt.timedelta(days=days)
        return enrich(table.where(F.col(MONTH_COLUMN) >= start.year * 100 + start.month).select(*CLEAN_COLUMNS))

    def clean_rows(self, events: DataFrame, params: cleaning.ExtractParams | None = None) -> DataFrame:
        """The clean-table rows of another slice of the event table, or of another extract, with their month.

        Points already in the point lookup reuse its districts; only points never
        seen before go through the spatial join.
        """
        raw = cleaning.extract_events(events, params or self.params)
        located = cleaning.filter_bbox(cleaning.drop_null_coords(raw), self.lat_range, self.lon_range)
        point = ["ActionGeo_Lat", "ActionGeo_Long"]
        known, bounds = self.point_lookup(), self.district_bounds()
        fresh = located.select(*point).distinct().join(known.select(*point), point, "left_anti")
        names = bounds.select("ADM2_PCODE", "ADM2_EN", "ADM1_PCODE", "ADM1_EN")
        new_matches = spatial.points_in_districts(fresh, bounds, self.band_degrees).join(names, "ADM2_PCODE")
        matches = spatial.lookup_matches(known, bounds).drop(MATCH_COLUMN).unionByName(new_matches)
        joined = spatial.attach_districts(cleaning.dedup_keep_best(located), matches)
        return joined.select(*CLEAN_COLUMNS, month_key(F.col("SQLDATE")).alias(MONTH_COLUMN))

    # -- rollups that several products share, computed once ------------------
    def totals(self) -> DataFrame:
        """Unrounded sums per week, event family and district: one scan of the events serves every rollup.

        Its size depends on weeks and districts, not on events.
        """
        return self.materialize("totals", lambda: rollups.totals(self.enriched(), TOTAL_KEYS))

    def weekly_province_index(self) -> DataFrame:
        return self.materialize("weekly_province_index", lambda: products.weekly_province_index(self.totals()))

    def district_summary(self) -> DataFrame:
        return self.materialize("district_summary", lambda: products.district_summary(self.totals()))

    def map_comparison(self) -> DataFrame:
        return self.materialize("map_comparison", lambda: products.map_comparison(self.recent_enriched(60)))

    def map_lookup_by_family(self) -> DataFrame:
        return self.materialize("map_lookup_by_family", lambda: products.map_lookup_by_family(self.recent_enriched(60)))

    def family_district_weekly(self) -> DataFrame:
        return self.materialize("family_district_weekly", lambda: products.family_district_weekly(self.totals()))


def enrich(clean: DataFrame) -> DataFrame:
    """Adds week, intensity, fallback labels and event family to clean rows."""
    return clean.withColumns(
        {
            "week": week_start(F.col("date")),
            "intensity": event_intensity(F.col("NumMentions"), F.col("GoldsteinScale")),
            "district_name": F.coalesce(F.col("ADM2_EN"), F.lit("Unknown")),
            "province_name": F.coalesce(F.col("ADM1_EN"), F.lit("Unknown")),
            "pcode": F.coalesce(F.col("ADM2_PCODE"), F.lit("UNKNOWN")),
            "event_family": event_family(F.col("EventCode")),
        }
    )


_PIPELINES: dict[tuple[str, str], tuple[str, EventPipeline]] = {}


SOURCE_TABLES = ("event_records", "event_updates", "district_bounds", "district_bounds_revised", "index_runs")


def source_state(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> str:
    """Names, sizes and times of the files of the pipeline's source tables."""
    found = []
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if store.exists(path):
            found += [f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in store.listStatus(path)]
    return "\n".join(sorted(found))


def pipeline_for(spark: SparkSession, data_dir: str) -> EventPipeline:
    """The session's shared pipeline for a data folder, made anew when the source tables have changed."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir)
    state = source_state(spark, data_dir)
    known, pl = _PIPELINES.get(key, ("", None))
    if pl is None or known != state:
        pl = EventPipeline(spark, data_dir)
        _PIPELINES[key] = (state, pl)
    return pl


def forget_pipelines() -> None:
    """Drops the shared pipelines so the next query starts from the sources."""
    _PIPELINES.clear()
