"""Streaming maintenance of the event tables as update deliveries arrive.

Deliveries to the event table are read with Structured Streaming from their
folder.  Each micro-batch is handled in ``foreachBatch``:

1. The batch is written to the delivery log under its own batch id.  A batch
   that is replayed after a restart overwrites its own folder, so the log
   holds every delivery exactly once; the stream's checkpoint records which
   files were consumed.
2. The current event table is the base table merged with the log on read:
   per id the greatest ``DATEADDED`` wins, a delivery beating a base row of
   the same ``DATEADDED``.  A late, older delivery never overwrites a newer
   version, and a re-sent row changes nothing.  Compaction folds the log
   into a new base snapshot, after which only later deliveries are merged.
3. Derived tables are maintained from there.  The clean table is partitioned
   by event month; a batch recomputes only the months that any version of
   its event ids falls in (a correction may move an event between months),
   because dedup keys and spatial matches never cross a month.  The weekly
   index is rewritten only for the weeks touching those months, and the
   30-day comparison is re-aggregated from the last months of the clean table.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geopulse.functions import month_key
from geopulse.operators import cleaning, merge
from geopulse.plans import products
from geopulse.plans.pipeline import EventPipeline, enrich, lasting_folder, pipeline_for, source_state
from geopulse.schemas import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    EVENT_RECORD_COLUMNS,
    EVENT_RECORD_SCHEMA,
    MAP_COMPARISON_SCHEMA,
    POINT_LOOKUP_SCHEMA,
    SOURCE_COLUMNS,
    WEEKLY_PROVINCE_SCHEMA,
)
from geopulse.sources import write_parquet

MONTH = "event_month"
LOG_SCHEMA = T.StructType(EVENT_RECORD_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def _fs_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, table: str) -> bool:
    """Whether Spark finished writing a table."""
    return path_exists(spark, f"{table}/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def event_month(sqldate: F.Column) -> F.Column:
    """``yyyyMM`` of a ``yyyyMMdd`` key (integer division, no date parsing)."""
    return month_key(sqldate)


def update_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The update deliveries at ``path`` as a streaming frame.

    ``path`` is a folder of Parquet files, or a single Parquet file, which is
    then streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(EVENT_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


@dataclass
class DeliveryLog:
    """Update rows as delivered, one folder per micro-batch id."""

    spark: SparkSession
    path: str

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*EVENT_RECORD_COLUMNS)
        write_parquet(rows, f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)


def current_events(base: DataFrame, log: DataFrame) -> DataFrame:
    """The event table as of the log: each id's newest version."""
    return merge.newest_versions(base, log.select(*EVENT_RECORD_COLUMNS))


def base_versions(base: DataFrame, log: DataFrame) -> DataFrame:
    """Id, event day and ``DATEADDED`` of the base rows whose ids have deliveries."""
    delivered_ids = log.select("GLOBALEVENTID").distinct()
    return base.select("GLOBALEVENTID", "SQLDATE", "DATEADDED").join(delivered_ids, "GLOBALEVENTID", "left_semi")


def current_in_months(
    base: DataFrame, known: DataFrame, log: DataFrame, months: DataFrame, params: cleaning.ExtractParams
) -> DataFrame:
    """Current versions of the events in the extract that are dated in ``months`` (column ``event_month``).

    ``known`` holds the base_versions of the log.  Versions are compared by id
    and ``DATEADDED`` alone, so only rows and columns that the extract keeps are
    moved.  Copies of a row stay: the clean table's dedup merges them.
    """

    def extracted(rows: DataFrame) -> DataFrame:
        in_months = event_month(F.col("SQLDATE")) == F.col(MONTH)
        return rows.where(cleaning.extract_predicate(params)).join(F.broadcast(months), in_months, "left_semi")

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("GLOBALEVENTID").alias("id")).agg(F.max("DATEADDED").alias("newest"))

    same_id, delivered = F.col("GLOBALEVENTID") == F.col("id"), newest(log)
    kept = extracted(base).join(delivered, same_id & (F.col("newest") >= F.col("DATEADDED")), "left_anti")
    corrected = (
        extracted(log)
        .join(delivered, same_id & (F.col("newest") == F.col("DATEADDED")), "left_semi")
        .join(newest(known), same_id & (F.col("newest") > F.col("DATEADDED")), "left_anti")
    )
    columns = [*SOURCE_COLUMNS, "ActionGeo_CountryCode"]
    return kept.select(*columns).unionByName(corrected.select(*columns))


def affected_months(known: DataFrame, log: DataFrame, batch: DataFrame) -> DataFrame:
    """Months holding any version (old or new) of the batch's event ids; ``known`` as in current_in_months."""
    ids = batch.select("GLOBALEVENTID").distinct()
    versions = known.select("GLOBALEVENTID", "SQLDATE").unionByName(log.select("GLOBALEVENTID", "SQLDATE"))
    touched = versions.join(ids, "GLOBALEVENTID", "left_semi")
    return touched.select(event_month(F.col("SQLDATE")).alias(MONTH)).distinct()


def weeks_of_months(months: DataFrame) -> DataFrame:
    """Every week (its Monday) that has a day in one of ``months``.

    Months taken from malformed date keys (such as month 13) have no days
    and are skipped.
    """
    first = F.try_to_date(F.concat(F.col(MONTH).cast("string"), F.lit("01")), "yyyyMMdd")
    valid = months.select(first.alias("first")).where(F.col("first").isNotNull())
    days = valid.select(F.explode(F.sequence(F.col("first"), F.last_day(F.col("first")))).alias("d"))
    return days.select(F.trunc("d", "week").alias("week")).distinct()


WEEK_MONTH = "week_month"


def week_month(week: F.Column) -> F.Column:
    """``yyyyMM`` of a week's Monday: the partition of the weekly index."""
    return F.date_format(week, "yyyyMM").cast("long")


def week_months_touched(months: DataFrame) -> DataFrame:
    """Partitions of the weekly index holding a week with a day in ``months``."""
    return weeks_of_months(months).select(week_month(F.col("week")).alias(WEEK_MONTH)).distinct()


def months_with_next(week_months: DataFrame) -> DataFrame:
    """Event months that can hold days of the weeks starting in ``week_months``."""
    first = F.try_to_date(F.concat(F.col(WEEK_MONTH).cast("string"), F.lit("01")), "yyyyMMdd")
    starts = week_months.select(first.alias("d")).where(F.col("d").isNotNull())
    both = starts.unionByName(starts.select(F.add_months("d", 1).alias("d")))
    return both.select(F.date_format("d", "yyyyMM").cast("long").alias(MONTH)).distinct()


@dataclass
class StreamState:
    """Folders of one streaming maintenance run, under the pipeline workspace.

    With ``maintain_clean`` the run keeps three tables current: the clean
    table (partitioned by event month), the weekly province index
    (partitioned by the month of each week's Monday; a batch rewrites only
    the partitions whose weeks touch the months it changed) and the 30-day
    district comparison (recomputed from the partitions of the last two
    months before the newest event).
    """

    pl: EventPipeline
    name: str = "stream"
    maintain_clean: bool = True
    compact_every: int | None = None
    after_batch: list[Callable[[int], None]] = field(default_factory=list)

    def folder(self, part: str) -> str:
        return self.pl.path(f"{self.name}/{part}")

    @property
    def log(self) -> DeliveryLog:
        return DeliveryLog(self.pl.spark, self.folder("deliveries"))

    @property
    def clean_path(self) -> str:
        return self.folder("clean")

    def initialize(self) -> None:
        """Writes the tables of the base events (once per folder)."""
        if not self.maintain_clean or path_exists(self.pl.spark, self.folder("initialized")):
            return
        write_parquet(self.pl.clean_table().select(*CLEAN_SCHEMA.names), self.clean_path, (MONTH,))
        weekly = products.weekly_province_index(enrich(self.clean()))
        weekly = weekly.withColumn(WEEK_MONTH, week_month(F.col("week")))
        write_parquet(weekly, self.folder("weekly_province"), (WEEK_MONTH,))
        self._refresh_comparison()
        write_parquet(self.pl.spark.range(1), self.folder("initialized"))

    def clean_table(self) -> DataFrame:
        """The maintained clean table with its month column, read with a declared schema."""
        return self.pl.spark.read.schema(CLEAN_SCHEMA).parquet(self.clean_path)

    def clean(self) -> DataFrame:
        return self.clean_table().select(*CLEAN_COLUMNS)

    def weekly(self) -> DataFrame:
        cols = WEEKLY_PROVINCE_SCHEMA.fieldNames()
        schema = T.StructType(WEEKLY_PROVINCE_SCHEMA.fields + [T.StructField(WEEK_MONTH, T.LongType())])
        return self.pl.spark.read.schema(schema).parquet(self.folder("weekly_province")).select(*cols)

    def comparison(self) -> DataFrame:
        return self.pl.spark.read.schema(MAP_COMPARISON_SCHEMA).parquet(self.folder("map_comparison"))

    def _compacted_version(self) -> int | None:
        """Highest batch id folded into a complete base snapshot, or None.

        A snapshot that a crash left half written has no success marker and is passed over.
        """
        path, fs = _fs_path(self.pl.spark, self.folder("base"))
        found = [f.getPath() for f in fs.listStatus(path)] if fs.exists(path) else []
        versions = [p.getName().removeprefix("version=") for p in found if is_complete(self.pl.spark, p.toString())]
        return max(map(int, versions), default=None)

    def base(self) -> DataFrame:
        """The event table the log applies to: the newest snapshot, or the source."""
        version = self._compacted_version()
        if version is None:
            return self.pl.event_records()
        schema = T.StructType(EVENT_RECORD_SCHEMA.fields + [T.StructField("version", T.LongType())])
        snap = self.pl.spark.read.schema(schema).parquet(self.folder("base"))
        return snap.where(F.col("version") == version).select(*EVENT_RECORD_COLUMNS)

    def deliveries(self) -> DataFrame:
        """Logged deliveries not yet folded into the base snapshot."""
        version = self._compacted_version()
        log = self.log.read()
        return log if version is None else log.where(F.col("batch_id") > version)

    def compact(self) -> None:
        """Folds the logged deliveries into a new base snapshot.

        The snapshot holds one row per event id (its current version), under
        ``version = <last folded batch id>``; later batches apply to it, so the
        work per batch no longer grows with the number of past deliveries.
        Earlier snapshots and log folders are left in place.
        """
        log = self.deliveries()
        last = log.agg(F.max("batch_id")).first()[0]
        if last is None:
            if self._compacted_version() is not None:
                return
            last = -1  # before the first batch: the snapshot only merges the copies in the source
        merged = current_events(self.base(), log)
        write_parquet(merged, f"{self.folder('base')}/version={last}")

    def events(self) -> DataFrame:
        return current_events(self.base(), self.deliveries())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: log the delivery, then refresh derived tables."""
        self.log.write_batch(batch, batch_id)
        if self.maintain_clean:
            months = self._refresh_clean(batch_id)
            self._refresh_weekly(months)
            self._refresh_comparison()
        for hook in self.after_batch:
            hook(batch_id)
        # Folding after the refresh keeps a replayed batch harmless: its rows
        # are already in the snapshot and it finds nothing left to apply.
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def _overwrite_partitions(self, fresh: DataFrame, path: str, column: str, expected: DataFrame) -> None:
        """Replaces the partitions of ``expected`` values by ``fresh``'s rows.

        A value with no fresh rows gets an empty partition, so rows that moved
        away do not linger.  The values are months or weeks, a short list.
        ``fresh`` is persisted for the write and the check, so it is computed
        once; a lost executor recomputes it from its (unchanged) inputs.
        """
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_parquet(fresh, path, (column,), dynamic=True)
            emptied = expected.join(fresh.select(column).distinct(), column, "left_anti")
            schema = fresh.drop(column).schema
            # At most the months or weeks this batch touched: a short list.
            for row in emptied.collect():
                value = row[column].isoformat() if hasattr(row[column], "isoformat") else row[column]
                write_parquet(self.pl.spark.createDataFrame([], schema), f"{path}/{column}={value}")
        finally:
            fresh.unpersist()

    def _refresh_clean(self, batch_id: int) -> DataFrame:
        base = self.base()
        log = self.deliveries()
        batch = log.where(F.col("batch_id") == batch_id)
        known = self.pl.materialize(f"{self.name}/known/batch_id={batch_id}", lambda: base_versions(base, log))
        months = self.pl.materialize(f"{self.name}/months/batch_id={batch_id}", lambda: affected_months(known, log, batch))
        # The current rows of the touched months are written once per batch, so
        # the size checks and the write below do not resolve versions twice.
        current = self.pl.materialize(
            f"{self.name}/current/batch_id={batch_id}",
            lambda: current_in_months(base, known, log, months, self.pl.params),
        )
        fresh = self.pl.clean_rows(current)
        self._overwrite_partitions(fresh, self.clean_path, MONTH, months)
        return months

    def _refresh_weekly(self, months: DataFrame) -> None:
        """Recomputes the weekly-index partitions whose weeks touch ``months``.

        The weekly index is partitioned by the month of each week's Monday;
        those weeks can hold days of that month and the next, so only those
        clean-table partitions are read (the semi join on the partition
        column lets Spark prune the rest).
        """
        touched = week_months_touched(months)
        clean = self.clean_table().join(F.broadcast(months_with_next(touched)), MONTH, "left_semi")
        rows = enrich(clean.select(*CLEAN_COLUMNS)).withColumn(WEEK_MONTH, week_month(F.col("week")))
        rows = rows.join(F.broadcast(touched), WEEK_MONTH, "left_semi")
        fresh = products.weekly_province_index(rows).withColumn(WEEK_MONTH, week_month(F.col("week")))
        self._overwrite_partitions(fresh, self.folder("weekly_province"), WEEK_MONTH, touched)

    def _refresh_comparison(self, days: int = 30) -> None:
        clean = self.clean_table()
        newest = clean.agg(F.max("date")).first()[0]
        recent = clean
        if newest is not None:
            start = newest - dt.timedelta(days=2 * days)
            recent = clean.where(F.col(MONTH) >= start.year * 100 + start.month)
        cmp = products.map_comparison(enrich(recent.select(*CLEAN_COLUMNS)), days)
        write_parquet(cmp, self.folder("map_comparison"))

    def run(self, updates_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Consumes every available delivery, then stops; resumes from its checkpoint."""
        self.initialize()
        stream = update_stream(self.pl.spark, updates_path, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.folder("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query


# -- jobs of (spark, data_dir) ----------------------------------------------------------
def _state(spark: SparkSession, data_dir: str, maintain_clean: bool) -> StreamState:
    # A new application resumes the stream, also when files were added to a folder of updates.  Replaced base
    # tables, or a replaced single file of updates, which the file source would take as read, start it afresh.
    updates = f"{data_dir.rstrip('/')}/event_updates.parquet"
    tables = ("event_records", "district_bounds") + (() if is_directory(spark, updates) else ("event_updates",))
    version = hashlib.sha256(source_state(spark, data_dir, tables).encode()).hexdigest()[:16]
    workspace = f"{lasting_folder(spark, 'streams', data_dir)}/{version}"
    pl = dataclasses.replace(pipeline_for(spark, data_dir), workspace=workspace, _stages={}, _schemas={})
    if is_complete(spark, pl.path("point_lookup")):
        # Later applications resume with the spatial join of the first.
        pl.resume("point_lookup", POINT_LOOKUP_SCHEMA)
    state = StreamState(pl, name="stream_clean" if maintain_clean else "stream_ingest", maintain_clean=maintain_clean)
    state.run(updates)
    return state


def stream_ingest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the updates into the event table; returns the table after the stream.

    Once the stream has consumed everything available, the delivery log is
    folded into a base snapshot, which is the upserted event table.
    """
    state = _state(spark, data_dir, maintain_clean=False)
    state.compact()
    return state.base()


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table kept current while the updates stream in."""
    return _state(spark, data_dir, maintain_clean=True).clean()


def stream_weekly_province_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly province index, kept current week by week as updates stream in."""
    return _state(spark, data_dir, maintain_clean=True).weekly()


def stream_map_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day district comparison of the stream-maintained clean table."""
    return _state(spark, data_dir, maintain_clean=True).comparison()
