"""Extract predicates, point filters and best-record deduplication."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import family_predicate, in_box, nan_to_null, parse_date_key
from geopulse.schemas import RAW_COLUMNS, SOURCE_COLUMNS

DEFAULT_FAMILIES = ("14", "18", "19")  # protest, assault, fight
DEFAULT_LAT_RANGE = (-11.0, 6.0)
DEFAULT_LON_RANGE = (95.0, 141.0)
DEDUP_KEYS = ["SQLDATE", "EventCode", "ActionGeo_Lat", "ActionGeo_Long"]


@dataclass(frozen=True)
class ExtractParams:
    """What the extract keeps: one country, some code families (all if None), a look-back."""

    as_of: dt.date = dt.date(2026, 7, 1)
    country: str = "ID"
    families: tuple[str, ...] | None = DEFAULT_FAMILIES
    months: int | None = 24
    days: int | None = None

    def cutoff(self) -> dt.date:
        """First day kept: ``as_of`` minus the look-back."""
        if self.days is not None:
            return self.as_of - dt.timedelta(days=self.days)
        return _minus_months(self.as_of, self.months or 0)

    def cutoff_key(self) -> int:
        c = self.cutoff()
        return c.year * 10000 + c.month * 100 + c.day


def _minus_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) - months
    year, month0 = divmod(total, 12)
    month = month0 + 1
    # Clamp to the month's last day, as add_months does.
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def extract_predicate(params: ExtractParams) -> Column:
    """The three extract predicates as one pushable condition."""
    place_and_time = (F.col("ActionGeo_CountryCode") == F.lit(params.country)) & (F.col("SQLDATE") >= F.lit(params.cutoff_key()))
    return place_and_time if params.families is None else place_and_time & family_predicate(F.col("EventCode"), params.families)


def project_source(df: DataFrame) -> DataFrame:
    """The eight source columns with NaN turned into null."""
    return df.select(
        *[
            nan_to_null(F.col(c)).alias(c) if c in ("ActionGeo_Lat", "ActionGeo_Long", "GoldsteinScale") else F.col(c)
            for c in SOURCE_COLUMNS
        ]
    )


def with_event_date(df: DataFrame) -> DataFrame:
    """Adds ``date`` parsed from ``SQLDATE`` (null if not a calendar date)."""
    return df.withColumn("date", parse_date_key(F.col("SQLDATE")))


def split_valid_dates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a calendar date, and the quarantined rest (``date`` null)."""
    return df.where(F.col("date").isNotNull()), df.where(F.col("date").isNull())


def select_extract(events: DataFrame, params: ExtractParams = ExtractParams()) -> DataFrame:
    """Every qualifying row with its parsed date, valid or not."""
    return with_event_date(project_source(events.where(extract_predicate(params))))


def extract_events(events: DataFrame, params: ExtractParams = ExtractParams()) -> DataFrame:
    """The raw extract: qualifying rows with a valid date, repeats kept."""
    valid, _ = split_valid_dates(select_extract(events, params))
    return valid.select(*RAW_COLUMNS)


def drop_null_coords(df: DataFrame) -> DataFrame:
    """Drops rows missing either coordinate."""
    return df.where(F.col("ActionGeo_Lat").isNotNull() & F.col("ActionGeo_Long").isNotNull())


def filter_bbox(
    df: DataFrame,
    lat_range: tuple[float, float] = DEFAULT_LAT_RANGE,
    lon_range: tuple[float, float] = DEFAULT_LON_RANGE,
) -> DataFrame:
    """Keeps points inside the box, edges included."""
    return df.where(in_box(F.col("ActionGeo_Lat"), F.col("ActionGeo_Long"), lat_range, lon_range))


def _best_row_order() -> Column:
    """Sort struct whose minimum is the row dedup keeps.

    NumSources descending, NumMentions descending, GoldsteinScale ascending,
    ActionGeo_FullName ascending, nulls last in each.  Each key is preceded by
    its null flag (false sorts first) and descending keys are negated.
    """
    ns, nm = F.col("NumSources"), F.col("NumMentions")
    g, name = F.col("GoldsteinScale"), F.col("ActionGeo_FullName")
    return F.struct(
        ns.isNull().alias("ns_null"),
        (-ns).alias("ns_neg"),
        nm.isNull().alias("nm_null"),
        (-nm).alias("nm_neg"),
        g.isNull().alias("g_null"),
        g.alias("g"),
        name.isNull().alias("name_null"),
        name.alias("name"),
        F.col("date").alias("date"),
    )


def dedup_groups(df: DataFrame) -> DataFrame:
    """One row per dedup key with the kept row and the group's size.

    A single ``groupBy`` with ``min`` over an ordering struct: Spark combines
    partially before the shuffle, so a key holding many rows costs one row per
    map task.  Columns: the four keys, ``best`` (kept row), ``rows`` and
    ``mentions`` (sum of non-null NumMentions over the group).
    """
    return df.groupBy(*DEDUP_KEYS).agg(
        F.min(_best_row_order()).alias("best"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("NumMentions").alias("mentions"),
    )


def kept_rows(groups: DataFrame) -> DataFrame:
    """Unpacks dedup_groups into the raw extract's columns."""
    b = F.col("best")
    return groups.select(
        "SQLDATE",
        "EventCode",
        b["name"].alias("ActionGeo_FullName"),
        "ActionGeo_Lat",
        "ActionGeo_Long",
        b["g"].alias("GoldsteinScale"),
        (-b["nm_neg"]).alias("NumMentions"),
        (-b["ns_neg"]).alias("NumSources"),
        b["date"].alias("date"),
    )


def dedup_keep_best(df: DataFrame) -> DataFrame:
    """Keeps the best row per (SQLDATE, EventCode, point); see dedup_groups."""
    return kept_rows(dedup_groups(df))


def duplicate_groups(groups: DataFrame) -> DataFrame:
    """Dedup keys that merged two or more rows, with the kept row's counts."""
    b = F.col("best")
    kept_m = -b["nm_neg"]
    return groups.where(F.col("rows") >= 2).select(
        *DEDUP_KEYS,
        "rows",
        (-b["ns_neg"]).alias("kept_sources"),
        kept_m.alias("kept_mentions"),
        (F.coalesce(F.col("mentions"), F.lit(0)) - F.coalesce(kept_m, F.lit(0))).alias("dropped_mentions"),
    )
