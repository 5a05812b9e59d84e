"""Upsert of later deliveries: keep the newest version of every event id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.schemas import EVENT_RECORD_COLUMNS

BASE, UPDATE = 0, 1  # source rank: on an equal DATEADDED the update wins


def tag(df: DataFrame, source: int) -> DataFrame:
    """Adds the source rank ``_src`` used to break DATEADDED ties."""
    return df.select(*EVENT_RECORD_COLUMNS, F.lit(source).alias("_src"))


def newest_tagged(tagged: DataFrame) -> DataFrame:
    """One row per id: greatest DATEADDED, then greatest source rank.

    ``max_by`` combines partially before the shuffle, so an id with many
    copies costs one row per map task.  Rows equal on id, DATEADDED and
    source are copies, so whichever is kept is the same row.
    """
    row = F.struct(*[F.col(c) for c in EVENT_RECORD_COLUMNS])
    order = F.struct(F.col("DATEADDED"), F.col("_src"))
    best = tagged.groupBy("GLOBALEVENTID").agg(F.max_by(row, order).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in EVENT_RECORD_COLUMNS])


def newest_versions(records: DataFrame, updates: DataFrame) -> DataFrame:
    """The merged event table: each id's newest version across both tables."""
    return newest_tagged(tag(records, BASE).unionByName(tag(updates, UPDATE)))
