"""Shared working tables and small helpers that the corpus operators have in common."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopulse.plans.pipeline import new_workspace, shared_folder
from geopulse.session import ship_package


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """df.mapInArrow, after making this package importable in the Python workers."""
    ship_package(df.sparkSession, shared_folder(df.sparkSession))
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df as a table in the shared folder and reads it back.

    This cuts the lineage, so that a lost executor costs one stage, and it gives
    Spark the table's true size when it plans the next join.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, bucket: str, order: str, value: str, out: str) -> DataFrame:
    """Adds the sum of value over all rows before each one, in the order of (bucket, order).

    Rows are summed per bucket first; only one row per bucket meets in one task.
    """
    every = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(bucket).agg(F.sum(value).alias("_sum"))
    before = before.select(bucket, F.coalesce(F.sum("_sum").over(every), F.lit(0)).alias("_before"))
    inside = df.withColumn("_inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inside.join(before, bucket).withColumn(out, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it. Spark's names for S3 are s3a and s3n, Arrow's is s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", address))


def row_groups(column: pa.Array, limit: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about limit bytes of text, or elements of lists; a longer row comes alone."""
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, to
        at = to


def spans_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated index ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
