"""JSON documents for the dashboard, built as one-row frames.

Each document nests rows that are already aggregated (weeks, districts,
families), so a single task assembles it.  Arrays are ordered explicitly with
``array_sort`` on a leading order field, never by arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTS = {"ignoreNullFields": "false"}


def _fields(fields: Sequence[str]) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def records_document(df: DataFrame, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """A JSON array of records ``{field: value}`` in ``order``."""
    entry = F.struct(F.struct(*[F.col(o) for o in order]).alias("k"), _fields(fields).alias("v"))
    arr = F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["v"])
    return df.agg(F.to_json(arr, _JSON_OPTS).alias("value"))


def values_document(df: DataFrame, order: str, value: str) -> DataFrame:
    """A JSON array of plain values in ``order``."""
    entry = F.struct(F.col(order).alias("k"), F.col(value).alias("v"))
    arr = F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["v"])
    return df.agg(F.to_json(arr, _JSON_OPTS).alias("value"))


def lookup_document(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """A JSON object from ``key`` to a record of ``fields``."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), _fields(fields).alias("v"))))
    return df.agg(F.to_json(F.map_from_entries(entries), _JSON_OPTS).alias("value"))


def grouped_records_document(
    df: DataFrame, group: str, groups: Sequence[str], order: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """A JSON object from each of ``groups`` to its ordered array of records, empty where it has none."""
    entry = F.struct(F.col(group).alias("g"), F.struct(*[F.col(o) for o in order]).alias("k"), _fields(fields).alias("v"))
    entries = df.agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    records = [F.expr(f"transform(filter(entries, x -> x.g = '{g}'), x -> x.v)").alias(g) for g in groups]
    return entries.select(F.to_json(F.struct(*records), _JSON_OPTS).alias("value"))


def row_document(df: DataFrame) -> DataFrame:
    """A JSON object of a one-row frame's columns."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTS).alias("value"))
