"""Searches of a set of query vectors against all vectors, shard by shard."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.plans.pipeline import shared_folder
from geopulse.session import ship_package

#: Most numbers in a shard of candidates and in a block of queries, so that a pair of them fits into one task.
SHARD_NUMBERS, BLOCK_NUMBERS = 1 << 20, 1 << 21

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """vec_id and embedding (as doubles) of the rows of both that have an id and only finite numbers.

    Vectors can only be compared at one length, the most common one of table; others take no part.
    """

    def finite(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        known = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & known)

    vectors, asked = finite(table), finite(queries)
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = F.size("embedding") == (common["n"] if common else 0)
    return vectors.where(length), asked.where(length)


def search_shards(vectors: DataFrame, queries: DataFrame, search: Search, nearest: int, score: str, ascending: bool) -> DataFrame:
    """The nearest best candidates per query: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    Candidates are dealt over shards and queries over blocks by a hash of their id,
    and each pair of a shard and a block is searched in a task of its own. search
    gets query ids, query vectors, candidate ids and candidate vectors, without
    repeated ids, and returns query ids, candidate ids and scores of at least the
    best of the shard. score is the type of the scores.
    """
    spark = vectors.sparkSession
    ship_package(spark, shared_folder(spark))
    total, numbers = vectors.agg(F.count("*"), F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()
    asked = queries.agg(F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()[0]
    shards = max(math.ceil(numbers / SHARD_NUMBERS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / 256)), 1)
    blocks = max(1, math.ceil(asked / BLOCK_NUMBERS))

    def number(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = vectors.select("*", number(shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = queries.select("*", number(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def run(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(candidates) and len(asking):
            found = search(*_matrix(asking), *_matrix(candidates))
        return pa.table([pa.array(x, t) for x, t in zip(found, schema.types, strict=True)], schema.names)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score == "long" else pa.float64())])
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(run, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.asc("score") if ascending else F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows that repeat an id, the one with the smallest vector counts."""
    table = table.combine_chunks()
    ids = table.column("vec_id").to_numpy()
    rows = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort([*rows.T[::-1], ids])
        order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
        ids, rows = ids[order], rows[order]
    return ids, rows


def best_rows(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, nearest: int) -> np.ndarray:
    """Positions of each owner's first rows by ascending score, then by id."""
    order = np.lexsort([ids, scores, owner])
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < nearest]
