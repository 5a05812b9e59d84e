"""Draws documents that resemble a target collection: importance resampling over hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import map_batches, row_groups, running_total, stored

#: Words hold ASCII digits, letters and all bytes beyond ASCII. A-Z are lowered; everything else becomes a space.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def feature_hashes(plain: bytes, max_words: int) -> np.ndarray:
    """CRC-32 of every run of 1 to max_words words, in a text whose words are separated by single spaces."""
    found = []
    for n in range(1, max_words + 1):
        runs = regex.finditer(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1), plain, overlapped=True)
        found.append(np.fromiter((zlib.crc32(m[0]) for m in runs), np.uint32))
    return np.concatenate(found)


def with_features(texts: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """Columns doc_id, n_words, n_features and features (bucket numbers of 32 bits) of rows with doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_groups(batch.column("text")):
                part = batch.slice(first, last - first)
                words = [(t or "").encode().translate(WORD_BYTES).split() for t in part.column("text").to_pylist()]
                found = [feature_hashes(b" ".join(w), max_words) % np.uint32(buckets) for w in words]
                columns = [part.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(map(len, found), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([f.tobytes() for f in found], pa.binary())], ["doc_id", "n_words", "n_features", "features"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(texts.select("doc_id", F.col("text").cast("string").alias("text")), run, f"doc_id {kind}, n_words long, n_features long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Tasks count first, and one row per bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column("features"):
                total += np.bincount(np.frombuffer(row.as_buffer(), np.uint32), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = map_batches(features.select("features"), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replaces features by weight, the sum of their gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(row.as_buffer(), np.uint32)].sum()) for row in batch.column("features")]
            columns = [batch.column(c) for c in ("doc_id", "n_words", "n_features")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return map_batches(features, run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draws percent of the documents without replacement, likelier the more they resemble target.

    Every run of 1 to max_words words of a whole text is a feature. A feature's gain
    is the logarithm, in thousandths, of how much more common its bucket is in target
    than in documents; weight is the sum over a document. score adds Gumbel noise that
    seed and doc_id fix, so the highest scores are a draw in proportion to the
    weights. Returns doc_id, n_features, weight, score and rank for all documents;
    rank is null for those not drawn and those with fewer than min_words words. Ties
    go to the smaller doc_id, null first. A null text has no words; an empty target
    makes rare features count more. Rows that repeat a doc_id are drawn one by one.
    """
    features = stored(with_features(documents, max_words, buckets), "features")
    own = bucket_counts(features, buckets)
    wanted = bucket_counts(with_features(target.select(F.lit(0).alias("doc_id"), "text"), max_words, buckets), buckets)
    share = (wanted + 1.0) * (own.sum() + float(buckets)) / ((own + 1.0) * (wanted.sum() + float(buckets)))
    gains = np.array([math.floor(1000 * math.log(x)) for x in share], np.int64)
    uniform = (F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = with_weights(features, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    best_first = [F.desc("score"), F.asc("doc_id")]
    # Written with their part, so that a repeated task can't move the borders between parts.
    scored = stored(scored.repartitionByRange((F.col("n_words") < min_words).cast("int"), *best_first).withColumn("part", F.spark_partition_id()).withColumn("one", F.lit(1)), "scores")
    drawn = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    placed = running_total(scored.where(F.col("n_words") >= min_words), "part", best_first, "one", "before")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1).cast("long")
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).unionByName(scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank")))
