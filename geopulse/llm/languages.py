"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from geopulse.llm.storage import map_batches, row_groups

UNKNOWN = "und"
BUCKET_BITS = 15
#: Odd multipliers that mix neighbouring letters into one hash.
MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Per language: the log share of its training documents, and the log probability of each n-gram bucket."""

    languages: tuple[str, ...]
    priors: np.ndarray
    log_probs: np.ndarray  # buckets x languages


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter pairs and triples of all texts, two per letter in order, and the letters per text.

    Letters are lowered; everything else counts as one blank. Each letter gives the
    pair that starts with it and the triple around it.
    """
    lowered = [f" {t} ".lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    at = np.flatnonzero(letter)
    codes = codes * letter
    pairs = codes[at] * MIX[0] + codes[at + 1] * MIX[1]
    triples = pairs + codes[at - 1] * MIX[2] + np.uint32(1)
    buckets = (np.stack([pairs, triples], axis=1) * MIX[0]) >> np.uint32(32 - BUCKET_BITS)
    ends = np.cumsum([0, *map(len, lowered)])
    return buckets, np.diff(np.searchsorted(at, ends))


def train(labelled: DataFrame, documents_per_language: int = 5000) -> LanguageModel:
    """Fits the model on rows of text and lang; rows that lack either are left out.

    From each language about documents_per_language distinct texts are taken, by a
    hash of the text, and copies count once; n-gram counts are summed on the executors, and one row per language
    and bucket reaches the driver. Without labelled rows the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    found = labelled.groupBy("lang").agg(F.count("*").alias("documents"), F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    counts = {r["lang"]: r["documents"] for r in found}
    if not counts:
        return LanguageModel((), np.zeros(0), np.zeros((1 << BUCKET_BITS, 0)))
    steps = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], min(1.0, documents_per_language / r["texts"]) * 1e6)])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < steps[F.col("lang")]).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for start, end in row_groups(batch.column("text"), 1_000_000):
                part = batch.slice(start, end - start)
                langs = part.column("lang").to_pylist()
                buckets, letters = ngram_buckets(part.column("text").to_pylist())
                for lang, own in zip(langs, np.split(buckets, np.cumsum(letters)[:-1]), strict=True):
                    if len(own) < len(seen[lang]) // 16:
                        np.add.at(seen[lang], own.ravel(), 1)
                    else:
                        seen[lang] += np.bincount(own.ravel(), minlength=1 << BUCKET_BITS)
        for lang, n in seen.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    grams = map_batches(sample, count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(counts))
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    columns = np.searchsorted(np.array(languages), np.array(grams.column("lang").to_pylist(), dtype=str))
    table[grams.column("bucket").to_numpy(), columns] += grams.column("n").to_numpy()
    total = sum(counts.values())
    return LanguageModel(languages, np.log([counts[x] / total for x in languages]), np.log(table / table.sum(axis=0)))


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Most probable language and its posterior probability for each whole text."""
    buckets, letters = ngram_buckets(texts)
    known = letters > 0
    if not model.languages or not known.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    starts = (np.cumsum(letters) - letters)[known]
    sums = np.add.reduceat(model.log_probs[buckets[:, 0]] + model.log_probs[buckets[:, 1]], starts, axis=0) + model.priors
    best = np.zeros(len(texts), int)
    best[known] = sums.argmax(axis=1)
    score = np.zeros(len(texts))
    score[known] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], score


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to each document, judged by its whole text alone.

    A null text or one without a letter gives 'und' with score 0. Ties go to the
    first language in order of name. Other columns pass through, except columns
    already named lang_pred or score, which are replaced.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)  # buckets x languages numbers
    kept = documents.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = [], [np.zeros(0)]
            for start, end in row_groups(batch.column("text"), 1_000_000):
                lang, share = predict(known.value, [t or "" for t in batch.column("text").slice(start, end - start).to_pylist()])
                names += lang
                shares.append(share)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(shares))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = StructType(list(kept.schema.fields)).add("lang_pred", StringType()).add("score", DoubleType())
    return map_batches(kept, run, schema)
