"""Turns raw documents into packed training sequences.

Stages in order: drop documents of no known language, keep one document of each
group of near copies, mask personal data, pack token sequences. A stage takes
(spark, docs, data_dir); all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.llm import jobs, languages, packing, personal_data, simhash
from geopulse.llm.storage import stored
from geopulse.llm.token_ids import tokenizer_file

#: Documents whose best language is less probable than this have no clear language.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents with a clear language; a missing lang is filled in with it."""
    found = languages.with_language(docs, languages.train(docs.where(~jobs.held_out())))
    clear = found.where((found["lang_pred"] != languages.UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE))
    return clear.selectExpr(*[f"coalesce({c}, lang_pred) as {c}" if c == "lang" else c for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by the name of its kind."""
    return personal_data.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 4096."""
    return jobs.piece_digest(packing.pack(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table documents, each to the written result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
