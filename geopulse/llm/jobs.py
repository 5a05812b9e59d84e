"""Corpus jobs over a data folder: each reads its whole table through one operator and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import archives, importance, inner_products, languages, neighbours, packing, personal_data, pieces, repeats, secret_scan, simhash, token_store
from geopulse.llm.storage import stored
from geopulse.llm.token_ids import tokenizer_file


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """A fixed third of the documents that language models are not trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = languages.train(documents.where(~held_out()))
    return languages.with_language(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_copy_groups(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, after a forest trained on labelled candidates of two thirds of them has removed false ones."""
    found = stored(secret_scan.candidates(_table(spark, data_dir, "documents")), "secret-candidates")
    findings = found.where(~held_out()).withColumn("is_secret", secret_scan.is_secret())
    return secret_scan.find_secrets(found, secret_scan.train_forest(findings))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts per kind, positions and a digest of them."""
    return personal_data.span_digest(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    return piece_digest(packing.pack(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")))


def piece_digest(pieces: DataFrame) -> DataFrame:
    """Replaces the ids of packed pieces by their CRC-32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products for every hundredth embedding, against all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return inner_products.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth embedding, against all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to deduplicated web archives and lists the records read back from them."""
    written = archives.write_archives(_table(spark, data_dir, "pages"))
    return archives.read_archives(spark, written, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to compressed shards and digests what is read back."""
    shards = token_store.write_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), vocabulary=50257)
    found = token_store.read_tokens(shards)
    return found.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text again."""
    documents = _table(spark, data_dir, "documents")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = pieces.encode_pieces(documents.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")), model)
    decoded = pieces.decode_pieces(encoded, model)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.xxhash64("text") == F.col("text_hash")).alias("restored"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier document already has."""
    return repeats.repeat_digest(_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the longer documents, likelier the more their words resemble the benchmark's."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
