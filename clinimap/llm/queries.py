"""Corpus jobs over the tables of a folder; each is a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.llm import (
    fingerprints,
    mixing,
    packing,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    shingle_join,
    token_archive,
    url_rules,
    vector_codes,
    warc,
    whitening,
)
from clinimap.llm.tokens import tokenizer_file


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token archive, read it back and report each one's place, length and checksum."""
    blocks = token_archive.write_tokens(_table(spark, root, "documents"), tokenizer_file())
    return token_archive.read_tokens(spark, blocks).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal size, equal texts together."""
    return sharding.shard_documents(_table(spark, root, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives with revisits, read them back and report each record."""
    files = warc.write_archives(_table(spark, root, "pages"))
    return warc.read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Choose how many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by fixed limits and as outliers of their language and source."""
    return quality_rules.judge_documents(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for quality; a third of them, by checksum of the id, is held out of fitting."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return quality_model.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), held_out)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and compare each with an edited text and with its neighbour."""
    return fingerprints.fingerprint_documents(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that all documents have more than once."""
    return repeats.remove_repeats(_table(spark, root, "documents"), length=200)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    return shingle_join.near_duplicates(_table(spark, root, "documents"), size=3, percent=90)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings by their eight strongest principal components."""
    return whitening.whiten(_table(spark, root, "embeddings"), components=8)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress all embeddings to 16 codebook numbers each."""
    return vector_codes.encode_vectors(_table(spark, root, "embeddings"))


# Verdict, host and beginning of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, root, "pages"), rules)
