"""Corpus jobs: each applies an operator of this package to a whole table of ``sf_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    katz,
    lexical_search,
    licenses,
    line_dedup,
    near_dedup,
    quality,
    span_bpe,
    url_filter,
)

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_checksum(column: str) -> Column:
    """A stable hash of an id's decimal text, for splits that don't depend on the data."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the documents is held out from learning."""
    return quality.score_quality(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), held_out=id_checksum("id") % 5 == 0
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with equal texts and mark the one of each group that stays."""
    return exact_dedup.group_exact_copies(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of several lines that occurred before."""
    return line_dedup.drop_repeated_passages(_table(spark, sf_dir, "documents"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a word model of the others; a seventh of the documents is held out."""
    return katz.score_texts(_table(spark, sf_dir, "documents"), held_out=id_checksum("id") % 7 == 2)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles and mark the one of each group that stays."""
    return near_dedup.group_near_copies(_table(spark, sf_dir, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the benchmark items that documents contain, also with other numbers or names."""
    return decontaminate.find_benchmark_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the licence notices in the documents."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"))


def bpe_round_trip(spark: SparkSession, sf_dir: str, definition_path: str | None = None) -> DataFrame:
    """Encode and decode every document; count and digest its token ids and the text they give back."""
    definition = bpe.read_definition(definition_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = _table(spark, sf_dir, "documents").select("doc_id", bpe.encode_text(F.col("text"), definition).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), definition), 256).alias("decoded_sha256"),
    )


def ranked_bpe_round_trip(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document by token ranks and put its tokens back; count and digest the ids and the bytes."""
    ranks = span_bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = span_bpe.encode_documents(_table(spark, sf_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every benchmark item, the 20 documents that share the rarest words with it."""
    return lexical_search.search_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by listed rules, and by its host's path templates where none fits."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)
