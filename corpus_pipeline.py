"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that stay,
with the columns of ``docs``; the last one returns token ids. Side tables
(``labels``, ``benchmark``) are read from ``sf_dir``. Ids are taken to be unique:
rows that repeat an id share its fate, and rows without an id always stay.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm import bpe
from limnos.llm.decontaminate import find_benchmark_items
from limnos.llm.exact_dedup import group_exact_copies
from limnos.llm.near_dedup import group_near_copies
from limnos.llm.quality import score_quality
from limnos.session import checkpoint_root, cut_lineage, join_dimension


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``."""
    return join_dimension(docs, cut_lineage(dropped.select("doc_id").distinct()), "doc_id", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, learned from the labelled ones among them."""
    scores = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, scores.where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return without(docs, group_exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without(docs, group_near_copies(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, and whether they decode to its text."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_and_check(F.col("text"), definition).alias("encoded"))
    return encoded.select("doc_id", "lang", "source", "encoded.*")


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is kept as Parquet in a new folder."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
