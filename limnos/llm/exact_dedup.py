"""Exact duplicates by content-defined chunk recipes.

Each text is cut into chunks whose ends depend on nearby content only, so texts
that share passages share chunks. Every distinct chunk travels once, to verify
that no two of them have the same identifier; should two clash, identifiers
grow by another hash and are verified again. A document's recipe is the ordered
list of its chunks' identifiers. Documents are equal when their recipes are, and
only recipes are grouped and joined: the documents themselves stay put.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.llm.text import fold_ascii

# A chunk runs for 1,000 characters and on to the next full stop, at most 8,000 in all.
CHUNK = r"(?s).{1000}[^.]{0,7000}+\.?|.+"


def seeded_hash(chunk: Column, seed: int) -> Column:
    return F.xxhash64(chunk, F.lit(seed))


def group_exact_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_hash: Callable[[Column, int], Column] = seeded_hash,
) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per document: its id (named as in the input), ``keep_id``
    (the largest id of the group), ``group_size``, ``kept`` and ``text_sha256``
    (of the lower-cased text in UTF-8).

    NULL texts count as empty, and empty texts are copies of each other. Rows
    that repeat both id and text are one document and give one row. A NULL id
    is smaller than any other. An empty table gives no rows; other columns are
    ignored.
    """
    cut = docs.select(F.col(doc_id).alias("id"), fold_ascii(F.col(text)).alias("folded")).withColumn(
        "chunks", F.regexp_extract_all("folded", F.lit(CHUNK), F.lit(0))
    )

    def identifier(chunk: Column) -> Column:
        return F.array(*(chunk_hash(chunk, seed) for seed in range(hashes)))

    hashes = 1
    distinct_chunks = cut.select(F.explode("chunks").alias("chunk")).distinct()
    while not distinct_chunks.groupBy(identifier(F.col("chunk"))).count().where("count > 1").isEmpty():
        hashes += 1

    documents = cut.select(
        "id", F.flatten(F.transform("chunks", identifier)).alias("recipe"), F.sha2("folded", 256).alias("text_sha256")
    ).distinct()
    groups = documents.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return documents.join(groups, "recipe").select(
        F.col("id").alias(doc_id),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
