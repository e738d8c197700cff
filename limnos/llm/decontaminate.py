"""Benchmark items in documents, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words within a sentence) and
units turn into typed slots, other words are lower-cased. Windows of template
words are hash-joined between documents and items. Windows at the same distance
belong to one occurrence; it counts when its slots are consistent, so that most
values of the item stand for one value of the document, and the other way round.
Not all need to: two quantities can be equal on one side by chance.

Short items and those made mostly of slots have no template that tells them from
others. They are looked up as a whole, with their own values and operators.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.llm.text import return_memory
from limnos.session import cut_lineage, has_at_most, join_dimension

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre "
    "litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros percent degree degrees".split()
)
TOKEN = re.compile(r"[.!?\n]+|\d+(?:[.,]\d+)*|[^\W\d_]+(?:'[^\W\d_]+)*")
# What counts in an item that is looked up as a whole: all but white space and the marks of a sentence.
LITERAL = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+(?:'[^\W\d_]+)*|[^\w\s.,;:!?'\"]|_")

# The last bits of a word's code say what it can be; the rest is a hash of the lower-cased word.
NUMBER, NAME, UNIT, END = 1, 2, 4, 8
KINDS = NUMBER | NAME | UNIT | END

SENT_PRINTS = 1_000_000  # most fingerprints of items that are sent to every task

WINDOW = T.ArrayType(
    T.StructType(
        [
            T.StructField("place", T.IntegerType()),
            T.StructField("print", T.LongType()),
            T.StructField("slot_a", T.LongType()),
            T.StructField("slot_b", T.LongType()),
        ]
    )
)


@lru_cache(maxsize=50_000)
def word_code(word: str) -> int:
    folded = word.lower()
    kind = 0
    if word[0] in ".!?\n":
        kind = END
    elif word[0].isdigit():
        kind = NUMBER
    elif folded in UNITS:
        kind = UNIT
    elif len(word) > 1 and word[0] != folded[0] and word[1:] == folded[1:]:
        kind = NAME
    return (xxhash.xxh64_intdigest(folded) >> 1) & ~KINDS | kind


def template_windows(text: str, size: int) -> tuple[np.ndarray, ...]:
    """Place, fingerprint and slot values of each window of ``size`` words, at least half of them no slots.

    A window's first two slots are kept, as hashes of their values; 0 if there are none.
    """
    codes = np.fromiter(map(word_code, TOKEN.findall(text)), np.int64)
    starts_sentence = np.concatenate([[True], codes[:-1] & END > 0])[: len(codes)]
    is_word = codes & END == 0
    starts_sentence, codes = starts_sentence[is_word], codes[is_word]
    count = len(codes) - size + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 4
    kind = codes & KINDS
    kind[starts_sentence & (kind == NAME)] = 0
    values = codes & ~KINDS
    is_slot = kind > 0
    words = np.where(is_slot, kind, values).astype(np.uint64)
    prints = np.zeros(count, np.uint64)
    for i in range(size):
        prints = (prints ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        prints ^= prints >> np.uint64(32)
    slots = np.flatnonzero(is_slot)
    places = np.arange(count)
    before = np.searchsorted(slots, places)
    inside = np.searchsorted(slots, places + size) - before
    slot_values = np.append(values[slots], [0, 0])
    a = np.where(inside > 0, slot_values[np.minimum(before, len(slots))], 0)
    b = np.where(inside > 1, slot_values[np.minimum(before + 1, len(slots))], 0)
    kept = 2 * inside <= size
    return places[kept], prints.view(np.int64)[kept], a[kept], b[kept]


def _windows(text: Column, size: int, wanted: np.ndarray | None = None) -> Column:
    """The template windows of each text; with ``wanted``, sorted fingerprints, only those that have one of them."""

    def matching(text: str) -> tuple[np.ndarray, ...]:
        windows = template_windows(text, size)
        if wanted is None:
            return windows
        # Most texts match nothing, so what is kept of a batch is small.
        places = np.searchsorted(wanted, windows[1])
        kept = np.append(wanted, 0)[places] == windows[1]
        kept &= places < len(wanted)
        return tuple(column[kept] for column in windows)

    @F.arrow_udf(WINDOW)
    def windows(texts: pa.Array) -> pa.Array:
        rows = [matching(t.as_py() or "") for t in texts]
        return_memory()
        ends = np.cumsum([0, *(len(row[0]) for row in rows)]).astype(np.int32)
        place, *longs = (np.concatenate(column) if rows else np.empty(0, np.int64) for column in zip(*rows))
        fields = [pa.array(place.astype(np.int32)), *map(pa.array, longs)]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, WINDOW.elementType.names))

    return windows(text)


# Odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=50_000)
def _literal_hash(token: str) -> int:
    return xxhash.xxh64_intdigest(token)


def literal_prints(text: str, lengths: Iterable[int] | None = None) -> list[np.ndarray]:
    """For each of ``lengths``, the fingerprints of all runs of so many tokens; by default that of the whole text."""
    hashes = np.fromiter(map(_literal_hash, LITERAL.findall(text.lower())), np.uint64)
    count = len(hashes)
    # Sums of hashes weighted by place; dividing by the first weight makes them the same at any place.
    weights = np.multiply.accumulate(np.full(count, _BASE, np.uint64))
    shifts = np.multiply.accumulate(np.full(count, _INVERSE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * weights, dtype=np.uint64)])
    return [
        ((sums[n:] - sums[: count + 1 - n]) * shifts[: count + 1 - n]).view(np.int64) if 0 < n <= count else np.empty(0, np.int64)
        for n in ([count] if lengths is None else lengths)
    ]


def _find_literally(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame | None:
    """Pairs of ``doc`` and ``item`` for the items without template windows; None if there are no such items.

    Both tables have an id and ``text``. Up to `SENT_PRINTS` fingerprints of these items go to
    every task, which then returns only runs that match one; beyond, all runs are joined.
    """

    @F.arrow_udf("struct<length:int,print:bigint>")
    def whole(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            text = t.as_py() or ""
            prints = [] if len(template_windows(text, size)[0]) else literal_prints(text)[0]
            rows.append({"length": len(LITERAL.findall(text.lower())), "print": int(prints[0])} if len(prints) else None)
        return pa.array(rows, pa.struct([("length", pa.int32()), ("print", pa.int64())]))

    items = cut_lineage(benchmark.select("item", whole("text").alias("w")).where("w is not null").distinct())
    wanted = items.select("w.*").distinct()
    known: dict[int, list[int] | None] = {row["length"]: None for row in wanted.select("length").distinct().collect()}
    if not known:
        return None
    if has_at_most(wanted, SENT_PRINTS):
        for row in wanted.groupBy("length").agg(F.collect_list("print").alias("prints")).collect():
            known[row["length"]] = row["prints"]

    @F.arrow_udf("array<struct<length:int,print:bigint>>")
    def held(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            runs = zip(known.items(), literal_prints(t.as_py() or "", known))
            rows.append(
                [
                    {"length": n, "print": int(p)}
                    for (n, own), prints in runs
                    for p in (np.unique(prints) if own is None else np.intersect1d(prints, own))
                ]
            )
        return pa.array(rows, pa.list_(pa.struct([("length", pa.int32()), ("print", pa.int64())])))

    return docs.select("doc", F.explode(held("text")).alias("w")).join(items, "w").select("doc", "item").distinct()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    min_coverage: float = 0.5,
    min_consistency: float = 0.5,
) -> DataFrame:
    """List the benchmark items that documents contain.

    Returns one row per document and item: both ids (named as in the input) and
    ``coverage``, the share of the item's windows found in the document in
    consistent occurrences, from ``min_coverage`` on. An occurrence is consistent when
    its distinct pairs of an item's and a document's value are no more than the values
    of either side divided by ``min_consistency``.

    Items of fewer than ``words`` words, and those where more than half of every
    window are numbers, names or units, are found only as a whole and with their
    own values; letter case and punctuation don't matter. NULL and empty texts
    match nothing. Repeated rows count as one document or item, and ids may be NULL.
    Empty tables give no rows; other columns are ignored.
    """
    known = (
        benchmark.select(F.col(item_id).alias("item"), F.explode(_windows(F.col(item_text), words)).alias("w"))
        .select("item", "w.*")
        .withColumnsRenamed({"place": "at", "slot_a": "a", "slot_b": "b"})
        .distinct()
    )
    sizes = known.groupBy("item").agg(F.count_distinct("at").alias("windows"))
    # Up to `SENT_PRINTS` fingerprints go to every task; beyond, all windows are joined.
    prints = cut_lineage(known.select("print").distinct())
    wanted = np.sort(prints.toArrow()["print"].to_numpy()) if has_at_most(prints, SENT_PRINTS) else None
    read = docs.select(F.col(doc_id).alias("doc"), F.explode(_windows(F.col(text), words, wanted)).alias("w"))
    matched = join_dimension(read.select("doc", "w.*"), known, "print", "inner")
    pairs = F.array(
        F.struct(F.col("a").alias("item"), F.col("slot_a").alias("doc")),
        F.struct(F.col("b").alias("item"), F.col("slot_b").alias("doc")),
    )
    occurrences = matched.groupBy("doc", "item", (F.col("place") - F.col("at")).alias("distance")).agg(
        F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots")
    )
    filled = F.filter("slots", lambda pair: pair["item"] != 0)
    values = F.least(F.size(F.array_distinct(filled["item"])), F.size(F.array_distinct(filled["doc"])))
    found = (
        occurrences.where(values >= min_consistency * F.size(filled))
        .select("doc", "item", F.explode("at").alias("at"))
        .groupBy("doc", "item")
        .agg(F.count_distinct("at").alias("found"))
        .join(sizes.withColumnRenamed("item", "of"), F.col("item").eqNullSafe(F.col("of")))
        .withColumn("coverage", F.col("found") / F.col("windows"))
        .where(F.col("coverage") >= min_coverage)
        .select("doc", "item", "coverage")
    )
    literal = _find_literally(
        docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")),
        benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")),
        words,
    )
    if literal is not None:
        found = found.unionByName(literal.withColumn("coverage", F.lit(1.0)))
        found = found.groupBy("doc", "item").agg(F.max("coverage").alias("coverage"))
    return found.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "coverage")
