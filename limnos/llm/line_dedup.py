"""Removal of repeated passages, whole sentences or lines long.

A passage counts when it has a least length, so that lines which many texts
share by chance stay. Every such passage is made of its shortest parts that
still count, so only those are looked up: from each sentence on, and up to each
sentence. A part that occurred
before is a repetition; overlapping parts of one repetition are joined, compared
byte by byte with the original, and removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.session import cut_lineage, join_dimension

# A sentence's end with the white space after it: a line break, or a full stop or its like before white space.
GAP = re.compile(rb"[.!?\n\x82](?:(?<=\n)\s*|(?<=[.!?])\s+|(?<=\xe3\x80\x82)\s*)")

# Odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

PART = T.StructType(
    [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("print", T.LongType())]
)
RANGE = "array<struct<start:int,end:int>>"


def shortest_parts(text: bytes, min_bytes: int) -> tuple[np.ndarray, ...]:
    """First byte, end and fingerprint of the shortest runs of sentences that count as a passage."""
    last = len(text.rstrip())
    at = len(text) - len(text.lstrip())
    starts, ends, hashes = [], [], []
    for stop in [*(gap.end() for gap in GAP.finditer(text, at, last)), last]:
        sentence = text[at:stop].rstrip()
        if sentence:
            starts.append(at)
            ends.append(at + len(sentence))
            hashes += (xxhash.xxh64_intdigest(sentence), xxhash.xxh64_intdigest(text[ends[-1] : stop]))
        at = stop
    if not starts:
        return (np.empty(0, np.int64),) * 3
    start, end = np.array(starts), np.array(ends)
    count = len(start)
    to = np.searchsorted(end, start + min_bytes)
    since = np.searchsorted(start, end - min_bytes, "right") - 1
    each = np.arange(count)
    first = np.concatenate([each[to < count], since[since >= 0]])
    final = np.concatenate([to[to < count], each[since >= 0]])
    first, final = np.divmod(np.unique(first * count + final), count)
    # Sums of hashes weighted by place; dividing by the first weight makes them the same at any place.
    weights = np.multiply.accumulate(np.full(2 * count, _BASE, np.uint64))
    shifts = np.multiply.accumulate(np.full(2 * count, _INVERSE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.array(hashes, np.uint64) * weights, dtype=np.uint64)])
    prints = (sums[2 * final + 1] - sums[2 * first]) * shifts[2 * first]
    return start[first], end[final], prints.view(np.int64)


def _parts(text: Column, min_bytes: int) -> Column:
    @F.arrow_udf(T.ArrayType(PART))
    def parts(texts: pa.Array) -> pa.Array:
        rows = [shortest_parts(t.as_py(), min_bytes) for t in texts]
        offsets = np.cumsum([0, *(len(row[0]) for row in rows)]).astype(np.int32)
        start, end, prints = (np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*rows or [((),) * 3]))
        fields = [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(prints.astype(np.int64))]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, PART.names))

    return parts(text)


def without_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """Cut ranges of whole sentences; of the gaps around each, one with a line break stays if there is any."""
    left, at = b"", 0
    for start, end in sorted(ranges):
        if end <= at:
            continue
        left += text[at:start] if start > at else b""
        rest = text[end:]
        gap = rest[: len(rest) - len(rest.lstrip())]
        before = left[len(left.rstrip()) :]
        if len(gap) == len(rest) or (left.strip() and b"\n" in gap and b"\n" not in before):
            left = left.rstrip() + gap
        at = end + len(gap)
    return left + text[at:]


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    return pa.array(
        [
            without_ranges(t.as_py(), [(r["start"], r["end"]) for r in cut.as_py()]).decode("utf-8", "replace")
            for t, cut in zip(texts, ranges)
        ],
        pa.string(),
    )


def _joined(parts: Column) -> Column:
    """Sorted ranges with the overlapping ones made one."""

    def add(done: Column, part: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], part["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (part["start"] <= F.get(done, F.size(done) - 1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)),
        ).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast(RANGE), add)


def drop_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_bytes: int = 150
) -> DataFrame:
    """Remove passages that occurred before, in any document.

    A passage consists of whole sentences or lines and has ``min_bytes`` bytes or
    more (about 25 words). Of equal
    passages the one in the document with the smallest id stays, and within a
    document the first. Returns one row per input row: the id and the text
    (named as in the input), ``lines`` and ``removed_lines``, by which the text
    has become shorter.

    A NULL text counts as empty, and a text may become empty. A NULL id sorts
    first. Rows that repeat an id and a text are one document and come out
    alike. An empty table gives no rows; other columns are ignored. Passages are
    removed only after comparison of their bytes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(body).alias("version")).alias("doc"), body.alias("text")
    )
    data = F.col("text").cast("binary")
    parts = texts.select("doc", F.explode(_parts(data, min_bytes)).alias("part")).select("doc", "part.*")
    # Kept on its own, so that the join below can split the parts of a very common passage.
    repeated = cut_lineage(
        parts.groupBy("print")
        .agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .select("print", F.col("first.doc").alias("original"), F.col("first.start").alias("original_start"))
    )
    # A part that overlaps its own first occurrence repeats nothing yet.
    again = (F.col("doc") != F.col("original")) | (
        F.col("start") >= F.col("original_start") + F.col("end") - F.col("start")
    )
    source = F.struct(
        F.col("original").alias("doc"),
        (F.col("range.start") - F.col("shift")).alias("start"),
        (F.col("range.end") - F.col("shift")).alias("end"),
    )
    found = cut_lineage(
        parts.join(repeated, "print")
        .where(again)
        .groupBy("doc", "original", (F.col("start") - F.col("original_start")).alias("shift"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("parts"))
        .select("doc", "original", "shift", F.explode(_joined(F.col("parts"))).alias("range"))
        .select("doc", "range", source.alias("source"))
    )
    sources = found.select("source.doc", F.struct("source.start", "source.end").alias("range"), "source").distinct()
    length = F.col("range.end") - F.col("range.start")
    differing = cut_lineage(
        join_dimension(texts, found.unionByName(sources), "doc", "inner")
        .select("source", F.substring(data, F.col("range.start") + 1, length).alias("bytes"))
        .groupBy("source")
        .agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
        .where("low != high")
        .select("source")
    )
    removed = cut_lineage(
        join_dimension(found, differing, "source", "left_anti").groupBy("doc").agg(F.collect_set("range").alias("ranges"))
    )
    changed = join_dimension(texts, removed, "doc", "left").withColumn(
        "left", _without(data, F.coalesce("ranges", F.array().cast(RANGE)))
    )
    lines = F.size(F.split("text", "\n"))
    lines_left = F.when((F.col("left") == "") & (F.col("text") != ""), 0).otherwise(F.size(F.split("left", "\n")))
    return changed.select(
        F.col("doc.id").alias(doc_id),
        F.col("left").alias(text),
        lines.alias("lines"),
        (lines - lines_left).alias("removed_lines"),
    )
