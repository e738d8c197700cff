"""Ranked search for the documents that share the rarest words with given texts.

Each task lays its documents out as a grid: a row for every term that is asked
for, a column for every document, and in each cell how much the term counts
there. The grid is kept as a k2-treap, a quadtree of its non-empty parts that
knows the highest value in each part. A search walks down the rows of all its
terms together, over ever smaller ranges of documents. The rows' highest values
bound what any document of a range can score, so the most promising ranges come
first and the others are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of terms: ASCII letters in lower case, digits, and all of other scripts. 0 separates.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[:0x30] = TERM_BYTES[0x3A:0x41] = TERM_BYTES[0x5B:0x61] = TERM_BYTES[0x7B:0x80] = 0
TERM_BYTES[0x41:0x5B] += 32

# Text that is split at once, cells and documents of a grid, and terms of items searched in one pass.
SPLIT_BYTES = 2_000_000
GRID_CELLS = 1_000_000
GRID_DOCUMENTS = 1 << 15
TERMS_PER_PASS = 200_000

# Document ranges that a search opens at once, to begin with and at most.
FIRST_WIDTH, LAST_WIDTH = 32, 4096


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts one after the other, and how many each text has; a NULL has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    folded = TERM_BYTES[raw]
    inside = folded > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(raw)]
    starts[first] = inside[first]  # a term never goes on into the next text
    places = np.flatnonzero(starts)
    offsets = np.append(np.cumsum(inside)[places] - 1, inside.sum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(folded[inside])]
    return pa.BinaryArray.from_buffers(pa.binary(), len(places), buffers), np.diff(np.searchsorted(places, ends))


def term_counts(batches: Iterator[pa.RecordBatch], terms: pa.Array) -> Iterator[tuple]:
    """Ids and lengths of documents, and where the given terms occur in them: document, term and times."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // SPLIT_BYTES)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            found, lengths = split_terms(batch["text"].slice(start, end - start))
            number = pc.fill_null(pc.index_in(found, value_set=terms), -1).to_numpy(zero_copy_only=False)
            asked = np.flatnonzero(number >= 0)
            document = np.repeat(np.arange(len(lengths)), lengths)[asked]
            cells, times = np.unique(document * len(terms) + number[asked], return_counts=True)
            yield batch["doc_id"].slice(start, end - start), lengths, cells // len(terms), cells % len(terms), times


class Treap:
    """A quadtree of the non-empty cells of a square grid, with the highest value in each node.

    Nodes are numbered from the root on, level by level; 0 is an empty part. A
    node has one bit for each non-empty quarter, and these follow one another.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, bits: int):
        self.bits = bits
        code = np.zeros(len(rows), np.int64)
        for bit in range(bits):
            code |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, values = code[order], values[order]
        levels = [(values, np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64))]
        for _ in range(bits):
            starts = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            values = np.maximum.reduceat(values, starts)
            levels.append((values, np.bitwise_or.reduceat((1 << (code & 3)).astype(np.uint8), starts), starts))
            code = code[starts] >> 2
        levels.append((np.zeros(1, values.dtype), np.zeros(1, np.uint8), np.zeros(1, np.int64)))
        levels.reverse()
        behind = np.cumsum([len(v) for v, _, _ in levels])
        self.highest, self.quarters = (np.concatenate([level[i] for level in levels]) for i in (0, 1))
        self.first = np.concatenate([starts + end for (_, _, starts), end in zip(levels, behind)]).astype(np.int32)
        # How many non-empty quarters come before a given one, or -1 where it is empty itself.
        self.before = np.array([[(q & (1 << i) - 1).bit_count() if q >> i & 1 else -1 for i in range(4)] for q in range(16)])

    def halves(self, nodes: np.ndarray, rows: np.ndarray, level: np.ndarray) -> np.ndarray:
        """For ranges with one node for each row, the nodes of their left halves, then of their right halves."""
        side = 2 * (rows >> (self.bits - 1 - level)[:, None] & 1)
        quarters, first = self.quarters[nodes], self.first[nodes]
        before = np.concatenate([self.before[quarters, side], self.before[quarters, side + 1]])
        return np.where(before < 0, 0, np.concatenate([first, first]) + before)

    def search(self, rows: np.ndarray, weights: np.ndarray, least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns whose weighted sum over ``rows`` is among the ``count`` highest and at least ``least``, with ties."""
        nodes, level, column = np.ones((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = self.highest[nodes] @ weights
        found, scores, width = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_WIDTH
        while len(bound):
            best = np.argpartition(-bound, width)[:width] if len(bound) > width else np.arange(len(bound))
            width = min(2 * width, LAST_WIDTH)
            opened = self.halves(nodes[best], rows, level[best])
            depth = np.tile(level[best] + 1, 2)
            place = np.concatenate([2 * column[best], 2 * column[best] + 1])
            reach = self.highest[opened] @ weights
            single = (depth == self.bits) & (reach >= least)
            if single.any():
                found, scores = np.append(found, place[single]), np.append(scores, reach[single])
                if len(scores) >= count:
                    least = max(least, int(np.partition(scores, -count)[-count]))
                    found, scores = found[scores >= least], scores[scores >= least]
            rest = np.ones(len(bound), bool)
            rest[best] = False
            rest &= bound >= least
            more = (depth < self.bits) & (reach >= least)
            nodes, level, column, bound = (
                np.concatenate([old[rest], new[more]])
                for old, new in ((nodes, opened), (level, depth), (column, place), (bound, reach))
            )
        return found, scores


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How much a term counts in a document, in millionths: more with each time, less in long documents."""
    size = 75 + 25 * lengths.astype(np.int64) * documents // terms
    return 1_000_000_000 * times // (1000 * times + 12 * size)


def search_grids(terms: pa.Array, items: list[tuple], documents: int, total: int, count: int, schema: pa.Schema):
    """A function for the best documents of a partition for each item, given as its id, term numbers and weights."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)

        def search(parts: list[tuple]) -> None:
            sizes = [len(ids) for ids, *_ in parts]
            ids = pa.chunked_array([part[0] for part in parts]).to_numpy()
            lengths, rows, times = (np.concatenate([part[i] for part in parts]) for i in (1, 3, 4))
            if not len(rows):
                return
            column = np.concatenate([part[2] + start for part, start in zip(parts, np.cumsum([0, *sizes]))])
            # Documents of like length lie side by side, which keeps the bounds close.
            order = np.argsort(lengths, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            bits = max(len(ids) - 1, len(terms) - 1, 1).bit_length()
            grid = Treap(rows, place[column], impacts(times, lengths[column], documents, total), bits)
            for i, (_, numbers, weights) in enumerate(items):
                known, scores = best[i]
                least = int(scores[-1]) if len(scores) == count else 1
                found, reached = grid.search(numbers, weights, least, count)
                known, scores = np.append(known, ids[order[found]]), np.append(scores, reached)
                first = np.lexsort((known, -scores))[:count]
                best[i] = known[first], scores[first]

        parts, cells, held = [], 0, 0
        for part in term_counts(batches, terms):
            parts.append(part)
            cells, held = cells + len(part[2]), held + len(part[1])
            if cells >= GRID_CELLS or held >= GRID_DOCUMENTS:
                search(parts)
                parts, cells, held = [], 0, 0
        if parts:
            search(parts)
        for (item, _, _), (ids, scores) in zip(items, best):
            if len(ids):
                named = pa.array([item] * len(ids), schema[0].type)
                yield pa.RecordBatch.from_arrays([named, pa.array(ids), pa.array(scores)], schema=schema)

    return searched


def count_documents(terms: pa.Array):
    """A function for the documents of a partition that hold each term; number -1 is any term, -2 counts all terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, any_term, total = np.zeros(len(terms), np.int64), 0, 0
        for _, lengths, _, number, _ in term_counts(batches, terms):
            holding += np.bincount(number, minlength=len(terms))
            any_term, total = any_term + int((lengths > 0).sum()), total + int(lengths.sum())
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, [-1, -2])), pa.array(np.append(holding[used], [any_term, total]))], ["term", "n"]
        )

    return counted


def item_terms(items: DataFrame) -> DataFrame:
    """The terms of each item, as bytes, and how often it has them; rows with one id make up one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = split_terms(batch["text"])
            ids = batch["item_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([ids, terms], ["item_id", "term"])

    named = items.where("item_id is not null").select("item_id", F.col("text").cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    return named.distinct().mapInArrow(split, f"item_id {kind}, term binary").groupBy("item_id", "term").count()


def search_documents(
    docs: DataFrame, items: DataFrame, count: int = 20, terms_per_pass: int = TERMS_PER_PASS
) -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id``
    and ``text``. Every row of ``docs`` is a document of its own; one without an id
    counts in the statistics and is never a result. NULL and empty texts have no
    terms, and items without terms no results. Of equal scores the smaller
    ``doc_id`` comes first. Items are searched in passes over the documents, with
    about ``terms_per_pass`` terms each, so what tasks are sent stays bounded.
    """
    asked = item_terms(items)
    passes = asked.count() // terms_per_pass + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for number in range(passes):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow().sort_by("item_id")
        if not own.num_rows:
            continue
        terms = pc.unique(own["term"])
        counted = texts.mapInArrow(count_documents(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        totals = {r.term: r.n for r in counted.collect()}
        if not totals.get(-1):
            continue
        holding = np.array([totals.get(i, 0) for i in range(len(terms))])
        weights = np.floor(1000 * np.log((2 * totals[-1] + 2) / (2 * holding + 1))).astype(np.int64)
        numbers, repeats = pc.index_in(own["term"], value_set=terms).to_numpy(), own["count"].to_numpy()
        ids = own["item_id"].to_pylist()
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        useful = (holding > 0) & (weights > 0)
        searched = []
        for a, b in zip(cuts, cuts[1:]):
            of_item = np.arange(a, b)[useful[numbers[a:b]]]
            if len(of_item):
                searched.append((ids[a], numbers[of_item].astype(np.int64), weights[numbers[of_item]] * repeats[of_item]))
        if searched:
            grids = search_grids(terms, searched, totals[-1], totals[-2], count, to_arrow_schema(found.schema))
            found = found.unionByName(texts.where("doc_id is not null").mapInArrow(grids, found.schema))
    best = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", "doc_id", "score")
