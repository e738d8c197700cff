"""Prefix trie of conversations from a sorted list, without building a tree.

Conversations that start alike lie side by side once all are sorted by their
turns, so a node of the trie is an interval of that order. A sparse table over
the numbers of turns that neighbours share (their LCPs) tells in a few look-ups
how far a shared prefix reaches; both ends of each interval are searched on
their own. What a node reports are counts and sums over its interval.

The order is cut into blocks of bounded size. A conversation counts towards
nodes, leaves and savings by what it shares with its neighbours only, also with
those in the next block, so the parts of a node that lies in several blocks add
up. Only such nodes are combined in the end, a few for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from limnos.session import cut_lineage, join_dimension

# Words as runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Turns and conversations that are held in memory at once.
BLOCK_SIZE = 400_000

# Bytes that stand for a turn: half a SHA-256.
TURN_BYTES = 16

NODES = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("depth", T.LongType()),
        T.StructField("parent_conv_id", T.LongType()),
        T.StructField("n_convs", T.LongType()),
        T.StructField("n_children", T.LongType()),
        T.StructField("n_leaves", T.LongType()),
        T.StructField("saved_tokens", T.LongType()),
        T.StructField("ends_sha256", T.StringType()),
        # Set for nodes that other blocks may hold too, and for children of such nodes.
        T.StructField("node", T.BinaryType()),
        T.StructField("parent", T.BinaryType()),
        # Where a shared node's part lies, and the ids of conversations that end there.
        T.StructField("part", T.IntegerType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("ends", T.StringType()),
    ]
)
ARROW_NODES = to_arrow_schema(NODES)
RESULT = NODES.names[:8]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation: its turns' digests one after the other, and the words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * TURN_BYTES)
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn", digest.alias("digest"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.struct(order.alias("order"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn")
    )
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["turn"].dataType)
        rows = rows.union(conversations.where("conv_id is not null").select("conv_id", none))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join("turns.order.digest", "")).alias("path"),
        F.col("turns.words").alias("words"),
    )


class SparseTable:
    """Minima over all ranges of a power of two, which answer for any range."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << len(self.levels) - 1) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        least = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            values = self.levels[k]
            least[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        return least

    def reach_right(self, start: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on whose value is below ``depth``; a last value of -1 ends every search."""
        place = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            fits = np.flatnonzero(place < len(values))
            place[fits[values[place[fits]] >= depth[fits]]] += 1 << k
        return place

    def reach_left(self, start: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last place up to ``start`` whose value is below ``depth``; a first value of -1 ends every search."""
        place = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            first = place - (1 << k) + 1
            fits = np.flatnonzero(first >= 0)
            place[fits[values[first[fits]] >= depth[fits]]] -= 1 << k
        return place


def shared_turns(digests: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each conversation but the first, how many turns it shares with the one before it."""
    shared = np.zeros(len(sizes) - 1, np.int64)
    least = np.minimum(sizes[:-1], sizes[1:])
    alike = np.flatnonzero(least > 0)
    depth = 0
    while len(alike):
        alike = alike[digests[first[alike] + depth] == digests[first[alike + 1] + depth]]
        depth += 1
        shared[alike] = depth
        alike = alike[least[alike] > depth]
    return shared


def identical_runs(convs: np.ndarray, sizes: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Where each run of equal conversations starts, and its ids joined by commas."""
    equal = (inner == sizes[:-1]) & (sizes[:-1] == sizes[1:])
    starts = np.flatnonzero(np.concatenate(([True], ~equal)))
    ends = [*starts[1:].tolist(), len(convs)]
    return starts, [",".join(map(str, convs[a:b].tolist())) for a, b in zip(starts.tolist(), ends)]


def prefix_digests(path: bytes, depth: int) -> list[bytes]:
    """What identifies the first 0, 1, ... ``depth`` turns of a path in every block."""
    digest, found = hashlib.sha256(), []
    for end in range(0, depth * TURN_BYTES + 1, TURN_BYTES):
        digest.update(path[max(end - TURN_BYTES, 0) : end])
        found.append(digest.copy().digest()[:TURN_BYTES])
    return found


def block_nodes(convs: np.ndarray, paths: list[bytes], words: np.ndarray, before: int, behind: int) -> dict[str, list]:
    """The trie nodes of a block of sorted conversations, as columns of ``NODES``.

    ``before`` and ``behind`` are the numbers of turns that the first conversation
    shares with its predecessor and the last one with its successor, -1 without one.
    """
    count = len(convs)
    sizes = np.fromiter(map(len, paths), np.int64, count) // TURN_BYTES
    first = np.cumsum(sizes) - sizes
    inner = shared_turns(np.frombuffer(b"".join(paths), f"V{TURN_BYTES}"), first, sizes)
    lcps = np.concatenate(([-1], inner, [-1]))
    table = SparseTable(lcps)

    # Candidates are whole conversations and what two neighbours share. Each is the
    # longest prefix of its members; the shorter ones down to where others join
    # have the same members.
    at = np.concatenate((np.arange(count), np.arange(1, count)))
    depth = np.concatenate((sizes, inner))
    left = table.reach_left(at, depth)
    right = table.reach_right(at + 1, depth) - 1
    interval, picked = np.unique(left * count + right, return_index=True)
    left, right, depth = left[picked], right[picked], depth[picked]
    joined = np.maximum(lcps[left], lcps[right + 1])  # depth of the next candidate above, -1 for none

    # One row for each depth; the last row of a candidate is the candidate itself.
    own_rows = depth - joined
    last_row = np.cumsum(own_rows) - 1
    node = np.repeat(np.arange(len(left)), own_rows)
    level = np.arange(len(node)) - np.repeat(last_row, own_rows) + depth[node]
    lo, hi = left[node], right[node]

    # Above a candidate's first row lies the last row of the next candidate above.
    below = np.flatnonzero(joined >= 0)
    up_left = table.reach_left(left[below], joined[below])
    up_right = table.reach_right(right[below] + 1, joined[below]) - 1
    above = np.searchsorted(interval, up_left * count + up_right)
    parent = np.arange(len(node)) - 1
    parent[last_row[below] - own_rows[below] + 1] = last_row[above]
    parent[level == 0] = -1
    children = np.bincount(parent[parent >= 0], minlength=len(node))

    # What conversations share with their neighbours, in other blocks too.
    outer = np.concatenate(([before], inner, [behind]))
    begun = (lo == 0) & (before >= level)
    goes_on = (hi == count - 1) & (behind >= level)
    children -= (lo == 0) & (before > level)  # counted where it begins
    leaves = np.concatenate(([0], np.cumsum(outer[1:] < sizes)))
    total = np.concatenate(([0], np.cumsum(words)))
    repeated = total[first + np.maximum(outer[:-1], 0)] - total[first]  # words of turns shared with the predecessor
    sums = np.concatenate(([0], np.cumsum(repeated)))
    above_words = total[first[lo] + np.maximum(level - 1, 0)] - total[first[lo]]
    saved = sums[hi + 1] - sums[lo + 1] - (hi - lo) * above_words + begun * (repeated[lo] - above_words)

    starts, runs = identical_runs(convs, sizes, inner)
    ends = [""] * len(node)
    for i in np.flatnonzero(sizes[lo] == level).tolist():  # those that end here come first
        ends[i] = runs[np.searchsorted(starts, lo[i])]

    least = SparseTable(convs).minimum(lo, hi)
    shared = begun | goes_on
    firsts, lasts = prefix_digests(paths[0], max(before, 0)), prefix_digests(paths[-1], max(behind, 0))
    keys: list[bytes | None] = [None] * len(node)
    for i in np.flatnonzero(shared).tolist():
        keys[i] = (firsts if begun[i] else lasts)[level[i]]
    up_shared = (parent >= 0) & shared[parent]
    return {
        "conv_id": least,
        "depth": level,
        "parent_conv_id": pa.array(least[parent], mask=(parent < 0) | up_shared),
        "n_convs": hi - lo + 1,
        "n_children": children,
        "n_leaves": leaves[hi + 1] - leaves[lo],
        "saved_tokens": saved,
        "ends_sha256": [None if s else hashlib.sha256(e.encode()).hexdigest() for s, e in zip(shared.tolist(), ends)],
        "node": keys,
        "parent": [keys[up] if s else None for up, s in zip(parent.tolist(), up_shared.tolist())],
        "ends": [e if s and e else None for s, e in zip(shared.tolist(), ends)],
    }


def common_turns(left: bytes | None, right: bytes | None) -> int:
    """How many turns two paths share from the start; -1 where there is none to compare with."""
    if left is None or right is None:
        return -1
    size = min(len(left), len(right))
    other = np.flatnonzero(np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size))
    return int(other[0] if len(other) else size) // TURN_BYTES


@F.arrow_udf(T.IntegerType())
def turns_in_common(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(map(common_turns, left.to_pylist(), right.to_pylist()), pa.int32())


def blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    """Successive conversations in tables of about ``block_size`` turns and conversations, at least one of the latter."""
    held, size = [], 0
    for batch in batches:
        sizes = np.cumsum(np.diff(batch["words"].offsets.to_numpy()) + 1)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // block_size)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            own = int(sizes[end - 1] - (sizes[start - 1] if start else 0))
            if held and size + own > block_size:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(start, end - start))
            size += own
    if held:
        yield pa.Table.from_batches(held)


def nodes_by_block(outside: dict[int, tuple[int, int]], block_size: int):
    """The nodes of sorted partitions; ``outside`` tells how many turns each shares with those before and behind it."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number, before = None, 0, 0
        for following in chain(blocks((b for b in batches if b.num_rows), block_size), [None]):
            if block is not None:
                part = block["part"][0].as_py()
                paths = block["path"].to_pylist()
                before = before if number else outside[part][0]
                behind = outside[part][1] if following is None else common_turns(paths[-1], following["path"][0].as_py())
                words = block["words"].combine_chunks().flatten().to_numpy()
                columns = block_nodes(block["conv_id"].to_numpy(), paths, words, before, behind)
                columns |= {place: np.full(len(columns["depth"]), v) for place, v in (("part", part), ("block", number))}
                found = pa.table([pa.array(columns[f.name], f.type) for f in ARROW_NODES], ARROW_NODES)
                yield from found.to_batches(20_000)
                number, before = number + 1, behind
            block = following

    return nodes


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shared node from its parts, which come one after the other in the order of their blocks."""
    node, ends, comma = None, hashlib.sha256(), b""

    def finished() -> dict:
        return node | {"ends_sha256": ends.hexdigest()}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if node is None or row["node"] != node["node"]:
                if node is not None:
                    done.append(finished())
                node, ends, comma = row, hashlib.sha256(), b""
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[total] += row[total]
            if row["ends"]:
                ends.update(comma + row["ends"].encode())
                comma = b","
            row["ends"] = None
        if done:
            yield pa.RecordBatch.from_pylist(done, ARROW_NODES)
    if node is not None:
        yield pa.RecordBatch.from_pylist([finished()], ARROW_NODES)


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """All distinct conversation starts, each with the conversations that share it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns come in the
    order of ``turn``, NULL first; of equal numbers, repeated rows too, the order
    is fixed by content. A NULL role or text counts as empty, and rows without a
    conversation are left out. ``conversations`` may name ones without turns.
    An empty table has no nodes, not even a root.

    A node stands for the first ``depth`` turns of the ``n_convs`` conversations
    that start with them, and is named by the smallest of their ids; the root has
    depth 0. ``saved_tokens`` is the number of words that need no second encoding
    in the node's subtree if shared turns are encoded once, and ``ends_sha256``
    digests the ids of the conversations that end there.
    """
    spark = turns.sparkSession
    paths = conversation_paths(turns, conversations)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = cut_lineage(ordered.withColumn("part", F.spark_partition_id()))
    # One row for each partition.
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_part = W.orderBy("part")
    edges = edges.withColumns({"prior": F.lag("last").over(by_part), "next": F.lead("first").over(by_part)})
    shares = edges.select(
        "part", turns_in_common("prior", "first").alias("before"), turns_in_common("last", "next").alias("behind")
    )
    outside = {r.part: (r.before, r.behind) for r in shares.collect()}
    nodes = cut_lineage(ordered.mapInArrow(nodes_by_block(outside, block_size), NODES))

    parts = nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "part", "block")
    shared = cut_lineage(parts.mapInArrow(add_up, NODES))
    named = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    own = nodes.where("node is null and parent is null").select(*RESULT)
    children = join_dimension(nodes.where("node is null and parent is not null").unionByName(shared), named, "parent")
    return own.unionByName(children.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent_id")).select(*RESULT))
