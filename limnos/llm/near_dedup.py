"""Near duplicates by a chosen-path set similarity join.

A document is its set of word shingles. Documents with equal sets are joined
first and go on as one. Each of several independent trees then sends a document
down a path of minwise shingles: two documents part with the probability that
they differ. Nodes with few documents compare all of them. Larger nodes branch
on; besides, all their documents are compared with the node's most central one,
and those that share a value that is rare in the node with each other. This
links the many slightly edited copies of one text without comparing each with
each: central documents come first, and small nodes then compare only documents
that are not connected yet. Candidates that look alike in a sketch are confirmed on their full
shingle sets, and linked documents get the smallest id that they can reach.

Large nodes also hold documents that share much of one template without being
copies of each other, and paths hardly tell the copies among them. So what is
not connected in the end is joined exactly on each document's rarest shingles.
"""

from __future__ import annotations

from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.llm.scratch import Scratch
from limnos.llm.text import return_memory
from limnos.session import cut_lineage, join_dimension

TREES = 12
DEPTHS = (3, 6, 12)  # path lengths at which nodes are looked at
SMALL_NODE = 40  # most documents that are compared each with each
KINDS = 2**20  # groups of shingles that are counted to tell rare from common
SKETCHED = 96
SKETCH_MARGIN = 0.2  # about five standard errors of the sketch's estimate

_FACTORS = np.random.default_rng(7).integers(1, 2**63, TREES * DEPTHS[-1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=50_000)
def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; A-Z are lower-cased, words end at ASCII white space."""
    hashes = np.fromiter(map(_word_hash, (text or "").encode("utf-8", "replace").lower().split()), np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    shingles = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = (shingles ^ hashes[i : i + len(shingles)]) * _MIX
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The upper halves of the minwise values under each of the fixed hash functions."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(lowest, np.multiply.outer(shingles[start : start + 1024], _FACTORS).min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("minima", T.ArrayType(T.IntegerType())),
    ]
)


def describe_sets(text: Column, words: int) -> Column:
    """Size, 128-bit digest and minwise values of each text's shingle set."""

    @F.arrow_udf(SKETCH)
    def described(texts: pa.Array) -> pa.Array:
        sizes, digests, minima = [], [], []
        for t in texts:
            shingles = shingle_set(t.as_py(), words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            minima.append(_sketch(shingles))
        ends = np.arange(len(sizes) + 1, dtype=np.int32) * len(_FACTORS)
        values = np.concatenate(minima) if minima else np.empty(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
        return_memory()
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], SKETCH.names)

    return described(text)


def _set_column(text: Column, words: int) -> Column:
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def sets(texts: pa.Array) -> pa.Array:
        return_memory()
        return pa.array([shingle_set(t.as_py(), words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return sets(text)


def _agreeing(x: Column, y: Column) -> Column:
    """In how many places two arrays hold equal values."""
    return F.size(F.filter(F.zip_with(x, y, lambda a, b: a == b), lambda same: same))


def _with_common(large: DataFrame) -> DataFrame:
    """Add the commonest minwise value of each node for every place of ``others``.

    Values are counted in sketches of fixed size, which hold every value that a
    sixteenth of the node's documents share. Where none stands out, it is NULL.
    """
    common = [F.expr(f"get(approx_top_k(others[{place}], 1, 64), 0).item") for place in range(DEPTHS[-1])]
    return large.join(large.groupBy("node").agg(F.array(*common).alias("common")), "node")


def _centre_pairs(large: DataFrame) -> DataFrame:
    """Every document of a node with the most central one, which agrees most with the node's common values."""
    agreeing = F.struct(_agreeing(F.col("others"), F.col("common")), "doc")
    centres = large.groupBy("node").agg(F.max_by("doc", agreeing).alias("centre"))
    pairs = large.join(centres, "node").where("doc != centre")
    return pairs.select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b"))


def _small_nodes(rows: DataFrame) -> DataFrame:
    sizes = rows.groupBy("node").count()
    return rows.join(sizes.where(F.col("count").between(2, SMALL_NODE)).select("node"), "node")


def branch(sets: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Send every document down its paths.

    Returns the pairs ``a`` < ``b`` of a large node's centre with its other
    documents, the members (``node``, ``doc``) of all small nodes, and each ``doc``
    that was in a large node.
    """
    longest = DEPTHS[-1]
    rows = sets.select("doc", "minima", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    # A tree's own values are alike within a node, so the next tree's tell its documents apart.
    own = F.slice("minima", F.col("tree") * longest + 1, longest)
    others = F.slice("minima", (F.col("tree") + 1) % TREES * longest + 1, longest)
    rows = rows.select("doc", "tree", own.alias("own"), others.alias("others"))
    pairs, members, crowded = [], [], None
    for depth in DEPTHS:
        rows = rows.withColumn("node", F.xxhash64("tree", F.slice("own", 1, depth)))
        members.append(_small_nodes(rows.select("node", "doc")))
        large = rows.groupBy("node").count().where(F.col("count") > SMALL_NODE).select("node")
        rows = scratch.keep(_with_common(rows.join(large, "node")))
        # Deeper nodes are parts of these.
        crowded = rows.select("doc").distinct() if crowded is None else crowded
        pairs.append(_centre_pairs(rows))
        # Copies of an edited copy share values that are rare among the node's other documents.
        rare = F.filter(
            F.zip_with("others", "common", lambda value, usual: F.when(~value.eqNullSafe(usual), value)), lambda v: v.isNotNull()
        )
        edited = rows.select("doc", "node", F.explode(rare).alias("value"))
        members.append(_small_nodes(edited.select(F.xxhash64("node", "value").alias("node"), "doc").distinct()))
        rows = rows.drop("common")
    return reduce(DataFrame.unionByName, pairs).distinct(), reduce(DataFrame.unionByName, members), crowded


def pairs_between(members: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents in the same node that ``groups`` doesn't connect yet."""
    group = F.coalesce("component", "doc")
    members = scratch.keep(members.join(groups, "doc", "left").select("node", "doc", group.alias("group")))
    x = members.select("node", F.col("doc").alias("a"), F.col("group").alias("group_a"))
    y = members.select("node", F.col("doc").alias("b"), F.col("group").alias("group_b"))
    return x.join(y, "node").where("a < b and group_a != group_b").select("a", "b").distinct()


def _count_kinds(texts: DataFrame, words: int) -> np.ndarray:
    """How many documents' shingles fall into each of `KINDS` groups; no table of all shingles is needed for that."""

    def counted(batches):
        times = np.zeros(KINDS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                np.add.at(times, shingles & np.uint64(KINDS - 1), 1)
        kinds = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(times[kinds])], ["kind", "times"])

    sums = texts.select("text").mapInArrow(counted, "kind long, times long").groupBy("kind").agg(F.sum("times").alias("times"))
    found, times = sums.toArrow(), np.zeros(KINDS, np.int64)
    times[found["kind"].to_numpy()] = found["times"].to_numpy()
    return times


def pairs_by_rare_shingles(
    crowded: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int, scratch: Scratch
) -> DataFrame:
    """A superset of all similar pairs ``a`` < ``b`` of ``crowded`` documents that ``groups`` doesn't connect.

    With shingles ordered from the rarest on, two similar sets share one so early
    in both that enough others can follow. The smaller set needs fewer
    places for that, which seldom reach the shingles of a common template.
    """
    own = join_dimension(texts, crowded.withColumnRenamed("doc", "id"), "id", "left_semi")
    # Any order serves that is the same for all.
    times = _count_kinds(own, words)

    @F.arrow_udf("struct<n:bigint,early:array<bigint>>")
    def rarest(texts: pa.Array) -> pa.Array:
        sizes, rows = [], []
        for text in texts:
            shingles = shingle_set(text.as_py(), words)
            sizes.append(len(shingles))
            places = len(shingles) + percent * len(shingles) // -100 + 1
            order = np.lexsort((shingles, times[shingles & np.uint64(KINDS - 1)]))
            rows.append(shingles[order][:places].view(np.int64))
        return_memory()
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["n", "early"])

    first = own.select(F.col("id").alias("doc"), rarest("text").alias("s")).select("doc", "s.*").dropDuplicates(["doc"])
    first = scratch.keep(first.join(groups, "doc", "left").withColumn("group", F.coalesce("component", "doc")))
    early = first.select("doc", "n", "group", F.posexplode("early").alias("place", "shingle"))
    between = early.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    early = scratch.keep(join_dimension(early, scratch.keep(between.select("shingle")), "shingle", "left_semi"))
    x = early.where(F.col("place") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent) - 1e-6))
    x, y = (
        side.withColumnsRenamed({c: f"{c}_{name}" for c in ("doc", "n", "group", "place")})
        for side, name in ((x, "x"), (early, "y"))
    )
    both = F.col("n_x") + F.col("n_y")
    can_follow = F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y"))
    return (
        x.join(y, "shingle")
        .where("group_x != group_y and (n_x < n_y or n_x = n_y and doc_x < doc_y)")
        .where((100 + percent) * can_follow >= percent * both)
        .select(F.least("doc_x", "doc_y").alias("a"), F.greatest("doc_x", "doc_y").alias("b"))
        .distinct()
    )


def confirmed(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int, scratch: Scratch
) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough; ``texts`` has the columns ``id`` and ``text``."""
    sketches = sets.select("doc", "n", F.slice("minima", 1, SKETCHED).alias("sketch"))
    pairs = pairs.join(
        sketches.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a")), "a"
    ).join(sketches.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b")), "b")
    alike = _agreeing(F.col("sketch_a"), F.col("sketch_b"))
    possible = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (
        alike >= SKETCHED * (percent / 100 - SKETCH_MARGIN)
    )
    pairs = scratch.keep(pairs.where(possible).select("a", "b", "n_a", "n_b"))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = scratch.keep(
        join_dimension(texts, needed, "id", "left_semi")
        .select("id", _set_column(F.col("text"), words).alias("set"))
        .dropDuplicates(["id"])
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(full.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
        .join(full.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
        .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
        .select("a", "b")
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every ``a`` and ``b`` of ``links``, the smallest id that it is connected with.

    Each round, every node's larger neighbours, and then its smaller ones, are
    tied to the smallest of them, until nothing changes; the number of rounds
    grows with the logarithm of the longest chain.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("to"))
        lowest = lowest.select("high", F.least("high", "to").alias("to"))
        links = (
            both.where("low > high")
            .join(lowest, "high")
            .select(F.col("low").alias("high"), F.col("to").alias("low"))
            .distinct()
        )
        lowest = links.groupBy("high").agg(F.min("low").alias("to"))
        tied = links.join(lowest, "high")
        links = tied.select("high", F.col("to").alias("low")).unionByName(
            tied.select(F.col("low").alias("high"), F.col("to").alias("low"))
        )
        links = cut_lineage(links.where("high != low").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("doc"), F.col("low").alias("component"))
        state = now


def group_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, also through others.

    Returns one row per input row: the id (named as in the input), ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (true for the
    row with that id).

    A text of fewer than ``words`` words has one shingle, all of it. NULL texts
    and texts without words have none and are linked with nothing. Rows that
    repeat an id are treated alike; rows with a NULL id are in no group and are
    kept. An empty table gives no rows; other columns are ignored.
    """
    result, scratch = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    described = result.keep(
        docs.select(F.col(doc_id).alias("id"), describe_sets(F.col(text), words).alias("s")).select("id", "s.*")
    )
    sets = result.keep(
        described.where("n_shingles > 0 and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("doc"), F.first("n_shingles").alias("n"), F.first("minima").alias("minima"))
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    confirm = partial(confirmed, sets=sets, texts=texts, words=words, percent=percent, scratch=scratch)
    centred, members, crowded = branch(sets, scratch)
    near_centres = smallest_reachable(confirm(centred))
    links = confirm(pairs_between(members, near_centres, scratch)).unionByName(
        near_centres.select(F.col("component").alias("a"), F.col("doc").alias("b"))
    )
    connected = smallest_reachable(links)
    if not crowded.isEmpty():
        rest = pairs_by_rare_shingles(crowded, connected, texts, words, percent, scratch)
        rest = cut_lineage(confirm(rest))
        if not rest.isEmpty():
            known = connected.select(F.col("component").alias("a"), F.col("doc").alias("b"))
            connected = smallest_reachable(rest.unionByName(known))
    scratch.clear()
    groups = sets.join(connected, "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component")
    )
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return (
        described.select("id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
    )
