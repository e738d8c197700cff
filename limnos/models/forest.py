"""Random forests of classification trees, grown level by level on binned features.

Each row is packed into one byte per feature. For each level, tasks count their
rows by node, bin and class, for all trees at once; the counts of a tree are then
added up and give its next splits. So a level costs one job, what is shuffled
depends on the trees and not on the rows, and no task needs more than its part.

How often a tree draws a row follows from the row's key and the tree's number
alone. So the rows that a tree has not seen are known afterwards, and a forest's
first trees are those of a smaller forest.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.session import cut_lineage

BINS = 32
# Rows of one task: at least and at most, where there are that many.
LEAST_ROWS, MOST_ROWS = 20_000, 1_000_000
# Nodes split at once, few enough for a processor's cache.
BLOCK = 256

# How often a row is drawn, by 16 random bits: a Poisson distribution with mean 1.
_BELOW = np.cumsum([math.exp(-1.0) / math.factorial(i) for i in range(10)])
TIMES = np.searchsorted(_BELOW, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often ``tree`` draws each row, from the rows' hashed keys."""
    start, odd = np.random.default_rng([seed, tree]).integers(1 << 63, size=2, dtype=np.uint64)
    mixed = (keys ^ start) * (odd | np.uint64(1))
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return TIMES[mixed >> np.uint64(48)]


def features_per_split(strategy: str, features: int) -> int:
    """How many features a forest looks at for each split; ``strategy`` is sqrt, log2 or a number."""
    if strategy.isdigit():
        return min(int(strategy), features)
    return max(1, math.ceil(math.sqrt(features) if strategy == "sqrt" else math.log2(features)))


def looked_at(nodes: int, features: int, width: int, tree: int, level: int, seed: int) -> np.ndarray:
    """The features that each of a tree's open nodes may be split by."""
    return np.random.default_rng([seed, tree, level]).random((nodes, features)).argsort(axis=1)[:, :width]


class Nodes:
    """The nodes of all trees; the first ones are the roots. A leaf leads to itself."""

    def __init__(self, feature: np.ndarray, cut: np.ndarray, child: np.ndarray):
        self.feature, self.cut, self.child = feature, cut, child

    def step(self, values: np.ndarray, at: np.ndarray, node: np.ndarray) -> np.ndarray:
        """One level down, for rows that start ``at`` these places of ``values``."""
        return self.child.take(node) + (values.take(at + self.feature.take(node)) > self.cut.take(node))

    def split(self, parents: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Give each parent two children and return these, a left one before its right one."""
        children = len(self.child) + np.arange(2 * len(parents))
        self.feature[parents], self.cut[parents], self.child[parents] = feature, cut, children[::2]
        self.feature = np.append(self.feature, np.zeros(len(children), np.int64))
        self.cut = np.append(self.cut, np.full(len(children), np.inf))
        self.child = np.append(self.child, children)
        return children


def best_splits(counts: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gain, place among the features looked at, last bin to the left) of each node's best split by Gini impurity.

    ``counts`` has the axes node, feature, bin and class. Both sides keep at least ``least`` rows.
    """
    # Classes come first, so that sums over them run along whole arrays.
    left = np.ascontiguousarray(np.moveaxis(counts, 3, 0), np.float64).cumsum(axis=3)
    whole = left[..., -1:]
    rows, weights = left.sum(axis=0), weights[:, None, None, None]
    fits = (rows >= least) & (whole.sum(axis=0) - rows >= least)

    def purity(side: np.ndarray) -> np.ndarray:
        side = side * weights
        return (side * side).sum(axis=0) / np.maximum(side.sum(axis=0), 1e-300)

    gain = np.where(fits, purity(left) + purity(whole - left) - purity(whole), 0.0).reshape(len(counts), -1)
    best = gain.argmax(axis=1)
    return gain[np.arange(len(best)), best], best // counts.shape[2], best % counts.shape[2]


def packed(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Rows with ``_key``, ``_label`` and ``_x0`` onwards in blocks: keys, labels and one byte for each feature's bin."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.stack([np.searchsorted(e, batch[f"_x{i}"].to_numpy(zero_copy_only=False)) for i, e in enumerate(edges)], axis=1)
            parts = (batch["_key"].to_numpy(), batch["_label"].to_numpy().astype(np.uint8), bins.astype(np.uint8))
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["keys", "labels", "bins"])

    return cut_lineage(rows.mapInArrow(pack, "keys binary, labels binary, bins binary"))


def grow(data: DataFrame, features: int, weights: np.ndarray, trees: int, depth: int, least: int, width: int, seed: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The trees of `packed` rows with bins as cuts, the rows of each class in each node, and how much each feature adds to purity."""
    classes = len(weights)
    nodes, held = Nodes(np.zeros(trees, np.int64), np.full(trees, np.inf), np.arange(trees)), np.zeros((trees, classes))
    owner, opened = np.arange(trees), np.arange(trees)
    gains = np.zeros((trees, features))
    for level in range(depth):
        # Open nodes are numbered within their tree.
        first = np.searchsorted(owner, np.arange(trees + 1))
        place = np.full(len(nodes.child), -1)
        place[opened] = np.arange(len(opened)) - first[owner]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = []
            for batch in batches:
                for keys, labels, bins in zip(*(batch[c].to_pylist() for c in ("keys", "labels", "bins"))):
                    blocks.append((np.frombuffer(keys, np.uint64), np.frombuffer(labels, np.uint8), np.frombuffer(bins, np.uint8)))
            for tree in range(trees) if blocks else ():
                size = first[tree + 1] - first[tree]
                if not size:
                    continue
                subsets, cells, times = np.ascontiguousarray(looked_at(size, features, width, tree, level, seed).T), [], []
                for keys, labels, bins in blocks:
                    drawn = draws(keys, tree, seed)
                    row = np.flatnonzero(drawn)
                    node = np.full(len(row), tree)
                    for _ in range(level):
                        node = nodes.step(bins, row * features, node)
                    node = place[node]
                    row, node = row[node >= 0], node[node >= 0]
                    start, times_each = node * (width * BINS * classes) + labels.take(row), drawn.take(row)
                    for i, looked in enumerate(subsets):
                        bin_start = bins.take(row * features + looked.take(node)).astype(np.int64) * classes
                        cells.append(start + i * (BINS * classes) + bin_start)
                        times.append(times_each)
                counts = np.bincount(np.concatenate(cells), np.concatenate(times), size * width * BINS * classes).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["tree", "counts"])

        def decide(table: pa.Table) -> pa.Table:
            tree = table["tree"][0].as_py()
            counts = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in table["counts"])
            counts = counts.reshape(-1, width, BINS, classes)
            blocks = [best_splits(counts[i : i + BLOCK], weights, least) for i in range(0, len(counts), BLOCK)]
            gain, which, cut = (np.concatenate(part) for part in zip(*blocks))
            every = np.arange(len(counts))
            feature = looked_at(len(counts), features, width, tree, level, seed)[every, which]
            left = np.where(np.arange(BINS)[:, None] <= cut[:, None, None], counts[every, which], 0).sum(axis=1)
            found = np.column_stack([gain, feature, cut, counts[:, 0].sum(axis=1), left]).astype(np.float64)
            return pa.table({"tree": pa.array([tree], pa.int32()), "found": pa.array([found.tobytes()], pa.binary())})

        splits = data.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInArrow(decide, "tree int, found binary")
        found = {r["tree"]: r["found"] for r in splits.toArrow().to_pylist()}  # a line for each open node
        if not found:
            break
        found = np.concatenate([np.frombuffer(found[t]).reshape(-1, 3 + 2 * classes) for t in sorted(found)])
        held[opened] = found[:, 3 : 3 + classes]
        splitting = found[:, 0] > 1e-9
        found, parents, owner = found[splitting], opened[splitting], owner[splitting]
        np.add.at(gains, (owner, found[:, 1].astype(int)), found[:, 0])
        children, left = nodes.split(parents, found[:, 1].astype(int), found[:, 2]), found[:, 3 + classes :]
        counts = np.stack([left, held[parents] - left], axis=1).reshape(len(children), classes)
        held = np.concatenate([held, counts])
        worth = (counts.sum(axis=1) >= 2 * least) & ((counts > 0).sum(axis=1) > 1)
        opened, owner = children[worth], np.repeat(owner, 2)[worth]
        if not len(opened):
            break
    shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return nodes, held, shares.sum(axis=0) / max(shares.sum(), 1e-300)


class RandomForest(Estimator):
    """Fits a `RandomForestModel`.

    ``weight`` names a column with the weight of each row's class, ``key`` one that
    tells rows apart; without it, rows are numbered.
    """

    def __init__(
        self, label: str, trees: int, depth: int, min_leaf: int, seed: int = 42, weight: str | None = None,
        subset: str = "sqrt", features: str = "features", key: str | None = None, output: str = "probability",
    ):
        super().__init__()
        self.label, self.trees, self.depth, self.min_leaf, self.seed = label, trees, depth, min_leaf, seed
        self.weight, self.subset, self.features, self.key, self.output = weight, subset, features, key, output

    def _fit(self, df: DataFrame) -> RandomForestModel:
        weight = F.first(self.weight) if self.weight else F.lit(1.0)
        labelled = df.where(F.col(self.label).isNotNull())
        sizes = labelled.groupBy(F.col(self.label).cast("int").alias("c")).agg(F.count(F.lit(1)).alias("n"), weight.alias("w")).collect()
        rows, weights = sum(r["n"] for r in sizes), np.ones(max(r["c"] for r in sizes) + 1)
        for r in sizes:
            weights[r["c"]] = r["w"]
        features = len(df.select(vector_to_array(self.features)).first()[0])
        names = [f"_x{i}" for i in range(features)]
        key = F.xxhash64(F.col(self.key) if self.key else F.monotonically_increasing_id())
        plain = labelled.select(key.alias("_key"), F.col(self.label).cast("int").alias("_label"), vector_to_array(self.features).alias("_x"))
        plain = plain.select("_key", "_label", *[F.col("_x")[i].alias(name) for i, name in enumerate(names)])
        edges = [np.unique(e) for e in plain.approxQuantile(names, [i / BINS for i in range(1, BINS)], 0.001)]
        cores = df.sparkSession.sparkContext.defaultParallelism
        tasks = max(min(cores, rows // LEAST_ROWS), rows // MOST_ROWS) + 1
        width = features_per_split(self.subset, features)
        data = packed(plain.repartition(tasks), edges)
        nodes, held, importances = grow(data, features, weights, self.trees, self.depth, self.min_leaf, width, self.seed)
        for feature, ends in enumerate(edges):
            inner = (nodes.feature == feature) & np.isfinite(nodes.cut)
            nodes.cut[inner] = ends[nodes.cut[inner].astype(int)]
        share = held * weights
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
        file = io.BytesIO()
        np.savez_compressed(file, feature=nodes.feature.astype(np.int16), cut=nodes.cut, child=nodes.child.astype(np.int32), share=share)
        return RandomForestModel(
            nodes=base64.b64encode(file.getvalue()).decode(), trees=self.trees, depth=self.depth, seed=self.seed,
            importances=importances.tolist(), featuresCol=self.features, outputCol=self.output,
        )


class RandomForestModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the mean of the trees' class shares as a vector of probabilities."""

    nodes = Param(Params._dummy(), "nodes", "all nodes, as a compressed file in base 64", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "most levels below a root", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the draws", TypeConverters.toInt)
    importances = Param(Params._dummy(), "importances", "share of each feature in what the splits gain", TypeConverters.toListFloat)
    featuresCol = Param(Params._dummy(), "featuresCol", "vector column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "probability column", TypeConverters.toString)

    def __init__(self, **values):
        super().__init__()
        self._set(**values)

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault(self.importances))

    def probabilities(self, sizes: list[int], key: Column | None = None, depth: int | None = None) -> Column:
        """Class probabilities by the first trees, for each of the ascending ``sizes`` one after the other.

        With ``key``, the column that told rows apart in training, only trees that have not
        drawn a row judge it. A row without any such tree gets zeros. With ``depth``, trees
        are cut off there, as if grown no deeper.
        """
        stored = np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.nodes))))
        share, levels, seed = stored["share"], depth or self.getOrDefault(self.depth), self.getOrDefault(self.seed)
        nodes = Nodes(stored["feature"].astype(np.int64), stored["cut"], stored["child"].astype(np.int64))

        def judge(vectors: pd.Series, keys: np.ndarray | None) -> pd.Series:
            values = np.stack(vectors.to_numpy())
            at, values = np.arange(len(values)) * values.shape[1], values.ravel()
            total, judges, out = np.zeros((len(at), share.shape[1])), np.zeros((len(at), 1)), []
            for tree in range(sizes[-1]):
                node = np.full(len(at), tree)
                for _ in range(levels):
                    node = nodes.step(values, at, node)
                judging = np.ones((len(at), 1)) if keys is None else draws(keys, tree, seed)[:, None] == 0
                total += share[node] * judging
                judges += judging
                if tree + 1 in sizes:
                    out.append(total / np.maximum(judges, 1))
            return pd.Series(list(np.concatenate(out, axis=1)))

        @F.pandas_udf("array<double>")
        def by_all(vectors: pd.Series) -> pd.Series:
            return judge(vectors, None)

        @F.pandas_udf("array<double>")
        def by_others(vectors: pd.Series, keys: pd.Series) -> pd.Series:
            return judge(vectors, keys.to_numpy().view(np.uint64))

        vectors = vector_to_array(self.getOrDefault(self.featuresCol))
        return by_all(vectors) if key is None else by_others(vectors, F.xxhash64(key))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(self.probabilities([self.getOrDefault(self.trees)])))
