"""Boosted regression trees on a table of counts.

Rows are binned by a few features and by their target, and Spark counts them per
combination. That table has a bounded size whatever the number of rows, and
holds all that boosting needs: the trees split between bins, and the gradient of
a bin of targets is that of its mean. So all rounds after the one count run on
the table alone, and any loss with a gradient can be used.

As trees can only split between bins, the sum of all trees is one value for each
combination of bins. The fitted stage keeps these values, so scoring a row costs
one look-up instead of one for each tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.models.stages import Setting, SettingsStage

# Combinations of feature bins, and bins of the target.
MAX_CELLS = 1 << 16
TARGET_BINS = 128

# A loss gives each residual's negative gradient, from the residuals and their weights.
Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]


def squared(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return residuals


def absolute(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.sign(residuals)


def huber(residuals: np.ndarray, weights: np.ndarray, share: float = 0.9) -> np.ndarray:
    """Squared for the given share of residuals, absolute for the largest ones."""
    sizes = np.abs(residuals)
    step = sizes.max() / 2048 or 1.0
    below = np.cumsum(np.bincount((sizes / step).astype(np.int64), weights))
    limit = (np.searchsorted(below, share * below[-1]) + 1) * step
    return np.clip(residuals, -limit, limit)


class Subsamples:
    """Random shares of counted rows: how many of each count are drawn when every row is drawn with probability ``share``.

    Small counts go by a table of the binomial distribution, larger ones by the normal
    distribution that it approaches; a binomial draw for each count takes five times as long.
    """

    SMALL = 32

    def __init__(self, counts: np.ndarray, share: float, seed: int):
        self.random = np.random.default_rng(seed)
        self.counts, self.share = counts.astype(np.float64), share
        self.small, self.large = np.flatnonzero(counts <= self.SMALL), np.flatnonzero(counts > self.SMALL)
        points = (np.arange(1 << 16) + 0.5) / (1 << 16)
        chances = [[math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(n)] for n in range(self.SMALL + 1)]
        self.table = np.concatenate([np.searchsorted(np.cumsum(c), points) for c in chances]).astype(np.uint8)
        self.start = counts[self.small].astype(np.int64) << 16
        self.most = self.counts[self.large]
        self.spread = np.sqrt(self.most * share * (1 - share))

    def draw(self) -> np.ndarray:
        if self.share >= 1:
            return self.counts
        drawn = np.empty(len(self.counts))
        drawn[self.small] = self.table.take(self.start + self.random.integers(1 << 16, size=len(self.small), dtype=np.uint16))
        usual = self.most * self.share + self.spread * self.random.standard_normal(len(self.large), np.float32)
        drawn[self.large] = np.clip(usual, 0, self.most)
        return drawn


LOSSES: dict[str, Loss] = {"squared": squared, "absolute": absolute, "huber": huber}


def by_bins(edges: list[list[float]], values: np.ndarray | None = None) -> Callable[..., Column]:
    """A function of columns without gaps: the number of their combination of bins, or its value where ``values`` are given.

    A bin's number is how many edges lie below the row's value. Bins are found by
    binary search: one comparison for each edge makes an expression so long that
    the JVM does not compile it.
    """
    sizes = [len(e) + 1 for e in edges]

    @F.pandas_udf("long" if values is None else "double")
    def look_up(*columns: pd.Series) -> pd.Series:
        cells = np.ravel_multi_index([np.searchsorted(e, c) for e, c in zip(edges, columns)], sizes)
        return pd.Series(cells if values is None else values[cells])

    return look_up


class BinnedRegression(SettingsStage):
    """Predicts a value for each combination of feature bins; gaps take the stored medians."""

    features = Param(Params._dummy(), "features", "input columns in model order", TypeConverters.toListString)
    medians = Param(Params._dummy(), "medians", "substitutes for missing inputs", TypeConverters.toListFloat)
    edges = Param(Params._dummy(), "edges", "upper ends of the bins, all features one after the other", TypeConverters.toListFloat)
    bins = Param(Params._dummy(), "bins", "bins of each feature", TypeConverters.toListInt)
    values = Param(Params._dummy(), "values", "prediction of each combination", TypeConverters.toListFloat)
    outputCol = Param(Params._dummy(), "outputCol", "prediction column", TypeConverters.toString)

    def _transform(self, df: DataFrame) -> DataFrame:
        ends = np.cumsum([bins - 1 for bins in self.value(self.bins)])
        edges = [part.tolist() for part in np.split(np.array(self.value(self.edges)), ends[:-1])]
        inputs = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(self.value(self.features), self.value(self.medians))]
        return df.withColumn(self.value(self.outputCol), by_bins(edges, np.array(self.value(self.values)))(*inputs))

    def settings(self) -> Iterator[Setting]:
        for i, name in enumerate(self.value(self.features)):
            yield "feature", name, float(i)
        yield from (("median", name, value) for name, value in zip(self.value(self.features), self.value(self.medians)))


def best_split(gradients: np.ndarray, counts: np.ndarray, least: int) -> tuple[float, int, int]:
    """(gain, feature, bins to the left) of the best split of a box of cells."""
    best = (0.0, -1, 0)
    total, rows = gradients.sum(), counts.sum()
    for axis in range(gradients.ndim):
        others = tuple(a for a in range(gradients.ndim) if a != axis)
        left, n_left = (np.cumsum(v.sum(axis=others))[:-1] for v in (gradients, counts))
        fits = np.flatnonzero((n_left >= least) & (rows - n_left >= least))
        if len(fits):
            left, n_left = left[fits], n_left[fits]
            gain = left**2 / n_left + (total - left) ** 2 / (rows - n_left) - total**2 / rows
            i = int(gain.argmax())
            best = max(best, (float(gain[i]), axis, int(fits[i]) + 1))
    return best


def add_tree(values: np.ndarray, gradients: np.ndarray, counts: np.ndarray, depth: int, rate: float, least: int) -> None:
    """Grow one tree on the gradients and add its leaves' means times ``rate`` to ``values``."""
    gain, axis, place = best_split(gradients, counts, least) if depth else (0.0, -1, 0)
    if gain <= 0:
        values += rate * gradients.sum() / max(counts.sum(), 1)
        return
    for part in (slice(None, place), slice(place, None)):
        half = (slice(None),) * axis + (part,)
        add_tree(values[half], gradients[half], counts[half], depth - 1, rate, least)


def fit_boosted(
    rows: DataFrame,
    features: list[str],
    medians: list[float],
    target: str,
    output: str,
    rounds: int = 600,
    depth: int = 3,
    rate: float = 0.05,
    subsample: float = 0.8,
    loss: str = "huber",
    least: int = 1,
    seed: int = 42,
) -> BinnedRegression:
    """Fit trees on ``rows``; each round sees a random ``subsample`` of them. Rows without a target are left out."""
    bins = max(2, int(MAX_CELLS ** (1 / len(features)) + 1e-9))
    filled = rows.where(F.col(target).isNotNull()).select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c) for c, m in zip(features, medians)], F.col(target).cast("double").alias("_y")
    )
    cuts = filled.approxQuantile(features, [i / bins for i in range(1, bins)], 0.001)
    cuts = [sorted(set(c)) for c in cuts]
    targets = sorted(set(filled.approxQuantile("_y", [i / TARGET_BINS for i in range(1, TARGET_BINS)], 0.001)))
    sizes = [len(c) + 1 for c in cuts]
    stage = BinnedRegression(features=features, medians=medians, edges=[e for c in cuts for e in c], bins=sizes, outputCol=output)
    # At most MAX_CELLS * TARGET_BINS rows, however many there are to learn from.
    table = filled.groupBy(by_bins([*cuts, targets])(*features, "_y").alias("place")).agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean"))
    counted = table.orderBy("place").toArrow()
    place, n, mean = (counted[c].to_numpy() for c in ("place", "n", "mean"))
    cell = place // (len(targets) + 1)
    values = np.full(sizes, np.average(mean, weights=n) if len(n) else 0.0)
    # Rows of the table are ordered by cell, so a cell's sum is that of a slice.
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    filled_cells, repeats = cell[first], np.diff(first, append=len(cell))
    samples = Subsamples(n, subsample, seed)
    for _ in range(rounds if len(n) else 0):
        drawn = samples.draw()
        if not drawn.any():
            continue
        gradient = LOSSES[loss](mean - np.repeat(values.ravel()[filled_cells], repeats), drawn) * drawn
        gradients, counts = np.zeros(values.size), np.zeros(values.size)
        gradients[filled_cells], counts[filled_cells] = np.add.reduceat(gradient, first), np.add.reduceat(drawn, first)
        gradients, counts = gradients.reshape(sizes), counts.reshape(sizes)
        add_tree(values, gradients, counts, depth, rate, least)
    return stage.copy({stage.values: values.ravel().tolist()})
