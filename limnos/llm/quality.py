"""Document quality by regularised quadratic discriminant analysis.

A text is described by eleven statistics of its words and characters, each
transformed to be roughly symmetric. Per label, the mean and the covariance are
computed over the training rows and the covariance is shrunk towards the pooled
variances. The score is the probability of label 1 under the two Gaussian
densities, from Mahalanobis distances with Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.llm.text import return_memory
from limnos.session import cut_lineage

STATISTICS = [
    "distinct_words",
    "repeated_neighbours",
    "commonest_word",
    "repeated_lines",
    "upper_case",
    "letters",
    "digits",
    "exclamations",
    "symbols",
    "stops",
    "word_length",
]

# Counts per byte value: which bytes are upper-case letters, letters (bytes of
# non-ASCII characters count as letters), digits, exclamation and question
# marks, symbols outside prose, and punctuation of prose.
_CLASSES = np.zeros((256, 6))
for _column, _bytes in enumerate(
    [
        range(ord("A"), ord("Z") + 1),
        [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)],
        range(ord("0"), ord("9") + 1),
        b"!?",
        b"#$%&*+/<=>@[\\]^_`{|}~",
        b".,;:",
    ]
):
    _CLASSES[list(_bytes), _column] = 1


# How many words, lines or characters of ordinary prose each share is mixed with,
# so that a few words say little.
_MIXED_IN = 20


def _log_odds(part: float, whole: float, usual: float) -> float:
    """Log odds of a share, smoothed towards its usual value in prose."""
    return log((part + _MIXED_IN * usual) / (whole - part + _MIXED_IN * (1 - usual)))


def describe(text: str) -> list[float]:
    """The `STATISTICS` of one text; an empty text has well-defined ones too."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    counts = Counter(words)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    lines = [line for line in raw.split(b"\n") if line]
    upper, letters, digits, marks, symbols, stops = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES
    visible = sum(map(len, words))
    return [
        log1p(len(counts)) - 0.8 * log1p(n),
        _log_odds(repeated, n, 0.01),
        _log_odds(max(counts.values(), default=0), n, 0.1),
        _log_odds(len(lines) - len(set(lines)), len(lines), 0.01),
        _log_odds(upper, letters, 0.03),
        _log_odds(letters, visible, 0.96),
        _log_odds(digits, visible, 0.01),
        _log_odds(marks, visible, 0.001),
        _log_odds(symbols, visible, 0.001),
        _log_odds(stops, visible, 0.03),
        log((visible + 5 * _MIXED_IN) / (n + _MIXED_IN)),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return_memory()
    return pa.array([describe(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Per label (0, then 1): mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        density = [
            w - 0.5 * np.square((statistics - m) @ h.T).sum(axis=1)
            for m, h, w in zip(self.means, self.whiteners, self.log_weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))

    def score(self, statistics: Column) -> Column:
        """The score of a column made by `text_statistics`."""
        model = self

        @F.arrow_udf(T.DoubleType())
        def scored(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))
            return pa.array(model.probability(values), pa.float64())

        return scored(statistics)


def fit_quality(labelled: DataFrame, statistics: str = "statistics", label: str = "quality", shrinkage: float = 0.1):
    """Fit a `QualityModel` on all rows of ``labelled`` whose label is 0 or 1.

    Sums and cross products are added up inside the tasks, then per label and
    cell, so the driver receives a few hundred numbers for any input. Raises
    ValueError unless both labels occur.
    """
    size = len(STATISTICS)
    cells = 1 + size + size * size

    def moments(batches):
        totals = np.zeros((2, cells))
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            y = batch.column(0).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                totals[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        label, cell = np.divmod(np.arange(2 * cells), cells)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label), pa.array(cell), pa.array(totals.ravel())], ["label", "cell", "total"]
        )

    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("long"), statistics)
    sums = np.zeros((2, cells))
    summed = rows.mapInArrow(moments, "label long, cell long, total double").groupBy("label", "cell")
    for row in summed.agg(F.sum("total").alias("total")).collect():
        sums[row.label, row.cell] = row.total
    counts = sums[:, 0]
    if not counts.all():
        raise ValueError("quality labels 0 and 1 must both occur in the training rows")
    means = sums[:, 1 : size + 1] / counts[:, None]
    own = sums[:, size + 1 :].reshape(2, size, size) / counts[:, None, None] - np.einsum("ki,kj->kij", means, means)
    pooled = np.einsum("k,kii->i", counts, own) / counts.sum() + 1e-6
    shrunk = (1 - shrinkage) * own + shrinkage * np.diag(pooled)
    factors = np.linalg.cholesky(shrunk)
    log_weights = np.log(counts / counts.sum()) - np.log(np.einsum("kii->ki", factors)).sum(axis=1)
    return QualityModel(means, np.linalg.inv(factors), log_weights)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    held_out: Column | None = None,
    keep_from: float = 0.3,
) -> DataFrame:
    """Score every document, learning from the labelled ones that are not held out.

    ``held_out`` is a condition on the column ``id``. Returns one row per input
    row: the id (named as in the input), ``held_out``, ``score`` (0 to 1, higher
    means label 1 is likelier) and ``predicted`` (1 from ``keep_from`` on).

    A NULL text counts as empty, and empty texts get a score like any other. A
    document with a NULL id or without a label is scored but not learned from;
    one that is labelled twice is learned from twice. Other columns are ignored.
    An empty table gives no rows; otherwise both labels must occur, or a ValueError is raised.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    described = cut_lineage(
        docs.select(F.col(doc_id).alias("id"), text_statistics(F.col(text)).alias("statistics"))
    ).withColumn("held_out", held_out)
    if described.isEmpty():
        score = F.lit(None).cast("double")
    else:
        known = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
        model = fit_quality(described.where(~F.col("held_out")).join(known, "id"), label="label")
        score = model.score(F.col("statistics"))
    scored = described.select(F.col("id").alias(doc_id), "held_out", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
