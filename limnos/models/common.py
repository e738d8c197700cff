"""Shared model plumbing: training statistics, parallel cross-validation,
out-of-bag accuracy and metric tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.models.forest import RandomForest as forest
from limnos.models.forest import RandomForestModel
from limnos.models.stages import ClassNames
from limnos.operators import evaluation as ev
from limnos.operators import sampling
from limnos.session import cut_lineage

# Concurrent fits when cross-validating or bagging (each fit is a chain of small jobs).
FIT_PARALLELISM = 8


def keyed(rows: DataFrame, out: str = "_key") -> DataFrame:
    """Give each row a reproducible key from its content; identical rows get distinct keys."""
    from pyspark.sql import Window

    cols = [c for c in rows.columns]
    occ = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    return rows.withColumn("_occ", occ).withColumn(out, F.xxhash64(*[F.col(c) for c in cols], F.col("_occ"))).drop("_occ")


def standard_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population std per column (std 0 scales by 1)."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (float(row[f"m_{c}"] or 0.0), float(s) if s else 1.0)
    return out


def decode(pred: DataFrame, names: list[str], prob_col: str = "probability") -> DataFrame:
    """Decode class probabilities of a model without stored class names."""
    return ClassNames(names=list(names), probabilities=prob_col).transform(pred)


def run_parallel(tasks: list[Callable[[], object]], parallelism: int = FIT_PARALLELISM) -> list:
    """Run independent fits concurrently from driver threads (Spark schedules their jobs)."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(lambda f: f(), tasks))


def accuracy(pred: DataFrame, label: str, predicted: str = "code") -> float:
    row = pred.agg(F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def mean_std(values: list[float]) -> tuple[float, float]:
    """Mean and population standard deviation."""
    m = sum(values) / len(values)
    return m, math.sqrt(sum((v - m) ** 2 for v in values) / len(values))


def cross_validate(
    rows: DataFrame,
    key: str,
    label: str | None,
    fit: Callable[[DataFrame], PipelineModel],
    score: Callable[[PipelineModel, DataFrame], float],
    k: int = 5,
    seed: int = 42,
) -> list[float]:
    """Score per fold: fit on the other folds, score on the fold (folds stratified when ``label``)."""
    folded = cut_lineage(sampling.assign_folds(rows, key, k, label, seed))

    def one(i: int):
        return lambda: score(fit(folded.where(F.col("fold") != i)), folded.where(F.col("fold") == i))

    return run_parallel([one(i) for i in range(k)])


def oob_accuracy(rows: DataFrame, key: str, label: str, model: PipelineModel) -> float:
    """Accuracy on the training ``rows`` of a model's forest, where only trees that did not draw a row judge it.

    ``key`` is the column that told rows apart when the forest was fitted.
    """
    place = next(i for i, stage in enumerate(model.stages) if isinstance(stage, RandomForestModel))
    prepared, forest = PipelineModel(stages=model.stages[:place]).transform(rows), model.stages[place]
    probs = forest.probabilities([forest.getOrDefault(forest.trees)], F.col(key))
    judged = prepared.select(label, probs.alias("_p")).where(F.array_max("_p") > 0)
    return accuracy(judged.withColumn("code", F.array_position("_p", F.array_max("_p")) - 1), label)


def classification_rows(pred: DataFrame, label: str, predicted: str = "code") -> DataFrame:
    return pred.select(F.col(label).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted"))


def metric_rows(spark: SparkSession, items: list[tuple], with_label: bool = True) -> DataFrame:
    """A (metric, value[, label]) table from Python values."""
    if with_label:
        data = [(m, None if v is None else float(v), lab) for m, v, lab in items]
        return spark.createDataFrame(data, "metric string, value double, label string")
    data = [(m, None if v is None else float(v)) for m, v, *_ in items]
    return spark.createDataFrame(data, "metric string, value double")


def weighted_metrics(pred: DataFrame, label: str) -> dict[str, float]:
    row = ev.classification_metrics(classification_rows(pred, label)).first()
    return {k: float(row[k]) for k in ("accuracy", "precision_w", "recall_w", "f1_w")}


def importances(model, names: list[str]) -> list[tuple[str, float]]:
    """Impurity importances, descending."""
    imp = model.featureImportances.toArray().tolist()
    return sorted(zip(names, imp), key=lambda t: -t[1])
