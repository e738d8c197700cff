"""Forests: splits against brute force, and trees that depend on rows only, not on how these are dealt to tasks."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from limnos.models import common, forest


def made_up(spark):
    x = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 10 for i in range(3)]
    rows = spark.range(900).select("id", *[v.alias(f"x{i}") for i, v in enumerate(x)])
    label = F.when(F.col("x0") > 60, 2).otherwise((F.col("x1") > 30).cast("int"))
    return rows.select("id", array_to_vector(F.array("x0", "x1", "x2")).alias("features"), label.alias("y"))


def probabilities(model, rows, **options) -> list:
    judged = rows.select("id", model.probabilities([model.getOrDefault(model.trees)], **options).alias("p"))
    return [r.p for r in judged.orderBy("id").collect()]


def test_best_split_agrees_with_brute_force():
    counts = np.random.default_rng(1).integers(0, 6, (20, 2, 5, 3))
    weights = np.array([1.0, 2.0, 0.5])
    gains, features, cuts = forest.best_splits(counts, weights, 4)

    def impure(side):
        side = side * weights
        return side.sum() - (side**2).sum() / side.sum()

    for node, gain, feature, cut in zip(counts, gains, features, cuts):
        found = {}
        for f in range(2):
            for c in range(4):
                left, right = node[f, : c + 1].sum(axis=0), node[f, c + 1 :].sum(axis=0)
                if min(left.sum(), right.sum()) >= 4:
                    found[f, c] = impure(left + right) - impure(left) - impure(right)
        assert abs(gain - max(found.values())) < 1e-9 and abs(found[feature, cut] - gain) < 1e-9


def test_trees_do_not_depend_on_tasks_and_can_be_cut_off(spark, monkeypatch):
    rows = made_up(spark)
    fit = lambda depth: forest.RandomForest("y", 6, depth, 3, key="id").fit(rows)
    whole = fit(5)
    monkeypatch.setattr(forest, "LEAST_ROWS", 100)
    assert probabilities(fit(5), rows) == probabilities(whole, rows)
    assert probabilities(fit(2), rows) == probabilities(whole, rows, depth=2) != probabilities(whole, rows)
    assert common.accuracy(common.decode(whole.transform(rows), list("abc")), "y") > 0.95


def test_rows_are_judged_by_trees_that_have_not_drawn_them(spark):
    rows = made_up(spark)
    model = forest.RandomForest("y", 1, 6, 1, key="id").fit(rows)
    unseen = [p for p in probabilities(model, rows, key=F.col("id")) if max(p) > 0]
    assert 0.3 < len(unseen) / 900 < 0.44
    many = forest.RandomForest("y", 30, 6, 1, key="id").fit(rows)
    assert 0.9 < common.oob_accuracy(rows, "id", "y", PipelineModel(stages=[many])) <= 1
