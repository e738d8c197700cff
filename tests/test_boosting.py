"""Boosting on a table of counts: exact splits, robust losses, gaps and storage. All rows are made up for these tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from limnos.models import boosting


def test_best_split_equals_trying_every_split():
    draw = np.random.default_rng(1)
    counts = draw.integers(0, 4, (4, 3, 5)).astype(float)
    gradients = draw.normal(size=counts.shape) * counts
    expected = []
    for axis, size in enumerate(counts.shape):
        for place in range(1, size):
            (gl, gr), (nl, nr) = ([part.sum() for part in np.split(v, [place], axis=axis)] for v in (gradients, counts))
            if nl >= 5 and nr >= 5:
                expected.append((gl**2 / nl + gr**2 / nr - (gl + gr) ** 2 / (nl + nr), axis, place))
    gain, axis, place = boosting.best_split(gradients, counts, 5)
    assert (axis, place) == max(expected)[1:] and abs(gain - max(expected)[0]) < 1e-9


def steps(spark, outliers: bool = False):
    """Three levels by x, one by z, and a few rows a thousand times too high where asked for."""
    x, z = (F.col("id") % 30).cast("double"), (F.col("id") % 7).cast("double")
    y = F.when(x < 10, 1.0).when(x < 20, 5.0).otherwise(9.0) + F.when(z > 3, 2.0).otherwise(0.0)
    wrong = (F.col("id") % 50 == 0) if outliers else F.lit(False)
    return spark.range(4200).select("id", x.alias("x"), z.alias("z"), y.alias("true"), F.when(wrong, y * 1000).otherwise(y).alias("y"))


def error(stage, rows) -> float:
    return stage.transform(rows).agg(F.avg(F.abs(F.col("p") - F.col("true")))).first()[0]


@pytest.mark.parametrize("loss", sorted(boosting.LOSSES))
def test_every_loss_finds_the_steps(spark, loss):
    rows = steps(spark)
    fitted = boosting.fit_boosted(rows, ["x", "z"], [0.0, 0.0], "y", "p", rounds=250, rate=0.1, loss=loss)
    assert error(fitted, rows) < 0.15


def test_large_errors_mislead_the_squared_loss_only(spark):
    rows = steps(spark, outliers=True)
    errors = {loss: error(boosting.fit_boosted(rows, ["x", "z"], [0.0, 0.0], "y", "p", rounds=600, rate=0.5, loss=loss), rows) for loss in ("huber", "squared")}
    assert errors["huber"] < errors["squared"] / 5


def test_subsamples_follow_the_binomial_distribution():
    sizes = np.array([1, 2, 7, 32, 33, 500, 100_000])
    samples = boosting.Subsamples(np.repeat(sizes, 20_000), 0.8, seed=5)
    drawn = samples.draw().reshape(len(sizes), -1)
    assert (drawn >= 0).all() and (drawn <= sizes[:, None]).all() and (samples.draw() != drawn.ravel()).any()
    spread = np.sqrt(sizes * 0.8 * 0.2)
    assert (np.abs(drawn.mean(axis=1) - 0.8 * sizes) < 0.05 * spread).all()
    assert (np.abs(drawn.std(axis=1) / spread - 1) < 0.05).all()
    assert (boosting.Subsamples(sizes, 1.0, seed=5).draw() == sizes).all()


def test_gaps_take_medians_and_storage_changes_nothing(spark, scratch):
    fitted = boosting.fit_boosted(steps(spark), ["x", "z"], [25.0, 1.0], "y", "p", rounds=50)
    PipelineModel(stages=[fitted]).write().save(f"{scratch}/model")
    stored = PipelineModel.load(f"{scratch}/model")
    probe = spark.createDataFrame([(i, *v) for i, v in enumerate(itertools.product((None, 25.0, -99.0, 99.0), (None, 1.0)))], "i int, x double, z double")
    got = {(r.x, r.z): r.p for r in stored.transform(probe).collect()}
    assert got == {(r.x, r.z): r.p for r in fitted.transform(probe).collect()} and len(got) == 8
    assert got[None, None] == got[25.0, 1.0] and None not in got.values()
    assert list(stored.stages[0].settings()) == [("feature", "x", 0.0), ("feature", "z", 1.0), ("median", "x", 25.0), ("median", "z", 1.0)]


def test_no_rows_and_constant_columns(spark):
    rows = steps(spark).withColumn("x", F.lit(1.0))
    assert error(boosting.fit_boosted(rows.withColumn("true", F.col("y")), ["x"], [0.0], "y", "p", rounds=5), rows) < 4
    empty = boosting.fit_boosted(rows.limit(0), ["x", "z"], [0.0, 0.0], "y", "p", rounds=5)
    assert {r.p for r in empty.transform(rows.limit(3)).collect()} == {0.0}


def test_scoring_finds_bins_by_search_and_joins_nothing(spark):
    edges = [[1.0, 2.0, 5.0], [0.5]]
    stage = boosting.BinnedRegression(
        features=["x", "z"], medians=[2.0, 0.0], edges=sum(edges, []), bins=[4, 2], values=[float(i) for i in range(8)], outputCol="p"
    )
    nan = float("nan")
    rows = spark.createDataFrame([(x, z) for x in (0.0, 1.0, 1.5, 2.0, 5.0, 5.1, nan, None) for z in (0.5, 0.6)], "x double, z double")
    scored = stage.transform(rows)
    for r in scored.collect():
        x = 2.0 if r.x is None else r.x
        below = [sum(not v <= e for e in ends) for v, ends in zip((x, r.z), edges)]
        assert r.p == 2 * below[0] + below[1]
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    # One comparison for each edge would make code that is too long to be compiled.
    assert "Join" not in plan and plan.count(">") == 0
