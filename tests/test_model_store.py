"""Stored models: every setting comes back from storage, runs are logged, refits leave the former run usable."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from limnos.constants import CONTAMINATION_TYPES, DISEASE_FEATURES, DISEASE_NAMES, POLLUTION_LEVELS, SENSORS, WQI_PARAMETERS
from limnos.models import classifiers as clf
from limnos.models import common, store
from limnos.models.stages import MemberMean, stored_settings
from limnos.plans.modeling import classify_quality, predict_disease

MEDIANS = {"ph": 7.1, "turbidity": 3.0, "tds": 400.0, "do_mg_l": 7.5, "temperature": 22.0}


def readings(spark, rows: int = 240):
    x = (F.col("id") % 12).cast("double")
    columns = {"ph": 6.0 + x / 5, "turbidity": x, "tds": 200 + 40 * x, "do_mg_l": 9 - x / 3, "temperature": 14 + x}
    return spark.range(rows).select("id", *[v.alias(c) for c, v in columns.items()])


def reloaded(model, folder: str):
    model.write().overwrite().save(folder)
    return PipelineModel.load(folder)


def named(model, setting: str) -> dict[str, float]:
    return {name: value for s, name, value in stored_settings(model) if s == setting}


def test_quality_model_needs_only_its_folder(spark, scratch):
    rows = clf.with_wqi(readings(spark)).withColumn("pollution_level", (F.col("id") % 12 / 4).cast("int"))
    fitted = clf.quality_pipeline(rows, trees=3).fit(clf.with_weights(rows, "pollution_level"))
    model = reloaded(fitted, f"{scratch}/quality")
    assert named(model, "feature") == {c: float(i) for i, c in enumerate([*SENSORS, "wqi"])}
    assert named(model, "class") == {name: float(i) for i, name in enumerate(POLLUTION_LEVELS)}
    ranges = zip(*(named(model, s).values() for s in ("weight", "low", "high")))
    assert dict(zip(SENSORS, ranges)) == WQI_PARAMETERS
    assert all(v > 0 for v in named(model, "scale").values()) and len(named(model, "mean")) == 6
    # Readings without an index get it by the stored ranges.
    out = {r.id: r for r in classify_quality(readings(spark), model).collect()}
    expected = {r.id: r for r in classify_quality(rows, fitted).collect()}
    for i, r in out.items():
        assert (r.wqi, r.status, r.confidence) == (expected[i].wqi, expected[i].status, expected[i].confidence)
        assert r.status == POLLUTION_LEVELS[r.pollution_level] and r.confidence == max(r.prob_safe, r.prob_degrading, r.prob_unsafe)
    assert sum(r.pollution_level == i % 12 // 4 for i, r in out.items()) > 0.9 * len(out)


def disease_rows(spark):
    rows = readings(spark).withColumns(clf.samples.dz.engineered())
    return rows.withColumn("disease_label", (F.col("id") % 12 / 3).cast("int")).withColumn("_key", F.col("id"))


def test_disease_ensemble_averages_its_members_by_the_stored_rule(spark, scratch):
    rows = disease_rows(spark)
    model = reloaded(clf.fit_disease_ensemble(rows, MEDIANS, boosted_params={"maxIter": 2}), f"{scratch}/ensemble")
    assert named(model, "member") == {"forest": 0.5, "boosted": 0.5} and named(model, "median") == MEDIANS
    assert list(named(model, "feature")) == list(DISEASE_FEATURES)
    for r in model.transform(rows).limit(50).collect():
        assert abs(sum(r.boosted_probs) - 1) < 1e-9 and abs(sum(r.probs) - 1) < 1e-9
        assert r.probs == [(f + b) / 2 for f, b in zip(r.forest_probs, r.boosted_probs)]
        assert r.code == r.probs.index(max(r.probs)) and r.name == DISEASE_NAMES[r.code]
    # The rule is read from the model: other weights give other means.
    mean = next(stage for stage in model.stages if isinstance(stage, MemberMean))
    mean.set(mean.weights, [1.0, 0.0])
    assert all(r.probs == r.forest_probs for r in model.transform(rows).limit(20).collect())


def test_gaps_of_a_reading_take_the_stored_medians(spark, scratch):
    rows = disease_rows(spark)
    model = reloaded(clf.disease_pipeline(rows, MEDIANS, trees=5, weighted=False).fit(rows), f"{scratch}/disease")
    columns = "entry_id int, ph double, turbidity double, tds double, do_mg_l double, temperature double"
    probe = spark.createDataFrame([(1, None, None, None, None, None), (2, *MEDIANS.values())], columns)
    gaps, full = predict_disease(probe, model).orderBy("entry_id").collect()
    assert gaps.ph is None and gaps.disease_code == full.disease_code and gaps.probabilities == full.probabilities
    assert set(gaps.probabilities) == set(DISEASE_NAMES) and gaps.actions


def test_contamination_model_stores_medians_and_codes(spark):
    rows = readings(spark).withColumn("type_code", (F.col("id") % 5).cast("int"))
    model = clf.contamination_pipeline(rows, trees=2).fit(rows)
    assert named(model, "class") == {name: float(i) for i, name in enumerate(CONTAMINATION_TYPES)}
    assert set(named(model, "median")) == set(SENSORS)


def test_runs_are_logged_and_a_failed_refit_keeps_the_former_model(spark, scratch):
    path, fits = f"{scratch}/models", []

    def fit(rows: int):
        def run():
            fits.append(rows)
            train = readings(spark, rows).withColumn("type_code", (F.col("id") % 5).cast("int"))
            return clf.contamination_pipeline(train, trees=1).fit(train), rows

        return run

    def fail():
        raise RuntimeError("stopped while fitting")

    first = store.load_or_fit(spark, path, fit(60))
    assert store.load_or_fit(spark, path, fit(70)).run_id == first.run_id and fits == [60]
    with pytest.raises(RuntimeError):
        store.load_or_fit(spark, path, fail, refit=True)
    metrics = lambda value: lambda: (common.metric_rows(spark, [("accuracy", value, None)]), {})
    assert store.load_or_evaluate(spark, first, metrics(0.5)).first().value == 0.5
    second = store.load_or_fit(spark, path, fit(80), refit=True)
    assert second.training_rows == 80 and store.load_or_fit(spark, path, fail).run_id == second.run_id
    assert store.load_or_evaluate(spark, second, metrics(0.7)).first().value == 0.7
    assert store.load_or_evaluate(spark, first, metrics(0.9)).first().value == 0.5
