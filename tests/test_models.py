"""Model laws on small settings: imputation, persistence, quality floors, probabilities."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from limnos.constants import DISEASE_NAMES
from limnos.models import classifiers as clf
from limnos.models import common, imputer
from limnos.plans import training as sets
from limnos.sources.tables import read_table


def test_imputer_fills_flags_and_reloads(spark, small_dir, scratch):
    rows = sets.do_training_set(spark, small_dir)
    model = imputer.fit(rows, {"rounds": 5})
    probe = spark.createDataFrame(
        [(7.0, 20.0, 300.0, None, 0), (7.0, 20.0, 300.0, None, 0), (None, None, None, None, 0), (7.5, 18.0, 200.0, 9.1, 0)],
        "ph double, temperature double, tds double, do_mg_l double, do_imputed int",
    )
    out = imputer.impute(probe, model).collect()
    assert all(r.do_mg_l is not None for r in out)
    assert [r.do_imputed for r in out] == [1, 1, 1, 0]
    assert out[0].do_mg_l == out[1].do_mg_l and out[3].do_mg_l == 9.1
    model.write().overwrite().save(f"{scratch}/imputer")
    again = imputer.impute(probe, PipelineModel.load(f"{scratch}/imputer")).collect()
    assert [r.do_mg_l for r in again] == [r.do_mg_l for r in out]
    every = imputer.impute(probe, model, overwrite=True).collect()
    assert [r.do_imputed for r in every] == [1, 1, 1, 1]


def test_contamination_forest_beats_majority_and_probabilities_sum_to_one(spark, small_dir):
    rows = sets.contamination_training_set(spark, small_dir, n=1500).withColumn("type_code", clf.type_code())
    train = rows.where(F.dayofmonth("ts") % 5 != 0)
    test = rows.where(F.dayofmonth("ts") % 5 == 0)
    model = clf.contamination_pipeline(train, trees=20).fit(train)
    pred = model.transform(test)
    acc = common.accuracy(pred, "type_code")
    majority = test.groupBy("type_code").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    sums = pred.select(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_quality_table_laws(spark, small_dir):
    t = sets.quality_training_set(spark, small_dir).collect()
    levels = {r.pollution_level for r in t}
    src = {r.pollution_level for r in read_table(spark, small_dir, "quality_samples").collect()}
    assert levels == src
    for lvl in levels:
        assert sum(1 for r in t if r.pollution_level == lvl) == 350
    assert all(5.5 <= r.ph <= 9 and 0.5 <= r.turbidity <= 20 and 2 <= r.do_mg_l <= 14 and 15 <= r.temperature <= 35 and 100 <= r.tds <= 1500 for r in t)


def test_contamination_table_counts(spark, small_dir):
    t = sets.contamination_training_set(spark, small_dir, n=1000)
    counts = {r.contamination_type: r["count"] for r in t.groupBy("contamination_type").count().collect()}
    shares = {r.contamination_type: r.share for r in read_table(spark, small_dir, "contamination_profiles").collect()}
    assert counts == {k: int(v * 1000) for k, v in shares.items()}
    assert t.select("ts").distinct().count() == t.count()


def test_disease_table_tops_up_classes(spark, small_dir):
    t = sets.disease_training_set(spark, small_dir)
    per = {r.disease_label: (r.n, r.synth) for r in t.groupBy("disease_label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("synthetic").cast("int")).alias("synth")).collect()}
    for c, (n, synth) in per.items():
        if c in (0, 1, 3):
            assert n >= 1200 and (n == 1200 or synth == 0)
        else:
            assert synth == 0


def test_forests_of_several_sizes_share_their_trees(spark):
    x, y = (F.col("id") % 20).cast("double"), (F.col("id") % 7).cast("double")
    noisy = F.when(F.col("id") % 11 == 0, 3).otherwise((x / 5).cast("int"))
    rows = spark.range(600).select(array_to_vector(F.array(x, y)).alias("features"), noisy.alias("disease_label")).coalesce(1).persist()
    scores = clf.forest_accuracies(rows, rows, [3, 8], 4, 1, "2", 5)
    small = common.forest("disease_label", 3, 4, 1, 5, subset="2").fit(rows).transform(rows)
    assert scores[3] == common.accuracy(common.decode(small, list(DISEASE_NAMES)), "disease_label")
    assert set(scores) == {3, 8} and scores[8] > 0.9
    assert [clf.features_per_split(s, 10) for s in ("sqrt", "log2")] == [4, 4]
