"""Pollution-level, contamination-source and disease-risk classifiers (random forests),
the disease ensemble with boosted trees, and the disease grid search.

Every job splits first and fits medians, scalers, weights and oversampling on
training rows only, then evaluates on the held-out rows.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.constants import CONTAMINATION_TYPES, DISEASE_BASELINE_ACCURACY, DISEASE_FEATURES, DISEASE_NAMES, POLLUTION_LEVELS, SENSORS, WQI_PARAMETERS
from limnos.functions.wqi import wqi
from limnos.models import common
from limnos.models.forest import RandomForestModel, features_per_split
from limnos.models.stages import ClassNames, DiseaseInputs, MemberMean, ModelInputs, WaterQualityIndex, fitted_stages
from limnos.operators import evaluation as ev
from limnos.operators import profiling as prof
from limnos.operators import sampling
from limnos.plans import samples
from limnos.plans import training as sets
from limnos.session import cut_lineage

QUALITY_FEATURES = [*SENSORS, "wqi"]


def with_weights(rows: DataFrame, label: str, boost: dict | None = None, out: str = "_w") -> DataFrame:
    """Add the balanced class weight of each training row (a training-time column only)."""
    w = sampling.class_weights(rows, label, boost).select(label, F.col("weight").alias(out))
    return rows.join(F.broadcast(w), label, "left").withColumn(out, F.coalesce(F.col(out), F.lit(1.0)))


def evaluation_tables(pred: DataFrame, label: str, names: list[str]) -> dict[str, DataFrame]:
    pairs = common.classification_rows(pred, label)
    return {
        "confusion": ev.confusion_matrix(pairs, list(range(len(names)))),
        "report": ev.classification_report(pairs, names),
    }


def gap_label(gap: float, bands: list[tuple[float, str]], last: str) -> str:
    for bound, name in bands:
        if gap < bound:
            return name
    return last


def standardised(stats: dict[str, tuple[float, float]], features: list[str], suffix: str | None = None) -> ModelInputs:
    means, scales = ([stats[c][i] for c in features] for i in (0, 1))
    return ModelInputs(features=features, means=means, scales=scales, suffix=suffix)


# ------------------------------------------------------------- quality


def quality_pipeline(train: DataFrame, seed: int = 42, trees: int = 150, depth: int = 15, min_leaf: int = 4) -> Pipeline:
    stats = common.standard_stats(train, QUALITY_FEATURES)
    weights, lows, highs = (list(v) for v in zip(*(WQI_PARAMETERS[c] for c in SENSORS)))
    stages = [
        WaterQualityIndex(sensors=list(SENSORS), weights=weights, lows=lows, highs=highs),
        standardised(stats, QUALITY_FEATURES),
        common.forest("pollution_level", trees, depth, min_leaf, seed, weight="_w"),
        ClassNames(names=list(POLLUTION_LEVELS)),
    ]
    return Pipeline(stages=stages)


def fit_quality(rows: DataFrame, seed: int = 42) -> PipelineModel:
    """Scale on ``rows``, weight classes (Degrading x 1.5) and fit the forest."""
    return quality_pipeline(rows, seed).fit(with_weights(rows, "pollution_level", {1: 1.5}))


def with_wqi(df: DataFrame) -> DataFrame:
    return df.withColumn("wqi", wqi())


def quality_split(spark, data_dir: str, seed: int = 42):
    """Training table (from training samples only) and held-out test rows."""
    q = samples.quality_samples(spark, data_dir)
    split = sampling.stratified_split(q, "sample_id", "pollution_level", 0.2, seed).select("sample_id", "split")
    labelled = sets.labelled_quality(spark, data_dir).join(split, "sample_id")
    donor = samples.donor_ingest(spark, data_dir)
    train = sets.build_quality_table(labelled.where(F.col("split") == "train").drop("split"), donor, seed)
    test = sets.with_drawn_tds(labelled.where(F.col("split") == "test").drop("split"), donor, "sample_id", seed)
    # Training rows feed many fits: cut their lineage once in the shared checkpoint folder.
    return cut_lineage(with_wqi(train)), cut_lineage(with_wqi(test))


def train_quality(spark, data_dir: str, seed: int = 42, fitted=None, evaluate: bool = True):
    """Fit and evaluate the pollution-level forest. Returns (model, metrics, tables).

    A model that is already ``fitted`` is only evaluated; without ``evaluate`` the number of
    training rows comes in place of metrics.
    """
    train, test = quality_split(spark, data_dir, seed)
    keyed_train = cut_lineage(common.keyed(train))

    def fit_all():
        return fitted or fit_quality(train, seed)

    if not evaluate:
        return fit_all(), train.count(), {}

    def cv():
        return common.cross_validate(
            keyed_train, "_key", "pollution_level",
            lambda d: fit_quality(d, seed),
            lambda m, d: common.accuracy(m.transform(d), "pollution_level"),
        )

    model, cv_scores = common.run_parallel([fit_all, cv], 2)
    pred = model.transform(test)
    m = common.weighted_metrics(pred, "pollution_level")
    train_acc = common.accuracy(model.transform(train), "pollution_level")
    gap = train_acc - m["accuracy"]
    cv_mean, cv_std = common.mean_std(cv_scores)
    metrics = [
        ("train_rows", train.count(), None),
        ("test_rows", test.count(), None),
        ("accuracy", m["accuracy"], None),
        ("precision_w", m["precision_w"], None),
        ("recall_w", m["recall_w"], None),
        ("f1_w", m["f1_w"], None),
        ("train_accuracy", train_acc, None),
        ("gap", gap, gap_label(gap, [(0.05, "good"), (0.10, "acceptable")], "warning")),
        ("cv_accuracy_mean", cv_mean, None),
        ("cv_accuracy_std", cv_std, None),
    ]
    tables = evaluation_tables(pred, "pollution_level", list(POLLUTION_LEVELS))
    tables["importances"] = _importance_table(spark, fitted_stages(model)[0], QUALITY_FEATURES)
    return model, common.metric_rows(spark, metrics), tables


def _importance_table(spark, forest_model, names: list[str], k: int = 10) -> DataFrame:
    ranked = common.importances(forest_model, names)[:k]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)], "rank int, feature string, importance double")


# -------------------------------------------------------- contamination

CONTAMINATION_SENSORS = list(SENSORS)


def contamination_pipeline(train: DataFrame, seed: int = 42, trees: int = 100, depth: int = 15, min_leaf: int = 5, key: str | None = None) -> Pipeline:
    med = {r["feature"]: r["median"] for r in prof.exact_medians(train, CONTAMINATION_SENSORS).collect()}
    stages = [
        ModelInputs(features=CONTAMINATION_SENSORS, medians=[med[c] for c in CONTAMINATION_SENSORS]),
        common.forest("type_code", trees, depth, min_leaf, seed, key=key),
        ClassNames(names=list(CONTAMINATION_TYPES)),
    ]
    return Pipeline(stages=stages)


def type_code(col: str = "contamination_type"):
    arr = F.array(*[F.lit(t) for t in CONTAMINATION_TYPES])
    return (F.array_position(arr, F.col(col)) - 1).cast("int")


def train_contamination(spark, data_dir: str, seed: int = 42, n: int = 5000, fitted=None, evaluate: bool = True):
    """Fit and evaluate the contamination forest; ``fitted`` and ``evaluate`` as in `train_quality`."""
    rows = sets.contamination_training_set(spark, data_dir, n).withColumn("type_code", type_code())
    split = cut_lineage(sampling.stratified_split(rows, "ts", "type_code", 0.2, seed))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")

    def fit_all():
        return fitted or contamination_pipeline(train, seed, key="ts").fit(train)

    if not evaluate:
        return fit_all(), train.count(), {}

    def cv():
        return common.cross_validate(
            train, "ts", "type_code",
            lambda d: contamination_pipeline(d, seed).fit(d),
            lambda m, d: common.accuracy(m.transform(d), "type_code"),
        )

    model, cv_scores = common.run_parallel([fit_all, cv], 2)
    oob_acc = common.oob_accuracy(train, "ts", "type_code", model)
    pred = model.transform(test)
    m = common.weighted_metrics(pred, "type_code")
    cv_mean, cv_std = common.mean_std(cv_scores)
    metrics = [
        ("train_rows", train.count(), None),
        ("test_rows", test.count(), None),
        ("accuracy", m["accuracy"], None),
        ("precision_w", m["precision_w"], None),
        ("recall_w", m["recall_w"], None),
        ("f1_w", m["f1_w"], None),
        ("cv_accuracy_mean", cv_mean, None),
        ("cv_accuracy_std", cv_std, None),
        ("oob_accuracy", oob_acc, None),
        ("oob_gap", oob_acc - m["accuracy"], None),
    ]
    tables = evaluation_tables(pred, "type_code", list(CONTAMINATION_TYPES))
    tables["importances"] = _importance_table(spark, fitted_stages(model)[0], CONTAMINATION_SENSORS)
    tables["roc"] = _one_vs_rest_roc(pred, "type_code", list(CONTAMINATION_TYPES))
    return model, common.metric_rows(spark, metrics, with_label=False), tables


def _one_vs_rest_roc(pred: DataFrame, label: str, names: list[str]) -> DataFrame:
    """One-vs-rest ROC points per class, with each class's area."""
    out = None
    for i, n in enumerate(names):
        scored = pred.select((F.col(label) == i).cast("int").alias("label"), F.col("probs")[i].alias("score"))
        curve = ev.roc_curve(scored, bucket_width=0.001).withColumn("class_name", F.lit(n))
        auc = ev.roc_auc(scored, bucket_width=0.001).withColumn("class_name", F.lit(n))
        part = curve.join(auc, "class_name", "left")
        out = part if out is None else out.unionByName(part)
    return out


# -------------------------------------------------------------- disease

DISEASE_COLS = list(DISEASE_FEATURES)


def sensor_medians(medians: DataFrame) -> dict[str, float]:
    """What stands for a sensor without a value, from the medians of the reports' measurements."""
    m = {r["feature"]: float(r["median"]) for r in medians.collect()}
    tds = min(max(m["contaminant_ppm"] * 100.0 + 150.0, 50.0), 2000.0)
    return {"ph": m["ph"], "turbidity": m["turbidity_ntu"], "tds": tds, "do_mg_l": m["do_mg_l"], "temperature": m["temperature_c"]}


def disease_inputs(train: DataFrame, medians: dict[str, float]) -> list:
    """Stages from sensor columns to the standardised inputs of the disease models."""
    stats = common.standard_stats(train, DISEASE_COLS)
    filled = DiseaseInputs(sensors=list(medians), medians=list(medians.values()))
    return [filled, standardised(stats, DISEASE_COLS, "_in")]


def disease_pipeline(
    train: DataFrame,
    medians: dict[str, float],
    seed: int = 42,
    trees: int = 150,
    depth: int = 10,
    min_leaf: int = 6,
    weighted: bool = True,
    subset: str = "sqrt",
    key: str | None = None,
) -> Pipeline:
    forest = common.forest("disease_label", trees, depth, min_leaf, seed, weight="_w" if weighted else None, subset=subset, key=key)
    return Pipeline(stages=[*disease_inputs(train, medians), forest, ClassNames(names=list(DISEASE_NAMES))])


def fit_disease(rows: DataFrame, medians: dict[str, float], seed: int = 42) -> PipelineModel:
    """Scale on ``rows``, weight classes n / (k n_c) and fit the forest."""
    return disease_pipeline(rows, medians, seed, key="_key").fit(with_weights(rows, "disease_label"))


def disease_split(spark, data_dir: str, seed: int = 42):
    """SMOTE-augmented training table from training reports only, and test rows."""
    d = samples.disease_reports(spark, data_dir).withColumn(
        "_label", samples.dz.outbreak_label("diarrheal_cases_per_100k", "cholera_cases_per_100k", "typhoid_cases_per_100k")
    )
    split = cut_lineage(sampling.stratified_split(d, "record_id", "_label", 0.3, seed).drop("_label"))
    train_reports = split.where(F.col("split") == "train").drop("split")
    test_reports = split.where(F.col("split") == "test").drop("split")
    med = cut_lineage(samples.disease_medians(train_reports))
    train = sets.build_disease_table(train_reports, med, seed=seed)
    test = samples.disease_rows(test_reports, med)
    # Training rows feed many fits: cut their lineage once in the shared checkpoint folder.
    return cut_lineage(common.keyed(train)), cut_lineage(test), sensor_medians(med)


def train_disease(spark, data_dir: str, seed: int = 42, fitted=None, evaluate: bool = True):
    """Fit and evaluate the outbreak-risk forest; ``fitted`` and ``evaluate`` as in `train_quality`."""
    train, test, med = disease_split(spark, data_dir, seed)

    def fit_all():
        return fitted or fit_disease(train, med, seed)

    if not evaluate:
        return fit_all(), train.count(), {}

    def cv():
        return common.cross_validate(
            train, "_key", "disease_label",
            lambda d: fit_disease(d, med, seed),
            lambda m, d: common.accuracy(m.transform(d), "disease_label"),
        )

    model, cv_scores = common.run_parallel([fit_all, cv], 2)
    oob_acc = common.oob_accuracy(train, "_key", "disease_label", model)
    pred = model.transform(test).persist()
    m = common.weighted_metrics(pred, "disease_label")
    train_acc = common.accuracy(model.transform(train), "disease_label")
    gap = train_acc - m["accuracy"]
    cv_mean, cv_std = common.mean_std(cv_scores)
    metrics = [
        ("train_rows", train.count(), None),
        ("test_rows", test.count(), None),
        ("accuracy", m["accuracy"], None),
        ("precision_w", m["precision_w"], None),
        ("recall_w", m["recall_w"], None),
        ("f1_w", m["f1_w"], None),
        ("train_accuracy", train_acc, None),
        ("gap", gap, gap_label(gap, [(0.05, "excellent"), (0.10, "good"), (0.15, "moderate")], "high")),
        ("lift", 100.0 * (m["accuracy"] - DISEASE_BASELINE_ACCURACY) / DISEASE_BASELINE_ACCURACY, None),
        ("oob_accuracy", oob_acc, None),
        ("cv_accuracy_mean", cv_mean, None),
        ("cv_accuracy_std", cv_std, None),
    ]
    tables = evaluation_tables(pred, "disease_label", list(DISEASE_NAMES))
    tables["importances"] = _importance_table(spark, fitted_stages(model)[0], DISEASE_COLS)
    return model, common.metric_rows(spark, metrics), tables


# Boosted member of the ensemble: stages, depth, learning rate, row subsample.
BOOSTED = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8, "checkpointInterval": 50}


def fit_disease_ensemble(train: DataFrame, medians: dict[str, float], seed: int = 42, boosted_params: dict | None = None) -> PipelineModel:
    """A forest and one boosted model for each class against the rest, averaged with equal weight, as one model."""
    prep = disease_inputs(train, medians)
    ready = Pipeline(stages=prep).fit(train).transform(with_weights(train, "disease_label")).select("_key", "_w", "disease_label", "features")
    # Each boosting round shuffles its counts once for every partition, so there are no more of these than cores.
    ready = cut_lineage(ready.coalesce(train.sparkSession.sparkContext.defaultParallelism))
    forest = common.forest("disease_label", 150, 10, 6, seed, weight="_w", key="_key", output="_p")
    classes = range(len(DISEASE_NAMES))

    def boosted(c: int):
        gbt = GBTClassifier(labelCol="_is", predictionCol=f"_class{c}", seed=seed, **{**BOOSTED, **(boosted_params or {})})
        gbt = gbt.setProbabilityCol(f"_p{c}").setRawPredictionCol(f"_raw{c}")
        return lambda: gbt.fit(ready.withColumn("_is", (F.col("disease_label") == c).cast("double")))

    members = common.run_parallel([lambda: forest.fit(ready), *[boosted(c) for c in classes]])
    mean = MemberMean(members=["forest", "boosted"], weights=[0.5, 0.5], forest="_p", boosted=[f"_p{c}" for c in classes])
    return PipelineModel(stages=[*prep, *members, mean, ClassNames(names=list(DISEASE_NAMES), probabilities="mean_probs")])


def train_disease_ensemble(spark, data_dir: str, seed: int = 42, boosted_params: dict | None = None, fitted=None, evaluate: bool = True):
    """Fit the ensemble and compare it with both members; ``fitted`` and ``evaluate`` as in `train_quality`."""
    train, test, med = disease_split(spark, data_dir, seed)
    model = fitted or fit_disease_ensemble(train, med, seed, boosted_params)
    if not evaluate:
        return model, train.count(), {}
    pred = model.transform(test).persist()
    m = common.weighted_metrics(pred, "disease_label")
    alone = {
        member: common.accuracy(common.decode(pred, list(DISEASE_NAMES), f"{member}_probs"), "disease_label")
        for member in ("forest", "boosted")
    }
    pred.unpersist()
    metrics = [
        ("accuracy", m["accuracy"], None),
        ("precision_w", m["precision_w"], None),
        ("recall_w", m["recall_w"], None),
        ("f1_w", m["f1_w"], None),
        ("forest_accuracy", alone["forest"], None),
        ("boosted_accuracy", alone["boosted"], None),
    ]
    forest, *boosted = fitted_stages(model)
    imp = _ensemble_importances(spark, forest, boosted)
    return model, common.metric_rows(spark, metrics, with_label=False), {"importances": imp}


def _ensemble_importances(spark, forest_model, boosted, k: int = 10) -> DataFrame:
    """Mean of the members' normalised importances (the boosted member is itself a mean over classes)."""
    def norm(v):
        s = sum(v)
        return [x / s for x in v] if s > 0 else v

    f = norm(forest_model.featureImportances.toArray().tolist())
    b_all = [norm(m.featureImportances.toArray().tolist()) for m in boosted]
    b = [sum(col) / len(b_all) for col in zip(*b_all)]
    mean = [(x + y) / 2.0 for x, y in zip(f, b)]
    ranked = sorted(zip(DISEASE_COLS, mean), key=lambda t: -t[1])[:k]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)], "rank int, feature string, importance double")


# Grid of forest settings: trees, depth, min split (not settable in MLlib), min leaf, features per split.
GRID = {
    "num_trees": [100, 150, 200],
    "max_depth": [8, 10, 12],
    "min_split": [None],
    "min_leaf": [4, 6, 8],
    "max_features": ["sqrt", "log2"],
}


def forest_accuracies(
    train: DataFrame, test: DataFrame, sizes: list[int], depth: int, min_leaf: int, subset: str, seed: int, deeper: RandomForestModel | None = None
) -> dict[int, float]:
    """Accuracy on ``test`` of forests of several ``sizes``, where each forest extends the next smaller one.

    A ``deeper`` forest with otherwise the same settings saves the fit.
    """
    model = deeper or common.forest("disease_label", sizes[-1], depth, min_leaf, seed, subset=subset).fit(train)
    scored = test.select("disease_label", model.probabilities(sizes, depth=depth).alias("_p"))
    classes = F.size("_p") / len(sizes)
    shares = [F.slice("_p", (classes * i + 1).cast("int"), classes.cast("int")) for i in range(len(sizes))]
    hits = [F.array_position(p, F.array_max(p)) - 1 == F.col("disease_label") for p in shares]
    return dict(zip(sizes, scored.agg(*[F.avg(h.cast("double")) for h in hits]).first()))


def tune_disease(spark, data_dir: str, seed: int = 42, grid: dict | None = None, folds: int = 5):
    """Five-fold accuracy for every grid point (unweighted); the best point refitted on all rows.

    Points that differ only in the number or depth of trees share trees, and
    strategies that look at equally many features share forests.
    """
    g = grid or GRID
    train, _, med = disease_split(spark, data_dir, seed)
    folded = cut_lineage(sampling.assign_folds(train, "_key", folds, "disease_label", seed))
    points = list(itertools.product(g["num_trees"], g["max_depth"], g["min_split"], g["min_leaf"], g["max_features"]))
    sizes = sorted(set(g["num_trees"]))
    width = {strategy: features_per_split(strategy, len(DISEASE_COLS)) for strategy in g["max_features"]}

    def prepared(i: int):
        rows = folded.where(F.col("fold") != i)
        prep = Pipeline(stages=disease_inputs(rows, med)).fit(rows)
        return cut_lineage(prep.transform(folded).select("features", "disease_label", "fold"))

    data = common.run_parallel([lambda i=i: prepared(i) for i in range(folds)])
    forests = list(itertools.product(g["min_leaf"], sorted(set(width.values())), range(folds)))

    def task(leaf: int, features: int, i: int):
        def run() -> dict[int, dict[int, float]]:
            fit_rows, held = data[i].where(F.col("fold") != i), data[i].where(F.col("fold") == i)
            deepest = common.forest("disease_label", sizes[-1], max(g["max_depth"]), leaf, seed, subset=str(features)).fit(fit_rows)
            return {d: forest_accuracies(fit_rows, held, sizes, d, leaf, str(features), seed, deepest) for d in g["max_depth"]}

        return run

    scores = dict(zip(forests, common.run_parallel([task(*f) for f in forests])))
    rows = []
    for p in points:
        trees, depth, _, leaf, strategy = p
        rows.append((p, *common.mean_std([scores[leaf, width[strategy], i][depth][trees] for i in range(folds)])))
    best = max(range(len(rows)), key=lambda j: (rows[j][1], -j))
    trees, depth, _, leaf, feats = rows[best][0]
    best_model = disease_pipeline(train, med, seed, trees, depth, leaf, weighted=False, subset=feats).fit(train)
    table = spark.createDataFrame(
        [(p[0], p[1], p[2], p[3], p[4], m, s, j == best) for j, (p, m, s) in enumerate(rows)],
        "num_trees int, max_depth int, min_split int, min_leaf int, max_features string, mean_accuracy double, std_accuracy double, is_best boolean",
    )
    return best_model, table
