"""Evaluation tables over prediction frames: confusion, metrics, report, ROC, errors.

All take a frame of (actual, predicted) codes, (label, score) pairs or
(target, forecast) arrays, so they work for fitted models and for rule-made
baselines alike. Every result is a small aggregate; no step orders or
collects the raw predictions in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnos.functions.forecast import first_below

STEP_HOURS = 3


def confusion_matrix(pairs: DataFrame, classes, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts for every (actual, predicted) combination of ``classes``, zeros included."""
    spark = pairs.sparkSession
    counts = pairs.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = F.broadcast(
        spark.createDataFrame([(int(a), int(p)) for a in classes for p in classes], "actual int, predicted int")
    )
    m = grid.join(counts, ["actual", "predicted"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    per_actual = Window.partitionBy("actual")
    total = F.sum("count").over(per_actual)
    return m.select(
        "actual",
        "predicted",
        "count",
        F.when(total > 0, F.lit(100.0) * F.col("count") / total).alias("percent_of_actual"),
    )


def _per_class(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per class code present among actual or predicted: correct, predicted and actual counts."""
    a = pairs.select(F.col(actual).cast("int").alias("a"), F.col(predicted).cast("int").alias("p"))
    long = a.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("code"), F.lit(1).alias("is_actual"), F.lit(0).alias("is_pred"), (F.col("a") == F.col("p")).cast("int").alias("ok")),
                F.struct(F.col("p").alias("code"), F.lit(0).alias("is_actual"), F.lit(1).alias("is_pred"), F.lit(0).alias("ok")),
            )
        ).alias("x")
    ).select("x.*")
    c = long.groupBy("code").agg(
        F.sum("ok").cast("long").alias("correct"),
        F.sum("is_pred").cast("long").alias("n_pred"),
        F.sum("is_actual").cast("long").alias("support"),
    )
    p = F.when(F.col("n_pred") > 0, F.col("correct") / F.col("n_pred")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    c = c.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0, F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return c.withColumn("f1", f1)


def classification_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: pairs, accuracy and support-weighted precision, recall and F1 (0/0 is 0)."""
    per = _per_class(pairs, actual, predicted)
    return per.agg(
        F.sum("support").alias("pairs"),
        (F.sum("correct") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision_w"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall_w"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_w"),
    ).where(F.col("pairs") > 0).select(F.col("pairs").cast("long"), "accuracy", "precision_w", "recall_w", "f1_w")


def classification_report(pairs: DataFrame, labels, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages."""
    per = _per_class(pairs, actual, predicted)
    names = F.element_at(F.array(*[F.lit(n) for n in labels]), F.col("code") + F.lit(1))
    rows = per.select(names.alias("label"), "precision", "recall", "f1", "support")
    macro = per.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.sum("support").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
        F.sum("support").alias("support"),
    )
    extra = macro.unionByName(weighted).where(F.col("support") > 0)
    return rows.unionByName(extra).select("label", "precision", "recall", "f1", F.col("support").cast("long"))


def _descending_cumulative(counts: DataFrame, score: str, cols: list[str], bucket_width: float) -> DataFrame:
    """Running totals of ``cols`` over ``score`` descending, without one global window.

    Distinct scores are grouped into fixed-width score buckets; bucket totals
    (a small table) get their running sum, and each bucket's rows are summed
    within the bucket only.
    """
    b = counts.withColumn("_b", F.floor(F.col(score) / F.lit(bucket_width)).cast("long"))
    totals = b.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    over_buckets = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{c}").over(over_buckets), F.lit(0)).alias(f"_o_{c}") for c in cols])
    within = Window.partitionBy("_b").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = b.select("*", *[F.sum(c).over(within).alias(f"_w_{c}") for c in cols]).join(offsets, "_b")
    return out.select(
        *counts.columns, *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"cum_{c}") for c in cols]
    )


def roc_points(scored: DataFrame, label: str = "label", score: str = "score", bucket_width: float = 0.01) -> DataFrame:
    """Per distinct score: its positives and negatives and the running totals at or above it."""
    counts = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((F.lit(1) - F.col(label).cast("long"))).alias("neg"),
    )
    cum = _descending_cumulative(counts, "threshold", ["pos", "neg"], bucket_width)
    # Totals from the per-score counts (one row per distinct score), not a second scan.
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where((F.col("P") > 0) & (F.col("N") > 0))
    return cum.crossJoin(F.broadcast(totals))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", bucket_width: float = 0.01) -> DataFrame:
    """One point per distinct score s: fpr and tpr of 'score >= s'. Collinear points are kept."""
    pts = roc_points(scored, label, score, bucket_width)
    return pts.select(
        F.col("threshold").cast("double"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", bucket_width: float = 0.01) -> DataFrame:
    """Trapezoid area under the ROC curve, from (0, 0) through every distinct score.

    Each point's trapezoid needs only its own counts and running totals:
    (neg_s / N) x (2 cum_pos_s - pos_s) / (2 P).
    """
    pts = roc_points(scored, label, score, bucket_width)
    area = (F.col("neg") / F.col("N")) * (F.lit(2.0) * F.col("cum_pos") - F.col("pos")) / (F.lit(2.0) * F.col("P"))
    return pts.agg(F.sum(area).alias("auc"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select("auc")


def mean_abs_error(target, forecast):
    """Mean over steps of |target - forecast| for two equal-length arrays."""
    diffs = F.zip_with(F.col(target), F.col(forecast), lambda t, f: F.abs(t - f))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x) / F.size(diffs)


def forecast_error(seqs: DataFrame, target: str = "target", forecast: str = "forecast", split: str = "split") -> DataFrame:
    """Per split: sequences and MAE over all sequences and steps."""
    return seqs.groupBy(split).agg(
        F.count(F.lit(1)).alias("sequences"), F.avg(mean_abs_error(target, forecast)).alias("mae")
    )


def crossing_error(seqs: DataFrame, threshold: float = 50.0, target: str = "target", forecast: str = "forecast") -> DataFrame:
    """How well a forecast times the first fall below ``threshold``, over true crossings.

    A missed crossing counts in ``missed`` instead of giving an infinite
    error; hour errors are over detected crossings only.
    """
    t = first_below(target, threshold)
    p = first_below(forecast, threshold)
    cases = seqs.select(t.alias("ti"), p.alias("pi")).where(F.col("ti").isNotNull())
    det = F.col("pi").isNotNull()
    return cases.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(det, 1)).alias("detected"),
        F.avg(F.when(det, F.abs(F.col("ti") - F.col("pi")) * STEP_HOURS)).cast("double").alias("mae_hours"),
        F.avg(F.when(det, F.col("ti") * STEP_HOURS)).cast("double").alias("mean_true_hours"),
        F.avg(F.when(det, F.col("pi") * STEP_HOURS)).cast("double").alias("mean_pred_hours"),
    ).select(
        "cases",
        "detected",
        (F.col("cases") - F.col("detected")).alias("missed"),
        "mae_hours",
        "mean_true_hours",
        "mean_pred_hours",
    )
