"""Dissolved-oxygen imputer: boosted regression trees on pH, temperature and TDS.

Training rows are the DO stack (``limnos.plans.training.build_do_table``).
The saved pipeline fills NULL regressors with the training medians, so a
reading with gaps still gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.models import common
from limnos.models.boosting import fit_boosted
from limnos.operators import profiling as prof
from limnos.operators import sampling
from limnos.session import cut_lineage

REGRESSORS = ["ph", "temperature", "tds"]
TARGET = "do_mg_l"
PREDICTION = "_do_pred"
# Boosting settings: trees, depth, learning rate, row subsample.
DEFAULT_PARAMS = {"rounds": 600, "depth": 3, "rate": 0.05, "subsample": 0.8, "loss": "huber"}


def fit(rows: DataFrame, params: dict | None = None, seed: int = 42) -> PipelineModel:
    """Fit the boosted trees; gaps take the medians of ``rows``."""
    medians = {r["feature"]: r["median"] for r in prof.exact_medians(rows, REGRESSORS).collect()}
    settings = {**DEFAULT_PARAMS, **(params or {})}
    return PipelineModel(stages=[fit_boosted(rows, REGRESSORS, [medians[c] for c in REGRESSORS], TARGET, PREDICTION, seed=seed, **settings)])


def regression_scores(pred: DataFrame) -> dict[str, float]:
    """MAE and R squared (against the scored rows' own mean)."""
    row = pred.agg(
        F.avg(F.abs(F.col(TARGET) - F.col(PREDICTION))).alias("mae"),
        F.sum((F.col(TARGET) - F.col(PREDICTION)) ** 2).alias("ss_res"),
        F.avg(TARGET).alias("mean"),
    ).first()
    ss_tot = pred.agg(F.sum((F.col(TARGET) - F.lit(row["mean"])) ** 2)).first()[0]
    r2 = 1.0 - row["ss_res"] / ss_tot if ss_tot else float("nan")
    return {"mae": float(row["mae"]), "r2": float(r2)}


def train_and_evaluate(
    rows: DataFrame,
    params: dict | None = None,
    seed: int = 42,
    folds: int = 5,
    fitted: PipelineModel | None = None,
    evaluate: bool = True,
):
    """Hold out a seeded 20 %, fit, score, and cross-validate R squared on the training part.

    Returns (model fitted on the training part, metric rows). A model that is
    already ``fitted`` is only evaluated; without ``evaluate`` the number of
    training rows comes in place of metrics.
    """
    spark = rows.sparkSession
    data = common.keyed(rows.select(*REGRESSORS, TARGET, *[c for c in rows.columns if c not in (*REGRESSORS, TARGET)]))
    data = cut_lineage(data.select(*REGRESSORS, TARGET, "_key", F.lit(0).alias("_all")))
    split = sampling.stratified_split(data, "_key", "_all", 0.2, seed).drop("_all")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")

    def fit_train():
        return fitted or fit(train, params, seed)

    if not evaluate:
        return fit_train(), train.count()

    def cv():
        return common.cross_validate(
            train, "_key", None, lambda d: fit(d, params, seed), lambda m, d: regression_scores(m.transform(d))["r2"], folds, seed
        )

    model, cv_scores = common.run_parallel([fit_train, cv], 2)
    held = regression_scores(model.transform(test))
    cv_mean, cv_std = common.mean_std(cv_scores)
    metrics = [
        ("train_rows", train.count(), None),
        ("test_rows", test.count(), None),
        ("mae", held["mae"], None),
        ("r2", held["r2"], None),
        ("cv_r2_mean", cv_mean, None),
        ("cv_r2_std", cv_std, None),
    ]
    return model, common.metric_rows(spark, metrics, with_label=False)


def impute(df: DataFrame, model: PipelineModel, overwrite: bool = False) -> DataFrame:
    """Fill NULL DO with the model's prediction and flag those rows 1.

    With ``overwrite`` every row is predicted and flagged. Existing flags
    stay; a missing flag column starts at 0; a missing DO column is created.
    """
    d = df if TARGET in df.columns else df.withColumn(TARGET, F.lit(None).cast("double"))
    if "do_imputed" not in d.columns:
        d = d.withColumn("do_imputed", F.lit(0))
    scored = model.transform(d)
    fill = F.lit(True) if overwrite else F.col(TARGET).isNull()
    out = scored.withColumn("do_imputed", F.when(fill, F.lit(1)).otherwise(F.col("do_imputed")).cast("int"))
    out = out.withColumn(TARGET, F.when(fill, F.col(PREDICTION)).otherwise(F.col(TARGET)))
    return out.drop(PREDICTION)
