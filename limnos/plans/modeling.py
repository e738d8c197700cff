"""Model jobs: training and evaluation of each model, scoring with saved models,
the per-reading assessment and everything derived from it (alerts, messages,
packets, risk states).

Trained models are saved per data folder under the checkpoint folder; a job
that needs a model loads it, training and saving it first when absent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.constants import DISEASE_NAMES, SENSORS, UNSAFE_WQI
from limnos.functions import advice
from limnos.functions import disease as dz
from limnos.functions.forecast import time_to_unsafe, timeline, trend
from limnos.functions.wqi import band, wqi
from limnos.models import classifiers as clf
from limnos.models import common
from limnos.models import forecaster as fc
from limnos.models import imputer, store
from limnos.models.stages import stored_settings
from limnos.operators import timeseries as tsops
from limnos.plans import feeds, history
from limnos.plans import training as sets
from limnos.session import cut_lineage, join_dimension, path_exists, work_path
from limnos.sources.publish import deliver, http_sender

# ----------------------------------------------------------------- storage


def _fitted(spark: SparkSession, data_dir: str, name: str, train_fn, refit: bool = False) -> store.StoredModel:
    """The stored model ``name``, fitted and saved first when absent; never evaluated here."""
    path = store.model_dir(spark, data_dir, name)
    return store.load_or_fit(spark, path, lambda: train_fn(spark, data_dir, evaluate=False)[:2], refit)


def _metrics(spark: SparkSession, data_dir: str, name: str, train_fn) -> DataFrame:
    """The metrics of the stored model ``name``, which is saved before it is evaluated."""
    stored = _fitted(spark, data_dir, name, train_fn)
    return store.load_or_evaluate(spark, stored, lambda: train_fn(spark, data_dir, fitted=stored.model)[1:])


# -------------------------------------------------------------- DO imputer


def _train_do_imputer(spark: SparkSession, data_dir: str, **options):
    return *imputer.train_and_evaluate(sets.do_training_set(spark, data_dir), **options), {}


def do_imputer(spark: SparkSession, data_dir: str) -> PipelineModel:
    return _fitted(spark, data_dir, "do_imputer", _train_do_imputer).model


def do_imputer_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the DO imputer; its held-out and cross-validated scores."""
    return _metrics(spark, data_dir, "do_imputer", _train_do_imputer)


def do_gap_imputation(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """Logger lines with missing DO predicted by the imputer and flagged."""
    model = do_imputer(spark, data_dir)
    lines = history.logger_lines(spark, data_dir)
    return imputer.impute(lines, model, overwrite).select(*lines.columns)


# ----------------------------------------------------------------- quality


def quality_model(spark: SparkSession, data_dir: str):
    return _fitted(spark, data_dir, "quality", clf.train_quality).model


def quality_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the pollution-level classifier; its evaluation metrics."""
    return _metrics(spark, data_dir, "quality", clf.train_quality)


def classify_quality(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add WQI (if absent), pollution level, status, confidence and the three probabilities."""
    return model.transform(df).select(
        *df.columns,
        *([] if "wqi" in df.columns else ["wqi"]),
        F.col("code").alias("pollution_level"),
        F.col("name").alias("status"),
        "confidence",
        F.col("probs")[0].alias("prob_safe"),
        F.col("probs")[1].alias("prob_degrading"),
        F.col("probs")[2].alias("prob_unsafe"),
    )


def quality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three-hour period classified by the pollution-level model."""
    model = quality_model(spark, data_dir)
    s = history.series(spark, data_dir)
    out = classify_quality(s, model)
    return out.select(
        "station_id", "bucket_start", "wqi", "band", "pollution_level", "status", "confidence",
        "prob_safe", "prob_degrading", "prob_unsafe",
    )


def series_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hourly series with model-imputed DO (imputed before gaps are filled) and model labels."""
    do_model = do_imputer(spark, data_dir)
    q_model = quality_model(spark, data_dir)
    readings = history.logger_readings(spark, data_dir)
    imputed = imputer.impute(readings, do_model).select(*readings.columns)
    s = history.prepare_series(imputed, sizing=history.raw_sizing(spark, data_dir))
    return classify_quality(s, q_model)


# ----------------------------------------------------------- contamination


def contamination_model(spark: SparkSession, data_dir: str):
    return _fitted(spark, data_dir, "contamination", clf.train_contamination).model


def contamination_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the contamination-source classifier; its evaluation metrics."""
    return _metrics(spark, data_dir, "contamination", clf.train_contamination)


def classify_contamination(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add type, confidence, probabilities, severity, description and action (DO must be filled first)."""
    spark = df.sparkSession
    out = model.transform(df).select(
        *df.columns,
        F.col("name").alias("contamination_type"),
        "confidence",
        F.col("prob_map").alias("probabilities"),
    )
    dim = advice.contamination_advice(spark)
    out = join_dimension(out, dim, "contamination_type", "left")
    unknown = zip(("severity", "description", "action"), advice.UNKNOWN_CONTAMINATION)
    return out.withColumns({c: F.coalesce(c, F.lit(text)) for c, text in unknown})


def imputed_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings with DO filled once by the imputer."""
    do_model = do_imputer(spark, data_dir)
    r = feeds.live_readings(spark, data_dir)
    return imputer.impute(r, do_model).select(*r.columns)


def contamination_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely contamination source of every live reading."""
    model = contamination_model(spark, data_dir)
    scored = classify_contamination(imputed_live_readings(spark, data_dir), model)
    return scored.select(
        "station_id", "entry_id", "contamination_type", "confidence", "probabilities", "severity", "description", "do_imputed"
    )


# ----------------------------------------------------------------- disease


def disease_model(spark: SparkSession, data_dir: str):
    return _fitted(spark, data_dir, "disease", clf.train_disease).model


def disease_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the outbreak-risk forest; its evaluation metrics."""
    return _metrics(spark, data_dir, "disease", clf.train_disease)


def predict_disease(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Disease, code, confidence, probabilities, severity, warning and actions per reading.

    The ten inputs come from the reading's own sensors (its own TDS); gaps
    take the training medians stored with the model.
    """
    spark = df.sparkSession
    pred = model.transform(df)
    out = pred.select(
        *df.columns,
        F.col("code").alias("disease_code"),
        F.col("name").alias("predicted_disease"),
        "confidence",
        F.col("prob_map").alias("probabilities"),
        F.col("probs").alias("_probs"),
    )
    dim = advice.disease_advice(spark)
    out = join_dimension(out, dim, "disease_code", "left")
    unk = advice.UNKNOWN_DISEASE
    return out.withColumn("severity", F.coalesce("severity", F.lit(unk[0]))).withColumn(
        "health_warning", F.coalesce("health_warning", F.lit(unk[1]))
    ).withColumn("actions", F.coalesce("actions", F.array(*[F.lit(a) for a in unk[2]])))


def disease_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both are fitted side by side when absent; the readings then load the saved imputer.
    model, _ = common.run_parallel([lambda: disease_model(spark, data_dir), lambda: do_imputer(spark, data_dir)])
    return predict_disease(imputed_live_readings(spark, data_dir), model)


def disease_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely waterborne disease of every live reading, with advice."""
    return disease_scored(spark, data_dir).select(
        "station_id", "entry_id", "do_mg_l", "do_imputed", "disease_code", "predicted_disease", "confidence",
        "probabilities", "severity", "health_warning", "actions",
    )


def disease_class_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four disease classes of every scored reading, most probable first."""
    return rank_diseases(disease_scored(spark, data_dir))


def ranked_probabilities() -> Column:
    """Codes and probabilities, most probable first and the lower code first on ties."""
    return F.array_sort(F.transform("_probs", lambda p, i: F.struct((-p).alias("neg"), i.alias("code"), p.alias("p"))))


def rank_diseases(scored: DataFrame) -> DataFrame:
    """One row for each disease class of each reading."""
    ranked = ranked_probabilities()
    out = scored.select("station_id", "entry_id", F.posexplode(ranked).alias("pos", "r"))
    return out.select(
        "station_id",
        "entry_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.code").cast("int").alias("disease_code"),
        dz.disease_name(F.col("r.code")).alias("disease_name"),
        F.col("r.p").alias("probability"),
    )


def disease_ensemble_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the forest + boosted ensemble; its metrics against both members."""
    return _metrics(spark, data_dir, "disease_ensemble", clf.train_disease_ensemble)


def disease_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search of forest settings by five-fold accuracy; the best refitted and saved."""
    path = store.model_dir(spark, data_dir, "disease_tuning")
    if not path_exists(spark, f"{path}/grid/_SUCCESS"):
        best, table = clf.tune_disease(spark, data_dir)
        best.write().overwrite().save(f"{path}/model")
        table.coalesce(1).write.mode("overwrite").parquet(f"{path}/grid")
    return spark.read.parquet(f"{path}/grid")


# -------------------------------------------------------------- forecaster


def _train_forecaster(spark: SparkSession, data_dir: str, fitted: PipelineModel | None = None, evaluate: bool = True):
    seqs = cut_lineage(history.sequences(spark, data_dir))
    model = fitted or fc.fit(seqs, history.scaling_stats(seqs))
    if not evaluate:
        return model, seqs.where(F.col("split") == "train").count(), {}
    repeated = history.ev.forecast_error(seqs.withColumn("forecast", F.array_repeat("anchor_wqi", 4)))
    baseline = {r["split"]: r["mae"] for r in repeated.collect()}
    return model, common.metric_rows(spark, fc.evaluate(model, seqs, baseline.get("test"))), {}


def forecaster(spark: SparkSession, data_dir: str) -> PipelineModel:
    return _fitted(spark, data_dir, "forecaster", _train_forecaster).model


def forecaster_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the WQI forecaster; errors, crossings, readiness and baseline."""
    return _metrics(spark, data_dir, "forecaster", _train_forecaster)


def forecast_reports(rows: DataFrame, model: PipelineModel, ts_col: str, threshold: float = UNSAFE_WQI) -> DataFrame:
    """Forecast fields for rows carrying ``history`` (four readings) and ``have``."""
    ready = rows.where(F.col("have") == 4)
    waiting = rows.where(F.col("have") < 4).withColumn("forecast", F.lit(None).cast("array<double>"))
    scored = model.transform(ready).select(*rows.columns, "forecast").unionByName(waiting)
    t = time_to_unsafe("forecast", ts_col, threshold)
    return scored.select(
        "*",
        F.when(F.col("forecast").isNotNull(), "ok").otherwise("insufficient_history").alias("forecast_status"),
        (F.lit(4) - F.col("have")).cast("int").alias("required_readings"),
        F.array_min("forecast").alias("min_wqi"),
        F.array_max("forecast").alias("max_wqi"),
        trend("forecast").alias("trend"),
        F.when(F.col("forecast").isNotNull(), F.lit("High")).alias("confidence"),
        t["will_become_unsafe"].alias("will_become_unsafe"),
        t["hours_to_unsafe"].alias("hours_to_unsafe"),
        t["alert_level"].alias("alert_level"),
        t["estimated_unsafe_time"].alias("estimated_unsafe_time"),
        t["unsafe_wqi"].alias("unsafe_wqi"),
        t["final_wqi"].alias("final_wqi"),
        t["outlook"].alias("outlook"),
        timeline("forecast", ts_col, threshold).alias("timeline"),
    )


def wqi_forecast_scoring(spark: SparkSession, data_dir: str, threshold: float = UNSAFE_WQI) -> DataFrame:
    """Every three-hour period with the next twelve hours forecast and a time to unsafe."""
    model = forecaster(spark, data_dir)
    s = history.series(spark, data_dir)
    w = Window.partitionBy("station_id").orderBy("bucket_start")
    item = F.struct(*[F.col(c) for c in SENSORS])
    h = s.withColumn("history", F.collect_list(item).over(w.rowsBetween(-3, 0))).withColumn("have", F.size("history"))
    rep = forecast_reports(h, model, "bucket_start", threshold)
    return rep.select(
        "station_id", "bucket_start", F.col("forecast_status").alias("status"), "required_readings",
        F.when(F.col("forecast").isNotNull(), F.col("wqi")).alias("current_wqi"),
        "forecast", "min_wqi", "max_wqi", "trend", "confidence", "will_become_unsafe", "hours_to_unsafe", "alert_level",
    )


# ------------------------------------------------------------------ report


TRAINED = {
    "do_imputer": _train_do_imputer,
    "quality": clf.train_quality,
    "contamination": clf.train_contamination,
    "disease": clf.train_disease,
    "disease_ensemble": clf.train_disease_ensemble,
    "forecaster": _train_forecaster,
}


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set sizes and evaluation metrics of every fitted model in one table.

    All values belong to the run that made the stored model: its size is in the
    log of runs, its metrics lie in the run's folder.
    """
    out = None
    # Side by side, as a fit is a long chain of small jobs, which leave cores idle.
    evaluations = [lambda name=name, fn=fn: _metrics(spark, data_dir, name, fn) for name, fn in TRAINED.items()]
    for (name, train_fn), metrics in zip(TRAINED.items(), common.run_parallel(evaluations)):
        size = common.metric_rows(spark, [("training_rows", _fitted(spark, data_dir, name, train_fn).training_rows, None)])
        rows = size.unionByName(metrics, allowMissingColumns=True).select(F.lit(name).alias("model"), "metric", "value", "label")
        out = rows if out is None else out.unionByName(rows)
    return out


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings stored with every fitted model: inputs, medians, scales, class names, ranges and weights.

    All of them are read back from the stored models, which need nothing else to score readings.
    """
    fits = [lambda name=name, fn=fn: _fitted(spark, data_dir, name, fn).model for name, fn in TRAINED.items()]
    models = dict(zip(TRAINED, common.run_parallel(fits)))
    rows = [(name, *setting) for name, model in models.items() for setting in stored_settings(model)]
    return spark.createDataFrame(rows, "model string, setting string, name string, value double")


# -------------------------------------------------------------- assessment


def assess(readings: DataFrame, quality, contamination, disease, forecast_model, threshold: float = UNSAFE_WQI) -> DataFrame:
    """All models on readings with filled DO and their station's last four as ``history``, ``have`` of them."""
    h = readings.withColumn("history", F.transform("history", lambda x: x.dropFields("ts")))
    q = classify_quality(h.withColumn("wqi", wqi()).withColumn("wqi_band", band("wqi")), quality)
    c = classify_contamination(q.withColumnRenamed("confidence", "quality_confidence"), contamination)
    c = c.withColumnsRenamed(
        {name: f"contamination_{name}" for name in ("confidence", "probabilities", "severity")} | {"action": "contamination_action"}
    )
    d = predict_disease(c, disease).withColumnsRenamed({name: f"disease_{name}" for name in ("confidence", "probabilities", "severity")})
    report = forecast_reports(d, forecast_model, "ts", threshold)
    return report.select(
        "station_id", "entry_id", "ts", *SENSORS, "do_imputed", *[c for c in ("raw_channel", "raw_feed") if c in readings.columns],
        "wqi", "wqi_band", "pollution_level", "status", "quality_confidence", "contamination_type", "contamination_confidence",
        "contamination_severity", "contamination_action", "description", "disease_code", "predicted_disease", "disease_confidence",
        "disease_severity", "health_warning", "actions", F.col("_probs").alias("disease_probs"), "disease_probabilities",
        "contamination_probabilities", "prob_safe", "prob_degrading", "prob_unsafe",
        F.struct(
            F.col("forecast").isNotNull().alias("available"), F.col("forecast_status").alias("status"),
            "forecast", "required_readings", "min_wqi", "max_wqi", "trend", "confidence", "will_become_unsafe",
            "hours_to_unsafe", "alert_level", "estimated_unsafe_time", "unsafe_wqi", "final_wqi", "outlook", "timeline",
        ).alias("degradation"),
    )


def assessment_models(spark: SparkSession, data_dir: str) -> list:
    """The DO imputer, the three classifiers and the forecaster.

    Those that are absent are fitted side by side: a fit is a long chain of small jobs, which leave cores idle.
    """
    loaders = [do_imputer, quality_model, contamination_model, disease_model, forecaster]
    return common.run_parallel([lambda load=load: load(spark, data_dir) for load in loaders])


def batch_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live reading assessed by all models, with its forecast report."""
    do_model, *models = assessment_models(spark, data_dir)
    readings = feeds.live_readings(spark, data_dir, raw=True)
    filled = imputer.impute(readings, do_model).select(*readings.columns)
    return assess(tsops.trailing_history(filled).drop("status", "required_readings"), *models)


# ------------------------------------------------------------------ alerts

ALERT_KEYS = ["station_id", "entry_id"]


def alerts_of(scored: DataFrame) -> DataFrame:
    """Alerts of readings whose contamination is known and not safe, or whose disease severity is HIGH or CRITICAL.

    Contamination goes before disease where both hold.
    """
    contaminated = F.col("contamination_type").isNotNull() & (F.col("contamination_type") != "safe")
    risky = F.col("disease_severity").isin("HIGH", "CRITICAL")
    kind, kept = F.when(contaminated, "contamination").otherwise("disease"), scored.where(contaminated | risky)
    return kept.select(
        "station_id",
        "entry_id",
        "ts",
        kind.alias("cause"),
        F.when(contaminated, F.col("contamination_severity")).otherwise(F.col("disease_severity")).alias("level"),
        F.coalesce(F.when(contaminated, F.col("description")).otherwise(F.col("health_warning")), F.lit(advice.DEFAULT_ALERT_DETAIL)).alias("detail"),
    )


def alert_feed(spark: SparkSession, data_dir: str, sender: Callable[[dict], None] | None = None) -> DataFrame:
    """Alerts for assessed live readings showing contamination or high disease risk.

    Each is sent once to ``sender``, or to the address in the session's
    ``spark.limnos.alerts.endpoint``; without either, alerts are only returned.
    """
    contamination, disease, _ = common.run_parallel(
        [lambda load=load: load(spark, data_dir) for load in (contamination_model, disease_model, do_imputer)]
    )
    scored = classify_contamination(imputed_live_readings(spark, data_dir), contamination)
    scored = scored.withColumnRenamed("severity", "contamination_severity").drop("confidence", "probabilities")
    alerts = alerts_of(predict_disease(scored, disease).withColumnRenamed("severity", "disease_severity"))
    endpoint = spark.conf.get("spark.limnos.alerts.endpoint", None)
    if sender or endpoint:
        alerts = cut_lineage(alerts)
        deliver(alerts, ALERT_KEYS, sender or http_sender(endpoint), work_path(spark, "alert_log", data_dir.rstrip("/")))
    return alerts


def station_risk_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station (latest assessed reading): contamination, disease and forecast states."""
    return risk_states(batch_assessment(spark, data_dir))


def risk_states(a: DataFrame) -> DataFrame:
    """The states of each station by its newest reading in an assessment."""
    latest = a.groupBy("station_id").agg(F.max_by(F.struct(*[c for c in a.columns if c != "station_id"]), F.struct("ts", "entry_id")).alias("r")).select("station_id", "r.*")
    contamination_state = F.when(F.col("contamination_type").isNull() | (F.col("contamination_type") == "safe"), "safe").otherwise("alert")
    disease_state = F.when(F.col("disease_severity").isin("HIGH", "CRITICAL"), "alert").when(F.col("disease_severity") == "MEDIUM", "warning").otherwise("safe")
    deg = F.col("degradation")
    forecast_state = F.when(~deg["available"] | (F.size(deg["forecast"]) == 0), "warning").when(deg["will_become_unsafe"], "alert").otherwise("safe")
    return latest.select(
        "station_id",
        "ts",
        contamination_state.alias("contamination_state"),
        disease_state.alias("disease_state"),
        forecast_state.alias("forecast_state"),
        F.lit(True).alias("quality_model_available"),
        F.lit(True).alias("contamination_model_available"),
        F.lit(True).alias("disease_model_available"),
        F.lit(True).alias("forecast_model_available"),
        F.when(F.col("do_imputed") == 1, 4).otherwise(5).alias("live_sensor_count"),
    )


def _two(c) -> F.Column:
    return F.format_string("%.2f", F.round(F.col(c), 2) + F.lit(0.0))


def disease_alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The human-readable disease alert of every assessed reading."""
    return disease_messages(disease_scored(spark, data_dir))


def disease_messages(s: DataFrame) -> DataFrame:
    """Severity, likelihood of each disease, warning and the first actions of scored readings as text."""
    ranked = ranked_probabilities()
    names = F.array(*[F.lit(n) for n in DISEASE_NAMES])
    ranking = F.array_join(
        F.transform(ranked, lambda r, i: F.format_string("  %d. %s: %s%%", i + 1, F.element_at(names, r["code"] + 1), F.format_string("%.1f", F.round(r["p"] * 100, 1) + F.lit(0.0)))),
        "\n",
    )
    first = F.array_join(F.transform(F.slice("actions", 1, 5), lambda a, i: F.format_string("  %d. %s", i + 1, a)), "\n")
    more = F.when(F.size("actions") > 5, F.format_string("\n  (%d further actions)", F.size("actions") - 5)).otherwise(F.lit(""))
    msg = F.concat(
        F.format_string("[%s] Disease risk: %s", F.col("severity"), F.col("predicted_disease")),
        F.format_string("\nConfidence: %s%%", F.format_string("%.1f", F.round(F.col("confidence") * 100, 1) + F.lit(0.0))),
        F.concat(F.lit("\nReadings: pH "), _two("ph"), F.lit(", turbidity "), _two("turbidity"), F.lit(" NTU, TDS "), _two("tds"),
                 F.lit(" mg/L, DO "), _two("do_mg_l"), F.lit(" mg/L, temperature "), _two("temperature"), F.lit(" C")),
        F.lit("\nLikelihood by disease:\n"), ranking,
        F.lit("\nWarning: "), F.col("health_warning"),
        F.lit("\nRecommended actions:\n"), first, more,
    )
    return s.select("station_id", "entry_id", "severity", "predicted_disease", msg.alias("message"))


def forecast_alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The human-readable forecast alert of every period with a forecast."""
    model = forecaster(spark, data_dir)
    s = history.series(spark, data_dir)
    w = Window.partitionBy("station_id").orderBy("bucket_start")
    item = F.struct(*[F.col(c) for c in SENSORS])
    h = s.withColumn("history", F.collect_list(item).over(w.rowsBetween(-3, 0))).withColumn("have", F.size("history"))
    return forecast_messages(forecast_reports(h, model, "bucket_start"))


def forecast_messages(reports: DataFrame) -> DataFrame:
    """Time to unsafe water, trend and the four steps of each period with a forecast as text."""
    rep = reports.where(F.col("forecast_status") == "ok")
    lines = F.array_join(
        F.transform(
            "timeline",
            lambda x: F.format_string("  +%dh (%s): WQI %s %s", x["hours_ahead"], F.date_format(x["timestamp"], "yyyy-MM-dd HH:mm"),
                                      F.format_string("%.1f", F.round(x["predicted_wqi"], 1) + F.lit(0.0)), x["status"]),
        ),
        "\n",
    )
    crossing = F.when(
        F.col("will_become_unsafe"),
        F.concat(F.lit("Water expected to become UNSAFE in "), F.col("hours_to_unsafe").cast("string"), F.lit(" hours (at "),
                 F.date_format("estimated_unsafe_time", "yyyy-MM-dd HH:mm"), F.lit(", WQI "),
                 F.format_string("%.1f", F.round("unsafe_wqi", 1) + F.lit(0.0)), F.lit(")")),
    ).otherwise(F.concat(F.lit("No unsafe period expected in the next 12 hours (outlook "), F.col("outlook"), F.lit(")")))
    msg = F.concat(
        F.format_string("[%s] WQI forecast\n", F.col("alert_level")), crossing,
        F.lit("\nCurrent WQI: "), F.format_string("%.1f", F.round("wqi", 1) + F.lit(0.0)),
        F.lit("\nTrend: "), F.col("trend"), F.lit("\nForecast:\n"), lines,
    )
    return rep.select("station_id", "bucket_start", "alert_level", msg.alias("message"))


def packets_of(assessed: DataFrame) -> DataFrame:
    """Each assessed reading as the nested JSON packet kept as latest state and sent to subscribers."""
    imputed = (F.col("do_imputed") == 1).alias("do_imputed")
    levels = F.create_map(F.lit("Safe"), "prob_safe", F.lit("Degrading"), "prob_degrading", F.lit("Unsafe"), "prob_unsafe")
    packet = F.struct(
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.struct(*SENSORS, imputed).alias("sensor_values"),
        F.struct(
            F.col("wqi").alias("wqi_score"), "pollution_level", "status", F.col("quality_confidence").alias("confidence"),
            levels.alias("probabilities"),
        ).alias("wqi"),
        F.struct(
            "contamination_type", F.col("contamination_confidence").alias("confidence"),
            F.col("contamination_probabilities").alias("all_probabilities"), F.col("contamination_severity").alias("severity"),
            "description", F.col("contamination_action").alias("action"), imputed,
        ).alias("contamination"),
        F.struct(
            "predicted_disease", "disease_code", F.col("disease_confidence").alias("confidence"),
            F.col("disease_probabilities").alias("all_probabilities"), F.col("disease_severity").alias("severity"),
            "health_warning", F.col("actions").alias("recommendations"), imputed,
        ).alias("disease"),
        "degradation",
        "raw_channel",
        "raw_feed",
    )
    return assessed.select("station_id", "entry_id", "ts", F.to_json(packet).alias("packet"))


def result_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result packet of every live reading."""
    return packets_of(batch_assessment(spark, data_dir))
