"""From a landed poll to packets and alerts, and the rules of alerts, states, rankings and texts.

Polls, readings and scores are made up for these tests. Models whose quality
does not matter here are replaced by stages with fixed answers.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import re

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from limnos.constants import CONTAMINATION_TYPES, DISEASE_NAMES, POLLUTION_LEVELS
from limnos.models.stages import ClassNames
from limnos.plans import modeling


def classes(names, probabilities: str) -> PipelineModel:
    """A classifier with probabilities given as SQL."""
    given = SQLTransformer(statement=f"SELECT *, {probabilities} AS given FROM __THIS__")
    return PipelineModel(stages=[given, ClassNames(names=list(names), probabilities="given")])


@pytest.fixture(scope="module")
def models():
    acid = "CASE WHEN ph < 6.5 THEN array(0.1D, 0D, 0D, 0.7D, 0.2D) ELSE array(0D, 0D, 0.1D, 0D, 0.9D) END"
    return [
        classes(POLLUTION_LEVELS, "array(0.5D, 0.3D, 0.2D)"),
        classes(CONTAMINATION_TYPES, acid),
        classes(DISEASE_NAMES, "CASE WHEN turbidity > 9 THEN array(0.1D, 0.2D, 0.5D, 0.2D) ELSE array(0.4D, 0.4D, 0.1D, 0.1D) END"),
        PipelineModel(stages=[SQLTransformer(statement="SELECT *, array(80D, 60D, 45D, 40D) AS forecast FROM __THIS__")]),
    ]


@pytest.fixture(scope="module")
def oxygen():
    return PipelineModel(stages=[SQLTransformer(statement="SELECT *, 8.5D AS _do_pred FROM __THIS__")])


def test_alert_rules(spark):
    columns = (
        "station_id int, entry_id int, ts int, contamination_type string, contamination_severity string, description string, "
        "disease_severity string, health_warning string"
    )
    cases = {
        ("safe", "None", "clean", "MEDIUM", "take care"): None,
        ("safe", "None", "clean", "HIGH", "take care"): ("disease", "HIGH", "take care"),
        ("safe", "None", "clean", "CRITICAL", None): ("disease", "CRITICAL", modeling.advice.DEFAULT_ALERT_DETAIL),
        ("natural_sediment", "LOW", "mud", "CRITICAL", "take care"): ("contamination", "LOW", "mud"),
        ("natural_sediment", "LOW", None, "SAFE", "take care"): ("contamination", "LOW", modeling.advice.DEFAULT_ALERT_DETAIL),
        (None, None, None, "SAFE", None): None,
        (None, None, None, "HIGH", "take care"): ("disease", "HIGH", "take care"),
    }
    rows = spark.createDataFrame([(1, i, 0, *case) for i, case in enumerate(cases)], columns)
    found = {r.entry_id: (r.cause, r.level, r.detail) for r in modeling.alerts_of(rows).collect()}
    assert found == {i: alert for i, alert in enumerate(cases.values()) if alert}


@pytest.fixture(scope="module")
def assessed(spark, models):
    """Two stations: 1 has clean water and one reading, 2 has four and turns acid and turbid."""
    rows = [(1, 1, 0, 7.0, 1.0)] + [(2, i, i, 7.0 if i < 4 else 6.0, 1.0 if i < 4 else 12.0) for i in range(1, 5)]
    readings = spark.createDataFrame(rows, "station_id long, entry_id long, hour int, ph double, turbidity double").select(
        "station_id", "entry_id", F.timestamp_seconds(F.col("hour") * 3600).alias("ts"), "ph", "turbidity",
        F.lit(300.0).alias("tds"), F.lit(8.0).alias("do_mg_l"), F.lit(20.0).alias("temperature"),
        (F.col("station_id") - 1).cast("int").alias("do_imputed"),
    )
    return modeling.assess(modeling.tsops.trailing_history(readings).drop("status", "required_readings"), *models).persist()


def test_risk_states_follow_the_newest_reading(assessed):
    one, two = modeling.risk_states(assessed).orderBy("station_id").collect()
    assert (one.contamination_state, one.disease_state, one.forecast_state, one.live_sensor_count) == ("safe", "safe", "warning", 5)
    assert (two.contamination_state, two.disease_state, two.forecast_state, two.live_sensor_count) == ("alert", "alert", "alert", 4)


def test_diseases_are_ranked_with_the_lower_code_first_on_ties(assessed):
    scored = assessed.withColumnRenamed("disease_probs", "_probs")
    ranks = {(r.entry_id, r["rank"]): (r.disease_code, r.disease_name, r.probability) for r in modeling.rank_diseases(scored.where("station_id = 2")).collect()}
    assert [ranks[1, k][0] for k in range(1, 5)] == [0, 1, 2, 3] and [ranks[4, k][0] for k in range(1, 5)] == [2, 1, 3, 0]
    assert ranks[4, 1] == (2, "Cholera", 0.5) and len(ranks) == 16
