"""Plan checks: batch jobs stay in the JVM and never funnel raw rows into one partition."""

from __future__ import annotations

import pytest

from limnos.plans import feeds, history, samples

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs over raw readings, polls or reports (the tables that grow with the data).
RAW_ROW_JOBS = [
    history.wqi_scores,
    history.gap_fill,
    history.series_preparation,
    history.degradation_episodes,
    history.forecast_sequences,
    history.hindsight_time_to_unsafe,
    feeds.feed_ingest,
    feeds.trailing_history,
    feeds.three_hour_means,
    feeds.latest_station_snapshot,
    samples.sensor_quantiles_approx,
    samples.disease_features,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RAW_ROW_JOBS, ids=[j.__name__ for j in RAW_ROW_JOBS])
def test_no_python_and_no_single_partition(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from limnos.sources.tables import read_table

    df = read_table(spark, small_dir, "logger_readings").where(F.col("station_id") == 10000).select("station_id", "ph")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,10000)]" in plan
    assert "ReadSchema: struct<station_id:bigint,ph:double>" in plan
