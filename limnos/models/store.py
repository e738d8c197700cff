"""Stored models and the log of the runs that made them.

Every run writes a folder of its own and is logged last, so a stopped run leaves
the former model in use, and metrics always belong to the model they describe.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.session import path_exists, work_path

LOG = "run_id string, fitted_at timestamp, training_rows long"


@dataclass(frozen=True)
class StoredModel:
    """A fitted model as read back from its run's folder."""

    model: PipelineModel
    path: str
    run_id: str
    training_rows: int


def model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the models called ``name`` trained from ``data_dir``, under the checkpoint folder."""
    return work_path(spark, "models", data_dir.rstrip("/"), name)


def latest_run(spark: SparkSession, path: str):
    """The log row of the newest finished run, or None."""
    if not path_exists(spark, f"{path}/log"):
        return None
    return spark.read.schema(LOG).parquet(f"{path}/log").orderBy(F.desc("fitted_at"), "run_id").first()


def load_or_fit(
    spark: SparkSession, path: str, fit: Callable[[], tuple[PipelineModel, int]], refit: bool = False
) -> StoredModel:
    """The newest model under ``path``; fitted, saved and logged first when there is none or ``refit`` asks for it.

    ``fit`` returns the model and the number of rows it was fitted on.
    """
    run = None if refit else latest_run(spark, path)
    if run is None:
        model, training_rows = fit()
        run_id = uuid.uuid4().hex
        model.write().save(f"{path}/{run_id}/model")
        entry = spark.createDataFrame([(run_id, datetime.datetime.now(datetime.timezone.utc), training_rows)], LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{path}/log")
        run = latest_run(spark, path)
    folder = f"{path}/{run.run_id}"
    return StoredModel(PipelineModel.load(f"{folder}/model"), folder, run.run_id, run.training_rows)


def load_or_evaluate(
    spark: SparkSession, stored: StoredModel, evaluate: Callable[[], tuple[DataFrame, dict[str, DataFrame]]]
) -> DataFrame:
    """The metrics of a stored model's run; computed and saved with their tables first when absent."""
    if not path_exists(spark, f"{stored.path}/metrics/_SUCCESS"):
        metrics, tables = evaluate()
        for name, table in tables.items():
            table.coalesce(1).write.mode("overwrite").parquet(f"{stored.path}/{name}")
        metrics.coalesce(1).write.mode("overwrite").parquet(f"{stored.path}/metrics")
    return spark.read.parquet(f"{stored.path}/metrics")
