"""Intermediate tables of a job, kept in the shared checkpoint folder until the job needs them no more."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from limnos.session import checkpoint_root


class Scratch:
    """A new folder of Parquet tables.

    Like a checkpoint, a kept table survives lost executors and cuts the plan
    that made it. It takes less room, as columns are compressed, and the room is
    free again after `clear`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/scratch/{uuid.uuid4().hex}"
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete the tables kept here; frames that read them must have been written or collected before."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
