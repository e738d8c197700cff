"""Batch merge of logger lines into a keyed readings table.

Lines are merged in batches of their ``loaded_at`` time (one day by default).
The target is a Parquet table partitioned by the reading's date, so a batch
rewrites only the dates its lines touch (dynamic partition overwrite), and a
log of merged batches with their line counts lets a stopped job resume where it
left off. A batch that has got more lines since is merged again.

Per (station_id, ts) the stored row is the winner of
:func:`limnos.operators.logger.latest_per_key`; merging is therefore
idempotent, and the final table is the same for any batching, re-run or
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.operators.logger import LOGGER_COLUMNS, latest_per_key
from limnos.session import cut_lineage

PARTITION_COLUMN = "ts_date"
LOG_FOLDER = "_merged_batches"


def _batch_id(col: str, seconds: int):
    return F.floor(F.unix_seconds(F.col(col)) / F.lit(seconds)).cast("long")


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")))


def merged_batches(spark: SparkSession, target: str) -> dict[int, int]:
    """Batch ids already merged into ``target``, with the lines each had then, read from its log."""
    if not _exists(spark, f"{target}/{LOG_FOLDER}"):
        return {}
    log = spark.read.schema("batch_id long, lines long").parquet(f"{target}/{LOG_FOLDER}")
    return {r.batch_id: r.lines for r in log.groupBy("batch_id").agg(F.max("lines").alias("lines")).collect()}


def read_target(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            *[T.StructField(c, T.DoubleType()) for c in ("ph", "turbidity", "tds", "do_mg_l", "temperature")],
            T.StructField("do_imputed", T.IntegerType()),
            T.StructField("loaded_at", T.TimestampType()),
            T.StructField(PARTITION_COLUMN, T.DateType()),
        ]
    )
    return spark.read.schema(schema).option("basePath", target).parquet(f"{target}/{PARTITION_COLUMN}=*")


def merge_batch(spark: SparkSession, lines: DataFrame, target: str, batches: dict[int, int]) -> None:
    """Merge the given lines (one or more batches) into ``target`` and log each batch id with its line count."""
    lines = _with_partition(lines.select(*LOGGER_COLUMNS))
    dates = [r[0] for r in lines.select(PARTITION_COLUMN).distinct().collect()]
    if dates:
        merged = lines
        reads_target = _has_data(spark, target)
        if reads_target:
            existing = read_target(spark, target).where(F.col(PARTITION_COLUMN).isin(dates))
            merged = existing.unionByName(lines)
        winners = _with_partition(latest_per_key(merged.drop(PARTITION_COLUMN)))
        # Few files per date, and a date with many readings is spread over several tasks.
        winners = winners.hint("rebalance", PARTITION_COLUMN)
        if reads_target:
            # Cut the read of the target out of the plan before overwriting its dates.
            winners = cut_lineage(winners)
        (
            winners.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(target)
        )
    log = spark.createDataFrame(list(batches.items()), "batch_id long, lines long")
    log.coalesce(1).write.mode("append").parquet(f"{target}/{LOG_FOLDER}")


def upsert_logger(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    batch_seconds: int = 86400,
    batches_per_commit: int | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Merge every pending batch of canonical logger ``lines`` into ``target``.

    ``batches_per_commit`` groups consecutive pending batches into one merge
    when catching up (None merges all pending batches at once, which gives
    the same table). ``max_commits`` stops early, as a stop would. Returns
    the target table.
    """
    lines = lines.withColumn("_batch", _batch_id("loaded_at", batch_seconds))
    counts = {r["_batch"]: r["count"] for r in lines.groupBy("_batch").count().collect()}
    done = merged_batches(spark, target)
    pending = sorted(b for b, count in counts.items() if count != done.get(b))
    size = batches_per_commit or max(len(pending), 1)
    commits = [pending[i : i + size] for i in range(0, len(pending), size)]
    if max_commits is not None:
        commits = commits[:max_commits]
    for group in commits:
        batch = lines.where(F.col("_batch").between(group[0], group[-1])).where(F.col("_batch").isin(group))
        merge_batch(spark, batch.drop("_batch"), target, {b: counts[b] for b in group})
    return read_target(spark, target).select(*LOGGER_COLUMNS) if _has_data(spark, target) else _empty(spark)


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _has_data(spark: SparkSession, target: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(target)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith(PARTITION_COLUMN + "=") for s in fs.listStatus(p))


def _empty(spark: SparkSession) -> DataFrame:
    schema = "station_id long, ts timestamp, ph double, turbidity double, tds double, do_mg_l double, temperature double, do_imputed int, loaded_at timestamp"
    return spark.createDataFrame([], schema)
