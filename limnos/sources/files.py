"""Writers and readers for prepared tables (CSV hand-offs, Parquet between stages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_dataset(df: DataFrame, path: str, fmt: str = "csv", partition_by: list[str] | None = None) -> None:
    """Write a prepared table: headered CSV for hand-off, Parquet between stages."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_sensor_csv(
    spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read a headered sensor CSV with every listed column as text.

    Headers may hold spaces, dots and non-ASCII characters; numbers are
    coerced afterwards with :func:`limnos.functions.parsing.parse_decimal`.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )
