"""Declared schemas and readers for the raw monitoring tables.

Every table is read with its schema declared, never inferred, so a change in
the landed files fails loudly instead of silently changing types. Tables are
``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FEED_ELEMENT = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("field1", T.StringType()),
        T.StructField("field2", T.StringType()),
        T.StructField("field3", T.StringType()),
        T.StructField("field4", T.StringType()),
        T.StructField("field5", T.StringType()),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


D, L, S, I, TS, B = T.DoubleType(), T.LongType(), T.StringType(), T.IntegerType(), T.TimestampType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "stations": _struct(
        ("station_id", L),
        ("channel_id", L),
        ("station_name", S),
        ("latitude", D),
        ("longitude", D),
        ("conductivity_unit", S),
        ("turbidity_unit", S),
        ("has_do_probe", B),
        ("field_map", T.ArrayType(S)),
        ("commissioned_at", TS),
        ("notes", S),
    ),
    "logger_readings": _struct(
        ("station_id", L),
        ("timestamp_utc", TS),
        ("water_temperature", D),
        ("ph", D),
        ("do_concentration", D),
        ("turbidity", D),
        ("sp_conductance", D),
        ("loaded_at", TS),
    ),
    "feed_envelopes": _struct(
        ("envelope_id", L),
        ("landed_at", TS),
        ("channel", _struct(("id", L), ("name", S))),
        ("feeds", T.ArrayType(_FEED_ELEMENT)),
    ),
    "quality_samples": _struct(
        ("sample_id", L),
        ("ph", D),
        ("turbidity_ntu", D),
        ("temperature_c", D),
        ("do_mg_l", D),
        ("bod_mg_l", D),
        ("pollution_level", I),
    ),
    "donor_samples": _struct(
        ("record_no", L),
        ("site_code", S),
        ("site_name", S),
        ("sample_year", I),
        ("ph_text", S),
        ("do_text", S),
        ("temp_text", S),
        ("bod_text", S),
        ("conductivity_text", S),
    ),
    "disease_reports": _struct(
        ("record_id", L),
        ("district", S),
        ("report_year", I),
        ("water_source", S),
        ("ph", D),
        ("turbidity_ntu", D),
        ("do_mg_l", D),
        ("temperature_c", D),
        ("contaminant_ppm", D),
        ("diarrheal_cases_per_100k", D),
        ("cholera_cases_per_100k", D),
        ("typhoid_cases_per_100k", D),
    ),
    "contamination_profiles": _struct(
        ("contamination_type", S),
        ("share", D),
        *[(f"{s}_{k}", D) for s in ("ph", "turbidity", "tds", "do", "temperature") for k in ("min", "max", "mean")],
    ),
}

# The canonical reading layout every cleaned source is brought to.
READING_SCHEMA = _struct(
    ("station_id", L),
    ("entry_id", L),
    ("ts", TS),
    ("ph", D),
    ("turbidity", D),
    ("tds", D),
    ("do_mg_l", D),
    ("temperature", D),
    ("do_imputed", I),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of landed files, schema declared.

    ``<name>.parquet`` may be a folder of landed files or a single file; a
    single file is matched through a glob, as the file source lists folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
