"""Jobs over laboratory samples, disease reports and the survey donor table:
profiles, labels, features, medians, splits, folds and class weights.

Each job takes ``(spark, data_dir)``. The ``*_SQL`` constants state the same
results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.constants import DISEASE_FEATURES
from limnos.functions import disease as dz
from limnos.functions.parsing import parse_decimal
from limnos.operators import profiling as prof
from limnos.operators import sampling
from limnos.operators.logger import canonical_logger
from limnos.sources.files import write_dataset
from limnos.sources.tables import read_table

# Conductivity in umhos/cm to TDS in mg/L.
UMHOS_TO_TDS = 0.6

QUALITY_FEATURES = ["ph", "turbidity_ntu", "temperature_c", "do_mg_l", "bod_mg_l"]
DISEASE_MEASUREMENTS = ["ph", "turbidity_ntu", "do_mg_l", "temperature_c", "contaminant_ppm"]


def quality_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laboratory samples, one row per sample_id (a sample entered twice repeats the whole row)."""
    return read_table(spark, data_dir, "quality_samples").dropDuplicates(["sample_id"])


def disease_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease reports, one row per record_id (a report loaded twice repeats the whole row)."""
    return read_table(spark, data_dir, "disease_reports").dropDuplicates(["record_id"])


# ------------------------------------------------------------------- donor


def prepare_donor(raw: DataFrame) -> DataFrame:
    """Survey text numbers coerced; TDS from conductivity (x 0.6); records without it dropped."""
    return raw.select(
        "record_no",
        "site_code",
        parse_decimal("ph_text").alias("ph"),
        parse_decimal("do_text").alias("do_mg_l"),
        parse_decimal("temp_text").alias("temperature"),
        parse_decimal("bod_text").alias("bod_mg_l"),
        (parse_decimal("conductivity_text") * F.lit(UMHOS_TO_TDS)).alias("tds"),
    ).where(F.col("tds").isNotNull())


def donor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey records usable as a TDS donor."""
    return prepare_donor(read_table(spark, data_dir, "donor_samples"))


def write_donor(spark: SparkSession, data_dir: str, out: str) -> None:
    write_dataset(donor_ingest(spark, data_dir), out, fmt="parquet")


# ---------------------------------------------------------------- profiles


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor over the logger history: count, mean, sample std, min, quartiles, max."""
    lines = canonical_logger(read_table(spark, data_dir, "logger_readings"))
    return prof.describe(lines, ["ph", "turbidity", "tds", "do_mg_l", "temperature"], name="sensor")


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and sensor: exact count and quartiles within 0.1 % rank error."""
    lines = canonical_logger(read_table(spark, data_dir, "logger_readings"))
    return prof.approx_quartiles(lines, "station_id", ["ph", "turbidity", "tds", "do_mg_l", "temperature"])


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the raw logger, laboratory and disease tables."""
    parts = [prof.missing_profile(read_table(spark, data_dir, t), t) for t in ("logger_readings", "quality_samples", "disease_reports")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollution level and parameter: level size, min, max and mean."""
    q = read_table(spark, data_dir, "quality_samples")
    sizes = q.groupBy("pollution_level").agg(F.count(F.lit(1)).alias("class_rows"))
    long = q.select(
        "pollution_level",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in QUALITY_FEATURES])).alias("u"),
    ).select("pollution_level", "u.*")
    stats = long.groupBy("pollution_level", "feature").agg(F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"))
    return stats.join(sizes, "pollution_level").select("pollution_level", "feature", "class_rows", "min", "max", "mean")


def labelled_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    d = disease_reports(spark, data_dir)
    return d.withColumn(
        "disease_label", dz.outbreak_label("diarrheal_cases_per_100k", "cholera_cases_per_100k", "typhoid_cases_per_100k")
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of the laboratory and disease sources, and balance."""
    q = prof.class_distribution(quality_samples(spark, data_dir), "pollution_level", "quality")
    d = prof.class_distribution(labelled_disease(spark, data_dir), "disease_label", "disease")
    return q.unionByName(d)


# ----------------------------------------------------------------- disease


def disease_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten disease-model inputs of each report, no filling."""
    d = disease_reports(spark, data_dir).select(
        "record_id",
        "ph",
        F.col("turbidity_ntu").alias("turbidity"),
        "do_mg_l",
        F.col("temperature_c").alias("temperature"),
        dz.tds_from_contaminant("contaminant_ppm").alias("tds"),
    )
    return d.withColumns(dz.engineered())


def outbreak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's outbreak class from its case rates."""
    d = labelled_disease(spark, data_dir)
    return d.select("record_id", "disease_label", dz.disease_name("disease_label").alias("disease_name"))


def disease_medians(reports: DataFrame) -> DataFrame:
    """Median of each raw measurement over the given reports (one row per column)."""
    return prof.exact_medians(reports, DISEASE_MEASUREMENTS)


def median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with NULL measurements replaced by their column's median."""
    d = disease_reports(spark, data_dir)
    filled = prof.fill_with_medians(d, DISEASE_MEASUREMENTS, disease_medians(d))
    return filled.select("record_id", *DISEASE_MEASUREMENTS)


def disease_rows(reports: DataFrame, medians: DataFrame) -> DataFrame:
    """Median-filled reports with the ten features and the outbreak label."""
    filled = prof.fill_with_medians(reports, DISEASE_MEASUREMENTS, medians)
    base = filled.select(
        "record_id",
        "ph",
        F.col("turbidity_ntu").alias("turbidity"),
        "do_mg_l",
        F.col("temperature_c").alias("temperature"),
        dz.tds_from_contaminant("contaminant_ppm").alias("tds"),
        dz.outbreak_label("diarrheal_cases_per_100k", "cholera_cases_per_100k", "typhoid_cases_per_100k").alias("disease_label"),
    )
    return base.withColumns(dz.engineered()).select("record_id", *DISEASE_FEATURES, "disease_label")


def disease_original_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = disease_reports(spark, data_dir)
    return disease_rows(d, disease_medians(d))


def same_class_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each report's k nearest same-class reports on the ten unscaled features."""
    rows = disease_original_rows(spark, data_dir)
    return sampling.class_neighbors(rows, "record_id", "disease_label", list(DISEASE_FEATURES), k=k)


# ----------------------------------------------------------- quality table


def stratified_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Training and test samples that keep each pollution level's share."""
    q = quality_samples(spark, data_dir)
    return sampling.stratified_split(q, "sample_id", "pollution_level", test_size, seed).select(
        "sample_id", "pollution_level", "split"
    )


def fold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five cross-validation folds per pollution level."""
    q = quality_samples(spark, data_dir)
    return sampling.assign_folds(q, "sample_id", k, "pollution_level", seed).select("sample_id", "pollution_level", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights per pollution level, Degrading weighted 1.5 times more."""
    return sampling.class_weights(quality_samples(spark, data_dir), "pollution_level", boost={1: 1.5})


# ------------------------------------------------------------ reference SQL

MEDIAN_FILL_SQL = """WITH d AS (SELECT DISTINCT * FROM disease_reports),
m AS (SELECT median(ph) AS m_ph, median(turbidity_ntu) AS m_t, median(do_mg_l) AS m_do, median(temperature_c) AS m_temp,
             median(contaminant_ppm) AS m_ppm FROM d)
SELECT record_id, COALESCE(ph, m_ph) AS ph, COALESCE(turbidity_ntu, m_t) AS turbidity_ntu, COALESCE(do_mg_l, m_do) AS do_mg_l,
       COALESCE(temperature_c, m_temp) AS temperature_c, COALESCE(contaminant_ppm, m_ppm) AS contaminant_ppm
FROM d, m"""

_TDS_SQL = "LEAST(GREATEST(contaminant_ppm * 100.0 + 150.0, 50.0), 2000.0)"
_LABEL_SQL = (
    "CASE WHEN cholera_cases_per_100k > 15 THEN 2 WHEN typhoid_cases_per_100k > 30 THEN 3 "
    "WHEN diarrheal_cases_per_100k > 200 THEN 1 ELSE 0 END"
)

DISEASE_FEATURES_SQL = f"""WITH d AS (SELECT DISTINCT * FROM disease_reports),
b AS (SELECT record_id, ph, turbidity_ntu AS turbidity, do_mg_l, temperature_c AS temperature,
             CASE WHEN contaminant_ppm IS NULL THEN NULL ELSE {_TDS_SQL} END AS tds FROM d)
SELECT *, abs(ph - 7.0) AS ph_deviation, turbidity * tds / 1000.0 AS turb_tds_interaction,
       CASE WHEN 8.0 - do_mg_l < 0 THEN 0.0 ELSE 8.0 - do_mg_l END AS do_deficit,
       CASE WHEN temperature - 25.0 < 0 THEN 0.0 ELSE temperature - 25.0 END AS temp_stress,
       0.2 * abs(ph - 7.0) + 0.3 * turbidity + 0.2 * tds / 1000.0
         + 0.3 * (CASE WHEN 8.0 - do_mg_l < 0 THEN 0.0 ELSE 8.0 - do_mg_l END) AS wq_composite
FROM b"""

OUTBREAK_LABELS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM disease_reports)
SELECT record_id, {_LABEL_SQL} AS disease_label,
  ['No Disease', 'Diarrhea', 'Cholera', 'Typhoid'][{_LABEL_SQL} + 1] AS disease_name
FROM d"""

DONOR_INGEST_SQL = """WITH p AS (
  SELECT record_no, site_code,
    CASE WHEN regexp_full_match(trim(ph_text), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(ph_text) AS DOUBLE) END AS ph,
    CASE WHEN regexp_full_match(trim(do_text), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(do_text) AS DOUBLE) END AS do_mg_l,
    CASE WHEN regexp_full_match(trim(temp_text), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(temp_text) AS DOUBLE) END AS temperature,
    CASE WHEN regexp_full_match(trim(bod_text), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(bod_text) AS DOUBLE) END AS bod_mg_l,
    CASE WHEN regexp_full_match(trim(conductivity_text), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(conductivity_text) AS DOUBLE) END * 0.6 AS tds
  FROM donor_samples)
SELECT * FROM p WHERE tds IS NOT NULL AND NOT isinf(tds)"""

CLASS_PROFILE_SQL = """WITH long AS (
  SELECT pollution_level, 'ph' AS feature, ph AS x FROM quality_samples
  UNION ALL SELECT pollution_level, 'turbidity_ntu', turbidity_ntu FROM quality_samples
  UNION ALL SELECT pollution_level, 'temperature_c', temperature_c FROM quality_samples
  UNION ALL SELECT pollution_level, 'do_mg_l', do_mg_l FROM quality_samples
  UNION ALL SELECT pollution_level, 'bod_mg_l', bod_mg_l FROM quality_samples)
SELECT pollution_level, feature, count(*) AS class_rows, min(x) AS min, max(x) AS max, avg(x) AS mean
FROM long GROUP BY ALL"""

LABEL_DISTRIBUTION_SQL = f"""WITH q AS (SELECT pollution_level AS label, count(*) AS rows FROM (SELECT DISTINCT * FROM quality_samples) GROUP BY 1),
d AS (SELECT {_LABEL_SQL} AS label, count(*) AS rows FROM (SELECT DISTINCT * FROM disease_reports) GROUP BY 1)
SELECT 'quality' AS dataset, label, rows, 100.0 * rows / sum(rows) OVER () AS percent,
       max(rows) OVER () / min(rows) OVER () < 2 AS balanced FROM q
UNION ALL
SELECT 'disease', label, rows, 100.0 * rows / sum(rows) OVER (), max(rows) OVER () / min(rows) OVER () < 2 FROM d"""

CLASS_WEIGHTS_SQL = """WITH q AS (SELECT pollution_level, count(*) AS rows FROM (SELECT DISTINCT * FROM quality_samples) GROUP BY 1)
SELECT pollution_level, rows,
  sum(rows) OVER () / (count(*) OVER () * rows) * CASE WHEN pollution_level = 1 THEN 1.5 ELSE 1.0 END AS weight
FROM q"""


def _q(c: str) -> str:
    return f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75"


SENSOR_PROFILE_SQL = "WITH lines AS (SELECT DISTINCT * FROM logger_readings), canon AS (SELECT " + ", ".join(
    f"CASE WHEN isnan({src}) OR isinf({src}) THEN NULL ELSE {src} END{mul} AS {dst}"
    for src, dst, mul in [
        ("ph", "ph", ""),
        ("turbidity", "turbidity", ""),
        ("sp_conductance", "tds", " * 640.0"),
        ("do_concentration", "do_mg_l", ""),
        ("water_temperature", "temperature", ""),
    ]
) + " FROM lines) " + " UNION ALL ".join(
    f"SELECT '{c}' AS sensor, count({c}) AS count, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, "
    f"min({c}) AS min, {_q(c)}, max({c}) AS max FROM canon"
    for c in ["ph", "turbidity", "tds", "do_mg_l", "temperature"]
)

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{nan}) AS missing, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL{nan}) / count(*) AS percent FROM {t}"
    for t, cols in [
        ("logger_readings", [("station_id", 0), ("timestamp_utc", 0), ("water_temperature", 1), ("ph", 1), ("do_concentration", 1), ("turbidity", 1), ("sp_conductance", 1), ("loaded_at", 0)]),
        ("quality_samples", [("sample_id", 0), ("ph", 1), ("turbidity_ntu", 1), ("temperature_c", 1), ("do_mg_l", 1), ("bod_mg_l", 1), ("pollution_level", 0)]),
        ("disease_reports", [("record_id", 0), ("district", 0), ("report_year", 0), ("water_source", 0), ("ph", 1), ("turbidity_ntu", 1), ("do_mg_l", 1), ("temperature_c", 1), ("contaminant_ppm", 1), ("diarrheal_cases_per_100k", 1), ("cholera_cases_per_100k", 1), ("typhoid_cases_per_100k", 1)]),
    ]
    for c, isdbl in cols
    for nan in [" OR isnan(" + c + ")" if isdbl else ""]
)

# Median-filled reports with the ten features and the outbreak label.
DISEASE_ROWS_CTE = f"""
d AS (SELECT DISTINCT * FROM disease_reports),
m AS (SELECT median(ph) AS m_ph, median(turbidity_ntu) AS m_t, median(do_mg_l) AS m_do, median(temperature_c) AS m_temp,
             median(contaminant_ppm) AS m_ppm FROM d),
f AS (
  SELECT record_id, COALESCE(ph, m_ph) AS ph, COALESCE(turbidity_ntu, m_t) AS turbidity, COALESCE(do_mg_l, m_do) AS do_mg_l,
         COALESCE(temperature_c, m_temp) AS temperature,
         LEAST(GREATEST(COALESCE(contaminant_ppm, m_ppm) * 100.0 + 150.0, 50.0), 2000.0) AS tds,
         {_LABEL_SQL} AS disease_label
  FROM d, m
),
rows AS (
  SELECT record_id, ph, turbidity, do_mg_l, temperature, tds, abs(ph - 7.0) AS ph_deviation,
         turbidity * tds / 1000.0 AS turb_tds_interaction, GREATEST(8.0 - do_mg_l, 0.0) AS do_deficit,
         GREATEST(temperature - 25.0, 0.0) AS temp_stress,
         0.2 * abs(ph - 7.0) + 0.3 * turbidity + 0.2 * tds / 1000.0 + 0.3 * GREATEST(8.0 - do_mg_l, 0.0) AS wq_composite,
         disease_label
  FROM f
)"""

SAME_CLASS_NEIGHBORS_SQL = f"""WITH {DISEASE_ROWS_CTE},
pairs AS (
  SELECT a.record_id, b.record_id AS neighbor_id,
    sqrt((a.ph - b.ph) ** 2 + (a.turbidity - b.turbidity) ** 2 + (a.do_mg_l - b.do_mg_l) ** 2
      + (a.temperature - b.temperature) ** 2 + (a.tds - b.tds) ** 2 + (a.ph_deviation - b.ph_deviation) ** 2
      + (a.turb_tds_interaction - b.turb_tds_interaction) ** 2 + (a.do_deficit - b.do_deficit) ** 2
      + (a.temp_stress - b.temp_stress) ** 2 + (a.wq_composite - b.wq_composite) ** 2) AS distance
  FROM rows a JOIN rows b ON a.disease_label = b.disease_label AND a.record_id <> b.record_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY distance, neighbor_id) AS neighbor_rank FROM pairs)
SELECT record_id, CAST(neighbor_rank AS INTEGER) AS neighbor_rank, neighbor_id, distance FROM r WHERE neighbor_rank <= 5"""
