"""Training tables: the quality classifier's balanced table, the disease table
with oversampling, generated contamination rows and the DO imputer's stack.

All draws are hashed from row keys with seed 42, so reruns repeat exactly.
Each builder that a model evaluates takes its source rows as an argument, so
the model jobs can split first and build from training rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.constants import DEFAULT_SEED, DISEASE_FEATURES, QUALITY_CLIP
from limnos.functions.draws import normal, uniform, uniform_between
from limnos.operators import sampling
from limnos.operators.logger import canonical_logger
from limnos.plans import samples
from limnos.sources.files import write_dataset
from limnos.sources.tables import read_table
from limnos.session import cut_lineage

QUALITY_SENSORS = ["ph", "turbidity", "tds", "do_mg_l", "temperature"]
# Relative noise added to each quality training sensor.
QUALITY_NOISE = {"ph": 0.02, "turbidity": 0.03, "do_mg_l": 0.03, "temperature": 0.03}
# TDS drawn for laboratory samples: spread relative to the donor's std, relative jitter, clip.
DONOR_SPREAD = 0.35
DONOR_JITTER = 0.05
TDS_DRAW_CLIP = (100.0, 1500.0)
ROWS_PER_LEVEL = 350
# Disease classes topped up by oversampling, and the size they are topped up to.
SMOTE_CLASSES = (0, 1, 3)
SMOTE_TARGET = 1200


def _clip(c, lo: float, hi: float):
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


# ---------------------------------------------------------------- quality


def donor_stats(donor: DataFrame) -> DataFrame:
    """One row: mean and sample std of the donor's TDS."""
    return donor.agg(F.avg("tds").alias("_m"), F.stddev_samp("tds").alias("_s"))


def labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab samples with the four measured sensors present, canonical names."""
    q = samples.quality_samples(spark, data_dir)
    return q.select(
        "sample_id",
        "ph",
        F.col("turbidity_ntu").alias("turbidity"),
        "do_mg_l",
        F.col("temperature_c").alias("temperature"),
        "pollution_level",
    ).dropna(subset=["ph", "turbidity", "do_mg_l", "temperature"])


def with_drawn_tds(rows: DataFrame, donor: DataFrame, key, seed: int = DEFAULT_SEED) -> DataFrame:
    """TDS drawn from the donor: b ~ N(m, 0.35 s), plus N(0, 0.05 |b|), clipped to [100, 1500]."""
    stats = F.broadcast(donor_stats(donor))
    b = F.col("_m") + F.lit(DONOR_SPREAD) * F.col("_s") * normal(key, "tds-base", seed)
    d = rows.crossJoin(stats).withColumn("_b", b)
    tds = F.col("_b") + F.lit(DONOR_JITTER) * F.abs(F.col("_b")) * normal(key, "tds-jitter", seed)
    return d.withColumn("tds", _clip(tds, *TDS_DRAW_CLIP)).drop("_m", "_s", "_b")


def build_quality_table(labelled: DataFrame, donor: DataFrame, seed: int = DEFAULT_SEED, per_level: int = ROWS_PER_LEVEL) -> DataFrame:
    """Balanced (exactly ``per_level`` draws per level), TDS-completed, noised, clipped, shuffled."""
    drawn = sampling.balance_classes(labelled, "sample_id", "pollution_level", per_level, seed)
    key = [F.col("pollution_level"), F.col("_draw")]
    d = with_drawn_tds(drawn, donor, key, seed)
    for c, r in QUALITY_NOISE.items():
        d = d.withColumn(c, F.col(c) + normal(key, f"noise-{c}", seed) * F.abs(F.col(c)) * F.lit(r))
    for c in ("ph", "turbidity", "do_mg_l", "temperature"):
        d = d.withColumn(c, _clip(c, *QUALITY_CLIP[c]))
    d = d.withColumn("_order", uniform(key, "shuffle", seed))
    return d.orderBy("_order").select(*QUALITY_SENSORS, F.col("pollution_level").cast("int"))


def quality_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pollution-level classifier's balanced, TDS-completed and noised table."""
    return build_quality_table(labelled_quality(spark, data_dir), samples.donor_ingest(spark, data_dir))


def write_quality_training_set(spark: SparkSession, data_dir: str, out: str) -> None:
    write_dataset(quality_training_set(spark, data_dir).coalesce(1), out, fmt="csv")


# ---------------------------------------------------------------- disease


def build_disease_table(
    reports: DataFrame,
    medians: DataFrame | None = None,
    targets: dict[int, int] | None = None,
    seed: int = DEFAULT_SEED,
    k: int = 5,
) -> DataFrame:
    """Median-filled, featured, labelled reports plus SMOTE rows, shuffled.

    ``medians`` default to those of ``reports``; ``targets`` default to
    classes 0, 1 and 3 topped up to 1,200 rows.
    """
    med = medians if medians is not None else samples.disease_medians(reports)
    rows = cut_lineage(samples.disease_rows(reports, med))
    goal = targets if targets is not None else {c: SMOTE_TARGET for c in SMOTE_CLASSES}
    feats = list(DISEASE_FEATURES)
    synth = sampling.smote(rows, "record_id", "disease_label", feats, goal, k, seed)
    orig = rows.select("record_id", *feats, "disease_label", F.lit(False).alias("synthetic"), F.col("record_id").cast("string").alias("_k"))
    new = synth.select(
        "record_id", *feats, "disease_label", F.lit(True).alias("synthetic"),
        F.concat_ws(":", F.lit("s"), F.col("disease_label").cast("string"), F.col("_draw").cast("string")).alias("_k"),
    )
    out = orig.unionByName(new).withColumn("_order", uniform("_k", "shuffle", seed))
    return out.orderBy("_order").select("record_id", *feats, F.col("disease_label").cast("int"), "synthetic")


def disease_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disease model's table: originals (synthetic = false) and oversampled rows."""
    return build_disease_table(samples.disease_reports(spark, data_dir))


def write_disease_training_set(spark: SparkSession, data_dir: str, out: str) -> None:
    write_dataset(disease_training_set(spark, data_dir).coalesce(1), out, fmt="csv")


# ---------------------------------------------------------- contamination

CONTAMINATION_SENSORS = ["ph", "turbidity", "tds", "do_mg_l", "temperature"]
# Profile column prefix of each generated sensor.
PROFILE_PREFIX = {"ph": "ph", "turbidity": "turbidity", "tds": "tds", "do_mg_l": "do", "temperature": "temperature"}
SPREAD_FACTOR = 0.15
EXTRA_SPREAD_RATE = 0.05
BLEND_RATE = 0.10
BLEND_WEIGHT = (0.6, 0.8)
GENERATED_NOISE = 0.03
MISSING_RATE = 0.07
OUTLIER_RATE = 0.03
OUTLIER_FACTOR = (1.5, 2.5)
OUTLIER_SENSORS = ["ph", "turbidity", "tds", "do_mg_l"]
FIRST_HOUR = "2024-01-01 00:00:00"


def _draw_profile(prefix_cols, key, salt: str, seed: int):
    """One value per sensor: N(mean, s), 5 % with U(-2s, 2s) added, clipped to [min, max]."""
    out = {}
    for c in CONTAMINATION_SENSORS:
        p = PROFILE_PREFIX[c]
        lo, hi, mean = prefix_cols(f"{p}_min"), prefix_cols(f"{p}_max"), prefix_cols(f"{p}_mean")
        s = F.lit(SPREAD_FACTOR) * (hi - lo)
        v = mean + s * normal(key, f"{salt}-{c}", seed)
        extra = (uniform(key, f"{salt}-{c}-extra", seed) * F.lit(4.0) - F.lit(2.0)) * s
        v = F.when(uniform(key, f"{salt}-{c}-extra-pick", seed) < EXTRA_SPREAD_RATE, v + extra).otherwise(v)
        out[c] = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
    return out


def build_contamination_table(profiles: DataFrame, n: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled rows generated from the class profiles (see module notes of each step)."""
    p = profiles.withColumn("_count", F.floor(F.col("share") * F.lit(float(n))).cast("long"))
    p = p.withColumn("_type_rank", F.dense_rank().over(Window.orderBy("contamination_type")) - 1)
    rows = p.select("*", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)).alias("_j")).where(F.col("_count") > 0)
    key = [F.col("contamination_type"), F.col("_j")]
    own = _draw_profile(lambda c: F.col(c), key, "own", seed)
    rows = rows.select("contamination_type", "_j", "_type_rank", *[own[c].alias(c) for c in CONTAMINATION_SENSORS])
    # Blend 10 % of non-safe rows with a fresh draw from another non-safe type.
    others = profiles.where(F.col("contamination_type") != "safe")
    others = others.withColumn("_other_rank", F.row_number().over(Window.orderBy("contamination_type")) - 1)
    n_other = others.count()
    blend = (F.col("contamination_type") != "safe") & (uniform(key, "blend-pick", seed) < BLEND_RATE)
    # Pick one of the other non-safe types uniformly.
    rows = rows.withColumn("_blend", blend)
    own_rank = F.col("_own_other_rank")
    pick = F.floor(uniform(key, "blend-type", seed) * F.lit(float(max(n_other - 1, 1)))).cast("int")
    rows = rows.join(F.broadcast(others.select(F.col("contamination_type"), F.col("_other_rank").alias("_own_other_rank"))), "contamination_type", "left")
    target = F.when(own_rank.isNull(), pick).when(pick >= own_rank, pick + 1).otherwise(pick)
    rows = rows.withColumn("_other_rank", F.when(F.col("_blend"), target))
    prof_cols = [F.col(c).alias(f"_o_{c}") for c in others.columns if c not in ("contamination_type", "share", "_other_rank")]
    rows = rows.join(F.broadcast(others.select("_other_rank", *prof_cols)), "_other_rank", "left")
    fresh = _draw_profile(lambda c: F.col(f"_o_{c}"), key, "blend", seed)
    w = uniform_between(key, "blend-weight", *BLEND_WEIGHT, seed=seed)
    for c in CONTAMINATION_SENSORS:
        rows = rows.withColumn(c, F.when(F.col("_blend"), w * F.col(c) + (F.lit(1.0) - w) * fresh[c]).otherwise(F.col(c)))
    for c in CONTAMINATION_SENSORS:
        rows = rows.withColumn(c, F.col(c) + normal(key, f"noise-{c}", seed) * F.abs(F.col(c)) * F.lit(GENERATED_NOISE))
    # Distinct hourly times, in generation order (by type, then draw).
    offsets = p.select("contamination_type", "_count", F.sum("_count").over(Window.orderBy("contamination_type").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    rows = rows.join(F.broadcast(offsets.select("contamination_type", F.coalesce("_before", F.lit(0)).alias("_before"))), "contamination_type")
    idx = F.col("_before") + F.col("_j")
    ts = F.timestamp_micros(F.unix_micros(F.lit(FIRST_HOUR).cast("timestamp")) + idx * F.lit(3_600_000_000))
    rows = rows.withColumn("ts", ts)
    secs = F.unix_seconds("ts")
    day = F.dayofyear(F.date_from_unix_date(F.floor(secs / 86400).cast("int")))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600)
    rows = rows.withColumn("temperature", F.col("temperature") + F.lit(3.0) * F.sin(F.lit(2 * math.pi) * day / F.lit(365.0)))
    d = F.col("do_mg_l") + F.lit(0.5) * F.sin(F.lit(2 * math.pi) * hour / F.lit(24.0))
    rows = rows.withColumn("do_mg_l", F.when(d < 0, F.lit(0.0)).otherwise(d))
    # Gaps: each sensor cell blanked independently.
    for c in CONTAMINATION_SENSORS:
        rows = rows.withColumn(c, F.when(uniform(key, f"blank-{c}", seed) >= MISSING_RATE, F.col(c)))
    # Outliers: floor(3 %) distinct rows, one sensor scaled by U(1.5, 2.5).
    total = p.agg(F.sum("_count")).first()[0] or 0
    m = int(math.floor(OUTLIER_RATE * total))
    rows = rows.withColumn("_ou", uniform(key, "outlier-row", seed)).withColumn("_g", F.lit(0))
    rows = sampling.ranked_within(rows, "_g", "_ou", "ts")
    chosen = F.floor(uniform(key, "outlier-sensor", seed) * F.lit(len(OUTLIER_SENSORS))).cast("int")
    factor = uniform_between(key, "outlier-factor", *OUTLIER_FACTOR, seed=seed)
    for i, c in enumerate(OUTLIER_SENSORS):
        rows = rows.withColumn(c, F.when((F.col("_rank") < m) & (chosen == i), F.col(c) * factor).otherwise(F.col(c)))
    rows = rows.withColumn("_order", uniform(key, "shuffle", seed))
    return rows.orderBy("_order").select(*CONTAMINATION_SENSORS, "ts", "contamination_type")


def contamination_training_set(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """Labelled contamination rows generated from the class profiles."""
    return build_contamination_table(read_table(spark, data_dir, "contamination_profiles"), n)


def write_contamination_training_set(spark: SparkSession, data_dir: str, out: str) -> None:
    write_dataset(contamination_training_set(spark, data_dir).coalesce(1), out, fmt="csv")


# ------------------------------------------------------------ DO imputer

DO_COLUMNS = ["source", "ph", "temperature", "tds", "do_mg_l"]
# Stand-ins for the logger TDS mean and std when no logger rows exist.
FALLBACK_TDS_MEAN = 450.0
FALLBACK_TDS_STD = 120.0


def build_do_table(logger_lines: DataFrame, reports: DataFrame, quality: DataFrame | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stack every source that has DO with pH, temperature and TDS; incomplete rows dropped."""
    logger = logger_lines.select(F.lit("logger").alias("source"), "ph", "temperature", "tds", "do_mg_l")
    disease = reports.select(
        F.lit("disease").alias("source"), "ph", F.col("temperature_c").alias("temperature"), F.col("contaminant_ppm").alias("tds"), "do_mg_l"
    )
    out = logger.unionByName(disease)
    if quality is not None:
        stats = logger_lines.agg(
            F.coalesce(F.avg("tds"), F.lit(FALLBACK_TDS_MEAN)).alias("_m"),
            F.coalesce(F.stddev_samp("tds"), F.lit(FALLBACK_TDS_STD)).alias("_s"),
        )
        q = quality.crossJoin(F.broadcast(stats))
        base = _clip(F.col("_m") - F.lit(60.0) * (F.col("do_mg_l") - F.lit(6.0)), 100.0, 1800.0)
        tds = _clip(base + F.lit(0.25) * F.col("_s") * normal("sample_id", "do-tds", seed), 80.0, 2000.0)
        out = out.unionByName(q.select(F.lit("quality").alias("source"), "ph", F.col("temperature_c").alias("temperature"), tds.alias("tds"), "do_mg_l"))
    return out.dropna(subset=["ph", "temperature", "tds", "do_mg_l"])


def do_training_set(spark: SparkSession, data_dir: str, include_quality: bool = False) -> DataFrame:
    """The DO imputer's training stack (logger and disease sources by default)."""
    lines = canonical_logger(read_table(spark, data_dir, "logger_readings"))
    quality = samples.quality_samples(spark, data_dir) if include_quality else None
    return build_do_table(lines, samples.disease_reports(spark, data_dir), quality)


DO_TRAINING_SET_SQL = """WITH lines AS (SELECT DISTINCT * FROM logger_readings),
logger AS (
  SELECT 'logger' AS source, CASE WHEN isnan(ph) OR isinf(ph) THEN NULL ELSE ph END AS ph,
    CASE WHEN isnan(water_temperature) OR isinf(water_temperature) THEN NULL ELSE water_temperature END AS temperature,
    CASE WHEN isnan(sp_conductance) OR isinf(sp_conductance) THEN NULL ELSE sp_conductance END * 640.0 AS tds,
    CASE WHEN isnan(do_concentration) OR isinf(do_concentration) THEN NULL ELSE do_concentration END AS do_mg_l
  FROM lines),
disease AS (SELECT 'disease' AS source, ph, temperature_c AS temperature, contaminant_ppm AS tds, do_mg_l FROM (SELECT DISTINCT * FROM disease_reports))
SELECT * FROM (SELECT * FROM logger UNION ALL SELECT * FROM disease)
WHERE ph IS NOT NULL AND temperature IS NOT NULL AND tds IS NOT NULL AND do_mg_l IS NOT NULL"""
