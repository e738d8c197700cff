"""Jobs over the data-logger history: readings, gap filling, the three-hourly
series and everything derived from it (summaries, episodes, sequences,
baselines and their evaluation).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the raw
tables are read from ``data_dir`` with declared schemas.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.constants import POLLUTION_LEVELS, SENSORS, UNSAFE_WQI, WQI_PARAMETERS
from limnos.functions.wqi import band, band_code, wqi
from limnos.operators import evaluation as ev
from limnos.operators import timeseries as tsops
from limnos.operators.logger import canonical_logger, latest_per_key
from limnos.sources.files import write_dataset
from limnos.sources.tables import read_table
from limnos.sources.upsert import upsert_logger
from limnos.session import work_path

# Turbidity assumed where the logger recorded none.
DEFAULT_TURBIDITY = 0.5


# ---------------------------------------------------------------- readings


def logger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical logger lines, exact repeats once (see ``canonical_logger``)."""
    return canonical_logger(read_table(spark, data_dir, "logger_readings"))


def logger_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed readings table: one row per (station_id, ts), latest load wins.

    Exact repeats need no separate pass: identical lines tie and give the
    same winner, so the keyed aggregate is the only shuffle.
    """
    raw = read_table(spark, data_dir, "logger_readings")
    return latest_per_key(canonical_logger(raw, collapse_repeats=False))


def logger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logger lines typed, renamed and converted to the canonical layout."""
    return logger_lines(spark, data_dir)


def write_logger_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the canonical logger table as Parquet, partitioned by reading date."""
    lines = logger_lines(spark, data_dir).withColumn("ts_date", F.to_date("ts"))
    write_dataset(lines, out, fmt="parquet", partition_by=["ts_date"])


def logger_upsert(spark: SparkSession, data_dir: str, batch_seconds: int = 86400) -> DataFrame:
    """Merge logger lines day by day (by load time) into the keyed readings table.

    The table lives in the session's checkpoint folder; a rerun resumes
    after the last merged batch, and a re-merged batch changes nothing.
    """
    src = f"{data_dir.rstrip('/')}/logger_readings.parquet"
    target = work_path(spark, "logger_upsert", src, str(batch_seconds))
    lines = canonical_logger(read_table(spark, data_dir, "logger_readings"), collapse_repeats=False)
    return upsert_logger(spark, lines, target, batch_seconds=batch_seconds)


def wqi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading scored with the water quality index and its band."""
    r = logger_readings(spark, data_dir)
    return r.select("station_id", "ts", wqi().alias("wqi")).withColumn("band", band("wqi"))


def raw_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line keys and times: counting them bounds the rows of any (station, chunk)."""
    return read_table(spark, data_dir, "logger_readings").select("station_id", F.col("timestamp_utc").alias("ts"))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gaps filled from the same station's neighbouring readings; filled DO flagged."""
    r = logger_readings(spark, data_dir)
    return tsops.fill_gaps(r, sizing=raw_sizing(spark, data_dir)).select("station_id", "ts", *SENSORS, "do_imputed")


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day with readings: hours that reported and the share of the 24.

    A logger that reports hourly should fill every hour; gaps show outages
    and lost transmissions. Counts distinct hours, so a station logging many
    times an hour counts each hour once.
    """
    r = logger_readings(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    hour = F.floor(F.unix_seconds("ts") / 3600)
    per = r.groupBy("station_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct(hour).alias("hours_reported")
    )
    return per.withColumn("coverage", F.col("hours_reported") / F.lit(24.0))


# ------------------------------------------------------------------ series


def prepare_series(readings: DataFrame, sizing: DataFrame | None = None) -> DataFrame:
    """Readings to the gap-filled three-hourly series with WQI and band.

    Missing turbidity becomes 0.5; pH, temperature, TDS and DO are filled
    forward then backward per station; rows still incomplete are dropped;
    the rest are averaged per station and three-hour bucket. The fill and
    the average share one partitioning by (station, bucket).
    """
    r = readings.withColumn("turbidity", F.coalesce(F.col("turbidity"), F.lit(DEFAULT_TURBIDITY)))
    filled = tsops.fill_gaps(r, keep_chunk=True, sizing=sizing)
    complete = filled.dropna(subset=list(SENSORS))
    return tsops.resample(complete, chunk_col="_chunk")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_series(logger_readings(spark, data_dir), sizing=raw_sizing(spark, data_dir))


def series_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster's input: gap-filled three-hourly series per station."""
    return series(spark, data_dir)


def write_series(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the three-hourly series as Parquet, partitioned by bucket date."""
    s = series(spark, data_dir).withColumn("bucket_date", F.to_date("bucket_start"))
    write_dataset(s, out, fmt="parquet", partition_by=["bucket_date"])


def station_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: periods, mean and worst WQI, and periods per band."""
    s = series(spark, data_dir)
    return s.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.avg("wqi").alias("mean_wqi"),
        F.min("wqi").alias("min_wqi"),
        F.count(F.when(F.col("band") == "Safe", 1)).alias("safe_buckets"),
        F.count(F.when(F.col("band") == "Degrading", 1)).alias("degrading_buckets"),
        F.count(F.when(F.col("band") == "Unsafe", 1)).alias("unsafe_buckets"),
    )


def station_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: size, time range, WQI range and days covered (rows x 3 / 24)."""
    s = series(spark, data_dir)
    return s.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("bucket_start").alias("first_bucket"),
        F.max("bucket_start").alias("last_bucket"),
        F.avg("wqi").alias("wqi_mean"),
        F.min("wqi").alias("wqi_min"),
        F.max("wqi").alias("wqi_max"),
    ).withColumn("days_covered", F.col("rows").cast("double") * F.lit(3.0) / F.lit(24.0))


def degradation_episodes(spark: SparkSession, data_dir: str, min_length: int = 24) -> DataFrame:
    """Long falling stretches without an Unsafe period."""
    return tsops.degradation_episodes(series(spark, data_dir), min_length=min_length)


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: episode count and mean length in periods and hours."""
    ep = degradation_episodes(spark, data_dir)
    return ep.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("episodes"), F.avg("length").alias("mean_length")
    ).withColumn("mean_length_hours", F.col("mean_length") * F.lit(3.0))


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast windows with the anchor's own WQI (``anchor_wqi``) kept."""
    return tsops.forecast_sequences(series(spark, data_dir))


def forecast_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-period input windows, the next four WQI values, and a time-ordered split."""
    return sequences(spark, data_dir).drop("anchor_wqi")


def scaling_stats(seqs: DataFrame) -> DataFrame:
    """Per-sensor mean and population std over every element of the training windows."""
    elems = seqs.where(F.col("split") == "train").select(F.inline("history"))
    long = elems.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in SENSORS])).alias("e")
    ).select("e.*")
    stats = long.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    return stats.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def sequence_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster's per-sensor standardisation, fitted on training windows only."""
    return scaling_stats(sequences(spark, data_dir))


def hindsight_time_to_unsafe(spark: SparkSession, data_dir: str, threshold: float = UNSAFE_WQI) -> DataFrame:
    """For each period, whether and when the next twelve hours fell below the threshold."""
    return tsops.hindsight_time_to_unsafe(series(spark, data_dir), threshold=threshold)


# Follow-up check per band: monitor safe water, forecast degrading water,
# look for the contamination source of unsafe water.
ROUTES = {"Safe": "monitor", "Degrading": "forecast", "Unsafe": "contamination"}


def reading_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each period to its follow-up check; the disease check always runs."""
    s = series(spark, data_dir)
    route = F.when(F.col("band") == "Safe", ROUTES["Safe"]).when(F.col("band") == "Degrading", ROUTES["Degrading"]).when(
        F.col("band") == "Unsafe", ROUTES["Unsafe"]
    )
    return s.select("station_id", "bucket_start", "band", route.alias("route"), F.lit(True).alias("run_disease"))


# -------------------------------------------------- band-persistence baseline


def persistence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive periods: the later band is actual, the earlier one the prediction."""
    p = tsops.consecutive_pairs(series(spark, data_dir))
    return p.select(band_code("band").alias("actual"), band_code("prev_band").alias("predicted"), "prev_wqi", "band")


def band_persistence_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(persistence_pairs(spark, data_dir), classes=[0, 1, 2])


def band_persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(persistence_pairs(spark, data_dir))


def band_persistence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(persistence_pairs(spark, data_dir), labels=POLLUTION_LEVELS)


def unsafe_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 100 - current WQI against 'the next period is Unsafe'."""
    p = persistence_pairs(spark, data_dir)
    return p.select((F.col("band") == "Unsafe").cast("int").alias("label"), (F.lit(100.0) - F.col("prev_wqi")).alias("score"))


def unsafe_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(unsafe_warning_scores(spark, data_dir))


def unsafe_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(unsafe_warning_scores(spark, data_dir))


def persistence_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences with the repeat-current-WQI forecast."""
    s = sequences(spark, data_dir)
    return s.withColumn("forecast", F.array_repeat(F.col("anchor_wqi"), 4))


def persistence_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.forecast_error(persistence_forecasts(spark, data_dir))


def persistence_crossing_error(spark: SparkSession, data_dir: str, threshold: float = UNSAFE_WQI) -> DataFrame:
    test = persistence_forecasts(spark, data_dir).where(F.col("split") == "test")
    return ev.crossing_error(test, threshold=threshold)


# ------------------------------------------------------------ reference SQL


def _sql_sub_index(x: str, lo: float, hi: float) -> str:
    mid, half = (lo + hi) / 2.0, (hi - lo) / 2.0
    below = f"100.0 * exp(-({x}))" if lo == 0 else f"100.0 * exp(-(({lo!r} - {x}) / {lo!r}))"
    return (
        f"CASE WHEN {x} < {lo!r} THEN {below} "
        f"WHEN {x} > {hi!r} THEN 100.0 * exp(-(({x} - {hi!r}) / {hi!r})) "
        f"ELSE 100.0 * (1.0 - 0.2 * abs({x} - {mid!r}) / {half!r}) END"
    )


# The index over columns ph, turbidity, tds, do_mg_l, temperature.
WQI_SQL_EXPR = " + ".join(f"{w!r} * ({_sql_sub_index(c, lo, hi)})" for c, (w, lo, hi) in WQI_PARAMETERS.items())
BAND_SQL_EXPR = "CASE WHEN {x} >= 70 THEN 'Safe' WHEN {x} >= 50 THEN 'Degrading' WHEN {x} IS NOT NULL THEN 'Unsafe' END"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


# Canonical logger lines (exact repeats once) and the keyed readings table.
LOGGER_LINES_CTE = f"""
lines AS (
  SELECT DISTINCT station_id, timestamp_utc, water_temperature, ph, do_concentration, turbidity, sp_conductance, loaded_at
  FROM logger_readings
),
canon AS (
  SELECT station_id, timezone('UTC', timestamp_utc) AS ts,
         {_nn('ph')} AS ph, {_nn('turbidity')} AS turbidity, {_nn('sp_conductance')} * 640.0 AS tds,
         {_nn('do_concentration')} AS do_mg_l, {_nn('water_temperature')} AS temperature,
         0 AS do_imputed, timezone('UTC', loaded_at) AS loaded_at
  FROM lines
),
readings AS (
  SELECT station_id, ts, ph, turbidity, tds, do_mg_l, temperature, do_imputed, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY loaded_at DESC, ph DESC NULLS LAST,
      turbidity DESC NULLS LAST, tds DESC NULLS LAST, do_mg_l DESC NULLS LAST, temperature DESC NULLS LAST) AS rn
    FROM canon) WHERE rn = 1
)"""

LOGGER_INGEST_SQL = f"WITH {LOGGER_LINES_CTE} SELECT * FROM canon"
LOGGER_UPSERT_SQL = f"WITH {LOGGER_LINES_CTE} SELECT * FROM readings"

WQI_SCORES_SQL = f"""WITH {LOGGER_LINES_CTE},
scored AS (SELECT station_id, ts, {WQI_SQL_EXPR} AS wqi FROM readings)
SELECT station_id, ts, wqi, {BAND_SQL_EXPR.format(x='wqi')} AS band FROM scored"""

_FILL = ", ".join(
    f"COALESCE({c}, last_value({c} IGNORE NULLS) OVER wf, first_value({c} IGNORE NULLS) OVER wb) AS {c}"
    for c in ("ph", "temperature", "tds", "do_mg_l")
)
FILL_CTE = f"""
filled AS (
  SELECT station_id, ts, turbidity_in AS turbidity, {_FILL}, do_mg_l AS do_raw
  FROM (SELECT *, turbidity AS turbidity_in FROM readings_in)
  WINDOW wf AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""

GAP_FILL_SQL = f"""WITH {LOGGER_LINES_CTE},
readings_in AS (SELECT * FROM readings), {FILL_CTE}
SELECT station_id, ts, ph, turbidity, tds, do_mg_l, temperature,
       CASE WHEN do_raw IS NULL AND do_mg_l IS NOT NULL THEN 1 ELSE 0 END AS do_imputed
FROM filled"""

SERIES_CTE = f"""{LOGGER_LINES_CTE},
readings_in AS (SELECT station_id, ts, ph, COALESCE(turbidity, 0.5) AS turbidity, tds, do_mg_l, temperature FROM readings),
{FILL_CTE},
complete AS (
  SELECT *, CASE WHEN do_raw IS NULL AND do_mg_l IS NOT NULL THEN 1 ELSE 0 END AS do_imputed FROM filled
  WHERE ph IS NOT NULL AND turbidity IS NOT NULL AND tds IS NOT NULL AND do_mg_l IS NOT NULL AND temperature IS NOT NULL
),
means AS (
  SELECT station_id, make_timestamp(CAST(floor(epoch_us(ts) / 10800000000) AS BIGINT) * 10800000000) AS bucket_start,
         avg(CAST(ph AS DECIMAL(24,12)))::DOUBLE AS ph, avg(CAST(turbidity AS DECIMAL(24,12)))::DOUBLE AS turbidity,
         avg(CAST(tds AS DECIMAL(24,12)))::DOUBLE AS tds, avg(CAST(do_mg_l AS DECIMAL(24,12)))::DOUBLE AS do_mg_l,
         avg(CAST(temperature AS DECIMAL(24,12)))::DOUBLE AS temperature,
         CAST(max(do_imputed) AS INTEGER) AS do_imputed, count(*) AS readings
  FROM complete GROUP BY 1, 2
),
series AS (
  SELECT *, {BAND_SQL_EXPR.format(x='wqi')} AS band FROM (SELECT *, {WQI_SQL_EXPR} AS wqi FROM means)
)"""

SERIES_PREPARATION_SQL = f"WITH {SERIES_CTE} SELECT * FROM series"

STATION_BAND_SUMMARY_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, count(*) AS buckets, avg(wqi) AS mean_wqi, min(wqi) AS min_wqi,
       count(*) FILTER (WHERE band = 'Safe') AS safe_buckets,
       count(*) FILTER (WHERE band = 'Degrading') AS degrading_buckets,
       count(*) FILTER (WHERE band = 'Unsafe') AS unsafe_buckets
FROM series GROUP BY station_id"""

STATION_SERIES_SUMMARY_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, count(*) AS rows, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       avg(wqi) AS wqi_mean, min(wqi) AS wqi_min, max(wqi) AS wqi_max, count(*) * 3.0e0 / 24.0e0 AS days_covered
FROM series GROUP BY station_id"""

EPISODES_CTE = f"""{SERIES_CTE},
pos AS (
  SELECT *, row_number() OVER w - 1 AS i,
         sum(CASE WHEN band = 'Unsafe' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM series WINDOW w AS (PARTITION BY station_id ORDER BY bucket_start)
),
runs AS (
  SELECT station_id, run, min(i) AS start_idx, max(i) AS end_idx, arg_min(wqi, i) AS start_wqi, arg_max(wqi, i) AS end_wqi,
         min(bucket_start) AS start_bucket, max(bucket_start) AS end_bucket
  FROM pos WHERE band <> 'Unsafe' GROUP BY station_id, run
),
episodes AS (
  SELECT station_id, start_idx, end_idx, end_idx - start_idx + 1 AS length, start_wqi, end_wqi,
         start_wqi - end_wqi AS wqi_drop, start_bucket, end_bucket
  FROM runs WHERE end_idx - start_idx + 1 >= 24 AND start_wqi > end_wqi
)"""

DEGRADATION_EPISODES_SQL = f"WITH {EPISODES_CTE} SELECT * FROM episodes"

EPISODE_SUMMARY_SQL = f"""WITH {EPISODES_CTE}
SELECT station_id, count(*) AS episodes, avg(length) AS mean_length, avg(length) * 3.0 AS mean_length_hours
FROM episodes GROUP BY station_id"""

SEQUENCES_CTE = f"""{SERIES_CTE},
numbered AS (
  SELECT *, row_number() OVER w - 1 AS r, count(*) OVER (PARTITION BY station_id) AS n,
    list({{'ph': ph, 'turbidity': turbidity, 'tds': tds, 'do_mg_l': do_mg_l, 'temperature': temperature}})
      OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS history,
    [lead(wqi, 1) OVER w, lead(wqi, 2) OVER w, lead(wqi, 3) OVER w, lead(wqi, 4) OVER w] AS target
  FROM series WINDOW w AS (PARTITION BY station_id ORDER BY bucket_start)
),
seqs AS (
  SELECT station_id, bucket_start AS anchor_bucket, history, target, wqi AS anchor_wqi, r - 3 AS q,
         count(*) OVER (PARTITION BY station_id) AS m
  FROM numbered WHERE r >= 3 AND r <= n - 5
),
split_seqs AS (
  SELECT *, CASE WHEN q < floor(0.7e0 * m) THEN 'train'
                 WHEN q < floor(0.7e0 * m) + floor(0.15e0 * m) THEN 'val' ELSE 'test' END AS split
  FROM seqs
)"""

FORECAST_SEQUENCES_SQL = f"WITH {SEQUENCES_CTE} SELECT station_id, anchor_bucket, history, target, split FROM split_seqs"

SEQUENCE_SCALING_STATS_SQL = f"""WITH {SEQUENCES_CTE},
elems AS (SELECT unnest(history, recursive := true) FROM split_seqs WHERE split = 'train'),
long AS (
  SELECT 'ph' AS feature, ph AS x FROM elems UNION ALL SELECT 'turbidity', turbidity FROM elems
  UNION ALL SELECT 'tds', tds FROM elems UNION ALL SELECT 'do_mg_l', do_mg_l FROM elems
  UNION ALL SELECT 'temperature', temperature FROM elems
)
SELECT feature, avg(x) AS mean, stddev_pop(x) AS std,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long GROUP BY feature"""

HINDSIGHT_TIME_TO_UNSAFE_SQL = f"""WITH {SERIES_CTE},
f AS (
  SELECT station_id, bucket_start,
    [lead(wqi, 1) OVER w, lead(wqi, 2) OVER w, lead(wqi, 3) OVER w, lead(wqi, 4) OVER w] AS f
  FROM series WINDOW w AS (PARTITION BY station_id ORDER BY bucket_start)
),
g AS (
  SELECT *, CASE WHEN f[1] < 50 THEN 0 WHEN f[2] < 50 THEN 1 WHEN f[3] < 50 THEN 2 WHEN f[4] < 50 THEN 3 END AS i
  FROM f WHERE f[4] IS NOT NULL
)
SELECT station_id, bucket_start, i IS NOT NULL AS will_become_unsafe, CAST(3 * i AS INTEGER) AS hours_to_unsafe,
  bucket_start + to_hours(CAST(3 * i AS BIGINT)) AS estimated_unsafe_time,
  CASE WHEN i IS NOT NULL THEN f[i + 1] END AS unsafe_wqi,
  CASE WHEN i IS NOT NULL AND 3 * i < 6 THEN 'CRITICAL' WHEN i IS NOT NULL THEN 'WARNING' ELSE 'NORMAL' END AS alert_level,
  CASE WHEN i IS NULL THEN f[4] END AS final_wqi,
  CASE WHEN i IS NULL THEN CASE WHEN f[4] >= 70 THEN 'Safe' ELSE 'Degrading' END END AS outlook
FROM g"""

READING_ROUTING_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, bucket_start, band,
  CASE band WHEN 'Safe' THEN 'monitor' WHEN 'Degrading' THEN 'forecast' WHEN 'Unsafe' THEN 'contamination' END AS route,
  true AS run_disease
FROM series"""

PAIRS_CTE = f"""{SERIES_CTE},
pairs0 AS (
  SELECT band, wqi, lag(band) OVER w AS prev_band, lag(wqi) OVER w AS prev_wqi
  FROM series WINDOW w AS (PARTITION BY station_id ORDER BY bucket_start)
),
pairs AS (
  SELECT CASE band WHEN 'Safe' THEN 0 WHEN 'Degrading' THEN 1 ELSE 2 END AS actual,
         CASE prev_band WHEN 'Safe' THEN 0 WHEN 'Degrading' THEN 1 ELSE 2 END AS predicted,
         band, prev_wqi
  FROM pairs0 WHERE prev_band IS NOT NULL
),
per_class AS (
  SELECT code, sum(ok) AS correct, sum(is_pred) AS n_pred, sum(is_actual) AS support FROM (
    SELECT actual AS code, 1 AS is_actual, 0 AS is_pred, CASE WHEN actual = predicted THEN 1 ELSE 0 END AS ok FROM pairs
    UNION ALL SELECT predicted, 0, 1, 0 FROM pairs) GROUP BY code
),
prf AS (
  SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM (
    SELECT code, support, correct,
      CASE WHEN n_pred > 0 THEN correct / n_pred ELSE 0.0 END AS p,
      CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS r FROM per_class)
)"""

BAND_PERSISTENCE_CONFUSION_SQL = f"""WITH {PAIRS_CTE},
grid AS (SELECT a.x AS actual, p.x AS predicted FROM (VALUES (0), (1), (2)) a(x), (VALUES (0), (1), (2)) p(x)),
counts AS (SELECT actual, predicted, count(*) AS n FROM pairs GROUP BY ALL),
m AS (SELECT g.actual, g.predicted, CAST(COALESCE(n, 0) AS BIGINT) AS count FROM grid g LEFT JOIN counts USING (actual, predicted))
SELECT actual, predicted, count,
  CASE WHEN sum(count) OVER (PARTITION BY actual) > 0 THEN 100.0 * count / sum(count) OVER (PARTITION BY actual) END AS percent_of_actual
FROM m"""

BAND_PERSISTENCE_METRICS_SQL = f"""WITH {PAIRS_CTE}
SELECT CAST(sum(support) AS BIGINT) AS pairs, sum(correct) / sum(support) AS accuracy,
  sum(p * support) / sum(support) AS precision_w, sum(r * support) / sum(support) AS recall_w,
  sum(f1 * support) / sum(support) AS f1_w
FROM prf HAVING sum(support) > 0"""

BAND_PERSISTENCE_REPORT_SQL = f"""WITH {PAIRS_CTE}
SELECT CASE code WHEN 0 THEN 'Safe' WHEN 1 THEN 'Degrading' ELSE 'Unsafe' END AS label,
       p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM prf
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT) FROM prf
UNION ALL SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM prf"""

ROC_CTE = f"""{PAIRS_CTE},
scored AS (SELECT CASE WHEN band = 'Unsafe' THEN 1 ELSE 0 END AS label, 100.0 - prev_wqi AS score FROM pairs),
totals AS (SELECT sum(label) AS P, sum(1 - label) AS N FROM scored),
per_score AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY score),
points AS (
  SELECT score AS threshold, pos, neg,
    sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
    sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg
  FROM per_score
),
curve AS (
  SELECT threshold, cum_neg / N AS fpr, cum_pos / P AS tpr FROM points, totals WHERE P > 0 AND N > 0
)"""

UNSAFE_ROC_CURVE_SQL = f"WITH {ROC_CTE} SELECT threshold, fpr, tpr FROM curve"

UNSAFE_ROC_AUC_SQL = f"""WITH {ROC_CTE},
ordered AS (
  SELECT fpr, tpr, COALESCE(lag(fpr) OVER (ORDER BY threshold DESC), 0.0) AS fpr0,
         COALESCE(lag(tpr) OVER (ORDER BY threshold DESC), 0.0) AS tpr0
  FROM curve
)
SELECT sum((fpr - fpr0) * (tpr + tpr0) / 2.0) AS auc FROM ordered HAVING count(*) > 0"""

PERSISTENCE_FORECAST_ERROR_SQL = f"""WITH {SEQUENCES_CTE}
SELECT split, count(*) AS sequences,
  avg((abs(target[1] - anchor_wqi) + abs(target[2] - anchor_wqi) + abs(target[3] - anchor_wqi) + abs(target[4] - anchor_wqi)) / 4.0) AS mae
FROM split_seqs GROUP BY split"""

PERSISTENCE_CROSSING_ERROR_SQL = f"""WITH {SEQUENCES_CTE},
t AS (
  SELECT CASE WHEN target[1] < 50 THEN 0 WHEN target[2] < 50 THEN 1 WHEN target[3] < 50 THEN 2 WHEN target[4] < 50 THEN 3 END AS ti,
         CASE WHEN anchor_wqi < 50 THEN 0 END AS pi
  FROM split_seqs WHERE split = 'test'
)
SELECT count(*) AS cases, count(pi) AS detected, count(*) - count(pi) AS missed,
  avg(CASE WHEN pi IS NOT NULL THEN abs(ti - pi) * 3.0 END) AS mae_hours,
  avg(CASE WHEN pi IS NOT NULL THEN ti * 3.0 END) AS mean_true_hours,
  avg(CASE WHEN pi IS NOT NULL THEN pi * 3.0 END) AS mean_pred_hours
FROM t WHERE ti IS NOT NULL"""

STATION_COVERAGE_SQL = f"""WITH {LOGGER_LINES_CTE}
SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       count(DISTINCT floor(epoch(ts) / 3600)) AS hours_reported,
       count(DISTINCT floor(epoch(ts) / 3600)) / 24.0 AS coverage
FROM readings GROUP BY 1, 2"""
