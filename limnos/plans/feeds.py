"""Jobs over landed telemetry polls: canonical live readings, rejects, entry
copies, delivery profile, latest snapshot, trailing history, three-hour means
and status-page tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.constants import STATUS_RANGES
from limnos.functions import display
from limnos.operators import feed as feedops
from limnos.operators import timeseries as tsops
from limnos.sources.files import write_dataset
from limnos.sources.tables import read_table
from limnos.plans.history import BAND_SQL_EXPR, WQI_SQL_EXPR

# ---------------------------------------------------------------- readings


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_envelopes")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def live_readings(spark: SparkSession, data_dir: str, raw: bool = False) -> DataFrame:
    """Accepted live readings, one per (station_id, entry_id); with ``raw``, the channel and feed entry as landed too."""
    readings, _ = feedops.ingest_feed(envelopes(spark, data_dir), stations(spark, data_dir), raw)
    return readings


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed polls to one canonical reading per station entry."""
    return live_readings(spark, data_dir)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates that cannot be used, with the reason, for quarantine."""
    _, rejects = feedops.ingest_feed(envelopes(spark, data_dir), stations(spark, data_dir))
    return rejects


def write_feed_ingest(spark: SparkSession, data_dir: str, readings_out: str, rejects_out: str) -> None:
    """Write the readings and quarantine tables; rerunning overwrites with the same rows."""
    readings, rejects = feedops.ingest_feed(envelopes(spark, data_dir), stations(spark, data_dir))
    write_dataset(readings, readings_out, fmt="parquet")
    write_dataset(rejects, rejects_out, fmt="parquet")


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected entries per channel and reason."""
    return feedops.reject_summary(envelopes(spark, data_dir), stations(spark, data_dir))


def entry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct telemetry entry once, with its copies and landing span."""
    return feedops.entry_copies(envelopes(spark, data_dir))


def feed_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each channel's polls deliver entries, and how late."""
    return feedops.delivery_profile(envelopes(spark, data_dir))


def latest_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest accepted live reading."""
    return feedops.latest_per_station(live_readings(spark, data_dir))


def write_snapshot(snapshot: DataFrame, out: str) -> None:
    """Overwrite the snapshot table. The snapshot is taken over the whole readings
    table, so a station that sent nothing new keeps its last reading."""
    write_dataset(snapshot, out, fmt="parquet")


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live reading with its station's last four readings (itself included)."""
    r = live_readings(spark, data_dir)
    h = tsops.trailing_history(r)
    return h.select("station_id", "entry_id", "history", "have", "status", "required_readings")


def three_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings averaged per station into three-hour buckets, with WQI."""
    return tsops.resample(live_readings(spark, data_dir))


# ------------------------------------------------------------- status page


def sensor_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest value of every sensor rated for a status board."""
    snap = latest_station_snapshot(spark, data_dir)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("sensor"),
                    F.col(s).alias("value"),
                    display.sensor_status(F.col(s), lo, hi, F.col("do_imputed") if s == "do_mg_l" else None).alias("status"),
                )
                for s, (lo, hi) in STATUS_RANGES.items()
            ]
        )
    )
    return snap.select("station_id", rows.alias("r")).select("station_id", "r.*")


def feed_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the latest landing time, the default 'now' of the status page."""
    return envelopes(spark, data_dir).agg(F.max("landed_at").alias("as_of"))


def reading_age(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How long ago each station last reported, as display text."""
    snap = latest_station_snapshot(spark, data_dir)
    if as_of is None:
        snap = snap.crossJoin(F.broadcast(feed_as_of(spark, data_dir)))
    else:
        snap = snap.withColumn("as_of", F.lit(as_of).cast("timestamp"))
    minutes = display.age_minutes("ts", "as_of")
    return snap.select("station_id", "ts", minutes.alias("minutes")).withColumn(
        "age_label", display.age_label("ts", "minutes")
    )


def display_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings as display text: one decimal (TDS none), '--' when missing."""
    snap = latest_station_snapshot(spark, data_dir)
    return snap.select(
        "station_id",
        display.fixed_decimals("ph", 1).alias("ph_text"),
        display.fixed_decimals("turbidity", 1).alias("turbidity_text"),
        display.fixed_decimals("tds", 0).alias("tds_text"),
        display.fixed_decimals("do_mg_l", 1).alias("do_text"),
        display.fixed_decimals("temperature", 1).alias("temperature_text"),
    )


# ------------------------------------------------------------ reference SQL

_DEC = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _num(x: str) -> str:
    v = f"CASE WHEN regexp_full_match(trim({x}), '{_DEC}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    return f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END"


_TS_FORMATS = "['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']"


def _iso(x: str) -> str:
    return f"TRY_STRPTIME(regexp_replace(trim({x}), '[Zz]$', ''), {_TS_FORMATS})"


def _sensor(name: str) -> str:
    return "COALESCE(" + ", ".join(f"CASE WHEN lower(trim(field_map[{k}])) = '{name}' THEN v{k} END" for k in range(1, 6)) + ")"


# Distinct entries, mapped through the station field maps and validated.
FEED_CTE = f"""
el AS (
  SELECT envelope_id, timezone('UTC', landed_at) AS landed_at, channel.id AS channel_id, unnest(feeds, recursive := true)
  FROM feed_envelopes
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, entry_id ORDER BY landed_at, envelope_id) AS rn,
         count(*) OVER (PARTITION BY channel_id, entry_id) AS copies,
         min(landed_at) OVER (PARTITION BY channel_id, entry_id) AS first_landed_at,
         max(landed_at) OVER (PARTITION BY channel_id, entry_id) AS last_landed_at
  FROM el
),
ent AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
parsed AS (
  SELECT e.*, s.station_id, s.field_map,
    {_num('field1')} AS v1, {_num('field2')} AS v2, {_num('field3')} AS v3, {_num('field4')} AS v4, {_num('field5')} AS v5
  FROM ent e LEFT JOIN (SELECT * FROM stations WHERE channel_id IS NOT NULL) s ON e.channel_id = s.channel_id
),
mapped AS (
  SELECT *, {_sensor('temperature')} AS s_temperature, {_sensor('ph')} AS s_ph, {_sensor('conductivity')} AS s_cond,
         {_sensor('turbidity')} AS s_turbidity, {_sensor('dissolved_oxygen')} AS s_do
  FROM parsed
),
judged AS (
  SELECT *, CASE WHEN station_id IS NULL THEN 'unknown_channel'
                 WHEN s_temperature IS NULL OR s_ph IS NULL OR s_turbidity IS NULL THEN 'missing_required' END AS reason
  FROM mapped
),
live AS (
  SELECT station_id, entry_id, COALESCE({_iso('created_at')}, first_landed_at) AS ts, s_ph AS ph,
         CASE WHEN s_turbidity < 0 THEN 0.0 ELSE s_turbidity END AS turbidity,
         CASE WHEN s_cond IS NULL THEN 450.0 WHEN s_cond < 0 THEN 0.0 ELSE s_cond END AS tds,
         s_do AS do_mg_l, s_temperature AS temperature, 0 AS do_imputed
  FROM judged WHERE reason IS NULL
),
snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, entry_id DESC) AS rn FROM live) WHERE rn = 1
)"""

FEED_INGEST_SQL = f"WITH {FEED_CTE} SELECT * FROM live"

FEED_REJECT_SUMMARY_SQL = f"""WITH {FEED_CTE}
SELECT channel_id, reason, count(*) AS rejected FROM judged WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT NULL, 'malformed_envelope', count(*) FROM feed_envelopes WHERE channel IS NULL AND feeds IS NULL HAVING count(*) > 0"""

ENTRY_DEDUP_SQL = f"""WITH {FEED_CTE}
SELECT channel_id, entry_id, created_at, copies, first_landed_at, last_landed_at
FROM ent WHERE channel_id IS NOT NULL AND entry_id IS NOT NULL"""

FEED_DELIVERY_PROFILE_SQL = f"""WITH {FEED_CTE},
env AS (
  SELECT channel.id AS channel_id, count(*) AS envelopes,
         count(*) FILTER (WHERE feeds IS NULL OR len(feeds) = 0) AS empty_envelopes,
         CAST(sum(COALESCE(len(feeds), 0)) AS BIGINT) AS elements
  FROM feed_envelopes WHERE channel IS NOT NULL GROUP BY 1
),
d AS (
  SELECT channel_id, count(*) AS distinct_entries,
         avg(epoch_us(first_landed_at) - epoch_us({_iso('created_at')})) / 1e6 AS mean_delay_s,
         max(epoch_us(first_landed_at) - epoch_us({_iso('created_at')})) / 1e6 AS max_delay_s
  FROM ent WHERE channel_id IS NOT NULL AND entry_id IS NOT NULL GROUP BY 1
)
SELECT env.channel_id, envelopes, empty_envelopes, elements, COALESCE(distinct_entries, 0) AS distinct_entries,
       mean_delay_s, max_delay_s
FROM env LEFT JOIN d USING (channel_id)"""

LATEST_STATION_SNAPSHOT_SQL = f"WITH {FEED_CTE} SELECT * FROM snapshot"

TRAILING_HISTORY_SQL = f"""WITH {FEED_CTE},
h AS (
  SELECT station_id, entry_id,
    list({{'ts': ts, 'ph': ph, 'turbidity': turbidity, 'tds': tds, 'do_mg_l': do_mg_l, 'temperature': temperature}})
      OVER (PARTITION BY station_id ORDER BY ts, entry_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS history
  FROM live
)
SELECT station_id, entry_id, history, CAST(len(history) AS INTEGER) AS have,
       CASE WHEN len(history) = 4 THEN 'ready' ELSE 'insufficient_history' END AS status,
       CAST(4 - len(history) AS INTEGER) AS required_readings
FROM h"""

THREE_HOUR_MEANS_SQL = f"""WITH {FEED_CTE},
means AS (
  SELECT station_id, make_timestamp(CAST(floor(epoch_us(ts) / 10800000000) AS BIGINT) * 10800000000) AS bucket_start,
         avg(CAST(ph AS DECIMAL(24,12)))::DOUBLE AS ph, avg(CAST(turbidity AS DECIMAL(24,12)))::DOUBLE AS turbidity,
         avg(CAST(tds AS DECIMAL(24,12)))::DOUBLE AS tds, avg(CAST(do_mg_l AS DECIMAL(24,12)))::DOUBLE AS do_mg_l,
         avg(CAST(temperature AS DECIMAL(24,12)))::DOUBLE AS temperature,
         CAST(max(do_imputed) AS INTEGER) AS do_imputed, count(*) AS readings
  FROM live GROUP BY 1, 2
),
scored AS (
  SELECT *, {WQI_SQL_EXPR} AS wqi FROM means
  WHERE ph IS NOT NULL AND turbidity IS NOT NULL AND tds IS NOT NULL AND do_mg_l IS NOT NULL AND temperature IS NOT NULL
)
SELECT *, {BAND_SQL_EXPR.format(x='wqi')} AS band FROM scored"""


def _status_sql(s: str, lo: float, hi: float) -> str:
    imputed = "WHEN do_imputed = 1 THEN 'Imputed' " if s == "do_mg_l" else ""
    return (
        f"SELECT station_id, '{s}' AS sensor, {s} AS value, CASE {imputed}WHEN {s} IS NULL THEN 'No Data' "
        f"WHEN {s} >= {lo!r} AND {s} <= {hi!r} THEN 'Normal' "
        f"WHEN {s} < {0.8 * lo!r} OR {s} > {1.2 * hi!r} THEN 'Critical' ELSE 'Warning' END AS status FROM snapshot"
    )


SENSOR_STATUS_BOARD_SQL = f"WITH {FEED_CTE} " + " UNION ALL ".join(_status_sql(s, lo, hi) for s, (lo, hi) in STATUS_RANGES.items())

READING_AGE_SQL = f"""WITH {FEED_CTE},
a AS (SELECT timezone('UTC', max(landed_at)) AS as_of FROM feed_envelopes),
m AS (SELECT station_id, ts, CAST(floor((epoch_us(as_of) - epoch_us(ts)) / 60000000.0 + 0.5) AS BIGINT) AS minutes FROM snapshot, a)
SELECT station_id, ts, minutes,
  CASE WHEN ts IS NULL THEN 'Unknown' WHEN minutes <= 1 THEN 'Just now'
       WHEN minutes < 60 THEN CAST(minutes AS VARCHAR) || ' min ago'
       ELSE CAST(CAST(floor(minutes / 60.0 + 0.5) AS BIGINT) AS VARCHAR) || ' hr ago' END AS age_label
FROM m"""


def _txt(x: str, places: int) -> str:
    return f"CASE WHEN {x} IS NULL THEN '--' ELSE printf('%.{places}f', round({x}, {places}) + 0.0) END"


DISPLAY_FORMATTING_SQL = f"""WITH {FEED_CTE}
SELECT station_id, {_txt('ph', 1)} AS ph_text, {_txt('turbidity', 1)} AS turbidity_text, {_txt('tds', 0)} AS tds_text,
       {_txt('do_mg_l', 1)} AS do_text, {_txt('temperature', 1)} AS temperature_text
FROM snapshot"""

