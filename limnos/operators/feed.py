"""Landed telemetry polls to canonical readings, with quarantine of bad entries.

A poll (envelope) carries the newest few entries of one channel. Successive
polls overlap, so an entry lands many times. Entries are first collapsed to
one row per (channel, entry) with a partial aggregate, then mapped through
the station's field map, parsed strictly and validated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.functions.parsing import parse_decimal, parse_utc_instant
from limnos.session import join_dimension

# Feed fields field1..field5 in the default order of logical sensors.
DEFAULT_FIELD_MAP = ("temperature", "ph", "conductivity", "turbidity", "dissolved_oxygen")
FIELDS = ("field1", "field2", "field3", "field4", "field5")
REQUIRED = ("temperature", "ph", "turbidity")
# TDS used when a reading carries no conductivity.
DEFAULT_TDS = 450.0

READING_COLUMNS = ["station_id", "entry_id", "ts", "ph", "turbidity", "tds", "do_mg_l", "temperature", "do_imputed"]


def feed_elements(envelopes: DataFrame) -> DataFrame:
    """One row per element of each envelope's feeds (NULL or empty feeds give none)."""
    return envelopes.select(
        "envelope_id",
        "landed_at",
        F.col("channel.id").alias("channel_id"),
        F.col("channel.name").alias("channel_name"),
        F.explode("feeds").alias("e"),
    ).select("envelope_id", "landed_at", "channel_id", "channel_name", "e.*")


def distinct_entries(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (channel_id, entry_id) with its fields, those in ``keep``, copy count and landing times.

    Repeats of an entry should be identical; if not, the copy from the
    earliest landed envelope is kept, so the choice is deterministic.
    """
    payload = F.struct("created_at", *FIELDS, *keep)
    return (
        elements.groupBy("channel_id", "entry_id")
        .agg(
            F.min_by(payload, F.struct("landed_at", "envelope_id")).alias("p"),
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select("channel_id", "entry_id", "p.*", "copies", "first_landed_at", "last_landed_at")
    )


def station_channels(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("channel_id").isNotNull()).select("channel_id", "station_id", "field_map")


def map_fields(entries: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach the station and read field1..field5 as the sensors its field map names.

    Names are compared case-insensitively after trimming; values are parsed
    strictly (finite decimals only). Adds the parsed logical sensors and a
    ``reason`` that is NULL for usable candidates.
    """
    joined = join_dimension(entries, station_channels(stations), "channel_id", "left")
    names = [F.lower(F.trim(F.element_at(F.col("field_map"), k + 1))) for k in range(len(FIELDS))]
    parsed = [parse_decimal(f) for f in FIELDS]

    def sensor(name: str):
        return F.coalesce(*[F.when(names[k] == F.lit(name), parsed[k]) for k in range(len(FIELDS))])

    mapped = joined.select("*", *[sensor(s).alias(f"_{s}") for s in DEFAULT_FIELD_MAP])
    missing = F.greatest(*[F.col(f"_{s}").isNull().cast("int") for s in REQUIRED]) == 1
    reason = F.when(F.col("station_id").isNull(), F.lit("unknown_channel")).when(missing, F.lit("missing_required"))
    return mapped.withColumn("reason", reason)


def raw_columns() -> list[Column]:
    """The channel and the feed entry as they landed."""
    channel = F.struct(F.col("channel_id").alias("id"), F.col("channel_name").alias("name"))
    return [channel.alias("raw_channel"), F.struct("entry_id", "created_at", *FIELDS).alias("raw_feed")]


def to_readings(mapped: DataFrame, *more: Column | str) -> DataFrame:
    """Accepted candidates in the canonical reading layout, with ``more`` columns behind it."""
    turb = F.col("_turbidity")
    cond = F.col("_conductivity")
    return mapped.where(F.col("reason").isNull()).select(
        "station_id",
        "entry_id",
        F.coalesce(parse_utc_instant("created_at"), F.col("first_landed_at")).alias("ts"),
        F.col("_ph").alias("ph"),
        F.when(turb < 0, F.lit(0.0)).otherwise(turb).alias("turbidity"),
        F.when(cond.isNull(), F.lit(DEFAULT_TDS)).when(cond < 0, F.lit(0.0)).otherwise(cond).alias("tds"),
        F.col("_dissolved_oxygen").alias("do_mg_l"),
        F.col("_temperature").alias("temperature"),
        F.lit(0).alias("do_imputed"),
        *more,
    )


def to_rejects(mapped: DataFrame, *more: str) -> DataFrame:
    """Rejected candidates with their reason and raw fields, for quarantine."""
    return mapped.where(F.col("reason").isNotNull()).select(
        "channel_id", "entry_id", "reason", "created_at", *FIELDS, "first_landed_at", *more
    )


def ingest_feed(envelopes: DataFrame, stations: DataFrame, raw: bool = False) -> tuple[DataFrame, DataFrame]:
    """Canonical readings, one per accepted (station_id, entry_id), and the rejects.

    With ``raw``, readings keep their channel and feed entry as they landed.
    """
    entries = distinct_entries(feed_elements(envelopes), ("channel_name",) if raw else ())
    mapped = map_fields(entries, stations)
    return to_readings(mapped, *(raw_columns() if raw else ())), to_rejects(mapped)


def reject_summary(envelopes: DataFrame, stations: DataFrame) -> DataFrame:
    """Rejected entries per (channel_id, reason), plus malformed envelopes."""
    _, rejects = ingest_feed(envelopes, stations)
    counted = rejects.groupBy("channel_id", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    malformed = (
        envelopes.where(F.col("channel").isNull() & F.col("feeds").isNull())
        .agg(F.count(F.lit(1)).alias("rejected"))
        .where(F.col("rejected") > 0)
        .select(F.lit(None).cast("long").alias("channel_id"), F.lit("malformed_envelope").alias("reason"), "rejected")
    )
    return counted.unionByName(malformed)


def entry_copies(envelopes: DataFrame) -> DataFrame:
    """Each distinct (channel_id, entry_id) once, with copies and first/last landing."""
    elements = feed_elements(envelopes).where(F.col("channel_id").isNotNull() & F.col("entry_id").isNotNull())
    return distinct_entries(elements).select(
        "channel_id", "entry_id", "created_at", "copies", "first_landed_at", "last_landed_at"
    )


def delivery_profile(envelopes: DataFrame) -> DataFrame:
    """Per channel: envelopes, empty polls, elements, distinct entries and landing delay."""
    with_channel = envelopes.where(F.col("channel").isNotNull())
    env = with_channel.select(F.col("channel.id").alias("channel_id"), "envelope_id", "landed_at", "feeds")
    per_env = env.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum(F.when(F.col("feeds").isNull() | (F.size("feeds") == 0), 1).otherwise(0)).cast("long").alias("empty_envelopes"),
        F.sum(F.coalesce(F.size("feeds"), F.lit(0))).cast("long").alias("elements"),
    )
    entries = distinct_entries(feed_elements(with_channel).where(F.col("entry_id").isNotNull()))
    delay = (F.unix_micros("first_landed_at") - F.unix_micros(parse_utc_instant("created_at"))) / F.lit(1e6)
    per_entry = entries.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("distinct_entries"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )
    return per_env.join(per_entry, "channel_id", "left").select(
        "channel_id",
        "envelopes",
        "empty_envelopes",
        "elements",
        F.coalesce(F.col("distinct_entries"), F.lit(0)).cast("long").alias("distinct_entries"),
        "mean_delay_s",
        "max_delay_s",
    )


def latest_per_station(readings: DataFrame, order=("ts", "entry_id")) -> DataFrame:
    """Each station's newest reading by (ts, entry_id), as a partial aggregate."""
    cols = [c for c in readings.columns if c != "station_id"]
    return (
        readings.groupBy("station_id")
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
        .select("station_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )
