"""Data-logger history: typing, canonical layout and keyed upsert winners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.parsing import finite_or_null

# Specific conductance (mS/cm) to total dissolved solids (mg/L).
MS_CM_TO_TDS = 640.0

LOGGER_COLUMNS = ["station_id", "ts", "ph", "turbidity", "tds", "do_mg_l", "temperature", "do_imputed", "loaded_at"]
SENSOR_ORDER = ["ph", "turbidity", "tds", "do_mg_l", "temperature"]


def canonical_logger(raw: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    """Raw logger lines to the canonical layout, exact repeats kept once.

    Repeats are collapsed on the raw values (Spark groups NaN with NaN), then
    NaN becomes NULL, conductance becomes TDS (x 640) and FNU is taken as
    NTU. Lines sharing (station_id, ts) with different values all stay.
    ``collapse_repeats=False`` skips the collapse (a full shuffle) for callers
    that keep one line per key anyway, such as :func:`latest_per_key`.
    """
    lines = raw.dropDuplicates() if collapse_repeats else raw
    return lines.select(
        "station_id",
        F.col("timestamp_utc").alias("ts"),
        finite_or_null("ph").alias("ph"),
        finite_or_null("turbidity").alias("turbidity"),
        (finite_or_null("sp_conductance") * F.lit(MS_CM_TO_TDS)).alias("tds"),
        finite_or_null("do_concentration").alias("do_mg_l"),
        finite_or_null("water_temperature").alias("temperature"),
        F.lit(0).alias("do_imputed"),
        "loaded_at",
    )


def winner_order() -> list[str]:
    """Precedence of a line for its (station_id, ts) key, most significant first."""
    return ["loaded_at", *SENSOR_ORDER]


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One row per (station_id, ts): the latest-loaded line wins.

    Among lines loaded at the same instant the greatest (ph, turbidity, tds,
    do_mg_l, temperature), NULL lowest, wins, so the result does not depend
    on batching or order. ``max`` over a struct is a partial (map-side)
    aggregate, so a station holding a large share of the lines does not
    overload one task.
    """
    order = winner_order()
    rest = [c for c in lines.columns if c not in ("station_id", "ts", *order)]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("w")
    return lines.groupBy("station_id", "ts").agg(best).select(
        "station_id", "ts", *[F.col(f"w.{c}").alias(c) for c in order + rest]
    ).select(*LOGGER_COLUMNS)
