"""Ordered per-station operators: gap filling, resampling, windows, sequences.

Raw readings are skewed: one station may hold a third of all rows. Ordered
operators over raw readings therefore never put a whole station into one
window partition. They work as a two-level scan: rows are partitioned by
(station, time chunk), each chunk is scanned on its own, and a small
per-chunk summary carries values across chunk edges. The summary has one
row per station and chunk, so its size per station is bounded by the time
span, not by how often the station reports.

Operators over the three-hourly series (at most eight rows per station and
day) use plain per-station windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnos.constants import BUCKET_SECONDS, HORIZON, LOOKBACK, SENSORS
from limnos.functions.forecast import time_to_unsafe
from limnos.functions.parsing import bucket_index, bucket_index_start
from limnos.functions.wqi import band, wqi
from limnos.session import join_dimension

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing

FILL_COLUMNS = ("ph", "temperature", "tds", "do_mg_l")

# Rows one ordered chunk may hold before a station's chunks are split further.
MAX_CHUNK_ROWS = 2_000_000
# Finest split: the base chunk halved this many times (keeps widths whole microseconds).
MAX_SPLITS = 9


def chunk_splits(df: DataFrame, key: str, order: str, chunk_seconds: int, max_chunk_rows: int) -> DataFrame | None:
    """Per key, how many times to halve its chunks so none holds over ``max_chunk_rows`` rows.

    Returns a small table (key, _split) for keys that need splitting, or None
    when no key does. Each key's busiest base chunk decides its split.
    """
    busiest = (
        df.groupBy(key, bucket_index(order, chunk_seconds).alias("_b"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(key)
        .agg(F.max("_n").alias("_n"))
        .where(F.col("_n") > max_chunk_rows)
    )
    splits = busiest.select(
        key, F.least(F.ceil(F.log2(F.col("_n") / F.lit(float(max_chunk_rows)))), F.lit(MAX_SPLITS)).cast("int").alias("_split")
    )
    return splits if splits.limit(1).count() else None


def with_chunks(
    df: DataFrame, key: str, order: str, chunk_seconds: int, max_chunk_rows: int | None, sizing: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Add ``_chunk``: the base bucket, or a finer contiguous piece of it for hot keys.

    Returns the frame and whether any key was split (then ``_chunk`` is no
    longer the base bucket number). ``max_chunk_rows=None`` skips the check
    (one extra pass over the key and time columns) where the input's cadence
    already bounds chunk sizes. ``sizing`` (key and time columns) may count
    rows from a cheaper source with at least as many rows, such as the raw
    lines before de-duplication.
    """
    src = sizing if sizing is not None else df
    splits = None if max_chunk_rows is None else chunk_splits(src, key, order, chunk_seconds, max_chunk_rows)
    if splits is None:
        return df.withColumn("_chunk", bucket_index(order, chunk_seconds)), False
    step = F.lit(chunk_seconds * 1_000_000) / F.pow(F.lit(2.0), F.coalesce(F.col("_split"), F.lit(0)))
    d = join_dimension(df, splits, key, "left")
    # Chunk ids of a split key are base bucket x 2^9 + piece, so ids stay ordered in time.
    piece = F.floor(F.pmod(F.unix_micros(order), F.lit(chunk_seconds * 1_000_000)) / step).cast("long")
    scale = F.lit(1 << MAX_SPLITS)
    chunk = bucket_index(order, chunk_seconds) * scale + piece * (scale / F.pow(F.lit(2.0), F.coalesce(F.col("_split"), F.lit(0)))).cast("long")
    return d.withColumn("_chunk", chunk).drop("_split"), True


def fill_gaps(
    df: DataFrame,
    cols=FILL_COLUMNS,
    key: str = "station_id",
    order: str = "ts",
    chunk_seconds: int = BUCKET_SECONDS,
    flag: tuple[str, str] | None = ("do_mg_l", "do_imputed"),
    keep_chunk: bool = False,
    max_chunk_rows: int | None = MAX_CHUNK_ROWS,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Forward fill, then back fill, each column per ``key`` in ``order``, with no limit.

    A NULL takes the latest earlier non-NULL value of its column, else the
    earliest later one; it stays NULL only when the key has no value at all.
    With ``flag = (column, flag_column)`` the flag is set to 1 on rows whose
    column was NULL and got a value (existing flags are kept).
    """
    part = [key, "_chunk"]
    base, split = with_chunks(df, key, order, chunk_seconds, max_chunk_rows, sizing)
    # Both directions are running frames (a frame ending at "unbounded following"
    # is re-aggregated per row, so the backward fill runs over the reversed order).
    fwd = Window.partitionBy(*part).orderBy(F.col(order).asc()).rowsBetween(UNBOUNDED_PRECEDING, 0)
    bwd = Window.partitionBy(*part).orderBy(F.col(order).desc()).rowsBetween(UNBOUNDED_PRECEDING, 0)
    d = base.select(
        "*",
        *[F.last(c, True).over(fwd).alias(f"_f_{c}") for c in cols],
        *[F.last(c, True).over(bwd).alias(f"_b_{c}") for c in cols],
    )
    # Per chunk: its last and first non-NULL value of each column, straight from
    # the rows (rows whose value is NULL carry no ordering and are skipped).
    def when_set(c):
        return F.when(F.col(c).isNotNull(), F.col(order))

    edges = base.groupBy(*part).agg(
        *[F.max_by(c, when_set(c)).alias(f"_l_{c}") for c in cols],
        *[F.min_by(c, when_set(c)).alias(f"_e_{c}") for c in cols],
    )
    earlier = Window.partitionBy(key).orderBy(F.col("_chunk").asc()).rowsBetween(UNBOUNDED_PRECEDING, -1)
    later = Window.partitionBy(key).orderBy(F.col("_chunk").desc()).rowsBetween(UNBOUNDED_PRECEDING, -1)
    carry = edges.select(
        *part,
        *[F.last(f"_l_{c}", True).over(earlier).alias(f"_p_{c}") for c in cols],
        *[F.last(f"_e_{c}", True).over(later).alias(f"_n_{c}") for c in cols],
    )
    out = d.join(carry, part, "inner")
    filled = {c: F.coalesce(F.col(c), F.col(f"_f_{c}"), F.col(f"_p_{c}"), F.col(f"_b_{c}"), F.col(f"_n_{c}")) for c in cols}
    if flag is not None:
        src, flag_col = flag
        prior = F.coalesce(F.col(flag_col), F.lit(0)) if flag_col in df.columns else F.lit(0)
        out = out.withColumn(
            flag_col, F.when(F.col(src).isNull() & filled[src].isNotNull(), F.lit(1)).otherwise(prior).cast("int")
        )
    out = out.withColumns(filled)
    keep = [c for c in df.columns] + ([flag[1]] if flag and flag[1] not in df.columns else [])
    if keep_chunk:
        # The base bucket number, equal to the chunk unless hot keys were split.
        bucket = F.floor(F.col("_chunk") / F.lit(1 << MAX_SPLITS)).cast("long") if split else F.col("_chunk")
        out = out.withColumn("_chunk", bucket)
        keep = keep + ["_chunk"]
    return out.select(*keep)


# Sensor values are summed as decimals with 12 places, so a bucket mean does
# not depend on the order rows arrive in (and thus not on partitioning).
EXACT_MEAN_TYPE = "decimal(24,12)"


def exact_mean(c: str):
    """Mean of a double column from an exact decimal sum; order-independent.

    A group with a value too large for the decimals has its plain mean.
    """
    exact = F.avg(F.col(c).try_cast(EXACT_MEAN_TYPE)).cast("double")
    return F.when(F.max(F.abs(F.col(c))) < 1e12, exact).otherwise(F.avg(c))


def resample(
    df: DataFrame,
    seconds: int = BUCKET_SECONDS,
    key: str = "station_id",
    ts: str = "ts",
    chunk_col: str | None = None,
) -> DataFrame:
    """Mean of each sensor per ``key`` and epoch-aligned ``[t, t + seconds)`` bucket.

    NULLs are skipped; ``do_imputed`` is 1 if any member has 1; ``readings``
    counts members. Buckets where a sensor mean is NULL are dropped; buckets
    without readings do not exist. WQI and band come from the means.
    ``chunk_col`` may name a bucket number already on the rows (for example
    from :func:`fill_gaps`), so grouping reuses that partitioning.
    """
    bucket = F.col(chunk_col) if chunk_col else bucket_index(ts, seconds)
    agg = (
        df.groupBy(F.col(key), bucket.alias("_bucket"))
        .agg(
            *[exact_mean(c).alias(c) for c in SENSORS],
            F.max(F.coalesce(F.col("do_imputed"), F.lit(0))).cast("int").alias("do_imputed"),
            F.count(F.lit(1)).alias("readings"),
        )
        .where(F.greatest(*[F.col(c).isNull().cast("int") for c in SENSORS]) == 0)
    )
    return agg.select(
        key,
        bucket_index_start(F.col("_bucket"), seconds).alias("bucket_start"),
        *SENSORS,
        "do_imputed",
        "readings",
        wqi().alias("wqi"),
    ).withColumn("band", band("wqi"))


def trailing_history(
    df: DataFrame,
    n: int = LOOKBACK,
    key: str = "station_id",
    order=("ts", "entry_id"),
    items=("ts", *SENSORS),
    chunk_seconds: int = BUCKET_SECONDS,
    max_chunk_rows: int | None = None,
) -> DataFrame:
    """Attach each row's last ``n`` rows of its key (itself included), oldest first.

    Adds ``history`` (array of structs of ``items``), ``have``, ``status``
    ('ready' or 'insufficient_history') and ``required_readings``. Live
    entries arrive at their channel's poll cadence, so a three-hour chunk
    stays small; pass ``max_chunk_rows`` to split the chunks of faster keys.
    """
    part = [key, "_chunk"]
    d, _ = with_chunks(df, key, order[0], chunk_seconds, max_chunk_rows)
    ordered = Window.partitionBy(*part).orderBy(*order)
    item = F.struct(*[F.col(c) for c in items])
    d = d.withColumn("_in", F.collect_list(item).over(ordered.rowsBetween(-(n - 1), 0)))
    # Per chunk: the newest n - 1 items, carried into later chunks.
    tails = d.groupBy(*part).agg(F.max_by("_in", F.struct(*order)).alias("_tail"))
    across = Window.partitionBy(key).orderBy("_chunk")
    prev = F.flatten(F.collect_list("_tail").over(across.rowsBetween(-(n - 1), -1)))
    carry = tails.select(*part, F.slice(prev, F.greatest(F.size(prev) - F.lit(n - 2), F.lit(1)), n - 1).alias("_carry"))
    out = d.join(carry, part, "inner")
    full = F.concat(F.coalesce(F.col("_carry"), F.array().cast(out.schema["_in"].dataType)), F.col("_in"))
    history = F.slice(full, F.greatest(F.size(full) - F.lit(n - 1), F.lit(1)), n)
    out = out.withColumn("history", history).withColumn("have", F.size("history").cast("int"))
    return out.select(
        *df.columns,
        "history",
        "have",
        F.when(F.col("have") == n, "ready").otherwise("insufficient_history").alias("status"),
        (F.lit(n) - F.col("have")).cast("int").alias("required_readings"),
    )


def value_runs(
    df: DataFrame,
    value: str,
    first: dict[str, str],
    last: dict[str, str],
    highest: dict[str, str],
    key: str = "station_id",
    order=("ts", "entry_id"),
    chunk_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Longest runs of neighbouring rows of a key with the same ``value``.

    Returns key, value, ``rows`` and the named columns: of a run's ``first`` row,
    of its ``last`` row, and the ``highest`` of the run. Runs are found within
    chunks of time; only these are then joined in one window for each key.
    """
    d, _ = with_chunks(df, key, order[0], chunk_seconds, None)
    place = F.struct(*order)
    runs = d.withColumns({"_first": place, "_last": place, "rows": F.lit(1).cast("long")}).select(
        key,
        "_chunk",
        value,
        "_first",
        "_last",
        "rows",
        *[F.col(c).alias(name) for name, c in {**first, **last, **highest}.items()],
    )
    for part in ([key, "_chunk"], [key]):
        in_order = Window.partitionBy(*part).orderBy("_first")
        changed = ~F.col(value).eqNullSafe(F.lag(value).over(in_order)) | (F.row_number().over(in_order) == 1)
        numbered = runs.withColumn("_run", F.sum(changed.cast("int")).over(in_order.rowsBetween(UNBOUNDED_PRECEDING, 0)))
        runs = numbered.groupBy(*part, value, "_run").agg(
            *[F.min_by(c, "_first").alias(c) for c in first],
            *[F.max_by(c, "_last").alias(c) for c in last],
            *[F.max(c).alias(c) for c in highest],
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.sum("rows").alias("rows"),
        )
    return runs.select(key, value, "rows", *first, *last, *highest)


def series_window(key: str = "station_id", order: str = "bucket_start") -> Window:
    return Window.partitionBy(key).orderBy(order)


def forecast_sequences(
    series: DataFrame,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    train: float = 0.7,
    val: float = 0.15,
) -> DataFrame:
    """Four-step input windows with the next four WQI values, split in time order.

    Row r anchors a window when it has ``lookback - 1`` predecessors and
    ``horizon`` successors (gaps ignored). Per station the first
    floor(0.7 m) of its m windows train, the next floor(0.15 m) validate.
    """
    w = series_window()
    item = F.struct(*[F.col(c) for c in SENSORS])
    seq = series.select(
        "station_id",
        F.col("bucket_start").alias("anchor_bucket"),
        F.col("wqi").alias("anchor_wqi"),
        F.collect_list(item).over(w.rowsBetween(-(lookback - 1), 0)).alias("history"),
        F.array(*[F.lead("wqi", k).over(w) for k in range(1, horizon + 1)]).alias("target"),
        F.lead("wqi", horizon).over(w).alias("_last"),
        (F.row_number().over(w) - 1).alias("_pos"),
    ).where((F.size("history") == lookback) & F.col("_last").isNotNull())
    per = Window.partitionBy("station_id")
    seq = seq.withColumn("_m", F.count(F.lit(1)).over(per)).withColumn("_q", F.col("_pos") - F.lit(lookback - 1))
    n_train = F.floor(F.lit(train) * F.col("_m"))
    n_val = F.floor(F.lit(val) * F.col("_m"))
    split = F.when(F.col("_q") < n_train, "train").when(F.col("_q") < n_train + n_val, "val").otherwise("test")
    return seq.select("station_id", "anchor_bucket", "history", "target", split.alias("split"), "anchor_wqi")


def degradation_episodes(series: DataFrame, min_length: int = 24, level_col: str = "band", unsafe_value="Unsafe") -> DataFrame:
    """Maximal runs of non-Unsafe rows that are long and falling.

    A run ends at an Unsafe row (excluded) or at the station's last row; it
    is an episode when its length is at least ``min_length`` and its first
    WQI is strictly greater than its last. Positions are 0-based.
    """
    w = series_window()
    unsafe = (F.col(level_col) == F.lit(unsafe_value)).cast("int")
    runs = series.select(
        "station_id",
        "bucket_start",
        "wqi",
        F.col(level_col).alias("_level"),
        (F.row_number().over(w) - 1).alias("_pos"),
        F.sum(unsafe).over(w.rowsBetween(UNBOUNDED_PRECEDING, 0)).alias("_run"),
    ).where(F.col("_level") != F.lit(unsafe_value))
    ep = runs.groupBy("station_id", "_run").agg(
        F.min("_pos").alias("start_idx"),
        F.max("_pos").alias("end_idx"),
        F.min_by("wqi", "_pos").alias("start_wqi"),
        F.max_by("wqi", "_pos").alias("end_wqi"),
        F.min("bucket_start").alias("start_bucket"),
        F.max("bucket_start").alias("end_bucket"),
    )
    ep = ep.withColumn("length", F.col("end_idx") - F.col("start_idx") + F.lit(1))
    return ep.where((F.col("length") >= min_length) & (F.col("start_wqi") > F.col("end_wqi"))).select(
        "station_id",
        F.col("start_idx").cast("long"),
        F.col("end_idx").cast("long"),
        F.col("length").cast("long"),
        "start_wqi",
        "end_wqi",
        (F.col("start_wqi") - F.col("end_wqi")).alias("wqi_drop"),
        "start_bucket",
        "end_bucket",
    )


def hindsight_time_to_unsafe(series: DataFrame, threshold: float = 50.0, horizon: int = HORIZON) -> DataFrame:
    """For each period followed by ``horizon`` periods, whether and when WQI fell below ``threshold``."""
    w = series_window()
    f = series.select(
        "station_id",
        "bucket_start",
        F.array(*[F.lead("wqi", k).over(w) for k in range(1, horizon + 1)]).alias("_f"),
        F.lead("wqi", horizon).over(w).alias("_last"),
    ).where(F.col("_last").isNotNull())
    cols = time_to_unsafe("_f", "bucket_start", threshold)
    return f.select(
        "station_id",
        "bucket_start",
        cols["will_become_unsafe"].alias("will_become_unsafe"),
        cols["hours_to_unsafe"].alias("hours_to_unsafe"),
        cols["estimated_unsafe_time"].alias("estimated_unsafe_time"),
        cols["unsafe_wqi"].alias("unsafe_wqi"),
        cols["alert_level"].alias("alert_level"),
        cols["final_wqi"].alias("final_wqi"),
        cols["outlook"].alias("outlook"),
    )


def consecutive_pairs(series: DataFrame) -> DataFrame:
    """Each row with its predecessor in the station's series (gaps ignored)."""
    w = series_window()
    return series.select(
        "station_id",
        "bucket_start",
        F.lag("band").over(w).alias("prev_band"),
        F.lag("wqi").over(w).alias("prev_wqi"),
        F.col("band"),
        F.col("wqi"),
    ).where(F.col("prev_band").isNotNull())
