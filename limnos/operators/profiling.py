"""Profiles of tables and columns: counts, missing values, exact and approximate quantiles.

Exact quantiles at scale: Spark's exact ``percentile`` merges every distinct
value of a group in one task. Here a mergeable sketch (``percentile_approx``)
first brackets each wanted rank. Then the rows below the bracket are counted
and those inside it are counted per value, so running totals over few counts
find the rank, however often a value repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.session import cut_lineage, join_dimension

# Sketch accuracy: rank error at most n / accuracy.
SKETCH_ACCURACY = 100_000


def unpivot_values(df: DataFrame, keys: list[str], cols: list[str], name: str = "feature", value: str = "x") -> DataFrame:
    """Long form (keys..., name, value) of ``cols``; NULL values dropped."""
    long = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])).alias("_u"),
    ).select(*keys, f"_u.{name}", f"_u.{value}")
    return long.where(F.col(value).isNotNull())


def exact_quantiles(
    long: DataFrame,
    groups: list[str],
    probs: list[float],
    value: str = "x",
    accuracy: int = SKETCH_ACCURACY,
    extra_aggs: list | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles at position p (n - 1), 0-based, per group.

    Returns groups..., ``n``, any ``extra_aggs`` (computed in the same pass as
    the sketch) and one column ``q_<i>`` per probability. NULL values must
    already be removed.

    A sketch is off by at most n / accuracy ranks, so brackets reach three times
    as far. Groups of up to ``accuracy`` rows have no bracket: all their values count.
    """
    reach = 3.0 / accuracy
    bounds = [min(1.0, max(0.0, p + side * reach)) for side in (-1, 1) for p in probs]
    # One sketch gives both ends of all brackets.
    sketch = F.percentile_approx(value, bounds, accuracy).alias("_ends")
    sketched = long.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), sketch, *(extra_aggs or []))
    ends = {name: F.slice("_ends", start, len(probs)) for name, start in (("_lo", 1), ("_hi", len(probs) + 1))}
    # One row for each group; read twice below.
    stats = cut_lineage(sketched.withColumns(ends).drop("_ends"))
    bracket = F.arrays_zip(F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), F.array(*map(F.lit, probs)).alias("p"))
    wanted = stats.select(*groups, "n", F.posexplode(bracket).alias("i", "b")).select(
        *groups,
        "i",
        F.when(F.col("n") > accuracy, F.col("b.lo")).alias("lo"),
        F.when(F.col("n") > accuracy, F.col("b.hi")).alias("hi"),
        (F.col("b.p") * (F.col("n") - 1)).alias("_pos"),
    )
    # Rows below a bracket count as one value that sorts first.
    placed = join_dimension(long, wanted, groups, "inner").where(F.col("hi").isNull() | (F.col(value) <= F.col("hi")))
    counted = placed.withColumn("_v", F.when(F.col("lo").isNull() | (F.col(value) >= F.col("lo")), F.col(value)))
    counts = counted.groupBy(*groups, "i", "_pos", "_v").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*groups, "i").orderBy(F.col("_v").asc_nulls_first()))
    totals = counts.withColumn("_upto", upto)
    at = [F.min(F.when(F.col("_upto") > rank, F.col("_v"))) for rank in (F.floor("_pos"), F.ceil("_pos"))]
    found = totals.groupBy(*groups, "i", "_pos").agg(at[0].alias("_v0"), at[1].alias("_v1"))
    found = found.withColumn("q", F.col("_v0") + (F.col("_pos") - F.floor("_pos")) * (F.col("_v1") - F.col("_v0")))
    out = found.groupBy(*groups).pivot("i", list(range(len(probs)))).agg(F.first("q"))
    out = out.select(*groups, *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))])
    return stats.drop("_lo", "_hi").join(out, groups, "left")


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: its median (mean of the middle two for even counts)."""
    long = unpivot_values(df, [], cols)
    return exact_quantiles(long, ["feature"], [0.5]).select("feature", F.col("q_0").alias("median"))


def fill_with_medians(df: DataFrame, cols: list[str], medians: DataFrame) -> DataFrame:
    """Replace NULLs of ``cols`` with the stored medians (one row per feature)."""
    wide = medians.groupBy().pivot("feature", list(cols)).agg(F.first("median"))
    wide = wide.select(*[F.col(c).alias(f"_m_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(wide))
    return out.select(
        *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def describe(df: DataFrame, cols: list[str], name: str = "sensor") -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles, max."""
    long = unpivot_values(df, [], cols, name=name)
    basic = [F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max")]
    qs = exact_quantiles(long, [name], [0.25, 0.5, 0.75], extra_aggs=basic).withColumnRenamed("n", "count")
    names = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in cols], T.StructType([T.StructField(name, T.StringType())])))
    return names.join(qs, name, "left").select(
        name,
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q_0").alias("q25"),
        F.col("q_1").alias("q50"),
        F.col("q_2").alias("q75"),
        "max",
    )


def approx_quartiles(df: DataFrame, key: str, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per key and column: exact count and sketch quartiles (rank error <= count / accuracy)."""
    long = unpivot_values(df, [key], cols, name="sensor")
    return long.groupBy(key, "sensor").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(key, "sensor", "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULL (or NaN in double columns) cells and their percent of rows."""
    def missing(f: T.StructField):
        c = F.col(f.name)
        cond = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        return F.count(F.when(cond, 1)).alias(f.name)

    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f) for f in df.schema.fields])
    long = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing")) for f in df.schema.fields])).alias("m"),
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        "m.column_name",
        F.col("m.missing").cast("long").alias("missing"),
        F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("m.missing") / F.col("_rows")).alias("percent"),
    )


def class_distribution(df: DataFrame, label: str, dataset: str) -> DataFrame:
    """Count and percent per class; balanced when largest / smallest class < 2."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    all_rows = Window.partitionBy()
    return counts.select(
        F.lit(dataset).alias("dataset"),
        F.col("label").cast("int"),
        "rows",
        (F.lit(100.0) * F.col("rows") / F.sum("rows").over(all_rows)).alias("percent"),
        (F.max("rows").over(all_rows) / F.min("rows").over(all_rows) < 2).alias("balanced"),
    )
