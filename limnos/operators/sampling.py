"""Splits, folds, class weights, balanced draws and SMOTE.

Every random choice uses hashed draws of the row key (``limnos.functions.draws``),
so results repeat under any partitioning, retry or rerun.

Classes are few and large, so nothing ranks a whole class in one window
partition: ranks within a class are built from value buckets (bucket counts
give offsets, rows are ranked within their bucket only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.functions.draws import uniform
from limnos.operators.neighbors import class_neighbors
from limnos.session import cut_lineage, join_dimension

RANK_BUCKETS = 1024


def value_bucket(order: str, buckets: int = RANK_BUCKETS, lo=0.0, hi=1.0):
    """The number of the fixed-width bucket that a value between ``lo`` and ``hi`` lies in."""
    width = (hi - lo) / buckets
    return F.least(F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"), F.lit(buckets - 1))


def ranked_within(
    df: DataFrame,
    group: str,
    order: str,
    tiebreak: str,
    buckets: int = RANK_BUCKETS,
    lo=0.0,
    hi=1.0,
) -> DataFrame:
    """Add ``_rank``: 0-based position of each row in its group by (order, tiebreak).

    Rows are bucketed by value, bucket sizes give each bucket's offset, and
    rows are ranked within their bucket only. Buckets are fixed-width over
    [lo, hi], which is right for uniform draws.
    """
    d = df.withColumn("_vb", value_bucket(order, buckets, lo, hi))
    sizes = d.groupBy(group, "_vb").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(group).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, bucket); kept so the size check and the join share one pass.
    offsets = sizes.select(group, "_vb", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off")).persist()
    local = Window.partitionBy(group, "_vb").orderBy(order, tiebreak)
    d = d.withColumn("_local", F.row_number().over(local) - 1)
    d = join_dimension(d, offsets, [group, "_vb"], "inner")
    return d.withColumn("_rank", (F.col("_off") + F.col("_local")).cast("long")).drop("_vb", "_local", "_off")


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test') keeping each class's share.

    The test total is ceil(test_size x n); class c gets floor(t n_c / n) plus
    one for the classes with the largest remainders (ties to the lower
    label) until t is reached. Which rows go to test is a seeded hashed draw:
    those with the lowest draws. Rows are ranked only in the bucket of draws
    where a class reaches its number; all others stay where they are.
    """
    sizes = class_sizes(df, label)
    all_rows = Window.partitionBy()
    q = sizes.withColumn("_n", F.sum("n_c").over(all_rows))
    q = q.withColumn("_t", F.ceil(F.lit(float(test_size)) * F.col("_n")))
    # Whole numbers, so that equal remainders are equal.
    q = q.withColumn("_rem", (F.col("_t") * F.col("n_c")) % F.col("_n"))
    q = q.withColumn("_base", F.floor((F.col("_t") * F.col("n_c") - F.col("_rem")) / F.col("_n")))
    by_rem = Window.orderBy(F.col("_rem").desc(), F.col(label))
    q = q.withColumn("_extra_rank", F.row_number().over(by_rem)).withColumn("_short", F.col("_t") - F.sum("_base").over(all_rows))
    q = q.select(label, (F.col("_base") + F.when(F.col("_extra_rank") <= F.col("_short"), 1).otherwise(0)).alias("_quota"))
    d = df.withColumn("_u", uniform(key, "holdout", seed)).withColumn("_vb", value_bucket("_u"))
    up_to = Window.partitionBy(label).orderBy("_vb")
    buckets = d.groupBy(label, "_vb").agg(F.count(F.lit(1)).alias("_c")).withColumn("_end", F.sum("_c").over(up_to))
    # The first bucket that does not go to test as a whole, and how many of its rows do.
    last = F.when(F.col("_end") > F.col("_quota"), F.struct(F.col("_vb").alias("_cut"), (F.col("_quota") - F.col("_end") + F.col("_c")).alias("_open")))
    last = F.coalesce(F.min(last), F.struct(F.lit(RANK_BUCKETS).cast("long").alias("_cut"), F.lit(0).cast("long").alias("_open")))
    last = cut_lineage(buckets.join(q, label).groupBy(label).agg(last.alias("_last")))
    d = join_dimension(d, last.select(label, "_last.*"), label, "inner")
    whole = d.where("_vb != _cut").withColumn("split", F.when(F.col("_vb") < F.col("_cut"), "test").otherwise("train"))
    place = F.row_number().over(Window.partitionBy(label).orderBy("_u", key))
    parted = d.where("_vb = _cut").withColumn("split", F.when(place <= F.col("_open"), "test").otherwise("train"))
    return whole.unionByName(parted).drop("_u", "_vb", "_cut", "_open")


def assign_folds(df: DataFrame, key: str, k: int = 5, label: str | None = None, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: a seeded permutation dealt round-robin (per class if ``label``)."""
    d = df.withColumn("_u", uniform(key, "folds", seed))
    group = label
    if group is None:
        d = d.withColumn("_all", F.lit(0))
        group = "_all"
    d = ranked_within(d, group, "_u", key)
    d = d.withColumn("fold", (F.col("_rank") % F.lit(k)).cast("int")).drop("_u", "_rank")
    return d.drop("_all") if label is None else d


def class_weights(df: DataFrame, label: str, boost: dict | None = None) -> DataFrame:
    """n / (k x n_c) per class present, times an optional per-class factor."""
    sizes = class_sizes(df, label)
    all_rows = Window.partitionBy()
    w = F.sum("n_c").over(all_rows) / (F.count(F.lit(1)).over(all_rows) * F.col("n_c"))
    factor = F.lit(1.0)
    for cls, f in (boost or {}).items():
        factor = F.when(F.col(label) == cls, F.lit(float(f))).otherwise(factor)
    return sizes.select(label, F.col("n_c").alias("rows"), (w * factor).alias("weight"))


def balance_classes(df: DataFrame, key: str, label: str, n: int = 350, seed: int = 42) -> DataFrame:
    """Exactly ``n`` draws with replacement from each class present.

    Draw j of class c picks the row at in-class rank floor(u x n_c), an
    equi-join on (class, rank); ``_draw`` numbers the draws.
    """
    d = ranked_within(df.withColumn("_u", uniform(key, "balance-order", seed)), label, "_u", key).drop("_u")
    sizes = class_sizes(df, label)
    draws = sizes.select(label, "n_c", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_draw"))
    pick = F.floor(uniform([F.col(label), F.col("_draw")], "balance-pick", seed) * F.col("n_c")).cast("long")
    draws = draws.select(label, "_draw", pick.alias("_rank"))
    return draws.join(d, [label, "_rank"], "inner").drop("_rank")


# --------------------------------------------------------- oversampling


NEIGHBOR = [T.StructField("neighbor_rank", T.IntegerType()), T.StructField("neighbor_id", T.LongType())]


def smote(
    df: DataFrame,
    key: str,
    label: str,
    features: list[str],
    targets: dict[int, int],
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Synthetic rows x + u (y - x) until each class in ``targets`` has that many rows.

    x is a seeded draw from the class, y a seeded draw from x's ``k`` nearest
    same-class rows, u one uniform draw per new row shared by all features.
    Originals are not returned; classes at or above their target gain nothing.
    Neighbours are searched for drawn rows only, and not at all if none is drawn.
    """
    d = ranked_within(df.withColumn("_u", uniform(key, "smote-order", seed)), label, "_u", key).drop("_u")
    sizes = class_sizes(df, label)
    spark = df.sparkSession
    goal = spark.createDataFrame([(int(c), int(t)) for c, t in targets.items()], f"{label} int, _target long")
    need = sizes.join(goal, label).where(F.col("_target") > F.col("n_c"))
    draws = need.select(label, "n_c", F.explode(F.sequence(F.lit(0), F.col("_target") - F.col("n_c") - 1)).alias("_draw"))
    dkey = [F.col(label), F.col("_draw")]
    draws = draws.select(
        label,
        "_draw",
        F.floor(uniform(dkey, "smote-seed", seed) * F.col("n_c")).cast("long").alias("_rank"),
        uniform(dkey, "smote-neighbour", seed).alias("_v"),
        uniform(dkey, "smote-gap", seed).alias("_gap"),
    )
    seeds = draws.join(d.select(label, "_rank", F.col(key).alias("_sid"), *[F.col(c).alias(f"_x_{c}") for c in features]), [label, "_rank"])
    seeds = cut_lineage(seeds)
    if seeds.isEmpty():
        neighbors = spark.createDataFrame([], T.StructType([df.schema[key], *NEIGHBOR]))
    else:
        neighbors = class_neighbors(df, key, label, features, k, points=seeds.select(F.col("_sid").alias(key)).distinct())
    counts = neighbors.groupBy(F.col(key).alias("_sid")).agg(F.count(F.lit(1)).alias("_kk"))
    seeds = seeds.join(counts, "_sid").withColumn("neighbor_rank", (F.floor(F.col("_v") * F.col("_kk")) + 1).cast("int"))
    nb = neighbors.select(F.col(key).alias("_sid"), "neighbor_rank", "neighbor_id")
    seeds = seeds.join(nb, ["_sid", "neighbor_rank"])
    ys = df.select(F.col(key).alias("neighbor_id"), *[F.col(c).alias(f"_y_{c}") for c in features])
    pairs = seeds.join(ys, "neighbor_id")
    return pairs.select(
        F.lit(None).cast(df.schema[key].dataType).alias(key),
        *[(F.col(f"_x_{c}") + F.col("_gap") * (F.col(f"_y_{c}") - F.col(f"_x_{c}"))).alias(c) for c in features],
        F.col(label),
        F.col("_draw"),
    )
