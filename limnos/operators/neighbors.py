"""Nearest rows of the same class: exact, without comparing all pairs.

A sample of each class is halved again and again where it spreads most, which
gives bins of about equally many rows that lie close together in all features.
A row is compared with its own bin first. Its k-th distance there then tells
which other bins can hold nearer rows, by the ranges of their values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnos.session import cut_lineage

BIN_ROWS = 2048
SAMPLED = 16  # sampled rows for each bin
COMPARED = 1 << 17  # distances held at once
NEAR = "array<struct<distance:double,neighbor_id:bigint>>"


def _length(gaps: np.ndarray) -> np.ndarray:
    """Euclidean length over the first axis, summed in its order, so that shorter gaps never add up to more."""
    total = gaps[0] * gaps[0]
    for gap in gaps[1:]:
        total += gap * gap
    return np.sqrt(total)


class Bins:
    """A tree of cuts through one class. Points have one row per feature."""

    def __init__(self, sample: np.ndarray, most: int):
        self.cuts: list[tuple[int, float, int, int] | None] = []
        self._cut(sample, most)
        shape = (len(self.cuts), len(sample))
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)

    def _cut(self, sample: np.ndarray, most: int) -> int:
        """Add a node for the sampled points, which is a bin (no cut) if they are few or all alike."""
        node = len(self.cuts)
        self.cuts.append(None)
        if sample.shape[1] > most and np.ptp(sample, axis=1).any():
            axis = int(np.where(np.ptp(sample, axis=1) > 0, sample.std(axis=1), -1).argmax())
            values = sample[axis]
            middle = np.partition(values, len(values) // 2)[len(values) // 2]
            if middle == values.min():
                middle = values[values > middle].min()
            below = values < middle
            self.cuts[node] = (axis, middle, self._cut(sample[:, below], most), self._cut(sample[:, ~below], most))
        return node

    def of(self, points: np.ndarray) -> np.ndarray:
        """The bin that each point lies in."""
        out = np.zeros(points.shape[1], np.int32)
        open_nodes = [(0, np.arange(len(out)))]
        while open_nodes:
            node, which = open_nodes.pop()
            if not len(which):
                continue
            if self.cuts[node] is None:
                out[which] = node
                continue
            axis, middle, left, right = self.cuts[node]
            below = points[axis, which] < middle
            open_nodes += [(left, which[below]), (right, which[~below])]
        return out

    def set_ranges(self, ranges: dict[int, tuple[list[float], list[float]]]) -> None:
        """Take over the lowest and highest values in each bin; children come after their parents."""
        for node in reversed(range(len(self.cuts))):
            if self.cuts[node] is not None:
                children = list(self.cuts[node][2:])
                self.low[node], self.high[node] = self.low[children].min(axis=0), self.high[children].max(axis=0)
            elif node in ranges:
                self.low[node], self.high[node] = ranges[node]

    def within(self, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each bin with the points that are no further from its ranges than their ``reach``."""
        open_nodes = [(0, np.arange(points.shape[1]))]
        while open_nodes:
            node, which = open_nodes.pop()
            if not len(which) or self.low[node, 0] > self.high[node, 0]:
                continue
            some = points[:, which]
            gaps = np.maximum(np.maximum(self.low[node][:, None] - some, some - self.high[node][:, None]), 0)
            which = which[_length(gaps) <= reach[which]]
            if self.cuts[node] is None:
                yield node, which
            else:
                open_nodes += [(child, which) for child in self.cuts[node][2:]]


def nearest(points: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, k: int) -> tuple[pa.ListArray, np.ndarray]:
    """The ``k`` nearest others of each point, and the distance of the last (infinite if there are fewer)."""
    sizes, distances, found = [np.zeros(1, np.int64)], [], []
    reach = np.full(len(ids), np.inf)
    step = max(1, COMPARED // max(1, len(other_ids)))
    for start in range(0, len(ids), step):
        part = slice(start, start + step)
        apart = _length(points[:, part, None] - others[:, None, :])
        apart[ids[part, None] == other_ids] = np.inf
        if len(other_ids) >= k:
            reach[part] = np.partition(apart, k - 1, axis=1)[:, k - 1]
        # Equally distant rows go by their ids.
        point, other = np.nonzero((apart <= reach[part, None]) & (apart < np.inf))
        order = np.lexsort((other_ids[other], apart[point, other], point))
        point, other = point[order], other[order]
        first = np.arange(len(point)) - np.searchsorted(point, point) < k
        point, other = point[first], other[first]
        sizes.append(np.bincount(point, minlength=apart.shape[0]))
        distances.append(apart[point, other])
        found.append(other_ids[other])
    near = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([*distances, np.empty(0)])), pa.array(np.concatenate([*found, np.empty(0, np.int64)]))],
        ["distance", "neighbor_id"],
    )
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), near), reach


def class_neighbors(
    df: DataFrame,
    key: str,
    label: str,
    features: list[str],
    k: int = 5,
    bin_rows: int | None = None,
    points: DataFrame | None = None,
) -> DataFrame:
    """The k nearest other rows of the same class, by Euclidean distance.

    Equal distances order by the smaller key, a whole number. Bins hold about
    ``bin_rows`` rows. With ``points``, a table of keys, only these rows are
    searched for. Rows that are alone in their class have no neighbours and do
    not appear; neither do rows without a key, a class or a feature. Returns (key, neighbor_rank, neighbor_id, distance).
    """
    bin_rows = bin_rows or BIN_ROWS
    places = [f"_x{i}" for i in range(len(features))]
    base = df.select(
        F.col(key).cast("long").alias("_id"), F.col(label).alias("_cls"), *[F.col(c).cast("double").alias(x) for c, x in zip(features, places)]
    ).dropna()
    # Of rows with equal features, the first k are the nearest ones of all that follow.
    copies = Window.partitionBy("_cls", *places).orderBy("_id")
    so_far = copies.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = F.array(*[F.struct(F.lit(0.0).alias("distance"), F.nth_value("_id", i + 1).over(so_far).alias("neighbor_id")) for i in range(k)])
    base = base.withColumn("_copy", F.row_number().over(copies)).withColumn("_near", F.when(F.col("_copy") > k, ahead))
    if points is None:
        base = base.withColumn("_asked", F.lit(True))
    else:
        asked = points.select(F.col(key).cast("long").alias("_id"), F.lit(True).alias("_asked")).distinct()
        base = base.join(asked, "_id", "left").withColumn("_asked", F.col("_asked").isNotNull())
    base = cut_lineage(base.withColumn("_row", F.monotonically_increasing_id()))
    done = base.where("_asked and _copy > " + str(k)).select("_row", "_id", "_near")
    rows = base.where(F.col("_copy") <= k + 1).withColumn("_asked", F.col("_asked") & (F.col("_copy") <= k)).drop("_copy", "_near")

    def coordinates(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.stack([table[x].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[x].to_numpy() for x in places])

    # One row in a hundred and twenty-eight, unless bins are small.
    share = min(1.0, SAMPLED / bin_rows)
    sample = rows.select("_cls", *places).sample(share, 1).toArrow()
    bins = {}
    for cls in sample["_cls"].unique():
        own = sample.filter(pa.compute.equal(sample["_cls"], cls))
        bins[cls.as_py()] = Bins(coordinates(own), max(1, round(share * bin_rows)))

    def placed(batches):
        for batch in batches:
            at, points = np.zeros(batch.num_rows, np.int32), coordinates(batch)
            for cls in batch["_cls"].unique():
                if cls.as_py() in bins:
                    own = pa.compute.equal(batch["_cls"], cls).to_numpy(zero_copy_only=False)
                    at[own] = bins[cls.as_py()].of(points[:, own])
            yield batch.append_column("_bin", pa.array(at))

    rows = cut_lineage(rows.mapInArrow(placed, rows.withColumn("_bin", F.lit(0)).schema))
    ranges = rows.groupBy("_cls", "_bin").agg(F.array(*[F.min(x) for x in places]).alias("low"), F.array(*[F.max(x) for x in places]).alias("high"))
    found = ranges.collect()  # one row per bin
    for cls, tree in bins.items():
        tree.set_ranges({r["_bin"]: (r["low"], r["high"]) for r in found if r["_cls"] == cls})

    def at_home(table: pa.Table) -> pa.Table:
        own = table.filter(table["_asked"])
        points, ids = coordinates(own), own["_id"].to_numpy()
        near, reach = nearest(points, ids, coordinates(table), table["_id"].to_numpy(), k)
        others: list[list[int]] = [[] for _ in ids]
        cls, home = table["_cls"][0].as_py(), table["_bin"][0].as_py()
        for node, which in bins[cls].within(points, reach) if cls in bins else ():
            for i in which if node != home else ():
                others[i].append(node)
        return own.select(["_row", "_id", "_cls", *places]).append_column("_near", near).append_column("_others", pa.array(others, pa.list_(pa.int32())))

    def elsewhere(visitors: pa.Table, table: pa.Table) -> pa.Table:
        near, _ = nearest(coordinates(visitors), visitors["_id"].to_numpy(), coordinates(table), table["_id"].to_numpy(), k)
        return visitors.select(["_row", "_id"]).append_column("_near", near)

    kind = df.schema[label].dataType.simpleString()
    columns = ", ".join(f"{x} double" for x in places)
    home = cut_lineage(rows.groupBy("_cls", "_bin").applyInArrow(at_home, f"_row long, _id long, _cls {kind}, {columns}, _near {NEAR}, _others array<int>"))
    visitors = home.select("_row", "_id", "_cls", *places, F.explode("_others").alias("_bin"))
    away = visitors.groupBy("_cls", "_bin").cogroup(rows.join(visitors.select("_cls", "_bin").distinct(), ["_cls", "_bin"], "left_semi").groupBy("_cls", "_bin"))
    away = away.applyInArrow(elsewhere, f"_row long, _id long, _near {NEAR}")
    near = home.select("_row", "_id", "_near").unionByName(away).groupBy("_row", "_id")
    near = near.agg(F.slice(F.array_sort(F.flatten(F.collect_list("_near"))), 1, k).alias("_near")).unionByName(done)
    out = near.select(F.col("_id").cast(df.schema[key].dataType).alias(key), F.posexplode("_near").alias("_pos", "_nb"))
    return out.select(
        key,
        (F.col("_pos") + 1).cast("int").alias("neighbor_rank"),
        F.col("_nb.neighbor_id").cast(df.schema[key].dataType).alias("neighbor_id"),
        F.col("_nb.distance").alias("distance"),
    )
