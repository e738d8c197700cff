"""The search for nearest rows against brute force, and how little of a class it reads."""

from __future__ import annotations

import math
import random

import numpy as np

from limnos.operators.neighbors import Bins, class_neighbors


def test_neighbours_are_exact_across_bins_and_among_copies(spark):
    rnd = random.Random(5)
    rows = [(i, 1, float(rnd.randint(0, 9)), rnd.gauss(0, 3), 0.0) for i in range(300)]
    rows += [(1000 + i, 1, 4.0, 0.5, 0.0) for i in range(40)]  # copies
    rows += [(2000 + i, 2, float(i), 0.0, 0.0) for i in range(3)]  # fewer than k neighbours
    df = spark.createDataFrame(rows, "id long, label int, a double, b double, c double")
    got = {}
    for r in class_neighbors(df, "id", "label", ["a", "b", "c"], k=4, bin_rows=16).collect():
        got.setdefault(r.id, []).append((r.neighbor_rank, r.distance, r.neighbor_id))
    for i, label, *x in rows:
        near = sorted((math.dist(x, y), j) for j, other, *y in rows if other == label and j != i)[:4]
        found = sorted(got[i])
        assert [n for *_, n in found] == [j for _, j in near]
        assert np.allclose([d for _, d, _ in found], [d for d, _ in near])


def test_a_row_is_compared_with_few_bins_however_large_its_class():
    """Along one feature alone, each row would have to be compared with about a third of the class."""
    points = np.random.default_rng(3).uniform(0, 1, (4, 32_000))
    bins = Bins(points[:, ::16], 16)
    home = bins.of(points)
    bins.set_ranges({b: (points[:, home == b].min(axis=1), points[:, home == b].max(axis=1)) for b in np.unique(home)})
    visits = sum(len(which) for _, which in bins.within(points, np.full(points.shape[1], 0.06)))
    assert len(np.unique(home)) > 100
    assert visits < 6 * points.shape[1]
