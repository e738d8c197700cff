"""Operators on small rows built here: golden values, boundary cases and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from limnos.functions.disease import outbreak_label
from limnos.functions.parsing import parse_decimal, parse_utc_instant
from limnos.functions.wqi import band, wqi
from limnos.operators import evaluation as ev
from limnos.operators import profiling as prof
from limnos.operators import sampling
from limnos.operators import timeseries as tsops

T0 = dt.datetime(2024, 1, 1)
READING = "station_id long, ts timestamp, ph double, turbidity double, tds double, do_mg_l double, temperature double"


def test_wqi_golden_values(spark):
    rows = [
        (7.5, 2.5, 250.0, 9.5, 20.0, 100.0),
        (6.5, 0.0, 0.0, 5.0, 15.0, 80.0),
        (8.5, 5.0, 500.0, 14.0, 25.0, 80.0),
        (7.5, 5.001, 250.0, 9.5, 20.0, 99.996),
        (7.5, -1.0, 250.0, 9.5, 20.0, 134.365637),
        (7.2, 2.0, 250.0, 7.5, 22.0, 94.677778),
        (6.3, 55.0, 1200.0, 1.5, 30.0, 49.777271),
    ]
    df = spark.createDataFrame(rows, "ph double, turbidity double, tds double, do_mg_l double, temperature double, want double")
    got = df.select(wqi().alias("w"), "want").collect()
    for r in got:
        assert r.w == pytest.approx(r.want, abs=1e-5)


def test_wqi_null_and_bands(spark):
    df = spark.createDataFrame([(70.0,), (69.999,), (50.0,), (49.9,), (None,)], "w double")
    assert [r.b for r in df.select(band("w").alias("b")).collect()] == ["Safe", "Degrading", "Degrading", "Unsafe", None]
    row = spark.createDataFrame([(7.0, None, 1.0, 1.0, 1.0)], "ph double, turbidity double, tds double, do_mg_l double, temperature double")
    assert row.select(wqi().alias("w")).first().w is None


def test_parse_decimal_rejects_junk(spark):
    texts = ["7.1", " 7.1", "-3", "+2.5e1", ".5", "5.", "nan", "NaN", "inf", "null", "ERR", "--", "7.0.1", "12,5", "", None, "<0.5", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [7.1, 7.1, -3.0, 25.0, 0.5, 5.0] + [None] * 12


def test_parse_utc_instant(spark):
    df = spark.createDataFrame([("2024-10-05T10:00:00Z",), ("2024-10-05T10:00:00",), ("2024-13-40T99:00:00Z",), ("yesterday",), ("",)], "t string")
    got = [r.v for r in df.select(parse_utc_instant("t").alias("v")).collect()]
    assert got[:2] == [dt.datetime(2024, 10, 5, 10, 0)] * 2
    assert got[2:] == [None, None, None]


def test_outbreak_label_examples(spark):
    df = spark.createDataFrame([(15.0, 30.0, 200.0), (16.0, 31.0, 201.0), (15.0, 31.0, 201.0), (15.0, 30.0, 201.0), (None, None, None)], "c double, t double, d double")
    assert [r.l for r in df.select(outbreak_label("d", "c", "t").alias("l")).collect()] == [0, 2, 3, 1, 0]


def _ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_fill_gaps_example_and_flag(spark):
    vals = [None, 7.0, None, 8.0, None]
    rows = [(1, _ts(i), v, 1.0, 1.0, v, 1.0) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, READING).withColumn("do_imputed", F.lit(0))
    out = tsops.fill_gaps(df).orderBy("ts").collect()
    assert [r.ph for r in out] == [7.0, 7.0, 7.0, 8.0, 8.0]
    assert [r.do_imputed for r in out] == [1, 0, 1, 0, 1]


def _brute_fill(rows, col_idx):
    by_station = {}
    for r in rows:
        by_station.setdefault(r[0], []).append(r)
    out = {}
    for st, rs in by_station.items():
        rs = sorted(rs, key=lambda r: r[1])
        vals = [r[col_idx] for r in rs]
        fwd, last = [], None
        for v in vals:
            last = v if v is not None else last
            fwd.append(last)
        bwd, nxt = [None] * len(vals), None
        for i in range(len(vals) - 1, -1, -1):
            nxt = vals[i] if vals[i] is not None else nxt
            bwd[i] = nxt
        for r, v, f, b in zip(rs, vals, fwd, bwd):
            out[(st, r[1])] = v if v is not None else (f if f is not None else b)
    return out


def test_fill_gaps_across_chunks_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for st in (1, 2, 3):
        for i in range(120):
            if rnd.random() < 0.2:
                continue
            ph = None if rnd.random() < 0.6 else rnd.uniform(6, 9)
            rows.append((st, _ts(i * 0.7 + st), ph, 1.0, 1.0, 1.0, 1.0))
    rows.append((4, _ts(1), None, 1.0, 1.0, 1.0, 1.0))  # a station without any pH value
    df = spark.createDataFrame(rows, READING).repartition(5)
    want = _brute_fill(rows, 2)
    got = {(r.station_id, r.ts): r.ph for r in tsops.fill_gaps(df, cols=("ph",), chunk_seconds=3600, flag=None).collect()}
    assert got == want
    # A tiny row budget splits every busy chunk into finer pieces; the answer must not change.
    split = {(r.station_id, r.ts): r.ph for r in tsops.fill_gaps(df, cols=("ph",), chunk_seconds=10800, flag=None, max_chunk_rows=2).collect()}
    assert split == want


def test_trailing_history_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for st in (1, 2):
        t = 0.0
        for e in range(80):
            t += rnd.choice([0.05, 0.3, 2.5, 9.0])
            rows.append((st, e, _ts(t), rnd.uniform(6, 9), 1.0, 1.0, 1.0, 1.0, 0))
    schema = "station_id long, entry_id long, ts timestamp, ph double, turbidity double, tds double, do_mg_l double, temperature double, do_imputed int"
    df = spark.createDataFrame(rows, schema).repartition(4)
    got = {(r.station_id, r.entry_id): [h.ph for h in r.history] for r in tsops.trailing_history(df, chunk_seconds=3600).collect()}
    split = {(r.station_id, r.entry_id): [h.ph for h in r.history] for r in tsops.trailing_history(df, chunk_seconds=10800, max_chunk_rows=2).collect()}
    assert split == got
    for st in (1, 2):
        rs = sorted([r for r in rows if r[0] == st], key=lambda r: (r[2], r[1]))
        for i, r in enumerate(rs):
            assert got[(st, r[1])] == [x[3] for x in rs[max(0, i - 3) : i + 1]]


def test_resample_bucket_edges(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 2, 59, 59), 7.0, 1.0, 100.0, 8.0, 20.0), (1, dt.datetime(2024, 1, 1, 3, 0, 0), 8.0, 1.0, 100.0, 8.0, 20.0)]
    df = spark.createDataFrame(rows, READING).withColumn("do_imputed", F.lit(0))
    got = sorted((r.bucket_start, r.ph, r.readings) for r in tsops.resample(df).collect())
    assert got == [(dt.datetime(2024, 1, 1, 0, 0), 7.0, 1), (dt.datetime(2024, 1, 1, 3, 0), 8.0, 1)]


def _series(spark, station_wqis: dict[int, list[float]]):
    rows = []
    for st, ws in station_wqis.items():
        for i, w in enumerate(ws):
            b = "Safe" if w >= 70 else "Degrading" if w >= 50 else "Unsafe"
            rows.append((st, _ts(3 * i), 7.0, 1.0, 100.0, 8.0, 20.0, w, b))
    return spark.createDataFrame(rows, "station_id long, bucket_start timestamp, ph double, turbidity double, tds double, do_mg_l double, temperature double, wqi double, band string")


def test_degradation_episodes_example(spark):
    falling23 = [90.0 - i * 0.5 for i in range(23)]
    falling24 = [90.0 - i * 0.5 for i in range(24)]
    flat24 = [80.0] * 24
    ws = falling23 + [40.0] + falling24 + [40.0] + flat24
    ep = tsops.degradation_episodes(_series(spark, {1: ws})).collect()
    assert len(ep) == 1
    assert (ep[0].start_idx, ep[0].end_idx, ep[0].length) == (24, 47, 24)


def test_sequence_counts_and_split(spark):
    s = _series(spark, {1: [80.0] * 7, 2: [80.0] * 8, 3: [80.0] * 10, 4: [80.0] * 97})
    seqs = tsops.forecast_sequences(s).collect()
    counts = {st: sum(1 for r in seqs if r.station_id == st) for st in (1, 2, 3, 4)}
    assert counts == {1: 0, 2: 1, 3: 3, 4: 90}
    splits = [r.split for r in seqs if r.station_id == 4]
    assert (splits.count("train"), splits.count("val"), splits.count("test")) == (62, 13, 15)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(1)
    vals = np.concatenate([rnd.normal(size=500), np.repeat(0.25, 40), [1.0, 2.0, 3.0, 4.0]])
    long = spark.createDataFrame([("a", float(v)) for v in vals] + [("b", v) for v in (1.0, 2.0, 3.0, 4.0)], "feature string, x double")
    got = {r.feature: (r.q_0, r.q_1, r.q_2) for r in prof.exact_quantiles(long, ["feature"], [0.25, 0.5, 0.75], accuracy=50).collect()}
    assert got["a"] == pytest.approx(tuple(np.quantile(vals, [0.25, 0.5, 0.75])))
    assert got["b"] == pytest.approx((1.75, 2.5, 3.25))


def test_roc_auc_matches_rank_statistic(spark):
    rnd = random.Random(5)
    pts = [(1 if rnd.random() < 0.3 else 0, float(rnd.randint(0, 40))) for _ in range(400)]
    df = spark.createDataFrame(pts, "label int, score double")
    pos = [s for l, s in pts if l == 1]
    neg = [s for l, s in pts if l == 0]
    u = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert ev.roc_auc(df, bucket_width=3.0).first().auc == pytest.approx(u)
    curve = sorted(ev.roc_curve(df, bucket_width=3.0).collect(), key=lambda r: -r.threshold)
    assert curve[-1].fpr == pytest.approx(1.0) and curve[-1].tpr == pytest.approx(1.0)


def test_classification_metrics_by_hand(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)], "actual int, predicted int")
    m = ev.classification_metrics(pairs).first()
    assert m.accuracy == pytest.approx(0.6)
    # precision: c0 1/2, c1 2/3, c2 0; recall: c0 1/2, c1 1, c2 0; weights 2, 2, 1
    assert m.precision_w == pytest.approx((0.5 * 2 + 2 / 3 * 2) / 5)
    assert m.recall_w == pytest.approx((0.5 * 2 + 1.0 * 2) / 5)
    cm = {(r.actual, r.predicted): r["count"] for r in ev.confusion_matrix(pairs, [0, 1, 2]).collect()}
    assert len(cm) == 9 and cm[(2, 0)] == 1 and cm[(2, 2)] == 0


def test_stratified_split_quotas_do_not_depend_on_partitioning(spark):
    rows = [(i, 0 if i < 55 else 1 if i < 85 else 2) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = {r.id: r.split for r in sampling.stratified_split(df, "id", "label", 0.2).collect()}
    b = {r.id: r.split for r in sampling.stratified_split(df.repartition(7), "id", "label", 0.2).collect()}
    assert a == b
    test = [i for i, s in a.items() if s == "test"]
    assert len(test) == 20
    per = [sum(1 for i in test if rows[i][1] == c) for c in (0, 1, 2)]
    assert per == [11, 6, 3]


def test_stratified_split_moves_only_rows_near_the_cut(spark):
    df = spark.range(0, 20_000, 1, 4).withColumn("label", F.col("id") % 2).withColumn("at", F.spark_partition_id())
    split = sampling.stratified_split(df, "id", "label", 0.2).withColumn("now", F.spark_partition_id()).collect()
    draws = {r.id: r.u for r in df.select("id", sampling.uniform("id", "holdout", 42).alias("u")).collect()}
    for label in (0, 1):
        ranked = sorted((draws[r.id], r.split) for r in split if r.label == label)
        assert [s for _, s in ranked] == ["test"] * 2000 + ["train"] * 8000
    assert sum(r.at == r.now for r in split) > 19_000


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_stratified_split_of_all_or_no_rows(spark, share):
    split = sampling.stratified_split(spark.range(50).withColumn("label", F.col("id") % 3), "id", "label", share)
    assert [r.split for r in split.collect()] == ["test" if share else "train"] * 50


def test_folds_are_balanced_per_class(spark):
    rows = [(i, i % 3) for i in range(103)]
    folds = sampling.assign_folds(spark.createDataFrame(rows, "id long, label int"), "id", 5, "label").collect()
    for c in range(3):
        sizes = [sum(1 for r in folds if r.label == c and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_balance_classes_exact_counts(spark):
    rows = [(i, 0 if i < 90 else 1) for i in range(100)]
    out = sampling.balance_classes(spark.createDataFrame(rows, "id long, label int"), "id", "label", n=35).collect()
    assert sum(1 for r in out if r.label == 0) == 35 and sum(1 for r in out if r.label == 1) == 35


def test_class_neighbors_exact(spark):
    rnd = random.Random(11)
    rows = [(i, i % 2, rnd.gauss(0, 1), rnd.gauss(0, 5), float(rnd.randint(0, 3))) for i in range(150)]
    rows.append((999, 5, 0.0, 0.0, 0.0))  # alone in its class: no neighbours
    df = spark.createDataFrame(rows, "id long, label int, a double, b double, c double")
    got = {}
    for r in sampling.class_neighbors(df, "id", "label", ["a", "b", "c"], k=5, bin_rows=4).collect():
        got.setdefault(r.id, []).append((r.neighbor_rank, r.neighbor_id))
    for i, lab, a, b, c in rows[:-1]:
        d = sorted(((math.dist((a, b, c), (a2, b2, c2)), j) for j, l2, a2, b2, c2 in rows if l2 == lab and j != i))
        assert [n for _, n in sorted(got[i])] == [j for _, j in d[:5]]
    assert 999 not in got


def test_smote_rows_lie_between_class_rows(spark):
    rnd = random.Random(2)
    rows = [(i, 0 if i < 30 else 1, rnd.uniform(0, 10), rnd.uniform(100, 200)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, label int, a double, b double")
    new = sampling.smote(df, "id", "label", ["a", "b"], {0: 50, 1: 20}, k=3).collect()
    assert sum(1 for r in new if r.label == 0) == 20 and not any(r.label == 1 for r in new)
    lo_a = min(r[2] for r in rows if r[1] == 0)
    hi_a = max(r[2] for r in rows if r[1] == 0)
    assert all(lo_a <= r.a <= hi_a and r.id is None for r in new)


def test_neighbours_are_searched_for_drawn_rows_only(spark, monkeypatch):
    df = spark.range(60).select("id", (F.col("id") % 2).cast("int").alias("label"), F.rand(1).alias("a"))
    whole = {(r.id, r.neighbor_rank): r.neighbor_id for r in sampling.class_neighbors(df, "id", "label", ["a"], k=3).collect()}
    some = sampling.class_neighbors(df, "id", "label", ["a"], k=3, points=df.where("id < 4")).collect()
    assert {(r.id, r.neighbor_rank): r.neighbor_id for r in some} == {key: n for key, n in whole.items() if key[0] < 4}

    def fail(*args, **kwargs):
        raise AssertionError("no class needs rows")

    monkeypatch.setattr(sampling, "class_neighbors", fail)
    assert sampling.smote(df, "id", "label", ["a"], {0: 30, 1: 10}).count() == 0


def test_canonicalize_first_alias_wins_and_optional_do(spark):
    from limnos.operators.cleaning import canonicalize, clip_sensors, encode_labels

    df = spark.createDataFrame([("7.1", None, "2.0", "300", "20"), (None, "6.9", "bad", "310", "21")], "`pH Level` string, PH string, `Turbidity (NTU)` string, TDS string, Temp string")
    out = canonicalize(df, as_text=True).collect()
    assert [(r.ph, r.turbidity, r.do_mg_l) for r in out] == [(7.1, 2.0, None), (6.9, None, None)]
    with pytest.raises(ValueError):
        canonicalize(df.drop("Temp"))
    clipped = clip_sensors(spark.createDataFrame([(4.0,), (None,), (10.0,)], "ph double"), {"ph": (5.5, 9.0)}).collect()
    assert [r.ph for r in clipped] == [5.5, None, 9.0]
    codes = encode_labels(spark.createDataFrame([("safe",), ("pipe_corrosion",), ("other",)], "t string"), "t", ["chemical_detergent", "microbial_sewage", "natural_sediment", "pipe_corrosion", "safe"]).collect()
    assert [r.t_code for r in codes] == [4, 3, None]


def test_series_is_the_same_when_hot_stations_are_split(spark, small_dir):
    from limnos.plans import history

    readings = history.logger_readings(spark, small_dir).withColumn("turbidity", F.coalesce("turbidity", F.lit(0.5)))

    def series(max_rows):
        filled = tsops.fill_gaps(readings, keep_chunk=True, max_chunk_rows=max_rows).dropna(subset=["ph", "turbidity", "tds", "do_mg_l", "temperature"])
        return sorted(tsops.resample(filled, chunk_col="_chunk").collect(), key=lambda r: (r.station_id, r.bucket_start))

    assert series(2) == series(tsops.MAX_CHUNK_ROWS)


def test_quantiles_of_repeated_values_rank_counts_only(spark):
    """Most rows share one value; brackets are in use, as groups have more rows than the sketch's accuracy."""
    hot = [5.0] * 900 + [float(i % 13) for i in range(300)] + [-1.5]
    even = [float(i * i % 997) for i in range(1000)]
    long = spark.createDataFrame([("hot", x) for x in hot] + [("even", x) for x in even] + [("one", 3.0)], "feature string, x double")
    probs = [0.0, 0.1, 0.5, 0.77, 0.999, 1.0]
    found = prof.exact_quantiles(long, ["feature"], probs, accuracy=100)
    for r in found.collect():
        values = {"hot": hot, "even": even, "one": [3.0]}[r.feature]
        assert r.n == len(values) and [r[f"q_{i}"] for i in range(6)] == pytest.approx(list(np.quantile(values, probs)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan
