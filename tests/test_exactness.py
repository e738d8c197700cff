"""Cases where rounding, large values or the session's time zone could change a result."""

from __future__ import annotations

from pyspark.sql import functions as F

from limnos.functions.parsing import parse_utc_instant
from limnos.operators.sampling import stratified_split
from limnos.operators.timeseries import exact_mean


def test_times_are_utc_in_any_session_zone(spark):
    texts = spark.createDataFrame([("2024-07-01T12:00:00Z",), ("2024-07-01 12:00:00.5",), ("soon",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in texts.select(F.unix_millis(parse_utc_instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1719835200000, 1719835200500, None]


def test_equal_remainders_go_to_the_lower_class(spark):
    rows = spark.createDataFrame([(i, 0 if i < 7 else 1 if i < 9 else 2) for i in range(10)], "id long, c int")
    test = stratified_split(rows, "id", "c", 0.2).where("split = 'test'").groupBy("c").count().collect()
    assert {r["c"]: r["count"] for r in test} == {0: 2}


def test_means_of_huge_values(spark):
    rows = spark.createDataFrame([(1, 1e13), (1, 3e13), (2, 0.1), (2, 0.2), (3, None)], "k int, x double")
    got = {r.k: r.m for r in rows.groupBy("k").agg(exact_mean("x").alias("m")).collect()}
    assert got == {1: 2e13, 2: 0.15, 3: None}
