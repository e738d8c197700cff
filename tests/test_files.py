"""Headered CSV hand-off: odd header characters, Latin-1 text and strict number coercion."""

from __future__ import annotations

from limnos.functions.parsing import parse_decimal
from limnos.operators.cleaning import canonicalize
from limnos.sources.files import read_sensor_csv, write_dataset


def test_latin1_csv_with_odd_headers(spark, scratch):
    path = f"{scratch}/donor.csv"
    # Made-up survey lines in Latin-1, with junk numbers as typed in the field.
    text = "PH,D.O. (mg/l),Temp,CONDUCTIVITY (µmhos/cm),Site\n7.1,6.5,21,\"1,230\",Río\n ND,7.0,19.5,410,Östra\n"
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    cols = ["PH", "D.O. (mg/l)", "Temp", "CONDUCTIVITY (µmhos/cm)", "Site"]
    raw = read_sensor_csv(spark, path, cols, encoding="ISO-8859-1")
    rows = raw.collect()
    assert [r["Site"] for r in rows] == ["Río", "Östra"]
    conductivity = [r.c for r in raw.select(parse_decimal("`CONDUCTIVITY (µmhos/cm)`").alias("c")).collect()]
    assert conductivity == [None, 410.0]
    canon = canonicalize(raw, optional={"turbidity", "tds", "do_mg_l"}, as_text=True).collect()
    assert [(r.ph, r.do_mg_l, r.temperature) for r in canon] == [(7.1, 6.5, 21.0), (None, 7.0, 19.5)]


def test_write_then_read_round_trip(spark, scratch):
    df = spark.createDataFrame([(7.2, 1.5, "safe"), (6.1, 40.0, "microbial_sewage")], "ph double, turbidity double, contamination_type string")
    out = f"{scratch}/table"
    write_dataset(df.coalesce(1), out, fmt="csv")
    back = read_sensor_csv(spark, out, ["ph", "turbidity", "contamination_type"])
    got = [(float(r.ph), float(r.turbidity), r.contamination_type) for r in back.collect()]
    assert sorted(got) == sorted((r.ph, r.turbidity, r.contamination_type) for r in df.collect())
