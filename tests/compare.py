"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["stations", "logger_readings", "feed_envelopes", "quality_samples", "donor_samples", "disease_reports", "contamination_profiles"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v.asDict(recursive=False).values())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def row_set(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
