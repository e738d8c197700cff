"""Every job that has a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import duck, row_set
from limnos.plans import feeds, history, samples, training

MODULES = [history, feeds, samples, training]

CASES = [
    (m, attr[: -len("_SQL")].lower())
    for m in MODULES
    for attr in dir(m)
    if attr.endswith("_SQL") and callable(getattr(m, attr[: -len("_SQL")].lower(), None))
]

# Jobs also checked on the copy of the tables with nulls, repeats and repeated keys.
ODD = {
    "logger_ingest", "wqi_scores", "gap_fill", "series_preparation", "degradation_episodes", "feed_ingest",
    "feed_reject_summary", "entry_dedup", "feed_delivery_profile", "trailing_history", "three_hour_means",
    "median_fill", "label_distribution", "donor_ingest",
}


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, small_dir, module, name):
    got = getattr(module, name)(spark, small_dir).collect()
    want = duck(small_dir).sql(getattr(module, name.upper() + "_SQL")).fetchall()
    assert row_set(got) == row_set(want)


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] in ODD], ids=[n for _, n in CASES if n in ODD])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, module, name):
    got = getattr(module, name)(spark, odd_dir).collect()
    want = duck(odd_dir).sql(getattr(module, name.upper() + "_SQL")).fetchall()
    assert row_set(got) == row_set(want)
