"""Batch merge of logger lines: any batching, stop and resume, and replays give the same table."""

from __future__ import annotations

from datetime import datetime
import datetime as dt

from compare import row_set
from limnos.operators.logger import LOGGER_COLUMNS, canonical_logger, latest_per_key
from limnos.sources import upsert
from limnos.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 0, 0, 5)


def _raw(spark):
    rows = []
    for day in range(4):
        for h in range(6):
            ts = T0 + dt.timedelta(days=day, hours=h)
            rows.append((1, ts, 20.0 + h, 7.0, 8.0, 2.0, 0.5, ts + dt.timedelta(hours=3)))
    # A back-filled line landing 10 days later replaces an early reading.
    late = T0 + dt.timedelta(hours=1)
    rows.append((1, late, 25.0, 6.5, None, 3.0, 0.6, late + dt.timedelta(days=10)))
    # Two lines loaded at the same instant: the greater values win (NULL lowest).
    same = T0 + dt.timedelta(days=1, hours=2)
    rows.append((1, same, 21.0, 7.3, 8.0, 2.0, 0.5, same + dt.timedelta(hours=3)))
    rows.append((1, same, 21.0, None, 8.0, 2.0, 0.5, same + dt.timedelta(hours=3)))
    rows.append(rows[0])  # an exact repeat
    return spark.createDataFrame(rows, SCHEMAS["logger_readings"])


def test_batches_stop_resume_and_replay(spark, scratch):
    lines = canonical_logger(_raw(spark))
    want = row_set(latest_per_key(lines).collect())
    target = f"{scratch}/readings"
    # Merge one day at a time and stop after two batches, as a crashed job would.
    upsert.upsert_logger(spark, lines, target, batches_per_commit=1, max_commits=2)
    assert len(upsert.merged_batches(spark, target)) == 2
    # Resume: the remaining batches are merged, nothing twice.
    got = upsert.upsert_logger(spark, lines, target, batches_per_commit=1).collect()
    assert row_set(got) == want
    # Replaying an already merged batch changes nothing.
    first_day = lines.where("loaded_at < timestamp'2024-05-02 00:00:00'")
    upsert.merge_batch(spark, first_day.select(*LOGGER_COLUMNS), target, {0: first_day.count()})
    assert row_set(upsert.read_target(spark, target).select(*LOGGER_COLUMNS).collect()) == want


def test_one_merge_equals_daily_merges(spark, scratch):
    lines = canonical_logger(_raw(spark))
    whole = upsert.upsert_logger(spark, lines, f"{scratch}/one").collect()
    assert row_set(whole) == row_set(latest_per_key(lines).collect())
    winner = [r for r in whole if r.ts == T0 + dt.timedelta(days=1, hours=2)][0]
    assert winner.ph == 7.3


def test_lines_that_land_later_on_a_merged_day_are_merged_too(spark, scratch):
    schema = "station_id long, ts timestamp, ph double, turbidity double, tds double, do_mg_l double, temperature double, do_imputed int, loaded_at timestamp"

    def line(hour):
        return (1, datetime(2024, 1, 1, hour), 7.0, 1.0, 100.0, 8.0, 15.0, 0, datetime(2024, 1, 2, hour))

    target = f"{scratch}/late"
    assert upsert.upsert_logger(spark, spark.createDataFrame([line(1)], schema), target).count() == 1
    assert upsert.upsert_logger(spark, spark.createDataFrame([line(1), line(2)], schema), target).count() == 2
