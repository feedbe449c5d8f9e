"""Summary tables: refresh, backfill, reruns and hours that became empty."""

from __future__ import annotations

import datetime as dt
import tempfile

from testpaths import scale_dir
from rowcompare import norm
from gridtally.operators import results as R
from gridtally.operators import summaries as S
from gridtally.plans import summary_tables as T
from gridtally.sources import sinks, tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table_rows(spark, location, name):
    df = sinks.read_table(spark, location, name).drop(sinks.SUMMARY_PARTITION)
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def stored(spark, scale="sf0.001"):
    return R.typed_results(tables.read_result_rows(spark, scale_dir(scale)))


def fresh_location():
    return tempfile.mkdtemp(prefix="gridtally-summaries-")


def test_backfill_equals_hour_by_hour_refresh(spark):
    results = stored(spark)
    start, end = ts("2022-04-08 20:00:00"), ts("2022-04-09 03:00:00")
    whole, steps = fresh_location(), fresh_location()
    T.backfill(spark, results, whole, start, end)
    hour = start
    while hour <= end:
        T.refresh_hour(spark, results, hour, steps)
        hour += dt.timedelta(hours=1)
    for name in (T.STATS, T.TOP, T.DISTRIBUTION):
        assert table_rows(spark, whole, name) == table_rows(spark, steps, name)


def test_rerun_changes_nothing(spark):
    results = stored(spark)
    location = fresh_location()
    T.backfill(spark, results, location)
    first = {name: table_rows(spark, location, name) for name in (T.STATS, T.TOP, T.DISTRIBUTION)}
    T.backfill(spark, results, location)
    T.refresh_hour(spark, results, ts("2022-04-10 12:00:00"), location)
    again = {name: table_rows(spark, location, name) for name in (T.STATS, T.TOP, T.DISTRIBUTION)}
    assert first == again
    assert len(first[T.STATS]) == len({r[0] for r in first[T.STATS]})


def test_emptied_hour_is_cleared(spark):
    results = stored(spark)
    location = fresh_location()
    hour = T.window_bounds(results)[1]
    label = hour - dt.timedelta(seconds=1) if hour.time() == dt.time() else hour
    T.refresh_hour(spark, results, hour, location)
    assert any(r[0] == label for r in table_rows(spark, location, T.DISTRIBUTION))
    emptied = results.where(f"created_at <= timestamp'{hour - dt.timedelta(hours=1)}'")
    row = T.refresh_hour(spark, emptied, hour, location).first()
    assert (row.results_last_hour, row.unique_results_last_hour) == (0, 0)
    assert not any(r[0] == label for r in table_rows(spark, location, T.DISTRIBUTION))
    assert not any(r[0] == label for r in table_rows(spark, location, T.TOP))
    assert [r[0] for r in table_rows(spark, location, T.STATS)] == [label]


def hour_end(t: dt.datetime) -> dt.datetime:
    start = t.replace(minute=0, second=0, microsecond=0)
    return start if start == t else start + dt.timedelta(hours=1)


def test_late_rows_refresh_recomputes_whole_days(spark):
    results = stored(spark, "sf0.01")
    out = T.refresh_late_rows(spark, results, fresh_location()).collect()
    rows = results.select("created_at", "processed_at").collect()
    late = [r for r in rows if r.processed_at > hour_end(r.created_at) + dt.timedelta(hours=1)]
    assert late, "the test data has late rows"
    assert sum(r.late_rows for r in out) == len(late)
    expected_hours = set()
    for r in late:
        h, last = hour_end(r.created_at), dt.datetime.combine(r.created_at.date() + dt.timedelta(days=1), dt.time())
        while h <= last:
            expected_hours.add(h - dt.timedelta(seconds=1) if h.time() == dt.time() else h)
            h += dt.timedelta(hours=1)
    assert {r.hour_window for r in out} == expected_hours
    first = min(hour_end(r.created_at) for r in late)
    last = max(dt.datetime.combine(r.created_at.date() + dt.timedelta(days=1), dt.time()) for r in late)
    full = {r.hour_window: tuple(r) for r in S.hourly_stats(results, first, last).collect()}
    for r in out:
        assert tuple(r[c] for c in ("hour_window", "results_last_hour", "unique_results_last_hour",
                                    "results_total_count", "unique_results_total_count")) == full[r.hour_window]
