"""Incremental hourly refresh against the one-plan hourly stats."""

from __future__ import annotations

import datetime as dt
import tempfile

from testpaths import scale_dir
from gridtally.operators import results as R
from gridtally.operators import summaries as S
from gridtally.plans import incremental as I
from gridtally.sources import tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def stored(spark):
    return R.typed_results(tables.read_result_rows(spark, scale_dir("sf0.001")))


def test_hour_steps_across_midnight_equal_batch(spark):
    results = stored(spark)
    # The state starts empty, so the first step is a day's first hour of totals.
    start, end = ts("2022-04-08 01:00:00"), ts("2022-04-09 01:00:00")
    got = I.refresh_incrementally(spark, results, tempfile.mkdtemp(), end=end, start=start, hours_per_step=1)
    want = S.hourly_stats(results, start, end)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_stop_and_resume_equals_batch(spark):
    results = stored(spark)
    location = tempfile.mkdtemp()
    first = I.refresh_incrementally(spark, results, location, end=ts("2022-04-12 05:00:00"), hours_per_step=24)
    assert first.count() > 0
    final = I.refresh_incrementally(spark, results, location, hours_per_step=7)
    assert {tuple(r) for r in final.collect()} == {tuple(r) for r in S.hourly_stats(results).collect()}
