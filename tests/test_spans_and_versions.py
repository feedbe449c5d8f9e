"""Distinct grids of other spans than hours and days, and earlier versions of hourly stats, against plain Python.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gridtally.operators import spans, versions
from gridtally.operators import summaries as S

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2022, 4, 6)


@pytest.fixture(scope="module")
def rows():
    """Created over three days with gaps, some at whole hours and at midnight; stored at once, hours or days later."""
    draw = random.Random(8)
    out = []
    for _ in range(260):
        created = START + dt.timedelta(seconds=draw.choice([draw.randrange(3 * 86400), draw.randrange(72) * 3600, draw.randrange(3) * 86400]))
        if created.hour in (9, 10, 11):
            continue
        stored = created + dt.timedelta(seconds=draw.choice([0, 40, 40, 4000, 30000, 100000]))
        grid = draw.choice([None, [], [[2] * 5], [[draw.randrange(3) for _ in range(5)]], [[0] * 5] * 7])
        out.append((created, stored, grid))
    return out


@pytest.fixture(scope="module")
def results(spark, rows):
    return spark.createDataFrame([*rows, (None, START, None)], "created_at timestamp, processed_at timestamp, attempts array<array<int>>").selectExpr(
        "*", "1 as attempts_count")


def hour_end(t):
    whole = t.replace(minute=0, second=0)
    return whole if whole == t else whole + HOUR


def label(hour):
    return hour - dt.timedelta(seconds=1) if hour.hour == 0 else hour


def hours_of(rows):
    ends = [hour_end(r[0]) for r in rows]
    return [min(ends) + i * HOUR for i in range(int((max(ends) - min(ends)) / HOUR) + 1)]


def distinct(rows):
    return len({str(r[2]) for r in rows if r[2] is not None})


@pytest.mark.parametrize("length", [1, 24])
def test_last_hours(results, rows, length):
    got = {tuple(r) for r in spans.last_hours(spans.hour_grids(results), length).collect()}
    seen = {t: [r for r in rows if t - length * HOUR < r[0] <= t] for t in hours_of(rows)}
    assert got == {(label(t), len(some), distinct(some)) for t, some in seen.items()}


def test_any_span_from_hourly_sketches(spark, results, rows):
    sketches = spans.hour_sketches(results)
    draw, first = random.Random(2), hours_of(rows)[0]
    asked = [(first + a * HOUR, first + (a + draw.randrange(70)) * HOUR) for a in range(-3, 75)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in spans.spans_from_sketches(sketches, spark.createDataFrame(
        asked, "first_hour_end timestamp, last_hour_end timestamp")).collect()}
    assert set(got) == set(asked)
    for (a, b), (n, unique) in got.items():
        some = [r for r in rows if a - HOUR < r[0] <= b]
        assert n == len(some) and abs(unique - distinct(some)) <= max(2, 0.05 * distinct(some))
    assert sketches.selectExpr("max(length(grids))").first()[0] < 5000


def test_day_spans(results):
    found = spans.day_spans(spans.hour_sketches(results)).collect()
    assert len(found) == len(set(found)) and (START + HOUR, START + dt.timedelta(days=1)) in {tuple(r) for r in found}


def test_versions_equal_a_summary_made_every_hour(results, rows):
    made = versions.stats_versions(results)
    expected, last = set(), max(hour_end(r[1]) for r in rows) + HOUR
    for t in hours_of(rows):
        day, before, found, k = (t - dt.timedelta(seconds=1)).date(), None, [], t + HOUR
        while k <= max(last, t + HOUR):
            known = [r for r in rows if r[1] <= k]
            window = [r for r in known if t - HOUR < r[0] <= t]
            total = [r for r in known if r[0].date() == day and r[0] <= t]
            counters = {"results_last_hour": len(window), "unique_results_last_hour": distinct(window),
                        "results_total_count": len(total), "unique_results_total_count": distinct(total)}
            if counters != before:
                found.append((k, counters))
            before, k = counters, k + HOUR
        for (k, counters), (until, _) in zip(found, [*found[1:], (None, None)]):
            expected.add((label(t), k, until, *(counters[c] for c in versions.COUNTERS)))
    assert {tuple(r) for r in made.collect()} == expected


def test_the_last_versions_are_the_hourly_stats(results, rows):
    made = versions.stats_versions(results)
    now = {tuple(r) for r in versions.stats_as_known_at(made, START + dt.timedelta(days=30)).collect()}
    assert now == {tuple(r) for r in S.hourly_stats(results).collect()}
    early = versions.stats_as_known_at(made, START + 5 * HOUR)
    assert early.count() == sum(t + HOUR <= START + 5 * HOUR for t in hours_of(rows))


def test_no_rows(results):
    none = results.where("false")
    assert spans.last_hours(spans.hour_grids(none)).count() == 0 and versions.stats_versions(none).count() == 0
    assert spans.day_spans(spans.hour_sketches(none)).count() == 0
