"""Hourly windows, midnight, empty hours and ties on a hand-made results table."""

from __future__ import annotations

import datetime as dt

import pytest

from gridtally.operators import hours as H
from gridtally.operators import reports as Q
from gridtally.operators import summaries as S

A = [[2, 2, 2, 2, 2]]
B = [[0, 0, 0, 0, 0], [2, 2, 2, 2, 2]]
C6 = [[0, 0, 0, 0, 0], [1, 0, 0, 0, 0], [1, 1, 0, 0, 0], [1, 1, 1, 0, 0], [2, 2, 2, 0, 0], [2, 2, 2, 2, 2]]
L6 = [[0, 0, 0, 0, 0], [1, 0, 0, 0, 0], [1, 1, 0, 0, 0], [1, 1, 1, 0, 0], [2, 2, 2, 0, 0], [2, 2, 0, 2, 2]]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ROWS = [
    ("2022-04-06 22:00:00", 1, A),
    ("2022-04-06 22:00:01", 1, A),
    ("2022-04-06 23:00:00", 2, B),
    ("2022-04-06 23:59:59", 6, C6),
    ("2022-04-07 00:00:00", 6, L6),
    ("2022-04-07 00:30:00", 1, A),
    ("2022-04-07 00:45:00", 1, A),
]


@pytest.fixture(scope="module")
def results(spark):
    data = [(i, ts(t), ts(t), "u", "292", n, "m", g) for i, (t, n, g) in enumerate(ROWS)]
    return spark.createDataFrame(
        data,
        "id long, created_at timestamp, processed_at timestamp, user_id string, wordle_id string, "
        "attempts_count int, message string, attempts array<array<int>>",
    )


def test_midnight_stats(results):
    stats = S.hourly_stats(results, ts("2022-04-06 22:00:00"), ts("2022-04-07 02:00:00"))
    got = {r.hour_window: tuple(r)[1:] for r in stats.collect()}
    # (last hour, unique last hour, day total, unique day total)
    assert got == {
        ts("2022-04-06 22:00:00"): (1, 1, 1, 1),
        ts("2022-04-06 23:00:00"): (2, 2, 3, 2),
        ts("2022-04-06 23:59:59"): (2, 2, 4, 3),
        ts("2022-04-07 01:00:00"): (2, 1, 3, 2),
        ts("2022-04-07 02:00:00"): (0, 0, 3, 2),
    }


def test_default_range_runs_from_first_to_last_window(results):
    hours = sorted(r.hour_window for r in S.hourly_stats(results).collect())
    assert hours[0] == ts("2022-04-06 22:00:00") and hours[-1] == ts("2022-04-07 01:00:00")
    assert len(hours) == 4


def test_range_starting_mid_day_keeps_whole_day_totals(results):
    stats = S.hourly_stats(results, ts("2022-04-07 00:00:00"), ts("2022-04-07 00:00:00")).first()
    assert (stats.results_total_count, stats.unique_results_total_count) == (4, 3)


@pytest.mark.parametrize("legacy, expected", [(False, {"6": 1, "X": 1}), (True, {"X": 2})])
def test_midnight_scores(results, legacy, expected):
    dist = S.score_distribution(results, legacy)
    got = {r.score: r.score_total_count for r in dist.where(dist.hour_window == ts("2022-04-06 23:59:59")).collect()}
    assert got == expected


def test_distribution_sums_to_hourly_count(results):
    dist = {}
    for r in S.score_distribution(results).collect():
        dist[r.hour_window] = dist.get(r.hour_window, 0) + r.score_total_count
    counts = {r.hour_window: r.results_last_hour for r in S.hourly_counts(results).collect()}
    assert dist == counts


def test_window_filters(results):
    last = {r.id for r in H.filter_last_hour(results, ts("2022-04-07 00:00:00")).collect()}
    assert last == {3, 4}
    day = {r.id for r in H.filter_day_to_date(results, ts("2022-04-07 00:00:00")).collect()}
    assert day == {0, 1, 2, 3}
    day = {r.id for r in H.filter_day_to_date(results, ts("2022-04-07 01:00:00")).collect()}
    assert day == {4, 5, 6}


def test_labels(results):
    got = {r.id: (r.hour_end, r.hour_window) for r in H.label_hour_windows(results).collect()}
    assert got[0] == (ts("2022-04-06 22:00:00"), ts("2022-04-06 22:00:00"))
    assert got[1] == (ts("2022-04-06 23:00:00"), ts("2022-04-06 23:00:00"))
    assert got[4] == (ts("2022-04-07 00:00:00"), ts("2022-04-06 23:59:59"))


def test_top_five_ties_break_by_grid(spark):
    grids = [[[r, 0, 0, 0, 0], [2, 2, 2, 2, 2]] for r in (1, 0, 2)] + [[[0, 0, 0, 0, 0]], [[1, 1, 1, 1, 1]], None]
    rows = [(i, ts("2022-04-06 10:30:00"), 2, g) for i, g in enumerate(grids)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp, attempts_count int, attempts array<array<int>>")
    top = S.top_grids(df).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert [r.result for r in top] == [None, [[0, 0, 0, 0, 0]], [[0, 0, 0, 0, 0], [2, 2, 2, 2, 2]],
                                        [[1, 0, 0, 0, 0], [2, 2, 2, 2, 2]], [[1, 1, 1, 1, 1]]]


def test_reports_on_empty_stats(spark, results):
    empty = S.hourly_stats(results.where("false"))
    assert empty.count() == 0
    row = Q.stats_date_range(empty).collect()
    assert len(row) == 1 and row[0].min_date is None and row[0].max_date is None


def test_daily_totals_and_day_views(results):
    stats = S.hourly_stats(results, ts("2022-04-06 22:00:00"), ts("2022-04-07 02:00:00"))
    day = [tuple(r) for r in Q.daily_totals(stats, dt.date(2022, 4, 6)).collect()]
    assert day == [("22:00:00", 1, 1), ("23:00:00", 3, 2), ("23:59:59", 4, 3)]
    assert Q.hour_metrics(stats, ts("2022-04-07 01:00:00")).count() == 1
    assert Q.hour_metrics(stats, ts("2022-04-07 00:00:00")).count() == 0


def test_user_streaks_with_gaps_and_repeats(spark):
    rows = [("a", "1"), ("a", "2"), ("a", "2"), ("a", "３"), ("a", "5"), ("b", "07"), ("b", "8"), ("c", None)]
    df = spark.createDataFrame(rows, "user_id string, wordle_id string")
    got = {tuple(r) for r in S.user_streaks(df).collect()}
    assert got == {("a", 1, 3, 3), ("a", 5, 5, 1), ("b", 7, 8, 2)}
