"""Stored-result jobs whose output is an estimate or has no SQL statement:
checked against exact answers computed in Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute as B
from testpaths import scale_dir
from rowcompare import norm
from gridtally.plans import stored

SCALES = ("sf0.01", "odd")


def rows(scale):
    out = []
    for r in pq.read_table(os.path.join(scale_dir(scale), "result_rows.parquet")).to_pylist():
        grid = None
        if r["attempts"] is not None:
            obj = json.loads(r["attempts"])
            grid = [[int(c) for c in obj[k]] for k in "123456" if k in obj]
        out.append({**r, "grid": grid})
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_approx_unique_grids_daily(spark, scale):
    per_day = defaultdict(list)
    for r in rows(scale):
        per_day[r["created_at"].date()].append(r["grid"])
    got = {r.day: (r.rows, r.approx_unique_grids) for r in stored.approx_unique_grids_daily(spark, scale_dir(scale)).collect()}
    assert set(got) == set(per_day)
    within = 0
    for day, grids in per_day.items():
        exact = len({norm(g) for g in grids if g is not None})
        n, estimate = got[day]
        assert n == len(grids)
        if exact < 100:
            assert abs(estimate - exact) <= 2
        within += abs(estimate - exact) <= 0.05 * exact
    assert within >= 0.95 * len(per_day)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_grids_daily_bounds(spark, scale):
    per_day = defaultdict(Counter)
    totals = Counter()
    for r in rows(scale):
        day = r["created_at"].date()
        totals[day] += 1
        if r["grid"] is not None:
            per_day[day][norm(r["grid"])] += 1
    got = defaultdict(dict)
    for r in stored.approx_top_grids_daily(spark, scale_dir(scale)).collect():
        got[r.day][norm(r.result)] = r.est_count
    for day, counts in per_day.items():
        n = totals[day]
        for grid, exact in counts.items():
            if exact >= 0.01 * n:
                assert grid in got[day]
            if exact < 0.005 * n:
                assert grid not in got[day]
            if grid in got[day]:
                assert exact <= got[day][grid] <= exact + 0.005 * n


@pytest.mark.parametrize("scale", SCALES)
def test_processing_delay_ranks(spark, scale):
    per_hour = defaultdict(list)
    for r in rows(scale):
        per_hour[B.label(B.hour_end(r["created_at"]))].append((r["processed_at"] - r["created_at"]).total_seconds())
    got = {r.hour_window: r for r in stored.processing_delay_hourly(spark, scale_dir(scale)).collect()}
    assert set(got) == set(per_hour)
    for hour, delays in per_hour.items():
        delays.sort()
        n = len(delays)
        assert got[hour].rows == n
        for q, value in ((0.5, got[hour].p50_delay_s), (0.95, got[hour].p95_delay_s)):
            exact_rank = max(1, math.ceil(q * n))
            low = sum(1 for d in delays if d < value) + 1
            high = sum(1 for d in delays if d <= value)
            assert low - 0.01 * n - 1 <= exact_rank <= high + 0.01 * n + 1


HEADER = re.compile(r"Wordle\s\d{1,3}\s[1-6X]/6")


@pytest.mark.parametrize("scale", SCALES)
def test_misattributed_grids(spark, scale):
    want = Counter()
    for r in rows(scale):
        m = HEADER.search(r["message"])
        own = None
        if m:
            follow = re.match("\n\n(" + B.rows_pattern(r["attempts_count"]) + ")", r["message"][m.end():])
            own = B.to_cells(follow.group(1)) if follow else None
        if own is None or own != r["grid"]:
            want[(r["id"], r["processed_at"], norm(r["grid"]), norm(own))] += 1
    got = Counter((x.id, x.processed_at, norm(x.attempts), norm(x.own))
                  for x in stored.misattributed_grids(spark, scale_dir(scale)).collect())
    assert got == want


def test_normalized_table_is_partitioned_by_creation_date(spark, tmp_path):
    df = stored.normalize_stored_results(spark, scale_dir("sf0.001"), str(tmp_path))
    folders = [p for p in os.listdir(tmp_path / "results") if p.startswith("created_date=")]
    assert folders and df.count() == sum(1 for r in rows("sf0.001"))
    assert dt.date.fromisoformat(sorted(folders)[0].split("=")[1]) == min(r["created_at"].date() for r in rows("sf0.001"))


def test_dashboard_day_report_agrees_with_its_views(spark):
    from gridtally.plans import dashboard

    data_dir = scale_dir("sf0.01")
    report = dashboard.dashboard_day_report(spark, data_dir).collect()
    sections = defaultdict(list)
    for r in report:
        sections[r.section].append(r)
    counters = {r.label: r.value for r in sections["counters"]}
    metrics = dashboard.hour_metrics(spark, data_dir).first()
    assert counters == {k: metrics[k] for k in counters} and len(counters) == 4
    totals = {(r.label, r.value, r.unique_value) for r in sections["totals"]}
    assert totals == {tuple(r) for r in dashboard.daily_totals(spark, data_dir).collect()}
    assert 0 < len(sections["top_grids"]) <= 5
    assert all(r.rendered and set(r.rendered) <= set("⬜🟨🟩 \n") for r in sections["top_grids"])
    assert sum(r.value for r in sections["scores"]) == metrics["results_last_hour"]


def test_views_read_the_stored_tables_of_a_location(spark, tmp_path):
    """The stored tables alone are read, and of those only the day's folder."""
    from gridtally.plans import dashboard, summary_tables

    data_dir, location = scale_dir("sf0.001"), str(tmp_path)
    stats = summary_tables.backfill_hour_summaries(spark, data_dir, location=location).orderBy("hour_window").collect()
    hour = stats[100].hour_window
    for view in (dashboard.stats_for_day, dashboard.daily_totals, dashboard.distribution_for_day):
        stored = view(spark, "no such folder", hour.date(), location=location)
        assert stored.collect() and Counter(stored.collect()) == Counter(view(spark, data_dir, hour.date()).collect())
    for view in (dashboard.hour_metrics, dashboard.top_grids_for_hour, dashboard.distribution_for_hour):
        stored = view(spark, "no such folder", hour, location=location)
        assert stored.collect() == view(spark, data_dir, hour).collect()
    plan = dashboard.hour_metrics(spark, "", hour, location=location)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_date" in plan
    assert dashboard.stats_date_range(spark, "", location=location).collect() == dashboard.stats_date_range(spark, data_dir).collect()
