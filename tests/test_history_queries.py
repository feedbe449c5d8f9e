"""Trusted and recovered results and capture gaps against plain-Python versions; dashboard pages against the hourly jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

import brute as B
from rowcompare import norm
from test_record_queries import check, table
from testpaths import scale_dir
from gridtally.plans import records, stored, summary_tables

SCALES = ("sf0.01", "odd")
HOUR = dt.timedelta(hours=1)


def lenient_result(text):
    """The first title that is followed by its rows, found by trying every title in turn."""
    text = re.sub("[︎️]", "", text).replace("\r\n", "\n").replace("🟧", "🟩").replace("🟦", "🟨")
    for m in re.finditer(r"wordle\s+#?(\d(?:,?\d)*)\s+([1-6X])/6\*?", text, re.IGNORECASE):
        n = 6 if m.group(2) in "xX" else int(m.group(2))
        grid = re.match("\n\n?(" + B.rows_pattern(n) + ")", text[m.end():])
        if grid:
            return m.group(1).replace(",", ""), n, B.to_cells(grid.group(1))
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_recover_lost_results(spark, scale):
    want = []
    for r in table(scale, "post_records"):
        post = B.decode(r["data"])
        fields = B.post_fields(post)
        created = B.parse_date(fields["created_at"])
        if fields["id"] is None or fields["user_id"] is None or created is None or B.result(fields["message"]):
            continue
        full = (post.get("extended_tweet") or {}).get("full_text")
        text = full if full is not None else fields["message"]
        found = lenient_result(text) if text is not None else None
        if found:
            want.append({"id": fields["id"], "created_at": created, "user_id": fields["user_id"], "message": text,
                         "wordle_id": found[0], "attempts_count": found[1], "attempts": found[2]})
    assert want
    check(records.recover_lost_results(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_trusted_player_results(spark, scale):
    flagged = {(r.id, norm(r.processed_at), r.attempts_count, r.grid_rows, r.last_green)[:2]
               for r in stored.grid_consistency_check(spark, scale_dir(scale)).collect()}
    grids = {(r.id, norm(r.processed_at)): norm(r.attempts) for r in stored.grids_from_json(spark, scale_dir(scale)).collect()}
    left, want = defaultdict(list), []
    for r in table(scale, "result_rows"):
        key = (r["id"], r["processed_at"])
        puzzle = int(r["wordle_id"]) if r["wordle_id"].isdecimal() else None
        row = {"id": r["id"], "processed_at": r["processed_at"], "user_id": r["user_id"], "puzzle": puzzle, "reason": None}
        want.append(row)
        if puzzle is None or key in flagged:
            row["reason"] = "inconsistent"
        elif r["message"].startswith("RT @"):
            row["reason"] = "retweet"
        else:
            left[r["user_id"], puzzle].append((r["created_at"], *key, row))
    for game in left.values():
        if len({grids[g[1:3]] for g in game}) > 1:
            for g in game:
                g[3]["reason"] = "conflict"
        else:
            for g in sorted(game, key=lambda g: g[:3])[1:]:
                g[3]["reason"] = "repeat"
    assert len(Counter(r["reason"] for r in want)) >= 4
    check(stored.trusted_player_results(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_dashboard_pages_hold_the_summaries(spark, scale):
    data = scale_dir(scale)
    stats = {r.hour_window: r for r in stored.hourly_stats(spark, data).collect()}
    top, scores = defaultdict(list), defaultdict(list)
    for r in stored.top_grids_hourly(spark, data).orderBy("rank").collect():
        squares = None if r.result is None else "   \n   ".join("".join("⬜🟨🟩"[c] for c in row) for row in r.result)
        top[r.hour_window].append((squares, r.total_count))
    for r in stored.score_distribution(spark, data).orderBy("score").collect():
        scores[r.hour_window].append((r.score, r.score_total_count))
    pages = summary_tables.publish_dashboard_pages(spark, data).collect()
    assert sorted(p.hour_window for p in pages) == sorted(stats)
    for p in pages:
        s = stats[p.hour_window]
        assert (p.results_last_hour, p.unique_results_last_hour) == (s.results_last_hour, s.unique_results_last_hour)
        assert [tuple(x) for x in p.top_results] == top[p.hour_window]
        assert [tuple(x) for x in p.scores] == scores[p.hour_window]
        assert [tuple(x) for x in p.day_totals] == [
            (h.strftime("%H:%M:%S"), stats[h].results_total_count, stats[h].unique_results_total_count)
            for h in sorted(stats) if h.date() == p.hour_window.date()]
