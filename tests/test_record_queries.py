"""Jobs over raw records and the archive against plain-Python versions of
their definitions, on every record of the test tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute as B
from testpaths import scale_dir
from rowcompare import norm, spark_rows
from gridtally.plans import records

SCALES = ("sf0.01", "odd")


def table(scale, name):
    return pq.read_table(os.path.join(scale_dir(scale), f"{name}.parquet")).to_pylist()


def posts(scale):
    out = []
    for r in table(scale, "post_records"):
        obj = B.decode(r["data"])
        out.append({**r, "obj": obj, **B.post_fields(obj)})
    return out


def check(df, expected_rows):
    columns = df.columns
    got = spark_rows(df, columns)
    want = Counter(tuple(norm(r[c]) for c in columns) for r in expected_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )


@pytest.mark.parametrize("scale", SCALES)
def test_decode_posts(spark, scale):
    want = [{k: p[k] for k in ("id", "created_at", "user_id", "message")} for p in posts(scale)]
    check(records.decode_posts(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_created_at(spark, scale):
    want = [{"id": p["id"], "created_at_text": p["created_at"], "created_at": B.parse_date(p["created_at"])}
            for p in posts(scale)]
    check(records.parse_created_at(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_puzzle_keyword(spark, scale):
    want = []
    for p in posts(scale):
        t = B.parse_date(p["created_at"])
        n = B.puzzle(t) if t else None
        want.append({"id": p["id"], "created_at": t, "puzzle": n, "keyword": f"Wordle {n}" if t else None})
    check(records.daily_puzzle_keyword(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_filter_language(spark, scale):
    want = [{"id": p["id"], "lang": p["lang"], "message": p["message"]} for p in posts(scale) if p["lang"] == "en"]
    check(records.filter_language(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_filter_daily_keyword(spark, scale):
    want = []
    for p in posts(scale):
        t = B.parse_date(p["created_at"])
        if t is None or p["message"] is None:
            continue
        w = B.words(p["message"])
        if "wordle" in w and str(B.puzzle(t)) in w:
            want.append({"id": p["id"], "created_at": t, "puzzle": B.puzzle(t), "message": p["message"]})
    check(records.filter_daily_keyword(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_extract_headers(spark, scale):
    want = []
    for p in posts(scale):
        h = B.header(p["message"])
        if h:
            want.append({"id": p["id"], "wordle_id": h[0], "attempts_count": h[1]})
    check(records.extract_headers(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_extract_grids_and_encoding(spark, scale):
    grids, cells, layouts = [], [], []
    for p in posts(scale):
        h = B.header(p["message"])
        if not h:
            continue
        layouts.append({"id": p["id"], "layout_ok": B.layout_ok(p["message"], h[1])})
        g = B.grid_text(p["message"], h[1])
        if g:
            grids.append({"id": p["id"], "grid": g})
            cells.append({"id": p["id"], "attempts": B.to_cells(g)})
    check(records.extract_grids(spark, scale_dir(scale)), grids)
    check(records.encode_grids(spark, scale_dir(scale)), cells)
    check(records.check_layout(spark, scale_dir(scale)), layouts)


@pytest.mark.parametrize("scale", SCALES)
def test_extract_results(spark, scale):
    want = []
    for p in posts(scale):
        r = B.result(p["message"])
        if r:
            want.append({"id": p["id"], "wordle_id": r[0], "attempts_count": r[1], "attempts": r[2]})
    check(records.extract_results(spark, scale_dir(scale)), want)


def expected_results(rows):
    out = []
    for p in rows:
        if B.failure(p) is None:
            wid, n, grid = B.result(p["message"])
            out.append({"id": p["id"], "created_at": B.parse_date(p["created_at"]), "user_id": p["user_id"],
                        "wordle_id": wid, "attempts_count": n, "message": p["message"], "attempts": grid})
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_results_from_records(spark, scale):
    df = records.results_from_records(spark, scale_dir(scale)).drop("processed_at")
    check(df, expected_results(posts(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_unparsed_reasons_and_hourly_failures(spark, scale):
    want, hourly = [], Counter()
    for p in posts(scale):
        reason = B.failure(p)
        if reason:
            want.append({"shard_id": p["shard_id"], "sequence_number": p["sequence_number"],
                         "reason": reason, "message": p["message"]})
            t = B.parse_date(p["created_at"]) if p["created_at"] else None
            hourly[(B.hour_end(t) if t else None, reason)] += 1
    check(records.unparsed_posts_by_reason(spark, scale_dir(scale)), want)
    check(records.parse_failures_hourly(spark, scale_dir(scale)),
          [{"hour_end": h, "reason": r, "records": n} for (h, r), n in hourly.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_parse_rate_hourly(spark, scale):
    per = {}
    for p in posts(scale):
        t = B.parse_date(p["created_at"])
        if t is None:
            continue
        rec = per.setdefault(B.label(B.hour_end(t)), [0, 0])
        rec[0] += 1
        rec[1] += B.failure(p) is None
    want = [{"hour_window": h, "records": a, "parsed": b, "rate": b / a} for h, (a, b) in per.items()]
    check(records.parse_rate_hourly(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_late_arrivals_by_hour(spark, scale):
    per = {}
    for p in posts(scale):
        t = B.parse_date(p["created_at"])
        if t is None:
            continue
        h = B.hour_end(t)
        rec = per.setdefault(h, [0, 0, None])
        rec[0] += 1
        rec[1] += p["arrival_ts"] > h + dt.timedelta(hours=1)
        lag = (p["arrival_ts"] - t) // dt.timedelta(seconds=1)
        rec[2] = lag if rec[2] is None else max(rec[2], lag)
    want = [{"hour_end": h, "records": a, "late": b, "max_lag_s": c} for h, (a, b, c) in per.items()]
    check(records.late_arrivals_by_hour(spark, scale_dir(scale)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_dedupe_post_records(spark, scale):
    best, no_id = {}, {}
    for p in posts(scale):
        key = (p["arrival_ts"], int(p["sequence_number"]))
        if p["id"] is None:
            no_id[(p["shard_id"], p["sequence_number"])] = p
        elif p["id"] not in best or key < best[p["id"]][0]:
            best[p["id"]] = (key, p)
    rows = [p for _, p in best.values()] + list(no_id.values())
    want = [{k: p[k] for k in ("shard_id", "sequence_number", "id", "arrival_ts")} for p in rows]
    check(records.dedupe_post_records(spark, scale_dir(scale)), want)


def archive(scale):
    out = []
    for r in table(scale, "archive_lines"):
        obj = B.decode(r["value"])
        out.append({**r, "obj": obj, **B.post_fields(obj)})
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_read_archive_lines(spark, scale):
    cols = ("object_key", "line_number", "id", "created_at", "user_id", "screen_name", "lang", "message")
    check(records.read_archive_lines(spark, scale_dir(scale)), [{c: a[c] for c in cols} for a in archive(scale)])


@pytest.mark.parametrize("scale", SCALES)
def test_encode_records_round_trip(spark, scale):
    df = records.encode_records(spark, scale_dir(scale))
    got = {(r.object_key, r.line_number): (bytes(r.data), r.partition_key) for r in df.collect()}
    want = {(a["object_key"], a["line_number"]): a for a in archive(scale) if a["id"] is not None}
    assert got.keys() == want.keys()
    for key, (data, partition_key) in got.items():
        assert data.endswith(b"\n") and not data[:-1].endswith(b"\n")
        assert json.loads(data.decode("utf-8")) == want[key]["obj"]
        user = want[key]["obj"].get("user") or {}
        assert partition_key == str(user.get("screen_name"))


@pytest.mark.parametrize("scale", SCALES)
def test_replay_archive_results(spark, scale):
    df = records.replay_archive_results(spark, scale_dir(scale)).drop("processed_at")
    check(df, expected_results(archive(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_capture_daily_posts(spark, scale):
    want = Counter()
    for p in posts(scale):
        t = B.parse_date(p["created_at"])
        if p["lang"] != "en" or t is None or p["message"] is None:
            continue
        w = B.words(p["message"])
        if "wordle" in w and str(B.puzzle(t)) in w:
            user = p["obj"].get("user") if isinstance(p["obj"].get("user"), dict) else {}
            want[(p["id"], json.dumps(p["obj"], sort_keys=True), str(user.get("screen_name")))] += 1
    got = Counter()
    for r in records.capture_daily_posts(spark, scale_dir(scale)).collect():
        data = bytes(r.data)
        assert data.endswith(b"\n")
        got[(r.id, json.dumps(json.loads(data.decode("utf-8")), sort_keys=True), r.partition_key)] += 1
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_require_fields_quarantine(spark, scale):
    want = []
    for p in posts(scale):
        if B.result(p["message"]) is None:
            continue
        values = {"id": p["id"], "created_at": B.parse_date(p["created_at"]), "processed_at": 1,
                  "user_id": p["user_id"], "wordle_id": 1, "attempts_count": 1, "message": p["message"]}
        missing = next((k for k, v in values.items() if v is None), None)
        if missing:
            want.append({"id": p["id"], "missing": missing})
    check(records.require_fields(spark, scale_dir(scale)), want)


def stats_over(rows):
    """stats_hourly by its SQL statement, over results rows built in Python."""
    import duckdb
    import pyarrow as pa

    from gridtally.plans import stored_sql

    table = pa.table({
        "id": [r["id"] for r in rows],
        "created_at": [r["created_at"] for r in rows],
        "processed_at": [r["created_at"] for r in rows],
        "user_id": [r["user_id"] for r in rows],
        "wordle_id": [r["wordle_id"] for r in rows],
        "attempts_count": pa.array([r["attempts_count"] for r in rows], pa.int32()),
        "message": [r["message"] for r in rows],
        "attempts": [json.dumps({str(i + 1): row for i, row in enumerate(r["attempts"])}) for r in rows],
    })
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("result_rows", table)
    rel = con.sql(stored_sql.HOURLY_STATS_SQL)
    return Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


@pytest.mark.parametrize("scale", SCALES)
def test_posts_to_hourly_stats(spark, scale):
    got = spark_rows(records.posts_to_hourly_stats(spark, scale_dir(scale)),
                     ["hour_window", "results_last_hour", "unique_results_last_hour",
                      "results_total_count", "unique_results_total_count"])
    assert got == stats_over(expected_results(posts(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_archive_backfill_summaries(spark, scale):
    got = spark_rows(records.archive_backfill_summaries(spark, scale_dir(scale)),
                     ["hour_window", "results_last_hour", "unique_results_last_hour",
                      "results_total_count", "unique_results_total_count"])
    assert got == stats_over(expected_results(archive(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_results_store(spark, scale):
    stored_rows = table(scale, "result_rows")
    new = {r["id"]: r for r in expected_results(posts(scale))}
    best = {}
    for r in stored_rows:
        key = (r["processed_at"] is None, r["processed_at"], r["message"] is None, r["message"],
               r["attempts"] is None, r["attempts"] or "")
        if r["id"] is not None and (r["id"] not in best or key < best[r["id"]][0]):
            best[r["id"]] = (key, r)
    want = Counter()
    for i in set(best) | set(new):
        if i in new:
            r = new[i]
            want[(i, r["created_at"], r["wordle_id"], norm(r["attempts"]), True)] += 1
        else:
            r = best[i][1]
            grid = None if r["attempts"] is None else [v for k, v in sorted(json.loads(r["attempts"]).items())]
            want[(i, r["created_at"], r["wordle_id"], norm(grid), False)] += 1
    df = records.upsert_results_store(spark, scale_dir(scale))
    got = Counter((r.id, r.created_at, r.wordle_id, norm(r.attempts), r.id in new) for r in df.collect())
    assert got == want


def test_upsert_rerun_changes_nothing(spark, tmp_path):
    location = str(tmp_path)
    first = records.upsert_results_store(spark, scale_dir("sf0.001"), location)
    before = sorted(tuple(norm(v) for v in r) for r in first.collect())
    again = records.upsert_results_store(spark, scale_dir("sf0.001"), location)
    assert sorted(tuple(norm(v) for v in r) for r in again.collect()) == before


def test_replay_counts_lines_that_are_not_posts(spark, tmp_path):
    records.replay_archive_results(spark, scale_dir("odd"), str(tmp_path))
    counts = spark.read.parquet(str(tmp_path / "replay_counts")).first()
    lines = archive("odd")
    assert counts.lines == len(lines)
    assert counts.not_posts == sum(1 for a in lines if a["id"] is None)


VARIANT_TESTS = [
    ("hard_mode", lambda m: re.search(B.HEADER.pattern + r"\*", m)),
    ("crlf", lambda m: "\r\n" in m),
    ("variation_selector", lambda m: "️" in m),
    ("high_contrast", lambda m: re.search("[🟧🟦]", m)),
    ("single_line_break", lambda m: re.search(B.HEADER.pattern + "\n" + B.SQUARE, m)),
    ("hash_number", lambda m: re.search(r"Wordle\s#\d", m)),
    ("lower_case_title", lambda m: re.search(r"(?i)wordle\s\d{1,3}\s[1-6X]/6", m) and not B.HEADER.search(m)),
    ("long_puzzle_id", lambda m: re.search(r"Wordle\s\d{4,}\s[1-6X]/6", m)),
]


@pytest.mark.parametrize("scale", SCALES)
def test_parse_losses_by_variant(spark, scale):
    want = Counter()
    for p in posts(scale):
        reason = B.failure(p)
        if reason not in ("header", "grid", "layout"):
            continue
        variant = next((name for name, test in VARIANT_TESTS if test(p["message"])), "other")
        t = B.parse_date(p["created_at"])
        want[(B.hour_end(t), reason, variant)] += 1
    got = Counter()
    for r in records.parse_losses_by_variant(spark, scale_dir(scale)).collect():
        got[(r.hour_end, r.reason, r.variant)] += r.records
    assert got == want
    assert len({v for _, _, v in want}) > 3
