"""Streaming jobs against batch jobs and plain-Python definitions, over the
test tables split into files that arrive one after another."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from testpaths import scale_dir
from rowcompare import norm, spark_rows
from gridtally.operators import posts as P
from gridtally.operators import results as R
from gridtally.sources import sinks, tables
from gridtally.streaming import ingest
from gridtally.streaming import summaries as SS

SCALE = "sf0.01"
RESULT_COLUMNS = ["id", "created_at", "user_id", "wordle_id", "attempts_count", "message", "attempts"]


def record_parts(parts: int) -> list[pa.Table]:
    """post_records in arrival order, cut into ``parts`` consecutive pieces."""
    source = pq.read_table(os.path.join(scale_dir(SCALE), "post_records.parquet")).sort_by("arrival_ts")
    size = -(-source.num_rows // parts)
    return [source.slice(i * size, size) for i in range(parts)]


def new_stream_folder() -> str:
    root = tempfile.mkdtemp(prefix="gridtally-stream-")
    os.makedirs(os.path.join(root, "post_records.parquet"))
    return root


def deliver(root: str, part: pa.Table, i: int) -> None:
    """Adds one file to the stream folder, stamped later than the ones before."""
    path = os.path.join(root, "post_records.parquet", f"part-{i:03d}.parquet")
    pq.write_table(part, path)
    os.utime(path, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))


def split_records(parts: int) -> str:
    root = new_stream_folder()
    for i, part in enumerate(record_parts(parts)):
        deliver(root, part, i)
    return root


def batch_results(spark, data_dir):
    return R.process_posts(tables.read_post_records(spark, data_dir), keep=("arrival_ts",))


def rows_of(df, columns):
    return spark_rows(df, columns)


def test_ingest_stream_equals_batch(spark):
    data_dir = scale_dir(SCALE)
    streamed = ingest.ingest_post_stream(spark, data_dir)
    assert rows_of(streamed, RESULT_COLUMNS) == rows_of(batch_results(spark, data_dir), RESULT_COLUMNS)


def test_ingest_resumes_without_loss_or_repeats(spark):
    first_part, second_part = record_parts(2)
    root = new_stream_folder()
    deliver(root, first_part, 0)
    location = tempfile.mkdtemp(prefix="gridtally-ingest-")
    checkpoint = os.path.join(location, "_checkpoint")
    sinks.create_tables(spark, location)

    def run():
        raw = tables.stream_post_records(spark, root)
        ingest.start_ingest(raw, location, checkpoint, trigger=None).awaitTermination()
        return spark.read.parquet(sinks.table_location(location, sinks.RESULTS_TABLE))

    first = run().count()
    assert run().count() == first
    deliver(root, second_part, 1)
    final = run()
    assert rows_of(final, RESULT_COLUMNS) == rows_of(batch_results(spark, root), RESULT_COLUMNS)


def test_archive_keeps_every_record(spark):
    data_dir = scale_dir(SCALE)
    archived = ingest.archive_raw_records(spark, data_dir)
    source = pq.read_table(os.path.join(data_dir, "post_records.parquet")).to_pylist()
    want = Counter((r["data"].decode("utf-8")[:-1] if r["data"].endswith(b"\n") else r["data"].decode("utf-8"),
                    r["arrival_ts"].date()) for r in source)
    got = Counter((r.line, r.ingest_date) for r in archived.collect())
    assert got == want


def test_unique_ingest_keeps_first_delivery_once(spark):
    root = split_records(3)
    location = tempfile.mkdtemp(prefix="gridtally-unique-")
    for attempt in range(2):
        raw = tables.stream_post_records(spark, root, max_files_per_trigger=1)
        checkpoint = os.path.join(location, f"_checkpoint{attempt}")
        ingest.start_unique_ingest(raw, location, checkpoint, trigger=None).awaitTermination()
    stored = sinks.read_table(spark, location, sinks.RESULTS_TABLE)
    ids = [r.id for r in stored.select("id").collect()]
    assert len(ids) == len(set(ids))
    records = tables.read_post_records(spark, root)
    decoded = P.decode_posts(records, keep=("data", "shard_id", "sequence_number", "arrival_ts"))
    firsts = P.first_delivery_per_post(decoded.select("shard_id", "sequence_number", "id", "arrival_ts"))
    first_records = records.join(firsts.select("shard_id", "sequence_number"), ["shard_id", "sequence_number"])
    expected = R.process_posts(first_records.select("data").distinct())
    assert rows_of(stored, RESULT_COLUMNS) == rows_of(expected, RESULT_COLUMNS)


def hour_end(t: dt.datetime) -> dt.datetime:
    start = t.replace(minute=0, second=0, microsecond=0)
    return start if start == t else start + dt.timedelta(hours=1)


def label(t: dt.datetime) -> dt.datetime:
    return t - dt.timedelta(seconds=1) if t.time() == dt.time() else t


def score(n, g):
    return "X" if n == 6 and g is not None and len(g) >= 6 and g[5] != [2] * 5 else str(n)


@pytest.fixture(scope="module")
def streamed(spark):
    root = split_records(6)
    state = SS.run_stream_summaries(spark, root, max_files_per_trigger=1)
    results = [r.asDict() for r in batch_results(spark, root).collect()]
    return state, results


def test_stream_hourly_summaries(streamed):
    state, results = streamed
    per = defaultdict(list)
    for r in results:
        h = hour_end(r["created_at"])
        if r["arrival_ts"] <= h + dt.timedelta(hours=1):
            per[h].append(norm(r["attempts"]))
    want = Counter((h, len(g), len(set(g))) for h, g in per.items())
    got = Counter(tuple(norm(v) for v in r) for r in state.read_output("hourly_summaries").collect())
    assert got == want


def test_stream_score_distribution(streamed):
    state, results = streamed
    want = Counter()
    for r in results:
        h = hour_end(r["created_at"])
        if r["arrival_ts"] <= h + dt.timedelta(hours=1):
            want[(label(h), score(r["attempts_count"], r["attempts"]))] += 1
    got = {(r.hour_window, r.score): r.score_total_count for r in state.read_output("score_distribution").collect()}
    assert got == dict(want)


def test_stream_top_grids(streamed):
    state, results = streamed
    per = defaultdict(Counter)
    for r in results:
        h = hour_end(r["created_at"])
        if r["arrival_ts"] <= h + dt.timedelta(hours=1):
            per[label(h)][norm(r["attempts"])] += 1
    want = set()
    for h, counts in per.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        want |= {(h, i + 1, g, n) for i, (g, n) in enumerate(ranked)}
    got = {tuple(norm(v) for v in (r.hour_window, r.rank, r.result, r.total_count))
           for r in state.read_output("top_grids").collect()}
    assert got == want


def test_stream_hourly_stats(streamed):
    state, results = streamed
    ends = [hour_end(r["created_at"]) for r in results]
    hour, last = min(ends), max(ends)
    want = set()
    while hour <= last:
        grace = hour + dt.timedelta(hours=1)
        window = [norm(r["attempts"]) for r in results
                  if hour_end(r["created_at"]) == hour and r["arrival_ts"] <= grace]
        day = (hour - dt.timedelta(seconds=1)).date()
        totals = [norm(r["attempts"]) for r in results
                  if r["created_at"].date() == day and r["created_at"] <= hour and r["arrival_ts"] <= grace]
        want.add((label(hour), len(window), len(set(window)), len(totals), len(set(totals))))
        hour += dt.timedelta(hours=1)
    got = {tuple(norm(v) for v in r) for r in state.read_output("hourly_stats").collect()}
    assert got == want


def test_dedupe_stream_equals_batch(spark):
    root = split_records(4)
    streamed = ingest.dedupe_post_records_stream(spark, root, max_files_per_trigger=1)
    batch = P.dedupe_post_records(tables.read_post_records(spark, root))
    columns = ["shard_id", "sequence_number", "id", "arrival_ts"]
    assert rows_of(streamed, columns) == rows_of(batch, columns)


def test_stream_summaries_resume_after_stop(spark, streamed):
    _, results = streamed
    parts = record_parts(6)
    root = new_stream_folder()
    location = tempfile.mkdtemp(prefix="gridtally-resume-")
    checkpoint = os.path.join(location, "_checkpoint")
    for i in range(3):
        deliver(root, parts[i], i)
    query, _ = SS.start_stream_summaries(tables.stream_post_records(spark, root, 1), location, checkpoint, None)
    query.awaitTermination()
    for i in range(3, 6):
        deliver(root, parts[i], i)
    query, state = SS.start_stream_summaries(tables.stream_post_records(spark, root, 1), location, checkpoint, None)
    query.awaitTermination()
    state.flush()
    per = defaultdict(list)
    for r in results:
        h = hour_end(r["created_at"])
        if r["arrival_ts"] <= h + dt.timedelta(hours=1):
            per[h].append(norm(r["attempts"]))
    want = Counter((h, len(g), len(set(g))) for h, g in per.items())
    got = Counter(tuple(norm(v) for v in r) for r in state.read_output("hourly_summaries").collect())
    assert got == want


def test_archive_lines_read_as_stream_equal_batch(spark):
    from gridtally.plans import records

    streamed = ingest.read_archive_lines_stream(spark, scale_dir(SCALE))
    batch = records.read_archive_lines(spark, scale_dir(SCALE))
    assert rows_of(streamed, batch.columns) == rows_of(batch, batch.columns)


def test_generic_stream_readers(spark):
    from gridtally import schemas
    from gridtally.plans import records
    from gridtally.sources.records import read_json_lines, read_message_stream

    # A folder of JSON-lines text files, one archived post per line.
    lines = pq.read_table(os.path.join(scale_dir(SCALE), "archive_lines.parquet")).column("value").to_pylist()
    folder = tempfile.mkdtemp(prefix="gridtally-lines-")
    for i in range(2):
        with open(os.path.join(folder, f"part-{i}.json"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines[i::2]) + "\n")
    expected = rows_of(records.archive_results(spark, scale_dir(SCALE)), RESULT_COLUMNS)
    assert rows_of(R.process_posts(read_json_lines(spark, folder)), RESULT_COLUMNS) == expected

    sink = tempfile.mkdtemp(prefix="gridtally-lines-sink-")
    query = (R.process_posts(read_json_lines(spark, folder, streaming=True)).writeStream.format("parquet")
             .option("path", sink + "/out").option("checkpointLocation", sink + "/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert rows_of(spark.read.parquet(sink + "/out"), RESULT_COLUMNS) == expected

    # The message stream through the generic reader, here a folder of Parquet record files.
    root = split_records(2)
    schema = tables.on_disk_schema(schemas.POST_RECORDS, "arrival_ts")
    raw = read_message_stream(spark, "parquet", path=os.path.join(root, "post_records.parquet"), schema=schema)
    out = tempfile.mkdtemp(prefix="gridtally-msg-")
    query = (R.process_posts(raw).writeStream.format("parquet").option("path", out + "/out")
             .option("checkpointLocation", out + "/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert rows_of(spark.read.parquet(out + "/out"), RESULT_COLUMNS) == \
        rows_of(batch_results(spark, root), RESULT_COLUMNS)
