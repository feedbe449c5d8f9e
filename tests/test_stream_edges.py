"""Streams with lagging shards, late first hours and nothing to parse.

All posts below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridtally.functions.columns import hour_end
from gridtally.operators.results import process_posts
from gridtally.schemas import POST_RECORDS
from gridtally.sources import sinks, tables
from gridtally.streaming import ingest
from gridtally.streaming.summaries import OUTPUTS, StreamSummaries, run_stream_summaries, summaries_from_counts
from testpaths import scale_dir

SCHEMA = "data binary, stream_name string, partition_key string, sequence_number string, arrival_ts timestamp, shard_id string"
DAY = dt.datetime(2022, 5, 7)


def record(number: int, created: dt.datetime, arrival: dt.datetime, shard: str = "a", text: str = "Wordle 322 1/6\n\n🟩🟩🟩🟩🟩"):
    post = {"id": number, "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"), "text": text, "user": {"id_str": str(number)}}
    return bytearray(json.dumps(post) + "\n", "utf-8"), "posts", str(number), str(number), arrival, shard


def at(hour: int, minute: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def run(spark, tmp_path, *batches, shards=()):
    state = StreamSummaries(spark, str(tmp_path), shards)
    for n, rows in enumerate(batches):
        state.process_batch(spark.createDataFrame(rows, SCHEMA), n)
    return state


def test_an_hour_waits_for_a_shard_that_lags(spark, tmp_path):
    state = run(
        spark, tmp_path,
        [record(1, at(1, 10), at(1, 10), "a"), record(2, at(5), at(5), "a"), record(3, at(1, 5), at(1, 5), "b")],
        [record(4, at(1, 30), at(1, 31), "b")],
    )
    state.flush()
    counts = {r.hour_end: r.results_last_hour for r in state.read_output("hourly_summaries").collect()}
    assert counts == {at(2): 3, at(5): 1}


def test_an_hour_waits_for_a_shard_not_heard_of_yet(spark, tmp_path):
    state = run(
        spark, tmp_path,
        [record(1, at(1, 10), at(1, 10), "a"), record(2, at(5), at(5), "a")], [record(3, at(1, 20), at(1, 20), "b")], shards=("a", "b"))
    state.flush()
    assert {r.hour_end: r.results_last_hour for r in state.read_output("hourly_summaries").collect()} == {at(2): 2, at(5): 1}


def test_a_shard_that_fell_silent_holds_up_no_hour(spark, tmp_path):
    state = run(
        spark, tmp_path, [record(1, at(1), at(1), "a"), record(2, at(1), at(1), "b")],
        [record(3, at(20), at(20), "a")], [record(4, at(30), at(30), "a")], shards=("a", "b", "never"))
    found = {r.hour_end: r.results_last_hour for r in state.read_output("hourly_summaries").collect()}
    assert found == {at(1): 2, at(20): 1}  # not flushed: the last hour is still open


def test_summaries_of_several_shards_equal_the_batch_answer(spark, tmp_path):
    """The records are dealt to files in the order they were first read, in which shards lag behind each other."""
    source = tables.table_path(scale_dir("sf0.01"), tables.SHARDED_RECORDS)
    rows = spark.read.parquet(source).coalesce(1).withColumn("n", F.monotonically_increasing_id())
    first = rows.groupBy("shard_id", "sequence_number").agg(F.min("n").alias("n"))
    rows = rows.join(first, ["shard_id", "sequence_number", "n"]).select("n", *POST_RECORDS.names)
    edges = rows.approxQuantile("n", [i / 6 for i in range(7)], 0.0)
    for low, high in zip(edges, [*edges[1:-1], edges[-1] + 1]):  # one after another, since a stream reads the oldest file first
        part = rows.where((F.col("n") >= low) & (F.col("n") < high)).coalesce(1).sortWithinPartitions("n").drop("n")
        part.write.mode("append").parquet(str(tmp_path / "sharded_records.parquet"))
    found = run_stream_summaries(spark, str(tmp_path), str(tmp_path / "s"), 1, tables.SHARDED_RECORDS).read_output("hourly_summaries")
    results = process_posts(tables.read_post_records(spark, str(tmp_path), tables.SHARDED_RECORDS), keep=("arrival_ts",))
    results = results.withColumn("hour_end", hour_end("created_at")).where("arrival_ts <= hour_end + interval 1 hour")
    expected = results.groupBy("hour_end").agg(F.count("*"), F.count_distinct("attempts"))
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected.collect()}


def test_arrival_exactly_one_hour_after_the_window_counts(spark, tmp_path):
    state = run(spark, tmp_path, [record(1, at(1, 30), at(3))], [record(2, at(1, 40), at(3))])
    state.flush()
    assert [r.results_last_hour for r in state.read_output("hourly_summaries").collect()] == [2]


def test_hours_before_the_first_emission_follow(spark, tmp_path):
    state = run(spark, tmp_path, [record(1, at(5, 30), at(5, 30)), record(2, at(9), at(9))], [record(3, at(2, 30), at(9, 5))])
    state.flush()
    hours = sorted(r.hour_window for r in state.read_output("hourly_stats").collect())
    assert hours == [at(h) for h in range(3, 10)]


def test_a_batch_is_read_once_and_its_records_are_not_kept(spark, tmp_path):
    kept = []

    class Watched(StreamSummaries):
        def emit(self, *args, **kwargs):
            kept.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
            super().emit(*args, **kwargs)

    spark.catalog.clearCache()
    read = spark.sparkContext.accumulator(0)
    rows = [record(n, at(1, n % 50), at(1, n % 50), "ab"[n % 2], f"Wordle 322 1/6\n\n🟩🟩🟩🟩🟩\n{n}" + "x" * 20_000) for n in range(200)]
    rows.append(record(200, at(4), at(4), "b", "good morning"))

    def count(row):
        read.add(1)
        return row

    state = Watched(spark, str(tmp_path))
    state.process_batch(spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(count), SCHEMA), 0)
    assert read.value == len(rows)
    assert 0 < kept[0] < 100_000  # the records hold 4 MB
    assert state.progress_before(1)["latest_arrivals"] == {"a": at(1, 48), "b": at(4)}


def test_closing_hours_keeps_no_counts_in_memory(spark, tmp_path, monkeypatch):
    kept = []

    def watched(counts, start, end):
        kept.append(counts.storageLevel.useMemory or counts.storageLevel.useDisk)
        return summaries_from_counts(counts, start, end)

    monkeypatch.setattr("gridtally.streaming.summaries.summaries_from_counts", watched)
    state = run(spark, tmp_path, [record(1, at(1, 30), at(1, 30)), record(2, at(5), at(5))])
    state.flush()
    assert kept == [False, False]
    assert state.read_output("top_grids").count() == 2


def test_large_counts_of_a_day_are_written_by_several_tasks(spark, tmp_path):
    squares = ["⬜", "🟨", "🟩"]
    grids = ["".join(squares[n // 3 ** i % 3] for i in range(5)) for n in range(200)]
    rows = [record(n, at(1), at(1), text=f"Wordle 322 1/6\n\n{grid}") for n, grid in enumerate(grids)]
    files = []
    for name, size in (("small", "64m"), ("large", "1k")):
        settings = {"advisoryPartitionSizeInBytes": size, "coalescePartitions.enabled": "false"}
        for key, value in settings.items():
            spark.conf.set(f"spark.sql.adaptive.{key}", value)
        try:
            state = run(spark, tmp_path / name, rows)
        finally:
            for key in settings:
                spark.conf.unset(f"spark.sql.adaptive.{key}")
        assert state.counts([DAY.date()], 0).agg(F.sum("n")).first()[0] == len(rows)
        files.append(len(list((tmp_path / name / "counts").rglob("*.parquet"))))
    assert files[0] == 1 < files[1]


def test_nothing_to_parse_gives_empty_tables(spark, tmp_path):
    rows = [record(1, at(1), at(1), text="good morning")]
    state = run(spark, tmp_path / "summaries", rows)
    state.flush()
    assert [state.read_output(name).count() for name in OUTPUTS] == [0, 0, 0, 0]
    spark.createDataFrame(rows, SCHEMA).selectExpr("* except (arrival_ts)", "cast(arrival_ts as timestamp_ntz) arrival_ts").write.parquet(
        str(tmp_path / "data" / "post_records.parquet"))
    assert ingest.ingest_post_stream(spark, str(tmp_path / "data"), str(tmp_path / "ingest")).count() == 0


def test_appending_to_a_table_that_a_stream_writes_is_refused(spark, tmp_path):
    raw = tmp_path / "data" / "post_records.parquet"
    spark.createDataFrame([record(1, at(1), at(1))], SCHEMA).selectExpr(
        "* except (arrival_ts)", "cast(arrival_ts as timestamp_ntz) arrival_ts").write.parquet(str(raw))
    rows = ingest.ingest_post_stream(spark, str(tmp_path / "data"), str(tmp_path / "table"))
    assert rows.count() == 1
    with pytest.raises(ValueError, match="written by a stream"):
        sinks.append_results(rows, str(tmp_path / "table"))


def test_line_breaks_in_payloads_survive_the_archive(spark, tmp_path):
    payloads = ["no json\nin\r\nthree lines\x1b!\n", "plain"]
    df = spark.createDataFrame([(bytearray(p, "utf-8"), at(1)) for p in payloads], "data binary, arrival_ts timestamp")
    ingest.archive_line(df).write.partitionBy("ingest_date").text(str(tmp_path / "raw"))
    lines = {r.line for r in ingest.read_archive(spark, str(tmp_path / "raw")).collect()}
    assert lines == {payloads[0][:-1], "plain"}


def test_merged_rows_replace_stored_ones_on_any_day(spark, tmp_path):
    def rows(created, processed, ids):
        cells = [[2] * 5]
        return spark.createDataFrame(
            [(i, created, processed, "u", "322", 1, "m", cells) for i in ids],
            "id long, created_at timestamp, processed_at timestamp, user_id string, wordle_id string, attempts_count int, "
            "message string, attempts array<array<int>>")

    store = str(tmp_path / "store")
    yesterday, now, later = at(-12), at(10), at(11)
    old = rows(at(1), at(2), [1, 3]).unionByName(rows(yesterday, at(2), [2]))
    sinks.with_created_date(old).write.partitionBy(sinks.RESULTS_PARTITION).parquet(store)
    for processed in (now, later):  # the second run has nothing new to add
        sinks.merge_results(spark, store, rows(at(1), processed, [1, 2]))
        found = sorted((r.id, r.created_at, r.processed_at) for r in spark.read.parquet(store).collect())
        assert found == [(1, at(1), now), (2, at(1), now), (3, at(1), at(2))]
