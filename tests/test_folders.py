"""Tables of folders by writer, and merging their small files.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.sources import tables
from gridtally.sources.folders import FolderTable
from gridtally.streaming.shared_results import compact_results, read_loads, results_folders, start_merging_ingest
from gridtally.streaming.summaries import OUTPUTS, run_stream_summaries
from testpaths import scale_dir

DAYS = [dt.date(2022, 5, 6), dt.date(2022, 5, 7)]


@pytest.fixture
def table(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "t"), StructType.fromDDL("id long, tags array<string>, day date, load string"), ["load", "day"], "load")
    for n in range(4):
        table.write(rows(spark, [(n, DAYS[0]), (n, DAYS[0]), (9, DAYS[n % 2])]), f"s-{n}")
    return table


def rows(spark, values):
    return spark.createDataFrame([(i, ["x", None], d) for i, d in values], "id long, tags array<string>, day date").coalesce(1)


def content(table):
    return Counter((r.id, tuple(r.tags), r.day) for r in table.read().collect())


def files(table):
    return {r.day: r.files for r in table.files().collect()}


def test_merging_keeps_every_row_in_one_file_a_day(spark, table):
    before = content(table)
    assert files(table) == {DAYS[0]: 4, DAYS[1]: 2} and table.merge() == 2
    assert files(table) == {DAYS[0]: 1, DAYS[1]: 1} and content(table) == before
    assert table.merge() == 0
    assert table.remove_replaced() == 6 and content(table) == before
    table.write(rows(spark, [(7, DAYS[1])]), "s-4")  # writers go on
    assert content(table) == before + Counter({(7, ("x", None), DAYS[1]): 1})
    assert table.merge() == 1 and files(table) == {DAYS[0]: 1, DAYS[1]: 1}


def test_a_failed_merge_and_a_repeated_batch_change_nothing(spark, table):
    before = content(table)
    table.write(rows(spark, [(1, DAYS[0])]), "merged-unfinished")  # no record names it
    assert content(table) == before
    table.merge()
    table.write(rows(spark, [(3, DAYS[0]), (3, DAYS[0]), (9, DAYS[1])]), "s-3")  # its rows are in the merged file by now
    assert content(table) == before


def test_large_days_keep_several_files(table):
    size = {r.day: r.bytes for r in table.files().collect()}[DAYS[0]]
    before = content(table)
    table.merge(file_bytes=size // 2)
    assert 1 <= files(table)[DAYS[0]] <= 3 and content(table) == before


def test_folders_of_others_are_not_removed(spark, table):
    other = FolderTable(spark, table.path, table.schema, table.partitions, "load")
    other.merge()
    assert other.remove_replaced() == 0


def test_a_stream_merges_its_own_files(spark, tmp_path):
    records = spark.read.parquet(tables.table_path(scale_dir("sf0.001"), tables.POST_RECORDS))
    records.repartitionByRange(5, "arrival_ts").write.parquet(str(tmp_path / "post_records.parquet"))
    table = results_folders(spark, str(tmp_path / "results"))
    raw = tables.stream_post_records(spark, str(tmp_path), max_files_per_trigger=1)
    start_merging_ingest(raw, table, "stream", str(tmp_path / "c"), None, merge_every=2).awaitTermination()
    rows = read_loads(spark, table.path)
    expected = {r[0]: (r[1], r[2]) for r in rows.groupBy("created_date").agg(F.count("*"), F.count_distinct("id")).collect()}
    report = compact_results(table).collect()
    assert {r.created_date: (r.results, r.posts) for r in report} == expected
    assert all(r.files_after == 1 <= r.files_before for r in report) and max(r.files_before for r in report) > 1
    assert all(r.files_before == 1 for r in compact_results(table).collect())


def test_merged_counts_give_the_same_summaries(spark, tmp_path):
    state = run_stream_summaries(spark, scale_dir("sf0.001"), str(tmp_path / "s"))
    days = [r[0] for r in spark.read.parquet(state.counts_path).select("day").distinct().collect()]
    extra = state.counts(days[:1], 0).withColumn("batch_id", F.lit(1).cast("long"))
    state.count_folders.write(extra.drop("batch_id"), 1)  # a second batch with the same counts

    def totals():
        return {r[0]: r[1] for r in state.counts(days, 9).groupBy("hour_end").agg(F.sum("n")).collect()}

    before = totals()
    assert state.merge_counts() == 1 and totals() == before and set(OUTPUTS)
