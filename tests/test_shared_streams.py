"""The results table that several writers share, delete notices, and live removal of repeated records."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from testpaths import scale_dir

from gridtally import schemas
from gridtally.operators import results as R
from gridtally.plans import records
from gridtally.sources import tables
from gridtally.streaming import deliveries, shared_results

CONTENT = [c for c in schemas.RESULT_COLUMNS if c != "processed_at"]
GRACE = dt.timedelta(hours=24)


def payload(data: bytes) -> dict:
    try:
        value = json.loads(data)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def contents(df) -> Counter:
    return Counter(map(str, df.select(*CONTENT).collect()))


@pytest.fixture(scope="module")
def stream_in_files(tmp_path_factory):
    """The sharded stream cut into six files in the order in which it was read."""
    table = pq.read_table(f"{scale_dir('sf0.01')}/sharded_records.parquet")
    folder = tmp_path_factory.mktemp("stream")
    (folder / "sharded_records.parquet").mkdir()
    step = -(-table.num_rows // 6)
    for n in range(6):
        pq.write_table(table.slice(n * step, step), folder / "sharded_records.parquet" / f"{n}.parquet")
    return str(folder), table.to_pylist()


def expected_deliveries(rows: list[dict]) -> set:
    copies = defaultdict(dict)
    for r in rows:
        number = payload(r["data"]).get("id")
        place = r["shard_id"], r["sequence_number"]
        key = (number, None) if isinstance(number, int) else (None, place)
        copies[key][place] = (r["arrival_ts"], int(r["sequence_number"]), r["shard_id"], r["sequence_number"])
    firsts = set()
    for (number, _), found in copies.items():
        before = None
        for arrival, _, shard, sequence in sorted(found.values()):
            if before is None or arrival - before > GRACE:
                firsts.add((shard, sequence, number, arrival))
            before = arrival
    return firsts


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_each_delivery_once(spark, stream_in_files, tmp_path, files_at_once):
    folder, rows = stream_in_files
    found = [tuple(r) for r in deliveries.stream_dedupe_post_records(spark, folder, str(tmp_path), files_at_once).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_deliveries(rows)


def test_deleted_posts_leave_the_results(spark, stream_in_files, tmp_path):
    folder, rows = stream_in_files
    gone = {((payload(r["data"]).get("delete") or {}).get("status") or {}).get("id") for r in rows} - {None}
    parsed = R.process_posts(tables.read_post_records(spark, folder, tables.SHARDED_RECORDS))
    expected = Counter(str(r) for r in parsed.select(*CONTENT).collect() if r.id not in gone)
    assert expected != contents(parsed)

    raw = tables.stream_post_records(spark, folder, 1, tables.SHARDED_RECORDS)
    shared_results.start_ingest_with_deletions(raw, str(tmp_path), f"{tmp_path}/_checkpoint", None).awaitTermination()
    assert contents(shared_results.read_loads(spark, f"{tmp_path}/results")) == expected
    assert contents(shared_results.remove_deleted_results(spark, folder)) == expected


def test_deletions_read_a_batch_once_and_do_not_keep_its_records(spark, tmp_path, monkeypatch):
    """The posts and the notice are made up for this test."""
    posts = [{"id": n, "created_at": "Sat May 07 01:10:00 +0000 2022", "user": {"id_str": str(n)},
              "text": f"Wordle 322 1/6\n\n🟩🟩🟩🟩🟩\n{'x' * 20_000}"} for n in range(100)]
    rows = [(bytearray(json.dumps(p), "utf-8"),) for p in [*posts, {"delete": {"status": {"id": 7}}}]]
    read, kept, write = spark.sparkContext.accumulator(0), [], shared_results.write_load

    def count(row):
        read.add(1)
        return row

    def watched(*args):
        write(*args)
        kept.extend(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    spark.catalog.clearCache()
    monkeypatch.setattr(shared_results, "write_load", watched)
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(count), "data binary")
    shared_results.ingest_with_deletions(batch, str(tmp_path), "one")
    assert {r.id for r in shared_results.read_loads(spark, f"{tmp_path}/results").collect()} == set(range(100)) - {7}
    assert read.value == len(rows)
    assert sum(kept) < 100_000  # the records hold 2 MB


def test_all_writers_share_one_table(spark, tmp_path):
    folder = scale_dir("sf0.001")
    stored = R.normalize_stored_results(tables.read_result_rows(spark, folder))
    expected = contents(stored) + contents(records.archive_results(spark, folder)) + contents(
        records.results_from_records(spark, folder))
    assert contents(shared_results.fill_shared_results_table(spark, folder, str(tmp_path))) == expected

    # Running a load again replaces its rows.
    shared_results.write_load(stored, f"{tmp_path}/results", "stored")
    assert contents(shared_results.read_loads(spark, f"{tmp_path}/results")) == expected
