"""Delete notices paired with their posts in a stream, against a plain search.  The added records are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridtally.sources import tables
from gridtally.streaming.notices import match_delete_notices, match_notices
from testpaths import scale_dir


def expected(records):
    posts, notices = defaultdict(set), {}
    for r in records:
        try:
            value = json.loads(bytes(r.data).decode("utf-8"))
            if isinstance(value.get("id"), int):
                posts[value["id"]].add(r.arrival_ts)
            elif isinstance(value.get("delete", {}).get("status", {}).get("id"), int):
                notices[r.shard_id, r.sequence_number] = (value["delete"]["status"]["id"], r.arrival_ts)
        except (ValueError, AttributeError):
            continue
    rows = set()
    for key, (post, deleted) in notices.items():
        near = [t for t in posts[post] if abs(t - deleted) <= dt.timedelta(hours=72)]
        first = min(near, default=None)
        rows.add((*key, post, deleted, first, math.floor((deleted - first).total_seconds()) if near else None))
    return rows


@pytest.mark.parametrize("files", [1, 4])
def test_notices_equal_a_plain_search(spark, tmp_path, files):
    records = tables.read_post_records(spark, scale_dir("sf0.01"), tables.SHARDED_RECORDS)
    start = records.agg(F.min("arrival_ts")).first()[0]

    def record(value, hours, n):
        return bytearray(json.dumps(value) + "\n", "utf-8"), "posts", "x", str(n), start + dt.timedelta(hours=hours, microseconds=n), "other"

    # A post exactly 72 hours before its notice, one just beyond that, one after its notice, and a notice without a post.
    planted = [record({"id": 5}, 10, 0), record({"delete": {"status": {"id": 5}}}, 82, 0), record({"id": 6}, 10, 0),
               record({"delete": {"status": {"id": 6}}}, 82, 1), record({"delete": {"status": {"id": 7}}}, 20, 2), record({"id": 7}, 21, 3),
               record({"delete": {"status": {"id": 8}}}, 30, 4)]
    records = records.unionByName(spark.createDataFrame(planted, records.schema)).orderBy("arrival_ts").coalesce(1)
    rows = records.collect()
    for i in range(files):  # one after another, since a stream reads the oldest file first
        part = rows[i * len(rows) // files:(i + 1) * len(rows) // files]
        part = spark.createDataFrame(part, records.schema).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp_ntz"))
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "sharded_records.parquet"))
    found = match_delete_notices(spark, str(tmp_path), str(tmp_path / "out"), max_files_per_trigger=1).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows)


def test_payloads_are_parsed_once_and_odd_ones_keep_their_meaning(spark):
    day = dt.datetime(2022, 6, 1)
    posts = [b'{"id": 1, "user": "no object"}', b'{"id": 2, "text": "how to delete this"}', b'{"id": "3"}', b'{"id": 4} {"id": 5}',
             b'{"id": 6, "delete": {"status": {"id": 1}}}', b'{"id": 7', b"", None]
    notices = [b'{"delete": {"status": {"id": 2}}}', b'{"\\u0064el\\u0065te": {"status": {"id": 1}}}', b'{"delete": {"status": {"id": 3}}}',
               b'{"delete": {"status": {"id": 7}}', b'{"delete": {"status": {"id": "1"}}}', b'{"delete": {"status": null}}', b'{"removed": {"status": {"id": 1}}}']
    rows = [(None if data is None else bytearray(data), "posts", "x", str(n), day + dt.timedelta(seconds=n), "a") for n, data in enumerate(posts + notices)]
    raw = spark.createDataFrame(rows + rows[:9], "data binary, stream_name string, partition_key string, sequence_number string, arrival_ts timestamp, shard_id string")
    matched = match_notices(raw)
    found = {(r.sequence_number, r.id, r.shown_s) for r in matched.collect()}
    assert matched.count() == len(found) and found == {("4", 1, 4), ("8", 2, 7), ("9", 1, 9), ("10", 3, None)}
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
