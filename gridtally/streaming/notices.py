"""Pairs delete notices with their posts across a stream's shards.

A notice may come before or after its post, and from another shard.  Both sides
of the stream are joined on the post's id within a range of arrival times, so
Spark forgets a record once nothing can match it any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridtally import schemas
from gridtally.config import new_work_dir, use_utc
from gridtally.operators.rows import keep_rows
from gridtally.sources import tables
from gridtally.sources.records import decode_json_object, decode_payload
from gridtally.streaming.deliveries import GRACE
from gridtally.streaming.ingest import INGEST_TRIGGER, _trigger
from gridtally.streaming.shared_results import NOTICE

#: How far a notice and its post may lie apart.
RANGE = dt.timedelta(hours=72)
#: A post and a notice about another one; no real post has a number below 0.
TICKS = [b'{"id": -1}', b'{"delete": {"status": {"id": -2}}}']
#: All that is read of a post.
POST_ID = StructType([schemas.POST_FIELDS["id"]])
MATCHED = "shard_id string, sequence_number string, id bigint, deleted_ts timestamp, posted_ts timestamp, shown_s bigint"


def _seconds(length: dt.timedelta) -> str:
    return f"{int(length.total_seconds())} seconds"


def _may_be_notice() -> Column:
    """False for payloads that have no key ``delete``, as JSON writes a key's letters plainly or as ``\\u00`` escapes."""
    text = F.col("data").cast("string")
    return text.contains("delete") | text.contains("\\u00")


def match_notices(raw: DataFrame, within: dt.timedelta = RANGE, grace: dt.timedelta = GRACE) -> DataFrame:
    """One row for each notice record, with the earliest arrival of its post within the range, if there is any.

    ``raw`` is a stream (or a table) of records.  A notice is final once its range and the grace by which shards
    may lag have passed.  A record that is read repeatedly counts once.

    Parsing payloads is most of the work, so each side of the join parses a payload once at most.
    """
    timed = raw.withWatermark("arrival_ts", _seconds(grace))
    notices = timed.where(_may_be_notice()).select(
        "shard_id", "sequence_number", decode_json_object("data", NOTICE)["delete"]["status"]["id"].alias("id"), F.col("arrival_ts").alias("deleted_ts"))
    notices = keep_rows(notices, lambda r: r["id"].isNotNull())
    posts = decode_payload(timed, POST_ID).select(F.col("post.id").alias("post_id"), F.col("arrival_ts").alias("posted_ts"))
    posts = keep_rows(posts, lambda r: r["post_id"].isNotNull())
    span = F.expr(f"INTERVAL '{int(within.total_seconds())}' SECOND")
    belongs = (F.col("id") == F.col("post_id")) & (F.col("posted_ts") >= F.col("deleted_ts") - span) & (
        F.col("posted_ts") <= F.col("deleted_ts") + span)
    pairs = notices.join(posts, belongs, "left_outer")
    first = pairs.groupBy("shard_id", "sequence_number", "id", "deleted_ts").agg(F.min("posted_ts").alias("posted_ts"))
    shown = F.floor((F.unix_micros("deleted_ts") - F.unix_micros("posted_ts")) / 1_000_000).cast("bigint")
    return first.withColumn("shown_s", shown)


def start_notice_matching(raw: DataFrame, path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Appends each notice once, when it is final, to a Parquet table at ``path``."""
    writer = match_notices(raw).writeStream.format("parquet").outputMode("append").option("path", path)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def match_delete_notices(spark: SparkSession, data_dir: str, location: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Every delete notice of the sharded stream with its post; the end of the table makes all of them final.

    As nothing follows the table's last record, a second source then tells both sides of the join that time has
    passed: it delivers a post and a notice from long after it, which never become final themselves.
    """
    use_utc(spark)
    location = location or new_work_dir(spark, "notices")
    clock, path = f"{location}/clock", f"{location}/notices"
    on_disk = tables.on_disk_schema(schemas.POST_RECORDS, "arrival_ts")
    spark.createDataFrame([], on_disk).write.parquet(clock)

    def run() -> None:
        ticks = spark.readStream.schema(on_disk).parquet(clock).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))
        raw = tables.stream_post_records(spark, data_dir, max_files_per_trigger, tables.SHARDED_RECORDS)
        start_notice_matching(raw.unionByName(ticks), path, f"{location}/_checkpoint", None).awaitTermination()

    run()
    last = tables.read_post_records(spark, data_dir, tables.SHARDED_RECORDS).agg(F.max("arrival_ts")).first()[0]
    if last is not None:
        ticks = [(bytearray(tick), None, None, None, last + 3 * (RANGE + GRACE), None) for tick in TICKS]
        spark.createDataFrame(ticks, on_disk).write.mode("append").parquet(clock)
        run()
    return spark.read.schema(MATCHED).parquet(path)
