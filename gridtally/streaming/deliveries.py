"""Removes repeated records from a live stream of several shards.

Copies of a post that follow each other within the grace make up one delivery,
a session of arrival times.  Spark keeps one row per open delivery and forgets
it once no further copy can belong to it, so the state does not grow with the
stream's age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally import schemas
from gridtally.config import new_work_dir, use_utc
from gridtally.operators import posts as P
from gridtally.sources import tables
from gridtally.sources.records import decode_payload
from gridtally.streaming.ingest import INGEST_TRIGGER, _trigger

#: As long as a stream retains records.
GRACE = dt.timedelta(hours=24)
DELIVERIES = "shard_id string, sequence_number string, id bigint, arrival_ts timestamp"


def first_of_each_delivery(raw: DataFrame, grace: dt.timedelta = GRACE) -> DataFrame:
    """The earliest record of each delivery, once the delivery is final.

    Shards may lag behind each other by up to the grace.  Records without a
    decodable id stand for themselves.
    """
    seconds = int(grace.total_seconds())
    decoded = decode_payload(raw).select("shard_id", "sequence_number", F.col("post.id").alias("id"), "arrival_ts")
    own = [F.when(F.col("id").isNull(), F.col(c)).alias(f"own_{c}") for c in ("shard_id", "sequence_number")]
    order = F.struct("arrival_ts", P.sequence_order().alias("number"), "shard_id", "sequence_number")
    # A session ends just before its gap is over; a copy after exactly the grace still belongs to it.
    session = F.session_window("arrival_ts", f"{seconds} seconds 1 microsecond")
    firsts = decoded.withWatermark("arrival_ts", f"{seconds} seconds").groupBy(session, "id", *own).agg(F.min(order).alias("first"))
    return firsts.select("first.shard_id", "first.sequence_number", "id", "first.arrival_ts")


def start_delivery_dedupe(raw: DataFrame, path: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                          grace: dt.timedelta = GRACE) -> StreamingQuery:
    """Appends each delivery once to a Parquet table at ``path``."""
    writer = first_of_each_delivery(raw, grace).writeStream.format("parquet").outputMode("append").option("path", path)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def stream_dedupe_post_records(spark: SparkSession, data_dir: str, location: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Every delivery of the sharded stream; the end of the table makes all of them final.

    A second source tells the stream that time has passed: after the table's
    last record, it delivers one record without a post from long after it.
    """
    use_utc(spark)
    location = location or new_work_dir(spark, "deliveries")
    clock = f"{location}/clock"
    on_disk = tables.on_disk_schema(schemas.POST_RECORDS, "arrival_ts")
    spark.createDataFrame([], on_disk).write.parquet(clock)

    def run() -> None:
        ticks = spark.readStream.schema(on_disk).parquet(clock).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))
        raw = tables.stream_post_records(spark, data_dir, max_files_per_trigger, tables.SHARDED_RECORDS)
        start_delivery_dedupe(raw.unionByName(ticks), f"{location}/records", f"{location}/_checkpoint", None).awaitTermination()

    run()
    last = tables.read_post_records(spark, data_dir, tables.SHARDED_RECORDS).agg(F.max("arrival_ts")).first()[0]
    if last is not None:
        tick = (None, None, None, None, last + 3 * GRACE, None)
        spark.createDataFrame([tick], on_disk).write.mode("append").parquet(clock)
        run()
    return spark.read.schema(DELIVERIES).parquet(f"{location}/records")
