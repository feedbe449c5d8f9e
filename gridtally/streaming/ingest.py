"""Streaming jobs over the message stream and the archive: ingest into the
results table (plain, and once per post id), the raw archive, a JDBC export,
record de-duplication and reading archived lines.

Each reads a streaming DataFrame of records (payload first) and runs the same
transformations as the batch jobs, so a stream over a table gives the batch
job's rows.  Progress lives in each query's checkpoint folder; restarting a
stopped query resumes after its last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally import schemas
from gridtally.config import materialized, new_work_dir, use_utc
from gridtally.operators import posts as P
from gridtally.operators import results as R
from gridtally.sources import sinks, tables
from gridtally.sources.records import decode_payload

INGEST_TRIGGER = "15 seconds"
ARCHIVE_TRIGGER = "400 seconds"

#: How characters that would end or confuse a line of the archive are written, in this order.
ESCAPE = "\x1b"
LINE_ESCAPES = [(ESCAPE, "e"), ("\n", "n"), ("\r", "r")]


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def start_ingest(raw: DataFrame, location: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                 now: dt.datetime | None = None) -> StreamingQuery:
    """Appends one results row per parsable record to the results table.

    Uses the file sink, which commits each micro-batch exactly once against
    the checkpoint; records that are not posts or fail a check are dropped
    and never stop the query.  ``trigger=None`` processes what is available
    and stops.
    """
    rows = sinks.with_created_date(R.process_posts(raw, now))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(sinks.RESULTS_PARTITION)
        .option("path", sinks.table_location(location, sinks.RESULTS_TABLE))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def archive_line(raw: DataFrame) -> DataFrame:
    """One text line per record: the payload as UTF-8 without its trailing newline,
    with ``ingest_date``, the UTC date the stream accepted the record.

    Line breaks within a payload are written as an escape character and a
    letter; :func:`read_archive` turns them back."""
    text = F.col("data").cast("string")
    line = F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    for character, letter in LINE_ESCAPES:
        line = F.replace(line, F.lit(character), F.lit(ESCAPE + letter))
    return raw.select(line.alias("value"), F.to_date("arrival_ts").alias("ingest_date"))


def archive_raw(raw: DataFrame, path: str, checkpoint: str, trigger: str | None = ARCHIVE_TRIGGER,
                max_records_per_file: int = 5000) -> StreamingQuery:
    """Keeps every record, parsable or not, as gzip text lines partitioned by ingest date.

    Files are flushed at each trigger (every 400 seconds by default);
    ``max_records_per_file`` keeps one file near 10 MB for posts of about 2 kB.
    """
    writer = (
        archive_line(raw).writeStream.format("text")
        .outputMode("append")
        .partitionBy("ingest_date")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back: one row per line with ``line`` and ``ingest_date``."""
    line = F.col("value")
    for character, letter in reversed(LINE_ESCAPES):
        line = F.replace(line, F.lit(ESCAPE + letter), F.lit(character))
    lines = spark.read.text(path)
    if "ingest_date" not in lines.columns:  # an archive without a record yet
        lines = lines.withColumn("ingest_date", F.lit(None).cast("date"))
    return lines.select(line.alias("line"), "ingest_date")


def first_deliveries(batch: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Within a batch, the results row of each post's first delivery (smallest
    arrival, then sequence number); records without an id are skipped."""
    decoded = decode_payload(batch).select(
        "data", "arrival_ts", "shard_id", "sequence_number", F.col("post.id").alias("id")
    ).where(F.col("id").isNotNull())
    order = F.struct(
        F.col("arrival_ts").alias("a"), P.sequence_order().alias("s"), F.col("data").alias("data")
    )
    firsts = decoded.groupBy("id").agg(F.min(order).alias("f")).select(F.col("f.data").alias("data"))
    return R.process_posts(firsts, now)


def ingest_unique_batch(batch: DataFrame, location: str, now: dt.datetime | None = None) -> None:
    """Adds the batch's posts that the results table does not hold yet.

    A post's creation time is part of its payload, so every delivery of one
    post lands in the same ``created_date`` partition; only the partitions
    the batch touches are read to find ids already stored.  Rerunning a
    batch after a failure adds nothing twice.
    """
    spark = batch.sparkSession
    with materialized(sinks.with_created_date(first_deliveries(batch, now)), "unique_batch") as rows:
        days = [r[0] for r in rows.select(sinks.RESULTS_PARTITION).distinct().collect()]
        if not days:
            return
        stored = sinks.read_table(spark, location, sinks.RESULTS_TABLE).where(
            F.col(sinks.RESULTS_PARTITION).isin(days)
        ).select("id")
        sinks.append_results(rows.join(stored, "id", "left_anti"), location)


def start_unique_ingest(raw: DataFrame, location: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                        now: dt.datetime | None = None) -> StreamingQuery:
    """Ingests the stream into the results table exactly once per post id."""
    sinks.create_tables(raw.sparkSession, location)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _batch_id: ingest_unique_batch(batch, location, now)
    )
    return _trigger(writer, trigger).start()


def start_jdbc_export(raw: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str,
                      trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Appends each micro-batch of results to a database table over JDBC.

    Rows are written by column name in the stored form (text times, JSON
    grids).  The checkpoint advances after each batch; a batch retried after
    a failure may be appended again (at-least-once).
    """
    rows = R.process_posts(raw)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _batch_id: sinks.append_jdbc(batch, url, table, properties)
    )
    return _trigger(writer, trigger).start()


def dedupe_candidates(batch: DataFrame) -> DataFrame:
    """Within one batch, the first delivery of each post id (and every record
    without an id once)."""
    decoded = decode_payload(batch).select(
        "shard_id", "sequence_number", F.col("post.id").alias("id"), "arrival_ts"
    )
    return P.first_delivery_per_post(decoded)


def start_dedupe(raw: DataFrame, location: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER) -> StreamingQuery:
    """Keeps, per micro-batch, the candidate first delivery of each post id.

    Candidates are written under ``batch_id=N`` (a retried batch overwrites
    its own folder); :func:`deduped_records` takes the first delivery over all
    candidates, so the result does not depend on the order records arrive in.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        dedupe_candidates(batch).write.mode("overwrite").parquet(f"{location}/candidates/batch_id={batch_id}")

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def deduped_records(spark: SparkSession, location: str) -> DataFrame:
    candidates = spark.read.schema(
        "shard_id string, sequence_number string, id bigint, arrival_ts timestamp, batch_id long"
    ).parquet(f"{location}/candidates")
    return P.first_delivery_per_post(candidates.drop("batch_id"))


# ------------------------------------------------------------------ jobs over post_records


def dedupe_post_records_stream(spark: SparkSession, data_dir: str, location: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """dedupe_post_records over the records read as a stream."""
    use_utc(spark)
    location = location or new_work_dir(spark, "dedupe")
    raw = tables.stream_post_records(spark, data_dir, max_files_per_trigger)
    start_dedupe(raw, location, f"{location}/_checkpoint", None).awaitTermination()
    return deduped_records(spark, location)


def ingest_post_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Streams every record into the results table; returns the table read back."""
    use_utc(spark)
    location = location or new_work_dir(spark, "ingest")
    sinks.create_tables(spark, location)
    query = start_ingest(tables.stream_post_records(spark, data_dir), location, f"{location}/_checkpoint", None)
    query.awaitTermination()
    return sinks.read_table(spark, location, sinks.RESULTS_TABLE).select(*schemas.RESULT_COLUMNS)


def ingest_unique_posts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Streams the records into the results table once per post id; returns the table."""
    use_utc(spark)
    location = location or new_work_dir(spark, "ingest_unique")
    query = start_unique_ingest(tables.stream_post_records(spark, data_dir), location, f"{location}/_checkpoint", None)
    query.awaitTermination()
    return sinks.read_table(spark, location, sinks.RESULTS_TABLE).select(*schemas.RESULT_COLUMNS)


def read_archive_lines_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The archive's lines read as a stream and decoded as posts, written to a
    Parquet sink; returns the sink, which equals the batch read."""
    use_utc(spark)
    location = location or new_work_dir(spark, "archive_stream")
    posts = P.flatten_archive_posts(decode_payload(tables.stream_archive_lines(spark, data_dir)))
    query = (
        posts.writeStream.format("parquet").option("path", f"{location}/posts")
        .option("checkpointLocation", f"{location}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(posts.schema).parquet(f"{location}/posts")


def archive_raw_records(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Archives every record as compressed text lines; returns the archive read back."""
    use_utc(spark)
    location = location or new_work_dir(spark, "archive")
    path = f"{location}/raw"
    query = archive_raw(tables.stream_post_records(spark, data_dir), path, f"{location}/_checkpoint", None)
    query.awaitTermination()
    return read_archive(spark, path)
