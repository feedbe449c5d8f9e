"""One results table that batch loads and streams write together.

Every batch load and every micro-batch of a stream keeps its rows in a folder
of its own, ``load=NAME``, with one folder per creation date below it.
Writers never touch each other's folders, so they may run in any order or at
the same time, and a load or micro-batch that runs again after a failure
replaces only its own rows.  Readers see the rows of all loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridtally import schemas
from gridtally.config import materialize, materialized, new_work_dir, use_utc
from gridtally.operators import results as R
from gridtally.plans import records
from gridtally.sources import sinks, tables
from gridtally.sources.folders import FolderTable
from gridtally.sources.records import decode_json_object
from gridtally.streaming.ingest import INGEST_TRIGGER, _trigger

LOAD = "load"
PARTITIONS = [LOAD, sinks.RESULTS_PARTITION]
SCHEMA = StructType([*sinks.TABLES[sinks.RESULTS_TABLE][0].fields, StructField(LOAD, StringType())])

#: Micro-batches of 15 seconds in an hour.
MERGE_EVERY = 240

#: What a notice about a deleted post holds.
NOTICE = StructType().add("delete", StructType().add("status", StructType().add("id", LongType())))


def write_load(results: DataFrame, table: str, load: str) -> None:
    """Stores results rows as the load of that name, in place of what it held before."""
    rows = sinks.with_created_date(results.select(*schemas.RESULT_COLUMNS))
    rows.write.mode("overwrite").partitionBy(sinks.RESULTS_PARTITION).parquet(f"{table}/{LOAD}={load}")


def results_folders(spark: SparkSession, table: str) -> FolderTable:
    return FolderTable(spark, table, SCHEMA, PARTITIONS, LOAD)


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all loads, with ``created_date`` and ``load``."""
    return results_folders(spark, table).read()


def start_shared_ingest(raw: DataFrame, table: str, name: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                        now: dt.datetime | None = None) -> StreamingQuery:
    """Adds one results row per parsable record; micro-batch N is the load ``name-N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_load(R.process_posts(batch, now), table, f"{name}-{batch_id}")

    return _trigger(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def start_merging_ingest(raw: DataFrame, table: FolderTable, name: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                         merge_every: int | None = MERGE_EVERY, now: dt.datetime | None = None) -> StreamingQuery:
    """Like :func:`start_shared_ingest`, and merges the table's small files after every ``merge_every`` micro-batches.

    Files replaced by a merge are removed before the next one, when no reader needs them any more.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(sinks.with_created_date(R.process_posts(batch, now)), f"{name}-{batch_id}")
        if merge_every and (batch_id + 1) % merge_every == 0:
            table.remove_replaced()
            table.merge()

    return _trigger(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def compact_results(table: FolderTable) -> DataFrame:
    """Merges the small files of a results table.

    One row per creation date: ``results`` and distinct ``posts`` read back afterwards, and the files that readers
    of the date open before and after.
    """
    before = table.files().select(sinks.RESULTS_PARTITION, F.col("files").alias("files_before"))
    with materialized(before, "files_before") as before:
        table.merge()
        rows = table.read().groupBy(sinks.RESULTS_PARTITION, "id").agg(F.count("*").alias("n"))
        rows = rows.groupBy(sinks.RESULTS_PARTITION).agg(F.sum("n").alias("results"), F.count("id").alias("posts"))
        after = table.files().select(sinks.RESULTS_PARTITION, F.col("files").alias("files_after"))
        return materialize(rows.join(before, sinks.RESULTS_PARTITION).join(after, sinks.RESULTS_PARTITION), "compacted")


def with_deleted_id(raw: DataFrame) -> DataFrame:
    """Adds the id of the post that a delete notice names; cut-off notices are no notices."""
    return raw.withColumn("deleted_id", decode_json_object("data", NOTICE)["delete"]["status"]["id"])


def remove_stored(spark: SparkSession, table: str, ids: DataFrame) -> None:
    """Removes the rows of some posts; only the folders that hold such a row are written anew."""
    touched = read_loads(spark, table).join(ids, "id", "left_semi").select(*PARTITIONS).distinct()
    with materialized(touched, "touched_folders") as touched:
        if touched.isEmpty():
            return
        affected = read_loads(spark, table).join(touched, PARTITIONS, "left_semi")
        with materialized(affected.join(ids, "id", "left_anti").select(*SCHEMA.names), "kept_results") as kept:
            kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(table)
            emptied = touched.join(kept.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
            for load, day in emptied.toLocalIterator():
                spark.createDataFrame([], schemas.RESULTS).write.mode("overwrite").parquet(
                    f"{table}/{LOAD}={load}/{sinks.RESULTS_PARTITION}={day}")


def ingest_with_deletions(batch: DataFrame, location: str, load: str, now: dt.datetime | None = None) -> None:
    """Stores a batch's results but for deleted posts, and removes posts that its notices name.

    All notices are kept, since one may arrive before its post or before the post is sent again.
    """
    spark, table, notices = batch.sparkSession, f"{location}/results", f"{location}/notices"
    # Records are large: one pass over them stores the notices and results, which are then read apart.
    parsed = R.process_posts(with_deleted_id(batch), now, keep=("deleted_id",), all_records=True)
    with materialized(parsed.where("deleted_id is not null or id is not null"), "parsed_batch") as parsed:
        ids = parsed.select(F.col("deleted_id").alias("id")).where("id is not null").distinct()
        ids.write.mode("overwrite").parquet(f"{notices}/{LOAD}={load}")
        known = spark.read.schema(f"id bigint, {LOAD} string").parquet(notices)
        write_load(parsed.where("id is not null").join(known.select("id"), "id", "left_anti"), table, load)
    remove_stored(spark, table, known.where(F.col(LOAD) == load).select("id"))


def start_ingest_with_deletions(raw: DataFrame, location: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                                now: dt.datetime | None = None) -> StreamingQuery:
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: ingest_with_deletions(batch, location, f"stream-{batch_id}", now))
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------ jobs


def fill_shared_results_table(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Earlier results, the archive and the live stream in one table; returns the whole table."""
    use_utc(spark)
    location = location or new_work_dir(spark, "shared_results")
    table = f"{location}/results"
    write_load(R.normalize_stored_results(tables.read_result_rows(spark, data_dir)), table, "stored")
    query = start_shared_ingest(tables.stream_post_records(spark, data_dir), table, "stream", f"{location}/_checkpoint", None)
    write_load(records.archive_results(spark, data_dir), table, "archive")
    query.awaitTermination()
    return read_loads(spark, table).select(*schemas.RESULT_COLUMNS)


def remove_deleted_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Results of a stream of several shards, without those of posts that their authors deleted."""
    use_utc(spark)
    location = location or new_work_dir(spark, "deletions")
    raw = tables.stream_post_records(spark, data_dir, name=tables.SHARDED_RECORDS)
    start_ingest_with_deletions(raw, location, f"{location}/_checkpoint", None).awaitTermination()
    return read_loads(spark, f"{location}/results").select(*schemas.RESULT_COLUMNS)
