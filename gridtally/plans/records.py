"""Batch jobs over the raw message stream (``post_records``) and the raw
archive (``archive_lines``).

Each reads ``{data_dir}/<table>.parquet`` and returns a DataFrame.  Jobs
whose purpose includes writing a table write it under a fresh folder of the
session's checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.config import materialize, materialized, new_work_dir, path_exists, use_utc
from gridtally.functions import columns as C
from gridtally.operators import extract as X
from gridtally.operators import posts as P
from gridtally.operators import quality as Q
from gridtally.operators import results as R
from gridtally.operators.recover import recover_results
from gridtally.operators import summaries as S
from gridtally.operators.rows import keep_rows
from gridtally.plans import summary_tables as T
from gridtally.sources import records as REC
from gridtally.sources import sinks, tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_post_records(spark, data_dir)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.decode_posts(_records(spark, data_dir))


# ------------------------------------------------------------------ decoding and parsing


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir)


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    return posts.select("id", F.col("created_at").alias("created_at_text"), C.parse_provider_date("created_at").alias("created_at"))


def daily_puzzle_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = P.parse_created_at(_posts(spark, data_dir))
    return P.with_daily_puzzle(posts).select("id", "created_at", "puzzle", "keyword")


def filter_language(spark: SparkSession, data_dir: str, languages: Sequence[str] = ("en",)) -> DataFrame:
    posts = P.decode_capture_fields(_records(spark, data_dir))
    return P.filter_language(posts, languages).select("id", "lang", "message")


def filter_daily_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = P.parse_created_at(_posts(spark, data_dir))
    return P.filter_daily_keyword(posts).select("id", "created_at", "puzzle", "message")


def capture_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts carrying their day's keyword, re-encoded as stream records."""
    raw = _records(spark, data_dir).withColumn("_json", F.col("data").cast("string"))
    posts = P.decode_capture_fields(raw, keep=("_json",))
    posts = P.parse_created_at(posts)
    kept = P.filter_daily_keyword(P.filter_language(posts, ("en",)))
    return REC.encode_records(kept, "_json").select("id", "data", "partition_key")


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_headers(_posts(spark, data_dir))


def extract_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_grids(_posts(spark, data_dir))


def check_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.check_layout(_posts(spark, data_dir))


def encode_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.encode_grids(_posts(spark, data_dir))


def extract_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_results(_posts(spark, data_dir))


def dedupe_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dedupe_post_records(_records(spark, data_dir))


# ------------------------------------------------------------------ parse quality


def unparsed_posts_by_reason(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every record without a result, tagged with the first failed step, written
    to its own quarantine table and returned from there."""
    quarantined = R.unparsed_with_reason(_records(spark, data_dir)).select(
        "shard_id", "sequence_number", "reason", "message"
    )
    path = f"{location or new_work_dir(spark, 'quarantine')}/unparsed_records"
    quarantined.write.mode("append").partitionBy("reason").parquet(path)
    return spark.read.schema(quarantined.schema).parquet(path).select("shard_id", "sequence_number", "reason", "message")


def parse_failures_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    failed = R.unparsed_with_reason(_records(spark, data_dir))
    return failed.groupBy(C.hour_end("created_at").alias("hour_end"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def parse_losses_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and failed step, records without a result by the text variant that lost them."""
    return Q.parse_losses_by_variant(_records(spark, data_dir))


def parse_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, records with a parsable date, and how many of them gave a result."""
    posts = keep_rows(P.parse_created_at(_posts(spark, data_dir)), lambda r: r["created_at"].isNotNull())
    parsed = X.with_results(posts).withColumn(
        "ok",
        F.col("results").isNotNull() & F.col("id").isNotNull() & F.col("user_id").isNotNull(),
    )
    per = parsed.groupBy(C.hour_end("created_at").alias("hour_end")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("ok").alias("parsed")
    )
    return per.select(
        C.hour_window_label("hour_end").alias("hour_window"),
        "records",
        "parsed",
        (F.col("parsed") / F.col("records")).alias("rate"),
    )


def late_arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window end T: records, those arriving after T + 1 hour, and the largest lag."""
    posts = P.parse_created_at(P.decode_posts(_records(spark, data_dir), keep=("arrival_ts",)))
    posts = keep_rows(posts, lambda r: r["created_at"].isNotNull()).withColumn("hour_end", C.hour_end("created_at"))
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("created_at")
    per = posts.groupBy("hour_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("arrival_ts") > F.col("hour_end") + C.one_hour()).alias("late"),
        F.max(lag_us).alias("max_lag_us"),
    )
    return per.select(
        "hour_end", "records", "late", F.floor(F.col("max_lag_us") / 1_000_000).cast("bigint").alias("max_lag_s")
    )


# ------------------------------------------------------------------ results from records


def results_from_records(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Results rows of every record with a result, as the stream ingest stores them."""
    return R.process_posts(_records(spark, data_dir), now)


def results_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """stats_hourly computed straight from the records' results, without writing tables."""
    return S.hourly_stats(results_from_records(spark, data_dir))


def require_fields(spark: SparkSession, data_dir: str, on_invalid: str = "drop", location: str | None = None) -> DataFrame:
    """Validates results rows built from the records: passing rows go to the results
    table, failing rows to a quarantine table, which is returned."""
    posts = P.parse_created_at(_posts(spark, data_dir))
    posts = P.with_processed_at(posts)
    rows = keep_rows(X.with_results(posts), lambda r: r["results"].isNotNull()).select(
        "id", "created_at", "processed_at", "user_id",
        "results.wordle_id", "results.attempts_count", "message", "results.attempts",
    )
    location = location or new_work_dir(spark, "require_fields")
    sinks.create_tables(spark, location)
    path = f"{location}/quarantine"
    # Both tables come from one parse of the records.
    with materialized(rows, "parsed_rows") as parsed:
        passing, quarantined = R.require_fields(parsed, on_invalid)
        sinks.append_results(passing, location)
        quarantined.write.mode("append").parquet(path)
    return spark.read.schema(quarantined.schema).parquet(path)


def recover_lost_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Results that only the lenient reader finds, appended to the results table; returns those rows."""
    location = location or new_work_dir(spark, "recovered")
    rows = materialize(recover_results(_records(spark, data_dir)), "recovered_rows")
    sinks.create_tables(spark, location)
    sinks.append_results(rows, location)
    return rows.drop("processed_at")


def posts_to_hourly_stats(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Raw records to the results table and the three summary tables in one batch job;
    returns the stats_hourly rows."""
    location = location or new_work_dir(spark, "posts_to_hourly_stats")
    sinks.create_tables(spark, location)
    sinks.append_results(results_from_records(spark, data_dir), location)
    results = sinks.read_table(spark, location, sinks.RESULTS_TABLE)
    return T.backfill(spark, results, location)


def upsert_results_store(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merges the records' results into a results store, one row per post id.

    The store starts as the stored results (typed grids, first store of each
    id) when it does not exist yet; the merge then replaces only the creation
    days the new rows touch.
    """
    use_utc(spark)
    location = location or new_work_dir(spark, "upsert")
    store = f"{location}/results_store"
    if not path_exists(spark, store):
        stored = R.dedupe_stored_results(tables.read_result_rows(spark, data_dir))
        sinks.with_created_date(R.typed_results(stored)).write.partitionBy(sinks.RESULTS_PARTITION).parquet(store)
    sinks.merge_results(spark, store, results_from_records(spark, data_dir))
    return spark.read.schema(sinks.TABLES[sinks.RESULTS_TABLE][0]).parquet(store).select(*schemas.RESULT_COLUMNS)


# ------------------------------------------------------------------ the raw archive


def _archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lines = tables.read_archive_lines(spark, data_dir)
    return REC.decode_payload(lines.select("value", "object_key", "line_number"))


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_archive_posts(_archive_posts(spark, data_dir))


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts (one JSON object with an id per line) as stream records."""
    posts = _archive_posts(spark, data_dir).where(F.col("post.id").isNotNull())
    return REC.encode_records(posts, "value").select("object_key", "line_number", "data", "partition_key")


def archive_results(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                    observation: Observation | None = None) -> DataFrame:
    """Results rows rebuilt from the archive's lines, as the stream ingest stores them."""
    use_utc(spark)
    lines = tables.read_archive_lines(spark, data_dir).select("value")
    return R.process_posts(lines, now, observation=observation)


def replay_archive_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Rebuilds the results table from the archive in one batch job.

    Writes the rows partitioned by creation date, records how many lines were
    not posts in ``replay_counts``, and returns the rows read back.
    """
    location = location or new_work_dir(spark, "replay_archive")
    sinks.create_tables(spark, location)
    seen = Observation("archive_lines")
    sinks.append_results(archive_results(spark, data_dir, observation=seen), location)
    counts = seen.get
    spark.createDataFrame([(counts["records"], counts["not_posts"])], "lines bigint, not_posts bigint").write.mode(
        "overwrite"
    ).parquet(f"{location}/replay_counts")
    return sinks.read_table(spark, location, sinks.RESULTS_TABLE).select(*schemas.RESULT_COLUMNS)


def archive_backfill_summaries(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Replays the archive into the results table, then backfills the three summaries."""
    location = location or new_work_dir(spark, "archive_backfill")
    replay_archive_results(spark, data_dir, location)
    results = sinks.read_table(spark, location, sinks.RESULTS_TABLE)
    return T.backfill(spark, results, location)
