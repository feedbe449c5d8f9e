"""Schemas of the inputs, the results table and the three hourly summary tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

GRID = ArrayType(ArrayType(IntegerType()))

# Fields read from a post's JSON object; everything else in it is ignored.
POST_FIELDS = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField(
            "user",
            StructType([StructField("id_str", StringType()), StructField("screen_name", StringType())]),
        ),
        StructField("text", StringType()),
        StructField("lang", StringType()),
    ]
)

# One delivered record of the message stream.
POST_RECORDS = StructType(
    [
        StructField("data", BinaryType()),
        StructField("stream_name", StringType()),
        StructField("partition_key", StringType()),
        StructField("sequence_number", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("shard_id", StringType()),
    ]
)

# One text line of an archived object.
ARCHIVE_LINES = StructType(
    [
        StructField("value", StringType()),
        StructField("object_key", StringType()),
        StructField("line_number", IntegerType()),
    ]
)

RESULT_COLUMNS = [
    "id",
    "created_at",
    "processed_at",
    "user_id",
    "wordle_id",
    "attempts_count",
    "message",
    "attempts",
]

# Results table: one row per parsed post.  All columns but attempts are required.
RESULTS = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", TimestampType()),
        StructField("processed_at", TimestampType()),
        StructField("user_id", StringType()),
        StructField("wordle_id", StringType()),
        StructField("attempts_count", IntegerType()),
        StructField("message", StringType()),
        StructField("attempts", GRID),
    ]
)
REQUIRED_RESULT_COLUMNS = RESULT_COLUMNS[:-1]

STATS_COLUMNS = [
    "hour_window",
    "results_last_hour",
    "unique_results_last_hour",
    "results_total_count",
    "unique_results_total_count",
]

STATS_HOURLY = StructType(
    [
        StructField("hour_window", TimestampType()),
        StructField("results_last_hour", LongType()),
        StructField("unique_results_last_hour", LongType()),
        StructField("results_total_count", LongType()),
        StructField("unique_results_total_count", LongType()),
    ]
)

MOST_COMMON_RESULTS = StructType(
    [
        StructField("hour_window", TimestampType()),
        StructField("rank", IntegerType()),
        StructField("result", GRID),
        StructField("total_count", LongType()),
    ]
)

RESULTS_DISTRIBUTION = StructType(
    [
        StructField("hour_window", TimestampType()),
        StructField("score", StringType()),
        StructField("score_total_count", LongType()),
    ]
)

SUMMARY_TABLES = {
    "stats_hourly": STATS_HOURLY,
    "stats_hourly_most_common_results": MOST_COMMON_RESULTS,
    "stats_hourly_results_distribution": RESULTS_DISTRIBUTION,
}
