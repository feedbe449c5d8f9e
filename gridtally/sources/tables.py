"""Readers for the three inputs, as batch tables or as streams.

``data_dir`` holds one Parquet dataset per table: ``post_records.parquet``
(the message stream), ``archive_lines.parquet`` (the raw archive, one text
line per row) and ``result_rows.parquet`` (a results table as a database
stored it, grid as JSON text).  Stored times carry no zone; they are read as
UTC ``timestamp`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from gridtally import schemas
from gridtally.config import path_exists

POST_RECORDS = "post_records"
SHARDED_RECORDS = "sharded_records"
ARCHIVE_LINES = "archive_lines"
RESULT_ROWS = "result_rows"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _as_utc_timestamps(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({n: F.col(n).cast("timestamp") for n in names})


def read_post_records(spark: SparkSession, data_dir: str, name: str = POST_RECORDS) -> DataFrame:
    """Records of a message stream; ``SHARDED_RECORDS`` names one that several shards deliver."""
    df = spark.read.parquet(table_path(data_dir, name))
    return _as_utc_timestamps(df, "arrival_ts")


def file_stream_path(spark: SparkSession, path: str) -> str:
    """Path for a file stream source: a folder as it is, a single file as a
    one-file glob (the file source lists folders or globs, not plain files)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not path_exists(spark, path) or fs.getFileStatus(hadoop_path).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_post_records(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                        name: str = POST_RECORDS) -> DataFrame:
    """A message stream as a streaming DataFrame, from its earliest record."""
    reader = spark.readStream.schema(on_disk_schema(schemas.POST_RECORDS, "arrival_ts"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = file_stream_path(spark, table_path(data_dir, name))
    return _as_utc_timestamps(reader.parquet(path), "arrival_ts")


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, ARCHIVE_LINES))


def stream_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = file_stream_path(spark, table_path(data_dir, ARCHIVE_LINES))
    return spark.readStream.schema(schemas.ARCHIVE_LINES).parquet(path)


def read_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results, grid still as JSON text."""
    df = spark.read.parquet(table_path(data_dir, RESULT_ROWS))
    return _as_utc_timestamps(df, "created_at", "processed_at")


def on_disk_schema(schema: StructType, *names: str) -> StructType:
    """The schema as stored on disk, where times carry no zone."""
    return StructType(
        [StructField(f.name, TimestampNTZType(), f.nullable) if f.name in names else f for f in schema.fields]
    )
