"""Sinks: the results table, the three hourly summary tables and a JDBC database.

Tables are Parquet datasets at a location.  The results table is partitioned
by ``created_date`` so that time filters prune whole days; the summary tables
by ``window_date`` (the date of ``hour_window``).  Summary writes replace the
hours they cover and leave every other hour alone, which makes refreshes and
backfills safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gridtally import schemas
from gridtally.config import list_partition_values, materialize, materialized, path_exists
from gridtally.operators.results import one_row_per_id, upsert_results
from gridtally.functions import columns as C

RESULTS_TABLE = "results"
RESULTS_PARTITION = "created_date"
SUMMARY_PARTITION = "window_date"


def _with_partition(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, DateType())])


TABLES = {
    RESULTS_TABLE: (_with_partition(schemas.RESULTS, RESULTS_PARTITION), RESULTS_PARTITION),
    **{
        name: (_with_partition(schema, SUMMARY_PARTITION), SUMMARY_PARTITION)
        for name, schema in schemas.SUMMARY_TABLES.items()
    },
}


def table_location(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def create_tables(spark: SparkSession, location: str) -> None:
    """Creates the results table and the three summary tables if absent."""
    for name, (schema, partition) in TABLES.items():
        empty = spark.createDataFrame([], schema)
        empty.write.mode("ignore").partitionBy(partition).parquet(table_location(location, name))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scans a table written by these sinks (partition column included)."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_location(location, name))


def with_created_date(results: DataFrame) -> DataFrame:
    return results.withColumn(RESULTS_PARTITION, F.to_date("created_at"))


def append_results(results: DataFrame, location: str) -> None:
    """Appends results rows, partitioned by creation date.

    Raises ValueError for a table that a file-sink stream writes: readers of
    such a table see only the files in the stream's log, so the rows would be lost.
    """
    path = table_location(location, RESULTS_TABLE)
    if path_exists(results.sparkSession, f"{path}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream; append to a table of its own, or ingest once per post id")
    rows = with_created_date(results.select(*schemas.RESULT_COLUMNS))
    rows.write.mode("append").partitionBy(RESULTS_PARTITION).parquet(path)


def merge_results(spark: SparkSession, store: str, new: DataFrame) -> None:
    """Merges results rows into a results table at ``store`` so each post id is stored once.

    A new row replaces what is stored of its post, under whatever creation day.
    Only the days that hold a new row or one to be replaced are rewritten
    (dynamic partition overwrite).  Rows merged before are listed beside the
    store and skipped, so merging the same input again changes nothing.
    """
    content = F.xxhash64(*[c for c in schemas.RESULT_COLUMNS if c != "processed_at"]).alias("content")
    log = f"{store}_merged"
    merged_before = spark.read.schema("id long, content long").parquet(log) if path_exists(spark, log) else (
        spark.createDataFrame([], "id long, content long"))
    rows = with_created_date(one_row_per_id(new.select(*schemas.RESULT_COLUMNS))).withColumn("content", content)
    with materialized(rows.join(merged_before, ["id", "content"], "left_anti"), "merge_new") as new:
        current = spark.read.schema(TABLES[RESULTS_TABLE][0]).parquet(store)
        replaced = current.join(new.select("id"), "id", "left_semi").select(RESULTS_PARTITION)
        days = [r[0] for r in new.select(RESULTS_PARTITION).unionByName(replaced).distinct().collect()]
        if not days:
            return
        current = current.where(F.col(RESULTS_PARTITION).isin(days))
        with materialized(with_created_date(upsert_results(current, new)), "merge_result") as merged:
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(RESULTS_PARTITION).parquet(store))
            # A day whose rows all moved to another day gets no new files; its old ones are replaced by none.
            kept = {r[0] for r in merged.select(RESULTS_PARTITION).distinct().collect()}
            for day in set(days) - kept:
                spark.createDataFrame([], schemas.RESULTS).write.mode("overwrite").parquet(f"{store}/{RESULTS_PARTITION}={day}")
        new.select("id", "content").write.mode("append").parquet(log)


def write_summary(spark: SparkSession, rows: DataFrame, location: str, name: str, covered: DataFrame) -> None:
    """Replaces the hours in ``covered`` (a frame of ``hour_window``) with ``rows``.

    Rows of other hours on the same days are kept.  The merged days are
    written once to the shared checkpoint folder before being written back,
    since they are read from the table being replaced.  Days left with no
    rows at all are overwritten with an empty file, so hours that became
    empty are cleared too.
    """
    schema, partition = TABLES[name]
    columns = [f.name for f in schema.fields if f.name != partition]
    path = table_location(location, name)
    covered = covered.select("hour_window").distinct()
    days = sorted(
        r[0] for r in covered.select(F.to_date("hour_window")).distinct().collect()
    )
    if not days:
        return
    stored_days = list_partition_values(spark, path, partition)
    existing_days = [d for d in days if d.isoformat() in stored_days]
    new_rows = rows.select(*columns).withColumn(partition, F.to_date("hour_window"))
    if not existing_days:
        # None of the covered days is stored yet: nothing to merge or clear.
        new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
        return
    existing = read_table(spark, location, name).where(F.col(partition).isin(existing_days))
    kept = existing.join(covered, "hour_window", "left_anti").select(*columns)
    merged = kept.unionByName(rows.select(*columns)).withColumn(partition, F.to_date("hour_window"))
    merged = materialize(merged, f"{name}_merge")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    filled = {r[0] for r in merged.select(partition).distinct().collect()}
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != partition]))
    for day in existing_days:
        if day not in filled:
            empty.write.mode("overwrite").parquet(f"{path}/{partition}={day.isoformat()}")


def to_stored_form(results: DataFrame) -> DataFrame:
    """Results as a relational table stores them: times as 'yyyy-MM-dd HH:mm:ss'
    text and the grid as JSON object text keyed '1', '2', ..."""
    return results.select(
        "id",
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
        F.date_format("processed_at", "yyyy-MM-dd HH:mm:ss").alias("processed_at"),
        "user_id",
        "wordle_id",
        "attempts_count",
        "message",
        C.grid_to_json("attempts").alias("attempts"),
    )


def append_jdbc(results: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Appends results to a database table by column name.

    Text times and JSON grids are sent as strings; with PostgreSQL, the
    ``stringtype=unspecified`` property lets the server coerce them to
    ``timestamp`` and ``jsonb``.  Each call is one transaction per partition,
    so a retried batch may add its rows again (at-least-once).
    """
    to_stored_form(results).write.jdbc(url=url, table=table, mode="append", properties=properties)
