"""Hourly summaries advanced one step at a time from kept state.

Each step covers the hours ``T0..T1`` (one hour by default) and reads only
the rows those hours can see for the first time (created in
``[T0 - 1 hour, T1]``) plus the state the previous steps left:

* the day's grids seen so far in the day totals (one row per day and grid);
* the last stats_hourly row, whose day totals carry on within the same day.

It writes, in one Parquet append partitioned by totals day, the new stats
rows and the grids first seen in this step.  A stopped run resumes after
the last hour whose stats were written; a step that failed half way is
rewritten, because every row carries the step it belongs to and readers
keep only the latest attempt of each step.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.config import new_work_dir, path_exists, use_utc
from gridtally.functions import columns as C
from gridtally.operators import hours as H
from gridtally.operators import results as R
from gridtally.plans.summary_tables import window_bounds
from gridtally.sources import tables

STATE_SCHEMA = (
    "kind string, step timestamp, attempt string, hour_end timestamp, grid array<array<int>>, "
    "results_last_hour bigint, unique_results_last_hour bigint, results_total_count bigint, "
    "unique_results_total_count bigint, day date"
)


class HourlyState:
    """The kept state of one incremental run, under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.path = location.rstrip("/") + "/state"

    def read(self, kind: str, days: list[dt.date] | None = None) -> DataFrame:
        """Kept rows of one kind, optionally of some days only (the folders of
        other days are not read), keeping the last attempt of each step."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        df = self.spark.read.schema(STATE_SCHEMA).parquet(self.path)
        if days is not None:
            df = df.where(F.col("day").isin(days))
        df = df.where(F.col("kind") == kind)
        latest = df.groupBy("step").agg(F.max("attempt").alias("attempt"))
        return df.join(latest, ["step", "attempt"], "left_semi")

    def last_stats(self, days: list[dt.date] | None = None) -> dict | None:
        """The latest kept stats row (of some days only, when given)."""
        row = self.read("stats", days).orderBy(F.desc("hour_end")).limit(1).collect()
        return row[0].asDict() if row else None

    def stats(self) -> DataFrame:
        rows = self.read("stats")
        return rows.select(
            C.hour_window_label("hour_end").alias("hour_window"),
            *[c for c in schemas.STATS_COLUMNS if c != "hour_window"],
        )

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("day").parquet(self.path)


def advance(spark: SparkSession, results: DataFrame, state: HourlyState, first: dt.datetime,
            last: dt.datetime, previous: dict | None) -> dict | None:
    """One step: the stats of hours ``first``..``last`` from their rows, the kept
    grids of their days and ``previous``, the last stats row kept before them.
    Returns the step's last stats row, read back from the kept state."""
    first, last = H.as_hour(first), H.as_hour(last)
    rows = results.where(
        (F.col("created_at") >= H.ts_lit(first - dt.timedelta(hours=1))) & (F.col("created_at") <= H.ts_lit(last))
    ).select(
        C.hour_end("created_at").alias("hour_end"),
        C.day_total_bucket("created_at").alias("bucket"),
        "attempts",
    )
    lo, hi = H.ts_lit(first), H.ts_lit(last)
    window = rows.where((F.col("hour_end") >= lo) & (F.col("hour_end") <= hi)).groupBy("hour_end").agg(
        F.count(F.lit(1)).alias("results_last_hour"), F.count_distinct("attempts").alias("unique_results_last_hour")
    )
    entering = rows.where((F.col("bucket") >= lo) & (F.col("bucket") <= hi)).withColumn(
        "day", C.totals_day("bucket")
    )
    new_rows = entering.groupBy(F.col("bucket").alias("hour_end")).agg(F.count(F.lit(1)).alias("new_rows"))
    days = sorted({(first - dt.timedelta(seconds=1)).date(), (last - dt.timedelta(seconds=1)).date()})
    seen = state.read("grid", days).select(
        "day", F.col("grid").alias("attempts")
    )
    firsts = (
        entering.where(F.col("attempts").isNotNull())
        .groupBy("day", "attempts")
        .agg(F.min("bucket").alias("hour_end"))
        .join(seen, ["day", "attempts"], "left_anti")
    )
    new_grids = firsts.groupBy("hour_end").agg(F.count(F.lit(1)).alias("new_grids"))

    carried_day = C.totals_day(H.ts_lit(previous["hour_end"])) if previous else F.lit(None).cast("date")
    base_rows = previous["results_total_count"] if previous else 0
    base_grids = previous["unique_results_total_count"] if previous else 0
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi, C.one_hour())).alias("hour_end"))
    day_order = Window.partitionBy(C.totals_day("hour_end")).orderBy("hour_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = F.coalesce(C.totals_day("hour_end") == carried_day, F.lit(False))
    stats = (
        spine.join(window, "hour_end", "left")
        .join(new_rows, "hour_end", "left")
        .join(new_grids, "hour_end", "left")
        .select(
            "hour_end",
            F.coalesce("results_last_hour", F.lit(0)).cast("bigint").alias("results_last_hour"),
            F.coalesce("unique_results_last_hour", F.lit(0)).cast("bigint").alias("unique_results_last_hour"),
            (F.when(carried, F.lit(base_rows)).otherwise(F.lit(0))
             + F.sum(F.coalesce("new_rows", F.lit(0))).over(day_order)).cast("bigint").alias("results_total_count"),
            (F.when(carried, F.lit(base_grids)).otherwise(F.lit(0))
             + F.sum(F.coalesce("new_grids", F.lit(0))).over(day_order)).cast("bigint").alias("unique_results_total_count"),
        )
    )
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    tag = [F.lit(H.as_hour(first)).cast("timestamp").alias("step"), F.lit(attempt).alias("attempt")]
    stats_rows = stats.select(
        F.lit("stats").alias("kind"), *tag, "hour_end", F.lit(None).cast(schemas.GRID).alias("grid"),
        "results_last_hour", "unique_results_last_hour", "results_total_count", "unique_results_total_count",
        C.totals_day("hour_end").alias("day"),
    )
    grid_rows = firsts.select(
        F.lit("grid").alias("kind"), *tag, "hour_end", F.col("attempts").alias("grid"),
        *[F.lit(None).cast("bigint").alias(c) for c in schemas.STATS_COLUMNS[1:]], "day",
    )
    state.append(stats_rows.unionByName(grid_rows))
    return state.last_stats([(last - dt.timedelta(seconds=1)).date()])


def refresh_incrementally(spark: SparkSession, results: DataFrame, location: str,
                          end: dt.datetime | None = None, start: dt.datetime | None = None,
                          hours_per_step: int = 1) -> DataFrame:
    """Advances the state step by step up to ``end`` (default: the last window
    holding a row), starting after the last finished hour or at ``start``
    (default: the first window holding a row); returns all stats rows kept."""
    use_utc(spark)
    state = HourlyState(spark, location)
    lo, hi = window_bounds(results)
    end = end or hi
    previous = state.last_stats()
    hour = previous["hour_end"] + dt.timedelta(hours=1) if previous else (start or lo)
    while hour is not None and end is not None and hour <= end:
        step_end = min(end, hour + dt.timedelta(hours=hours_per_step - 1))
        previous = advance(spark, results, state, hour, step_end, previous)
        hour = step_end + dt.timedelta(hours=1)
    return state.stats()


def incremental_hourly_refresh(spark: SparkSession, data_dir: str, location: str | None = None,
                               hours_per_step: int = 24) -> DataFrame:
    """stats_hourly of the stored results, built step by step from kept state.

    Each step here covers a day's worth of hours: with one-hour steps the
    result is the same, but each step costs a few small Spark jobs, which
    over a whole table of hours is mostly scheduling time.
    """
    use_utc(spark)
    location = location or new_work_dir(spark, "incremental")
    results = R.typed_results(tables.read_result_rows(spark, data_dir))
    return refresh_incrementally(spark, results, location, hours_per_step=hours_per_step)
