"""Dashboard views, served from the stored hourly summary tables.

``location`` names the folder that holds the tables.  Without one, the tables
are first filled for the chosen day from ``{data_dir}/result_rows.parquet``.
Every view reads only the folder of its day.  A chosen day defaults to the
first day with statistics and a chosen hour to that day's first hour, as a
dashboard opens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.config import new_work_dir, use_utc
from gridtally.functions import columns as C
from gridtally.operators import reports as Q
from gridtally.plans.stored import stored_results
from gridtally.plans.summary_tables import DISTRIBUTION, STATS, TOP, backfill, window_bounds
from gridtally.sources import sinks

#: The day shown where there are no statistics at all.
NO_DAY = dt.date(1970, 1, 1)


class DayTables:
    """The summary tables of one day; ``day`` and its first ``hour`` are set even if there are no rows."""

    def __init__(self, spark: SparkSession, data_dir: str, day: dt.date | None, location: str | None) -> None:
        use_utc(spark)
        self.spark, self.location = spark, location or fill_day(spark, data_dir, day)
        if day is None:
            # The date is the folder's name, so this opens no column of the table.
            day = sinks.read_table(spark, self.location, STATS).agg(F.min(sinks.SUMMARY_PARTITION)).first()[0]
        self.day = day or NO_DAY
        self.first_hour: dt.datetime | None = self.read(STATS).agg(F.min("hour_window")).first()[0]
        self.hour = self.first_hour or dt.datetime.combine(self.day, dt.time())

    def read(self, name: str) -> DataFrame:
        table = sinks.read_table(self.spark, self.location, name)
        return table.where(F.col(sinks.SUMMARY_PARTITION) == F.lit(self.day)).drop(sinks.SUMMARY_PARTITION)


def fill_day(spark: SparkSession, data_dir: str, day: dt.date | None) -> str:
    """Fills new summary tables for one day (default: the first with results) and returns their location."""
    results, location = stored_results(spark, data_dir), new_work_dir(spark, "day_summaries")
    sinks.create_tables(spark, location)
    first, last = window_bounds(results)
    if first is not None:
        midnight = dt.datetime.combine(day or (first - dt.timedelta(seconds=1)).date(), dt.time())
        start, end = max(first, midnight + dt.timedelta(hours=1)), min(last, midnight + dt.timedelta(days=1))
        if start <= end:
            backfill(spark, results, location, start, end)
    return location


def _of_hour(spark: SparkSession, data_dir: str, hour: dt.datetime | None, location: str | None) -> tuple[DayTables, dt.datetime]:
    tables = DayTables(spark, data_dir, hour.date() if hour else None, location)
    return tables, hour or tables.hour


def stats_date_range(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The first and last day with statistics, from the stored table or else from creation times alone."""
    if location:
        return Q.stats_date_range(sinks.read_table(spark, location, STATS))
    hours = stored_results(spark, data_dir).select(C.hour_window_label(C.hour_end("created_at")).alias("hour_window"))
    return Q.stats_date_range(hours)


def stats_for_day(spark: SparkSession, data_dir: str, day: dt.date | None = None, location: str | None = None) -> DataFrame:
    tables = DayTables(spark, data_dir, day, location)
    return Q.stats_for_day(tables.read(STATS), tables.day)


def hour_metrics(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None, location: str | None = None) -> DataFrame:
    tables, hour = _of_hour(spark, data_dir, hour, location)
    return Q.hour_metrics(tables.read(STATS), hour)


def daily_totals(spark: SparkSession, data_dir: str, day: dt.date | None = None, location: str | None = None) -> DataFrame:
    tables = DayTables(spark, data_dir, day, location)
    return Q.daily_totals(tables.read(STATS), tables.day)


def top_grids_for_hour(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None, location: str | None = None) -> DataFrame:
    tables, hour = _of_hour(spark, data_dir, hour, location)
    return Q.top_grids_for_hour(tables.read(TOP), hour)


def distribution_for_day(spark: SparkSession, data_dir: str, day: dt.date | None = None, location: str | None = None) -> DataFrame:
    tables = DayTables(spark, data_dir, day, location)
    return Q.distribution_for_day(tables.read(DISTRIBUTION), tables.day)


def distribution_for_hour(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None, location: str | None = None) -> DataFrame:
    tables, hour = _of_hour(spark, data_dir, hour, location)
    return Q.distribution_for_hour(tables.read(DISTRIBUTION), hour)


def dashboard_day_report(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                         hour: dt.datetime | None = None, location: str | None = None) -> DataFrame:
    """Everything one dashboard view shows for a day and an hour, as rows of
    (section, label, value, unique_value, rendered):

    - ``counters``: the hour's four counters;
    - ``totals``: the day's running totals per hour, label 'HH:mm:ss';
    - ``top_grids``: the hour's most common grids, label the rank, rendered as emoji;
    - ``scores``: the hour's score histogram.
    """
    shown = DayTables(spark, data_dir, day, location)
    if hour is None and shown.first_hour is None:
        return spark.createDataFrame(
            [], "section string, label string, value bigint, unique_value bigint, rendered string"
        )
    hour = hour or shown.hour
    of_hour = shown if hour.date() == shown.day else DayTables(spark, data_dir, hour.date(), location)
    metrics = Q.hour_metrics(of_hour.read(STATS), hour)
    counters = metrics.select(
        F.lit("counters").alias("section"),
        F.inline(F.array(
            F.struct(F.lit("results_last_hour").alias("label"), F.col("results_last_hour").alias("value")),
            F.struct(F.lit("unique_results_last_hour").alias("label"), F.col("unique_results_last_hour").alias("value")),
            F.struct(F.lit("results_total_count").alias("label"), F.col("results_total_count").alias("value")),
            F.struct(F.lit("unique_results_total_count").alias("label"), F.col("unique_results_total_count").alias("value")),
        )),
    )
    totals = Q.daily_totals(shown.read(STATS), shown.day).select(
        F.lit("totals").alias("section"), F.col("hour").alias("label"),
        F.col("results_total_count").alias("value"), F.col("unique_results_total_count").alias("unique_value"),
    )
    top = Q.top_grids_for_hour(of_hour.read(TOP), hour).select(
        F.lit("top_grids").alias("section"), F.col("rank").cast("string").alias("label"),
        F.col("total_count").alias("value"), C.render_grid("result").alias("rendered"),
    )
    scores = Q.distribution_for_hour(of_hour.read(DISTRIBUTION), hour).select(
        F.lit("scores").alias("section"), F.col("score").alias("label"), F.col("score_total_count").alias("value"),
    )
    return counters.unionByName(totals, allowMissingColumns=True).unionByName(
        top, allowMissingColumns=True
    ).unionByName(scores, allowMissingColumns=True).select("section", "label", "value", "unique_value", "rendered")
