"""Reporting queries over the three summary tables, as served by a dashboard.

Each takes a summary DataFrame (read from the stored tables, or computed on
the fly) and returns a small DataFrame; nothing is collected here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.functions import columns as C
from gridtally.operators import hours as H


def _on_day(df: DataFrame, day: dt.date) -> DataFrame:
    # A range on hour_window rather than to_date(hour_window) = day, so that
    # it reaches a Parquet scan of a stored summary table.
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    w = F.col("hour_window")
    return df.where((w >= H.ts_lit(start)) & (w < H.ts_lit(end)))


def _at(df: DataFrame, hour: dt.datetime) -> DataFrame:
    return df.where(F.col("hour_window") == H.ts_lit(hour))


def stats_date_range(stats: DataFrame) -> DataFrame:
    """First and last UTC dates with hourly statistics; one row of nulls when empty."""
    return stats.agg(
        F.min(F.to_date("hour_window")).alias("min_date"),
        F.max(F.to_date("hour_window")).alias("max_date"),
    )


def stats_for_day(stats: DataFrame, day: dt.date) -> DataFrame:
    """One day's hourly statistics in time order (23:59:59 closes the day)."""
    return _on_day(stats, day).select(*schemas.STATS_COLUMNS).orderBy("hour_window")


def hour_metrics(stats: DataFrame, hour: dt.datetime) -> DataFrame:
    """The four counters of one hour, matched on hour_window exactly."""
    return _at(stats, hour).select(*schemas.STATS_COLUMNS)


def daily_totals(stats: DataFrame, day: dt.date) -> DataFrame:
    """A day's running totals per hour, the hour as 'HH:mm:ss' clock text, for charting."""
    return (
        _on_day(stats, day)
        .orderBy("hour_window")
        .select(
            F.date_format("hour_window", "HH:mm:ss").alias("hour"),
            "results_total_count",
            "unique_results_total_count",
        )
    )


def top_grids_for_hour(top: DataFrame, hour: dt.datetime) -> DataFrame:
    """The stored most common grids of one hour, in rank order."""
    return _at(top, hour).select("rank", "result", "total_count").orderBy("rank")


def distribution_for_day(dist: DataFrame, day: dt.date) -> DataFrame:
    """A day's score distribution rows, still per hour and score."""
    return _on_day(dist, day).select("hour_window", "score", "score_total_count")


def distribution_for_hour(dist: DataFrame, hour: dt.datetime) -> DataFrame:
    """The score histogram of one hour, ordered by score ('1'..'6', then 'X')."""
    return _at(dist, hour).select("score", "score_total_count").orderBy("score")


def hour_pages(stats: DataFrame, top: DataFrame, dist: DataFrame) -> DataFrame:
    """The complete dashboard page of every hour in ``stats``, one row each.

    Besides the hour's counters: ``top_results`` (grids as emoji text, in rank order), ``scores``
    (the histogram) and ``day_totals`` (the running totals of all hours of its day).  Lists hold a
    few grids, seven scores and 24 hours at most; they are empty, never null, where nothing occurred.
    """
    def listed(rows: DataFrame, key: str, name: str, order: str, *fields) -> DataFrame:
        items = rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("_order"), *fields))).alias("items"))
        names = [n for n in items.schema["items"].dataType.elementType.names if n != "_order"]
        return items.select(key, F.transform("items", lambda x: F.struct(*[x[n].alias(n) for n in names])).alias(name))

    grids = listed(top, "hour_window", "top_results", "rank", C.render_grid("result").alias("result"), "total_count")
    scores = listed(dist, "hour_window", "scores", "score", "score", "score_total_count")
    days = stats.withColumn("day", F.to_date("hour_window"))
    totals = listed(days, "day", "day_totals", "hour_window", F.date_format("hour_window", "HH:mm:ss").alias("hour"),
                    "results_total_count", "unique_results_total_count")
    pages = days.join(grids, "hour_window", "left").join(scores, "hour_window", "left").join(totals, "day")
    return pages.select(
        *schemas.STATS_COLUMNS, F.coalesce("top_results", F.array()).alias("top_results"),
        F.coalesce("scores", F.array()).alias("scores"), "day_totals")
