"""Filling the three hourly summary tables: one hour, a range of hours, or the
hours that late rows changed.

``stats_hourly`` gets a row for every hour covered, empty hours included;
``stats_hourly_most_common_results`` (top five grids) and
``stats_hourly_results_distribution`` (rows per score) get rows only for
what occurs.  Every write replaces the covered hours and nothing else, so a
rerun changes nothing and an hour that became empty is cleared.

All hours of a range are computed in one plan.  Only the rows the covered
hours can see are scanned: from 00:00 of the day of ``start - 1 second``
(so that day totals are whole) to ``end``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.config import materialize, new_work_dir, use_utc
from gridtally.functions import columns as C
from gridtally.operators import hours as H
from gridtally.operators import reports
from gridtally.operators import results as R
from gridtally.operators import summaries as S
from gridtally.sources import sinks, tables

STATS = "stats_hourly"
TOP = "stats_hourly_most_common_results"
DISTRIBUTION = "stats_hourly_results_distribution"


def window_bounds(results: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """First and last window end holding a row."""
    row = results.agg(F.min(C.hour_end("created_at")), F.max(C.hour_end("created_at"))).first()
    return row[0], row[1]


def visible_rows(results: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows that the windows and day totals of hours ``start``..``end`` can see."""
    first_day = (start - dt.timedelta(seconds=1)).date()
    lo = dt.datetime.combine(first_day, dt.time())
    return results.where((F.col("created_at") >= H.ts_lit(lo)) & (F.col("created_at") <= H.ts_lit(end)))


def summaries_for_range(results: DataFrame, start: dt.datetime, end: dt.datetime, k: int = 5):
    """The three summaries of hours ``start``..``end``, from rows with typed grids.

    The visible rows are scanned and reduced once; the three tables are
    derived from that small checkpointed count table.
    """
    counts = S.materialized_counts(visible_rows(results, start, end))
    stats = S.hourly_stats_from_counts(counts, start, end)
    in_range = counts.where(F.col("hour_end") >= H.ts_lit(start))
    top = S.top_grids_from_counts(in_range, k)
    dist = S.score_distribution_from_counts(in_range)
    return stats, top, dist


def write_summaries(spark: SparkSession, location: str, stats: DataFrame, top: DataFrame, dist: DataFrame,
                    covered: DataFrame) -> None:
    sinks.create_tables(spark, location)
    sinks.write_summary(spark, stats, location, STATS, covered)
    sinks.write_summary(spark, top, location, TOP, covered)
    sinks.write_summary(spark, dist, location, DISTRIBUTION, covered)


def backfill(spark: SparkSession, results: DataFrame, location: str,
             start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Computes and writes the three summaries for every hour ``start``..``end``
    (default: first to last window holding a row); returns those stats_hourly rows."""
    use_utc(spark)
    if start is None or end is None:
        lo, hi = window_bounds(results)
        start, end = start or lo, end or hi
    if start is None or end is None:
        sinks.create_tables(spark, location)
        return sinks.read_table(spark, location, STATS).select(*schemas.STATS_COLUMNS).where(F.lit(False))
    start, end = H.as_hour(start), H.as_hour(end)
    stats, top, dist = summaries_for_range(results, start, end)
    stats = materialize(stats, "stats")
    covered = stats.select("hour_window")
    write_summaries(spark, location, stats, top, dist, covered)
    return read_summary(spark, location, STATS, start, end)


def read_summary(spark: SparkSession, location: str, name: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of one summary table for hours ``start``..``end``, pruned to their days."""
    table = sinks.read_table(spark, location, name)
    first, last = C.hour_window_label(H.ts_lit(start)), C.hour_window_label(H.ts_lit(end))
    days = (F.col(sinks.SUMMARY_PARTITION) >= F.to_date(first)) & (F.col(sinks.SUMMARY_PARTITION) <= F.to_date(last))
    rows = table.where(days & (F.col("hour_window") >= first) & (F.col("hour_window") <= last))
    return rows.drop(sinks.SUMMARY_PARTITION)


def refresh_hour(spark: SparkSession, results: DataFrame, hour: dt.datetime, location: str) -> DataFrame:
    """Fills the three summary tables for hour ``hour`` only; returns its stats_hourly row."""
    return backfill(spark, results, location, hour, hour)


def refresh_late_rows(spark: SparkSession, results: DataFrame, location: str) -> DataFrame:
    """Recomputes the hours whose summaries missed late rows.

    A row is late when it was stored more than an hour after its window
    closed.  Its own window and every later hour of its day's totals (up to
    the first midnight after it) are recomputed from all rows and replaced in
    the three tables.  Returns those hours' stats with ``late_rows``, the
    late rows whose window is that exact hour.
    """
    use_utc(spark)
    rows = results.where(F.col("created_at").isNotNull()).withColumn("hour_end", C.hour_end("created_at"))
    late = rows.where(F.col("processed_at") > F.col("hour_end") + C.one_hour())
    next_midnight = F.date_trunc("day", "created_at") + F.expr("INTERVAL 1 DAY")
    # Reduce first: at most two (window, next midnight) groups per hour, however
    # many rows are late, and only then spell out the hours each group affects.
    groups = late.groupBy("hour_end", next_midnight.alias("until")).agg(F.count(F.lit(1)).alias("late_rows"))
    own = groups.groupBy("hour_end").agg(F.sum("late_rows").cast("bigint").alias("late_rows"))
    affected = (
        groups.select(F.explode(F.sequence("hour_end", "until", C.one_hour())).alias("hour_end"))
        .distinct()
        .join(own, "hour_end", "left")
        .select("hour_end", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))
    )
    affected = materialize(affected, "late_hours")
    bounds = affected.agg(F.min("hour_end"), F.max("hour_end")).first()
    sinks.create_tables(spark, location)
    if bounds[0] is None:
        empty = sinks.read_table(spark, location, STATS).select(*schemas.STATS_COLUMNS).where(F.lit(False))
        return empty.withColumn("late_rows", F.lit(0).cast("bigint"))
    start, end = bounds[0], bounds[1]
    stats, top, dist = summaries_for_range(results, start, end)
    labels = affected.select(C.hour_window_label("hour_end").alias("hour_window"), "late_rows")
    stats = stats.join(labels.select("hour_window"), "hour_window", "left_semi")
    top = top.join(labels.select("hour_window"), "hour_window", "left_semi")
    dist = dist.join(labels.select("hour_window"), "hour_window", "left_semi")
    stats = materialize(stats, "stats")
    write_summaries(spark, location, stats, top, dist, labels.select("hour_window"))
    return stats.join(labels, "hour_window").select(
        "hour_window", "late_rows", *[c for c in schemas.STATS_COLUMNS if c != "hour_window"]
    )


# ------------------------------------------------------------------ jobs over result_rows


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return R.typed_results(tables.read_result_rows(spark, data_dir))


def refresh_hour_summaries(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None,
                           location: str | None = None) -> DataFrame:
    """Summaries of one hour T (default: the last window holding rows)."""
    results = _stored(spark, data_dir)
    hour = hour or window_bounds(results)[1]
    location = location or new_work_dir(spark, "refresh_hour")
    if hour is None:
        return backfill(spark, results, location)
    return refresh_hour(spark, results, hour, location)


def backfill_hour_summaries(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                            end: dt.datetime | None = None, location: str | None = None) -> DataFrame:
    """Summaries of every hour in a range (default: all windows holding rows)."""
    location = location or new_work_dir(spark, "backfill")
    return backfill(spark, _stored(spark, data_dir), location, start, end)


def late_rows_refresh(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Hours whose summaries missed late stored rows, recomputed and replaced."""
    location = location or new_work_dir(spark, "late_rows_refresh")
    return refresh_late_rows(spark, _stored(spark, data_dir), location)


def publish_dashboard_pages(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Fills the summary tables, then builds every hour's dashboard page from these tables alone."""
    location = location or new_work_dir(spark, "pages")
    backfill(spark, _stored(spark, data_dir), location)
    return reports.hour_pages(*[sinks.read_table(spark, location, name) for name in (STATS, TOP, DISTRIBUTION)])
