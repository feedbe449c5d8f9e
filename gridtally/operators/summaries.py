"""Hourly, daily and whole-table summaries of results rows.

Every function takes results rows with ``created_at`` (timestamp), the grid
``attempts`` (``array<array<int>>``, may be null) and ``attempts_count``, and
computes every hour in one plan rather than one query per hour.

Plan shape.  The input is first reduced to one row per (window end, day-total
bucket, grid, score) with its row count.  That is the only aggregation over
the raw rows; Spark combines it map-side, so a grid or an hour holding a
large share of all rows costs one row per task.  The reduced table is written
once under the checkpoint folder (:func:`materialized_counts`), and hourly
counts, distinct grids, first sightings of a grid in a day, running day
totals, top grids and score distributions are all derived from it.  Running
totals are windows partitioned by day, at most 24 rows each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.config import materialize
from gridtally.functions import columns as C
from gridtally.functions.packed_grids import KEY, has_grid, with_grid, with_grid_key
from gridtally.operators import hours as H


def grid_hour_counts(results: DataFrame, legacy_sixth_row: bool = False) -> DataFrame:
    """Rows per window end ``hour_end``, day-total ``bucket``, grid and score.

    This is the one aggregation over the raw rows: map-side combined, so a
    hot grid or hour costs one row per task, and small (hours times distinct
    grids) whatever the input size.  Null grids are kept as a group.
    """
    rows = results.where(F.col("created_at").isNotNull()).select(
        C.hour_end("created_at").alias("hour_end"),
        C.day_total_bucket("created_at").alias("bucket"),
        F.col("attempts"),
        C.score("attempts_count", "attempts", legacy_sixth_row).alias("score"),
    )
    return with_grid(_per_grid(rows, "n", "hour_end", "bucket", "score")).select("hour_end", "bucket", "attempts", "score", "n")


def _per_grid(rows: DataFrame, count: str, *keys: str) -> DataFrame:
    """Rows by ``keys`` and grid, the latter as a number where it has one (see :mod:`~gridtally.functions.packed_grids`)."""
    return with_grid_key(rows).groupBy(*keys, *KEY).agg(F.count(F.lit(1)).alias(count))


def materialized_counts(results: DataFrame, legacy_sixth_row: bool = False) -> DataFrame:
    """:func:`grid_hour_counts`, computed once and checkpointed to the shared
    checkpoint folder, so that every summary derived from it reads the small
    table instead of scanning and aggregating the input again."""
    return materialize(grid_hour_counts(results, legacy_sixth_row), "hour_grid_counts")


def hour_spine(grid_counts: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Every whole hour from ``start`` to ``end`` (default: first to last window holding a row)."""
    if start is not None and end is not None:
        bounds = grid_counts.sparkSession.range(1).select(
            H.ts_lit(H.as_hour(start)).alias("lo"), H.ts_lit(H.as_hour(end)).alias("hi")
        )
    else:
        bounds = grid_counts.agg(F.min("hour_end").alias("lo"), F.max("hour_end").alias("hi"))
        if start is not None:
            bounds = bounds.withColumn("lo", H.ts_lit(H.as_hour(start)))
        if end is not None:
            bounds = bounds.withColumn("hi", H.ts_lit(H.as_hour(end)))
    return bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi", C.one_hour())).alias("hour_end")
    )


def _hourly(grid_counts: DataFrame) -> DataFrame:
    return grid_counts.groupBy("hour_end").agg(
        F.sum("n").alias("results_last_hour"),
        F.count_distinct("attempts").alias("unique_results_last_hour"),
    )


def _bucket_totals(grid_counts: DataFrame) -> DataFrame:
    return grid_counts.groupBy(F.col("bucket").alias("hour_end")).agg(F.sum("n").alias("new_rows"))


def _first_sightings(grid_counts: DataFrame) -> DataFrame:
    """Grids first seen in the day's totals at each bucket."""
    firsts = (
        grid_counts.where(F.col("attempts").isNotNull())
        .groupBy(C.totals_day("bucket").alias("day"), "attempts")
        .agg(F.min("bucket").alias("hour_end"))
    )
    return firsts.groupBy("hour_end").agg(F.count(F.lit(1)).alias("new_grids"))


def running_day_total(column: str) -> Column:
    """Running sum of ``column`` over the hours of each totals day, in hour order."""
    day = Window.partitionBy(C.totals_day("hour_end")).orderBy("hour_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(F.coalesce(F.col(column), F.lit(0))).over(day).cast("bigint")


def hourly_stats_from_counts(grid_counts: DataFrame, start=None, end=None) -> DataFrame:
    """The stats_hourly rows of every hour of the spine, empty hours included.

    Running day totals are summed from the first hour of ``start``'s totals
    day, then trimmed to ``start``, so a range that begins mid-day still
    reports whole day totals.
    """
    first = None
    if start is not None:
        start = H.as_hour(start)
        first = dt.datetime.combine((start - dt.timedelta(seconds=1)).date(), dt.time()) + dt.timedelta(hours=1)
        first = min(first, start)
    spine = hour_spine(grid_counts, first, end)
    joined = (
        spine.join(_hourly(grid_counts), "hour_end", "left")
        .join(_bucket_totals(grid_counts), "hour_end", "left")
        .join(_first_sightings(grid_counts), "hour_end", "left")
    )
    stats = joined.select(
        "hour_end",
        F.coalesce("results_last_hour", F.lit(0)).cast("bigint").alias("results_last_hour"),
        F.coalesce("unique_results_last_hour", F.lit(0)).cast("bigint").alias("unique_results_last_hour"),
        running_day_total("new_rows").alias("results_total_count"),
        running_day_total("new_grids").alias("unique_results_total_count"),
    )
    if start is not None:
        stats = stats.where(F.col("hour_end") >= H.ts_lit(start))
    return stats.select(
        C.hour_window_label("hour_end").alias("hour_window"),
        *[c for c in schemas.STATS_COLUMNS if c != "hour_window"],
    )


def hourly_stats(results: DataFrame, start=None, end=None) -> DataFrame:
    """stats_hourly: per hour, results and distinct grids in the window and so far that day."""
    return hourly_stats_from_counts(materialized_counts(results), start, end)


def top_grids_from_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    per = counts.groupBy("hour_end", "attempts").agg(F.sum("n").cast("bigint").alias("total_count"))
    labelled = per.select(
        C.hour_window_label("hour_end").alias("hour_window"), F.col("attempts").alias("result"), "total_count"
    )
    return rank_by_count(labelled, "hour_window", k)


def score_distribution_from_counts(counts: DataFrame) -> DataFrame:
    per = counts.groupBy("hour_end", "score").agg(F.sum("n").cast("bigint").alias("score_total_count"))
    return per.select(C.hour_window_label("hour_end").alias("hour_window"), "score", "score_total_count")


def hourly_counts(results: DataFrame) -> DataFrame:
    """Rows per right-closed hourly window that holds any."""
    per_hour = H.with_hour_end(results.where(F.col("created_at").isNotNull())).groupBy("hour_end").agg(
        F.count(F.lit(1)).alias("results_last_hour")
    )
    return per_hour.select(C.hour_window_label("hour_end").alias("hour_window"), "results_last_hour")


def hourly_unique_counts(results: DataFrame) -> DataFrame:
    """Distinct grids per right-closed hourly window that holds any row."""
    per_grid = _per_grid(H.with_hour_end(results.where(F.col("created_at").isNotNull())), "n", "hour_end")
    per_hour = per_grid.groupBy("hour_end").agg(F.count_if(has_grid()).alias("unique_results_last_hour"))
    return per_hour.select(C.hour_window_label("hour_end").alias("hour_window"), "unique_results_last_hour")


def day_to_date_counts(results: DataFrame) -> DataFrame:
    stats = hourly_stats(results)
    return stats.select("hour_window", "results_total_count")


def day_to_date_unique_counts(results: DataFrame) -> DataFrame:
    stats = hourly_stats(results)
    return stats.select("hour_window", "unique_results_total_count")


def grid_counts(results: DataFrame) -> DataFrame:
    """Rows per hour and whole grid; a null grid is a group of its own."""
    per = with_grid(_per_grid(H.with_hour_end(results.where(F.col("created_at").isNotNull())), "total_count", "hour_end"))
    return per.select(
        C.hour_window_label("hour_end").alias("hour_window"),
        F.col("attempts").alias("result"),
        "total_count",
    )


def rank_by_count(counts: DataFrame, group: str, k: int, count: str = "total_count") -> DataFrame:
    """The ``k`` most frequent grids per group; ties by grid ascending, null first.

    Arrays order row by row and cell by cell, a shorter grid before its
    extensions.  Spark turns the filter on ``row_number`` into a per-group
    limit applied before the shuffle.
    """
    order = Window.partitionBy(group).orderBy(F.desc(count), F.asc_nulls_first("result"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "result", count)


def top_grids(results: DataFrame, k: int = 5) -> DataFrame:
    """The most-common-results summary: the ``k`` most frequent grids of each hour."""
    return rank_by_count(grid_counts(results), "hour_window", k)


def with_score(results: DataFrame, legacy_sixth_row: bool = False) -> DataFrame:
    return results.withColumn("score", C.score("attempts_count", "attempts", legacy_sixth_row))


def score_distribution(results: DataFrame, legacy_sixth_row: bool = False) -> DataFrame:
    """Rows per hour and score; hours and scores without rows give none."""
    scored = H.with_hour_end(with_score(results.where(F.col("created_at").isNotNull()), legacy_sixth_row))
    per = scored.groupBy("hour_end", "score").agg(F.count(F.lit(1)).alias("score_total_count"))
    return per.select(C.hour_window_label("hour_end").alias("hour_window"), "score", "score_total_count")


# ----------------------------------------------------------------- daily and table-wide


def with_day(results: DataFrame) -> DataFrame:
    return results.where(F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))


def daily_final_totals(results: DataFrame) -> DataFrame:
    """Each UTC day's closing totals: all results and distinct grids."""
    return _per_grid(with_day(results), "n", "day").groupBy("day").agg(
        F.sum("n").cast("bigint").alias("results"),
        F.count_if(has_grid()).alias("unique_results"),
    )


def score_distribution_daily(results: DataFrame) -> DataFrame:
    scored = with_score(with_day(results))
    return scored.groupBy("day", "score").agg(F.count(F.lit(1)).alias("results"))


def score_distribution_by_puzzle(results: DataFrame) -> DataFrame:
    """Rows per puzzle and score over the whole table, with the score's share of the puzzle."""
    scored = with_score(results).withColumn("puzzle", C.decimal_value("wordle_id"))
    per = scored.groupBy("puzzle", "score").agg(F.count(F.lit(1)).alias("results"))
    total = F.sum("results").over(Window.partitionBy("puzzle"))
    return per.withColumn("share", F.col("results") / total)


def top_grids_daily(results: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent grids of each UTC day, null grids left out."""
    per_grid = _per_grid(with_day(results).where(F.col("attempts").isNotNull()), "total_count", "day")
    counts = with_grid(per_grid).withColumnRenamed("attempts", "result")
    return rank_by_count(counts, "day", k)


def puzzle_day_mismatch(results: DataFrame) -> DataFrame:
    """Per UTC day, rows by offset of the stated puzzle from the day's puzzle."""
    d = with_day(results).withColumn(
        "offset", C.decimal_value("wordle_id") - C.puzzle_number("day")
    )
    return d.groupBy("day", "offset").agg(F.count(F.lit(1)).alias("results"))


def for_day_puzzle(results: DataFrame) -> DataFrame:
    """Rows whose stated puzzle is the puzzle of their own UTC creation day."""
    return results.where(C.decimal_value("wordle_id") == C.puzzle_number(F.to_date("created_at")))


def attempt_row_completeness(results: DataFrame) -> DataFrame:
    """Per attempt number and count of green cells: guesses and mean yellow cells."""
    rows = results.select(F.posexplode("attempts").alias("pos", "row"))
    per_row = rows.select(
        (F.col("pos") + 1).cast("int").alias("attempt"),
        F.size(F.filter("row", lambda c: c == 2)).cast("int").alias("greens"),
        F.size(F.filter("row", lambda c: c == 1)).alias("yellows"),
    )
    return per_row.groupBy("attempt", "greens").agg(
        F.count(F.lit(1)).alias("guesses"), F.avg("yellows").alias("avg_yellows")
    )


def processing_delay(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour: rows, and approximate median and 95th percentile of storage delay.

    ``percentile_approx`` keeps a bounded summary per group, so a busy hour
    never gathers its rows in one task; rank error is at most 1/``accuracy``.
    """
    d = H.with_hour_end(results.where(F.col("created_at").isNotNull())).withColumn(
        "delay", F.unix_timestamp("processed_at") - F.unix_timestamp("created_at")
    )
    per = d.groupBy("hour_end").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("q"),
    )
    return per.select(
        C.hour_window_label("hour_end").alias("hour_window"),
        "rows",
        F.col("q")[0].cast("double").alias("p50_delay_s"),
        F.col("q")[1].cast("double").alias("p95_delay_s"),
    )


def approx_unique_grids_daily(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact rows and a HyperLogLog++ estimate of distinct grids."""
    return with_day(results).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("attempts", rsd).alias("approx_unique_grids"),
    )


def heavy_grids_daily(results: DataFrame, support: float = 0.01) -> DataFrame:
    """Grids holding at least ``support`` of their UTC day's rows.

    One map-side combined aggregation by day and grid.  Days' totals are summed
    from it and joined back, so no day's grids gather in one task.  Counts are exact.
    """
    per_grid = materialize(_per_grid(with_day(results), "est_count", "day"), "day_grid_counts")
    day_rows = per_grid.groupBy("day").agg(F.sum("est_count").alias("day_rows"))
    frequent = per_grid.join(day_rows, "day").where(has_grid() & (F.col("est_count") >= F.lit(support) * F.col("day_rows")))
    return with_grid(frequent).select("day", F.col("attempts").alias("result"), "est_count")


def puzzle_difficulty(results: DataFrame) -> DataFrame:
    """Per puzzle: results, wins, losses (score 'X'), loss rate and mean attempts of wins.

    One map-side combined aggregation by puzzle number (the stated id read as
    a number); a popular puzzle costs one row per task.
    """
    scored = with_score(results).withColumn("puzzle", C.decimal_value("wordle_id"))
    lost = F.col("score") == "X"
    per = scored.groupBy("puzzle").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(~lost).alias("wins"),
        F.count_if(lost).alias("losses"),
        F.avg(F.when(~lost, F.col("attempts_count"))).alias("mean_attempts_of_wins"),
    )
    return per.withColumn("loss_rate", F.col("losses") / F.col("results"))


def players_daily(results: DataFrame) -> DataFrame:
    """Per UTC day: results, distinct players (user ids) and results per player.

    Distinct players are counted exactly through a first grouping by day and
    user, which also folds a very active account into one row per task.
    """
    per_user = with_day(results).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_user.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("results"), F.count("user_id").alias("players")
    )
    return per_day.withColumn("results_per_player", F.col("results") / F.col("players"))


def user_streaks(results: DataFrame) -> DataFrame:
    """Per user, each run of consecutive puzzle numbers with a stored result.

    Pairs of user and puzzle are made distinct first (map-side combined, so
    a very active account adds one row per puzzle), then a run is found as a
    constant ``puzzle - row_number()`` over the user's puzzles in order.
    """
    played = (
        results.select("user_id", C.decimal_value("wordle_id").alias("puzzle"))
        .where(F.col("user_id").isNotNull() & F.col("puzzle").isNotNull())
        .distinct()
    )
    in_order = Window.partitionBy("user_id").orderBy("puzzle")
    runs = played.withColumn("run", F.col("puzzle") - F.row_number().over(in_order))
    return runs.groupBy("user_id", "run").agg(
        F.min("puzzle").alias("first_puzzle"),
        F.max("puzzle").alias("last_puzzle"),
        F.count(F.lit(1)).alias("puzzles"),
    ).drop("run")


def grid_consistency(results: DataFrame) -> DataFrame:
    """Rows whose grid disagrees with the header: null grid, wrong row count,
    or a claimed win (fewer than six attempts) whose last row is not all green."""
    g = results.select(
        "id", "processed_at", "attempts_count",
        F.size("attempts").cast("int").alias("grid_rows"),
        (F.try_element_at("attempts", F.lit(-1)) == C.win_row()).alias("last_green"),
        "attempts",
    )
    g = g.withColumn("grid_rows", F.when(F.col("attempts").isNotNull(), F.col("grid_rows")))
    g = g.withColumn("last_green", F.when(F.col("attempts").isNotNull(), F.coalesce("last_green", F.lit(False))))
    return g.where(C.grid_disagrees("attempts_count", "attempts")).select("id", "processed_at", "attempts_count", "grid_rows", "last_green")

