"""Jobs over a stored results table (``result_rows``).

Every job reads ``{data_dir}/result_rows.parquet``, reads grids back from
their JSON text and counts every stored row, repeats included, unless it is
a job about the repeats themselves.  Each returns a DataFrame; parameters
that pick an hour or a day default to a value derived from the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.config import materialize, new_work_dir, use_utc
from gridtally.functions import columns as C
from gridtally.operators import hours as H
from gridtally.operators.difficulty import adjusted_difficulty
from gridtally.operators.extract import own_grid
from gridtally.operators import results as R
from gridtally.operators import spans, versions
from gridtally.operators import summaries as S
from gridtally.operators.players import compare_results, sharing_rates
from gridtally.operators.trust import RETWEET, judge_results, puzzle_of
from gridtally.sources import tables


def stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows with typed grids, repeats and all."""
    use_utc(spark)
    return R.typed_results(tables.read_result_rows(spark, data_dir))


def latest_hour(results: DataFrame) -> dt.datetime | None:
    """End of the last hourly window holding a row."""
    return results.agg(F.max(C.hour_end("created_at"))).first()[0]


# ------------------------------------------------------------------ row-level jobs


def grids_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_results(spark, data_dir).select("id", "processed_at", "attempts")


def grids_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_results(spark, data_dir).select(
        "id", "processed_at", C.grid_to_json("attempts").alias("attempts_json")
    )


def render_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_results(spark, data_dir).select("id", "processed_at", C.render_grid("attempts").alias("rendered"))


def score_results(spark: SparkSession, data_dir: str, legacy_sixth_row: bool = False) -> DataFrame:
    scored = S.with_score(stored_results(spark, data_dir), legacy_sixth_row)
    return scored.select("id", "processed_at", "attempts_count", "score")


def label_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.label_hour_windows(stored_results(spark, data_dir)).select("id", "created_at", "hour_end", "hour_window")


def filter_last_hour(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None) -> DataFrame:
    """Rows of the window ending at ``hour`` (default: the last window holding rows)."""
    results = stored_results(spark, data_dir)
    hour = hour or latest_hour(results)
    if hour is None:
        return results.where(F.lit(False)).select("id", "created_at")
    return H.filter_last_hour(results, hour).select("id", "created_at")


def filter_day_to_date(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None) -> DataFrame:
    """Rows counted in the day totals at ``hour`` (default: the last window holding rows)."""
    results = stored_results(spark, data_dir)
    hour = hour or latest_hour(results)
    if hour is None:
        return results.where(F.lit(False)).select("id", "created_at")
    return H.filter_day_to_date(results, hour).select("id", "created_at")


def normalize_stored_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stored rows with typed grids and every required field, written as a
    results table partitioned by ``created_date``; returns the table."""
    use_utc(spark)
    rows = R.normalize_stored_results(tables.read_result_rows(spark, data_dir))
    path = f"{location or new_work_dir(spark, 'normalized')}/results"
    rows.write.mode("overwrite").partitionBy("created_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def dedupe_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return R.dedupe_stored_results(tables.read_result_rows(spark, data_dir))


def duplicate_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return R.duplicate_results_report(tables.read_result_rows(spark, data_dir))


def grid_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.grid_consistency(stored_results(spark, data_dir))


def misattributed_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    results = stored_results(spark, data_dir).withColumn("own", own_grid("message"))
    differs = F.col("own").isNull() | ~F.coalesce(F.col("attempts") == F.col("own"), F.lit(False))
    return results.where(differs).select("id", "processed_at", "attempts", "own")


def trusted_player_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One believable result per player and puzzle; all other rows get a reason.

    Writes whole rows to ``judged_results``, whose folder ``trusted=true`` holds
    the trusted ones and ``trusted=false`` those set aside.
    """
    judged = judge_results(stored_results(spark, data_dir)).withColumn("trusted", F.col("reason").isNull())
    path = f"{location or new_work_dir(spark, 'trusted')}/judged_results"
    judged.write.mode("overwrite").partitionBy("trusted").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).select("id", "processed_at", "user_id", "puzzle", "reason")


# ------------------------------------------------------------------ hourly summaries


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_counts(stored_results(spark, data_dir))


def hourly_unique_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_unique_counts(stored_results(spark, data_dir))


def day_to_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.day_to_date_counts(stored_results(spark, data_dir))


def day_to_date_unique_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.day_to_date_unique_counts(stored_results(spark, data_dir))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_stats(stored_results(spark, data_dir))


def hourly_stats_day_puzzle(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_stats(S.for_day_puzzle(stored_results(spark, data_dir)))


def grid_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.grid_counts(stored_results(spark, data_dir))


def top_grids_hourly(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return S.top_grids(stored_results(spark, data_dir), k)


def score_distribution(spark: SparkSession, data_dir: str, legacy_sixth_row: bool = False) -> DataFrame:
    return S.score_distribution(stored_results(spark, data_dir), legacy_sixth_row)


def score_distribution_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_distribution(spark, data_dir, legacy_sixth_row=True)


def processing_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.processing_delay(stored_results(spark, data_dir))


# ------------------------------------------------------------------ daily and whole table


def daily_final_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_final_totals(stored_results(spark, data_dir))


def score_distribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_distribution_daily(stored_results(spark, data_dir))


def score_distribution_by_puzzle(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_distribution_by_puzzle(stored_results(spark, data_dir))


def top_grids_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return S.top_grids_daily(stored_results(spark, data_dir), k)


def puzzle_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.puzzle_day_mismatch(stored_results(spark, data_dir))


def attempt_row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.attempt_row_completeness(stored_results(spark, data_dir))


def approx_unique_grids_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_unique_grids_daily(stored_results(spark, data_dir))


def puzzle_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.puzzle_difficulty(stored_results(spark, data_dir))


def players_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.players_daily(stored_results(spark, data_dir))


def user_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.user_streaks(stored_results(spark, data_dir))


def approx_top_grids_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.heavy_grids_daily(stored_results(spark, data_dir))



# ------------------------------------------------------------------ other spans, earlier versions


def unique_grids_last_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and distinct grids of the last 24 hours, at every hour."""
    return spans.last_hours(materialize(spans.hour_grids(stored_results(spark, data_dir)), "hour_grids"))


def unique_grids_any_span(spark: SparkSession, data_dir: str, asked: DataFrame | None = None, location: str | None = None) -> DataFrame:
    """Stores one small summary per hour and answers spans from those alone; by default all pairs of days."""
    path = f"{location or new_work_dir(spark, 'spans')}/hour_sketches"
    spans.hour_sketches(stored_results(spark, data_dir)).write.mode("overwrite").parquet(path)
    sketches = spark.read.schema(spans.HOUR_SKETCHES).parquet(path)
    return spans.spans_from_sketches(sketches, spans.day_spans(sketches) if asked is None else asked)


def hourly_stats_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every version of the hourly stats, written as a table; ``versions.stats_as_known_at`` looks up one time."""
    versions_ = versions.stats_versions(stored_results(spark, data_dir))
    path = f"{location or new_work_dir(spark, 'stats_history')}/stats_hourly_versions"
    versions_.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions_.schema).parquet(path)


# ------------------------------------------------------------------ puzzles and players


def trusted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted results with ``points``: the attempts, or seven for a loss.

    Messages are cut to the mark of a retweet, which is all that matters of them here, so that texts stay out of the shuffle.
    """
    results = stored_results(spark, data_dir).withColumn("message", F.substring("message", 1, len(RETWEET)))
    judged = judge_results(results).where("reason is null").withColumn("score", C.score("attempts_count", "attempts"))
    return judged.withColumn("points", F.when(F.col("score") == "X", 7).otherwise(F.col("attempts_count")))


def compare_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each player's result compares with everyone else's on the same puzzle."""
    return compare_results(materialize(trusted_games(spark, data_dir).select("user_id", "puzzle", "score", "attempts"), "trusted_games"))


def sharing_of_hard_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether players share hard puzzles less often: the share of regulars who shared a puzzle, beside its mean score."""
    own = stored_results(spark, data_dir).where("message is null or message not like 'RT @%'")
    return sharing_rates(own.select("user_id", puzzle_of().alias("puzzle")), trusted_games(spark, data_dir).select("puzzle", F.col("points").alias("score")))


def player_adjusted_difficulty(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """How hard each puzzle was apart from who played it; the players' numbers are written as a table.

    A loss counts as seven attempts.
    """
    games = trusted_games(spark, data_dir).select("user_id", "puzzle", F.col("points").alias("score"))
    games = materialize(games, "trusted_games")
    puzzles, players = adjusted_difficulty(games)
    players.write.mode("overwrite").parquet(f"{location or new_work_dir(spark, 'difficulty')}/player_strength")
    return puzzles
