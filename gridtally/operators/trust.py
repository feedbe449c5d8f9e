"""Which stored results to believe: players report their own games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.functions import columns as C

#: How the message of someone else's result begins.
RETWEET = "RT @"


def puzzle_of(wordle_id: str = "wordle_id") -> Column:
    """The puzzle id text as a number (digits of any script), or null if it is none."""
    digits = C.ascii_digits(wordle_id)
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def judge_results(results: DataFrame) -> DataFrame:
    """Every results row with its ``puzzle`` and the ``reason`` not to trust it, null for trusted rows.

    The first that applies: 'inconsistent' (no puzzle number, or the grid disagrees with the header),
    'retweet' (someone else's result), 'conflict' (the player has different grids for the puzzle),
    'repeat' (the player posted this grid before).  So a player has one trusted row per puzzle at most.

    The trusted rows come straight from one row per player and puzzle, so a job that keeps only those needs no other
    shuffle.  For the others, equal rows are counted before the join, so an account that posts all day gathers in no
    single task.
    """
    own_reason = F.when(F.col("puzzle").isNull() | C.grid_disagrees("attempts_count", "attempts"), "inconsistent").when(
        F.col("message").startswith(RETWEET), "retweet")
    rows = results.select(*schemas.RESULT_COLUMNS, puzzle_of().alias("puzzle")).withColumn("own_reason", own_reason)

    order = F.struct("created_at", "id", "processed_at", "message", "wordle_id", "attempts_count")
    games = rows.where("own_reason is null and user_id is not null and puzzle is not null").groupBy("user_id", "puzzle").agg(
        F.min("attempts").alias("low"), F.max("attempts").alias("high"), F.min(order).alias("first"))
    trusted = games.where("low = high").select("user_id", "puzzle", F.col("low").alias("attempts"), "first.*", F.lit(None).cast("string").alias("reason"))

    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    judged = counted.join(games, ["user_id", "puzzle"], "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    is_trusted = F.col("own_reason").isNull() & (F.col("low") == F.col("high")) & order.eqNullSafe(F.col("first")) & (F.col("copy") == 1)
    # Every row left has a reason; as it is never null here, a filter for trusted rows drops this part of the plan.
    reason = F.coalesce("own_reason", F.when(F.col("low") != F.col("high"), "conflict"), F.lit("repeat"))
    others = judged.where(~F.coalesce(is_trusted, F.lit(False))).withColumn("reason", reason)
    columns = [*schemas.RESULT_COLUMNS, "puzzle", "reason"]
    return trusted.select(*columns).unionByName(others.select(*columns))
