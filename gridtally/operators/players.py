"""Players among each other: how a result compares with all others, and who shares which puzzles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally.functions.packed_grids import KEY, with_grid_key


def compare_results(games: DataFrame) -> DataFrame:
    """For each game, how many other players of its puzzle did better, equally well and worse, and had the same grid.

    ``games`` has user_id, puzzle, score ('1' to '6', or 'X' for a loss) and attempts, at most one row for each user
    and puzzle.  Scores and grids are counted first, so a game meets one row for its score and one for its grid.
    """
    games = with_grid_key(games.select("user_id", "puzzle", "score", "attempts"))
    scores = games.groupBy("puzzle", "score").agg(F.count("*").alias("n"))
    puzzle = Window.partitionBy("puzzle")  # seven scores at most
    upto = puzzle.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    players, through = F.sum("n").over(puzzle), F.sum("n").over(upto)
    scores = scores.select("puzzle", "score", players.alias("players"), (through - F.col("n")).alias("better"),
                           (F.col("n") - 1).alias("same"), (players - through).alias("worse"))
    grids = games.groupBy("puzzle", "score", *KEY).agg((F.count("*") - 1).alias("same_grid"))
    own = (F.col("g.puzzle") == F.col("c.puzzle")) & (F.col("g.score") == F.col("c.score"))
    for column in KEY:
        own = own & F.col(f"g.{column}").eqNullSafe(F.col(f"c.{column}"))
    found = games.alias("g").join(grids.alias("c"), own).select("g.user_id", "g.puzzle", "g.score", "c.same_grid").join(scores, ["puzzle", "score"])
    return found.select("user_id", "puzzle", "score", "players", "better", "same", "worse", "same_grid")


def sharing_rates(shared: DataFrame, games: DataFrame) -> DataFrame:
    """How many of a puzzle's regulars shared it, beside its mean score.

    ``shared`` has user_id and puzzle, repeats allowed; ``games`` has puzzle and score as a number.  A puzzle's regulars
    are the players who shared the one before and the one after it, so they were playing at that time.
    """
    played = shared.where("user_id is not null and puzzle is not null").select("user_id", "puzzle").distinct()
    near = played.select("user_id", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step"), "puzzle")
    near = near.groupBy("user_id", (F.col("puzzle") + F.col("step")).alias("puzzle")).agg(
        F.count_if(F.col("step") != 0).alias("neighbours"), F.count_if(F.col("step") == 0).alias("own"))
    rates = near.where("neighbours = 2").groupBy("puzzle").agg(F.count("*").alias("regulars"), F.sum("own").alias("shared"))
    means = games.groupBy("puzzle").agg(F.avg("score").alias("avg_score"))
    return rates.join(means, "puzzle", "left").select(
        F.col("puzzle").cast("bigint").alias("puzzle"), "regulars", "shared", (F.col("shared") / F.col("regulars")).alias("share_rate"), "avg_score")
