"""How hard puzzles were, apart from who played them.

A score is taken as the mean of all scores, plus a number for the puzzle, plus
one for the player.  The numbers are those with the least squared error, where
each number's own square counts as well, so that players with few games stay
near zero.  Given the puzzles' numbers, each player's follows from their own
games.  What remains is a system of linear equations with one unknown for each
puzzle, solved by conjugate gradients: every step is one pass over the players.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.config import materialize

#: Steps end when the equations hold to this share of their right-hand side.
PRECISION = 1e-12
MOST_STEPS = 500


def _numbers(values: np.ndarray) -> Column:
    """One value for each puzzle, as a constant."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def _total(games: str, value) -> Column:
    return F.aggregate(games, F.lit(0.0), lambda total, game: total + value(game))


def adjusted_difficulty(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``games`` has user_id, puzzle and score, at most one row for each user and puzzle.

    Returns puzzle, results, avg_score and difficulty (the score to expect of an average player), and user_id with
    ``strength``: how much higher, so worse, a player scores than the average one.

    There is one puzzle a day, so one value for each puzzle fits on the driver; a player's games fit in a row.
    """
    puzzles = games.groupBy("puzzle").agg(F.count("*").alias("results"), F.avg("score").alias("avg_score")).orderBy("puzzle").collect()
    numbers, counts = (np.array([r[c] for r in puzzles], np.int64) for c in ("puzzle", "results"))
    mean = float(sum(r.avg_score * r.results for r in puzzles) / max(1, counts.sum()))
    place = games.sparkSession.createDataFrame([(int(p), i) for i, p in enumerate(numbers)], "puzzle bigint, at int")
    placed = games.join(F.broadcast(place), "puzzle").select("user_id", F.struct("at", (F.col("score") - mean).alias("over")).alias("game"))
    players = materialize(placed.groupBy("user_id").agg(F.collect_list("game").alias("games")), "player_games")
    share = F.size("games") + 1

    def by_puzzle(value: Column) -> np.ndarray:
        """The sum of a value over all games of each puzzle; ``game`` and ``games`` are at hand."""
        rows = players.select(F.explode("games").alias("game"), "games").groupBy("game.at").agg(F.sum(value).alias("total")).collect()
        out = np.zeros(len(numbers))
        out[[r["at"] for r in rows]] = [r["total"] for r in rows]
        return out

    def left_side(d: np.ndarray) -> np.ndarray:
        return (counts + 1) * d - by_puzzle(_total("games", lambda g: F.get(_numbers(d), g["at"])) / share)

    right = by_puzzle(F.col("game.over") - _total("games", lambda g: g["over"]) / share)
    solved, rest = np.zeros(len(numbers)), right
    step = rest
    for _ in range(MOST_STEPS):
        if np.linalg.norm(rest) <= PRECISION * np.linalg.norm(right):
            break
        image = left_side(step)
        length = (rest @ rest) / (step @ image)
        solved, previous = solved + length * step, rest
        rest = rest - length * image
        step = rest + (rest @ rest) / (previous @ previous) * step
    difficulty = games.sparkSession.createDataFrame(
        [(r.puzzle, r.results, r.avg_score, mean + float(d)) for r, d in zip(puzzles, solved)],
        "puzzle bigint, results bigint, avg_score double, difficulty double")
    strength = players.select("user_id", (_total("games", lambda g: g["over"] - F.get(_numbers(solved), g["at"])) / share).alias("strength"))
    return difficulty, strength
