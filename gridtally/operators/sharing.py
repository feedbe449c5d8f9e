"""Accounts that repeatedly post the same rare grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.config import materialize
from gridtally.functions.packed_grids import KEY, with_grid_key


def linked_accounts(games: DataFrame, rare: int = 10, puzzles: int = 2) -> DataFrame:
    """Pairs ``a < b`` of accounts that have a rare grid in common on each of at least ``puzzles`` puzzles.

    ``games`` has user_id, puzzle and attempts.  A grid is rare on a puzzle if at most ``rare`` accounts have it
    there.  Popular grids are counted and left out before any accounts are brought together, so a grid makes
    no more than ``rare * (rare - 1) / 2`` pairs.
    """
    grid = ["puzzle", *KEY]
    held = materialize(with_grid_key(games.where("puzzle is not null and attempts is not null and user_id is not null").select(
        "user_id", "puzzle", "attempts")).distinct(), "grids_of_accounts")
    few = held.groupBy(*grid).agg(F.count("*").alias("accounts")).where(F.col("accounts").between(2, rare))
    same = F.col("h.puzzle") == F.col("f.puzzle")
    for column in KEY:
        same = same & F.col(f"h.{column}").eqNullSafe(F.col(f"f.{column}"))
    together = held.alias("h").join(few.alias("f"), same).select("h.*").groupBy(*grid).agg(F.sort_array(F.collect_list("user_id")).alias("users"))
    first = together.select("puzzle", "users", F.posexplode("users").alias("at", "a"))
    pairs = first.select("puzzle", "a", F.explode(F.slice("users", F.col("at") + 2, F.lit(rare))).alias("b")).distinct()
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= puzzles).select("a", "b")


def groups_of(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that links lead to, for every node of the links ``a``, ``b``.

    Every node takes the smallest group among its own and its neighbours', and then the group of that group's first
    node, which shortens long chains quickly.
    """
    both = materialize(links.toDF("node", "other").unionByName(links.toDF("other", "node")).distinct(), "links")
    groups = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), "groups")
    while True:
        around = both.join(groups.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        nearer = groups.join(around, "node").select("node", F.least("group", "near").alias("next"), F.col("group").alias("before"))
        above = groups.toDF("next", "top")
        moved = materialize(nearer.join(above, "next").select("node", F.least("next", "top").alias("group"), "before"), "groups")
        groups = moved.drop("before")
        if moved.where(F.col("group") != F.col("before")).isEmpty():
            return groups


def account_groups(games: DataFrame, rare: int = 10, puzzles: int = 2) -> DataFrame:
    """Every linked account: user_id, group_id, the group's ``accounts``, and the ``linked_accounts`` it is linked to itself."""
    links = materialize(linked_accounts(games, rare, puzzles), "account_links")
    groups = groups_of(links)
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    own = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("linked_accounts"))
    return groups.join(sizes, "group").join(own, "node").select(
        F.col("node").alias("user_id"), F.col("group").alias("group_id"), "accounts", "linked_accounts")
