"""Puzzle difficulty apart from players, accounts that share grids, and changes in volume, against plain Python.

All games, accounts and counts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from gridtally import schemas
from gridtally.operators.difficulty import adjusted_difficulty
from gridtally.operators.players import compare_results, sharing_rates
from gridtally.operators.sharing import account_groups, groups_of
from gridtally.operators.trust import judge_results

GAMES = "user_id string, puzzle bigint, score int"


def test_difficulty_is_the_least_squares_solution(spark):
    draw = random.Random(3)
    # Strong players turn up for the later puzzles only.
    games = [(f"u{u}", p, draw.randrange(2, 8) - (u > 20)) for u in range(60) for p in range(100, 112) if draw.random() < (0.8 if (u > 20) == (p > 105) else 0.1)]
    puzzles, players = sorted({g[1] for g in games}), sorted({g[0] for g in games})
    design = np.zeros((len(games), len(puzzles) + len(players)))
    for i, (user, puzzle, _) in enumerate(games):
        design[i, puzzles.index(puzzle)] = design[i, len(puzzles) + players.index(user)] = 1
    scores = np.array([g[2] for g in games], float)
    solved = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (scores - scores.mean()))

    difficulty, strength = adjusted_difficulty(spark.createDataFrame(games, GAMES))
    found = {r.puzzle: r for r in difficulty.collect()}
    for i, p in enumerate(puzzles):
        own = [g[2] for g in games if g[1] == p]
        assert found[p].results == len(own) and found[p].avg_score == pytest.approx(np.mean(own))
        assert found[p].difficulty == pytest.approx(scores.mean() + solved[i], abs=1e-8)
    assert {r.user_id: pytest.approx(r.strength, abs=1e-8) for r in strength.collect()} == dict(zip(players, solved[len(puzzles):]))


def test_equal_scores_and_no_games(spark):
    same = spark.createDataFrame([("a", 1, 4), ("b", 1, 4), ("a", 2, 4)], GAMES)
    assert {r.difficulty for r in adjusted_difficulty(same)[0].collect()} == {4.0}
    assert adjusted_difficulty(same.where("false"))[0].count() == 0


def test_account_groups_equal_a_plain_search(spark):
    draw, cells = random.Random(6), [0, 1, 2]
    grids = [[[draw.choice(cells) for _ in range(5)]] for _ in range(60)] + [[[0] * 5] * 7]
    games = [(f"u{draw.randrange(70)}", draw.randrange(6), draw.choice(grids)) for _ in range(900)]
    games += [(f"u{u}", p, grids[0]) for u in range(70) for p in range(6)]  # a grid that everybody has
    games += [(f"copy{u}", p, [[p % 3, 2, 1, 0, 1], [2] * 5]) for u in range(10) for p in range(3)] + [("copy1", 2, None), ("copy2", None, grids[1])]
    holders = defaultdict(set)
    for user, puzzle, grid in games:
        if puzzle is not None and grid is not None:
            holders[puzzle, str(grid)].add(user)
    common = defaultdict(set)
    for (puzzle, _), users in holders.items():
        if len(users) <= 10:
            for pair in combinations(sorted(users), 2):
                common[pair].add(puzzle)
    links = [pair for pair, puzzles in common.items() if len(puzzles) >= 2]
    group = {u: u for pair in links for u in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    expected = {(u, g, sum(x == g for x in group.values()), sum(u in pair for pair in links)) for u, g in group.items()}
    found = account_groups(spark.createDataFrame(games * 2, "user_id string, puzzle bigint, attempts array<array<int>>"))
    assert {tuple(r) for r in found.collect()} == expected and any(x[0] == "copy9" and x[2] == 10 for x in expected)


def test_results_compared_with_all_others(spark):
    draw = random.Random(5)
    games = [(f"u{u}", p, draw.choice(["3", "4", "X"])) for u in range(40) for p in range(3) if draw.random() < 0.7] + [("solo", 9, "2")]
    games = [(*g, [[int(g[2] == "X"), draw.randrange(2), 0, 0, 0]]) for g in games]
    expected = set()
    for user, puzzle, score, grid in games:
        others = [g for g in games if g[1] == puzzle and g[0] != user]
        counts = [sum(g[2] < score for g in others), sum(g[2] == score for g in others), sum(g[2] > score for g in others)]
        expected.add((user, puzzle, score, len(others) + 1, *counts, sum(g[2:] == (score, grid) for g in others)))
    found = compare_results(spark.createDataFrame(games, "user_id string, puzzle bigint, score string, attempts array<array<int>>"))
    assert {tuple(r) for r in found.collect()} == expected


def test_sharing_rates(spark):
    draw = random.Random(7)
    shared = [(f"u{u}", p) for u in range(30) for p in range(8) if p != 5 and draw.random() < 0.6] * 2 + [("u1", None), ("far", 20)]
    played = set(shared)
    expected = set()
    for p in range(-1, 22):
        regulars = {u for u, q in played if q == p - 1} & {u for u, q in played if q == p + 1}
        if regulars:
            own = sum((u, p) in played for u in regulars)
            expected.add((p, len(regulars), own, own / len(regulars), 4.5 if p == 3 else None))
    games = spark.createDataFrame([(3, 4), (3, 5)], "puzzle bigint, score int")
    found = {tuple(r) for r in sharing_rates(spark.createDataFrame(shared, "user_id string, puzzle bigint"), games).collect()}
    assert found == expected and any(x[0] == 5 and x[2] == 0 for x in expected)


def test_long_chains_become_one_group(spark):
    names = [f"n{i:03}" for i in range(90)]
    random.Random(1).shuffle(names)
    links = spark.createDataFrame([*zip(names, names[1:]), ("x", "y")], "a string, b string")
    assert {r.node: r.group for r in groups_of(links).collect()} == dict.fromkeys(names, "n000") | {"x": "x", "y": "x"}
    assert groups_of(links.where("false")).count() == 0


def changes_by_hand(hours):
    out, up, down, up_since, down_since = [], 0.0, 0.0, None, None
    for i, (hour, posts) in enumerate(hours):
        if i < 7 * 24:
            continue
        usual = sorted(hours[i - 24 * d][1] for d in range(1, 8))[3]
        x = (posts - usual) / (math.sqrt(max(usual, 1)) + usual / 10)
        up_since, down_since = up_since if up > 0 else hour, down_since if down > 0 else hour
        up, down = max(0, up + x - 0.5), max(0, down - x - 0.5)
        if up > 5:
            out.append((hour, "up", up_since, posts, usual))
            up = 0
        if down > 5:
            out.append((hour, "down", down_since, posts, usual))
            down = 0
    return out


def test_trusted_results_take_one_shuffle_and_odd_rows_keep_their_reasons(spark):
    t, win, other = dt.datetime(2022, 6, 1), [[0, 0, 0, 0, 1], [2] * 5], [[1] * 5, [2] * 5]

    def row(id_, user, puzzle="350", grid=win, message="Wordle", count=2, created=t):
        return id_, created, t, user, puzzle, count, message, grid

    rows = [(row(1, "a"), None), (row(1, "a"), "repeat"), (row(2, "a"), "repeat"), (row(3, "a", message="RT @b"), "retweet"),
            (row(4, "b"), "conflict"), (row(5, "b", grid=other), "conflict"), (row(6, None), "repeat"), (row(7, "c", "x"), "inconsistent"),
            (row(8, "c", grid=None), "inconsistent"), (row(9, "d", count=None), None), (row(10, "d"), "repeat"), (row(None, "e", message=None), None),
            (row(11, "e", created=t + dt.timedelta(1)), "repeat"), (row(12, "e", "\u0663\u0665\u0661"), None)]
    judged = judge_results(spark.createDataFrame([r for r, _ in rows], schemas.RESULTS))
    found = judged.select(*schemas.RESULT_COLUMNS, "reason").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*r, reason)) for r, reason in rows)
    plan = judged.where("reason is null")._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate(") == 2  # partial and final
