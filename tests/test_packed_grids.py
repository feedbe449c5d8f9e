"""Grids as numbers: order, round trip, and the grids that have none.  All grids are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridtally.functions.packed_grids import KEY, grid_number, grid_of_number, with_grid, with_grid_key

GRIDS = "g array<array<int>>"


def test_numbers_sort_and_return_as_their_grids(spark):
    draw = random.Random(4)
    grids = [[[draw.randrange(3) for _ in range(5)] for _ in range(draw.randrange(7))] for _ in range(500)]
    grids += [[], [[0] * 5], [[0] * 5] * 6, [[2] * 5] * 6, [[0, 0, 0, 0, 1]], [[0] * 5, [0] * 5]]
    rows = spark.createDataFrame([(g,) for g in grids], GRIDS).withColumn("n", grid_number("g"))
    rows = rows.withColumn("back", grid_of_number("n")).distinct().orderBy("n").collect()
    assert all(r.back == r.g for r in rows)
    assert [r.g for r in rows] == sorted([r.g for r in rows]) and len({r.n for r in rows}) == len(rows)


def test_other_grids_are_kept_beside_the_numbers(spark):
    other = [
        None, [[0] * 5] * 7, [[0] * 4], [[0] * 4, [0] * 6], [[3, 0, 0, 0, 0]], [[-1, 0, 0, 0, 0]], [[12, 0, 0, 0, None]], [None],
        [[None] * 5], [[0, 0, 0, 0, None]], [[]]]
    rows = spark.createDataFrame([(i, g) for i, g in enumerate([*other, [[1] * 5]])], f"i int, {GRIDS}")
    keyed = with_grid_key(rows, "g")
    assert [r.i for r in keyed.where(F.col(KEY[0]).isNotNull()).collect()] == [len(other)]
    assert {r.i: r.g for r in with_grid(keyed, "g").collect()} == dict(enumerate([*other, [[1] * 5]]))
