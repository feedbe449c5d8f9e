"""Grids as whole numbers: two bits a cell, row by row from the top.

An absent cell is 0 and the cell values 0, 1 and 2 are 1, 2 and 3, so numbers
sort as grids do: cell by cell, a shorter grid before its extensions.  Six rows
of five cells take 60 bits.  Grouping by a number shuffles and compares eight
bytes instead of nested arrays.  Grids of another shape have no number; they
are grouped as arrays beside the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import patterns
from gridtally.functions.columns import col_of

ROW = 5
CELLS = patterns.MAX_ATTEMPTS * ROW

#: Columns that name a grid together; at most one of them is not null.
KEY = ["grid_number", "odd_grid"]


def grid_number(grid: str | Column) -> Column:
    """The grid's number, or null for a null grid and for one that is no list of up to six rows of five cells from 0 to 2."""
    g = col_of(grid)
    fits = (F.size(g) <= patterns.MAX_ATTEMPTS) & F.forall(g, lambda row: F.size(row) == ROW)
    # A null cell, or one beyond 2, makes the sum null.
    number = F.aggregate(F.flatten(g), F.lit(0).cast("bigint"), lambda sum_, cell: F.when(
        cell.between(0, 2), F.shiftleft(sum_, 2) + cell + 1))
    return F.when(fits, F.call_function("shiftleft", number, 2 * (CELLS - ROW * F.size(g))))


def grid_of_number(number: str | Column) -> Column:
    """The grid that has this number."""
    n = col_of(number)

    def cell(at: Column) -> Column:
        return F.call_function("shiftright", n, 2 * (CELLS - 1 - at)).bitwiseAND(3).cast("int") - 1

    rows = F.filter(F.sequence(F.lit(0), F.lit(CELLS - ROW), F.lit(ROW)), lambda first: cell(first) >= 0)
    return F.transform(rows, lambda first: F.transform(F.sequence(F.lit(0), F.lit(ROW - 1)), lambda i: cell(first + i)))


def with_grid_key(rows: DataFrame, grid: str = "attempts") -> DataFrame:
    """Replaces the grid column by the two columns of ``KEY``."""
    rows = rows.withColumn(KEY[0], grid_number(grid))
    return rows.withColumn(KEY[1], F.when(F.col(KEY[0]).isNull(), F.col(grid))).drop(grid)


def with_grid(rows: DataFrame, grid: str = "attempts") -> DataFrame:
    """Undoes :func:`with_grid_key`."""
    back = F.when(F.col(KEY[0]).isNotNull(), grid_of_number(KEY[0])).otherwise(F.col(KEY[1]))
    return rows.withColumn(grid, back).drop(*KEY)


def has_grid() -> Column:
    """Whether the columns of ``KEY`` name a grid."""
    return F.col(KEY[0]).isNotNull() | F.col(KEY[1]).isNotNull()
