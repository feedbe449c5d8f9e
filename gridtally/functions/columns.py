"""Reusable column expressions for times, puzzle numbers and grids.

A grid is ``array<array<int>>``: one inner array of five cells per attempt,
top row first, with 0 for an empty square, 1 for yellow and 2 for green.
Grids are grouped, sorted and compared as values, so light and dark themes
are equal and no JSON text is ever compared.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import patterns

# Day of puzzle number 0; puzzle n is played on this date plus n days (UTC).
PUZZLE_EPOCH = "2021-06-19"

# Provider date format, e.g. 'Thu Feb 03 13:39:10 +0000 2022'.  The weekday is
# checked for shape only; the rest is parsed after the first four characters.
PROVIDER_DATE_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
)
PROVIDER_DATE_TAIL = "MMM dd HH:mm:ss '+0000' yyyy"


def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def one_second() -> Column:
    return F.expr("INTERVAL 1 SECOND")


# Row of an all-green (winning) attempt.
WIN_ROW = [2, 2, 2, 2, 2]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------- time


def parse_provider_date(text: str | Column) -> Column:
    """'EEE MMM dd HH:mm:ss +0000 yyyy' text to a UTC timestamp; anything else is null."""
    t = col_of(text)
    parsed = F.try_to_timestamp(F.substring(t, 5, 40), F.lit(PROVIDER_DATE_TAIL))
    return F.when(t.rlike(PROVIDER_DATE_SHAPE), parsed)


def hour_end(ts: str | Column) -> Column:
    """Smallest whole hour not before ``ts``: hourly windows are closed on the right."""
    t = col_of(ts)
    start = F.date_trunc("hour", t)
    return F.when(start == t, start).otherwise(start + one_hour())


def hour_window_label(end: str | Column) -> Column:
    """Display label of a window: its end, but midnight shows as 23:59:59 of the day before."""
    e = col_of(end)
    return F.when(e == F.date_trunc("day", e), e - one_second()).otherwise(e)


def day_total_bucket(ts: str | Column) -> Column:
    """First hour T whose day-to-date total includes a row created at ``ts``.

    The total of hour T holds rows of the UTC day of ``T - 1 second`` created
    at or before T.  A row at exactly midnight therefore closes the old day's
    last window but opens the new day's totals at 01:00.
    """
    t = col_of(ts)
    return F.greatest(hour_end(t), F.date_trunc("day", t) + one_hour())


def totals_day(hour: str | Column) -> Column:
    """UTC day whose running totals the hour T reports: the date of T - 1 second."""
    return F.to_date(col_of(hour) - one_second())


def puzzle_number(day: str | Column) -> Column:
    """Puzzle of a UTC date: whole days since the puzzle epoch."""
    return F.datediff(col_of(day), F.lit(PUZZLE_EPOCH).cast("date"))


# ------------------------------------------------------------------ numbers in text


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the
    Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(text: str | Column) -> Column:
    """Rewrite decimal digits of any script (full-width, Arabic-Indic, ...) as ASCII."""
    src, dst = _decimal_digit_map()
    return F.translate(col_of(text), src, dst)


def decimal_value(text: str | Column) -> Column:
    """Puzzle id text read as a number: Unicode digits allowed, leading zeros ignored."""
    return ascii_digits(text).try_cast("int")


# -------------------------------------------------------------------------- grids


def grid_from_squares(grid_text: str | Column) -> Column:
    """Matched grid text (rows of five squares joined by '\\n') to int rows."""
    digits = F.translate(col_of(grid_text), patterns.SQUARES, patterns.SQUARE_DIGITS)
    return F.transform(
        F.split(digits, "\n"),
        lambda row: F.transform(
            F.sequence(F.lit(1), F.lit(5)), lambda i: F.substring(row, i, 1).cast("int")
        ),
    )


def json_grid_map(json_text: str | Column) -> Column:
    """Stored grid JSON object read as a map of row key to cells kept as text,
    so that numbers and numeric strings are both accepted."""
    return F.from_json(col_of(json_text), "map<string,string>")


def grid_from_map(grid_map: str | Column) -> Column:
    """Rows under keys '1' to '6' in order, absent keys skipped, cells as ints.

    A null map (null or unreadable JSON) gives a null grid; a map with none of
    the keys gives an empty grid.
    """
    m = col_of(grid_map)
    rows = F.array(*[
        F.from_json(F.try_element_at(m, F.lit(str(k))), "array<string>") for k in range(1, patterns.MAX_ATTEMPTS + 1)])
    present = F.filter(rows, lambda r: r.isNotNull())
    as_ints = F.transform(present, lambda r: F.transform(r, lambda c: c.try_cast("double").try_cast("int")))
    return F.when(m.isNotNull(), as_ints)


def _grid_from_int_map(json_text: Column) -> Column:
    """Fast path: cells already JSON numbers.  Rows are assembled with
    ``flatten`` over six optional single-row arrays, all code-generated; null
    when the text is not an object of integer arrays."""
    m = F.from_json(json_text, "map<string,array<int>>")
    no_rows = F.array().cast("array<array<int>>")
    rows = []
    for k in range(1, patterns.MAX_ATTEMPTS + 1):
        row = F.try_element_at(m, F.lit(str(k)))
        rows.append(F.when(row.isNotNull(), F.array(row)).otherwise(no_rows))
    return F.when(m.isNotNull(), F.flatten(F.array(*rows)))


def grid_from_json(json_text: str | Column) -> Column:
    """Stored grid JSON text to int rows (keys '1' to '6' in order, absent keys skipped).

    Objects that hold nothing but rows of whole numbers take the fast path.
    For all others each value is read as text first, so that keys besides '1'
    to '6' may hold anything, and cells are cast to ints.
    """
    text = col_of(json_text)
    fast = F.when(~text.rlike("[.a-zA-Z]"), _grid_from_int_map(text))
    return F.when(fast.isNotNull(), fast).when(text.isNotNull(), grid_from_map(json_grid_map(text)))


def grid_to_json(grid: str | Column) -> Column:
    """Grid to the stored JSON object text: rows keyed '1', '2', ... in order."""
    g = col_of(grid)
    entries = F.transform(g, lambda row, i: F.struct((i + 1).cast("string").alias("k"), row.alias("v")))
    return F.when(g.isNotNull(), F.to_json(F.map_from_entries(entries)))


def render_grid(grid: str | Column) -> Column:
    """Grid back to emoji text: 0 ⬜, 1 🟨, 2 🟩; rows joined by '   \\n   '."""
    squares = F.array(F.lit(patterns.EMPTY_LIGHT), F.lit(patterns.YELLOW), F.lit(patterns.GREEN))
    rows = F.transform(
        col_of(grid),
        lambda row: F.array_join(F.transform(row, lambda c: F.try_element_at(squares, c + 1)), ""),
    )
    return F.array_join(rows, "   \n   ")


def win_row() -> Column:
    return F.array(*[F.lit(v) for v in WIN_ROW])


def grid_disagrees(attempts_count: str | Column, grid: str | Column) -> Column:
    """Whether a grid cannot belong to its header: it is null, has another number of rows
    than claimed, or claims a win (fewer than six attempts) without ending all green."""
    n, g = col_of(attempts_count), col_of(grid)
    ends_green = F.coalesce(F.try_element_at(g, F.lit(-1)) == win_row(), F.lit(False))
    return g.isNull() | (F.size(g) != n) | ((n < 6) & ~ends_green)


def score(attempts_count: str | Column, grid: str | Column, legacy_sixth_row: bool = False) -> Column:
    """Score of a result: the attempt count as text, or 'X' for a lost game.

    A game is lost when six attempts are claimed and the sixth row is not all
    green.  ``legacy_sixth_row`` reproduces an older scoring in which any
    sixth row counted as a loss, so that '6' never appeared for full grids.
    """
    n = col_of(attempts_count)
    sixth = F.try_element_at(col_of(grid), F.lit(6))
    lost = (n == 6) & sixth.isNotNull()
    if not legacy_sixth_row:
        lost = lost & ~F.coalesce(sixth == win_row(), F.lit(False))
    return F.when(lost, F.lit("X")).otherwise(n.cast("string"))
