"""Extraction of a puzzle result from a post's text, as native column expressions.

Three independent searches over the message: the first header gives the puzzle id and the claimed number of
attempts ``n``; the grid is the first run of ``n`` rows anywhere; and the
layout check asks that some header, a blank line and ``n`` rows occur
together.  Patterns that depend on ``n`` are written as a ``CASE`` over six
literal regular expressions, so each is compiled once per task and the whole
parser stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import columns as C
from gridtally.functions import patterns as P
from gridtally.operators.rows import keep_rows

# Reasons a record yields no result, in the order the steps run.
REASONS = ("json", "fields", "date", "header", "grid", "layout")


def header_text(message: str | Column, max_id_digits: int = P.MAX_ID_DIGITS) -> Column:
    """First header in the message, or null.  Messages without 'Wordle' skip the regex."""
    m = C.col_of(message)
    found = F.regexp_extract(m, P.header_pattern(max_id_digits), 0)
    return F.when(m.contains("Wordle") & (found != ""), found)


def header_wordle_id(header: str | Column, max_id_digits: int = P.MAX_ID_DIGITS) -> Column:
    """Puzzle id as written in the header, leading zeros and script kept."""
    return F.regexp_extract(C.col_of(header), P.header_id_pattern(max_id_digits), 0)


def header_attempts(header: str | Column) -> Column:
    """Claimed attempts: the character before the final '/6'; 'X' (a loss) counts 6."""
    claim = F.substring(C.col_of(header), -3, 1)
    return F.when(claim == "X", F.lit(6)).otherwise(claim.try_cast("int"))


def _by_attempts(attempts: Column, build) -> Column:
    expr = None
    for n in range(1, P.MAX_ATTEMPTS + 1):
        expr = (F.when(attempts == n, build(n)) if expr is None else expr.when(attempts == n, build(n)))
    return expr


def grid_text(message: str | Column, attempts: str | Column) -> Column:
    """First run of ``attempts`` five-square rows joined by single line feeds, or null."""
    m, n = C.col_of(message), C.col_of(attempts)
    found = _by_attempts(n, lambda k: F.regexp_extract(m, P.grid_pattern(k), 0))
    return F.when(found != "", found)


def layout_ok(message: str | Column, attempts: str | Column, max_id_digits: int = P.MAX_ID_DIGITS) -> Column:
    """Some header, exactly '\\n\\n', then ``attempts`` rows, somewhere in the message."""
    m, n = C.col_of(message), C.col_of(attempts)
    matched = _by_attempts(n, lambda k: m.rlike(P.layout_pattern(k, max_id_digits)))
    return F.coalesce(m.contains("\n\n") & matched, F.lit(False))


def with_header(posts: DataFrame, message: str = "message", max_id_digits: int = P.MAX_ID_DIGITS) -> DataFrame:
    """Adds ``wordle_id`` and ``attempts_count`` from the first header (null if none)."""
    h = posts.withColumn("_header", header_text(message, max_id_digits))
    return h.withColumns(
        {"wordle_id": header_wordle_id("_header", max_id_digits), "attempts_count": header_attempts("_header")}
    ).drop("_header")


def extract_headers(posts: DataFrame, message: str = "message", max_id_digits: int = P.MAX_ID_DIGITS) -> DataFrame:
    """One row per post with a header: ``id``, ``wordle_id``, ``attempts_count``."""
    found = with_header(posts, message, max_id_digits).select("id", "wordle_id", "attempts_count")
    return keep_rows(found, lambda r: r["attempts_count"].isNotNull())


def extract_grids(posts: DataFrame, message: str = "message") -> DataFrame:
    """One row per post with a header and a grid: ``id`` and the matched ``grid`` text."""
    h = with_header(posts, message)
    found = h.withColumn("grid", grid_text(message, "attempts_count")).select("id", "grid")
    return keep_rows(found, lambda r: r["grid"].isNotNull())


def check_layout(posts: DataFrame, message: str = "message") -> DataFrame:
    """One row per post with a header: ``id`` and ``layout_ok``."""
    h = keep_rows(with_header(posts, message), lambda r: r["attempts_count"].isNotNull())
    return h.select("id", layout_ok(message, "attempts_count").alias("layout_ok"))


def encode_grids(posts: DataFrame, message: str = "message") -> DataFrame:
    """One row per post with a grid: ``id`` and the grid as int rows."""
    found = extract_grids(posts, message)
    return found.select("id", C.grid_from_squares("grid").alias("attempts"))


def with_result_parts(posts: DataFrame, message: str = "message", max_id_digits: int = P.MAX_ID_DIGITS) -> DataFrame:
    """Adds every intermediate of extraction: header fields, grid text and layout flag."""
    h = with_header(posts, message, max_id_digits)
    g = h.withColumn("_grid", grid_text(message, "attempts_count"))
    return g.withColumn(
        "_layout", F.when(F.col("_grid").isNotNull(), layout_ok(message, "attempts_count", max_id_digits))
    )


def with_results(posts: DataFrame, message: str = "message", max_id_digits: int = P.MAX_ID_DIGITS) -> DataFrame:
    """Adds ``results``: struct(wordle_id, attempts_count, attempts), or null if any check fails."""
    parts = with_result_parts(posts, message, max_id_digits)
    ok = F.coalesce(F.col("_layout"), F.lit(False))
    result = F.struct(
        F.col("wordle_id"),
        F.col("attempts_count"),
        C.grid_from_squares("_grid").alias("attempts"),
    )
    return parts.withColumn("results", F.when(ok, result)).drop(
        "_grid", "_layout", "wordle_id", "attempts_count"
    )


def keep_parsed(posts: DataFrame) -> DataFrame:
    """Rows whose ``results`` is not null (the parse is not repeated in a filter)."""
    return keep_rows(posts, lambda r: r["results"].isNotNull())


def extract_results(posts: DataFrame, message: str = "message", max_id_digits: int = P.MAX_ID_DIGITS) -> DataFrame:
    """At most one result per post: ``id``, ``wordle_id``, ``attempts_count``, ``attempts``."""
    parsed = keep_parsed(with_results(posts, message, max_id_digits).select("id", "results"))
    return parsed.select("id", "results.wordle_id", "results.attempts_count", "results.attempts")


def own_grid(message: str | Column, attempts: str | Column = "attempts_count") -> Column:
    """The grid right below the first header: ``attempts`` rows after exactly
    '\\n\\n', or null when no such rows follow it."""
    m, n = C.col_of(message), C.col_of(attempts)
    header = header_text(m)
    rest = F.substring(m, F.instr(m, header) + F.length(header), F.length(m) + 1)
    found = _by_attempts(n, lambda k: F.regexp_extract(rest, "^\\n\\n(" + P.grid_pattern(k) + ")", 1))
    return F.when(found != "", C.grid_from_squares(found))


def failure_reason(parts_ok: dict[str, Column]) -> Column:
    """First failing step among ``REASONS`` given a flag per step, or null when all pass."""
    expr = None
    for reason in REASONS:
        failed = ~F.coalesce(parts_ok[reason], F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr
