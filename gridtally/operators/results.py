"""From raw records to results rows, and operators on the stored results table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.functions import columns as C
from gridtally.operators import extract as X
from gridtally.operators import posts as P
from gridtally.operators.rows import keep_rows


def project_results(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpacks ``results`` into the results table's eight columns."""
    return parsed.select(
        *keep,
        "id", "created_at", "processed_at", "user_id",
        "results.wordle_id", "results.attempts_count", "message", "results.attempts",
    )


def process_posts(raw: DataFrame, now: dt.datetime | None = None, keep: tuple[str, ...] = (),
                  max_id_digits: int = 3, observation: Observation | None = None, all_records: bool = False) -> DataFrame:
    """Stateless path from raw records to results rows, for batch and stream alike.

    Decode the payload, parse the creation date, stamp ``processed_at``,
    extract the result and keep records with a result and every required
    field.  Undecodable or invalid records are dropped and never fail the job.
    With an ``observation``, the same pass also counts ``records`` and
    ``not_posts`` (records that are not a JSON object with an id).
    With ``all_records``, the dropped ones stay as rows that hold nothing but the
    columns of ``keep``, so that one pass over the records serves both.
    """
    posts = P.decode_posts(raw, keep=keep)
    if observation is not None:
        posts = posts.observe(
            observation, F.count(F.lit(1)).alias("records"), F.count_if(F.col("id").isNull()).alias("not_posts")
        )
    posts = P.parse_created_at(posts)
    posts = P.with_processed_at(posts, now)
    parsed = X.with_results(posts, max_id_digits=max_id_digits)
    required = ["id", "created_at", "processed_at", "user_id", "message", "results"]
    kept = keep_rows(parsed, lambda r: reduce(lambda a, b: a & b, [r[c].isNotNull() for c in required]), keep if all_records else ())
    return project_results(kept, keep)


def unparsed_with_reason(raw: DataFrame, keep: tuple[str, ...] = ("shard_id", "sequence_number")) -> DataFrame:
    """Every record that yields no result, with the first step that failed.

    Steps: 'json' (no JSON object with an id), 'fields' (null text, user id or
    creation date), 'date' (creation date does not parse), 'header', 'grid',
    'layout'.  Also carries the parsed ``created_at`` for grouping by hour.
    """
    posts = P.decode_posts(raw, keep=keep).withColumnRenamed("created_at", "created_at_text")
    posts = posts.withColumn("created_at", C.parse_provider_date("created_at_text"))
    parts = X.with_result_parts(posts)
    flags = {
        "json": F.col("id").isNotNull(),
        "fields": F.col("message").isNotNull() & F.col("user_id").isNotNull() & F.col("created_at_text").isNotNull(),
        "date": F.col("created_at").isNotNull(),
        "header": F.col("attempts_count").isNotNull(),
        "grid": F.col("_grid").isNotNull(),
        "layout": F.col("_layout"),
    }
    tagged = parts.withColumn("reason", X.failure_reason(flags)).select(*keep, "reason", "message", "created_at")
    return keep_rows(tagged, lambda r: r["reason"].isNotNull())


def require_fields(results: DataFrame, on_invalid: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Splits rows into those with every required field and the rest.

    The second frame has ``id`` and ``missing``, the first null required
    column in table order.  With ``on_invalid='fail'`` the passing frame
    raises on the first failing row when it is evaluated.
    """
    missing = None
    for name in schemas.REQUIRED_RESULT_COLUMNS:
        cond = F.col(name).isNull()
        missing = F.when(cond, F.lit(name)) if missing is None else missing.when(cond, F.lit(name))
    tagged = results.withColumn("_missing", missing)
    if on_invalid == "fail":
        checked = tagged.withColumn(
            "_check",
            F.when(
                F.col("_missing").isNotNull(),
                F.raise_error(F.concat(F.lit("results row without required field "), F.col("_missing"))),
            ),
        )
        passing = checked.where(F.col("_check").isNull()).drop("_check", "_missing")
    elif on_invalid == "drop":
        passing = tagged.where(F.col("_missing").isNull()).drop("_missing")
    else:
        raise ValueError("on_invalid must be 'drop' or 'fail'")
    quarantined = tagged.where(F.col("_missing").isNotNull()).select("id", F.col("_missing").alias("missing"))
    return passing, quarantined


def typed_results(stored: DataFrame) -> DataFrame:
    """Stored rows with the JSON grid read back into int rows (all rows kept)."""
    return stored.withColumn("attempts", C.grid_from_json("attempts"))


def normalize_stored_results(stored: DataFrame) -> DataFrame:
    """Typed grids, rows missing a required field dropped, plus ``created_date``."""
    typed = typed_results(stored).na.drop(subset=schemas.REQUIRED_RESULT_COLUMNS)
    return typed.select(*schemas.RESULT_COLUMNS, F.to_date("created_at").alias("created_date"))


def _first_store_order() -> Column:
    return F.struct(
        F.col("processed_at").isNull().alias("pn"),
        F.col("processed_at").alias("p"),
        F.col("message").isNull().alias("mn"),
        F.col("message").alias("m"),
        F.col("attempts").isNull().alias("an"),
        F.col("attempts").alias("a"),
        *[F.col(c).alias(c) for c in schemas.RESULT_COLUMNS],
    )


def dedupe_stored_results(stored: DataFrame) -> DataFrame:
    """One row per post id: the first store (smallest ``processed_at``), then the
    smallest message, then attempts, nulls last.

    ``min`` over an ordering struct is a map-side combinable aggregate, so an
    id stored very often does not gather its copies in one task.
    """
    return one_row_per_id(stored)


def duplicate_results_report(stored: DataFrame) -> DataFrame:
    """Post ids stored more than once: copies, distinct whole rows, processing span.

    Distinct rows are counted exactly via a first grouping by the whole row,
    which also collapses hot repeated rows map-side.
    """
    whole_rows = stored.groupBy(*schemas.RESULT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = whole_rows.groupBy("id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_copies"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "id",
        F.col("copies").cast("bigint").alias("copies"),
        "distinct_copies",
        "first_processed_at",
        "last_processed_at",
    )


def one_row_per_id(results: DataFrame) -> DataFrame:
    """One row per post id (the first store), combined map-side so a post
    delivered very often never gathers its copies in one task."""
    best = results.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(_first_store_order()).alias("b"))
    return best.select(*[F.col(f"b.{c}").alias(c) for c in schemas.RESULT_COLUMNS])


def upsert_results(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merges new results into stored ones so that each post id is stored once.

    A new row replaces stored rows with its id; among stored rows of one id
    the first store wins.  Both inputs have the results table's columns with
    typed grids.  Merging the same input again gives the same table.
    """
    marked_old = stored.select(*schemas.RESULT_COLUMNS, F.lit(1).alias("_src"))
    marked_new = new.select(*schemas.RESULT_COLUMNS, F.lit(0).alias("_src"))
    both = marked_old.unionByName(marked_new).where(F.col("id").isNotNull())
    order = F.struct(F.col("_src").alias("src"), _first_store_order().alias("o"))
    best = both.groupBy("id").agg(F.min(order).alias("b"))
    return best.select(*[F.col(f"b.o.{c}").alias(c) for c in schemas.RESULT_COLUMNS])
