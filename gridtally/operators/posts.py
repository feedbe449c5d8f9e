"""Operators on decoded posts: projection, dates, language and keyword filters,
and removal of repeated stream records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally import schemas
from gridtally.functions import columns as C
from gridtally.operators.rows import keep_rows
from gridtally.sources.records import decode_payload


def flatten_posts(decoded: DataFrame, post: str = "post", keep: Sequence[str] = ()) -> DataFrame:
    """Projects a decoded post struct to ``id``, ``created_at`` (text),
    ``user_id`` (``user.id_str``) and ``message`` (``text``)."""
    p = F.col(post)
    return decoded.select(
        *keep,
        p["id"].alias("id"),
        p["created_at"].alias("created_at"),
        p["user"]["id_str"].alias("user_id"),
        p["text"].alias("message"),
    )


def decode_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stream records to the four post fields the results job uses.

    One row per record.  Undecodable payloads give nulls in all four columns.
    ``keep`` names record columns (such as ``arrival_ts``) carried along.
    """
    return flatten_posts(decode_payload(raw), keep=keep)


def flatten_archive_posts(decoded: DataFrame) -> DataFrame:
    """Archive lines with their decoded post struct, as the post columns."""
    p = F.col("post")
    return decoded.select(
        "object_key",
        "line_number",
        p["id"].alias("id"),
        p["created_at"].alias("created_at"),
        p["user"]["id_str"].alias("user_id"),
        p["user"]["screen_name"].alias("screen_name"),
        p["lang"].alias("lang"),
        p["text"].alias("message"),
    )


def decode_capture_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`decode_posts`, plus ``lang`` and ``screen_name`` used to capture posts."""
    decoded = decode_payload(raw)
    p = F.col("post")
    return decoded.select(
        *keep,
        p["id"].alias("id"),
        p["created_at"].alias("created_at"),
        p["user"]["id_str"].alias("user_id"),
        p["user"]["screen_name"].alias("screen_name"),
        p["lang"].alias("lang"),
        p["text"].alias("message"),
    )


def parse_created_at(posts: DataFrame, source: str = "created_at", target: str = "created_at") -> DataFrame:
    """Provider date text to a UTC timestamp; other formats and offsets become null."""
    return posts.withColumn(target, C.parse_provider_date(source))


def with_processed_at(posts: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Stamps the time the rows are stored, whole seconds, one value per query run."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return posts.withColumn("processed_at", F.date_trunc("second", stamp))


def filter_language(posts: DataFrame, languages: Sequence[str] = ("en",), lang: str = "lang") -> DataFrame:
    """Keeps posts whose language tag equals one of ``languages`` exactly."""
    return keep_rows(posts, lambda r: r[lang].isin(*languages))


def with_daily_puzzle(posts: DataFrame, created_at: str = "created_at") -> DataFrame:
    """Puzzle number of the post's UTC creation day and that day's search keyword."""
    puzzle = C.puzzle_number(F.to_date(created_at))
    return posts.withColumns(
        {"puzzle": puzzle, "keyword": F.concat(F.lit("Wordle "), puzzle.cast("string"))}
    )


# A word is a maximal run of letters and digits; everything else separates words.
WORD_SEPARATORS = r"[^\p{L}\p{Nd}]+"


def has_daily_keyword(text: str, puzzle: str) -> Column:
    """Text holds 'wordle' and the puzzle number as whole words, case-insensitive."""
    words = F.split(F.lower(F.col(text)), WORD_SEPARATORS)
    return F.array_contains(words, "wordle") & F.array_contains(words, F.col(puzzle).cast("string"))


def filter_daily_keyword(posts: DataFrame, text: str = "message", created_at: str = "created_at") -> DataFrame:
    """Keeps posts carrying their own UTC day's keyword, so it rolls over at midnight
    by event time.  Null text or creation time drops the post."""
    with_puzzle = with_daily_puzzle(posts, created_at).withColumn("_daily", has_daily_keyword(text, "puzzle"))
    return keep_rows(with_puzzle, lambda r: r["_daily"]).drop("keyword", "_daily")


def sequence_order(sequence_number: str = "sequence_number") -> Column:
    """Stream sequence numbers compared as numbers of any length: by digits, then as text."""
    digits = F.ltrim(F.col(sequence_number), F.lit("0"))
    return F.struct(F.length(digits).alias("length"), digits.alias("digits"))


def first_delivery_per_post(records: DataFrame) -> DataFrame:
    """One record per post id: smallest ``arrival_ts``, then smallest sequence number.

    Records without a decodable id are kept once per (``shard_id``,
    ``sequence_number``).  The choice is a ``min`` over a struct, so Spark
    combines map-side and a post repeated very often costs no more than one
    row per task and key.
    """
    order = F.struct(
        F.col("arrival_ts").alias("a"), sequence_order().alias("s"), F.col("shard_id").alias("shard_id"),
        F.col("sequence_number").alias("sequence_number"),
    )
    own = [F.when(F.col("id").isNull(), F.col(c)).alias(f"_{c}") for c in ("shard_id", "sequence_number")]
    return records.groupBy("id", *own).agg(F.min(order).alias("first")).select(
        "first.shard_id", "first.sequence_number", "id", F.col("first.a").alias("arrival_ts"))


def dedupe_post_records(raw: DataFrame) -> DataFrame:
    """Drops repeated stream records so each post id is delivered once."""
    decoded = decode_payload(raw, schemas.POST_FIELDS).select(
        "shard_id", "sequence_number", F.col("post.id").alias("id"), "arrival_ts"
    )
    return first_delivery_per_post(decoded)
