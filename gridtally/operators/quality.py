"""Why posts are lost: classifying records without a result by the text
variant that broke the parse, so the parser can be extended where it pays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import columns as C
from gridtally.functions import patterns as P
from gridtally.operators import results as R

HIGH_CONTRAST = "🟧🟦"  # orange and blue squares of the high-contrast theme
VARIATION_SELECTOR = "️"
TITLE_NUMBER = rf"{P.WHITESPACE}{P.DIGIT}{{1,3}}{P.WHITESPACE}[1-6X]/6"

# Variants in the order they are tested; the first that matches names the loss.
VARIANTS = (
    ("hard_mode", lambda m: m.rlike(P.HEADER + r"\*")),
    ("crlf", lambda m: m.contains("\r\n")),
    ("variation_selector", lambda m: m.contains(VARIATION_SELECTOR)),
    ("high_contrast", lambda m: m.rlike(f"[{HIGH_CONTRAST}]")),
    ("single_line_break", lambda m: m.rlike(P.HEADER + rf"\n[{P.SQUARES}]")),
    ("hash_number", lambda m: m.rlike(rf"Wordle{P.WHITESPACE}#{P.DIGIT}")),
    ("lower_case_title", lambda m: m.rlike("(?i)wordle" + TITLE_NUMBER) & ~m.rlike(P.HEADER)),
    ("long_puzzle_id", lambda m: m.rlike(rf"Wordle{P.WHITESPACE}{P.DIGIT}{{4,}}{P.WHITESPACE}[1-6X]/6")),
)


def loss_variant(message: str | Column) -> Column:
    """The first variant in ``VARIANTS`` that the message shows, else 'other'."""
    m = C.col_of(message)
    expr = None
    for name, test in VARIANTS:
        cond = F.coalesce(test(m), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def parse_losses_by_variant(raw: DataFrame) -> DataFrame:
    """Per window end and failed step ('header', 'grid' or 'layout'), records
    with a decodable post, text and creation date but no result, by loss variant.
    """
    failed = R.unparsed_with_reason(raw).where(F.col("reason").isin("header", "grid", "layout"))
    classified = failed.select(
        C.hour_end("created_at").alias("hour_end"), "reason", loss_variant("message").alias("variant")
    )
    return classified.groupBy("hour_end", "reason", "variant").agg(F.count(F.lit(1)).alias("records"))
