"""Results and distinct grids of spans other than an hour or a day: the last 24 hours, and any span of hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally.functions import columns as C
from gridtally.functions.packed_grids import KEY, has_grid, with_grid_key
from gridtally.operators import hours as H
from gridtally.operators.summaries import hour_spine

#: Sketches of distinct grids have 2 ** 12 registers: at most 4 kB, and an error of about 1.6%.
SKETCH_BITS = 12
HOUR_SKETCHES = "hour_end timestamp, results bigint, grids binary"
#: Blocks of up to 2 ** 20 hours (119 years) answer any span.
LEVELS = 21


def hour_grids(results: DataFrame) -> DataFrame:
    """Rows per window end and grid, the latter as the columns of ``packed_grids.KEY``."""
    rows = H.with_hour_end(results.where(F.col("created_at").isNotNull()).select("created_at", "attempts"))
    return with_grid_key(rows).groupBy("hour_end", *KEY).agg(F.count("*").alias("n"))


def last_hours(counts: DataFrame, hours: int = 24) -> DataFrame:
    """At every hour from the first to the last: rows and distinct grids of the last ``hours`` hours.

    A grid seen in hour h counts until ``hours - 1`` hours later.  Sightings that follow each other closely enough
    make one interval, so the number of distinct grids is the number of intervals begun and not yet ended: a
    running sum over one row for each hour.
    """
    span = F.expr(f"INTERVAL {hours} HOURS")
    seen = Window.partitionBy(*KEY).orderBy("hour_end")
    sightings = counts.where(has_grid()).select(
        "hour_end", F.lag("hour_end").over(seen).alias("previous"), F.lead("hour_end").over(seen).alias("next"))
    begun = sightings.where(F.col("previous").isNull() | (F.col("hour_end") > F.col("previous") + span)).select("hour_end", F.lit(1).alias("grids"))
    ended = sightings.where(F.col("next").isNull() | (F.col("next") > F.col("hour_end") + span)).select(
        (F.col("hour_end") + span).alias("hour_end"), F.lit(-1).alias("grids"))
    rows = counts.groupBy("hour_end").agg(F.sum("n").alias("rows"))
    gone = rows.select((F.col("hour_end") + span).alias("hour_end"), (-F.col("rows")).alias("rows"))
    changes = (
        rows.unionByName(gone).withColumn("grids", F.lit(0)).unionByName(begun.unionByName(ended).withColumn("rows", F.lit(0)))
        .groupBy("hour_end").agg(F.sum("rows").alias("rows"), F.sum("grids").alias("grids")))
    so_far = Window.orderBy("hour_end")  # one row for each hour of history
    return hour_spine(counts).join(changes, "hour_end", "left").select(
        C.hour_window_label("hour_end").alias("hour_window"),
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias(f"results_last_{hours}h"),
        F.coalesce(F.sum("grids").over(so_far), F.lit(0)).alias(f"unique_results_last_{hours}h"))


def hour_sketches(results: DataFrame) -> DataFrame:
    """One small summary for each hour with rows: their number, and a sketch of their distinct grids that can be merged."""
    counts = hour_grids(results)
    grid = F.when(has_grid(), F.xxhash64(*KEY))
    return counts.groupBy("hour_end").agg(F.sum("n").alias("results"), F.hll_sketch_agg(grid, F.lit(SKETCH_BITS)).alias("grids"))


def _hour_number(hour_end: str | Column) -> Column:
    return F.floor(F.unix_seconds(hour_end) / 3600).cast("bigint")


def merged_blocks(sketches: DataFrame) -> DataFrame:
    """Summaries of 1, 2, 4, 8, ... hours: ``level`` and ``block``, which covers hours from ``block * 2 ** level`` on."""
    blocks = sketches.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    block = F.call_function("shiftright", _hour_number("hour_end"), F.col("level"))
    return blocks.groupBy("level", block.alias("block")).agg(F.sum("results").alias("results"), F.hll_union_agg("grids").alias("grids"))


def spans_from_sketches(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows and estimated distinct grids of each span (``first_hour_end``, ``last_hour_end``, both included).

    A span is put together from at most two blocks of each size, so its cost grows with the logarithm of its length.
    """
    # At each size, a block belongs to the span if it cannot be part of a larger one within it.
    ends = spans.select(*spans.columns, _hour_number("first_hour_end").alias("a"), (_hour_number("last_hour_end") + 1).alias("b"))
    ends = ends.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("level"))
    ends = ends.withColumn("low", F.call_function("shiftright", F.col("a") + size - 1, F.col("level"))).withColumn(
        "high", F.call_function("shiftright", F.col("b"), F.col("level"))).where("low < high")
    blocks = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1))
    covering = ends.select(*spans.columns, "level", F.explode(F.array_compact(blocks)).alias("block"))
    found = covering.join(merged_blocks(sketches), ["level", "block"]).groupBy(*spans.columns).agg(
        F.sum("results").alias("results"), F.hll_sketch_estimate(F.hll_union_agg("grids")).alias("approx_unique_grids"))
    nothing = F.lit(0).cast("bigint")
    return spans.distinct().join(found, spans.columns, "left").select(
        *spans.columns, F.coalesce("results", nothing).alias("results"), F.coalesce("approx_unique_grids", nothing).alias("approx_unique_grids"))


def day_spans(sketches: DataFrame) -> DataFrame:
    """Every pair of a first and a last UTC day with summaries between them, as spans from 01:00 to midnight."""
    days = sketches.agg(F.min(C.totals_day("hour_end")).alias("low"), F.max(C.totals_day("hour_end")).alias("high")).where("low is not null")
    pairs = days.select(F.explode(F.sequence("low", "high")).alias("first"), "high").select(
        "first", F.explode(F.sequence("first", "high")).alias("last"))
    return pairs.select((F.col("first").cast("timestamp") + C.one_hour()).alias("first_hour_end"),
                        F.date_add("last", 1).cast("timestamp").alias("last_hour_end"))
