"""Hourly stats as they were known at any time: every version with the time from which it held.

Results may be stored long after they were created.  The summary of hour T made
at K counts only rows stored by then.  Each row and each grid adds to a counter
of T at one K, so all versions follow from running sums over those additions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally import schemas
from gridtally.config import materialize
from gridtally.functions import columns as C
from gridtally.functions.packed_grids import KEY, has_grid, with_grid_key
from gridtally.operators import hours as H
from gridtally.operators.summaries import hour_spine

COUNTERS = [c for c in schemas.STATS_COLUMNS if c != "hour_window"]


def _additions(rows: DataFrame, hour: Column, stored: Column, counter: str, amount: Column) -> DataFrame:
    """How much ``counter`` of each hour grows at each time of a summary; the first one is made an hour after the hour."""
    known = rows.select(hour.alias("hour_end"), F.greatest(stored, hour + C.one_hour()).alias("known_from"), amount.alias("amount"))
    grown = known.groupBy("hour_end", "known_from").agg(F.sum("amount").alias(counter))
    return grown.select("hour_end", "known_from", *[F.col(c) if c == counter else F.lit(0).cast("bigint").alias(c) for c in COUNTERS])


def stats_versions(results: DataFrame) -> DataFrame:
    """hour_window, known_from, known_to and the four counters for each version of each hour.

    The last version of an hour has no ``known_to``.  Rows never stored (null ``processed_at``) are in none.
    """
    rows = results.where("created_at is not null and processed_at is not null").select(
        C.hour_end("created_at").alias("hour_end"), C.day_total_bucket("created_at").alias("bucket"),
        C.hour_end("processed_at").alias("stored"), "attempts")
    counts = with_grid_key(rows).groupBy("hour_end", "bucket", "stored", *KEY).agg(F.count("*").alias("n"))
    counts = materialize(counts, "stored_counts")

    hour, bucket, stored = (F.col(c) for c in ("hour_end", "bucket", "stored"))
    day_end = C.totals_day("bucket").cast("timestamp") + F.expr("INTERVAL 24 HOURS")
    in_hour = counts.where(has_grid()).groupBy("hour_end", *KEY).agg(F.min("stored").alias("stored"))
    # A day's totals of hour T hold a grid from the earliest time at which a row of it from up to T was stored.
    firsts = counts.where(has_grid()).groupBy("bucket", *KEY).agg(F.min("stored").alias("stored"))
    that_day = Window.partitionBy(C.totals_day("bucket"), *KEY).orderBy("bucket")
    firsts = firsts.select("bucket", F.min("stored").over(that_day).alias("stored"), (
        F.coalesce(F.lead("bucket").over(that_day) - C.one_hour(), day_end)).alias("until"))
    totals = counts.groupBy("bucket", "stored").agg(F.sum("n").alias("n"))
    later = F.explode(F.sequence(bucket, day_end, C.one_hour()))
    additions = [
        _additions(counts, hour, stored, "results_last_hour", F.col("n")),
        _additions(in_hour, hour, stored, "unique_results_last_hour", F.lit(1)),
        _additions(totals.select(later.alias("hour_end"), "stored", "n"), hour, stored, "results_total_count", F.col("n")),
        _additions(firsts.select(F.explode(F.sequence(bucket, F.col("until"), C.one_hour())).alias("hour_end"), "stored"),
                   hour, stored, "unique_results_total_count", F.lit(1)),
    ]
    spine = hour_spine(counts)
    start = spine.select("hour_end", (hour + C.one_hour()).alias("known_from"), *[F.lit(0).cast("bigint").alias(c) for c in COUNTERS])
    changes = reduce(DataFrame.unionByName, [start, *(a.join(spine, "hour_end", "left_semi") for a in additions)])
    changes = changes.groupBy("hour_end", "known_from").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    of_hour = Window.partitionBy("hour_end").orderBy("known_from")
    return changes.select(
        C.hour_window_label("hour_end").alias("hour_window"), "known_from", F.lead("known_from").over(of_hour).alias("known_to"),
        *[F.sum(c).over(of_hour).alias(c) for c in COUNTERS])


def stats_as_known_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The hourly stats that a reader saw at ``time``."""
    t = H.ts_lit(time)
    return versions.where((F.col("known_from") <= t) & (F.col("known_to").isNull() | (F.col("known_to") > t))).select(*schemas.STATS_COLUMNS)
