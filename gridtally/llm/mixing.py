"""Mixes sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  A budget beyond the source's size is
filled with complete epochs first; for the rest, each document draws the
exponential key ``-ln(u) / quality`` (Efraimidis and Spirakis), and documents
are taken in key order until the budget is used up.  Better documents tend to
have smaller keys.

Keys are never sorted over a whole source, which may hold a third of all rows:
sums over narrow ranges of keys show in which range the budget ends, and only
that range is sorted.  What the mix takes then follows from each row and one
row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally.config import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_EPOCHS = 3
#: Ranges of keys whose sums are kept for each source.
KEY_RANGES = 1024


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 0.1 to 1: the share of letters and spaces, so that tables and symbol noise are drawn later."""
    size = F.length(text)
    kept = F.length(F.regexp_replace(text, r"[^\p{L} ]", ""))
    return F.when(size > 0, F.lit(0.1) + F.lit(0.9) * kept / size).otherwise(F.lit(0.1))


def sampling_key(weight: Column, *identity: Column, seed: int = 0) -> Column:
    """The exponential key, from a uniform draw that depends on the row alone: reruns and retried tasks agree."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(draw) / weight


def sized_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words, and sampling key."""
    return docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        sampling_key(quality_weight(F.col("text")), F.col("doc_id"), F.col("text"), seed=seed).alias("key"),
    )


def source_targets(by_source: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Shares the words of all sources by weight.

    A target stops at ``MAX_EPOCHS`` times its source's size, and the excess is
    shared among the others by weight.  All targets are then the lesser of that
    limit and ``weight * level`` for one level; sources reach their limit in the
    order of limit to weight, so running sums over one row per source find it.
    """
    everything = Window.partitionBy()
    limit = F.col("source_size") * MAX_EPOCHS
    reached = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(reached), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(reached), F.lit(0))
    levels = by_source.withColumn("limit", limit).withColumn("weight", weight).withColumn("level", left / open_weight)
    ratio = F.col("limit") / F.col("weight")
    level = F.min_by(F.when(ratio >= F.col("level"), F.col("level")),
                     F.when(ratio >= F.col("level"), ratio)).over(everything)
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its target, complete epochs, and the key at which the last, partial epoch ends.

    The document at that key gives only the ``rest`` of the budget; exact copies of it share the rest.
    """
    key_range = F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES)
    ranges = materialize(
        sized.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("size")), "mixing-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.floor("target") - F.col("epochs") * F.col("source_size")
    budgets = materialize(targets.withColumn("epochs", epochs).withColumn("budget", budget), "mixing-budgets")

    def ends_here(by: str) -> Column:
        return (F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col(by))

    def same_source(left: str, right: str) -> Column:
        return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))

    running = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("before", F.coalesce(F.sum("size").over(running.orderBy("key_range")), F.lit(0)))
    last_ranges = materialize(
        summed.alias("r").join(budgets.alias("b"), same_source("r", "b")).where(ends_here("size"))
        .select("r.source", "key_range", "before", "budget"), "mixing-last-ranges")
    keys = (
        sized.alias("s").join(last_ranges.alias("r"), same_source("s", "r") & (key_range == F.col("r.key_range")))
        .groupBy("s.source", "key", F.col("before").alias("start"), "budget")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        .withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(running.orderBy("key")), F.lit(0)))
        .where(ends_here("size"))
        .select("source", F.col("key").alias("last_key"),
                F.floor((F.col("budget") - F.col("before")) / F.col("copies")).alias("rest"))
    )
    return materialize(
        budgets.alias("b").join(keys.alias("k"), same_source("b", "k"), "left")
        .select("b.source", "source_size", "target", "epochs", "last_key", "rest"), "mixing-plan")


def words_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds source_size, target and the words that the mix takes of each document, repeats counted."""
    partial = (
        F.when(F.col("key") < F.col("last_key"), F.col("size")).when(F.col("key") == F.col("last_key"), F.col("rest"))
        .otherwise(0)
    )
    return sized.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))).select(
        "s.*", "source_size", "target", (F.col("epochs") * F.col("size") + partial).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: documents as often as it takes them, whole.

    A document that is due in part stands if at least half of it is.  Rows keep
    all their columns.  Documents without words are never taken.
    """
    sized = materialize(sized_documents(docs, seed), "mixing-sizes")
    plan = mixing_plan(sized, weights)
    size, key = word_count(F.col("text")), sampling_key(quality_weight(F.col("text")), F.col("doc_id"), F.col("text"), seed=seed)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    taken = words_taken(docs.select(row.alias("row"), "source", size.alias("size"), key.alias("key")), plan)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(0)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), times)).alias("copy")).select("row.*")


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, size, source_size, target, taken.

    A null text has no words.  Sources that are null form one source, which is
    ranked last.  An empty table gives an empty result.
    """
    sized = materialize(sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet")), "mixing-sizes")
    return words_taken(sized, mixing_plan(sized)).select("doc_id", "size", "source_size", "target", "taken")
