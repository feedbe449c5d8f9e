"""Phrases whose words stand together far more often than apart, best ones first for each language.

A phrase of two or three words is cut once, and scored by the share of its
parts' occurrences in which they meet: count * count / (first part * rest); its
weakest cut counts.  A phrase that mostly occurs within a longer one is left out.

Phrases grow from frequent pairs.  Whatever a pair grows into occurs no more
often than the pair, so its count over that of its first word bounds the scores
of all those phrases, and its own.  The pairs with the highest bounds grow
first; growing means counting all phrases of three words around a pair in the
texts.  Once as many phrases as wanted are known to score at least as high as
every remaining bound, the others need not grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally.config import materialize
from gridtally.llm.phrases import PhraseSet, by_language
from gridtally.llm.textbytes import chunks, map_texts

#: Language of texts that name none.
NO_LANGUAGE = "und"
#: A phrase counts from so many occurrences.
LEAST = 10
#: Pairs that grow first, for each phrase wanted.
LOOKAHEAD = 2
#: A phrase goes when a longer one has this many hundredths of its occurrences.
COVERED = 50
#: Parts of a language that are ranked by themselves first.
PARTS = 64
#: Scores are whole numbers up to this.
ONE = 1_000_000

COUNTED = "lang string, words int, phrase string, key long, n long"


def _hashed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each hashed word and pair occurs in a task's texts."""
    for batch in batches:
        for chunk in chunks(batch, text=1):
            for _, words in by_language(chunk, NO_LANGUAGE):
                pairs, n = np.unique(words.pairs()[1], return_counts=True)
                keys = np.concatenate([words.hashes, words.pair_hashes(pairs)]).view(np.int64)
                counts = np.concatenate([np.bincount(words.codes, minlength=len(words.distinct)), n])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])


def _rows(language: str, size: int, phrases: pa.Array, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([value], kind).take(pa.array(np.zeros(len(n), int))) for value, kind in ((language, pa.string()), (size, pa.int32()))]
    return pa.RecordBatch.from_arrays([*same, phrases, pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "words", "phrase", "key", "n"])


def _count_short(frequent: PhraseSet):
    """Counts of frequent words and pairs, and of all words of a language together as the empty phrase."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text=1):
                for language, words in by_language(chunk, NO_LANGUAGE):
                    yield _rows(language, 0, pa.array([""]), np.zeros(1, np.uint64), np.array([len(words.codes)]))
                    kept = np.flatnonzero(frequent.holds(words.hashes))
                    yield _rows(language, 1, words.text(kept), words.hashes[kept], np.bincount(words.codes, minlength=len(words.distinct))[kept])
                    pairs, n = np.unique(words.pairs()[1], return_counts=True)
                    kept = frequent.holds(keys := words.pair_hashes(pairs))
                    yield _rows(language, 2, words.text(*np.divmod(pairs[kept], len(words.distinct))), keys[kept], n[kept])
    return task


def _count_long(frequent: PhraseSet, growing: PhraseSet):
    """Counts of phrases of three words in which both pairs are frequent and one of them grows."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text=1):
                for language, words in by_language(chunk, NO_LANGUAGE):
                    at, numbers = words.pairs()
                    pairs, pair = np.unique(numbers, return_inverse=True)
                    keys = words.pair_hashes(pairs)
                    usable, grows = frequent.holds(keys), growing.holds(keys)
                    grows &= usable
                    first = np.flatnonzero(at[1:] == at[:-1] + 1)  # pairs that the next pair overlaps
                    a, b = pair[first], pair[first + 1]
                    kept = usable[a] & usable[b] & (grows[a] | grows[b])
                    long, n = np.unique(a[kept] * len(pairs) + b[kept], return_counts=True)
                    a, b = np.divmod(long, len(pairs)) if len(pairs) else (long, long)
                    one, two = np.divmod(pairs[a], len(words.distinct))
                    yield _rows(language, 3, words.text(one, two, pairs[b] % len(words.distinct)), keys[a], n)
    return task


def _total(counted: DataFrame) -> DataFrame:
    return counted.groupBy("lang", "words", "phrase").agg(F.max("key").alias("key"), F.sum("n").alias("n"))


def _words(*numbers: int) -> Column:
    """Some words of the phrase, counted from 1."""
    word = F.split("phrase", " ")
    return F.concat_ws(" ", *[word[n - 1] for n in numbers])


def _with_cut(phrases: DataFrame, parts: DataFrame, first: Column, rest: Column, place: int) -> DataFrame:
    """Adds ``cut_<place>``: the score of a cut after so many words, that number, and the counts of both parts."""
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cut = phrases.withColumn("first", first).withColumn("rest", rest).join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    # Decimals hold products beyond 64 bits, and div rounds down.
    a, l, r = (f"cast({c} as decimal(19, 0))" for c in "alr")
    score = F.expr(f"({a} * {a} * {ONE}) div ({l} * {r})")
    return cut.select(*phrases.columns, F.struct(score.alias("score"), F.lit(place).alias("k"), "l", "r").alias(f"cut_{place}"))


def _surviving(pairs: DataFrame, long: DataFrame, parts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of all given phrases that no longer one covers."""
    around = long.select("lang", F.explode(F.array(_words(1, 2), _words(2, 3))).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    short = pairs.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED} * a")
    cut = _with_cut(_with_cut(long, parts, _words(1), _words(2, 3), 1), parts, _words(1, 2), _words(3), 2)
    cut = cut.select("lang", "phrase", "a", F.least("cut_1", "cut_2").alias("cut"))
    return short.select("lang", "phrase", "a", F.col("cut_1").alias("cut")).unionByName(cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _best(phrases: DataFrame, count: int, *order: Column) -> DataFrame:
    """The first ``count`` phrases of each language with their rank.  Parts of a language are ranked before all of it."""
    rank = F.row_number()
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    phrases = phrases.withColumn("rank", rank.over(part)).where(F.col("rank") <= count)
    return phrases.withColumn("rank", rank.over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= count)


def mine_collocations(docs: DataFrame, count: int = 2000) -> DataFrame:
    """The ``count`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a``, ``l`` and ``r`` are the occurrences of the phrase, of its first part and of the rest, and ``n`` those of all
    words of the language.  Ties go to the more frequent phrase, then to the smaller one.  A null text counts as
    empty, a null language as "und"; repeated rows count repeatedly.  A language without such phrases has no rows.
    """
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    hashed = map_texts(texts, _hashed_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = PhraseSet(materialize(hashed.where(F.col("n") >= LEAST).select("key"), "phrases-frequent"))
    parts = materialize(_total(map_texts(texts, _count_short(frequent), COUNTED)).where((F.col("n") >= LEAST) | (F.col("words") == 0)), "phrases-short")
    pairs = parts.where("words = 2").select("lang", "phrase", "key", F.col("n").alias("a"))
    pairs = _with_cut(pairs, parts.where("words = 1"), _words(1), _words(2), 1)
    pairs = materialize(pairs.withColumn("bound", F.expr(f"{ONE} * cast(a as decimal(19, 0)) div cut_1.l")), "phrases-pairs")

    reached = _best(pairs, LOOKAHEAD * count, F.desc("bound")).groupBy("lang").agg(F.min("bound").alias("reached"))
    reached = materialize(reached, "phrases-reached")
    growing = pairs.join(reached, "lang").where("bound >= reached")
    long = None
    while True:
        grown = _total(map_texts(texts, _count_long(frequent, PhraseSet(growing.select("key"))), COUNTED))
        grown = materialize(grown.where(F.col("n") >= LEAST).select("lang", "phrase", F.col("n").alias("a")), "phrases-long")
        long = grown if long is None else long.unionByName(grown).distinct()
        known = _surviving(pairs.join(reached, "lang").where("bound >= reached"), long, parts)
        best = materialize(_best(known, count, F.desc("score"), F.desc("a"), F.col("phrase")), "phrases-best")
        settled = best.where(F.col("rank") == count).select("lang", F.col("score").alias("settled"))
        lower = reached.join(settled, "lang", "left").select("lang", "reached", F.coalesce("settled", F.lit(0)).alias("settled"))
        growing = materialize(pairs.join(lower, "lang").where("bound < reached and bound >= settled"), "phrases-growing")
        if growing.isEmpty():
            break
        reached = materialize(lower.select("lang", F.least("reached", "settled").alias("reached")), "phrases-reached")
    n = parts.where("words = 0").select("lang", "n")
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language over the whole documents table."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
