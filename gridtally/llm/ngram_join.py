"""Finds documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Shingles have one order for all documents, rare ones first.  Two similar sets
must share a shingle among their first few (the prefix), so only documents that
do are compared.  Before a pair is verified, once, on its whole sets, it must
pass filters on set sizes, on the positions of the shared shingle, and on the
rest of both sets: where the numbers of shingles in a part of the hash range
are odd and even, the sets differ by one shingle at least.

What is wanted are groups of linked documents, not all pairs.  Exact copies
stand behind one representative.  In a first round each list of documents that
share a shingle is compared with one member only, which joins most of a large
group; a second round compares what may still be linked across groups.  Pairs
within a group are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.taskcontext import TaskContext

from gridtally.config import materialize
from gridtally.llm import hashed_counts
from gridtally.llm.components import components
from gridtally.llm.textbytes import LOWER, chunks, map_texts, mix, text_bytes, word_hashes, word_spans

WORDS = 5
#: Linked from this many hundredths.
PERCENT = 80
#: Parts of the hash range, at least, for which it is kept whether a set's shingles in it are odd in number.
PARTS = 1024
#: Words of 64 such bits that go along while candidates are made, several parts taken together.
FOLDED = 4
#: Members that similar lists are compared with in the first round.
PIVOTS = 4

_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than five words has one shingle of all of them; without words it has none.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds)
    words, _ = word_hashes(data, starts, ends)
    rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        rolled = rolled * _FACTOR + words[i:len(rolled) + i]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            hashes = np.sort(rolled[a:b - WORDS + 1])
            yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for word in words[a:b]:
                whole = whole * _FACTOR + word
            yield mix(whole)


def parts_for(n: int) -> int:
    """Parts for a set of n shingles: a power of two that grows with the set, as parts with many shingles tell nothing."""
    return max(PARTS, 1 << n.bit_length())


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash range whether the set's shingles in it are odd in number, in words of 64 bits."""
    parts = parts_for(len(shingles))
    counts = np.bincount((shingles % np.uint64(parts)).astype(np.int64), minlength=parts)
    return np.packbits(counts & 1).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and at the end of a task its counts of hashed shingles."""
    counts = np.zeros(1 << hashed_counts.BUCKET_BITS, np.int64)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int32()), ("print_1", pa.int64()), ("print_2", pa.int64()),
                        ("odd", pa.list_(pa.int64())), ("slice", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())])
    for batch in batches:
        for chunk in chunks(batch, text=1):
            sets = list(shingle_sets(chunk.column(1)))
            everything = np.concatenate(sets)
            counts += np.bincount(hashed_counts.bucket(everything), minlength=len(counts))
            sums = [(int(s.sum()), int(mix(s).sum())) for s in sets]
            prints = np.array(sums, np.uint64).reshape(-1, 2).astype(np.int64)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays([
                chunk.column(0), pa.array([len(s) for s in sets], pa.int32()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                pa.array([parities(s) for s in sets], pa.list_(pa.int64())), none.cast(pa.int32()), none.cast(pa.int32()), none.cast(pa.binary())],
                schema=schema)
    rows = hashed_counts.slices_of(counts, TaskContext.get().partitionId())
    yield pa.RecordBatch.from_pylist([{"slice": a, "part": b, "counts": c} for a, b, c in rows], schema=schema)


DESCRIBED = "doc_id long, n int, print_1 long, print_2 long, odd array<long>, slice int, part int, counts binary"


def prefix_length(n: int, least: int) -> int:
    """Shingles of a set of n of which a set that shares ``least`` with it must have one."""
    return n - least + 1


def _prefixes(frequencies: np.ndarray):
    """The first shingles of each document, rare ones first, with their positions."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text=1):
                grams, sizes, n = [], [], []
                for s in shingle_sets(chunk.column(1)):
                    least = -(-PERCENT * len(s) // 100)
                    length = prefix_length(len(s), least) if len(s) else 0
                    order = np.lexsort((s, frequencies[hashed_counts.bucket(s)]))[:length]
                    grams.append(s[order])
                    sizes.append(length)
                    n.append(len(s))
                position = np.concatenate([np.arange(x) for x in sizes]).astype(np.int32)
                # What changes from row to row stands together, which compresses better in the shuffle.
                yield pa.RecordBatch.from_arrays([
                    chunk.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                    pa.array(np.repeat(n, sizes).astype(np.int32)),
                    pa.array(np.concatenate(grams).astype(np.int64)), pa.array(position)],
                    names=["doc_id", "n", "gram", "position"])
    return task


def _sets_of(wanted: np.ndarray):
    """Whole sets of the documents whose hashed ids are wanted."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0)).astype(np.uint64)
            batch = batch.filter(pa.array(wanted[hashed_counts.bucket(mix(ids))]))
            for chunk in chunks(batch, text=1):
                sets = list(shingle_sets(chunk.column(1)))
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], names=["doc_id", "shingles"])
    return task


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << hashed_counts.BUCKET_BITS, np.int64)
    for batch in batches:
        ids = np.asarray(batch.column(0)).astype(np.uint64)
        counts += np.bincount(hashed_counts.bucket(mix(ids)), minlength=len(counts))
    rows = hashed_counts.slices_of(counts, TaskContext.get().partitionId())
    yield pa.RecordBatch.from_pylist(
        [{"slice": a, "part": b, "counts": c} for a, b, c in rows],
        schema=pa.schema([("slice", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())]))


def _may_link(a: str, b: str) -> Column:
    """Size and position filters for two documents that share a shingle: can the overlap still be large enough?

    They hold for the first shingle that a pair shares, so a linked pair passes at one shingle at least.
    The smaller set of a pair needs an overlap of 8/9 of its size, so its shared shingle comes early.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n_a - F.col(f"{a}.position"), n_b - F.col(f"{b}.position"))
    early_a, early_b = (
        (100 + PERCENT) * F.col(f"{x}.position") <= (100 - PERCENT) * F.col(f"{x}.n") for x in (a, b))
    smaller_early = F.when(n_a < n_b, early_a).when(n_b < n_a, early_b).otherwise(early_a | early_b)
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & smaller_early & (
        (100 + PERCENT) * rest >= PERCENT * (n_a + n_b))


def _unordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _near_enough(apart: Column, n_a: Column, n_b: Column) -> Column:
    """Whether linked sets of these sizes may differ by so many shingles."""
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (n_a + n_b)


def _folded() -> list[Column]:
    """The parities of ``odd`` for fewer, wider parts, as many for all sets."""
    def word(k: int) -> Column:
        return F.aggregate(F.filter("odd", lambda _, i: i % FOLDED == k), F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))

    return [word(k).alias(f"odd_{k}") for k in range(FOLDED)]


def _parities_in(words: Column, odd: str) -> Column:
    """The parities of ``odd`` in so many words, which are all or half of its own."""
    halves = F.zip_with(F.slice(odd, 1, words), F.slice(odd, words + 1, words), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(odd) > words, halves).otherwise(F.col(odd))


def _after_suffix_filter(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """Drops pairs whose sets differ in more parts of the hash range than linked sets may.

    Of linked sets, the larger is less than twice the other's size, so it has twice as many parts at most.
    """
    known = described.select("doc_id", "n", "odd")
    both = pairs.join(known.toDF("a", "n_a", "odd_a"), "a").join(known.toDF("b", "n_b", "odd_b"), "b")
    words = F.least(F.size("odd_a"), F.size("odd_b"))
    differ = F.zip_with(_parities_in(words, "odd_a"), _parities_in(words, "odd_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differ, F.lit(0), lambda x, y: x + y)
    return both.where(_near_enough(apart, F.col("n_a"), F.col("n_b"))).select("a", "b").distinct()


def _verify(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that are linked, by their whole sets."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = hashed_counts.add_up(ids.mapInArrow(_count_ids, hashed_counts.PARTIAL)) > 0
    sets = materialize(map_texts(docs, _sets_of(wanted), "doc_id long, shingles array<long>"), "join-sets")
    # Sets are large, so only those that are some pair's second one are dealt out for the second join.
    second = sets.toDF("b", "set_b").join(pairs.select("b"), "b", "left_semi")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(second, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.withColumn("shared", shared).where(
        100 * F.col("shared") >= PERCENT * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select("a", "b")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to, itself included.

    A text that is null, empty or without words has no shingles and no links.  Rows with the same doc_id
    count as one document with several texts; rows without one are left alone, with a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id is not null")
    rows = materialize(map_texts(docs, _describe, DESCRIBED), "join-documents")
    frequencies = hashed_counts.add_up(rows.where("slice is not null").select("slice", "part", "counts"))
    described = rows.where("slice is null").drop("slice", "part", "counts")

    prints = ["n", "print_1", "print_2"]
    same = described.where("n > 0 and doc_id is not null").groupBy(*prints).agg(F.min("doc_id").alias("first_id"))
    copies = materialize(
        described.where("n > 0").join(same, prints).where("doc_id != first_id").select("doc_id", "first_id"), "join-copies")

    # A document with another text besides the copy must still be compared.
    single = described.groupBy("doc_id").agg(F.count("*").alias("texts")).where("texts = 1")
    covered = copies.join(single, "doc_id", "left_semi").select("doc_id")

    by_gram = Window.partitionBy("gram")
    postings = map_texts(known, _prefixes(frequencies), "doc_id long, n int, gram long, position int")
    postings = materialize(
        postings.withColumn("low", F.min("doc_id").over(by_gram)).withColumn("high", F.max("doc_id").over(by_gram))
        .where("low != high").drop("low", "high").join(covered, "doc_id", "left_anti"), "join-postings")

    # First round: each list against one member of similar size.
    band = F.floor(F.log("n") / -np.log(PERCENT / 100))
    chosen = F.min_by(F.struct("doc_id", "n", "position"), F.xxhash64("doc_id", F.pmod("gram", F.lit(PIVOTS))))
    lists = postings.withColumn("pivot", chosen.over(Window.partitionBy("gram", band)))
    lists = lists.select(F.struct(*postings.columns).alias("x"), F.col("pivot").alias("y"))
    pairs = lists.where(F.col("x.doc_id") != F.col("y.doc_id")).where(_may_link("x", "y")).select(
        *_unordered("x.doc_id", "y.doc_id")).distinct()
    tried = materialize(_after_suffix_filter(pairs, described), "join-pairs")
    links = materialize(_verify(tried, known).unionByName(copies.toDF("a", "b")), "join-links")
    groups = materialize(components(links), "join-groups")

    # Second round: lists that still hold several groups; the largest group's members need no comparison with each other.
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "doc_id")
    labelled = (
        postings.join(members, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id")).withColumn("members", F.coalesce("members", F.lit(1)))
        .withColumn("largest", F.max_by("component", F.struct("members", "component")).over(by_gram))
        .withColumn("lowest", F.min("component").over(by_gram)).withColumn("highest", F.max("component").over(by_gram))
        .where("lowest != highest")
    )
    labelled = labelled.drop("lowest", "highest", "members").join(
        described.select("doc_id", F.col("n"), *_folded()), ["doc_id", "n"])
    labelled = materialize(labelled, "join-open")
    differ = reduce(Column.__add__, [
        F.bit_count(F.col(f"x.odd_{k}").bitwiseXOR(F.col(f"y.odd_{k}"))) for k in range(FOLDED)])
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & (
        (F.col("y.component") == F.col("y.largest")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    apart = apart & _may_link("x", "y") & _near_enough(differ, F.col("x.n"), F.col("y.n"))
    pairs = labelled.where("component != largest").alias("x").join(labelled.alias("y"), apart).select(
        *_unordered("x.doc_id", "y.doc_id")).distinct().join(tried, ["a", "b"], "left_anti")
    late = materialize(_after_suffix_filter(pairs, described), "join-pairs")
    links = links.unionByName(_verify(late, known))
    groups = materialize(components(links), "join-groups").withColumnRenamed("node", "doc_id")
    return described.join(groups, "doc_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keeps one row of each group, with all its columns: a row of the document with the smallest doc_id.

    Of several rows with that doc_id one stays, the same on each run.  Rows without a doc_id all stay.
    """
    groups = materialize(similar_groups(docs), "join-classes")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("doc_id") != F.col("component_id")).alias("covered"))
    special = materialize(ids.where("doc_id is not null and (covered or rows > 1)"), "join-dropped")
    single = docs.join(special.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(special.where("not covered").select("doc_id"), "doc_id", "left_semi")
    plain = [f.name for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    first = F.min_by(F.struct(*docs.columns), F.xxhash64(*plain)).alias("row")
    return single.unionByName(repeated.groupBy(F.col("doc_id").alias("kept_id")).agg(first).select("row.*"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates over the whole documents table."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
