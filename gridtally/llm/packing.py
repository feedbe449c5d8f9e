"""Packs token ids of documents into training sequences with little padding.

A document longer than a sequence gives full sequences first; what is left of
it, like a shorter document, stays in one piece.  The histogram of piece sizes
is small whatever the corpus holds, so the patterns of a near-optimal packing
are found from it alone (see :mod:`gridtally.llm.cutting_stock`).  Pieces are
then ranked within their size, and a piece's rank says into which sequence of
which pattern it goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally.config import materialize
from gridtally.llm.cutting_stock import fill_sequences
from gridtally.llm.textbytes import chunks, map_texts
from gridtally.llm.tokens import encoder, tokenizer_path

SEQUENCE = 2048
END_ID = 1
#: Sizes are planned in steps of so many tokens, which costs half a step of padding a piece.
STEP = 8
#: Groups in which the pieces of one size are counted and ranked.
RANK_GROUPS = 256

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Cuts each document's ids, with an end id, into pieces of at most one sequence.

    Each id lies in one piece.  With ``keep_ids`` the ids themselves come along as an array.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for chunk in chunks(batch, text=1):
                ids, bounds = encode(chunk.column(1))
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // sequence)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence
                length = np.minimum(sequence, sizes[doc] - start)
                first = bounds[doc] + start
                sums = [crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                columns = [chunk.column(0).take(pa.array(doc)), pa.array(start), pa.array(length),
                           pa.array(sums, pa.int64()), pa.array(sizes[doc])]
                if keep_ids:
                    offsets = pa.array(np.append(first, len(ids)).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(columns)])

    schema = PIECES + ", ids array<int>" * keep_ids
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), task, schema)


def sequence_plan(sizes: list[tuple[int, int]], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """From pieces counted by size class: class, first rank, rank after the last, pieces a sequence, first sequence."""
    sizes = sorted(sizes)
    plan = fill_sequences(np.array([s for s, _ in sizes]), np.array([n for _, n in sizes], float), sequence // STEP)
    ranks, rows, first = dict.fromkeys((s for s, _ in sizes), 0), [], 0
    for pattern, times in plan:
        for (size, _), each in zip(sizes, pattern.tolist()):
            if each:
                rows.append((size, ranks[size], ranks[size] + each * times, each, first))
                ranks[size] += each * times
        first += times
    return rows


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to pieces.  Offsets in a sequence start at 0 and leave no gap."""
    spark = pieces.sparkSession
    identity = ["doc_id", "start", "ids_crc32", "length"]
    grouped = pieces.withColumn("size", F.ceil(F.col("length") / STEP).cast("int")).withColumn(
        "rank_group", F.pmod(F.xxhash64(*identity), F.lit(RANK_GROUPS)).cast("int"))
    counts = materialize(grouped.groupBy("size", "rank_group").agg(F.count("*").alias("n")), "packing-counts")
    sizes = [(r["size"], r["n"]) for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()]
    slots = spark.createDataFrame(
        sequence_plan(sizes, sequence), "size int, first_rank long, end_rank long, each long, first_sequence long")
    before = Window.partitionBy("size").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "rank_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("size", "rank_group").orderBy(*identity)
    ranked = grouped.join(starts, ["size", "rank_group"]).withColumn(
        "rank", F.col("before") + F.row_number().over(within) - 1)
    placed = ranked.alias("p").join(slots.alias("s"), (F.col("p.size") == F.col("s.size")) & (
        F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    sequence_id = F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "size", "rank")
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*[f"p.{c}" for c in pieces.columns], "p.size", "rank", sequence_id.alias("sequence_id")).select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(filled), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document lies: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A null or empty text is its end id alone.  Repeated documents are packed repeatedly.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path(tokenizer_file), sequence), "packing-pieces")
    return pack_pieces(pieces, sequence)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole documents table into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
