"""Writes the token ids of a corpus to compact binary files, and reads them back.

Documents stand in ascending doc_id order.  A segment holds whole documents:

    "TOKSEG2\0"                                  8 bytes
    documents, ids, blocks, ids in a full block  4 unsigned 64-bit integers
    doc_id of each document                      signed 64-bit integers (the lowest one stands for null)
    ids of each document                         unsigned 64-bit integers
    words of each block                          unsigned 32-bit integers
    crc32 of each block's ids                    unsigned 32-bit integers, over ids as unsigned 32-bit integers
    the blocks' words end to end                 unsigned 16-bit integers, see :mod:`gridtally.llm.range_coder`

All numbers are little-endian.  Segments are kept as the ``data`` column of
Parquet files, with their part and place in it, so any store that Spark can
reach holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.taskcontext import TaskContext

from gridtally.config import materialize, new_work_dir
from gridtally.llm.range_coder import BLOCK, decode_ids, encode_ids
from gridtally.llm.textbytes import chunks, map_texts
from gridtally.llm.tokens import encoder, tokenizer_path

MAGIC = b"TOKSEG2\0"
END_ID = 0
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 5_000_000
#: Memory of a worker for remembered pieces of text; it does little else that needs any.
KEPT_BYTES = 200_000_000
NULL_ID = np.iinfo(np.int64).min

FILES = "part int, segment int, documents long, ids long, data binary"


def _block_sums(ids: np.ndarray) -> np.ndarray:
    raw = ids.astype("<u4")
    return np.array([crc32(raw[i:i + BLOCK]) for i in range(0, len(raw), BLOCK)], "<u4")


def write_segment(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    words, words_each = encode_ids(ids)
    counts = np.array([len(doc_ids), len(ids), len(words_each), BLOCK], "<u8")
    parts = (counts, doc_ids.astype("<i8"), sizes.astype("<u8"), words_each.astype("<u4"), _block_sums(ids), words.astype("<u2"))
    return MAGIC + b"".join(p.tobytes() for p in parts)


def read_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, ids of each document, and all ids.  Raises ValueError if the data is no segment or damaged."""
    if data[:8] != MAGIC:
        raise ValueError("not a token segment")
    at = 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, count, at)
        at += values.nbytes
        return values

    documents, count, blocks, block = map(int, take("<u8", 4))
    doc_ids, sizes = take("<i8", documents), take("<u8", documents).astype(np.int64)
    words_each, sums = take("<u4", blocks), take("<u4", blocks)
    ids = decode_ids(take("<u2", int(words_each.sum())), words_each.astype(np.int64), count, block)
    if not np.array_equal(_block_sums(ids), sums):
        raise ValueError("a block's checksum is wrong")
    return doc_ids, sizes, ids


def _segments(tokenizer_file: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, segment = encoder(tokenizer_file, KEPT_BYTES).encode, TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def row() -> pa.RecordBatch:
            doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held))
            data = write_segment(doc_ids, sizes, ids)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "documents": [len(doc_ids)], "ids": [len(ids)], "data": pa.array([data], pa.binary())})

        for batch in batches:
            for chunk in chunks(batch, text=1):
                ids, bounds = encode(chunk.column(1))
                held.append((np.asarray(chunk.column(0).fill_null(int(NULL_ID))), np.diff(bounds) + 1,
                             np.insert(ids, bounds[1:], END_ID).astype(np.uint16)))
                if sum(len(x[2]) for x in held) >= SEGMENT_IDS:
                    yield row()
                    held.clear()
                    segment += 1
        if held:
            yield row()
    return task


def write_token_files(docs: DataFrame, location: str, tokenizer_file: str | None = None) -> None:
    """Encodes whole texts, each followed by an end id, in ascending doc_id order.  A null text is an empty one."""
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_texts(ordered, _segments(tokenizer_path(tokenizer_file)), FILES).write.parquet(location)


def read_token_files(spark: SparkSession, location: str, keep_ids: bool = False) -> DataFrame:
    """A row for each document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if asked for, ids."""
    files = spark.read.schema(FILES).parquet(location)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        files.select("part", "segment", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")), "segment-starts")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, start in zip(batch.column(0), batch.column(1).to_pylist()):
                doc_ids, sizes, ids = read_segment(data.as_py())
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4")
                sums = [crc32(raw[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                columns = [pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    located = files.join(starts, ["part", "segment"]).select("data", "start")
    return located.mapInArrow(task, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def documents_from_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the whole documents table as token files and returns what reading them gives."""
    location = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), location)
    return read_token_files(spark, location)
