"""Blocks of query vectors against a table of vectors.

A query set grows with the table, so it never travels whole: blocks of a fixed
number of queries go to all tasks in turn, and each task compares a block with
the vectors it reads.  No vector is shuffled; what is left per query is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally.config import new_work_dir

#: Queries that are sent to all tasks at once.
QUERY_BLOCK = 4096
#: Vectors that a task compares with a block at once.
VECTOR_CHUNK = 8192


def as_matrix(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of doubles, and which of them are whole.

    Shorter vectors are filled up with zeros and longer ones cut at ``width``,
    neither of which changes an inner product with a vector of that width.
    Null vectors and those with null or non-finite components are not whole.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    longest = int(lengths.max(initial=0))
    out = np.zeros((len(column), longest))
    out[np.arange(longest) < lengths[:, None]] = values
    whole = np.isfinite(out).all(axis=1) & np.asarray(column.is_valid())
    out[~whole] = 0
    if width is not None:
        out = np.pad(out[:, :width], ((0, 0), (0, max(0, width - longest))))
    return out, whole


def vector_chunks(batches: Iterator[pa.RecordBatch], width: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole vectors of a task's rows, ``size`` at a time."""
    ids, vectors, held = [], [], 0
    for batch in batches:
        matrix, whole = as_matrix(batch.column(1), width)
        ids.append(np.asarray(batch.column(0))[whole])
        vectors.append(matrix[whole])
        held += int(whole.sum())
        while held >= size:
            all_ids, matrix = np.concatenate(ids), np.concatenate(vectors)
            yield all_ids[:size], matrix[:size]
            ids, vectors, held = [all_ids[size:]], [matrix[size:]], held - size
    if held:
        yield np.concatenate(ids), np.concatenate(vectors)


def query_blocks(queries: DataFrame, size: int = QUERY_BLOCK, extra: tuple[str, ...] = ()) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, vectors and ``extra`` columns of all whole queries, about ``size`` at a time, each id once."""
    queries = queries.select("vec_id", "embedding", *extra)
    blocks = -(-queries.count() // size)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        ids = np.asarray(rows.column("vec_id").combine_chunks()).astype(np.int64)
        vectors, whole = as_matrix(rows.column("embedding").combine_chunks())
        ids, first = np.unique(ids[whole], return_index=True)
        if len(ids):
            yield ids, vectors[whole][first], *(np.asarray(rows.column(c).combine_chunks())[whole][first] for c in extra)


def nearest_of(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id, with their rank from 1."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_in_blocks(
    vectors: DataFrame, queries: DataFrame, k: int, score_type: str,
    search: Callable[[DataFrame, np.ndarray, np.ndarray], DataFrame], name: str,
) -> DataFrame:
    """Runs ``search(vectors, query ids, query vectors)`` for each block of queries and keeps the k best rows.

    Finished blocks stand as files in the checkpoint folder.
    """
    spark = vectors.sparkSession
    path = new_work_dir(spark, name)
    schema = f"query_id long, rank int, vec_id long, score {score_type}"
    spark.createDataFrame([], schema).write.parquet(path)
    for ids, matrix in query_blocks(queries):
        found = search(vectors.select(F.col("vec_id").cast("long"), "embedding"), ids, matrix)
        nearest_of(found, k).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
