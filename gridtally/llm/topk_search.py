"""Exact top-k search by inner product with a three-phase uniform threshold.

The components of a vector fall into slices, and a score is the sum of its
slices' partial scores.

1. Every task lists, for each query and slice, its vectors with the highest
   partial scores.  The k-th best whole score among all those is a safe cutoff:
   nothing below it can be among the k best.
2. All tasks get the cutoff.  A vector that reaches it has at least one partial
   score of an equal share of it; vectors without such a partial score are out.
3. The vectors left get their exact whole scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.vectors import VECTOR_CHUNK, nearest_of, search_in_blocks, vector_chunks

SLICES = 4
#: Queries that a task handles at once.
QUERY_ROWS = 128
#: Pairs whose scores are summed as 64-bit integers at once.
PAIRS = 1 << 16

FOUND = "query_id long, vec_id long, score long"


def scaled(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """Components as whole numbers, floor(scale * x), still as doubles."""
    return np.floor(vectors * scale)


def longest(vectors: np.ndarray) -> float:
    return float(np.sqrt((vectors ** 2).sum(axis=1).max(initial=0)))


def whole_scores(queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Inner products of some pairs as 64-bit integers, for numbers too large to be exact as doubles."""
    pieces = [slice(i, i + PAIRS) for i in range(0, len(rows), PAIRS)]
    scores = [np.einsum("ij,ij->i", queries[rows[p]].astype(np.int64), vectors[at[p]].astype(np.int64)) for p in pieces]
    return np.concatenate([np.zeros(0, np.int64), *scores])


def best_rows(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each row number, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    first = np.searchsorted(rows[order], rows[order])
    return order[np.arange(len(order)) - first < k]


def search_chunk(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, cutoffs: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of queries with ids and scores: phase 1 without cutoffs, phases 2 and 3 with them."""
    # No sum on the way to an inner product exceeds the product of both lengths.
    bound = longest(queries) * longest(vectors)
    exact = bound < 1 << 53
    number = np.float32 if bound < 1 << 24 else np.float64
    rounding = 0 if exact else bound * queries.shape[1] * 2.0 ** -50
    edges = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    q, v = queries.astype(number), vectors.astype(number)
    parts = [q[:, a:b] @ v[:, a:b].T for a, b in zip(edges, edges[1:])]
    if cutoffs is None:
        listed = np.zeros(parts[0].shape, bool)
        kept = min(k + 1, len(ids))  # one more, as a query's own vector may be among them
        for part in parts:
            np.put_along_axis(listed, np.argpartition(part, -kept, axis=1)[:, -kept:], True, axis=1)
    else:
        share = (cutoffs[:, None] - rounding) / SLICES
        listed = np.logical_or.reduce([part >= share for part in parts])
    rows, at = np.nonzero(listed)
    others = query_ids[rows] != ids[at]
    rows, at = rows[others], at[others]
    scores = sum(part[rows, at].astype(np.int64) for part in parts) if exact else whole_scores(queries, vectors, rows, at)
    if cutoffs is not None:
        kept = scores >= cutoffs[rows]
        rows, at, scores = rows[kept], at[kept], scores[kept]
    best = best_rows(rows, scores, ids[at], k)
    return rows[best], ids[at[best]], scores[best]


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int, scale: int, cutoffs: np.ndarray | None):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in vector_chunks(batches, queries.shape[1], VECTOR_CHUNK):
            vectors = scaled(vectors, scale)
            for start in range(0, len(queries), QUERY_ROWS):
                some = slice(start, start + QUERY_ROWS)
                rows, found, scores = search_chunk(
                    ids, vectors, query_ids[some], queries[some], k, None if cutoffs is None else cutoffs[some])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[some][rows]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])
    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """The k best vectors for each query by inner product of floor(scale * component), a query's own id excluded.

    Both tables have vec_id and embedding; result: query_id, rank, vec_id, score.  Vectors that are null or
    hold null or non-finite components take no part; shorter vectors count as filled up with zeros.  Scores
    must fit in 64 bits.  A repeated query id is answered once, a repeated vector may appear repeatedly.
    """
    def search(table: DataFrame, ids: np.ndarray, matrix: np.ndarray) -> DataFrame:
        matrix = scaled(matrix, scale)
        listed = table.mapInArrow(_search(ids, matrix, k, scale, None), FOUND)
        known = nearest_of(listed, k).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
        cutoffs = np.full(len(ids), -np.inf)
        for row in known.where(F.col("n") == k).collect():
            cutoffs[np.searchsorted(ids, row.query_id)] = row.score
        return table.mapInArrow(_search(ids, matrix, k, scale, cutoffs), FOUND)

    return search_in_blocks(vectors, queries, k, "long", search, "top-k")


def nearest_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best vectors of the whole table for every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
