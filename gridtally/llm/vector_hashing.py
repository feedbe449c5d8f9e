"""Approximate nearest neighbours by collision counting on single projections.

Every vector of a chunk is projected onto random lines; each line keeps its
projections as one sorted array.  A query opens a window around its own
projection on every line, and a vector that falls into enough windows collides
often enough to be worth its exact score.  Windows widen step by step (virtual
rehashing, nothing is hashed anew) until the k best verified vectors are
nearer than what the windows were made for.

Inner products become distances on a sphere: vectors are scaled by the longest
one of the chunk and given one more component that makes them unit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.vectors import VECTOR_CHUNK, search_in_blocks, vector_chunks

#: Lines to project on.
LINES = 40
#: Share of the lines on which a vector must be near to be verified.
COLLISIONS = 0.6
#: Half the window's width, in standard deviations of a projected difference at the radius searched.
WINDOW = 1.0
#: Queries whose collisions are counted at once.
QUERY_ROWS = 32
#: The first radius on the unit sphere, and the factor between radii.
FIRST_RADIUS, WIDEN = 0.7, 1.15
#: More than the error of two unit vectors' inner product in single precision.
ROUNDING = 1e-4

FOUND = "query_id long, vec_id long, score double"


def _nearest(
    query: np.ndarray, vectors: np.ndarray, rough: np.ndarray, ids: np.ndarray, at: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best of the vectors ``at``: their positions and exact scores, given scores in single precision."""
    near = at[rough >= np.partition(rough, -k)[-k] - ROUNDING] if len(at) > k else at
    scores = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -scores))[:k]
    return near[order], scores[order]


def collision_counts(arrays: np.ndarray, ranks: np.ndarray, centres: np.ndarray, width: float) -> np.ndarray:
    """For each query and vector, on how many lines the vector lies within ``width`` of the query.

    A window is a range of places in a line's sorted array; ``ranks`` has each vector's place there.
    """
    counts = np.zeros((centres.shape[1], ranks.shape[1]), np.uint8)
    for array, rank, centre in zip(arrays, ranks, centres):
        first = np.searchsorted(array, centre - width).astype(np.uint16)[:, None]
        end = np.searchsorted(array, centre + width, side="right").astype(np.uint16)[:, None]
        # Places before the window wrap around to large unsigned numbers.
        counts += (rank - first < end - first).view(np.uint8)
    return counts


def search_chunk(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, seed: int = 7
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and the ids and scores of the chunk's best vectors found."""
    longest = np.sqrt((vectors ** 2).sum(axis=1).max())
    unit = vectors / longest
    extra = np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(axis=1, keepdims=True)))
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
    placed = (unit @ lines[:-1] + extra * lines[-1]).T
    order = np.argsort(placed, axis=1)
    arrays = np.take_along_axis(placed, order, axis=1)
    ranks = np.empty(order.shape, np.uint16)
    np.put_along_axis(ranks, order, np.arange(len(ids), dtype=np.uint16)[None], axis=1)
    sizes = np.sqrt((queries ** 2).sum(axis=1))
    directions = queries / sizes[:, None]
    centres = (directions @ lines[:-1]).T
    single, directions = unit.astype(np.float32), directions.astype(np.float32)
    open_queries = np.arange(len(queries))
    for radius in [*(r for n in range(99) if (r := FIRST_RADIUS * WIDEN ** n) < 2), np.inf]:
        unanswered = []
        for start in range(0, len(open_queries), QUERY_ROWS):
            some = open_queries[start:start + QUERY_ROWS]
            collisions = collision_counts(arrays, ranks, centres[:, some], radius * WINDOW)
            for q, collided in zip(some, collisions >= COLLISIONS * LINES):
                at = np.flatnonzero(collided & (ids != query_ids[q]))
                near, scores = _nearest(queries[q], vectors, single[at] @ directions[q], ids, at, k)
                # The inner product that belongs to this radius on the sphere.
                if radius == np.inf or len(near) == k and scores[-1] >= (1 - radius ** 2 / 2) * sizes[q] * longest:
                    yield q, ids[near], scores
                else:
                    unanswered.append(q)
        open_queries = np.array(unanswered, int)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the k largest inner products for each query, its own id excluded: query_id, rank, vec_id, score.

    All vectors are indexed, each within the chunk that a task reads.  Vectors that are null, zero, empty or
    hold null or non-finite components take no part.  A repeated query id is answered once.
    """
    def search(table: DataFrame, query_ids: np.ndarray, matrix: np.ndarray) -> DataFrame:
        kept = matrix.any(axis=1)
        query_ids, matrix = query_ids[kept], matrix[kept]

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, chunk in vector_chunks(batches, matrix.shape[1], VECTOR_CHUNK):
                kept = chunk.any(axis=1)
                if not kept.any() or not len(query_ids):
                    continue
                found = list(search_chunk(ids[kept], chunk[kept], query_ids, matrix, k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids[[q for q, _, _ in found]], [len(x) for _, x, _ in found])),
                    pa.array(np.concatenate([x for _, x, _ in found])),
                    pa.array(np.concatenate([x for _, _, x in found]))], names=["query_id", "vec_id", "score"])

        return table.mapInArrow(task, FOUND)

    return search_in_blocks(vectors, queries, k, "double", search, "neighbours")


def nearest_neighbours_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of the whole table for every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
