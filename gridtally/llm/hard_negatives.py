"""Mines hard negatives: vectors of another label that are almost as near to an anchor as those of its own.

An anchor's positives are its nearest vectors of the same label.  Each of them
opens a window of scores just below its own, and the best vectors of other
labels in that window are the hard negatives.  Scores are inner products of
whole numbers, so they are exact.

All vectors stand in a table ordered by their leaf of a
:mod:`~gridtally.llm.hyperplane_tree`, whose split points come from a bounded
sample.  Blocks of anchors go to all tasks; a task compares an anchor only with
leaves that can hold scores in its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridtally.config import materialize, new_work_dir
from gridtally.llm.hyperplane_tree import HyperplaneTree
from gridtally.llm.topk_search import best_rows, longest, scaled, whole_scores
from gridtally.llm.vectors import as_matrix, query_blocks

#: Vectors from which the tree takes its split points.
SAMPLE = 8192
ANCHOR_BLOCK = 2048
#: Pairs of an anchor and a vector that a task scores at once.
PAIRS = 1 << 19
#: Rows found in a task before only the best are kept.
FOUND_ROWS = 200_000

#: Limits for scores that have none.
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

FOUND = "window int, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Windows:
    """Anchors, and ranges of scores in which each of them looks for vectors.

    ``anchor`` has each window's position among the anchors, in ascending order.
    """

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _batch(batch: pa.RecordBatch, width: int | None, scale: int) -> tuple[np.ndarray, ...]:
    """Ids, labels and scaled vectors of a batch's whole rows, and which rows those are."""
    matrix, whole = as_matrix(batch.column(2), width)
    ids, labels = (np.asarray(batch.column(i))[whole] for i in (0, 1))
    return ids, labels, scaled(matrix[whole], scale), whole


def build_index(vectors: DataFrame, scale: int) -> tuple[DataFrame, HyperplaneTree, int]:
    """The vectors with their leaves, written in the order of leaves, the tree with its measured ranges, and the vectors' width."""
    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _batch(batch, None, scale)[2]
            yield pa.RecordBatch.from_pydict({"n": [len(found)], "width": [found.shape[1]], "longest": [longest(found)]})

    size = vectors.mapInArrow(extent, "n long, width long, longest double").agg(
        F.sum("n").alias("n"), F.max("width").alias("width"), F.max("longest").alias("longest")).first()
    n, width, radius = size["n"] or 0, size["width"] or 0, size["longest"] or 0.0
    # Twice the wanted share leaves enough rows for the limit.
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1, 2 * SAMPLE / max(1, n)) * (1 << 30))
    sample = vectors.where(share).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    matrix, whole = as_matrix(sample.column("embedding").combine_chunks(), width)
    tree = HyperplaneTree.plan(scaled(matrix[whole], scale), radius)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, found, whole = _batch(batch, width, scale)
            yield pa.RecordBatch.from_arrays(
                [*batch.filter(pa.array(whole)).columns, pa.array(tree.place(found))], names=["vec_id", "label", "embedding", "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.measure(np.asarray(batch.column(3)), _batch(batch, width, scale)[2])
        cells = np.flatnonzero(np.isfinite(tree.near))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(tree.near.ravel()[cells]), pa.array(tree.far.ravel()[cells])], names=["cell", "near", "far"])

    placed = vectors.mapInArrow(place, "vec_id long, label int, embedding array<double>, leaf int")
    index = materialize(placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf"), "vectors-by-leaf")
    ranges = index.mapInArrow(measure, "cell long, near double, far double")
    for row in ranges.groupBy("cell").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        tree.near.flat[row["cell"]], tree.far.flat[row["cell"]] = row["near"], row["far"]
    return index, tree, width


class WindowSearch:
    """The best vectors in each window among those that one task has read."""

    def __init__(self, windows: Windows, tree: HyperplaneTree, same_label: bool, k: int) -> None:
        self.windows, self.same_label, self.k = windows, same_label, k
        self.least, self.most = tree.score_limits(windows.vectors)
        self.first = np.searchsorted(windows.anchor, np.arange(len(windows.ids) + 1))
        self.low = windows.low.copy()  # rises as better vectors are found
        self.best = [np.zeros(0, np.int64)] * 3
        self.found, self.waiting = [], 0

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keeps the k best rows of each window: window, id and score."""
        window, ids, scores = (np.concatenate(x) for x in zip(self.best, *self.found))
        kept = best_rows(window, scores, ids, self.k)
        self.best = [window[kept], ids[kept], scores[kept]]
        self.found, self.waiting = [], 0
        if len(kept) >= self.k:  # a window's k-th best score is the least that still counts
            last = kept[self.k - 1:]
            last = last[window[last] == window[kept[:len(last)]]]
            self.low[window[last]] = np.maximum(self.low[window[last]], scores[last])
        return tuple(self.best)

    def read(self, leaf: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compares some vectors of one leaf with the anchors whose windows they can reach."""
        anchor = self.windows.anchor
        open_windows = (self.most[leaf, anchor] >= self.low) & (self.least[leaf, anchor] <= self.windows.high)
        anchors = np.unique(anchor[open_windows])
        for start in range(0, len(anchors), step := max(1, PAIRS // len(ids))):
            self._compare(anchors[start:start + step], ids, labels, vectors)

    def _compare(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        w, queries = self.windows, self.windows.vectors[anchors]
        # No sum on the way to an inner product exceeds the product of both lengths.
        bound = longest(queries) * longest(vectors)
        number = np.float32 if bound < 1 << 24 else np.float64
        exact, slack = bound < 1 << 53, bound * queries.shape[1] * 2.0 ** -50
        scores = queries.astype(number) @ vectors.astype(number).T
        wanted = (w.labels[anchors][:, None] == labels) == self.same_label
        wanted &= w.ids[anchors][:, None] != ids
        first, end = self.first[anchors], self.first[anchors + 1]
        low, high = (f.reduceat(x, first) for f, x in ((np.minimum, self.low), (np.maximum, w.high)))
        if len(w.anchor) == len(w.ids) and len(ids) > self.k:  # one window each: only its k best rows matter
            inside = np.where(wanted & (scores <= high[:, None]), scores, -np.inf)
            low = np.maximum(low, np.partition(inside, -self.k, axis=1)[:, -self.k])
        rounding = 0 if exact else slack
        rows, at = np.nonzero(wanted & (scores >= low[:, None] - rounding) & (scores <= high[:, None] + rounding))
        pair_scores = scores[rows, at].astype(np.int64) if exact else whole_scores(queries, vectors, rows, at)
        # A pair stands in every window of its anchor that holds its score.
        times = (end - first)[rows]
        pair = np.repeat(np.arange(len(rows)), times)
        window = first[rows][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
        inside = (pair_scores[pair] >= self.low[window]) & (pair_scores[pair] <= w.high[window])
        window, pair = window[inside], pair[inside]
        self.found.append((window, ids[at[pair]], pair_scores[pair]))
        self.waiting += len(window)
        if self.waiting > FOUND_ROWS:
            self.settle()


def best_in_windows(index: DataFrame, tree: HyperplaneTree, windows: Windows, same_label: bool, k: int, scale: int) -> DataFrame:
    """window, vec_id, score and rank of the k best vectors in each window, of the anchor's label or of others."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = WindowSearch(windows, tree, same_label, k)
        for batch in batches:
            ids, labels, vectors, _ = _batch(batch, windows.vectors.shape[1], scale)
            leaves = np.asarray(batch.column(3))
            order = np.argsort(leaves, kind="stable")
            present, starts = np.unique(leaves[order], return_index=True)
            for leaf, rows in zip(present.tolist(), np.split(order, starts[1:])):
                search.read(leaf, ids[rows], labels[rows], vectors[rows])
        window, ids, scores = search.settle()
        yield pa.RecordBatch.from_arrays([pa.array(window, pa.int32()), pa.array(ids), pa.array(scores)], names=["window", "vec_id", "score"])

    best = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return index.mapInArrow(task, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` vectors of other labels for each anchor and each of its ``positives`` nearest of its own label.

    Both tables have vec_id, label and embedding.  Scores are inner products of floor(scale * component); a negative's
    score lies between ``percent`` hundredths of the positive's score and that score.  Ties go to the smaller vec_id.
    Rows without a label, and vectors that are null or hold null or non-finite components, take no part; shorter
    vectors count as filled up with zeros.  A repeated anchor is answered once, a repeated vector may appear repeatedly.
    Anchors without positives, and positives without vectors in their window, have no rows.

    Finished blocks of anchors stand as files in the checkpoint folder.
    """
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>")]
    vectors, anchors = (t.select(*columns).where("vec_id is not null and label is not null") for t in (vectors, anchors))
    index, tree, width = build_index(vectors, scale)
    path = new_work_dir(spark, "hard-negatives")
    spark.createDataFrame([], NEGATIVES).write.parquet(path)
    for ids, matrix, labels in query_blocks(anchors, ANCHOR_BLOCK, ("label",)):
        each = np.arange(len(ids))
        matrix = scaled(np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1])))), scale)
        whole = Windows(ids, matrix, labels, each, np.full(len(ids), LOWEST), np.full(len(ids), HIGHEST))
        found = best_in_windows(index, tree, whole, True, positives, scale).orderBy("window", "rank").collect()
        if not found:
            continue
        anchor, positive, score = (np.array([r[c] for r in found], np.int64) for c in ("window", "vec_id", "score"))
        low = np.array([-(-percent * s // 100) for s in score.tolist()], np.int64)
        below = best_in_windows(index, tree, Windows(ids, matrix, labels, anchor, low, score), False, negatives, scale)
        known = spark.createDataFrame(
            pa.table({"window": pa.array(range(len(found)), pa.int32()), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        below.join(F.broadcast(known), "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(NEGATIVES).parquet(path)


def hard_negatives_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh label moved on by one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
