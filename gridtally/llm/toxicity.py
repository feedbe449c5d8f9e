"""Scores documents for toxicity with a classifier that ignores which group a text mentions.

Features are words and the beginnings of words, which catch inflected forms,
noted as present or absent.  For every labelled text that names a group, a twin
is made in which the identity terms are swapped for others ("women" for "men",
"Muslims" for "Christians").  Training penalises any difference between the
scores of a text and its twin, so that a neutral mention does not count.

The model is fitted on a bounded sample of labelled rows; all documents are scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridtally.config import materialize
from gridtally.llm.textbytes import LOWER, chunks, map_texts, mix, text_bytes, word_hashes, word_spans

#: Labelled rows that the classifier is fitted on, at most, for each label.
SAMPLE = {1: 3000, 0: 6000}
#: Lengths in bytes of the word beginnings that are features.
PREFIXES = (4, 5, 6, 7)
#: Features that the model weighs, the most telling ones, each in at least MIN_TEXTS toxic texts.
FEATURES, MIN_TEXTS = 4096, 3
ROUNDS, STEP, RIDGE = 400, 0.5, 1e-3
#: Weight of the squared difference between a text's and its twin's score.
TWIN_WEIGHT = 1.0

#: Groups of terms that may stand for each other, in the languages of the corpus.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["girl", "boy"], ["gay", "straight"],
    ["muslims", "christians", "jews", "hindus", "atheists"], ["muslim", "christian", "jewish", "hindu", "atheist"],
    ["black", "white", "asian", "latino"], ["immigrants", "locals"], ["immigrant", "local"],
    ["femmes", "hommes"], ["femme", "homme"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["mujer", "hombre"], ["musulmanes", "cristianos", "judíos"],
    ["frauen", "männer"], ["frau", "mann"], ["muslime", "christen", "juden"],
]
_NEXT = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)
#: ASCII signs do not belong to a word; they part it like a space does.
_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 0x20


def swap_identity_terms(text: str) -> str:
    """The text with every identity term replaced by the next one of its group.

    What only looks like a term regardless of case, such as one with a dotted capital I, stays.
    """
    return _TERM.sub(lambda m: _NEXT.get(m[0].lower(), m[0]), text)


def present_features(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature, each once.

    With ``among`` (ascending), only those features are returned, as positions in it.
    """
    data, bounds = text_bytes(texts)
    data = _PLAIN[data]
    starts, ends, first = word_spans(data, bounds)
    words, beginnings = word_hashes(data, starts, ends, PREFIXES)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    found = [(text_of, words), *((text_of[at], hashes) for at, hashes in beginnings.values())]
    if among is not None:
        likely = np.zeros(1 << 16, bool)
        likely[among >> np.uint64(48)] = True
        found = [(t[kept], h[kept]) for t, h in found for kept in [likely[h >> np.uint64(48)]]]
    text, feature = (np.concatenate(x) for x in zip(*found))
    if among is not None and len(among):
        at = np.minimum(np.searchsorted(among, feature), len(among) - 1)
        kept = among[at] == feature
        text, feature = text[kept], at[kept].astype(np.uint64)
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
    return text[new], feature[new]


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.5 and more means toxic."""
        total = np.full(len(texts), self.bias)
        if len(self.features):
            text, feature = present_features(texts, self.features)
            total += np.bincount(text, self.weights[feature.astype(np.int64)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch, text=1):
            text, feature = present_features(chunk.column(1))
            toxic = np.asarray(chunk.column(2))[text]
            distinct, at = np.unique(feature, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.astype(np.int64)), pa.array(np.bincount(at, toxic, len(distinct)).astype(np.int64)),
                 pa.array(np.bincount(at, 1 - toxic, len(distinct)).astype(np.int64))], names=["feature", "toxic", "other"])


def _sample(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """doc_id, text and toxic of at most SAMPLE rows for each label, chosen by hash."""
    labels = labels.where(usable & F.col("toxic").isin(0, 1)).select(F.col("doc_id"), F.col("toxic").cast("int"))
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in SAMPLE.items()]
    chosen = materialize(chosen[0].unionByName(chosen[1]), "toxicity-labels")
    return materialize(docs.join(chosen, "doc_id").select("doc_id", "text", "toxic"), "toxicity-sample")


def fit(rows: list[np.ndarray], twins: list[np.ndarray], toxic: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum; ``rows`` hold each text's feature numbers.

    Both labels weigh the same.  The loss adds the squared differences between scores of texts and twins.
    """
    def packed(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate([*sets, np.zeros(0, np.int64)])

    (row, col), (twin_row, twin_col) = packed(rows), packed(twins)
    changed = np.array([not np.array_equal(a, b) for a, b in zip(rows, twins)])
    importance = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weights, bias, speed, bias_speed = np.zeros(size), 0.0, np.zeros(size), 0.0
    for _ in range(ROUNDS):
        total = np.bincount(row, weights[col], len(rows))
        twin = np.bincount(twin_row, weights[twin_col], len(rows))
        error = (1 / (1 + np.exp(-np.clip(total + bias, -50, 50))) - toxic) * importance
        apart = TWIN_WEIGHT * (total - twin) * changed / max(1, changed.sum())
        slope = np.bincount(col, (error + apart)[row], size) - np.bincount(twin_col, apart[twin_row], size) + RIDGE * weights
        speed, bias_speed = 0.9 * speed - STEP * slope, 0.9 * bias_speed - STEP * error.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Fits the classifier on labelled documents for which ``usable`` (a condition on doc_id) holds.

    Without both labels in the sample, the model gives every text the score 0.
    """
    sample = _sample(docs, labels, usable)
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    counts = map_texts(sample.select("doc_id", "text", "toxic"), _class_counts, "feature long, toxic long, other long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share_1, share_0 = (F.col("toxic") + 0.5) / sizes[1], (F.col("other") + 0.5) / sizes[0]
    telling = F.col("toxic") / sizes[1] * F.log(share_1 / share_0)
    best = counts.where(F.col("toxic") >= MIN_TEXTS).orderBy(telling.desc(), "feature").limit(FEATURES)
    features = np.sort(np.array([r["feature"] for r in best.collect()], np.int64).astype(np.uint64))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text=1):
                texts = chunk.column(1)
                twins = pa.array([swap_identity_terms(t or "") for t in texts.to_pylist()], pa.string())
                lists = []
                for column in (texts, twins):
                    text, feature = present_features(column, features)
                    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32))))
                yield pa.RecordBatch.from_arrays([chunk.column(0), chunk.column(2), *lists], names=["doc_id", "toxic", "row", "twin"])

    fitted = map_texts(sample, task, "doc_id long, toxic int, row array<int>, twin array<int>").toArrow().sort_by("doc_id")
    rows, twins = ([np.array(x, np.int64) for x in fitted.column(c).to_pylist()] for c in ("row", "twin"))
    weights, bias = fit(rows, twins, np.asarray(fitted.column("toxic").combine_chunks()), len(features))
    return ToxicityModel(features, weights, bias)


def score_documents(docs: DataFrame, model: ToxicityModel, name: str = "toxicity_score") -> DataFrame:
    """All columns of ``docs`` and the score of whole texts as ``name``; a null text is scored like an empty one."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for chunk in chunks(batch, text=at):
                yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(model.scores(chunk.column(at)))], names=[*chunk.schema.names, name])

    docs = docs.drop(name)
    return map_texts(docs, task, StructType([*docs.schema, StructField(name, DoubleType())]))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a score below 0.5, with their columns as they were."""
    name = "toxicity_score"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    scored = score_documents(docs, train(docs, labels, F.lit(True)), name)
    return scored.where(F.col(name) < 0.5).drop(name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document by a model that never saw the labels of one fold: doc_id, held_out, score, predicted."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.select("doc_id", "text"), labels, ~held_out)
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))
