"""Extracts the main text of web pages.

Boosted trees judge every block element by its size, its links, its place in
the page and the names in its attributes.  The choice is then made for the
whole tree at once: leaving an element out leaves out all it contains, and a
kept element's ancestors are kept, so that no two choices contradict each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.boosted_trees import BoostedTrees, fit_trees
from gridtally.llm.page_tree import Page, parse_page
from gridtally.llm.sample_pages import MARK, sample_page
from gridtally.llm.textbytes import chunks, map_texts

SAMPLE_PAGES = 700


@dataclass
class TextModel:
    names: dict[str, float]
    trees: BoostedTrees


def element_features(page: Page, names: dict[str, float]) -> np.ndarray:
    """A row for each element: sizes and densities of its subtree, depth, siblings, and what its and its ancestors' names suggest."""
    elements = page.elements
    parent = np.array([e.parent for e in elements])
    own = np.array([[e.characters, e.links, 1, e.depth] for e in elements], float)
    total = own[:, :3].copy()
    for i in range(len(elements) - 1, 0, -1):
        total[parent[i]] += total[i]
    name = np.array([sum(names.get(t, 0.0) for t in e.tokens) for e in elements])
    low, high, place, seen = name.copy(), name.copy(), np.zeros(len(elements)), [0] * len(elements)
    for i in range(1, len(elements)):
        above = parent[i]
        low[i], high[i] = min(low[i], low[above]), max(high[i], high[above])
        place[i], seen[above] = seen[above], seen[above] + 1
    siblings = np.array([elements[max(0, p)].elements for p in parent])
    size = np.maximum(total[:, 0], 1)
    return np.column_stack([
        np.log1p(own[:, 0]), np.log1p(total[:, 0]), total[:, 1] / size, total[:, 2] / size, total[:, 0] / size[0], own[:, 3],
        place, siblings, total[np.maximum(parent, 0), 1] / size[np.maximum(parent, 0)], name, low, high])


def train_model(seed: int = 3) -> TextModel:
    """Learns from made-up pages.  An element counts as text if main text stands in it."""
    rng = np.random.default_rng(seed)
    pages, truths = [parse_page(sample_page(rng)) for _ in range(SAMPLE_PAGES)], []
    kept, left = Counter(), Counter()
    for page in pages:
        truth = np.zeros(len(page.elements), bool)
        for element, text in page.blocks:
            while element >= 0 and text.startswith(MARK) and not truth[element]:
                truth[element], element = True, page.elements[element].parent
        truths.append(truth)
        for element, is_text in zip(page.elements, truth):
            (kept if is_text else left).update(set(element.tokens))
    names = {t: float(np.log((kept[t] + 0.5) / (left[t] + 0.5))) for t in kept | left}
    features = np.concatenate([element_features(p, names) for p in pages])
    return TextModel(names, fit_trees(features, np.concatenate(truths).astype(float)))


def kept_elements(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice among those where every kept element's parent is kept."""
    worth = log_odds.astype(float).copy()
    for i in range(len(worth) - 1, 0, -1):
        worth[page.elements[i].parent] += max(0.0, worth[i])
    kept = worth > 0
    for i in range(1, len(worth)):
        kept[i] &= kept[page.elements[i].parent]
    return kept


def main_texts(pages: list[str], model: TextModel) -> list[str]:
    """Each page's main text: its blocks in page order, parted by an empty line."""
    parsed = [parse_page(p) for p in pages]
    log_odds = model.trees.log_odds(np.concatenate([element_features(p, model.names) for p in parsed]))
    out, at = [], 0
    for page in parsed:
        kept = kept_elements(page, log_odds[at:at + len(page.elements)])
        at += len(page.elements)
        out.append("\n\n".join(text for element, text in page.blocks if kept[element]))
    return out


def extract_main_text(pages: DataFrame, model: TextModel | None = None) -> DataFrame:
    """page_id, url and text; a null or empty page, or one without main text, gives an empty text."""
    model = model or train_model()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text=2):
                texts = main_texts([h or "" for h in chunk.column(2).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([*chunk.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return map_texts(pages.select(F.col("page_id").cast("long"), "url", "html"), task, "page_id long, url string, text string")


def texts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
