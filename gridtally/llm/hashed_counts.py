"""Counts of hashed values in a table of fixed size, over data of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 18
#: The table travels in this many slices, so that no task adds up all of it.
SLICES = 16
#: Partial tables are added in two steps, in so many groups first.
GROUPS = 64

PARTIAL = "slice int, part int, counts binary"


def slices_of(counts: np.ndarray, part: int) -> Iterator[tuple[int, int, bytes]]:
    """Rows of PARTIAL for one task's table."""
    for i, piece in enumerate(np.split(counts.astype("<i8"), SLICES)):
        yield i, part % GROUPS, piece.tobytes()


def add_up(partial: DataFrame) -> np.ndarray:
    """The sum of all tasks' tables."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "<i8") for x in rows["counts"])
        return pd.DataFrame({"slice": [rows["slice"].iloc[0]], "part": [0], "counts": [total.tobytes()]})

    for keys in (["slice", "part"], ["slice"]):
        partial = partial.groupBy(*keys).applyInPandas(add, PARTIAL)
    counts = np.zeros((SLICES, (1 << BUCKET_BITS) // SLICES), np.int64)
    for row in partial.select("slice", "counts").collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], "<i8")
    return counts.ravel()


def bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
