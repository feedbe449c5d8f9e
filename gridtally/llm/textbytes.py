"""Words of many texts at once, as offsets and hashes over their UTF-8 bytes.

Arrow hands a batch of texts to Python as one run of bytes with offsets, so
numpy finds and hashes all words of a batch without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that are worked on at once; one longer text is a chunk of its own.
CHUNK_BYTES = 4_000_000
#: Rows with texts that Spark hands to Python at once.  Each such batch stands in memory several times.
BATCH_ROWS = 1000
#: Longer words are hashed one by one.
LONG_WORD = 48

#: Space and the control characters from tab to carriage return end a word.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def map_texts(
    table: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``table.mapInArrow(task, schema)`` with batches small enough for rows of long texts.

    The size is a setting of the session and stays as it is then set.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return table.mapInArrow(task, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts and the last ends.  Null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batch: pa.RecordBatch, text: int = 0, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes of text each, so that memory stays bounded."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the differences between values over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text (with the total at the end)."""
    word = ~SPACE[data]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[inner] = word[inner]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """A 64-bit hash of each word and, for each prefix length in bytes, the words
    longer than that (by index) with the hashes of their prefixes."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, LONG_WORD + 1).astype(np.int16), kind="stable")
    longest_first = np.minimum(lengths, LONG_WORD + 1)[order]
    at, hashes = starts[order], np.zeros(len(order), np.uint64)
    active = np.searchsorted(-longest_first, -np.arange(LONG_WORD + 1), "left")
    found = {}
    for step in range(LONG_WORD):
        if not (n := active[step]):
            break
        if step in prefixes:
            found[step] = (order[:n], mix(hashes[:n] + np.uint64(step)))
        hashes[:n] = hashes[:n] * _FACTOR + data[at[:n] + step] + np.uint64(1)
    for i in np.flatnonzero(longest_first > LONG_WORD):
        word = data[starts[order[i]]:ends[order[i]]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    out = np.empty_like(hashes)
    out[order] = mix(hashes)
    return out, found
