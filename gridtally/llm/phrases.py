"""Words of many texts, as numbers and as neighbours within a piece of a sentence, and sets of hashed phrases."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.textbytes import LOWER, SPACE, mix, text_bytes, word_hashes, word_spans

#: Lower-case bytes, with every sign that ends a piece turned into a line feed.
_PIECES = LOWER.copy()
_PIECES[[*b".,;:!?\x0b\x0c\r"]] = 0x0A

_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)

#: A set of phrases takes at most so many bits when it is sent to all tasks (16 MB).
MOST_BITS = 27
#: Bits for each phrase, as long as that limit allows them.
BITS_EACH = 16


@dataclass
class Words:
    """All words of some texts in one language: ``codes`` index ``distinct``; ``hashes`` belong to the distinct words.

    ``together[i]`` says whether words i and i + 1 stand next to each other in one piece.
    """

    codes: np.ndarray
    distinct: pa.Array
    hashes: np.ndarray
    together: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words with a next one, and a number for each such pair, equal for equal pairs."""
        at = np.flatnonzero(self.together)
        return at, self.codes[at] * len(self.distinct) + self.codes[at + 1]

    def pair_hashes(self, numbers: np.ndarray) -> np.ndarray:
        first, second = np.divmod(numbers, len(self.distinct))
        return mix(self.hashes[first] * _FACTOR + self.hashes[second])

    def text(self, *codes: np.ndarray) -> pa.Array:
        """Phrases of the words with these codes, with one space between two words."""
        words = [self.distinct.take(pa.array(c)) for c in codes]
        return pc.binary_join_element_wise(*words, " ") if len(words) > 1 else words[0]


def words_of(texts: pa.Array, language: str) -> Words:
    """Words end at spaces and tabs, pieces at punctuation and line breaks.  Letters A to Z count as small ones."""
    data, bounds = text_bytes(texts)
    data = _PIECES[data]
    starts, ends, first = word_spans(data, bounds)
    # What lies between the starts of two words of one piece holds no line feed and no start of a text.
    breaks = np.cumsum(data == 0x0A)[starts] + np.repeat(np.arange(len(texts)), np.diff(first))
    letters = ~SPACE[data]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letters])])
    coded = words.dictionary_encode()
    spelled, spans = text_bytes(coded.dictionary)
    salt = np.uint64(int.from_bytes(blake2b(language.encode(), digest_size=8).digest(), "little"))
    hashes, _ = word_hashes(spelled, spans[:-1], spans[1:])
    return Words(np.asarray(coded.indices).astype(np.int64), coded.dictionary.cast(pa.string()), mix(hashes ^ salt), breaks[1:] == breaks[:-1])


def by_language(chunk: pa.RecordBatch, missing: str) -> Iterator[tuple[str, Words]]:
    """The words of a batch of (lang, text) rows for each of its languages; a null one goes by the name ``missing``."""
    languages = pc.fill_null(chunk.column(0), missing)
    for language in pc.unique(languages).to_pylist():
        words = words_of(chunk.column(1).filter(pc.equal(languages, language)), language)
        if len(words.codes):
            yield language, words


class PhraseSet:
    """A set of hashes as a table of bits.  It may take a few others for members, but misses none."""

    def __init__(self, hashes: DataFrame) -> None:
        """``hashes`` has one column of longs."""
        name, count = hashes.columns[0], hashes.count()
        self.bits = min(MOST_BITS, max(10, (BITS_EACH * count).bit_length()))
        at = F.shiftrightunsigned(name, 64 - self.bits)
        rows = hashes.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("set_bits")).toArrow()
        self.table = np.zeros(1 << self.bits - 6, np.uint64)
        self.table[np.asarray(rows["word"])] = np.asarray(rows["set_bits"]).astype(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.bits)
        return (self.table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
