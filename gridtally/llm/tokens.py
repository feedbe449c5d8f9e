"""Token ids of whole texts with a public tokenizer file.

A byte-level tokenizer never joins a space with what stands before it, nor a
letter with a sign, so a text can be cut before each space that follows a
visible character and between words and signs.  Texts repeat most of those
pieces; a worker remembers the ids of those it has seen, up to a fixed size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from gridtally.llm.textbytes import text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Memory for remembered pieces and their ids; a worker that has used it up starts anew.
KEPT_BYTES = 40_000_000
#: What remembering a piece takes besides its own bytes.
PIECE_BYTES = 140
#: Bytes of new pieces that the tokenizer gets at once.
LOT_BYTES = 100_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
#: ASCII signs, but for the apostrophe, which may start an ending such as 's.
_SIGN = _VISIBLE & ~_LETTER & ~_DIGIT
_SIGN[0x27] = False
#: First bytes of two-byte characters without a white-space character among them.
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True
#: Second bytes after 0xC3 that make a letter (all but the signs for times and division).
_ACCENTED = np.zeros(256, bool)
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False
#: First bytes of three-byte characters that are all ideographs.
_IDEOGRAPH = np.zeros(256, bool)
_IDEOGRAPH[0xE5:0xE9] = True
#: The comma and the full stop between ideographs, but for their last bit.
_CLAUSE_END = (0xE3, 0x80, 0x80)

#: Byte-level vocabularies write each byte as a printable character: printable
#: bytes as themselves, the others counted up from 256.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_NAMES = {b: 256 + n for n, b in enumerate(_HIDDEN)}
_SPACE_NAME = chr(_BYTE_NAMES[0x20])
_ONE_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_names(piece: bytes) -> str:
    """A piece as byte-level vocabularies write it."""
    return piece.decode("latin-1").translate(_BYTE_NAMES)


class ByteLevelTokenizer:
    """Ids of pieces by a file of the tokenizers library."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.encode_special_tokens = True

    def piece_ids(self, pieces: list[bytes]) -> list[list[int]]:
        merge, others = self.tokenizer.model.tokenize, []
        ids = []
        for piece in pieces:
            if _ONE_WORD.fullmatch(piece):
                name = piece.decode("ascii").replace(" ", _SPACE_NAME) if piece.isascii() else byte_names(piece)
                ids.append([t.id for t in merge(name)])
            else:
                ids.append(None)
                others.append(piece.decode("utf-8"))
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [next(found).ids if x is None else x for x in ids]


def lots(pieces: list[bytes], size: int = LOT_BYTES) -> Iterator[list[bytes]]:
    """Pieces in lists of about ``size`` bytes."""
    lot, held = [], 0
    for piece in pieces:
        lot.append(piece)
        held += len(piece)
        if held >= size:
            yield lot
            lot, held = [], 0
    if lot:
        yield lot


class PieceEncoder:
    """Encodes batches of texts; remembers the ids of pieces it has seen.

    ``tokenizer.piece_ids`` gives the ids of a list of pieces.
    """

    def __init__(self, tokenizer, kept_bytes: int = KEPT_BYTES) -> None:
        self.tokenizer, self.kept_bytes = tokenizer, kept_bytes
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.ids = np.zeros(1 << 18, np.uint32)
        self.ends = np.zeros(1 << 17, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        for lot in lots(pieces):
            ids = self.tokenizer.piece_ids(lot)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            n, used = len(self.known), int(self.ends[len(self.known)])
            new = used + int(sizes.sum())
            if new > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(new, np.uint32)])
            if n + len(ids) + 1 > len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros(n + len(ids) + 1, np.int64)])
            self.ids[used:new] = np.fromiter((i for x in ids for i in x), np.uint32, new - used)
            self.ends[n + 1:n + len(ids) + 1] = used + np.cumsum(sizes)
            self.known.update(zip(lot, range(n, n + len(ids)), strict=True))
            self.held += sum(map(len, lot)) + 4 * (new - used) + PIECE_BYTES * len(lot)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start and the last end."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = piece_starts(data, bounds)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        values = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [p for p in values if p not in self.known]:
            self._learn(new)
        known = np.fromiter(map(self.known.__getitem__, values), np.int64, len(values))[np.asarray(distinct.indices)]
        first = self.ends[known]
        sizes = self.ends[known + 1] - first
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first - before[:-1], sizes) + np.arange(before[-1])]
        if self.held > self.kept_bytes:
            self.forget()
        return ids, before[np.searchsorted(starts, bounds)]


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids, text starts included."""
    cut = data == 0x20
    safe = _VISIBLE[data]
    safe[1:] |= (data[1:] >= 0x80) & _TWO_BYTES[data[:-1]]
    cut[1:] &= safe[:-1]
    word_end = _LETTER[data] | _DIGIT[data]
    word_end[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
    cut[1:] |= word_end[:-1] & _SIGN[data[1:]]
    a, b, c = _CLAUSE_END
    clause = np.flatnonzero((data[3:-2] == a) & (data[4:-1] == b) & (data[5:] - 1 & 0xFE == c) & _IDEOGRAPH[data[:-5]]) + 3
    cut[clause] = True
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    cut[0] = True
    return np.flatnonzero(cut)


@cache
def encoder(tokenizer_file: str, kept_bytes: int = KEPT_BYTES) -> PieceEncoder:
    """The worker's own encoder for a tokenizer file."""
    return PieceEncoder(ByteLevelTokenizer(tokenizer_file), kept_bytes)
