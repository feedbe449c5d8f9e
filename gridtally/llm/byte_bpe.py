"""Encodes texts by a list of ranked byte sequences, and decodes the ids again.

The list says which neighbouring sequences merge first.  A BPE model of
sentencepiece does the same when its pieces are those sequences, scored by
their negated ranks, so such a model is written straight from the list.  As the
library works on characters, each byte stands for one printable character, and
its own normalisation is switched off.
"""

from __future__ import annotations

import os
import struct
from base64 import b64decode
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.textbytes import chunks, map_texts
from gridtally.llm.tokens import PieceEncoder, byte_names

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: What merges never cross: each match is encoded by itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

#: Field numbers of sentencepiece's model file: pieces, trainer and normaliser settings.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
UNKNOWN, BPE = 2, 2


def ranks_path(path: str | None = None) -> str:
    """The given file of ranks, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> list[bytes]:
    """All byte sequences in the order of their ranks, which run from 0 without a gap."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without a gap")
    return [token for _, token in ranked]


def _number(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | float | int) -> bytes:
    """One field of a protocol buffer: bytes with their length, a float, or a whole number."""
    if isinstance(value, bytes):
        return _number(number << 3 | 2) + _number(len(value)) + value
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    return _number(number << 3) + _number(value)


def model_file(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the tokens' ranks, with an unknown piece after them."""
    pieces = [
        _field(PIECE, _field(1, byte_names(token).encode()) + _field(2, float(-rank))) for rank, token in enumerate(tokens)]
    pieces.append(_field(PIECE, _field(1, b"<unk>") + _field(3, UNKNOWN)))
    # No normalisation: nothing put in front, no white space removed or rewritten.
    plain = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + _field(TRAINER, _field(3, BPE)) + _field(NORMALIZER, plain)


class RankedBytes:
    """Ids of pieces of text by a file of ranks, and the bytes of ids."""

    def __init__(self, path: str) -> None:
        import regex
        from sentencepiece import SentencePieceProcessor

        self.tokens = read_ranks(path)
        self.split = regex.compile(SPLIT).findall
        self.model = SentencePieceProcessor(model_proto=model_file(self.tokens))
        # A match that is a token as a whole gets its id even where merges lead elsewhere.
        merged = self._merge(self.tokens)
        self.whole = {token: [rank] for rank, (token, ids) in enumerate(zip(self.tokens, merged)) if ids != [rank]}

    def _merge(self, words: list[bytes]) -> list[list[int]]:
        return self.model.encode([byte_names(word) for word in words], num_threads=1)

    def piece_ids(self, pieces: list[bytes]) -> list[list[int]]:
        matches = [[m.encode() for m in self.split(piece.decode())] for piece in pieces]
        found = iter(self._merge([m for some in matches for m in some]))
        return [[i for m in some for i in self.whole.get(m, next(found))] for some in matches]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def ranked_encoder(path: str) -> PieceEncoder:
    """The worker's own encoder for a file of ranks."""
    return PieceEncoder(RankedBytes(path))


def encode_documents(docs: DataFrame, ranks_file: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encodes each whole text and decodes its ids again.

    Result: doc_id, n_tokens, and the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded
    bytes; with ``keep_ids`` also the ids as an array.  A null text counts as empty and has no ids.
    Every row is answered, also repeated ones.
    """
    path = ranks_path(ranks_file)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ranked_encoder(path)
        for batch in batches:
            for chunk in chunks(batch, text=1):
                ids, bounds = encoder.encode(chunk.column(1))
                texts = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = [
                    chunk.column(0), pa.array(np.diff(bounds)), pa.array([sha256(x.astype("<u4")).hexdigest() for x in texts], pa.string()),
                    pa.array([sha256(encoder.tokenizer.decode(x)).hexdigest() for x in texts], pa.string())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:len(columns)])

    schema = ENCODED + ", ids array<int>" * keep_ids
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), task, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes the whole documents table with the multilingual vocabulary."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
