"""Finds secrets in texts: fixed patterns, and a character network for what they miss.

The patterns' findings always stand.  Every long run of letters and digits that
they do not cover from end to end is a candidate, and so is every shorter value
after an assignment sign; a small convolutional network reads it together with the
characters around it.  The network learns from labelled findings; part of them
is held out to turn its output into probabilities and to set the threshold,
the highest one that still finds the required share of secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.findings import labelled_findings
from gridtally.llm.textbytes import chunks, map_texts

#: Kind, pattern, group that must be long enough, and its least length.
PATTERNS = [
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # A run of hex digits is matched whole, so asking for 32 at once finds the same as checking afterwards.
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
LEARNED = "learned"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
#: What follows an assignment sign, up to white space, a quote, a bracket, a comma or a semicolon, if it has a letter and a digit.
_VALUE = r"[!#-&*+./0-9:=?-Z\\^_a-z|~-]"
ASSIGNED = re.compile(rf"""[:=](?!//)\x20*["']?(?={_VALUE}*?[0-9])(?={_VALUE}*?[A-Za-z])({_VALUE}{{8,}})""")
REDACTED = "[removed]"

#: Characters read before a candidate, of it at once, and after it; a longer one is read in steps of STRIDE.
BEFORE, INSIDE, AFTER, STRIDE = 24, 40, 8, 20
WIDTH, FILTERS = 5, 16
SYMBOLS = 97
FINDINGS, HELD_OUT, EPOCHS, BATCH = 6000, 1500, 8, 64
RECALL = 0.95

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns: kind, start and end in code points, by start and then kind."""
    found = [
        (m.start(), k, (kind, m.start(), m.end()))
        for k, (kind, pattern, group, least) in enumerate(PATTERNS) for m in pattern.finditer(text) if len(m[group]) >= least
    ]
    return [span for _, _, span in sorted(found)]


def covered(start: int, end: int, spans: list[Span]) -> bool:
    """Whether the spans, given by start, leave nothing open between start and end."""
    for _, a, b in spans:
        if a > start or start >= end:
            break
        start = max(start, b)
    return start >= end


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of all long runs and assigned values, each once."""
    return sorted({*(m.span() for m in CANDIDATE.finditer(text)), *(m.span(1) for m in ASSIGNED.finditer(text))})


def windows(text: str, start: int, end: int) -> Iterator[list[int]]:
    """The candidate part by part, each with the candidate's surroundings, as symbol numbers.

    0 fills up, 96 is any character beyond ASCII.
    """
    before, after = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0"), text[end:end + AFTER].ljust(AFTER, "\0")
    for at in range(start, max(start + 1, end - INSIDE + STRIDE), STRIDE):
        part = before + text[at:min(end, at + INSIDE)].ljust(INSIDE, "\0") + after
        yield [0 if c == "\0" else min(max(ord(c) - 31, 1), SYMBOLS - 1) for c in part]


@dataclass
class CharacterNetwork:
    """One convolution over characters, its maxima before, in and after the candidate, and a logistic output."""

    filters: np.ndarray  # width, symbols, filters
    offsets: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def features(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Maxima of the filters in each region, and where they were."""
        steps = symbols.shape[1] - WIDTH + 1
        out = sum(self.filters[j][symbols[:, j:j + steps]] for j in range(WIDTH)) + self.offsets
        edges = [0, BEFORE - WIDTH + 1, BEFORE + INSIDE - WIDTH + 1, steps]
        at = np.stack([a + out[:, a:b].argmax(axis=1) for a, b in zip(edges, edges[1:])], axis=1)
        return np.maximum(np.take_along_axis(out, at, axis=1), 0), at

    def output(self, symbols: np.ndarray) -> np.ndarray:
        return np.einsum("nrf,rf->n", self.features(symbols)[0], self.weights) + self.bias

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.output(symbols) + self.shift, -50, 50)))


def train_network(parts: np.ndarray, finding: np.ndarray, secret: np.ndarray, seed: int = 5) -> CharacterNetwork:
    """Fits, calibrates and sets the threshold; the last HELD_OUT findings serve only for the latter two.

    ``finding`` (ascending) says to which finding each part belongs.  The part with the highest output stands for it.
    """
    rng = np.random.default_rng(seed)
    net = CharacterNetwork(rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, (3, FILTERS)))
    known = len(secret) - HELD_OUT
    last = np.searchsorted(finding, np.arange(len(secret)), "right") - 1

    def strongest() -> np.ndarray:
        return parts[np.lexsort((net.output(parts), finding))[last]]

    for epoch in range(EPOCHS):
        rate, shown = 0.3 / (1 + epoch), strongest()
        for some in np.array_split(rng.permutation(known), max(1, known // BATCH)):
            symbols = shown[some]
            features, at = net.features(symbols)
            total = np.einsum("nrf,rf->n", features, net.weights) + net.bias
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - secret[some]) / len(some)
            back = error[:, None, None] * net.weights * (features > 0)
            net.weights = net.weights - rate * np.einsum("n,nrf->rf", error, features)
            net.bias -= rate * error.sum()
            net.offsets = net.offsets - rate * back.sum(axis=(0, 1))
            for j in range(WIDTH):
                seen = symbols[np.arange(len(some))[:, None, None], at + j]
                np.subtract.at(net.filters[j], (seen, np.arange(FILTERS)), rate * back)
    held_out, truth = strongest()[known:], secret[known:]
    output = net.output(held_out)
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(net.slope * output + net.shift, -50, 50))) - truth
        net.slope -= 0.1 * (error * output).mean() / max(1.0, (output ** 2).mean())
        net.shift -= 0.1 * error.mean()
    chances = np.sort(net.probabilities(held_out)[truth == 1])
    net.threshold = float(chances[int((1 - RECALL) * len(chances))])
    return net


def secret_network() -> CharacterNetwork:
    """The network trained on the labelled findings; the same each time."""
    found, secret = labelled_findings(FINDINGS)
    parts = [list(windows(*x)) for x in found]
    return train_network(np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts]), secret)


def all_spans(texts: list[str], net: CharacterNetwork) -> list[list[Span]]:
    """Pattern findings of each text and the candidates not covered by them that the network takes for secrets."""
    spans = [pattern_spans(t) for t in texts]
    open_runs = [(i, a, b) for i, t in enumerate(texts) for a, b in candidates(t) if not covered(a, b, spans[i])]
    parts = ((n, part) for n, (i, a, b) in enumerate(open_runs) for part in windows(texts[i], a, b))
    chances = np.zeros(len(open_runs))
    while some := list(islice(parts, 4096)):
        numbers, symbols = zip(*some)
        np.maximum.at(chances, np.array(numbers), net.probabilities(np.array(symbols)))
    for (i, a, b), chance in zip(open_runs, chances):
        if chance >= net.threshold:
            spans[i].append((LEARNED, a, b))
    order = {kind: k for k, kind in enumerate([*(p[0] for p in PATTERNS), LEARNED])}
    return [sorted(s, key=lambda x: (x[1], order[x[0]])) for s in spans]


def find_secrets(docs: DataFrame, net: CharacterNetwork | None = None) -> DataFrame:
    """doc_id, text and secrets: an array of kind, start and end (code points, end exclusive).  Null is an empty text."""
    net = net or secret_network()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for chunk in chunks(batch, text=1):
                spans = all_spans([t or "" for t in chunk.column(1).to_pylist()], net)
                rows = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(rows, kind)], names=["doc_id", "text", "secrets"])

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), task, "doc_id long, text string, secrets array<struct<kind:string,start:long,end:long>>")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each finding replaced; findings that overlap or touch are replaced as one."""
    out, at = [], 0
    for _, start, end in spans:
        if start > at or not out:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, net: CharacterNetwork | None = None) -> DataFrame:
    """All documents and columns, with secrets in ``text`` replaced and ``n_chars``, where there is one, counted anew."""
    net = net or secret_network()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for chunk in chunks(batch, text=at):
                texts = chunk.column(at).to_pylist()
                spans = all_spans([t or "" for t in texts], net)
                clean = pa.array([redact(t, s) if s else t for t, s in zip(texts, spans)], chunk.column(at).type)
                yield chunk.set_column(at, chunk.schema.field(at), clean)

    clean = map_texts(docs, task, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings in every document: counts by pattern, a hash of the pattern findings, and all findings as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != LEARNED)
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
