"""The jobs over whole tables, and the corpus pipeline, against plain versions of what they promise.

All texts, credentials, pages and vectors below are made up for these tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridtally.llm import (
    main_text, mixing, ngram_join, packing, secrets, token_files, token_rollups, tokens, topk_search, toxicity, vector_hashing,
)

RNG = np.random.default_rng(12)
WORDS = [f"word{i}" for i in range(300)]
SPACE = r"[^\x20\x09-\x0D]+"


def text(n):
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    base = text(80)
    special = [
        None, "", " \t", base, base, base + " end", "é password: hunter2hunter2 and token=short", f"AKIA{'Q' * 12} API_KEY = 'a1b2c3d4e5'",
        "0123456789abcdef" * 2 + " Secret:abcdefgh secret", text(5000)]
    return dict(enumerate(special + [text(int(n)) + " snarkle" * (i % 3 == 0) for i, n in enumerate(RNG.integers(10, 90, 60))]))


@pytest.fixture(scope="module")
def data(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    sources = [None, "a", "b", "c"]
    docs = [(i, t, "en" if i % 5 else None, sources[0 if i == 1 else i % 4 if i % 2 else 1], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("snarkle" in (t or ""))) for i, t in texts.items() if i > 9]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = [(i, v.tolist()) for i, v in enumerate(RNG.normal(size=(200, 8)))] + [(200, None), (250, [None] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    pages = [(1, "u", "<body><nav><a href=/>Home</a></nav><article><h1>T</h1><p>A text of some length, with words.</p></article>"), (2, None, None), (3, "v", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def found(spark, data, job, *columns):
    return {tuple(r[c] for c in columns) for r in job(spark, data).collect()}


def test_searches(spark, data):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{data}/embeddings.parquet").where("vec_id < 200").collect()}
    exact, near = set(), set()
    for q, k, scale in ((q, k, s) for k, s, step in ((5, 256, 50), (20, None, 20)) for q in range(0, 200, step)):
        scores = {i: int(np.floor(v * scale) @ np.floor(vectors[q] * scale)) if scale else float(v @ vectors[q]) for i, v in vectors.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        (exact if scale else near).update((q, r + 1, i, scores[i]) if scale else (q, i) for r, i in enumerate(best))
    assert found(spark, data, topk_search.nearest_by_score, "query_id", "rank", "vec_id", "score") == exact
    got = found(spark, data, vector_hashing.nearest_neighbours_of_sample, "query_id", "vec_id")
    assert len(got) == len(near) and len(got & near) >= 0.9 * len(near)


def test_toxicity(spark, data, texts):
    rows = toxicity.toxicity_scores(spark, data).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.predicted == ("snarkle" in texts[r.doc_id]) for r in rows if r.doc_id > 9)


def test_secrets(spark, data, texts):
    patterns = [
        ("assign", r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32)]
    expected = set()
    for i, t in texts.items():
        spans = [(m.start(), k, m.end()) for k, (_, p, least) in enumerate(patterns) for m in re.finditer(p, t or "") if len(m[1]) >= least]
        kinds = Counter(patterns[k][0] for _, k, _ in spans)
        listed = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        expected.add((i, kinds["assign"], kinds["access"], kinds["hex"], sha256(listed.encode()).hexdigest()))
    assert found(spark, data, secrets.secrets_by_document, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected
    assert sum(x[1] + x[2] + x[3] for x in expected) == 5


def test_source_mix(spark, data):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    size = {i: len(re.findall(SPACE, r.text or "")) for i, r in docs.items()}
    held = defaultdict(int)
    for i, r in docs.items():
        held[r.source] += size[i]
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(held, key=lambda s: (s is None, s)))}
    target, capped = {}, set()
    while len(target) < len(held):  # share what is left by weight until no source exceeds three times its size
        left = sum(held.values()) - sum(3 * held[s] for s in capped)
        shares = {s: left * weight[s] / sum(weight[x] for x in held if x not in capped) for s in held if s not in capped}
        over = {s for s in shares if shares[s] > 3 * held[s]}
        capped |= over
        target = {s: 3 * held[s] for s in capped} | ({} if over else shares)
    rows = mixing.mixed_word_counts(spark, data).collect()
    taken = Counter()
    for r in rows:
        assert (r["size"], r.source_size) == (size[r.doc_id], held[docs[r.doc_id].source]) and r.taken <= 3 * r["size"]
        assert r.target == pytest.approx(target[docs[r.doc_id].source])
        taken[docs[r.doc_id].source] += r.taken
    assert len(rows) == len(docs) and all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 1 for s in held)


def test_token_jobs(spark, data, texts):
    library = Tokenizer.from_file(tokens.tokenizer_path())
    library.encode_special_tokens = True  # names of control tokens in a text are ordinary text
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    start, expected = 0, set()
    for i in sorted(ids):
        expected.add((i, start, len(ids[i]) + 1, crc32(np.array([*ids[i], 0], "<u4").tobytes())))
        start += len(ids[i]) + 1
    assert found(spark, data, token_files.documents_from_token_files, "doc_id", "start", "n_tokens", "ids_crc32") == expected
    totals = token_rollups.corpus_token_totals(spark, data).collect()
    assert sum(r.tokens for r in totals) == sum(map(len, ids.values())) and sum(r.documents for r in totals) == len(ids)
    ends, pieces = Counter(), packing.packed_documents(spark, data).collect()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        own = np.array([*ids[r.doc_id], 1], "<u4")
        assert r.offset == ends[r.sequence_id] and r.doc_tokens == len(own) and r.ids_crc32 == crc32(own[r.start:r.start + r.length].tobytes())
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and sum(ends.values()) == sum(len(x) + 1 for x in ids.values())


def test_linked_documents_and_pages(spark, data, texts):
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.linked_documents(spark, data).collect()}
    assert rows[0] == (0, 0) and rows[2] == (0, 2) and rows[3][1] == rows[4][1] == rows[5][1] == 3 and len(rows) == len(texts)
    pages = {r.page_id: (r.url, r.text, r.n_chars) for r in main_text.texts_of_pages(spark, data).collect()}
    assert pages == {1: ("u", "T\n\nA text of some length, with words.", 37), 2: (None, "", 0), 3: ("v", "", 0)}


def test_pipeline(spark, data, texts):
    docs, columns, seen = spark.read.parquet(f"{data}/documents.parquet"), None, {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, data), "pipeline-test")
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    civil = {r.doc_id for r in seen["toxicity"]}
    assert not any("snarkle" in (texts[i] or "") for i in civil) and {0, 1, 2, 3, 4, 5} <= civil
    assert {r.doc_id for r in seen["near_duplicates"]} == civil - {4, 5}
    assert not any("hunter2" in (r.text or "") or "AKIA" in (r.text or "") for r in seen["secrets"]) and len(seen["secrets"]) == len(civil) - 2
    assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["source_mixing"]}
    assert corpus_pipeline.run(spark, data).count() == len(seen["packing"])
