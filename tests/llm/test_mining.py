"""Byte-level encoding, hard negatives and collocations against plain versions and a public library.

All texts and vectors below are made up for these tests.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from gridtally.llm import byte_bpe, collocations, hard_negatives, hyperplane_tree, phrases

RNG = np.random.default_rng(5)
TEXTS = [
    None, "", " ", "\n\n  x\t\ty   z ", "It's what we'll do, isn't it?", "Ünïcödé ½ ١٢٣ 🙂🙂 e\u0301", "我们去，他们来。漢字、カナ。" * 40,
    "word " * 3000, "a" * 5000, "x=1;y=[2,3]\r\nif x<y:\r\n\treturn", "<|endoftext|>",
]


def test_byte_bpe_equals_the_public_library_and_decodes(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3])], "doc_id long, text string").withColumn("n_tokens", F.lit("own"))
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(byte_bpe.ranks_path()))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_documents(docs, keep_ids=True).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(TEXTS)), 3])
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.ids, r.n_tokens) == (ids, len(ids))
        assert r.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == sha256(text.encode()).hexdigest()
    assert byte_bpe.encode_documents(docs.where("false")).count() == 0


def test_a_token_that_merges_do_not_reach_is_still_found(tmp_path):
    # "abc" is in the list, but no two listed parts make it: "ab" and "bc" are missing.
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"de"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    model = byte_bpe.RankedBytes(str(path))
    for text in ("abc", "abcde", "abc de", "de"):
        assert model.piece_ids([text.encode()]) == [library.encode_ordinary(text)]


def hard_negatives_by_brute_force(rows, anchors, k):
    """rows: (vec_id, label, whole numbers)."""
    out = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(vector, x)), i, other) for i, other, x in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:k]
            out |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("scale", [256, 1 << 24])  # the larger one needs 64-bit whole numbers
def test_hard_negatives_equal_brute_force(spark, scale, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 16)
    centres = RNG.normal(size=(6, 12)) * 4
    vectors = (centres[RNG.integers(0, 6, 600)] + RNG.normal(size=(600, 12)) / 4)
    vectors[100:140] = vectors[7]  # one frequent vector, so ties
    vectors[300] = 0
    labels = RNG.integers(0, 3, 600)
    odd = [(1000, None, [1.0] * 12), (1010, 1, None), (1020, 1, [None] * 12), (1030, 2, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, vectors))] + odd, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 10 = 0"), positives=3, negatives=3, scale=scale).collect()
    rows = [(i, int(labels[i]), np.floor(v * scale).astype(np.int64)) for i, v in enumerate(vectors)]
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == hard_negatives_by_brute_force(rows, set(range(0, 600, 10)), 3)
    none = table.where("false")
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    assert hard_negatives.mine_hard_negatives(table, none).count() == 0


def test_tree_limits_hold_and_leave_leaves_out():
    centres = RNG.normal(size=(12, 8)) * 20
    vectors = centres[RNG.integers(0, 12, 3000)] + RNG.normal(size=(3000, 8))
    tree = hyperplane_tree.HyperplaneTree.plan(vectors[:1000], hard_negatives.longest(vectors))
    leaf = tree.place(vectors)
    tree.measure(leaf, vectors)
    least, most = tree.score_limits(vectors[:50])
    scores = vectors @ vectors[:50].T
    assert (least[leaf] <= scores).all() and (scores <= most[leaf]).all()
    tenth = np.sort(scores, axis=0)[-10]
    assert (most >= tenth).mean() < 0.5


def collocations_by_brute_force(rows, count):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, n in counts.items():
        wanted = {p: a for p, a in n.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in wanted.items():
            if any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in wanted.items() if len(q) > len(p)):
                continue
            score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:count]):
            out.add((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("count", [3, 40, 2000])
def test_collocations_equal_brute_force(spark, count):
    words = ["Le", "chat", "noir", "der", "Hund", "é", "x", "New", "York", "city"]
    weights = np.array([30, 9, 9, 20, 5, 3, 1, 2, 2, 1]) / 82
    rows = [(lang, " ".join(RNG.choice(words, 40, p=weights)).replace("x ", "x, ").replace("der ", "der\t")) for lang in ("a", "b", None) for _ in range(25)]
    rows += [("a", "New York City"), ("a", "new york city\nhall")] * 12 + [("a", None), ("c", ""), ("c", " ,\n"), (None, "one")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("own"))
    got = collocations.mine_collocations(docs, count).collect()
    assert {tuple(r) for r in got} == collocations_by_brute_force(rows, count) and len(set(got)) == len(got)


def test_collocations_of_nothing(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_products_beyond_64_bits_are_exact(spark):
    a, left, right = 4_000_000_007, 5_000_000_029, 6_000_000_011
    parts = spark.createDataFrame([("a", "x", left), ("a", "y", right)], "lang string, phrase string, n long")
    pairs = spark.createDataFrame([("a", "x y", a)], "lang string, phrase string, a long")
    row = collocations._with_cut(pairs, parts, collocations._words(1), collocations._words(2), 1).first()
    assert row.cut_1.score == 1_000_000 * a * a // (left * right)


def test_phrase_sets_miss_no_member(spark):
    values = RNG.integers(-2**63, 2**63, 5000)
    members = phrases.PhraseSet(spark.createDataFrame([(int(v),) for v in values], "key long"))
    assert members.holds(values.view(np.uint64)).all()
    assert members.holds(RNG.integers(-2**63, 2**63, 5000).view(np.uint64)).mean() < 0.2
