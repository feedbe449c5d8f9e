"""The operators for training data against brute force, round trips and held-out cases.

All texts, pages, credentials and vectors below are made up for these tests.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridtally.llm import (
    main_text, mixing, ngram_join, packing, page_tree, range_coder, secrets, token_files, token_rollups, tokens, topk_search, toxicity,
    vector_hashing,
)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, toxicity_score string"
RNG = np.random.default_rng(1)
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(RNG.choice(WORDS, 3000))
NEAR = " ".join(RNG.choice(WORDS, 60))
TEXTS = [
    None, "", " \n ", "one", "One", "two words", NEAR, NEAR.upper(), NEAR + " more", NEAR.replace(" ", "\n", 3), LONG, LONG + " end",
    "é è!  double  spaces   <|endoftext|>", *(" ".join(RNG.choice(WORDS, 30)) for _ in range(12)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], None, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], DOCUMENT)  # one row stands twice


@pytest.fixture(scope="module")
def encode():
    return tokens.encoder(tokens.tokenizer_path())


def test_pieces_encode_like_whole_texts(encode):
    whole = Tokenizer.from_file(tokens.tokenizer_path())
    whole.encode_special_tokens = True  # names of control tokens in a text are ordinary text
    ids, bounds = encode.encode(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids
    assert whole.token_to_id("<|endoftext|>") not in ids


def test_range_coder_round_trip():
    for ids in ([], [7], RNG.integers(0, 65536, 5000), np.zeros(9000, int), np.full(4097, 65535), RNG.zipf(1.3, 9000) % 50257):
        ids = np.array(ids, int)
        assert np.array_equal(range_coder.decode_ids(*range_coder.encode_ids(ids), len(ids)), ids)


def test_range_coder_learns_from_all_blocks():
    ids = np.tile(RNG.permutation(20_000), 20)  # no id comes twice in a block
    words, sizes = range_coder.encode_ids(ids)
    assert 16 * len(words) < 8 * len(ids) and np.array_equal(range_coder.decode_ids(words, sizes, len(ids)), ids)


def test_damaged_segments_are_noticed():
    data = bytearray(token_files.write_segment(np.array([4]), np.array([3]), np.array([9, 8, 0])))
    assert [x.tolist() for x in token_files.read_segment(bytes(data))] == [[4], [3], [9, 8, 0]]
    data[8 + 4 * 8 + 2 * 8 + 4] ^= 1  # the block's checksum, after counts, doc_id, size and number of words
    with pytest.raises(ValueError, match="checksum"):
        token_files.read_segment(bytes(data))


def test_token_files_read_back(spark, documents, encode, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "files"))
    rows = token_files.read_token_files(spark, str(tmp_path / "files"), keep_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 6])
    start = 0
    for r in rows:
        ids = [*encode.tokenizer.tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids) and r.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_holds_each_id_once(documents, encode):
    rows = packing.pack_documents(documents, sequence=256).collect()
    held = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held[r.sequence_id] and r.offset + r.length <= 256
        held[r.sequence_id] += r.length
        ids = np.array([*encode.tokenizer.tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == crc32(ids[r.start:r.start + r.length].tobytes())
    sizes = Counter(r.doc_id for r in rows for _ in range(r.length))
    assert all(sizes[r.doc_id] == r.doc_tokens * (2 if r.doc_id == 6 else 1) for r in rows)


def test_rollups_follow_changes_and_repeated_commits(spark, documents, tmp_path):
    def totals():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollups.current_totals(spark, str(tmp_path)).collect()}

    docs = documents.where("doc_id in (3, 5)")
    token_rollups.commit_batch(spark, str(tmp_path), "1", docs)
    before = totals()
    token_rollups.commit_batch(spark, str(tmp_path), "1", docs)
    assert totals() == before and sum(n for n, _ in before.values()) == 2
    revised = spark.createDataFrame([(3, "one two three", "en", "z")], "doc_id long, text string, lang string, source string")
    for _ in range(2):
        token_rollups.commit_batch(spark, str(tmp_path), "2", revised, deleted=documents.where("doc_id = 5"))
        assert totals() == {("z", "en"): (1, 3)}
    token_rollups.commit_batch(spark, str(tmp_path), "1", docs)  # an earlier batch again
    assert totals() == {("z", "en"): (1, 3)}


def test_deleting_reverses_every_tokenizer_version(spark, documents, tmp_path):
    docs = documents.where("doc_id = 3")
    for batch, version in (("1", "v1"), ("2", "v2")):
        token_rollups.commit_batch(spark, str(tmp_path), batch, docs, version=version)
    assert token_rollups.current_totals(spark, str(tmp_path)).count() == 2
    token_rollups.commit_batch(spark, str(tmp_path), "3", docs.where("false"), deleted=docs, version="v2")
    assert token_rollups.current_totals(spark, str(tmp_path)).count() == 0


def groups_by_brute_force(rows):
    sets = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = {doc: doc for doc, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return sorted((doc, len(s), group[doc]) for doc, s in sets)


def test_similar_groups_equal_brute_force(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted(map(tuple, ngram_join.similar_groups(documents).collect())) == groups_by_brute_force(rows)
    kept = ngram_join.one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.where("doc_id in (7, 8, 11)").isEmpty()
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(TEXTS)) if i not in (4, 7, 8, 9, 11)]


def test_long_sets_that_differ_are_left_out_before_they_are_compared(spark):
    draw = np.random.default_rng(4)
    shared, other = draw.integers(0, 1 << 63, (2, 4110), dtype=np.uint64)
    sets = {1: shared[:4090], 2: shared, 3: other}  # the first has half as many parts as the others
    described = spark.createDataFrame([(i, len(s), ngram_join.parities(s).tolist()) for i, s in sets.items()], "doc_id long, n int, odd array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert [tuple(r) for r in ngram_join._after_suffix_filter(pairs, described).collect()] == [(1, 2)]

    words = [f"w{i}" for i in draw.integers(0, 400, 4114)]
    rows = [(1, " ".join(words[:4094])), (2, " ".join(words)), (3, " ".join(words[::-1]))]
    assert sorted(map(tuple, ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == groups_by_brute_force(rows)


def test_repeated_rows_leave_one(spark):
    rows = [(1, NEAR, "a"), (1, NEAR, "a"), (2, NEAR, "b"), (3, None, None), (3, None, None), (None, "", "x"), (None, "", "x")]
    kept = ngram_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, kept_id string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[3], *rows[5:]])


def test_mix_meets_its_targets(documents):
    sized = mixing.sized_documents(documents)
    rows = mixing.words_taken(sized, mixing.mixing_plan(sized)).collect()
    assert len(rows) == len(TEXTS) + 1 and all(r.taken <= 3 * r["size"] for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size and 0 <= own[0].target - sum(r.taken for r in own) < 3
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_vector_searches(spark):
    vectors = RNG.normal(size=(300, 16))
    vectors[40] = vectors[50] = vectors[60]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [None] * 16), (1020, [float("nan")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 10 = 0")
    whole = np.floor(vectors * 256).astype(np.int64)
    exact = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.exact_top_k(table, queries, 5).collect()}
    near = Counter(r.query_id for r in vector_hashing.nearest_neighbours(table, queries, 5).collect()
                   if r.vec_id in np.argsort(-(vectors @ vectors[r.query_id]))[:7])
    assert len(exact) == 150 and sum(near.values()) >= 0.9 * 150
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [exact[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]


def test_secrets_are_found_and_removed(documents):
    hexes, net = "0123456789abcdef" * 2, secrets.secret_network()
    text = f'é token: short, API_KEY = "abcd1234", AKIA{"Z" * 12} {hexes} auth_key = "qX9vT2mLp8Rk3Wz7Yb5Nc1Hd6Jf4Gs0A"'
    spans = secrets.all_spans([text, ""], net)
    assert [k for k, _, _ in spans[0]] == ["assign", "access", "hex", "learned"] and spans[1] == []
    assert secrets.redact(text, spans[0]) == 'é token: short, [removed]", [removed] [removed] auth_key = "[removed]"'
    assert secrets.redact_documents(documents, net).count() == documents.count()


def test_secrets_that_a_pattern_finds_in_part_are_removed_whole():
    net = secrets.secret_network()
    pair = f"AKIA{'Q7ZK' * 4}/wJ4rXUt8nFEMIk7MDENGbPxRfi3CYzEXAMP1eKeY"  # made up for this test
    mixed = f"Xk9Qz7LmW{'0123456789abcdef' * 2}Rt5YbN2Vc"  # made up for this test
    for kind, text in (("access", f"auth_key = {pair} end"), ("hex", f"auth_key = {mixed} end")):
        spans = secrets.all_spans([text], net)[0]
        assert kind in [k for k, _, _ in spans] and secrets.redact(text, spans) == "auth_key = [removed] end"


def test_keys_behind_paths_and_short_passwords_are_found():
    path = "services/of/many/words/that/say/nothing/of/note"
    texts = [  # all made up for this test
        f"see https://hooks.example.com/{path}/7 there", f"see https://hooks.example.com/{path}/qX9vT2mLp8Rk3Wz7Yb5Nc1Hd there",
        "we set db_pass = hT7kQ2mZ9xLw there", "the title: conversation there",
    ]
    spans = secrets.all_spans(texts, secrets.secret_network())
    assert [[t[a:b][-12:] for _, a, b in s] for t, s in zip(texts, spans)] == [[], ["3Wz7Yb5Nc1Hd"], ["hT7kQ2mZ9xLw"], []]


def test_toxicity_catches_held_out_texts_and_spares_group_mentions(spark):
    rows = []
    for i in range(400):
        text = " ".join(RNG.choice(WORDS, 30))
        group = "women" if i % 2 and i % 3 else "men"  # toxic texts mention women more often
        rows.append((i, f"{text} {group}" + " grimblefoot" * (i % 2), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"), table.doc_id >= 0)
    scores = model.scores(pa.array(["w1 w2 grimblefoots w3", "w1 w2 women", "w1 w2 men", "", None]))
    assert (scores >= 0.5).tolist() == [True, False, False, False, False] and abs(scores[1] - scores[2]) < 0.1


def test_terms_with_unusual_capitals_stop_nothing():
    assert toxicity.swap_identity_terms("MUSL\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}M and Muslim") == "MUSL\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}M and christian"


def test_program_code_holds_no_secrets():
    code = ["result=calculateTotal2(items)", "model=GPT2LMHeadModel.from_pretrained", "font-family:Helvetica", "x = parse_header2(line)"]
    assert secrets.all_spans(code, secrets.secret_network()) == [[]] * 4


@pytest.mark.parametrize("html, blocks", [
    ("<p>First half <script>x = '</p>'</script>and the rest.</p>", ["First half and the rest."]),
    ("<p>a <svg><text>no</text></svg>b <picture><img src=x></picture>c <select><option>no</select>d</p>", ["a b c d"]),
    ("<p data-note=it's>This isn't short.</p><p>Nor is this.</p>", ["This isn't short.", "Nor is this."]),
    ("<div>one<hr>two</div>", ["one", "two"]),
    ("<p>one<div>two</div>three", ["one", "two", "three"]),
    ("<ul><li>one<li>two <i>too</i></ul>", ["one", "two too"]),
    ("<b><p>one</b> more</p>", ["one more"]),
    ('<a title="x > y" href=/z>link</a> text', ["link text"]),
    ("1 < 2 & 3 &lt; 4 <", ["1 < 2 & 3 < 4 <"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
])
def test_blocks_of_hand_written_pages(html, blocks):
    assert [text for _, text in page_tree.parse_page(html).blocks] == blocks


def test_deep_pages_take_time_in_proportion():
    page = page_tree.parse_page("<div><i>" * 50_000 + "deep")
    assert page.blocks == [(50_000, "deep")]


def test_links_of_an_article_stay():
    page = (
        "<nav><a href=/>Home</a></nav><article><h1>Rivers</h1><p>A text that goes on for a while and then names its sources, as texts do.</p>"
        "<ul><li><a href=/a>First source of it</a></li><li><a href=/b>Second source of it</a></li></ul><p>It ends with one more sentence.</p></article>")
    assert "First source of it\n\nSecond source of it\n\nIt ends" in main_text.main_texts([page], main_text.train_model())[0]


def test_main_text_of_a_page():
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>"
        "We use cookies</div><article><h1>A &amp; B</h1><p>First\n  <b>line<br>goes on<p>Second.<div class=comments><p>Nice!</p></div>"
        "</article><aside>More</aside><footer>&copy; us</footer>")
    assert main_text.main_texts([page, ""], main_text.train_model()) == ["A & B\n\nFirst line goes on\n\nSecond.", ""]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<img src=a.png>", ""])
def test_a_head_without_end_tag_hides_no_text(start):
    page = page_tree.parse_page(f"<!doctype html><html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>\n{start}Some text")
    assert [text for _, text in page.blocks] == ["Some text"]


def test_civil_documents_keep_a_score_column_of_their_own(spark, documents):
    civil = toxicity.keep_civil(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert civil.columns == documents.columns and civil.where("toxicity_score = 'kept'").count() == documents.count()


def test_empty_tables(spark, documents, tmp_path):
    none = documents.where("false")
    assert ngram_join.similar_groups(none).count() == 0 and packing.pack_documents(none).count() == 0
    assert mixing.mix_documents(none).count() == 0 and secrets.redact_documents(none).count() == 0
    assert toxicity.keep_civil(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    token_files.write_token_files(none, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk_search.exact_top_k(vectors, vectors, 3).count() == 0 and vector_hashing.nearest_neighbours(vectors, vectors, 3).count() == 0
