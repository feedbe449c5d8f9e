"""Result extraction and payload decoding on hand-made posts and records.

All post texts, people and JSON records below are made up for these tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from gridtally.functions import columns as C
from gridtally.operators import extract as X
from gridtally.operators import posts as P
from gridtally.operators import results as R

SQUARE = {"0": "⬛", "1": "🟨", "2": "🟩"}


def grid(*rows: str, light: bool = False) -> str:
    empty = "⬜" if light else "⬛"
    return "\n".join("".join(SQUARE[c] if c != "0" else empty for c in row) for row in rows)


G4 = grid("10000", "02010", "02212", "22222")
G4_CELLS = [[1, 0, 0, 0, 0], [0, 2, 0, 1, 0], [0, 2, 2, 1, 2], [2, 2, 2, 2, 2]]

def messages(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, message string")


#: One clause of the header's form each: what stands in a post, and the puzzle id and attempts read from it.
HEADERS = {
    "every count of attempts": [(f"Wordle 5 {n}/6", "5", n) for n in range(1, 7)] + [("Wordle 5 X/6", "5", 6)],
    "counts beyond the game": [("Wordle 5 0/6", None, None), ("Wordle 5 7/6", None, None), ("Wordle 5 x/6", None, None), ("Wordle 5 3/7", None, None)],
    "one to three digits": [("Wordle 12 2/6", "12", 2), ("Wordle 012 2/6", "012", 2), ("Wordle  2/6", None, None), ("Wordle 2012 2/6", None, None)],
    "digits of any script": [("Wordle ４５ 2/6", "４５", 2), ("Wordle ٤٥ 2/6", "٤٥", 2), ("Wordle ⅳ 2/6", None, None)],
    "one white-space character": [
        *((f"Wordle{c}45{c}2/6", "45", 2) for c in ("\t", "\n", "\x1d", "\x85", "\xa0", "\u2009", "\u3000")),
        ("Wordle45 2/6", None, None), ("Wordle 45  2/6", None, None), ("Wordle\u200b45 2/6", None, None)],
    "capitals count": [("WORDLE 45 2/6", None, None), ("wordle 45 2/6", None, None)],
    "anything around it": [("x/6 MyWordle 45 2/6*!", "45", 2), ("Wordle #45 2/6", None, None), ("Wordle 45: 2/6", None, None)],
    "the first one counts": [("Wordle 45 5/6 Wordle 46 2/6", "45", 5), ("Wordle 4000 5/6 Wordle 46 2/6", "46", 2)],
    "no text": [(None, None, None), ("", None, None)],
}


@pytest.mark.parametrize("clause", HEADERS)
def test_headers(spark, clause):
    cases = HEADERS[clause]
    found = {r.id: (r.wordle_id, r.attempts_count) for r in X.extract_headers(messages(spark, [c[0] for c in cases])).collect()}
    assert found == {i: (number, attempts) for i, (_, number, attempts) in enumerate(cases) if number}


ROWS = grid("01201", "12012", "20120").split("\n")


#: For a header that claims two attempts: the text after it, and the numbers of the rows found.
@pytest.mark.parametrize("text, rows", [
    ("\n".join(ROWS[:2]), (0, 1)),
    ("\n".join(ROWS), (0, 1)),  # surplus rows stay behind
    (f"text{ROWS[1]}\n{ROWS[2]}text", (1, 2)),
    (f"{ROWS[0]}\n\n{ROWS[1]}\n{ROWS[2]}", (1, 2)),  # a blank line parts two runs
    (ROWS[0], None),
    (f"{ROWS[0]}\r\n{ROWS[1]}", None),
    (f"{ROWS[0]}\n{ROWS[1][:4]}", None),
    (f"{ROWS[0]}\n{ROWS[1][:3]}🟦{ROWS[1][4:]}", None),
    (f"{ROWS[0]}\n{ROWS[1][:2]}\ufe0f{ROWS[1][2:]}", None),
])
def test_grids(spark, text, rows):
    found = [r.grid for r in X.extract_grids(messages(spark, [f"Wordle 45 2/6 {text}"])).collect()]
    assert found == ([] if rows is None else ["\n".join(ROWS[i] for i in rows)])


@pytest.mark.parametrize("text, ok", [
    ("Wordle 45 2/6\n\n{0}\n{1}", True),
    ("Wordle 45 2/6 later: Wordle 9 5/6\n\n{0}\n{1}", True),  # any header may stand above the rows
    ("{0}\n{1}\nWordle 45 2/6", False),
    ("Wordle 45 2/6\n{0}\n{1}", False),
    ("Wordle 45 2/6\n\n\n{0}\n{1}", False),
    ("Wordle 45 2/6*\n\n{0}\n{1}", False),
    ("Wordle 45 2/6\r\n\r\n{0}\n{1}", False),
    ("Wordle 45 2/6\n\n{0}", False),
])
def test_layout(spark, text, ok):
    post = messages(spark, [text.format(*ROWS)])
    assert [r.layout_ok for r in X.check_layout(post).collect()] == [ok]
    # A result needs the layout as well as a grid somewhere.
    assert X.extract_results(post).count() == ok


def test_dark_and_light_themes_encode_equal(spark):
    df = spark.createDataFrame(
        [(1, f"Wordle 1 4/6\n\n{G4}"), (2, f"Wordle 1 4/6\n\n{G4.replace('⬛', '⬜')}")], "id long, message string"
    )
    grids = [r.attempts for r in X.encode_grids(df).orderBy("id").collect()]
    assert grids[0] == grids[1] == G4_CELLS


def test_layout_and_grid_are_independent_searches(spark):
    # The stored grid is the first run of rows anywhere, here another game's.
    df = spark.createDataFrame([(1, f"Other 1 4/6\n\n{G4}\nWordle 317 1/6\n\n{grid('22222')}")], "id long, message string")
    assert X.check_layout(df).first().layout_ok is True
    assert X.extract_grids(df).first().grid == grid("10000")


SIX_WIN = grid("00000", "10000", "11000", "11100", "22200", "22222")
SIX_LOSS = grid("00000", "10000", "11000", "11100", "22200", "22022")


@pytest.mark.parametrize(
    "count, rows, legacy, expected",
    [
        (6, SIX_WIN, False, "6"),
        (6, SIX_WIN, True, "X"),
        (6, SIX_LOSS, False, "X"),
        (6, SIX_LOSS, True, "X"),
        (4, G4, False, "4"),
        (6, None, False, "6"),
    ],
)
def test_score(spark, count, rows, legacy, expected):
    cells = None if rows is None else [[{"⬛": 0, "🟨": 1, "🟩": 2}[c] for c in line] for line in rows.split("\n")]
    df = spark.createDataFrame([(count, cells)], "attempts_count int, attempts array<array<int>>")
    assert df.select(C.score("attempts_count", "attempts", legacy).alias("s")).first().s == expected


def test_grid_json_round_trip(spark):
    grids = [G4_CELLS, [], None, [[2, 2, 2, 2, 2]]]
    df = spark.createDataFrame([(g,) for g in grids], "g array<array<int>>")
    back = df.select(C.grid_from_json(C.grid_to_json("g")).alias("b"), "g").collect()
    assert all(r.b == r.g for r in back)
    text = df.select(C.grid_to_json("g").alias("j")).first().j
    assert json.loads(text) == {str(i + 1): row for i, row in enumerate(G4_CELLS)}


def test_grid_from_json_reads_keys_in_order(spark):
    df = spark.createDataFrame(
        [('{"2": [2, 2, 2, 2, 2], "1": ["0", "1", "0", "0", "2"], "x": [9]}',), ('{"3": [0, 0, 0, 0, 0]}',),
         ('{"note": "hi", "by": {"x": 1}, "n": 3, "1": [2.0, 2, 2, 2, "2"]}',), ("{}",), ("not json",), (None,)],
        "a string",
    )
    got = [r.g for r in df.select(C.grid_from_json("a").alias("g")).collect()]
    assert got == [[[0, 1, 0, 0, 2], [2, 2, 2, 2, 2]], [[0, 0, 0, 0, 0]], [[2, 2, 2, 2, 2]], [], None, None]


def test_render_grid(spark):
    df = spark.createDataFrame([([[0, 1, 2, 0, 0], [2, 2, 2, 2, 2]],)], "g array<array<int>>")
    assert df.select(C.render_grid("g").alias("r")).first().r == "⬜🟨🟩⬜⬜   \n   🟩🟩🟩🟩🟩"


def record(obj) -> bytes:
    return (json.dumps(obj) + "\n").encode("utf-8")


POST = {
    "id": 1521000000000000123,
    "created_at": "Sat May 07 08:15:42 +0000 2022",
    "user": {"id_str": "40100200", "screen_name": "puzzle_fan", "created_at": "Tue Mar 03 10:20:30 +0000 2015"},
    "text": f"Wordle 322 4/6\n\n{G4}",
    "lang": "en",
    "entities": {"hashtags": []},
    "geo": None,
}


def test_decode_records(spark):
    raw_utf8 = json.dumps(POST, ensure_ascii=False).encode("utf-8") + b"\n"
    payloads = [
        record(POST),
        raw_utf8,
        record(POST)[:60],
        record(POST)[:-1] + record({"id": 5}),
        record({"limit": {"track": 3}}),
        record([1, 2]),
        b"",
        record({**POST, "id": None, "text": None}),
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "data binary")
    rows = P.decode_posts(df).collect()
    assert rows[0].id == 1521000000000000123 and rows[0].message == POST["text"]
    assert rows[1] == rows[0]
    for r in rows[2:7]:
        assert (r.id, r.created_at, r.user_id, r.message) == (None, None, None, None)
    assert rows[7].id is None and rows[7].user_id == "40100200"


def test_results_of_records_carry_the_post(spark):
    df = spark.createDataFrame([(record({**POST, "id": n, "text": text}),) for n, text in ((7, POST["text"]), (8, "good morning"))], "data binary")
    row, = R.process_posts(df).collect()
    assert (row.id, row.user_id, row.message, row.created_at.isoformat()) == (7, "40100200", POST["text"], "2022-05-07T08:15:42")


@pytest.mark.parametrize(
    "text, ok",
    [
        ("Sat May 07 08:15:42 +0000 2022", True),
        ("Mon May 07 08:15:42 +0000 2022", True),
        ("Sat Feb 30 08:15:42 +0000 2022", False),
        ("Sat May 07 08:15:42 +0100 2022", False),
        ("2022-05-07T08:15:42.000Z", False),
        ("Sat May 7 08:15:42 +0000 2022", False),
    ],
)
def test_parse_created_at(spark, text, ok):
    df = spark.createDataFrame([(text,)], "c string")
    value = df.select(C.parse_provider_date("c").alias("t")).first().t
    assert (value is not None) == ok


def test_four_digit_puzzle_ids_when_allowed(spark):
    df = spark.createDataFrame([(1, f"Wordle 1000 4/6\n\n{G4}"), (2, f"Wordle 1,000 4/6\n\n{G4}")], "id long, message string")
    assert X.extract_results(df).count() == 0
    got = X.extract_results(df, max_id_digits=4).collect()
    assert [(r.id, r.wordle_id, r.attempts_count) for r in got] == [(1, "1000", 4)]


def test_require_fields_fail_stops_the_job(spark):
    rows = [(1, "m"), (None, "m")]
    df = spark.createDataFrame(rows, "id long, message string")
    for c in ("created_at", "processed_at", "user_id", "wordle_id", "attempts_count"):
        df = df.withColumn(c, F.lit("x" if c in ("user_id", "wordle_id") else 1))
    passing, quarantined = R.require_fields(df, "drop")
    assert [r.id for r in passing.collect()] == [1]
    assert [(r.id, r.missing) for r in quarantined.collect()] == [(None, "id")]
    failing, _ = R.require_fields(df, "fail")
    with pytest.raises(Exception, match="required field"):
        failing.collect()


def test_puzzle_ids_in_any_script_read_as_numbers(spark):
    df = spark.createDataFrame([("٣٢١",), ("０３２１",), ("321",), ("3x1",)], "w string")
    assert [r.n for r in df.select(C.decimal_value("w").alias("n")).collect()] == [321, 321, 321, None]


def test_language_filter_and_fixed_processing_time(spark):
    import datetime as dt

    posts = spark.createDataFrame([(1, "en"), (2, "es"), (3, "EN"), (4, None)], "id long, lang string")
    assert sorted(r.id for r in P.filter_language(posts).collect()) == [1]
    assert sorted(r.id for r in P.filter_language(posts, ("en", "es")).collect()) == [1, 2]
    now = dt.datetime(2022, 5, 6, 12, 0, 30, 999)
    stamped = P.with_processed_at(posts, now).select("processed_at").distinct().collect()
    assert [r.processed_at for r in stamped] == [dt.datetime(2022, 5, 6, 12, 0, 30)]
