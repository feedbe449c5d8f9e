"""Plain-Python versions of the record jobs, written from their definitions.

They run row by row on the driver over small test tables and serve only as
independent answers to compare the Spark jobs with.  Python's ``re`` treats
``\\s`` and ``\\d`` as Unicode classes, which is the behaviour the Spark
patterns spell out by hand.
"""

from __future__ import annotations

import datetime as dt
import json
import re

HEADER = re.compile(r"Wordle\s(\d{1,3})\s([1-6X])/6")
SQUARE = "[⬜⬛🟨🟩]"
ROW = SQUARE * 5
EPOCH = dt.date(2021, 6, 19)
DATE_SHAPE = re.compile(
    r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d\d \d\d:\d\d:\d\d \+0000 \d{4}", re.ASCII
)
CELL = {"⬜": 0, "⬛": 0, "🟨": 1, "🟩": 2}


def rows_pattern(n: int) -> str:
    return "\n".join([ROW] * n)


def decode(payload: str | bytes | None) -> dict | None:
    """The post when the payload is exactly one JSON object, else None."""
    if payload is None:
        return None
    text = payload.decode("utf-8", "replace") if isinstance(payload, (bytes, bytearray)) else payload
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _int64(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


def _str(v):
    return v if isinstance(v, str) else None


def post_fields(obj: dict | None) -> dict:
    obj = obj or {}
    user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
    return {
        "id": _int64(obj.get("id")),
        "created_at": _str(obj.get("created_at")),
        "user_id": _str(user.get("id_str")),
        "screen_name": _str(user.get("screen_name")),
        "lang": _str(obj.get("lang")),
        "message": _str(obj.get("text")),
    }


def parse_date(text: str | None) -> dt.datetime | None:
    if text is None or not DATE_SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%a %b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


def header(message: str | None):
    if message is None:
        return None
    m = HEADER.search(message)
    if not m:
        return None
    return m.group(1), 6 if m.group(2) == "X" else int(m.group(2))


def grid_text(message: str, n: int) -> str | None:
    m = re.search(rows_pattern(n), message)
    return m.group(0) if m else None


def layout_ok(message: str, n: int) -> bool:
    return re.search(HEADER.pattern + "\n\n" + rows_pattern(n), message) is not None


def to_cells(text: str) -> list[list[int]]:
    return [[CELL[c] for c in line] for line in text.split("\n")]


def result(message: str | None):
    """(wordle_id, attempts_count, grid) or None."""
    h = header(message)
    if h is None:
        return None
    g = grid_text(message, h[1])
    if g is None or not layout_ok(message, h[1]):
        return None
    return h[0], h[1], to_cells(g)


def failure(fields: dict) -> str | None:
    if fields["id"] is None:
        return "json"
    if fields["message"] is None or fields["user_id"] is None or fields["created_at"] is None:
        return "fields"
    if parse_date(fields["created_at"]) is None:
        return "date"
    h = header(fields["message"])
    if h is None:
        return "header"
    if grid_text(fields["message"], h[1]) is None:
        return "grid"
    if not layout_ok(fields["message"], h[1]):
        return "layout"
    return None


def hour_end(t: dt.datetime) -> dt.datetime:
    start = t.replace(minute=0, second=0, microsecond=0)
    return start if start == t else start + dt.timedelta(hours=1)


def label(t: dt.datetime) -> dt.datetime:
    return t - dt.timedelta(seconds=1) if t.time() == dt.time() else t


def puzzle(t: dt.datetime) -> int:
    return (t.date() - EPOCH).days


def words(text: str) -> set[str]:
    return set(w for w in re.split(r"[^\w]+|_", text.lower()) if w)
