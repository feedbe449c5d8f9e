"""Regular expressions that recognise a shared puzzle result inside a post.

All patterns are Java regular expressions, evaluated by Spark's built-in
regexp functions on the executors.  A share looks like::

    Wordle 321 4/6

    ⬜🟨🟨⬜⬜
    🟩⬜🟩⬜⬜
    🟩🟨⬜⬜⬜
    🟩🟩🟩🟩🟩

The header is searched anywhere in the text; the grid is the first run of as
many five-square rows as the header claims; the layout check asks for some
header, a blank line and that many rows together.  The three searches are
independent on purpose: a grid of another game that comes first is still the
grid that is stored.
"""

from __future__ import annotations

# One whitespace character: tab to carriage return, U+001C to U+001F, U+0085
# and every Unicode space separator (this includes the no-break space).
WHITESPACE = r"[\t-\r\u001c-\u001f\u0085\p{Z}]"

# One decimal digit of any script (full-width digits included).
DIGIT = r"\p{Nd}"

# Puzzle ids have at most three digits by default, which rejects puzzle 1000
# (2024-03-15) and later; pass ``max_id_digits=4`` to read those.
MAX_ID_DIGITS = 3


def header_pattern(max_id_digits: int = MAX_ID_DIGITS) -> str:
    """'Wordle', one whitespace, 1 to ``max_id_digits`` digits, one whitespace,
    then '1/6' to '6/6' or 'X/6'."""
    return rf"Wordle{WHITESPACE}{DIGIT}{{1,{max_id_digits}}}{WHITESPACE}[1-6X]/6"


def header_id_pattern(max_id_digits: int = MAX_ID_DIGITS) -> str:
    """The puzzle id inside an already found header."""
    return rf"{DIGIT}{{1,{max_id_digits}}}"


HEADER = header_pattern()

# The four squares of a grid: white and black (both empty), yellow, green.
EMPTY_LIGHT = "⬜"
EMPTY_DARK = "⬛"
YELLOW = "🟨"
GREEN = "🟩"
SQUARES = EMPTY_LIGHT + EMPTY_DARK + YELLOW + GREEN
# Digit each square stands for, in the order of SQUARES.
SQUARE_DIGITS = "0012"

ROW = f"[{SQUARES}]{{5}}"

MAX_ATTEMPTS = 6


def grid_pattern(rows: int) -> str:
    """Pattern of ``rows`` grid rows separated by single line feeds."""
    if not 1 <= rows <= MAX_ATTEMPTS:
        raise ValueError(f"rows must be 1..{MAX_ATTEMPTS}, got {rows}")
    return ROW + rf"(?:\n{ROW}){{{rows - 1}}}" if rows > 1 else ROW


def layout_pattern(rows: int, max_id_digits: int = MAX_ID_DIGITS) -> str:
    """Some header, exactly one blank line, then ``rows`` grid rows."""
    return header_pattern(max_id_digits) + r"\n\n" + grid_pattern(rows)
