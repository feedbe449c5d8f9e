"""Made-up findings, labelled as secret or harmless, that the secret classifier learns from.

Nothing here is a real credential: all values are drawn at random.
"""

from __future__ import annotations

import numpy as np

SECRET_NAMES = [
    "auth", "auth_key", "access_key", "client_secret", "credential", "private_key", "signing_key", "session_key",
    "bearer", "Authorization", "api token", "webhook_secret", "db_pass", "encryption_key", "license_key", "passphrase",
]
HARMLESS_NAMES = [
    "commit", "sha", "md5", "etag", "checksum", "digest", "uuid", "id", "version", "build", "file", "path", "url", "page",
    "order", "isbn", "doi", "ref", "article", "date", "phone", "part number",
]
#: What program code and style sheets assign values to.
CODE_NAMES = ["result", "model", "value", "self.data", "x", "return_value", "default", "font-family", "color", "type", "func", "cls", "width", "name"]
SEPARATORS = [": ", "=", " = ", ":", " ", ' = "', "='", '": "']
HEX, DIGITS = "0123456789abcdef", "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [HEX, LETTERS + LETTERS.upper() + DIGITS, LETTERS + LETTERS.upper() + DIGITS + "+/", LETTERS.upper() + "234567"]
#: Starts that issuers give to their keys.
STARTS = ["", "", "", "sk_live_", "ghp_", "xoxb-", "glpat-", "AIza"]
#: Passwords that people choose are short, and some have signs.
PASSWORDS = [LETTERS + LETTERS.upper() + DIGITS, LETTERS + LETTERS.upper() + DIGITS + "!#$%&*+-@^_", LETTERS + DIGITS]
#: Words sound like words: a start, a vowel and an end for each syllable.
SYLLABLE = [
    ["", "b", "c", "ch", "d", "f", "g", "h", "l", "m", "n", "p", "pl", "pr", "r", "s", "sh", "sp", "st", "t", "th", "tr", "v", "w"],
    ["a", "e", "i", "o", "u", "a", "e", "i", "o", "e", "ai", "ea", "ou", "y"],
    ["", "", "", "", "ck", "l", "ll", "m", "n", "nd", "ng", "nt", "r", "rt", "s", "ss", "t", "x"],
]
ASSIGNMENTS = [s for s in SEPARATORS if s != " "]


def _drawn(rng: np.random.Generator, alphabet: str, low: int, high: int) -> str:
    return "".join(rng.choice(list(alphabet), rng.integers(low, high)))


def _password(rng: np.random.Generator, high: int) -> str:
    """At least one digit is in it; without one, nothing tells a password from a word."""
    value, at = _drawn(rng, rng.choice(PASSWORDS), 7, high), rng.integers(7)
    return value[:at] + _drawn(rng, DIGITS, 1, 2) + value[at:]


def _word(rng: np.random.Generator, syllables: int = 3) -> str:
    return "".join(rng.choice(SYLLABLE[i]) for _ in range(rng.integers(1, syllables + 1)) for i in range(3))


def _harmless_value(rng: np.random.Generator) -> str:
    kind = rng.integers(6)
    if kind == 0:
        return "-".join(_drawn(rng, HEX, n, n + 1) for n in (8, 4, 4, 4, 12))
    if kind == 1:
        return "/".join([_word(rng) for _ in range(4)] + [_drawn(rng, DIGITS, 3, 6)])
    if kind == 2:
        return "-".join([_word(rng) for _ in range(4)] + [_drawn(rng, DIGITS, 1, 5)])
    if kind == 3:
        return _drawn(rng, DIGITS, 16, 24) + rng.choice(["", "px", "th"])
    if kind == 4:
        return "_".join([_word(rng), _word(rng), _word(rng), _drawn(rng, DIGITS, 4, 9)])
    return _drawn(rng, HEX, 32, 41)


def _path(rng: np.random.Generator) -> str:
    return rng.choice(["/", "-"]).join(_word(rng) for _ in range(rng.integers(3, 16)))


def _code(rng: np.random.Generator) -> str:
    """A number, or a name of a function, class, constant or member, as program code assigns them."""
    if rng.random() < 0.1:
        return "0x" + _drawn(rng, HEX, 6, 17)
    parts = [_word(rng) for _ in range(rng.integers(1, 5))]
    kind = rng.integers(5)
    if kind < 2:
        name = "".join(p.title() for p in parts)
        name = name if kind else rng.choice(["", "GPT", "HTML", "IO", "X"]) + name
    elif kind == 2:
        name = parts[0] + "".join(p.title() for p in parts[1:])
    else:
        name = "_".join(parts) if kind == 3 else "_".join(parts).upper()
    name += _drawn(rng, DIGITS, 0, 3) if rng.integers(2) else ""
    name += f".{_word(rng)}_{_word(rng)}" if rng.random() < 0.4 else ""
    return name.ljust(8, "_")


def _short_harmless_value(rng: np.random.Generator) -> str:
    kind = rng.integers(7)
    if kind == 0:
        return _word(rng, 5).ljust(8, "s")
    if kind == 1:
        return "-".join(_drawn(rng, DIGITS, n, n + 1) for n in (4, 2, 2))
    if kind == 2:
        return f"{_word(rng)}{rng.choice(['_', '-', ''])}{_drawn(rng, DIGITS, 1, 4)}.{_drawn(rng, LETTERS, 2, 5)}"
    if kind == 3:
        return _drawn(rng, DIGITS, 8, 16)
    if kind == 4:
        return str(rng.choice(list("=-*_.#~"))) * int(rng.integers(8, 60))
    if kind == 5:
        return _word(rng) + _word(rng).title() + _drawn(rng, DIGITS, 0, 3)
    return rng.choice(["_", "-", "/", "."]).join([_word(rng), _word(rng) + _drawn(rng, DIGITS, 0, 3)])


def _finding(rng: np.random.Generator, is_secret: int) -> tuple[str, str]:
    """What stands right before a value, and the value: a long one, one behind a path or a key id, or a short one."""
    kind = rng.integers(5)
    if kind == 4:
        if is_secret:
            return rng.choice(SECRET_NAMES) + rng.choice(ASSIGNMENTS), _password(rng, 30)
        return rng.choice([*CODE_NAMES, _word(rng)]) + rng.choice(ASSIGNMENTS), _code(rng)
    name, separator = rng.choice(SECRET_NAMES if is_secret else HARMLESS_NAMES), rng.choice(SEPARATORS)
    if kind == 0:
        if not is_secret and rng.integers(2):
            name = _word(rng)
        value = _password(rng, 20) if is_secret else _short_harmless_value(rng)
        return name + rng.choice(ASSIGNMENTS), value
    if kind == 1:
        before = rng.choice([f"https://{_word(rng)}.", rng.choice(HARMLESS_NAMES) + separator, ""])
        if not is_secret:
            return before, f"{_path(rng)}/{_drawn(rng, DIGITS, 1, 7)}"
        start = _path(rng) if rng.integers(3) else _drawn(rng, LETTERS.upper() + DIGITS, 12, 24)
        return before, f"{start}/{_drawn(rng, ALPHABETS[rng.integers(1, 3)], 20, 50)}"
    if is_secret:
        return name + separator, rng.choice(STARTS) + _drawn(rng, rng.choice(ALPHABETS), 20, 50)
    return name + separator, _harmless_value(rng)


def labelled_findings(count: int, seed: int = 11) -> tuple[list[tuple[str, int, int]], np.ndarray]:
    """Texts with the start and end of a candidate in each, and whether it is a secret (1) or harmless (0)."""
    rng = np.random.default_rng(seed)
    found, secret = [], rng.integers(0, 2, count)
    for is_secret in secret:
        name, value = _finding(rng, is_secret)
        before = " ".join(_word(rng) for _ in range(6)) + f" {name}"
        after = rng.choice([" ", '" ', "' ", ". "] if is_secret else [" ", '" ', "' ", ". ", "(", "[", ";", ")", ",", "\n"])
        found.append((before + value + after + _word(rng), len(before), len(before) + len(value)))
    return found, secret
