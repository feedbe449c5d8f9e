"""Made-up pages with known main text, from which the extraction model learns.

Layouts, names and sizes are drawn at random; the words have no meaning.
"""

from __future__ import annotations

import numpy as np

CONTENT = [
    "article", "main", 'div class="content"', 'div class="post-content"', 'div class="entry-content"', 'div class="article-body"',
    'div id="main"', 'section class="story"', 'div class="post"', 'div role="main"', 'div class="text"', 'article class="post entry"',
]
OTHER = [
    "nav", "header", "footer", "aside", "form", 'div class="menu"', 'div class="sidebar"', 'div id="sidebar"', 'div class="ad"',
    'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="promo"', 'div class="sponsored"',
    'div class="banner"', 'div class="cookie-notice"', 'div class="cookie consent"', 'div class="notice"', 'div class="newsletter"',
    'div class="subscribe"', 'div class="comments"', 'section id="comments"', 'div class="comment-list"', 'div class="breadcrumb"',
    'div class="social share"', 'div class="related"', 'div class="widget"', 'div class="popup"', 'div class="modal"',
    'div class="login"', 'div class="search"', 'div id="footer"', 'div id="header"', 'div class="navigation"', 'ul class="nav"',
    'div role="navigation"', 'div role="banner"', 'div role="contentinfo"', 'div role="complementary"',
]
MARK = "\N{SECTION SIGN}"


def _words(rng: np.random.Generator, low: int, high: int) -> str:
    letters = rng.integers(97, 123, 1000).astype(np.uint8).tobytes().decode()
    return " ".join(letters[i * 7:i * 7 + rng.integers(1, 8)] for i in range(rng.integers(low, high))) + rng.choice([".", "", " |", "?"])


def _linked(rng: np.random.Generator, text: str) -> str:
    """The text with a link around its first words."""
    words = text.split(" ")
    end = int(rng.integers(1, len(words) + 1))
    return f'<a href="/z">{" ".join(words[:end])}</a> {" ".join(words[end:])}'


def _element(name: str, inside: str) -> str:
    return f"<{name}>{inside}</{name.split()[0]}>"


def _other(rng: np.random.Generator) -> str:
    kind = rng.integers(4)
    if kind == 0:
        items = "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.integers(2, 9)))
        return _element(rng.choice(OTHER), f"<ul>{items}</ul>")
    if kind == 1:
        return _element(rng.choice(OTHER), "".join(f"<p>{_words(rng, 2, 40)}</p>" for _ in range(rng.integers(1, 5))))
    if kind == 2:
        return _element(rng.choice(OTHER), f"<div>{_words(rng, 2, 30)}</div><a href='/y'>{_words(rng, 1, 4)}</a>")
    return _element(rng.choice(OTHER), _words(rng, 1, 30))


def sample_page(rng: np.random.Generator) -> str:
    """A page; each block of its main text starts with MARK."""
    blocks = [f"<h1>{MARK}{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, 15)):
        tag = rng.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "pre", "div"])
        words = _words(rng, 1, 4 if rng.random() < 0.3 else 90)
        block = f"<{tag}>{MARK}{_linked(rng, words) if rng.random() < 0.2 else words}</{tag}>"
        if rng.random() < 0.08:  # sources, or further reading that the article itself names
            tag, block = "li", "".join(f'<li>{MARK}<a href="/z">{_words(rng, 1, 9)}</a></li>' for _ in range(rng.integers(2, 7)))
        blocks.append(f"<ul>{block}</ul>" if tag == "li" else block)
        if rng.random() < 0.06:
            blocks.append(_other(rng))
    content = _element(rng.choice(CONTENT), "".join(blocks))
    for _ in range(rng.integers(0, 3)):
        content = _element(rng.choice(["div", 'div class="wrapper"', 'div id="page"', 'div class="container"']), content)
    parts = [_other(rng) for _ in range(rng.integers(0, 5))]
    after = [_other(rng) for _ in range(rng.integers(0, 5))]
    return f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{''.join([*parts, content, *after])}</body></html>"
