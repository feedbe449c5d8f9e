"""Block elements of an HTML page as a tree, with the text of each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose contents are no text of the page.  They interrupt no line of text.
HIDDEN = set("head script style template noscript iframe object svg canvas audio video textarea select button title".split())
#: Start tags that leave an open head open; any other one ends it, as text does.
IN_HEAD = set("html head base link meta noscript script style template title".split())
RAW = set("script style textarea title iframe noscript".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
#: Elements that are blocks of the page; all others stand within a line of text.
BLOCKS = ENDS_PARAGRAPH | set("body caption head html tbody td tfoot th thead tr".split())
#: An element that its next sibling of these kinds ends, without an end tag.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
#: Start tags that may end another element than a paragraph.
SIBLINGS = set().union(*ENDED_BY.values())
#: Elements beyond which a start tag ends nothing.
SCOPE = {"table", "ul", "ol", "dl", "td", "th", "article", "section", "main", "body", "button"}

#: A quote encloses a value only right after an equals sign.
TAG = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([A-Za-z][^\s/>]*)((?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*'|))*+)(?:>|$)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    tokens: list[str]
    elements: int = 0
    links: int = 0
    characters: int = 0


@dataclass
class Page:
    """Block elements in page order (a parent before its children), and blocks: element number and text."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Reads any text as HTML; what is not closed ends with its parent or the page.

    A block's text has its references decoded and its white space turned into single spaces.
    """
    page = Page([Element("html", -1, 0, ["html"])])
    open_tags, open_blocks, text = ["html"], [0], []
    open_count = Counter(open_tags)
    hidden = 0

    def add_text(piece: str) -> None:
        if open_tags[-1] == "head" and piece.strip():
            close("head")
        if piece and not hidden:
            piece = unescape(piece)
            text.append(piece)
            if open_count["a"]:
                page.elements[open_blocks[-1]].links += len(piece.strip())

    def end_block() -> None:
        if text and (line := " ".join("".join(text).split())):
            page.blocks.append((open_blocks[-1], line))
            page.elements[open_blocks[-1]].characters += len(line)
        text.clear()

    def close(tag: str) -> None:
        nonlocal hidden
        while True:
            last = open_tags.pop()
            open_count[last] -= 1
            hidden -= last in HIDDEN
            if last in BLOCKS:
                end_block()
                open_blocks.pop()
            if last == tag:
                return

    def close_ended(tag: str) -> None:
        """Closes the paragraph or the sibling that a start tag ends, if there is one."""
        if not (open_count["p"] and tag in ENDS_PARAGRAPH or tag in SIBLINGS):
            return
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i] == "p" and tag in ENDS_PARAGRAPH or tag in ENDED_BY.get(open_tags[i], ()):
                while len(open_tags) > i:
                    close(open_tags[-1])
                return
            if open_tags[i] in SCOPE:
                return

    def in_line(tag: str) -> bool:
        """Whether an element that stands within a line is open in the innermost block."""
        for last in reversed(open_tags):
            if last == tag or last in BLOCKS:
                return last == tag

    at = 0
    while match := TAG.search(html, at):
        add_text(html[at:match.start()])
        at = match.end()
        if not (tag := (match[2] or "").lower()):
            continue
        if match[1]:
            if open_count[tag] and tag != "html" and (tag in BLOCKS or in_line(tag)):
                close(tag)
            continue
        if tag not in IN_HEAD and open_count["head"] and not open_count["template"]:
            close("head")
        close_ended(tag)
        if tag in VOID:
            if tag == "hr":
                end_block()
            text.append(" ")
            continue
        if tag in BLOCKS:
            end_block()
            names = " ".join(NAMES.findall(match[3]))
            parent = open_blocks[-1]
            page.elements[parent].elements += 1
            page.elements.append(Element(tag, parent, page.elements[parent].depth + 1, [tag, *(t.lower() for t in TOKEN.findall(names))]))
            open_blocks.append(len(page.elements) - 1)
        open_tags.append(tag)
        open_count[tag] += 1
        hidden += tag in HIDDEN
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    add_text(html[at:])
    while len(open_tags) > 1:
        close(open_tags[-1])
    end_block()
    return page
