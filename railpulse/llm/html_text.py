"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block of a page is a line and page furniture is
blank.  Text lengths are summed over a sliding window of lines.  The sum surges
where running text begins and dives to nothing where it ends; the lines between
are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from railpulse.llm import textbytes as tb

WINDOW = 3
SURGE = 80

# Every alternative that begins to match also ends, an unclosed tag at the next one, so that no
# stretch of a malformed page is read again and again.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea)\b.*?"
    r"(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)"
    r"(?P<attributes>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+[^<>]*+)(?:>|(?=<)|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)

# Tags that do not part the words around them.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = frozenset("p li dt dd td th tr option".split())

# Elements, roles and class or id words of page furniture.
_FURNITURE = frozenset("head nav footer aside form button select dialog menu".split())
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
_LABELS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav "
    "navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus "
    "cookie cookies consent notice notices alert newsletter subscribe share sharing social related "
    "recommended popup modal pagination pager toolbar login widget".split())
_ATTRIBUTE = re.compile(r"\b(class|id|role|aria-hidden)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                        re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)", re.IGNORECASE)
_LABEL_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


def _around_article(html: str) -> set[int]:
    """Where the page's longest article and main elements start, and all elements around them."""
    open_: list[tuple[str, int]] = []
    names: Counter[str] = Counter()
    outer: dict[int, int | None] = {}
    longest: dict[str, tuple[int, int]] = {}

    def leave(name: str | None, at: int) -> None:
        while open_:
            last, start = open_.pop()
            names[last] -= 1
            if last in ("article", "main"):
                longest[last] = max(longest.get(last, (0, 0)), (at - start, -start))
            if last == name:
                return

    for tag in _TAG.finditer(html):
        name = (tag["name"] or "").lower()
        if not name or name in _VOID or name in _INLINE:
            continue
        if tag["end"]:
            if names[name]:
                leave(name, tag.start())
            continue
        if name in _CLOSES_ITSELF and open_ and open_[-1][0] == name:
            open_.pop()
            names[name] -= 1
        outer[tag.start()] = open_[-1][1] if open_ else None
        open_.append((name, tag.start()))
        names[name] += 1
    leave(None, len(html))
    found: set[int] = set()
    for _, start in longest.values():
        place: int | None = -start
        while place is not None and place not in found:
            found.add(place)
            place = outer[place]
    return found


def _is_furniture(name: str, attributes: str, in_article: bool, holds_text: bool) -> bool:
    """Whether an element is furniture; one that ``holds_text`` is not for its class or id."""
    if name in _FURNITURE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for match in _ATTRIBUTE.finditer(attributes):
        kind, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if kind == "aria-hidden":
            found = value == "true"
        elif kind == "role":
            found = value.lower() in _ROLES
        elif holds_text:
            continue
        else:
            labels = {word.lower() for word in _LABEL_WORDS.findall(value)}
            found = bool(labels & _LABELS) or "header" in labels and not in_article
        if found:
            return True
    return bool(_HIDDEN.search(attributes))


def page_lines(html: str) -> list[tuple[str, int]]:
    """The blocks of a page in order, each with its text and its weight.

    The weight is the length of the text outside links.
    Furniture, and outside articles a list of links, leaves a window of blank lines.  Inside the page's article every
    line weighs enough to be text on its own, and what lies outside is blank.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = 0
    stack: list[tuple[str, bool]] = []  # open elements, and whether each is furniture
    names: Counter[str] = Counter()
    hidden = article = links = 0
    around = _around_article(html)
    last_end = {m["name"].lower(): m.start() for m in _TAG.finditer(html) if m["end"]}

    def close_line() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            plain = len(text) - linked
            lines.append((text, plain if plain > linked else 0, article > 0))
            parts.clear()
        linked = 0

    def leave(name: str) -> None:
        nonlocal hidden, article, links
        if not names[name]:
            return
        while stack:
            open_, furniture = stack.pop()
            names[open_] -= 1
            if furniture:
                hidden -= 1
                lines.extend([("", 0, False)] * (WINDOW if not hidden else 0))
            article -= open_ in ("article", "main")
            links -= open_ == "a"
            if open_ == name:
                return

    at = 0
    for tag in _TAG.finditer(html):
        if tag.start() > at and not hidden:
            parts.append(html[at:tag.start()])
            linked += (tag.start() - at) * (links > 0)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close_line()
        if tag["end"]:
            leave(name)
            continue
        if name in _VOID or tag["attributes"].endswith("/") and name not in last_end:
            continue
        if name in _CLOSES_ITSELF and stack and stack[-1][0] == name:
            leave(name)
        elif name not in _INLINE and stack and stack[-1][0] == "p":
            leave("p")
        # Articles within an article are its comments or cards, and keep their labels.
        holds_text = tag.start() in around or name == "article" and not names["article"]
        furniture = (_is_furniture(name, tag["attributes"], article > 0, holds_text)
                     and (name in _CLOSES_ITSELF or last_end.get(name, -1) > at))
        if furniture:
            close_line()
            lines.extend([("", 0, False)] * (WINDOW if not hidden else 0))
        stack.append((name, furniture))
        names[name] += 1
        hidden += furniture
        article += name in ("article", "main")
        links += name == "a"
    if not hidden:
        parts.append(html[at:])
    close_line()
    if any(inside and text for text, _, inside in lines):
        return [(text, len(text) + SURGE) if inside and text else ("", 0)
                for text, _, inside in lines]
    blank = [("", 0)] * WINDOW
    return [line for text, weight, _ in lines
            for line in (blank if text and not weight else [(text, weight)])]


def main_text(html: str | None) -> str:
    """The text between surge and dive points, its blocks joined by one space."""
    lines = page_lines(html or "")
    kept: list[str] = []
    region: list[str] = []
    surged = False
    for k in range(len(lines) + 1):
        window = sum(weight for _, weight in lines[k:k + WINDOW])
        if k == len(lines) or window == 0:
            kept += region if surged else []
            region, surged = [], False
        else:
            surged |= window >= SURGE
            region += [lines[k][0]] if lines[k][0] else []
    return " ".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html: str = "html", out: str = "text",
                 keep: Sequence[str] = ()) -> DataFrame:
    """``(id, *keep, text)`` for every page; the text of a null or empty page is empty."""
    columns = [id_col, *keep]

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = pa.array((main_text(page.as_py()) for page in batch.column(0)), pa.string())
        yield {**dict(zip(columns, batch.columns[1:], strict=True)), out: texts}

    kinds = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in columns)
    return tb.map_batches(pages.select(html, *columns), f"{kinds}`{out}` string", run)
