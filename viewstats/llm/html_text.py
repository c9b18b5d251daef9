"""The main text of web pages, found by comparing the tag paths of a page.

Every piece of text belongs to a path of tags from the root.  Text on the
paths of an article is long, holds sentences and few links; menus and notices
are short and full of links.  The length and punctuation of all text on one
path are added up and smoothed: paths inside the element that holds nearly all
plain text share their sums, so that headings, lists and short paragraphs stay
with their long neighbours, and other paths share with their siblings.  Paths
that score far below the best are left out.  Class names and the article tag
only change how much a text weighs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# One comment, declaration or tag; quoted attribute values may hold ">", and a quote without an end is an ordinary character.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*+)((?:"[^"]*"|'[^']*'|[^>])*+)>?""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "svg", "title", "textarea", "iframe", "object", "canvas"}
# Elements that hold a page's furniture.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"} | HIDDEN
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that do not end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that an opening tag of the same group closes.
CLOSED_BY = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
# Words in class, id or role that mark furniture.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|header|login|masthead|menu|"
    r"nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
# Elements that hold part of a text, but never all of an article.
PARTS = {"p", "pre", "blockquote", "ul", "ol", "dl", "li", "dt", "dd", "tr", "th", "figure", "figcaption", "caption"} | HEADINGS | INLINE
# How much text counts in an article or main element, and in one whose class, id or role marks it as furniture.
STATED, MARKED = 10.0, 0.01
# The part of a page's plain text that lies within its core.
CORE = 0.8
STOPS = re.compile(r"[.,;:!?…。、，！？]")


class Element(NamedTuple):
    """An element of a page; ``parent`` is its place in the list of elements."""

    parent: int
    name: str
    marked: bool
    furniture: bool
    article: bool


class Block(NamedTuple):
    """A run of shown text: the element it begins in, its characters in links and the number of tags in it."""

    element: int
    text: str
    linked: int
    tags: int


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The elements and the blocks of text of a page, both in page order, in one pass."""
    elements = [Element(0, "", False, False, False)]
    found: list[Block] = []
    # Places of the open elements, and for each the depth of the nearest one that is not inline.
    stack, outer = [0], [0]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = tags = at = start = 0
    begun = False

    def end_block() -> None:
        nonlocal linked, tags, begun
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(start, text, linked, tags))
        parts.clear()
        linked = tags = 0
        begun = False

    def add(text: str) -> None:
        nonlocal linked, start, begun
        if text and elements[stack[-1]].name not in HIDDEN:
            if not begun:
                start, begun = stack[-1], not text.isspace()
            parts.append(text)
            linked += len(text) if opened["a"] else 0

    def close(depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(stack) > depth:
            opened[elements[stack.pop()].name] -= 1
            outer.pop()

    while tag := TAG.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        tags += 1
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            while opened[name]:
                last = elements[stack[-1]].name
                close(len(stack) - 1)
                if last == name:
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            if name in CLOSED_BY and elements[stack[outer[-1]]].name in CLOSED_BY[name].split():
                close(outer[-1])
            around = elements[stack[-1]]
            names = " ".join(v.strip("\"'") for v in NAMED.findall(tag[3]))
            names = re.sub("header", "", names, flags=re.I) if around.article else names
            elements.append(Element(
                stack[-1], name, name not in ("html", "body", "article", "main") and bool(MARKS.search(names)),
                around.furniture or name in FURNITURE or name == "header" and not around.article,
                around.article or name in ("article", "main")))
            outer.append(outer[-1] if name in INLINE else len(stack))
            stack.append(len(elements) - 1)
            opened[name] += 1
            if name in HIDDEN:
                end = re.compile(rf"</{name}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
    add(page[at:])
    end_block()
    return elements, [b for b in found if not elements[b.element].furniture]


def held_text(elements: list[Element], found: list[Block]) -> list[float]:
    """How much text outside links each element holds, with all elements in it."""
    held = [0.0] * len(elements)
    for block in found:
        held[block.element] += max(0, len(block.text) - block.linked) * (STATED if elements[block.element].article else 1)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    return held


def tag_paths(elements: list[Element], held: list[float]) -> list[tuple[int, int, bool, bool]]:
    """For every element: its tag path and the path's parent as numbers, whether it lies in the core, and whether it is marked.

    The core is the innermost element that holds nearly all text; an article
    is not divided.  Headings beside it or around it belong to it.  An element that holds
    most of the text is a wrapper, whatever its class says.
    """
    core = max((i for i, e in enumerate(elements) if held[i] >= CORE * held[0] and e.name not in PARTS and not elements[e.parent].article), default=0)
    around, at = {0}, core
    while at:
        at = elements[at].parent
        around.add(at)
    numbers: dict[tuple[int, str, bool], int] = {}
    paths = [(0, 0, core == 0, False)]
    for i, e in enumerate(elements[1:], 1):
        path, above, inside, marked = paths[e.parent]
        marks = e.marked and held[i] <= held[0] / 2
        if marks or e.name not in INLINE:
            path, above = numbers.setdefault((path, e.name, marks), len(numbers) + 1), path
        inside = inside or i == core or e.name in HEADINGS and e.parent in around
        paths.append((path, above, inside and not marks, marked or marks))
    return paths


def content_blocks(elements: list[Element], found: list[Block], share: float) -> list[Block]:
    """The blocks on paths that score at least ``share`` of the best path.

    A path's score is its text length per tag times its punctuation per tag,
    smoothed with its family, times the text that the family holds.
    """
    paths = tag_paths(elements, held_text(elements, found))
    sums: dict[tuple[int, bool], list[float]] = {}
    near: dict[int, list[float]] = {}
    family: dict[tuple[int, bool], int] = {}
    for block in found:
        path, above, inside, marked = paths[block.element]
        weight = (STATED if elements[block.element].article else 1.0) * (MARKED if marked else 1.0)
        plain = max(0, len(block.text) - block.linked)
        stops = len(STOPS.findall(block.text)) if 2 * block.linked < len(block.text) else 0
        family[path, inside] = -1 if inside else above
        for of in (sums.setdefault((path, inside), [0.0] * 4), near.setdefault(family[path, inside], [0.0] * 4)):
            for i, value in enumerate((plain, stops, 1 + block.tags, weight * plain)):
                of[i] += value
    scores = {}
    for path, own in sums.items():
        length, stops, tags, _ = (2 * a + b for a, b in zip(own, near[family[path]]))
        scores[path] = length / tags * (1 + stops / tags) * near[family[path]][3]
    least = share * max(scores.values(), default=0)
    return [b for b in found if scores[paths[b.element][0], paths[b.element][2]] >= least]


def main_text(page: str | None, share: float = 0.1) -> str:
    """The blocks on content paths, joined by an empty line; '' for a null or empty page.

    Elements that are furniture by their tag, such as menus and footers, are
    left out before the paths are compared.  The time grows with the length of the page.
    """
    return "\n\n".join(block.text for block in content_blocks(*parse(page or ""), share))


def extract_main_text(page: Column) -> Column:
    """``main_text`` of every whole page, as a column."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(page)
