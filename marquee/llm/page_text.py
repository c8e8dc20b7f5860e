"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is read as a row of text blocks.  Each is described by its word count
and link density, those of the blocks before and after it, and whether its
surroundings name themselves an article or something around one.  The tree is
trained on the labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from marquee.llm.texts import map_texts

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style title template noscript svg object iframe audio video canvas".split())
AROUND = set("nav aside footer menu dialog button select textarea fieldset".split())
MAIN = {"article", "main"}
#: Where even an article is not the page's own: teasers, comments and the like.
ASIDE = set("nav aside footer menu dialog".split())
#: Elements whose end tag may be left out, by the kind that a start tag ends.
KINDS = {"p": "p", "li": "li", "dd": "term", "dt": "term", "option": "option", "optgroup": "options",
         "caption": "caption", "colgroup": "caption", "thead": "rows", "tbody": "rows", "tfoot": "rows", "tr": "row",
         "td": "cell", "th": "cell"}
TABLE_KINDS = {"caption", "rows", "row", "cell"}
#: Start tags that end an open paragraph.
BLOCKS = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 "
             "h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul li dd dt caption "
             "colgroup thead tbody tfoot tr td th".split())
#: What a start tag ends besides its own kind and a paragraph.
ENDS = {"optgroup": {"option"}, "td": {"caption"}, "th": {"caption"}, "tr": {"caption", "cell"},
        **dict.fromkeys(("caption", "colgroup", "thead", "tbody", "tfoot"), {"caption", "rows", "row", "cell"})}
#: Words in class, id or role that tell what an element holds.
AROUND_NAMES = set("ad ads advert advertisement advertising sponsored promo banner nav navbar navigation menu breadcrumb "
                   "breadcrumbs sidebar aside widget footer header masthead cookie cookies consent notice notices alert "
                   "popup modal newsletter subscribe signup login share sharing social related recommended comment "
                   "comments disqus replies respond search form contentinfo complementary".split())
MAIN_NAMES = set("article main content post entry story".split())
ASIDE_NAMES = set("ad ads advert advertisement aside complementary related recommended comment comments disqus replies "
                  "respond".split())
#: A name with one of these tells how a page is laid out, not what the element holds: has-sidebar, comments-open.
LAYOUT_NAMES = set("has with without no layout open closed enabled disabled".split())
WRAPPER_NAMES = set("wrap wrapper container".split())
#: Where readers write, however much they do.
COMMENT_NAMES = set("comment comments disqus replies respond".split())
#: An element with more than this share of a page's plain words holds the article, whatever its name says.
MOST = 0.8
#: Blocks with fewer links than this are plain text.
PLAIN = 0.5

#: Labelled blocks: surroundings (1 article, -1 around it, 0 unknown), words and link density of the
#: block, then of the block before and the block after; whether it lies in the longest run of plain
#: blocks of a page that marks no article; the last column is 1 for main text.
LABELLED = """
 1   6 0.0    1 1.0   90 0.0  0  1
 1   1 0.0   40 0.0   35 0.0  0  1
 1   3 0.0    6 0.0    2 0.0  0  1
 1  85 0.0    6 0.0   60 0.1  0  1
 1  40 0.3   85 0.0    9 0.0  0  1
 1   2 1.0   40 0.0    3 1.0  0  1
 1  12 0.0    0 0.0    0 0.0  0  1
 1  60 0.0    2 0.0    8 0.4  0  1
 1   9 0.0    0 0.0    9 0.0  0  1
 1   9 0.0    9 0.0    1 0.0  0  1
 1   8 0.1    4 0.0    0 0.0  0  1
 1   5 0.0   70 0.0    1 1.0  0  1
 1   6 0.0    3 1.0    4 0.5  0  1
 1   3 0.0    2 1.0    2 1.0  0  1
 1   4 1.0   60 0.0    3 1.0  0  1
 1  30 0.9   12 0.8   25 0.9  0  1
 1  22 0.7    5 1.0    4 1.0  0  1
 1   2 1.0    1 1.0    2 1.0  0  1
-1   1 1.0    0 0.0    1 1.0  0  0
-1   1 1.0    1 1.0    1 1.0  0  0
-1  14 0.0    1 1.0    6 0.0  0  0
-1  45 0.0   50 0.0   30 0.0  0  0
-1  90 0.0    3 0.0   70 0.0  0  0
-1   8 0.2   60 0.0    0 0.0  0  0
-1  30 0.1   12 0.5    4 1.0  0  0
-1   5 0.0    9 0.0   80 0.0  0  0
 0  70 0.0    5 0.0   55 0.0  1  1
 0  35 0.1   70 0.0   40 0.0  1  1
 0  28 0.0    2 1.0   60 0.0  1  1
 0  90 0.2    4 1.0    3 1.0  1  1
 0  25 0.0    0 0.0    0 0.0  1  1
 0  12 0.0   50 0.0   45 0.0  1  1
 0   7 0.0    2 1.0   65 0.0  1  1
 0   9 0.0   40 0.0   30 0.1  1  1
 0  50 0.0   60 0.0    1 1.0  1  1
 0  18 0.0   45 0.0    2 1.0  1  1
 0  33 0.1    3 1.0    4 1.0  1  1
 0  16 0.0    6 0.0    2 1.0  0  1
 0   2 1.0    1 1.0    2 1.0  0  0
 0   4 1.0   60 0.0    3 1.0  0  0
 0   3 0.0    2 1.0    2 1.0  0  0
 0   6 0.0    3 1.0    4 0.5  0  0
 0  30 0.9   12 0.8   25 0.9  0  0
 0  22 0.7    5 1.0    4 1.0  0  0
 0   5 0.0   70 0.0    1 1.0  0  0
 0   8 0.1    4 0.0    0 0.0  0  0
 0   2 0.0   40 0.0   35 0.0  1  1
 0   3 0.0    0 0.0   45 0.0  1  1
 0   2 0.0   60 0.0    0 0.0  1  1
 0   4 0.0    5 0.0    6 0.0  1  1
 0   5 0.0    0 0.0    4 0.0  1  1
 0   6 0.0    3 0.0    0 0.0  1  1
 0   3 0.0    2 1.0    5 0.0  1  1
 0   1 0.0    8 0.0    7 0.0  1  1
"""
DEEPEST = 6


@dataclass
class Block:
    """Text of one block, how many of its words are links, and what its surroundings say."""

    text: str
    words: int
    linked: int
    element: int
    surroundings: int = 0
    in_longest_run: bool = False


@dataclass(slots=True)
class _Element:
    """An element as its start tag names it; ``outer`` is the number of the one around it."""

    tag: str
    outer: int
    names: list[set[str]]
    unseen: bool
    linked: bool
    endable: dict[str, int]     # kind: place of the open element that a start tag in here ends
    plain_words: int = 0
    holds_main: bool = False
    surroundings: int = 0
    aside: bool = False


NO_NAMES: list[set[str]] = []
TAG_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?""")
#: Elements whose content is no markup.
RAW = set("script style textarea title".split())


class _Finder:
    """Searches a page from places that only move on, so all searches together read it once."""

    def __init__(self, html: str) -> None:
        self.html, self.next = html, {}

    def find(self, what: str, start: int) -> int:
        """The place of ``what`` from ``start`` on, or the end of the page."""
        if self.next.get(what, -1) < start:
            found = self.html.find(what, start)
            self.next[what] = len(self.html) if found < 0 else found
        return self.next[what]


def tag_end(finder: _Finder, start: int) -> int:
    """The place of the > that ends a tag, which may also stand in quoted values before it."""
    end, at = finder.find(">", start), start
    while end < len(finder.html):
        quote = min(finder.find('="', at), finder.find("='", at))
        if quote > end:
            return end
        closing = finder.find(finder.html[quote + 1], quote + 2)
        if closing == len(finder.html):       # a quote that never ends is none
            return end
        at = closing + 1
        end = finder.find(">", at)
    return end


def read_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """(text before, tag, attributes) for every tag of a page; an end tag starts with /, and the last text has none."""
    finder, at, text, lower = _Finder(html), 0, 0, html.lower()
    raw_ends = _Finder(lower if len(lower) == len(html) else html)
    while (start := html.find("<", at)) >= 0:
        name = TAG_NAME.match(html, start + 1)
        if html.startswith("<!--", start):
            end = finder.find("-->", start + 2) + 2        # <!--> is a whole comment
        elif name or html[start + 1:start + 2] in ("!", "?", "/"):
            end = tag_end(finder, start + 1) if name else finder.find(">", start + 1)
        else:
            at = start + 1
            continue
        if name and end >= len(html):                      # a tag that never ends is text
            break
        tag = name[0].lower() if name else ""
        yield html[text:start], tag, html[name.end():end] if name else ""
        at = text = min(end + 1, len(html))
        if tag in RAW:
            at = raw_ends.find(f"</{tag}", at)
            if tag != "textarea":
                text = at
    yield html[text:], "", ""


def element_names(attributes: str) -> list[set[str]]:
    """The words of each name in class, id and role, without names of a layout (content-sidebar-wrap)."""
    values = [unescape(value.strip("\"'")) for key, value in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role")]
    words = [set(re.findall(r"[a-z]+", name)) for name in " ".join(values).lower().split()]
    return [w for w in words if not (w & AROUND_NAMES and (w & LAYOUT_NAMES or (
        "sidebar" in w and w & MAIN_NAMES and w & WRAPPER_NAMES)))]


class _Reader:
    """Collects the text blocks of a page; unclosed and misplaced tags are tolerated."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [_Element("", 0, NO_NAMES, False, False, {})]
        self.open, self.parts, self.links = [0], [], []
        self.tags: Counter = Counter()
        for text, tag, attributes in read_tags(html):
            if text:
                self.read_text(text)
            if tag.startswith("/"):
                self.end_element(tag[1:])
            elif tag:
                self.start_element(tag, attributes)
        self.end_block()

    @property
    def inner(self) -> _Element:
        return self.elements[self.open[-1]]

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            linked = len("".join(self.links).split())
            self.blocks.append(Block(" ".join(words), len(words), linked, self.open[-1]))
            self.inner.plain_words += max(0, len(words) - linked)
        self.parts, self.links = [], []

    def start_element(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        self.end_siblings(tag)
        if tag in VOID:
            return
        named = attributes and tag not in MAIN and tag not in ("html", "body")
        outer = self.inner
        self.tags[tag] += 1
        self.elements.append(_Element(tag, self.open[-1], element_names(attributes) if named else NO_NAMES,
                                      outer.unseen or tag in UNSEEN, tag == "a" or (outer.linked and tag in INLINE),
                                      self.endable_in(tag)))
        self.open.append(len(self.elements) - 1)

    def end_siblings(self, tag: str) -> None:
        """Closes the elements without an end tag that the start of ``tag`` ends."""
        endable = self.inner.endable
        if endable and tag not in INLINE:
            kinds = {KINDS.get(tag), "p" if tag in BLOCKS else None, *ENDS.get(tag, ())}
            place = min((at for kind, at in endable.items() if kind in kinds), default=len(self.open))
            while len(self.open) > place:
                self.close_element()

    def endable_in(self, tag: str) -> dict[str, int]:
        """What start tags inside a new ``tag`` can end: a list in an item hides the item, a table all around it."""
        endable = self.inner.endable
        if tag == "table" or tag in UNSEEN:
            endable = {}
        elif endable and tag in BLOCKS and tag not in ("address", "div", "p"):
            endable = {kind: at for kind, at in endable.items() if kind in TABLE_KINDS}
        return {**endable, KINDS[tag]: len(self.open)} if tag in KINDS else endable

    def close_element(self) -> str:
        """Closes the innermost element and returns its tag."""
        tag = self.elements[self.open.pop()].tag
        self.tags[tag] -= 1
        return tag

    def end_element(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        while self.tags[tag]:   # closes what is still open inside it as well
            if self.close_element() == tag:
                break

    def read_text(self, text: str) -> None:
        if not self.inner.unseen:
            text = unescape(text)
            self.parts.append(text)
            if self.inner.linked:
                self.links.append(text + " ")


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; white space is one space, character references are decoded."""
    reader = _Reader(html)
    mark_surroundings(reader.elements)
    for block in reader.blocks:
        block.surroundings = reader.elements[block.element].surroundings
    mark_longest_run(reader.blocks)
    return reader.blocks


def mark_surroundings(elements: list[_Element]) -> None:
    """Says of every element whether it is an article (1), around one (-1) or neither.

    Names are only a hint: an element with most of the plain words that may be
    main text is not around the article, unless that stands beside it, and
    neither is a form that wraps one.
    """
    inside = [False] * len(elements)           # an element that is around an article for certain
    for number, e in enumerate(elements):
        inside[number] = inside[e.outer] or e.tag in AROUND or any(names & COMMENT_NAMES for names in e.names)
        if inside[number]:
            e.plain_words = 0
    for number in range(len(elements) - 1, 0, -1):
        e, outer = elements[number], elements[elements[number].outer]
        outer.plain_words += e.plain_words
        words = set().union(*e.names)
        outer.holds_main |= not inside[number] and (
            e.holds_main or e.tag in MAIN or bool(words & MAIN_NAMES and not words & AROUND_NAMES))
    for number, e in enumerate(elements[1:], 1):
        outer = elements[e.outer]
        e.surroundings, e.aside = outer.surroundings, outer.aside
        if e.aside:
            continue
        beside_main = elements[0].holds_main and not e.holds_main and outer.surroundings < 1
        most = not inside[number] and not beside_main and e.plain_words > MOST * elements[0].plain_words
        names = set() if most else set().union(*e.names)
        e.aside = e.tag in ASIDE or bool(names & ASIDE_NAMES) or ({"sidebar"} in e.names and not most)
        if e.tag in MAIN:   # also inside an element that is named like something around an article
            e.surroundings = 1
        elif (e.tag in AROUND or (e.tag == "header" and not e.surroundings) or names & AROUND_NAMES
              or (e.tag == "form" and not most and not e.holds_main)):
            e.surroundings = -1
        elif set().union(*e.names) & MAIN_NAMES and not e.surroundings:
            e.surroundings = 1


def mark_longest_run(blocks: list[Block]) -> None:
    """Marks the consecutive plain blocks with the most words, on a page that names no article."""
    if any(block.surroundings > 0 for block in blocks):
        return
    best, run = (0, 0, 0), (0, 0)              # words, start, end; words and start of the run so far
    for place, block in enumerate(blocks):
        plain = not block.surroundings and block.linked < PLAIN * block.words
        run = (run[0] + block.words, run[1]) if plain else (0, place + 1)
        if run[0] > best[0]:
            best = (*run, place + 1)
    for block in blocks[best[1]:best[2]]:
        block.in_longest_run = True


def describe(blocks: list[Block]) -> list[tuple]:
    """(surroundings, words, links, words before, links before, words after, links after, in the longest run) of each block."""
    sizes = [(0, 0.0), *((b.words, min(1.0, b.linked / b.words)) for b in blocks), (0, 0.0)]
    return [(b.surroundings, *sizes[i + 1], *sizes[i], *sizes[i + 2], b.in_longest_run) for i, b in enumerate(blocks)]


def grow_tree(rows: list[tuple], labels: list[int], depth: int = DEEPEST) -> tuple | float:
    """A tree of (feature, limit, tree up to the limit, tree above); a leaf is the share of main text."""
    share = sum(labels) / len(labels)
    best = (2 * share * (1 - share) * len(labels) - 1e-9, None)
    for feature in range(len(rows[0]) if depth and 0 < share < 1 else 0):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            mixed = 0.0
            for side in (True, False):
                part = [label for row, label in zip(rows, labels) if (row[feature] <= limit) == side]
                mixed += 2 * sum(part) * (1 - sum(part) / len(part))
            if mixed < best[0]:
                best = (mixed, (feature, limit))
    if best[1] is None:
        return share
    feature, limit = best[1]
    sides = [[(row, label) for row, label in zip(rows, labels) if (row[feature] <= limit) == side] for side in (True, False)]
    return (feature, limit, *(grow_tree(*map(list, zip(*side)), depth - 1) for side in sides))


def is_main(tree: tuple | float, row: tuple) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


def labelled_tree() -> tuple | float:
    """The tree grown from the labelled blocks above."""
    table = [tuple(map(float, line.split())) for line in LABELLED.strip().splitlines()]
    return grow_tree([row[:-1] for row in table], [int(row[-1]) for row in table])


def main_text(html: str, tree: tuple | float) -> str:
    """The main text of a page, a line for each block."""
    blocks = text_blocks(html)
    return "\n".join(block.text for block, row in zip(blocks, describe(blocks)) if is_main(tree, row))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      carried: tuple[str, ...] = ()) -> DataFrame:
    """(id_col, ``carried`` columns, text) of every page.

    Text is empty where a page is null, empty or has no main text.  Broken
    markup is read as far as it goes.
    """
    tree = labelled_tree()

    def extract(pages_html: Iterable[bytes | None]) -> list:
        return [[main_text((html or b"").decode("utf-8", "replace"), tree) for html in pages_html]]

    return map_texts(pages, id_col, html_col, extract, "text string", carried)
