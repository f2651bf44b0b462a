"""Main text of web pages, by boosted trees over the elements and a decision over the whole tree.

Every block element is described by its name, the words in its class, id and role, its depth, the text,
links and elements below it, how it compares with its siblings, and what the elements around it are called. Trees give the odds that it holds main
text. The page is then decided as a whole: of all choices in which a kept element has kept ancestors, the
most probable one is taken, so an article is never kept out of a dropped frame, nor a menu within an article
dropped only in part.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from .boosted_trees import BoostedTrees, fit_trees
from .page_layouts import AROUND, MAIN, page

BLOCKS = ("html body div section article main p ul ol li dl dt dd table thead tbody tfoot tr td th h1 h2 h3 h4 h5 h6 nav header "
          "footer aside form fieldset blockquote pre figure figcaption address details summary ins hr center").split()
BLOCK_SET = frozenset(BLOCKS)
NOT_TEXT = frozenset("head title script style noscript template svg iframe object canvas audio video select textarea button".split())
#: What a head may hold; anything else ends it, as pages may leave out its end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the second group opens in the same parent.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SCOPES = frozenset("ul ol dl table body html".split())
NAMES = sorted({*MAIN, *(w for _, words in AROUND.values() for w in words.split()), "wrapper", "container", "layout"})
NAME_AT = {w: i for i, w in enumerate(NAMES)}
#: What an element's tag or names say about all that it holds: 1 for main text, -1 for something around it.
SAYS_TAG = {"article": 1, "main": 1, "nav": -1, "footer": -1, "aside": -1, "form": -1, "ins": -1}
SAYS_NAME = [-1 if any(w in words.split() for _, words in AROUND.values()) else int(w in MAIN) for w in NAMES]
TAG_AT = {t: i for i, t in enumerate(BLOCKS)}
LETTERS = re.compile(r"[a-z]+")
PAGES_AT_ONCE = 128
#: Features before those of single tags and names.
FIXED = 13


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    names: list[int] = field(default_factory=list)
    main: str | None = None
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    elements: int = 1


class PageTree(HTMLParser):
    """Block elements of a page in order, and its pieces of text with their block and element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, 0)]
        self.open: list[tuple[str, int]] = []
        self.at = self.block = self.hidden = self.links = 0
        self.pieces: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()
        for i in range(len(self.elements) - 1, 0, -1):
            own, parent = self.elements[i], self.elements[self.elements[i].parent]
            for name in ("chars", "link_chars", "stops", "elements"):
                setattr(parent, name, getattr(parent, name) + getattr(own, name))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag not in IN_HEAD and self._in_head():
            self.handle_endtag("head")
        if tag in BLOCK_SET:
            self.block += 1
            if any(t == "p" for t, _ in self.open):
                self._end("p")  # a paragraph holds no block
            if tag in CLOSED_BY:
                for name, _ in reversed(self.open):
                    if name in SCOPES:
                        break
                    if name in CLOSED_BY and tag in CLOSED_BY[name]:
                        self._end(name)
                        break
        if tag in VOID:
            if tag == "br":
                self.pieces.append((self.block, self.at, " "))
            return
        self.open.append((tag, self.at))
        self.hidden += tag in NOT_TEXT
        self.links += tag == "a"
        if tag in BLOCK_SET:
            known = dict(attrs)
            text = " ".join(known.get(k) or "" for k in ("class", "id", "role")).lower()
            names = [NAME_AT[w] for w in LETTERS.findall(text) if w in NAME_AT] if text else []
            self.elements.append(Element(tag, self.at, self.elements[self.at].depth + 1, names, known.get("data-main")))
            self.at = len(self.elements) - 1

    def _in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def _end(self, tag: str) -> None:
        while self.open:
            name, self.at = self.open.pop()
            self.hidden -= name in NOT_TEXT
            self.links -= name == "a"
            if name == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        self.block += tag in BLOCK_SET
        if any(t == tag for t, _ in self.open):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self._end("head")
        if not self.hidden:
            self.pieces.append((self.block, self.at, data))
            own, n = self.elements[self.at], len(data.strip())
            own.chars += n
            own.link_chars += n if self.links else 0
            own.stops += data.count(".") + data.count(",")

    def features(self) -> np.ndarray:
        """One row per element."""
        rows, n = self.elements, len(self.elements)
        numbers = np.array([(e.parent, e.depth, e.chars, e.link_chars, e.stops, e.elements) for e in rows], dtype=float)
        parent = numbers[:, 0].astype(int)
        parent[0] = 0
        chars = numbers[:, 2]
        siblings = np.bincount(parent, minlength=n)[parent]
        order = np.zeros(n)
        seen = np.zeros(n, dtype=int)
        for i, p in enumerate(parent):
            order[i] = seen[p]
            seen[p] += 1
        out = np.zeros((n, FIXED + len(BLOCKS) + len(NAMES)), dtype=np.float32)
        out[:, 0] = numbers[:, 1]
        out[:, 1] = np.log1p(chars)
        out[:, 2] = numbers[:, 3] / np.maximum(chars, 1)
        out[:, 3] = numbers[:, 4] / np.maximum(chars, 1)
        out[:, 4] = numbers[:, 5] / np.maximum(chars, 1)
        out[:, 5] = chars / np.maximum(chars[parent], 1)
        out[:, 6] = chars / max(chars[0], 1)
        out[:, 7] = order / np.maximum(siblings, 1)
        out[:, 8] = np.log1p(siblings)
        out[:, 9] = chars * siblings / np.maximum(chars[parent], 1)
        for i, e in enumerate(rows):
            said = [SAYS_TAG.get(e.tag, 0), *(SAYS_NAME[k] for k in e.names)]
            out[i, 10] = min(said) or max(said) or out[parent[i], 10]  # of the nearest element that says something
            out[i, 11:FIXED] = out[parent[i], 11:FIXED] + [1 in said, -1 in said]
            out[i, FIXED + TAG_AT[e.tag]] = 1
            for k in e.names:
                out[i, FIXED + len(BLOCKS) + k] = 1
        return out

    def kept(self, log_odds: np.ndarray) -> list[bool]:
        """The most probable choice in which every kept element has kept ancestors."""
        n = len(self.elements)
        # In sums of log probabilities only the odds matter: dropping an element counts as zero.
        gain = log_odds.tolist()
        for i in range(n - 1, 0, -1):
            if gain[i] > 0:
                gain[self.elements[i].parent] += gain[i]
        keep = [True] * n  # the page itself
        for i in range(1, n):
            keep[i] = keep[self.elements[i].parent] and gain[i] > 0
        return keep

    def text(self, keep: list[bool]) -> str:
        """Kept text: one line per block, with single blanks."""
        lines: dict[int, list[str]] = {}
        for block, element, data in self.pieces:
            if keep[element]:
                lines.setdefault(block, []).append(data)
        return "\n".join(line for parts in lines.values() if (line := " ".join("".join(parts).split())))


@lru_cache(maxsize=1)
def learned_trees(pages: int = 300) -> BoostedTrees:
    """Trees fitted to made-up pages; the same in every run."""
    rng, rows, labels = Random(7), [], []
    for _ in range(pages):
        tree = PageTree(page(rng))
        main = [False] * len(tree.elements)
        for i, e in enumerate(tree.elements):
            main[i] = e.main == "1" if e.main else i > 0 and main[e.parent]
        for i in range(len(main) - 1, 0, -1):
            main[tree.elements[i].parent] |= main[i]
        rows.append(tree.features())
        labels += main
    return fit_trees(np.concatenate(rows), np.array(labels, dtype=float))


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """Main text of each page; empty for a null or empty page."""
    parsed = [PageTree(html or "") for html in pages]
    rows = [tree.features() for tree in parsed]
    odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [tree.text(tree.kept(own)) for tree, own in zip(parsed, odds)]


def main_text(html_column):
    """Column of the main texts of whole pages."""
    from pyspark.sql import SparkSession

    sent = SparkSession.active().sparkContext.broadcast(learned_trees())

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(pages), PAGES_AT_ONCE):
            out += main_texts(pages[i:i + PAGES_AT_ONCE].to_pylist(), sent.value)
        return pa.array(out, pa.string())

    return run.asNondeterministic()(html_column)
