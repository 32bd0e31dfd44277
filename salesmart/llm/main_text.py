"""Main text of web pages with a tree-structured graphical model.

Every element and every run of text is a node that is part of the page's frame,
of its main text, or of something else (menus, notices, adverts, comments). A node
has a potential for each state from its class and id names, or, where these say
nothing, from how much text it holds and how much of that is links; a potential for
each pair of states, by its tag, joins it to its parent.
Sum-product messages go from the leaves up and from the root down, and give the
exact probability of each state for each node. The potentials are counted on
labelled pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import blocks
from salesmart.llm.page_examples import labelled_pages

STATES = ("frame", "text", "other")
FRAME, TEXT = 0, 1

#: A page begins as frame. Counts that each pair of states starts with: a node is
#: like its parent, and text that stands in the frame is rather main text.
ROOT = np.log([1, 1e-9, 1e-9])
UNSEEN = np.array([[0.2, 0.5, 0.1], [0.001, 0.5, 0.01], [0.001, 0.001, 0.5]])

#: Elements whose content is not text of the page, those that hold nothing, and
#: those that do not end a block of text.
RAW = "script|style|title|textarea"
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "svg math object iframe noscript template".split())

#: Drawings and formulas: no element in them ends a block, and one closed by its own
#: tag (<svg/>) is empty. An element of the second kind ends those left open.
DRAWN = frozenset(("svg", "math"))
LEAVES_DRAWING = frozenset(
    "article aside blockquote body dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header li main "
    "nav ol p pre section table td th tr ul".split())
CLOSED_BY_THEMSELVES = DRAWN | set(RAW.split("|"))

#: An element that begins ends an open one of these, unless a container of the
#: third kind lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}),
}
#: Containers in which a new paragraph doesn't end one that is open outside.
HOLDS_PARAGRAPHS = frozenset("td th table button object body".split())

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?/][^>]*+>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
STATE = re.compile(r'state="(\w+)"')


@dataclass
class Nodes:
    """The nodes of some pages, parents before their children."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    keys: list[tuple[str, str]] = field(default_factory=list)  # tag and attributes
    texts: list[tuple[int, int, str]] = field(default_factory=list)  # node, block and text
    states: list[str | None] = field(default_factory=list)

    def _add(self, parent: int, key: tuple[str, str]) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.keys.append(key)
        return len(self.parents) - 1

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Characters of text below each node, and those of them in links."""
        everything = np.zeros(len(self.parents), np.int64)
        for node, _, run in self.texts:
            if node >= 0:
                everything[node] = len(run)
        linked = np.array([key[0] == "a" for key in self.keys])
        links = np.zeros_like(everything)
        for node in range(len(self.parents) - 1, -1, -1):
            if linked[node]:
                links[node] = everything[node]
            if self.parents[node] >= 0:
                everything[self.parents[node]] += everything[node]
                links[self.parents[node]] += links[node]
        return everything, links

    def read(self, page: str) -> int:
        """Add a page and return the number of its first node."""
        root = self._add(-1, ("#page", ""))
        open_nodes, block, last, drawn = [("#page", root)], 0, 0, False

        def text(end: int) -> None:
            run = page[last:end]
            if run and not run.isspace():
                node = self._add(open_nodes[-1][1], ("#text", ""))
                self.texts.append((node, block, run))
            elif run:
                self.texts.append((-1, block, " "))

        def close(tags: set[str], bounds: frozenset[str] | set[str]) -> None:
            for k in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[k][0] in tags:
                    del open_nodes[k:]
                    return
                if open_nodes[k][0] in bounds:
                    return

        for mark in MARKUP.finditer(page):
            text(mark.start())
            last = mark.end()
            if not mark[3]:
                continue
            tag = mark[3].lower()
            if drawn:
                first = next((k for k, (t, _) in enumerate(open_nodes) if t in DRAWN), None)
                if first is not None and tag in LEAVES_DRAWING:
                    del open_nodes[first:]
                    first = None
                drawn = first is not None
            inline = drawn or tag in INLINE
            if not inline:
                block += 1
            elif tag == "br":
                self.texts.append((-1, block, " "))
            if mark[2]:
                close({tag}, frozenset())
                continue
            if tag in EMPTY or mark[4].endswith("/") and (drawn or tag in CLOSED_BY_THEMSELVES):
                continue
            if tag in CLOSES:
                close(*CLOSES[tag])
            elif not inline:
                close({"p"}, HOLDS_PARAGRAPHS)
            open_nodes.append((tag, self._add(open_nodes[-1][1], (tag, mark[4]))))
            drawn = drawn or tag in DRAWN
        text(len(page))
        return root


def names_of(key: tuple[str, str]) -> list[str]:
    """The words of an element's class, id and role."""
    names = " ".join("".join(found) for found in NAMES.findall(key[1])).lower()
    return sorted(set(re.findall("[a-z]+", names)))


def shape(tag: str, size: int, links: int) -> str:
    """What the text of an element without telling names looks like."""
    return f"<{tag}> {size.bit_length() // 2} {4 * links // max(1, size)}"


@dataclass
class PageModel:
    """Log potentials: of each feature by state, and for each tag of each pair of a
    parent's and a child's state. Those of ``""`` are for tags not seen."""

    features: dict[str, np.ndarray]
    pairs: dict[str, np.ndarray]

    def marginals(self, nodes: Nodes) -> np.ndarray:
        """Probability of each state for each node."""
        known: dict[tuple[str, str], int] = {}
        rows = np.array([known.setdefault(k, len(known)) for k in nodes.keys])
        own = np.array([sum((self.features[f] for f in names_of(k) if f in self.features), np.zeros(3))
                        for k in known])[rows]
        silent = np.flatnonzero(~own.any(1))
        for node, size, links in zip(silent.tolist(), *(n[silent].tolist() for n in nodes.sizes())):
            own[node] = self.features.get(shape(nodes.keys[node][0], size, links), 0)
        pairs = np.array([self.pairs.get(tag, self.pairs[""]) for tag, _ in known])[rows]
        parents, depths = np.array(nodes.parents), np.array(nodes.depths)
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])
        up = np.zeros_like(own)  # each node's message to its parent
        for level in reversed(levels[1:]):
            up[level] = np.logaddexp.reduce(pairs[level] + own[level][:, None, :], axis=2)
            np.add.at(own, parents[level], up[level])
        own[levels[0]] += ROOT
        for level in levels[1:]:
            above = own[parents[level]] - up[level]
            own[level] += np.logaddexp.reduce(above[:, :, None] + pairs[level], axis=1)
            own[level] -= own[level].max(1, keepdims=True)
        chances = np.exp(own - own.max(1, keepdims=True))
        return chances / chances.sum(1, keepdims=True)


def fit(pages: list[str] | None = None) -> PageModel:
    """Count the potentials on ``pages``, in which ``state`` attributes name the
    state of an element and all below it (default: the library's examples)."""
    nodes = Nodes()
    for page in pages or labelled_pages():
        nodes.read(page)
    states: list[int] = []
    seen: dict[str, np.ndarray] = {}
    pairs: dict[str, np.ndarray] = {}
    total = np.zeros(3)
    for parent, key, size, links in zip(nodes.parents, nodes.keys, *(n.tolist() for n in nodes.sizes())):
        named = STATE.search(key[1])
        state = STATES.index(named[1]) if named else states[parent] if parent >= 0 else FRAME
        states.append(state)
        total[state] += 1
        if parent >= 0:
            for tag in (key[0], ""):
                pairs.setdefault(tag, UNSEEN.copy())[states[parent], state] += 1
        for feature in names_of(key) or ([] if key[0][0] == "#" else [shape(key[0], size, links)]):
            seen.setdefault(feature, np.full(3, 0.5))[state] += 1
    return PageModel({f: np.log(n / (total + 1)) for f, n in seen.items()},
                     {tag: np.log(n / n.sum(1, keepdims=True)) for tag, n in pairs.items()})


def texts_of(pages: list[str], model: PageModel) -> list[str]:
    """The main text of each page: its blocks in order, joined by line breaks."""
    nodes, ends = Nodes(), []
    for page in pages:
        nodes.read(page)
        ends.append(len(nodes.texts))
    kept = np.append(model.marginals(nodes)[:, TEXT] >= 0.5, True) if pages else []
    out, first = [], 0
    for end in ends:
        found: dict[int, list[str]] = {}
        for node, block, text in nodes.texts[first:end]:
            if kept[node]:
                found.setdefault(block, []).append(text)
        first = end
        lines = (" ".join(html.unescape("".join(parts)).split()) for parts in found.values())
        out.append("\n".join(line for line in lines if line))
    return out


def main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url, html; others are not read):
    page_id, url and text.

    Character references are decoded, and white space inside a block, line breaks
    included, is one space. A null or empty page, or one without main text, has
    an empty text. Markup may be broken off or left open.
    """
    model = model or fit()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "html"):
            texts = texts_of([page or "" for page in part.column(2).to_pylist()], model)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")
