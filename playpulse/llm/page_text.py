"""Main text of web pages by boosted trees over DOM nodes.

Every element is described by its subtree's text, links and density, the tokens
of its tag and attributes, its depth and its siblings.  Boosted trees give the
chance that it holds main text.  The best consistent choice for the whole page
then keeps a node only inside kept nodes, so a menu cannot contain an article's
paragraph, nor a dropped box a kept one.

The trees learn from pages that mark their article, and from example layouts.
Half of the rows hide the tokens, so that pages without telling names work too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.trees import Trees, read_trees
from playpulse.sources.workspace import shared_dir

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Parts of a formula, which belongs to the sentence around it.
_FORMULA = frozenset(
    "annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
INLINE = _FORMULA | frozenset(
    "a abbr acronym audio b bdi bdo big br button canvas cite code data del dfn em embed font i iframe img input ins kbd label map mark math meter noscript object "
    "output picture progress q rp rt ruby s samp script select slot small source span strike strong style sub sup svg template textarea time track tt u "
    "var video wbr".split()
)
#: Elements whose contents are never shown as text.
HIDDEN = frozenset("annotation annotation-xml button canvas datalist head iframe noscript object option script select style svg template textarea title".split())
#: Elements that cannot stand in a paragraph and therefore end it.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li "
    "listing main menu nav ol p plaintext pre search section summary table ul xmp".split()
)
#: An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What can stand in a head; anything else ends it, as a page may leave out its closing tag.
_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_SCOPES = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())
MAIN_TOKENS = frozenset("article articlebody body-text content entry main post story".split())
OTHER_TOKENS = frozenset(
    "ad ads adbox advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer form gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related reply replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
_TOKEN = re.compile(r"[a-z]+")
FEATURES = 14
#: The first features are the tokens', which half of the training rows hide.
_TOKEN_FEATURES = 4


@dataclass
class Node:
    """An element, with its text runs and children in page order."""

    tag: str
    tokens: frozenset[str]
    parent: Node | None
    parts: list[Node | str] = field(default_factory=list)
    size: int = 0
    linked: int = 0
    marks: int = 0
    tags: int = 1

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class _Builder(HTMLParser):
    """Builds the tree with the closing rules that browsers apply to common errors."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", frozenset(), None)

    def _close(self, tags: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        node = self.open
        while node.parent and node.tag not in tags and node.tag not in stop:
            node = node.parent
        if node.parent and node.tag in tags:
            self.open = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open.tag == "head" and tag not in _HEAD:
            self.open = self.open.parent
        if tag in ("html", "body") and self.open is self.root:
            return
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, _SCOPES)
        if tag in ENDS:
            self._close(ENDS[tag], _SCOPES)
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "aria-label"))
        tokens = frozenset(_TOKEN.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", named).lower())) | {tag}
        node = Node(tag, tokens | ({"articlebody"} if "articleBody" in named else set()), self.open, tags=int(tag not in _FORMULA))
        self.open.parts.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _FORMULA:
            self.open = self.open.parent

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, frozenset() if tag in _SCOPES else _SCOPES)

    def handle_data(self, data: str) -> None:
        if self.open.tag == "head" and data.strip():
            self.open = self.open.parent
        self.open.parts.append(data)


def parse(html: str | None) -> list[Node]:
    """All elements of a page that can show text, parents first."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    nodes, waiting = [], [builder.root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        node.parts = [p for p in node.parts if isinstance(p, str) or p.tag not in HIDDEN]
        waiting += reversed(node.children())
    for node in reversed(nodes):
        text = "".join(p for p in node.parts if isinstance(p, str))
        node.size += len(text) - text.count(" ")
        node.marks += sum(map(text.count, ".,;!?"))
        if node.tag == "a":
            node.linked = node.size
        if node.parent:
            node.parent.size += node.size
            node.parent.linked += node.linked
            node.parent.marks += node.marks
            node.parent.tags += node.tags
    return nodes


def describe(nodes: list[Node]) -> np.ndarray:
    """Features of every node, in the order of ``nodes``."""
    rows: dict[int, list[float]] = {}
    page = max(1, nodes[0].size)
    siblings = Counter(id(n.parent) for n in nodes)
    alike = Counter((id(n.parent), n.tag) for n in nodes)
    for node in nodes:
        up = node.parent
        above = rows[id(up)] if up else [0.0] * FEATURES
        main, other = len(node.tokens & MAIN_TOKENS), len(node.tokens & OTHER_TOKENS)
        rows[id(node)] = [
            float(main > 0),
            float(other > 0),
            max(above[2], float(main > 0)),
            max(above[3], float(other > 0)),
            math.log1p(node.size),
            node.linked / max(1, node.size),
            node.size / max(1, node.tags),
            node.marks / max(1, node.size),
            node.size / page,
            above[9] + 1,
            float(node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre")),
            node.size / max(1, up.size if up else node.size),
            alike[id(up), node.tag] / siblings[id(up)],
            (up.linked / max(1, up.size)) if up else 0.0,
        ]
    return np.array([rows[id(n)] for n in nodes])


def choose(nodes: list[Node], chances: np.ndarray) -> set[int]:
    """Ids of the kept nodes: the likeliest choice in which every kept node's parent is kept."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    keep = dict(zip(map(id, nodes), np.log(chances).tolist(), strict=True))
    drop = dict(zip(map(id, nodes), np.log(1 - chances).tolist(), strict=True))
    for node in reversed(nodes):
        if node.parent:
            keep[id(node.parent)] += max(keep[id(node)], drop[id(node)])
            drop[id(node.parent)] += drop[id(node)]
    kept: set[int] = set()
    for node in nodes:
        if (node.parent is None or id(node.parent) in kept) and keep[id(node)] > drop[id(node)]:
            kept.add(id(node))
    return kept


def blocks(nodes: list[Node], kept: set[int]) -> list[str]:
    """Texts of the kept blocks in page order; inline elements belong to the block around them."""
    found: list[list[str]] = [[]]
    waiting: list[Node | str | None] = [nodes[0]]
    while waiting:
        part = waiting.pop()
        if part is None:
            found.append([])
        elif isinstance(part, str):
            found[-1].append(part)
        elif part.tag in ("br", "wbr"):
            found[-1].append(" " if part.tag == "br" else "")
        elif id(part) in kept:
            edge = [] if part.tag in INLINE else [None]
            waiting += [*edge, *reversed(part.parts), *edge]
        elif part.tag not in INLINE:
            found.append([])
    texts = (" ".join("".join(block).split()) for block in found)
    return [t for t in texts if t]


def main_text(html: str | None, trees: Trees) -> str:
    """Main text of a whole page; empty if there is none."""
    nodes = parse(html)
    # Inline elements follow the block around them.
    inline = np.array([n.tag in INLINE for n in nodes])
    chances = 1 / (1 + np.exp(-2 * trees.scores(describe(nodes))))
    kept = choose(nodes, np.where(inline, 0.501, chances))
    return "\n\n".join(blocks(nodes, kept))


def labelled_rows(html: str | None) -> list[tuple[list[float], float]]:
    """Features and labels of a page that marks its article; nothing for other pages."""
    nodes = parse(html)
    state: dict[int, int] = {}
    for node in nodes:
        inside = state[id(node.parent)] if node.parent else 0
        if node.tokens & {"article", "main", "articlebody"} and inside == 0:
            inside = 1
        if node.tokens & OTHER_TOKENS:
            inside = -1
        state[id(node)] = inside
    if 1 not in state.values():
        return []
    holds = {i for i, s in state.items() if s == 1}
    for node in reversed(nodes):
        if id(node) in holds and node.parent:
            holds.add(id(node.parent))
    shown, hidden = describe(nodes), describe(nodes)
    hidden[:, :_TOKEN_FEATURES] = 0
    own = [i for i, n in enumerate(nodes) if n.tag not in INLINE and n.size]
    return [(rows[i].tolist(), float(id(nodes[i]) in holds)) for rows in (shown, hidden) for i in own]


def example_pages(count: int = 200) -> list[str]:
    """Made-up pages in common layouts, with the article marked, to train on besides the pages given."""
    rng = np.random.default_rng(17)

    def words(least: int, most: int) -> str:
        sizes = rng.integers(2, 10, rng.integers(least, most))
        return " ".join("x" * n + ("." if rng.random() < 0.1 else "," if rng.random() < 0.05 else "") for n in sizes)

    def links(tag: str) -> str:
        return f"<{tag}><ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(rng.integers(3, 9))) + f"</ul></{tag}>"

    def box(name: str, least: int, most: int) -> str:
        return f'<div class="{name}"><p>{words(least, most)}</p></div>'

    pages = []
    for _ in range(count):
        story = [f"<{t}>{words(3, 10)}</{t}>" if t == "h2" else f"<p>{words(1, 120)}</p>" for t in rng.choice(["p", "p", "p", "h2"], rng.integers(1, 15))]
        extra = [links("aside"), box("comments", 5, 60), box("advert", 3, 20), f"<form><p>{words(2, 12)}</p></form>", box("share", 1, 6)]
        inner = "".join(story) + "".join(e for e in extra if rng.random() < 0.2)
        if rng.random() < 0.15:  # a page without any main text
            pages.append(f"<body><article></article>{rng.choice([*extra, links('nav')])}</body>")
            continue
        outer = "".join(e for e in extra if rng.random() < 0.5)
        top = (links("nav") if rng.random() < 0.8 else "") + (f"<header><p>{words(1, 10)}</p></header>" if rng.random() < 0.5 else "")
        notice = box("cookie notice", 8, 40) if rng.random() < 0.4 else ""
        pages.append(f"<body>{notice}{top}<article><h1>{words(2, 12)}</h1>{inner}</article>{outer}<footer>{words(3, 20)}</footer></body>")
    return pages


def train_extractor(pages: DataFrame, key: str = "page_id", html: str = "html", sample: int = 500, rounds: int = 15) -> Trees:
    """Fit the trees to about ``sample`` pages, chosen by a hash of the key, and to the example layouts."""
    total = pages.count()
    chosen = pages.where(F.expr(f"pmod(xxhash64({key}), 1000000) * {total} < {sample} * 1000000D")).select(F.col(html).alias("html"))
    examples = pages.sparkSession.createDataFrame([(p,) for p in example_pages()], "html string")

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([r for page in frame["html"] for r in labelled_rows(page)], columns=["values", "label"])

    labelled = chosen.union(examples).mapInPandas(rows, "values array<double>, label double")
    shared_dir(pages.sparkSession)
    # All tasks read pages; the few rows that come of it are fitted in a few.
    rows_in_memory = labelled.checkpoint().select(array_to_vector("values").alias("features"), "label").coalesce(4)
    return read_trees(GBTClassifier(maxIter=rounds, maxDepth=4, stepSize=0.3, seed=3).fit(rows_in_memory))


def extract(html: Column, trees: Trees) -> Column:
    """Main text of each whole page; empty for null pages and pages without any."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, trees) for page in pages], dtype=object)

    return texts(html)
