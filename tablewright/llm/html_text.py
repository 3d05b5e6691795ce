"""Main text of web pages by gradient-boosted trees over DOM nodes.

Every element is described by its place, its text and link density, its siblings and the words
in its tag and attributes. Boosted trees estimate how likely it belongs to the article (or
holds it). Decoding then picks the most likely page as a whole in which nothing below a
discarded element is kept, so an element and its ancestors never contradict each other.

The trees learn from the pages themselves: where a page marks its article and its surroundings
by standard elements or telling names, those give the labels, and on such pages they decide. Each
example is also shown with its names hidden, and as another kind of element, so the trees learn what
such elements look like on pages that name nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_batches, stored, utf8
from tablewright.session import work_dir

#: About how many pages the trees are fitted on.
SAMPLE_PAGES = 200
SCORED_TOGETHER = 64
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Never shown as text, whatever surrounds them.
SILENT = frozenset("head script style noscript template form button select textarea iframe svg object canvas".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
SURROUNDINGS = frozenset("nav footer aside menu dialog".split())
ARTICLE = frozenset("article main".split())
#: Words in class, id and role that tell surroundings and articles.
AROUND_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                         "disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related "
                         "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
#: Those that mark an article by themselves, and those that stand for headlines inside one.
TELLING_WORDS = frozenset("article articlebody entry post story".split())
HEADLINE_WORDS = frozenset("header masthead".split())
#: Log odds of elements whose names tell what they are: no estimate outweighs them.
CERTAIN = 1e6
#: A start tag that closes an open element of the same kind, and what stops the search for it.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
          "th": ({"td", "th"}, {"table", "tr"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "option": ({"option"}, {"select"})}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                           "hr main menu nav ol p pre section table ul".split())
HIDDEN_FEATURES = 6
#: Columns that say 'paragraph or heading' and 'list'.
KIND_FEATURES = [-3, -2]


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    children: int = 0
    place: int = 0
    text: int = 0
    linked: int = 0
    stops: int = 0
    paragraphs: int = 0
    size: int = 1
    pieces: list[tuple[int, str]] = field(default_factory=list)


class PageParser(HTMLParser):
    """Elements in page order, each with its own pieces of text; open ends are closed as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes, self.open, self.count = [Node("page", -1, 0)], [0], 0

    def _close(self, tags: set[str] | frozenset[str], stops: set[str] | frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[i]].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag in stops:
                return

    def parse_html_declaration(self, i: int) -> int:
        try:
            return super().parse_html_declaration(i)
        except AssertionError:  # a malformed "<![...": browsers read it as a comment
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, ENDS_PARAGRAPH - {"p"})
        elif tag in CLOSES:
            self._close(*CLOSES[tag])
        words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        parent = self.nodes[self.open[-1]]
        parent.children += 1
        self.nodes.append(Node(tag, self.open[-1], len(self.open), frozenset(re.findall(r"[a-z]+", words)),
                               place=parent.children))
        if tag in VOID:
            self.handle_data(" ")
        else:
            self.open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"td", "th"} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        self.nodes[self.open[-1]].pieces.append((self.count, data))
        self.count += 1


def parse_page(html: str) -> list[Node]:
    """Nodes of a page with the text sizes of their whole subtrees."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    nodes = parser.nodes
    for node in reversed(nodes):
        if node.tag not in SILENT:
            own = "".join(p for _, p in node.pieces)
            node.text += len(own.strip())
            node.stops += sum(map(own.count, ".,;?!"))
        node.linked = node.text if node.tag == "a" else node.linked
        if node.parent >= 0:
            above = nodes[node.parent]
            above.text, above.linked, above.stops = above.text + node.text, above.linked + node.linked, above.stops + node.stops
            above.size += node.size
            above.paragraphs += node.paragraphs + (node.tag == "p")
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node; the first ``HIDDEN_FEATURES`` columns come from names."""
    whole, rows = max(1, nodes[0].text), []
    for node in nodes:
        above = nodes[max(0, node.parent)]
        rows.append((
            node.tag in SURROUNDINGS, node.tag in ARTICLE, node.tag == "header", bool(node.names & AROUND_WORDS),
            bool(node.names & ARTICLE_WORDS), len(node.names),
            node.depth, node.place, node.place / max(1, above.children), above.children, node.children, node.size,
            node.text, node.text / whole, node.text / node.size, node.linked / max(1, node.text),
            node.stops / max(1, node.text), node.paragraphs, node.text / max(1, above.text),
            node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"), node.tag in ("ul", "ol", "li"), node.tag in INLINE))
    return np.array(rows, float)


def named_labels(nodes: list[Node]) -> list[int | None]:
    """1 for elements in or around a marked article, 0 for marked surroundings, None where nothing tells.

    Standard elements mark articles; on pages without them, names such as 'post' do. Names say nothing about an element
    that holds the article, and 'header' nothing inside one, where it marks the headline.
    """
    marks = lambda node: node.tag in ARTICLE
    if not any(map(marks, nodes)):
        marks = lambda node: bool(node.names & TELLING_WORDS) and not node.names & AROUND_WORDS and node.tag not in INLINE
    holds = [False] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i] or marks(nodes[i])
    labels: list[int | None] = []
    inside: list[bool] = []
    for i, node in enumerate(nodes):
        within = node.parent >= 0 and inside[node.parent]
        names = node.names - HEADLINE_WORDS if within or marks(node) else node.names
        out = node.tag in SILENT | SURROUNDINGS or bool(names & AROUND_WORDS) and not holds[i] or (
            node.tag == "header" and not within and not holds[i])
        if node.parent >= 0 and (out or labels[node.parent] == 0):
            labels.append(0)
            inside.append(False)
            continue
        inside.append(within or marks(node))
        labels.append(1 if inside[-1] else None)
    for i in range(len(nodes) - 1, 0, -1):
        if labels[i] == 1 and labels[nodes[i].parent] is None:
            labels[nodes[i].parent] = 1
    return labels


@dataclass(frozen=True)
class BoostedTrees:
    """Flat arrays of all trees: feature (-1 for a leaf), threshold, children, leaf value times tree weight."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.feature[at] >= 0).any():
                here = at[inner]
                goes_left = rows[inner, self.feature[here]] <= self.threshold[here]
                at[inner] = np.where(goes_left, self.left[here], self.right[here])
            total += self.value[at]
        return 2 * total


def fit_trees(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", sample: int = SAMPLE_PAGES) -> BoostedTrees:
    """Fit on about ``sample`` pages, chosen by a hash of the id.

    Without any page that marks an article, one made-up page stands in.
    """
    share = sample / max(sample, pages.count())
    draw = F.xxhash64(F.lit("sample"), F.col(id_col)) / float(1 << 64) + 0.5

    def run(batch: pa.RecordBatch) -> dict:
        features, labels = [], []
        for html in batch["html"]:
            nodes = parse_page(html.as_py().decode("utf-8", "replace"))
            named = named_labels(nodes)
            rows = node_features(nodes)
            unnamed = rows.copy()
            unnamed[:, :HIDDEN_FEATURES] = 0
            swapped = unnamed.copy()   # surroundings made of paragraphs, articles of lists and plain elements
            swapped[:, KIND_FEATURES] = unnamed[:, KIND_FEATURES[::-1]]
            for i, label in enumerate(named):
                if label is not None and nodes[i].tag not in SILENT and any(x == 1 for x in named):
                    features += [rows[i].tolist(), unnamed[i].tolist(), swapped[i].tolist()]
                    labels += [float(label)] * 3
        return {"features": features, "label": labels}

    page = "<body><nav><a>Home</a><a>News</a></nav><main><h1>Title</h1><p>One sentence, and another.</p></main></body>"
    chosen = pages.where(draw <= share).select(utf8(html_col).alias("html")).union(
        pages.sparkSession.range(1).select(F.lit(page).cast("binary").alias("html")))
    examples = stored(map_batches(chosen, run, "features array<double>, label double").repartition(1), "nodes")
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.4, seed=7).fit(
        examples.select(array_to_vector("features").alias("features"), "label"))
    path = work_dir(pages.sparkSession, "trees")
    model.save(path)
    return _load_trees(pages, path, model.treeWeights)


def _load_trees(pages: DataFrame, path: str, weights: list[float]) -> BoostedTrees:
    """The saved model's nodes as flat arrays."""
    rows = pages.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    index = {(r["treeID"], r["id"]): i for i, r in enumerate(rows)}
    inner = [r["leftChild"] >= 0 for r in rows]
    return BoostedTrees(
        np.array([index[t, 0] for t in range(len(weights))]),
        np.array([r["split"]["featureIndex"] if deep else -1 for r, deep in zip(rows, inner)]),
        np.array([r["split"]["leftCategoriesOrThreshold"][0] if deep else 0.0 for r, deep in zip(rows, inner)]),
        np.array([index[r["treeID"], r["leftChild"]] if deep else 0 for r, deep in zip(rows, inner)]),
        np.array([index[r["treeID"], r["rightChild"]] if deep else 0 for r, deep in zip(rows, inner)]),
        np.array([r["prediction"] * weights[r["treeID"]] for r in rows]))


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The most likely choice of nodes in which a kept node's parent is kept too."""
    gain = log_odds.copy()
    for i in range(len(nodes) - 1, -1, -1):
        if nodes[i].tag in SILENT:
            gain[i] = -np.inf
        elif nodes[i].tag in INLINE:
            gain[i] = max(gain[i], 0.0) if not nodes[i].names & AROUND_WORDS else gain[i]
        if nodes[i].parent >= 0 and gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    kept: list[bool] = []
    for i, node in enumerate(nodes):
        kept.append(node.parent < 0 or kept[node.parent] and gain[i] >= 0)
    return kept


def main_text(html: str, trees: BoostedTrees) -> str:
    """Main text of one page, one line per block."""
    nodes = parse_page(html)
    return kept_text(nodes, trees.log_odds(node_features(nodes)))


def kept_text(nodes: list[Node], log_odds: np.ndarray) -> str:
    """Text of the elements that decoding keeps, one line per block. Names decide where they tell, else the estimates."""
    told = np.array([np.nan if label is None else (2 * label - 1) * CERTAIN for label in named_labels(nodes)])
    kept = decode(nodes, np.where(np.isnan(told), log_odds, told))
    block, pieces = [], []
    for i, node in enumerate(nodes):
        block.append(block[node.parent] if node.tag in INLINE and node.parent >= 0 else i)
        if kept[i]:
            pieces += [(order, block[i], text) for order, text in node.pieces]
    lines, last = [], None
    for _, owner, text in sorted(pieces):
        if owner != last:
            lines.append([])
            last = owner
        lines[-1].append(text)
    return "\n".join(line for parts in lines if (line := " ".join("".join(parts).split())))


def extract_text(pages: DataFrame, trees: BoostedTrees | None = None, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text and n_chars.

    ``text`` holds the article's blocks in page order, one per line, with character references
    decoded and white space inside a block reduced to single spaces. NULL, empty and textless pages
    give an empty text. Repeated rows are treated alike; further columns are ignored. Without
    ``trees`` they are fitted on a sample of ``pages``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees or fit_trees(pages, html_col, id_col))

    def run(batch: pa.RecordBatch) -> dict:
        texts = []
        for start in range(0, batch.num_rows, SCORED_TOGETHER):
            pages = [parse_page(h.as_py().decode("utf-8", "replace")) for h in batch["html"][start:start + SCORED_TOGETHER]]
            scores = shared.value.log_odds(np.concatenate([node_features(nodes) for nodes in pages]))
            ends = np.cumsum([len(nodes) for nodes in pages])
            texts += map(kept_text, pages, np.split(scores, ends[:-1]))
        return {"id": batch["id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))}

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), utf8(html_col).alias("html"))
    found = map_batches(rows, run, "id long, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
