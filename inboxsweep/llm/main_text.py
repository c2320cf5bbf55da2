"""The main text of web pages, by a tree-structured graphical model.

A page is a tree of block elements, each main text or not.  The potential between an element and
its parent depends on its tag and on the words of its class, id and role; a second one on its own
text.  Sum-product messages, passed once up and once down the tree, give each element's exact
probability of being main text.  All potentials are learned from labelled pages.

A block's white space is turned into single spaces; blocks are joined by an empty line.  Scripts,
styles, comments in the markup, form controls and the head are never text.  Null and empty pages,
and pages without main text, give an empty text.  Unclosed and stray tags are taken as browsers
take them where it matters: a block ends an open paragraph, a list item or cell the one before.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser
from math import exp

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.llm.labelled_pages import labelled_pages
from inboxsweep.sources.open_elements import OpenElements

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())

#: Elements that a start tag of the same group ends, and the ones beyond which it doesn't look.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: Steps of the training, how strongly it keeps weights small, and the odds that a whole page is main text.
STEPS, RIDGE, ROOT_ODDS = 12, 0.3, 0.5

#: Characters of text handed on together.
BLOCK = 1 << 24

_words = re.compile(r"[a-z]+|[A-Z][a-z]*").findall


class Tree(HTMLParser):
    """Block elements of a page with their features, and its texts with the element each is in."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.marks = [-1], [("page",)], [None]
        self.open = OpenElements()  # each with its nearest block element
        self.texts: list[tuple[int, str]] = []
        self.size, self.linked = [0], [0]
        self.hidden = self.links = 0
        self.part: list[str] = []
        unfinished = page.rfind("<")
        if page[unfinished + 1 : unfinished + 2].isalpha() and ">" not in page[unfinished:] and unfinished >= 0:
            page = page[:unfinished]  # a tag that the page breaks off in is dropped
        self.feed(page)
        self.close()
        self.end_text()

    def block(self) -> int:
        """The block element that text now belongs to."""
        return self.open.items[-1] if self.open.items else 0

    def end_text(self, block: int | None = None) -> None:
        text = " ".join("".join(self.part).split())
        if text:
            self.texts.append((self.block() if block is None else block, text))
        self.part = []

    def end(self, at: int) -> None:
        """Close the elements from place ``at`` of the open ones on."""
        block, closed = self.block(), [tag for tag, _ in self.open.close(at)]
        for tag in closed:
            self.hidden -= tag in NO_TEXT
            self.links -= tag == "a"
        if not BLOCKS.isdisjoint(closed):
            self.end_text(block)

    def last(self, tags, stop=frozenset()) -> int:
        """The place of the innermost open element of ``tags``, unless one of ``stop`` is open inside it."""
        return max(self.open.last(tag, stop) for tag in tags)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            ended = self.last({"p"}, {"td", "th", "li", "div", "article", "section", "table"}) or tag in SIBLINGS and self.last(*SIBLINGS[tag])
            if tag == "body" and self.hidden:
                ended = self.last({"head"})
            if ended:
                self.end(ended)
            self.end_text()
            values = dict(attrs)
            named = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
            self.parents.append(self.block())
            self.features.append((f"<{tag}>", *{w.lower() for w in _words(named)}))
            self.marks.append(values.get("data-main"))
            self.size.append(0)
            self.linked.append(0)
            if tag != "hr":
                self.open.push(tag, len(self.parents) - 1)
        elif tag == "br":
            self.part.append(" ")
        elif tag not in VOID:
            self.open.push(tag, self.block())
            self.hidden += tag in NO_TEXT
            self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("body", "html") and (at := self.last({tag}, frozenset() if tag in BLOCKS else BLOCKS)):
            self.end(at)

    def handle_data(self, data):
        if not self.hidden:
            self.part.append(data)
            block = self.block()
            self.size[block] += len(data)
            self.linked[block] += len(data) * (self.links > 0)

    def parse_marked_section(self, i, report=1):  # an unknown section is skipped to the next ">"
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def described(self) -> list[tuple[str, ...]]:
        """Tag and names of each element, and those of its parent."""
        return [(*own, *(f"in {f}" for f in self.features[p])) if p >= 0 else own for own, p in zip(self.features, self.parents, strict=True)]

    def seen(self) -> list[tuple[int, bool]]:
        """What each element's own text looks like: its size (0 none, 1 a few words, 2 more) and whether links have most of it."""
        return [((n > 0) + (n > 60), 2 * linked > n) for n, linked in zip(self.size, self.linked, strict=True)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """How likely an element is main text given its parent's label, and what text each label shows.

    The first is a logistic regression on tags and names for each label of the parent, the second a
    table of counts.
    """

    def __init__(self, pages: list[str]):
        trees, labels = [Tree(page) for page in pages], []
        self.shown: dict[tuple[int, bool], float] = {}
        counts = {(size, linked): [1.0, 1.0] for size in range(3) for linked in (False, True)}
        for tree in trees:
            own: list[int] = []
            for k, mark in enumerate(tree.marks):
                own.append(int(mark) if mark else own[tree.parents[k]] if k else 0)
                counts[tree.seen()[k]][own[-1]] += 1
            labels.append(own)
        totals = [sum(c[x] for c in counts.values()) for x in (0, 1)]
        self.shown = {look: (c[1] / totals[1]) / (c[0] / totals[0]) if look[0] else 1.0 for look, c in counts.items()}
        rows = [(f, own[k], own[tree.parents[k]]) for tree, own in zip(trees, labels, strict=True) for k, f in enumerate(tree.described()) if k]
        self.weights = [self._fit([(f, x) for f, x, parent in rows if parent == label]) for label in (0, 1)]

    @staticmethod
    def _fit(rows: list[tuple[tuple[str, ...], int]]) -> dict[str, float]:
        names = sorted({f for features, _ in rows for f in features})
        place = {f: k for k, f in enumerate(names)}
        known, weights = np.zeros((len(rows), len(names))), np.zeros(len(names))
        for row, (features, _) in zip(known, rows, strict=True):
            row[[place[f] for f in features]] = 1
        for _ in range(STEPS):  # Newton's method
            p = _sigmoid(known @ weights)
            curve = (known * (p * (1 - p))[:, None]).T @ known + RIDGE * np.eye(len(names))
            weights += np.linalg.solve(curve, known.T @ (np.array([x for _, x in rows]) - p) - RIDGE * weights)
        return dict(zip(names, weights.tolist(), strict=True))

    def marginals(self, tree: Tree) -> list[float]:
        """Each element's probability of being main text, by one pass up the tree and one down."""
        odds = [self.shown[look] for look in tree.seen()]  # of the text in and below each element
        odds[0] *= ROOT_ODDS
        given = [[exp(min(30.0, max(-30.0, sum(w.get(f, 0.0) for f in features)))) for w in self.weights] for features in tree.described()]
        given = [(o / (1 + o), m / (1 + m)) for o, m in given]
        up = [1.0] * len(odds)
        for k in range(len(odds) - 1, 0, -1):
            other, main = given[k]
            up[k] = (main * odds[k] + 1 - main) / (other * odds[k] + 1 - other)
            odds[tree.parents[k]] = min(1e200, max(1e-200, odds[tree.parents[k]] * up[k]))
        for k in range(1, len(odds)):
            other, main = given[k]
            rest = odds[tree.parents[k]] / up[k]  # the parent's odds without this element's own message
            odds[k] = min(1e200, max(1e-200, odds[k] * (other + main * rest) / (1 - other + (1 - main) * rest)))
        return [o / (1 + o) for o in odds]

    def text(self, page: str) -> str:
        tree = Tree(page)
        likely = self.marginals(tree)
        return "\n\n".join(text for block, text in tree.texts if likely[block] >= 0.5)


def main_texts(pages: DataFrame, labelled: list[str] | None = None, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the main text, in place of the markup; the model is trained on ``labelled`` pages."""
    model = Model(labelled or labelled_pages())
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = pages.select(*kept, F.lit("").alias(text_col)).schema

    def run(batches):
        for batch in batches:
            texts, held, first = [], 0, 0
            for page in batch.column(0):
                texts.append(model.text(page.as_py() or ""))
                held += len(texts[-1])
                if held >= BLOCK or first + len(texts) == len(batch):
                    others = batch.slice(first, len(texts)).columns[1:]
                    yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string())], schema.names)
                    texts, held, first = [], 0, first + len(texts)

    return pages.select(html_col, *kept).mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
