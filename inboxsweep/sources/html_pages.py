"""Saved people-search pages: HTML text -> one nested row per page.

This is the only Python stage of the profile jobs.  ``mapInArrow`` hands each
task Arrow batches of pages; every page is parsed with the standard library's
``html.parser`` in time that grows with its length, and only the facts the jobs need
leave Python, as nested columns:

* ``has_main``: the page has a ``<main>`` element (null when html is null);
* ``cards``: every result card inside the first ``<main>`` in document order,
  each with its profile links (href, text and the texts of the up to
  ``ANCESTOR_DEPTH`` nearest elements between the link and the card, nearest
  first) and the texts of its ``<p>`` elements;
* ``buttons``: every ``<button>`` of the page with its ``aria-label``, text
  and whether it is disabled.

All choices on top of these facts (which link is the person, exclusions,
URL and name cleaning, paging) are Spark expressions in
:mod:`inboxsweep.operators.profiles`.

Text of an element: its descendant text with entities decoded, each ``<br>``
a line break, ``<script>`` and ``<style>`` skipped, other white-space runs
collapsed to one space and each line trimmed.
"""

from __future__ import annotations

from html.parser import HTMLParser
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from inboxsweep.sources.open_elements import OpenElements
from inboxsweep.sources.text_slices import text_slices

# The attribute that marks a result card, and the path marker of a profile link.
CARD_ATTRIBUTE = ("data-view-name", "people-search-result")
PROFILE_LINK_MARKER = "/in/"
# How many of a link's nearest ancestors inside its card are reported (the exclusion rule looks at 8).
ANCESTOR_DEPTH = 8

LINK = T.StructType([
    T.StructField("link_no", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ancestor_texts", T.ArrayType(T.StringType())),
])
CARD = T.StructType([
    T.StructField("card_no", T.IntegerType()),
    T.StructField("links", T.ArrayType(LINK)),
    T.StructField("paragraphs", T.ArrayType(T.StringType())),
])
BUTTON = T.StructType([
    T.StructField("aria_label", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("disabled", T.BooleanType()),
])
PARSED_FIELDS = [
    T.StructField("has_main", T.BooleanType()),
    T.StructField("cards", T.ArrayType(CARD)),
    T.StructField("buttons", T.ArrayType(BUTTON)),
]

# Elements without content, and elements whose start closes an open <p>.
_VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
_CLOSES_P = frozenset((
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul"
).split())
_SCOPE_BOUNDARY = frozenset("applet button caption html marquee object table td template th".split())
_LIST_BOUNDARY = _SCOPE_BOUNDARY | {"ul", "ol"}
_SKIPPED = frozenset(("script", "style"))
_BREAK = "\uffff"  # stands for <br> inside raw text; a non-character, never in HTML text


# Python workers run this module's parsing code; ship it with the task so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

class _Element:
    """An element, with the range of the page's elements and of its pieces of text that lie inside it."""

    __slots__ = ("tag", "attrs", "parent", "first", "last", "text_from", "text_to")

    def __init__(self, tag: str, attrs: dict, parent: _Element | None, first: int, text_from: int):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.first = self.last = first
        self.text_from = self.text_to = text_from


class _Page(HTMLParser):
    """A page's elements in order; forgives unclosed ``<p>`` and ``<li>`` and stray end tags."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.pieces: list[str] = []
        self.open = OpenElements()
        self.feed(html)
        self.close()
        self._end(1)

    def _end(self, place: int) -> None:
        for _, element in self.open.close(place):
            element.last, element.text_to = len(self.elements), len(self.pieces)

    def _append(self, tag: str, attrs: list) -> _Element:
        parsed: dict = {}
        for k, v in attrs:
            parsed.setdefault(k, v)
        parent = self.open.items[-1] if self.open.items else None
        element = _Element(tag, parsed, parent, len(self.elements) + 1, len(self.pieces))
        self.elements.append(element)
        if tag == "br":
            self.pieces.append(_BREAK)
        return element

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P and (place := self.open.last("p", _SCOPE_BOUNDARY)):
            self._end(place)
        if tag == "li" and (place := self.open.last("li", _LIST_BOUNDARY)):
            self._end(place)
        element = self._append(tag, attrs)
        if tag not in _VOID:
            self.open.push(tag, element)

    def handle_startendtag(self, tag, attrs):
        self._append(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self._append("br", [])
        elif place := self.open.last(tag):
            self._end(place)

    def handle_data(self, data):
        if not (self.open.items and self.open.items[-1].tag in _SKIPPED):
            self.pieces.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip an unknown ``<![`` section up to the next ``>``, or to the page's end, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def inside(self, element: _Element) -> list[_Element]:
        """Elements inside ``element``, in order."""
        return self.elements[element.first : max(element.first, element.last)]

    def text(self, element: _Element) -> str:
        raw = "".join(self.pieces[element.text_from : element.text_to])
        return "\n".join(" ".join(line.split()) for line in raw.split(_BREAK))


def parse_page(html: str, card_attribute: tuple[str, str] = CARD_ATTRIBUTE,
               link_marker: str = PROFILE_LINK_MARKER, ancestor_depth: int = ANCESTOR_DEPTH) -> dict:
    """Facts of one page as plain Python values (see the module docstring)."""
    page = _Page(html)
    buttons = [{"aria_label": b.attrs.get("aria-label"), "text": page.text(b), "disabled": "disabled" in b.attrs}
               for b in page.elements if b.tag == "button"]
    main = next((e for e in page.elements if e.tag == "main"), None)
    if main is None:
        return {"has_main": False, "cards": None, "buttons": buttons}
    attr, value = card_attribute
    cards = []
    for card in page.inside(main):
        if card.tag != "div" or card.attrs.get(attr) != value:
            continue
        links, paragraphs = [], []
        for e in page.inside(card):
            if e.tag == "a" and link_marker in (e.attrs.get("href") or ""):
                between, p = [], e.parent
                while p is not None and p is not card and len(between) < ancestor_depth:
                    between.append(page.text(p))
                    p = p.parent
                links.append({"link_no": len(links) + 1, "href": e.attrs.get("href"), "text": page.text(e),
                              "ancestor_texts": between})
            elif e.tag == "p":
                paragraphs.append(page.text(e))
        cards.append({"card_no": len(cards) + 1, "links": links, "paragraphs": paragraphs})
    return {"has_main": True, "cards": cards, "buttons": buttons}


def extract_cards(pages: DataFrame, html_col: str = "html", card_attribute: tuple[str, str] = CARD_ATTRIBUTE,
                  link_marker: str = PROFILE_LINK_MARKER, ancestor_depth: int = ANCESTOR_DEPTH) -> DataFrame:
    """Replace ``html_col`` of ``pages`` by the parsed page facts, one row per input row.

    Every input row gives exactly one output row, a page with null html or
    without ``<main>`` included, so later steps can see broken pages.
    """
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + PARSED_FIELDS)
    parsed_types = [to_arrow_type(f.dataType) for f in PARSED_FIELDS]
    keep_names = [f.name for f in keep]
    arrow_out = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in out_schema.fields])

    def run(batches):
        for batch in text_slices(batches, html_col):
            html_values = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            facts = [parse_page(h, card_attribute, link_marker, ancestor_depth) if h is not None else None
                     for h in html_values]
            columns = [batch.column(batch.schema.get_field_index(n)) for n in keep_names]
            for field, arrow_type in zip(PARSED_FIELDS, parsed_types):
                columns.append(pa.array([f[field.name] if f else None for f in facts], type=arrow_type))
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, arrow_out.types)], schema=arrow_out)

    return pages.mapInArrow(run, out_schema)


def read_page_files(spark, paths: str | list[str], key_pattern: str = r"search_(\d+)/page_(\d+)\.html?$") -> DataFrame:
    """Scan saved page files (one HTML file per page) into the ``saved_pages`` shape.

    Each file is read whole; ``search_id`` and ``page_no`` come from the file
    path through ``key_pattern`` (two groups), ``page_id`` is a stable hash of
    the path.  Pass the result to :func:`extract_cards`.
    """
    from pyspark.sql import functions as F
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"),
                                                          F.col("value").alias("html"))
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.regexp_extract("path", key_pattern, 1).cast("long").alias("search_id"),
        F.lit(None).cast("long").alias("owner_id"),
        F.lit(None).cast("string").alias("keywords"),
        F.regexp_extract("path", key_pattern, 2).cast("int").alias("page_no"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(False).alias("timed_out"),
        "html")
