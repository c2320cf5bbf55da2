"""Texts are parsed a few at a time, however many Spark hands to a task together."""

import pyarrow as pa
from pyspark.sql import types as T
from inboxsweep.sources.html_pages import extract_cards
from inboxsweep.sources.text_slices import SLICE_BYTES, text_slices


class Task:
    """Stands for a table whose rows, an id and a text, all come to one task in one batch."""

    def __init__(self, column, texts):
        self.schema = T.StructType([T.StructField("id", T.LongType()), T.StructField(column, T.StringType())])
        self.batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())],
                                                ["id", column])

    def mapInArrow(self, run, schema):
        return list(run(iter([self.batch])))


def test_slices_hold_all_rows_and_little_text():
    def cut(*texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return [part.column(0).to_pylist() for part in text_slices([batch], "text", limit=10)]

    assert cut("aaaa", None, "bbbb", "cccc", "é" * 20, "d") == [["aaaa", None, "bbbb"], ["cccc"], ["é" * 20], ["d"]]
    assert cut() == [[]]


def test_pages_are_parsed_a_few_at_a_time():
    html = "<main></main>" + "x" * (SLICE_BYTES // 3)
    parts = extract_cards(Task("html", [html] * 7 + [None]))
    assert max(map(len, parts)) <= 3
    rows = [r for p in parts for r in p.to_pylist()]
    assert [(r["id"], r["has_main"]) for r in rows] == [*((k, True) for k in range(7)), (7, None)]
