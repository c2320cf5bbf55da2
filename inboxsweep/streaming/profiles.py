"""Streaming first sightings: each person once per search, at the lowest page and card."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from inboxsweep.operators.profiles import page_facts
from inboxsweep.schemas import DEFAULT_BASE_URL
from inboxsweep.session import ROCKSDB_STATE
from inboxsweep.sources.html_pages import extract_cards
from inboxsweep.sources.tables import stream_table
from inboxsweep.streaming.common import output_root, read_log, run_available, write_batch

# Tasks carry this code with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EMITTED = T.StructType([
    T.StructField("search_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("first", T.StructType([
        T.StructField("page_no", T.IntegerType()), T.StructField("card_no", T.IntegerType()),
        T.StructField("name", T.StringType()), T.StructField("location", T.StringType())])),
])


_SIGHTING = T.StructType([T.StructField("search_id", T.LongType()), T.StructField("url", T.StringType()),
                          *_EMITTED["first"].dataType.fields])


class FirstSighting(StatefulProcessor):
    """Keeps the earliest sighting of each person of a search; lets through those that are new or earlier."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", _EMITTED["first"].dataType)

    def handleInputRows(self, key, rows, timerValues):
        seen = [row for frame in rows for row in frame[_EMITTED["first"].dataType.names].itertuples(index=False, name=None)]
        seen = [(int(page), int(card), *(None if pd.isna(v) else v for v in text)) for page, card, *text in seen]
        before = self.first.get() if self.first.exists() else None
        earliest = min([*seen, *([tuple(before)] if before else [])], key=_place)
        if before is None or _place(earliest) < _place(tuple(before)):
            self.first.update(earliest)
            yield pd.DataFrame([(*key, *earliest)], columns=_SIGHTING.names)

    def close(self) -> None:
        pass


def _place(sighting: tuple) -> list[tuple]:
    return [(v is not None, v) for v in sighting]


def stream_first_seen(spark: SparkSession, data_dir: str, out_root: str | None = None,
                      max_files_per_trigger: int | None = None, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Emit each person of a search at its first page and card, as pages arrive in any order.

    Pages are parsed as they arrive; the state store keeps, per (search_id, url), the lowest
    (page_no, card_no) with its name and location.  A sighting is emitted only when it is new or
    earlier than the one kept.  Keys are never forgotten (no watermark).  Emitted rows are
    logged by batch id; the result takes the lowest row per key.
    """
    root = output_root(spark, "stream-first-seen", out_root)
    pages = stream_table(spark, data_dir, "saved_pages", max_files_per_trigger).drop("keywords", "fetched_at")
    profiles = (page_facts(extract_cards(pages), base_url)
                .select("search_id", "page_no", F.inline_outer("profiles")).filter(F.col("url").isNotNull()))
    best = (profiles.groupBy("search_id", "url")
            .transformWithStateInPandas(FirstSighting(), _SIGHTING, "Update", "None")
            .select("search_id", "url", F.struct("page_no", "card_no", "name", "location").alias("first")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/emitted", batch_id)

    run_available(best, sink, f"{root}/_checkpoint", output_mode="update", conf=ROCKSDB_STATE)
    emitted = read_log(spark, f"{root}/emitted", _EMITTED)
    return (emitted.groupBy("search_id", "url").agg(F.min("first").alias("first"))
            .select("search_id", "url", "first.page_no", "first.card_no", "first.name", "first.location"))
