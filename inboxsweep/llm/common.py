"""Shared pieces of the corpus operators: stored intermediates, size-checked joins, word hashes.

Words are runs of bytes other than ASCII white space, with A-Z lowered.  A word hash is 64 bits;
a shingle hash combines the hashes of neighbouring words.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxsweep.session import work_dir

# Tasks carry this code with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows up to which a side of one or two numbers per row is broadcast: 16 MB.
BROADCAST_ROWS = 1_000_000

#: Words whose hashes a Python worker remembers before it starts afresh: about 40 MB.
REMEMBERED_WORDS = 200_000

#: Matches that are placed, or given their surroundings, at a time.
TOGETHER = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def keep_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows whose id is in ``ids``, a stored table with the one column ``id``."""
    return rows.join(small_side(ids), rows[id_col] == ids["id"], "left_semi")


def drop_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows whose id is not in ``ids`` (rows without an id stay)."""
    return rows.join(small_side(ids), rows[id_col] == ids["id"], "left_anti")


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once though a lambda function uses it often."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """``(start, end, span)`` of each match: what lies between matches tells where they are.

    Places are added up over `TOGETHER` matches at a time: a growing array is copied for each addition.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,span:string>>")

    def place(out: Column, x: Column) -> Column:
        start = out["end"] + F.length(x["gap"])
        end = start + F.length(x["span"])
        return F.struct(end.alias("end"), F.concat(out["all"], F.array(F.struct(start.alias("start"), end.alias("end"), x["span"].alias("span")))).alias("all"))

    def placed(pairs: Column) -> Column:
        def add(out: Column, k: Column) -> Column:
            some = F.aggregate(F.slice(pairs, k * TOGETHER + 1, F.lit(TOGETHER)), F.struct(out["end"].alias("end"), none.alias("all")), place)
            return _with(some, lambda x: F.struct(x["end"].alias("end"), F.concat(out["all"], F.array(x["all"])).alias("all")))

        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<array<struct<start:int,end:int,span:string>>>").alias("all"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(pairs) / TOGETHER).cast("int")), start, add, lambda out: out["all"]))

    return _with(F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, span: F.struct(gap.alias("gap"), span.alias("span"))), placed)


def each_match(rows: DataFrame, before: int, after: int) -> DataFrame:
    """A row per item of ``found``, matches of the column ``text``, with as many characters ``before`` and ``after``.

    The text is cut to the surroundings of `TOGETHER` matches before each gets a row.
    """
    other = [c for c in rows.columns if c not in ("text", "found")]
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size("found") - 1) / TOGETHER).cast("int")), lambda k: F.slice("found", k * TOGETHER + 1, F.lit(TOGETHER)))
    rows = rows.where(F.size("found") > 0).select(*other, "text", F.explode(parts).alias("some"))
    first = F.greatest(F.lit(0), F.array_min(F.transform("some", lambda m: m["start"])) - before)
    last = F.array_max(F.transform("some", lambda m: m["end"])) + after
    rows = rows.select(*other, "some", first.alias("first"), F.substring("text", first + 1, last - first).alias("near"))
    rows = rows.select(*other, "first", "near", F.explode("some").alias("m"))
    start, end = F.col("m.start") - F.col("first"), F.col("m.end") - F.col("first")
    from_ = F.greatest(F.lit(0), start - before)
    return rows.select(*other, "m.*", F.substring("near", from_ + 1, start - from_).alias("before"), F.substring("near", end + 1, F.lit(after)).alias("after"))


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of the words of ``text``, in order."""
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1]
    for k in range(1, size):
        out = mix(out) + words[k : len(words) - size + 1 + k]
    return out
