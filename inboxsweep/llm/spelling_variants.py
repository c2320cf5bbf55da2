"""Groups rare spellings of words with the frequent ones they differ from by one letter.

Two words are near if one letter inserted, deleted or replaced turns one into the other.

1. Words are counted over all texts, first within each task.
2. One edit leaves one half of a word untouched, so near words meet under a key made of a half.  A key with
   many words is split again: the part that may hold the edit is halved until few words are left.
3. The words under a key form a trie by how often each group of letters occurs in them.  Near
   words have almost the same counts: a depth-first search through pairs of branches may once find one
   letter more and once one less.  Words of the leaves that it reaches are compared.
4. A word's form is its most frequent near word, if that is frequent enough; forms are followed to the root.

Null and empty texts have no words.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from itertools import combinations, groupby, product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxsweep.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Letters as the counted words have them: basic and Latin-1 letters.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Words that a task counts before it hands the counts on: about 60 MB.
COUNTED = 500_000

#: Groups that letters fall into, by their code points.
GROUPS = 16

#: Words under one key from which on it is split.
MANY = 20_000


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in all texts, with A-Z lowered."""
    def run(batches):
        find, counts = re.compile(letters).findall, Counter()

        def block():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:
                    counts.update(find(text.as_py().lower().decode()))  # lowers no letter but A-Z
                if len(counts) >= COUNTED:
                    yield block()
                    counts.clear()
        yield block()

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement of a letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def near_pairs(words: list[str]) -> list[tuple[str, str]]:
    """All pairs of near words among distinct ``words``."""
    trie: dict = {}
    for word in words:
        counts = [0] * GROUPS
        for letter in word:
            counts[ord(letter) % GROUPS] += 1
        node = trie
        for n in counts[:-1]:
            node = node.setdefault(n, {})
        node.setdefault(counts[-1], []).append(word)
    found: list[tuple[str, str]] = []

    def search(a, b, depth: int, more: bool, less: bool) -> None:
        """Compare words below two nodes of equal depth: ``b`` may still have one letter more, and one less, than ``a``."""
        if depth == GROUPS:
            found.extend(pair for pair in (combinations(a, 2) if a is b else product(a, b)) if near(*pair))
            return
        for n, child in a.items():
            if n in b:
                search(child, b[n], depth + 1, more, less)
            if more and n + 1 in b:
                search(child, b[n + 1], depth + 1, False, less)
            if less and a is not b and n - 1 in b:  # within one node the step up has found it
                search(child, b[n - 1], depth + 1, more, False)

    search(trie, trie, 0, True, True)
    return found


def _keyed(words: DataFrame) -> DataFrame:
    """Words under keys: what is left without the part ``[start, stop)`` of a word of ``size`` letters that may hold the edit.

    A word is there with its own size, and as one with a letter more than its partner.
    """
    size, half = F.col("size"), F.floor(F.col("size") / 2).cast("int")
    sizes = words.select("*", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    parts = F.array(F.struct(F.lit(0).alias("start"), half.alias("stop")), F.struct(half.alias("start"), size.alias("stop")))
    return _with_key(sizes.select("*", F.explode(parts).alias("part")).select("word", "n", "size", "part.*"))


def _with_key(rows: DataFrame) -> DataFrame:
    key = F.concat_ws(" ", "size", "start", "stop", F.expr("left(word, start)"), F.expr("right(word, size - stop)"))
    return rows.withColumn("key", key)


def _split(rows: DataFrame) -> DataFrame:
    """Rows whose keys with many words are replaced by narrower ones, as long as there are such keys."""
    while True:
        many = stored(rows.where("stop > start + 1").groupBy(F.col("key").alias("many")).count().where(F.col("count") > MANY).select("many"), "many")
        if many.isEmpty():
            return rows
        middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
        halves = F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))
        wide = rows.join(many, F.col("key") == F.col("many"), "left_semi").select("word", "n", "size", F.explode(halves).alias("part"))
        rest = rows.join(many, F.col("key") == F.col("many"), "left_anti")
        rows = stored(rest.unionByName(_with_key(wide.select("word", "n", "size", "part.*"))), "keyed")


def _pairs(batches):
    """Near words under each key; rows come sorted by it."""
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    out: list[tuple] = []
    for _, group in groupby(rows(), key=lambda r: r[0]):
        counts = {word: n for _, word, n in group}
        if len(counts) > 1:
            out += ((a, b, counts[b]) for pair in near_pairs(list(counts)) for a, b in (pair, pair[::-1]))
        if len(out) >= 100_000:
            yield _pair_batch(out)
            out = []
    yield _pair_batch(out)


def _pair_batch(rows):
    kinds = (("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for each ordered pair of near words of ``words``, ``(word, n)``."""
    keyed = _split(stored(_keyed(words), "keyed"))
    sorted_ = keyed.select("key", "word", "n").repartition("key").sortWithinPartitions("key")
    return sorted_.mapInArrow(_pairs, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms``, ``(word, form)``, from each word ends.

    Each round follows twice as many steps as the last.  Forms grow more frequent at each step, so they end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("onward"))
        moved = stored(roots.join(onward, F.col("root") == F.col("at"), "left"), "roots")
        roots = moved.select("word", F.coalesce("onward", "root").alias("root"))
        if moved.where("onward is not null").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, least_letters: int = 6, least_n: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``counts``, ``(word, n)``, that is long and frequent enough.

    ``form`` is the near word with the largest ``n``, the first in order of code points among equals, if it
    occurs at least ``ratio`` times as often as the word; else null.  ``root`` is the word itself without a form.
    """
    words = stored(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_n)), "words")
    best = (near_words(words).groupBy(F.col("word").alias("of"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")))
    likely = -F.col("best.minus") >= ratio * F.col("n")
    found = stored(words.join(best, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"),
        F.when(likely, -F.col("best.minus")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null")).withColumnRenamed("word", "from")
    return found.join(roots, F.col("word") == F.col("from"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
