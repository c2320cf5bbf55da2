"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is contained in a document if the document has at least ``percent`` % of the item's
distinct word shingles.  Items are short and documents long, so comparing whole signatures would
miss them.  Instead each item keeps its smallest shingle hashes, as many as its size class needs:
one more than a contained item of that class can lack, so one of them is in every document that
contains the item.  Documents that have such a shingle are candidates; the share of all the item's
shingles decides.  The search loses nothing and the sketches stay a fraction of the benchmark.

Words are runs of letters and digits in lower case, so punctuation and upper case don't hide an
item.  In scripts without spaces each letter is a word.  An item of fewer words than a shingle is
sought as one run of all its words.  Null and empty texts match nothing.  Items that repeat an id are searched for one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.llm.common import drop_ids, small_side, stored


#: Letters of scripts that put no spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\p{L}])"


def words_of(text: Column) -> Column:
    """The words of ``text``, in order."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, *sizes: int) -> Column:
    """Hashes of the runs of as many words of ``text`` as each of ``sizes`` says."""

    def hashes(words: Column, size: int) -> Column:
        return F.when(F.size(words) >= size, F.transform(
            F.sequence(F.lit(0), F.size(words) - size), lambda k: F.xxhash64(*(words[k + j] for j in range(size))),
        )).otherwise(F.array().cast("array<bigint>"))

    return F.transform(F.array(words_of(text)), lambda words: F.concat(*(hashes(words, size) for size in sizes)))[0]  # the words are found once for all uses


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item_id, containment)`` for each document and each item that it contains."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sought = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"),
                          F.least(F.lit(shingle_words), F.size(words_of(F.col(item_text_col)))).alias("size")).where("size > 0")
    sizes = sorted(row.size for row in sought.select("size").distinct().collect()) or [shingle_words]
    shingles = F.coalesce(*(F.when(F.col("size") == size, shingle_hashes(F.col("text"), size)) for size in sizes))
    sought = stored(sought.select("item_id", F.array_sort(F.array_distinct(shingles)).alias("shingles")), "items")
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))  # of the item's size class
    kept = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    sketches = stored(sought.select("item_id", F.explode(F.slice("shingles", F.lit(1), kept)).alias("shingle")), "sketches")

    own = texts.select("id", F.explode(shingle_hashes(F.col("text"), *sizes)).alias("shingle"))
    candidates = stored(own.join(small_side(sketches), "shingle").select("id", "item_id").distinct(), "candidates")
    pairs = texts.join(small_side(candidates), "id").join(sought, "item_id")
    common = F.size(F.array_intersect("shingles", shingle_hashes(F.col("text"), *sizes)))
    return (pairs.select("id", "item_id", common.alias("common"), F.size("shingles").alias("n"))
            .where(100 * F.col("common") >= percent * F.col("n"))
            .select("id", "item_id", (F.col("common") / F.col("n")).alias("containment")))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without those that contain an item (rows without an id stay)."""
    found = contained_items(docs, items, id_col=id_col, **settings)
    return drop_ids(docs, stored(found.select("id").where("id is not null").distinct(), "contaminated"), id_col)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of ``documents`` that contain an item of ``benchmark``, with each item and its share found."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contained_items(docs, items).withColumnRenamed("id", "doc_id")
