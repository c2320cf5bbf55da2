"""Groups of near-duplicate documents: SuperMinHash, banding, exact verification, components.

1. Each text becomes a set of word shingles.  Documents with equal sets form one class; only the
   class's smallest id takes part in the search, so exact copies cost nothing further.
2. SuperMinHash gives the set a signature: every shingle deals its random ranks to the registers
   in an order of its own, one register per level, so the values of one shingle never collide
   and the signature varies less than independent minima.  A document stops at the level at
   which all its registers have a value.
3. Bands of the signature are bucket keys.  Within a bucket every document is compared with one
   hub, the smallest id, on the full sets.
4. A document that these links don't join to a hub may still be similar to the hub's other
   documents.  Such pairs are found by exact prefix filtering: ordered from rare to frequent, the sets of two
   similar documents share a shingle among their first few.  Buckets therefore need no cap.
5. Verified links are joined into components.

Null and empty texts and texts without words have an empty set and are linked with nothing.
Rows that repeat a ``doc_id`` are taken as one document.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.llm.common import WordHashes, drop_ids, keep_ids, mix, shingles, stored
from inboxsweep.llm.components import components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: 24 bands of 4 registers: two sets of similarity 0.8 share a band but for 3 pairs in a million.
BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
UNSET = np.uint64(2**64 - 1)

#: Shingles that are signed together: bounds a task's memory at about 100 MB.
BLOCK = 500_000

#: Classes with at least this fraction of all documents are broadcast: this many rows of 40 bytes at most.
LARGE_CLASSES = 10_000

#: Counters of shingle frequencies; sharing one only makes the prefix filter less selective.
COUNTERS = 1 << 18


def sign(items: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash signatures of ``n`` sets; ``owner`` is the set that each of ``items`` is in."""
    out = np.full(n * REGISTERS, UNSET, np.uint64)
    dealt: list[np.ndarray] = []
    for level in range(REGISTERS):
        if not len(items):
            break
        drawn = mix(items + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = level + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS - level) >> np.uint64(32)).astype(np.int64)
        register = pick
        for earlier in range(level - 1, -1, -1):  # where the item's shuffle has moved this register
            register = np.where(dealt[earlier] == register, earlier, register)
        np.minimum.at(out, owner * REGISTERS + register, np.uint64(level << 56) | (mix(drawn) >> np.uint64(8)))
        dealt.append(pick)
        open_ = (out.reshape(n, REGISTERS) == UNSET).any(axis=1)[owner]
        if not open_.all():
            items, owner, dealt = items[open_], owner[open_], [d[open_] for d in dealt]
    return out.reshape(n, REGISTERS)


def bands(signatures: np.ndarray) -> np.ndarray:
    """A bucket key for each band of each signature."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(ROWS):
        key = mix(key) + parts[:, :, k]
    return mix(key).view(np.int64)


def _sets(batches, size: int):
    """Blocks of ``(ids, sets)``, each set the sorted distinct shingles of a text."""
    hashes, ids, found, held = WordHashes(), [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            own = np.unique(shingles(hashes.of(text.as_py() or b""), size))
            ids.append(doc_id)
            found.append(own)
            held += len(own)
            if held >= BLOCK:
                yield ids, found
                ids, found, held = [], [], 0
    if ids:
        yield ids, found


def _signed(size: int):
    def run(batches):
        for ids, found in _sets(batches, size):
            lengths = np.array([len(x) for x in found])
            keys = bands(sign(np.concatenate(found), np.repeat(np.arange(len(ids)), lengths), len(ids)))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in found], pa.binary()),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64())),
            ], ["id", "n_shingles", "set_key", "bands"])
    return run


def _listed(size: int):
    def run(batches):
        for ids, found in _sets(batches, size):
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64))),
            ], ["id", "items"])
    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``linked``: whether the full sets of ``a`` and ``b`` are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("items").alias("a_items"))
    two = sets.select(F.col("id").alias("b"), F.col("items").alias("b_items"))
    common = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - common
    return pairs.join(one, "a").join(two, "b").select("a", "b", (100 * common >= percent * union).alias("linked"))


def _counted(batches):
    """How often each counter's shingles occur in one task's sets."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        items = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        counts += np.bincount((items % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["counter", "n"])


def _prefixes(counts, percent: int):
    """The first shingles of each set from rare to frequent, as many as a similar set may lack, and one."""
    def run(batches):
        often = counts.value
        for batch in batches:
            rows = []
            for doc_id, items in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = items.values.to_numpy(zero_copy_only=False).view(np.uint64)
                length = len(own) + (-percent * len(own)) // 100 + 1
                order = np.lexsort((own, often[(own % np.uint64(COUNTERS)).astype(np.int64)]))[:length]
                rows.append((doc_id, len(own), own[order].view(np.int64)))
            lengths = [len(r[2]) for r in rows]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([r[0] for r in rows], lengths).astype(np.int64)),
                pa.array(np.repeat([r[1] for r in rows], lengths).astype(np.int64)),
                pa.array(np.concatenate([np.arange(1, n + 1) for n in lengths]).astype(np.int64)),
                pa.array(np.concatenate([r[2] for r in rows])),
            ], ["id", "n", "place", "item"])
    return run


def _rest(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar though links so far don't join one of them to the hub they share.

    ``pairs``: compared (a, hub b, linked).  Lossless: a pair is left out only if links join it
    already, or if its sizes or the first shingles of its sets rule the similarity out.
    """
    spark = pairs.sparkSession
    groups = stored(components(pairs.where("linked")), "groups")
    a, b = (groups.select(F.col("id").alias(k), F.col("component").alias(f"{k}_group")) for k in ("a", "b"))
    pairs = stored(pairs.join(a, "a", "left").join(b, "b", "left").select(
        "a", "b", (F.coalesce("a_group", "a") == F.coalesce("b_group", "b")).alias("joined")), "joined")
    unlike = pairs.where("not joined")
    hubs = stored(unlike.select(F.col("b").alias("id")).distinct(), "hubs")
    near = keep_ids(pairs, hubs, "b")
    ids = stored(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "open")
    own = keep_ids(sets, ids, "id").select("id", "items")
    counts = np.zeros(COUNTERS, np.int64)
    table = own.select("items").mapInArrow(_counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts[table["counter"]] = table["n"]
    marked = stored(unlike.select(F.col("a").alias("marked")).distinct(), "unlike")
    first = own.mapInArrow(_prefixes(spark.sparkContext.broadcast(counts), percent), "id long, n long, place long, item long")
    first = first.join(marked, F.col("id") == F.col("marked"), "left").join(groups, "id", "left")
    first = stored(first.withColumn("component", F.coalesce("component", "id")), "prefixes")
    one, two = (first.select("item", F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("place").alias(f"at_{k}"),
                             F.col("component").alias(f"{k}_group"), F.col("marked").alias(f"{k}_marked")) for k in ("a", "b"))
    one = one.where("a_marked is not null")
    share = F.ceil(F.lit(percent) * (F.col("n_a") + F.col("n_b")) / F.lit(100 + percent))  # shingles they must share
    found = one.join(two, "item").where(
        (F.col("a_group") != F.col("b_group")) & (F.col("b_marked").isNull() | (F.col("a") < F.col("b")))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (F.col("at_a") <= F.col("n_a") - share + 1) & (F.col("at_b") <= F.col("n_b") - share + 1))
    return found.select("a", "b").distinct()


def _copies(full: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) from each document of a class of equal sets to the class's smallest id.

    The largest classes are sent to the documents, so that no task gets all documents of one.
    """
    repeated = classes.where("first < last").select("set_key", "first", "n")
    total = classes.agg(F.sum("n")).first()[0] or 0
    is_large = F.col("n") * LARGE_CLASSES >= total
    large = F.broadcast(repeated.where(is_large).drop("n"))
    others = full.join(large, "set_key", "left_anti").join(repeated.where(~is_large).drop("n"), "set_key")
    return (full.join(large, "set_key").unionByName(others).where("id != first")
            .select(F.col("id").alias("a"), F.col("first").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component)`` per distinct id: documents linked at ``percent`` % similarity or more.

    ``component`` is the smallest id that links lead to, the document's own id included.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = stored(texts.mapInArrow(_signed(shingle_words), "id long, n_shingles long, set_key binary, bands array<long>"), "signed")
    full = signed.where("n_shingles > 0")
    classes = stored(full.groupBy("set_key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")), "classes")
    same = stored(_copies(full.select("id", "set_key"), classes), "copies")

    heads = classes.select("set_key", "first")
    banded = stored(full.join(heads, (full["id"] == heads["first"]) & (full["set_key"] == heads["set_key"]), "left_semi")
                    .select("id", F.explode("bands").alias("band")), "bands")
    buckets = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("band", "hub")
    pairs = banded.join(buckets, "band").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = stored(pairs, "pairs")

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired")
    sets = stored(keep_ids(texts, ids, "id").mapInArrow(_listed(shingle_words), "id long, items array<long>"), "sets")
    compared = stored(_similar(pairs, sets, percent), "compared")
    more = _similar(_rest(compared, sets, percent), sets, percent)
    links = compared.unionByName(more).where("linked").select("a", "b")

    # A repeated id may have two texts, and so two classes: all links go through the ids.
    joined = components(links.unionByName(same))
    sizes = signed.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    groups = joined.select(F.col("id").alias("member"), "component")
    return (sizes.join(groups, sizes["id"] == groups["member"], "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    Of rows that repeat an id one stays; rows without an id stay.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **settings)
    gone = stored(found.where("component != id").select("id"), "dropped")
    left = drop_ids(docs, gone, id_col)
    again = stored(left.groupBy(F.col(id_col).alias("id")).count().where("count > 1 and id is not null").select("id"), "repeated")
    if again.isEmpty():
        return left
    return drop_ids(left, again, id_col).unionByName(keep_ids(left, again, id_col).dropDuplicates([id_col]))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on pairs of neighbouring words, one row per document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=2).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
