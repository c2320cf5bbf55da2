"""Passages that occur before, in the same text or an earlier one, are removed word by word.

A window is a run of ``window`` words.  A word goes if a window over it also starts at an earlier
place: in a document with a smaller id, or further up in the same one.

1. A window's minimiser is the least hash among its runs of `INNER` words.  Neighbouring windows
   mostly share one; such windows travel as one packed string to the bucket of their minimiser,
   where equal windows therefore meet.  A task sends its strings for a bucket together, compressed.
2. In the bucket all windows are sorted, which finds the first place of each exactly: those of equal hash
   are compared as strings.
3. The places found are joined to the documents.

Strings that a task has already sent from an earlier place are settled there, so a text with many copies
costs one string per task.  The strings for each bucket are counted beforehand; windows of overfull buckets
travel one by one by their own hashes instead, so that frequent minimisers don't fill a task.

Words are runs of characters other than ASCII white space.  Null and empty texts have none; nothing is
removed from texts shorter than a window.  Of rows that repeat an id one stays, that of the least
text.  Rows without an id are left out.
"""

from __future__ import annotations

import sys
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.llm.common import drop_ids, keep_ids, mix, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words in the runs whose hashes are compared for the minimiser.
INNER = 3

#: Packed strings that a task holds before it sends them, and that it remembers having sent: about 100 MB.
HELD = 250_000

#: Buckets for each shuffle partition, and how far above the average a bucket is overfull.
BUCKETS, OVERFULL = 4, 3

#: Powers of an odd number, which weigh the letters of a word; they start again in very long words.
POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))

#: The low bits of a hash that give way to its place.
PLACE = np.uint64((1 << 20) - 1)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text``, words joined by single spaces, starts, with one position more; and the words' hashes."""
    letters = np.frombuffer(text + b" ", np.uint8)
    starts = np.append(0, np.flatnonzero(letters == 32) + 1)
    at = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    return starts, mix(np.add.reduceat(POWERS[at & (len(POWERS) - 1)] * letters, starts[:-1]))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, made of those of runs half as long."""
    if size == 1:
        return words
    half = size // 2
    first, rest = runs(words, half), runs(words, size - half)
    n = max(0, len(words) - size + 1)
    return mix(first[:n]) + rest[half : half + n]


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """For each window the least hash among its inner runs, with the run's place in the low bits."""
    inner = mix(runs(words, min(INNER, window)))
    least = (inner & ~PLACE) | (np.arange(len(inner)).astype(np.uint64) & PLACE)
    width, span = window - min(INNER, window) + 1, 1
    while span < width:  # minima over spans twice as long each time
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _texts(batches):
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            yield doc_id, b" ".join((text.as_py() or b"").split())


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(hashes & ~PLACE) % np.uint64(buckets)).astype(np.int64)


def _counted(window: int, buckets: int):
    """How many packed strings one task has for each bucket."""
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for _, text in _texts(batches):
            if text.count(b" ") >= window - 1:
                least = minimisers(word_hashes(text)[1], window)
                counts += np.bincount(_bucket(least[np.diff(least, prepend=~least[0]) != 0], buckets), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tolist()], pa.list_(pa.int64()))], ["counts"])
    return run


def _summed(batches):
    counts = [np.array(row) for batch in batches for row in batch.column(0).to_pylist()]
    if counts:
        yield pa.RecordBatch.from_arrays([pa.array([sum(counts).tolist()], pa.list_(pa.int64()))], ["counts"])


PACKED = "bucket long, ids array<long>, starts array<int>, untils array<int>, size long, packed binary"


def _packed(window: int, overfull):
    """Packed strings of windows for their buckets.  Places found to be repeats already have an empty string."""
    def run(batches):
        full = overfull.value
        sent: dict[bytes, tuple[int, int]] = {}
        held: dict[int, list] = {}
        n = 0

        def blocks():
            for bucket, rows in held.items():
                ids, starts, untils, strings = zip(*rows, strict=True)
                text = b"\n".join(strings)
                yield pa.RecordBatch.from_arrays([
                    pa.array([bucket]), pa.array([ids], pa.list_(pa.int64())), pa.array([starts], pa.list_(pa.int32())),
                    pa.array([untils], pa.list_(pa.int32())), pa.array([len(text)]), pa.array([pa.compress(text, "zstd", asbytes=True)]),
                ], ["bucket", "ids", "starts", "untils", "size", "packed"])

        for doc_id, text in _texts(batches):
            if text.count(b" ") < window - 1:
                continue
            at, words = word_hashes(text)
            least = minimisers(words, window)
            buckets = _bucket(least, len(full))
            alone = full[buckets]
            if alone.any():
                buckets = np.where(alone, _bucket(mix(runs(words, window)), len(full)), buckets)
            first = np.flatnonzero((np.diff(least, prepend=~least[0]) != 0) | alone)
            until = np.append(first[1:], len(least)) + window - 1
            repeat = None
            for bucket, start, end, a, b in zip(*(x.tolist() for x in (buckets[first], first, until, at[first], at[until] - 1)), strict=True):
                packed = text[a:b]
                if packed in sent and sent[packed] < (doc_id, start):
                    if repeat and start <= repeat[2]:
                        repeat[2] = end
                    else:
                        repeat = [doc_id, start, end, b""]
                        held.setdefault(bucket, []).append(repeat)
                    continue
                sent[packed] = doc_id, start
                held.setdefault(bucket, []).append((doc_id, start, end, packed))
                n += 1
            if n >= HELD:
                yield from blocks()
                sent, held, n = {}, {}, 0
        yield from blocks()
    return run


def repeats(text: bytes, words: np.ndarray, at: np.ndarray, windows: np.ndarray, ids: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``windows``, given by the number of their first word in ``text``, equal one at a smaller ``(id, start)``."""
    found = np.zeros(len(windows), bool)
    key = runs(words, window)[windows]
    order = np.argsort(key)
    same = np.flatnonzero(np.diff(key[order]) == 0)
    some = order[np.union1d(same, same + 1)]  # windows whose hash turns up again
    from_, to = at[windows], at[windows + window] - 1
    while len(some):
        some = some[np.lexsort((starts[some], ids[some], key[some]))]
        first = some[np.maximum.accumulate(np.where(np.diff(key[some], prepend=~key[some[0]]) != 0, np.arange(len(some)), 0))]
        equal = np.array([text[a:b] == text[c:d] for a, b, c, d in zip(
            *(x.tolist() for x in (from_[some], to[some], from_[first], to[first])), strict=True)])
        found[some] = equal & ((ids[some] > ids[first]) | (starts[some] > starts[first]))
        some = some[~equal]  # other words with the same hash are compared among themselves
    return found


def _settled(rows: list[dict], window: int):
    """Places in one bucket at which all windows are repeats."""
    ids, starts, untils = (np.concatenate([r[c] for r in rows]) for c in ("ids", "starts", "untils"))
    strings = [s for r in rows for s in pa.decompress(r["packed"], r["size"], "zstd", asbytes=True).split(b"\n")]
    there = np.fromiter(map(len, strings), np.int64, len(strings)) > 0
    yield ids[~there], starts[~there], untils[~there]
    if not there.any():
        return
    ids, starts, untils = ids[there], starts[there], untils[there]
    text = b" ".join(s for s in strings if s)
    at, words = word_hashes(text)
    lengths = untils - starts
    n = lengths - window + 1  # windows of each string
    row = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    windows = (np.cumsum(lengths) - lengths)[row] + offset
    places = starts[row] + offset
    found = np.flatnonzero(repeats(text, words, at, windows, ids[row], places, window))
    new = np.diff(windows[found], prepend=-2) != 1
    last = np.append(new[1:], True)[: len(found)]
    yield ids[row[found[new]]], places[found[new]], places[found[last]] + window


def _sorted(window: int):
    def run(batches):
        rows = (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist())
        for _, bucket in groupby(rows, key=lambda r: r["bucket"]):
            for ids, starts, untils in _settled(list(bucket), window):
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(untils, pa.int32())], ["id", "start", "until"])
    return run


def repeated_places(texts: DataFrame, window: int) -> DataFrame:
    """``(id, start, until)``: runs of words of ``texts``, ``(id, text)``, that windows found earlier cover."""
    spark = texts.sparkSession
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = texts.mapInArrow(_counted(window, buckets), "counts array<long>")
    counts = sum((np.array(r.counts) for r in tasks.repartition(8).mapInArrow(_summed, "counts array<long>").collect()), np.zeros(buckets))
    overfull = spark.sparkContext.broadcast(counts > OVERFULL * counts.mean())
    packed = texts.mapInArrow(_packed(window, overfull), PACKED)
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sorted(window), "id long, start int, until int")


def _kept(batches):
    """Each text without its repeated places."""
    for batch in batches:
        out = []
        for (_, text), places in zip(_texts([batch]), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            keep = np.ones(len(words), bool)
            for place in places or ():
                keep[place["start"] : place["until"]] = False
            left = text if keep.all() else b" ".join([words[k] for k in np.flatnonzero(keep)])
            out.append((len(words), len(words) - int(keep.sum()), left))
        n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)`` per document: ``kept`` holds the words left, joined by one space."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    again = stored(texts.groupBy("id").count().where("count > 1").select("id"), "repeated")
    if not again.isEmpty():
        texts = drop_ids(texts, again, "id").unionByName(keep_ids(texts, again, "id").groupBy("id").agg(F.min("text").alias("text")))
    places = repeated_places(texts, window).groupBy(F.col("id").alias("at")).agg(F.collect_list(F.struct("start", "until")).alias("places"))
    return texts.join(places, F.col("id") == F.col("at"), "left").select("id", "text", "places").mapInArrow(
        _kept, "id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` without passages of 20 words or more that occur before: how many words go, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
