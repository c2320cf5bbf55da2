"""Languages of texts: scripts narrow the candidates, Viterbi labels spans of mixed text.

`learn` counts the letter trigrams of every labelled text, word ends included, and the scripts
of its letters.  `identify` scores each word under each language that is written in the word's
script, then finds the labelling of all words with the best sum of scores less a penalty for
every change of language.

A text whose scripts no learned language uses is scored under all of them.  A text that is null or
has no letter is ``und``, with no spans and a score of 0.  The score is the share of letters in the main language.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: First code points of ranges, and the script from there on.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "other"), (0x20000, "Han"), (0x323B0, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})

#: Trigram counters per language; trigrams that share one add up.
COUNTERS = 1 << 16

#: What a change of language costs, in natural logarithms of likelihood: about four clear words.
SWITCH_PENALTY = 20.0

#: A script belongs to a language if it has at least this share of the language's letters.
LEAST_SCRIPT_SHARE = 0.01

#: Characters that are scored together: bounds a task's memory at about 100 MB.
BLOCK = 500_000


@dataclass
class Model:
    """Learned languages with the log-likelihood of each trigram and the scripts each is written in."""

    languages: list[str]
    likelihood: np.ndarray
    writes: np.ndarray


class Letters:
    """Letters, scripts and trigrams of texts."""

    def __init__(self):
        self.letter = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)
        firsts, names = zip(*SCRIPTS, strict=True)
        self.script = np.repeat([SCRIPT_NAMES.index(n) for n in names], np.diff([*firsts, 0x110000])).astype(np.int8)

    def read(self, text: str):
        """Places of letters, the trigram around each, and each one's script."""
        low = text.lower()
        if len(low) != len(text):  # some letters have longer lower forms; places must stay
            low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
        code = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = self.letter[code]
        at = np.flatnonzero(is_letter)
        padded = np.concatenate([[0], np.where(is_letter, code, 0), [0]]).astype(np.uint32)
        trigram = (padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA77) ^ padded[at + 2] * np.uint32(0xC2B2AE3D))
        trigram = (trigram ^ trigram >> np.uint32(15)) * np.uint32(0x27D4EB2F)
        return at, (trigram >> np.uint32(16)).astype(np.int64), self.script[code[at]]


def _pieces(text: str):
    for start in range(0, len(text), BLOCK):
        yield text[start : start + BLOCK]


def _count(batches):
    """Per language, how often each trigram counter and, after these, each script occurs in one task's texts."""
    letters, counts = Letters(), {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = counts.setdefault(lang, np.zeros(COUNTERS + len(SCRIPT_NAMES), np.int64))
            for piece in _pieces(text.as_py()):
                _, trigram, script = letters.read(piece)
                np.add.at(own, trigram, 1)
                np.add.at(own, script.astype(np.int64) + COUNTERS, 1)
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "counter", "n"])


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model of the languages in ``lang_col``, from all rows of ``docs`` that have one and a text.

    What reaches the driver are sums: at most ``COUNTERS`` and one per script for each language.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    table = labelled.mapInArrow(_count, "lang string, counter long, n long").groupBy("lang", "counter").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), COUNTERS + len(SCRIPT_NAMES)))
    counts[[languages.index(x) for x in table["lang"]], table["counter"].astype(int)] = table["n"]
    trigrams, scripts = counts[:, :COUNTERS] + 0.5, counts[:, COUNTERS:]
    return Model(languages, np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).astype(np.float32),
                 scripts >= LEAST_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True)))


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: the best sum of ``scores`` (words x languages) less the penalties."""
    sums = scores.sum(axis=0)
    main = int(sums.argmax())
    gain = np.cumsum(scores - scores[:, [main]], axis=0)
    least = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    if 2 * (gain - least).max() <= penalty:  # no stretches in other languages gain enough to pay for the changes, one less than stretches at least
        return np.full(len(scores), main)
    best, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(best)), key=best.__getitem__)
        change = best[top] - penalty
        came.append([k if b >= change else top for k, b in enumerate(best)])
        best = [s + max(b, change) for s, b in zip(row, best, strict=True)]
    path = [max(range(len(best)), key=best.__getitem__)]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def _spans(text: str, model: Model, letters: Letters, penalty: float) -> list[tuple[int, int, int, int]]:
    """(language, start, end, letters) of each stretch of one language."""
    words, starts, ends, sizes, offset, has_letters = [], [], [], [], 0, False
    for piece in _pieces(text):
        at, trigram, script = letters.read(piece)
        if len(at):
            has_letters = True
            first = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # letters that begin a word
            sums = np.add.reduceat(model.likelihood[:, trigram], first, axis=1).T
            can = model.writes[:, script[first]].T
            known = can.any(axis=1)
            size = np.diff(first, append=len(at))
            words.append(np.where(can, sums, -1e4)[known])
            starts.append(at[first][known] + offset)
            ends.append((at[first] + size)[known] + offset)
            sizes.append(size[known])
        offset += len(piece)
    if not sum(map(len, words)):
        anywhere = Model(model.languages, model.likelihood, np.ones_like(model.writes))
        return _spans(text, anywhere, letters, penalty) if has_letters else []
    starts, ends, sizes = map(np.concatenate, (starts, ends, sizes))
    path = best_labels(np.concatenate(words).astype(np.float64), penalty)
    turn = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(turn[1:], len(path)) - 1
    return list(zip(path[turn].tolist(), starts[turn].tolist(), ends[last].tolist(), np.add.reduceat(sizes, turn).tolist(), strict=True))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(id, language, score, spans)`` for each row of ``docs``; spans in code points, ends exclusive."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.likelihood, model.writes))

    def run(batches):
        letters, known = Letters(), Model(*shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = _spans(text.as_py() or "", known, letters, penalty) if known.languages else []
                sizes = np.bincount([s[0] for s in spans], [s[3] for s in spans]) if spans else np.zeros(1)
                rows.append((known.languages[int(sizes.argmax())] if spans else "und", float(sizes.max() / max(1, sizes.sum())),
                             [{"language": known.languages[k], "start": a, "end": b} for k, a, b, _ in spans]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()),
                pa.array([r[2] for r in rows], pa.list_(pa.struct([("language", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
            ], ["id", "language", "score", "spans"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "id long, language string, score double, spans array<struct<language:string,start:long,end:long>>")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document of ``documents``, learned from four fifths of them.

    ``held_out`` marks the rest: those with a CRC-32 of the id's digits that 5 divides.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(docs, learn(docs.where(~held_out))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", F.size("spans").alias("n_spans"))
