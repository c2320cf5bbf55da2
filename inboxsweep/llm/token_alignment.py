"""Token ids of two tokenizers for the same texts, aligned, and how often each pair of ids meets.

Each text, with a space before it, is encoded by a byte-level BPE vocabulary (A) and by a
SentencePiece model (B).  Both give tokens that end at known byte offsets.  Where an A token and a
B token end together, a group ends.  `align` finds the groups by diagonal run skipping: while one
token of A goes with one of B, the two lists of ends agree at a constant shift of their indices,
so ever longer pieces of them are compared at once.  Where they stop agreeing, the lists are
walked until they meet again, which gives a group of several tokens and the next shift.

Two tokens are linked if their bytes overlap.  Links are counted over all texts for each pair of
ids; a text's links are then weighed by these counts.

Null and empty texts have no tokens.  Neither have texts that a tokenizer changes, so that the bytes of
its tokens are not those of the text.  Repeated rows are texts of their own and all count.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.llm.byte_bpe import SPLIT_PATTERN
from inboxsweep.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs of ids that are counted or handed on together: about 100 MB of working memory.
BLOCK = 1_000_000

#: Most pairs of ids that are sent to all executors: those with at least this share of all links, 24 MB.
FREQUENT_PAIRS = 1_000_000


def align(a: list[int], b: list[int]) -> list[tuple[int, int, bool]]:
    """For two ascending lists with the same last item: positions up to which their items are grouped, step by step.

    With True, each item before the positions, from the last ones on, forms a group with one item of the other list;
    with False all of them are one group.
    """
    steps: list[tuple[int, int, bool]] = []
    at, shift, n = 0, 0, len(a)
    while True:
        start, size = at, 1
        while at < n and a[at : at + size] == b[at + shift : at + shift + size]:
            at += size
            size *= 2
        while size > 1 and at < n:  # they stop agreeing within the last piece: halve it until the place is found
            size //= 2
            if a[at : at + size] == b[at + shift : at + shift + size]:
                at += size
        at = min(at, n)
        if at > start:
            steps.append((at, at + shift, True))
        if at == n:
            return steps
        other = at + shift
        x, y = a[at], b[other]
        while x != y:
            if x < y:
                at += 1
                x = a[at]
            else:
                other += 1
                y = b[other]
        at, other = at + 1, other + 1
        steps.append((at, other, False))
        shift = other - at


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, then U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


class TwoTokenizers:
    """Ids of texts by both tokenizers; each unit of text is encoded once while it is remembered.

    The ids of the byte-level vocabulary must be in the order of its merges, so that they serve as ranks.
    """

    def __init__(self, bpe_path: str, piece_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(bpe_path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        letters, ids = byte_letters(), model["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{bpe_path}: ids are not in the order of merges")
        self.a_bytes = [b""] * (max(ids.values()) + 1)
        for token, k in ids.items():
            self.a_bytes[k] = bytes(letters[c] for c in token)
        ranks = {self.a_bytes[k]: k for k in [*sorted(ids.values())[:256], *merged]}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in names]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.a_names, self.b_names = ([str(k) for k in range(len(x))] for x in (self.a_bytes, self.b_bytes))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text`` with a space before it, by A and by B; none if one of them changes its bytes."""
        if text:
            a, b, data = self.bpe.encode_to_numpy(" " + text), self.pieces.encode(text, num_threads=1), b" " + text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a.tolist())) == data == b"".join(map(self.b_bytes.__getitem__, b)):
                return a.astype(np.int64), np.array(b)
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def links(self, a: np.ndarray, b: np.ndarray):
        """Groups of aligned tokens: their number and text; linked pairs of ids (``a * size of B + b``) and how often each is linked."""
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_text, b_text = [self.a_names[k] for k in a.tolist()], [self.b_names[k] for k in b.tolist()]
        parts, i, j = [], 0, 0
        for to_i, to_j, single in align(a_ends.tolist(), b_ends.tolist()):
            if single:
                parts += map("|".join, zip(a_text[i:to_i], b_text[j:to_j]))
            else:
                parts.append(",".join(a_text[i:to_i]) + "|" + ",".join(b_text[j:to_j]))
            i, j = to_i, to_j
        # Between two neighbouring ends, of whichever list, lie bytes of exactly one linked pair.
        in_a, in_b = np.zeros((2, a_ends[-1] + 1), np.int64)
        in_a[a_ends] = in_b[b_ends] = 1
        ends = np.flatnonzero(in_a | in_b)
        pairs = a[(np.cumsum(in_a) - in_a)[ends]] * len(self.b_bytes) + b[(np.cumsum(in_b) - in_b)[ends]]
        return len(parts), ";".join(parts), len(ends), *np.unique(pairs, return_counts=True)


ALIGNED = "row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _aligned(bpe: str, pieces: str):
    def run(batches):
        both = TwoTokenizers(SparkFiles.get(bpe), SparkFiles.get(pieces))
        nothing = np.empty(0, np.int64)

        def out(rows):
            columns = list(zip(*rows, strict=True))
            lists = []
            for values, kind in ((columns[7], np.int64), (columns[8], np.int32)):
                offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(kind))))
            numbers = [pa.array(c, pa.int64()) for c in columns[:6]]
            return pa.RecordBatch.from_arrays([*numbers, pa.array(columns[6], pa.string()), *lists],
                                              ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

        rows, held = [], 0
        for batch in batches:
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                a, b = both.encode(text.as_py() or "")
                if len(a):
                    n, groups, n_links, pairs, times = both.links(a, b)
                    rows.append((row, doc_id, len(a), len(b), n, n_links, hashlib.sha256(groups.encode()).hexdigest(), pairs, times))
                else:
                    rows.append((row, doc_id, 0, 0, 0, 0, "", nothing, nothing))
                held += len(rows[-1][7]) + 100
                if held >= BLOCK:
                    yield out(rows)
                    rows, held = [], 0
        if rows:
            yield out(rows)
    return run


def _summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with the sum of its times."""
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(times), len(found)).astype(np.int64)


def _counted(batches):
    """Links per pair of ids in one task, summed whenever ``BLOCK`` pairs are held."""
    keys, times, held = [], [], 0
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            keys.append(part.column(0).flatten().to_numpy())
            times.append(part.column(1).flatten().to_numpy())
            held += len(keys[-1])
            if held < BLOCK:
                continue
            total = _summed(keys, times)
            keys, times = [total[0]], [total[1]]
            held = len(total[0])
            if held > BLOCK // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in total], ["pair", "n"])
                keys, times, held = [], [], 0
    if keys:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(keys, times)], ["pair", "n"])


def _weighed(frequent):
    """Per row the links whose pair is among the frequent ones; then each of its other pairs as a row of its own."""
    def run(batches):
        known, counts, best = frequent.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                lengths = part.column(1).value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(part)), lengths)
                pairs, times = part.column(1).flatten().to_numpy(), part.column(2).flatten().to_numpy()
                at = np.searchsorted(known, pairs)
                at[at == len(known)] = 0
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                sums, highest = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                np.add.at(sums, owner[found], times[found] * counts[at[found]])
                np.add.at(highest, owner[found], times[found] * best[at[found]])
                rows, rest = part.column(0).to_numpy(), ~found
                none, zeros = pa.nulls(len(part), pa.int64()), np.zeros(int(rest.sum()), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(rows), none, none, pa.array(highest), pa.array(sums)],
                                                 ["row", "pair", "times", "n_best", "count_sum"])
                yield pa.RecordBatch.from_arrays([pa.array(rows[owner[rest]]), pa.array(pairs[rest]), pa.array(times[rest].astype(np.int64)),
                                                  pa.array(zeros), pa.array(zeros)], ["row", "pair", "times", "n_best", "count_sum"])
    return run


def align_texts(docs: DataFrame, bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its tokens, groups and links, and ``pairs`` of linked ids with the ``times`` they are linked."""
    spark = docs.sparkSession
    for path in (bpe_path, piece_path):
        spark.sparkContext.addFile(path)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_aligned(os.path.basename(bpe_path), os.path.basename(piece_path)), ALIGNED)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``(pair, n, best)``: links of each pair of ids over all texts, and whether no pair with the same B id has more."""
    counts = stored(aligned.select("pairs", "times").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    b_id = F.col("pair") % b_size
    most = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def weigh_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned``, a stored table, with ``n_best`` and ``count_sum``: a text's links whose pair is the best of its B id, and their counts' sum.

    Pairs with at least a millionth of all links are looked up in a broadcast table, which so has
    a million rows at most; the others are joined.
    """
    spark = aligned.sparkSession
    counts = stored(pair_counts(aligned, b_size), "counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * FREQUENT_PAIRS >= total
    table = counts.where(often).toPandas().sort_values("pair")
    frequent = spark.sparkContext.broadcast(tuple(table[c].to_numpy(np.int64) for c in ("pair", "n", "best")))
    weighed = stored(aligned.select("row", "pairs", "times").mapInArrow(
        _weighed(frequent), "row long, pair long, times long, n_best long, count_sum long"), "weighed")
    rare = (weighed.where("pair is not null").select("row", "pair", "times").join(counts.where(~often), "pair")
            .select("row", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
    sums = (weighed.where("pair is null").select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def token_alignments(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every text of ``documents``.

    ``tokenizers`` is the folder of both files, by default the one that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    bpe, pieces = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    aligned = stored(align_texts(docs, bpe, pieces), "aligned")
    size = SentencePieceProcessor(model_file=pieces).get_piece_size()
    return weigh_links(aligned, size).select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
