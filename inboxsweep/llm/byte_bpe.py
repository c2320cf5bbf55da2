"""Byte-level BPE token ids of texts, and back, by prefix dynamic programming.

The encoding of a byte string ends, for each of its prefixes, in exactly one token.  `BytePairs`
finds that last token for each prefix it needs: a token can follow an encoding only if the two tokens
at the seam are themselves the encoding of their joined bytes.  The ids of a text are its last token
after the ids of the prefix before it.  An append therefore only adds entries, and `Encoded`
re-encodes a text near an edit alone.  Results equal those of merging pairs by rank from scratch.

Null texts are encoded as empty.  A token id that the rank file lacks raises a ``KeyError``.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import sys
from itertools import chain
from types import ModuleType

import pyarrow as pa
import regex
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the vocabulary splits a text before any merge: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the pattern means it, and the runs that no match crosses: a word keeps the space before it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

#: How far beyond its end a match of the pattern looks.
LOOKAHEAD = 3

#: Runs of text, prefixes, and pairs of tokens, that a Python worker remembers before it starts afresh: about 120 MB.
REMEMBERED = 250_000

#: Bytes up to which a piece's prefixes are looked at only as its end needs them, and shared with other pieces.
SHORT = 200

#: Bytes of an ending by which the tokens that may come last are narrowed.
ENDING = 4

#: The lengths of tokens that are shorter than that.
FEW = tuple(range(ENDING - 1, 0, -1))

#: Token ids that are handed on together.
BLOCK = 1_000_000


def read_ranks(text: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines()) if token}


class _Runs(dict):
    """Ids of runs of text, each split and encoded once while it is remembered."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, run: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        word = run[1:] if run[0] == " " else run
        # A run of ASCII letters or of white space is one match.
        pieces = [run] if word.isalpha() and word.isascii() or run.isspace() else _split(run)
        piece = self.pairs.piece
        ids = piece(run) if len(pieces) == 1 else tuple(chain.from_iterable(map(piece, pieces)))
        if len(run) <= 64:
            self[run] = ids
        return ids


class BytePairs:
    """Encodes pieces of text, each by the last tokens of its prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        #: Tokens that merging their own bytes gives: only these can be part of a longer encoding.
        self.whole: dict[bytes, int] = {}
        #: The two tokens whose merge makes each of them.
        self._halves: dict[int, tuple[int, int]] = {}
        for token, rank in ranks.items():
            parts = self.merged(token, 2)
            if len(parts) <= 2:
                self.whole[token] = rank
            if len(parts) == 2:
                self._halves[rank] = parts
        #: The lengths of those that may end a text with given last bytes, the longest first.
        self._sizes: dict[bytes, tuple[int, ...]] = {}
        for token in sorted(self.whole, key=len):
            if len(token) >= ENDING:
                sizes = self._sizes.get(token[-ENDING:], FEW)
                if sizes[0] < len(token):
                    self._sizes[token[-ENDING:]] = (len(token), *sizes)
        #: Whether merges come in the order of their ranks: each token ranks after its halves.
        self._in_order = all(max(halves) < rank for rank, halves in self._halves.items())
        self.forget()

    def forget(self) -> None:
        """Forget the texts and seams met so far."""
        self._seams: dict[tuple[int, int], bool] = {}
        self._short: dict[bytes, tuple[int, ...]] = {}
        self._runs = _Runs(self)

    def merged(self, data: bytes, least: int = 1) -> tuple[int, ...]:
        """Ids of a short byte string, by merging its lowest-ranked pair while one can merge and over ``least`` parts are left."""
        rank, never = self.ranks.get, 1 << 40
        parts = [data[k : k + 1] for k in range(len(data))]
        costs = [rank(data[k : k + 2], never) for k in range(len(data) - 1)]
        while len(costs) >= least and (lowest := min(costs)) < never:
            at = costs.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            if at:
                costs[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(costs):
                costs[at] = rank(parts[at] + parts[at + 1], never)
        return tuple(self.ranks[p] for p in parts)

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding.

        Goes back through the merges that made the two, the latest first.  Whatever then meets at the
        seam must not have merged before the merge just undone; of equal merges the left one comes first.
        """
        if not self._in_order:
            return self.merged(self.tokens[left] + self.tokens[right]) == (left, right)
        rank, token, halves, until = self.ranks.get, self.tokens, self._halves.get, 1 << 40
        while rank(token[left] + token[right], until) >= until:
            before, after = halves(left), halves(right)
            if before and (left > right or not after):
                until, left = left, before[1]
            elif after:
                until, right = right + 1, after[0]
            else:
                return True
        return False

    def seam(self, left: int, right: int) -> bool:
        """Find out, and remember, whether ``right`` can follow ``left``."""
        if len(self._seams) >= REMEMBERED:
            self._seams.clear()
        known = self._seams[left, right] = self.follows(left, right)
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data``, from where it ends."""
        whole, known = self.whole.get, self._seams.get
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                rank = whole(data[start:end])
                if rank is None:
                    continue
                follows = not start or known((last[start - 1], rank))
                if follows is None:
                    follows = self.seam(last[start - 1], rank)
                if follows:
                    last.append(rank)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")
        return last

    def short(self, data: bytes) -> tuple[int, ...]:
        """Ids of a short byte string: its last token after the ids of the prefix before it, each remembered."""
        whole, known, found = self.whole.get, self._seams.get, self._short
        for size in self._sizes.get(data[-ENDING:], FEW):
            rank = whole(data[-size:])
            if rank is None or size > len(data):
                continue
            if size < len(data):
                prefix = data[:-size]
                before = found.get(prefix) or self.short(prefix)
                follows = known((before[-1], rank))
                if not follows and (follows is not None or not self.seam(before[-1], rank)):
                    continue
                ids = found[data] = (*before, rank)
            else:
                ids = found[data] = (rank,)
            return ids
        raise ValueError(f"the vocabulary has no token for byte {data[-1]}")

    def piece(self, text: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        data = text.encode()
        rank = self.ranks.get(data)
        if rank is not None:
            return (rank,)
        end = len(data)
        if end <= SHORT:
            if len(self._short) >= REMEMBERED:
                self._short.clear()
            return self._short.get(data) or self.short(data)
        last, ids = self.extend(data, []), []
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return list(chain.from_iterable(map(self._runs.__getitem__, _runs(text))))

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_runs = re.compile(RUNS).findall
_split = regex.compile(SPLIT_PATTERN).findall
_matches = regex.compile(SPLIT_PATTERN).finditer


class Encoded:
    """A text with its ids, which follow edits without encoding the text again."""

    def __init__(self, pairs: BytePairs, text: str = ""):
        self.pairs, self.text = pairs, ""
        self._starts: list[int] = []
        self._ids: list[tuple[int, ...]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return list(chain.from_iterable(self._ids))

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``."""
        shift = len(text) - (end - start)
        self.text = self.text[:start] + text + self.text[end:]
        ends = [*self._starts[1:], len(self.text) - shift]
        keep = bisect.bisect_right(ends, start - LOOKAHEAD) if self._starts else 0  # these matches saw nothing of the edit
        old = {s + shift: k for k, s in enumerate(self._starts) if s >= end}
        starts, ids, rest = self._starts[:keep], self._ids[:keep], None
        for m in _matches(self.text, self._starts[keep] if keep < len(self._starts) else (ends[-1] if keep else 0)):
            if m.start() >= start + len(text) and m.start() in old:
                rest = old[m.start()]  # from here on the matches are the former ones
                break
            starts.append(m.start())
            ids.append(self.pairs.piece(m.group()))
        if rest is not None:
            starts += [s + shift for s in self._starts[rest:]]
            ids += self._ids[rest:]
        self._starts, self._ids = starts, ids


def _pairs(name: str) -> BytePairs:
    """The vocabulary that Spark has sent to this worker, read once.

    Each task gets a new copy of this module, so what is to outlast the task is kept in one of its own.
    """
    kept = sys.modules.setdefault("_vocabularies_of_this_worker", ModuleType("_vocabularies_of_this_worker")).__dict__
    path = SparkFiles.get(name)
    if path not in kept:
        with open(path, "rb") as f:
            kept[path] = BytePairs(read_ranks(f.read()))
    return kept[path]


def _send(spark: SparkSession, ranks_path: str) -> str:
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def _blocks(rows, size, to_array, names):
    """Record batches of ``(key, value)`` rows, each ended once it holds ``BLOCK`` items."""
    keys, values, held = [], [], 0
    for key, value in rows:
        keys.append(key)
        values.append(value)
        held += size(value)
        if held >= BLOCK:
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), to_array(values)], names)
            keys, values, held = [], [], 0
    if keys:
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), to_array(values)], names)


def _numbers(values: pa.Array) -> list[int]:
    """The items of ``values``, by way of NumPy: Arrow's ``to_pylist`` makes an object of its own for each first."""
    return values.to_numpy(zero_copy_only=False).tolist()


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, token_ids)`` for each row of ``docs``, by the rank file at ``ranks_path``."""
    name = _send(docs.sparkSession, ranks_path)

    def run(batches):
        pairs = _pairs(name)
        rows = ((doc_id, pairs.encode(text.as_py() or "")) for batch in batches
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        try:
            yield from _blocks(rows, len, lambda v: pa.array(v, pa.list_(pa.int32())), ["id", "token_ids"])
        finally:
            pairs.forget()  # the worker may next run a task of another kind

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(id, token_ids, decoded)`` for each row of ``encoded``: the bytes that its ids stand for."""
    name = _send(encoded.sparkSession, ranks_path)

    def run(batches):
        pairs = _pairs(name)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                decoded = [pairs.decode(_numbers(ids.values) if ids.is_valid else ()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], ["id", "token_ids", "decoded"])

    return encoded.select("id", "token_ids").mapInArrow(run, "id long, token_ids array<int>, decoded binary")


def token_digests(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every document of ``documents``, with digests of its ids and of the bytes decoded from them.

    ``ranks_path`` is by default the multilingual rank file in the folder that TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, ranks_path), ranks_path).select(
        F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
