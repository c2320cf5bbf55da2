"""Document fingerprints by consistent weighted sampling.

A document is a weighted set: its pairs of neighbouring words, each weighted by how often it
occurs (a text of one word is that word).  Each of ``SAMPLES`` samples draws one term in
proportion to its weight, and draws alike for alike documents: two fingerprints agree in a sample
with the probability of the sets' generalised Jaccard similarity (sum of smaller weights over sum
of larger ones).  For a term of weight w, with r and c from Gamma(2, 1) and b uniform, all fixed
by the term and the sample, t = floor(ln w / r + b) and the term's value is ln c - r (t - b + 1);
the smallest value is the sample.

Equal texts have equal fingerprints.  Null texts and texts without words all have the fingerprint
of the empty set, which agrees with itself alone.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxsweep.llm.common import WordHashes, mix, shingles

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Samples in a fingerprint: likeness has a standard error of at most 0.0625.
SAMPLES = 64

#: Hexadecimal digits of a sample: two different samples agree once in 65,536.
DIGITS = 4

#: Terms whose values are compared together: about 1 MB.
BLOCK = 1 << 9

#: What tells the samples' random numbers apart.
SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))[:, None]


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from unsigned integers of any size."""
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(0.5 ** (8 * bits.itemsize))


def _draw(terms: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The least value of each sample as a power of e, and a hash of the term and the t that it belongs to.

    With u and v uniform, r = -ln(u v) and b = ln v / ln(u v) have the distributions they need, and
    the value becomes ln(c u) - r t.  For terms that occur once (no ``weights``) t is 0.
    """
    bits = mix(terms + SALTS)
    u, parts = _uniform(bits.view(np.uint32)[:, 1::2]), bits.view(np.uint16)
    values = -np.log(_uniform(parts[:, ::4]) * _uniform(parts[:, 1::4])) * u
    if weights is None:
        at = values.argmin(axis=1)
        return values[np.arange(SAMPLES), at], mix(terms[at])
    ln_v = np.log(_uniform(mix(bits).view(np.uint32)[:, 1::2]))
    r = np.maximum(-np.log(u) - ln_v, np.float32(1e-9))
    t = np.floor((np.log(weights).astype(np.float32) - ln_v) / r)
    values *= np.exp(-r * t)
    at = values.argmin(axis=1)
    return values[np.arange(SAMPLES), at], mix(terms[at] + t[np.arange(SAMPLES), at].astype(np.uint64))


class Sampler:
    """Draws fingerprints; a term's random numbers come from its whole hash, so every instance has the same."""

    def __init__(self):
        self.hashes = WordHashes()

    def fingerprint(self, text: str) -> str:
        terms, weights = np.unique(shingles(self.hashes.of(text.encode()), 2), return_counts=True)
        least, drawn = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
        one = weights == 1
        for own, counts in ((terms[one], None), (terms[~one], weights[~one])):
            for at in range(0, len(own), BLOCK):
                values, found = _draw(own[at : at + BLOCK], None if counts is None else counts[at : at + BLOCK])
                drawn = np.where(values < least, found, drawn)
                least = np.minimum(values, least)
        return (drawn >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` without the text columns named in ``texts``, each replaced by a fingerprint column.

    ``texts`` maps text columns to the names of their fingerprints.
    """
    kept = [c for c in docs.columns if c not in texts]
    schema = docs.select(*kept, *(F.lit("").alias(name) for name in texts.values())).schema

    def run(batches):
        sampler, recent = Sampler(), {}
        for batch in batches:
            columns = [[] for _ in texts]
            for row in range(len(batch)):
                own = [batch.column(k)[row].as_py() or "" for k in range(len(texts))]
                recent = {text: recent.get(text) or sampler.fingerprint(text) for text in own}  # neighbours often share a text
                for column, text in zip(columns, own, strict=True):
                    column.append(recent[text])
            arrays = [*batch.columns[len(texts):], *(pa.array(c, pa.string()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.select(*texts, *kept).mapInArrow(run, schema)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of samples in which two fingerprints agree, 0 to 1."""
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))

    def same(k: Column) -> Column:
        at, length = k * DIGITS + 1, F.lit(DIGITS)
        return (one.substr(at, length) == other.substr(at, length)).cast("int")

    agreed = F.aggregate(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), F.lit(0), lambda n, k: n + same(k))
    return agreed / F.lit(float(SAMPLES))
