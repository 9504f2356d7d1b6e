"""Document fingerprints by consistent weighted sampling.

A document is a set of word shingles weighted by how often they occur.  Every
one of ``SAMPLES`` samples draws, per shingle, gamma and uniform variates that
depend on the shingle alone, and keeps the shingle with the least resulting
value.  Two documents keep the same shingle at the same weight level with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones; so the share of equal codes in
two fingerprints estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coursetrail.llm.words import U64, mix, shingle_hashes

#: Samples in a fingerprint, each kept as a code of 16 bits; words in a shingle.
SAMPLES, SHINGLE = 64, 5
#: The variates come from tables that different bits of a shingle's hash point into.
TABLE_BITS = 12
_BLOCK = 2048


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    """Per sample and table row: Gamma(2, 1) and uniform variates, their term at weight 1, and logarithms of other Gamma(2, 1) variates."""
    count = 5 * SAMPLES << TABLE_BITS
    a, b, c, d, e = ((mix(np.arange(1, count + 1, dtype=U64)) >> U64(11)) / 2.0**53 + 2.0**-54).reshape(5, SAMPLES, -1)
    gamma = -np.log(a * b)
    return tuple(x.astype(np.float32) for x in (gamma, e, gamma * (e - 1), np.log(-np.log(c * d))))


def fingerprint_text(text: str | None) -> str:
    """``SAMPLES`` codes of four hexadecimal digits; zeros for texts without words."""
    shingles, weights = np.unique(shingle_hashes(text, SHINGLE), return_counts=True)
    if not len(shingles):
        return "0000" * SAMPLES
    gamma, uniform, at_one, log_gamma = _tables()
    each = np.arange(SAMPLES)
    best, kept, levels = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, U64), np.zeros(SAMPLES, U64)
    for at in range(0, len(shingles), _BLOCK):
        part = shingles[at:at + _BLOCK]
        low = (part & U64((1 << TABLE_BITS) - 1)).astype(np.int64)
        high = (part >> U64(64 - TABLE_BITS)).astype(np.int64)
        value = np.take(at_one, low, axis=1) + np.take(log_gamma, high, axis=1)
        # A weight is rounded down to a random level of its own, which is 0 for weight 1.
        more = np.flatnonzero(weights[at:at + _BLOCK] > 1)
        level = np.zeros((SAMPLES, len(part)), np.float32) if len(more) else None
        if len(more):
            r = gamma[:, low[more]]
            level[:, more] = np.floor(np.log(weights[at + more]) / r + uniform[:, low[more]])
            value[:, more] -= r * level[:, more]
        least = value.argmin(axis=1)
        lower = value[each, least] < best
        best = np.where(lower, value[each, least], best)
        kept = np.where(lower, part[least], kept)
        levels = np.where(lower, level[each, least].astype(U64) if len(more) else U64(0), levels)
    codes = mix(kept + levels * U64(0x9E3779B97F4A7C15)) >> U64(48)
    return codes.astype(">u2").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; equal texts have equal fingerprints, and null counts as empty."""
    return fingerprint_each(F.array(text))[0]


def fingerprint_each(texts: Column) -> Column:
    """The fingerprints of an array of texts.  A text that the row before has, too, is read once."""

    @F.arrow_udf("array<string>")
    def sample(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str | None, str] = {}
        for rows in batches:
            out = []
            for row in rows:
                known = {text: known.get(text) or fingerprint_text(text) for text in row.as_py()}
                out.append([known[text] for text in row.as_py()])
            yield pa.array(out, pa.list_(pa.string()))

    return sample(texts)


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprinted texts, 0 to 1; null if either is null."""
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: F.substr(a, 4 * i + 1, F.lit(4)) == F.substr(b, 4 * i + 1, F.lit(4)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / SAMPLES)
