"""Words and hashed word shingles of a text.

Words are maximal runs of anything but the ASCII blanks (space and 0x09 to
0x0D), with A-Z lower-cased.  Both rules touch single bytes only, so a text is
hashed as one NumPy pass over its UTF-8 bytes: a word's hash is the difference
of two prefix sums of a polynomial over 64-bit byte codes, brought back to the
word's start by the inverse power.  Equal words have equal hashes in every
process and on every machine.
"""

from __future__ import annotations

import re

import numpy as np

#: Words as a regular expression, for Spark SQL and Python alike.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5  # odd, and one less is divisible by four only


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


_CODE = mix(np.arange(1, 257, dtype=U64))
_CODE[65:91] = _CODE[97:123]  # A-Z as a-z
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_PLACE = mix(np.arange(1001, 1065, dtype=U64)) | U64(1)
_power = {"up": _powers(_BASE, 1 << 14), "down": _powers(pow(_BASE, -1, 1 << 64), 1 << 14)}


#: Bytes that are hashed at a time, so that a long text needs little memory.
_PART = 1 << 16
_blank = re.compile(rb"[\x20\x09-\x0D]")


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of ``text``, in order; none for null."""
    data, parts, start = (text or "").encode("utf-8", "surrogatepass"), [np.empty(0, U64)], 0
    while start < len(data):
        blank = _blank.search(data, start + _PART)
        end = blank.start() if blank else len(data)
        parts.append(_hash_part(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return parts[1] if len(parts) == 2 else np.concatenate(parts)


def _hash_part(data: np.ndarray) -> np.ndarray:
    if len(data) > len(_power["up"]):
        size = 2 * len(data)
        _power.update(up=_powers(_BASE, size), down=_powers(pow(_BASE, -1, 1 << 64), size))
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_CODE[data] * _power["up"][:len(data)], dtype=U64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power["down"][starts])


def shingle_hashes(text: str | None, k: int) -> np.ndarray:
    """Hashes of the ``k``-word shingles in order, repeats included.

    A text with fewer than ``k`` words has one shingle, all of its words; a
    null text or one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(k, len(words))
    n = len(words) - width + 1
    out = np.full(n, U64(width))
    for i in range(width):
        out += words[i:i + n] * _PLACE[i % len(_PLACE)]
    return mix(out)
