"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

BPE's result for a prefix of a word ends in one certain token, and dropping
that token leaves BPE's result for a shorter prefix.  So it is enough to store
the last token of every prefix.  An automaton over the vocabulary lists the
tokens that end at a position; the right one is the one that may follow the
last token of the prefix before it.  Whether two tokens may stand side by side
depends on the two alone: undo their merges, latest first, and see whether BPE
would have merged the pieces that touch before either was merged away.  The
ids are read off by following the last tokens back.  The time is linear in a
word's length, whatever its merges.

Spark splits the texts into tasks; each Python worker remembers the words it
has encoded, up to a bound.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space; what lies between is encoded word by word.
BLANKS = "\\t-\\r \x85\xa0  -     　"
#: Words, or token pairs, that a worker remembers; the first ones, which are the frequent ones.
REMEMBERED = 200_000


#: Marks that often follow a word; the tokenizers split them off it.
MARKS = ".,;:!?%$&*#|"


def runs_pattern(before: str, blanks: str) -> re.Pattern:
    """A pattern for the runs that are encoded on their own: a word of Latin letters (after ``before``),
    the marks at its end, other text without blanks, and what ``blanks`` matches."""
    ends = f"(?=[{BLANKS}]|$)"
    word = f"{before}[A-Za-zÀ-ÖØ-öø-įı-ſ]+(?=[{MARKS}{BLANKS}]|$)"
    return re.compile(f"{word}|[{MARKS}]+{ends}|{before}[^{BLANKS}]+{blanks}")


def join_known(words: list[str], known: dict[str, bytes], encode: Callable[[list[str]], Iterable[bytes]]) -> bytes:
    """The codes of ``words`` in a row, from ``known`` or else from ``encode``, whose results ``known`` keeps while it has room."""
    if new := list(set(words).difference(known)):
        codes = dict(zip(new, encode(new), strict=True))
        if len(known) + len(new) > REMEMBERED:
            return b"".join([codes[w] if w in codes else known[w] for w in words])
        known.update(codes)
    return b"".join(map(known.__getitem__, words))


class PrefixBpe:
    """Encoder for a ``tokenizers`` file that has a BPE model with an end-of-word suffix and drops white space."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix or spec.get("decoder") or model.get("dropout") or model.get("byte_fallback"):
            raise ValueError(f"{path}: only plain BPE models with an end-of-word suffix and no decoder are supported")
        rules = {**spec, "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        library = Tokenizer.from_str(json.dumps(rules))  # it only normalises and splits
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        vocab = model["vocab"]
        self.names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.size = max(self.names) + 1
        self.halves: dict[int, int] = {}  # a pair of tokens is one number: left * size + right
        self.made: dict[int, int] = {}
        self.rank: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = vocab[left + right], vocab[left] * self.size + vocab[right]
            if token in self.made or max(self.made.get(vocab[t], -1) for t in (left, right)) >= rank:
                raise ValueError(f"{path}: merge {rank} does not build one new token from earlier ones")
            self.halves[token], self.made[token], self.rank[pair] = pair, rank, rank
        self.tokens = ahocorasick.Automaton()
        for token, i in vocab.items():
            shown = self._closed(token[:-len(self.suffix)]) if token.endswith(self.suffix) else token
            self.tokens.add_word(shown, (len(shown), i))
        self.tokens.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _closed(word: str) -> str:
        """A word with its end marked; a line feed is in no token of a byte-level alphabet."""
        return word + "\n"

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they stand side by side."""
        until = len(self.made) + 1  # the two pieces stay neighbours up to this rank
        while self.rank.get(left * self.size + right, until) >= until:
            by_left, by_right = self.made.get(left, -1), self.made.get(right, -1)
            if by_left < 0 and by_right < 0:
                return True
            if by_left > by_right:
                until, left = by_left, self.halves[left] % self.size
            else:  # at equal rank BPE merges from the left, so the touching pair would win
                until, right = by_right + 1, self.halves[right] // self.size
        return False

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-token, given in the vocabulary's alphabet."""
        text, pairs, size = self._closed(piece), self.pairs, self.size
        last = [-1] * (len(text) + 1)  # the last token of every prefix, and where it begins
        begins = [0] * (len(text) + 1)
        for end, (length, token) in self.tokens.iter(text):
            end += 1
            if last[end] < 0:
                before = end - length
                if before:
                    left = last[before]
                    if left < 0:
                        continue
                    fits = pairs.get(left * size + token)
                    if fits is None:
                        fits = self.may_follow(left, token)
                        if len(pairs) < REMEMBERED:
                            pairs[left * size + token] = fits
                    if not fits:
                        continue
                last[end], begins[end] = token, before
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = begins[at]
        return ids[::-1]

    def _pieces(self, word: str) -> list[str]:
        """Pre-tokens of a word without special tokens.

        Latin letters followed by marks, by far the most common case, are split
        here; the library splits the rest.
        """
        letters = word.rstrip(MARKS)
        if letters.isalpha() and max(letters) < "\u0180" and "\u0130" not in letters:
            shown = letters.lower()
            if not shown.isascii():
                shown = shown.encode().decode("latin-1").translate(_BYTE_NAMES)
            return [shown, word[len(letters):]] if len(letters) < len(word) else [shown]
        return [piece for piece, _ in self.split(self.normalize(word))]

    def encode_word(self, word: str) -> bytes:
        """Ids of a run without white space, as 32-bit integers."""
        ids, at = array("i"), 0
        for found in [*self.special_pattern.finditer(word), None]:
            part = word[at:found.start() if found else None]
            for piece in self._pieces(part) if part else ():
                known = self.pieces.get(piece)
                if known is None:
                    known = self.encode_piece(piece)
                    if len(self.pieces) < REMEMBERED // 4:
                        self.pieces[piece] = known
                ids.extend(known)
            if found:
                ids.append(self.special[found[0]])
                at = found.end()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        return join_known(_WORD.findall(text), self.words, lambda new: map(self.encode_word, new))


#: Byte-level alphabets name the bytes that have no visible character from U+0100 on, in order.
_BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_WORD = runs_pattern("", "")


@lru_cache(maxsize=4)
def load(path: str) -> PrefixBpe:
    """A worker's encoder for a tokenizer file."""
    return PrefixBpe(path)


def decode_ids(ids: Iterable[int], names: dict[int, str]) -> str:
    """The text that the library gives without a decoder: token names joined by blanks."""
    return " ".join(map(names.__getitem__, ids))


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids of a whole text as little-endian unsigned 32-bit integers; none for null, empty and blank texts.

    ``tokenizer_path`` must name the same file on every machine.
    """

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(tokenizer_path)
        for texts in batches:
            yield pa.array([bpe.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode_texts(text)


def count(ids: Column) -> Column:
    """Number of encoded ids."""
    return (F.octet_length(ids) / 4).cast("bigint")


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Text of encoded ids, special tokens included; empty for null."""

    @F.arrow_udf("string")
    def decode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = load(tokenizer_path).names
        for coded in batches:
            yield pa.array([decode_ids(np.frombuffer(x.as_py() or b"", "<u4").tolist(), names) for x in coded], pa.string())

    return decode_texts(ids)


def encode_and_decode(text: Column, tokenizer_path: str) -> Column:
    """A struct of a text's ids as an array of integers, and the text that they decode to, in one step."""

    @F.arrow_udf("ids array<int>, decoded string")
    def code_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(tokenizer_path)
        for texts in batches:
            coded = [np.frombuffer(bpe.encode(t.as_py() or ""), "<i4") for t in texts]
            ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *coded])))
            yield pa.StructArray.from_arrays([ids, pa.array([decode_ids(x.tolist(), bpe.names) for x in coded], pa.string())], ["ids", "decoded"])

    return code_texts(text)
