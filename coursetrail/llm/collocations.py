r"""Phrases whose words occur together more often than their parts suggest.

Counts of phrases are kept in weighted acyclic automata: an arc carries a word
and how often the phrase up to it occurs, and states from which the same words
lead on with the same counts are stored once.

Every task builds automata from the sorted phrases of the texts it reads, one
for each range of prefixes (ranges of a hash of the first two words, so no word
is frequent enough to crowd one).  The automata of a range are united, which
sums their counts, and lose what is rare in all texts.  The counts of a
phrase's parts are then found by walking the automata of the parts' ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.llm.words import U64, mix
from coursetrail.session import materialize

#: Characters of text for each range of prefixes, words that a task counts at a time, and phrases that wait to be united.
RANGE_CHARS, COUNT_WORDS, UNITE_PHRASES = 1 << 23, 1 << 21, 1 << 21
#: Bytes between words, and bytes that also end a phrase.
_BLANKS, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(_BLANKS)], _KIND[list(_BREAKS)] = 1, 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LOW = U64(0xFFFFFFFF)

#: Phrases by length: the place of the phrase without its last word in the list before, the last word's number, and the count; sorted.
Phrases = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class Automaton:
    """Arcs by state, sorted by word, with the words they are numbered by; the last state is the start."""

    letters: np.ndarray
    word_ends: np.ndarray
    state_ends: np.ndarray
    word: np.ndarray
    count: np.ndarray
    target: np.ndarray

    @property
    def words(self) -> pa.Array:
        ends = np.concatenate([[0], self.word_ends]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(self.word_ends), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(self.letters))])

    @property
    def total(self) -> int:
        """How often phrases of one word occur."""
        return int(self.count[self.state_ends[-2]:].sum())


_TYPES = {"letters": np.uint8, "word_ends": np.uint32, "state_ends": np.uint32, "word": np.uint32, "count": np.int64, "target": np.uint32}
_FIELDS = [f.name for f in fields(Automaton)]
_SCHEMA = "lang string, part int, n bigint, " + ", ".join(f"{f} binary" for f in _FIELDS)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` with A-Z lower-cased, and whether each starts a new piece."""
    texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), *pa.array(["\n", ""], pa.large_string()))
    start, end = np.frombuffer(texts.buffers()[1], np.int64)[[texts.offset, texts.offset + len(texts)]]
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[start:end]] if end > start else np.empty(0, np.uint8)
    kind = _KIND[data]
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = kind > 0
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = np.zeros(len(edges) // 2 + 1, np.int64), edges[1::2]
    np.cumsum(ends - edges[::2], out=starts[1:])
    breaks = np.cumsum(kind == 2, dtype=np.int32)[edges[::2]] if len(edges) else np.empty(0, np.int32)
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(starts), pa.py_buffer(data[kind == 0])])
    return words, np.diff(breaks, prepend=-1) != 0


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in order, the sums of their counts, and for every key its place among them."""
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=keys[order[:1]] + U64(1)) != 0
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return keys[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0], place


def count_phrases(words: np.ndarray, new_piece: np.ndarray, longest: int) -> Phrases:
    """Phrases of up to ``longest`` words in a run of word numbers."""
    at, node, out = np.arange(len(words)), np.zeros(len(words), np.int64), []
    for length in range(longest):
        if length:
            on = at + length < len(words)
            on[on] = ~new_piece[at[on] + length]
            at, node = at[on], node[on]
        keys, counts, node = _sum(node.astype(U64) << U64(32) | words[at + length].astype(U64), np.ones(len(at), np.int64))
        out.append(((keys >> U64(32)).astype(np.int64), (keys & _LOW).astype(np.int64), counts))
    return out


def pack(words: pa.Array, phrases: Phrases) -> Automaton:
    """The automaton of ``phrases``; equal states of a length are one."""
    used = np.unique(np.concatenate([word for _, word, _ in phrases]))
    words = words.take(pa.array(used))
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
    states, arcs, target = 1, [], np.zeros(len(phrases[-1][0]), np.int64)
    ends = [np.zeros(1, np.int64)]
    for length in reversed(range(len(phrases))):
        parent, word, count = phrases[length]
        word = np.searchsorted(used, word)
        starts = np.flatnonzero(np.diff(parent, prepend=-1))
        above = np.zeros(len(phrases[length - 1][0]) if length else 1, np.int64)
        if len(starts):
            size = np.diff(starts, append=len(parent))
            sign = np.add.reduceat(mix(mix(mix(word.astype(U64)) + count.astype(U64)) + target.astype(U64)), starts)
            _, first, like = np.unique(sign, return_index=True, return_inverse=True)
            # A state joins the first with its sign if all arcs agree; states whose signs agree by chance stay apart.
            other = np.minimum(np.repeat(starts[first[like]] - starts, size) + np.arange(len(parent)), len(parent) - 1)
            agrees = np.logical_and.reduceat((word == word[other]) & (count == count[other]) & (target == target[other]), starts) & (size == size[first[like]])
            own = ~agrees
            own[first] = True
            number = np.cumsum(own) - 1
            above[parent[starts]] = states + np.where(own, number, number[first[like]])
            keep = np.repeat(own, size)
            arcs.append((word[keep], count[keep], target[keep]))
            ends.append(ends[-1][-1] + np.cumsum(size[own]))
            states += int(own.sum())
        target = above
    word, count, target = (np.concatenate(x) for x in zip(*arcs, strict=True))
    columns = (np.frombuffer(b"".join(words.to_pylist()), np.uint8), np.cumsum(sizes), np.concatenate(ends), word, count, target)
    return Automaton(*(c.astype(t) for c, t in zip(columns, _TYPES.values(), strict=True)))


def unpack(automaton: Automaton) -> Phrases:
    """The phrases that ``pack`` was given, with words numbered as in the automaton."""
    first = np.concatenate([[0], automaton.state_ends]).astype(np.int64)
    states, out = np.array([len(automaton.state_ends) - 1]), []
    while True:
        size = first[states + 1] - first[states]
        if not size.any():
            return out
        arcs = np.repeat(first[states] - np.cumsum(size) + size, size) + np.arange(size.sum())
        out.append((np.repeat(np.arange(len(states)), size), automaton.word[arcs].astype(np.int64), automaton.count[arcs]))
        states = automaton.target[arcs].astype(np.int64)


def unite(automata: list[Automaton], least: int = 0) -> Automaton | None:
    """One automaton with the summed counts; phrases that occur less than ``least`` times go unless others continue them."""
    encoded = pa.concat_arrays([a.words for a in automata]).dictionary_encode()
    numbers = np.split(encoded.indices.to_numpy().astype(U64), np.cumsum([len(a.word_ends) for a in automata])[:-1])
    shards, out = [unpack(a) for a in automata], []
    places = [np.zeros(1, np.int64) for _ in shards]
    for length in range(max(len(s) for s in shards)):
        parts = [s[length] if length < len(s) else (np.empty(0, np.int64),) * 3 for s in shards]
        keys = [place[parent].astype(U64) << U64(32) | number[word] for place, number, (parent, word, _) in zip(places, numbers, parts, strict=True)]
        keys, counts, place = _sum(np.concatenate(keys), np.concatenate([count for _, _, count in parts]))
        places = np.split(place, np.cumsum([len(p[0]) for p in parts])[:-1])
        out.append(((keys >> U64(32)).astype(np.int64), (keys & _LOW).astype(np.int64), counts))
    for length in reversed(range(len(out))):
        parent, word, count = out[length]
        stays = count >= least
        if length + 1 < len(out):
            stays[out[length + 1][0]] = True
            out[length + 1] = (np.cumsum(stays)[out[length + 1][0]] - 1, *out[length + 1][1:])
        out[length] = (parent[stays], word[stays], count[stays])
    while out and not len(out[-1][0]):
        out.pop()
    return pack(encoded.dictionary, out) if out else None


def look_up(automaton: Automaton, phrases: pa.Array) -> np.ndarray:
    """How often ``phrases`` (words with a space between them) occur."""
    words = pc.split_pattern(phrases.cast(pa.large_string()), " ")
    numbers = pc.fill_null(pc.index_in(words.flatten().cast(pa.large_binary()), automaton.words), -1).to_numpy()
    first = words.offsets.to_numpy()
    first, size = first[:-1] - first[0], np.diff(first)
    ends = automaton.state_ends.astype(np.int64)
    arcs = np.repeat(np.arange(len(ends), dtype=U64), np.diff(ends, prepend=0)) << U64(32) | automaton.word.astype(U64)
    states, found = np.full(len(phrases), len(ends) - 1), np.zeros(len(phrases), np.int64)
    for length in range(int(size.max(initial=0))):
        walks = np.flatnonzero((size > length) & (states > 0))
        number = numbers[first[walks] + length]
        key = states[walks].astype(U64) << U64(32) | np.maximum(number, 0).astype(U64)
        arc = np.minimum(np.searchsorted(arcs, key), len(arcs) - 1)
        known = (arcs[arc] == key) & (number >= 0)
        found[walks] = np.where(known & (size[walks] == length + 1), automaton.count[arc], 0)
        states[walks] = np.where(known, automaton.target[arc], 0)
    return found


def _range_of(phrase: Column, ranges: int) -> Column:
    """The range of a phrase's prefix; tasks use the same rule."""
    words = F.split(phrase, " ")
    return F.pmod(F.crc32(words[0]) * 31 + F.coalesce(F.crc32(F.get(words, F.lit(1))), F.lit(0)), F.lit(ranges)).cast("int")


def _by_range(words: pa.Array, phrases: Phrases, ranges: int) -> Iterator[tuple[int, Automaton]]:
    """Automata of the phrases in every range.  Words that only lead to a range's phrases count 0 there."""
    sums = np.array([crc32(w) for w in words.to_pylist()], np.int64)
    owner = [sums[phrases[0][1]] * 31 % ranges]
    if len(phrases) > 1:
        owner.append((sums[phrases[0][1][phrases[1][0]]] * 31 + sums[phrases[1][1]]) % ranges)
    for parent, _, _ in phrases[2:]:
        owner.append(owner[-1][parent])
    orders = [np.argsort(o, kind="stable") for o in owner]
    bounds = [np.searchsorted(o[order], np.arange(ranges + 1)) for o, order in zip(owner, orders, strict=True)]
    for part in range(ranges):
        chosen = [order[b[part]:b[part + 1]] for order, b in zip(orders, bounds, strict=True)]
        if len(chosen) > 1:
            chosen[0] = np.union1d(chosen[0], phrases[1][0][chosen[1]])
        if len(chosen[0]):
            out = [(np.zeros(len(chosen[0]), np.int64), phrases[0][1][chosen[0]], np.where(owner[0][chosen[0]] == part, phrases[0][2][chosen[0]], 0))]
            out += [(np.searchsorted(before, parent[own]), word[own], count[own]) for before, own, (parent, word, count) in zip(chosen, chosen[1:], phrases[1:], strict=False)]
            yield part, pack(words, out)


def _row(lang: str, part: int, n: int, automaton: Automaton) -> pa.RecordBatch:
    values = [pa.array([getattr(automaton, f).tobytes()], pa.binary()) for f in _FIELDS]
    return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([part], pa.int32()), pa.array([n], pa.int64()), *values], names=["lang", "part", "n", *_FIELDS])


def _automata(batch: pa.RecordBatch | pa.Table) -> Iterator[Automaton]:
    for row in zip(*(batch.column(f) for f in _FIELDS), strict=True):
        yield Automaton(*(np.frombuffer(x.as_py(), t) for x, t in zip(row, _TYPES.values(), strict=True)))


def phrase_counts(docs: DataFrame, longest: int, least: int, ranges: int) -> DataFrame:
    """Automata of all phrases that occur at least ``least`` times, by lang and part; n counts all words of the part.

    ``docs`` has lang and text.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def count(lang: str) -> Iterator[pa.RecordBatch]:
            words, pieces = zip(*held.pop(lang), strict=True)
            encoded = pa.concat_arrays(words).dictionary_encode()
            phrases = count_phrases(encoded.indices.to_numpy(), np.concatenate(pieces), longest)
            for part, automaton in _by_range(encoded.dictionary, phrases, ranges):
                yield _row(lang, part, 0, automaton)

        for batch in batches:
            for lang in batch.column("lang").unique():
                found = split_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                if len(found[0]):
                    held.setdefault(lang.as_py(), []).append(found)
            if sum(len(words) for parts in held.values() for words, _ in parts) >= COUNT_WORDS:
                for lang in list(held):
                    yield from count(lang)
        for lang in list(held):
            yield from count(lang)

    def unite_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, held, waiting = None, [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            frequent = unite(held, least) or Automaton(*(np.zeros(0, t) for t in _TYPES.values()))
            yield _row(*name, sum(a.total for a in held), frequent)

        for batch in batches:
            for lang, part, automaton in zip(batch.column("lang").to_pylist(), batch.column("part").to_pylist(), _automata(batch), strict=True):
                if name != (lang, part):
                    if held:
                        yield from finish()
                    name, held, waiting = (lang, part), [], 0
                held.append(automaton)
                waiting += len(automaton.word)
                if waiting > UNITE_PHRASES:
                    held, waiting = [unite(held)], 0
        if held:
            yield from finish()

    shards = docs.select("lang", "text").mapInArrow(build, _SCHEMA)
    return materialize(shards.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(unite_all, _SCHEMA), "phrase-counts")


def _listed(counts: DataFrame) -> DataFrame:
    """lang, phrase, size (in words) and a (the count) of all phrases of two and more words."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, automaton in zip(batch.column("lang").to_pylist(), _automata(batch), strict=True):
                if not len(automaton.word):
                    continue
                words, before = automaton.words.cast(pa.large_string()), None
                for size, (parent, word, count) in enumerate(unpack(automaton), 1):
                    last = words.take(pa.array(word))
                    before = last if before is None else pc.binary_join_element_wise(before.take(pa.array(parent)), last, pa.scalar(" ", pa.large_string()))
                    if size > 1:
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(word), pa.string()), before.cast(pa.string()), pa.array([size] * len(word), pa.int32()), pa.array(count)], names=["lang", "phrase", "size", "a"])

    return counts.mapInArrow(spell, "lang string, phrase string, size int, a bigint")


def _found(counts: DataFrame, phrases: DataFrame, ranges: int) -> DataFrame:
    """lang, phrase and count of ``phrases`` (lang, phrase), read from the automata of their ranges."""

    def answer(automata: pa.Table, asked: pa.Table) -> pa.Table:
        asked = asked.select(["lang", "phrase"])
        found = [look_up(a, asked["phrase"].combine_chunks()) for a in _automata(automata) if len(a.word)]
        return asked.append_column("count", pa.array(found[0] if found else np.zeros(len(asked), np.int64)))

    asked = phrases.distinct().withColumn("part", _range_of(F.col("phrase"), ranges))
    return counts.groupBy("lang", "part").cogroup(asked.groupBy("lang", "part")).applyInArrow(answer, "lang string, phrase string, count bigint")


def collocations(docs: DataFrame, *, lang: str = "lang", text: str = "text", longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut at ``.,;:!?`` and line ends, and phrases of 2 to ``longest``
    words lie between cuts.  ``a`` counts a phrase, overlaps included, and ``n``
    all words of the language.  A phrase is cut in two where this scores least:
    ``score`` is floor(1000000 a a / (l r)) for parts that occur ``l`` and ``r``
    times; the first such cut counts.  Phrases that occur less than ``least``
    times are left out, and so is a phrase inside a longer one that makes up
    ``covered`` percent of its count or more.  Equal scores rank by ``a``, then
    by phrase.  A null language is called und.  Null and empty texts have no
    words; repeated rows count as often as they occur, and other columns are
    ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    ranges = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_CHARS + 1
    counts = phrase_counts(docs, longest, least, ranges)
    phrases = materialize(_listed(counts).where(F.col("a") >= least), "phrases")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice(F.split("phrase", " "), at, n), " "))))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("_longer") * 100 < F.col("a") * covered, F.lit(True)))

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    cuts = materialize(cuts, "phrase-cuts")
    asked = cuts.select("lang", F.explode(F.array("first", "rest")).alias("phrase"))
    found = materialize(_found(counts, asked, ranges), "phrase-parts")
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    scored = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
        .withColumns({f"_{c}": x for c, x in exact.items()}).withColumn("score", F.expr("(1000000 * (_a * _a)) div (_l * _r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
