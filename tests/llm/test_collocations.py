import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from helpers_llm import odd_documents

from coursetrail.llm import collocations as C


def plain_collocations(rows, least, top, longest=3, covered=50):
    """The same result from whole lists of phrases."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", " ".join(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if " " in k[1] and a >= least}
    scored = []
    for (lang, phrase), a in frequent.items():
        if any(k[0] == lang and k[1] != phrase and f" {phrase} " in f" {k[1]} " and 100 * b >= covered * a for k, b in frequent.items()):
            continue
        words, cuts = phrase.split(" "), []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        scored.append((lang, phrase, a, left, right, totals[lang], score))
    out = []
    for lang in totals:
        best = sorted((s for s in scored if s[0] == lang), key=lambda s: (-s[6], -s[2], s[1].encode()))
        out += [(s[0], i, *s[1:]) for i, s in enumerate(best[:top], 1)]
    return sorted(out)


def test_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(C, "COUNT_WORDS", 500)
    monkeypatch.setattr(C, "UNITE_PHRASES", 300)
    monkeypatch.setattr(C, "RANGE_CHARS", 4000)
    draw = random.Random(1)
    names = ["the", "The", "of", "Éa", "é", "x\x1c", "new", "york", "city", "a\xa0b", "日本"]
    rows = []
    for _ in range(300):
        words = [draw.choice(names[:draw.choice([3, 11])]) for _ in range(draw.randrange(40))]
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " new york city "]) for w in words)
        rows.append((draw.choice(["en", "en", "de", None]), text))
    table = spark.createDataFrame([*rows, ("en", None), ("fr", "")], "lang string, text string").repartition(4)
    for least, top in ((3, 2000), (10, 7)):
        found = C.collocations(table, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == plain_collocations(rows, least, top)


def test_automata_keep_counts_and_share_states():
    words = pa.array([b"a", b"b", b"c", b"d"], pa.large_binary())
    run = np.array([0, 2, 3, 1, 2, 3], np.int32)  # a c d, b c d
    phrases = C.count_phrases(run, np.array([i in (0, 3) for i in range(6)]), 3)
    automaton = C.pack(words, phrases)
    assert len(automaton.word) == 7 < sum(len(count) for _, _, count in phrases) == 9  # "a" and "b" lead on alike
    assert all((x == y).all() for one, two in zip(phrases, C.unpack(automaton), strict=True) for x, y in zip(one, two, strict=True))
    asked = pa.array(["a c d", "b c", "c", "d", "c a", "x", "a x", "a c d d", "a"])
    assert C.look_up(automaton, asked).tolist() == [1, 1, 2, 2, 0, 0, 0, 0, 1]
    double = C.unite([automaton, automaton], least=4)
    assert C.look_up(double, asked).tolist() == [0, 0, 4, 4, 0, 0, 0, 0, 0]


def test_odd_rows(spark):
    odd = odd_documents(spark)
    found = C.collocations(odd, least=2).collect()
    assert found and {r["lang"] for r in found} <= {"en", "de", "und"}
    assert C.collocations(odd.limit(0)).count() == 0
