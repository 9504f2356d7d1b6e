import random
import re

import pytest
import xxhash
from helpers_llm import ODD, odd_documents, sentence

from coursetrail.llm import simhash


def plain_simhash(text):
    """The fingerprint by its definition, one bit at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, radius=4):
    """Smallest key of every row's component, by comparing all pairs."""
    root = {i: i for i in range(len(rows))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a ^ rows[j][1]).bit_count() <= radius:
                root[find(i)] = find(j)
    names = {}
    for i, (key, _) in enumerate(rows):
        names[find(i)] = min(key, names.get(find(i), key))
    return sorted((key, names[find(i)]) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize("text", [None, "", " \n", "One two", "É é\xa0x\x1cY\vz A b C D a b c d a b c d", sentence(3, 500)])
def test_fingerprint_equals_its_definition(text):
    assert simhash.simhash_text(text) == plain_simhash(text)


@pytest.mark.parametrize("crowd", [1 << 21, 3000])
def test_all_links_are_found(spark, monkeypatch, crowd):
    """Fingerprints at known distances, also where variants crowd and are spread further."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    monkeypatch.setattr(simhash, "simhash", lambda text, words: text)
    draw = random.Random(4)
    values = []
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 12])):
            values.append(value)
            for bit in draw.sample(range(64), draw.randint(0, 6)):
                value ^= 1 << bit
    rows = [(1000 - i, v - (v >> 63 << 64)) for i, v in enumerate([*values, 0, 2**64 - 1, values[0]])]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text long").repartition(5)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == plain_components([(k, v % 2**64) for k, v in rows])
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == {k: v % 2**64 for k, v in rows}


def test_odd_rows(spark):
    odd = odd_documents(spark)
    found = simhash.near_duplicates(odd).collect()
    assert len(found) == len(ODD)
    texts = {r[0]: r[1] for r in ODD}
    assert all(int(r["fingerprint"], 16) == plain_simhash(texts[r["doc_id"]]) for r in found)
    assert {r["component_id"] for r in found if r["doc_id"] in (4, 5, 6)} == {4}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0
    with pytest.raises(ValueError, match="even"):
        simhash.near_duplicates(odd, radius=3)
