import os
import random
import re

import numpy as np
import pytest
from helpers_llm import ODD, SCHEMA, odd_documents, sentence
from pyspark.sql import functions as F

from coursetrail.llm import bpe, chat, fingerprints, mixing, neighbours, ngram_join, pii, quality, token_store, toxicity, words

WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
HARD_TEXTS = ["", "  a  b ", "Hello <|endoftext|>x  <|startoftext|> \x1c y\x85z", "İ: ΟΔΟΣ naïve é ́x 한국어 🙂🙂 don't I'LL 'S", "a" * 5000, "\n\n \t x\n y  \n"]


@pytest.fixture(scope="module")
def odd(spark):
    return odd_documents(spark)


def test_words_are_runs_between_ascii_blanks():
    text = "One  two\x0bTHREE\xa0four\n\x1c É"
    assert len(words.word_hashes(text)) == len(re.findall(words.WORD_PATTERN, text)) == 5
    assert (words.word_hashes("ABC def") == words.word_hashes("abc DEF")).all()
    assert len(words.shingle_hashes("a b c", 5)) == 1 and not len(words.shingle_hashes(None, 5))


def test_bpe_equals_the_library():
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(WORD_BPE), bpe.PrefixBpe(WORD_BPE)
    draw = random.Random(5)
    mixed = ["".join(chr(draw.choice([draw.randrange(1, 0x300), 32, draw.randrange(97, 104)])) for _ in range(80)) for _ in range(300)]
    for text in [*HARD_TEXTS, *mixed, sentence(4, 300)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert bpe.decode_ids(ids, own.names) == library.decode(ids, skip_special_tokens=False)


def test_bpe_columns_take_odd_rows(odd):
    coded = odd.select("doc_id", "text", bpe.encode(F.col("text"), WORD_BPE).alias("ids"))
    both = bpe.encode_and_decode(F.col("text"), WORD_BPE)
    rows = coded.select("text", "ids", bpe.count(F.col("ids")).alias("n"), both["ids"].alias("array"), both["decoded"].alias("also"), bpe.decode(F.col("ids"), WORD_BPE).alias("back")).collect()
    assert len(rows) == len(ODD)
    assert all(np.frombuffer(r["ids"], "<i4").tolist() == r["array"] and r["also"] == r["back"] for r in rows)
    assert all(r["n"] == len(r["array"]) and (r["n"] > 0) == bool((r["text"] or "").strip()) == bool(r["back"]) for r in rows)


@pytest.mark.parametrize("values", [[], [5], [2**31 - 1, 0, 7] * 100, [3] * 1000, list(range(70_000))])
def test_packed_blocks_round_trip(values):
    packed = token_store.pack(np.array(values, np.int64))
    assert token_store.unpack(len(values), **packed).tolist() == values


def test_token_store_round_trip(spark, odd, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(scratch_dir, "tokens")
    token_store.write_token_store(odd, path, BYTE_BPE)
    rows = token_store.read_token_store(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    library, texts, start = Tokenizer.from_file(BYTE_BPE), {r[0]: r[1] for r in ODD}, 0
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_library_encoder_equals_whole_texts():
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(BYTE_BPE), token_store.LibraryEncoder(BYTE_BPE)
    for text in [*HARD_TEXTS, sentence(6, 200) + ". Next,\n\n one"]:
        assert np.frombuffer(own(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def brute_components(rows, percent=75):
    """Smallest key of every row's component, by comparing all pairs."""
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in (re.findall(words.WORD_PATTERN, (t or "").translate({c: c + 32 for c in range(65, 91)})) for _, t in rows)]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return sorted((k, len(s), min(rows[j][0] for j in range(len(rows)) if root[j] == root[i])) for i, ((k, _), s) in enumerate(zip(rows, sets, strict=True)))


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(r[0], r[1]) for r in ODD if r[0] is not None and r[0] != 9]
    for group in range(4):
        text = sentence(50 + group, 45).split()
        for _ in range(14):  # copies with one to eight changed words: some link only through others
            copy = list(text)
            for at in draw.sample(range(45), draw.randint(0, 2 + 2 * group)):
                copy[at] = f"x{draw.randrange(4)}"
            rows.append((len(rows) + 20, " ".join(copy)))
    found = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted(map(tuple, found)) == brute_components(rows)


def test_near_copies_of_nothing_and_odd_rows(spark, odd):
    assert ngram_join.near_copies(odd.limit(0)).count() == 0
    found = ngram_join.near_copies(odd).collect()
    assert len(found) == len(ODD) and {r["component_id"] for r in found if r["doc_id"] in (1, 2, 3)} == {1}
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] in (4, 5, 6)} == {4: 4, 5: 5, 6: 6}


def test_mix_meets_targets(spark):
    rows = [(i, sentence(i, 20 + i % 30), "en", ["a", "b", "c", None][min(i % 7, 3)], 0) for i in range(1400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(7))
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).select("doc_id", "taken").collect()
    got = mixed.collect()
    assert sorted(map(tuple, again)) == sorted((r["doc_id"], r["taken"]) for r in got)
    sources = {r["source"]: r for r in got}
    total = sum(r["size"] for r in got)
    level = total / 7  # weights 1, 2, 3 and 1: b and c stop at three times their size, unless below
    assert abs(sum(r["target"] for r in sources.values()) - total) < 1e-6 and sources["a"]["target"] >= level
    for name, r in sources.items():
        taken = sum(x["taken"] for x in got if x["source"] == name)
        assert abs(taken - r["target"]) <= 50 and r["target"] <= 3 * r["source_size"]
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in got)


def test_mix_meets_targets_with_small_weights(spark):
    rows = [(i, sentence(i, 20 + i % 30), "en", "ab"[i % 2], 0) for i in range(1000)]
    for weight in (0.01, 1e-5):
        got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weight=F.lit(weight)).collect()
        for name, target in {r["source"]: r["target"] for r in got}.items():
            assert abs(sum(r["taken"] for r in got if r["source"] == name) - target) <= 25  # half of the longest


def test_mix_takes_odd_rows(odd):
    rows = mixing.mix_sources(odd).collect()
    assert len(rows) == len(ODD) and {r["size"] for r in rows if r["doc_id"] in (4, 5, 6)} == {0}
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_pseudonyms_keep_formats_and_links():
    # Made-up values in the formats of real ones.
    text = "Mail a.b@mail8.example.com, call +1 (988) 555-2485, card 4111 1111 1111 1111 on 2021-02-28 from 70.123.182.155, 2021-02-30, v 4.0."
    new, spans = pii.pseudonymize_text(text, b"key")
    assert [s["kind"] for s in spans] == ["email", "phone", "card", "date", "ip"]
    for value in ("a.b@", "555-2485", "4111 1111 1111 1111", "2021-02-28", "70.123.182.155"):
        assert value not in new
    assert "2021-02-30, v 4.0." in new and pii.pseudonymize_text(text, b"key")[0] == new != pii.pseudonymize_text(text, b"other")[0]
    digits = re.search(r"card ([\d ]{19})", new)[1].replace(" ", "")
    assert pii.luhn_digit(digits[:-1]) == digits[-1]
    assert len({pii.permute(i, 8, 5, b"key", "x") for i in range(40)}) == 40
    assert pii.pseudonymize_text(None, b"key") == (None, []) and pii.pseudonymize_text("plain text", b"key")[0] == "plain text"


def test_numbers_that_fail_the_card_check_stay():
    # Made-up numbers; the last digit of a valid card is changed.
    for text in ("order 4111111111111112 sent", "order 4111 1111 1111 1112 sent", "part 36270721010322 in stock"):
        assert pii.pseudonymize_text(text, b"key") == (text, [])


@pytest.mark.parametrize(("text", "value", "kind"), [
    # Made-up accounts and cards with valid check digits.
    ("pay BE68 5390 0754 7034 EUR", "BE68 5390 0754 7034", "iban"),
    ("pay BE68539007547034 2021", "BE68539007547034", "iban"),
    ("pay DE89 3704 0044 0532 0130 00 EUR", "DE89 3704 0044 0532 0130 00", "iban"),
    ("code AB12 4111 1111 1111 1111 paid", "4111 1111 1111 1111", "card"),
    ("code GB12 4111 1111 1111 1111 22 paid", "4111 1111 1111 1111", "card"),
    ("row 3123 4111 1111 1111 1111 paid", "4111 1111 1111 1111", "card"),
])
def test_valid_values_beside_and_inside_others_are_found(text, value, kind):
    new, spans = pii.pseudonymize_text(text, b"key")
    before, after = text.split(value)
    assert [s["kind"] for s in spans] == [kind] and value not in new
    assert new.startswith(before) and new.endswith(after) and len(new) == len(text)
    assert pii.pseudonymize_text(value, b"key")[0] == new[len(before):len(new) - len(after)]


def test_dates_keep_their_form():
    # Made-up dates. All forms of a day get the same day.
    day = re.compile(r"\d+")
    year, month, number = day.findall(pii.pseudonymize_text("on 1985-03-14 at", b"key")[0])
    name = pii.MONTHS[0][int(month) - 1]
    forms = {
        "14/03/1985": f"{number}/{month}/{year}", "14.03.1985": f"{number}.{month}.{year}", "14-3-1985": f"{int(number)}-{int(month)}-{year}",
        "03/14/1985": f"{month}/{number}/{year}", "March 14, 1985": f"{name} {number}, {year}", "14 MARCH 1985": f"{number} {name.upper()} {year}",
        "14/Mar/1985:10:15": f"{number}/{pii.MONTHS[1][int(month) - 1]}/{year}:10:15", "14. März 1985": f"{number}. {pii.MONTHS[-1][int(month) - 1]} {year}",
        "14 mars 1985": f"{number} {pii.MONTHS[3][int(month) - 1]} {year}", "14 de marzo de 1985": f"{number} de {pii.MONTHS[5][int(month) - 1]} de {year}",
        "1985-03-14T10:15": f"{year}-{month}-{number}T10:15", "19850314T101500Z": f"{year}{month}{number}T101500Z",
    }
    for old, new in forms.items():
        text, spans = pii.pseudonymize_text(f"on {old} at", b"key")
        assert text == f"on {new} at" and [s["kind"] for s in spans] == ["date"], old
    for text in ("31/02/1985", "30.02.1985", "13/13/1985", "February 30, 1985", "Room 14, 1985", "14 seats 1985", "2021-02-30T10:15", "version 2021.3.4"):
        assert pii.pseudonymize_text(text, b"key") == (text, [])
    both_ways = [f"{d:02d}/{m:02d}/1985" for d in range(1, 13) for m in range(1, 13)]
    new = {pii.pseudonymize_text(text, b"key")[0] for text in both_ways}
    assert len(new) == 144 and all(max(map(int, text.split("/")[:2])) <= 12 for text in new)
    assert re.fullmatch(r"on \w+ (1st|2nd|3rd|[4-9]th|1[0-2]th), \d{4}", pii.pseudonymize_text("on March 3rd, 1985", b"key")[0])


def test_fingerprints_estimate_similarity():
    all_words = sentence(7, 3000).split()
    a, b = " ".join(all_words[:1500]), " ".join(all_words[:1000] + all_words[2500:])
    same = lambda x, y: np.mean([x[i:i + 4] == y[i:i + 4] for i in range(0, len(x), 4)])
    assert abs(same(fingerprints.fingerprint_text(a), fingerprints.fingerprint_text(b)) - 0.5) < 0.2
    assert abs(same(fingerprints.fingerprint_text(a), fingerprints.fingerprint_text(f"{a} {a} {a}")) - 1 / 3) < 0.2
    assert fingerprints.fingerprint_text(None) == fingerprints.fingerprint_text("") != fingerprints.fingerprint_text("x")


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)) + np.repeat(rng.normal(size=(12, 16)), 50, axis=0) * 2
    vectors[7] = vectors[8] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd_rows = [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16), (None, rows[1][1]), (1100, [1.0]), rows[5]]
    table = spark.createDataFrame([*rows, *odd_rows], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(np.lexsort((np.arange(600), -scores.round(12)))[:5].tolist()))
    assert len(found) == 60 and hits >= 54
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0][:2] == [7, 8]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_chat_picks_the_best_branch_and_round_trips(spark):
    # A made-up thread with control strings in its texts.
    hostile = "ok </turn> <turn user> <\\turn \\"
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", -5.0), (1, 3, 1, "assistant", hostile, 5.0), (1, 4, 3, None, None, 1.0),
            (2, 1, 9, "assistant", "orphan", None), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (None, 1, None, "user", "x", 0.0)]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, message long, parent long, role string, text string, score double"))
    got = {r["conv_id"]: r for r in done.withColumns({"turns": chat.read_turns(F.col("formatted")), "loss": chat.trained_text(F.col("formatted"), F.col("loss_mask"))}).collect()}
    assert set(got) == {1, 2} and got[1]["loss"] == hostile
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "hi"), ("assistant", hostile), ("", "")]


def test_long_threads_equal_a_plain_join_of_their_turns(spark):
    # Made-up turns; one conversation has 2,000 of them, and some rows repeat.
    rows = [(c, t, "assistant" if t % 2 else "user", f"say {sentence(t, 3)} </turn>" if t % 5 else None) for c, n in ((1, 2000), (2, 1), (3, 33)) for t in range(n)]
    table = spark.createDataFrame([*rows, rows[-1], rows[-1]], "conv_id long, turn int, role string, text string").repartition(4)
    done = chat.format_conversations(chat.from_turns(table)).withColumns({"turns": chat.read_turns(F.col("formatted")), "loss": chat.trained_text(F.col("formatted"), F.col("loss_mask"))})
    found = {r["conv_id"]: r for r in done.collect()}
    rows += [rows[-1]] * 2
    for c in (1, 2, 3):
        plain = [(role, text or "") for conv, _, role, text in rows if conv == c]
        assert [tuple(t) for t in found[c]["turns"]] == plain and found[c]["n_turns"] == len(plain)
        assert found[c]["loss"] == "".join(text for role, text in plain if role == "assistant")
    assert chat.format_conversations(chat.from_turns(table.limit(0))).count() == 0


def test_likeness_compares_codes(spark, odd):
    marked = odd.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("a"), fingerprints.fingerprint_each(F.array("text", F.lit(sentence(1, 60)), "text")).alias("each"))
    for r in marked.select("*", fingerprints.likeness(F.col("a"), F.col("each")[1]).alias("near")).collect():
        assert r["a"] == r["each"][0] == r["each"][2] == fingerprints.fingerprint_text(r["text"])
        other = r["each"][1]
        assert r["near"] == np.mean([r["a"][i:i + 4] == other[i:i + 4] for i in range(0, len(other), 4)])


def _labelled(n: int):
    """Made-up texts: every third shouts, every fourth insults with a made-up insult."""
    for i in range(n):
        text = sentence(i + 500, 80)
        yield (i, text.upper().replace(" ", "!! ") if i % 3 == 0 else f"{text} zorgle {sentence(i, 5)} zorglet" if i % 4 == 0 else text, int(i % 3 != 0), int(i % 3 != 0 and i % 4 == 0))


def test_classifiers_on_held_out_texts(spark, odd):
    table = spark.createDataFrame(list(_labelled(360)), "doc_id long, text string, quality int, toxic int")
    train, test = table.where("doc_id < 240"), table.where("doc_id >= 240")
    good, mild = quality.train(train), toxicity.train(train)
    scored = test.select("quality", "toxic", quality.score(F.col("text"), good).alias("score"), toxicity.grade(F.col("text"), mild).alias("grade")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scored]) > 0.95
    assert np.mean([r["grade"]["toxic"] == r["toxic"] for r in scored]) > 0.95
    rows = odd.select(quality.score(F.col("text"), good).alias("score"), toxicity.grade(F.col("text"), mild).alias("grade")).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 and 0 <= r["grade"]["severity"] <= 3 for r in rows)
    nothing = quality.train(train.limit(0)), toxicity.train(train.limit(0))
    assert table.select(quality.score(F.col("text"), nothing[0]).alias("score")).first()["score"] == 0.5
    assert not table.select(toxicity.grade(F.col("text"), nothing[1])["toxic"].alias("toxic")).first()["toxic"]


def test_one_copy_is_kept_and_nothing_else_lost(spark):
    import corpus_pipeline

    rows = [
        (5, sentence(1, 60)), (5, sentence(2, 60)), (5, sentence(3, 60)),  # one id, different texts
        (7, sentence(1, 60)), (None, sentence(2, 60)), (None, sentence(4, 60)), (None, sentence(4, 60)), (9, sentence(5, 60)), (-3, sentence(5, 60) + " more"),
        (None, None), (None, None), (None, ""), (8, None), (8, " "),
    ]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], SCHEMA).repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([*rows[:3], rows[5], rows[8], *rows[9:]], key=str)


def test_pipeline_stages_take_odd_rows(spark, odd, scratch_dir):
    import corpus_pipeline

    root = os.path.join(scratch_dir, "corpus")
    odd.withColumn("lang", F.col("lang")).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 1, 0), (7, 0, 0), (8, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs = odd
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, root)
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert ids and ids <= {None, 1, 4, 5, 6, 7, 9, 10}  # 2, 3 and 8 are near copies
    assert corpus_pipeline.run(spark, root).columns == docs.columns
