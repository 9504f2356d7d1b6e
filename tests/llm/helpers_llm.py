"""Made-up documents with the odd rows that every operator must take."""

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def sentence(seed: int, n: int) -> str:
    """``n`` made-up words, the same for the same seed."""
    out = []
    for _ in range(n):
        seed = (seed * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(seed >> 8) % len(WORDS)] + WORDS[(seed >> 16) % len(WORDS)])
    return " ".join(out)


LONG = sentence(99, 30_000)
ODD = [
    (1, sentence(1, 60), "en", "a", 1), (2, sentence(1, 60), "en", "a", 1),  # equal texts
    (3, sentence(1, 58) + " some other", None, None, None), (4, None, "en", "b", None), (5, "", "en", "b", 0), (6, " \n ", "en", "b", 3),
    (7, "Two words", "en", "b", 9), (8, "two WORDS", "en", "c", 9), (9, LONG, "de", "c", len(LONG)),
    (10, sentence(2, 40), "en", "c", 1), (10, sentence(2, 40), "en", "c", 1),  # a repeated row
    (None, sentence(3, 40), "en", "c", 1),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_documents(spark):
    """The odd rows, with extra columns named like those that operators add."""
    from pyspark.sql import functions as F

    extra = {c: F.lit("extra") for c in ("size", "target", "taken", "node", "score", "key", "source_size", "copies", "component_id", "start", "ids", "_draw")}
    return spark.createDataFrame(ODD, SCHEMA).withColumns(extra)
