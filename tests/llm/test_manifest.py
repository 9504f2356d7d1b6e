from hashlib import sha256

import pytest
from helpers_llm import odd_documents
from pyspark.sql import functions as F

from coursetrail.llm import manifest


def h(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of ``leaves`` and each one's siblings, level by level."""
    proofs, level, groups = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in groups[k]:
                    proofs[leaf] += [level[s] for s in run if s != k]
        groups = [[leaf for k in run for leaf in groups[k]] for run in runs]
        level = [h("".join(level[k] for k in run)) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "é": 300, "b": 1, "c": 16}, {f"s{i}": 1 + i % 3 for i in range(20)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1000 + 1000 * n, source, h(f"{source}{i}")) for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    found = manifest.build_manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(4))
    # One leaf in three is tampered with.
    tampered = F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = {r["doc_id"]: r for r in found.select("doc_id", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof"), manifest.fold(tampered, F.col("proof")).alias("folded")).collect()}
    assert len(found) == len(rows)
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[0], r[2]) for r in rows if r[1] == s) for s in sources}
    subroots = {s: plain_tree([leaf for _, leaf in trees[s]]) for s in sources}
    root, above = plain_tree([subroots[s][0] for s in sources])
    for source, upper in zip(sources, above, strict=True):
        for (doc, _), below in zip(trees[source], subroots[source][1], strict=True):
            r = found[doc]
            assert (r["subroot"], r["root"], r["proof"]) == (subroots[source][0], root, h("".join(below + upper)))
            assert (r["folded"] == root) == (doc % 3 != 0)


def test_digest_tells_fields_apart(spark):
    row = spark.sql("select 12L a, cast(null as string) b, 'né' c, '' d").select(
        manifest.digest(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x")).first()
    assert row["x"] == h("2:12-3:né0:")


def test_odd_rows(spark):
    odd = odd_documents(spark).withColumn("leaf", manifest.digest(F.col("doc_id"), F.col("text")))
    proved = manifest.build_manifest(odd)
    assert proved.columns == [*odd.columns, "subroot", "root", "proof"]
    assert proved.where(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == odd.count()
    assert manifest.build_manifest(odd.limit(0)).count() == 0
