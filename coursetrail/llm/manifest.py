"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are leaves.  The leaves of a source are ranked, and every ``FAN``
consecutive nodes become their common digest, level by level, until one is
left.  These in turn form the tree whose root stands for the whole dataset.

Every node is labelled with the interval of leaf ranks that it covers, so
ancestors are found by containment: a node joins the one interval of the next
level that holds its own.  What that interval has besides the node's own are
its siblings.  Proofs are handed down from the root this way, and each join
meets at most ``FAN`` nodes at an interval, however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.operators.ordering import number_rows
from coursetrail.session import materialize

#: Nodes that share a parent.
FAN = 16


def digest(*values: Column) -> Column:
    """The SHA-256 of values, each as its length in bytes, a colon and the value; a hyphen for null."""
    fields = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, from tree, size, low, high (the ranks covered) and digest; parents also have their children."""
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        child = F.struct("low", "high", "digest")
        parents = (
            levels[-1].where(F.col("size") > width).groupBy("tree", "size", F.floor(F.col("low") / (width * FAN)).alias("bucket"))
            .agg(F.array_sort(F.collect_list(child)).alias("children"))
            .select("tree", "size", F.col("children")[0]["low"].alias("low"), F.array_max("children.high").alias("high"),
                    F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children")
        )
        levels.append(materialize(parents, "manifest-level"))
        width *= FAN
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The one node of every tree that covers all its leaves."""
    tops = [nodes.where((F.col("low") == 0) & (F.col("high") == F.col("size"))).select("tree", "digest") for nodes in levels]
    out = tops[0]
    for more in tops[1:]:
        out = out.unionByName(more)
    return out


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof``: per level the digests before and after the node.

    ``above`` has the proof of every tree's top (tree, proof).
    """
    parents = None
    for k in reversed(range(len(levels))):
        nodes, width = levels[k], FAN ** (k + 1)
        top = (F.col("low") == 0) & (F.col("high") == F.col("size"))
        found = nodes.where(top).join(above, "tree")
        if parents is not None:
            holds = parents.select("tree", F.floor(F.col("low") / width).alias("bucket"), F.col("low").alias("_low"), F.col("high").alias("_high"), F.col("children").alias("_children"), F.col("proof").alias("_proof"))
            inner = nodes.where(~top).withColumn("bucket", F.floor(F.col("low") / width)).join(holds, ["tree", "bucket"]).where("_low <= low and high <= _high")
            side = lambda keep: F.array_join(F.transform(F.filter("_children", keep), lambda c: c["digest"]), "")
            step = F.struct(side(lambda c: c["high"] <= F.col("low")).alias("before"), side(lambda c: c["low"] >= F.col("high")).alias("after"))
            found = found.unionByName(inner.withColumn("proof", F.concat(F.array(step), "_proof")).select(found.columns))
        parents = found
    return parents


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def build_manifest(rows: DataFrame, *, source: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with the columns subroot, root and proof.

    ``leaf`` holds a row's digest (see ``digest``).  Leaves are ordered by key,
    nulls first and equal keys by digest, within their source, and sources by
    their UTF-8 bytes, null first.  Equal rows are leaves of their own.  Columns
    of ``rows`` with other names are kept; an empty table stays empty.
    """
    kept = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")
    flat = rows.select(kept, F.col(source).cast("string").alias("source"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    ranked = number_rows(flat, ["source", "key", "digest"], start=0, column="place")
    sizes = ranked.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = materialize(number_rows(sizes, ["source"], start=0, column="tree"), "manifest-sources")
    placed = ranked.join(sized_broadcast(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
    leaves = materialize(placed.select("tree", "size", (F.col("place") - F.col("first")).alias("low"), (F.col("place") - F.col("first") + 1).alias("high"), "digest", "_row"), "manifest-leaves")

    levels = _levels(leaves)
    subroots = materialize(_tops(levels), "manifest-subroots")
    count = subroots.count()
    upper = _levels(subroots.select(F.lit(0).alias("tree"), F.lit(count).cast("bigint").alias("size"), F.col("tree").alias("low"), (F.col("tree") + 1).alias("high"), "digest"))
    top = _tops(upper).first()
    nothing = rows.sparkSession.range(1).select(F.lit(0).alias("tree"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("proof"))
    above = materialize(_proofs(upper, nothing).select(F.col("low").alias("tree"), "proof", F.col("digest").alias("subroot")), "manifest-sources")
    proved = _proofs(levels, above.select("tree", "proof"))
    return (
        proved.join(sized_broadcast(above.select("tree", "subroot")), "tree")
        .select("_row.*", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "proof")
    )
