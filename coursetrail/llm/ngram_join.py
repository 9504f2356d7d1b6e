"""Similarity join on word n-grams: near copies by Jaccard similarity, exactly.

Every text is its set of word shingles.  Sets are ordered rarest shingle first,
so two sets that are similar enough share a shingle in their short prefixes;
only prefixes are joined.  A pair that meets there must pass a length filter
(sizes that allow the similarity), a positional filter (enough shingles left
after the shared one) and a suffix filter (the sets, dealt into bins by hash,
must not differ in more shingles than the similarity allows).  What is left is
verified once on the whole sets.

The result is the components that the links form, not the pairs, of which a
large group of near copies has its square.  Equal sets are joined before
anything else.  Where sets meet at a shingle, each is first compared with its
neighbour by size and with the first; later passes compare only sets that are
still in different components.  A pass verifies a few partners of every set, and
the next one returns only to the shingles where a set had more, until none is
left.  So every link takes effect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.llm.components import connected_components
from coursetrail.llm.words import U64, mix, shingle_hashes
from coursetrail.session import materialize

#: Counters for the shingles' frequency, and their rows. The order only has to be the same for all sets; sharing a counter costs time, not links.
COUNTERS, COUNTER_ROWS = 1 << 21, 64
#: Bins of the suffix filter; sets that one task compares with one another.
BINS, BLOCK = 256, 4096
#: Bits of the filter that picks the texts to verify.
FILTER_BITS = 1 << 23
_FILTER_ROW = 32768  # bits in a bitmap of Spark's bitmap functions


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of a text's shingles."""
    return np.unique(shingle_hashes(text, words))


def set_hash(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(mix(mix(shingles).sum(dtype=U64, keepdims=True) + U64(len(shingles))).view(np.int64)[0])


def least_overlap(sizes: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """Shingles that two sets with ``sizes`` in total must share: the least i with 100 i >= percent (sizes - i)."""
    if isinstance(sizes, Column):
        return F.ceil(sizes * percent / (100 + percent) - 1e-9)
    return np.ceil(sizes * percent / (100 + percent) - 1e-9)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle, by counter: a table of fixed size, summed over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, (shingle_set(text.as_py(), words) >> U64(43)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_ROWS), pa.int32()), pa.array([x.tobytes() for x in counts.reshape(COUNTER_ROWS, -1)], pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_py(), "<u4").astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], names=["part", "counts"])

    rows = docs.select("text").mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, counts binary").collect()
    out = np.zeros((COUNTER_ROWS, COUNTERS // COUNTER_ROWS), np.uint64)
    for row in rows:
        out[row["part"]] = np.frombuffer(row["counts"], "<u8")
    # Rarity in eighths of a power of two fits a byte.
    return np.minimum(np.log2(out.ravel() + 1.0) * 8, 255).astype(np.uint8)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, node (the set's hash), prefix and bins of every text."""
    rarity = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, prefixes, bins = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                n = len(shingles)
                sizes.append(n)
                nodes.append(set_hash(shingles) if n else None)
                length = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((shingles, rarity.value[(shingles >> U64(43)).astype(np.int64)]))[:length]
                prefixes.append(shingles[order].view(np.int64))
                bins.append(np.minimum(np.bincount((shingles & U64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(bins, pa.binary()),
            ], names=["doc_id", "n_shingles", "node", "prefix", "bins"])

    return materialize(docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, node bigint, prefix array<bigint>, bins binary"), "ngram-profiles")


def _may_link(n: Column, at: Column, other_n: Column, other_at: Column, percent: int) -> Column:
    """Length and positional filter for two sets that share a shingle at these places of their prefixes."""
    return F.least(n - at, other_n - other_at) >= least_overlap(n + other_n, percent)


def _similar_bins(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """Suffix filter: the bins of two sets differ in no more shingles than the similarity allows."""

    @F.arrow_udf("boolean")
    def test(left: pa.Array, right: pa.Array, total: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for v in (left, right))
        total = total.to_numpy(zero_copy_only=False)
        return pa.array(np.abs(x - y).sum(axis=1) <= total - 2 * least_overlap(total, percent))

    return test(a, b, sizes)


def _verify(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets that are similar, compared on the whole sets.

    Only texts that occur in a pair are hashed and moved.  A filter of fixed
    size picks them; what it lets through by chance finds no partner.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    rows = wanted.groupBy(F.floor(bit / _FILTER_ROW).alias("row")).agg(F.bitmap_construct_agg(bit % _FILTER_ROW).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // _FILTER_ROW, _FILTER_ROW // 8), np.uint8)
    for row in rows:
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    chosen = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bits.ravel(), bitorder="little").view(bool))

    def hash_chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in np.flatnonzero(chosen.value[batch.column(1).to_numpy()]).tolist():
                shingles = shingle_set(batch.column(0)[i].as_py(), words)
                if len(shingles):
                    yield pa.RecordBatch.from_arrays([pa.array([set_hash(shingles)], pa.int64()), pa.array([shingles.tobytes()], pa.binary())], names=["node", "shingles"])

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x.as_py(), U64), np.frombuffer(y.as_py(), U64)
            shared = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    sets = docs.select("text", bit.alias("bit")).mapInArrow(hash_chosen, "node bigint, shingles binary")
    sets = materialize(sets.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "ngram-sets")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_y"))
    return materialize(pairs.join(left, "a").join(right, "b").where(similar("_x", "_y")).select("a", "b"), "ngram-links")


def _open_pairs(met: DataFrame, nodes: DataFrame, roots: DataFrame, most: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that pass all filters where they meet.

    A set brings up to ``most`` partners from a meeting, the likeliest first.
    ``shingle`` names a meeting where a set has more of them, and is null in
    other rows, so every other meeting has given all its pairs.
    """
    placed = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("shingle").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high")).where("size > 2 and low < high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")))
    rows = (
        placed.join(mixed.select("shingle", blocks.alias("blocks")), "shingle").withColumn("own", own).withColumn("other", F.explode(others))
        .join(nodes.select("node", "bins"), "node")
        .select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "shingle", "node", "root", "n", "at", "bins")
    )

    def compare(table: pa.Table) -> tuple[list[int], list[int], list[int | None]]:
        meeting, shingle, node, root, n, at = (table[c].to_numpy() for c in ("meeting", "shingle", "node", "root", "n", "at"))
        bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
        a, b, unfinished = [], [], []
        edges = [0, *(np.flatnonzero(meeting[1:] != meeting[:-1]) + 1).tolist(), len(meeting)]
        for start, end in zip(edges, edges[1:], strict=False):
            names, sizes = np.unique(root[start:end], return_counts=True)
            if len(names) < 2:
                continue
            largest, told = names[sizes.argmax()], False
            for i in (np.flatnonzero(root[start:end] != largest) + start).tolist():
                total = n[i] + n[start:end]
                overlap = least_overlap(total, percent)
                near = np.flatnonzero((root[start:end] != root[i]) & (np.minimum(n[i] - at[i], n[start:end] - at[start:end]) >= overlap))
                if len(near):
                    apart = np.abs(bins[near + start] - bins[i]).sum(axis=1)
                    fits = apart <= (total - 2 * overlap)[near]
                    near = near[fits][np.argsort(apart[fits], kind="stable")]
                    for j in near[:most].tolist():
                        a.append(min(node[i], node[start + j]))
                        b.append(max(node[i], node[start + j]))
                        unfinished.append(shingle[start] if len(near) > most and not told else None)
                        told = told or len(near) > most
        return a, b, unfinished

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            last = np.searchsorted(table["meeting"].to_numpy(), table["meeting"][-1].as_py())
            if last or (held and held[-1]["meeting"][-1] != table["meeting"][0]):
                yield _pairs(compare(pa.concat_tables([*held, table.slice(0, last)])))
                held = []
            held.append(table.slice(last))
        if held:
            yield _pairs(compare(pa.concat_tables(held)))

    pairs = rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(meet, "a bigint, b bigint, shingle bigint")
    return pairs.distinct()


def _pairs(columns: tuple[list, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "shingle"])


def near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Two texts link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` in a hundred.  ``component_id`` is the
    smallest key that links lead to, the row's own included.  A text with fewer
    words is one shingle.  Null and empty texts have no shingles and link with
    nothing, not even one another.  Rows with a null key take part and are
    named by the others' keys.  Repeated rows are near copies of one another
    like any others, and other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    profiles = _profiles(docs, words, percent)
    nodes = materialize(
        profiles.where("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"), F.first("bins").alias("bins")), "ngram-nodes")

    # Where prefixes meet: every set with the first and with the one before it, by size.
    by_size = Window.partitionBy("shingle").orderBy("n", "node")
    met = nodes.select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
    entry = F.struct("node", "n", "at")
    met = met.withColumns({"first": F.first(entry).over(by_size), "before": F.lag(entry).over(by_size), "after": F.lead("node").over(by_size)})
    met = materialize(met.where("before is not null or after is not null").drop("after"), "ngram-meetings")
    pairs = (
        met.where("before is not null").withColumn("_with", F.explode(F.array_distinct(F.array("first", "before"))))
        .where(_may_link(F.col("n"), F.col("at"), F.col("_with.n"), F.col("_with.at"), percent))
        .select(F.least("node", "_with.node").alias("a"), F.greatest("node", "_with.node").alias("b")).distinct()
    )
    a, b = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"_{x}n"), F.col("bins").alias(f"_{x}bins")) for x in "ab")
    seen = materialize(pairs.join(a, "a").join(b, "b").where(_similar_bins(F.col("_abins"), F.col("_bbins"), F.col("_an") + F.col("_bn"), percent)).select("a", "b"), "ngram-pairs")
    roots = connected_components(_verify(docs, nodes, seen, words, percent))
    most, met = 4, met.select("shingle", "node", "n", "at")
    while True:
        found = materialize(_open_pairs(met, nodes, roots, most, percent), "ngram-open")
        new = materialize(found.select("a", "b").distinct().join(seen, ["a", "b"], "left_anti"), "ngram-pairs")
        if not new.isEmpty():
            links = _verify(docs, nodes, new, words, percent)
            if not links.isEmpty():
                roots = connected_components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
            seen = seen.unionByName(new)
        unfinished = found.where("shingle is not null").select("shingle").distinct()
        if unfinished.isEmpty():
            break
        met = materialize(met.join(unfinished, "shingle", "left_semi"), "ngram-meetings")
        most *= 4

    named = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    names = named.join(names, "root").select("node", "component_id")
    return (
        profiles.select("doc_id", "n_shingles", "node").join(names, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
