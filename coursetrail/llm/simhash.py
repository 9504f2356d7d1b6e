"""Near copies by SimHash: every pair of fingerprints within a Hamming radius, found without comparing pairs.

Two fingerprints that differ in at most ``radius`` bits have a value halfway
between them, which both reach by flipping at most half the radius.  So every
fingerprint is spread over all variants within half the radius, and
fingerprints meet at equal variants.  Whatever meets is at most ``radius``
apart, so it is enough to link each with one of the others.

Most variants of a fingerprint differ in their last bits only.  They travel as
one row, which holds the variant's first bits; the task that gets all rows with
these first bits makes the rest.  Where near copies crowd at the same first
bits, more bits are spread before the rows travel, so no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coursetrail.llm.components import connected_components
from coursetrail.llm.words import U64
from coursetrail.session import materialize

SEED = 42
#: Fingerprints that share their first bits on average; variants that one task holds at a time.
SHARED, CROWD = 64, 1 << 21
#: First bits that are added where variants crowd, and the most there can be.
MORE_BITS, MOST_BITS = 8, 62
_CHUNK = 1 << 16


def simhash_text(text: str | None, words: int = 4) -> int:
    """The 64-bit fingerprint of a text: a bit is set if more than half of the shingles' hashes have it.

    Shingles are ``words`` words long and count as often as they occur; a
    shorter text is one shingle.  Null and texts without words give 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both touch ASCII only
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column, words: int = 4) -> Column:
    """The fingerprint of a text as a bigint with the same 64 bits (see ``simhash_text``)."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash_text(t.as_py(), words) for t in texts], U64).view(np.int64))

    return fingerprint(text)


def _flips(bits: int, most: int) -> list[int]:
    """All values of ``bits`` bits with at most ``most`` ones."""
    return [sum(1 << i for i in ones) for n in range(most + 1) for ones in combinations(range(bits), n)]


def _spread(rows: DataFrame, more: int, half: int) -> DataFrame:
    """Every row once for each way to flip bits among the next ``more`` bits of its fingerprint."""
    ways = F.array(*[F.struct(F.lit(m).cast("bigint").alias("mask"), F.lit(m.bit_count()).alias("n")) for m in _flips(more, half)])
    own = F.expr(f"shiftrightunsigned(fingerprint, rest - {more}) & {(1 << more) - 1}L")
    return (
        rows.withColumn("_way", F.explode(F.filter(ways, lambda w: w["n"] + F.col("flips") <= half)))
        .select("fingerprint", F.shiftleft("first_bits", more).bitwiseOR(own.bitwiseXOR(F.col("_way.mask"))).alias("first_bits"),
                (F.col("rest") - more).alias("rest"), (F.col("flips") + F.col("_way.n")).alias("flips"))
    )


def _meetings(fingerprints: DataFrame, half: int) -> DataFrame:
    """fingerprint, first_bits (after a leading one), rest (the bits after them) and flips (made so far) of every group of variants."""
    bits = min(max((fingerprints.count() // SHARED).bit_length(), MORE_BITS), MOST_BITS)
    start = fingerprints.select("fingerprint", F.lit(1).cast("bigint").alias("first_bits"), F.lit(64).alias("rest"), F.lit(0).alias("flips"))
    rows, calm = _spread(start, bits, half), None
    while bits + MORE_BITS <= MOST_BITS:
        variants = F.array(*[F.lit(sum(comb(64 - bits, n) for n in range(half - made + 1))).cast("bigint") for made in range(half + 1)])
        crowded = materialize(rows.groupBy("first_bits").agg(F.sum(F.get(variants, F.col("flips"))).alias("n")).where(F.col("n") > CROWD).select("first_bits"), "simhash-crowded")
        if crowded.isEmpty():
            break
        others = rows.join(crowded, "first_bits", "left_anti")
        calm = others if calm is None else calm.unionByName(others)
        rows = _spread(rows.join(crowded, "first_bits", "left_semi"), MORE_BITS, half)
        bits += MORE_BITS
    return rows if calm is None else calm.unionByName(rows)


def _links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits of one another."""
    half = radius // 2

    def meet(table: pa.Table) -> pa.RecordBatch:
        """Links between the rows that have a variant in common."""
        own, first, rest, made = (table[c].to_numpy() for c in ("fingerprint", "first_bits", "rest", "flips"))
        own, variants, owners = own.view(U64), [], []
        for bits, flips in np.unique(np.stack([rest, made]), axis=1).T.tolist():
            at = np.flatnonzero((rest == bits) & (made == flips))
            start = (first[at].view(U64) << U64(bits)) | (own[at] & U64((1 << bits) - 1))
            ways = np.array(_flips(bits, half - flips), U64)
            variants.append((start[:, None] ^ ways).ravel())
            owners.append(np.repeat(own[at], len(ways)))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            return _pairs(shared, shared)
        place = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        met = np.flatnonzero(shared[place] == variants)
        place, owners = place[met], owners[met]
        least = np.full(len(shared), U64(2**64 - 1))
        np.minimum.at(least, place, owners)
        pairs = np.unique(np.stack([least[place], owners], axis=1), axis=0)
        near = (pairs[:, 0] != pairs[:, 1]) & (np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= radius)
        return _pairs(pairs[near, 0], pairs[near, 1])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            ends = np.flatnonzero(np.diff(held["first_bits"].to_numpy())) + 1  # where a group ends for certain
            if len(ends):
                yield from parts(held.slice(0, ends[-1]), ends)
                held = held.slice(ends[-1])
        if held is not None and held.num_rows:
            yield meet(held)

    def parts(table: pa.Table, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Whole groups, as many at a time as have ``CROWD`` variants."""
        sizes = np.array([[sum(comb(bits, n) for n in range(half - made + 1)) for made in range(half + 1)] for bits in range(65)])
        total = np.cumsum(sizes[table["rest"].to_numpy(), table["flips"].to_numpy()])[ends - 1]
        start = 0
        for end in ends[np.flatnonzero(np.diff(total // CROWD, append=total[-1] // CROWD + 1))].tolist():
            yield meet(table.slice(start, end - start))
            start = end

    rows = _meetings(fingerprints, half)
    return rows.repartition("first_bits").sortWithinPartitions("first_bits").mapInArrow(link, "a bigint, b bigint").distinct()


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row of ``docs``.

    Rows link when their fingerprints differ in at most ``radius`` bits, an even
    number.  ``component_id`` is the smallest key that links lead to, the row's
    own included.  Null texts and texts without words have fingerprint 0 and
    link like any other.  Rows with a null key take part and are named by the
    others' keys.  Repeated rows stay repeated, and other columns are ignored.
    """
    if radius < 0 or radius % 2:
        raise ValueError("radius must be an even number of bits")
    marked = materialize(docs.select(F.col(key).cast("bigint").alias("doc_id"), simhash(F.col(text), words).alias("fingerprint")), "simhash")
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-nodes")
    roots = connected_components(_links(nodes, radius)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id")).join(rooted, "root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
