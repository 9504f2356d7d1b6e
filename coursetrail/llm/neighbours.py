"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after principal-axis rotations that are
learned to lose little by the rounding.  A code is cut into substrings of eight
bits and each substring has an index of its own.  If two codes differ in fewer
than (r + 1) times as many bits as there are substrings, then some substring
differs in at most r bits, so probing every index within r bits finds every
code in that radius.  What is found is ranked by the exact cosine.  The radius
grows until the nearest vectors found are closer than anything outside it is
likely to be.

Vectors are dealt into shards that are indexed on their own.  Every shard meets
the queries in blocks and returns its best; the last step keeps the best of all
shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.session import materialize

#: Vectors that the rotations are learned from; vectors in a shard; queries in a block.
TRAIN_VECTORS, SHARD, QUERY_BLOCK = 8192, 8192, 4096
#: Bits of a code at least, and standard deviations of its error that the radius allows for.
CODE_BITS, MARGIN = 128, 2.0
ROUNDS = 25
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_FLIPS = [np.flatnonzero(_ONES == r).astype(np.uint8) for r in range(9)]


@dataclass
class Coder:
    """Learned rotations after centring."""

    mean: np.ndarray
    axes: np.ndarray

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """Binary codes of unit vectors, eight bits to a byte."""
        return np.packbits((unit - self.mean) @ self.axes > 0, axis=1)


def learn_codes(unit: np.ndarray, seed: int = 1) -> Coder:
    """Rotations that bring unit vectors close to the corners of a cube, by alternating least squares."""
    rng = np.random.default_rng(seed)
    size = unit.shape[1]
    mean = unit.mean(axis=0)
    centred = unit - mean
    axes = []
    for _ in range(-(-CODE_BITS // size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(ROUNDS):
            u, _, v = np.linalg.svd(centred.T @ np.sign(centred @ turn))
            turn = u @ v
        axes.append(turn)
    axes = np.concatenate(axes, axis=1)
    return Coder(mean, axes[:, :axes.shape[1] // 8 * 8] if axes.shape[1] >= 8 else np.tile(axes, (1, 8)))


def _radius(cosine: float, bits: int) -> float:
    """Bits in which codes differ, at most, for vectors at least as close as ``cosine``."""
    share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return bits * share + MARGIN * np.sqrt(bits * share * (1 - share)) + 2


class Shard:
    """Vectors with an index for every substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.codes = coder.codes(vectors / self.norms[:, None])
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.starts = np.array([np.searchsorted(np.sort(c), np.arange(257)) for c in self.codes.T])

    def nearest(self, own: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors other than ``own``."""
        norm = np.sqrt((query * query).sum())
        probed, open_ = np.zeros(len(self.ids), bool), self.ids != own
        ids, scores = np.empty(0, np.int64), np.empty(0)
        substrings = len(code)
        for flips in range(9):
            for table in range(substrings):
                starts, order = self.starts[table], self.order[:, table]
                for value in (_FLIPS[flips] ^ code[table]).tolist():
                    if starts[value] < starts[value + 1]:
                        probed[order[starts[value]:starts[value + 1]]] = True
            radius = substrings * (flips + 1) - 1
            found = np.flatnonzero(probed & open_)
            found = found[_ONES[self.codes[found] ^ code].sum(axis=1, dtype=int) <= radius] if flips < 8 else found
            if len(found):
                open_[found] = False
                ids = np.concatenate([ids, self.ids[found]])
                scores = np.concatenate([scores, (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * norm)])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k and radius >= _radius(scores[-1], 8 * substrings):
                break
        return ids, scores


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return flat.astype(np.float64).reshape(len(vectors), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every row of ``queries`` by cosine: query_id, rank, vec_id, score.

    Both tables have ``key`` and ``vector``; a query's own id is no candidate.
    Ties go to the smaller id.  Rows with a null key, and vectors that are null,
    zero, of another than the most common length, or that hold a null or a
    number that isn't finite, take no part.  Repeated rows count once.
    """
    usable = lambda df: df.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    rows, asked = usable(vectors), usable(queries)
    found = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id bigint, vec_id bigint, score double"
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    same = F.size("vector") == found["size"]
    rows, asked = rows.where(same).dropDuplicates(), materialize(asked.where(same).dropDuplicates(), "queries")
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAIN_VECTORS).select("vector").toArrow().column(0))
    coder = learn_codes(sample / np.sqrt((sample * sample).sum(axis=1, keepdims=True)))
    shards, blocks = -(-found["count"] // SHARD), max(1, -(-asked.count() // QUERY_BLOCK))

    def search(_: tuple, mine: pa.Table, theirs: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if mine.num_rows and theirs.num_rows:
            shard = Shard(mine["vec_id"].to_numpy(), _matrix(mine["vector"]), coder)
            wanted = _matrix(theirs["vector"])
            codes = coder.codes(wanted / np.sqrt((wanted * wanted).sum(axis=1, keepdims=True)))
            for own, query, code in zip(theirs["vec_id"].to_pylist(), wanted, codes, strict=True):
                ids, scores = shard.nearest(own, query, code, k)
                out.append((np.full(len(ids), own), ids, scores))
        return pa.table({name: np.concatenate(column) for name, column in zip(("query_id", "vec_id", "score"), zip(*out, strict=True), strict=True)})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "block": every(blocks)})
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    best = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
