"""Token ids of a corpus in packed integer blocks, in document order.

Ids are stored in blocks of 128 by patched frame of reference: the block's
minimum is subtracted, the differences are packed at the width that holds most
of them, and those that need more bits go to an exception list.  A row of the
store holds a run of whole documents: their ids and lengths, the position of
its first token within its shard, and the start, minimum and width of every
block, so that a reader can jump to a block.  The rows are Parquet rows, which
gives the store Spark's committed writes, filters on ``doc_id`` ranges, and any
file system.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrail.llm.bpe import BLANKS, join_known, runs_pattern

#: Ids in a block.
BLOCK = 128
#: A row of the store is closed once it holds so many ids.
ROW_IDS = 1 << 17
#: Share of a block's values that its width must hold.
PERCENTILE = 90

STORE_SCHEMA = """shard int, start bigint, n_ids bigint, first_doc bigint, last_doc bigint,
    doc_ids array<bigint>, lengths array<int>, block_starts array<int>, minimums array<int>, widths array<int>,
    packed binary, exception_at array<int>, exceptions array<int>"""
_STORE_TYPES = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("block_starts", pa.list_(pa.int32())),
    ("minimums", pa.list_(pa.int32())), ("widths", pa.list_(pa.int32())), ("packed", pa.binary()),
    ("exception_at", pa.list_(pa.int32())), ("exceptions", pa.list_(pa.int32())),
])


def pack(ids: np.ndarray) -> dict:
    """Blocks of ``ids`` (up to 2^31): their starts, minimums, widths, packed bytes and exceptions.

    Widths are even up to 16 bits, so that four values fill whole bytes, or 32.
    """
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.int64)
    values[:len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    minimums = values.min(axis=1) if blocks else np.empty(0, np.int64)
    rest = (values - minimums[:, None]).astype(np.uint64)
    most = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100] if blocks else np.empty(0)
    widths = 2 * np.ceil(np.ceil(np.log2(most.astype(float) + 1)) / 2).astype(int)
    widths[widths > 16] = 32
    starts = np.cumsum([0, *(widths * (BLOCK // 8))])[:-1]
    out = np.zeros(int((widths * (BLOCK // 8)).sum()), np.uint8)
    over = rest >> widths[:, None].astype(np.uint64) > 0
    exception_at = np.flatnonzero(over)
    exceptions = rest.ravel()[exception_at]
    rest[over] = 0
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        if width == 32:
            raw = rest[mine].astype("<u4").view(np.uint8)
        else:
            quads = rest[mine].reshape(len(mine), -1, 4) << (np.arange(4, dtype=np.uint64) * np.uint64(width))
            raw = np.bitwise_or.reduce(quads, axis=2).astype("<u8").view(np.uint8).reshape(len(mine), -1, 8)[:, :, :width // 2]
        out[starts[mine][:, None] + np.arange(width * BLOCK // 8)] = raw.reshape(len(mine), -1)
    return {"block_starts": starts, "minimums": minimums, "widths": widths, "packed": out.tobytes(),
            "exception_at": exception_at, "exceptions": exceptions}


def unpack(n_ids: int, block_starts: np.ndarray, minimums: np.ndarray, widths: np.ndarray, packed: bytes,
           exception_at: np.ndarray, exceptions: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` stored."""
    data = np.frombuffer(packed, np.uint8)
    rest = np.zeros((len(widths), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        raw = data[block_starts[mine][:, None] + np.arange(width * BLOCK // 8)]
        if width == 32:
            rest[mine] = np.ascontiguousarray(raw).view("<u4")
        else:
            quads = np.zeros((len(mine), BLOCK // 4, 8), np.uint8)
            quads[:, :, :width // 2] = raw.reshape(len(mine), -1, width // 2)
            joined = quads.reshape(len(mine), -1).view("<u8")[:, :, None] >> (np.arange(4, dtype=np.uint64) * np.uint64(width))
            rest[mine] = (joined & np.uint64((1 << int(width)) - 1)).reshape(len(mine), -1)
    rest.ravel()[exception_at] = exceptions
    return (rest.astype(np.int64) + minimums[:, None]).ravel()[:n_ids]


class LibraryEncoder:
    """The tokenizers library's ids, with a memory of the words already encoded.

    Byte-level pre-tokens never cross from a word into the blanks after it, so
    encoding the runs one by one gives the ids of the whole text.  A text that
    spells out a special token is encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [str(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.by_run = self.library.normalizer is None and self.library.pre_tokenizer is not None and "ByteLevel" in repr(self.library.pre_tokenizer)
        self.runs: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, text: str) -> bytes:
        if not self.by_run or any(s in text for s in self.special):
            return self._encoded([text])[0]
        return join_known(_RUN.findall(text), self.runs, self._encoded)


_RUN = runs_pattern(" ?", f"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")


@lru_cache(maxsize=4)
def load(path: str) -> LibraryEncoder:
    """A worker's encoder for a tokenizer file."""
    return LibraryEncoder(path)


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, *,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending ``key`` order.

    A null or empty text is stored as ``end_id`` alone.  Rows with a null key
    come first; rows equal in key are ordered by a hash of their text.  Other
    columns are ignored.  ``tokenizer_path`` must name the same file on every
    machine.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        coded: list[bytes] = []
        held = 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            known = [k for k in keys if k is not None]
            values = {"shard": shard, "start": start, "n_ids": len(ids), "first_doc": min(known, default=None), "last_doc": max(known, default=None),
                      "doc_ids": keys, "lengths": [len(x) // 4 for x in coded], **pack(ids)}
            return pa.RecordBatch.from_arrays([pa.array([values[f.name]], f.type) for f in _STORE_TYPES], schema=_STORE_TYPES)

        for batch in batches:
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(doc)
                coded.append(encode(content.as_py() or "") + end)
                held += len(coded[-1]) // 4
                if held >= ROW_IDS:
                    yield row()
                    start, held, keys, coded = start + held, 0, [], []
        if keys:
            yield row()

    ordered = (
        docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(rows, STORE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lists = [row[c].values.to_numpy(zero_copy_only=False) for c in ("block_starts", "minimums", "widths")]
                patches = [row[c].values.to_numpy(zero_copy_only=False) for c in ("exception_at", "exceptions")]
                ids = unpack(row["n_ids"].as_py(), *lists, row["packed"].as_py(), *patches).astype("<u4").tobytes()
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values, pa.array(ends - lengths + row["first"].as_py()), pa.array(lengths.astype(np.int64)),
                    pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.schema(STORE_SCHEMA).parquet(path)
    # One row per task that wrote the store.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    placed = stored.join(F.broadcast(shards), "shard").withColumn("first", F.col("start") + F.col("_before"))
    return placed.select("n_ids", "first", "doc_ids", "lengths", "block_starts", "minimums", "widths", "packed", "exception_at", "exceptions") \
        .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
