"""Dense sequential numbering of a DataFrame in a total order.

A global ``row_number()`` window moves every row into one task.  Instead the
rows are range-partitioned on the ordering keys and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position
within partition).  The per-partition row counts (one small row per
partition) give each partition its starting offset, which is broadcast back.
The positions are written to a table in the checkpoint folder first, so the
partition layout the counts describe is the one the numbers are taken from,
also after a lost executor forces recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.session import materialize

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str], start: int = 1, column: str = "row_no",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``column`` = start, start + 1, ... following ``order_cols`` ascending.

    The order must be total (unique on ``order_cols``) for the numbering to
    be independent of partitioning.
    """
    ranged = df.repartitionByRange(num_partitions, *order_cols) if num_partitions else df.repartitionByRange(
        *order_cols)
    ordered = materialize(
        ranged.sortWithinPartitions(*order_cols).withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    positioned = ordered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(column, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_offset")
    )
