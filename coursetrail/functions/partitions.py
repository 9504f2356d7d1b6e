"""How many partitions a step needs that holds most of its rows in memory.

Adaptive execution merges shuffle partitions by their compressed bytes, down to
one per core, so a task's share grows with the table and takes many times those
bytes once it is sorted or grouped.  A number that follows the rows keeps every
task the same size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows of one partition; steps that sort and group attempts take 100 to 400 MB for them.
ROWS_PER_PARTITION = 250_000


def partitions_for(df: DataFrame) -> int:
    """Partitions for the rows of ``df``; counting a stored table reads only its file footers."""
    return max(1, math.ceil(df.count() / ROWS_PER_PARTITION))
