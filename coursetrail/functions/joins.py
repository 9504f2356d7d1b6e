"""Join helpers.

Dimension lookups against the attempt table are the hot path of every
report.  Attempts are heavily skewed on element and lesson keys (one element
can hold a tenth of all rows), so a shuffle join on those keys would put the
hot key into one task.  Broadcasting the dimension side avoids the shuffle
altogether, but only a side whose size has been checked may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension side may hold and still be broadcast.  The learning
# catalogue holds about 143 elements per course and about 1,000 courses at
# full scale, i.e. well under this bound; the student and enrolment tables
# grow with the platform and are never broadcast by this helper.
DEFAULT_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows.

    The check counts the (already filtered and projected) side with a plain
    aggregate, which combines per-partition counts and never moves rows to
    one task.  Beyond the bound the frame is returned unchanged so the
    planner falls back to a shuffle join, where adaptive execution can still
    split skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def sized_broadcasts(*dfs: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """``sized_broadcast`` for several sides, with all row counts taken in one job."""
    if not dfs:
        return []
    probes = None
    for i, df in enumerate(dfs):
        probe = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        probes = probe if probes is None else probes.unionByName(probe)
    counts = {r["i"]: r["n"] for r in probes.collect()}
    return [F.broadcast(df) if counts[i] <= max_rows else df for i, df in enumerate(dfs)]
