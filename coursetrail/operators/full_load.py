"""Load all warehouse tables together so that what is stored keeps every declared rule.

Tables load parents first, so a rejected parent rejects its children.  A row is

* ``invalid`` if a value is missing, too long or out of range;
* else ``orphan`` if it refers to a row that isn't stored;
* else ``duplicate`` if a preferred row has the same unique value.

Topics refer to one another: their duplicates are settled first, and then a
topic is an orphan if any topic above it is missing or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcasts
from coursetrail.operators.quality import score_does_not_fit
from coursetrail.schema import WAREHOUSE_TABLES, TableSpec
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse, table_path

#: Columns that decide between rows with the same unique value before their primary keys do: the smaller is preferred.
PREFERRED = {"dim_course_registrations": ("registration_date",)}


def breaks_value_rule(t: TableSpec) -> Column:
    """Whether a row lacks a required value or has one that is too long, too precise or out of range."""
    faults = [F.col(c).isNull() for c in t.not_null]
    faults += [F.length(c) > n for c, n in t.max_length.items()]
    faults += [~F.col(c).between(low, high) for c, (low, high) in t.ranges.items()]
    if "score" in t.column_names:
        faults.append(score_does_not_fit())
    broken = F.lit(False)
    for fault in faults:
        broken = broken | F.coalesce(fault, F.lit(False))
    return broken


def _settle_duplicates(t: TableSpec, rows: DataFrame) -> DataFrame:
    """Mark rows without a status as duplicates if a preferred one has the same unique value."""
    for columns in t.unique:
        order = F.struct(*PREFERRED.get(t.name, ()), t.primary_key)
        best = rows.where(F.col("status").isNull()).dropna(subset=list(columns)).groupBy(*columns).agg(F.min(order)[t.primary_key].alias("_best"))
        loses = F.col("status").isNull() & (F.col("_best") != F.col(t.primary_key))
        rows = rows.join(best, list(columns), "left").withColumn("status", F.when(loses, F.lit("duplicate")).otherwise(F.col("status"))).drop("_best")
    return rows


def _settle_orphans(t: TableSpec, rows: DataFrame, stored: Warehouse) -> DataFrame:
    """Mark rows without a status as orphans if a reference names no stored row."""
    keys = [stored.table(k.parent).select(F.col(k.parent_column).alias(k.column)).distinct().withColumn(f"_{k.column}", F.lit(True)) for k in t.foreign_keys]
    lost = F.lit(False)
    for key, side in zip(t.foreign_keys, sized_broadcasts(*keys), strict=True):
        rows = rows.join(side, key.column, "left")
        lost = lost | (F.col(key.column).isNotNull() & F.col(f"_{key.column}").isNull())
    return rows.withColumn("status", F.when(F.col("status").isNull() & lost, F.lit("orphan")).otherwise(F.col("status")))


def lost_in_tree(nodes: DataFrame) -> DataFrame:
    """The ``id`` of every node (id, parent) with a missing node anywhere above it.

    Each pass looks twice as far up as the one before, so deep trees take few
    passes.  Nodes whose parents form a circle miss nothing.
    """
    known = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    state = materialize(
        nodes.join(known, "parent", "left")
        .select("id", F.when(F.col("known"), F.col("parent")).alias("up"), (F.col("parent").isNotNull() & F.col("known").isNull()).alias("lost")), "tree")
    reach, count = 1, state.count()
    while reach < count and not state.where("up is not null").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("lost").alias("_lost"))
        state = materialize(state.join(above, "up", "left").select("id", F.col("_up").alias("up"), (F.col("lost") | F.coalesce("_lost", F.lit(False))).alias("lost")), "tree")
        reach *= 2
    return state.where("lost").select("id")


def judge(t: TableSpec, rows: DataFrame, stored: Warehouse) -> DataFrame:
    """Different rows of a table with their status, which is null for rows to store; other columns stay."""
    rows = rows.withColumn("status", F.when(breaks_value_rule(t), F.lit("invalid")))
    own = [k for k in t.foreign_keys if k.parent == t.name]
    if not own:
        return materialize(_settle_duplicates(t, _settle_orphans(t, rows, stored)), f"judged-{t.name}")
    rows = materialize(_settle_duplicates(t, rows), f"judged-{t.name}")
    lost = lost_in_tree(rows.where("status is null").select(F.col(t.primary_key).alias("id"), F.col(own[0].column).alias("parent")))
    marked = rows.join(lost.select(F.col("id").alias(t.primary_key), F.lit(True).alias("_lost")), t.primary_key, "left")
    return marked.withColumn("status", F.when(F.col("status").isNull() & F.col("_lost"), F.lit("orphan")).otherwise(F.col("status"))).drop("_lost")


def load_warehouse(batch: Warehouse, root: str, quarantine: str) -> tuple[Warehouse, DataFrame]:
    """Store the rows of all tables of ``batch`` that keep every rule under ``root``, a new folder.

    Rejected rows go to the table ``quarantine``: table_name, row_id (the
    primary key), status and the row as JSON.  Equal rows count once.  Returns
    the stored warehouse and the quarantine.
    """
    stored = Warehouse(batch.spark, root)
    for t in WAREHOUSE_TABLES:
        judged = judge(t, batch.table(t.name).select(*t.column_names).distinct(), stored)
        judged.where("status is null").select(*t.column_names).write.mode("errorifexists").parquet(table_path(root, t.name))
        rejected = judged.where("status is not null")
        rejected.select(F.lit(t.name).alias("table_name"), F.col(t.primary_key).alias("row_id"), "status", F.to_json(F.struct(*t.column_names)).alias("row")).write.mode("append").parquet(quarantine)
    return stored, batch.spark.read.parquet(quarantine)
