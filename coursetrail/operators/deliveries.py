"""A warehouse that stays right while its rows arrive in deliveries.

After every delivery the stored and the rejected rows are those that one full
load of everything delivered so far would give.  A delivery looks again at

* the quarantined rows, whose parents may have come,
* stored rows whose parent has just been withdrawn,
* stored rows that share a unique value with one of these or with a new row.

All other stored rows are neither judged nor written again.  Files are only
added: a delivery counts once its rows are in the log, so an interrupted one
leaves the warehouse as it was and can be repeated.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.operators.full_load import judge
from coursetrail.schema import PROGRESS, REGISTRATIONS, STUDENTS, WAREHOUSE_TABLES, TableSpec, spec
from coursetrail.sources.warehouse import Warehouse

#: Tables that grow by the year, with the column that tells a row's year.
DATED = {STUDENTS.name: "registration_date", REGISTRATIONS.name: "registration_date", PROGRESS.name: "start_time"}

_LOG = (
    "number int, delivery int, table_name string, parts array<string>, quarantine string, "
    "stored bigint, rejected bigint, recovered bigint, withdrawn bigint")


def yearly_deliveries(wh: Warehouse) -> Iterator[tuple[int, Warehouse]]:
    """Split a warehouse into one delivery per calendar year, oldest first.

    Tables without dates, and rows without one, come with the first.
    """
    years = None
    for name, column in DATED.items():
        found = wh.table(name).select(F.year(column).alias("year")).where("year is not null").distinct()
        years = found if years is None else years.union(found)
    for i, year in enumerate(sorted(r["year"] for r in years.distinct().collect())):
        start, end = (F.lit(f"{y}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        frames = {}
        for name, column in DATED.items():
            due = (F.col(column) >= start) & (F.col(column) < end)
            frames[name] = wh.table(name).where(due if i else due | F.col(column).isNull())
        if i == 0:
            frames |= {t.name: wh.table(t.name) for t in WAREHOUSE_TABLES if t.name not in DATED}
        yield year, Warehouse(wh.spark, None, frames)


class DeliveredWarehouse:
    """The warehouse under ``root``, which ``create`` makes and ``deliver`` adds to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "DeliveredWarehouse":
        """A new, empty warehouse."""
        own = cls(spark, root)
        own._write_log([Row(0, None, t.name, [], None, 0, 0, 0, 0) for t in WAREHOUSE_TABLES])
        return own

    def log(self) -> DataFrame:
        """One row per delivery and table: the files in use, and how many rows are stored and rejected."""
        return self.spark.read.schema(_LOG).parquet(os.path.join(self.root, "log"))

    def _write_log(self, rows: list[Row]) -> None:
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "log"))

    def _state(self) -> dict[str, Row]:
        log = self.log()
        return {r["table_name"]: r for r in log.join(log.agg(F.max("number").alias("number")), "number", "left_semi").collect()}

    def _read(self, t: TableSpec, kind: str, folders: list[str]) -> DataFrame:
        """Rows in ``kind`` (stored or quarantine) of some folders, with the delivery that brought them."""
        schema = t.schema.add("delivery", "integer")
        if kind == "quarantine":
            schema = schema.add("status", "string")
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(os.path.join(self.root, f, t.name, kind) for f in folders))

    def stored(self) -> Warehouse:
        """The stored tables."""
        frames = {name: self._read(spec(name), "stored", r["parts"]).drop("delivery") for name, r in self._state().items()}
        return Warehouse(self.spark, None, frames)

    def rejected(self) -> DataFrame:
        """The quarantined rows of all tables: table_name, row_id (the primary key) and status."""
        state, rows = self._state(), None
        for t in WAREHOUSE_TABLES:
            folder = state[t.name]["quarantine"]
            own = self._read(t, "quarantine", [folder] if folder else []).select(F.lit(t.name).alias("table_name"), F.col(t.primary_key).alias("row_id"), "status")
            rows = own if rows is None else rows.unionByName(own)
        return rows

    def deliver(self, delivery: int, batch: Warehouse) -> None:
        """Add the tables that ``batch`` holds, which may be some of all.

        ``delivery`` names it.  Copies of a row count once if they come in the
        same delivery or when it is repeated, which changes nothing.
        """
        state = self._state()
        folder = f"{delivery}-{uuid.uuid4().hex[:12]}"
        stored, changed, withdrawn, entries = self.stored(), set(), {}, []
        for t in WAREHOUSE_TABLES:
            entry = state[t.name].asDict() | {"delivery": delivery, "recovered": 0, "withdrawn": 0}
            entry["number"] += 1
            if t.name in batch.frames or any(k.parent in changed for k in t.foreign_keys):
                before = entry["parts"], entry["stored"]
                self._update(t, entry, batch.frames.get(t.name), folder, stored, withdrawn)
                if (entry["parts"], entry["stored"]) != before:
                    changed.add(t.name)
                    stored = stored.with_table(t.name, self._read(t, "stored", entry["parts"]).drop("delivery"))
            entries.append(Row(*(entry[c] for c in state[t.name].__fields__)))
        self._write_log(entries)

    def _open_rows(self, t: TableSpec, entry: dict, arrived: DataFrame | None, withdrawn: dict[str, DataFrame]) -> DataFrame:
        """The different rows to judge, with ``was``: stored, rejected, or null if they are new."""
        known = self._read(t, "stored", entry["parts"]).withColumn("was", F.lit("stored"))
        rows = self._read(t, "quarantine", [entry["quarantine"]] if entry["quarantine"] else []).drop("status").withColumn("was", F.lit("rejected"))
        if arrived is not None:
            new = arrived.select(*t.column_names, F.lit(entry["delivery"]).alias("delivery"), F.lit(None).cast("string").alias("was"))
            rows = rows.unionByName(new).unionByName(known.where(F.col("delivery") == entry["delivery"]))
        if any(k.parent == t.name for k in t.foreign_keys):  # a tree is judged as a whole
            rows = rows.unionByName(known)
        for k in t.foreign_keys:
            if k.parent in withdrawn:
                lost = withdrawn[k.parent].select(F.col(k.parent_column).alias(k.column))
                rows = rows.unionByName(known.join(lost, k.column, "left_semi"))
        for columns in t.unique[:1]:
            rows = rows.unionByName(known.join(rows.select(*columns), list(columns), "left_semi"))
        return rows.groupBy(*t.column_names, "delivery").agg(F.max("was").alias("was"))

    def _update(self, t: TableSpec, entry: dict, arrived: DataFrame | None, folder: str, stored: Warehouse, withdrawn: dict[str, DataFrame]) -> None:
        """Judge a table's open rows, write what changes, and bring its log entry up to date."""
        if len(t.unique) > 1:
            raise ValueError(f"{t.name}: only one unique value per table is supported")
        judged = judge(t, self._open_rows(t, entry, arrived, withdrawn), stored)
        keep, was_stored = F.col("status").isNull(), F.coalesce(F.col("was") == "stored", F.lit(False))
        counts = judged.agg(
            F.count_if(keep & ~was_stored).alias("added"), F.count_if(keep & (F.col("was") == "rejected")).alias("recovered"),
            F.count_if(~keep & was_stored).alias("withdrawn"), F.count_if(~keep).alias("rejected")).first()
        added = judged.where(keep & ~was_stored).select(*t.column_names, "delivery")
        if counts["withdrawn"]:
            gone = withdrawn[t.name] = sized_broadcast(judged.where(~keep & was_stored).select(*t.column_names))
            ids = gone.select(t.primary_key)
            part = F.element_at(F.split("_metadata.file_path", "/"), -4)  # folder / table / stored / file
            known = self._read(t, "stored", entry["parts"])
            held = known.select(t.primary_key, part.alias("part")).join(ids, t.primary_key, "left_semi")
            old = {r["part"] for r in held.select("part").distinct().collect()}
            added = added.unionByName(self._read(t, "stored", sorted(old)).join(ids, t.primary_key, "left_anti"))
            entry["parts"] = [p for p in entry["parts"] if p not in old]
        if counts["added"] or counts["withdrawn"]:
            added.write.parquet(os.path.join(self.root, folder, t.name, "stored"))
            entry["parts"] = [*entry["parts"], folder]
        judged.where(~keep).select(*t.column_names, "delivery", "status").write.parquet(os.path.join(self.root, folder, t.name, "quarantine"))
        entry |= {
            "quarantine": folder, "stored": entry["stored"] + counts["added"] - counts["withdrawn"],
            "rejected": counts["rejected"], "recovered": counts["recovered"], "withdrawn": counts["withdrawn"]}
