"""Reading warehouse tables with their declared schemas.

Each table lives at ``<root>/<table_name>.parquet`` (a single file or a
directory of part files).  Tables are always read with the declared
``StructType`` so that no job depends on schema inference, and so that
Parquet column pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.schema import TABLES, WAREHOUSE_TABLES, TableSpec, spec


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    s = spec(name)
    return spark.read.schema(s.schema).parquet(table_path(root, name))


class Warehouse:
    """Lazy access to the warehouse tables under one root folder.

    Attribute access returns a fresh DataFrame per call, e.g. ``wh.progress``.
    Tables can also be supplied directly (``Warehouse.of(...)``), which is how
    batch loads and tests hand prepared DataFrames to the reports.
    """

    ALIASES = {
        "element_types": "dim_element_types",
        "topics": "dim_topics",
        "students": "dim_students",
        "courses": "dim_courses",
        "modules": "dim_modules",
        "lessons": "dim_lessons",
        "elements": "dim_learning_elements",
        "registrations": "dim_course_registrations",
        "progress": "fact_student_progress",
        "dates": "dim_dates",
    }

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Warehouse":
        resolved = {cls.ALIASES.get(k, k): v for k, v in frames.items()}
        return cls(spark, None, resolved)

    def table(self, name: str) -> DataFrame:
        name = self.ALIASES.get(name, name)
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            raise KeyError(f"table {name} was not supplied")
        return read_table(self.spark, self.root, name)

    def with_table(self, name: str, df: DataFrame) -> "Warehouse":
        frames = dict(self.frames)
        frames[self.ALIASES.get(name, name)] = df
        return Warehouse(self.spark, self.root, frames)

    def __getattr__(self, item: str) -> DataFrame:
        if item in Warehouse.ALIASES:
            return self.table(item)
        raise AttributeError(item)

    def register_views(self, names: list[str] | None = None) -> None:
        """Register tables as temporary views under their table names."""
        for n in names or [t.name for t in WAREHOUSE_TABLES]:
            self.table(n).createOrReplaceTempView(n)


def create_empty_warehouse(spark: SparkSession, root: str,
                           tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> None:
    """Create every table under a new ``root`` as an empty Parquet table with its declared schema."""
    for t in tables:
        spark.createDataFrame([], t.schema).write.mode("errorifexists").parquet(table_path(root, t.name))


def schema_conformance(spark: SparkSession, root: str,
                       tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Compare each table file's own schema with the declared one.

    Reads only the Parquet footers (``spark.read.parquet(...).schema``), never
    the data.  One row per table and declared or found column: ``status`` is
    ``ok``, ``missing`` (declared, absent from the file), ``type_mismatch``
    or ``unexpected`` (in the file, not declared); if a table's file cannot
    be read, all its columns are missing.
    """
    rows = []
    for t in tables:
        try:
            found = {f.name: f.dataType for f in spark.read.parquet(table_path(root, t.name)).schema.fields}
        except Exception:  # an unreadable file is itself the finding
            rows += [(t.name, col, typ.simpleString(), None, "missing") for col, typ in t.columns]
            continue
        for col, typ in t.columns:
            got = found.get(col)
            status = "missing" if got is None else ("ok" if got == typ else "type_mismatch")
            rows.append((t.name, col, typ.simpleString(), None if got is None else got.simpleString(), status))
        for col, got in found.items():
            if col not in t.column_names:
                rows.append((t.name, col, None, got.simpleString(), "unexpected"))
    schema = "table_name string, column_name string, declared_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


def table_conformance(conformance: DataFrame) -> DataFrame:
    """One row per table with the columns that are ``missing``, ``extra`` or ``mistyped``.

    A table whose file can't be read has all its declared columns missing.
    """
    listed = lambda status: F.array_sort(F.collect_list(F.when(F.col("status") == status, F.col("column_name"))))
    return conformance.groupBy("table_name").agg(
        listed("missing").alias("missing"), listed("unexpected").alias("extra"), listed("type_mismatch").alias("mistyped"))


def require_conformance(tables: DataFrame) -> DataFrame:
    """The same report, or a ValueError that names the tables with missing or mistyped columns."""
    wrong = tables.where((F.size("missing") > 0) | (F.size("mistyped") > 0)).orderBy("table_name").collect()
    if wrong:
        raise ValueError("; ".join(f"{r['table_name']}: missing {r['missing']}, mistyped {r['mistyped']}" for r in wrong))
    return tables


__all__ = [
    "TABLES",
    "Warehouse",
    "create_empty_warehouse",
    "read_table",
    "require_conformance",
    "schema_conformance",
    "table_conformance",
    "table_path",
]
