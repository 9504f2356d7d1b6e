"""Copying warehouse tables to and from a relational database over JDBC.

Writes go through Spark's JDBC writer in parallel batches, one connection per
task; reads are split into ``num_partitions`` range queries on the table's
integer primary key, so no single connection reads a whole large table.  The
database URL, driver and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.schema import WAREHOUSE_TABLES, TableSpec
from coursetrail.sources.warehouse import Warehouse


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write ``df`` into ``table`` with batched inserts, ``num_partitions`` connections at most."""
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def read_table(spark: SparkSession, url: str, spec: TableSpec, properties: dict[str, str],
               num_partitions: int = 8) -> DataFrame:
    """Read a table in ``num_partitions`` parallel range scans of its primary key."""
    key = spec.primary_key
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {spec.name}) bounds", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, spec.name, properties=properties)
    return spark.read.jdbc(
        url, spec.name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=properties,
    )


def sync_warehouse(wh: Warehouse, url: str, properties: dict[str, str],
                   tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES, num_partitions: int = 8) -> DataFrame:
    """Copy every table into the database (parents first) and read it back.

    Returns one row per table: rows written and rows read back.
    """
    spark = wh.spark
    rows = []
    for spec in tables:
        df = wh.table(spec.name).select(*spec.column_names)
        written = df.count()
        write_table(df, url, spec.name, properties)
        back = read_table(spark, url, spec, properties, num_partitions).agg(F.count(F.lit(1))).first()[0]
        rows.append((spec.name, written, back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint")
