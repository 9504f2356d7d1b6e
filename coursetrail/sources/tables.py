"""Tables in Spark's catalogue, whose contents can be replaced and emptied."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coursetrail.session import work_dir


def new_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty database of a unique name under the shared checkpoint folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{work_dir(spark, purpose)}'")
    return name


def replace_table(rows: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Make ``rows`` the whole contents of a table, which is created if it doesn't exist.

    ``partition_by`` must be the last column.  Readers of an existing table see
    the old rows until the new ones are written.
    """
    if rows.sparkSession.catalog.tableExists(table):
        rows.write.insertInto(table, overwrite=True)
    else:
        writer = rows.write.format("parquet")
        (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(table)
