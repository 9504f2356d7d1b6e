"""Answer batches of requests for keys and fields from a stored key-value snapshot.

The snapshot is stored by key family and by a hash of the key, so a batch reads
only the parts that can hold its keys, whatever its size.  Within a part rows
are sorted by key, and a key with very many members is spread over files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.operators import serving as S
from coursetrail.plans.catalogue import course_contents
from coursetrail.sources.warehouse import Warehouse

#: Parts of every key family.
PARTS = 16
FAMILIES = tuple(p.removesuffix(":") for p in (
    S.PROGRESS_PREFIX, S.COMPLETED_PREFIX, S.STUDENTS_BY_ELEMENT_PREFIX, S.REG_DATE_PREFIX,
    S.ELEMENT_TYPE_PREFIX, S.ELEMENT_TOPIC_PREFIX, S.ELEMENT_DIFFICULTY_PREFIX))


def _part(parts: int) -> Column:
    return F.pmod(F.crc32("key"), F.lit(parts)).cast("int")


def write_lookup_snapshot(snapshot: DataFrame, path: str, parts: int = PARTS) -> None:
    """Store snapshot rows (key, kind, field, value) as a new table for ``look_up``."""
    order = ["family", "part", "key", "field", "value"]
    (
        snapshot.withColumns({"family": S.key_family(), "part": _part(parts)})
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .write.mode("errorifexists").partitionBy("family", "part").parquet(path)
    )


def requested_rows(spark: SparkSession, path: str, requests: DataFrame, parts: int = PARTS) -> DataFrame:
    """The stored rows of the parts that can hold the requested keys."""
    stored = spark.read.schema("key string, kind string, field string, value string, family string, part int").parquet(path)
    places = requests.select(S.key_family().alias("family"), _part(parts).alias("part")).where(F.col("family").isin(*FAMILIES))
    found = places.groupBy("family").agg(F.collect_set("part").alias("parts")).collect()  # families times parts at most
    return stored.where(reduce(or_, ((F.col("family") == r["family"]) & F.col("part").isin(r["parts"]) for r in found), F.lit(False)))


def look_up(spark: SparkSession, path: str, requests: DataFrame, parts: int = PARTS) -> DataFrame:
    """key, field and entries of every different request (key, field).

    A null field asks for the whole key.  ``entries`` lists the field and value
    of all matching rows, sorted; it is null if the key or field doesn't exist.
    ``parts`` must be what the snapshot was written with.
    """
    asked = requests.select("key", "field").distinct()
    rows = requested_rows(spark, path, asked, parts).select(F.col("key").alias("_key"), F.struct("field", "value").alias("entry"))
    matches = (F.col("key") == F.col("_key")) & (F.col("field").isNull() | (F.col("field") == F.col("entry.field")))
    found = asked.join(rows, matches, "left").groupBy("key", "field").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    return found.withColumn("entries", F.when(F.size("entries") > 0, F.col("entries")))


def enrolment_requests(wh: Warehouse) -> DataFrame:
    """What a course page needs to know of every enrolled student.

    That is the sign-up date, the completed elements, and the progress at the
    course's first element with, once more, its ``completed`` field.
    """
    first = course_contents(wh).groupBy("course_id").agg(F.min("element_id").alias("element_id"))
    enrolled = wh.registrations.select("student_id", "course_id").distinct().join(first, "course_id", "left")
    student = F.col("student_id").cast("string")
    progress = F.concat(F.lit(S.PROGRESS_PREFIX), student, F.lit(":"), F.col("element_id").cast("string"))
    ask = lambda key, field=None: F.struct(key.alias("key"), F.lit(field).cast("string").alias("field"))
    asked = F.array(ask(F.concat(F.lit(S.REG_DATE_PREFIX), student)), ask(F.concat(F.lit(S.COMPLETED_PREFIX), student)), ask(progress), ask(progress, "completed"))
    return enrolled.select(F.explode(asked).alias("_ask")).select("_ask.*").where("key is not null").distinct()
