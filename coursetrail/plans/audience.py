"""Exact numbers of different students for any topics and months, from a stored summary.

The summary keeps the students of every topic and month as bitmaps over ranges
of student ids.  Bitmaps can be united, so a student who is in several topics
or months counts once, and attempts need not be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.operators.topics import topic_tree_closure
from coursetrail.sources.warehouse import Warehouse

PERIODS = ("month", "quarter", "year")


def topic_month_students(wh: Warehouse) -> DataFrame:
    """The summary: topic_id, month (its first day), students_range and students (a bitmap of that range of ids).

    Attempts at unknown lessons, or on topics missing from the topic table, are
    left out.
    """
    topics = wh.topics.select("topic_id").distinct()
    lessons = sized_broadcast(wh.lessons.select("lesson_id", "topic_id").join(topics, "topic_id", "left_semi").distinct())
    month = F.trunc(F.col("start_time").cast("date"), "month")
    return (
        wh.progress.select("lesson_id", "student_id", month.alias("month")).join(lessons, "lesson_id")
        .groupBy("topic_id", "month", F.bitmap_bucket_number("student_id").alias("students_range"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("student_id")).alias("students"))
    )


def write_summary(summary: DataFrame, path: str) -> None:
    """Store a summary as a new table."""
    summary.write.mode("errorifexists").parquet(path)


def count_students(summary: DataFrame, selections: DataFrame) -> DataFrame:
    """How many different students each selection has, from the summary alone.

    ``selections`` has the topics and months (topic_id, month) of each selection
    and any columns that name it.  Selections without students are left out.
    """
    names = [c for c in selections.columns if c not in ("topic_id", "month")]
    united = summary.join(selections.distinct(), ["topic_id", "month"]).groupBy(*names, "students_range").agg(F.bitmap_or_agg("students").alias("students"))
    return united.groupBy(*names).agg(F.sum(F.bitmap_count("students")).alias("students"))


def topic_audience_by_period(summary: DataFrame, topics: DataFrame) -> DataFrame:
    """Students of every topic and all topics below it, per month, quarter and year: topic_id, period, period_start, students."""
    below = topic_tree_closure(topics).select(F.col("ancestor_id").alias("above_id"), F.col("descendant_id").alias("topic_id"))
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in PERIODS])
    months = summary.select("topic_id", "month").distinct().withColumn("_in", F.explode(periods))
    selections = months.join(below, "topic_id").select("above_id", "_in.*", "topic_id", "month")
    return count_students(summary, selections).withColumnRenamed("above_id", "topic_id")
