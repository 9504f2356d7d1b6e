"""An exact random sample of the same size from every group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.sources.warehouse import Warehouse


def sample_per_group(rows: DataFrame, group: str, key: str, k: int, seed: int) -> DataFrame:
    """``k`` rows of every group, or all if it has fewer: those whose seeded hashes of ``key`` are smallest.

    ``key`` must be unique.  The draw depends on seed and keys alone, not on how
    the rows are ordered or divided.  Every task drops all but its ``k`` smallest
    of a group before rows move, so no group is ever gathered.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    order = Window.partitionBy(group).orderBy("_draw", key)
    return rows.withColumn("_draw", draw).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_draw", "_rank")


def attempt_review_sample(wh: Warehouse, k: int = 50, seed: int = 0) -> DataFrame:
    """``k`` attempts drawn at random from every course, with the number of attempts in the course.

    Copies of an attempt count once.  Courses are taken as the attempts name
    them, unknown ones included.
    """
    attempts = wh.progress.select("progress_id", "course_id", "student_id", "element_id", "start_time").distinct()
    sizes = sized_broadcast(attempts.groupBy("course_id").agg(F.count("*").alias("course_attempts")))
    return sample_per_group(attempts, "course_id", "progress_id", k, seed).join(sizes, "course_id").select(
        "progress_id", "course_id", "student_id", "element_id", "start_time", "course_attempts")
