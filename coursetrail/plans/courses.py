"""What enrolments tell about courses: how soon students finish, and which courses go together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse

#: Courses up to which the lists of similar courses are sent to all tasks; together they can hold the square of this.
LISTED_COURSES = 3000


def course_completion_curve(wh: Warehouse, as_of: dt.datetime | None = None) -> DataFrame:
    """Per course and day since enrolment: the share of students who have finished by then (Kaplan-Meier estimate).

    A student's first enrolment in a course counts.  Enrolments without a
    completion up to ``as_of`` (by default the latest date in the table) are
    open: they count among the students at risk for as long as they are known.
    """
    enrolments = wh.registrations
    latest = enrolments.agg(F.greatest(F.max("registration_date"), F.max("completion_date"))).first()[0] if as_of is None else as_of
    until = F.lit(latest).cast("timestamp_ntz")
    first = (
        enrolments.where("registration_date is not null").groupBy("student_id", "course_id")
        .agg(F.min(F.struct("registration_date", "registration_id", "completion_date")).alias("_first")).select("course_id", "_first.*")
        .where((F.col("registration_date") <= until) & F.coalesce(F.col("completion_date") >= F.col("registration_date"), F.lit(True)))
    )
    done = F.coalesce(F.col("completion_date") <= until, F.lit(False))
    length = F.extract(F.lit("DAY"), F.when(done, F.col("completion_date")).otherwise(until) - F.col("registration_date"))
    days = first.groupBy("course_id", length.cast("int").alias("day")).agg(F.count("*").alias("ended"), F.count_if(done).alias("completed"))
    # A course has at most one row per day here, however many students it has.
    by_day = Window.partitionBy("course_id").orderBy("day")
    from_here = by_day.rowsBetween(0, Window.unboundedFollowing)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.withColumn("at_risk", F.sum("ended").over(from_here))
        .withColumn("share_completed", 1 - F.product(1 - F.col("completed") / F.col("at_risk")).over(so_far))
        .where("completed > 0").select("course_id", "day", "at_risk", "completed", "share_completed")
    )


def course_recommendations(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` active courses most similar to one that a student has taken, and that course as the reason.

    Two courses are as similar as the share that took both among all students
    who took one of them.  A student who has taken n courses finds the best k
    new ones among the first k + n - 1 similar to each, since at most n - 1 of
    those are taken already; so no more of a list is looked at.
    """
    students = materialize(
        wh.registrations.select("student_id", "course_id").dropna().groupBy("student_id").agg(F.collect_set("course_id").alias("taken")), "courses-taken")
    # Counts stay within the square of the catalogue; a course with itself gives its students.
    together = materialize(
        students.select("taken", F.explode("taken").alias("because")).select("because", F.explode("taken").alias("course_id"))
        .groupBy("because", "course_id").agg(F.count("*").alias("both")), "courses-together")
    alone = together.where("because = course_id")
    offered = wh.courses.where("is_active").select("course_id")
    similar = (
        together.where("because <> course_id").join(offered, "course_id", "left_semi")
        .join(alone.select("because", F.col("both").alias("_one")), "because").join(alone.select("course_id", F.col("both").alias("_other")), "course_id")
        .withColumn("less", -F.col("both") / (F.col("_one") + F.col("_other") - F.col("both")))
        .groupBy("because").agg(F.array_sort(F.collect_list(F.struct("less", "course_id"))).alias("similar"))
    )
    found = (
        students.select("student_id", "taken", F.explode("taken").alias("because")).join(sized_broadcast(similar, LISTED_COURSES), "because")
        .select("student_id", "taken", "because", F.inline(F.slice("similar", F.lit(1), F.size("taken") + F.lit(k - 1))))
        .where(~F.array_contains("taken", F.col("course_id")))
        .groupBy("student_id", "course_id").agg(F.min(F.struct("less", "because")).alias("best"))
    )
    best_first = Window.partitionBy("student_id").orderBy("best.less", "course_id")
    return (
        found.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
        .select("student_id", "position", "course_id", F.col("best.because").alias("because_course_id"), (-F.col("best.less")).alias("score"))
    )
