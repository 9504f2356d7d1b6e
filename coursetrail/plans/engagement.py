"""How students keep learning: study sessions, active students, drop-off and retention.

Attempts are first reduced by student, so one shuffle serves the removal of
copies, the windows over a student's history and the first aggregation.  What
follows works on counts per day, element or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions.calendar import calendar_dimension
from coursetrail.functions.joins import sized_broadcast
from coursetrail.functions.partitions import partitions_for
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse

#: Days of the windows in which a student counts as active.
ACTIVE_DAYS = (1, 7, 28)


def _attempts_by_student(wh: Warehouse, *columns: str, elements: DataFrame | None = None) -> DataFrame:
    """Each attempt with a start once, with all of a student's attempts in one partition.

    ``elements`` adds its columns by element_id and leaves out attempts at others.
    They are joined first: a catalogue too large to broadcast would deal the attempts out anew.
    """
    attempts = wh.progress.where(F.col("start_time").isNotNull()).select("student_id", "progress_id", "start_time", *columns)
    if elements is not None:
        attempts = attempts.join(sized_broadcast(elements), "element_id")
    return attempts.repartition(partitions_for(wh.progress), "student_id").dropDuplicates(["student_id", "progress_id"])


def study_sessions(wh: Warehouse, gap_minutes: int = 30) -> DataFrame:
    """Each student's attempts grouped into sessions that a pause of more than ``gap_minutes`` ends.

    An attempt without an end, or with one before its start, ends when it
    starts.  The pause is counted from the latest end so far, so a long attempt
    holds the session open over shorter ones.  Attempts without a start are left out.
    """
    start, end = F.col("start_time"), F.col("end_time")
    attempts = _attempts_by_student(wh, "end_time", "element_id", "course_id").withColumn("end_time", F.when(end >= start, end).otherwise(start))
    in_order = Window.partitionBy("student_id").orderBy("start_time", "progress_id")
    # Attempts that start at the same moment never part: the one before ends no earlier than that.
    busy_until = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = busy_until.isNull() | (start > busy_until + F.make_dt_interval(mins=F.lit(gap_minutes)))
    return (
        attempts.withColumn("opens", opens.cast("int"))
        .withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("student_id", "session")
        .agg(
            F.min("start_time").alias("session_start"), F.max("end_time").alias("session_end"), F.count("*").alias("attempts"),
            F.size(F.collect_set("element_id")).cast("bigint").alias("elements"), F.size(F.collect_set("course_id")).cast("bigint").alias("courses"))
        .drop("session")
    )


def active_students_calendar(wh: Warehouse, dates_path: str) -> DataFrame:
    """Every day from the first attempt to the last, with attempts and the students active in the 1, 7 and 28 days up to it.

    The calendar is written to ``dates_path``, a new table.  A student starts to
    count on an active day and stops after the window's length, unless active
    again before.  So every active day gives one rise and one fall per window,
    and running totals over the days are exact distinct counts.
    """
    day = F.to_date("start_time")
    days = _attempts_by_student(wh).groupBy("student_id", day.alias("day")).agg(F.count("*").alias("attempts"))
    again = F.lead("day").over(Window.partitionBy("student_id").orderBy("day"))
    known = F.col("student_id").isNotNull().cast("int")

    def change(at: Column, attempts: Column, window: int | None) -> Column:
        steps = [(known if window is None else -known if n == window else F.lit(0)).alias(f"students_{n}d") for n in ACTIVE_DAYS]
        return F.struct(at.alias("full_date"), attempts.alias("attempts"), *steps)

    changes = F.array(
        change(F.col("day"), F.col("attempts"), None),
        *[change(F.least(F.date_add("day", n), F.col("again")), F.lit(0).cast("bigint"), n) for n in ACTIVE_DAYS])
    counts = ["attempts", *[f"students_{n}d" for n in ACTIVE_DAYS]]
    by_day = days.withColumn("again", again).select(F.inline(changes)).groupBy("full_date").agg(*[F.sum(c).alias(c) for c in counts])
    by_day = materialize(by_day, "active-students")

    first, last = by_day.where("attempts > 0").agg(F.min("full_date"), F.max("full_date")).first()
    dates = calendar_dimension(wh.spark, first or "1970-01-02", last or "1970-01-01")
    dates.write.mode("errorifexists").parquet(dates_path)
    # One row per day, so a single task holds the running totals easily.
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        wh.spark.read.schema(dates.schema).parquet(dates_path).drop("date_id")
        .join(by_day, "full_date", "left").fillna(0, counts)
        .withColumns({f"students_{n}d": F.sum(f"students_{n}d").over(so_far) for n in ACTIVE_DAYS})
    )


def _course_places(wh: Warehouse) -> DataFrame:
    """course_id, element_id and position of every element, numbered from 1 in the order of its course."""
    modules = wh.modules.select("module_id", "course_id", "module_order").dropDuplicates(["module_id"])
    lessons = wh.lessons.select("lesson_id", "module_id", "lesson_order").dropDuplicates(["lesson_id"])
    elements = wh.elements.select("element_id", "lesson_id", "element_order").dropDuplicates(["element_id"])
    course_order = Window.partitionBy("course_id").orderBy("module_order", "module_id", "lesson_order", "lesson_id", "element_order", "element_id")
    return elements.join(lessons, "lesson_id").join(modules, "module_id").select("course_id", "element_id", F.row_number().over(course_order).alias("position"))


def course_dropoff_funnel(wh: Warehouse) -> DataFrame:
    """Per element, in course order: the course's students, and how many attempted it, completed it, and got that far.

    An attempt belongs to its element's course, and counts if the student is
    enrolled there.  A student got as far as the last element attempted.
    """
    places = _course_places(wh)
    enrolments = wh.registrations.select("student_id", "course_id").where("student_id is not null").distinct()
    tried = wh.progress.groupBy("student_id", "element_id").agg(F.max(F.coalesce("is_completed", F.lit(False))).alias("done"))
    furthest = F.max("position").over(Window.partitionBy("student_id", "course_id"))
    by_element = (
        tried.join(sized_broadcast(places), "element_id").join(enrolments, ["student_id", "course_id"], "left_semi")
        .withColumn("stops", F.col("position") == furthest)
        .groupBy("element_id").agg(F.count("*").alias("attempted"), F.count_if("done").alias("completed"), F.count_if("stops").alias("stops"))
    )
    from_here = Window.partitionBy("course_id").orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        places.join(by_element, "element_id", "left")
        .join(enrolments.groupBy("course_id").agg(F.count("*").alias("enrolled")), "course_id", "left")
        .fillna(0, ["enrolled", "attempted", "completed", "stops"])
        .select("course_id", "element_id", "position", "enrolled", F.sum("stops").over(from_here).alias("reached"), "attempted", "completed")
    )


def signup_cohort_retention(wh: Warehouse) -> DataFrame:
    """Per month of sign-up and month since then: the cohort's students, and how many of them were active.

    Months run up to that of the latest attempt, quiet ones included.
    """
    month_number = lambda c: F.year(c) * 12 + F.month(c)
    month = lambda c: F.trunc(F.to_date(c), "month")
    last = F.lit(wh.progress.agg(F.max("start_time")).first()[0]).cast("timestamp_ntz")
    students = wh.students.select("student_id", month("registration_date").alias("cohort_month")).dropDuplicates(["student_id"])
    months = wh.progress.select("student_id", month("start_time").alias("active_month")).distinct()
    active = (
        months.join(students, "student_id")
        .groupBy("cohort_month", (month_number("active_month") - month_number("cohort_month")).alias("month_offset")).agg(F.count("*").alias("active"))
    )
    offsets = month_number(last) - month_number("cohort_month")
    cohorts = students.groupBy("cohort_month").agg(F.count("*").alias("students")).where(offsets >= 0)
    return (
        cohorts.withColumn("month_offset", F.explode(F.sequence(F.lit(0), offsets)))
        .join(active, ["cohort_month", "month_offset"], "left").fillna(0, ["active"])
        .select("cohort_month", "month_offset", "students", "active", (F.col("active") / F.col("students")).alias("share"))
    )


def learning_paths(wh: Warehouse) -> DataFrame:
    """Per element and the one that students try next in its course: how often, by how many students, and how far on it lies.

    The next element is null where no attempt follows.  Attempts at elements
    outside the catalogue are left out.
    """
    attempts = _attempts_by_student(wh, "element_id", elements=_course_places(wh))
    in_order = Window.partitionBy("student_id", "course_id").orderBy("start_time", "progress_id")
    step = F.lead("position").over(in_order) - F.col("position")
    followed = attempts.select("student_id", "course_id", "element_id", F.lead("element_id").over(in_order).alias("next_element_id"), step.alias("step"))
    path = ["course_id", "element_id", "next_element_id", "step"]
    paths = (
        followed.groupBy("student_id", *path).agg(F.count("*").alias("attempts"))
        .groupBy(*path).agg(F.sum("attempts").alias("attempts"), F.count("student_id").alias("students"))
    )
    return paths.withColumn("share", F.col("attempts") / F.sum("attempts").over(Window.partitionBy("element_id")))


def peak_concurrent_students(wh: Warehouse) -> DataFrame:
    """For every day from the first attempt to the last: the most students learning at one moment, and when that began.

    An attempt runs from its start up to its end, if it has one after the start
    and within a day.  A student's overlapping attempts are joined first.  What
    is left is cut at full hours, so hours are counted independently and a busy
    day is shared by many tasks.  There can be two moments per attempt, so they
    are dealt out by the number of attempts too.
    """
    start, end = F.col("start_time"), F.col("end_time")
    runs = _attempts_by_student(wh, "end_time").where((end > start) & (end - start < F.expr("INTERVAL '24' HOUR")) & F.col("student_id").isNotNull())
    in_order = Window.partitionBy("student_id").orderBy("start_time", "progress_id")
    parted = F.coalesce(start > F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stretches = (
        runs.withColumn("parted", parted.cast("int")).withColumn("stretch", F.sum("parted").over(in_order))
        .groupBy("student_id", "stretch").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
    )

    partitions = partitions_for(wh.progress)
    hour = lambda t: F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date")) * 24 + F.hour(t)
    hours = F.sequence(hour(start), hour(end - F.expr("INTERVAL '0.000001' SECOND")))
    full_hour = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, hour)")
    changes = F.array(F.struct(F.greatest(start, full_hour).alias("moment"), F.lit(1).alias("change")), F.struct(end.alias("moment"), F.lit(-1).alias("change")))
    by_moment = (
        stretches.withColumn("hour", F.explode(hours)).select("hour", F.inline(changes))
        .where(F.col("moment") < full_hour + F.expr("INTERVAL '1' HOUR"))
        .repartition(partitions, "hour", "moment").groupBy("hour", "moment").agg(F.sum("change").alias("change"))
        .repartition(partitions, "hour")
    )
    peaks = (
        by_moment.withColumn("peak", F.sum("change").over(Window.partitionBy("hour").orderBy("moment")))
        .groupBy(F.to_date("moment").alias("full_date")).agg(F.max("peak").alias("peak"), F.min_by("moment", F.struct(-F.col("peak"), "moment")).alias("peak_start"))
    )
    span = wh.progress.agg(F.to_date(F.min("start_time")).alias("first"), F.to_date(F.max("start_time")).alias("last"))
    return span.select(F.explode(F.sequence("first", "last")).alias("full_date")).join(peaks, "full_date", "left").fillna(0, ["peak"])
