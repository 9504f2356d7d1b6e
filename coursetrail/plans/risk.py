"""Completion-risk model for course enrolments.

Learns from enrolments whose outcome is known which early-activity patterns
go with completing a course, and scores the active enrolments by their risk
of not completing.

Features are computed with Spark from each enrolment's attempts in its
first ``window_days`` days (attempts, distinct elements attempted and
completed, required elements completed and their share of the course's
required total, study seconds, active days, mean score, days until the
first attempt).  Attempts are aggregated per (student, course) before the
join with enrolments, so the only large shuffle is on that pair.  The model
is a Spark ML pipeline (assembler, scaler, logistic regression) trained on
the executors.

Known outcome: an enrolment that is completed (``completion_date`` set), or
one older than ``horizon_days`` without completion.  Scored: every active
enrolment that isn't completed, however old.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.plans.catalogue import course_contents
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse

FEATURES = [
    "attempts", "elements_attempted", "elements_completed", "required_completed", "required_share",
    "study_seconds", "active_days", "mean_score", "days_to_first_attempt", "required_total",
]


def enrolment_features(wh: Warehouse, window_days: int = 14) -> DataFrame:
    """One row per enrolment (first row per student and course) with early-activity features."""
    regs = (
        wh.registrations.groupBy("student_id", "course_id")
        .agg(F.min(F.struct("registration_date", "registration_id", "completion_date")).alias("r"))
        .select("student_id", "course_id", "r.registration_id", "r.registration_date", "r.completion_date")
    )
    required = course_contents(wh).where(F.col("is_required")).select("course_id", "element_id").distinct()
    required_total = required.groupBy("course_id").agg(F.count(F.lit(1)).alias("required_total"))
    facts = (
        wh.progress.select("progress_id", "student_id", "course_id", "element_id", "start_time",
                           "duration_seconds", "score", "is_completed")
        .join(regs.select("student_id", "course_id", "registration_date"), ["student_id", "course_id"])
        .where((F.col("start_time") >= F.col("registration_date"))
               & (F.col("start_time") < F.col("registration_date") + F.expr(f"INTERVAL {int(window_days)} DAYS")))
        .join(sized_broadcast(required.withColumn("required", F.lit(True))), ["course_id", "element_id"], "left")
    )
    early = facts.groupBy("student_id", "course_id").agg(
        F.count_distinct("progress_id").alias("attempts"),
        F.count_distinct("element_id").alias("elements_attempted"),
        F.count_distinct(F.when(F.col("is_completed"), F.col("element_id"))).alias("elements_completed"),
        F.count_distinct(F.when(F.col("is_completed") & F.col("required").isNotNull(),
                                F.col("element_id"))).alias("required_completed"),
        F.sum(F.greatest(F.col("duration_seconds"), F.lit(0))).alias("study_seconds"),
        F.count_distinct(F.to_date("start_time")).alias("active_days"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.min("start_time").alias("first_start"),
    )
    out = (
        regs.join(early, ["student_id", "course_id"], "left")
        .join(sized_broadcast(required_total), "course_id", "left")
    )
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in
              ["attempts", "elements_attempted", "elements_completed", "required_completed", "study_seconds",
               "active_days", "required_total"]}
    return out.select(
        "registration_id", "student_id", "course_id", "registration_date", "completion_date",
        *[v.alias(k) for k, v in filled.items()],
        F.coalesce(F.col("mean_score"), F.lit(0.0)).alias("mean_score"),
        F.coalesce((F.unix_timestamp(F.col("first_start").cast("timestamp"))
                    - F.unix_timestamp(F.col("registration_date").cast("timestamp"))) / 86400.0,
                   F.lit(float(window_days))).alias("days_to_first_attempt"),
        F.when(F.coalesce(F.col("required_total"), F.lit(0)) > 0,
               F.coalesce(F.col("required_completed"), F.lit(0)) / F.col("required_total"))
        .otherwise(F.lit(0.0)).alias("required_share"),
    )


def label_enrolments(features: DataFrame, as_of_ts, horizon_days: int = 180) -> tuple[DataFrame, DataFrame]:
    """The enrolments to learn from (completed or older than the horizon), and all that aren't completed."""
    cutoff = F.lit(as_of_ts).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    done = F.col("completion_date").isNotNull()
    labelled = features.where(done | (F.col("registration_date") < cutoff)).withColumn(
        "label", done.cast("double"))
    still_open = features.where(~done)
    return labelled, still_open


def build_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def score_open_enrolments(model: PipelineModel, still_open: DataFrame) -> DataFrame:
    """Risk of not completing (0..1) for every open enrolment, as plain column arithmetic on the fitted weights."""
    _, scaler, regression = model.stages
    score = F.lit(float(regression.intercept))
    for name, weight, mean, spread in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std, strict=True):
        if spread > 0:
            score = score + (F.col(name) - float(mean)) * float(weight / spread)
    return still_open.select("registration_id", "student_id", "course_id", (1 / (1 + F.exp(score))).alias("risk"))


def completion_risk(wh: Warehouse, as_of_ts=None, window_days: int = 14, horizon_days: int = 180) -> DataFrame:
    """Train on enrolments with a known outcome and score every active one that isn't completed.

    A repeated enrolment has the early activity of the student's first one in the course.
    """
    features = materialize(enrolment_features(wh, window_days), "enrolment-features")
    if as_of_ts is None:
        as_of_ts = wh.registrations.agg(F.max("registration_date")).first()[0]
    labelled, _ = label_enrolments(features, as_of_ts, horizon_days)
    model = build_pipeline().fit(labelled)
    active = wh.registrations.where(F.col("is_active") & F.col("completion_date").isNull()).select("registration_id", "student_id", "course_id")
    return score_open_enrolments(model, active.join(features.drop("registration_id"), ["student_id", "course_id"]))
