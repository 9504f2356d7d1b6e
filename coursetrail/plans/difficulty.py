"""How hard learning elements really are, allowing for who attempted them.

An attempt of student s at element e is completed with a chance of
1 / (1 + exp(-(m + a_s - b_e))).  The numbers are those that minimise the log
loss of all attempts plus half the square of every number.

Given m and all b, every student's a_s is a problem of its own, which Spark's
tasks solve where the student's attempts are.  What is left is a function of m
and the elements' numbers, of which the catalogue has few.  Every pass over the
attempts sums its gradient by element, and a quasi-Newton step follows.  The
squares make the function at least as curved as half a square itself, so no
number is further from the minimum than the gradient is long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse

#: Length of the gradient at which the search ends, steps it remembers, and the most passes it may take.
CLOSE, REMEMBERED, MOST_PASSES = 0.004, 30, 400


def _solve_students(base: np.ndarray, tries: np.ndarray, done: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every student's number, given the rest of the exponent for each of their elements."""
    student = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(base)))
    level = np.zeros(len(starts))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(base + level[student])))
        slope = level - np.add.reduceat(done - tries * chance, starts)
        step = np.clip(slope / (1 + np.add.reduceat(tries * chance * (1 - chance), starts)), -1, 1)
        level -= step
        if np.abs(step).max(initial=0) < 1e-9:
            break
    return level


def _pass(students: DataFrame, elements: int) -> Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]:
    """The loss, its gradient and the curvature of each number, as a function of the elements' numbers and m."""

    def evaluate(numbers: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        shared = students.sparkSession.sparkContext.broadcast(numbers)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            b, m = shared.value[:-1], shared.value[-1]
            loss, slope, curve = 0.0, np.zeros(elements), np.zeros(elements)
            for batch in batches:
                rows = batch.column("tries")
                starts = rows.offsets.to_numpy()[:-1] - rows.offsets[0].as_py()
                if not len(starts):
                    continue
                at, tries, done = (x.to_numpy() for x in rows.flatten().flatten())
                level = _solve_students(m - b[at], tries, done, starts)
                logit = m - b[at] + np.repeat(level, np.diff(starts, append=len(at)))
                chance = 1 / (1 + np.exp(-logit))
                loss += (tries * np.logaddexp(0, logit) - done * logit).sum() + (level**2).sum() / 2
                slope += np.bincount(at, done - tries * chance, elements)
                curve += np.bincount(at, tries * chance * (1 - chance), elements)
            used = np.flatnonzero(curve)
            yield pa.RecordBatch.from_arrays([pa.array([elements, *used], pa.int64()), pa.array([loss, *slope[used]]), pa.array([0.0, *curve[used]])], names=["at", "slope", "curve"])

        sums = students.mapInArrow(add, "at bigint, slope double, curve double").groupBy("at").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).toArrow()
        shared.unpersist()
        totals = np.zeros((2, elements + 1))
        totals[:, sums["at"].to_numpy()] = sums["slope"].to_numpy(), sums["curve"].to_numpy()
        loss, (slope, curve) = totals[0, -1], totals[:, :-1]
        return loss + (numbers**2).sum() / 2, np.append(slope, -slope.sum()) + numbers, np.append(curve, curve.sum()) + 1

    return evaluate


def _minimise(evaluate: Callable, size: int) -> np.ndarray:
    """The minimum of a smooth convex function, by limited-memory quasi-Newton steps."""
    numbers, steps = np.zeros(size), []
    loss, slope, curve = evaluate(numbers)
    for _ in range(MOST_PASSES):
        if np.linalg.norm(slope) < CLOSE:
            return numbers
        way, parts = slope.copy(), []
        for moved, turned in reversed(steps):
            parts.append(moved @ way / (moved @ turned))
            way -= parts[-1] * turned
        way /= curve
        for (moved, turned), part in zip(steps, reversed(parts), strict=True):
            way += moved * (part - turned @ way / (moved @ turned))
        length = 1.0
        while True:
            new = numbers - length * way
            new_loss, new_slope, new_curve = evaluate(new)
            if new_loss <= loss - 1e-4 * length * (slope @ way) + 1e-9 * abs(loss):
                break
            length /= 3
        steps = [*steps, (new - numbers, new_slope - slope)][-REMEMBERED:]
        numbers, loss, slope, curve = new, new_loss, new_slope, new_curve
    raise RuntimeError(f"no minimum after {MOST_PASSES} passes")


def element_difficulty_estimate(wh: Warehouse) -> DataFrame:
    """element_id, difficulty_level (as declared), attempts, completion_rate and expected_rate.

    ``expected_rate`` is the chance that an average student completes an
    attempt.  Attempts without ``is_completed`` are left out, copies count
    once, and elements missing from the catalogue have no declared difficulty.
    """
    tries = wh.progress.where("is_completed is not null").select("progress_id", "student_id", "element_id", "is_completed").distinct()
    pairs = materialize(tries.groupBy("student_id", "element_id").agg(F.count("*").alias("tries"), F.sum(F.col("is_completed").cast("bigint")).alias("done")), "difficulty-pairs")
    totals = pairs.groupBy("element_id").agg(F.sum("tries").alias("attempts"), F.sum("done").alias("done")).orderBy("element_id").toArrow()  # the catalogue's size
    spark, ids = wh.spark, totals["element_id"].to_numpy()
    known = wh.elements.groupBy("element_id").agg(F.first("difficulty_level").alias("difficulty_level"))
    schema = "element_id bigint, attempts bigint, completion_rate double, expected_rate double"
    if not len(ids):
        return spark.createDataFrame([], schema).join(known, "element_id", "left").select("element_id", "difficulty_level", "attempts", "completion_rate", "expected_rate")
    places = spark.createDataFrame(pa.table({"element_id": ids, "at": np.arange(len(ids))}))
    held = F.struct("at", F.col("tries").cast("double").alias("tries"), F.col("done").cast("double").alias("done"))
    students = materialize(pairs.join(F.broadcast(places), "element_id").groupBy("student_id").agg(F.collect_list(held).alias("tries")).select("tries"), "difficulty-students")
    numbers = _minimise(_pass(students, len(ids)), len(ids) + 1)
    attempts, done = totals["attempts"].to_numpy(), totals["done"].to_numpy()
    found = pa.table({"element_id": ids, "attempts": attempts, "completion_rate": done / attempts, "expected_rate": 1 / (1 + np.exp(numbers[:-1] - numbers[-1]))})
    return spark.createDataFrame(found).join(known, "element_id", "left").select("element_id", "difficulty_level", "attempts", "completion_rate", "expected_rate")
