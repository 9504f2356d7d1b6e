"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Severity has ordered grades: 0 for harmless texts and 1 to 3 for mild, moderate
and severe ones.  One weight per feature serves all grades; only the thresholds
between them differ, so that P(grade > k) = sigmoid(weights . features - t_k)
with rising t_k.  The expected severity is the sum of these probabilities.

Features are the distinct words of a text and their first four and five
letters, which follow an insult through its inflected forms.  Labels only say
whether a text is toxic; the grade of a toxic training text follows from how
many distinct words carry a feature that toxic texts alone tend to have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.session import materialize

#: Labelled documents to fit a model on: enough to learn from, and few enough for one machine.
TRAIN_DOCS = 10_000
#: Standard deviations by which a feature must be more frequent in toxic texts than by chance.
MIN_EXCESS = 3
#: Distinct marked words from which a toxic text is moderate, and severe.
GRADE_WORDS = (4, 9)
STEPS, RATE, DECAY = 500, 0.05, 1e-3
REMEMBERED = 400_000
_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> tuple[str, ...]:
    """Sparse features of a lower-case word: itself and its beginnings."""
    return (word, word[:4] + "-", word[:5] + "-") if len(word) > 5 else (word, word[:4] + "-")


def text_words(text: str | None) -> set[str]:
    """Distinct lower-case words; none for null."""
    return set(_WORD.findall((text or "").lower()))


@dataclass
class OrdinalModel:
    """Shared weights by feature, and the rising thresholds between the grades."""

    weights: dict[str, float]
    thresholds: list[float]
    known: dict[str, float] = field(default_factory=dict)

    def level(self, text: str | None) -> float:
        """The latent severity of a text."""
        total, known = 0.0, self.known
        for word in text_words(text):
            weight = known.get(word)
            if weight is None:
                weight = sum(self.weights.get(f, 0.0) for f in features(word))
                if len(known) < REMEMBERED:
                    known[word] = weight
            total += weight
        return total

    def exceeds(self, text: str | None) -> np.ndarray:
        """P(grade > k) for k = 0, 1, 2."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - self.level(text), -30, 30)))


def fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for sparse features (row, column, value) by Adam on the log loss of all thresholds."""
    levels = len(GRADE_WORDS) + 1
    above = grades[:, None] > np.arange(levels)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    costs = np.where(grades > 0, 0.5 / share[0], 0.5 / (1 - share[0]))[:, None]
    state = np.concatenate([np.zeros(n_features), [1.0], np.full(levels - 1, 0.5)])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        gaps = np.exp(np.clip(state[n_features + 1:], -5, 5))
        thresholds = state[n_features] + np.cumsum([0, *gaps])
        level = np.bincount(rows, values * state[columns], len(grades))
        error = (1 / (1 + np.exp(np.clip(thresholds - level[:, None], -30, 30))) - above) * costs / len(grades)
        to_threshold = -error.sum(axis=0)
        gradient = np.concatenate([
            np.bincount(columns, values * error.sum(axis=1)[rows], n_features) + DECAY * state[:n_features],
            [to_threshold.sum()], gaps * np.cumsum(to_threshold[::-1])[::-1][1:]])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        state = state - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        state[:n_features] = np.maximum(state[:n_features], 0)  # a word can only add to the severity
    gaps = np.exp(np.clip(state[n_features + 1:], -5, 5))
    return state[:n_features], state[n_features] + np.cumsum([0, *gaps])


def train(docs: DataFrame, *, text: str = "text", label: str = "toxic") -> OrdinalModel:
    """Fit a model on all labelled texts of ``docs``, which should be a sample of about ``TRAIN_DOCS``.

    Rows with a null label or text are left out, and equal texts count once,
    with the largest of their labels.  Without toxic texts nothing is toxic.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in text_words(t.as_py()) for f in features(w)}) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string())), batch.column(2)], names=["row", "features", "toxic"])

    sample = materialize(
        docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
        .select(F.xxhash64(text).alias("row"), F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
        .groupBy("row", "text").agg(F.max("toxic").alias("toxic")), "toxic-sample")
    bags = materialize(sample.mapInArrow(describe, "row bigint, features array<string>, toxic int"), "toxic-features")
    totals = bags.agg(F.sum("toxic"), F.count("*")).first()
    toxic, n = totals[0] or 0, totals[1]
    if not toxic:
        return OrdinalModel({}, [10.0, 11.0, 12.0])
    expected = F.col("n") * (toxic / n)
    excess = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    chosen = (
        bags.select(F.explode("features").alias("feature"), "toxic").groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .withColumn("excess", excess).where(F.col("excess") > MIN_EXCESS).collect()
    )
    index = {feature: i for i, feature in enumerate(sorted(r["feature"] for r in chosen))}
    # Features of toxic texts alone, up to one exception in twenty, tell the grades apart.
    marks = {r["feature"] for r in chosen if r["toxic"] >= 0.95 * r["n"]}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [text_words(t.as_py()) for t in batch.column(1)]
            counts = [[index[f] for w in ws for f in features(w) if f in index] for ws in words]
            marked = [sum(any(f in marks for f in features(w)) for w in ws) for ws in words]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.list_(pa.int32())), pa.array(marked, pa.int32()), batch.column(2)], names=["hits", "marked", "toxic"])

    data = sample.orderBy("row", "text").mapInArrow(hits, "hits array<int>, marked int, toxic int").collect()
    grades = np.array([r["toxic"] and 1 + sum(r["marked"] >= g for g in GRADE_WORDS) for r in data])
    cells = np.array([(i, f) for i, r in enumerate(data) for f in r["hits"]], np.int64).reshape(-1, 2)
    weights, thresholds = fit(cells[:, 0], cells[:, 1], np.ones(len(cells)), grades, len(index))
    return OrdinalModel({f: float(weights[i]) for f, i in index.items()}, [float(t) for t in thresholds])


def grade(text: Column, model: OrdinalModel) -> Column:
    """Severity of a whole text: a struct of severity (expected grade, 0 to 3), probability (of any toxicity) and toxic.

    Null and empty texts get the grade of a text without known words.
    """

    @F.arrow_udf("severity double, probability double, toxic boolean")
    def grade_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            above = np.array([model.exceeds(t.as_py()) for t in texts]).reshape(len(texts), -1)
            yield pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)], ["severity", "probability", "toxic"])

    return grade_texts(text)
