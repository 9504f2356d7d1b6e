"""Quality classifier by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
described by how its characters follow one another (classes of letters, case,
digits, blanks and marks), how varied its words are and how long they are.  A
small network encodes the passages, learns gated attention weights from the
document labels, and scores the weighted mean of the encodings, so that a few
bad passages can decide and the weights show which.

Scoring runs per Arrow batch in Spark's tasks.  Training takes all passages of a
bounded sample of labelled documents to the driver, not their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in a passage.
PASSAGE = 400
#: Labelled documents to fit a model on: enough to learn from, and few enough for one machine.
TRAIN_DOCS = 5000
EPOCHS, BATCH, RATE, DECAY = 40, 64, 0.004, 1e-4
UNITS = 24

_CLASSES = 12
_CLASS = np.full(256, 11, np.uint8)  # other characters, and letters beyond Latin-1
_CLASS[[9, 10, 11, 12, 13]] = 0
_CLASS[32] = 1
_CLASS[ord("a"):ord("z") + 1] = 2
_CLASS[ord("A"):ord("Z") + 1] = 3
_CLASS[0xC0:0xDF] = 3
_CLASS[0xDF:0x100] = 2
_CLASS[ord("0"):ord("9") + 1] = 4
_CLASS[[ord(c) for c in ".,;:"]] = 5
_CLASS[[ord(c) for c in "!?"]] = 6
_CLASS[[ord(c) for c in "'\"()-"]] = 7
_CLASS[[ord(c) for c in "|/\\_=+~^"]] = 8
_CLASS[[ord(c) for c in "#$%&*@"]] = 9
_CLASS[[ord(c) for c in "<>[]{}`"]] = 10
FEATURES = _CLASSES * _CLASSES + 4


def passages(text: str | None) -> np.ndarray:
    """One row of features for every passage; one row of zeros for null and empty texts."""
    text = text or ""
    count = max(1, -(-len(text) // PASSAGE))
    out = np.zeros((count, FEATURES), np.float32)
    if not text:
        return out
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _CLASS[np.minimum(codes, 255)].astype(np.int64)
    kinds[codes > 255] = 11
    steps = kinds[:-1] * _CLASSES + kinds[1:] + np.arange(len(kinds) - 1) // PASSAGE * _CLASSES**2
    shares = np.bincount(steps, minlength=count * _CLASSES**2)[:count * _CLASSES**2].reshape(count, -1)
    out[:, :-4] = np.sqrt(shares / np.maximum(shares.sum(axis=1, keepdims=True), 1))
    for i in range(count):
        words = text[i * PASSAGE:(i + 1) * PASSAGE].split()
        if words:
            out[i, -4:-1] = len(set(words)) / len(words), min(len(words) / 60, 3), 1
    out[:, -1] = np.log1p(len(text)) / 10
    return out


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the attention gates and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Score bags of passages; ``starts`` has the first row of every bag."""
        w = self.weights
        x = (rows - self.mean) / self.scale
        hidden = np.tanh(x @ w["encode"] + w["encode0"])
        shown, gate = np.tanh(hidden @ w["show"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        level = (shown * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))
        level = np.exp(level - np.maximum.reduceat(level, starts)[bag])
        attention = level / np.add.reduceat(level, starts)[bag]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score0"], -30, 30)))
        return {"x": x, "hidden": hidden, "shown": shown, "gate": gate, "attention": attention, "bag": bag, "pooled": pooled, "score": score}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss."""
        w, f = self.weights, self.forward(rows, starts)
        error = (f["score"] - labels) * costs / len(labels)
        to_pooled = np.outer(error, w["score"])[f["bag"]]
        to_attention = (f["hidden"] * to_pooled).sum(axis=1)
        centred = np.add.reduceat(f["attention"] * to_attention, starts)[f["bag"]]
        to_level = f["attention"] * (to_attention - centred)
        to_gated = np.outer(to_level, w["attend"])
        to_shown = to_gated * f["gate"] * (1 - f["shown"]**2)
        to_gate = to_gated * f["shown"] * f["gate"] * (1 - f["gate"])
        to_hidden = f["attention"][:, None] * to_pooled + to_shown @ w["show"].T + to_gate @ w["gate"].T
        to_input = to_hidden * (1 - f["hidden"]**2)
        return {"encode": f["x"].T @ to_input, "encode0": to_input.sum(axis=0), "show": f["hidden"].T @ to_shown, "gate": f["hidden"].T @ to_gate,
                "attend": (f["shown"] * f["gate"]).T @ to_level, "score": f["pooled"].T @ error, "score0": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> AttentionModel:
    """Fit a model to bags of passages with labels 0 and 1 by Adam; both labels get the same total weight."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate(bags)
    sizes = {"encode": (FEATURES, UNITS), "encode0": UNITS, "show": (UNITS, UNITS), "gate": (UNITS, UNITS), "attend": UNITS, "score": UNITS, "score0": ()}
    weights = {k: rng.normal(0, 0.1, n) if n != () else np.zeros(()) for k, n in sizes.items()}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.02, weights)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    costs = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            mine = order[at:at + BATCH]
            starts = np.cumsum([0, *[len(bags[i]) for i in mine]])[:-1]
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in mine]), starts, labels[mine], costs[mine]).items():
                g = g + DECAY * weights[k]
                first, second = moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.999 * moments[k][1] + 0.001 * g * g]
                rate = RATE * (1 - epoch / EPOCHS)
                weights[k] = weights[k] - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality") -> AttentionModel:
    """Fit a model on all labelled rows of ``docs``, which should be a sample of about ``TRAIN_DOCS``.

    Rows with a null label are left out.  Without any labelled row the model
    scores every text 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [passages(x.as_py()).tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column(1), batch.column(2)], names=["passages", "label", "place"])

    sample = docs.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"), F.xxhash64(key, text).alias("place"))
    rows = sorted(sample.mapInArrow(describe, "passages binary, label double, place bigint").collect(), key=lambda r: (r["place"], r["label"]))
    if not rows:
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), {"encode": np.zeros((FEATURES, 1)), "encode0": np.zeros(1), "show": np.zeros((1, 1)), "gate": np.zeros((1, 1)), "attend": np.zeros(1), "score": np.zeros(1), "score0": np.zeros(())})
    return fit([np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows], np.array([r["label"] for r in rows]))


def score(text: Column, model: AttentionModel) -> Column:
    """Quality of a whole text from 0 to 1; null and empty texts have the same score."""

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([float(model.forward(passages(t.as_py()), np.array([0]))["score"][0]) for t in texts], pa.float64())

    return score_texts(text)
