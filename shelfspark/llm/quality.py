"""Quality classifier: Naive Bayes support vectors over byte n-grams.

A document is the set of its hashed byte 3-grams and 4-grams. Each n-gram
weighs the log ratio of its smoothed counts in good and bad documents. A linear
hinge-loss model over these weights, at unit length, is fitted by dual
coordinate descent, and a logistic curve turns its margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import as_bytes

HASH_BITS = 18
# Odd multipliers, one for each n-gram order.
ORDERS = {3: 0x9E3779B1, 4: 0x85EBCA6B}
# Whether neighbouring words are equal, as n-grams of this many yes or no: junk
# often repeats a word that was never seen in training.
REPEAT_ORDER = 4
N_FEATURES = (1 << HASH_BITS) + (1 << REPEAT_ORDER)

_last = np.zeros(N_FEATURES, np.int32)


def _distinct(ids: np.ndarray) -> np.ndarray:
    """Each id once, without a sort: the last place an id was written to wins."""
    places = np.arange(len(ids), dtype=np.int32)
    _last[ids] = places
    return ids[_last[ids] == places]


def ngram_ids(text: bytes) -> np.ndarray:
    """Distinct n-grams of the whole text as feature numbers; none for under 3 bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    found = []
    for order, multiplier in ORDERS.items():
        if len(data) >= order:
            code = data[: len(data) - order + 1].copy()
            for k in range(1, order):
                code |= data[k : len(data) - order + 1 + k] << np.uint32(8 * k)
            found.append((code * np.uint32(multiplier)) >> np.uint32(32 - HASH_BITS))
    words = text.split()
    if len(words) > REPEAT_ORDER:
        same = np.fromiter(map(bytes.__eq__, words, words[1:]), np.uint32, len(words) - 1)
        count = len(same) - REPEAT_ORDER + 1
        found.append(sum(same[k : k + count] << np.uint32(k) for k in range(REPEAT_ORDER)) + np.uint32(1 << HASH_BITS))
    return _distinct(np.concatenate(found).astype(np.int32)) if found else np.zeros(0, np.int32)


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, passes: int,
              seed: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by dual coordinate descent."""
    weights, bias = np.zeros(len(ratio)), 0.0
    alpha = np.zeros(len(rows))
    values = [ratio[ids] / max(np.linalg.norm(ratio[ids]), 1e-9) for ids in rows]
    norms = np.array([v @ v + 1.0 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1.0
            step = min(max(alpha[i] - gradient / norms[i], 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights, bias


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(good) = 1 / (1 + exp(-(slope * margin + offset))).

    Newton steps on smoothed targets, with a small ridge so that separable
    margins keep a finite slope.
    """
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, line = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * line
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(line[0]), float(line[1])


@dataclass
class QualityModel:
    ratio: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, ids: np.ndarray) -> float:
        values = self.ratio[ids]
        return float(self.weights[ids] @ values) / max(float(np.sqrt(values @ values)), 1e-9) + self.bias

    def score(self, text: bytes) -> float:
        """Probability from 0 to 1 that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngram_ids(text)) + self.offset, -30, 30))))


def _fit(rows: list[np.ndarray], good: np.ndarray, cost: float, passes: int, seed: int) -> QualityModel:
    counts = [1.0 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == kind]), minlength=N_FEATURES)
              for kind in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    return QualityModel(ratio, *fit_hinge(rows, np.where(good, 1.0, -1.0), ratio, cost, passes, seed))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, cost: float = 1.0, passes: int = 8, folds: int = 3,
                seed: int = 1) -> QualityModel:
    """Fit on docs (doc_id, text) labelled by labels (doc_id, good), null left out.

    At most `max_rows` labels are used, those with the smallest seeded hash of
    doc_id; their n-gram sets are all that reaches the driver. The logistic
    curve is set on margins from models that did not see the example. With fewer
    than `folds` examples of either kind, every text scores the same.
    """
    ids = F.arrow_udf(lambda texts: pa.array([ngram_ids(t.as_py()) for t in texts], pa.list_(pa.int32())), "array<int>")
    chosen = labels.select("doc_id", "good").where("good is not null").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = sample.select("good", ids(as_bytes(F.col("text"))).alias("ids")).toArrow()
    good = np.array(table["good"].to_pylist(), bool)
    rows = [x.values.to_numpy() for x in table["ids"]]
    if min(good.sum(), (~good).sum()) < folds:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    margins, fold = np.zeros(len(rows)), np.zeros(len(rows), int)
    for kind in (good, ~good):
        fold[kind] = np.arange(kind.sum()) % folds
    for k in range(folds):
        seen = np.flatnonzero(fold != k)
        part = _fit([rows[i] for i in seen], good[seen], cost, passes, seed)
        for i in np.flatnonzero(fold == k):
            margins[i] = part.margin(rows[i])
    model = _fit(rows, good, cost, passes, seed)
    model.slope, model.offset = fit_logistic(margins, good)
    return model


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """The model's score of the whole `text` of each row, null counting as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.arrow_udf(lambda texts: pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64()), "double")
    return score(as_bytes(docs["text"]))
