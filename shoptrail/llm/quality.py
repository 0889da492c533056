"""Score texts by a linear classifier on which byte triples they hold.

The model is a support vector machine on naive Bayes features: whether a text
holds a triple, times the log ratio of how common the triple is in good and in
bad texts. It is fitted by dual coordinate descent on a bounded sample of the
labelled texts, and its margins are turned into probabilities on texts that were
kept from the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Triples are hashed to this many features.
FEATURES = 1 << 16

#: Most labelled texts that a fit reads. The driver gets at most 8 KiB for each.
SAMPLE = 8192

#: Most features that the texts of a fit hold together. The fit takes about ten bytes for each.
SAMPLE_FEATURES = 1 << 25


class Model(NamedTuple):
    """A text's margin is the sum of its features' ``weights`` over the root of that of their ``squares``, plus ``bias``.

    ``slope`` and ``offset`` turn margins into log odds of a good text.
    """

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        length = np.sqrt(self.squares[row].sum())
        return float(self.weights[row].sum() / length + self.bias) if length else self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def features(text: str | None) -> np.ndarray:
    """The sorted numbers of the hashed byte triples that a text holds, its start and end marked; none for NULL or empty texts."""
    if not text:
        return np.zeros(0, np.uint16)
    raw = np.frombuffer(b"\x02" + text.encode("utf-8", "surrogatepass") + b"\x03", np.uint8).astype(np.uint32)
    triples = (raw[:-2] * np.uint32(65_599) + raw[1:-1]) * np.uint32(65_599) + raw[2:]
    held = np.zeros(FEATURES, bool)
    held[(triples * np.uint32(2_654_435_761)) >> np.uint32(16)] = True
    return np.flatnonzero(held).astype(np.uint16)


def _packed(row: np.ndarray) -> bytes:
    """Feature numbers as a list or, where that is shorter, as one bit for each feature."""
    if len(row) < FEATURES // 16:
        return row.astype("<u2").tobytes()
    held = np.zeros(FEATURES, bool)
    held[row] = True
    return np.packbits(held).tobytes()


def _unpacked(held: bytes) -> np.ndarray:
    if len(held) < FEATURES // 8:
        return np.frombuffer(held, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(held, np.uint8))).astype(np.uint16)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature, the log ratio of its share of the good texts' features to that of the bad ones'."""

    def share(chosen: list[np.ndarray]) -> np.ndarray:
        counts = np.bincount(np.concatenate([np.zeros(0, np.uint16), *chosen]), minlength=FEATURES) + 1.0
        return counts / counts.sum()

    return np.log(share([r for r, g in zip(rows, good) if g]) / share([r for r, g in zip(rows, good) if not g]))


def _descend(scaled: list[np.ndarray], rows: list[np.ndarray], good: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss, by dual coordinate descent; each class counts half."""
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(good) / (2.0 * np.where(good, good.sum(), (~good).sum()))
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            row, x, y = rows[i], scaled[i], sign[i]
            # Texts have length one and the bias adds one.
            new = min(max(alpha[i] - (y * (weights[row] @ x + bias) - 1.0) / 2.0, 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[row] += step * x
                bias += step
                alpha[i] = new
    return weights, bias


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the outcomes best, by Newton's method with a slight prior."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    # Targets short of 0 and 1 keep the slope finite where margins part the classes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        found = found + np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * (found - [1.0, 0.0]))
    return float(found[0]), float(found[1])


def fit_rows(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 10) -> Model:
    """Fit on three quarters of the texts and calibrate on the rest; without both classes, all scores are the share of good ones."""
    fit = np.arange(len(rows)) % 4 != 3
    if len({*good[fit]}) < 2 or len({*good[~fit]}) < 2:
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(np.log((good.sum() + 0.5) / ((~good).sum() + 0.5))))
    chosen = [r for r, f in zip(rows, fit) if f]
    ratios = log_count_ratios(chosen, good[fit])
    scaled = [ratios[r] / max(np.sqrt(ratios[r] @ ratios[r]), 1e-12) for r in chosen]
    weights, bias = _descend(scaled, chosen, good[fit], cost, rounds)
    model = Model(weights * ratios, ratios * ratios, bias, 1.0, 0.0)
    margins = np.array([model.margin(r) for r, f in zip(rows, fit) if not f])
    slope, offset = _calibrated(margins, good[~fit])
    return model._replace(slope=slope, offset=offset)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_features: int = SAMPLE_FEATURES) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, good: boolean) marks.

    At most ``sample`` rows are used, chosen by a hash of the id, and of these, in
    random order, as many as hold ``sample_features`` features. NULL ids and labels
    are left out. The driver gets the sampled texts' features.
    """
    chosen = labels.where("doc_id is not null and good is not null").select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_packed(features(t.as_py())) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["doc_id", "good", "held"])

    held = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text")
    rows = held.mapInArrow(run, "doc_id long, good boolean, held binary")
    # An id may stand in many rows.
    found = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "held", "good").limit(sample).toPandas().sort_values(["doc_id", "held"])
    found = found.sample(frac=1.0, random_state=1)  # ids may follow an order that the calibration must not
    texts, total = [], 0
    for packed in found["held"]:
        text = _unpacked(packed)
        total += len(text)
        if total > sample_features:
            break
        texts.append(text)
    return fit_rows(texts, found["good"].to_numpy(bool)[:len(texts)])


def quality_score(text: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is good; NULL counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return score(text)
