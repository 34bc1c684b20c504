"""Text quality by a linear model on naive Bayes features.

A text is the set of its byte trigrams, hashed to ``FEATURES`` places. Each is scaled by
the log ratio of its share among good and bad texts, the vector is brought to length 1,
and a linear hinge-loss model is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cadenza.llm.learning import labelled_texts, logistic, probability

FEATURES = 1 << 18


def trigrams(text: str | None) -> np.ndarray:
    """The places of the text's byte trigrams, each once."""
    x = np.frombuffer(b" %b  " % (text or "").encode(), np.uint8).astype(np.uint32)
    code = (x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(14)
    return np.unique(code) if len(code) < 4096 else np.flatnonzero(np.bincount(code, minlength=FEATURES))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, cost: np.ndarray, epochs: int = 20) -> np.ndarray:
    """Weights that minimise half their square plus ``cost`` times the hinge loss; ``rows`` hold
    the places and values of each example, ``y`` is 1 or -1."""
    weights, alpha = np.zeros(FEATURES), np.zeros(len(y))
    norm = [v @ v for _, v in rows]
    draws = np.random.default_rng(6)
    for _ in range(epochs):
        for i in draws.permutation(len(y)):
            place, value = rows[i]
            if norm[i]:
                new = min(max(alpha[i] - (y[i] * (weights[place] @ value) - 1) / norm[i], 0), cost[i])
                weights[place] += (new - alpha[i]) * y[i] * value
                alpha[i] = new
    return weights


@dataclass
class QualityModel:
    ratio: np.ndarray
    weights: np.ndarray
    scale: np.ndarray

    def margins(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros(len(texts))
        both = (self.ratio * self.weights).astype(np.float32)
        square = (self.ratio**2).astype(np.float32)
        for i, text in enumerate(texts):
            place = trigrams(text)
            out[i] = both[place].sum() / (np.sqrt(square[place].sum()) + 1e-9)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return probability(self.margins(texts) * self.scale[0] + self.scale[1])


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 2000) -> QualityModel:
    """Learns from at most ``per_label`` documents of either label in ``labels.quality`` for which
    ``learn`` holds; a quarter of them only calibrates the probability. With no document of a
    label every score is that label's, or 0.5 without any label."""
    known = labels.where(learn).where("quality in (0, 1)")
    counts = dict(known.groupBy("quality").count().collect())
    sample = labelled_texts(docs, known, "quality", learn, per_label)
    y = np.array([label for _, label in sample], int)
    if len(set(y)) < 2:
        sure = 0.0 if not len(y) else 30.0 if y[0] else -30.0
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), np.array([0.0, sure]))
    fit = np.array([i % 4 > 0 for i in range(len(y))]) if min(np.bincount(y)) > 20 else np.ones(len(y), bool)
    places = [trigrams(t) for t, _ in sample]
    share = []
    for label in (0, 1):
        own = [p for p, k, f in zip(places, y, fit) if f and k == label]
        n = np.bincount(np.concatenate(own), minlength=FEATURES) + 1.0
        share.append(n / n.sum())
    ratio = np.log(share[1] / share[0])
    rows = [(p, ratio[p] / (np.linalg.norm(ratio[p]) + 1e-9)) for p in places]
    own = np.flatnonzero(fit)
    weight = np.array([counts[k] / (y == k).sum() for k in (0, 1)])[y]
    weight /= weight.mean()
    weights = dual_coordinate_descent([rows[i] for i in own], np.where(y[own] == 1, 1, -1), weight[own])
    model = QualityModel(ratio, weights, np.zeros(2))
    rest = np.flatnonzero(~fit) if not fit.all() else own
    margin = np.array([weights[rows[i][0]] @ rows[i][1] for i in rest])
    model.scale = logistic(margin[:, None], y[rest], weight[rest], penalty=0.01)
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is good. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(model.scores(batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
