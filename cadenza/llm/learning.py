"""Bounded samples of labelled documents, and the calibration of scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Pieces that stand for a long text.
PIECES = 20


def _shortened(text: Column, key: Column, longest: int) -> Column:
    """The text, or if it has over ``longest`` characters, a piece from a random place in each
    of ``PIECES`` equal parts of it."""
    part, size = F.floor(F.length(text) / PIECES), max(1, longest // PIECES - 1)
    at = [part * k + F.pmod(F.xxhash64(key, F.lit(k)), part - size + 1) + 1 for k in range(PIECES)]
    pieces = F.concat_ws(" ", *(F.substr(text, a.cast("int"), F.lit(size)) for a in at))
    return F.when(F.length(text) <= longest, text).otherwise(pieces)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_label: int, longest: int = 20_000
) -> list[tuple[str, object]]:
    """``(text, label)`` of at most ``per_label`` documents for each label, in a fixed random order.

    ``labels`` has ``doc_id`` and the label; ``learn`` says which ids may be used. Labels and
    texts that are null are passed over and take no place in the sample. Of texts over ``longest``
    characters, pieces from all over the text are returned, so that only bounded data reaches
    the driver.
    """
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    # The first of each label are among the first of its parts, so no task sorts a whole label.
    order = F.xxhash64("doc_id"), F.col("doc_id")
    in_part = Window.partitionBy("label", F.pmod(order[0], F.lit(64))).orderBy(*order)
    in_label = Window.partitionBy("label").orderBy(*order)
    chosen = (
        labels.where(learn)
        .select("doc_id", F.col(label).alias("label"))
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .withColumn("place", F.row_number().over(in_part))
        .where(F.col("place") <= per_label)
        .withColumn("place", F.row_number().over(in_label))
        .where(F.col("place") <= per_label)
    )
    text = _shortened(F.col("text"), F.col("doc_id"), longest).alias("text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select(text, "label", "place").collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.place, str(r.label), r.text))]


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = probability(x @ w)
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + ridge, x.T @ (weight * (y - p)) - ridge @ w)
        w += step * min(1.0, 5 / (1e-9 + np.abs(step).max()))
    return w


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
