"""Toxic text by compression distance.

Two zstandard dictionaries are trained: one on what is typical of toxic text, one on
what is typical of ordinary text. A text is cut into short windows, and each window is
compressed with either dictionary. Where the toxic one gives the shorter result, the
window holds something that toxic texts repeat. A calibrated rule turns the differences
into a probability.

What both kinds of text share would only add noise, so the dictionaries are trained on
fragments that one kind has in many more places than the other. A fragment counts once
for each different surrounding, so a passage that was copied often isn't typical.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cadenza.llm.learning import labelled_texts, logistic, probability

GRAM = 4
AROUND = 4
WINDOW, OVERLAP = 48, 12
# Sizes to try for a part of a dictionary, and the parts of the toxic one.
PART_BYTES = (500, 700, 1000, 1400)
TOXIC_PARTS = 3
# Both dictionaries hold this mark and each window begins with it, so that every result has
# a match and one more match shows in the length.
MARK = b"\x01\x02\x03\x04\x05\x06\x07\x08\x0b\x0c"
# Fast matching leaves literals as they are: a match then saves whole bytes.
MATCHING = zstd.ZstdCompressionParameters(
    strategy=zstd.STRATEGY_FAST, min_match=5, target_length=1, window_log=13, hash_log=13, chain_log=6,
    search_log=1, write_content_size=False, write_checksum=False, write_dict_id=False,
)


def _grams(data: bytes, size: int) -> np.ndarray:
    x = np.frombuffer(data, np.uint8).astype(np.uint64)
    out = np.zeros(max(0, len(x) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x100000001B3) + x[k : k + len(out)] + np.uint64(1)
    return out


def _surroundings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every gram of the texts, and in how many different surroundings it stands."""
    gap = b"\0" * AROUND
    data = gap + gap.join(texts) + gap
    wide = _grams(data, GRAM + 2 * AROUND)
    gram = _grams(data, GRAM)[AROUND : AROUND + len(wide)]
    _, first = np.unique(wide, return_index=True)
    return np.unique(gram[first], return_counts=True)


def _fragments(texts: list[bytes], grams: np.ndarray) -> list[bytes]:
    """The longest stretches of the texts that consist of the given grams."""
    out = []
    for text in texts:
        edge = np.flatnonzero(np.diff(np.isin(_grams(text, GRAM), grams), prepend=False, append=False))
        out += [text[a : b + GRAM - 1] for a, b in zip(edge[::2], edge[1::2])]
    return out


def _typical(own: list[bytes], other: list[bytes]) -> np.ndarray:
    """Grams that ``own`` has at least ten times as often as ``other``."""
    (gram, n), (known, m) = _surroundings(own), _surroundings(other)
    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
    elsewhere = np.where(known[at] == gram, m[at], 0) if len(known) else np.zeros(len(gram))
    share = sum(map(len, own)) / max(1, sum(map(len, other)))
    return gram[(n >= max(3, len(own) / 80)) & (n > 10 * share * (elsewhere + 1))]


def _dictionary(texts: list[bytes], typical: np.ndarray, size: int, rounds: int) -> bytes:
    """A dictionary of the typical grams of the texts. Each round trains a part of ``size``
    bytes on what the parts before it don't hold."""
    content = b""
    for _ in range(rounds):
        fragments = _fragments(texts, typical)
        try:
            content = zstd.train_dictionary(size, fragments, k=16, d=6).as_bytes() + content
        except zstd.ZstdError:  # too little text is left to train on: it fits as it is
            return b"".join(dict.fromkeys(fragments))[:size] + content
        typical = np.setdiff1d(typical, _grams(content, GRAM))
    return content


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        sizes = []
        for content in (self.ordinary, self.toxic):
            own = zstd.ZstdCompressionDict(content + MARK, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=MATCHING)
            sizes.append(zstd.ZstdCompressor(dict_data=own, compression_params=MATCHING).compress)
        plain, toxic = sizes
        out = np.zeros((len(texts), 6))
        for i, text in enumerate(texts):
            data = (text or "").encode()
            saved = np.array(
                [
                    len(plain(w)) - len(toxic(w))
                    for w in (MARK + data[at : at + WINDOW + OVERLAP] for at in range(0, max(1, len(data)), WINDOW))
                ]
            )
            hits = [(saved >= t).sum() for t in (3, 5, 7)]
            out[i] = [min(saved.max(), 12) / 4, *np.log1p(hits), 10 * hits[1] / len(saved), np.log1p(len(saved))]
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return probability(self.features(texts) @ self.weights[:-1] + self.weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 2000) -> ToxicityModel:
    """Learns from at most ``per_label`` documents of either label in ``labels.toxic`` for which
    ``learn`` holds. The dictionaries see two thirds of them; the rest calibrate the
    thresholds and choose between dictionary sizes. Labels
    count as equally likely as they are among all labelled documents. With no document of a
    label every score is 0."""
    counts = {r.toxic: r.n for r in labels.where(learn).where("toxic in (0, 1)").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    sample = labelled_texts(docs, labels.where("toxic in (0, 1)"), "toxic", learn, per_label)
    texts = {k: [t for t, label in sample if label == k] for k in (0, 1)}
    if not texts[0] or not texts[1]:
        return ToxicityModel(b"", b"", np.array([0.0] * 6 + [-30.0]))
    seen = {k: [t.encode() for i, t in enumerate(v) if i % 3] for k, v in texts.items()}
    rest = {k: v[::3] for k, v in texts.items()}
    y = np.repeat([0, 1], [len(rest[0]), len(rest[1])])
    weight = np.repeat([counts[k] / len(rest[k]) for k in (0, 1)], [len(rest[0]), len(rest[1])])
    weight /= weight.mean()
    typical = _typical(seen[0], seen[1]), _typical(seen[1], seen[0])
    best = None
    for size in PART_BYTES:
        ordinary = _dictionary(seen[0], typical[0], size, 1)
        model = ToxicityModel(_dictionary(seen[1], typical[1], size, TOXIC_PARTS), ordinary, np.zeros(7))
        features = model.features(rest[0] + rest[1])
        model.weights = logistic(features, y, weight)
        p = probability(features @ model.weights[:-1] + model.weights[-1])
        loss = -(weight * np.log(np.where(y == 1, p, 1 - p))).sum()
        if best is None or loss < best[0]:
            best = loss, model
    return best[1]


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole ``text`` is toxic, in a new last column.
    Null texts count as empty. No other column is read or changed; ``score`` must be a new name."""

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return docs.withColumn(score, scores(F.col("text").cast("string")))
