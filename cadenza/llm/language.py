"""The language of a text by a convolutional network over its bytes.

Filters of several widths slide over windows of ``WINDOW`` bytes; the largest response of
each filter in a window feeds a softmax over the languages. A filter has a weight for each
byte at each of its places, so a response is a sum of table look-ups. A text is cut into
windows from end to end, and their probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cadenza.llm.learning import labelled_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Windows for which responses are held at once.
BATCH = 256


def windows(text: str) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    data = text.encode()
    return np.frombuffer(data.ljust(-(-len(data) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


@dataclass
class LanguageModel:
    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window, and where it is."""
        best, place = [], []
        for f in self.filters:
            span = WINDOW - len(f) + 1
            response = f[0][x[:, :span]]
            for k in range(1, len(f)):
                response += f[k][x[:, k : k + span]]
            at = response.argmax(1)
            best.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
            place.append(at)
        return np.concatenate(best, 1), np.concatenate(place, 1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros((len(x), len(self.languages)), np.float32)
        for at in range(0, len(x), BATCH):
            z = np.tanh(self.pooled(x[at : at + BATCH])[0]) @ self.output + self.bias
            e = np.exp(z - z.max(1, keepdims=True))
            out[at : at + BATCH] = e / e.sum(1, keepdims=True)
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t)) and self.languages]
        out = [("und", 0.0)] * len(texts)
        if known:
            parts = [windows(texts[i]) for i in known]
            size = np.array([len(p) for p in parts])
            mean = np.add.reduceat(self.probabilities(np.concatenate(parts)), np.cumsum(size) - size, axis=0) / size[:, None]
            for i, p in zip(known, mean):
                out[i] = (self.languages[int(p.argmax())], float(min(1, p.max())))
        return out


def train(samples: list[tuple[str, str]], epochs: int = 12, rate: float = 0.01, per_text: int = 8) -> LanguageModel:
    """Fits the network to ``(text, language)`` pairs by Adam on batches of random windows, at
    most ``per_text`` from anywhere in each text."""
    languages = sorted({label for _, label in samples})
    draws = np.random.default_rng(7)
    model = LanguageModel(
        languages,
        [draws.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        draws.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [(draws.permutation(windows(text))[:per_text], languages.index(label)) for text, label in samples if text]
    if not parts:
        return LanguageModel([], model.filters, model.output, model.bias)
    x, y = np.concatenate([p for p, _ in parts]), np.repeat([k for _, k in parts], [len(p) for p, _ in parts])
    weights = [*model.filters, model.output, model.bias]
    state = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = draws.permutation(len(x))
        for at in range(0, len(x), 64):
            own = order[at : at + 64]
            best, place = model.pooled(x[own])
            hidden = np.tanh(best)
            z = hidden @ model.output + model.bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(own)), y[own]] -= 1
            p /= len(own)
            back = p @ model.output.T * (1 - hidden**2)
            slopes = []
            for i, f in enumerate(model.filters):
                own_back, own_place = (v[:, i * FILTERS : (i + 1) * FILTERS] for v in (back, place))
                slope = np.zeros_like(f)
                for k in range(len(f)):
                    np.add.at(slope[k], (np.take_along_axis(x[own], own_place + k, 1), np.arange(FILTERS)), own_back)
                slopes.append(slope)
            step += 1
            for w, (m, v), g in zip(weights, state, [*slopes, hidden.T @ p, p.sum(0)]):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit_language(docs: DataFrame, learn: Column, per_language: int = 400, per_text: int = 8) -> LanguageModel:
    """Learns from at most ``per_language`` documents of each ``lang`` for which ``learn`` holds,
    and from at most ``per_text`` random windows of each."""
    return train(labelled_texts(docs, docs, "lang", learn, per_language), per_text=per_text)


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each whole text. A text that is null or has no letter is
    ``und`` with a score of 0, as is every text if nothing was learnt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                name, score = zip(*model.predict(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(name), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    )
