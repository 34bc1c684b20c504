"""Corpus jobs on the licence and embedding tables, against plain versions."""

from __future__ import annotations

import re

import numpy as np

from cadenza.llm import queries

BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_licensed_documents(spark, odd):
    found = queries.licensed_documents(spark, odd).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(found) == len(texts) and any(r.n_base for r in found)
    for r in found:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((i, v) for k, v in BASE.items() for i in range(len(words)) if words[i : i + k.count(" ") + 1] == k.split(" "))
        labels = {v for _, v in places}
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_whitened_embeddings(spark, odd):
    found = queries.whitened_embeddings(spark, odd).collect()
    rows = [r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    x = np.floor(64 * np.array([r.embedding for r in rows], float)) + 1_000_000
    value = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(found) == 32 * len(rows) and {r.n for r in found} == {len(rows)}
    shares = {r.component: r.explained for r in found}
    np.testing.assert_allclose([shares[c] for c in range(1, 33)], value[:32] / value.sum(), rtol=1e-9)
    assert max(r.identity_error for r in found) < 1e-9
