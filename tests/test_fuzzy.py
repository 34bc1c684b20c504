"""The approximate text join against edit distances worked out one by one."""

from __future__ import annotations

import random
from cadenza.plans import recommender


def distance(a: str, b: str) -> int:
    """The edit distance; 3 for any beyond 2."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > 2:
            return 3
    return row[-1]


def edited(draw: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = draw.randint(0, len(text))
        text = text[:at] + draw.choice(["", "a", "é", "漢"]) + text[at + draw.randint(0, 1) :]
    return text


def test_suggestions_are_the_nearest_labels(spark, sf0001, odd):
    for base in (sf0001, odd):
        labels = {}
        for r in recommender.index_labels(spark, base).collect():
            labels[r.artists_song] = min(r.id, labels.get(r.artists_song, r.id))
        typed = {r[0] for r in spark.read.parquet(f"{base}/seed_requests.parquet").select("seed_label").collect()}
        want = []
        for label in typed - set(labels) - {None}:
            asked = label.strip(" ").lower()
            near = [(t, s) for s in labels if abs(len(t := s.strip(" ").lower()) - len(asked)) <= 2]
            ranked = sorted((d, s) for t, s in near if (d := distance(asked, t)) <= 2)[:3]
            want += [(label, i, s, labels[s], d) for i, (d, s) in enumerate(ranked, 1)]
        assert want and sorted(want) == sorted(tuple(r) for r in recommender.suggest_seed_labels(spark, base).collect())
