"""Tracks that share listeners, against a plain count."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from cadenza.operators import listening


def plain(plays: set, k: int) -> list[tuple]:
    listeners, shared = defaultdict(set), defaultdict(int)
    for user, track in plays:
        listeners[track].add(user)
    partners = defaultdict(list)
    for a, b in combinations(sorted(listeners), 2):
        if (shared := len(listeners[a] & listeners[b])) >= 2:
            similarity = shared / len(listeners[a] | listeners[b])
            partners[a].append((-similarity, b, shared))
            partners[b].append((-similarity, a, shared))
    return sorted((t, i, b, n, -s) for t, found in partners.items() for i, (s, b, n) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("k", [2, 10])
def test_equals_a_plain_count(spark, k):
    draw = random.Random(8)
    tracks = [f"t{i:03}" for i in range(150)]
    # Ten users play very much, so some of them are counted by bits and some by pairs.
    plays = {(u, t) for u in range(10) for t in draw.sample(tracks, 60)}
    plays |= {(u, t) for u in range(10, 90) for t in draw.sample(tracks, draw.randint(1, 6))}
    df = spark.createDataFrame([*plays, (None, "t001"), (1, None)], "user_id long, track_id string")
    assert sorted(tuple(r) for r in listening.played_together(df, k).collect()) == plain(plays, k)


def test_a_heavy_user_makes_no_pairs(spark):
    plays = {(1, f"t{i:05}") for i in range(30_000)} | {(u, f"t{i:05}") for u in range(2, 12) for i in (1, 2, u * 100)}
    df = spark.createDataFrame(list(plays), "user_id long, track_id string")
    found = {(r.track_id, r.other_id): r.shared for r in listening.played_together(df).collect()}
    assert found["t00001", "t00002"] == 11 and found["t00001", "t00500"] == 2
    # The two common tracks have eleven partners each, of which ten count; the ten others have two.
    assert len(found) == 10 + 10 + 10 * 2


def test_no_plays(spark):
    assert listening.played_together(spark.createDataFrame([], "user_id long, track_id string")).collect() == []
