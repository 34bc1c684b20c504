"""Laws of the profiling, sampling, shuffling and quality jobs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from cadenza.plans import analytics, catalog
from cadenza.sources.tables import read_table


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*cols).collect())


def test_shuffle_is_a_numbered_permutation(spark, odd):
    tracks = read_table(spark, odd, "tracks")
    a = catalog.shuffle_catalog(spark, odd, seed=5)
    b = catalog.shuffle_catalog(spark, odd, seed=5)
    c = catalog.shuffle_catalog(spark, odd, seed=6)
    assert rows_of(a, tracks.columns) == rows_of(tracks)
    positions = sorted(r[0] for r in a.select("position").collect())
    assert positions == list(range(1, tracks.count() + 1))
    key = ["position", "id", "loaded_at"]
    assert rows_of(a, key) == rows_of(b, key)
    assert rows_of(a, key) != rows_of(c, key)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    s1 = catalog.sample_catalog_by_decade(spark, sf001, fraction=0.2, seed=3)
    s2 = catalog.sample_catalog_by_decade(spark, sf001, fraction=0.2, seed=3)
    assert rows_of(s1, ["id"]) == rows_of(s2, ["id"])
    ids = [r[0] for r in s1.select("id").collect()]
    assert len(ids) == len(set(ids))
    sizes = {r["decade"]: r["qtd"] for r in analytics.decade_counts(spark, sf001).collect()}
    got = Counter(r[0] for r in s1.select("decade").collect())
    for dec, n in sizes.items():
        bound = 4 * math.sqrt(n * 0.2 * 0.8) + 1
        assert abs(got.get(dec, 0) - n * 0.2) <= bound


def test_describe_quartiles_are_close_in_rank(spark, odd):
    stats = {r["column"]: r for r in catalog.describe_features(spark, odd).collect()}
    pdf = read_table(spark, odd, "tracks").toPandas()
    for col, r in stats.items():
        vals = np.sort(pdf[col].astype(float).dropna().to_numpy())
        assert r["count"] == len(vals)
        if len(vals) == 0:
            continue
        assert r["min"] == vals[0] and r["max"] == vals[-1]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            lo = np.searchsorted(vals, r[name], "left")
            hi = np.searchsorted(vals, r[name], "right")
            assert lo <= q * len(vals) + 0.01 * len(vals) + 1 and hi >= q * len(vals) - 0.01 * len(vals) - 1


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = analytics.artist_track_counts(spark, sf001).count()
    est = analytics.approx_distinct_artists(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_latest_versions(spark, odd):
    latest = catalog.latest_track_versions(spark, odd).toPandas()
    tracks = read_table(spark, odd, "tracks").toPandas()
    assert latest.id.is_unique
    assert latest.copies.sum() == len(tracks)
    newest = tracks.groupby("id").loaded_at.max()
    assert (latest.set_index("id").loaded_at == newest.loc[latest.id].values).all()


def test_quarantine_and_clean_side_split_the_input(spark, odd):
    bad = catalog.quarantine_bad_tracks(spark, odd)
    good = catalog.clean_side(spark, odd)
    tracks = read_table(spark, odd, "tracks")
    cols = tracks.columns
    assert rows_of(bad, cols) + rows_of(good, cols) == rows_of(tracks)
    counts = {r["rule"]: r["failing_rows"] for r in catalog.validate_catalog(spark, odd).collect()}
    reasons = Counter(x for r in bad.select("reasons").collect() for x in r[0])
    for rule, n in reasons.items():
        assert counts[rule] == n
    assert all(list(r[0]) == sorted(set(r[0])) for r in bad.select("reasons").collect())


def test_preview_is_part_of_the_catalog(spark, odd):
    tracks = rows_of(read_table(spark, odd, "tracks"))
    prev = rows_of(catalog.preview_catalog(spark, odd))
    assert sum(prev.values()) == min(5, sum(tracks.values()))
    assert all(tracks[k] >= v for k, v in prev.items())
