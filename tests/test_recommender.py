"""Laws of the fitted index and the recommendations served from it, checked
against NumPy over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cadenza.operators.clustering import silhouette
from cadenza.operators.features import RECOMMENDER_FEATURES
from cadenza.operators.recommend import DEFAULT_LABEL
from cadenza.operators.recommend import recommend_for_requests as answers_of
from cadenza.plans import index as idx
from cadenza.plans import recommender as rec
from cadenza.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    index = idx.load_index(spark, sf0001)
    pdf = index.table.select("id", "artists_song", "features", "pca_features", "cluster_pca").toPandas()
    return index, pdf


def numpy_silhouette(X, labels):
    n = len(X)
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        s[i] = 0.0 if a == b == 0 else (b - a) / max(a, b)
    return s.mean()


def test_scaling_and_components_match_numpy(spark, sf0001, fitted):
    _, pdf = fitted
    raw = np.array(pdf.features.tolist())
    scaled_df = rec.scale_features(spark, sf0001).toPandas().set_index("id").loc[pdf.id]
    Z = np.array(scaled_df.features_scaled.tolist())
    sd = raw.std(axis=0, ddof=1)
    expect = np.where(sd > 0, raw / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(Z, expect, rtol=1e-9, atol=1e-9)
    vals, vecs = np.linalg.eigh(np.cov(Z, rowvar=False))
    order = np.argsort(vals)[::-1]
    proj = Z @ vecs[:, order[:6]]
    got = np.array(pdf.pca_features.tolist())
    for j in range(6):
        sign = np.sign(np.dot(proj[:, j], got[:, j]))
        assert np.allclose(got[:, j], sign * proj[:, j], rtol=1e-6, atol=1e-6)
    var = rec.explained_variance(spark, sf0001).orderBy("component").toPandas()
    assert np.allclose(var.ratio, vals[order] / vals.sum(), atol=1e-9)
    assert abs(var.cumulative.iloc[-1] - 1.0) < 1e-9
    assert (np.diff(var.ratio) <= 1e-12).all()


def test_every_row_is_in_its_nearest_cluster(spark, sf0001, fitted):
    index, pdf = fitted
    X = np.array(pdf.pca_features.tolist())
    C = np.array(index.centres)
    d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
    assert (np.argmin(d, axis=1) == pdf.cluster_pca.values).all()
    cost = rec.kmeans_cost_of_index(spark, sf0001).first()
    assert cost["cost"] == pytest.approx(d.min(axis=1).sum(), rel=1e-9)
    sizes = rec.cluster_sizes(spark, sf0001).toPandas()
    assert len(sizes) == 50 and sizes.tracks.sum() == len(pdf)


def test_index_silhouette_matches_formula(spark, sf0001, fitted):
    _, pdf = fitted
    X = np.array(pdf.pca_features.tolist())
    got = rec.silhouette_of_index(spark, sf0001).first()["silhouette"]
    assert got == pytest.approx(numpy_silhouette(X, pdf.cluster_pca.values), abs=1e-6)


def test_four_points_silhouette(spark):
    # The two well separated pairs of points used to introduce the score.
    pts = spark.createDataFrame(
        [([0.0, 0.0], 0), ([1.0, 1.0], 0), ([9.0, 8.0], 1), ([8.0, 9.0], 1)], "v array<double>, c int"
    )
    assert silhouette(spark, pts, "v", "c").first()[0] == pytest.approx(0.984375)
    singles = spark.createDataFrame(
        [([0.0, 0.0], 0), ([1.0, 1.0], 1), ([9.0, 8.0], 2), ([8.0, 9.0], 3)], "v array<double>, c int"
    )
    assert silhouette(spark, singles, "v", "c").first()[0] == pytest.approx(0.0)
    one = pts.withColumn("c", F.lit(0))
    assert silhouette(spark, one, "v", "c").first()[0] is None


def brute_recommend(pdf, seed_id, k, include_seed=True):
    row = pdf.set_index("id").loc[seed_id]
    same = pdf[pdf.cluster_pca == row.cluster_pca]
    X = np.array(same.pca_features.tolist())
    d = np.sqrt(((X - np.array(row.pca_features)) ** 2).sum(1))
    order = sorted(range(len(same)), key=lambda i: (d[i], same.id.iloc[i]))
    out = [(same.id.iloc[i], d[i]) for i in order if include_seed or same.id.iloc[i] != seed_id]
    return out[:k]


def test_flagship_matches_brute_force(spark, sf0001, fitted):
    _, pdf = fitted
    seed = pdf[pdf.artists_song == DEFAULT_LABEL].id.min()
    got = rec.recommend_similar(spark, sf0001).orderBy("rank").collect()
    want = brute_recommend(pdf, seed, 10)
    assert [r["id"] for r in got] == [i for i, _ in want]
    assert got[0]["id"] == seed and got[0]["Dist"] == 0.0
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    excl = rec.recommend_excluding_seed(spark, sf0001).orderBy("rank").collect()
    assert [r["id"] for r in excl] == [i for i, _ in brute_recommend(pdf, seed, 10, False)]
    assert rec.recommend_similar(spark, sf0001, label="No Such Artist - No Song").count() == 0


def test_all_tracks_agree_with_single_seed_search(spark, sf0001, fitted):
    _, pdf = fitted
    table = rec.recommend_all_tracks(spark, sf0001).toPandas()
    firsts = pdf.groupby("artists_song").id.min()
    for label in list(firsts.index[:5]) + [DEFAULT_LABEL]:
        seed = firsts[label]
        single = rec.recommend_similar(spark, sf0001, label=label).orderBy("rank").toPandas()
        mine = table[table.seed_id == seed].sort_values("rank")
        assert list(mine.id) == list(single.id)
        assert np.array_equal(mine.Dist.values, single.Dist.values)


def test_requests_agree_with_single_seed_search(spark, sf0001, fitted):
    _, pdf = fitted
    answers = rec.recommend_for_requests(spark, sf0001).toPandas()
    assert not answers.duplicated(["request_id", "rank"]).any()
    again = rec.recommend_for_requests(spark, sf0001).toPandas()
    assert len(again) == len(answers)
    got = {r: list(rows.sort_values("rank").id) for r, rows in answers.groupby("request_id")}
    ids, by_label = set(pdf.id), pdf.groupby("artists_song").id.min().to_dict()
    want, requests = {}, read_table(spark, sf0001, "seed_requests").collect()
    for r in sorted(requests, key=lambda r: r.received_at, reverse=True):
        seed = r.seed_id if r.seed_id in ids else by_label.get(r.seed_label)
        k = 10 if r.k is None else r.k
        want[r.request_id] = [i for i, _ in brute_recommend(pdf, seed, k)] if seed and k > 0 else None
    assert got == {r: found for r, found in want.items() if found}


def test_requests_are_answered_whole_after_a_stop(spark, sf0001, fitted, tmp_path, monkeypatch):
    index, _ = fitted
    requests = read_table(spark, sf0001, "seed_requests").where("k is null or k < 20")
    record, calls = rec._record_finished, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        record(*args)

    half = requests.count() // 2 + 1
    monkeypatch.setattr(rec, "_record_finished", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        rec.answer_requests(spark, requests, index, str(tmp_path), per_batch=half)
    first = rec._finished_answers(spark, str(tmp_path)).count()
    monkeypatch.setattr(rec, "_record_finished", record)
    got = rec.answer_requests(spark, requests, index, str(tmp_path), per_batch=half).collect()
    want = answers_of(requests, index.table, index.dim).select(*got[0].__fields__).collect()
    assert 0 < first < len(got)
    assert sorted(got) == sorted(want)
    # Requests without an answer are handled too, so another run has nothing left to do.
    assert requests.select("request_id").distinct().count() > len({r.request_id for r in got})
    monkeypatch.setattr(rec, "_record_finished", lambda *_: pytest.fail("a request was handled again"))
    assert sorted(rec.answer_requests(spark, requests, index, str(tmp_path), per_batch=half).collect()) == sorted(got)


def test_batches_of_requests_share_the_index_out(spark, sf0001, fitted, tmp_path, monkeypatch):
    index, pdf = fitted
    answer, searched = rec.rec.answer_resolved, []

    def recorded(resolved, table, dim):
        searched.append({r.cluster_pca for r in table.select("cluster_pca").distinct().collect()})
        return answer(resolved, table, dim)

    monkeypatch.setattr(rec.rec, "answer_resolved", recorded)
    requests = read_table(spark, sf0001, "seed_requests")
    rec.answer_requests(spark, requests, index, str(tmp_path), per_batch=requests.count() // 4)
    assert len(searched) > 2
    # No cluster is searched by two batches, so more requests never mean more passes over the index.
    assert sum(map(len, searched)) == len(set().union(*searched))


def test_recall_compares_searches_of_the_stored_index(spark, sf0001, fitted, monkeypatch):
    _, pdf = fitted
    monkeypatch.setattr(rec, "_index_rows", lambda *_: pytest.fail("the catalog was indexed again"))
    got = rec.cluster_search_recall(spark, sf0001).toPandas().set_index("seed_id")
    x, sizes = np.array(pdf.pca_features.tolist()), pdf.groupby("cluster_pca").size()
    for seed in got.index[:20]:
        row = pdf.set_index("id").loc[seed]
        dist = np.sqrt(((x - np.array(row.pca_features)) ** 2).sum(1))
        exact = pdf.id.values[np.lexsort((pdf.id.values.astype(str), dist))[:10]]
        found = {i for i, _ in brute_recommend(pdf, seed, 10)}
        assert got.recall[seed] == len(found & set(exact)) / 10
        assert got.cluster_tracks[seed] == sizes[row.cluster_pca]


def test_exact_neighbours_match_brute_force(spark, sf0001):
    rows = rec._projected(rec._index_rows(spark, sf0001)).orderBy("id").collect()
    ids, x = [r.id for r in rows], np.array([r.pca_features for r in rows])
    place = {i: n for n, i in enumerate(ids)}

    def distances(seed):
        return np.sqrt(((x - x[place[seed]]) ** 2).sum(1))

    exact = rec.nearest_tracks_exact(spark, sf0001).toPandas()
    for seed, found in exact.sort_values("rank").groupby("seed_id"):
        np.testing.assert_allclose(found["dist"], np.sort(distances(seed))[:10], atol=1e-6)
        np.testing.assert_allclose(found["dist"], distances(seed)[[place[i] for i in found["id"]]], atol=1e-6)
    assert exact.seed_id.nunique() > 10
    others = rec.approx_similar_tracks(spark, sf0001).toPandas()
    assert set(others["id"]) == set(ids) and not (others["id"] == others["neighbour_id"]).any()
    for track, found in list(others.sort_values("rank").groupby("id"))[::20]:
        np.testing.assert_allclose(found["dist"], np.sort(np.delete(distances(track), place[track]))[:10], atol=1e-6)


def test_new_tracks_use_the_stored_model(spark, sf0001, fitted):
    index, _ = fitted
    placed = rec.assign_new_tracks(spark, sf0001).toPandas()
    assert placed.id.is_unique
    C = np.array(index.centres)
    X = np.array(placed.pca_features.tolist())
    d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
    assert (np.argmin(d, axis=1) == placed.cluster_pca.values).all()
    again = rec.assign_new_tracks(spark, sf0001).toPandas()
    assert sorted(again.id) == sorted(placed.id)
    # Fitted rows are untouched by the appended ones.
    assert idx.load_index(spark, sf0001).table.count() == index.table.count()


def test_features_are_the_documented_fifteen(spark, sf0001):
    cols = rec.scale_features(spark, sf0001).first()["features_scaled"]
    assert len(cols) == len(RECOMMENDER_FEATURES) == 15
    assert Vectors.dense(cols).size == 15


def test_cluster_genre_mix_and_playlist_diversity(spark, sf0001, fitted):
    _, pdf = fitted
    mix = rec.cluster_genre_mix(spark, sf0001).toPandas()
    sizes = pdf.groupby("cluster_pca").size()
    assert (mix.tracks <= mix.cluster_tracks).all() and (mix.share <= 1).all()
    assert (mix.set_index("cluster_pca").cluster_tracks == sizes.loc[mix.cluster_pca].values).all()
    answers = rec.recommend_for_requests(spark, sf0001).toPandas()
    div = rec.playlist_diversity(spark, sf0001).toPandas().set_index("request_id")
    per_request = answers.groupby("request_id").size()
    assert (div.tracks == per_request.loc[div.index]).all()
    assert (div.artists >= 1).all() and (div.decades >= 1).all() and (div.decades <= div.tracks).all()
