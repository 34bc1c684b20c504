"""Content-based recommendation over the stored index.

A seed's recommendations are the index rows of its cluster nearest to it in
the six-dimensional component space, ordered by distance and then id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.vectors import euclidean
from cadenza.operators.knn import knn_join
from cadenza.sources.storage import written_once

DEFAULT_K = 10
DEFAULT_LABEL = "Marrowind Collective - Ember Tide"


def resolve_labels(index: DataFrame, labels: DataFrame, label_col: str = "seed_label") -> DataFrame:
    """For each distinct label that names an index row: the lowest such id
    and how many rows carry the label. Case, blanks and Unicode matter."""
    wanted = labels.select(F.col(label_col).alias("artists_song")).where(F.col("artists_song").isNotNull()).distinct()
    return (
        index.select("artists_song", "id")
        .join(wanted, "artists_song", "left_semi")
        .groupBy("artists_song")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("matches"))
        .withColumnRenamed("artists_song", label_col)
    )


def seed_for_label(index: DataFrame, label: str) -> DataFrame:
    """The seed of a label as one row (or none): the lowest id carrying it."""
    return (
        index.where(F.col("artists_song") == F.lit(label))
        .orderBy("id")
        .limit(1)
        .select(
            F.col("id").alias("seed_id"),
            F.col("cluster_pca").alias("seed_cluster"),
            F.col("pca_features").alias("seed_vec"),
        )
    )


def recommend_similar(
    index: DataFrame,
    label: str,
    k: int = DEFAULT_K,
    dim: int = 6,
    include_seed: bool = True,
    labels: DataFrame | None = None,
) -> DataFrame:
    """The k index rows of the seed's cluster nearest the seed.

    ``labels`` holds the index rows in order of their labels, so that the seed
    is found without a scan of the index; without it, the index is searched.

    The one-row seed is broadcast and joined on the cluster number, so only
    the seed's cluster is scanned (the stored index is partitioned by
    cluster, and the join prunes the other folders at run time). The top k
    is taken without sorting the cluster.
    """
    seed = seed_for_label(index if labels is None else labels, label)
    cands = index.join(F.broadcast(seed), F.col("cluster_pca") == F.col("seed_cluster"))
    if not include_seed:
        cands = cands.where(F.col("id") != F.col("seed_id"))
    scored = cands.select("artists_song", "id", euclidean("pca_features", "seed_vec", dim).alias("Dist"))
    top = scored.orderBy("Dist", "id").limit(k)
    w = Window.orderBy("Dist", "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artists_song", "id", "Dist")


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: the copy received first (client retries and
    re-deliveries collapse). Partially aggregated before the shuffle."""
    cols = [c for c in requests.columns if c not in ("request_id", "received_at")]
    return requests.groupBy("request_id").agg(F.min(F.struct("received_at", *cols)).alias("r")).select(
        "request_id", *[F.col(f"r.{c}").alias(c) for c in ["received_at", *cols]]
    )


def _spread_equal(given: str, found: str) -> Column:
    """Equality of a request's key with an index key. Most requests lack one of their
    keys; a second condition deals those out by request, so they don't meet in one task."""
    salt = F.when(F.col(given).isNull(), F.xxhash64("request_id")).otherwise(F.lit(0))
    return (F.col(given) == F.col(found)) & (salt == (F.length(found) * 0).cast("long"))


def resolve_request_seeds(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Attach ``seed`` to each request: its seed_id when that is indexed,
    otherwise the lowest index id carrying its seed_label; NULL if neither.
    Adds ``how`` (``id``, ``label`` or NULL)."""
    ids = index.select(F.col("id").alias("_by_id"))
    labels = resolve_labels(index, requests).select(
        F.col("seed_label").alias("_label"), F.col("id").alias("_by_label")
    )
    out = requests.join(ids, _spread_equal("seed_id", "_by_id"), "left").join(
        labels, _spread_equal("seed_label", "_label"), "left"
    )
    return out.withColumn("seed", F.coalesce("_by_id", "_by_label")).withColumn(
        "how", F.when(F.col("_by_id").isNotNull(), "id").when(F.col("_by_label").isNotNull(), "label")
    ).drop("_by_id", "_by_label", "_label")


def recommend_for_seeds(
    index: DataFrame, seeds: DataFrame, k: int | None, dim: int = 6, query_k: str | None = None
) -> DataFrame:
    """Nearest index rows of the seed's cluster for a table of distinct seed
    ids; returns ``seed_id, rank, id, Dist``."""
    queries = seeds.join(
        index.select(F.col("id").alias("seed_id"), F.col("pca_features").alias("qvec"), "cluster_pca"),
        "seed_id",
    ).withColumnRenamed("seed_id", "qid")
    cands = index.select("cluster_pca", "id", F.col("pca_features").alias("vec"))
    found = knn_join(queries, cands, k, dim, group_cols=["cluster_pca"], query_k=query_k)
    return found.select(F.col("qid").alias("seed_id"), "rank", "id", F.col("dist").alias("Dist"))


def resolved_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Every request once, as ``request_id, seed_id, k_eff``: its seed and the tracks it is to get.
    ``seed_id`` is NULL when it gets none.

    Resolution joins the requests with the whole index and its result is used several times, so
    it is written once to the shared folder.
    """
    k = F.coalesce(F.col("k"), F.lit(DEFAULT_K))
    resolved = resolve_request_seeds(first_arrivals(requests), index)
    return written_once(
        resolved.select("request_id", F.when(k > 0, F.col("seed")).alias("seed_id"), k.alias("k_eff"))
    )


def recommend_for_requests(requests: DataFrame, index: DataFrame, dim: int = 6) -> DataFrame:
    """Answer every request once: the request's k (10 when NULL) nearest
    index rows of its seed's cluster."""
    return answer_resolved(resolved_requests(requests, index), index, dim)


def answer_resolved(resolved: DataFrame, index: DataFrame, dim: int = 6) -> DataFrame:
    """Answers to ``resolved_requests``; ``index`` may be cut to the clusters of their seeds.

    Requests are collapsed to distinct seeds first, each searched once with
    the largest k asked for it, so a seed asked for by many requests costs
    one search; the answers are then joined back to the requests.
    """
    resolved = resolved.where(F.col("seed_id").isNotNull())
    seeds = resolved.groupBy("seed_id").agg(F.max("k_eff").cast("int").alias("seed_k"))
    answers = recommend_for_seeds(index, seeds, None, dim, query_k="seed_k")
    labels = index.select("id", "artists_song")
    return (
        resolved.select("request_id", "seed_id", "k_eff")
        .join(answers, "seed_id")
        .where(F.col("rank") <= F.col("k_eff"))
        .join(labels, "id")
        .select("request_id", "rank", "id", "artists_song", "Dist")
    )


def recommend_all(index: DataFrame, k: int = DEFAULT_K, dim: int = 6) -> DataFrame:
    """For every index row, its k nearest rows of the same cluster (itself
    included, at distance 0)."""
    queries = index.select(F.col("id").alias("qid"), F.col("pca_features").alias("qvec"), "cluster_pca")
    cands = index.select("cluster_pca", "id", F.col("pca_features").alias("vec"))
    found = knn_join(queries, cands, k, dim, group_cols=["cluster_pca"])
    return found.select(F.col("qid").alias("seed_id"), "rank", "id", F.col("dist").alias("Dist"))
