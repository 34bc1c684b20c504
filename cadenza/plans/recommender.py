"""Recommender jobs: features, components, the clustered index and the
recommendations served from it."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.times import utc_day, utc_hour
from cadenza.functions.text import decade
from cadenza.functions.vectors import to_vector
from cadenza.operators import features as feat
from cadenza.operators import recommend as rec
from cadenza.operators.catalog import (
    CATALOG_COLUMNS,
    clean_catalog_keep,
    drop_incomplete,
    index_rows,
    label_tracks,
    latest_versions,
)
from cadenza.operators.clustering import fit_kmeans, kmeans_cost, nearest_centre, silhouette
from cadenza.operators.fuzzy import close_texts
from cadenza.operators.knn import NEIGHBOUR_FILES, knn_join
from cadenza.plans import index as idx
from cadenza.plans.catalog import CLEAN_ARTISTS_SQL, CURRENT_CATALOG_SQL, nan_sql
from cadenza.plans.metadata import current_meta
from cadenza.sources import csv_lines
from cadenza.sources.storage import written_once
from cadenza.sources.tables import read_table
from cadenza.sources.upsert import table_exists


def _index_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return index_rows(read_table(spark, base_dir, "tracks"))


# ---------------------------------------------------------------- features


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.scale_features(_index_rows(spark, base_dir))


def explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    ratios = feat.explained_variance_ratios(_index_rows(spark, base_dir))
    return feat.variance_table(spark, ratios)


def choose_components(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    return feat.choose_components(explained_variance(spark, base_dir), threshold)


def project_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six component coordinates per track of the current catalog, from a fit on its rows."""
    return _projected(_index_rows(spark, base_dir)).select("id", "pca_features")


def _projected(rows: DataFrame) -> DataFrame:
    model = feat.projection_pipeline(feat.RECOMMENDER_FEATURES, idx.COMPONENTS).fit(rows)
    return model.transform(rows).select("id", "artists_song", vector_to_array("pca_vector").alias("pca_features"))


# ---------------------------------------------------------------- the index


def fit_track_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the index (scaling, six components, 50 clusters), store the model
    and the indexed catalog, and return the stored rows."""
    index = idx.fit_index(spark, base_dir)
    return index.table.select("id", "artists_song", "pca_features", "cluster_pca", "x", "y")


def cluster_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return idx.load_index(spark, base_dir).table.select("id", "x", "y", "cluster_pca", "artists_song")


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stored centre (0 for an empty one) and the centre itself."""
    index = idx.load_index(spark, base_dir)
    counts = index.table.groupBy("cluster_pca").agg(F.count(F.lit(1)).alias("tracks"))
    return (
        index.centres_df(spark)
        .join(counts, "cluster_pca", "left")
        .select("cluster_pca", F.coalesce("tracks", F.lit(0)).alias("tracks"), "centre")
    )


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean raw features and most credited artist of every cluster."""
    table = idx.load_index(spark, base_dir).table
    n = len(feat.RECOMMENDER_FEATURES)
    means = table.groupBy("cluster_pca").agg(
        F.count(F.lit(1)).alias("tracks"),
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(n)],
    )
    means = means.select("cluster_pca", "tracks", F.array(*[F.col(f"m{i}") for i in range(n)]).alias("mean_features"))
    credits = table.select("cluster_pca", F.explode("artist_list").alias("artist"))
    per_artist = credits.groupBy("cluster_pca", "artist").agg(F.count(F.lit(1)).alias("n"))
    top = per_artist.groupBy("cluster_pca").agg(F.min(F.struct((-F.col("n")).alias("neg"), "artist")).alias("t"))
    return means.join(top.select("cluster_pca", F.col("t.artist").alias("top_artist")), "cluster_pca", "left")


def kmeans_cost_of_index(spark: SparkSession, base_dir: str) -> DataFrame:
    index = idx.load_index(spark, base_dir)
    return kmeans_cost(index.table, index.centres_df(spark), index.dim)


def silhouette_of_index(spark: SparkSession, base_dir: str) -> DataFrame:
    table = idx.load_index(spark, base_dir).table
    return silhouette(spark, table, "pca_features", "cluster_pca")


def silhouette_of_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the embeddings grouped by their labels."""
    emb = read_table(spark, base_dir, "embeddings")
    vec = F.col("embedding").cast("array<double>")
    points = emb.where(
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & (F.size("embedding") == 64)
        & F.forall("embedding", lambda x: x.isNotNull())
    ).select(vec.alias("v"), "label")
    return silhouette(spark, points, "v", "label")


def sweep_k(spark: SparkSession, base_dir: str, ks: range = range(2, 6), seed: int = 1) -> DataFrame:
    """K-means for each k on the index coordinates: silhouette and cost of
    each fit, over one persisted input."""
    points = idx.load_index(spark, base_dir).table.select(
        to_vector("pca_features").alias("v"), "pca_features"
    )
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for k in ks:
            model = fit_kmeans(points, "v", k, seed)
            centres = [[float(x) for x in c] for c in model.clusterCenters()]
            labelled = points.select(
                "pca_features", nearest_centre("pca_features", centres, len(centres[0])).alias("c")
            )
            score = silhouette(spark, labelled, "pca_features", "c").first()["silhouette"]
            cost = float(model.summary.trainingCost)
            rows.append((k, score, cost))
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double, cost double")


def cluster_decade_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    table = idx.load_index(spark, base_dir).table
    counts = table.groupBy("cluster_pca", decade("year").alias("decade")).agg(F.count(F.lit(1)).alias("tracks"))
    total = F.sum("tracks").over(Window.partitionBy("cluster_pca"))
    return counts.withColumn("share", F.col("tracks") / total)


def assign_new_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place delivered tracks that the catalog lacks into the stored index,
    with its stored scaling, components and centres (nothing is refitted),
    and append them to the stored index table.

    New tracks are the good delivery lines whose id the catalog lacks, one
    per id (latest arrival, then the larger line number), complete in every
    field. Rows that are stored already aren't appended again, so a re-run adds
    nothing; a newer delivery of a track is, and replaces the older one in the result.
    """
    index = idx.load_index(spark, base_dir)
    known = read_table(spark, base_dir, "tracks").select("id")
    parsed = csv_lines.parse_lines(read_table(spark, base_dir, "catalog_lines"))
    lines = (
        parsed.where(F.col("kind") == "row")
        .select(*csv_lines.PARSED_COLUMNS, "artists_raw")
        .join(known, "id", "left_anti")
    )
    rest = [c for c in lines.columns if c not in ("id", "arrived_at", "line_no")]
    newest = lines.groupBy("id").agg(F.max(F.struct("arrived_at", "line_no", *rest)).alias("v"))
    fresh = newest.select("id", *[F.col(f"v.{c}").alias(c) for c in lines.columns if c != "id"])
    labelled = label_tracks(drop_incomplete(fresh, CATALOG_COLUMNS))
    placed = idx.build_index_rows(index.projection, labelled, index.centres, origin=idx.ASSIGNED)
    stored = index.stored.where(F.col("origin") == idx.ASSIGNED)
    version = ["id", "artists_song", "features", "cluster_pca"]
    new_rows = placed.join(stored.select(*version), version, "left_anti")
    staged = index.derived(f"assign_staging/{uuid.uuid4().hex}")
    placed.write.parquet(f"{staged}/placed")
    new_rows.write.parquet(f"{staged}/new")
    idx.write_index_table(
        spark.read.parquet(f"{staged}/new").select(*idx.INDEX_COLUMNS), f"{index.path}/table", mode="append"
    )
    return spark.read.parquet(f"{staged}/placed").select(
        "id", "artists_song", "pca_features", F.col("cluster_pca").cast("int")
    )


def duplicate_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels carried by two or more current track ids."""
    current = label_tracks(clean_catalog_keep(latest_versions(read_table(spark, base_dir, "tracks"), ["name", "artists"])))
    return (
        current.where(F.col("artists_song").isNotNull())
        .groupBy("artists_song")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------- seeds


def resolve_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _index_rows(spark, base_dir)
    return rec.resolve_labels(rows, read_table(spark, base_dir, "seed_requests"))


_COMPLETE_SQL = " AND ".join(
    f"{c} IS NOT NULL"
    for c in [
        "id", "name", "artists", "release_date", "year", "acousticness", "danceability", "energy",
        "instrumentalness", "liveness", "loudness", "speechiness", "tempo", "valence", "duration_ms",
        "mode", "key", "explicit", "popularity",
    ]
) + " AND " + " AND ".join(
    f"NOT {nan_sql(c)}"
    for c in ["acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness",
              "speechiness", "tempo", "valence"]
)
# Index rows with their labels, in DuckDB SQL.
INDEX_ROWS_SQL = f"""
SELECT id, {CLEAN_ARTISTS_SQL} || ' - ' || name AS artists_song
FROM ({CURRENT_CATALOG_SQL}) WHERE {_COMPLETE_SQL}
"""

RESOLVE_SEEDS_SQL = f"""
SELECT artists_song AS seed_label, min(id) AS id, count(*) AS matches FROM ({INDEX_ROWS_SQL})
WHERE artists_song IN (SELECT seed_label FROM seed_requests WHERE seed_label IS NOT NULL)
GROUP BY artists_song
"""


def request_resolution_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of request: how many requests resolve by id, by label, or not."""
    rows = _index_rows(spark, base_dir)
    firsts = rec.first_arrivals(read_table(spark, base_dir, "seed_requests"))
    resolved = rec.resolve_request_seeds(firsts, rows)
    return resolved.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("how") == "id").alias("by_id"),
        F.count_if(F.col("how") == "label").alias("by_label"),
        F.count_if(F.col("how").isNull()).alias("unresolved"),
    )


def index_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id and display label of every track that can be a seed."""
    return _index_rows(spark, base_dir).select("id", "artists_song")


def suggest_seed_labels(spark: SparkSession, base_dir: str, most: int = 3) -> DataFrame:
    """'Did you mean' suggestions for typed labels that name no track: the ``most`` nearest
    labels of the index within two edits, upper case and outer blanks aside."""
    index = index_labels(spark, base_dir).groupBy("artists_song").agg(F.min("id").alias("id"))
    index = written_once(index.withColumn("known", F.lower(F.trim("artists_song"))))
    typed = read_table(spark, base_dir, "seed_requests").select("seed_label").where("seed_label is not null").distinct()
    typed = typed.join(index, F.col("seed_label") == F.col("artists_song"), "left_anti")
    typed = written_once(typed.withColumn("asked", F.lower(F.trim("seed_label"))))
    near = close_texts(typed.select("asked"), index.select("known"))
    order = Window.partitionBy("seed_label").orderBy("distance", "artists_song")
    return (
        typed.join(near, "asked")
        .join(index, "known")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("seed_label", "rank", "artists_song", "id", "distance")
    )


_FIRST_ARRIVALS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS _rn FROM seed_requests
) WHERE _rn = 1
"""

REQUEST_RESOLUTION_STATS_SQL = f"""
WITH ix AS ({INDEX_ROWS_SQL}),
     r AS ({_FIRST_ARRIVALS_SQL}),
     h AS (SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  CASE WHEN seed_id IN (SELECT id FROM ix) THEN 'id'
                       WHEN seed_label IN (SELECT artists_song FROM ix) THEN 'label' END AS how
           FROM r)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE how = 'id') AS by_id,
       count(*) FILTER (WHERE how = 'label') AS by_label, count(*) FILTER (WHERE how IS NULL) AS unresolved
FROM h GROUP BY day
"""


# ---------------------------------------------------------------- recommendations

ANSWER_SCHEMA = "request_id long, rank int, id string, artists_song string, Dist double"
# Requests answered and recorded at a time.
REQUESTS_PER_BATCH = 1_000_000
# Stands for the cluster of requests that get no answer.
NO_CLUSTER = -1


def recommend_similar(
    spark: SparkSession, base_dir: str, label: str = rec.DEFAULT_LABEL, k: int = rec.DEFAULT_K
) -> DataFrame:
    """The flagship: the k tracks nearest a seed label within its cluster."""
    index = idx.load_index(spark, base_dir)
    return rec.recommend_similar(index.table, label, k, index.dim, labels=index.labels(spark))


def recommend_excluding_seed(
    spark: SparkSession, base_dir: str, label: str = rec.DEFAULT_LABEL, k: int = rec.DEFAULT_K
) -> DataFrame:
    index = idx.load_index(spark, base_dir)
    return rec.recommend_similar(
        index.table, label, k, index.dim, include_seed=False, labels=index.labels(spark)
    )


FINISHED = "path string, requests string"


def _finished(spark: SparkSession, out: str, column: str, schema: str) -> DataFrame:
    """The rows below the folders that ``column`` names for all batches recorded as finished."""
    batches = []
    if table_exists(spark, f"{out}/finished"):
        batches = [r[0] for r in spark.read.schema(FINISHED).parquet(f"{out}/finished").select(column).dropna().collect()]
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


def _finished_answers(spark: SparkSession, out: str) -> DataFrame:
    return _finished(spark, out, "path", ANSWER_SCHEMA)


def _record_finished(spark: SparkSession, out: str, batch: str, requests: str) -> None:
    spark.createDataFrame([(batch, requests)], FINISHED).coalesce(1).write.mode("append").parquet(f"{out}/finished")


def answer_requests(
    spark: SparkSession, requests: DataFrame, index: idx.TrackIndex, out: str, per_batch: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Answer the requests that weren't handled yet, and return all answers stored in ``out``.

    Requests are dealt to batches by the clusters of their seeds, as many clusters to each as
    keep it within ``per_batch`` requests, but one at least. A batch reads only its clusters, so
    all batches together search the index once, however many they are. Each batch has
    folders of its own, one for its answers and one for the ids of its requests, whether they
    have an answer or not. It counts only once it is recorded as finished, so after a stop, even
    one in the middle of a write, a re-run handles the rest whole and repeats nothing.
    """
    done = _finished(spark, out, "requests", "request_id long")
    pending = requests.join(done, requests.request_id.eqNullSafe(done.request_id), "left_anti")
    if pending.isEmpty():
        return _finished_answers(spark, out)
    resolved = rec.resolved_requests(pending, index.table)
    clusters = index.table.select(F.col("id").alias("seed_id"), "cluster_pca")
    placed = resolved.where("seed_id is not null").join(clusters, "seed_id")
    unanswered = resolved.where("seed_id is null").withColumn("cluster_pca", F.lit(NO_CLUSTER))
    placed = written_once(placed.unionByName(unanswered))
    for batch in _cluster_batches(placed, per_batch):
        own = placed.where(F.col("cluster_pca").isin(batch))
        name = uuid.uuid4().hex
        answers, handled = f"{out}/batches/{name}", f"{out}/handled/{name}"
        searched = index.table.where(F.col("cluster_pca").isin(batch))
        rec.answer_resolved(own, searched, index.dim).write.parquet(answers)
        own.select("request_id").write.parquet(handled)
        _record_finished(spark, out, answers, handled)
    return _finished_answers(spark, out)


def _cluster_batches(placed: DataFrame, per_batch: int) -> list[list[int]]:
    """Clusters dealt to batches of at most ``per_batch`` requests, or of one cluster."""
    batches, size = [], 0
    for cluster, n in placed.groupBy("cluster_pca").count().orderBy(F.desc("cluster_pca")).collect():
        if not batches or size + n > per_batch:
            batches.append([])
            size = 0
        batches[-1].append(cluster)
        size += n
    return batches


def recommend_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every logged request once with the current index, and store the answers."""
    index = idx.load_index(spark, base_dir)
    requests = read_table(spark, base_dir, "seed_requests")
    return answer_requests(spark, requests, index, index.derived("answered_requests"))


def recommend_all_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest same-cluster tracks of every index row, stored as the
    similar-tracks table of the current index version."""
    index = idx.load_index(spark, base_dir)
    out = index.derived("similar_tracks")
    similar = rec.recommend_all(index.table, rec.DEFAULT_K, index.dim)
    similar.write.mode("overwrite").options(**NEIGHBOUR_FILES).parquet(out)
    return spark.read.parquet(out)


def playlist_with_covers(
    spark: SparkSession, base_dir: str, label: str = rec.DEFAULT_LABEL, k: int = rec.DEFAULT_K
) -> DataFrame:
    recs = recommend_similar(spark, base_dir, label, k)
    meta = current_meta(spark, base_dir).select("id", "name", "cover_url")
    return recs.join(meta, "id", "left").select("rank", "id", "artists_song", "Dist", "name", "cover_url")


def playlists_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playlists with names and covers for every request, written as a table."""
    index = idx.load_index(spark, base_dir)
    answers = recommend_for_requests(spark, base_dir)
    meta = current_meta(spark, base_dir).select("id", "name", "cover_url")
    out = index.derived("playlists")
    answers.join(meta, "id", "left").select(
        "request_id", "rank", "id", "artists_song", "Dist", "name", "cover_url"
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _request_seeds(spark: SparkSession, base_dir: str, index_table: DataFrame) -> DataFrame:
    """Distinct seed ids of the logged requests (by indexed id, else label)."""
    firsts = rec.first_arrivals(read_table(spark, base_dir, "seed_requests"))
    resolved = rec.resolve_request_seeds(firsts, index_table)
    return resolved.where(F.col("seed").isNotNull()).select(F.col("seed").alias("seed_id")).distinct()


def nearest_tracks_exact(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """Each requested seed's k nearest tracks over the whole current catalog."""
    table = written_once(_projected(written_once(_index_rows(spark, base_dir))))
    return _nearest_of_all(table, _request_seeds(spark, base_dir, table), k)


def _nearest_of_all(table: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of the whole ``table`` for every seed, whatever their clusters."""
    queries = seeds.join(
        table.select(F.col("id").alias("seed_id"), F.col("pca_features").alias("qvec")), "seed_id"
    ).withColumnRenamed("seed_id", "qid")
    cands = table.select("id", F.col("pca_features").alias("vec"))
    found = knn_join(queries, cands, k, idx.COMPONENTS)
    return found.select(F.col("qid").alias("seed_id"), "rank", "id", "dist")


def approx_similar_tracks(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """Ten nearest other tracks of every track of the current catalog.

    Served by the exact nearest-neighbour join, so the recall bound holds with room to
    spare; distances are exact.
    """
    table = written_once(_projected(written_once(_index_rows(spark, base_dir))))
    queries = table.select(F.col("id").alias("qid"), F.col("pca_features").alias("qvec"))
    cands = table.select("id", F.col("pca_features").alias("vec"))
    found = knn_join(queries, cands, k, idx.COMPONENTS, exclude_self=True)
    return found.select(F.col("qid").alias("id"), "rank", F.col("id").alias("neighbour_id"), "dist")


def cluster_search_recall(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """Share of each requested seed's true k nearest tracks that the
    cluster-restricted search finds."""
    table = idx.load_index(spark, base_dir).table
    seeds = written_once(_request_seeds(spark, base_dir, table))
    exact = _nearest_of_all(table, seeds, k).select("seed_id", "id")
    found = rec.recommend_for_seeds(table, seeds, k, idx.COMPONENTS).select("seed_id", "id")
    hits = exact.join(found, ["seed_id", "id"], "left_semi").groupBy("seed_id").agg(F.count(F.lit(1)).alias("hits"))
    wanted = exact.groupBy("seed_id").agg(F.count(F.lit(1)).alias("wanted"))
    sizes = table.groupBy("cluster_pca").agg(F.count(F.lit(1)).alias("cluster_tracks"))
    seed_cluster = seeds.join(table.select(F.col("id").alias("seed_id"), "cluster_pca"), "seed_id")
    return (
        seed_cluster.join(sizes, "cluster_pca")
        .join(wanted, "seed_id")
        .join(hits, "seed_id", "left")
        .select(
            "seed_id",
            "cluster_tracks",
            (F.coalesce("hits", F.lit(0)) / F.col("wanted")).alias("recall"),
        )
    )


def seed_demand_hourly_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per hour made and seed track, over the whole log;
    the streaming job converges to the same table."""
    from cadenza.streaming.demand import seed_demand

    rows = _index_rows(spark, base_dir).select("id", "artists_song")
    return seed_demand(read_table(spark, base_dir, "seed_requests"), rows)


# ---------------------------------------------------------------- cluster and answer diagnostics


def cluster_genre_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres of each cluster of the index: tracks of the cluster reaching
    the genre through a credited artist, and their share of the cluster.
    Helps name clusters for users."""
    from cadenza.operators.analytics import artist_genre_pairs

    table = idx.load_index(spark, base_dir).table
    credits = table.select("id", "cluster_pca", F.explode("artist_list").alias("artist"))
    pairs = artist_genre_pairs(read_table(spark, base_dir, "artist_genres")).withColumnRenamed("artists", "artist")
    per_track = credits.join(pairs, "artist").select("cluster_pca", "id", "genre").distinct()
    counts = per_track.groupBy("cluster_pca", "genre").agg(F.count(F.lit(1)).alias("tracks"))
    sizes = table.groupBy("cluster_pca").agg(F.count(F.lit(1)).alias("cluster_tracks"))
    return counts.join(sizes, "cluster_pca").withColumn("share", F.col("tracks") / F.col("cluster_tracks"))


def playlist_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per answered request: how many tracks, distinct credited artists and
    distinct decades its answer holds, to spot one-artist playlists."""
    table = idx.load_index(spark, base_dir).table
    answers = recommend_for_requests(spark, base_dir).select("request_id", "id")
    tracks = table.select("id", "artist_list", decade("year").alias("decade"))
    return (
        answers.join(tracks, "id")
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.size(F.array_distinct(F.flatten(F.collect_list("artist_list")))).alias("artists"),
            F.count_distinct("decade").alias("decades"),
        )
    )


def request_latency_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour requests were made: requests (first arrivals), mean and
    largest delay between making and receiving, in seconds, and how many
    arrived over an hour late."""
    firsts = rec.first_arrivals(read_table(spark, base_dir, "seed_requests"))
    delay = F.unix_micros("received_at") / 1e6 - F.unix_micros("requested_at") / 1e6
    return (
        firsts.withColumn("delay_s", delay)
        .groupBy(utc_hour("requested_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("delay_s").alias("mean_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
            F.count_if(F.col("delay_s") > 3600).alias("late_requests"),
        )
    )


REQUEST_LATENCY_HOURLY_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour, count(*) AS requests,
       avg(epoch_us(received_at) / 1e6 - epoch_us(requested_at) / 1e6) AS mean_delay_s,
       max(epoch_us(received_at) / 1e6 - epoch_us(requested_at) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE epoch_us(received_at) / 1e6 - epoch_us(requested_at) / 1e6 > 3600) AS late_requests
FROM ({_FIRST_ARRIVALS_SQL}) GROUP BY 1
"""
