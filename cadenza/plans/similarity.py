"""Artists and genres with the most similar average sound.

Each entity's eleven means are divided by their sample deviations, and its
nearest other entities are found with the exact nearest-neighbour join
(no all-pairs product), ties broken by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import is_nan, strip_double_quotes
from cadenza.operators.knn import knn_join
from cadenza.plans.analytics import genre_feature_profile
from cadenza.plans.catalog import nan_sql
from cadenza.sources.storage import written_once
from cadenza.sources.tables import read_table

# The eleven means, in the order the vectors use.
SOUND_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
    "duration_ms",
    "popularity",
]


def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in SOUND_FEATURES:
        cond = cond & F.col(c).isNotNull() & ~is_nan(c)
    return df.where(cond)


def scaled_vectors(df: DataFrame, name_col: str) -> DataFrame:
    """``(name, vec)`` with each mean divided by its sample deviation over
    the rows (0 where the deviation is 0 or undefined)."""
    sds = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in SOUND_FEATURES]).first()
    parts = []
    for c in SOUND_FEATURES:
        sd = sds[c]
        if sd is None or sd == 0 or sd != sd:
            parts.append(F.lit(0.0))
        else:
            parts.append(F.col(c).cast("double") / F.lit(float(sd)))
    return df.select(F.col(name_col).alias("name"), F.array(*parts).alias("vec"))


def nearest_by_sound(vectors: DataFrame, k: int) -> DataFrame:
    vectors = written_once(vectors)
    queries = vectors.select(F.col("name").alias("qid"), F.col("vec").alias("qvec"))
    cands = vectors.select(F.col("name").alias("id"), "vec")
    return knn_join(queries, cands, k, len(SOUND_FEATURES), exclude_self=True)


def similar_artists(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every artist of the provider's per-artist file, the k artists of
    most similar sound. A name listed twice (plain and quoted) keeps its row
    with the larger count, then the smaller raw name."""
    stats = _complete(read_table(spark, base_dir, "artist_stats")).withColumn(
        "artist", strip_double_quotes("artists")
    )
    kept = stats.groupBy("artist").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), "artists", *SOUND_FEATURES)).alias("v")
    )
    kept = kept.select("artist", *[F.col(f"v.{c}").alias(c) for c in SOUND_FEATURES])
    found = nearest_by_sound(scaled_vectors(kept, "artist"), k)
    return found.select(F.col("qid").alias("artist"), "rank", F.col("id").alias("neighbour"), "dist")


def similar_genres(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    stats = _complete(read_table(spark, base_dir, "genre_stats"))
    found = nearest_by_sound(scaled_vectors(stats, "genres"), k)
    return found.select(F.col("qid").alias("genre"), "rank", F.col("id").alias("neighbour"), "dist")


def genre_similarity_from_tracks(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k nearest genres of every genre by the mean sound of the catalog's own tracks, and the
    place each has in the provider's view (NULL where the provider's file lacks either genre)."""
    own = written_once(_complete(genre_feature_profile(spark, base_dir)))
    near = nearest_by_sound(scaled_vectors(own, "genre"), k)
    # The provider's list of genres is short and fixed, so all its places are worked out.
    stats = _complete(read_table(spark, base_dir, "genre_stats"))
    places = nearest_by_sound(scaled_vectors(stats, "genres"), max(1, stats.count())).select(
        "qid", "id", F.col("rank").alias("provider_rank")
    )
    return near.join(places, ["qid", "id"], "left").select(
        F.col("qid").alias("genre"), "rank", F.col("id").alias("neighbour"), "dist", "provider_rank"
    )


def _complete_sql(table: str) -> str:
    return f"SELECT * FROM {table} WHERE " + " AND ".join(
        f"{c} IS NOT NULL AND NOT {nan_sql(c)}" for c in SOUND_FEATURES
    )


def _similar_sql(rows_sql: str, name: str, k: int, out_name: str) -> str:
    scaled = ", ".join(
        f"CASE WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 "
        f"ELSE {c} / stddev_samp({c}) OVER () END AS {c}"
        for c in SOUND_FEATURES
    )
    dist = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in SOUND_FEATURES)
    return f"""
WITH s AS (SELECT {name} AS name, {scaled} FROM ({rows_sql})),
     p AS (SELECT a.name AS q, b.name AS n, sqrt({dist}) AS dist FROM s a JOIN s b ON a.name <> b.name),
     r AS (SELECT q, n, dist, row_number() OVER (PARTITION BY q ORDER BY dist, n) AS rank FROM p)
SELECT q AS {out_name}, CAST(rank AS INTEGER) AS rank, n AS neighbour, dist FROM r WHERE rank <= {k}
"""


SIMILAR_GENRES_SQL = _similar_sql(_complete_sql("genre_stats"), "genres", 5, "genre")

_KEPT_ARTISTS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT replace(artists, '"', '') AS artist, *,
         row_number() OVER (PARTITION BY replace(artists, '"', '') ORDER BY count DESC, artists) AS _rn
  FROM ({_complete_sql("artist_stats")})) WHERE _rn = 1
"""
SIMILAR_ARTISTS_SQL = _similar_sql(_KEPT_ARTISTS_SQL, "artist", 10, "artist")
