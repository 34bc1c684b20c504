"""Analytics jobs over the catalog and the provider's aggregate files.

Each job takes ``(spark, base_dir)`` and returns a DataFrame; the ``*_SQL``
constants state the same result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import analytics as an
from cadenza.operators.catalog import MEAN_FEATURES, drop_incomplete
from cadenza.operators.features import RECOMMENDER_FEATURES
from cadenza.plans.catalog import CLEAN_ARTISTS_SQL, current_catalog, current_catalog_sql, nan_sql
from cadenza.sources.tables import read_table

# Columns the jobs carry through the current catalog.
_YEAR_MEANS = ["year", *MEAN_FEATURES]
_ARTIST_MEANS = ["artists", *MEAN_FEATURES]
_TOP_TRACK_COLUMNS = ["name", "artists", "year", "popularity"]

# Decade label in DuckDB SQL (exact integer arithmetic).
_DECADE = "CAST(year - ((year % 10) + 10) % 10 AS VARCHAR) || 's'"


def _nan_mean(c: str) -> str:
    return f"avg(CASE WHEN {nan_sql(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END) AS {c}"


_MEANS = ", ".join(_nan_mean(c) for c in MEAN_FEATURES)
# Individual artists of a list-syntax string, in DuckDB SQL.
_ARTIST_LIST = "list_distinct(list_transform(regexp_extract_all(coalesce(artists, ''), '(''[^'']*''|\"[^\"]*\")', 1), lambda x: x[2:-2]))"
_GENRE_LIST = "list_distinct(list_transform(regexp_extract_all(coalesce(genres, ''), '(''[^'']*''|\"[^\"]*\")', 1), lambda x: x[2:-2]))"


# ---------------------------------------------------------------- years and decades


def year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.year_counts(current_catalog(spark, base_dir, ["year"]))


YEAR_COUNTS_SQL = f"""
SELECT year, count(*) AS tracks FROM ({current_catalog_sql(['year'])}) WHERE year IS NOT NULL GROUP BY year
"""


def decade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.decade_counts(current_catalog(spark, base_dir, ["year"]))


DECADE_COUNTS_SQL = f"""
SELECT {_DECADE} AS decade, count(*) AS qtd FROM ({current_catalog_sql(['year'])}) WHERE year IS NOT NULL GROUP BY 1
"""


def catalog_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.catalog_cube(current_catalog(spark, base_dir, ["year", "key", "mode", "explicit", "popularity"]))


CATALOG_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(decade) = 0 THEN 'decade' END, CASE WHEN grouping(key) = 0 THEN 'key' END,
                 CASE WHEN grouping(mode) = 0 THEN 'mode' END, CASE WHEN grouping(explicit) = 0 THEN 'explicit' END) AS grouped_by,
       decade, key, mode, explicit, count(*) AS tracks, avg(popularity) AS popularity
FROM (SELECT CASE WHEN year IS NOT NULL THEN {_DECADE} END AS decade, key, mode, explicit, popularity
      FROM ({current_catalog_sql(['year', 'key', 'mode', 'explicit', 'popularity'])}))
GROUP BY CUBE (decade, key, mode, explicit)
"""


def decade_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.decade_profile(read_table(spark, base_dir, "year_stats"))


DECADE_PROFILE_SQL = f"""
SELECT {_DECADE} AS decade, {", ".join(f"avg({c}) AS {c}" for c in MEAN_FEATURES)}, count(*) AS qtd
FROM year_stats GROUP BY 1
"""


def decade_profile_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.decade_profile_weighted(current_catalog(spark, base_dir, _YEAR_MEANS))


DECADE_PROFILE_WEIGHTED_SQL = f"""
SELECT {_DECADE} AS decade, count(*) AS tracks, {_MEANS}
FROM ({current_catalog_sql(_YEAR_MEANS)}) WHERE year IS NOT NULL GROUP BY 1
"""


def year_profile_from_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.year_profile(current_catalog(spark, base_dir, _YEAR_MEANS))


YEAR_PROFILE_FROM_TRACKS_SQL = f"""
SELECT year, count(*) AS tracks, {_MEANS}
FROM ({current_catalog_sql(_YEAR_MEANS)}) WHERE year IS NOT NULL GROUP BY 1
"""


def explicit_share_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.explicit_share_by_decade(current_catalog(spark, base_dir, ["year", "explicit"]))


EXPLICIT_SHARE_BY_DECADE_SQL = f"""
SELECT decade, tracks, explicit_tracks, explicit_tracks / tracks AS share FROM (
  SELECT {_DECADE} AS decade, count(*) AS tracks, count(*) FILTER (WHERE explicit = 1) AS explicit_tracks
  FROM ({current_catalog_sql(['year', 'explicit'])}) WHERE year IS NOT NULL AND explicit IS NOT NULL GROUP BY 1)
"""


def feature_trends_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.feature_trends(read_table(spark, base_dir, "year_stats"), "year", ["duration_ms", *an.TREND_FEATURES])


FEATURE_TRENDS_BY_YEAR_SQL = """
SELECT year, feature, CAST(value AS DOUBLE) AS value FROM (
  UNPIVOT (SELECT year, duration_ms, acousticness, danceability, energy, instrumentalness, liveness,
                  speechiness, valence FROM year_stats)
  ON duration_ms, acousticness, danceability, energy, instrumentalness, liveness, speechiness, valence
  INTO NAME feature VALUE value)
"""


def feature_trends_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.feature_trends(decade_profile(spark, base_dir), "decade", an.TREND_FEATURES)


FEATURE_TRENDS_BY_DECADE_SQL = f"""
SELECT decade, feature, value FROM (
  UNPIVOT ({DECADE_PROFILE_SQL})
  ON acousticness, danceability, energy, instrumentalness, liveness, speechiness, valence
  INTO NAME feature VALUE value)
"""


def top_tracks_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_tracks_per_year(current_catalog(spark, base_dir, _TOP_TRACK_COLUMNS))


TOP_TRACKS_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, id, name, {CLEAN_ARTISTS_SQL} AS artists, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY popularity DESC, id) AS rank
  FROM ({current_catalog_sql(_TOP_TRACK_COLUMNS)}) WHERE year IS NOT NULL AND popularity IS NOT NULL)
WHERE rank <= 10
"""


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    current = current_catalog(spark, base_dir, RECOMMENDER_FEATURES)
    complete = drop_incomplete(current, RECOMMENDER_FEATURES)
    return an.feature_correlations(complete, RECOMMENDER_FEATURES)


# ---------------------------------------------------------------- artists


def artist_track_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.artist_track_counts(current_catalog(spark, base_dir, ["artists"]))


_CREDITS_SQL = f"SELECT id, unnest({_ARTIST_LIST}) AS artist FROM ({current_catalog_sql(['artists'])})"

ARTIST_TRACK_COUNTS_SQL = f"SELECT artist, count(*) AS tracks FROM ({_CREDITS_SQL}) GROUP BY artist"


def approx_distinct_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.approx_distinct_artists(current_catalog(spark, base_dir, ["artists"]))


def artist_collaborations(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.artist_collaborations(current_catalog(spark, base_dir, ["artists"]))


ARTIST_COLLABORATIONS_SQL = f"""
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS tracks
FROM ({_CREDITS_SQL}) a JOIN ({_CREDITS_SQL}) b ON a.id = b.id AND a.artist < b.artist
GROUP BY 1, 2
"""


def artist_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.artist_feature_profile(current_catalog(spark, base_dir, _ARTIST_MEANS))


ARTIST_FEATURE_PROFILE_SQL = f"""
SELECT artist, count(*) AS tracks, {_MEANS}
FROM (SELECT c.artist, t.* FROM ({_CREDITS_SQL}) c JOIN ({current_catalog_sql(_ARTIST_MEANS)}) t USING (id))
GROUP BY artist
"""


def top_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_artists(read_table(spark, base_dir, "artist_stats"))


TOP_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, replace(artists, '"', '')) AS INTEGER) AS rank,
       replace(artists, '"', '') AS artists, count
FROM artist_stats ORDER BY count DESC, replace(artists, '"', '') LIMIT 10
"""


def genres_of_top_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.genres_of_top_artists(
        read_table(spark, base_dir, "artist_stats"), read_table(spark, base_dir, "artist_genres")
    )


GENRES_OF_TOP_ARTISTS_SQL = f"""
SELECT genres, replace(artists, '"', '') AS artists FROM artist_genres
WHERE replace(artists, '"', '') IN (SELECT artists FROM ({TOP_ARTISTS_SQL}))
"""


def reconcile_artist_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.reconcile_artist_counts(read_table(spark, base_dir, "artist_stats"), current_catalog(spark, base_dir, ["artists"]))


RECONCILE_ARTIST_COUNTS_SQL = f"""
WITH p AS (SELECT replace(artists, '"', '') AS artist, CAST(sum(count) AS BIGINT) AS provider_count
           FROM artist_stats GROUP BY 1),
     c AS ({ARTIST_TRACK_COUNTS_SQL})
SELECT coalesce(p.artist, c.artist) AS artist, p.provider_count,
       coalesce(c.tracks, 0) AS catalog_tracks, coalesce(c.tracks, 0) - p.provider_count AS difference
FROM p FULL OUTER JOIN c ON p.artist = c.artist
"""


def reconcile_year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.reconcile_year_stats(read_table(spark, base_dir, "year_stats"), current_catalog(spark, base_dir, _YEAR_MEANS))


_FEATURE_LIST = ", ".join(MEAN_FEATURES)
RECONCILE_YEAR_STATS_SQL = f"""
WITH yp AS ({YEAR_PROFILE_FROM_TRACKS_SQL}),
     ys AS (SELECT year, {_FEATURE_LIST} FROM year_stats),
     p AS (SELECT year, feature, CAST(value AS DOUBLE) AS provider_value FROM (
             UNPIVOT ys ON {_FEATURE_LIST} INTO NAME feature VALUE value)),
     c AS (SELECT year, feature, value AS catalog_value
           FROM yp UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATURE_LIST})))
SELECT coalesce(p.year, c.year) AS year, coalesce(p.feature, c.feature) AS feature, provider_value,
       catalog_value, catalog_value - provider_value AS difference
FROM p FULL OUTER JOIN c ON p.year = c.year AND p.feature = c.feature
"""


# ---------------------------------------------------------------- genres


def top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.genre_list_ranking(read_table(spark, base_dir, "artist_genres"), 0, 10)


def _genre_rank_sql(first: int, last: int) -> str:
    return f"""
SELECT CAST(rank AS INTEGER) AS rank, genres, qtd FROM (
  SELECT row_number() OVER (ORDER BY qtd DESC, genres) - 1 AS rank, genres, qtd
  FROM (SELECT genres, count(*) AS qtd FROM artist_genres GROUP BY genres))
WHERE rank BETWEEN {first} AND {last}
"""


TOP_GENRES_SQL = _genre_rank_sql(0, 10)


def top_genres_after_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.genre_list_ranking(read_table(spark, base_dir, "artist_genres"), 1, 11)


TOP_GENRES_AFTER_LEADER_SQL = _genre_rank_sql(1, 11)


def artists_in_top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    ag = read_table(spark, base_dir, "artist_genres")
    return an.artists_in_genre_lists(ag, an.genre_list_ranking(ag, 1, 11))


ARTISTS_IN_TOP_GENRES_SQL = f"""
SELECT genres, replace(artists, '"', '') AS artists FROM artist_genres
WHERE genres IN (SELECT genres FROM ({TOP_GENRES_AFTER_LEADER_SQL}))
"""


def artists_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.artists_per_genre(read_table(spark, base_dir, "artist_genres"))


_ARTIST_GENRE_SQL = f"""
SELECT DISTINCT replace(artists, '"', '') AS artist, unnest({_GENRE_LIST}) AS genre FROM artist_genres
"""

ARTISTS_PER_GENRE_SQL = f"SELECT genre, count(DISTINCT artist) AS artists FROM ({_ARTIST_GENRE_SQL}) GROUP BY genre"


def genre_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.genre_feature_profile(current_catalog(spark, base_dir, _ARTIST_MEANS), read_table(spark, base_dir, "artist_genres"))


_TRACK_GENRES_SQL = f"""
SELECT DISTINCT c.id, g.genre FROM ({_CREDITS_SQL}) c JOIN ({_ARTIST_GENRE_SQL}) g ON c.artist = g.artist
"""

GENRE_FEATURE_PROFILE_SQL = f"""
SELECT genre, count(*) AS tracks, {_MEANS}
FROM (SELECT tg.genre, t.* FROM ({_TRACK_GENRES_SQL}) tg JOIN ({current_catalog_sql(_ARTIST_MEANS)}) t USING (id))
GROUP BY genre
"""


def genre_decade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.genre_decade_counts(current_catalog(spark, base_dir, ["artists", "year"]), read_table(spark, base_dir, "artist_genres"))


GENRE_DECADE_COUNTS_SQL = f"""
SELECT tg.genre, {_DECADE} AS decade, count(*) AS tracks
FROM ({_TRACK_GENRES_SQL}) tg JOIN ({current_catalog_sql(['artists', 'year'])}) t USING (id)
WHERE year IS NOT NULL GROUP BY 1, 2
"""

FEATURE_CORRELATIONS_PAIRS = [
    (a, b) for i, a in enumerate(RECOMMENDER_FEATURES) for b in RECOMMENDER_FEATURES[i + 1 :]
]
_COMPLETE_CURRENT_SQL = f"""
SELECT * FROM ({current_catalog_sql(RECOMMENDER_FEATURES)}) WHERE {" AND ".join(
    f"{c} IS NOT NULL AND NOT {nan_sql(c)}" for c in RECOMMENDER_FEATURES)}
"""
FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN count(*) < 2 OR stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL "
    f"ELSE corr({a}, {b}) END AS correlation FROM ({_COMPLETE_CURRENT_SQL})"
    for a, b in FEATURE_CORRELATIONS_PAIRS
)
