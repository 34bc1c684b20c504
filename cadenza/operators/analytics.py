"""Catalog analytics: counts and profiles by year, decade, artist and genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.text import clean_artists, decade, parse_list, strip_double_quotes
from cadenza.operators.catalog import MEAN_FEATURES

# The seven audio features the trend lines follow.
TREND_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "speechiness",
    "valence",
]


def _mean_skipping_nan(c: str) -> Column:
    """Mean that skips NULL and NaN; NULL when no value remains."""
    v = F.col(c).cast("double")
    return F.avg(F.when(~F.isnan(v), v)).alias(c)


def feature_means(features: list[str] = MEAN_FEATURES) -> list[Column]:
    return [_mean_skipping_nan(c) for c in features]


# ---------------------------------------------------------------- years, decades


def year_counts(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )


def decade_counts(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("year").isNotNull())
        .groupBy(decade("year").alias("decade"))
        .agg(F.count(F.lit(1)).alias("qtd"))
    )


CUBE_DIMENSIONS = ["decade", "key", "mode", "explicit"]


def catalog_cube(current: DataFrame) -> DataFrame:
    """Tracks and their mean popularity for every combination of decade, key, mode and explicit,
    with all subtotals. ``grouped_by`` names the dimensions of a row, which tells a group of
    NULL values from a subtotal.

    The catalog is counted once by all four; the sixteen groupings are made from those counts.
    """
    finest = current.groupBy(decade("year").alias("decade"), *CUBE_DIMENSIONS[1:]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("popularity").alias("total"), F.count("popularity").alias("known")
    )
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS]
    cube = finest.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *names).alias("grouped_by"),
        F.sum("n").alias("tracks"),
        (F.sum("total") / F.nullif(F.sum("known"), F.lit(0))).alias("popularity"),
    )
    return cube.where("tracks > 0").select("grouped_by", *CUBE_DIMENSIONS, "tracks", "popularity")


def year_profile(current: DataFrame) -> DataFrame:
    """Tracks and NaN-skipping feature means per year, from the catalog."""
    return (
        current.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("tracks"), *feature_means())
    )


def decade_profile_weighted(current: DataFrame) -> DataFrame:
    """Per-decade means where every track weighs the same."""
    return (
        current.where(F.col("year").isNotNull())
        .groupBy(decade("year").alias("decade"))
        .agg(F.count(F.lit(1)).alias("tracks"), *feature_means())
    )


def decade_profile(by_year: DataFrame) -> DataFrame:
    """Plain mean of yearly means per decade (each year weighs the same), and
    ``qtd``, the number of years behind it."""
    return by_year.groupBy(decade("year").alias("decade")).agg(
        *[F.avg(c).alias(c) for c in MEAN_FEATURES], F.count(F.lit(1)).alias("qtd")
    )


def explicit_share_by_decade(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("year").isNotNull() & F.col("explicit").isNotNull())
        .groupBy(decade("year").alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count_if(F.col("explicit") == 1).alias("explicit_tracks"),
        )
        .withColumn("share", F.col("explicit_tracks") / F.col("tracks"))
    )


def feature_trends(df: DataFrame, period: str, features: list[str]) -> DataFrame:
    """Long form ``(period, feature, value)`` of the chosen columns."""
    return df.select(period, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        [period], features, "feature", "value"
    )


def top_tracks_per_year(current: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular tracks of each year, ties by id.

    ``row_number() <= k`` over a window per year is planned with a group
    limit, so each map task forwards at most k rows per year to the shuffle,
    even for a year that holds a large share of the catalog.
    """
    w = Window.partitionBy("year").orderBy(F.desc("popularity"), F.asc("id"))
    return (
        current.where(F.col("year").isNotNull() & F.col("popularity").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "year",
            F.col("rank").cast("int"),
            "id",
            "name",
            clean_artists("artists").alias("artists"),
            "popularity",
        )
    )


# ---------------------------------------------------------------- artists


def artist_credits(current: DataFrame, *keep: str) -> DataFrame:
    """One row per (track, credited artist), each artist once per track.

    Duplicates inside a list are removed with ``array_distinct`` before the
    explode, so no shuffle is needed to make the pairs unique.
    """
    return current.select(
        "id", *keep, F.explode(F.array_distinct(parse_list("artists"))).alias("artist")
    )


def artist_track_counts(current: DataFrame) -> DataFrame:
    """Tracks per individual artist. A very frequent artist is handled by
    map-side partial aggregation, so its rows never meet in one task."""
    return artist_credits(current).groupBy("artist").agg(F.count(F.lit(1)).alias("tracks"))


def approx_distinct_artists(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of different artists."""
    return artist_credits(current).agg(
        F.approx_count_distinct("artist", rsd).cast("bigint").alias("artists_estimate")
    )


def artist_feature_profile(current: DataFrame) -> DataFrame:
    credits = artist_credits(current, *MEAN_FEATURES)
    return credits.groupBy("artist").agg(F.count(F.lit(1)).alias("tracks"), *feature_means())


def artist_collaborations(current: DataFrame) -> DataFrame:
    """Unordered pairs of artists credited together, with shared tracks.

    Pairs are generated per track from its sorted, de-duplicated artist list
    (n artists give n(n-1)/2 pairs), then counted with a partially aggregated
    shuffle on the pair.
    """
    artists = F.array_sort(F.array_distinct(parse_list("artists")))
    pairs = F.flatten(
        F.transform(
            artists,
            lambda a, i: F.transform(
                F.slice(artists, i + 2, F.greatest(F.size(artists) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")),
            ),
        )
    )
    return (
        current.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.artist_a").alias("artist_a"), F.col("p.artist_b").alias("artist_b"))
        .agg(F.count(F.lit(1)).alias("tracks"))
    )


def provider_names(df: DataFrame) -> DataFrame:
    """Provider files wrap some names in double quotes; drop them."""
    return df.withColumn("artists", strip_double_quotes("artists"))


def top_artists(artist_stats: DataFrame, k: int = 10) -> DataFrame:
    """The k largest provider counts, ties by stripped name (code point order).

    The sort and limit run as a top-k (each task keeps k rows); the rank is
    numbered over those k rows only.
    """
    top = provider_names(artist_stats).orderBy(F.desc("count"), F.asc("artists")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("artists"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artists", "count")


def genres_of_top_artists(artist_stats: DataFrame, artist_genres: DataFrame, k: int = 10) -> DataFrame:
    """Genre lists of the top artists: a semi join against a k-row table."""
    top = top_artists(artist_stats, k).select("artists")
    return (
        provider_names(artist_genres)
        .join(F.broadcast(top), "artists", "left_semi")
        .select("genres", "artists")
    )


def genre_list_ranking(artist_genres: DataFrame, first: int, last: int) -> DataFrame:
    """Whole genre strings by row count, ranks ``first``..``last`` inclusive,
    counting from 0; ties by the string in code point order."""
    counts = artist_genres.groupBy("genres").agg(F.count(F.lit(1)).alias("qtd"))
    sliced = counts.orderBy(F.desc("qtd"), F.asc("genres")).limit(last + 1)
    w = Window.orderBy(F.desc("qtd"), F.asc("genres"))
    ranked = sliced.select((F.row_number().over(w) - 1).cast("int").alias("rank"), "genres", "qtd")
    return ranked.where(F.col("rank") >= first)


def artists_in_genre_lists(artist_genres: DataFrame, lists: DataFrame) -> DataFrame:
    """Artists (quotes stripped) whose whole genre string is one of ``lists``."""
    return (
        provider_names(artist_genres)
        .join(F.broadcast(lists.select("genres")), "genres", "left_semi")
        .select("genres", "artists")
    )


def artist_genre_pairs(artist_genres: DataFrame) -> DataFrame:
    """Distinct (artist, genre): names without quotes, genres split from the list."""
    return (
        provider_names(artist_genres)
        .select("artists", F.explode(F.array_distinct(parse_list("genres"))).alias("genre"))
        .distinct()
    )


def artists_per_genre(artist_genres: DataFrame) -> DataFrame:
    return artist_genre_pairs(artist_genres).groupBy("genre").agg(F.count(F.lit(1)).alias("artists"))


def track_genres(current: DataFrame, artist_genres: DataFrame, *keep: str) -> DataFrame:
    """Distinct (track id, genre) reached through the track's credited
    artists, carrying the track columns ``keep``.

    The join key is the artist; a very frequent artist is a skewed key, which
    adaptive execution splits (skew join) rather than sending to one task.
    """
    pairs = artist_genre_pairs(artist_genres).withColumnRenamed("artists", "artist")
    return (
        artist_credits(current, *keep)
        .join(pairs, "artist")
        .select("id", "genre", *keep)
        .dropDuplicates(["id", "genre"])
    )


def genre_feature_profile(current: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Tracks and NaN-skipping feature means per genre, each track once per
    genre however many of its artists carry it."""
    return (
        track_genres(current, artist_genres, *MEAN_FEATURES)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("tracks"), *feature_means())
    )


def genre_decade_counts(current: DataFrame, artist_genres: DataFrame) -> DataFrame:
    dated = current.where(F.col("year").isNotNull()).withColumn("decade", decade("year"))
    return (
        track_genres(dated, artist_genres, "decade")
        .groupBy("genre", "decade")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )


# ---------------------------------------------------------------- reconciliation


def reconcile_artist_counts(artist_stats: DataFrame, current: DataFrame) -> DataFrame:
    provider = (
        provider_names(artist_stats)
        .groupBy(F.col("artists").alias("artist"))
        .agg(F.sum("count").alias("provider_count"))
    )
    catalog = artist_track_counts(current).withColumnRenamed("tracks", "catalog_tracks")
    both = provider.join(catalog, "artist", "full_outer")
    return both.select(
        "artist",
        "provider_count",
        F.coalesce("catalog_tracks", F.lit(0)).alias("catalog_tracks"),
        (F.coalesce("catalog_tracks", F.lit(0)) - F.col("provider_count")).alias("difference"),
    )


def reconcile_year_stats(year_stats: DataFrame, current: DataFrame) -> DataFrame:
    provider = feature_trends(year_stats, "year", MEAN_FEATURES).withColumnRenamed(
        "value", "provider_value"
    )
    catalog = feature_trends(year_profile(current), "year", MEAN_FEATURES).withColumnRenamed(
        "value", "catalog_value"
    )
    both = provider.join(catalog, ["year", "feature"], "full_outer")
    return both.select(
        "year",
        "feature",
        "provider_value",
        "catalog_value",
        (F.col("catalog_value") - F.col("provider_value")).alias("difference"),
    )


def feature_correlations(rows: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every feature pair, ``feature_a`` before
    ``feature_b`` in the given order; NULL for a constant feature or fewer
    than two rows.

    MLlib computes the whole matrix in one tree aggregation (a Gramian the
    size of the feature list); only that small matrix reaches the driver.
    """
    from pyspark import StorageLevel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = rows.sparkSession
    vectors = VectorAssembler(inputCols=features, outputCol="_v").transform(
        rows.select(*[F.col(c).cast("double").alias(c) for c in features])
    ).select("_v").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        enough = vectors.limit(2).count() == 2
        matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray() if enough else None
    finally:
        vectors.unpersist()
    out = []
    for i, a in enumerate(features):
        for j in range(i + 1, len(features)):
            r = None if matrix is None else float(matrix[i][j])
            out.append((a, features[j], None if r is None or r != r else r))
    return spark.createDataFrame(out, "feature_a string, feature_b string, correlation double")
