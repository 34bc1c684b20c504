"""The delivered track catalog: cleaning, current versions, labels, features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import clean_artists, is_nan, track_label

# The nine audio features delivered as floating point numbers.
DOUBLE_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
]
# The five integer features.
LONG_FEATURES = ["duration_ms", "mode", "key", "explicit", "popularity"]

# Catalog columns in table order, the delivery time aside.
CATALOG_COLUMNS = [
    "id",
    "name",
    "artists",
    "release_date",
    "year",
    *DOUBLE_FEATURES,
    *LONG_FEATURES,
]
TRACK_COLUMNS = [*CATALOG_COLUMNS, "loaded_at"]

# Columns that describe a track rather than measure it.
NON_FEATURE_COLUMNS = ["id", "name", "artists", "release_date", "artists_song", "loaded_at"]

# The eleven per-group means the provider's aggregate files carry.
MEAN_FEATURES = [
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
    "popularity",
]


def feature_columns(df: DataFrame) -> list[str]:
    """The recommender's numeric features: every column except the descriptive
    ones, in table order (so ``year``, ``key`` and ``popularity`` are in)."""
    return [c for c in df.columns if c not in NON_FEATURE_COLUMNS]


def cast_catalog(df: DataFrame) -> DataFrame:
    """Give the catalog its declared types: nine doubles; year and five integer
    features as bigint. Columns already of the right type are left alone; text
    goes through ``try_cast`` (junk gives NULL) and integers are truncated
    toward zero (``0.9`` gives 0, ``2.1e5`` gives 210000)."""
    types = dict(df.dtypes)
    casts = {}
    for c in DOUBLE_FEATURES:
        if c in types and types[c] != "double":
            casts[c] = F.col(c).try_cast("double")
    for c in ["year", *LONG_FEATURES]:
        if c not in types:
            continue
        if types.get(c) == "string":
            casts[c] = F.col(c).try_cast("double").try_cast("bigint")
        elif types.get(c) != "bigint":
            casts[c] = F.col(c).try_cast("bigint")
    return df.withColumns(casts) if casts else df


def clean_catalog(tracks: DataFrame) -> DataFrame:
    """Typed catalog rows with artists rewritten from list syntax to ``A; B``.

    Every row is kept, copies included; only ``artists`` changes.
    """
    return cast_catalog(tracks).withColumn("artists", clean_artists("artists")).select(*TRACK_COLUMNS)


def latest_versions(
    tracks: DataFrame, columns: list[str] | None = None, with_copies: bool = False
) -> DataFrame:
    """One row per track id: the most recently delivered version.

    A single shuffle on ``id`` with map-side partial aggregation. The maximum
    of a struct that leads with ``loaded_at`` picks the newest version; rows
    delivered at the same time are told apart by the other carried columns.
    Only ``columns`` (all catalog columns by default) are carried, so the scan
    reads just those.
    """
    wanted = set(columns) if columns is not None else set(TRACK_COLUMNS)
    rest = [c for c in TRACK_COLUMNS if c not in ("id", "loaded_at") and c in wanted]
    aggs = [F.max(F.struct("loaded_at", *rest)).alias("v")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = tracks.groupBy("id").agg(*aggs)
    select = [F.col("id")] + [F.col(f"v.{c}").alias(c) for c in TRACK_COLUMNS if c in ("loaded_at", *rest)]
    if with_copies:
        select.append(F.col("copies"))
    return out.select(*select)


def has_gap(columns: list[str], doubles: list[str]) -> F.Column:
    """True when any column is NULL or any double column is NaN."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    for c in doubles:
        cond = cond | is_nan(c)
    return cond


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column and no NaN in a double column."""
    cols = columns or [c for c in df.columns]
    doubles = [c for c, t in df.dtypes if t in ("double", "float") and c in cols]
    return df.where(~has_gap(cols, doubles))


def label_tracks(df: DataFrame) -> DataFrame:
    """Add the display label ``artists_song``."""
    return df.withColumn("artists_song", track_label("artists", "name"))


def index_rows(tracks: DataFrame) -> DataFrame:
    """Rows the recommender indexes: the current catalog, cleaned and labelled,
    keeping only rows with no NULL or NaN in the 19 catalog columns. The
    artists as delivered are kept in ``artists_raw`` (the individual names
    can only be parsed from the list syntax)."""
    current = latest_versions(tracks).withColumn("artists_raw", F.col("artists"))
    complete = drop_incomplete(clean_catalog_keep(current), CATALOG_COLUMNS)
    return label_tracks(complete)


def clean_catalog_keep(df: DataFrame) -> DataFrame:
    """``clean_catalog`` that keeps any extra columns."""
    return cast_catalog(df).withColumn("artists", clean_artists("artists"))
