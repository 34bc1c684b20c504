"""Catalog jobs: cleaning, current versions, labels, profiles and quality.

Every job takes the Spark session and the folder holding the input tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame. Jobs that store a
table write it under the session's shared checkpoint folder and return a
scan of what they wrote.

The ``*_SQL`` constants state, in DuckDB SQL over the same tables, what the
job beside them returns; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog as cat
from cadenza.operators import profiling, quality
from cadenza.operators.features import RECOMMENDER_FEATURES
from cadenza.sources.storage import store_path
from cadenza.sources.tables import read_exact_csv, read_table, write_exact_csv, write_parquet


def tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracks")


def current_catalog(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current catalog: newest delivered version of every track id,
    carrying only ``columns`` (all by default) besides id and loaded_at."""
    return cat.latest_versions(tracks(spark, base_dir), columns)


def current_catalog_sql(columns: list[str] | None = None) -> str:
    """The current catalog in DuckDB SQL, for the expected-result queries. Rows
    tied on loaded_at are ordered by the carried columns, as the job's
    maximum over them does."""
    wanted = set(columns) if columns is not None else set(cat.TRACK_COLUMNS)
    rest = [c for c in cat.TRACK_COLUMNS if c not in ("id", "loaded_at") and c in wanted]
    order = ", ".join(["loaded_at DESC", *[f"{c} DESC NULLS LAST" for c in rest]])
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT id, loaded_at{"".join(", " + c for c in rest)},
         row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn FROM tracks
) WHERE _rn = 1
"""


CURRENT_CATALOG_SQL = current_catalog_sql()

def nan_sql(c: str) -> str:
    """DuckDB SQL that is true when ``c`` is NaN. Compared as text, because
    Parquet row-group statistics ignore NaN and a pushed-down NaN test can
    skip the very rows it looks for."""
    return f"(CAST({c} AS VARCHAR) = 'nan')"


# Artists cleaned from list syntax, in DuckDB SQL.
CLEAN_ARTISTS_SQL = "replace(replace(replace(replace(artists, '[', ''), ']', ''), chr(39), ''), ',', ';')"


def clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed catalog rows with artists as ``A; B``, stored as Parquet
    (replacing an earlier copy); every row kept."""
    out = store_path(spark, base_dir, "clean_catalog")
    write_parquet(cat.clean_catalog(tracks(spark, base_dir)), out)
    return spark.read.parquet(out)


CLEAN_CATALOG_SQL = f"""
SELECT id, name, {CLEAN_ARTISTS_SQL} AS artists, release_date, year, acousticness, danceability,
  energy, instrumentalness, liveness, loudness, speechiness, tempo, valence, duration_ms, mode, key,
  explicit, popularity, loaded_at
FROM tracks
"""


def latest_track_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.latest_versions(tracks(spark, base_dir), with_copies=True)


def drop_incomplete_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = cat.clean_catalog(tracks(spark, base_dir))
    return cat.drop_incomplete(cleaned, cat.TRACK_COLUMNS)


DROP_INCOMPLETE_TRACKS_SQL = f"""
SELECT * FROM ({CLEAN_CATALOG_SQL})
WHERE id IS NOT NULL AND name IS NOT NULL AND artists IS NOT NULL AND release_date IS NOT NULL
  AND year IS NOT NULL AND duration_ms IS NOT NULL AND mode IS NOT NULL AND key IS NOT NULL
  AND explicit IS NOT NULL AND popularity IS NOT NULL AND loaded_at IS NOT NULL
  AND acousticness IS NOT NULL AND NOT {nan_sql('acousticness')}
  AND danceability IS NOT NULL AND NOT {nan_sql('danceability')}
  AND energy IS NOT NULL AND NOT {nan_sql('energy')}
  AND instrumentalness IS NOT NULL AND NOT {nan_sql('instrumentalness')}
  AND liveness IS NOT NULL AND NOT {nan_sql('liveness')}
  AND loudness IS NOT NULL AND NOT {nan_sql('loudness')}
  AND speechiness IS NOT NULL AND NOT {nan_sql('speechiness')}
  AND tempo IS NOT NULL AND NOT {nan_sql('tempo')}
  AND valence IS NOT NULL AND NOT {nan_sql('valence')}
"""


def label_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = cat.clean_catalog(tracks(spark, base_dir))
    return cat.label_tracks(cleaned).select("id", "artists_song")


LABEL_TRACKS_SQL = f"SELECT id, {CLEAN_ARTISTS_SQL} || ' - ' || name AS artists_song FROM tracks"


def feature_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recommender's features, read off the labelled catalog's schema."""
    labelled = cat.label_tracks(cat.clean_catalog(tracks(spark, base_dir)))
    cols = cat.feature_columns(labelled)
    return spark.createDataFrame(list(enumerate(cols, start=1)), "position int, column string")


FEATURE_COLUMNS_SQL = """
SELECT CAST(ordinal AS INTEGER) AS position, name AS "column" FROM (
  SELECT unnest(range(1, 16)) AS ordinal,
         unnest(['year', 'acousticness', 'danceability', 'energy', 'instrumentalness', 'liveness',
                 'loudness', 'speechiness', 'tempo', 'valence', 'duration_ms', 'mode', 'key',
                 'explicit', 'popularity']) AS name
  FROM (SELECT 1 FROM tracks LIMIT 1)
)
"""


def preview_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.preview(tracks(spark, base_dir), 5)


def shuffle_catalog(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return profiling.shuffle_rows(tracks(spark, base_dir), seed)


def sample_catalog_by_decade(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return profiling.sample_by_decade(current_catalog(spark, base_dir), fraction, seed)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.profile_columns(tracks(spark, base_dir))


def describe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe(tracks(spark, base_dir), RECOMMENDER_FEATURES)


def count_distinct_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.count_distinct_values(tracks(spark, base_dir), "year").withColumnRenamed(
        "distinct_values", "distinct_years"
    )


COUNT_DISTINCT_YEARS_SQL = "SELECT count(*) AS distinct_years FROM (SELECT DISTINCT year FROM tracks)"


def validate_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate(tracks(spark, base_dir))


def quarantine_bad_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking a rule, with their reasons; clean rows and quarantined
    rows are written as two tables from one pass over the input."""
    flagged = quality.with_reasons(tracks(spark, base_dir))
    out = store_path(spark, base_dir, "quality")
    split = flagged.withColumn("side", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean"))
    split.write.mode("overwrite").partitionBy("side").parquet(f"{out}/split")
    stored = spark.read.parquet(f"{out}/split")
    return stored.where(F.col("side") == "quarantine").select(*cat.TRACK_COLUMNS, "reasons")


def clean_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that passed every rule, as stored by ``quarantine_bad_tracks``."""
    stored = spark.read.parquet(f"{store_path(spark, base_dir, 'quality')}/split")
    return stored.where(F.col("side") == "clean").select(*cat.TRACK_COLUMNS)


# Spark SQL type names of the delivered catalog's columns, in table order.
TRACK_TYPES = [
    ("id", "string"),
    ("name", "string"),
    ("artists", "string"),
    ("release_date", "string"),
    ("year", "bigint"),
    *[(c, "double") for c in cat.DOUBLE_FEATURES],
    *[(c, "bigint") for c in cat.LONG_FEATURES],
    ("loaded_at", "timestamp"),
]

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS \"column\", '{t}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM tracks"
    for i, (c, t) in enumerate(TRACK_TYPES, start=1)
)

_UNIT = ["acousticness", "danceability", "energy", "instrumentalness", "liveness", "speechiness", "valence"]
_RD_Y = "TRY_CAST(substr(release_date, 1, 4) AS INTEGER)"
_RD_M = "TRY_CAST(substr(release_date, 6, 2) AS INTEGER)"
_RD_D = "TRY_CAST(substr(release_date, 9, 2) AS INTEGER)"
_LEAP = f"(({_RD_Y} % 4 = 0 AND {_RD_Y} % 100 <> 0) OR {_RD_Y} % 400 = 0)"
_DAYS = f"CASE WHEN {_RD_M} = 2 THEN CASE WHEN {_LEAP} THEN 29 ELSE 28 END WHEN {_RD_M} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
_VALID_RD = (
    "regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AND ("
    "length(release_date) = 4"
    f" OR (length(release_date) = 7 AND {_RD_M} BETWEEN 1 AND 12)"
    f" OR (length(release_date) = 10 AND {_RD_M} BETWEEN 1 AND 12 AND {_RD_D} BETWEEN 1 AND {_DAYS}))"
)


def _ok(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {nan_sql(c)})"


_RULES_SQL = {
    "null_field": " OR ".join(f"{c} IS NULL" for c in cat.CATALOG_COLUMNS),
    "nan_feature": " OR ".join(f"coalesce({nan_sql(c)}, false)" for c in cat.DOUBLE_FEATURES),
    "unit_range": " OR ".join(f"({_ok(c)} AND ({c} < 0 OR {c} > 1))" for c in _UNIT),
    "key_range": "coalesce(key < 0 OR key > 11, false)",
    "binary_flag": "coalesce(mode NOT IN (0, 1), false) OR coalesce(explicit NOT IN (0, 1), false)",
    "popularity_range": "coalesce(popularity < 0 OR popularity > 100, false)",
    "nonpositive_tempo": f"({_ok('tempo')} AND tempo <= 0)",
    "bad_release_date": f"(release_date IS NOT NULL AND NOT coalesce({_VALID_RD}, false))",
    "year_mismatch": "coalesce(regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') "
    "AND TRY_CAST(substr(release_date, 1, 4) AS BIGINT) <> year, false)",
}

VALIDATE_CATALOG_SQL = " UNION ALL ".join(
    [
        f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS failing_rows, count(*) AS total_rows FROM tracks"
        for rule, cond in _RULES_SQL.items()
    ]
    + [
        "SELECT 'duplicate_id' AS rule, count(*) FILTER (WHERE _n > 1) AS failing_rows, count(*) AS total_rows "
        "FROM (SELECT count(*) OVER (PARTITION BY id) AS _n FROM tracks)"
    ]
)


def catalog_csv_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog as other systems get it: written as CSV files and read back without loss."""
    tracks = read_table(spark, base_dir, "tracks")
    path = store_path(spark, base_dir, "csv_exchange", uuid.uuid4().hex)
    write_exact_csv(tracks, path)
    return read_exact_csv(spark, path, tracks.schema)
