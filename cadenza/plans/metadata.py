"""Metadata jobs: the current metadata table and what hangs off it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import metadata as md
from cadenza.plans.catalog import current_catalog, current_catalog_sql
from cadenza.sources.storage import store_path
from cadenza.sources.tables import read_table
from cadenza.sources.upsert import newest_per_key, upsert

_DECADE = "CAST(year - ((year % 10) + 10) % 10 AS VARCHAR) || 's'"


def meta_table_path(spark: SparkSession, base_dir: str) -> str:
    return store_path(spark, base_dir, "track_meta_current")


def merge_track_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the newest usable lookup of every id into the stored metadata
    table; re-running with the same log leaves it unchanged."""
    usable = md.usable_lookups(read_table(spark, base_dir, "track_meta"))
    return upsert(spark, usable, meta_table_path(spark, base_dir), "id", ["fetched_at"])


# The newest usable lookup per id, in DuckDB SQL.
MERGE_TRACK_META_SQL = """
SELECT id, fetched_at, name, album_name, image_count, cover_url FROM (
  SELECT id, fetched_at,
         json_extract_string(payload, '$.name') AS name,
         json_extract_string(payload, '$.album.name') AS album_name,
         CAST(coalesce(json_array_length(payload, '$.album.images'), 0) AS INTEGER) AS image_count,
         json_extract_string(payload, '$.album.images[1].url') AS cover_url,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
  FROM track_meta
  WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT')
WHERE rn = 1
"""


def current_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest usable lookup of every id, straight from the log; stores nothing."""
    return newest_per_key(md.usable_lookups(read_table(spark, base_dir, "track_meta")), "id", ["fetched_at"])


def enrich_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return md.enrich(current_catalog(spark, base_dir, ["name"]), current_meta(spark, base_dir))


ENRICH_TRACKS_SQL = f"""
SELECT c.id, c.name, m.name AS meta_name, m.cover_url, m.fetched_at
FROM ({current_catalog_sql(["name"])}) c LEFT JOIN ({MERGE_TRACK_META_SQL}) m ON c.id = m.id
"""


def meta_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return md.meta_coverage(current_catalog(spark, base_dir, ["year"]), current_meta(spark, base_dir))


META_COVERAGE_SQL = f"""
SELECT {_DECADE} AS decade, count(*) AS tracks, count(m.id) AS with_meta, count(m.cover_url) AS with_cover
FROM ({current_catalog_sql(["year"])}) c LEFT JOIN ({MERGE_TRACK_META_SQL}) m ON c.id = m.id
WHERE year IS NOT NULL GROUP BY 1
"""
