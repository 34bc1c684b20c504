"""Track metadata from the lookup log: newest usable document per track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.metadata import cover_url, image_count, is_json_object, parse_document
from cadenza.functions.text import decade

META_COLUMNS = ["id", "fetched_at", "name", "album_name", "image_count", "cover_url"]


def usable_lookups(track_meta: DataFrame) -> DataFrame:
    """Successful lookups whose payload is a JSON object, with the fields the
    catalog shows. Failed and unparseable lookups are dropped here, so they
    can never replace a usable one."""
    ok = track_meta.where((F.col("status") == 200) & is_json_object("payload"))
    doc = parse_document("payload")
    return ok.select(
        "id",
        "fetched_at",
        doc["name"].alias("name"),
        doc["album"]["name"].alias("album_name"),
        image_count(doc).alias("image_count"),
        cover_url(doc).alias("cover_url"),
    )


def enrich(current: DataFrame, meta: DataFrame) -> DataFrame:
    """Every current track with its metadata (NULL when none is usable)."""
    m = meta.select("id", F.col("name").alias("meta_name"), "cover_url", "fetched_at")
    return current.select("id", "name").join(m, "id", "left")


def meta_coverage(current: DataFrame, meta: DataFrame) -> DataFrame:
    m = meta.select("id", F.lit(True).alias("_has"), F.col("cover_url").isNotNull().alias("_cover"))
    return (
        current.where(F.col("year").isNotNull())
        .select("id", decade("year").alias("decade"))
        .join(m, "id", "left")
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count_if(F.coalesce("_has", F.lit(False))).alias("with_meta"),
            F.count_if(F.coalesce("_cover", F.lit(False))).alias("with_cover"),
        )
    )
