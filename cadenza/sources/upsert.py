"""Keyed upserts into a stored Parquet table, without a table format.

The stored table only grows: an upsert appends its rows, and a read keeps the newest
version of every key. Nothing stored is ever replaced or removed, so a write that stops
half way loses no row, applying it again completes it, and a result that was handed out
can still be read after later upserts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def newest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, ties broken by the other
    columns so the pick is deterministic. Partially aggregated shuffle."""
    rest = [c for c in rows.columns if c != key and c not in order]
    best = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in rows.columns if c != key]).select(*rows.columns)


def current_rows(spark: SparkSession, path: str, key: str, order: list[str]) -> DataFrame:
    """The newest version of every key in the table at ``path``."""
    return newest_per_key(spark.read.parquet(path), key, order)


def upsert(
    spark: SparkSession, updates: DataFrame, path: str, key: str, order: list[str], compare: bool = True
) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: per key, the row that is greatest by
    ``order`` wins, whether stored or new. Returns the table's current rows.

    With ``compare``, rows that are stored already aren't stored again, so a repeated load
    leaves the table as it is. Without it, a small batch is appended unread.
    """
    fresh = newest_per_key(updates, key, order)
    if compare and table_exists(spark, path):
        fresh = fresh.subtract(spark.read.parquet(path).select(*fresh.columns))
    fresh.write.mode("append").parquet(path)
    return current_rows(spark, path, key, order).select(*updates.columns)
