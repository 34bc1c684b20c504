"""Versions of a set of tables that belong together.

Each version is written to a new folder and then recorded by one small append. Readers ask for
the newest record, so they see all tables of a version or none, and a run that stops half way
leaves the last complete version as it was.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cadenza.sources.upsert import table_exists

VERSIONS = "path string, stored_at long"


def publish(spark: SparkSession, root: str, path: str) -> None:
    """Records the finished version at ``path`` as the newest below ``root``."""
    version = spark.createDataFrame([(path, time.time_ns())], VERSIONS).coalesce(1)
    version.write.mode("append").parquet(f"{root}/versions")


def newest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest finished version, if there is one."""
    if not table_exists(spark, f"{root}/versions"):
        return None
    row = spark.read.schema(VERSIONS).parquet(f"{root}/versions").orderBy(F.desc("stored_at")).first()
    return row and row["path"]
