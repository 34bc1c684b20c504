"""Keeping the metadata table current as lookups stream in.

Each micro-batch keeps the usable lookups, reduces them to the newest per
track id and upserts them into the metadata table. A batch is appended
without reading the table, and reading keeps the newest version, so lookups may
arrive in any order, and replaying a batch changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cadenza.operators.metadata import META_COLUMNS, usable_lookups
from cadenza.sources.upsert import current_rows, table_exists, upsert
from cadenza.streaming.common import read_landing, run_batches

TRACK_META_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", LongType()),
        StructField("payload", StringType()),
    ]
)


def start_meta_upserts(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        usable = usable_lookups(batch)
        if usable.limit(1).count() == 0:
            return
        upsert(batch.sparkSession, usable, table_dir, "id", ["fetched_at"], compare=False)

    stream = read_landing(spark, landing_dir, TRACK_META_SCHEMA, files_per_batch)
    return run_batches(stream, handle, checkpoint_dir, available_now)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    if not table_exists(spark, table_dir):
        return spark.createDataFrame(
            [], "id string, fetched_at timestamp, name string, album_name string, image_count int, cover_url string"
        )
    return current_rows(spark, table_dir, "id", ["fetched_at"]).select(*META_COLUMNS)
