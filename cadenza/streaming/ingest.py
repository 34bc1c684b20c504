"""Continuous ingest of catalog CSV deliveries.

Delivery files land as Parquet files of text lines (``file_name``,
``line_no``, ``line``, ``arrived_at``). Each micro-batch is parsed with the
same rules as the batch ingest; typed rows and quarantined lines are written
to folders named after the batch's epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cadenza.sources import csv_lines
from cadenza.sources.upsert import table_exists
from cadenza.streaming.common import epoch_path, read_landing, run_batches

CATALOG_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)


def start_catalog_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting delivery files from ``landing_dir``."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = csv_lines.parse_lines(batch).where(F.col("kind") != "skip")
        staged_path = epoch_path(f"{output_dir}/staged", epoch_id)
        parsed.write.mode("overwrite").parquet(staged_path)
        staged = batch.sparkSession.read.schema(parsed.schema).parquet(staged_path)
        csv_lines.good_rows(staged).write.mode("overwrite").parquet(epoch_path(f"{output_dir}/rows", epoch_id))
        csv_lines.bad_lines(staged).write.mode("overwrite").parquet(
            epoch_path(f"{output_dir}/quarantine", epoch_id)
        )

    stream = read_landing(spark, landing_dir, CATALOG_LINES_SCHEMA, files_per_batch)
    return run_batches(stream, handle, checkpoint_dir, available_now)


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every typed row written so far."""
    path = f"{output_dir}/rows"
    if not table_exists(spark, path):
        return spark.createDataFrame([], _rows_schema())
    return spark.read.parquet(path).select(*csv_lines.PARSED_COLUMNS)


def quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/quarantine").select(*csv_lines.QUARANTINE_COLUMNS)


def _rows_schema() -> str:
    from cadenza.operators.catalog import DOUBLE_FEATURES, LONG_FEATURES

    cols = ["file_name string", "line_no bigint", "id string", "name string", "artists string",
            "release_date string", "year bigint"]
    cols += [f"{c} double" for c in DOUBLE_FEATURES]
    cols += [f"{c} bigint" for c in LONG_FEATURES]
    cols += ["arrived_at timestamp"]
    return ", ".join(cols)
