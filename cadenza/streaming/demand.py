"""Hourly seed demand, counted as requests stream in.

A request counts in the hour it was made (``requested_at``), however late it
arrives. Each micro-batch keeps the first copy of every request id, drops ids
counted by earlier epochs, resolves seeds against the index rows, and writes
its per-hour counts as an epoch delta. The current counts are the sum of the
deltas per hour and seed, so a late row raises the count of its own, past
hour; a replayed epoch replaces its own delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.times import utc_hour
from cadenza.operators import recommend as rec
from cadenza.sources.upsert import table_exists
from cadenza.streaming.common import earlier_epochs, epoch_path, read_landing, run_batches
from cadenza.streaming.requests import SEED_REQUESTS_SCHEMA


def hourly_counts(requests: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Distinct requests per (hour made, seed id); requests without a seed
    are left out. ``requests`` must hold one row per request id."""
    resolved = rec.resolve_request_seeds(requests, index_rows).where(F.col("seed").isNotNull())
    return resolved.groupBy(
        utc_hour("requested_at").alias("window_start"), F.col("seed").alias("id")
    ).agg(F.count_distinct("request_id").alias("requests"))


def seed_demand(requests: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Hourly demand over a whole request log."""
    return hourly_counts(rec.first_arrivals(requests), index_rows)


def start_demand_counts(
    spark: SparkSession,
    landing_dir: str,
    index_rows: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        firsts = rec.first_arrivals(batch)
        counted = earlier_epochs(session, f"{output_dir}/counted", epoch_id)
        if counted is not None:
            firsts = firsts.join(counted.select("request_id"), "request_id", "left_anti")
        firsts.write.mode("overwrite").parquet(epoch_path(f"{output_dir}/staging", epoch_id))
        fresh = session.read.parquet(epoch_path(f"{output_dir}/staging", epoch_id))
        hourly_counts(fresh, index_rows).write.mode("overwrite").parquet(
            epoch_path(f"{output_dir}/deltas", epoch_id)
        )
        fresh.select("request_id").write.mode("overwrite").parquet(epoch_path(f"{output_dir}/counted", epoch_id))

    stream = read_landing(spark, landing_dir, SEED_REQUESTS_SCHEMA, files_per_batch)
    return run_batches(stream, handle, checkpoint_dir, available_now)


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Counts so far: epoch deltas summed per hour and seed."""
    path = f"{output_dir}/deltas"
    if not table_exists(spark, path):
        return spark.createDataFrame([], "window_start timestamp, id string, requests bigint")
    return (
        spark.read.parquet(path)
        .groupBy("window_start", "id")
        .agg(F.sum("requests").cast("bigint").alias("requests"))
    )
