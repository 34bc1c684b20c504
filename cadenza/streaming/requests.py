"""Continuous answering of recommendation requests against a stored index.

Each micro-batch keeps the first copy of every request id it holds, drops
requests that earlier epochs already handled (client retries arriving at any
later time), answers the rest with the batch recommender and records them.
Answers and handled ids are written per epoch, so a replayed epoch replaces
its own output and a restart neither loses nor repeats an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cadenza.operators import recommend as rec
from cadenza.sources.upsert import table_exists
from cadenza.streaming.common import earlier_epochs, epoch_path, read_landing, run_batches

SEED_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("seed_label", StringType()),
        StructField("seed_id", StringType()),
        StructField("k", LongType()),
    ]
)

ANSWER_COLUMNS = ["request_id", "rank", "id", "artists_song", "Dist"]


def start_request_answering(
    spark: SparkSession,
    landing_dir: str,
    index_table: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    dim: int = 6,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start answering requests that land in ``landing_dir``."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        firsts = rec.first_arrivals(batch)
        handled = earlier_epochs(session, f"{output_dir}/handled", epoch_id)
        if handled is not None:
            firsts = firsts.join(handled.select("request_id"), "request_id", "left_anti")
        firsts.select("request_id").write.mode("overwrite").parquet(
            epoch_path(f"{output_dir}/handled_staging", epoch_id)
        )
        todo = session.read.parquet(epoch_path(f"{output_dir}/handled_staging", epoch_id))
        answers = rec.recommend_for_requests(firsts.join(todo, "request_id", "left_semi"), index_table, dim)
        answers.write.mode("overwrite").parquet(epoch_path(f"{output_dir}/answers", epoch_id))
        # Marked handled only once the answers are written.
        todo.write.mode("overwrite").parquet(epoch_path(f"{output_dir}/handled", epoch_id))

    stream = read_landing(spark, landing_dir, SEED_REQUESTS_SCHEMA, files_per_batch)
    return run_batches(stream, handle, checkpoint_dir, available_now)


def answers(spark: SparkSession, output_dir: str) -> DataFrame:
    path = f"{output_dir}/answers"
    if not table_exists(spark, path):
        return spark.createDataFrame([], "request_id bigint, rank int, id string, artists_song string, Dist double")
    return spark.read.parquet(path).select(*ANSWER_COLUMNS)
