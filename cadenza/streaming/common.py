"""Shared pieces of the streaming jobs.

Every job reads new Parquet files from a landing folder with Structured
Streaming and handles each micro-batch in ``foreachBatch``. What a batch
writes goes to a folder named after its epoch and is replaced when the
epoch is replayed after a failure, so a batch's effect is applied exactly
once even though ``foreachBatch`` itself is at-least-once. The stream's
checkpoint records which files were read, so a restarted job resumes where
it stopped and never reads a file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """New files of a landing folder as a stream, oldest first. Each delivery
    lands as its own sub-folder of Parquet files."""
    reader = spark.readStream.format("parquet").schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(f"{landing_dir}/*/*.parquet")


def epoch_path(folder: str, epoch_id: int) -> str:
    return f"{folder}/epoch={epoch_id}"


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``handler``.

    With ``available_now`` the query processes what has landed and stops,
    which suits scheduled runs; otherwise it keeps polling for new files.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def earlier_epochs(spark: SparkSession, folder: str, epoch_id: int) -> DataFrame | None:
    """Rows written by epochs before ``epoch_id`` (None when there are none).
    A replayed epoch must not see its own earlier, partial output."""
    from pyspark.sql import functions as F

    from cadenza.sources.upsert import table_exists

    if not table_exists(spark, folder):
        return None
    return spark.read.parquet(folder).where(F.col("epoch") < epoch_id)
