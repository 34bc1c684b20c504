"""Intermediate tables of long jobs, in the shared folder of the session.

A written table cuts the lineage: a lost executor costs the tasks that read the
table, not the steps that made it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cadenza.sources.storage import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cadenza/scratch/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
