"""Where jobs keep the tables and models they write.

Every stored artefact lives under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder. Each
input folder gets its own namespace, so two catalogs never share a model.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Layout of the stored tables and models; a new layout never reads an old one.
LAYOUT = "layout-4"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context). Only a local-mode session without one gets a fresh temporary
    folder, as tests do; a cluster session without the setting is an error,
    because a machine-local folder is not visible to all executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="cadenza-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(base_dir: str) -> str:
    """A short stable name for an input folder."""
    norm = os.path.normpath(str(base_dir))
    tail = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    return f"{safe}-{digest}"


def store_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Path of a stored table or model belonging to the input ``base_dir``."""
    return "/".join([checkpoint_root(spark), "cadenza", LAYOUT, dataset_key(base_dir), *parts])


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, for a result that one job uses
    several times. It cuts the lineage: a lost executor costs only the tasks that read it."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cadenza/scratch/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
