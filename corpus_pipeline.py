"""Prepares the documents of a folder for training: filters, removes copies, encodes.

Each stage takes ``(spark, docs, base_dir)`` and works on what the one before it kept.
``run`` writes the result of every stage to the shared folder of the session and reads it
again, so a lost executor never costs more than the tasks of the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import queries
from cadenza.llm.decontamination import benchmark_passages
from cadenza.llm.exact_duplicates import exact_duplicates
from cadenza.llm.near_duplicates import near_duplicates
from cadenza.llm.scratch import stored
from cadenza.llm.toxicity import with_toxicity
from cadenza.sources.tables import read_table


def _new_names(docs: DataFrame, *names: str) -> list[str]:
    """The names with as many underscores as keep them apart from the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    pad = "_"
    while any(f"{pad}{n}" in taken for n in names):
        pad += "_"
    return [f"{pad}{n}" for n in names]


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not. Empty and null texts stay."""
    (score,) = _new_names(docs, "score")
    model = queries.toxicity_model(spark, base_dir)
    return with_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group that is equal but for white space, and one of rows that
    repeat both id and text. Null and empty texts are a group."""
    key, text = _new_names(docs, "id", "text")
    kept = exact_duplicates(docs).where("kept").select(F.xxhash64("doc_id").alias(key), F.col("text_key").alias(text))
    named = docs.withColumns({key: F.xxhash64("doc_id"), text: F.xxhash64("text")})
    return named.join(kept, [key, text], "left_semi").dropDuplicates([key, text]).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the first document of each component that shares 80 % of its runs of five words.
    Documents without an id or without words stay."""
    dropped = near_duplicates(docs, shingle=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold ten successive words, or all of fewer, of a benchmark item.
    Documents without an id stay, as their passages can't be told from those of others."""
    found = benchmark_passages(docs, read_table(spark, base_dir, "benchmark"), window=10)
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The tokens of every document that is left, checked by decoding them."""
    return queries.encode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("sentence pieces", as_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded documents that pass all stages."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
