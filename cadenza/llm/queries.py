"""Corpus jobs: each reads the tables of a folder and applies one operator with fixed parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    decontamination,
    exact_duplicates,
    language,
    licenses,
    near_duplicates,
    quality,
    repeated_spans,
    sentence_pieces,
    sharding,
    toxicity,
    whitening,
)
from cadenza.llm.scratch import stored
from cadenza.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose sets of word pairs overlap by 80 % or more."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), shingle=2, percent=80)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 20 words seen earlier, and a digest of the rest."""
    kept = repeated_spans.without_repeats(read_table(spark, base_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one that stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, base_dir, "documents"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 10 words that documents share with the benchmark."""
    documents, benchmark = (read_table(spark, base_dir, t) for t in ("documents", "benchmark"))
    return decontamination.benchmark_passages(documents, benchmark, window=10)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents dealt to 24 shards of equal row counts."""
    return sharding.ring_shards(read_table(spark, base_dir, "documents"), shards=24)


def _held_out(parts: int, part: int) -> Column:
    """Marks a fixed share of the documents, by a checksum of their ids, as never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    documents, held_out = read_table(spark, base_dir, "documents"), _held_out(3, 1)
    found = language.languages(documents, language.fit_language(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is a good text, learnt from three quarters of the labels."""
    documents, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = _held_out(4, 2)
    found = quality.quality_scores(documents, quality.fit_quality(documents, labels, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """The model learnt from four fifths of the labels."""
    documents, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    return toxicity.fit_toxicity(documents, labels, ~_held_out(5, 0))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = toxicity.with_toxicity(documents, toxicity_model(spark, base_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "score", predicted)


def encode(docs: DataFrame, tokenizer_dir: str | None = None, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Tokens of documents by a model file in ``tokenizer_dir``, or in the folder that the
    environment variable TOKENIZER_DIR names."""
    return sentence_pieces.encoded(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model), best=2)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two best segmentations of each document, and how close the second comes."""
    return encode(read_table(spark, base_dir, "documents"))


# The notices that every document is searched for, besides what else states a licence.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that documents state, and how free they leave the text."""
    found = licenses.license_statements(read_table(spark, base_dir, "documents"))
    found = found.withColumn("base", F.filter("notices", lambda n: n["phrase"].isin(*BASE_NOTICES)))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("notices.label", F.flatten("identifiers.labels"))).alias("labels"),
        F.col("freedom").alias("score"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings in fixed point, on the 32 main components of all of them, with unit variance each."""
    vectors = whitening.usable_vectors(read_table(spark, base_dir, "embeddings"), "embedding")
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = stored(vectors.select("vec_id", fixed.alias("x")))
    model = whitening.fit_whitening(vectors, "x", components=32)
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    return (
        whitening.whitened(vectors, "x", model, key="vec_id")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
