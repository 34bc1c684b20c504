"""Exact duplicates by naming blocks.

A text without its white space is cut into blocks of ``BLOCK`` bytes. The distinct
blocks are sorted and numbered, so two blocks have the same number only if they have
the same bytes. Pairs of neighbouring numbers are then sorted and numbered in turn,
which halves a document's sequence each time, until one number is left: the
document's identity. Only DataFrame functions are used.

Text is shuffled once, to find the distinct blocks. Blocks look up their number by a
128-bit key; the keys are checked to be free of collisions before they are used, and
made anew with another seed otherwise.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.scratch import stored

BLOCK = 4096


def _squeezed(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def _blocks(squeezed: str) -> Column:
    """The blocks of a text as an array; an empty text has one empty block."""
    return F.expr(
        f"transform(sequence(0, greatest(0, (octet_length({squeezed}) - 1) div {BLOCK})),"
        f" i -> substring(cast({squeezed} as binary), cast(i * {BLOCK} + 1 as int), {BLOCK}))"
    )


def _keys(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed), block).alias("k"), F.xxhash64(F.lit(2 * seed + 1), block).alias("l")]


def _numbered(distinct: DataFrame) -> DataFrame:
    """Distinct rows in sorted order within each partition, with a number each."""
    return distinct.sortWithinPartitions(*distinct.columns).withColumn("name", F.monotonically_increasing_id())


def _first_names(rows: DataFrame, seed: int) -> DataFrame:
    block = rows.select(F.explode(_blocks("squeezed")).alias("block")).distinct()
    return stored(_numbered(block).select(*_keys(F.col("block"), seed), "name"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every document, and which of them stays.

    Reads ``doc_id`` and ``text``; texts are equal if they are after white space is
    deleted, and a null text counts as empty. Of a group, the row with the most
    characters in its original text stays, then the one with the smallest id (rows
    without an id come last), then any one of rows that agree in both. Returns a row
    for each input row: ``doc_id, keep_id, group_size, kept, text_sha256`` (of the text
    without white space) and ``text_key``, a hash of the original text.
    """
    rows = docs.select(F.col("doc_id"), F.col("text"), _squeezed(F.col("text")).alias("squeezed"))
    for seed in count():
        names = _first_names(rows, seed)
        if names.count() == names.select("k", "l").distinct().count():
            break
    keys = F.transform(_blocks("squeezed"), lambda b: F.struct(*_keys(b, seed)))
    documents = stored(
        rows.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("length"),
            F.xxhash64("text").alias("text_key"),
            F.sha2("squeezed", 256).alias("text_sha256"),
            keys.alias("keys"),
        )
    )
    sequence = (
        documents.select("row", F.size("keys").alias("left"), F.posexplode("keys").alias("at", "key"))
        .select("row", "left", "at", "key.k", "key.l")
        .join(names, ["k", "l"])
        .select("row", "left", "at", "name")
    )
    done, level = None, 0
    while True:
        sequence = stored(sequence)
        whole = sequence.where("left = 1").select("row", F.lit(level).alias("level"), "name")
        done = whole if done is None else done.union(whole)
        sequence = sequence.where("left > 1")
        if sequence.isEmpty():
            break
        # An odd last number has no neighbour and pairs with -1.
        pairs = sequence.groupBy("row", "left", F.expr("at div 2").alias("at")).agg(
            F.max(F.expr("if(at % 2 = 0, name, -1)")).alias("k"), F.max(F.expr("if(at % 2 = 1, name, -1)")).alias("l")
        )
        names = stored(_numbered(pairs.select("k", "l").distinct()))
        sequence = pairs.join(names, ["k", "l"]).select("row", F.expr("int((left + 1) div 2)").alias("left"), "at", "name")
        level += 1
    named = documents.drop("keys").join(done, "row")
    order = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = named.groupBy("level", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "text_key",
    )
