"""Near-duplicate documents by one-permutation MinHash.

The words of a text are lower-cased (A-Z) runs of anything but white space, and a
document is the set of its runs of ``shingle`` words. One hash per shingle fills
``BANDS * ROWS`` bins with the smallest hash that falls into each; an empty bin
takes the value of another one, chosen by a fixed random probe sequence, so that
short texts get as many independent bins as long ones. Documents that agree in all
bins of a band share a bucket.

1. Documents with equal sets form a class, and only its smallest id goes on.
2. In each bucket the smallest id is the centre of a star: a bucket of n documents
   gives n - 1 candidate edges. They are confirmed on the full sets.
3. A star can miss a link between two of its points. Stars that touch form a
   group; where the confirmed edges leave a group in several parts, the parts are
   compared block by block on the full sets. Documents of one part are never
   compared with each other again.

A pair with a similarity of 0.8 shares no bucket with a probability below 1e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import tokens
from cadenza.llm.components import components
from cadenza.llm.memory import tidy
from cadenza.llm.scratch import stored

ROWS = 8
BANDS = 64
# Most documents and bytes of text in a block of the comparison of parts.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 8 << 20

_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text. A text of fewer words has its
    whole word sequence as one shingle; a text without words has none."""
    table = tokens.byte_table(tokens.WHITE_SPACE, fold_case=True)
    for row, stop, data, bounds in tokens.slices(texts):
        found = tokens.words(data, bounds, table)
        start, name = tokens.runs(found, size)
        cut = np.searchsorted(start, found.first)
        for i in range(stop - row):
            if cut[i] < cut[i + 1]:
                yield np.unique(name[cut[i] : cut[i + 1]])
            else:
                words = np.arange(found.first[i], found.first[i + 1])
                yield tokens.spans(found.name, tokens.WORD_BASE, words[:1], words[-1:] + 1)


def bins(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BANDS * ROWS`` minima for each set that isn't empty."""
    count = BANDS * ROWS
    out = np.full((len(sets), count), _EMPTY)
    for i, s in enumerate(sets):
        # The bin is the leading part of the hash, so the first of each bin is its minimum.
        at = ((s >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        out[i, at[first]] = s[first]
    full, draws = out.copy(), np.random.default_rng(3)
    row, column = np.nonzero(out == _EMPTY)
    while len(row):
        probe = draws.integers(0, count, count)
        value = full[row, probe[column]]
        out[row, column] = value
        left = value == _EMPTY
        row, column = row[left], column[left]
    return out


def _signatures(size: int):
    weight = np.random.default_rng(4).integers(1, 1 << 62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1), size))
                some = [i for i, s in enumerate(sets) if len(s)]
                band = (tokens.mix(bins([sets[i] for i in some])).reshape(-1, BANDS, ROWS) * weight).sum(2, np.uint64)
                band = tokens.mix(band + np.arange(BANDS, dtype=np.uint64))
                place = np.full(len(sets), -1)
                place[some] = np.arange(len(some))
                key = [s.tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_digest(k) if k else None for k in key], pa.binary()),
                        pa.array([band[p].view(np.int64) if p >= 0 else None for p in place], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return run


def _digest(value: bytes) -> bytes:
    import hashlib

    return hashlib.blake2b(value, digest_size=16).digest()


def overlaps(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``100 * intersection >= percent * union`` for two sets that share anything."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                # A centre has many edges; its set is made once.
                left, right = (part.column(i).dictionary_encode() for i in (2, 3))
                a, b = (list(shingle_sets(x.dictionary, size)) for x in (left, right))
                pairs = zip(left.indices.to_numpy(), right.indices.to_numpy())
                yield part.select(["a", "b"]).filter(pa.array([overlaps(a[i], b[j], percent) for i, j in pairs], pa.bool_()))

    return run


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs with ``100 * intersection >= percent * union``, for lists of sets."""
    words, place = np.unique(np.concatenate(left), return_inverse=True)
    size = np.array([len(s) for s in left])
    ends = np.cumsum(size)
    width = int(np.clip((1 << 25) // max(1, len(words)), 8, 256))
    for at in range(0, len(left), width):
        stop = min(at + width, len(left))
        has = np.zeros((len(words) + 1, stop - at), np.uint8)
        for i in range(at, stop):
            has[place[ends[i] - size[i] : ends[i]], i - at] = 1
        for j, other in enumerate(right):
            spot = np.searchsorted(words, other)
            spot[spot == len(words)] = 0
            spot = spot[words[spot] == other]
            common = has[spot].sum(0, dtype=np.int64)
            union = size[at:stop] + len(other) - common
            for i in np.flatnonzero((common > 0) & (100 * common >= percent * union)):
                yield at + int(i), j


def _links_between_parts(size: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows.side == 0], rows[rows.side == 1]
        if b.empty:
            b = a
        found = set()
        if len(a):
            part_a, part_b = a.part.to_numpy(), b.part.to_numpy()
            set_a = list(shingle_sets(pa.array(a.text, pa.large_string()), size))
            set_b = set_a if b is a else list(shingle_sets(pa.array(b.text, pa.large_string()), size))
            for i, j in similar_pairs(set_a, set_b, percent):
                if part_a[i] != part_b[j]:
                    found.add((max(part_a[i], part_b[j]), min(part_a[i], part_b[j])))
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return run


def _links_missed_by_stars(candidates: DataFrame, links: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges between parts that the confirmed star edges leave apart within a group."""
    group = stored(components(candidates).select("id", F.col("component").alias("group")))
    member = group.join(components(links), "id", "left").select("id", "group", F.coalesce("component", "id").alias("part"))
    # Where the stars held every pair of a group, as in groups of two, nothing is left to compare.
    compared = candidates.join(group, candidates.a == group.id).groupBy("group").agg(F.count("*").alias("edges"))
    several = (
        member.groupBy("group")
        .agg(F.min("part").alias("x"), F.max("part").alias("y"), F.count("*").alias("n"))
        .join(compared, "group")
        .where("x < y and edges < n * (n - 1) / 2")
    )
    lengths = texts.select("id", F.octet_length("text").alias("bytes"))
    member = stored(member.join(several.select("group"), "group", "left_semi").join(lengths, "id"))
    # A large part has blocks of its own; small ones share the blocks of part -1.
    load = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("bytes") / BLOCK_BYTES)
    weight = member.groupBy("group", "part").agg(load.alias("load"))
    member = member.join(weight, ["group", "part"]).withColumn("of", F.expr("if(load >= 1, part, -1)"))
    count = member.groupBy("group", "of").agg(F.ceil(load).alias("blocks"))
    block = count.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    left, right = (block.select("group", F.struct("of", "block").alias(k)) for k in "lr")
    pair = left.join(right, "group").where("l <= r and (l.of <> r.of or l.of = -1)")
    sides = pair.select("group", "l", "r", F.lit(0).alias("side"), F.col("l").alias("at")).union(
        pair.where("l < r").select("group", "l", "r", F.lit(1), "r")
    )
    member = member.join(count, ["group", "of"]).select(
        "group", "part", "id", F.struct("of", F.expr("cast(pmod(xxhash64(id), blocks) as int)").alias("block")).alias("at")
    )
    # Rows hold ids alone up to here; the texts join last.
    return (
        sides.join(member.distinct(), ["group", "at"])
        .select("id", "group", F.to_json("l").alias("l"), F.to_json("r").alias("r"), "side", "part")
        .join(texts, "id")
        .groupBy("group", "l", "r")
        .applyInPandas(_links_between_parts(size, percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every document.

    Reads ``doc_id`` and ``text`` and returns ``doc_id, n_shingles, component_id,
    kept`` for each row. Two documents are linked if their sets overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest id that links lead to,
    ``kept`` marks that document. A text that is null or has no words has no shingles
    and no links. Rows without an id are returned with no component and are kept. Rows
    that repeat an id count as one document, linked if any of their texts is.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        rows.mapInArrow(tidy(_signatures(shingle)), "doc_id long, n_shingles long, set_key binary, bands array<long>")
    )
    named = signed.where("doc_id is not null and set_key is not null")
    classes = named.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    member = named.select("doc_id", "set_key").join(classes, "set_key")
    banded = (
        named.join(classes, (named.set_key == classes.set_key) & (named.doc_id == classes["first"]), "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    centre = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    candidates = stored(
        banded.join(centre, "band").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    )
    wanted = candidates.select("a").union(candidates.select("b")).distinct()
    # Those wanted grow with the documents, so they are never broadcast. Texts take less room than their sets.
    texts = stored(
        rows.where("text is not null")
        .join(wanted.hint("merge"), rows.doc_id == wanted.a, "left_semi")
        .select(F.col("doc_id").alias("id"), "text")
    )
    # The centre joins last: a star with many points is then large in bytes and can be split.
    links = stored(
        candidates.join(texts.select(F.col("id").alias("a"), F.col("text").alias("s")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("t")), "b")
        .select("a", "b", "s", "t")
        .mapInArrow(tidy(_confirmed(shingle, percent)), "a long, b long")
    )
    more = _links_missed_by_stars(candidates, links, texts, shingle, percent)
    copies = member.where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = components(links.union(more).union(copies))
    return (
        signed.join(found, signed.doc_id == found.id, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )
