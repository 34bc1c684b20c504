"""Long passages that repeat across documents, by compacting a de Bruijn graph.

Every run of ``window`` words is an edge of the graph; an edge that occurs twice is
repeated. The smallest run of ``ANCHOR`` words inside an edge is its anchor: edges that
follow one another mostly share it, and equal edges always do. A row therefore carries
all edges of one anchor occurrence, and rows meet by anchor.

1. Each task packs its anchors by bucket. Of equal rows in a pack only the first is sent;
   the others are known to be repeats. The edges of a very common anchor are dealt to all
   buckets by their own names, so no task gets all that surrounds a common passage.
2. A bucket finds the first source coordinate (document, word) of each edge. Edges in a row
   whose first sources are in a row too form a path without branches, which becomes one
   span with its coordinates.
3. Spans that touch in both places are compacted again. The words at their first source
   are cut out and joined to them, and only words that are equal there are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm import tokens
from cadenza.llm.scratch import stored

ANCHOR = 10
# Text that one bucket of anchors comes from, and text that a task packs at once.
BUCKET_BYTES = 8 << 20
PACK_BYTES = 16 << 20
# An anchor with more edges is common. They are counted in one of SHARE texts, and in all long ones.
COMMON_EDGES = 1 << 16
SHARE = 32
LONG_BYTES = 1 << 20

_TABLE = tokens.byte_table(tokens.WHITE_SPACE, fold_case=False)
_PACK = (
    "bucket long, repeat boolean, anchor binary, doc binary, start binary, edges binary, names binary,"
    " first_doc binary, first_start binary"
)
_SPAN = "doc_id long, start long, edges long, first_doc long, first_start long"
_PASSAGE = "first_doc long, first_start long, edges long, words string"


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: equal bytes lie together and compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _anchored(found: tokens.Words, window: int) -> tuple[np.ndarray, ...]:
    """Edges in groups of one anchor occurrence: index of the first edge's first word, number
    of edges, name of the anchor, and the names of all edges."""
    first, edge = tokens.runs(found, window)
    if not len(first):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), edge
    anchor = tokens.spans(found.name, tokens.WORD_BASE, np.arange(len(found.name) - ANCHOR + 1), np.arange(ANCHOR, len(found.name) + 1))
    least, at = anchor[first], first.copy()
    for step in range(1, window - ANCHOR + 1):
        other = anchor[first + step]
        less = other < least
        least = np.where(less, other, least)
        at[less] = first[less] + step
    # Places differ between texts, so a new anchor place is also where a text ends.
    opens = np.flatnonzero(np.diff(at, prepend=-1))
    return first[opens], np.diff(opens, append=len(first)), least[opens], edge


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end: the group of each member, and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _edge_counts(window: int):
    """Anchors with the estimated number of their edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in tokens.slices(batch.column(1)):
                found = tokens.words(data, bounds, _TABLE)
                first, size, anchor, _ = _anchored(found, window)
                text = np.searchsorted(found.first, first, "right") - 1
                name, back = np.unique(anchor, return_inverse=True)
                edges = np.bincount(back, size * np.where(np.diff(bounds)[text] > LONG_BYTES, 1, SHARE), len(name))
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(edges.astype(np.int64))], ["anchor", "edges"])

    return run


def _common_anchors(rows: DataFrame, window: int) -> np.ndarray:
    some = rows.where((F.octet_length("text") > LONG_BYTES) | (F.rand(4) < 1 / SHARE))
    counts = some.mapInArrow(_edge_counts(window), "anchor long, edges long").groupBy("anchor").agg(F.sum("edges").alias("edges"))
    return np.array([r.anchor for r in counts.where(F.col("edges") > COMMON_EDGES).collect()], np.int64).view(np.uint64)


def _pack(parts: list[tuple[np.ndarray, ...]], buckets: int, common: np.ndarray) -> Iterator[tuple]:
    """Rows of ``_PACK`` for groups of edges, one for each bucket and kind."""
    doc, start, size, anchor, edge = (np.concatenate(p) for p in zip(*parts))
    if not len(doc):
        return
    # Each edge of a common anchor is a group of its own.
    alone = np.isin(anchor, common)
    group, place = _ranges(np.where(alone, size, 1))
    doc, start, anchor, alone = doc[group], start[group] + place, anchor[group], alone[group]
    size = np.where(alone, 1, size[group])
    begin = np.cumsum(size) - size
    _, place = _ranges(size)
    weight = tokens.powers(tokens.CHAR_BASE, 64)[0]
    same = anchor + np.add.reduceat(edge * weight[place + 1], begin)
    # In the order of sources, the first of equal groups is the one to send.
    order = np.lexsort((start, doc))
    _, first, back = np.unique(same[order], return_index=True, return_inverse=True)
    source = np.empty(len(doc), np.int64)
    source[order] = order[first[back]]
    repeat = (doc[source] != doc) | (start[source] != start)
    bucket = np.where(repeat, np.arange(len(doc)) % buckets, (np.where(alone, edge[begin], anchor) % np.uint64(buckets)).astype(np.int64))
    order = np.lexsort((bucket, repeat))
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1) | np.diff(repeat[order], prepend=False))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        own = order[a:b]
        group, place = _ranges(size[own])
        known = bool(repeat[own[0]])
        first = source[own]
        yield (
            int(bucket[own[0]]),
            known,
            b"" if known else _planes(anchor[own]),
            _planes(np.diff(doc[own], prepend=0)),
            _planes(start[own]),
            _planes(size[own].astype(np.uint8)),
            b"" if known else edge[begin[own][group] + place].tobytes(),
            _planes(doc[own] - doc[first]) if known else b"",
            _planes(start[first]) if known else b"",
        )


def _packs(buckets: int, window: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(parts):
            rows = list(zip(*_pack(parts, buckets, common)))
            kinds = [pa.int64(), pa.bool_()] + [pa.binary()] * 7
            names = [c.split()[0] for c in _PACK.split(",")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows or [[]] * 9, kinds)], names)

        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, stop, data, bounds in tokens.slices(batch.column(1)):
                found = tokens.words(data, bounds, _TABLE)
                first, size, anchor, edge = _anchored(found, window)
                text = np.searchsorted(found.first, first, "right") - 1
                parts.append((ids[row:stop][text], first - found.first[text], size, anchor, edge))
                held += len(data)
                if held >= PACK_BYTES:
                    yield send(parts)
                    parts, held = [], 0
        if parts:
            yield send(parts)

    return run


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of edges that also start earlier, from all anchors of a bucket."""
    known, new = rows[rows.repeat], rows[~rows.repeat]
    out = []
    for r in known.itertuples():
        doc, edges = np.cumsum(_values(r.doc, np.int64)), _values(r.edges, np.uint8).astype(np.int64)
        out.append((doc, _values(r.start, np.int64), edges, doc - _values(r.first_doc, np.int64), _values(r.first_start, np.int64)))
    if len(new):
        doc = np.concatenate([np.cumsum(_values(x, np.int64)) for x in new.doc])
        start = np.concatenate([_values(x, np.int64) for x in new.start])
        size = np.concatenate([_values(x, np.uint8) for x in new.edges]).astype(np.int64)
        anchor = np.concatenate([_values(x, np.uint64) for x in new.anchor])
        name = np.frombuffer(b"".join(new.names), np.uint64)
        begin, order = np.cumsum(size) - size, np.lexsort((start, doc))
        doc, start, size, anchor = doc[order], start[order], size[order], anchor[order]
        group, place = _ranges(size)
        edge = tokens.mix(anchor[group] + name[begin[order][group] + place] * np.uint64(tokens.CHAR_BASE))
        doc, start = doc[group], start[group] + place
        # Edges are in the order of their sources, so the first of a name is its first source.
        _, first, back = np.unique(edge, return_index=True, return_inverse=True)
        source = first[back]
        again = np.flatnonzero((doc[source] != doc) | (start[source] != start))
        if len(again):
            source = source[again]
            path = [(group, 0), (start, 1)]
            goes_on = np.logical_and.reduce(
                [np.diff(v[again]) == d for v, d in path] + [np.diff(doc[source]) == 0, np.diff(start[source]) == 1]
            )
            opens = np.flatnonzero(np.r_[True, ~goes_on])
            at, source = again[opens], source[opens]
            out.append((doc[at], start[at], np.diff(opens, append=len(again)), doc[source], start[source]))
    columns = zip(*out) if out else [[np.zeros(0, np.int64)]] * 5
    return pd.DataFrame(dict(zip((c.split()[0] for c in _SPAN.split(", ")), map(np.concatenate, columns))))


def packed_edges(docs: DataFrame, window: int) -> DataFrame:
    """Rows of ``_PACK`` with the edges of all documents that have an id and a text."""
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    common = _common_anchors(rows, window) if buckets > 1 else np.zeros(0, np.uint64)
    return rows.mapInArrow(_packs(buckets, window, common), _PACK)


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``(doc_id, start, edges, first_doc, first_start)``: from word ``start`` on, ``edges``
    successive runs of ``window`` words whose names also start earlier, and the coordinates of
    such an earlier source. Names can agree by chance, so the words are still to be compared."""
    if not 2 * ANCHOR <= window <= ANCHOR + 60:
        raise ValueError("window must be 20 to 70 words")
    return packed_edges(docs, window).groupBy("bucket").applyInPandas(_repeats, _SPAN)


def _compacted(spans: DataFrame) -> DataFrame:
    """Spans of a document that follow one another, and whose sources do too, as one span."""
    in_doc = Window.partitionBy("doc_id").orderBy("start", "first_doc", "first_start", "edges")
    last = F.lag(F.struct(F.col("start") + F.col("edges"), "first_doc", F.col("first_start") + F.col("edges"))).over(in_doc)
    goes_on = F.coalesce(last == F.struct("start", "first_doc", "first_start"), F.lit(False))
    return (
        spans.withColumn("opens", (~goes_on).cast("long"))
        .withColumn("path", F.sum("opens").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "path")
        .agg(F.min(F.struct("start", "first_doc", "first_start")).alias("at"), F.sum("edges").alias("edges"))
        .select("doc_id", "at.*", "edges")
    )


def _passages(window: int):
    """Cuts the words of the wanted spans out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("first_doc", "text", "spans"))):
                words = text.encode().split()
                for s in spans:
                    at, edges = s["first_start"], s["edges"]
                    out.append((doc, at, edges, b" ".join(words[at : at + edges + window - 1]).decode()))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.string()
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _PASSAGE.split(", ")])

    return run


def _equal(own: list[bytes], other: list[bytes], window: int) -> Iterator[tuple[int, int]]:
    """Where at least ``window`` words in a row are equal: first place and end of each stretch."""
    if own == other:
        yield 0, len(own)
        return
    differ = [k for k, (a, b) in enumerate(zip(own, other)) if a != b]
    for a, b in zip([-1, *differ], [*differ, min(len(own), len(other))]):
        if b - a > window:
            yield a + 1, b


def _removal(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept_text = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = (text or "").encode().split()
                total.append(len(words))
                if spans:
                    gone = []
                    for s in spans:
                        at, source = s["start"], s["words"].encode().split()
                        gone += [(at + a, at + b) for a, b in _equal(words[at : at + s["edges"] + window - 1], source, window)]
                    keep, upto = [], 0
                    for a, b in sorted(gone):
                        keep += words[upto : max(upto, a)]
                        upto = max(upto, b)
                    words = keep + words[upto:]
                removed.append(total[-1] - len(words))
                kept_text.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_text, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus.

    Reads ``doc_id`` and ``text``, whose words are runs of anything but white space. A word goes
    if a run of ``window`` words around it also starts in a document with a smaller id, or earlier
    in the same one. Returns ``doc_id, n_words, n_removed, kept_text`` (the words that stay, joined
    by spaces) for each row. A null text has no words. Rows without an id are returned whole and
    aren't compared; rows that repeat an id count as one document and don't repeat each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Read twice below, and small next to the edges that they come from.
    spans = stored(_compacted(repeated_spans(docs, window)))
    place = ["first_doc", "first_start", "edges"]
    wanted = spans.groupBy("first_doc").agg(F.collect_set(F.struct("first_start", "edges")).alias("spans"))
    sources = rows.where("text is not null").join(wanted, rows.doc_id == wanted.first_doc).select("first_doc", "text", "spans")
    found = (
        spans.join(sources.mapInArrow(_passages(window), _PASSAGE), place)
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_list(F.struct("start", "edges", "words")).alias("spans"))
    )
    return rows.join(found, rows.doc_id == found.of, "left").select("doc_id", "text", "spans").mapInArrow(
        _removal(window), "doc_id long, n_words long, n_removed long, kept_text string"
    )
