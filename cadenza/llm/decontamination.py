"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Questions and answers are normalised to lower-case words joined by single spaces.
Every run of ``window`` words of an item is a pattern; a shorter item is one pattern.
The words of the benchmark are numbered, and an automaton over these numbers scans each
document once. Word places lead from a match back to its place in the original text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.scratch import stored

# Most bytes of benchmark text in one automaton, which takes about 100 times as much memory; a
# larger benchmark takes several scans.
AUTOMATON_BYTES = 4 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
# Digits, letters and all bytes of non-ASCII characters are parts of words.
_FOLD = bytes(
    b if b >= 128 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^\x20]+")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


SCHEMA = (
    "doc_id {id}, text string, n_words long, hits array<struct<first:long,last:long>>, items array<string>"
)


class Patterns:
    """An automaton of all runs of ``window`` words of the items, and of whole shorter items.

    A state looks through its next letters one by one, so a word's number is spelled by two
    letters of small alphabets. They have none in common: matches begin and end with words.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.number: dict[bytes, int] = {}
        texts = [[self.number.setdefault(w, len(self.number) + 1) for w in _words(text)] for _, text in items]
        self.base = math.isqrt(len(self.number)) + 1
        # Words of a pattern, an item it is from, and the entry with the next such item. The
        # patterns of an item that no other item has share one entry.
        self.entries: list[tuple[int, str, int]] = []
        place: dict[tuple[int, str, int], int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for (item, _), words in zip(items, texts):
            letters, size = self._letters(words), min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                pattern = letters[2 * i : 2 * (i + size)]
                known = self.automaton.get(pattern, -1)
                if known < 0 or self.entries[known][1] != item:
                    entry = size, item, known
                    if entry not in place:
                        place[entry] = len(self.entries)
                        self.entries.append(entry)
                    self.automaton.add_word(pattern, place[entry])
        self.automaton.make_automaton()

    def _letters(self, numbers: Iterable[int]) -> tuple[int, ...]:
        high, low = np.divmod(np.fromiter(numbers, np.int64), self.base)
        return tuple(np.stack([high, low + self.base + 1], 1).ravel().tolist())

    def found(self, words: list[bytes]) -> tuple[set[tuple[int, int]], set[str]]:
        """Ranges of words that match a pattern, and the items they are from."""
        if not self.entries or not words:
            return set(), set()
        matches = list(self.automaton.iter(self._letters(map(self.number.get, words, repeat(0)))))
        spans = {(end // 2 + 1 - self.entries[k][0], end // 2) for end, k in matches}
        names, left = set(), {k for _, k in matches}
        seen = set(left)
        while left:
            _, item, k = self.entries[left.pop()]
            names.add(item)
            if k >= 0 and k not in seen:
                seen.add(k)
                left.add(k)
        return spans, names


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjacent ranges ``(first, last)`` as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(items: list[tuple[str, str]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = Patterns(items, window)
        for batch in batches:
            rows = batch.to_pydict()
            for i, text in enumerate(rows["text"]):
                words = _words(text)
                rows["n_words"][i] = len(words)
                spans, names = patterns.found(words)
                if spans:
                    old = [(h["first"], h["last"]) for h in rows["hits"][i]]
                    rows["hits"][i] = [dict(zip(("first", "last"), h)) for h in _merged([*old, *spans])]
                    rows["items"][i] = sorted(names.union(rows["items"][i]))
            yield pa.RecordBatch.from_pydict(rows, batch.schema)

    return run


def passages(text: str, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character ranges of ``text`` that hold the given ranges of words."""
    raw = text.encode()
    words = [m.span() for m in _WORD.finditer(raw.translate(_FOLD))]
    return [
        (len(raw[: words[a][0]].decode()), len(raw[: words[b][1]].decode())) for a, b in hits
    ]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        hits = [[(h["first"], h["last"]) for h in found] for found in rows["hits"]]
        spans = [passages(t, h) if h else [] for t, h in zip(rows["text"], hits)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("n_words"),
                pa.array([sum(b - a + 1 for a, b in h) for h in hits], pa.int64()),
                pa.array([len(x) for x in rows["items"]], pa.int64()),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in rows["items"]]),
                pa.array([bool(h) for h in hits]),
                batch.column("items"),
                pa.array([[{"begin": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
            ],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items", "passages"],
        )


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document has of a benchmark.

    Reads ``doc_id, text`` and ``item_id, text``; returns a row for each document row:
    ``doc_id, n_words, n_hit`` (words inside a match), ``n_items, items_sha256`` (of the
    sorted item ids, joined by commas), ``contaminated, items`` and ``passages`` (character
    ranges of the original text). Null or empty texts have no words and no matches. Items
    without an id or without words are ignored; of items that repeat an id, every text
    counts. A benchmark over ``AUTOMATON_BYTES`` is split by id into several automata.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<first:long,last:long>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        found = found.mapInArrow(_scan(part, window), SCHEMA.format(id=kind))
        if block + 1 < blocks:
            found = stored(found)
    return found.mapInArrow(
        _report,
        f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,"
        " items array<string>, passages array<struct<begin:long,end:long>>",
    )
