"""Encoding with the pieces of a SentencePiece model, best segmentations first.

The pieces that match a text form a lattice, and a segmentation is a path through it
whose score is the sum of its pieces' scores. A forward Viterbi pass gives the best score
from the start to every position. A search from the end backwards then uses these scores
as its estimate of what is still to come; the estimate is exact, so paths come out in the
order of their scores and no path is followed in vain.

No piece continues over the beginning of a word, so the lattice of a text is a chain of
word lattices. Forward and backward Viterbi passes over many distinct words at once give the
best segmentation of each and how much its second best loses. The n best segmentations of a
text differ from the first in the n - 1 words only that lose least, so only these are searched.
"""

from __future__ import annotations

import gc
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Set
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cadenza.llm.memory import tidy

SPACE = "▁"
# Distinct words that a task remembers. When there are so many new ones, those that weren't met
# since the last time are forgotten.
REMEMBERED = 100_000
# Longer words are searched one by one.
LONGEST_TOGETHER = 40
# Words whose lattices are held at once, and characters of the texts encoded at once.
WORDS_TOGETHER = 4096
CHARS_TOGETHER = 1 << 20
# Ids decoded at once.
IDS_TOGETHER = 1 << 16

_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _named(name: np.ndarray | np.uint64, char: np.ndarray) -> np.ndarray:
    """The 64-bit names of strings, given the names of all but their last characters."""
    name = (name ^ (char + np.uint64(1)) * _SPREAD) * _BASE
    return name ^ (name >> np.uint64(29))


class Pieces:
    """The vocabulary of a model, from the content of its file, with encoding and decoding."""

    def __init__(self, content: bytes, best: int = 1):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.best = best
        self.text = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.score = [model.get_score(i) for i in range(model.vocab_size())]
        self.byte = {int(p[3:5], 16): i for i, p in enumerate(self.text) if model.is_byte(i)}
        value = {i: bytes([b]) for b, i in self.byte.items()}
        raw = [value.get(i) or p.encode() for i, p in enumerate(self.text)]
        self.bytes, self.bytes_size = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw])
        self.bytes_from = np.cumsum(self.bytes_size) - self.bytes_size
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(len(self.text))]
        self.pieces = {p: (self.score[i], (i,)) for i, p in enumerate(self.text) if not special[i]}
        # Every beginning of a piece, with the piece itself where there is one.
        self.begun = {p[:n]: None for p in self.pieces for n in range(1, len(p))} | self.pieces
        # A character without a piece is spelled in bytes, which any path of pieces beats.
        self.spelling = min(self.score) - 10
        self.unknown = model.unk_id()
        # Spaces begin words, and line breaks are parts of their own, if the pieces allow it.
        inside = [p for p in self.pieces if len(p) > 1]
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in inside))
        joined = any(SPACE in p.lstrip(SPACE) for p in inside)
        self.parts = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.longest = max(map(len, self.pieces), default=1)
        names = np.zeros(len(self.begun), np.uint64)
        for size in range(1, self.longest + 1):
            own = [i for i, p in enumerate(self.begun) if len(p) == size]
            chars = self._characters([p for p in self.begun if len(p) == size], size)
            names[own] = self._names(chars)
        order = np.argsort(names)
        self.names = names[order]
        # A mere beginning has a score that no path can use.
        self.named = np.array([(s[0], s[1][0]) if s else (-np.inf, 0) for s in self.begun.values()], "f8, i8")[order]
        # Whether the name of a beginning starts with these 20 bits; rules out most other strings.
        self.begins = np.zeros(1 << 20, bool)
        self.begins[names >> np.uint64(44)] = True
        self.known: dict[str, tuple] = {}
        self.before: dict[str, tuple] = {}

    @staticmethod
    def _characters(words: list[str], size: int) -> np.ndarray:
        """The characters of words of one length; a row for each place."""
        data = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        return np.ascontiguousarray(data.reshape(-1, size).T).astype(np.uint64)

    @staticmethod
    def _names(chars: np.ndarray) -> np.ndarray:
        name = np.zeros(chars.shape[1], np.uint64)
        for char in chars:
            name = _named(name, char)
        return name

    def _spelled(self, char: str) -> tuple[int, ...]:
        return tuple(self.byte.get(b, self.unknown) for b in char.encode())

    def segmentations(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``best`` paths of a word's lattice with their scores, best first.

        Takes memory in proportion to the length of the word.
        """
        size, begun = len(word), self.begun
        forward = [0.0] + [float("-inf")] * size
        back: list[tuple | None] = [None] * (size + 1)
        # Where the longest piece that ends at each position starts.
        longest = list(range(-1, size))
        for start in range(size):
            base = forward[start]
            if word[start] not in self.pieces and base + self.spelling > forward[start + 1]:
                forward[start + 1], back[start + 1] = base + self.spelling, self._edge(word, start, start + 1)
            for end in range(start + 1, size + 1):
                found = begun.get(word[start:end], 0)
                if found:
                    longest[end] = min(longest[end], start)
                    if base + found[0] > forward[end]:
                        forward[end], back[end] = base + found[0], (start, *found)
                elif found == 0:
                    break
        # Best total first; each entry is a way from the end back to ``at``, as its next piece and
        # the way behind it. As the estimate is exact, the best continuation of the way taken is
        # always next: it is followed without a detour over the agenda, which gets the others only.
        out: list[tuple[float, tuple[int, ...]]] = []
        order = count()
        agenda = [(-forward[size], next(order), size, 0.0, ())]
        while agenda and len(out) < self.best:
            total, _, at, behind, way = heapq.heappop(agenda)
            more = self.best - 1 - len(out)
            while at:
                best = back[at]
                for start in range(longest[at], at) if more else ():
                    edge = self._edge(word, start, at)
                    if edge and start != best[0]:
                        score = behind + edge[1]
                        heapq.heappush(agenda, (-(score + forward[start]), next(order), start, score, (edge[2], way)))
                # Every entry leads to a path with its own total, so later entries can't be needed.
                if len(agenda) > 2 * more + 1000:
                    agenda = heapq.nsmallest(more, agenda)
                at, score, piece = best
                behind += score
                way = piece, way
            ids: list[int] = []
            while way:
                piece, way = way
                ids += piece
            out.append((-total, tuple(ids)))
        return out

    def _edge(self, word: str, start: int, end: int) -> tuple[int, float, tuple[int, ...]] | None:
        """Start, score and ids of the piece between two positions, if there is one."""
        found = self.pieces.get(word[start:end])
        if found:
            return start, *found
        return (start, self.spelling, self._spelled(word[start])) if end == start + 1 else None

    def _search(self, words: list[str], size: int) -> Iterator[tuple[tuple[int, ...], float, float]]:
        """For words of one length: ids and score of the best path, and what the second best loses."""
        chars, n = self._characters(words, size), len(words)
        score, piece = np.full((size, size + 1, n), -np.inf), np.zeros((size, size + 1, n), np.int64)
        for start in range(size):
            # Only words that still follow the beginning of a piece are looked at further.
            row, name = np.arange(n), np.zeros(n, np.uint64)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                name = _named(name, chars[end - 1, row])
                likely = np.flatnonzero(self.begins[name >> np.uint64(44)])
                row, name = row[likely], name[likely]
                at = np.minimum(np.searchsorted(self.names, name), len(self.names) - 1)
                same = np.flatnonzero(self.names[at] == name)
                if not len(same):
                    break
                row, name, found = row[same], name[same], self.named[at[same]]
                score[start, end, row], piece[start, end, row] = found["f0"], found["f1"]
            # Spelled characters are noted as negative numbers.
            row = np.flatnonzero(np.isneginf(score[start, start + 1]))
            score[start, start + 1, row] = self.spelling
            piece[start, start + 1, row] = -1 - chars[start, row].astype(np.int64)
        forward, backward = np.zeros((size + 1, n)), np.zeros((size + 1, n))
        back = np.zeros((size + 1, n), np.int64)
        for end in range(1, size + 1):
            ways = forward[:end] + score[:end, end]
            back[end] = ways.argmax(0)
            forward[end] = ways.max(0)
        for start in range(size - 1, -1, -1):
            backward[start] = (score[start, start + 1 :] + backward[start + 1 :]).max(0)
        # The second best path has an edge that the best one lacks.
        second, every = np.full(n, -np.inf), np.arange(n)
        ids, used, at = np.zeros((n, size), np.int64), np.zeros((n, size), bool), np.full(n, size)
        for end in range(size, 0, -1):
            ways = forward[:end] + score[:end, end] + backward[end]
            own = at == end
            ways[back[end, own], every[own]] = -np.inf
            np.maximum(second, ways.max(0), out=second)
            used[:, end - 1] = own
            ids[own, end - 1] = piece[back[end, own], end, every[own]]
            at[own] = back[end, own]
        flat, stop = ids[used].tolist(), np.cumsum(used.sum(1)).tolist()
        spelled, begin = (ids < 0).any(1).tolist(), 0
        for i, (total, loss) in enumerate(zip(forward[size].tolist(), (forward[size] - second).tolist())):
            path = tuple(flat[begin : stop[i]])
            if spelled[i]:
                path = tuple(chain.from_iterable((p,) if p >= 0 else self._spelled(chr(-1 - p)) for p in path))
            yield path, total, max(loss, 0.0)
            begin = stop[i]

    def _meet(self, words: Set[str]) -> None:
        """Makes sure that the given words are known."""
        if len(self.known) >= REMEMBERED:
            self.before, self.known = self.known, {}
        known, before = self.known, self.before
        by_size: dict[int, list[str]] = {}
        for word in words - known.keys():
            if word in before:
                known[word] = before[word]
            elif len(word) <= LONGEST_TOGETHER:
                by_size.setdefault(len(word), []).append(word)
            else:
                ways = self.segmentations(word)
                known[word] = ways[0][1], ways[0][0], ways[0][0] - ways[1][0] if len(ways) > 1 else float("inf")
        for size, own in by_size.items():
            for at in range(0, len(own), WORDS_TOGETHER):
                part = own[at : at + WORDS_TOGETHER]
                known.update(zip(part, self._search(part, size)))

    def encode_all(self, texts: list[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The ``best`` segmentations of each text as ``(score, ids)``, best first."""
        at = 0
        while at < len(texts):
            parts, size = [], 0
            while at < len(texts) and size < CHARS_TOGETHER:
                parts.append(self.parts.findall(SPACE + texts[at].replace(" ", SPACE)) if texts[at] else [])
                size += len(texts[at])
                at += 1
            yield from self._joined(parts)

    def encode(self, text: str) -> list[tuple[float, list[int]]]:
        return [(score, ids.tolist()) for score, ids in next(self.encode_all([text]))]

    def _joined(self, texts: list[list[str]]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The best segmentations of texts, from those of their words."""
        number: dict[str, int] = defaultdict(count().__next__)
        every = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64)
        self._meet(number.keys())
        paths, scores, losses = zip(*map(self.known.__getitem__, number)) if number else ((), (), ())
        size = np.fromiter(map(len, paths), np.int64, len(paths))
        ids, begin = np.fromiter(chain.from_iterable(paths), np.int32, size.sum()), np.cumsum(size) - size
        scores, losses, done = np.array(scores, float), np.array(losses, float), 0
        for text in texts:
            at = every[done : done + len(text)]
            done += len(text)
            first, score = _ranges(ids, begin[at], size[at]), float(scores[at].sum())
            yield [(score, first), *self._others(text, first, score, losses[at], size[at])]
        # Long words would take much room and seldom come again.
        for word in number:
            if len(word) > LONGEST_TOGETHER:
                del self.known[word]

    def _others(
        self, words: list[str], first: np.ndarray, score: float, losses: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[float, np.ndarray]]:
        """The segmentations of a text that come after the ``first``."""
        wanted = min(self.best - 1, len(words))
        if not wanted:
            return
        near = np.flatnonzero(losses <= np.partition(losses, wanted - 1)[wanted - 1])
        out: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
        for k in near[np.argsort(losses[near], kind="stable")[:wanted]].tolist():
            ways = self.segmentations(words[k])
            mixed = [(lost + ways[0][0] - s, {**other, k: way}) for lost, other in out for s, way in ways]
            out = heapq.nsmallest(self.best, mixed, key=lambda m: m[0])
        ends = np.cumsum(sizes)
        for lost, other in out[1:]:
            path, done = [], 0
            for k in sorted(other):
                path += first[done : ends[k] - sizes[k]], np.array(other[k], np.int32)
                done = ends[k]
            yield score - lost, np.concatenate([*path, first[done:]])

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text that was encoded, whichever segmentation it is."""
        blocks = (np.asarray(ids[at : at + IDS_TOGETHER], np.int64) for at in range(0, len(ids), IDS_TOGETHER))
        data = b"".join(_ranges(self.bytes, self.bytes_from[b], self.bytes_size[b]).tobytes() for b in blocks)
        return data.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _ranges(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Ranges of ``values``, one behind the other."""
    end = np.cumsum(size)
    return values[np.repeat(begin - end + size, size) + np.arange(end[-1] if len(end) else 0)]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrays of ids as an Arrow column of lists."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]))


def encoded(docs: DataFrame, model_file: str, best: int = 2) -> DataFrame:
    """The ``best`` segmentations of every document.

    Reads ``doc_id`` and ``text``; returns for each row ``doc_id, tokens`` (ids of the best
    segmentation), ``n_tokens, score``, ``others`` (ids of each next segmentation, up to ``best``
    in all), ``margins`` (how much worse each of them is) and ``restored``, whether decoding the
    tokens gives the text back. A null or empty text has no tokens; a text may hold words of any
    length. Repeated rows are encoded alike, and columns of other names are left out. The character U+2581 stands for a space in the model, so a text
    that holds one comes back with a space and isn't ``restored``.
    """
    content = open(model_file, "rb").read()

    def tokens(part: pa.RecordBatch, pieces: Pieces) -> pa.RecordBatch:
        texts = [t or "" for t in part.column(1).to_pylist()]
        found = list(pieces.encode_all(texts))
        return pa.RecordBatch.from_arrays(
            [
                part.column(0),
                _lists([f[0][1] for f in found]),
                pa.array([len(f[0][1]) for f in found], pa.int64()),
                pa.array([f[0][0] for f in found], pa.float64()),
                pa.ListArray.from_arrays(
                    np.cumsum([0, *(len(f) - 1 for f in found)], dtype=np.int32), _lists([ids for f in found for _, ids in f[1:]])
                ),
                pa.array([[f[0][0] - s for s, _ in f[1:]] for f in found], pa.list_(pa.float64())),
                pa.array([pieces.decode(f[0][1]) == t for f, t in zip(found, texts)]),
            ],
            ["doc_id", "tokens", "n_tokens", "score", "others", "margins", "restored"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(content, best)
        # Encoding makes many small objects but no cycles, so looking for cycles only costs time.
        gc.disable()
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    yield tokens(batch.slice(at, 500), pieces)
        finally:
            gc.enable()

    return docs.select("doc_id", "text").mapInArrow(
        tidy(run),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<int>, n_tokens long, score double,"
        " others array<array<int>>, margins array<double>, restored boolean",
    )
