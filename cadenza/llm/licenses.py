"""Licences that texts state, by notice phrases and by identifier tags.

One Aho-Corasick automaton finds all phrases of a text in a single pass over its words. A
tag such as ``SPDX-License-Identifier:`` is followed by an expression like
``GPL-2.0-only WITH Classpath-exception-2.0 OR MIT``. A shunting-yard parser reads it and
works out how free its user is: the freest side of an OR, the strictest side of an AND.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cadenza.llm.tokens import slices

# Phrases of licence notices, as lower-case words, and the licence each stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software": "unlicense",
}
# Tags that a colon and a licence expression follow.
TAGS = ("spdx license identifier", "license expression")
# How free a text is to use: 1 asks for a notice at most, 0.7 covers changed files, 0.4 covers
# works that contain it, 0.1 forbids commercial use or changes. An identifier belongs to the
# longest family that it begins with.
FREEDOM = {
    "0bsd": 1.0, "apache": 1.0, "bsd": 1.0, "cc-by": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "epl": 0.7, "lgpl": 0.7, "mpl": 0.7,
    "agpl": 0.4, "cc-by-sa": 0.4, "gpl": 0.4,
    "cc-by-nc": 0.1, "cc-by-nd": 0.1,
}
# An exception lets other works contain the licensed one.
EXCEPTION = 0.7
# Operators from the loosest to the tightest.
OPERATORS = {"or": max, "and": min, "with": max}
TIGHTNESS = {name: i for i, name in enumerate(OPERATORS)}

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TOKEN = re.compile(rb"[ \t]*([()]|[0-9A-Za-z][0-9A-Za-z.-]*\+?)")
# Words in lower case and everything between them as blanks, byte by byte.
_FOLDED = bytes(c if _WORD.match(bytes([c])) else 32 for c in bytes(range(256)).lower())


def freedom(identifier: str) -> float | None:
    """How free the text of a licence is, by its family; None if that is unknown."""
    families = [f for f in FREEDOM if re.match(re.escape(f) + r"(?![0-9a-z])", identifier)]
    return FREEDOM[max(families, key=len)] if families else None


def label(identifier: str) -> str:
    """The licence of an identifier without ``-only``, ``-or-later`` and a final ``.0``. Creative
    Commons licences go without their version."""
    identifier = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier)
    return re.sub(r"^(cc-by[a-z-]*)-[0-9].*", r"\1", identifier)


def expression(text: bytes, at: int = 0) -> list[str]:
    """Lower-case tokens of the longest licence expression that begins at ``at``."""
    tokens, whole, depth = [], 0, 0
    while found := _TOKEN.match(text, at):
        token, last = found[1].decode().lower(), tokens[-1] if tokens else "("
        token = token.rstrip(".-")
        if last == "with":
            fits = "exception" in token
        elif last == "(" or last in OPERATORS:
            fits = token == "(" or token not in OPERATORS and freedom(token) is not None
        else:
            fits = token in OPERATORS or token == ")" and depth > 0
        if not fits:
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        at = found.end()
        if depth == 0 and token not in OPERATORS:
            whole = len(tokens)
    return tokens[:whole]


def evaluated(tokens: list[str]) -> float:
    """How free the user of a whole expression is."""
    values: list[float] = []
    waiting: list[str] = []

    def settle(tightness: int) -> None:
        while waiting and waiting[-1] != "(" and TIGHTNESS[waiting[-1]] >= tightness:
            right, left = values.pop(), values.pop()
            values.append(OPERATORS[waiting.pop()](left, right))

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            settle(0)
            waiting.pop()
        elif token in OPERATORS:
            settle(TIGHTNESS[token])
            waiting.append(token)
        else:
            values.append(EXCEPTION if "exception" in token else freedom(token))
    settle(0)
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, *TAGS):
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def _statements(text: bytes, phrases: ahocorasick.Automaton) -> tuple[int, list[dict], list[dict]]:
    """The number of words, the notices and the expressions of a text."""
    folded = re.sub(rb" +", b" ", b" " + text.translate(_FOLDED) + b" ").decode("latin-1")
    notices, tags, words, seen = [], [], 0, 0
    for end, (phrase, size) in phrases.iter(folded):
        words, seen = words + folded.count(" ", seen, end), end
        if phrase in NOTICES:
            notices.append({"phrase": phrase, "label": NOTICES[phrase], "word": words - size})
        else:
            tags.append(words)
    found, at = [], 0
    place = _WORD.finditer(text) if tags else iter(())
    for upto in tags:
        end = next(islice(place, upto - at - 1, None)).end()
        at = upto
        colon = re.compile(rb"[ \t]*:").match(text, end)
        if colon and (tokens := expression(text, colon.end())):
            names = {label(t) for t in tokens if t not in OPERATORS and t not in "()" and "exception" not in t}
            found.append({"expression": " ".join(tokens), "labels": sorted(names), "freedom": evaluated(tokens)})
    return max(0, folded.count(" ") - 1), notices, found


_NOTICE = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
_EXPRESSION = pa.list_(pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())]))


def license_statements(docs: DataFrame) -> DataFrame:
    """The licences that each document states.

    Reads ``doc_id`` and the whole ``text``; words are runs of letters, digits and non-ASCII
    characters, A-Z in lower case. Returns a row for each input row: ``doc_id, n_words``,
    ``notices`` (each place of a notice phrase: ``phrase, label, word``, counted from 0),
    ``identifiers`` (each tagged expression that can be read: ``expression, labels, freedom``)
    and ``freedom``, from 1 (free) to 0. All licences that a text states bind at once, so the
    strictest counts; a text that states none has 0, as nothing is permitted then. Null texts
    count as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _automaton()
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1)):
                found = [_statements(data[a:b].tobytes(), phrases) for a, b in zip(bounds, bounds[1:])]
                words, notices, tagged = zip(*found)
                bound = [[freedom(n["label"]) for n in a] + [t["freedom"] for t in b] for a, b in zip(notices, tagged)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row),
                        pa.array(words, pa.int64()),
                        pa.array(notices, _NOTICE),
                        pa.array(tagged, _EXPRESSION),
                        pa.array([min(b, default=0.0) for b in bound], pa.float64()),
                    ],
                    ["doc_id", "n_words", "notices", "identifiers", "freedom"],
                )

    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        run,
        f"doc_id {kind}, n_words long, notices array<struct<phrase:string,label:string,word:long>>,"
        " identifiers array<struct<expression:string,labels:array<string>,freedom:double>>, freedom double",
    )
