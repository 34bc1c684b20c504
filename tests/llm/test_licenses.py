"""Licence statements against a plain search, and the rules of licence expressions."""

from __future__ import annotations

import random
import re

import pytest

from cadenza.llm.licenses import NOTICES, evaluated, expression, label, license_statements


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_notices(text: str | None) -> list[tuple]:
    words = plain_words(text)
    phrases = [(p, p.split(" ")) for p in NOTICES]
    return sorted((at, p) for p, w in phrases for at in range(len(words)) if words[at : at + len(w)] == w)


@pytest.mark.parametrize(
    "text, tokens, value",
    [
        ("MIT", "mit", 1.0),
        ("MIT. Some more text", "mit", 1.0),
        ("GPL-2.0-only WITH Classpath-exception-2.0 */", "gpl-2.0-only with classpath-exception-2.0", 0.7),
        ("GPL-3.0+ OR MIT AND CC-BY-NC-4.0", "gpl-3.0+ or mit and cc-by-nc-4.0", 0.4),
        ("(GPL-3.0+ OR MIT) AND CC-BY-NC-4.0", "( gpl-3.0+ or mit ) and cc-by-nc-4.0", 0.1),
        ("((MPL-2.0))", "( ( mpl-2.0 ) )", 0.7),
        ("MIT and the rest", "mit", 1.0),
        ("MIT OR (GPL-2.0", "mit", 1.0),
        ("(" * 5000 + "MIT" + ")" * 5000, " ".join(["("] * 5000 + ["mit"] + [")"] * 5000), 1.0),
    ],
)
def test_expressions(text, tokens, value):
    assert expression(text.encode()) == tokens.split(" ")
    assert evaluated(tokens.split(" ")) == value


@pytest.mark.parametrize("text", ["", " unknown", "OR MIT", "mitigation", ") MIT", "(MIT", "é"])
def test_what_is_no_expression(text):
    assert expression(text.encode()) == []


def test_labels_drop_what_does_not_tell_licences_apart():
    named = {"apache-2.0": "apache-2", "gpl-3.0-or-later": "gpl-3", "bsd-3-clause": "bsd-3-clause", "cc-by-nc-4.0": "cc-by-nc", "mit": "mit"}
    assert {k: label(k) for k in named} == named


def test_notices_equal_a_plain_search(spark):
    draw = random.Random(4)
    words = [w for p in NOTICES for w in p.split(" ")] + ["é", "漢字", "cc", "by", "nc", "MIT"]
    texts = [None, "", "...", "CC-BY-NC", "cc by nc cc by nc", "cc by ncé", "Under\nthe (MIT) LICENSE"]
    texts += [" ".join(draw.choice([draw.choice(words), draw.choice(list(NOTICES)).upper()]) for _ in range(60)) for _ in range(40)]
    texts += ["x, " * 400_000 + "under the MIT license"]
    rows = [(i // 2, t, 1) for i, t in enumerate(texts)]
    found = license_statements(spark.createDataFrame(rows, "doc_id long, text string, n_words int").coalesce(1)).collect()
    assert len(found) == len(rows)
    for (doc_id, text, _), r in zip(rows, found):
        assert (r.doc_id, r.n_words) == (doc_id, len(plain_words(text)))
        assert sorted((n.word, n.phrase) for n in r.notices) == plain_notices(text)


def test_identifier_tags(spark):
    text = "é // SPDX-License-Identifier: MIT OR GPL-2.0\nspdx license identifier is\nSPDX-License-Identifier:(CC-BY-NC-4.0)\nunder the MIT license"
    (row,) = license_statements(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(i.expression, i.labels, i.freedom) for i in row.identifiers] == [
        ("mit or gpl-2.0", ["gpl-2", "mit"], 1.0),
        ("( cc-by-nc-4.0 )", ["cc-by-nc"], 0.1),
    ]
    assert row.freedom == 0.1
    assert license_statements(spark.createDataFrame([], "doc_id long, text string")).collect() == []
