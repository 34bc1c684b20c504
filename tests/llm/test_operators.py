"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime
import hashlib
import os
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from cadenza.llm import repeated_spans
from cadenza.llm.components import components
from cadenza.llm.decontamination import benchmark_passages
from cadenza.llm.exact_duplicates import exact_duplicates
from cadenza.llm.language import train
from cadenza.llm.learning import labelled_texts
from cadenza.llm.near_duplicates import near_duplicates
from cadenza.llm.quality import fit_quality, quality_scores
from cadenza.llm.repeated_spans import without_repeats
from cadenza.llm.revisits import canonical_url, resolved_revisits
from cadenza.llm.sentence_pieces import SPACE, Pieces, encoded
from cadenza.llm.sharding import ring_shards
from cadenza.llm.toxicity import fit_toxicity, with_toxicity

SPACES = r"[\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, n long, hash string, row int, score string"


def split(text, pattern=SPACES):
    return [w for w in re.split(pattern, text or "") if w]


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, edits, shared passages, odd and long texts."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    out = [None, "", " \n\t", "one", "One", "a b", "!", "ünï 漢字"] + [" ".join(draw.choices(words, k=draw.randint(5, 120))) for _ in range(60)]
    shared = " ".join(draw.choices(words, k=35))
    for i in range(10, 40):
        part = out[i].split(" ")
        part[draw.randrange(len(part))] = "edit"
        out.append(" ".join(part))
        out.append(out[i].replace(" ", "\n", 3))
        out.append(f"{out[i]} {shared} tail {i}")
    return out + ["x y " * 9000, "x y " * 9000 + "z"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 7 % 1009, t, i, "h", 1, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def by_id(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_exact_duplicates(docs):
    source, groups = by_id(docs), {}
    for i, t in source.items():
        groups.setdefault(re.sub(SPACES, "", t or ""), []).append(i)
    want = {}
    for text, ids in groups.items():
        best = min(ids, key=lambda i: (-len(source[i] or ""), i))
        want |= {i: (best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    got = exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a")] * 3 + [(None, "a b")] * 2, "doc_id long, text string")
    got = exact_duplicates(rows).collect()
    assert len(got) == 5 and sum(r.kept for r in got) == 2


def test_near_duplicates(docs):
    sets = {}
    for i, t in by_id(docs).items():
        words = split("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(words[k : k + 2]) for k in range(len(words) - 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates(docs, shingle=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), find(i), find(i) == i) for i, s in sets.items()
    }


def test_repeated_spans(docs):
    source, seen, want = by_id(docs), set(), {}
    for i in sorted(source):
        words = split(source[i])
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = without_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_only_equal_words_are_repeats(spark):
    # Made up for the test: two different words that the rolling hash gives the same name.
    one = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{k}" for k in range(19))
    rows = [(1, f"{rest} {one}"), (2, f"{rest} {other}")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_text for r in got} == dict(rows)


def test_edges_of_a_common_passage_are_spread(spark, monkeypatch):
    shared = " ".join(f"s{k}" for k in range(30))
    rows = [(i, f"{shared} " + " ".join(f"w{i}x{k}" for k in range(15))) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (2000, rows[7][1])], "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_spans, "COMMON_EDGES", 1000)
    sent = repeated_spans.packed_edges(docs, 20).where("not repeat").groupBy("bucket").agg(F.sum(F.length("names") / 8).alias("n")).collect()
    assert max(r.n for r in sent) < 0.1 * sum(r.n for r in sent)
    got = {r.doc_id: r.n_removed for r in without_repeats(docs).collect()}
    assert got == {0: 0, **{i: 30 for i in range(1, 2000)}, 2000: 45}


def test_benchmark_passages(spark, docs):
    source = by_id(docs)
    long = next(t for t in source.values() if t and 40 < len(t.split()) < 130)
    items = [(3, long.upper()), (12, "ONE"), (5, "no such words here"), (6, None), (7, "?!"), (None, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    inside = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

    def words(t):
        return split("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""), inside)

    patterns = {}
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w and item is not None else 0):
            patterns.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    for r in benchmark_passages(docs, benchmark).collect():
        w, hit, found = words(source[r.doc_id]), set(), set()
        for size in {len(p) for p in patterns}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in patterns:
                    hit |= set(range(k, k + size))
                    found |= patterns[tuple(w[k : k + size])]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(found), bool(hit))
        cut = [x for p in r.passages for x in words(source[r.doc_id][p["begin"] : p["end"]])]
        assert cut == [w[k] for k in sorted(hit)]


def test_ring_shards(spark, docs):
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(5, "same")] * 400, "doc_id long, text string"))
    got = ring_shards(rows, 7).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == rows.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 1) for i in range(1, 41)] + [(i, 90) for i in (90, 95, 100)]


def test_segmentations_are_the_best_paths():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = Pieces(f.read(), best=5)

    def paths(text):
        if not text:
            yield 0.0, ()
        for n in range(1, len(text) + 1):
            if text[:n] in pieces.pieces:
                score, piece = pieces.pieces[text[:n]]
                yield from ((score + s, (piece, *p)) for s, p in paths(text[n:]))
        if text and text[0] not in pieces.pieces:
            yield from ((pieces.spelling + s, (*pieces._spelled(text[0]), *p)) for s, p in paths(text[1:]))

    for text in ("hello the", "a  b", "on\nit", "漢龘x", "   in", "é", "the cat ", ""):
        got = pieces.encode(text)
        want = sorted((s for s, _ in paths(SPACE + text.replace(" ", SPACE))), reverse=True)[:5] if text else [0.0]
        assert [s for s, _ in got] == pytest.approx(want)
        assert len({tuple(ids) for _, ids in got}) == len(got)
        assert all(pieces.decode(ids) == text for _, ids in got)

    # Words searched together and one by one have the same best paths.
    words = [SPACE + w for w in ("hello", "antidisestablish", "漢龘", "é1x", "ththerer", "q")]
    pieces._meet(set(words))
    for word in words:
        ways, (ids, score, loss) = pieces.segmentations(word), pieces.known[word]
        assert (ids, score) == (ways[0][1], pytest.approx(ways[0][0]))
        assert loss == pytest.approx(ways[0][0] - ways[1][0] if len(ways) > 1 else float("inf"))


def test_very_long_words_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = Pieces(f.read(), best=3)
    word = "".join(random.Random(5).choices("acgt", k=50_000))
    tracemalloc.start()
    got = pieces.encode(word)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len({tuple(ids) for _, ids in got}) == 3 and all(pieces.decode(ids) == word for _, ids in got)
    assert [s for s, _ in got] == sorted((s for s, _ in got), reverse=True)
    assert peak < 1000 * len(word)


def test_all_best_segmentations_are_returned(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(file, "rb") as f:
        pieces = Pieces(f.read(), best=3)
    texts = ["hello the cat", "on a  mat", "", None]
    got = encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, best=3).collect()
    assert {r.doc_id: [r.tokens, *r.others] for r in got} == {i: [ids for _, ids in pieces.encode(t or "")] for i, t in enumerate(texts)}
    assert [len(r.others) for r in sorted(got)] == [len(r.margins) for r in sorted(got)] == [2, 2, 0, 0]


def test_classifiers_on_held_out_texts(spark):
    draw = random.Random(2)
    plain = ["river", "stone", "cloud", "winter", "garden", "window", "paper", "yellow"]
    rows = []
    for i in range(600):
        words = draw.choices(plain, k=40)
        if i % 2:
            words[draw.randrange(40)] = draw.choice(["zzgrumpf", "qqknarz"])  # made-up insults
            words[draw.randrange(40)] = "zzgrumpf"
        rows.append((i, " ".join(words) if i % 3 else " ".join(w.upper() + "!!" for w in words).replace("ZZGRUMPF", "zzgrumpf"), i % 2, int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    learn = F.col("doc_id") % 5 != 0
    odd = spark.createDataFrame([(None, None), (9999, "")], "doc_id long, text string")
    toxic = with_toxicity(docs.select("doc_id", "text").union(odd), fit_toxicity(docs, docs, learn)).collect()
    good = quality_scores(docs.select("doc_id", "text").union(odd), fit_quality(docs, docs, learn)).collect()
    for found, label, limit in ((toxic, 2, 0.9), (good, 3, 0.95)):
        held = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
        assert all(0 <= r.score <= 1 for r in found) and len(found) == 602
        assert sum((r.score >= 0.5) == (rows[r.doc_id][label] == 1) for r in held) / len(held) >= limit


def test_long_texts_are_learnt_from(spark):
    rows = [(i, None if i % 3 == 0 else " ".join(f"{k:05}" for k in range(10_000)), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sample = labelled_texts(docs, docs, "label", F.lit(True), per_label=15)
    assert sorted(label for _, label in sample) == [0] * 15 + [1] * 15
    for text, _ in sample:
        assert 19_000 < len(text) <= 20_000
        assert {w[:2] for w in text.split() if len(w) == 5} >= {f"{k:02}" for k in range(0, 10)}


def test_language_model():
    draw = random.Random(3)
    sounds = {"aa": "kala pulu tipi".split(), "bb": "schno grutz wirft".split()}
    samples = [(" ".join(draw.choices(w, k=60)), k) for k, w in sounds.items() for _ in range(40)]
    model = train(samples)
    assert [p[0] for p in model.predict(["tipi kala " * 50, "grutz schno", None, "", "12 !?"])] == ["aa", "bb", "und", "und", "und"]
    # Fractions, superscripts and circled numbers are no letters.
    assert [p[0] == "und" for p in model.predict(["½ ² ①", "½ a"])] == [True, False]


def test_language_is_learnt_behind_a_long_header():
    draw = random.Random(4)
    sounds = {"aa": "kala pulu tipi".split(), "bb": "schno grutz wirft".split()}
    samples = [("=0123456789" * 250 + " ".join(draw.choices(w, k=1500)), k) for k, w in sounds.items() for _ in range(40)]
    model = train(samples)
    found = model.predict(["tipi kala " * 50, "grutz schno " * 50])
    assert [name for name, _ in found] == ["aa", "bb"] and min(score for _, score in found) > 0.9


def test_revisits(spark):
    day = [datetime.datetime(2026, 1, d) for d in range(1, 29)]
    rows = [
        ("r1", "response", "http://www.A.org/x/?b=2&a=1#top", day[0], 200, {"etag": '"1"', "length": "9", "date": "old"}),
        ("r2", "response", "https://a.org/x?a=1&b=2", day[9], 200, {"etag": '"2"'}),
        ("r3", "response", "https://a.org/x?a=1&b=2", day[10], 500, {"etag": '"3"'}),
        ("v1", "revisit", "http://a.org:80/x?a=1&b=2", day[5], 304, {"etag": 'W/"1"', "date": "new", "length": "0"}),
        ("v2", "revisit", "http://a.org/x?a=1&b=2", day[12], 304, {"etag": '"1"'}),
        ("v3", "revisit", "http://a.org/x?a=1&b=2", day[13], 304, None),
        ("v4", "revisit", "http://other.org", day[13], 304, {}),
        ("v5", "revisit", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "record_id string, record_type string, url string, fetched_at timestamp, status int, headers map<string,string>")
    for span in ("month", "day"):
        got = {r.record_id: (r.source_id, r.outcome, r.headers) for r in resolved_revisits(df, span).collect()}
        assert got["v1"] == ("r1", "resolved", {"etag": 'W/"1"', "length": "9", "date": "new"})
        assert {k: v[:2] for k, v in got.items() if k != "v1"} == {
            "v2": ("r2", "changed"), "v3": ("r2", "unchecked"), "v4": (None, "missing"), "v5": (None, "missing"),
        }
    assert df.select(canonical_url(F.col("url")).alias("u")).first().u == "a.org/x?a=1&b=2"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (exact_duplicates(none), near_duplicates(none), without_repeats(none), benchmark_passages(none, items), ring_shards(none, 3)):
        assert found.count() == 0
