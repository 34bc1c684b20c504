"""The manifest and its proofs against a plain tree built on one machine."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import merkle

SCHEMA = "doc_id long, lang string, text string"


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields) -> str:
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from the bottom up."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, own):
            path += nodes[at ^ 1 : (at ^ 1) + 1]
        own = [at // 2 for at in own]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_proofs(rows) -> list[tuple]:
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, plain_leaf(*r)))
    trees = [list(g) for _, g in groupby(order, key=lambda r: r[1])]
    roots = [plain_tree([plain_leaf(*r) for r in t]) for t in trees]
    root, above = plain_tree([r for r, _ in roots])
    return [
        (r[0], plain_leaf(*r), subroot, root, path + up)
        for tree, (subroot, paths), up in zip(trees, roots, above)
        for r, path in zip(tree, paths)
    ]


def proofs(df, claimed=None, levels=10):
    leaf = merkle.row_digest("doc_id", "lang", "text")
    return merkle.membership_proofs(df, leaf, leaf if claimed is None else claimed, "lang", "doc_id", levels)


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    rows = [(i * 7 % 61, f"l{i % 5}" if i % 3 else "de", f"text {i} é" if i % 4 else None) for i in range(61)]
    rows += [(100, None, "no language"), (101, "", "empty language"), (102, "z", ""), (None, "de", "no id")]
    rows += [(5, "de", "repeated")] * 3
    found = proofs(spark.createDataFrame(rows, SCHEMA).withColumn("Root", F.lit(1)).repartition(4), levels=levels).collect()
    got = sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, list(r.proof)) for r in found)
    assert got == sorted((r[0] or -1, *r[1:]) for r in plain_proofs(rows))
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_rows_do_not_verify(spark):
    rows = [(i, "en", f"text {i}") for i in range(40)]
    text = F.when(F.col("doc_id") % 9 == 0, "another text").otherwise(F.col("text"))
    found = proofs(spark.createDataFrame(rows, SCHEMA), merkle.row_digest("doc_id", "lang", text)).collect()
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 40, 9))


def test_one_row_and_no_rows(spark):
    (row,) = proofs(spark.createDataFrame([(1, "en", "x" * 300_000)], SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == []
    assert proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_missing_nodes_are_the_fewest():
    # Of eight leaves, 2 and 3 share their parent; the other half hangs on one node.
    assert merkle.missing_nodes(np.array([2, 3]), 8) == [(1, 0), (2, 1)]
    assert merkle.missing_nodes(np.arange(5), 5) == []
    # The fifth leaf has no sibling on two levels.
    assert merkle.missing_nodes(np.array([4]), 5) == [(2, 0)]
