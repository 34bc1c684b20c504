"""Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf, named by a digest of its fields. The leaves of one group (a language,
say) form a tree in which each pair of neighbours becomes the digest of both, and the roots
of all groups form one more tree. Its root stands for the whole dataset, and a row is proved
to belong to it by the siblings on its way up.

Trees are built and proofs made by blocks of ``2 ** block_levels`` neighbouring leaves. A
block works out which nodes all its proofs need that it can't derive from its own leaves,
fetches each of them once, derives the nodes its rows share, and puts every row's proof
together from these. A tree of n leaves takes one more pass for each ``block_levels``
levels, and no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.scratch import stored

# The tree over the roots of all groups; names of groups begin with "-" or "=".
TOP = ""


def row_digest(*fields: Column | str) -> Column:
    """Hexadecimal SHA-256 of the fields, each as its length in UTF-8 bytes, a colon and its
    text, or ``-`` if null. Rows have equal digests only if all fields are equal."""

    def written(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _parent(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], width: int, most: int) -> list[list[str]]:
    """The nodes and those above them, up to ``most`` levels or the root. ``width`` is the
    number of nodes that the whole tree has on the level of ``nodes``."""
    out = [nodes]
    while width > 1 and len(out) <= most:
        below = out[-1]
        out.append([_parent(*below[i : i + 2]) for i in range(0, len(below), 2)])
        width = (width + 1) // 2
    return out


def missing_nodes(leaves: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes which, with the given leaves of a tree of
    ``size`` leaves, make the proofs of all of them."""
    out, level, known = [], 0, np.unique(leaves)
    while size > 1:
        beside = known ^ 1
        out += [(level, int(at)) for at in np.setdiff1d(beside[beside < size], known)]
        known, size, level = np.unique(known >> 1), (size + 1) // 2, level + 1
    return out


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in the order of their ``tree``, and the ``size`` of it."""
    by = ("tree", *order)
    rows = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("number", F.monotonically_increasing_id()))
    rows = rows.withColumn("task", F.shiftright("number", 33))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        rows.groupBy("tree", "task")
        .agg(F.min("number").alias("begin"), F.count("*").alias("n"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("size", F.sum("n").over(whole))
        .drop("n")
    )
    placed = rows.join(pieces, ["tree", "task"]).withColumn("place", F.expr("earlier + number - begin"))
    return stored(placed.drop("task", "number", "begin", "earlier"))


def _upper_nodes(leaves: DataFrame, block_levels: int, inner: bool = False) -> DataFrame:
    """``(tree, size, level, place, node)``: the nodes of the placed leaves' trees from level
    ``block_levels`` on, every root, and with ``inner`` also what lies below."""
    keys = "tree string, size long, level int, place long, node string"

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, size, level, first = (block[c][0].as_py() for c in ("tree", "size", "level", "place"))
        above = _levels(block["node"].to_pylist(), -(-size >> level), block_levels)
        # Inner nodes next to the leaves are derived again where they are needed.
        kept = [k for k in range(1, len(above)) if level or inner or k == len(above) - 1]
        rows = [(tree, size, level + k, (first >> k) + i, n) for k in kept for i, n in enumerate(above[k])]
        return pa.table(dict(zip(("tree", "size", "level", "place", "node"), zip(*rows))), schema=_NODES)

    largest = leaves.agg(F.max("size")).first()[0] or 0
    level, last = 0, leaves.select("tree", "size", F.lit(0).alias("level"), "place", F.col("leaf").alias("node"))
    parts = [last.where("size = 1")]
    while largest > 1 << level:
        open_trees = last.where(f"level = {level} and size > {1 << level}")
        last = stored(open_trees.groupBy("tree", F.shiftright("place", block_levels)).applyInArrow(climb, keys))
        parts.append(last)
        level += block_levels
    return reduce(DataFrame.union, parts)


_NODES = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("node", pa.string())])


def _roots(nodes: DataFrame) -> DataFrame:
    return nodes.where("size <= shiftleft(1L, level) and (level = 0 or size > shiftleft(1L, level - 1))").select(
        "tree", "size", F.col("node").alias("root")
    )


def _needed(blocks: DataFrame, block_levels: int) -> DataFrame:
    """The nodes each block must fetch, as ``(tree, block, source, level, place)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for b in batch.to_pylist():
                first = b["block"] << block_levels
                own = np.arange(first, min(b["size"], first + (1 << block_levels)))
                for source, leaves, size in ((b["tree"], own, b["size"]), (TOP, np.array([b["top_place"]]), b["top_size"])):
                    rows += [(b["tree"], b["block"], source, *at) for at in missing_nodes(leaves, size)]
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["tree", "block", "source", "level", "place"]
            )

    return blocks.mapInArrow(run, "tree string, block long, source string, level int, place long")


def _steps(places: list[int], size: int, node) -> list[list[tuple[str, str]]]:
    """For each leaf, what stands left and right of it on every level up to the root."""
    widths = []
    while size > 1:
        widths.append(size)
        size = (size + 1) // 2
    out = []
    for at in places:
        steps = []
        for level, width in enumerate(widths):
            own = at >> level
            beside = node(level, own ^ 1) if own ^ 1 < width else ""
            steps.append((beside, "") if own & 1 else ("", beside))
        out.append(steps)
    return out


def _proved(block: pa.Table, fetched: pa.Table, block_levels: int) -> pa.Table:
    block = block.sort_by("place")
    size, first = block["size"][0].as_py(), block["place"][0].as_py()
    about = fetched.to_pylist()[0]
    known = {(n["source"] != TOP, n["level"], n["place"]): n["node"] for n in about["nodes"] or ()}
    leaves = block["leaf"].to_pylist()
    for level, nodes in enumerate(_levels(leaves, size, block_levels)):
        known |= {(True, level, (first >> level) + i): n for i, n in enumerate(nodes)}
    own = _steps(block["place"].to_pylist(), size, lambda *at: known[True, *at])
    (top,) = _steps([about["top_place"]], about["top_size"], lambda *at: known[False, *at])
    proofs, folded = [], []
    for node, steps in zip(block["claimed"].to_pylist(), own):
        steps = steps + top
        proofs.append([left or right for left, right in steps if left or right])
        for left, right in steps:
            node = _parent(left, node, right)
        folded.append(node)
    return pa.table(
        {
            "row": block["row"],
            "place": block["place"],
            "leaf": block["leaf"],
            "subroot": pa.array([about["subroot"]] * len(leaves)),
            "root": pa.array([about["root"]] * len(leaves)),
            "proof": pa.array(proofs, pa.list_(pa.string())),
            "folded_root": pa.array(folded),
        }
    )


def membership_proofs(
    rows: DataFrame, leaf: Column, claimed: Column, tree: str, order: str, block_levels: int = 10
) -> DataFrame:
    """Proves each row of a dataset, and tests what is claimed about it against the proof.

    ``leaf`` is the digest of a row and ``claimed`` the digest of the row as someone presents it
    (see ``row_digest``). Rows with equal ``tree`` form one tree, ordered by ``order`` (nulls
    first), then by leaf; the roots are ordered by ``tree``, null first, and form the top tree.
    Returns for each row ``order``, ``place`` in its tree, ``leaf``, ``subroot`` (of its tree),
    ``root`` (of the dataset), ``proof`` (the siblings from the leaf to the root), ``folded_root``
    (worked out from the claimed leaf and the proof) and ``verified``, which says that it is
    the root. Null keys are a tree of their own, repeated rows are leaves like others, and an
    empty dataset gives an empty result. Other columns are not read.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))
    leaves = stored(
        rows.select(F.col(order).alias("row"), name.alias("tree"), leaf.alias("leaf"), claimed.alias("claimed"), F.rand(7).alias("tie"))
    )
    leaves = _placed(leaves, "row", "leaf", "tie").withColumn("block", F.shiftright("place", block_levels))
    nodes = _upper_nodes(leaves, block_levels)
    roots = _roots(nodes).select(F.col("tree").alias("group"), F.lit(TOP).alias("tree"), F.col("root").alias("leaf"))
    top = _placed(roots, "group")
    top_nodes = _upper_nodes(top, block_levels, inner=True)
    root = _roots(top_nodes).first()
    groups = top.select(
        F.col("group").alias("tree"), F.col("leaf").alias("subroot"), F.col("place").alias("top_place"), F.col("size").alias("top_size")
    )
    blocks = leaves.where(f"place % {1 << block_levels} = 0").select("tree", "block", "size").join(groups, "tree")
    blocks = stored(blocks.withColumn("root", F.lit(root and root["root"]).cast("string")))
    # Leaves of the top tree are fetched too, unlike those of the others.
    source = nodes.union(top_nodes).union(top.select("tree", "size", F.lit(0), "place", "leaf").where("size > 1"))
    source = source.select(F.col("tree").alias("source"), "level", "place", "node")
    fetched = _needed(blocks, block_levels).join(source, ["source", "level", "place"])
    fetched = fetched.groupBy("tree", "block").agg(F.collect_list(F.struct("source", "level", "place", "node")).alias("nodes"))
    fetched = blocks.join(fetched, ["tree", "block"], "left")
    kind = rows.schema[order].dataType.simpleString()
    found = (
        leaves.select("tree", "block", "row", "place", "size", "leaf", "claimed")
        .groupBy("tree", "block")
        .cogroup(fetched.groupBy("tree", "block"))
        .applyInArrow(
            lambda block, nodes: _proved(block, nodes, block_levels),
            f"row {kind}, place long, leaf string, subroot string, root string, proof array<string>, folded_root string",
        )
    )
    return found.withColumnRenamed("row", order).withColumn("verified", F.col("folded_root") == F.col("root"))
