"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns ``virtual_nodes`` points of a ring of 64-bit hashes, and a document
belongs to the first point clockwise of its own hash. A shard takes at most its fair
share of the documents: what overflows a full shard continues clockwise to the next
point with room. As the shares add up to all documents, shard sizes differ by one at
most, while a document moves only if its own shard is full. Only DataFrame functions
are used.

The overflow isn't walked document by document. Documents are numbered in ring order,
and everything else is worked out on the counts of the points: the number that pass a
point is a running sum of surplus and room, less its minimum over the ring. That gives
a short table of intervals, each going to one shard, whose size depends on the number of
points and partitions and not on the data; it is broadcast to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.scratch import stored

# Cells of the ring for each point, to find the arc of a hash by an equal join.
CELLS = 4


def _arcs(spark, shards: int, virtual_nodes: int) -> DataFrame:
    """``(cell, point, shard, begin, end)``: the arcs that end at each point, cut into cells
    of equal width. ``point`` numbers the points in ring order."""
    cells = CELLS * shards * virtual_nodes
    order = Window.orderBy("end")
    points = (
        spark.range(shards * virtual_nodes)
        .select(F.expr(f"int(id % {shards})").alias("shard"), _place(F.xxhash64(F.lit("point"), "id")).alias("end"))
        .groupBy("end")
        .agg(F.min("shard").alias("shard"))
        .withColumn("point", F.row_number().over(order) - 1)
        .withColumn("begin", F.lag("end", 1, -1).over(order))
    )
    # What lies behind the last point belongs to the first.
    behind = points.agg(F.max("end").alias("begin"), F.min_by("shard", "point").alias("shard")).select(
        "shard", F.lit(float(1 << 62) * 2).cast("long").alias("end"), F.lit(0).alias("point"), "begin"
    )
    whole = points.select("shard", "end", "point", "begin").union(behind)
    return whole.select("*", F.explode(F.sequence(_cell("begin", cells), _cell("end", cells))).alias("cell"))


def _place(hashed):
    """A hash as a place on the ring, from 0 to 2**63 - 1."""
    return hashed.bitwiseAND(F.lit((1 << 63) - 1))


def _cell(place: str, cells: int):
    return F.floor(F.greatest(F.col(place), F.lit(0)) / F.lit(float(1 << 63) / cells))


def _intervals(points: DataFrame, shards: int) -> DataFrame:
    """``(point, low, high, shard, slot)``: documents ``low`` to ``high - 1`` of a point go to
    ``shard``, where the first of them has number ``slot``. ``points`` has the documents of
    each point as ``n``."""
    whole, own = Window.partitionBy(), Window.partitionBy("shard")
    along = own.orderBy("point")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    points = (
        points.withColumn("all", F.sum("n").over(whole))
        .withColumn("share", F.expr(f"all div {shards} + if(shard < all % {shards}, 1, 0)"))
        # A shard's share is dealt to its points in proportion to what they have.
        .withColumn("weight", F.when(F.sum("n").over(own) == 0, 1).otherwise(F.col("n")).cast("decimal(19,0)"))
        .withColumn("part", F.sum("weight").over(along))
        .withColumn("weights", F.sum("weight").over(own))
        .withColumn("upto", F.expr("cast(part as decimal(19,0)) * cast(share as decimal(19,0)) div weights"))
        .withColumn("slot", F.lag("upto", 1, 0).over(along))
        .withColumn("room", F.col("upto") - F.col("slot"))
        .withColumn("stay", F.least("n", "room"))
        .withColumn("passing", F.sum(F.col("n") - F.col("room")).over(Window.orderBy("point")))
        # The ring is cut where nothing passes, so that overflow only moves forward.
        .withColumn("cut", F.min(F.struct("passing", "point")).over(whole)["point"])
        .withColumn("turn", F.col("point") <= F.col("cut"))
        .select("point", "shard", "slot", "turn", "stay", F.expr("n - stay as out"), F.expr("room - stay as free"))
    )
    ring = Window.orderBy("turn", "point").rowsBetween(Window.unboundedPreceding, -1)
    points = stored(
        points.withColumn("out_from", F.coalesce(F.sum("out").over(ring), F.lit(0)))
        .withColumn("free_from", F.coalesce(F.sum("free").over(ring), F.lit(0)))
        .withColumn("moving", F.sum("out").over(whole))
    )
    # Overflow and free places are both numbered along the ring, and equal numbers meet.
    source = points.where("out > 0").select(F.col("out_from").alias("at"), F.struct("point", "stay", "out_from", "moving").alias("source"))
    target = points.where("free > 0").select(F.col("free_from").alias("at"), F.struct("shard", "slot", "stay", "free_from").alias("target"))
    order = Window.orderBy("at")
    moved = (
        source.join(target, "at", "full")
        .select("at", F.lead("at").over(order).alias("next"), *(F.last(c, True).over(order).alias(c) for c in ("source", "target")))
        .selectExpr(
            "source.point",
            "source.stay + at - source.out_from as low",
            "source.stay + coalesce(next, source.moving) - source.out_from as high",
            "target.shard",
            "target.slot + target.stay + at - target.free_from as slot",
        )
    )
    return points.where("stay > 0").selectExpr("point", "0L as low", "stay as high", "shard", "slot").union(moved)


def ring_shards(docs: DataFrame, shards: int, virtual_nodes: int = 64) -> DataFrame:
    """Deals the documents to ``shards`` shards whose row counts differ by one at most.

    Reads ``doc_id`` and ``text``. Returns for each row ``doc_id, size`` (UTF-8 bytes plus
    8; a null text has none), ``text_crc32, law`` (``rows``: what the shards hold alike),
    ``shard, slot`` (place within the shard, from 0 without gaps), ``grown_shard`` (null, as
    the law isn't about growth) and ``home_shard``, where the ring alone would put it. Rows
    that repeat an id, or have none, share a home and are told apart by their text, then in
    any order. An empty table gives an empty result.
    """
    cells = CELLS * shards * virtual_nodes
    arcs = stored(_arcs(docs.sparkSession, shards, virtual_nodes))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        _place(F.xxhash64(F.lit("key"), "doc_id")).alias("place"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("cell", _cell("place", cells))
    rows = stored(
        rows.join(F.broadcast(arcs), "cell")
        .where("place > begin and place <= end")
        .select("doc_id", "size", "text_crc32", "place", "row", "point", F.col("shard").alias("home_shard"))
    )
    # Sorted by place, a document's number among those of its point is a matter of counting.
    order = ("point", "place", "doc_id", "text_crc32", "size", "row")
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("task", F.shiftright("at", 33))
    pieces = rows.groupBy("point", "task").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    earlier = Window.partitionBy("point").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(pieces.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    points = arcs.groupBy("point", "shard").agg(F.lit(0)).select("point", "shard")
    points = points.join(pieces.groupBy("point").agg(F.sum("n").alias("n")), "point", "left").fillna(0, ["n"])
    deal = _intervals(points, shards)
    return (
        rows.join(F.broadcast(pieces.drop("n")), ["point", "task"])
        .withColumn("number", F.expr("earlier + at - begin"))
        .join(F.broadcast(deal), "point")
        .where("number >= low and number < high")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            F.col("shard").cast("int").alias("shard"),
            (F.col("slot") + F.col("number") - F.col("low")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "home_shard",
        )
    )
