"""Tracks that share listeners.

Counting the pairs of tracks that each user played costs the square of a user's plays. A few
users (a shop, a radio station) play so many tracks that their pairs alone would outweigh all
others, so they are counted in another way: each of the ``HEAVY_USERS`` with the most plays is
one bit of a number that every track carries. Two tracks then share as many heavy users as
their numbers have bits in common, and no pair is ever listed for a heavy user.

Pairs that only heavy users share are never listed either. Tracks with equal bits are alike to
such a partner but for their number of listeners, so the best few of each kind are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.storage import written_once

HEAVY_USERS = 8


def played_tracks(served: DataFrame) -> DataFrame:
    """Each ``(user_id, track_id)`` of which at least one showing was played."""
    return served.where(F.col("outcome") == "played").select("user_id", "track_id").distinct()


def _similarity(shared: Column, own: str, other: str) -> Column:
    """Users who played both tracks among those who played either."""
    return shared / (F.col(own) + F.col(other) - shared)


def _heavy_users(plays: DataFrame) -> dict[int, int]:
    most = plays.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(HEAVY_USERS).collect()
    return {r["user_id"]: 1 << i for i, r in enumerate(most)}


def _shared_by_others(plays: DataFrame, heavy: dict[int, int]) -> DataFrame:
    """``(a, b, shared)``: pairs of tracks with the number of users, heavy ones aside, who played both."""
    rest = plays.where(~F.col("user_id").isin(list(heavy)))
    left, right = (rest.select("user_id", F.col("track_id").alias(c)) for c in "ab")
    return left.join(right, "user_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def _best_of_heavy(tracks: DataFrame, k: int, least: int) -> DataFrame:
    """For each kind of track, the partners that come first by the heavy users they share: one
    more than ``k``, as a track can be among its own."""
    kinds = tracks.where(F.bit_count("heavy") >= least)
    first = Window.partitionBy("heavy").orderBy("listeners", "track_id")
    partners = (
        kinds.withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= k + 1)
        .select(F.col("heavy").alias("heavy_b"), F.col("track_id").alias("other_id"), F.col("listeners").alias("listeners_b"))
    )
    both = F.bit_count(F.col("heavy").bitwiseAND(F.col("heavy_b"))).cast("long")
    order = Window.partitionBy("heavy", "listeners").orderBy(F.desc("similarity"), "other_id")
    best = (
        kinds.select("heavy", "listeners")
        .distinct()
        .join(F.broadcast(partners), both >= least)
        .withColumn("shared", both)
        .withColumn("similarity", _similarity(F.col("shared"), "listeners", "listeners_b"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .drop("place", "heavy_b", "listeners_b")
    )
    return kinds.join(best, ["heavy", "listeners"]).where("track_id <> other_id").select("track_id", "other_id", "shared", "similarity")


def played_together(plays: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """For each track, the ``k`` others that share most of its listeners.

    ``plays`` has a row for each ``user_id`` and ``track_id``. Returns ``track_id, rank, other_id,
    shared, similarity``: users who played both, and their share of those who played either.
    Pairs with fewer than ``least`` shared users don't count; ties go to the lower id.
    """
    plays = written_once(plays.where("user_id is not null and track_id is not null"))
    heavy = _heavy_users(plays)
    bit = F.coalesce(*(F.when(F.col("user_id") == u, F.lit(b)) for u, b in heavy.items()), F.lit(0))
    tracks = plays.groupBy("track_id").agg(F.count("*").alias("listeners"), F.sum(bit).cast("long").alias("heavy"))
    # A track with too few listeners has no partner, so its plays make no pairs.
    tracks = written_once(tracks.where(F.col("listeners") >= least))
    pairs = _shared_by_others(plays.join(tracks, "track_id", "left_semi"), heavy)
    a, b = (tracks.toDF(c, f"listeners_{c}", f"heavy_{c}") for c in "ab")
    shared = F.col("shared") + F.bit_count(F.col("heavy_a").bitwiseAND(F.col("heavy_b")))
    pairs = pairs.join(a, "a").join(b, "b").withColumn("shared", shared).where(F.col("shared") >= least)
    pairs = pairs.withColumn("similarity", _similarity(F.col("shared"), "listeners_a", "listeners_b"))
    sides = F.explode(F.array(*(F.struct(F.col(x).alias("track_id"), F.col(y).alias("other_id")) for x, y in ("ab", "ba"))))
    found = pairs.select(sides.alias("side"), "shared", "similarity").select("side.*", "shared", "similarity")
    # A pair that other users share as well is found both ways; the full count is the larger one.
    found = found.union(_best_of_heavy(tracks, k, least)).groupBy("track_id", "other_id")
    found = found.agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    order = Window.partitionBy("track_id").orderBy(F.desc("similarity"), "other_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("track_id", "rank", "other_id", "shared", "similarity")
