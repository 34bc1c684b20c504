"""Keyed upserts into a stored Parquet table."""

from __future__ import annotations

import datetime
import os
import uuid

from cadenza.sources.storage import checkpoint_root
from cadenza.sources.upsert import upsert

T = [datetime.datetime(2026, 1, d) for d in (1, 2, 3)]
SCHEMA = "id string, at timestamp, v string"
EARLY = [("a", T[0], "a1"), ("b", T[1], "b2"), ("c", T[0], "c1")]
LATE = [("a", T[2], "a3"), ("b", T[0], "b1"), ("d", T[0], "d1")]
WANT = [("a", T[2], "a3"), ("b", T[1], "b2"), ("c", T[0], "c1"), ("d", T[0], "d1")]


def fresh_path(spark):
    return os.path.join(checkpoint_root(spark), "cadenza-test-upsert", uuid.uuid4().hex)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_version_wins_in_any_order(spark):
    early, late = spark.createDataFrame(EARLY, SCHEMA), spark.createDataFrame(LATE, SCHEMA)
    for first, second in ((early, late), (late, early)):
        path = fresh_path(spark)
        upsert(spark, first, path, "id", ["at"])
        assert rows(upsert(spark, second, path, "id", ["at"])) == WANT
        stored = spark.read.parquet(path).count()
        assert rows(upsert(spark, second, path, "id", ["at"])) == WANT
        assert spark.read.parquet(path).count() == stored


def test_a_result_stays_readable_after_later_upserts(spark):
    path = fresh_path(spark)
    first = upsert(spark, spark.createDataFrame(EARLY, SCHEMA), path, "id", ["at"])
    upsert(spark, spark.createDataFrame(LATE, SCHEMA), path, "id", ["at"])
    assert rows(first) == EARLY


def test_a_write_that_stopped_half_way_is_completed_by_repeating_it(spark):
    path = fresh_path(spark)
    upsert(spark, spark.createDataFrame(EARLY, SCHEMA), path, "id", ["at"])
    # Only one row of the later load had arrived when the write stopped.
    spark.createDataFrame(LATE[:1], SCHEMA).write.mode("append").parquet(path)
    assert rows(upsert(spark, spark.createDataFrame(LATE, SCHEMA), path, "id", ["at"])) == WANT
