"""Streaming jobs over made-up deliveries, with a restart between them."""

from __future__ import annotations

import datetime
import os
import uuid

from cadenza.operators.metadata import usable_lookups
from cadenza.sources.storage import checkpoint_root
from cadenza.sources.upsert import newest_per_key
from cadenza.streaming.metadata import TRACK_META_SCHEMA, current_table, start_meta_upserts


def doc(name, covers):
    # A made-up metadata document.
    images = ",".join(f'{{"url":"{c}"}}' for c in covers)
    return f'{{"name":"{name}","album":{{"name":"A","images":[{images}]}}}}'


def test_meta_stream_keeps_newest_usable_lookup_across_restarts(spark):
    t = [datetime.datetime(2026, 3, d) for d in (1, 2, 3, 4)]
    later = [
        ("a", t[3], 200, doc("a-new", ["l", "m"])),
        ("b", t[0], 200, doc("b-old", ["l"])),
        ("c", t[2], 500, None),
    ]
    earlier = [
        ("a", t[1], 200, doc("a-old", ["l", "m"])),
        ("b", t[2], 200, doc("b-new", ["l", "m", "s"])),
        ("c", t[1], 200, '{"name":"cut'),
        ("d", t[0], 404, None),
    ]
    run = os.path.join(checkpoint_root(spark), "cadenza-test-stream", uuid.uuid4().hex)
    landing, table, ckpt = f"{run}/landing", f"{run}/table", f"{run}/checkpoint"
    # The newer lookups arrive first; the older ones after a restart.
    spark.createDataFrame(later, TRACK_META_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-0")
    start_meta_upserts(spark, landing, table, ckpt).awaitTermination()
    spark.createDataFrame(earlier, TRACK_META_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-1")
    start_meta_upserts(spark, landing, table, ckpt).awaitTermination()
    got = {r["id"]: (r["name"], r["image_count"], r["cover_url"]) for r in current_table(spark, table).collect()}
    assert got == {"a": ("a-new", 2, "m"), "b": ("b-new", 3, "m")}
    everything = spark.createDataFrame(later + earlier, TRACK_META_SCHEMA)
    batch = newest_per_key(usable_lookups(everything), "id", ["fetched_at"])
    assert sorted(tuple(r) for r in batch.collect()) == sorted(tuple(r) for r in current_table(spark, table).collect())
