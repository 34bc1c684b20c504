"""Round trips through the table readers and writers."""

from __future__ import annotations

import os
import uuid

from cadenza.sources.storage import checkpoint_root
from cadenza.sources.tables import read_csv, read_parquet, write_parquet

# Made-up catalog rows with the awkward characters delivered files contain.
ROWS = [
    ("t1", 'Say "Hi", Bye', "[\"O'X\", 'Y']", 1.5, 7),
    ("t2", "Plain", "['X, The Y']", -2.25, 0),
    ("t3", "", "[]", 0.0, None),
]
SCHEMA = "id string, name string, artists string, score double, n bigint"


def scratch(spark, name):
    return os.path.join(checkpoint_root(spark), "cadenza-test-sources", f"{name}-{uuid.uuid4().hex}")


def test_csv_round_trip_keeps_quotes_and_commas(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = scratch(spark, "csv")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = read_csv(spark, path, SCHEMA)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in ROWS)
    assert got == want
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["score"] == "double"
    assert sorted(r["artists"] for r in inferred.collect()) == sorted(r[2] for r in ROWS)


def test_parquet_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = scratch(spark, "parquet")
    write_parquet(df, path)
    write_parquet(df, path)
    back = read_parquet(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)
