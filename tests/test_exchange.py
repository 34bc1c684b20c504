"""CSV exchange, strict parsing of delivered text, and days in UTC."""

from __future__ import annotations

import datetime

import pytest

from cadenza.functions.metadata import is_json_object
from cadenza.functions.times import utc_day, utc_hour
from cadenza.plans import catalog
from cadenza.sources.tables import read_exact_csv, read_table, write_exact_csv


def test_catalog_survives_csv(spark, odd):
    tracks = read_table(spark, odd, "tracks")
    back = catalog.catalog_csv_exchange(spark, odd)
    assert back.dtypes == tracks.dtypes
    assert back.exceptAll(tracks).count() == tracks.exceptAll(back).count() == 0


def test_awkward_texts_survive_csv(spark, tmp_path):
    texts = [None, "", " a ", 'x"y', "a,b", "l\nm", "l\r\nm", "\\", '\\"', '""', "NaN", "null", "ü", "\r"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string").coalesce(1)
    write_exact_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_exact_csv(spark, str(tmp_path / "t"), df.schema).collect())) == list(enumerate(texts))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_days_and_hours_are_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_micros(1772496123000000) AS t")
        day, hour = df.select(utc_day("t"), utc_hour("t").cast("long")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == datetime.date(2026, 3, 3)
    assert hour == 1772496000


def test_only_whole_json_objects_count(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} trailing', '{"a":1},{"b":2}', '{"a":', "[1]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, p string")
    assert [r.n for r in df.where(is_json_object("p")).orderBy("n").collect()] == [0, 1]
