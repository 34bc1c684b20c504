"""Column expressions on hand-made edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cadenza.functions import clean_artists, decade, euclidean, parse_list, squared_distance, track_label
from cadenza.functions.metadata import cover_url, image_count, is_json_object, parse_document


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_artists(spark):
    rows = one_col(spark, ["['A', 'B']", "[\"O'X\"]", "['X, The Y']", "[]", None])
    got = [r[0] for r in rows.select(clean_artists("v")).collect()]
    assert got == ["A; B", '"OX"', "X; The Y", "", None]
    twice = [r[0] for r in rows.select(clean_artists(clean_artists("v"))).collect()]
    assert twice == got


def test_parse_list_keeps_text_inside_quotes(spark):
    rows = one_col(spark, ["['A', 'B']", "[\"O'X\", 'Y']", "['X, The Y']", "[]", None, "[' padded ', 'A', 'A']"])
    got = [r[0] for r in rows.select(parse_list("v")).collect()]
    assert got == [["A", "B"], ["O'X", "Y"], ["X, The Y"], [], [], [" padded ", "A", "A"]]


def test_track_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("A; B", "Song"), (None, "Song"), ("A", None)], "a string, n string")
    got = [r[0] for r in df.select(track_label("a", "n")).collect()]
    assert got == ["A; B - Song", None, None]


def test_decade(spark):
    rows = one_col(spark, [1929, 1930, -5, None, 1987, 2020], "bigint")
    got = [r[0] for r in rows.select(decade("v")).collect()]
    assert got == ["1920s", "1930s", "-10s", None, "1980s", "2020s"]


def test_distances_match_python(spark):
    df = spark.createDataFrame([([0.0, 3.0, 1.5], [4.0, 0.0, 1.5])], "a array<double>, b array<double>")
    unrolled, folded, sq = df.select(euclidean("a", "b", 3), euclidean("a", "b"), squared_distance("a", "b", 3)).first()
    assert unrolled == folded == 5.0
    assert sq == 25.0


@pytest.mark.parametrize(
    "payload,usable,count,cover",
    [
        # Made-up metadata documents for the test.
        ('{"name":"N","album":{"name":"A","images":[{"url":"l"},{"url":"m"},{"url":"s"}]}}', True, 3, "m"),
        ('{"name":"N","album":{"name":"A","images":[{"url":"l"}]}}', True, 1, None),
        ('{"name":"N"}', True, 0, None),
        ('{"name":"N","album":{"images":[{"url":"l"},{"u', False, None, None),
        ("[1, 2]", False, None, None),
        ("not json", False, None, None),
    ],
)
def test_metadata_fields(spark, payload, usable, count, cover):
    df = one_col(spark, [payload])
    doc = parse_document("v")
    ok, n, url = df.select(is_json_object("v"), image_count(doc), cover_url(doc)).first()
    assert bool(ok) == usable
    if usable:
        assert n == count
        assert url == cover


def test_nan_is_not_null_in_counts(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    assert df.select(F.count("x")).first()[0] == 2
    assert math.isnan(df.first()[0])


def test_correlations_are_null_for_constant_features_and_single_rows(spark):
    from cadenza.operators.analytics import feature_correlations

    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in feature_correlations(df, ["a", "b", "c"]).collect()}
    import numpy as np

    assert got[("a", "b")] == pytest.approx(np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.5, 6.0])[0, 1])
    assert got[("a", "c")] is None and got[("b", "c")] is None
    one = feature_correlations(df.limit(1), ["a", "b"]).collect()
    assert [r[2] for r in one] == [None]


def test_scaling_divides_by_sample_deviation_and_zeroes_constants(spark):
    from cadenza.operators.features import scale_features

    df = spark.createDataFrame([("a", 1.0, 7.0), ("b", 2.0, 7.0), ("c", 3.0, 7.0)], "id string, x double, c double")
    got = {r["id"]: r["features_scaled"] for r in scale_features(df, ["x", "c"]).collect()}
    assert got == {"a": [1.0, 0.0], "b": [2.0, 0.0], "c": [3.0, 0.0]}


@pytest.mark.parametrize(
    "ratios,components,covered",
    [([0.4, 0.3, 0.3], 2, 0.7), ([0.8, 0.2], 1, 0.8), ([0.5, 0.2, 0.2, 0.1], 2, 0.7)],
)
def test_choose_components_keeps_at_most_the_threshold(spark, ratios, components, covered):
    from cadenza.operators.features import choose_components, variance_table

    row = choose_components(variance_table(spark, ratios), 0.7).first()
    assert row["components"] == components
    assert row["covered"] == pytest.approx(covered)
