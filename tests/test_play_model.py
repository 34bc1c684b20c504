"""The play model: what it may know, and whether it ranks showings better than chance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators import play_model
from cadenza.plans import feedback

CUTOFF = "2026-05-01T00:00:00Z"


def predictions(served, tracks):
    rows = play_model.described(play_model.showings(served, CUTOFF), play_model.track_sound(tracks))
    found = play_model.play_probability(play_model.fit_plays(rows), rows.where("late")).collect()
    return {(r.request_id, r.track_id): r.p_play for r in found}


def test_later_outcomes_change_nothing(spark, odd):
    served, tracks = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("served_tracks", "tracks"))
    # A showing that is reported several times was made at the earliest of them.
    first_report = F.min("served_at").over(Window.partitionBy("request_id", "track_id"))
    late = first_report >= F.lit(CUTOFF).cast("timestamp")
    turned = F.when(F.col("outcome") == "played", "skipped").otherwise("played")
    changed = served.withColumn("late", late).withColumn("outcome", F.when(F.col("late"), turned).otherwise(F.col("outcome")))
    first, second = predictions(served, tracks), predictions(changed, tracks)
    assert first and first.keys() == second.keys()
    assert all(math.isclose(p, second[k], abs_tol=1e-9) and 0 <= p <= 1 for k, p in first.items())


def test_history_ends_the_day_before(spark):
    # Made-up showings: request, user, track, place, day, outcome.
    shown = [(1, 1, "a", 1, 1, "played"), (1, 1, "b", 2, 1, "skipped"), (2, 1, "a", 1, 1, None), (3, 1, "a", 1, 2, "skipped"), (4, 2, "a", 1, 9, "played")]
    served = spark.createDataFrame(shown, "request_id long, user_id long, track_id string, position long, day int, outcome string")
    served = served.withColumn("served_at", F.expr("make_timestamp(2026, 1, day, 12, 0, 0)"))
    sound = spark.createDataFrame([("a", *[0.5] * len(play_model.SOUND))], ["track_id", *play_model.SOUND])
    rows = {r.request_id: r for r in play_model.described(play_model.showings(served, CUTOFF), sound).where("track_id = 'a'").collect()}
    seen = {k: (round(math.expm1(r.user_seen)), round(math.expm1(r.track_seen))) for k, r in rows.items()}
    assert seen == {1: (0, 0), 2: (0, 0), 3: (2, 1), 4: (0, 2)}
    # Two of four known outcomes are plays, and so is one of the user's two on the first day.
    assert rows[3].user_rate == pytest.approx(0.5) and rows[4].track_rate == pytest.approx(0.5)


def test_ranks_better_than_chance(spark, sf001):
    found = {(r.request_id, r.track_id): r.p_play for r in feedback.predict_plays(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/served_tracks.parquet").where("outcome is not null").collect()
    played = {(r.request_id, r.track_id) for r in rows if r.outcome == "played"}
    known = {(r.request_id, r.track_id) for r in rows} & found.keys()
    good, bad = [[found[k] for k in known if (k in played) == side] for side in (True, False)]
    won = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert won / len(good) / len(bad) > 0.54


def test_without_known_outcomes(spark, sf0001, tmp_path):
    served = spark.read.parquet(f"{sf0001}/served_tracks.parquet").withColumn("outcome", F.lit(None).cast("string"))
    served.write.parquet(f"{tmp_path}/served_tracks.parquet")
    spark.read.parquet(f"{sf0001}/tracks.parquet").write.parquet(f"{tmp_path}/tracks.parquet")
    assert {r.p_play for r in feedback.predict_plays(spark, str(tmp_path)).collect()} == {0.5}
