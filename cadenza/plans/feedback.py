"""Jobs on how listeners took to the tracks they were shown."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import listening, play_model
from cadenza.sources.storage import store_path, written_once
from cadenza.sources.tables import read_table


def tracks_played_together(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every played track, the ten that share most of its listeners: recommendations from
    behaviour instead of sound."""
    return listening.played_together(listening.played_tracks(read_table(spark, base_dir, "served_tracks")), k)


TRACKS_PLAYED_TOGETHER_SQL = """
WITH plays AS (SELECT DISTINCT user_id, track_id FROM served_tracks WHERE outcome = 'played'),
     listeners AS (SELECT track_id, count(*) AS n FROM plays GROUP BY 1),
     pairs AS (SELECT a.track_id, b.track_id AS other_id, count(*) AS shared
               FROM plays a JOIN plays b ON a.user_id = b.user_id AND a.track_id <> b.track_id
               GROUP BY 1, 2 HAVING count(*) >= 2),
     scored AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity
                FROM pairs p JOIN listeners x ON x.track_id = p.track_id JOIN listeners y ON y.track_id = other_id)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, other_id) AS rank,
       other_id, shared, similarity
FROM scored QUALIFY rank <= 10
"""


def predict_plays(spark: SparkSession, base_dir: str, cutoff: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """How likely each track shown from ``cutoff`` on was to be played, learnt from what was
    shown before. The fitted model is stored in a folder of its own."""
    served, tracks = (read_table(spark, base_dir, t) for t in ("served_tracks", "tracks"))
    shown = play_model.showings(served, cutoff)
    rows = written_once(play_model.described(shown, play_model.track_sound(tracks)))
    late = rows.where("late")
    if rows.where("played is not null").isEmpty():
        return late.select("request_id", "track_id", F.lit(0.5).alias("p_play"))
    model = play_model.fit_plays(rows)
    model.save(store_path(spark, base_dir, "play_model", uuid.uuid4().hex))
    return play_model.play_probability(model, late)
