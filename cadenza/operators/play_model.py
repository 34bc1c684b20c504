"""How likely a listener is to play a track that is shown to them.

A showing is described by what was known when it was made: its place in the list, how often
its listener and its track were played on earlier days, how the track's sound agrees with what
the listener played and skipped before, and how near it lies to the rest of its list. A
logistic regression weighs these. History is kept by day, so that a listener or track with a
large part of all showings has no more rows than days.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.times import utc_day
from cadenza.operators.catalog import latest_versions
from cadenza.operators.features import RECOMMENDER_FEATURES
from cadenza.sources.storage import written_once

# Showings by which a rate or a taste is drawn towards the average while little is known.
PRIOR = 20
SOUND = [f"s{i}" for i in range(len(RECOMMENDER_FEATURES))]
INPUTS = ["place", "user_rate", "user_seen", "track_rate", "track_seen", "taste", "apart", *SOUND]


def showings(served: DataFrame, cutoff: str) -> DataFrame:
    """One row per request and track: who was shown it, when and where in the list, and whether
    it was ``played`` (1), skipped (0), or neither is known. Outcomes of showings from ``cutoff``
    on are left out."""
    rows = served.groupBy("request_id", "track_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("position").alias("position"),
        F.min("served_at").alias("served_at"),
        F.max(F.when(F.col("outcome") == "played", 1.0).when(F.col("outcome") == "skipped", 0.0)).alias("played"),
    )
    return rows.withColumn("late", F.col("served_at") >= F.lit(cutoff).cast("timestamp")).withColumn("played", F.when(~F.col("late"), F.col("played")))


def track_sound(tracks: DataFrame) -> DataFrame:
    """The features of each current track less their mean, over their deviation; 0 if unknown."""
    current = latest_versions(tracks, RECOMMENDER_FEATURES)
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in RECOMMENDER_FEATURES}
    known = current.select("id", *(v.alias(c) for c, v in value.items()))
    spread = known.agg(*(f(c).alias(f"{c}_{f.__name__}") for c in RECOMMENDER_FEATURES for f in (F.avg, F.stddev))).first()

    def scaled(c: str) -> Column:
        mean, deviation = spread[f"{c}_avg"], spread[f"{c}_stddev"]
        return F.coalesce((F.col(c) - F.lit(mean)) / F.lit(deviation or None), F.lit(0.0))

    return known.select(F.col("id").alias("track_id"), *(scaled(c).alias(s) for c, s in zip(RECOMMENDER_FEATURES, SOUND)))


def _history(rows: DataFrame, key: str, *sums: Column) -> DataFrame:
    """``sums`` over the showings of each ``key`` on all days before each of its days."""
    by_day = rows.groupBy(key, "day").agg(*sums)
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    names = [c for c in by_day.columns if c not in (key, "day")]
    return by_day.select(key, "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in names))


def described(rows: DataFrame, sound: DataFrame) -> DataFrame:
    """Showings with the inputs of the model."""
    rows = rows.join(sound, "track_id", "left").fillna(0.0, SOUND).withColumn("day", utc_day("served_at"))
    rows = written_once(rows)
    mean = rows.agg(F.avg("played")).first()[0] or 0.0
    seen, played = F.count("played"), F.coalesce(F.sum("played"), F.lit(0.0))
    known = F.when(F.col("played").isNotNull(), 1.0)
    users = _history(
        rows,
        "user_id",
        seen.alias("user_n"),
        played.alias("user_plays"),
        *(F.sum(F.col(s) * known).alias(f"all_{s}") for s in SOUND),
        *(F.sum(F.col(s) * F.col("played")).alias(f"played_{s}") for s in SOUND),
    )
    tracks = _history(rows, "track_id", seen.alias("track_n"), played.alias("track_plays"))
    lists = rows.groupBy("request_id").agg(*(F.avg(s).alias(f"list_{s}") for s in SOUND))

    def rate(of: str) -> Column:
        return (F.col(f"{of}_plays") + PRIOR * mean) / (F.col(f"{of}_n") + PRIOR)

    # How played tracks differed from those shown, per feature, times the feature of this one.
    taste = [(F.col(f"played_{s}") - F.col("user_rate") * F.col(f"all_{s}")) / (F.col("user_n") + PRIOR) * F.col(s) for s in SOUND]
    apart = [(F.col(s) - F.col(f"list_{s}")) ** 2 for s in SOUND]
    return (
        rows.join(users, ["user_id", "day"])
        .join(tracks, ["track_id", "day"])
        .join(lists, "request_id")
        .withColumns({"place": F.log1p("position"), "user_rate": rate("user"), "track_rate": rate("track")})
        .withColumns({"user_seen": F.log1p("user_n"), "track_seen": F.log1p("track_n")})
        .withColumns({"taste": sum(taste, F.lit(0.0)), "apart": F.sqrt(sum(apart, F.lit(0.0)))})
        .select("request_id", "track_id", "late", "played", *INPUTS)
    )


def fit_plays(rows: DataFrame) -> PipelineModel:
    """Learns from the described showings whose outcome is known; there must be one."""
    regression = LogisticRegression(featuresCol="inputs", labelCol="played", regParam=0.01)
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), regression]).fit(rows.where("played is not null"))


def play_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``request_id, track_id, p_play`` for each described showing."""
    found = model.transform(rows)
    one_class = model.stages[-1].numClasses < 2
    p = F.lit(0.0) if one_class else vector_to_array("probability")[1]
    return found.select("request_id", "track_id", p.alias("p_play"))
