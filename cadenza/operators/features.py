"""Feature scaling and principal components, with MLlib.

Fitting makes one pass over the rows for the feature deviations and one for
the covariance matrix (a tree aggregation of a 15x15 Gramian); only those
small matrices reach the driver, where the eigen-decomposition runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

# The recommender's features in table order.
RECOMMENDER_FEATURES = [
    "year",
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
    "duration_ms",
    "mode",
    "key",
    "explicit",
    "popularity",
]


def assembler(features: list[str]) -> VectorAssembler:
    """Packs the feature columns into one vector; rows must be complete."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def scaler() -> StandardScaler:
    """Divide each feature by its sample deviation, no centring; a constant
    feature becomes 0."""
    return StandardScaler(inputCol="features", outputCol="features_scaled", withMean=False, withStd=True)


def scaling_pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[assembler(features), scaler()])


def projection_pipeline(features: list[str], k: int) -> Pipeline:
    """Assemble, scale, then project the (uncentred) scaled vectors on the
    top ``k`` principal axes of their covariance."""
    pca = PCA(k=k, inputCol="features_scaled", outputCol="pca_vector")
    return Pipeline(stages=[assembler(features), scaler(), pca])


def scale_features(rows: DataFrame, features: list[str] = RECOMMENDER_FEATURES) -> DataFrame:
    model = scaling_pipeline(features).fit(rows)
    return model.transform(rows).select("id", vector_to_array("features_scaled").alias("features_scaled"))


def explained_variance_ratios(rows: DataFrame, features: list[str] = RECOMMENDER_FEATURES) -> list[float]:
    """Share of the scaled features' variance per principal component, from a
    full-rank PCA fit."""
    model = projection_pipeline(features, len(features)).fit(rows)
    pca_model = model.stages[-1]
    return [float(v) for v in pca_model.explainedVariance.toArray()]


def variance_table(spark: SparkSession, ratios: list[float]) -> DataFrame:
    """``(component, ratio, cumulative)`` from fitted ratios (one row per
    feature; the running total is a window over those few rows)."""
    schema = StructType(
        [StructField("component", IntegerType(), False), StructField("ratio", DoubleType(), False)]
    )
    df = spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)], schema)
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("cumulative", F.sum("ratio").over(running))


def choose_components(variance: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Components whose cumulative share stays at or below the threshold, at
    least one; with the share they cover."""
    chosen = variance.agg(
        F.greatest(F.count_if(F.col("cumulative") <= threshold), F.lit(1)).cast("int").alias("components")
    )
    return (
        chosen.join(variance, F.col("component") == F.col("components"))
        .select(F.lit(float(threshold)).alias("threshold"), "components", F.col("cumulative").alias("covered"))
    )


def project(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted projection pipeline; adds ``pca_features`` as an array."""
    return model.transform(rows).withColumn("pca_features", vector_to_array("pca_vector"))
