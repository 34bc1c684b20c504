"""K-means clustering of projected tracks and clustering scores."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cadenza.functions.vectors import squared_distance, to_vector


def fit_kmeans(points: DataFrame, vector_col: str, k: int, seed: int, max_iter: int = 20) -> KMeansModel:
    """Euclidean k-means with k-means|| initialisation. Each iteration is one
    pass over the points with the k centres broadcast; only centres and
    per-centre sums reach the driver. Persist ``points`` before calling."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=vector_col, predictionCol="_kmeans_prediction")
    return km.fit(points)


def nearest_centre(vec: Column | str, centres: list[list[float]], dim: int) -> Column:
    """Number of the centre nearest ``vec``; ties go to the lower number.

    The minimum of ``(squared distance, number)`` structs is taken in one
    expression, so assignment is a projection - no join, no Python. For many
    centres prefer ``with_nearest_centre``, which keeps the generated code
    small.
    """
    v = F.col(vec) if isinstance(vec, str) else vec
    cands = [
        F.struct(
            squared_distance(v, F.array(*[F.lit(float(x)) for x in c]), dim).alias("d"),
            F.lit(j).alias("j"),
        )
        for j, c in enumerate(centres)
    ]
    return F.array_min(F.array(*cands))["j"].cast("int")


def with_nearest_centre(df: DataFrame, vec: str, centres: list[list[float]], dim: int, out: str) -> DataFrame:
    """Add ``out``, the number of the centre nearest ``vec`` (ties to the
    lower number). The distances to the centres are separate columns of one
    projection, which code generation compiles in pieces; a second
    projection takes the minimum."""
    v = F.col(vec)
    dists = {
        f"_d{j}": squared_distance(v, F.array(*[F.lit(float(x)) for x in c]), dim) for j, c in enumerate(centres)
    }
    pick = F.array_min(F.array(*[F.struct(F.col(f"_d{j}").alias("d"), F.lit(j).alias("j")) for j in range(len(centres))]))
    return df.withColumns(dists).withColumn(out, pick["j"].cast("int")).drop(*dists)


def centres_table(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    """The fitted centres as a small table ``(cluster_pca, centre)``."""
    return spark.createDataFrame(
        [(j, [float(x) for x in c]) for j, c in enumerate(centres)], "cluster_pca int, centre array<double>"
    )


def kmeans_cost(index: DataFrame, centres: DataFrame, dim: int) -> DataFrame:
    """Sum of squared distances of the rows to their cluster's centre, and the
    number of populated clusters. The centres table has one row per centre
    (bounded by k), so it is broadcast."""
    joined = index.join(F.broadcast(centres), "cluster_pca")
    return joined.agg(
        F.coalesce(F.sum(squared_distance("pca_features", "centre", dim)), F.lit(0.0)).alias("cost"),
        F.count_distinct("cluster_pca").cast("int").alias("clusters"),
    )


def silhouette(spark: SparkSession, points: DataFrame, vector_col: str, cluster_col: str) -> DataFrame:
    """Mean silhouette on squared Euclidean distance, as one row.

    ``ClusteringEvaluator`` computes it in O(n * clusters): per-cluster sums
    are aggregated and broadcast, and every point is scored against them
    (a point alone in its cluster scores 0). NULL when fewer than two
    clusters are populated.
    """
    schema = StructType([StructField("silhouette", DoubleType(), True)])
    populated = points.select(cluster_col).distinct().limit(2).count()
    if populated < 2:
        return spark.createDataFrame([(None,)], schema)
    vec = points.select(
        to_vector(vector_col).alias("_features"), F.col(cluster_col).cast("double").alias("_cluster")
    )
    evaluator = ClusteringEvaluator(
        featuresCol="_features", predictionCol="_cluster", metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return spark.createDataFrame([(float(evaluator.evaluate(vec)),)], schema)
