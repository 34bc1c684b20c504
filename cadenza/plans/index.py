"""The recommender's index: fitting, storing and loading it.

Fitting labels the current catalog, scales the fifteen features, projects
them on six principal components and groups the tracks into 50 k-means
clusters. The fitted scaling, components and centres are stored as MLlib
models plus a centres table; the indexed catalog is stored as Parquet,
partitioned by cluster so that a search inside one cluster reads one folder.

Every fit is stored in its own version folder and adds a row to the table of
versions; the newest row names the current one, so tables derived from an index (answers, similar-track
lists) are kept per version and never mix two fits.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import parse_list
from cadenza.functions.vectors import component
from cadenza.operators.catalog import index_rows
from cadenza.operators.clustering import centres_table, fit_kmeans, with_nearest_centre
from cadenza.operators.features import RECOMMENDER_FEATURES, project, projection_pipeline
from cadenza.sources.storage import store_path
from cadenza.sources.tables import read_table
from cadenza.sources.versions import newest, publish

COMPONENTS = 6
CLUSTERS = 50
KMEANS_SEED = 1224
# Rows per file of the stored index.
ROWS_PER_FILE = 2_000_000

# Columns of the stored index table.
INDEX_COLUMNS = [
    "id",
    "artists_song",
    "artists",
    "artist_list",
    "year",
    "features",
    "pca_features",
    "x",
    "y",
    "origin",
    "cluster_pca",
]
# Index rows placed by a fit, and rows placed later with the stored model.
FITTED = "fit"
ASSIGNED = "assigned"


@dataclass
class TrackIndex:
    """A stored index: the table and the fitted models behind it. The
    projection model is loaded only when a job needs it (placing new tracks);
    searches need just the table and the centres."""

    stored: DataFrame
    centres: list[list[float]]
    path: str
    app_id: str

    @property
    def projection(self) -> PipelineModel:
        key = (self.app_id, self.path)
        if key not in _PROJECTIONS:
            _PROJECTIONS[key] = PipelineModel.load(f"{self.path}/model/projection")
        return _PROJECTIONS[key]

    @property
    def table(self) -> DataFrame:
        """The rows the fit indexed."""
        return self.stored.where(F.col("origin") == FITTED)

    @property
    def dim(self) -> int:
        return len(self.centres[0])

    def centres_df(self, spark: SparkSession) -> DataFrame:
        return centres_table(spark, self.centres)

    def labels(self, spark: SparkSession) -> DataFrame:
        """The fitted rows in order of their labels: a look-up reads only the parts that can hold it."""
        return spark.read.parquet(f"{self.path}/labels")

    def derived(self, name: str) -> str:
        """Folder for a table computed from this version of the index."""
        return f"{self.path}/derived/{name}"


def index_root(spark: SparkSession, base_dir: str) -> str:
    return store_path(spark, base_dir, "index")


def build_index_rows(
    projection: PipelineModel, rows: DataFrame, centres: list[list[float]], origin: str = FITTED
) -> DataFrame:
    """Project labelled catalog rows and place each in its nearest centre."""
    projected = project(projection, rows)
    dim = len(centres[0])
    placed = projected.select(
        "id",
        "artists_song",
        "artists",
        F.array_distinct(parse_list("artists_raw")).alias("artist_list"),
        "year",
        F.array(*[F.col(c).cast("double") for c in RECOMMENDER_FEATURES]).alias("features"),
        "pca_features",
        component("pca_features", 0).alias("x"),
        component("pca_features", 1).alias("y"),
        F.lit(origin).alias("origin"),
    )
    return with_nearest_centre(placed, "pca_features", centres, dim, "cluster_pca")


def write_index_table(
    table: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write index rows partitioned by cluster, in files of about
    ``rows_per_file`` rows.

    Rows are counted per cluster first (one row per cluster comes back).
    Each cluster is then spread over as many hash buckets of its ids as its
    size calls for, and the rows are shuffled on (cluster, bucket): a large
    cluster is written by many tasks, and no task writes a file per cluster.
    """
    counts = table.groupBy("cluster_pca").agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        table.write.mode(mode).partitionBy("cluster_pca").parquet(path)
        return
    spread = {int(r["cluster_pca"]): max(1, math.ceil(r["n"] / rows_per_file)) for r in counts}
    buckets = F.create_map(*[F.lit(x) for c, b in sorted(spread.items()) for x in (c, b)])
    salted = table.withColumn(
        "_bucket", F.pmod(F.xxhash64("id"), F.coalesce(F.element_at(buckets, F.col("cluster_pca")), F.lit(1)))
    )
    (
        salted.repartition(sum(spread.values()), "cluster_pca", "_bucket")
        .drop("_bucket")
        .write.mode(mode)
        .partitionBy("cluster_pca")
        .parquet(path)
    )


def fit_models(
    spark: SparkSession, rows: DataFrame, path: str, components: int = COMPONENTS, clusters: int = CLUSTERS, seed: int = KMEANS_SEED
) -> tuple[PipelineModel, list[list[float]]]:
    """Fit the projection and the cluster centres on labelled catalog rows and store them below
    ``path``. The rows are read several times, so they should be persisted."""
    projection = projection_pipeline(RECOMMENDER_FEATURES, components).fit(rows)
    projected = projection.transform(rows).select("pca_vector").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kmeans: KMeansModel = fit_kmeans(projected, "pca_vector", clusters, seed)
    finally:
        projected.unpersist()
    centres = [[float(x) for x in c] for c in kmeans.clusterCenters()]
    projection.write().overwrite().save(f"{path}/projection")
    kmeans.write().overwrite().save(f"{path}/kmeans")
    centres_table(spark, centres).write.mode("overwrite").parquet(f"{path}/centres")
    return projection, centres


def fit_index(
    spark: SparkSession,
    base_dir: str,
    components: int = COMPONENTS,
    clusters: int = CLUSTERS,
    seed: int = KMEANS_SEED,
) -> TrackIndex:
    """Fit and store a new version of the index for the catalog in ``base_dir``."""
    root = index_root(spark, base_dir)
    loc = f"{root}/v-{uuid.uuid4().hex}"
    rows = index_rows(read_table(spark, base_dir, "tracks"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        projection, centres = fit_models(spark, rows, f"{loc}/model", components, clusters, seed)
        built = build_index_rows(projection, rows, centres).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_index_table(built, f"{loc}/table")
            built.select("artists_song", "id", "cluster_pca", "pca_features").sort("artists_song", "id").write.parquet(
                f"{loc}/labels"
            )
        finally:
            built.unpersist()
    finally:
        rows.unpersist()
    publish(spark, root, loc)
    key = (spark.sparkContext.applicationId, loc)
    _PROJECTIONS[key] = projection
    _CENTRES[key] = centres
    return open_index(spark, loc)


# Models and centres already loaded in this application, by index version.
# A version folder is never rewritten, so they can be reused.
_PROJECTIONS: dict[tuple[str, str], PipelineModel] = {}
_CENTRES: dict[tuple[str, str], list[list[float]]] = {}


def open_index(spark: SparkSession, loc: str) -> TrackIndex:
    app_id = spark.sparkContext.applicationId
    key = (app_id, loc)
    if key not in _CENTRES:
        centre_rows = spark.read.parquet(f"{loc}/model/centres").orderBy("cluster_pca").collect()
        _CENTRES[key] = [list(r["centre"]) for r in centre_rows]
    stored = spark.read.parquet(f"{loc}/table").select(*INDEX_COLUMNS)
    stored = stored.withColumn("cluster_pca", F.col("cluster_pca").cast("int"))
    return TrackIndex(stored=stored, centres=_CENTRES[key], path=loc, app_id=app_id)


def load_index(spark: SparkSession, base_dir: str) -> TrackIndex:
    """The current stored index for ``base_dir``; fitted and stored first if
    there is none yet."""
    stored = newest(spark, index_root(spark, base_dir))
    return open_index(spark, stored) if stored else fit_index(spark, base_dir)
