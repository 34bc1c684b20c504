"""Landing the provider's aggregate files as Parquet tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.storage import store_path
from cadenza.sources.tables import read_table, write_parquet

PROVIDER_TABLES = ["artist_stats", "artist_genres", "genre_stats", "year_stats"]


def land_provider_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each provider table whole (replacing earlier copies) and report
    the rows landed, counted from what was written."""
    counts = []
    for name in PROVIDER_TABLES:
        out = store_path(spark, base_dir, "provider", name)
        write_parquet(read_table(spark, base_dir, name), out)
        counts.append(
            spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, counts)


LAND_PROVIDER_AGGREGATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in PROVIDER_TABLES
)
