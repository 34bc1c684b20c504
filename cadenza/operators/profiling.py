"""Profiles of a table: column types and fill, summary statistics, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.text import decade

# Rank error allowed to approximate quartiles, as a share of the row count.
QUARTILE_ACCURACY = 10_000


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-NULL count and row count.

    One pass: a single aggregation with a ``count`` per column, turned into
    rows by ``stack`` in the same projection.
    """
    aggs = [F.count(F.col(_quote(c))).alias(f"c{i}") for i, c in enumerate(df.columns)]
    counted = df.agg(*aggs, F.count(F.lit(1)).alias("rows"))
    parts = []
    for i, (c, t) in enumerate(df.dtypes):
        parts += [str(i + 1), _sql_string(c), _sql_string(t.lower()), f"c{i}"]
    stacked = f"stack({len(df.columns)}, {', '.join(parts)}) AS (position, column, data_type, non_null)"
    return counted.selectExpr(stacked, "rows").select(
        F.col("position").cast("int"), "column", "data_type", "non_null", "rows"
    )


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and approximate quartiles per
    column, ignoring NULL and NaN; one aggregation pass over the table."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        parts += [
            _sql_string(c),
            f"n{i}",
            f"mean{i}",
            f"sd{i}",
            f"min{i}",
            f"q{i}[0]",
            f"q{i}[1]",
            f"q{i}[2]",
            f"max{i}",
        ]
    return stats.selectExpr(
        f"stack({len(columns)}, {', '.join(parts)}) "
        "AS (column, count, mean, stddev, min, p25, p50, p75, max)"
    )


def count_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Number of different values of a column, NULL counted as one more value
    (``count(DISTINCT c)`` would skip it)."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A handful of rows, for a quick look; which rows is not promised."""
    return df.limit(n)


def shuffle_rows(df: DataFrame, seed: int, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Every row once, with ``position`` numbering a random order 1..n that is
    reproducible for a seed.

    The order key is a hash of the seed and the whole row, so it does not
    depend on how the input is partitioned; identical rows get equal keys,
    and swapping them changes nothing. Rows are spread over hash buckets of
    bounded size, numbered inside each bucket, and shifted by the running
    total of the bucket sizes (a table with one row per bucket), so no task
    ever sees all rows.
    """
    cols = [F.col(_quote(c)) for c in df.columns]
    n = df.count()
    buckets = max(1, n // rows_per_bucket + 1)
    keyed = df.withColumn("_order", F.xxhash64(F.lit(seed), *cols))
    keyed = keyed.withColumn("_bucket", F.pmod(F.col("_order"), F.lit(buckets)))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy("_order"))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = keyed.withColumn("_local", local).join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_order", "_bucket", "_local", "_offset"
    )


def sample_by_decade(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of rows with a known year, the same rate in every
    decade, reproducible for a seed: a row is kept when a hash of the seed and
    its id falls below ``fraction``. Keyed on the id, not on the partition
    layout, so re-runs and retried tasks keep the same rows."""
    u = (F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(
        1 << 53
    )
    return df.where(F.col("year").isNotNull()).where(u < F.lit(fraction)).withColumn(
        "decade", decade("year")
    )
