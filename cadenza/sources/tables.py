"""Reading and writing the catalog's tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; filters and projections applied later
    are pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing any earlier copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    escape: str = '"',
) -> DataFrame:
    """Scan CSV files with a header row.

    Quotes inside quoted fields are escaped by doubling them (RFC 4180), so a
    field such as ``"[""O'X"", 'Y']"`` stays one field. Pass a schema to skip the
    extra inference pass over the files.
    """
    reader = spark.read.option("header", True).option("escape", escape).option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write a table of plain columns as CSV files that ``read_exact_csv`` restores exactly.

    A NULL is an empty field and an empty text a quoted one. Times are written as
    microseconds since 1970, so no time zone takes part.
    """
    times = {c: F.unix_micros(c) for c, kind in df.dtypes if kind == "timestamp"}
    writer = df.withColumns(times).write.options(**_EXACT_CSV, emptyValue='""')
    writer.csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_exact_csv`` wrote, with its schema."""
    times = [f.name for f in schema if f.dataType.typeName() == "timestamp"]
    written = StructType([StructField(f.name, LongType() if f.name in times else f.dataType) for f in schema])
    # The reader takes empty texts for NULL, so they come back as a mark that no text has.
    mark = uuid.uuid4().hex
    rows = spark.read.schema(written).options(**_EXACT_CSV, emptyValue=mark, multiLine=True, mode="FAILFAST").csv(path)
    texts = [f.name for f in schema if f.dataType.typeName() == "string"]
    return rows.withColumns(
        {c: F.timestamp_micros(c) for c in times} | {c: F.when(F.col(c) == mark, "").otherwise(F.col(c)) for c in texts}
    )


_EXACT_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
