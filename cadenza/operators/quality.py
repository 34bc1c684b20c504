"""Domain rules for the delivered catalog, and the quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import is_nan
from cadenza.operators.catalog import CATALOG_COLUMNS, DOUBLE_FEATURES

# Features that are shares between 0 and 1.
UNIT_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "speechiness",
    "valence",
]

# Rule names in report order; duplicate_id needs a count per id, the others
# look at one row at a time.
ROW_RULES = [
    "null_field",
    "nan_feature",
    "unit_range",
    "key_range",
    "binary_flag",
    "popularity_range",
    "nonpositive_tempo",
    "bad_release_date",
    "year_mismatch",
]
ALL_RULES = [*ROW_RULES, "duplicate_id"]


def _valued(c: str) -> Column:
    """A value that is present: not NULL and, for doubles, not NaN."""
    return F.col(c).isNotNull() & ~is_nan(c)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _valid_release_date(rd: Column) -> Column:
    """``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` with a real month and day
    (leap years included)."""
    shape = rd.rlike(r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$")
    y = F.substring(rd, 1, 4).try_cast("int")
    m = F.substring(rd, 6, 2).try_cast("int")
    d = F.substring(rd, 9, 2).try_cast("int")
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    days = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    length = F.length(rd)
    month_ok = (m >= 1) & (m <= 12)
    day_ok = (d >= 1) & (d <= days)
    return shape & (
        (length == 4) | ((length == 7) & month_ok) | ((length == 10) & month_ok & day_ok)
    )


def rule_flags(tracks: DataFrame) -> dict[str, Column]:
    """A boolean column per row rule. NULL and NaN values break no rule but
    ``null_field`` and ``nan_feature``."""
    rd = F.col("release_date")
    first4 = F.substring(rd, 1, 4)
    return {
        "null_field": _any([F.col(c).isNull() for c in CATALOG_COLUMNS]),
        "nan_feature": _any([is_nan(c) for c in DOUBLE_FEATURES]),
        "unit_range": _any(
            [_valued(c) & ((F.col(c) < 0) | (F.col(c) > 1)) for c in UNIT_FEATURES]
        ),
        "key_range": F.coalesce((F.col("key") < 0) | (F.col("key") > 11), F.lit(False)),
        "binary_flag": F.coalesce(~F.col("mode").isin(0, 1), F.lit(False))
        | F.coalesce(~F.col("explicit").isin(0, 1), F.lit(False)),
        "popularity_range": F.coalesce(
            (F.col("popularity") < 0) | (F.col("popularity") > 100), F.lit(False)
        ),
        "nonpositive_tempo": _valued("tempo") & (F.col("tempo") <= 0),
        "bad_release_date": rd.isNotNull() & ~F.coalesce(_valid_release_date(rd), F.lit(False)),
        "year_mismatch": F.coalesce(
            first4.rlike("^[0-9]{4}$") & (first4.try_cast("bigint") != F.col("year")), F.lit(False)
        ),
    }


def validate(tracks: DataFrame) -> DataFrame:
    """Rows breaking each rule, with the table's row count; all rules listed.

    One scan and one shuffle: rows are grouped by ``id`` (partially aggregated
    on the map side), counting rows and rule breaks per id; a second, global
    aggregation sums them and counts the rows of repeated ids.
    """
    flags = rule_flags(tracks)
    per_id = tracks.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )
    totals = per_id.agg(
        F.sum("n").alias("total_rows"),
        *[F.sum(name).alias(name) for name in ROW_RULES],
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("duplicate_id"),
    )
    parts = ", ".join(f"'{r}', {r}" for r in ALL_RULES)
    return totals.selectExpr(
        f"stack({len(ALL_RULES)}, {parts}) AS (rule, failing_rows)", "total_rows"
    ).select("rule", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"),
             F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"))


def with_reasons(tracks: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken row rules, ascending."""
    flags = rule_flags(tracks)
    names = sorted(flags)
    reasons = F.filter(
        F.array(*[F.when(flags[n], F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return tracks.withColumn("reasons", reasons)
