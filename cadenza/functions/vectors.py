"""Expressions over fixed-length numeric arrays (feature vectors).

Vectors travel as ``array<double>`` outside MLlib. When the dimension is known
when the plan is built, distances are unrolled into plain arithmetic, which
whole-stage code generation compiles; otherwise they fall back to higher-order
functions, which also stay in the JVM.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Squared Euclidean distance between two arrays of equal length."""
    a, b = _col(a), _col(b)
    if dim is not None:
        terms = [(a[i] - b[i]) * (a[i] - b[i]) for i in range(dim)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, d: acc + d,
    )


def euclidean(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Euclidean (L2) distance between two arrays of equal length."""
    return F.sqrt(squared_distance(a, b, dim))


def component(v: Column | str, i: int) -> Column:
    """Element ``i`` (0-based) of an array; NULL when out of range."""
    return F.get(_col(v), i)




def to_vector(c: Column | str) -> Column:
    """An ``array<double>`` column as an MLlib dense vector, for estimators
    and evaluators that take vectors."""
    return array_to_vector(_col(c))
