"""String and calendar expressions over catalog columns.

All of them are built-in Spark expressions, so they run inside generated code
and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A list element in the delivered artist and genre columns: text wrapped in
# single quotes, or in double quotes when the text holds an apostrophe.
LIST_ELEMENT_PATTERN = "('[^']*'|\"[^\"]*\")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_artists(c: Column | str) -> Column:
    """Rewrite list syntax to ``A; B``: drop every ``[``, ``]`` and apostrophe
    and turn every comma into ``;``. NULL stays NULL; applying it twice changes
    nothing more."""
    return F.translate(_col(c), ",[]'", ";")


def strip_double_quotes(c: Column | str) -> Column:
    """Remove every ``"`` character, as provider files wrap some names in them."""
    return F.translate(_col(c), '"', "")


def parse_list(c: Column | str) -> Column:
    """Split a list-syntax string into its elements, without the wrapping quotes.

    ``['A', "O'B", 'C, D']`` gives ``[A, O'B, C, D]``; ``[]`` and NULL give an
    empty array. Text inside the quotes is kept exactly.
    """
    quoted = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(LIST_ELEMENT_PATTERN), 1)
    return F.transform(quoted, lambda x: F.substring(x, 2, F.length(x) - 2))


def track_label(artists: Column | str, name: Column | str) -> Column:
    """The display label users search by, ``<artists> - <name>``; NULL when
    either part is NULL (``concat``, unlike ``concat_ws``, propagates NULL)."""
    return F.concat(_col(artists), F.lit(" - "), _col(name))


def decade(year: Column | str) -> Column:
    """``1987`` gives ``1980s``, ``-5`` gives ``-10s``; exact integer arithmetic."""
    y = _col(year).cast("bigint")
    return F.concat((y - F.pmod(y, F.lit(10))).cast("string"), F.lit("s"))


def is_nan(c: Column | str) -> Column:
    """NaN test that is NULL-safe (false for NULL)."""
    return F.coalesce(F.isnan(_col(c)), F.lit(False))
