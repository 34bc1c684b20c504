"""Fields of the track metadata documents returned by the catalog web service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Only the fields the catalog uses; everything else in the document is ignored.
TRACK_DOCUMENT = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField(
            "album",
            StructType(
                [
                    StructField("name", StringType()),
                    StructField(
                        "images",
                        ArrayType(
                            StructType(
                                [
                                    StructField("url", StringType()),
                                    StructField("height", LongType()),
                                    StructField("width", LongType()),
                                ]
                            )
                        ),
                    ),
                    StructField("release_date", StringType()),
                ]
            ),
        ),
        StructField("popularity", LongType()),
    ]
)


def parse_document(payload: Column | str) -> Column:
    """Parse a JSON payload; a document that is not a JSON object gives NULL.

    FAILFAST would abort the job on one cut-off document; PERMISSIVE mode with
    no corrupt-record column yields a NULL struct for it instead.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(p, TRACK_DOCUMENT, {"mode": "PERMISSIVE"})


def is_json_object(payload: Column | str) -> Column:
    """True when the payload is a syntactically valid JSON object."""
    p = F.col(payload) if isinstance(payload, str) else payload
    trimmed = F.regexp_replace(p, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    # json_object_keys returns NULL for invalid JSON and for non-objects, but passes over
    # text after the object; as the only element of an array the object must stand alone.
    alone = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1
    whole = trimmed.startswith("{") & trimmed.endswith("}") & alone
    return F.coalesce(whole, F.lit(False)) & F.json_object_keys(trimmed).isNotNull()


def cover_url(doc: Column) -> Column:
    """URL of the second album image (the medium size), NULL with fewer than two."""
    return F.get(doc["album"]["images"], 1)["url"]


def image_count(doc: Column) -> Column:
    """Number of album images; 0 when the document has none."""
    images = doc["album"]["images"]
    return F.when(images.isNull(), F.lit(0)).otherwise(F.size(images)).cast("int")
