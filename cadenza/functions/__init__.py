"""Column expressions used across the catalog jobs."""

from cadenza.functions.metadata import cover_url, image_count, is_json_object, parse_document
from cadenza.functions.text import (
    clean_artists,
    decade,
    is_nan,
    parse_list,
    strip_double_quotes,
    track_label,
)
from cadenza.functions.vectors import component, euclidean, squared_distance, to_vector

__all__ = [
    "clean_artists",
    "component",
    "cover_url",
    "decade",
    "euclidean",
    "image_count",
    "is_json_object",
    "is_nan",
    "parse_document",
    "parse_list",
    "squared_distance",
    "strip_double_quotes",
    "to_vector",
    "track_label",
]
