"""Column expressions shared by the operators (JVM-side, no Python UDFs)."""

from changelake.functions.images import (
    field_text,
    image_columns,
    is_json_object,
    parse_image,
    typed_field,
)
from changelake.functions.time import hour_start, utc, utc_date

__all__ = [
    "field_text",
    "hour_start",
    "image_columns",
    "is_json_object",
    "parse_image",
    "typed_field",
    "utc",
    "utc_date",
]
