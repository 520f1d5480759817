"""Encoding typed row changes into the change envelope.

A change is a typed row before and after (structs of a table's columns, NULL
for the side that does not exist).  Images are written as JSON with every
field present (NULLs included, so a NULL is never mistaken for a dropped
column) and timestamps to the microsecond; decimals keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.spec import ENVELOPE_COLUMNS, TableSpec

# JSON writer options for row images.
IMAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class SchemaMismatch(ValueError):
    """A typed change batch whose row type differs from the table's spec."""


def image_json(row: Column) -> Column:
    """A typed row as a JSON image; a NULL row stays NULL."""
    return F.when(row.isNotNull(), F.to_json(row, IMAGE_JSON_OPTIONS))


def check_row_type(changes: DataFrame, spec: TableSpec) -> None:
    """Fail when the before or after struct does not carry the spec's columns
    with the spec's types (a widened or renamed column is caught here, before
    any value shows it)."""
    expected = {f.name: f.dataType for f in spec.schema.fields}
    for side in ("before", "after"):
        actual = {f.name: f.dataType for f in changes.schema[side].dataType.fields}
        wrong = {c: (t, actual.get(c)) for c, t in expected.items() if actual.get(c) != t}
        if wrong:
            listed = ", ".join(f"{c}: expected {t.simpleString()}, got {a.simpleString() if a else 'nothing'}"
                               for c, (t, a) in wrong.items())
            raise SchemaMismatch(f"{spec.name}.{side} does not match the contract: {listed}")


def encode_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Envelope rows for typed changes of one table.

    ``changes`` has ``sequence_number``, ``operation``, ``before`` and
    ``after`` (structs of the table's columns) and ``event_timestamp``; an
    optional ``primary_key`` column keeps existing key texts, otherwise the
    key is the after (or, for a delete, the before) row's key as text.
    """
    check_row_type(changes, spec)
    derived = F.coalesce(F.col(f"after.{spec.key}"), F.col(f"before.{spec.key}")).cast("string")
    key = F.coalesce(F.col("primary_key"), derived) if "primary_key" in changes.columns else derived
    return changes.select(
        F.col("sequence_number").cast("bigint").alias("sequence_number"),
        F.lit(spec.name).alias("table_name"),
        F.col("operation"),
        key.alias("primary_key"),
        image_json(F.col("before")).alias("before_image"),
        image_json(F.col("after")).alias("after_image"),
        F.col("event_timestamp"),
    ).select(*ENVELOPE_COLUMNS)
