"""Contract checks for raw bus messages, in the encoding that the bus uses.

On the bus money is decimal text and every time is an integer, so the checks of
the change log, which expect numbers and time text, do not fit.  Each message is
parsed once; only its violations become rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.images import is_json_object, parse_image
from changelake.operators.contracts import (
    AUDIT_COLUMNS,
    COLUMN_MISSING,
    ENUM_VALUE,
    KEY_COLUMNS,
    KEY_MISMATCH,
    MALFORMED,
    NULL_REQUIRED,
    OPTIONAL_COLUMNS,
    TYPE_CHANGE,
    Contract,
    Fields,
    finding,
    key_text,
)

INTEGERS = ("bigint", "integer", "int", "timestamp")


def _wrong_kind(kind: Column, text: Column, type_name: str) -> Column:
    """True when a non-null value is not encoded as the bus encodes the contract type."""
    if type_name in INTEGERS:
        return kind != "BIGINT"
    if type_name.startswith("decimal"):
        return (kind != "STRING") | ~text.rlike(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$")
    return kind != "STRING"


def _table_findings(table: str, columns, contract: Contract, fields: Fields) -> list[Column]:
    none = F.lit(None).cast("string")
    found = []
    for column, type_name in columns:
        value, kind, text = fields.value(column), fields.kind(column), fields.text(column)
        filled = value.isNotNull() & (kind != "VOID")
        if column not in AUDIT_COLUMNS:
            found.append(finding(column, COLUMN_MISSING, value.isNull(), none, none))
            if column not in OPTIONAL_COLUMNS:
                found.append(finding(column, NULL_REQUIRED, value.isNotNull() & (kind == "VOID"), none, none))
        found.append(finding(column, TYPE_CHANGE, filled & _wrong_kind(kind, text, type_name), none, none))
        if column in contract.enums:
            foreign = (kind == "STRING") & ~text.isin(*contract.enums[column])
            found.append(finding(column, ENUM_VALUE, foreign, text, none))
        if KEY_COLUMNS.get(table) == column:
            same = key_text(value).eqNullSafe(F.col("_key"))
            found.append(finding(column, KEY_MISMATCH, filled & ~same, none, none))
    return found


def bus_contract_report(messages: DataFrame, contract: DataFrame, enums: DataFrame) -> DataFrame:
    """Every contract violation of a batch of bus messages, redelivered ones included.

    One row per table, column, kind and offending value, with the number of
    messages and the earliest arrival.  Tombstones, extra fields and tables
    outside the contract pass.
    """
    loaded = Contract.load(contract, enums)
    table = F.element_at(F.split("topic", r"\."), -1)
    keep = ["table_name", "kafka_timestamp", "_key"]
    none = F.lit(None).cast("string")
    key = F.element_at(F.map_values(F.try_variant_get(parse_image("msg_key"), "$", "map<string,string>")), 1)
    branches = []
    for name, columns in sorted(loaded.columns.items()):
        fields = Fields([c for c, _ in columns])
        parsed = messages.where((table == name) & F.col("msg_value").isNotNull()).select(
            F.lit(name).alias("table_name"), "kafka_timestamp", key.alias("_key"),
            is_json_object("msg_value").alias("_object"), parse_image("msg_value").alias("_value"),
        )
        op = F.try_variant_get("_value", "$.op", "string")
        after = F.try_variant_get("_value", "$.after", "variant")
        has_after = F.coalesce(F.schema_of_variant(after).startswith("OBJECT"), F.lit(False))
        sound = F.col("_object") & F.coalesce(op.isin("c", "r", "u", "d"), F.lit(False)) & ((op == "d") | has_after)
        parsed = parsed.select(*keep, sound.alias("_sound"), (op == "d").alias("_gone"), after.alias("_after"))
        flagged = fields.extract(parsed, "_after", [*keep, "_sound", "_gone"])
        checks = F.when(~F.col("_sound"), F.array(finding(None, MALFORMED, F.lit(True), none, none)))
        checks = checks.when(~F.col("_gone"), F.array_compact(F.array(*_table_findings(name, columns, loaded, fields))))
        branches.append(flagged.select("table_name", "kafka_timestamp", F.explode(checks).alias("_f")))
    rows = reduce(DataFrame.unionByName, branches).select("table_name", "kafka_timestamp", "_f.*")
    return rows.groupBy("table_name", "column_name", "violation_type", "value").agg(
        F.count("*").alias("n_messages"), F.min("kafka_timestamp").alias("first_arrival")
    )
