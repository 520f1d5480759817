"""Schema and enum contract checks over the change payloads.

The contract is data: ``schema_contract`` (table, column, type name) and
``enum_contract`` (column, allowed value).  Both are small fixed tables, read
once to the driver and turned into column expressions,
exactly as a schema is.  Each checked event is then parsed once and every
check of its table becomes a flag on that one row; only the violations are
exploded into rows, which are aggregated to one row per table, column and
kind with the number of distinct events and the first log position.  The
work is one pass over the events, however many columns the contract has,
and the report stays small however large the log is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.images import field_path, is_json_object, parse_image
from changelake.sources.tables import folder_of, write_fresh
from changelake.spec import IDENTITY, WRITES

# Audit timestamps may be absent: early events do not carry them.
AUDIT_COLUMNS = ("created_at", "updated_at", "attempt_timestamp")
# Columns that may hold NULL.
OPTIONAL_COLUMNS = ("last_name", "phone", "category", "gateway_transaction_id")
# Reference columns and the parent table whose keys they point at.
REFERENCES = {
    ("orders", "customer_id"): "customers",
    ("order_items", "order_id"): "orders",
    ("order_items", "product_id"): "products",
    ("payment_attempts", "order_id"): "orders",
}
# Key column of each contracted table.
KEY_COLUMNS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "payment_attempts": "payment_attempt_id",
}

# Violation kinds.  NULL_REQUIRED counts audit timestamps in the gate but not
# in the drift report, so the drift variant has its own tag.
MALFORMED = "MALFORMED"
COLUMN_MISSING = "COLUMN_MISSING"
NULL_REQUIRED = "NULL_REQUIRED"
NULL_REQUIRED_DATA = "NULL_REQUIRED_DATA"
TYPE_CHANGE = "TYPE_CHANGE"
ENUM_VALUE = "ENUM_VALUE"
KEY_MISMATCH = "KEY_MISMATCH"
REFERENCE = "REFERENCE"
UNKNOWN_PARENT = "UNKNOWN_PARENT"
TABLE_MISSING = "TABLE_MISSING"


class ContractViolation(RuntimeError):
    """Raised before an append when change events break the contract."""


@dataclass(frozen=True)
class Contract:
    """The schema contract per table (columns in order) and the enum domains."""

    columns: dict[str, tuple[tuple[str, str], ...]]
    enums: dict[str, tuple[str, ...]]

    @classmethod
    def load(cls, contract: DataFrame, enums: DataFrame | None = None) -> "Contract":
        """Read the whole contract tables into per-table columns and domains."""
        rows = contract.select("table_name", "column_name", "type_name").collect()
        columns: dict[str, list[tuple[str, str]]] = {}
        for r in rows:
            cols = columns.setdefault(r.table_name, [])
            if (r.column_name, r.type_name) not in cols:
                cols.append((r.column_name, r.type_name))
        domains: dict[str, list[str]] = {}
        if enums is not None:
            for r in enums.select("column_name", "allowed_value").distinct().collect():
                domains.setdefault(r.column_name, []).append(r.allowed_value)
        return cls(
            {t: tuple(c) for t, c in columns.items()},
            {c: tuple(v for v in vals if v is not None) for c, vals in domains.items()},
        )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def wrong_kind(kind: Column, type_name: str) -> Column:
    """True when a non-null JSON value has the wrong kind for the contract type:
    integers for bigint and integer, numbers with at most two decimals for
    decimal(18,2), strings for string and timestamp.  Quoted numbers are wrong."""
    if type_name in ("bigint", "integer", "int"):
        ok = kind == "BIGINT"
    elif type_name.startswith("decimal"):
        scale = F.regexp_extract(kind, r"^DECIMAL\(\d+,(\d+)\)$", 1)
        ok = (kind == "BIGINT") | ((scale != "") & (scale.cast("int") <= 2))
    else:
        ok = kind == "STRING"
    return ~ok


def key_text(value: Column) -> Column:
    """A key value as decimal text; other values as their own text."""
    return F.coalesce(
        F.try_variant_get(value, "$", "bigint").cast("string"),
        F.try_variant_get(value, "$", "string"),
    )


def finding(column: str | None, kind: str, cond: Column, value: Column, text: Column) -> Column:
    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(
            F.lit(column).cast("string").alias("column_name"),
            F.lit(kind).alias("violation_type"),
            value.cast("string").alias("value"),
            text.cast("string").alias("text"),
        ),
    )


class Fields:
    """Per-event columns of every contract and enum field, extracted once.

    Checks run inside per-table branches, where Spark does not share common
    subexpressions, so each field's value, JSON kind and text are first
    materialised as plain columns of one projection.
    """

    def __init__(self, names: list[str]):
        self.index = {name: i for i, name in enumerate(names)}

    def value(self, name: str) -> Column:
        return F.col(f"_v{self.index[name]}")

    def kind(self, name: str) -> Column:
        return F.col(f"_k{self.index[name]}")

    def text(self, name: str) -> Column:
        return F.col(f"_t{self.index[name]}")

    def extract(self, df: DataFrame, image: str, keep: list[str]) -> DataFrame:
        values = df.select(
            *keep,
            *[F.try_variant_get(F.col(image), field_path(n), "variant").alias(f"_v{i}") for n, i in self.index.items()],
        )
        return values.select(
            *keep,
            *[F.col(f"_v{i}") for i in self.index.values()],
            *[F.schema_of_variant(f"_v{i}").alias(f"_k{i}") for i in self.index.values()],
            *[F.try_variant_get(f"_v{i}", "$", "string").alias(f"_t{i}") for i in self.index.values()],
        )


def _table_findings(table: str, columns, contract: Contract, fields: Fields, key: Column) -> list[Column]:
    none = F.lit(None).cast("string")
    out = []
    for column, type_name in columns:
        value, kind, text = fields.value(column), fields.kind(column), fields.text(column)
        present = value.isNotNull()
        is_null = kind == "VOID"
        is_set = present & ~is_null
        if column not in AUDIT_COLUMNS:
            out.append(finding(column, COLUMN_MISSING, ~present, none, none))
        if column not in OPTIONAL_COLUMNS:
            out.append(finding(column, NULL_REQUIRED, present & is_null, none, none))
            if column not in AUDIT_COLUMNS:
                out.append(finding(column, NULL_REQUIRED_DATA, present & is_null, none, none))
        out.append(finding(column, TYPE_CHANGE, is_set & wrong_kind(kind, type_name), none, text))
        if KEY_COLUMNS.get(table) == column:
            out.append(finding(column, KEY_MISMATCH, is_set & (key_text(value) != key), none, none))
        if (table, column) in REFERENCES:
            out.append(finding(column, REFERENCE, is_set, key_text(value), none))
    for column, allowed in contract.enums.items():
        text = fields.text(column)
        bad = text.isNotNull() & (fields.kind(column) != "VOID") & ~text.isin(*allowed)
        out.append(finding(column, ENUM_VALUE, bad, text, none))
    return out


def findings(log: DataFrame, contract: Contract) -> DataFrame:
    """Every violation of every INSERT and UPDATE event of a contracted table.

    One row per (event row, column, kind); copies of an event give identical
    rows, which the summaries count once.  Columns: sequence_number,
    table_name, primary_key, column_name, violation_type, value, text.

    Each table is checked in its own branch: the table filter prunes the
    log to that table's partition, and only that table's fields are read.
    """
    keep = ["sequence_number", "table_name", "primary_key"]
    none = F.lit(None).cast("string")
    malformed = F.array(finding(None, MALFORMED, F.lit(True), none, none))
    branches = []
    for table in sorted(contract.columns):
        columns = contract.columns[table]
        names = sorted({c for c, _ in columns} | set(contract.enums))
        fields = Fields(names)
        events = log.where((F.col("table_name") == table) & F.col("operation").isin(*WRITES))
        parsed = events.select(
            *keep,
            F.col("after_image").rlike(r"^\s*\{").alias("_braced"),
            parse_image("after_image").alias("_image"),
        ).select(
            *keep,
            F.coalesce(F.col("_braced") & F.col("_image").isNotNull(), F.lit(False)).alias("_object"),
            "_image",
        )
        flagged = fields.extract(parsed, "_image", keep + ["_object"])
        checks = F.array(*_table_findings(table, columns, contract, fields, F.col("primary_key")))
        found = F.filter(F.when(F.col("_object"), checks).otherwise(malformed), lambda x: x.isNotNull())
        branches.append(flagged.select(*keep, F.explode(found).alias("_f")).select(*keep, "_f.*"))
    return _union(branches)


def _summarise(rows: DataFrame, keys: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    aggs = [
        F.count_distinct(*IDENTITY).alias("n_events"),
        F.min("sequence_number").alias("first_sequence"),
    ]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return rows.groupBy(*keys).agg(*aggs)


def _kind(rows: DataFrame, kind: str) -> DataFrame:
    return rows.where(F.col("violation_type") == kind)


def drift_tables(log: DataFrame, contract: DataFrame) -> DataFrame:
    """Contract tables with no change events at all (exact, case-sensitive)."""
    seen = log.select("table_name").distinct()
    return contract.select("table_name").distinct().join(seen, "table_name", "left_anti")


def drift_columns(log: DataFrame, contract: DataFrame) -> DataFrame:
    """Contract columns (audit timestamps aside) absent from checked images."""
    rows = _kind(findings(log, Contract.load(contract)), COLUMN_MISSING)
    return _summarise(rows, ["table_name", "column_name"])


def drift_types(log: DataFrame, contract: DataFrame) -> DataFrame:
    """Contract columns whose values arrive as another JSON kind, with a sample."""
    rows = _kind(findings(log, Contract.load(contract)), TYPE_CHANGE)
    return _summarise(rows, ["table_name", "column_name"], {"sample": F.min_by("text", "sequence_number")})


def drift_enums(log: DataFrame, contract: DataFrame, enums: DataFrame) -> DataFrame:
    """Status values outside the enum contract, per column and value."""
    rows = _kind(findings(log, Contract.load(contract, enums)), ENUM_VALUE)
    return _summarise(rows, ["column_name", "value"])


def unknown_parents(log: DataFrame, rows: DataFrame) -> DataFrame:
    """References whose decimal text is no primary_key of an INSERT or UPDATE
    event of the parent table, summarised per table and column.

    References are first aggregated per referenced value (partial
    aggregation), so a value referenced by a large share of the events costs
    one row in the anti-join against the distinct parent keys.
    """
    parent_of = F.create_map(
        *[x for (t, c), p in REFERENCES.items() for x in (F.lit(f"{t}.{c}"), F.lit(p))]
    )
    refs = _kind(rows, REFERENCE).withColumn(
        "parent", F.element_at(parent_of, F.concat_ws(".", "table_name", "column_name"))
    )
    per_value = refs.groupBy("table_name", "column_name", "parent", "value").agg(
        F.count_distinct(*IDENTITY).alias("n_events"),
        F.min("sequence_number").alias("first_sequence"),
    )
    parents = (
        log.where(F.col("operation").isin(*WRITES))
        .select(F.col("table_name").alias("parent"), F.col("primary_key").alias("value"))
        .distinct()
    )
    missing = per_value.join(parents, ["parent", "value"], "left_anti")
    return missing.groupBy("table_name", "column_name").agg(
        F.sum("n_events").alias("n_events"), F.min("first_sequence").alias("first_sequence")
    ).withColumn("kind", F.lit(UNKNOWN_PARENT))


def drift_constraints(log: DataFrame, contract: DataFrame) -> DataFrame:
    """Nullability, key and reference drift per table, column and kind.

    The findings are written down once, as each of the three kinds reads them.
    """
    cols = [*IDENTITY, "column_name", "violation_type"]
    rows = findings(log, Contract.load(contract)).where(F.col("violation_type").isin(NULL_REQUIRED_DATA, KEY_MISMATCH, REFERENCE))
    rows = write_fresh(rows.select(*cols, "value"), "constraint_findings")
    nulls = _kind(rows, NULL_REQUIRED_DATA).withColumn("violation_type", F.lit(NULL_REQUIRED))
    per_event = _union([nulls.select(*cols), _kind(rows, KEY_MISMATCH).select(*cols)])
    summary = _summarise(per_event, ["table_name", "column_name", "violation_type"]).select(
        "table_name", "column_name", F.col("violation_type").alias("kind"), "n_events", "first_sequence"
    )
    parents = unknown_parents(log, rows).select("table_name", "column_name", "kind", "n_events", "first_sequence")
    return summary.unionByName(parents)


def malformed_images(log: DataFrame) -> DataFrame:
    """Events whose before or after image is non-NULL and not one JSON object.

    Bad images are found first and only those narrow rows are de-duplicated.
    """
    images = log.select(
        *IDENTITY,
        F.explode(
            F.array(
                F.struct(F.lit("before").alias("image"), F.col("before_image").alias("text")),
                F.struct(F.lit("after").alias("image"), F.col("after_image").alias("text")),
            )
        ).alias("_i"),
    )
    return (
        images.where(F.col("_i.text").isNotNull() & ~is_json_object(F.col("_i.text")))
        .select(*IDENTITY, "_i.image")
        .distinct()
        .select("sequence_number", "table_name", "image")
    )


GATE_KINDS = (MALFORMED, COLUMN_MISSING, NULL_REQUIRED, TYPE_CHANGE, ENUM_VALUE, KEY_MISMATCH)


def contract_report(
    log: DataFrame, contract: DataFrame, enums: DataFrame, full_load: bool = True
) -> DataFrame:
    """Every contract violation of the change events in one report.

    Kinds: MALFORMED, COLUMN_MISSING, NULL_REQUIRED, TYPE_CHANGE, ENUM_VALUE,
    KEY_MISMATCH and TABLE_MISSING.  Extra tables and extra fields pass.
    TABLE_MISSING applies to full loads only (``full_load=False`` for an
    incremental batch, where a table may simply be quiet).
    """
    rows = findings(log, Contract.load(contract, enums)).where(F.col("violation_type").isin(*GATE_KINDS))
    report = _summarise(rows, ["table_name", "column_name", "violation_type", "value"])
    if not full_load:
        return report
    missing_tables = drift_tables(log, contract).select(
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(TABLE_MISSING).alias("violation_type"),
        F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("n_events"),
        F.lit(None).cast("bigint").alias("first_sequence"),
    )
    return report.unionByName(missing_tables)


def enforce_contracts(report: DataFrame) -> DataFrame:
    """Raise ``ContractViolation`` when the report has rows.

    The whole report is written to the shared work folder first; the error names
    its files' folder and the number of violations.
    """
    kept = write_fresh(report, "violations/contract")
    if count := kept.count():
        raise ContractViolation(f"change events break the contract: {count} violations listed in {folder_of(kept)}")
    return kept
