"""Table specifications: the change envelope and the five shop entities.

One ``TableSpec`` per entity carries everything the operators need: typed
columns, the key, audit timestamps, optional columns, money columns, foreign
keys and the columns an SCD2 dimension tracks.  Schemas, contracts and quality
rules all derive from it, so nothing is inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The change envelope: one row per captured INSERT, UPDATE or DELETE.
ENVELOPE = T.StructType(
    [
        T.StructField("sequence_number", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("primary_key", T.StringType(), False),
        T.StructField("before_image", T.StringType(), True),
        T.StructField("after_image", T.StringType(), True),
        T.StructField("event_timestamp", T.TimestampType(), False),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
# The change log is stored in partitions of one table and UTC day.
DATED_ENVELOPE = T.StructType([*ENVELOPE.fields, T.StructField("event_date", T.DateType())])

# What names one event: snapshot reads of many rows share a log position.
IDENTITY = ["table_name", "primary_key", "sequence_number"]

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
WRITES = (INSERT, UPDATE)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "decimal(18,2)": T.DecimalType(18, 2),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def data_type(name: str) -> T.DataType:
    """Spark type for one of the type names the specs use."""
    return _TYPES[name]


@dataclass(frozen=True)
class TableSpec:
    """A keyed source table as the change log carries it."""

    name: str
    key: str
    columns: tuple[tuple[str, str], ...]  # (name, Spark DDL type) of the latest-state table
    audit: tuple[str, ...] = ()  # audit timestamps, in images but not in latest-state tables
    optional: tuple[str, ...] = ()  # may be NULL
    money: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, parent table)
    enums: tuple[str, ...] = ()  # columns with a contracted value domain
    dimension: str | None = None  # name of the SCD2 dimension built from it
    fact: str | None = None  # name of the fact table built from it

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, data_type(t), True) for c, t in self.columns]
        )

    @property
    def tracked(self) -> list[str]:
        """Columns whose change opens a new dimension version: all but the key."""
        return [c for c in self.column_names if c != self.key]

    @property
    def required(self) -> list[str]:
        return [c for c in self.column_names if c not in self.optional]


MONEY = "decimal(18,2)"

# The five source tables of the shop and their latest-state columns.
CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    columns=(
        ("customer_id", "bigint"),
        ("email", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("phone", "string"),
        ("customer_status", "string"),
    ),
    audit=("created_at", "updated_at"),
    optional=("last_name", "phone"),
    enums=("customer_status",),
    dimension="dim_customer",
)
PRODUCTS = TableSpec(
    name="products",
    key="product_id",
    columns=(
        ("product_id", "bigint"),
        ("sku", "string"),
        ("product_name", "string"),
        ("category", "string"),
        ("unit_price", MONEY),
        ("product_status", "string"),
    ),
    audit=("created_at", "updated_at"),
    optional=("category",),
    money=("unit_price",),
    enums=("product_status",),
    dimension="dim_product",
)
ORDERS = TableSpec(
    name="orders",
    key="order_id",
    columns=(
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("order_status", "string"),
        ("total_amount", MONEY),
    ),
    audit=("created_at", "updated_at"),
    money=("total_amount",),
    foreign_keys=(("customer_id", "customers"),),
    enums=("order_status",),
    fact="fact_orders",
)
ORDER_ITEMS = TableSpec(
    name="order_items",
    key="order_item_id",
    columns=(
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "int"),
        ("unit_price", MONEY),
        ("line_amount", MONEY),
    ),
    audit=("created_at",),
    money=("unit_price", "line_amount"),
    foreign_keys=(("order_id", "orders"), ("product_id", "products")),
    fact="fact_order_items",
)
PAYMENT_ATTEMPTS = TableSpec(
    name="payment_attempts",
    key="payment_attempt_id",
    columns=(
        ("payment_attempt_id", "bigint"),
        ("order_id", "bigint"),
        ("payment_status", "string"),
        ("gateway_transaction_id", "string"),
        ("amount", MONEY),
    ),
    audit=("attempt_timestamp",),
    optional=("gateway_transaction_id",),
    money=("amount",),
    foreign_keys=(("order_id", "orders"),),
    enums=("payment_status",),
    fact="fact_payment_attempts",
)

SHOP: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENT_ATTEMPTS)
SPECS: dict[str, TableSpec] = {s.name: s for s in SHOP}

# Order statuses that mean the order has been paid for.
PAID_STATUSES = ("PAID", "SHIPPED", "DELIVERED")

# Validity columns every SCD2 dimension adds to its entity's columns.
VALIDITY = (
    ("effective_from", "timestamp"),
    ("effective_to", "timestamp"),
    ("is_current", "boolean"),
)


def dimension_schema(spec: TableSpec) -> T.StructType:
    """Schema of the SCD2 dimension of ``spec``: its columns plus the validity columns."""
    fields = list(spec.schema.fields)
    fields += [T.StructField(c, data_type(t), True) for c, t in VALIDITY]
    return T.StructType(fields)


@dataclass(frozen=True)
class Dataset:
    """A published dataset and its catalog metadata."""

    name: str  # layer.table
    description: str
    owner: str
    refresh_frequency: str = "5 minutes"

    @property
    def layer(self) -> str:
        return self.name.split(".", 1)[0]

    @property
    def table(self) -> str:
        return self.name.split(".", 1)[1]
