"""Building, restoring and publishing the layers: latest state, warehouse, catalog.

Writers never overwrite: each run writes fresh folders under the shared work
folder (``spark.checkpoint.dir``) and repoints the catalog tables only after
every write of the run succeeded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.time import utc
from changelake.operators.contracts import contract_report
from changelake.operators.history import incoming_rows, scd2_from_log, scd2_merge, versions_at
from changelake.operators.intermediate import materialize_all
from changelake.operators.latest import first_event_time, one_per_id, snapshot
from changelake.operators.ordered import SEGMENT, segment_keys, with_carry
from changelake.operators.quality import rule_summary
from changelake.operators.replay import Runs, merge_runs
from changelake.plans.changes import log_at
from changelake.session import shared_dir
from changelake.sources.log import for_table, read_table, table_path
from changelake.sources.tables import ensure_database, read_if_present, read_or_empty, register, write_path, write_paths
from changelake.spec import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENT_ATTEMPTS,
    PRODUCTS,
    SHOP,
    Dataset,
    TableSpec,
    dimension_schema,
)

RUN_TIME = "2024-06-24 00:00:00"
AS_OF = "2024-04-01 00:00:00"
DIMENSIONS = (CUSTOMERS, PRODUCTS)
FACTS = (ORDERS, ORDER_ITEMS, PAYMENT_ATTEMPTS)

# The eleven published datasets and their catalog metadata.
DATASETS = (
    Dataset("bronze.cdc_events", "Append-only log of every captured row change", "data-engineering"),
    Dataset("silver.customers", "Latest live state of every customer", "data-engineering"),
    Dataset("silver.products", "Latest live state of every product", "data-engineering"),
    Dataset("silver.orders", "Latest live state of every order", "data-engineering"),
    Dataset("silver.order_items", "Latest live state of every order line", "data-engineering"),
    Dataset("silver.payment_attempts", "Latest live state of every payment attempt", "data-engineering"),
    Dataset("warehouse.dim_customer", "Customer dimension with full SCD Type 2 history", "analytics"),
    Dataset("warehouse.dim_product", "Product dimension with full SCD Type 2 history", "analytics"),
    Dataset("warehouse.fact_orders", "One row per live order", "analytics"),
    Dataset("warehouse.fact_order_items", "One row per live order line", "analytics"),
    Dataset("warehouse.fact_payment_attempts", "One row per live payment attempt", "analytics"),
)
DATASET_BY_NAME = {d.name: d for d in DATASETS}


def _silver(spec: TableSpec):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return snapshot(log_at(spark, root), spec)

    query.__name__ = f"silver_{spec.name}"
    query.__doc__ = f"Latest live state of every {spec.name} row, typed, without audit timestamps."
    return query


silver_customers = _silver(CUSTOMERS)
silver_products = _silver(PRODUCTS)
silver_orders = _silver(ORDERS)
silver_order_items = _silver(ORDER_ITEMS)
silver_payment_attempts = _silver(PAYMENT_ATTEMPTS)


def publish(spark: SparkSession, name: str, path: str, **props) -> None:
    """Register (or repoint) one layer dataset with its catalog metadata."""
    meta = DATASET_BY_NAME[name]
    database = meta.layer
    ensure_database(spark, database, f"{shared_dir(spark)}/changelake/catalog/{database}")
    properties = {"data_owner": meta.owner, "refresh_frequency": meta.refresh_frequency, "layer": meta.layer}
    properties.update({k: str(v) for k, v in props.items()})
    register(spark, name, path, meta.description, properties)


def _fact(spec: TableSpec):
    def query(spark: SparkSession, root: str) -> DataFrame:
        path = write_path(snapshot(log_at(spark, root), spec), f"warehouse/{spec.fact}")
        publish(spark, f"warehouse.{spec.fact}", path)
        return spark.table(f"warehouse.{spec.fact}")

    query.__name__ = spec.fact
    query.__doc__ = f"Fact table of {spec.name}: the latest live rows, written and published."
    return query


fact_orders = _fact(ORDERS)
fact_order_items = _fact(ORDER_ITEMS)
fact_payment_attempts = _fact(PAYMENT_ATTEMPTS)


def _counts(frames: dict[str, DataFrame], current: dict[str, str] | None = None) -> DataFrame:
    """One row per dataset with n_rows and n_current, built lazily as one job."""
    current = current or {}
    parts = []
    for name, df in frames.items():
        flag = current.get(name)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                (F.count_if(F.col(flag)) if flag else F.count(F.lit(1))).alias("n_current"),
            ).select(F.lit(name).alias("dataset"), "n_rows", "n_current")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_silver(spark: SparkSession, log: DataFrame, specs=SHOP) -> dict[str, str]:
    """Write every latest-state table to a fresh folder, then repoint them all."""
    paths = write_paths({s.name: snapshot(log, s) for s in specs}, "silver")
    for s in specs:
        publish(spark, f"silver.{s.name}", paths[s.name])
    return paths


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and republish the five latest-state tables; rows per table."""
    refresh_silver(spark, log_at(spark, root))
    parts = [
        spark.table(f"silver.{s.name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(s.name).alias("table_name"), "n_rows"
        )
        for s in SHOP
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def merge_dimension(
    log: DataFrame, existing: DataFrame, spec: TableSpec, run_time: str = RUN_TIME
) -> DataFrame:
    """The existing dimension with the latest snapshot merged in at ``run_time``."""
    return scd2_merge(existing, incoming_rows(log, spec), spec, utc(run_time))


def prior_dimension(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The dimension that the last run left; empty on a first run."""
    return read_if_present(spark, table_path(root, f"{spec.dimension}_prior"), dimension_schema(spec))


def _dim_merge(spec: TableSpec):
    def query(spark: SparkSession, root: str) -> DataFrame:
        log = log_at(spark, root)
        existing = prior_dimension(spark, root, spec)
        path = write_path(merge_dimension(log, existing, spec), f"warehouse/{spec.dimension}")
        publish(spark, f"warehouse.{spec.dimension}", path, run_time=RUN_TIME)
        return spark.table(f"warehouse.{spec.dimension}")

    query.__name__ = f"{spec.dimension}_merge"
    query.__doc__ = f"Merge the latest {spec.name} into {spec.dimension} at the run time, keeping history."
    return query


dim_customer_merge = _dim_merge(CUSTOMERS)
dim_product_merge = _dim_merge(PRODUCTS)


def refresh_warehouse(
    spark: SparkSession,
    log: DataFrame,
    existing: dict[str, DataFrame],
    run_time: str = RUN_TIME,
    silver_paths: dict[str, str] | None = None,
) -> dict[str, str]:
    """Merge both dimensions and rewrite the three facts; repoint after all writes.

    ``existing`` maps a dimension name to its current table; a missing one
    counts as an empty dimension.  Facts are the latest-state rows unchanged,
    so when this run has just written them (``silver_paths``) the fact tables
    point at those immutable folders instead of recomputing and copying them.
    """
    frames = {}
    for spec in DIMENSIONS:
        old = existing.get(spec.dimension)
        if old is None:
            old = spark.createDataFrame([], dimension_schema(spec))
        frames[spec.dimension] = merge_dimension(log, old, spec, run_time)
    reused = {}
    for spec in FACTS:
        if silver_paths and spec.name in silver_paths:
            reused[spec.fact] = silver_paths[spec.name]
        else:
            frames[spec.fact] = snapshot(log, spec)
    paths = {**write_paths(frames, "warehouse"), **reused}
    for name, path in paths.items():
        publish(spark, f"warehouse.{name}", path, run_time=run_time)
    return paths


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge the dimensions and rewrite the facts at the run time; rows per dataset."""
    log = log_at(spark, root)
    existing = {s.dimension: prior_dimension(spark, root, s) for s in DIMENSIONS}
    paths = refresh_warehouse(spark, log, existing)
    frames = {name: spark.read.parquet(path) for name, path in paths.items()}
    flags = {s.dimension: "is_current" for s in DIMENSIONS}
    return _counts(frames, flags)


def _history(spec: TableSpec):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return scd2_from_log(log_at(spark, root), spec)

    query.__name__ = f"{spec.dimension}_history"
    query.__doc__ = f"{spec.dimension} rebuilt from the change log alone, with event-time validity."
    return query


dim_customer_history = _history(CUSTOMERS)
dim_product_history = _history(PRODUCTS)


def order_line_product_version(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """Each live order line with the product version valid when its order was created.

    A point-in-time join of the fact to the product dimension rebuilt from the
    log: line points (product_id, order creation time) and version starts are
    unioned per product and scanned in time order, each point taking the last
    version that started at or before it, kept when it had not ended by then.
    No line is paired with more than one version, and products with very many
    versions or lines are split into segments.
    """
    log = log_at(spark, root)
    versions = scd2_from_log(log, PRODUCTS, rows_per_segment=rows_per_segment)
    orders = one_per_id(snapshot(log, ORDERS, with_meta=True), "order_id").join(
        first_event_time(log, ORDERS.name), "primary_key"
    ).select("order_id", F.col("first_at").alias("ordered_at"))
    lines = snapshot(log, ORDER_ITEMS).join(orders, "order_id")
    # Both are read several times: busy products are counted before they are split.
    written = materialize_all({"versions": versions, "lines": lines}, "product_at_order")
    versions, lines = written["versions"], written["lines"]
    version_t = F.unix_micros("effective_from") * 2
    point_t = F.unix_micros("ordered_at") * 2 + 1
    version_struct = "struct<unit_price:decimal(18,2),category:string,effective_to:timestamp>"
    starts = versions.where(F.col("product_id").isNotNull()).select(
        "product_id",
        version_t.alias("_t"),
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("timestamp").alias("ordered_at"),
        F.lit(None).cast("decimal(18,2)").alias("line_unit_price"),
        F.struct("unit_price", "category", "effective_to").cast(version_struct).alias("_version"),
    )
    points = lines.where(F.col("product_id").isNotNull()).select(
        "product_id",
        point_t.alias("_t"),
        "order_item_id",
        "order_id",
        "ordered_at",
        F.col("unit_price").alias("line_unit_price"),
        F.lit(None).cast(version_struct).alias("_version"),
    )
    keys = ["product_id"]
    seg = segment_keys(starts.unionByName(points), keys, "_t", rows_per_segment)
    carried = with_carry(seg, keys, "_t", last_of=["_version"])
    w = Window.partitionBy(*keys, SEGMENT).orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.coalesce(F.last("_version", ignorenulls=True).over(w), F.col("_carry__version"))
    matched = carried.withColumn("_match", latest).where(F.col("_version").isNull())
    valid = F.col("_match.effective_to").isNull() | (F.col("_match.effective_to") > F.col("ordered_at"))
    found = matched.select(
        "order_item_id",
        "order_id",
        "product_id",
        "ordered_at",
        "line_unit_price",
        F.when(valid, F.col("_match.unit_price")).alias("catalog_unit_price"),
        F.when(valid, F.col("_match.category")).alias("category"),
    )
    # Lines without a product id have no version to look up; they still give a row.
    no_product = lines.where(F.col("product_id").isNull()).select(
        "order_item_id",
        "order_id",
        "product_id",
        "ordered_at",
        F.col("unit_price").alias("line_unit_price"),
        F.lit(None).cast("decimal(18,2)").alias("catalog_unit_price"),
        F.lit(None).cast("string").alias("category"),
    )
    return found.unionByName(no_product)


def dim_versions_at(spark: SparkSession, root: str, moment: str = AS_OF) -> DataFrame:
    """Customer versions valid at a moment, from the history rebuilt from the log."""
    return versions_at(scd2_from_log(log_at(spark, root), CUSTOMERS), utc(moment))


def orders_as_of(spark: SparkSession, root: str, moment: str = AS_OF) -> DataFrame:
    """Latest live orders as they stood at a past moment (inclusive)."""
    return snapshot(log_at(spark, root, until=moment), ORDERS, as_of=utc(moment))


def customers_as_of(spark: SparkSession, root: str, moment: str = AS_OF) -> DataFrame:
    """Latest live customers as they stood at a past moment (inclusive)."""
    return snapshot(log_at(spark, root, until=moment), CUSTOMERS, as_of=utc(moment))


def restore(spark: SparkSession, log: DataFrame, moment: str) -> dict[str, str]:
    """Rebuild the five latest-state tables and both dimension histories as of
    ``moment`` from the log alone, into fresh folders; returns their paths."""
    cut = utc(moment)
    frames = {s.name: snapshot(log, s, as_of=cut) for s in SHOP}
    for spec in DIMENSIONS:
        frames[spec.dimension] = scd2_from_log(log, spec, as_of=cut)
    return write_paths(frames, "restore")


def point_in_time_restore(spark: SparkSession, root: str, moment: str = AS_OF) -> DataFrame:
    """Restore the seven tables as of a moment; rows and live rows per dataset."""
    paths = restore(spark, log_at(spark, root, until=moment), moment)
    frames = {name: spark.read.parquet(path) for name, path in paths.items()}
    return _counts(frames, {s.dimension: "is_current" for s in DIMENSIONS})


# Contract type names and the Spark type names of the created tables.
_CONTRACT_TYPES = {"integer": "int"}


def bootstrap_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the empty typed source and dimension tables a first run reads.

    Column lists come from the schema contract, in its order; dimensions take
    the source columns without the audit timestamps plus the validity columns.
    The contract is a small fixed table, read to the driver to build schemas.
    """
    contract = read_table(spark, root, "schema_contract").withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    rows = contract.orderBy("_pos").collect()
    tables: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        tables.setdefault(r.table_name, []).append(
            (r.column_name, _CONTRACT_TYPES.get(r.type_name, r.type_name))
        )
    for spec in DIMENSIONS:
        if spec.name in tables:
            cols = [(c, t) for c, t in tables[spec.name] if c not in ("created_at", "updated_at")]
            tables[spec.dimension] = cols + [
                ("effective_from", "timestamp"),
                ("effective_to", "timestamp"),
                ("is_current", "boolean"),
            ]
    ensure_database(spark, "bootstrap", f"{shared_dir(spark)}/changelake/catalog/bootstrap")
    out = []
    for table, cols in tables.items():
        ddl = ", ".join(f"`{c}` {t}" for c, t in cols)
        path = write_path(spark.createDataFrame([], ddl), f"bootstrap/{table}")
        register(spark, f"bootstrap.{table}", path, f"empty {table} table for a first run", {"bootstrap": "true"})
        schema = read_or_empty(spark, f"bootstrap.{table}", spark.createDataFrame([], ddl).schema).schema
        out += [(table, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(out, "table_name string, column_name string, data_type string, ordinal int")


def run_gates(
    spark: SparkSession, root: str, log: DataFrame, silver_paths: dict[str, str], accepted_until: int = 0
) -> tuple[bool, bool]:
    """Evaluate the contract and quality gates; returns (contract ok, quality ok).

    Illegal status changes up to the log position ``accepted_until`` are accepted.
    """
    contract = read_table(spark, root, "schema_contract")
    enums = read_table(spark, root, "enum_contract")
    workflow = read_table(spark, root, "status_workflow")
    contract_ok = contract_report(log, contract, enums).isEmpty()
    tables = {name: spark.read.parquet(path) for name, path in silver_paths.items()}
    quality_ok = rule_summary(tables, log, workflow, accepted_until=accepted_until).where(~F.col("passed")).isEmpty()
    return contract_ok, quality_ok


def publish_catalog(spark: SparkSession, root: str, accepted_until: int = 0) -> DataFrame:
    """Build the eleven layer datasets and register them once both gates pass.

    Everything is derived from the change log alone: the latest-state tables, the facts (the
    latest-state folders themselves, not copies) and both dimensions as full histories.
    When the contract gate or a quality rule fails, nothing is registered and published
    tables keep pointing at the last passing run; ``published`` tells which it was.
    Illegal status changes stay in the log for ever; those up to the log position
    ``accepted_until`` no longer block publication.
    """
    log = log_at(spark, root)
    paths = write_paths({s.name: snapshot(log, s) for s in SHOP}, "silver")
    histories = write_paths({s.dimension: scd2_from_log(log, s) for s in DIMENSIONS}, "warehouse")
    published = all(run_gates(spark, root, log, paths, accepted_until))
    folders = {"bronze.cdc_events": table_path(root, "cdc_events")}
    folders |= {f"silver.{name}": path for name, path in paths.items()}
    folders |= {f"warehouse.{name}": path for name, path in histories.items()}
    folders |= {f"warehouse.{s.fact}": paths[s.name] for s in FACTS}
    if published:
        for name, path in folders.items():
            publish(spark, name, path)
    rows = [
        spark.read.parquet(folders[d.name]).agg(F.count("*").alias("row_count")).select(
            F.lit(d.name).alias("name"),
            F.lit(d.layer).alias("layer"),
            F.lit(d.owner).alias("data_owner"),
            F.lit(d.refresh_frequency).alias("refresh_frequency"),
            F.lit(d.description).alias("description"),
            "row_count",
            F.lit(published).alias("published"),
        )
        for d in DATASETS
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


def scd2_batch_replay(
    spark: SparkSession,
    root: str,
    first_run: str = "2024-01-02",
    last_run: str = "2024-06-24",
) -> DataFrame:
    """The customer dimension that daily full-snapshot merges leave, from the change log alone.

    Equivalent to running ``scd2_merge`` at 00:00 UTC of every day from ``first_run`` to
    ``last_run`` on an initially empty dimension.
    """
    runs = Runs.between(f"{first_run} 00:00:00", f"{last_run} 00:00:00", days=1)
    empty = spark.createDataFrame([], dimension_schema(CUSTOMERS))
    events = for_table(log_at(spark, root), CUSTOMERS.name)
    return merge_runs(empty, events, CUSTOMERS, runs).drop("opened", "closed")
