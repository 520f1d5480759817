"""Bus messages: decoding, idempotent ingestion and incremental upserts."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.images import image_columns, parse_image
from changelake.operators.bus_contracts import bus_contract_report
from changelake.operators.intermediate import materialize
from changelake.operators.latest import latest_events
from changelake.operators.replay import Runs, merge_runs, run_counts
from changelake.plans.changes import log_at
from changelake.plans.layers import DIMENSIONS, prior_dimension, publish
from changelake.plans.shop import _quantile_rows
from changelake.session import configure, shared_dir
from changelake.sources import bus
from changelake.sources.log import for_table, high_water_mark, read_log, read_table, table_path
from changelake.sources.tables import read_if_present, write_fresh, write_path
from changelake.spec import DATED_ENVELOPE, DELETE, ORDERS, TableSpec


def decode_bus_messages(spark: SparkSession, root: str) -> DataFrame:
    """Bus messages as change events, one per identity."""
    configure(spark)
    return bus.decode_events(read_table(spark, root, "wal_messages"))


def lasting_log(spark: SparkSession, root: str) -> str:
    """Folder of the events that ingestion has added to the change log of a table folder."""
    return f"{shared_dir(spark)}/changelake/bronze/{hashlib.sha256(root.encode()).hexdigest()[:16]}/cdc_events"


def ingest_batch(
    spark: SparkSession,
    messages: DataFrame,
    log_paths: list[str],
    append_path: str,
    contracts: tuple[DataFrame, DataFrame] | None,
) -> tuple[DataFrame, int]:
    """Append the events of a message batch that the log does not hold yet.

    The log is stored under ``log_paths`` and ``append_path``, which need not exist.
    ``contracts`` (schema contract, enum contract) are checked before anything is written,
    and a faulty batch raises ``ContractViolation``; only None leaves out the check.

    Returns the events that ``log_paths`` lack and the log's new high-water mark.  Running
    the same batch again appends nothing and returns the same.
    """
    configure(spark)
    if contracts is not None:
        bus.check_messages(messages, *contracts)
    fresh = materialize(bus.decode_events(messages), "ingest/decoded")
    for path in log_paths:
        fresh = bus.new_events(fresh, read_log(spark, path, dated=True))
    fresh = materialize(fresh, "ingest/fresh")

    def appended() -> DataFrame:
        return read_if_present(spark, append_path, DATED_ENVELOPE)

    # Written down before the append, which would otherwise read the folder that it changes.
    bus.append_log(materialize(bus.new_events(fresh, appended()), "ingest/added"), append_path)
    logs = [*(read_log(spark, p) for p in log_paths), appended()]
    return fresh, max(high_water_mark(log).first()[0] for log in logs)


def ingest_bus_batch(spark: SparkSession, root: str) -> DataFrame:
    """Append the bus messages' events to the change log; those that the stored log lacks.

    Each call notes the log's high-water mark in the table ``high_water_marks`` beside the
    appended events.  ``bus_contract_gate`` is the same step behind the contracts.
    """
    path = lasting_log(spark, root)
    fresh, mark = ingest_batch(spark, read_table(spark, root, "wal_messages"), [table_path(root, "cdc_events")], path, None)
    marks = spark.range(1).select(F.current_timestamp().alias("ingested_at"), F.lit(mark).cast("long").alias("high_water_mark"))
    marks.write.mode("append").parquet(f"{path.rsplit('/', 1)[0]}/high_water_marks")
    return fresh


def bus_contract_gate(spark: SparkSession, root: str) -> DataFrame:
    """Contract violations of the bus messages; the batch is appended only when there are none."""
    configure(spark)
    messages = read_table(spark, root, "wal_messages")
    report = bus_contract_report(messages, read_table(spark, root, "schema_contract"), read_table(spark, root, "enum_contract"))
    report = write_fresh(report, "violations/bus")
    if report.isEmpty():
        ingest_batch(spark, messages, [table_path(root, "cdc_events")], lasting_log(spark, root), None)
    return report


def keyed_state(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Per primary_key the winning event, deletes kept, with its typed columns."""
    winners = latest_events(events, keep_deletes=True)
    v = parse_image(F.when(F.col("operation") != DELETE, F.col("after_image")))
    return winners.select(
        "primary_key", "sequence_number", "operation", *image_columns(v, spec)
    )


def upsert(state: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a batch of change events to a keyed state (deletes kept as tombstones).

    Only keys the batch touches are compared; every other key passes through
    untouched.  A batch event replaces a key only when its log position is
    higher, so applying a batch twice, or out of order, gives the same state.
    """
    incoming = keyed_state(batch, spec)
    touched = incoming.select("primary_key")
    untouched = state.join(touched, "primary_key", "left_anti")
    contested = state.join(touched, "primary_key", "left_semi").unionByName(incoming)
    w = Window.partitionBy("primary_key").orderBy(F.col("sequence_number").desc())
    winners = contested.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    return untouched.unionByName(winners)


def silver_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the bus messages of orders to the latest-state orders built from the log."""
    log = log_at(spark, root)
    state = keyed_state(for_table(log, ORDERS.name), ORDERS)
    batch = for_table(bus.decode_events(read_table(spark, root, "wal_messages")), ORDERS.name)
    path = write_path(upsert(state, batch, ORDERS), "silver/orders_state")
    live = spark.read.parquet(path).where(F.col("operation") != DELETE).select(*ORDERS.column_names)
    publish(spark, "silver.orders", write_path(live, "silver/orders"))
    return spark.table("silver.orders")


def ingest_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per topic of seconds from commit to arrival on the bus."""
    configure(spark)
    lags = bus.lag_seconds(read_table(spark, root, "wal_messages"))
    return _quantile_rows(lags, "lag_seconds", (0.5, 0.99), accuracy, keys=("topic",))


CATCH_UP = Runs.between("2024-04-08 02:00:00", "2024-07-01 02:00:00", days=7)


def warehouse_catch_up(spark: SparkSession, root: str, runs: Runs = CATCH_UP) -> DataFrame:
    """Make up for weekly runs missed in an outage: what each one opened, closed and left current.

    The bus backlog is appended to the change log first.  Both dimensions are then written
    anew with all their history, as if every run had taken place on its day.
    """
    messages = read_table(spark, root, "wal_messages")
    fresh, _ = ingest_batch(spark, messages, [table_path(root, "cdc_events")], lasting_log(spark, root), None)
    events = log_at(spark, root).withColumn("preferred", F.lit(True)).unionByName(fresh.withColumn("preferred", F.lit(False)))
    reports = []
    for spec in DIMENSIONS:
        versions = merge_runs(prior_dimension(spark, root, spec), for_table(events, spec.name), spec, runs)
        versions = write_fresh(versions, f"warehouse/{spec.dimension}_caught_up")
        reports.append(run_counts(versions, runs).select("run_time", F.lit(spec.dimension).alias("dimension"), "n_opened", "n_closed", "n_current"))
    return reduce(DataFrame.unionByName, reports)
