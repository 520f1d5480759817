"""The streaming jobs run once over the available input (run-once mode).

Each query starts its job with fresh state and checkpoint folders under the
shared work folder, processes everything available, stops, and returns the
job's resulting table.  In production the same jobs run with a micro-batch
every five minutes and keep their folders across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.session import configure, run_dir
from changelake.sources.log import read_table, table_path
from changelake.sources.tables import read_if_present
from changelake.spec import DELETE, ENVELOPE, ENVELOPE_COLUMNS
from changelake.streaming import jobs, waits


def _finish(query) -> None:
    """Wait until the stream has processed everything; its failure is raised here."""
    query.awaitTermination()


def stream_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Events appended to the change log by streaming the bus messages in."""
    configure(spark)
    messages = table_path(root, "wal_messages")
    schema = read_table(spark, root, "wal_messages").schema
    folder = run_dir(spark, "streams/bronze_ingest")
    append_path = f"{folder}/appended"
    query = jobs.ingest_stream(
        spark,
        messages,
        schema,
        [table_path(root, "cdc_events")],
        append_path,
        f"{folder}/checkpoint",
        trigger=jobs.AVAILABLE_NOW,
        contracts=None,  # ``bus_contract_gate`` reports the violations of these messages
    )
    _finish(query)
    return read_if_present(spark, append_path, ENVELOPE).select(*ENVELOPE_COLUMNS)


def stream_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct change counts per table, maintained by a stream."""
    folder = run_dir(spark, "streams/event_counts")
    query, counts = jobs.event_counts_stream(
        spark, table_path(root, "cdc_events"), f"{folder}/state", f"{folder}/checkpoint",
        trigger=jobs.AVAILABLE_NOW,
    )
    _finish(query)
    return counts.read()


def stream_orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Live order counts and value per status, maintained by a stream."""
    folder = run_dir(spark, "streams/orders_by_status")
    query, figures = jobs.orders_by_status_stream(
        spark, table_path(root, "cdc_events"), f"{folder}/state", f"{folder}/checkpoint",
        trigger=jobs.AVAILABLE_NOW,
    )
    _finish(query)
    return figures.read()


def stream_transition_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for order updates that break the workflow, emitted by a stream."""
    configure(spark)
    folder = run_dir(spark, "streams/transition_alerts")
    alerts = f"{folder}/alerts"
    query = jobs.transition_alerts_stream(
        spark,
        table_path(root, "cdc_events"),
        read_table(spark, root, "status_workflow"),
        alerts,
        f"{folder}/checkpoint",
        trigger=jobs.AVAILABLE_NOW,
    )
    _finish(query)
    return read_if_present(spark, alerts, jobs.ALERTS)


def _live(tables: jobs.WarehouseTables) -> DataFrame:
    """The winning event of every row key that is not deleted."""
    return tables.read().where(F.col("operation") != DELETE).select(
        "table_name", "primary_key", "sequence_number", "operation"
    )


def stream_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Winning event per live row key, kept current by a stream."""
    folder = run_dir(spark, "streams/warehouse_refresh")
    query, state = jobs.warehouse_refresh_stream(
        spark,
        table_path(root, "cdc_events"),
        f"{folder}/state",
        f"{folder}/checkpoint",
        workflow=read_table(spark, root, "status_workflow"),
        trigger=jobs.AVAILABLE_NOW,
    )
    _finish(query)
    return _live(state)


def stream_dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension as the warehouse stream keeps it: after the whole
    stream, every touched key's history rebuilt from the stream's own log."""
    folder = run_dir(spark, "streams/dimension_refresh")
    query, tables = jobs.warehouse_refresh_stream(
        spark,
        table_path(root, "cdc_events"),
        f"{folder}/state",
        f"{folder}/checkpoint",
        trigger=jobs.AVAILABLE_NOW,
    )
    _finish(query)
    return tables.dimensions["dim_customer"].read().drop("primary_key")



def stream_bus_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Winning event per live row key, after the bus messages went through the change log
    into the latest-state tables and dimensions in one stream."""
    folder = run_dir(spark, "streams/bus_to_warehouse")
    query, tables = jobs.bus_warehouse_stream(
        spark,
        table_path(root, "wal_messages"),
        read_table(spark, root, "wal_messages").schema,
        table_path(root, "cdc_events"),
        f"{folder}/state",
        f"{folder}/checkpoint",
        workflow=read_table(spark, root, "status_workflow"),
        trigger=jobs.AVAILABLE_NOW,
        contracts=None,  # ``bus_contract_gate`` reports the violations of these messages
    )
    _finish(query)
    return _live(tables)


def stream_stuck_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that waited more than three days for their next step, or still do."""
    folder = run_dir(spark, "streams/stuck_orders")
    query, alerts = waits.stuck_orders_stream(
        spark, table_path(root, "cdc_events"), f"{folder}/state", f"{folder}/checkpoint",
        trigger=jobs.AVAILABLE_NOW,
    )
    _finish(query)
    return alerts.read()
