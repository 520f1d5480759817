"""The streaming jobs and the state each one keeps between micro-batches.

State lives in Parquet datasets under one folder per job: append-only logs
(appended events, counted events, emitted alerts) and small versioned tables
(counts, figures, latest state) that are rewritten into a fresh version folder
and then pointed at by a one-line pointer file written after the version is
complete.  A crash between the two leaves the previous version in force.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.images import parse_image, typed_field
from changelake.functions.time import hour_start
from changelake.operators.intermediate import materialize
from changelake.operators.latest import latest_events, typed_rows
from changelake.operators.quality import QualityGateFailed, enforce_quality, rule_summary, status_changes, transition_failures
from changelake.session import configure
from changelake.sources import bus
from changelake.sources.log import for_table, read_log
from changelake.sources.tables import at_once, exists, read_if_present
from changelake.operators.history import scd2_from_log
from changelake.streaming.buckets import BUCKET, Bucketed, bucket_of
from changelake.spec import DELETE, ENVELOPE, ENVELOPE_COLUMNS, IDENTITY, ORDERS, SHOP, TableSpec, dimension_schema

FIVE_MINUTES = "5 minutes"
AVAILABLE_NOW = "available_now"


def _trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = FIVE_MINUTES,
    name: str | None = None,
    output_mode: str = "append",
):
    """Start a ``foreachBatch`` query; returns the ``StreamingQuery``."""
    writer = source.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None):
    """Stream the Parquet files of a folder; a single file is streamed through
    its folder with a file-name filter, since file sources watch folders."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


class Versioned:
    """A small table kept as immutable versions; the newest complete one is current.

    Versions are folders named by write time.  Spark marks a folder complete
    with ``_SUCCESS`` only after every task committed, so a version cut short
    by a crash is never read and the previous one stays current.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _fs(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def current_path(self, before_epoch: int | None = None) -> str | None:
        """Newest complete version; with ``before_epoch``, the newest written by an
        earlier micro-batch (so a replayed batch starts from the same base)."""
        fs, folder = self._fs(self.folder)
        if not fs.exists(folder):
            return None
        names = sorted(
            (st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory()),
            reverse=True,
        )
        for name in names:
            if not name.startswith("v-"):
                continue
            if before_epoch is not None and int(name.split("-")[1]) >= before_epoch:
                continue
            version = f"{self.folder}/{name}"
            done, marker = self._fs(f"{version}/_SUCCESS")
            if done.exists(marker):
                return version
        return None

    def read(self, before_epoch: int | None = None) -> DataFrame:
        current = self.current_path(before_epoch)
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(current)

    def write(self, df: DataFrame, epoch: int | None = None) -> str:
        """Write a new version; ``epoch`` (a micro-batch id) orders versions by batch,
        otherwise they are ordered by write time."""
        order = epoch if epoch is not None else time.time_ns()
        version = f"{self.folder}/v-{order:020d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(version)
        return version


# ---------------------------------------------------------------- ingestion


def ingest_stream(
    spark: SparkSession,
    messages_path: str,
    messages_schema: T.StructType,
    base_logs: list[str],
    append_path: str,
    checkpoint: str,
    trigger: str = FIVE_MINUTES,
    files_per_batch: int | None = None,
    *,
    contracts: tuple[DataFrame, DataFrame] | None,
):
    """Continuously append decoded bus messages the log does not hold yet.

    Each micro-batch is decoded, reduced to new identities by an anti-join
    against the base log and everything appended so far, and appended
    partitioned by table and event date.  A replayed batch finds its events
    already appended and adds nothing; late events are kept.  Every batch is first
    checked against ``contracts`` (schema contract, enum contract), and a violating one
    stops the stream before anything is written; only None leaves out the check.
    """
    configure(spark)
    source = read_stream(spark, messages_path, messages_schema, files_per_batch)

    # The append target may itself be one of the log folders; read each once.
    folders = list(dict.fromkeys([*base_logs, append_path]))

    def process(batch: DataFrame, epoch: int) -> None:
        if contracts is not None:
            bus.check_messages(batch, *contracts)
        fresh = materialize(bus.decode_events(batch), "ingest/decoded")
        for path in folders:
            if exists(spark, path):
                fresh = bus.new_events(fresh, read_log(spark, path, dated=True))
        bus.append_log(materialize(fresh, "ingest/added"), append_path)

    return run(source, process, checkpoint, trigger)


# ---------------------------------------------------------------- monitoring

COUNTED = T.StructType(
    [
        T.StructField("sequence_number", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("primary_key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
    ]
)
COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
    ]
)


def event_counts_stream(
    spark: SparkSession,
    log_path: str,
    state_folder: str,
    checkpoint: str,
    trigger: str = FIVE_MINUTES,
    files_per_batch: int | None = None,
) -> tuple[object, Versioned]:
    """Hourly distinct-event counts per table, updated after every micro-batch.

    Events are counted once: a batch's events are checked against the events
    counted so far (by table, key and log position, within the batch's range) before
    their counts are added, so copies, replays and late events are all
    handled without a watermark and no event is ever dropped.
    """
    configure(spark)
    source = read_stream(spark, log_path, ENVELOPE, files_per_batch)
    counted_path = f"{state_folder}/counted"
    counts = Versioned(spark, f"{state_folder}/counts", COUNTS)

    def process(batch: DataFrame, epoch: int) -> None:
        events = batch.select(
            "sequence_number", "table_name", "primary_key", hour_start("event_timestamp").alias("window_start")
        ).dropDuplicates(IDENTITY)
        bounds = events.agg(F.min("sequence_number").alias("lo"), F.max("sequence_number").alias("hi")).first()
        if bounds.lo is None:
            return
        # The counted log is the source of truth: append the batch's unseen
        # events, then recount every window the batch touches from it.  A
        # batch replayed after a crash appends nothing and recounts the same.
        seen = read_if_present(spark, counted_path, COUNTED).where(
            F.col("sequence_number").between(bounds.lo, bounds.hi)
        )
        events.join(seen.select(*IDENTITY), IDENTITY, "left_anti").write.mode(
            "append"
        ).parquet(counted_path)
        touched = events.select("table_name", "window_start").distinct()
        recount = (
            spark.read.schema(COUNTED)
            .parquet(counted_path)
            .join(touched, ["table_name", "window_start"], "left_semi")
            .groupBy("table_name", "window_start")
            .agg(F.count_distinct(*IDENTITY).alias("n_events"))
        )
        kept = counts.read().join(touched, ["table_name", "window_start"], "left_anti")
        counts.write(kept.unionByName(recount))

    return run(source, process, checkpoint, trigger), counts


# ---------------------------------------------------------------- latest state

STATE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("primary_key", T.StringType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("after_image", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)
FIGURE_STATE = T.StructType(
    [
        T.StructField("order_status", T.StringType()),
        T.StructField("n_orders", T.LongType()),
        T.StructField("n_amounts", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
    ]
)


class StatusFigures(Versioned):
    """Per-status figures kept as versions written by micro-batch id."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, FIGURE_STATE)

    def figures(self, before_epoch: int | None = None) -> DataFrame:
        return super().read(before_epoch).select(
            "order_status",
            "n_orders",
            F.when(F.col("n_amounts") > 0, F.coalesce("total_amount", F.lit(0).cast("decimal(28,2)")))
            .cast("decimal(28,2)")
            .alias("total_amount"),
        )

    def read(self, before_epoch: int | None = None) -> DataFrame:
        return self.figures(before_epoch)


def orders_by_status_stream(
    spark: SparkSession,
    log_path: str,
    state_folder: str,
    checkpoint: str,
    trigger: str = FIVE_MINUTES,
    files_per_batch: int | None = None,
) -> tuple[object, StatusFigures]:
    """Live order counts and value per status, republished after every micro-batch.

    The winning event of every order key is a streaming aggregate in Spark's
    state store: the highest log position wins, so copies, replays and late
    events that lost change nothing.  Each batch adds up the winners and writes
    the figures as its own version, which a replayed batch writes again.
    """
    configure(spark)
    events = for_table(read_stream(spark, log_path, ENVELOPE, files_per_batch), ORDERS.name)
    parsed = events.withColumn("_image", parse_image("after_image")).select(
        "primary_key",
        "sequence_number",
        "operation",
        typed_field(F.col("_image"), "order_status", "string").alias("order_status"),
        typed_field(F.col("_image"), "total_amount", "decimal(18,2)").alias("total_amount"),
    )
    event = F.struct("sequence_number", "operation", "order_status", "total_amount")
    winners = parsed.groupBy("primary_key").agg(F.max(event).alias("winner"))
    figures = StatusFigures(spark, f"{state_folder}/figures")

    def process(batch: DataFrame, epoch: int) -> None:
        live = batch.select("winner.*").where(F.col("operation") != DELETE)
        found = live.groupBy("order_status").agg(
            F.count("*").alias("n_orders"),
            F.count("total_amount").alias("n_amounts"),
            F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        )
        figures.write(found, epoch=epoch)

    return run(winners, process, checkpoint, trigger, output_mode="complete"), figures


ALERTS = T.StructType(
    [
        T.StructField("sequence_number", T.LongType()),
        T.StructField("primary_key", T.StringType()),
        T.StructField("old_status", T.StringType()),
        T.StructField("new_status", T.StringType()),
    ]
)


def transition_alerts_stream(
    spark: SparkSession,
    log_path: str,
    workflow: DataFrame,
    alerts_path: str,
    checkpoint: str,
    trigger: str = FIVE_MINUTES,
    files_per_batch: int | None = None,
):
    """One alert per order update that breaks the workflow, emitted once.

    An alert depends only on its own event, so no state is needed beyond the
    alerts already emitted, which make a replayed batch a no-op.
    """
    configure(spark)
    source = read_stream(spark, log_path, ENVELOPE, files_per_batch)

    def process(batch: DataFrame, epoch: int) -> None:
        failures = transition_failures(status_changes(batch), workflow).select(*ALERTS.fieldNames())
        emitted = read_if_present(spark, alerts_path, ALERTS).select("primary_key", "sequence_number")
        fresh = failures.join(emitted, ["primary_key", "sequence_number"], "left_anti")
        fresh.select(*ALERTS.fieldNames()).write.mode("append").parquet(alerts_path)

    return run(source, process, checkpoint, trigger)


SHARES = 4  # parts of a bucket that different tasks of a large batch write
PENDING = T.StructType([T.StructField(BUCKET, T.IntegerType())])


@dataclass
class WarehouseTables:
    """The tables a warehouse stream keeps: latest events, latest-state tables and
    dimensions with their keys; the last two are published only when the quality rules pass."""

    latest: Bucketed
    silver: dict[str, Bucketed]
    dimensions: dict[str, Bucketed]

    def read(self) -> DataFrame:
        return self.latest.read()


def warehouse_refresh(
    spark: SparkSession, state_folder: str, workflow: DataFrame | None, buckets: int, accepted_until: int
) -> tuple[Callable[[DataFrame, int], None], WarehouseTables]:
    """The step that brings a warehouse up to date with a batch of change events, and its tables.

    All tables and the job's own change log are split into ``buckets`` by row key, and a
    batch reads and rewrites only the buckets of its keys.  The winning event of a
    key comes from the stored one and the batch; its SCD2 history is rebuilt from all its
    events in the job's log, so a late event counts exactly as in a batch run.  Events that
    the log holds already change nothing, so a batch can be repeated.

    The quality rules read typed rows and status changes that are stored when a batch brings
    them, so an image is parsed once and not again with every later batch.

    With a ``workflow`` the quality rules run before anything is published.  Buckets that
    a failing batch touched are published by the next batch that passes.  The log keeps
    illegal status changes for ever: ``accepted_until`` names the log position up to which
    they are known and accepted, so that publication can go on after a restart with it.
    """
    log_folder = f"{state_folder}/log"
    log_schema = T.StructType([*ENVELOPE.fields, T.StructField(BUCKET, T.IntegerType())])

    def table(name: str, fields: list[T.StructField]) -> Bucketed:
        key = [] if fields is STATE.fields else [T.StructField("primary_key", T.StringType())]
        return Bucketed(spark, f"{state_folder}/{name}", T.StructType(key + fields), buckets)

    dimensional = [s for s in SHOP if s.dimension]
    latest = table("latest", STATE.fields)
    histories = {s.dimension: table(f"histories/{s.dimension}", dimension_schema(s).fields) for s in dimensional}
    typed = {s.name: table(f"typed/{s.name}", s.schema.fields) for s in SHOP}
    changes_folder = f"{state_folder}/status_changes"
    # Readers see these two only after the rules have passed.
    silver = {s.name: table(f"silver/{s.name}", s.schema.fields) for s in SHOP}
    dimensions = {s.dimension: table(f"dimensions/{s.dimension}", dimension_schema(s).fields) for s in dimensional}
    pending = Versioned(spark, f"{state_folder}/pending", PENDING)

    def process(batch: DataFrame, epoch: int) -> None:
        staged = f"{state_folder}/staged/{epoch}-{uuid.uuid4().hex}"
        # Dealt by table and bucket once, the batch is written in the layout of the log.  A bucket
        # is shared out by log position, as one busy key can hold much of the batch.
        parts = ["table_name", BUCKET]
        share = F.pmod(F.xxhash64("sequence_number"), F.lit(SHARES)).alias("_share")
        placed = batch.select(*ENVELOPE_COLUMNS, bucket_of(buckets).alias(BUCKET), share).repartition(*parts, "_share")
        # Numbers come first, as Spark sorts rows that differ in the first column fastest.
        copies = Window.partitionBy("sequence_number", "primary_key", *parts, "_share").orderBy("sequence_number")
        placed = placed.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy", "_share")
        placed.write.option("compression", "zstd").partitionBy(*parts).parquet(staged)
        events = read_if_present(spark, staged, log_schema)
        written = events.select(*parts).distinct().collect()
        touched, arrived = sorted({r[BUCKET] for r in written}), {r.table_name for r in written}
        if not touched:
            return
        keys = events.select("table_name", "primary_key").distinct()

        def log() -> DataFrame:
            return read_if_present(spark, log_folder, log_schema).where(F.col(BUCKET).isin(touched))

        fresh = events
        if exists(spark, log_folder):
            fresh = events.join(log().select(*IDENTITY), IDENTITY[::-1], "left_anti")
        # Written before the log, so that no event of the log can lack its status change.
        unread = fresh
        if not exists(spark, f"{changes_folder}/_SUCCESS"):
            unread = fresh.unionByName(read_if_present(spark, log_folder, log_schema))
        status_changes(unread).write.mode("append").parquet(changes_folder)
        if fresh is not events:
            fresh = fresh.repartition(*parts)
        fresh.write.mode("append").option("compression", "zstd").partitionBy(*parts).parquet(log_folder)

        def refresh_latest() -> None:
            known = latest.read(touched).unionByName(events.select(*STATE.fieldNames()))
            latest.replace(latest_events(known, keep_deletes=True), touched)

        def refresh_history(spec: TableSpec) -> None:
            own = keys.where(F.col("table_name") == spec.name)
            changed = for_table(log(), spec.name).select(*ENVELOPE_COLUMNS).join(own, ["table_name", "primary_key"], "left_semi")
            kept = histories[spec.dimension].read(touched).join(own.select("primary_key"), "primary_key", "left_anti")
            histories[spec.dimension].replace(kept.unionByName(scd2_from_log(changed, spec, with_key=True)), touched)

        def refresh_typed(spec: TableSpec) -> None:
            stored = typed[spec.name]
            known = exists(spark, f"{stored.folder}/rows")
            if known and spec.name not in arrived:
                return
            due = touched if known else list(range(buckets))
            live = for_table(latest.read(due), spec.name).where(F.col("operation") != DELETE)
            stored.replace(typed_rows(live, spec, with_meta=True), due)

        at_once([refresh_latest, *[partial(refresh_history, s) for s in dimensional]])
        at_once([partial(refresh_typed, s) for s in SHOP])

        waiting = sorted({*touched, *(r[0] for r in pending.read().collect())})
        pending.write(spark.createDataFrame([(b,) for b in waiting], PENDING))
        if workflow is not None:
            tables = {name: rows.read() for name, rows in typed.items()}
            changes = spark.read.parquet(changes_folder).dropDuplicates(["primary_key", "sequence_number"])
            try:
                enforce_quality(rule_summary(tables, None, workflow, accepted_until=accepted_until, changes=changes))
            except QualityGateFailed:
                return
        checked = [(dimensions[name], rows) for name, rows in histories.items()] + [(silver[name], rows) for name, rows in typed.items()]
        at_once([partial(table.replace, rows.read(waiting), waiting) for table, rows in checked])
        pending.write(spark.createDataFrame([], PENDING))

    return process, WarehouseTables(latest, silver, dimensions)


def warehouse_refresh_stream(
    spark: SparkSession,
    log_path: str,
    state_folder: str,
    checkpoint: str,
    workflow: DataFrame | None = None,
    trigger: str = FIVE_MINUTES,
    files_per_batch: int | None = None,
    buckets: int = 16,
    accepted_until: int = 0,
) -> tuple[object, WarehouseTables]:
    """Keep the latest-event state, the latest-state tables and both dimensions current
    with a change log; ``warehouse_refresh`` describes each micro-batch."""
    configure(spark)
    source = read_stream(spark, log_path, ENVELOPE, files_per_batch)
    refresh, tables = warehouse_refresh(spark, state_folder, workflow, buckets, accepted_until)
    return run(source, refresh, checkpoint, trigger), tables


def bus_warehouse_stream(
    spark: SparkSession,
    messages_path: str,
    messages_schema: T.StructType,
    first_log: str,
    state_folder: str,
    checkpoint: str,
    workflow: DataFrame | None = None,
    trigger: str = FIVE_MINUTES,
    files_per_batch: int | None = None,
    buckets: int = 16,
    accepted_until: int = 0,
    *,
    contracts: tuple[DataFrame, DataFrame] | None,
) -> tuple[object, WarehouseTables]:
    """Carry bus messages through the change log into the warehouse, in one job.

    The first start takes over the events of ``first_log``.  Each micro-batch of messages is
    then checked against ``contracts`` (schema contract, enum contract; only None leaves out the
    check), decoded, appended to the job's log as far as it is new, and brought into the tables
    by ``warehouse_refresh``.  One checkpoint covers the whole way, so no event can be in
    the log and yet missing from the tables after a restart.
    """
    configure(spark)
    source = read_stream(spark, messages_path, messages_schema, files_per_batch)
    refresh, tables = warehouse_refresh(spark, state_folder, workflow, buckets, accepted_until)
    taken_over = Versioned(spark, f"{state_folder}/taken_over", PENDING)
    if taken_over.current_path() is None:
        refresh(read_log(spark, first_log), -1)
        taken_over.write(spark.createDataFrame([], PENDING))

    def process(batch: DataFrame, epoch: int) -> None:
        if contracts is not None:
            bus.check_messages(batch, *contracts)
        refresh(bus.decode_events(batch), epoch)

    return run(source, process, checkpoint, trigger), tables


__all__ = [
    "AVAILABLE_NOW",
    "FIVE_MINUTES",
    "Versioned",
    "bus_warehouse_stream",
    "event_counts_stream",
    "ingest_stream",
    "orders_by_status_stream",
    "run",
    "transition_alerts_stream",
    "warehouse_refresh",
    "warehouse_refresh_stream",
]
