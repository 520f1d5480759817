"""Streaming jobs over several micro-batches, with redelivery, late files and restarts.

Each test splits a table into several files (out of log order, with copies),
streams them one file per micro-batch, and checks the final state against
the batch query over the same rows.  Restarting a job on its checkpoint, or
replaying files into a fresh checkpoint, must not change the result.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake import configure
from changelake.operators.latest import latest_events, snapshot
from changelake.operators.quality import illegal_transitions
from changelake.sources import bus
from changelake.sources.log import read_log
from changelake.operators.history import scd2_from_log
from changelake.spec import CUSTOMERS, ENVELOPE, ENVELOPE_COLUMNS, ORDERS, PRODUCTS
from changelake.streaming import jobs, waits
from changelake.streaming.buckets import Bucketed, bucket_of
from tests.compare import rows


def split_into_files(df, folder: str, n: int, key: str) -> list[str]:
    """Write ``df`` as ``n`` files in an order unrelated to ``key``, plus a file of
    copies of some rows (redelivery)."""
    os.makedirs(folder, exist_ok=True)
    bucketed = df.withColumn("_b", F.abs(F.hash(F.col(key).cast("string"))) % n)
    paths = []
    for b in range(n):
        path = f"{folder}/part-{b:03d}"
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    copies = f"{folder}/part-copies"
    df.where(F.abs(F.hash(F.col(key).cast("string"))) % 7 == 0).coalesce(1).write.parquet(copies)
    return paths + [copies]


def stage(paths: list[str], target: str) -> None:
    """Move written part files into the watched folder, one file per partition folder."""
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(target, f"{os.path.basename(p)}-{name}"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_orders_by_status_stream_matches_batch(spark, sf0001, scratch):
    configure(spark)
    log = read_log(spark, f"{sf0001}/cdc_events.parquet")
    parts = split_into_files(log, f"{scratch}/parts", 5, "sequence_number")
    watched = f"{scratch}/in"
    stage(parts[:3], watched)
    q, figures = jobs.orders_by_status_stream(
        spark, watched, f"{scratch}/state", f"{scratch}/ckpt", trigger=jobs.AVAILABLE_NOW, files_per_batch=1
    )
    q.awaitTermination()
    # Late files arrive after a restart on the same checkpoint.
    stage(parts[3:], watched)
    q, figures = jobs.orders_by_status_stream(
        spark, watched, f"{scratch}/state", f"{scratch}/ckpt", trigger=jobs.AVAILABLE_NOW, files_per_batch=1
    )
    q.awaitTermination()
    expected = snapshot(log, ORDERS).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("total_amount")
    )
    assert rows(figures.read().collect()) == rows(expected.collect())


def test_order_winners_are_a_native_aggregate(spark, sf0001, scratch):
    """Keys are many, so none of them may cost a call of a Python function."""
    q, _ = jobs.orders_by_status_stream(
        spark, f"{sf0001}/cdc_events.parquet", f"{scratch}/state", f"{scratch}/ckpt", trigger=jobs.AVAILABLE_NOW
    )
    q.awaitTermination()
    assert [s["operatorName"] for s in q.recentProgress[0]["stateOperators"]] == ["stateStoreSave"]


def test_event_counts_and_alerts_survive_replay(spark, sf0001, scratch):
    configure(spark)
    log = read_log(spark, f"{sf0001}/cdc_events.parquet")
    watched = f"{scratch}/in"
    stage(split_into_files(log, f"{scratch}/parts", 4, "primary_key"), watched)
    workflow = spark.read.parquet(f"{sf0001}/status_workflow.parquet")
    q, counts = jobs.event_counts_stream(
        spark, watched, f"{scratch}/counts", f"{scratch}/ckpt-counts", trigger=jobs.AVAILABLE_NOW, files_per_batch=1
    )
    q.awaitTermination()
    # A lost checkpoint replays every file; the counted events make it a no-op.
    q, counts = jobs.event_counts_stream(
        spark, watched, f"{scratch}/counts", f"{scratch}/ckpt-counts-2", trigger=jobs.AVAILABLE_NOW
    )
    q.awaitTermination()
    expected = (
        log.dropDuplicates(["sequence_number"])
        .groupBy("table_name", F.date_trunc("hour", "event_timestamp").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    assert rows(counts.read().collect()) == rows(expected.collect())

    alerts = f"{scratch}/alerts"
    for ckpt in ("a", "a", "b"):
        q = jobs.transition_alerts_stream(
            spark, watched, workflow, alerts, f"{scratch}/ckpt-{ckpt}", trigger=jobs.AVAILABLE_NOW, files_per_batch=2
        )
        q.awaitTermination()
    got = spark.read.parquet(alerts)
    assert rows(got.collect()) == rows(illegal_transitions(log, workflow).collect())


def test_ingest_stream_appends_each_event_once(spark, sf0001, scratch):
    configure(spark)
    messages = spark.read.parquet(f"{sf0001}/wal_messages.parquet")
    watched = f"{scratch}/in"
    stage(split_into_files(messages, f"{scratch}/parts", 3, "kafka_offset"), watched)
    base = f"{sf0001}/cdc_events.parquet"
    appended = f"{scratch}/appended"
    for ckpt in ("a", "a", "b"):
        q = jobs.ingest_stream(
            spark, watched, messages.schema, [base], appended, f"{scratch}/ckpt-{ckpt}",
            trigger=jobs.AVAILABLE_NOW, files_per_batch=1, contracts=None,
        )
        q.awaitTermination()
    got = spark.read.parquet(appended).select(*ENVELOPE_COLUMNS)
    key = ["table_name", "primary_key", "sequence_number"]
    assert got.groupBy(*key).count().where("count > 1").count() == 0
    expected = bus.new_events(bus.decode_events(messages), read_log(spark, base))
    assert rows(got.select(*key).collect()) == rows(expected.select(*key).collect())


def test_warehouse_stream_matches_batch_latest(spark, sf0001, scratch):
    configure(spark)
    log = read_log(spark, f"{sf0001}/cdc_events.parquet")
    watched = f"{scratch}/in"
    stage(split_into_files(log, f"{scratch}/parts", 4, "sequence_number"), watched)
    q, state = jobs.warehouse_refresh_stream(
        spark, watched, f"{scratch}/wh", f"{scratch}/ckpt", trigger=jobs.AVAILABLE_NOW, files_per_batch=1
    )
    q.awaitTermination()
    got = state.read().where(F.col("operation") != "DELETE").select(
        "table_name", "primary_key", "sequence_number", "operation"
    )
    want = latest_events(log).select("table_name", "primary_key", "sequence_number", "operation")
    assert rows(got.collect()) == rows(want.collect())
    for spec in (CUSTOMERS, PRODUCTS):
        streamed = state.dimensions[spec.dimension].read().drop("primary_key")
        assert rows(streamed.collect()) == rows(scd2_from_log(log, spec).collect())


def test_contract_gate_blocks_the_append(spark, sf0001, scratch):
    configure(spark)
    messages = spark.read.parquet(f"{sf0001}/wal_messages.parquet")
    watched = f"{scratch}/in"
    stage(split_into_files(messages, f"{scratch}/parts", 1, "kafka_offset")[:1], watched)
    contracts = (
        spark.read.parquet(f"{sf0001}/schema_contract.parquet"),
        spark.read.parquet(f"{sf0001}/enum_contract.parquet"),
    )
    appended = f"{scratch}/appended"
    q = jobs.ingest_stream(
        spark, watched, messages.schema, [f"{sf0001}/cdc_events.parquet"], appended, f"{scratch}/ckpt",
        trigger=jobs.AVAILABLE_NOW, contracts=contracts,
    )
    with pytest.raises(Exception, match="contract"):
        q.awaitTermination()
    assert not os.path.exists(appended)


def files(folder):
    """Every data file below a folder with its size and time of change."""
    return {p: (os.stat(p).st_size, os.stat(p).st_mtime_ns) for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def order(seq, key, status, operation="INSERT", before=None):
    image = lambda s: f'{{"order_id": {key}, "customer_id": 1, "order_status": "{s}", "total_amount": 5}}'
    return (seq, "orders", operation, str(key), image(before) if before else None, image(status), dt.datetime(2024, 5, 1))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    configure(spark)
    customer = (1, "customers", "INSERT", "1", None,
                '{"customer_id": 1, "email": "a@example.com", "first_name": "Ann", "customer_status": "ACTIVE"}', dt.datetime(2024, 5, 1))
    workflow = spark.createDataFrame([("CREATED", "PAID")], "from_status string, to_status string")

    def deliver(number, events, **kwargs):
        spark.createDataFrame(events, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        q, tables = jobs.warehouse_refresh_stream(
            spark, f"{scratch}/in", f"{scratch}/wh", f"{scratch}/ckpt", trigger=jobs.AVAILABLE_NOW, workflow=workflow, buckets=4, **kwargs
        )
        q.awaitTermination()
        return {r.order_id: r.order_status for r in tables.silver["orders"].read().collect()}

    assert deliver(1, [customer, *[order(i, i, "CREATED") for i in range(2, 30)]]) == dict.fromkeys(range(2, 30), "CREATED")
    tables = ("latest", "silver/orders", "histories/dim_customer", "dimensions/dim_customer")
    before = {t: files(f"{scratch}/wh/{t}/rows") for t in tables}
    published = deliver(2, [order(100, 7, "PAID", "UPDATE", "CREATED")])
    assert published[7] == "PAID" and published[8] == "CREATED"
    for table in tables:
        after = files(f"{scratch}/wh/{table}/rows")
        same = {p for p in after if before[table].get(p) == after[p]}
        buckets = lambda paths: {re.search(r"bucket=(\d+)", p)[1] for p in paths}
        assert len(buckets(after) - buckets(same)) == 1 and len(buckets(same)) == 3, table

    # An illegal change blocks publication until it is accepted; then what was held back follows.
    assert deliver(3, [order(101, 8, "CREATED", "UPDATE", "PAID")])[8] == "CREATED"
    assert deliver(4, [order(102, 9, "PAID", "UPDATE", "CREATED")])[9] == "CREATED"
    published = deliver(5, [order(103, 10, "PAID", "UPDATE", "CREATED")], accepted_until=101)
    assert [published[k] for k in (7, 8, 9, 10)] == ["PAID", "CREATED", "PAID", "PAID"]


def test_a_cut_off_replacement_is_finished(spark, scratch):
    schema = T.StructType([T.StructField("primary_key", T.StringType()), T.StructField("n", T.LongType())])
    rows_of = lambda n: spark.range(20).select(F.col("id").cast("string").alias("primary_key"), F.lit(n).cast("long").alias("n"))
    table = Bucketed(spark, f"{scratch}/table", schema, 4)
    table.replace(rows_of(1), [0, 1, 2, 3])
    # The next replacement is written down, but the job ends while it moves the buckets.
    finish, table.finish = table.finish, lambda: None
    table.replace(rows_of(2), [0, 1, 2, 3])
    shutil.rmtree(f"{scratch}/table/rows/bucket=1")
    again = Bucketed(spark, f"{scratch}/table", schema, 4)
    again.replace(rows_of(3).limit(0), [0])
    found = again.read()
    assert {r.n for r in found.collect()} == {2} and found.count() == rows_of(2).where(bucket_of(4) != 0).count()


def test_alerts_on_stuck_orders_follow_the_clock_and_late_events(spark, scratch):
    configure(spark)
    day = lambda n: dt.datetime(2024, 5, 1 + n)

    def deliver(*events):
        """Each call is a restart of the job on its checkpoint, with one more micro-batch."""
        rows_in = [(seq, table, "UPDATE", key, None, f'{{"order_status": "{status}"}}', at) for seq, table, key, status, at in events]
        spark.createDataFrame(rows_in, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        q, alerts = waits.stuck_orders_stream(
            spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt", trigger=jobs.AVAILABLE_NOW, buckets=2
        )
        q.awaitTermination()
        return {r.sequence_number: (r.primary_key, r.order_status, r.resolved_at) for r in alerts.read().collect()}

    created = [(10, "orders", "1", "CREATED", day(0)), (11, "orders", "2", "CREATED", day(0)), (12, "orders", "3", "DELIVERED", day(0))]
    assert deliver(*created) == {}
    # Three days are not too long; an event of another table takes the clock further.
    assert deliver((20, "customers", "9", "ACTIVE", day(3))) == {}
    both = {10: ("1", "CREATED", None), 11: ("2", "CREATED", None)}
    assert deliver((21, "customers", "9", "ACTIVE", day(4))) == both
    assert deliver(*created) == both  # copies
    # Order 1 moves on too late; a late event shows that order 2 moved on in time, but then waits itself.
    found = deliver((30, "orders", "1", "CANCELLED", day(5)), (15, "orders", "2", "PAID", day(1)))
    assert found == {10: ("1", "CREATED", day(5)), 15: ("2", "PAID", None)}
    assert deliver((16, "orders", "2", "CANCELLED", day(2))) == {10: ("1", "CREATED", day(5))}


def test_bus_messages_reach_the_warehouse_once(spark, scratch):
    configure(spark)
    spark.createDataFrame([order(5, 1, "CREATED"), order(6, 2, "CREATED")], ENVELOPE).write.parquet(f"{scratch}/log")
    schema = "topic string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp, msg_key string, msg_value string"
    image = '{"order_id": %d, "customer_id": 1, "order_status": "%s", "total_amount": "5.00"}'

    def message(offset, lsn, key, status, op="u"):
        after = "null" if op == "d" else image % (key, status)
        value = '{"op": "%s", "before": null, "after": %s, "source": {"table": "orders", "lsn": %d, "ts_ms": 1714521600000}}'
        return ("shop.orders", 0, offset, dt.datetime(2024, 5, 1), '{"order_id": %d}' % key, value % (op, after, lsn))

    def deliver(*messages):
        batch = spark.createDataFrame(messages, schema)
        batch.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        q, tables = jobs.bus_warehouse_stream(
            spark, f"{scratch}/in", batch.schema, f"{scratch}/log", f"{scratch}/wh", f"{scratch}/ckpt",
            trigger=jobs.AVAILABLE_NOW, buckets=2, contracts=None,
        )
        q.awaitTermination()
        stored = spark.read.parquet(f"{scratch}/wh/log").count()
        return {r.order_id: r.order_status for r in tables.silver["orders"].read().collect()}, stored

    # Two snapshot reads share a log position; one message repeats an event that the log holds.
    reads = [message(0, 9, 3, "PAID", "r"), message(1, 9, 4, "PAID", "r"), message(2, 5, 1, "CREATED", "c")]
    assert deliver(*reads) == ({1: "CREATED", 2: "CREATED", 3: "PAID", 4: "PAID"}, 4)
    tombstone = ("shop.orders", 0, 6, dt.datetime(2024, 5, 1), '{"order_id": 2}', None)
    found = deliver(*reads, message(3, 12, 3, "SHIPPED"), message(4, 8, 3, "CREATED"), message(5, 13, 2, "", "d"), tombstone)
    assert found == ({1: "CREATED", 3: "SHIPPED", 4: "PAID"}, 7)


def test_warehouse_batch_is_dealt_once(spark, sf0001, scratch):
    """A batch is written in the layout of the log, so that no later step shuffles it again."""
    q, tables = jobs.warehouse_refresh_stream(
        spark, f"{sf0001}/cdc_events.parquet", f"{scratch}/state", f"{scratch}/ckpt", trigger=jobs.AVAILABLE_NOW, buckets=2
    )
    q.awaitTermination()
    staged = [os.path.basename(p) for p in glob.glob(f"{scratch}/state/staged/*/table_name=orders/*")]
    assert sorted(staged) == ["bucket=0", "bucket=1"]
    assert tables.read().count() == read_log(spark, f"{sf0001}/cdc_events.parquet").select("table_name", "primary_key").distinct().count()


def test_a_busy_key_is_shared_out_and_counted_once(spark, scratch):
    """No single task may write all events of one key."""
    configure(spark)
    events = [order(i, 1, "PAID", "UPDATE", "CREATED") for i in range(1, 401)]
    spark.createDataFrame(events + events[:50], ENVELOPE).coalesce(1).write.parquet(f"{scratch}/in")
    refresh, _ = jobs.warehouse_refresh(spark, f"{scratch}/wh", None, 1, 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh(read_log(spark, f"{scratch}/in"), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/wh/staged/*/table_name=orders/bucket=0/*.parquet")) > 1
    assert spark.read.parquet(f"{scratch}/wh/log").count() == 400


def test_quality_rules_read_what_earlier_batches_stored(spark, scratch):
    """Typed rows and status changes are kept, so that no image is parsed again with a later batch."""
    configure(spark)
    workflow = spark.createDataFrame([("CREATED", "PAID")], "from_status string, to_status string")
    refresh, _ = jobs.warehouse_refresh(spark, f"{scratch}/wh", workflow, 2, 0)
    batches = [[order(1, 1, "CREATED"), order(2, 2, "CREATED")], [order(3, 1, "PAID", "UPDATE", "CREATED")]]
    for number, events in enumerate([*batches, batches[1]]):
        refresh(spark.createDataFrame(events, ENVELOPE), number)
    changes = spark.read.parquet(f"{scratch}/wh/status_changes")
    assert [(r.primary_key, r.old_status, r.new_status) for r in changes.collect()] == [("1", "CREATED", "PAID")]
    typed = spark.read.parquet(f"{scratch}/wh/typed/orders/rows").where("order_id IS NOT NULL")
    assert {r.order_id: r.order_status for r in typed.collect()} == {1: "PAID", 2: "CREATED"}
