"""Gates, whole reports and merges on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from changelake.functions.images import is_json_object, parse_image
from changelake.operators.contracts import ContractViolation, contract_report, drift_constraints, enforce_contracts
from changelake.operators.history import scd2_merge
from changelake.operators.quality import illegal_transitions
from changelake.plans import layers
from changelake.session import configure
from changelake.sources import bus
from changelake.spec import CUSTOMERS, ENVELOPE, dimension_schema
from changelake.streaming import jobs

AT = dt.datetime(2024, 5, 1, 12)

# A made-up row of each table, as the change log holds it.
ROWS = {
    "customers": {"customer_id": 1, "email": "a@example.com", "first_name": "Ann", "last_name": None, "phone": None,
                  "customer_status": "ACTIVE", "created_at": "2024-01-01 00:00:00", "updated_at": "2024-01-01 00:00:00"},
    "products": {"product_id": 1, "sku": "S1", "product_name": "Cup", "category": "Home", "unit_price": 5.25,
                 "product_status": "ACTIVE", "created_at": "2024-01-01 00:00:00", "updated_at": "2024-01-01 00:00:00"},
    "orders": {"order_id": 1, "customer_id": 1, "order_status": "CREATED", "total_amount": 10.50,
               "created_at": "2024-01-01 00:00:00", "updated_at": "2024-01-01 00:00:00"},
    "order_items": {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "unit_price": 5.25,
                    "line_amount": 10.50, "created_at": "2024-01-01 00:00:00"},
    "payment_attempts": {"payment_attempt_id": 1, "order_id": 1, "payment_status": "SUCCESS",
                         "gateway_transaction_id": "g1", "amount": 10.50, "attempt_timestamp": "2024-01-01 00:00:00"},
}


def log_of(spark, images):
    events = [(i, table, "INSERT", "1", None, json.dumps(row), AT) for i, (table, row) in enumerate(images.items(), 1)]
    return spark.createDataFrame(events, ENVELOPE)


def contracts(spark, folder):
    return [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("schema_contract", "enum_contract")]


def message(table, row, lsn, **changes):
    """A made-up bus message: money as text and times as integers."""
    sent = {k: f"{v:.2f}" if isinstance(v, float) else 1704067200000000 if k.endswith(("_at", "timestamp")) else v for k, v in row.items()}
    key = next(iter(row))
    value = {"before": None, "after": sent | changes, "op": "r", "ts_ms": 1714564800000,
             "source": {"table": table, "lsn": lsn, "ts_ms": 1714564800000, "snapshot": True}}
    return f"shopdb.public.{table}", 0, lsn, json.dumps({key: row[key]}), json.dumps(value), AT


MESSAGE = "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, kafka_timestamp timestamp"


@pytest.mark.parametrize(
    ("text", "sound"),
    [('{"a":1}', True), (' {"a":[1]} ', True), ('{"a":1} x', False), ('{"a":1}{"b":2}', False), ('{"a":1}}', False),
     ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":1}] x', False), ('{"a":1},"b":2', False), ("", False), (None, False)],
)
def test_an_image_is_exactly_one_object(spark, text, sound):
    configure(spark)
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object("t"), parse_image("t").isNotNull()).first()
    assert row[0] == sound and row[1] == sound


def test_a_long_enum_contract_is_read_whole(spark, sf0001):
    configure(spark)
    schema, _ = contracts(spark, sf0001)
    allowed = spark.range(10_002).select(F.lit("customer_status").alias("column_name"), F.concat(F.lit("S"), "id").alias("allowed_value"))
    log = log_of(spark, {"customers": ROWS["customers"] | {"customer_status": "S10001"}})
    assert contract_report(log, schema, allowed, full_load=False).count() == 0


def test_every_violation_is_reported(spark):
    report = spark.range(21).withColumn("violation_type", F.lit("ENUM_VALUE"))
    with pytest.raises(ContractViolation, match="21 violations listed in") as error:
        enforce_contracts(report)
    assert spark.read.parquet(str(error.value).split(" listed in ")[1]).count() == 21


def test_a_clean_bus_batch_passes_and_a_faulty_one_does_not(spark, sf0001):
    configure(spark)
    good = [message(t, r, 5) for t, r in ROWS.items()]
    bus.check_messages(spark.createDataFrame(good, MESSAGE), *contracts(spark, sf0001))
    bad = spark.createDataFrame([*good, message("orders", ROWS["orders"], 6, total_amount="n/a")], MESSAGE)
    with pytest.raises(ContractViolation, match="1 violations"):
        bus.check_messages(bad, *contracts(spark, sf0001))


def test_events_that_share_a_position_reach_the_warehouse(spark, tmp_path):
    configure(spark)
    customers = [message("customers", ROWS["customers"] | {"customer_id": i}, 7) for i in range(1, 6)]
    bus.append_log(bus.decode_events(spark.createDataFrame(customers, MESSAGE)), f"{tmp_path}/log")
    query, state = jobs.warehouse_refresh_stream(
        spark, f"{tmp_path}/log", f"{tmp_path}/state", f"{tmp_path}/checkpoint", trigger=jobs.AVAILABLE_NOW
    )
    query.awaitTermination()
    assert sorted(r.primary_key for r in state.read().collect()) == ["1", "2", "3", "4", "5"]


def test_a_clean_log_publishes_all_datasets(spark, sf0001, tmp_path):
    configure(spark)
    log_of(spark, ROWS).write.parquet(f"{tmp_path}/cdc_events.parquet")
    for name in ("schema_contract", "enum_contract", "status_workflow"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = layers.publish_catalog(spark, str(tmp_path)).collect()
    assert len(found) == 11 and all(r.published for r in found)
    assert spark.table("warehouse.dim_customer").count() == 1


def test_a_first_run_needs_no_prior_dimension(spark, tmp_path):
    log_of(spark, ROWS).write.parquet(f"{tmp_path}/cdc_events.parquet")
    assert [r.customer_id for r in layers.dim_customer_merge(spark, str(tmp_path)).collect()] == [1]


def test_a_partial_batch_leaves_other_versions_alone(spark):
    start, now = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    old = [(1, "a@example.com", "Ann", None, None, "ACTIVE", start, None, True), (2, "b@example.com", "Bo", None, None, "ACTIVE", start, None, True)]
    existing = spark.createDataFrame(old, dimension_schema(CUSTOMERS))
    new = spark.createDataFrame([(2, "b@example.com", "Bob", None, None, "ACTIVE")], CUSTOMERS.schema)
    found = scd2_merge(existing, new, CUSTOMERS, F.lit(now), close_missing=False)
    assert sorted((r.customer_id, r.first_name, r.effective_from, r.effective_to, r.is_current) for r in found.collect()) == [
        (1, "Ann", start, None, True), (2, "Bo", start, now, False), (2, "Bob", now, None, True),
    ]


def test_a_partitioned_log_is_published_whole_and_repointed(spark, tmp_path):
    configure(spark)
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    bus.append_log(log_of(spark, ROWS), first)
    layers.publish(spark, "bronze.cdc_events", first)
    assert spark.table("bronze.cdc_events").count() == len(ROWS)
    bus.append_log(log_of(spark, {"customers": ROWS["customers"]}), second)
    layers.publish(spark, "bronze.cdc_events", second)
    assert [r.table_name for r in spark.table("bronze.cdc_events").collect()] == ["customers"]
    layers.publish(spark, "bronze.cdc_events", first)
    assert spark.table("bronze.cdc_events").where("event_date = '2024-05-01'").count() == len(ROWS)


def test_an_accepted_status_change_no_longer_blocks(spark, sf0001):
    configure(spark)
    image = json.dumps(ROWS["orders"])
    log = spark.createDataFrame([(i, "orders", "UPDATE", str(i), image, image, AT) for i in (5, 9)], ENVELOPE)
    workflow = spark.read.parquet(f"{sf0001}/status_workflow.parquet")
    found = lambda **kwargs: [r.sequence_number for r in illegal_transitions(log, workflow, **kwargs).collect()]
    assert sorted(found()) == [5, 9] and found(accepted_until=5) == [9] and found(accepted_until=9) == []


def test_constraint_drift_reads_images_once(spark, sf0001):
    configure(spark)
    log = log_of(spark, ROWS)
    found = drift_constraints(log.union(log), spark.read.parquet(f"{sf0001}/schema_contract.parquet"))
    assert "json" not in found._jdf.queryExecution().executedPlan().toString().lower()
    assert found.count() == 0
