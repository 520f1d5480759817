"""Repairs of the change log, renamed columns, the regression gate and order documents on hand-written events."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import Row

from changelake.operators.contracts import Contract
from changelake.operators.ordered import as_of
from changelake.plans import checks, repairs, sales
from changelake.plans.changes import log_at
from changelake.plans.repairs import repair_events
from changelake.sources.log import read_table
from changelake.spec import ENVELOPE_COLUMNS, SHOP
from tests.test_audits import as_object, customer, product, write_log

TYPES = {"int": "integer"}


def write_contract(spark, folder):
    rows = [(s.name, c, TYPES.get(t, t)) for s in SHOP for c, t in s.columns]
    spark.createDataFrame(rows, "table_name string, column_name string, type_name string").write.parquet(f"{folder}/schema_contract.parquet")


def order(**fields):
    return {"order_id": 7, "customer_id": 1, "order_status": "PAID", "total_amount": 10, **fields}


@pytest.mark.parametrize("rows_per_segment", [None, 2])
def test_repairs_of_small_log(spark, tmp_path, rows_per_segment):
    mailed = {("mail" if k == "email" else k): v for k, v in customer().items()}
    root = write_log(spark, tmp_path / "log", [
        (1, "products", "INSERT", "05", None, product(unit_price="5.50")),
        (2, "products", "UPDATE", "5", None, product(unit_price=6)),
        (3, "products", "UPDATE", "5", product(unit_price=6.0), '{"product_id":5,'),
        (4, "products", "UPDATE", "5", product(unit_price=7), product(unit_price="n/a")),
        (5, "products", "DELETE", "5", None, None),
        (6, "customers", "INSERT", "1", None, mailed),
        (7, "customers", "UPDATE", "1", customer(), {"customer_id": 1}),
        (8, "customers", "UPDATE", "1", customer(phone="123"), "[1]"),
        (9, "carts", "INSERT", "007", None, '{"quantity":"1"'),
        (2, "products", "UPDATE", "5", None, product(unit_price=6)),
    ])
    write_contract(spark, root)
    found = {r.sequence_number: r for r in repairs.repair_change_log(spark, root, rows_per_segment).collect()}
    assert {n: r.changed for n, r in found.items()} == {
        1: ["after_image", "primary_key"], 2: ["before_image"], 3: ["after_image"], 4: [], 5: ["before_image"],
        6: ["after_image"], 7: [], 8: [], 9: [],
    }
    assert {n for n, r in found.items() if r.rejected} == {4, 7, 8}
    image = lambda n, side="after_image": as_object(found[n][side])
    numbers = lambda **fields: json.loads(json.dumps(product(**fields)), parse_int=Decimal, parse_float=Decimal)
    assert image(1) == image(2, "before_image") == numbers(unit_price=5.5)
    assert image(3) == numbers(unit_price=7) and image(5, "before_image") == numbers(unit_price="n/a")
    assert image(6)["email"] == "ann@example.com" and "mail" not in image(6)
    assert (found[1].primary_key, found[9].primary_key, found[9].after_image) == ("5", "007", '{"quantity":"1"')


@pytest.mark.parametrize("rows_per_segment", [None, 50])
def test_repairing_twice_equals_once(spark, odd, tmp_path, rows_per_segment):
    contract = Contract.load(read_table(spark, odd, "schema_contract"))
    repair_events(log_at(spark, odd), contract, rows_per_segment).write.parquet(f"{tmp_path}/once")
    once = spark.read.parquet(f"{tmp_path}/once").select(*ENVELOPE_COLUMNS)
    twice = repair_events(once, contract).collect()
    assert not [r for r in twice if r.changed]
    assert sorted(map(str, once.collect())) == sorted(str(Row(**{c: r[c] for c in ENVELOPE_COLUMNS})) for r in twice)


@pytest.mark.parametrize("rows_per_segment", [None, 2])
def test_renamed_columns_of_small_log(spark, tmp_path, rows_per_segment):
    renamed = lambda old, new, row: {(new if k == old else k): v for k, v in row.items()}
    root = write_log(spark, tmp_path / "log", [
        (1, "products", "INSERT", "5", None, product(category="home")),
        (2, "products", "UPDATE", "5", None, renamed("unit_price", "price", product(unit_price=5.0))),
        (3, "products", "UPDATE", "5", None, renamed("unit_price", "price", product(unit_price="5"))),
        (4, "products", "UPDATE", "5", None, renamed("unit_price", "price", product(unit_price=None))),
        (5, "products", "INSERT", "6", None, renamed("unit_price", "price", product(unit_price=5))),
        (6, "products", "UPDATE", "5", None, renamed("category", "colour", product(category="red"))),
        (7, "customers", "INSERT", "1", None, customer(loyalty_tier="GOLD")),
        (2, "products", "UPDATE", "5", None, renamed("unit_price", "price", product(unit_price=5.0))),
    ])
    write_contract(spark, root)
    found = [tuple(r) for r in repairs.renamed_columns(spark, root, rows_per_segment).collect()]
    assert found == [("products", "unit_price", "price", 4, 2, 1, 2)]


def test_renamed_columns_reads_images_once(spark, tmp_path):
    root = write_log(spark, tmp_path / "log", [(1, "customers", "INSERT", "1", None, customer(mail="a"))])
    write_contract(spark, root)
    found = repairs.renamed_columns(spark, root)
    assert "after_image" not in found._jdf.queryExecution().executedPlan().toString()


def test_regression_gate_of_small_log(spark, tmp_path):
    """Events are a day apart from 16 June 00:00 on, so that the first lies before the last publication."""
    root = write_log(spark, tmp_path / "log", [
        (1, "orders", "INSERT", "7", None, order(customer_id=None, total_amount=-1)),
        (2, "orders", "UPDATE", "7", order(order_status="CREATED"), order(total_amount=-1)),
        (3, "customers", "INSERT", "1", None, customer(email=None)),
        (4, "customers", "INSERT", "2", None, customer()),
        (5, "orders", "UPDATE", "7", order(order_status="DELIVERED"), order(total_amount=-1)),
    ])
    spark.createDataFrame([("CREATED", "PAID")], "from_status string, to_status string").write.parquet(f"{root}/status_workflow.parquet")
    found = {tuple(r) for r in checks.quality_regression_gate(spark, root, "2024-06-17 00:00:00", "2024-06-24 00:00:00").collect()}
    assert found == {
        ("not_null", "orders", "customer_id", "7", "FIXED"),
        ("orphan", "orders", "customer_id", "7", "FIXED"),
        ("negative_amount", "orders", "total_amount", "7", "OPEN"),
        ("not_null", "customers", "email", "1", "NEW"),
        ("duplicate_key", "customers", "customer_id", "1", "NEW"),
        ("duplicate_key", "customers", "customer_id", "2", "NEW"),
        ("illegal_transition", "orders", "order_status", "5", "NEW"),
    }


def test_regression_gate_publishes_with_old_faults_only(spark, tmp_path):
    root = write_log(spark, tmp_path / "log", [(1, "customers", "INSERT", "1", None, customer(email=None)), (2, "customers", "INSERT", "2", None, customer(customer_id=2))])
    spark.createDataFrame([("CREATED", "PAID")], "from_status string, to_status string").write.parquet(f"{root}/status_workflow.parquet")
    found = checks.quality_regression_gate(spark, root)
    assert [r.status for r in found.collect()] == ["OPEN"]
    assert {r.customer_id for r in spark.table("silver.customers").collect()} == {1, 2}
    checks.quality_regression_gate(spark, root, "2024-06-16 00:00:00", "2024-06-17 12:00:00")
    assert {r.customer_id for r in spark.table("silver.customers").collect()} == {1, 2}


def test_order_documents_of_small_log(spark, tmp_path):
    line = lambda n, **fields: {"order_item_id": n, "order_id": 7, "product_id": 5, "quantity": 1, "unit_price": 5, "line_amount": 5, **fields}
    root = write_log(spark, tmp_path / "log", [
        (1, "order_items", "INSERT", "2", None, line(2)),
        (2, "order_items", "INSERT", "1", None, line(1, product_id=9)),
        (3, "customers", "INSERT", "1", None, customer()),
        (4, "products", "INSERT", "5", None, product()),
        (5, "orders", "INSERT", "7", None, order()),
        (6, "orders", "INSERT", "8", None, order(order_id=8, customer_id=None)),
        (7, "customers", "INSERT", "01", None, customer(email="new@example.com")),
        (8, "payment_attempts", "INSERT", "3", None, {"payment_attempt_id": 3, "order_id": 7, "payment_status": "FAILED", "gateway_transaction_id": None, "amount": 10}),
    ])
    found = {r.order_id: r for r in sales.order_documents(spark, root).collect()}
    full, bare = found[7], found[8]
    assert full.customer.email == "new@example.com"
    assert [(r.order_item_id, r.product_name) for r in full.lines] == [(2, "Cup"), (1, None)]
    assert full.payments == [Row(payment_attempt_id=3, payment_status="FAILED", gateway_transaction_id=None, amount=Decimal("10.00"))]
    assert (bare.customer, bare.lines, bare.payments, bare.sequence_number) == (None, [], [], 6)


@pytest.mark.parametrize("rows_per_segment", [None, 3])
def test_as_of_takes_the_last_event_before_each_point(spark, rows_per_segment):
    points = spark.createDataFrame([(k, n, n) for k in ("a", "b", None) for n in range(0, 20, 3)], "k string, at long, id int")
    events = spark.createDataFrame([("a", n, f"v{n}") for n in range(3, 18, 2)], "k string, at long, v string")
    found = {(r.k, r.id): r.v for r in as_of(points, events, ["k"], "at", "v", rows_per_segment).collect()}
    before = lambda n: max((m for m in range(3, 18, 2) if m < n), default=None)
    assert found == {(k, n): f"v{before(n)}" if k == "a" and before(n) else None for k in ("a", "b", None) for n in range(0, 20, 3)}


def test_repairs_find_escaped_names_and_numbers(spark, tmp_path):
    """Images whose text hides what must be repaired; they are made up for the test."""
    root = write_log(spark, tmp_path / "log", [
        (1, "products", "INSERT", "5", None, json.dumps(product(unit_price="#")).replace("#", "\\u0035")),
        (2, "customers", "INSERT", "1", None, json.dumps(customer()).replace("email", "m\\u0061il")),
        (3, "products", "INSERT", "6", None, product(sku="5")),
    ])
    write_contract(spark, root)
    found = {r.sequence_number: r for r in repairs.repair_change_log(spark, root).collect()}
    assert {n: (r.changed, r.rejected) for n, r in found.items()} == {1: (["after_image"], False), 2: (["after_image"], False), 3: ([], False)}
    assert as_object(found[1].after_image)["unit_price"] == 5 and "email" in as_object(found[2].after_image)
