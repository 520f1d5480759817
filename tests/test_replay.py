"""Missed runs made up for at once, compared with merging them one after another in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelake import configure
from changelake.functions.images import image_columns, parse_image
from changelake.operators.replay import Runs, merge_runs
from changelake.plans import audits, bus
from changelake.plans.changes import log_at
from changelake.sources.log import for_table
from changelake.spec import CUSTOMERS, DELETE, ENVELOPE, PRODUCTS, dimension_schema

SPECS = {"dim_customer": CUSTOMERS, "dim_product": PRODUCTS}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def typed_events(spark, folder, spec):
    """(key, position, from the log, operation, time, typed row) of the log and the bus, one for each change."""
    found = {}
    logged = for_table(log_at(spark, folder), spec.name)
    sent = for_table(bus.decode_bus_messages(spark, folder), spec.name)
    for events, preferred in ((sent, False), (logged, True)):
        rows = events.select("primary_key", "sequence_number", "operation", "event_timestamp", F.struct(*image_columns(parse_image("after_image"), spec)))
        for key, seq, operation, moment, row in rows.collect():
            found[key, seq] = (key, seq, preferred, operation, moment, tuple(row))
    return list(found.values())


def merged_one_by_one(current, events, times):
    """(opened, closed, current afterwards) for each time; ``current`` are rows of current versions."""
    for at in times:
        latest = {}
        for key, seq, preferred, operation, moment, row in events:
            if moment < at and (key not in latest or seq > latest[key][0]):
                latest[key] = (seq, preferred, operation, row)
        incoming = {}
        for seq, preferred, operation, row in latest.values():
            if operation != DELETE and row[0] is not None and (seq, preferred) > incoming.get(row[0], ((-1, False),))[0]:
                incoming[row[0]] = ((seq, preferred), row)
        rows = Counter(row for _, row in incoming.values())
        stay = [v for v in current if v in rows]
        new = [row for row in rows if row not in set(stay)]
        closed, current = len(current) - len(stay), stay + new
        yield len(new), closed, len(current)


def test_missed_weeks(spark, folder):
    found = {(r.dimension, r.run_time): (r.n_opened, r.n_closed, r.n_current) for r in bus.warehouse_catch_up(spark, folder).collect()}
    times = [dt.datetime(2024, 4, 8, 2) + dt.timedelta(weeks=k) for k in range(13)]
    for name, spec in SPECS.items():
        stored = spark.read.parquet(f"{folder}/{name}_prior.parquet").distinct().where("is_current").select(*spec.column_names).collect()
        expected = merged_one_by_one(list(map(tuple, stored)), typed_events(spark, folder, spec), times)
        assert [found[name, at] for at in times] == list(expected)


def test_versions_of_small_runs(spark):
    configure(spark)
    day = lambda n: dt.datetime(2024, 1, n)
    row = lambda name, key=1: f'{{"customer_id": {key}, "email": "a@example.com", "first_name": "{name}"}}'
    events = [
        (1, "customers", "INSERT", "1", None, row("Ann"), day(1)), (2, "customers", "UPDATE", "1", None, row("Bea"), day(2)),
        (3, "customers", "UPDATE", "1", None, row("Ann"), day(2)), (4, "customers", "UPDATE", "1", None, row("Cleo"), day(4)),
        (5, "customers", "INSERT", "01", None, row("Dora"), day(5)), (6, "customers", "DELETE", "01", None, None, day(6)),
        (7, "customers", "DELETE", "2", None, None, day(1)),
    ]
    old = [(1, "a@example.com", "Ann", None, None, None, day(1), None, True), (2, "b@example.com", "Bo", None, None, None, day(1), None, True),
           (1, None, None, None, None, None, day(1), day(1), False)]
    existing = spark.createDataFrame(old * 2, dimension_schema(CUSTOMERS))
    found = merge_runs(existing, spark.createDataFrame(events, ENVELOPE), CUSTOMERS, Runs("2024-01-03 00:00:00", 1, 5))
    got = {(r.first_name, r.effective_from.day, r.effective_to and r.effective_to.day, r.is_current, r.opened, r.closed) for r in found.collect()}
    assert got == {
        (None, 1, 1, False, None, None), ("Bo", 1, 3, False, -1, 0), ("Ann", 1, 5, False, -1, 2), ("Cleo", 5, 6, False, 2, 3),
        ("Dora", 6, 7, False, 3, 4), ("Cleo", 7, None, True, 4, None),
    }


def test_snapshot_against_replay(spark, folder):
    messages = spark.read.parquet(f"{folder}/wal_messages.parquet").where("msg_value IS NOT NULL")
    sent = for_table(bus.bus.decode(messages.where(F.get_json_object("msg_value", "$.op") == "r")), "products")
    values = F.struct(*image_columns(parse_image("after_image"), PRODUCTS))
    snapshot = {}
    for key, seq, row in sent.select("primary_key", "sequence_number", values).collect():
        snapshot[key] = max((seq, tuple(row)), snapshot.get(key, (-1, ())), key=lambda x: x[0])
    last = max(seq for seq, _ in snapshot.values())
    others = messages.where(F.get_json_object("msg_value", "$.op") != "r")
    changes = {}
    for events in (for_table(bus.bus.decode(others), "products"), for_table(log_at(spark, folder), "products")):
        for key, seq, operation, row in events.select("primary_key", "sequence_number", "operation", values).collect():
            changes.setdefault(key, {})[seq] = (operation, tuple(row))
    expected = set()
    for key in {*snapshot, *changes}:
        limit, row = snapshot.get(key, (last, None))
        seen = {seq: change for seq, change in changes.get(key, {}).items() if seq < limit}
        operation, rebuilt = seen[max(seen)] if seen else (DELETE, None)
        if operation == DELETE:
            expected |= {(key, "MISSING", None, None, None)} if row else set()
        elif row is None:
            expected.add((key, "EXTRA", None, None, None))
        else:
            text = lambda v: None if v is None else str(v)
            pairs = zip(PRODUCTS.column_names, row, rebuilt)
            expected |= {(key, "DIFFERENT", c, text(a), text(b)) for c, a, b in pairs if a != b and c != "product_id"}
    assert {tuple(r) for r in audits.snapshot_reconciliation(spark, folder).collect()} == expected
