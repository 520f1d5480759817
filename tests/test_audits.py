"""Audits and exports of the change log: hand-written events, and walks over whole tables in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from changelake import configure
from changelake.functions.images import canonical_image
from changelake.functions.time import utc
from changelake.operators.latest import snapshot
from changelake.plans import audits
from changelake.plans.changes import log_at
from changelake.spec import ENVELOPE, SHOP

START = dt.datetime(2024, 6, 16)


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def write_log(spark, folder, events):
    """Events (position, table, operation, key, before, after); each is a day after the one before."""
    configure(spark)
    text = lambda image: json.dumps(image) if isinstance(image, dict) else image
    rows = [(n, table, op, key, text(a), text(b), START + dt.timedelta(days=n)) for n, table, op, key, a, b in events]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{folder}/cdc_events.parquet")
    return str(folder)


def customer(**fields):
    return {"customer_id": 1, "email": "ann@example.com", "first_name": "Ann", "last_name": None, "phone": None, "customer_status": "ACTIVE", **fields}


def product(**fields):
    return {"product_id": 5, "sku": "S", "product_name": "Cup", "category": None, "unit_price": 5, "product_status": "ACTIVE", **fields}


def events_of(spark, folder):
    """Each key's events in log order, one per position."""
    chains = defaultdict(dict)
    for r in log_at(spark, folder).collect():
        chains[r.table_name, r.primary_key][r.sequence_number] = r
    return {key: [chain[n] for n in sorted(chain)] for key, chain in chains.items()}


def as_object(image):
    try:
        value = json.loads(image or "", parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_images_with_the_same_values_are_alike(spark):
    configure(spark)
    same = ['{"a":5,"b":null}', ' { "b" : null, "a" : 5.00 }', '{"a":0.5e1,"b":null}', '{"a":50E-1,"b":null}']
    other = ['{"a":5}', '{"a":"5","b":null}', '{"a":5.01,"b":null}', "[5]", '{"a":5', None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in same + other], "t string").select(canonical_image("t")).collect()]
    assert len(set(found[:4])) == 1 and found[0] and not set(found[4:]) & set(found[:4]) and found[-3:] == [None] * 3


def test_delta_of_small_log(spark, tmp_path):
    root = write_log(spark, tmp_path, [
        (1, "products", "INSERT", "5", None, product()),
        (2, "customers", "INSERT", "1", None, customer()),
        (3, "products", "UPDATE", "5", None, product(unit_price=5.0, updated_at="2024-06-18")),
        (4, "customers", "UPDATE", "1", None, customer(phone="12", email="b@example.com")),
        (5, "products", "INSERT", "6", None, product(product_id=6)),
        (6, "customers", "DELETE", "1", None, None),
    ])
    found = lambda since, until: {
        (r.table_name, r.primary_key, r.change, tuple(r.changed_columns or ()), r.sequence_number)
        for r in audits.downstream_delta(spark, root, f"2024-06-{since} 00:00:00", f"2024-06-{until} 00:00:00").collect()
    }
    assert found(18, 19) == set()
    assert found(18, 20) == {("customers", "1", "UPDATE", ("email", "phone"), 4)}
    assert found(18, 25) == {("customers", "1", "DELETE", (), 6), ("products", "6", "INSERT", (), 5)}


def test_delta_leads_from_one_state_to_the_other(spark, folder):
    log = log_at(spark, folder)
    delta = defaultdict(dict)
    for r in audits.downstream_delta(spark, folder).collect():
        delta[r.table_name][r.primary_key] = r
    for spec in SHOP:
        state = lambda at: {r.primary_key: tuple(r)[: len(spec.columns)] for r in snapshot(log, spec, as_of=utc(at), with_meta=True).collect()}
        old, new = state(audits.EARLIER), state(audits.LATER)
        changes = {k: "INSERT" if k not in old else "DELETE" if k not in new else "UPDATE" for k in {*old, *new} if old.get(k) != new.get(k)}
        assert {k: r.change for k, r in delta[spec.name].items()} == changes
        for key, r in delta[spec.name].items():
            moved = [c for c, a, b in zip(spec.column_names, old.get(key, ()), new.get(key, ())) if a != b]
            assert r.changed_columns == (sorted(moved) if r.change == "UPDATE" else None)


def test_breaks_of_small_log(spark, tmp_path):
    a, b = customer(), customer(phone="1")
    root = write_log(spark, tmp_path, [
        (1, "customers", "UPDATE", "1", a, b), (2, "customers", "UPDATE", "1", a, a), (2, "customers", "UPDATE", "1", a, a),
        (3, "customers", "INSERT", "1", None, b), (4, "customers", "DELETE", "1", None, None), (5, "customers", "DELETE", "1", b, None),
        (6, "customers", "INSERT", "1", None, product(unit_price=5)), (7, "customers", "UPDATE", "1", product(unit_price=5.00), "{"),
        (8, "customers", "UPDATE", "1", b, b), (9, "customers", "INSERT", "01", None, a),
    ])
    expected = {(1, "NO_INSERT", None), (2, "BEFORE_MISMATCH", 1), (3, "LIVE_ROW", 2), (5, "ABSENT_ROW", 4)}
    for rows in (None, 2):
        assert {(r.sequence_number, r.issue, r.previous_sequence) for r in audits.log_continuity_audit(spark, root, rows).collect()} == expected


def test_breaks_of_whole_log(spark, folder):
    expected = set()
    for chain in events_of(spark, folder).values():
        for last, now in zip([None, *chain], chain):
            issue = None
            if last is None:
                issue = "NO_INSERT" if now.operation != "INSERT" else None
            elif last.operation == "DELETE":
                issue = "ABSENT_ROW" if now.operation != "INSERT" else None
            elif now.operation == "INSERT":
                issue = "LIVE_ROW"
            else:
                before, after = as_object(now.before_image), as_object(last.after_image)
                issue = "BEFORE_MISMATCH" if None not in (before, after) and before != after else None
            if issue:
                expected.add((now.sequence_number, now.table_name, now.primary_key, issue, last and last.sequence_number))
    assert {tuple(r) for r in audits.log_continuity_audit(spark, folder).collect()} == expected


def test_changed_fields_of_small_log(spark, tmp_path):
    root = write_log(spark, tmp_path, [
        (1, "products", "INSERT", "5", None, product()), (2, "products", "UPDATE", "5", None, product(unit_price="5.00", sku="s")),
        (3, "products", "DELETE", "5", product(), None),
    ])
    found = {(r.sequence_number, r.column_name, r.old_value, r.new_value) for r in audits.field_change_audit(spark, root).collect()}
    full = {"product_id": "5", "product_name": "Cup", "unit_price": "5.00", "product_status": "ACTIVE"}
    assert found == {
        *((1, c, None, v) for c, v in full.items()), (1, "sku", None, "S"), (2, "sku", "S", "s"),
        *((3, c, v, None) for c, v in full.items()), (3, "sku", "s", None),
    }


def test_last_changes_are_the_latest_state(spark, folder):
    rows = audits.field_change_audit(spark, folder, rows_per_segment=40).collect()
    assert len(rows) == audits.field_change_audit(spark, folder).count()
    last = {}
    for r in sorted(rows, key=lambda r: r.sequence_number):
        assert r.old_value == last.get((r.table_name, r.primary_key, r.column_name)) and r.old_value != r.new_value
        last[r.table_name, r.primary_key, r.column_name] = r.new_value
    log, state = log_at(spark, folder), {}
    for spec in SHOP:
        for r in snapshot(log, spec, with_meta=True).collect():
            state |= {(spec.name, r.primary_key, c): str(r[c]) for c in spec.column_names if r[c] is not None}
    assert {k: v for k, v in last.items() if v is not None} == state


def test_erased_customers_leave_nothing_behind(spark, folder):
    chains, latest = events_of(spark, folder), {}
    for (table, key), chain in chains.items():
        if table == "customers":
            name = key.lstrip("0") or key[-1:]
            latest[name] = max(latest.get(name, (0, "")), (chain[-1].sequence_number, chain[-1].operation))
    erased = {name for name, (_, operation) in latest.items() if operation == "DELETE"}

    def expected(r, image):
        if r.table_name != "customers" or (r.primary_key.lstrip("0") or r.primary_key[-1:]) not in erased:
            return image
        value = as_object(image)
        return value and {k: v for k, v in value.items() if k in audits.IMPERSONAL_FIELDS}

    written = audits.erase_deleted_customers(spark, folder)
    found = {(r.table_name, r.primary_key, r.sequence_number): r for r in written.collect()}
    assert erased and len(found) == written.count() == sum(map(len, chains.values()))
    for chain in chains.values():
        for r in chain:
            new = found[r.table_name, r.primary_key, r.sequence_number]
            for column in ("before_image", "after_image"):
                want = expected(r, r[column])
                assert (as_object(new[column]) if isinstance(want, dict) else new[column]) == want
    again = audits.erase_customers(written, audits.erased_customers(written))
    assert again.exceptAll(written).isEmpty() and again.count() == written.count()


def test_continuity_audit_parses_only_images_that_differ(spark, tmp_path):
    """Images are compared as text first, so none is parsed before the events are in order."""
    root = write_log(spark, tmp_path / "log", [
        (1, "products", "INSERT", "5", None, '{"unit_price": 5, "sku": "S"}'),
        (2, "products", "UPDATE", "5", '{"sku":"S","unit_price":5.0}', '{"unit_price": 6}'),
        (3, "products", "UPDATE", "5", '{"unit_price": 7}', '{"unit_price": 8'),
        (4, "products", "UPDATE", "5", '{"unit_price": 9}', None),
    ])
    found = audits.log_continuity_audit(spark, root)
    above, below = found._jdf.queryExecution().executedPlan().toString().split("Window", 1)
    assert "json" in above.lower() and "json" not in below.lower()
    assert [(r.sequence_number, r.issue) for r in found.collect()] == [(3, "BEFORE_MISMATCH")]
