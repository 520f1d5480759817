"""Operators on small hand-written change logs, including odd rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changelake import configure
from changelake.functions.time import utc
from changelake.operators.contracts import contract_report, drift_types
from changelake.operators.history import scd2_from_log, scd2_merge
from changelake.operators.latest import latest_events, snapshot
from changelake.operators.ordered import segment_keys
from changelake.operators.quality import illegal_transitions, negative_amounts, order_total_mismatches, orphans
from changelake.sources.bus import decode_events, new_events
from changelake.spec import CUSTOMERS, ENVELOPE, ORDERS, PRODUCTS, SPECS, dimension_schema

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def log_of(spark, rows):
    configure(spark)
    return spark.createDataFrame(rows, ENVELOPE)


def ev(seq, table, op, key, after=None, before=None, hours=0.0):
    return (seq, table, op, str(key), before, after, at(hours))


def cust(cid, email="a@x", phone=None, status="ACTIVE"):
    phone_json = "null" if phone is None else f'"{phone}"'
    return (
        f'{{"customer_id": {cid}, "email": "{email}", "first_name": "F", "last_name": "L", '
        f'"phone": {phone_json}, "customer_status": "{status}"}}'
    )


def test_latest_drops_deleted_and_keeps_reinserted(spark):
    log = log_of(
        spark,
        [
            ev(1, "customers", "INSERT", 1, cust(1)),
            ev(2, "customers", "UPDATE", 1, cust(1, "b@x")),
            ev(3, "customers", "DELETE", 1),
            ev(4, "customers", "INSERT", 2, cust(2)),
            ev(5, "customers", "DELETE", 2),
            ev(6, "customers", "INSERT", 2, cust(2, "c@x")),
            # The higher sequence wins even with an earlier commit time.
            ev(8, "orders", "INSERT", 1, '{"order_id": 1, "order_status": "PAID"}', hours=-5),
            ev(7, "orders", "INSERT", 1, '{"order_id": 1, "order_status": "CREATED"}', hours=5),
        ],
    )
    got = {(r.table_name, r.primary_key, r.sequence_number) for r in latest_events(log).collect()}
    assert got == {("customers", "2", 6), ("orders", "1", 8)}


def test_snapshot_types_and_dirty_images(spark):
    images = [
        # made up for the test: quoted numbers, text money, a huge total, bad JSON
        '{"order_id": 1, "customer_id": "7", "order_status": "PAID", "total_amount": "127.27"}',
        '{"order_id": 2, "customer_id": 7, "order_status": " paid ", "total_amount": "n/a"}',
        '{"order_id": 3, "customer_id": 7, "order_status": "PAID", "total_amount": 123456789012345.67}',
        '{"order_id": 4, "customer_id": 7, "order_st',
        '{"order_id": 5, "order_id": 6, "customer_id": 1, "extra": [1, 2], "total_amount": 50000}',
    ]
    log = log_of(spark, [ev(i + 1, "orders", "INSERT", f"{i + 1}", img) for i, img in enumerate(images)])
    rows = sorted(snapshot(log, ORDERS, with_meta=True).collect(), key=lambda r: r.primary_key)
    assert [r.order_id for r in rows] == [1, 2, 3, None, 6]
    assert rows[0].customer_id == 7 and rows[0].total_amount == Decimal("127.27")
    assert rows[1].order_status == " paid " and rows[1].total_amount is None
    assert rows[2].total_amount == Decimal("123456789012345.67")
    assert rows[3].customer_id is None and rows[3].order_status is None
    assert rows[4].total_amount == Decimal("50000.00") and rows[4].order_status is None


def test_same_key_text_in_two_tables_is_two_keys(spark):
    log = log_of(
        spark,
        [ev(1, "customers", "INSERT", 1, cust(1)), ev(2, "orders", "INSERT", 1, '{"order_id": 1}')],
    )
    assert latest_events(log).count() == 2


def test_scd2_merge_opens_changes_and_closes(spark):
    configure(spark)
    schema = CUSTOMERS.schema
    empty = spark.createDataFrame([], dimension_schema(CUSTOMERS))
    run1 = spark.createDataFrame([(1, "a", "F", "L", None, "ACTIVE"), (2, "b", "F", "L", "1", "ACTIVE")], schema)
    d1 = scd2_merge(empty, run1, CUSTOMERS, utc("2024-01-02 00:00:00"))
    assert d1.where("is_current").count() == 2
    run2 = spark.createDataFrame([(1, "a", "F", "L", "555", "ACTIVE")], schema)
    d2 = scd2_merge(d1, run2, CUSTOMERS, utc("2024-01-03 00:00:00"))
    run3 = spark.createDataFrame([(1, "a", "F", "L", None, "ACTIVE")], schema)
    d3 = scd2_merge(d2, run3, CUSTOMERS, utc("2024-01-04 00:00:00")).collect()
    one = sorted((r for r in d3 if r.customer_id == 1), key=lambda r: r.effective_from)
    assert [r.phone for r in one] == [None, "555", None]
    assert [r.is_current for r in one] == [False, False, True]
    assert one[0].effective_to == one[1].effective_from and one[1].effective_to == one[2].effective_from
    two = [r for r in d3 if r.customer_id == 2]
    assert len(two) == 1 and not two[0].is_current
    # Merging the same snapshot again changes nothing.
    again = scd2_merge(spark.createDataFrame(d3, dimension_schema(CUSTOMERS)), run3, CUSTOMERS,
                       utc("2024-01-05 00:00:00"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, d3), key=str)


def brute_force_history(events, tracked):
    """Walk each key's events in order, exactly as the definition reads."""
    out = []
    by_key = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        by_key.setdefault(e["key"], []).append(e)
    for key, evs in by_key.items():
        clock = None
        open_version = None
        for e in evs:
            clock = e["ts"] if clock is None else max(clock, e["ts"])
            if e["op"] == "DELETE":
                if open_version:
                    open_version["to"] = clock
                    out.append(open_version)
                    open_version = None
            else:
                values = tuple(e["values"][c] for c in tracked)
                if open_version is None or open_version["values"] != values:
                    if open_version:
                        open_version["to"] = clock
                        out.append(open_version)
                    open_version = {"values": values, "from": clock, "to": None, "id": e["values"]["product_id"]}
        if open_version:
            out.append(open_version)
    return sorted(((v["id"], v["values"], v["from"], v["to"]) for v in out), key=str)


@pytest.mark.parametrize("rows_per_segment", [None, 3])
def test_history_matches_brute_force(spark, rows_per_segment):
    rnd = random.Random(7)
    rows, events = [], []
    seq = 0
    for key in range(1, 6):
        n = 40 if key == 1 else rnd.randint(1, 8)
        for _ in range(n):
            seq += rnd.randint(1, 3)
            op = rnd.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
            hours = seq + rnd.choice([0, 0, 0, -7])  # some clocks run backwards
            price = rnd.choice(["1.00", "2.00", "null", "2.00"])
            values = {"product_id": key, "sku": "S", "product_name": "N", "category": None,
                      "unit_price": None if price == "null" else Decimal(price), "product_status": "ACTIVE"}
            img = None if op == "DELETE" else (
                f'{{"product_id": {key}, "sku": "S", "product_name": "N", "category": null, '
                f'"unit_price": {price}, "product_status": "ACTIVE"}}'
            )
            rows.append(ev(seq, "products", op, key, img, hours=hours))
            events.append({"seq": seq, "key": str(key), "op": op, "ts": at(hours), "values": values})
    rows.append(rows[3])  # a redelivered copy
    log = log_of(spark, rows)
    got = scd2_from_log(log, PRODUCTS, rows_per_segment=rows_per_segment).collect()
    tracked = PRODUCTS.tracked
    mine = sorted((
        (r.product_id, tuple(r[c] for c in tracked), r.effective_from.replace(tzinfo=dt.timezone.utc),
         r.effective_to.replace(tzinfo=dt.timezone.utc) if r.effective_to else None)
        for r in got
    ), key=str)
    assert mine == brute_force_history(events, tracked)
    assert all(r.is_current == (r.effective_to is None) for r in got)


def test_segmented_scans_match_plain_windows(spark, sf0001):
    from changelake.plans import changes, layers, shop

    for query in (
        shop.product_price_changes,
        changes.late_clock_events,
        shop.order_customer_version,
        layers.order_line_product_version,
    ):
        plain = sorted(map(tuple, query(spark, sf0001).collect()), key=str)
        split = sorted(map(tuple, query(spark, sf0001, rows_per_segment=5).collect()), key=str)
        assert plain == split, query.__name__


def test_quality_rules_on_odd_rows(spark):
    configure(spark)
    tables = {
        name: spark.createDataFrame(rows, SPECS[name].schema)
        for name, rows in {
            "customers": [(1, "a", "F", None, None, "ACTIVE")],
            "products": [(10, "s", "p", None, Decimal("-0.01"), "ACTIVE"), (11, "s", "p", None, Decimal("0"), "ACTIVE")],
            "orders": [(100, 1, "PAID", Decimal("10.01")), (101, None, "PAID", Decimal("5.00")),
                       (102, 2, "PAID", Decimal("3.00")), (103, 1, "PAID", None)],
            "order_items": [(1000, 100, 10, 1, Decimal("5"), Decimal("5.00")),
                            (1001, 100, 99, 1, Decimal("5"), Decimal("5.00"))],
            "payment_attempts": [(1, 100, "SUCCESS", None, None)],
        }.items()
    }
    found = {(r.child_table, r.fk_column, r.child_id) for r in orphans(tables).collect()}
    assert found == {("orders", "customer_id", 101), ("orders", "customer_id", 102),
                     ("order_items", "product_id", 1001)}
    neg = negative_amounts(tables).collect()
    assert [(r.table_name, r.record_id) for r in neg] == [("products", 10)]
    totals = order_total_mismatches(tables["orders"], tables["order_items"]).collect()
    assert [(r.order_id, r.difference) for r in totals] == [(100, Decimal("0.01"))]
    strict = order_total_mismatches(tables["orders"], tables["order_items"], strict=True)
    assert {r.order_id for r in strict.collect()} == {100, 101, 102, 103}


def test_transitions(spark):
    def upd(seq, old, new):
        before = None if old is None else f'{{"order_status": "{old}"}}'
        after = None if new is None else f'{{"order_status": "{new}"}}'
        return ev(seq, "orders", "UPDATE", seq, after, before)

    log = log_of(spark, [upd(1, "CREATED", "PAID"), upd(2, "PAID", "SHIPPED"), upd(3, "CANCELLED", "PAID"),
                         upd(4, "DELIVERED", "CREATED"), upd(5, None, "PAID"), upd(6, "PAID", None),
                         upd(7, "PAID", "PAID"), upd(8, "LOST", "PAID"), upd(8, "LOST", "PAID")])
    workflow = spark.createDataFrame(
        [("CREATED", "PAID"), ("CREATED", "CANCELLED"), ("PAID", "SHIPPED"), ("SHIPPED", "DELIVERED")],
        "from_status string, to_status string",
    )
    got = sorted(r.sequence_number for r in illegal_transitions(log, workflow).collect())
    assert got == [3, 4, 6, 7, 8]
    allowed = sorted(r.sequence_number for r in illegal_transitions(log, workflow, allow_same=True).collect())
    assert allowed == [3, 4, 6, 8]


def test_contract_report_kinds(spark):
    contract = spark.createDataFrame(
        [("customers", "customer_id", "bigint"), ("customers", "email", "string"),
         ("customers", "customer_status", "string"), ("customers", "created_at", "timestamp"),
         ("payment_attempts", "amount", "decimal(18,2)")],
        "table_name string, column_name string, type_name string",
    )
    enums = spark.createDataFrame([("customer_status", "ACTIVE")], "column_name string, allowed_value string")
    log = log_of(
        spark,
        [
            # made up for the test: a renamed field, a bad enum, a key mismatch, broken JSON
            ev(1, "customers", "INSERT", 1, '{"customer_id": 1, "mail": "a", "customer_status": "active"}'),
            ev(2, "customers", "INSERT", "02", '{"customer_id": 2, "email": null, "customer_status": "ACTIVE"}'),
            ev(3, "customers", "UPDATE", 3, '{"customer_id": "3", "email": "c", "customer_status": "ACTIVE", "x": 1}'),
            ev(4, "customers", "INSERT", 4, '{"customer_id": 4, "email": '),
            ev(5, "carts", "INSERT", 5, "not json"),
        ],
    )
    got = {
        (r.column_name, r.violation_type, r.value): (r.n_events, r.first_sequence)
        for r in contract_report(log, contract, enums).collect()
    }
    assert got == {
        ("email", "COLUMN_MISSING", None): (1, 1),
        ("customer_status", "ENUM_VALUE", "active"): (1, 1),
        ("email", "NULL_REQUIRED", None): (1, 2),
        ("customer_id", "KEY_MISMATCH", None): (1, 2),
        ("customer_id", "TYPE_CHANGE", None): (1, 3),
        (None, "MALFORMED", None): (1, 4),
        (None, "TABLE_MISSING", None): (0, None),
    }
    types = drift_types(log, contract).collect()
    assert [(r.column_name, r.sample) for r in types] == [("customer_id", "3")]


def test_decode_and_idempotent_append(spark):
    configure(spark)
    # made up for the test: capture messages with a snapshot read, a delete and its tombstone
    msgs = [
        ("t", 0, 1, '{"id": 7}', '{"before": null, "after": {"id": 7, "amount": "1.50"}, "op": "r", '
         '"source": {"table": "orders", "lsn": 100, "ts_ms": 1719000000000}, "ts_ms": 1}'),
        ("t", 0, 2, '{"id": 8}', '{"before": null, "after": {"id": 8}, "op": "r", '
         '"source": {"table": "orders", "lsn": 100, "ts_ms": 1719000000000}, "ts_ms": 1}'),
        ("t", 1, 9, '{"id": 7}', '{"before": null, "after": {"id": 7, "amount": "1.50"}, "op": "r", '
         '"source": {"table": "orders", "lsn": 100, "ts_ms": 1719000000000}, "ts_ms": 1}'),
        ("t", 0, 3, '{"id": 7}', '{"before": {"id": 7}, "after": null, "op": "d", '
         '"source": {"table": "orders", "lsn": 200, "ts_ms": 1719000001000}, "ts_ms": 1}'),
        ("t", 0, 4, '{"id": 7}', None),
    ]
    df = spark.createDataFrame(msgs, "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string")
    events = decode_events(df).collect()
    assert sorted((e.sequence_number, e.primary_key, e.operation) for e in events) == [
        (100, "7", "INSERT"), (100, "8", "INSERT"), (200, "7", "DELETE")
    ]
    deleted = [e for e in events if e.operation == "DELETE"][0]
    assert deleted.after_image is None and deleted.event_timestamp.year == 2024
    log = log_of(spark, [(100, "orders", "INSERT", "7", None, '{"id": 7}', at(0))])
    fresh = new_events(decode_events(df), log).collect()
    assert sorted((e.sequence_number, e.primary_key) for e in fresh) == [(100, "8"), (200, "7")]


def test_dimension_validity_split_matches_plain(spark, odd):
    from changelake.operators.quality import dimension_validity

    dim = spark.read.parquet(f"{odd}/dim_product_prior.parquet")
    plain = sorted(map(tuple, dimension_validity(dim, "product_id", "d").collect()))
    split = sorted(map(tuple, dimension_validity(dim, "product_id", "d", rows_per_segment=2).collect()))
    assert plain == split and plain


def test_encoded_changes_round_trip(spark):
    from changelake.sources.changes import SchemaMismatch, encode_changes
    from changelake.spec import CUSTOMERS

    configure(spark)
    typed = CUSTOMERS.schema
    rows = [
        (1, "INSERT", None, (1, "a@x", "Ann", None, None, "ACTIVE"), at(0.000001)),
        (2, "UPDATE", (1, "a@x", "Ann", None, None, "ACTIVE"), (1, "a@x", "Ann", "Lee", "555", "ACTIVE"), at(1)),
        (3, "INSERT", None, (2, "b@x", "Bo", "Ng", None, "SUSPENDED"), at(2)),
        (4, "DELETE", (2, "b@x", "Bo", "Ng", None, "SUSPENDED"), None, at(3)),
    ]
    schema = f"sequence_number long, operation string, before {typed.simpleString()}, after {typed.simpleString()}, event_timestamp timestamp"
    changes = spark.createDataFrame(rows, schema)
    log = encode_changes(changes, CUSTOMERS)
    assert [r.primary_key for r in log.orderBy("sequence_number").collect()] == ["1", "1", "2", "2"]
    assert '"phone":null' in log.where("sequence_number = 1").first().after_image
    assert rows_of(snapshot(log, CUSTOMERS)) == [(1, "a@x", "Ann", "Lee", "555", "ACTIVE")]
    widened = changes.withColumn("after", F.col("after").withField("customer_id", F.col("after.customer_id").cast("string")))
    with pytest.raises(SchemaMismatch):
        encode_changes(widened, CUSTOMERS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_log_replays_to_the_same_tables(spark, data_dir, folder):
    from changelake.plans.changes import compacted_log, log_at
    from changelake.spec import SHOP

    root = f"{data_dir}/{folder}"
    full = log_at(spark, root)
    compact = compacted_log(spark, root)
    assert compact.groupBy("table_name", "primary_key").count().where("count > 1").count() == 0
    for spec in SHOP:
        assert rows_of(snapshot(compact, spec)) == rows_of(snapshot(full, spec)), spec.name


def test_edge_cases_of_the_log(spark):
    from changelake.sources.log import high_water_mark

    configure(spark)
    empty = spark.createDataFrame([], ENVELOPE)
    assert high_water_mark(empty).first().high_water_mark == 0

    log = log_of(
        spark,
        [
            ev(1, "customers", "INSERT", 1, cust(1), hours=0),
            ev(2, "customers", "UPDATE", 1, cust(1, "b@x"), hours=1),
            ev(3, "customers", "DELETE", 1, hours=2),
            ev(4, "customers", "INSERT", 2, cust(2), hours=3),
        ],
    )
    assert [r.customer_id for r in snapshot(log, CUSTOMERS).collect()] == [2]
    ignored = {r.customer_id: r.email for r in snapshot(log, CUSTOMERS, deletes="ignore").collect()}
    assert ignored == {1: "b@x", 2: "a@x"}
    # An event exactly at the cut-off counts.
    at_cut = snapshot(log, CUSTOMERS, as_of=F.lit(at(3)))
    assert [r.customer_id for r in at_cut.collect()] == [2]
    before_cut = snapshot(log, CUSTOMERS, as_of=F.lit(at(2.5)))
    assert before_cut.count() == 0


def test_redelivered_batch_adds_nothing_and_late_events_are_kept(spark):
    configure(spark)
    log = log_of(spark, [ev(10, "orders", "INSERT", 1, '{"order_id": 1}'), ev(20, "orders", "INSERT", 2, '{"order_id": 2}')])
    batch = log_of(
        spark,
        [
            ev(10, "orders", "INSERT", 1, '{"order_id": 1}'),  # already in the log
            ev(20, "orders", "INSERT", 2, '{"order_id": 2}'),  # already in the log
            ev(15, "orders", "INSERT", 3, '{"order_id": 3}'),  # unseen, below the high-water mark
        ],
    )
    fresh = new_events(batch, log).collect()
    assert [(r.sequence_number, r.primary_key) for r in fresh] == [(15, "3")]


def test_hot_keys_split_evenly_wherever_their_rows_lie(spark):
    """Nearly all positions of one key lie together, and one lies far away."""
    near = spark.range(10_000).select(F.lit("hot").alias("k"), F.col("id").alias("o"))
    few = spark.range(40).select(F.lit("cold").alias("k"), (F.col("id") * 1000).alias("o"))
    far = spark.createDataFrame([("hot", 10**15), (None, 3)], "k string, o long")
    found = segment_keys(near.unionByName(far).unionByName(few), ["k"], "o", 1000)
    sizes = {(r.k, r._seg): (r.n, r.lo, r.hi) for r in
             found.groupBy("k", "_seg").agg(F.count("*").alias("n"), F.min("o").alias("lo"), F.max("o").alias("hi")).collect()}
    assert sizes["cold", 0][0] == 40 and sizes[None, 0][0] == 1
    hot = [sizes[k, s] for k, s in sorted(x for x in sizes if x[0] == "hot")]
    assert 10 <= len(hot) <= 12 and max(n for n, _, _ in hot) <= 1200 and sum(n for n, _, _ in hot) == 10_001
    assert all(a[2] < b[1] for a, b in zip(hot, hot[1:]))
