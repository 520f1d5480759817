"""Properties of latest state and SCD2 over generated change logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changelake import configure
from changelake.functions.time import utc
from changelake.operators.history import scd2_from_log, scd2_merge, versions_at
from changelake.operators.latest import snapshot
from changelake.spec import CUSTOMERS, ENVELOPE, dimension_schema
from tests.compare import rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

op_strategy = st.sampled_from(["INSERT", "UPDATE", "UPDATE", "DELETE"])
event_strategy = st.tuples(
    st.integers(min_value=1, max_value=4),  # key
    op_strategy,
    st.sampled_from([None, "A", "B"]),  # phone
    st.sampled_from(["ACTIVE", "SUSPENDED"]),
)


def build_log(events, backwards_clock: bool):
    out = []
    for i, (key, op, phone, status) in enumerate(events):
        seq = (i + 1) * 10
        hours = i - (3 if backwards_clock and i % 5 == 4 else 0)
        phone_json = "null" if phone is None else f'"{phone}"'
        image = None if op == "DELETE" else (
            f'{{"customer_id": {key}, "email": "e{key}", "first_name": "F", "last_name": null, '
            f'"phone": {phone_json}, "customer_status": "{status}"}}'
        )
        out.append((seq, "customers", op, str(key), None, image, T0 + dt.timedelta(hours=hours)))
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(event_strategy, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_latest_state_ignores_order_copies_and_batching(spark, events, rnd):
    configure(spark)
    base = build_log(events, backwards_clock=True)
    shuffled = list(base) + rnd.sample(base, k=min(3, len(base)))
    rnd.shuffle(shuffled)
    a = snapshot(spark.createDataFrame(base, ENVELOPE), CUSTOMERS)
    b = snapshot(spark.createDataFrame(shuffled, ENVELOPE).repartition(3), CUSTOMERS)
    assert rows(a.collect()) == rows(b.collect())


@SETTINGS
@given(st.lists(event_strategy, min_size=1, max_size=25), st.booleans())
def test_history_is_consistent_with_latest_state(spark, events, backwards):
    configure(spark)
    log = spark.createDataFrame(build_log(events, backwards_clock=backwards), ENVELOPE)
    history = scd2_from_log(log, CUSTOMERS).collect()
    by_key: dict[int, list] = {}
    for v in history:
        by_key.setdefault(v.customer_id, []).append(v)
    for versions in by_key.values():
        assert sum(v.is_current for v in versions) <= 1
        versions.sort(key=lambda v: v.effective_from)
        for earlier, later in zip(versions, versions[1:]):
            assert earlier.effective_to is not None and earlier.effective_to <= later.effective_from
        for v in versions:
            assert v.effective_to is None or v.effective_to >= v.effective_from
    current = [tuple(v[c] for c in CUSTOMERS.column_names) for v in history if v.is_current]
    assert sorted(current, key=str) == sorted(map(tuple, snapshot(log, CUSTOMERS).collect()), key=str)
    if not backwards:
        moment = T0 + dt.timedelta(hours=len(events) // 2, minutes=30)
        text = moment.strftime("%Y-%m-%d %H:%M:%S")
        valid = versions_at(scd2_from_log(log, CUSTOMERS), utc(text)).select(*CUSTOMERS.column_names)
        as_of = snapshot(log, CUSTOMERS, as_of=utc(text))
        assert rows(valid.collect()) == rows(as_of.collect())


@SETTINGS
@given(st.lists(event_strategy, min_size=1, max_size=20))
def test_merging_the_same_snapshot_twice_changes_nothing(spark, events):
    configure(spark)
    log = spark.createDataFrame(build_log(events, backwards_clock=False), ENVELOPE)
    incoming = snapshot(log, CUSTOMERS).where(F.col("customer_id").isNotNull())
    empty = spark.createDataFrame([], dimension_schema(CUSTOMERS))
    once = scd2_merge(empty, incoming, CUSTOMERS, utc("2024-02-01 00:00:00"))
    once = spark.createDataFrame(once.collect(), dimension_schema(CUSTOMERS))
    twice = scd2_merge(once, incoming, CUSTOMERS, utc("2024-02-02 00:00:00"))
    assert rows(once.collect()) == rows(twice.collect())
