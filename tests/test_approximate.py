"""Approximate queries checked against exact answers computed in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import changelake.plans as plans
from changelake.plans import bus, changes, shop
from tests.compare import duckdb_rows

SQL_DIR = Path(plans.__file__).parent / "sql"


def assert_rank_within(value, population, q: float) -> None:
    """``value`` occurs and one of its ranks lies within (q ± 0.01)·n, widened to
    the nearest whole rank when that band holds none (small groups)."""
    ordered = sorted(population)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    assert ranks, f"{value} does not occur"
    lo, hi = (q - 0.01) * n, (q + 0.01) * n
    if int(hi) < lo:
        lo, hi = lo - 1, hi + 1
    assert any(lo <= r <= hi for r in ranks), (value, q, ranks[:3], lo, hi)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_lag_quantiles(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lags = duckdb_rows(
        root,
        """
        WITH events AS (
          SELECT DISTINCT primary_key, sequence_number, event_timestamp,
                 CASE WHEN json_valid(after_image) THEN json_extract_string(after_image, '$.order_status') END AS s
          FROM cdc_events WHERE table_name = 'orders'
        ),
        per_key AS (
          SELECT primary_key,
                 arg_min(event_timestamp, sequence_number) FILTER (WHERE s = 'PAID') AS paid,
                 arg_min(event_timestamp, sequence_number) FILTER (WHERE s = 'DELIVERED') AS delivered
          FROM events GROUP BY primary_key
        )
        SELECT (epoch_us(delivered) - epoch_us(paid)) / 3600000000.0 FROM per_key
        WHERE paid IS NOT NULL AND delivered IS NOT NULL
        """,
    )
    population = [round(r[0], 9) for r in lags]
    for row in shop.delivery_lag_quantiles(spark, root).collect():
        assert_rank_within(round(row.value, 9), population, row.q)


def test_ingest_lag_quantiles(spark, sf001):
    lags = duckdb_rows(
        sf001,
        """
        SELECT topic, (epoch_us(kafka_timestamp) - 1000 * CAST(json_extract_string(msg_value, '$.source.ts_ms') AS BIGINT)) / 1000000.0
        FROM wal_messages WHERE msg_value IS NOT NULL
        """,
    )
    by_topic: dict[str, list[float]] = {}
    for topic, lag in lags:
        by_topic.setdefault(topic, []).append(round(lag, 9))
    got = bus.ingest_lag_quantiles(spark, sf001).collect()
    assert {r.topic for r in got} == set(by_topic)
    for row in got:
        assert_rank_within(round(row.value, 9), by_topic[row.topic], row.q)


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    exact = dict(duckdb_rows(sf001, "SELECT table_name, count(DISTINCT primary_key) FROM cdc_events GROUP BY 1"))
    got = {r.table_name: r.approx_keys for r in changes.approx_distinct_keys(spark, sf001).collect()}
    assert set(got) == set(exact)
    for table, n in exact.items():
        assert abs(got[table] - n) <= 0.05 * n
