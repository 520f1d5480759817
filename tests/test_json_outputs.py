"""Queries whose outputs hold JSON text, compared with DuckDB as parsed values.

Two engines format the same JSON differently (spacing, key order, 1.50 versus
1.5), so images are compared after parsing, numbers by value.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from changelake.plans import bus, changes
from tests.compare import duckdb_rows, norm


def parsed(text):
    return None if text is None else json.loads(text, parse_float=Decimal)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is b
    try:
        return Decimal(a) == Decimal(b)
    except Exception:
        return a == b


DECODE_SQL = """
SELECT DISTINCT
  CAST(json_extract_string(msg_value, '$.source.lsn') AS BIGINT) AS sequence_number,
  json_extract_string(msg_value, '$.source.table') AS table_name,
  CASE json_extract_string(msg_value, '$.op') WHEN 'c' THEN 'INSERT' WHEN 'r' THEN 'INSERT'
       WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END AS operation,
  CAST(json_extract(msg_key, '$.*')[1] AS VARCHAR) AS primary_key,
  CASE WHEN json_type(msg_value, '$.before') = 'OBJECT' THEN CAST(json_extract(msg_value, '$.before') AS VARCHAR) END,
  CASE WHEN json_type(msg_value, '$.after') = 'OBJECT' THEN CAST(json_extract(msg_value, '$.after') AS VARCHAR) END,
  make_timestamp(1000 * CAST(json_extract_string(msg_value, '$.source.ts_ms') AS BIGINT)) AS event_timestamp
FROM wal_messages WHERE msg_value IS NOT NULL
"""


def keyed(rows):
    out = {}
    for r in rows:
        out[(r[1], r[3], r[0])] = (r[2], parsed(r[4]), parsed(r[5]), norm(r[6]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_messages_match(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = duckdb_rows(root, DECODE_SQL)
    got = [tuple(r) for r in bus.decode_bus_messages(spark, root).collect()]
    assert len(got) == len(keyed(got)) == len(want)
    assert keyed(got) == keyed(want)


def test_ingested_batch_is_the_decoded_events_the_log_lacks(spark, sf001):
    want = duckdb_rows(
        sf001,
        f"""
        WITH decoded AS ({DECODE_SQL})
        SELECT * FROM decoded d WHERE NOT EXISTS (
          SELECT 1 FROM cdc_events c WHERE c.table_name = d.table_name AND c.primary_key = d.primary_key
            AND c.sequence_number = d.sequence_number)
        """,
    )
    got = [tuple(r) for r in bus.ingest_bus_batch(spark, sf001).collect()]
    assert keyed(got) == keyed(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_after_image_fields_match(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    source = duckdb_rows(
        root,
        """
        SELECT DISTINCT sequence_number, table_name, after_image FROM cdc_events
        WHERE after_image IS NOT NULL AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
        """,
    )
    want = {}
    for seq, table, image in source:
        for field, value in json.loads(image, parse_float=Decimal).items():  # a repeated field keeps its last value
            if isinstance(value, bool):
                value = "true" if value else "false"
            elif value is not None and not isinstance(value, (dict, list)):
                value = str(value)
            want[(seq, field)] = (table, value)
    got = {(r.sequence_number, r.field): (r.table_name, r.value) for r in changes.after_image_fields(spark, root).collect()}
    assert set(got) == set(want)
    for k, (table, value) in want.items():
        assert got[k][0] == table
        if isinstance(value, (dict, list)):
            assert json.loads(got[k][1], parse_float=Decimal) == value, k
        else:
            assert same_value(got[k][1], value), (k, got[k][1], value)
