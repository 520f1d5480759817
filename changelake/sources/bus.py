"""Raw change messages from log-based capture, decoded into the change envelope.

A message value is a JSON change document with ``before``, ``after``, ``op``
(``c`` insert, ``u`` update, ``d`` delete, ``r`` snapshot read), ``ts_ms`` and
a ``source`` block holding ``table``, ``lsn`` (the log position) and the
commit ``ts_ms``.  A NULL value is the tombstone that follows a delete.

Event identity is (table_name, primary_key, sequence_number): snapshot reads
of many rows share one log position, and redelivered messages carry the same
identity under new bus offsets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.images import parse_image
from changelake.operators.bus_contracts import bus_contract_report
from changelake.operators.contracts import enforce_contracts
from changelake.functions.time import utc_date
from changelake.spec import DELETE, ENVELOPE_COLUMNS, IDENTITY, INSERT, UPDATE

# Change operation codes of the capture tool and the envelope operation they mean.
OPERATIONS = {"c": INSERT, "r": INSERT, "u": UPDATE, "d": DELETE}


def _image_text(value: Column) -> Column:
    """A JSON object held in a variant, as JSON text; NULL for JSON null."""
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def key_text(msg_key: Column) -> Column:
    """The single value of a message key object as decimal text."""
    fields = F.try_variant_get(parse_image(msg_key), "$", "map<string,string>")
    return F.element_at(F.map_values(fields), 1)


def decode(messages: DataFrame) -> DataFrame:
    """Messages with a value, as envelope rows (copies not yet removed)."""
    v = F.col("_value")
    op = F.try_variant_get(v, "$.op", "string")
    mapping = F.create_map(*[x for kv in OPERATIONS.items() for x in map(F.lit, kv)])
    parsed = messages.where(F.col("msg_value").isNotNull()).withColumn("_value", parse_image("msg_value"))
    return parsed.select(
        F.try_variant_get(v, "$.source.lsn", "bigint").alias("sequence_number"),
        F.try_variant_get(v, "$.source.table", "string").alias("table_name"),
        F.coalesce(F.element_at(mapping, op), F.upper(op)).alias("operation"),
        key_text(F.col("msg_key")).alias("primary_key"),
        _image_text(F.try_variant_get(v, "$.before", "variant")).alias("before_image"),
        _image_text(F.try_variant_get(v, "$.after", "variant")).alias("after_image"),
        F.timestamp_millis(F.try_variant_get(v, "$.source.ts_ms", "bigint")).alias("event_timestamp"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """One envelope row per event identity."""
    return decode(messages).dropDuplicates(IDENTITY).select(*ENVELOPE_COLUMNS)


def new_events(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Events of ``batch`` whose identity the log does not hold yet.

    Late events are kept: the test is on identity, never on a high-water mark.  Of a log
    with an ``event_date`` column (``read_log(dated=True)``) only the partitions of the
    batch's tables and days are read, with a day on either side in case the clocks of the
    log and the bus differ around midnight.  ``batch`` is read twice; write it down first
    if it is costly.
    """
    bounds = batch.agg(
        F.min("sequence_number").alias("lo"),
        F.max("sequence_number").alias("hi"),
        F.collect_set("table_name").alias("tables"),
        F.collect_set(utc_date("event_timestamp")).alias("days"),
    ).first()
    if bounds.lo is None:
        return batch.limit(0)
    known = log.where(F.col("sequence_number").between(bounds.lo, bounds.hi) & F.col("table_name").isin(bounds.tables))
    if "event_date" in log.columns:
        days = sorted({day + dt.timedelta(days=k) for day in bounds.days for k in (-1, 0, 1)})
        known = known.where(F.col("event_date").isin(days))
    return batch.join(known.select(*IDENTITY), IDENTITY, "left_anti").select(batch.columns)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` the log is partitioned by."""
    return events.withColumn("event_date", utc_date("event_timestamp"))


def append_log(events: DataFrame, path: str) -> None:
    """Append events to the change log, partitioned by table and event date.

    Each batch is range-partitioned on (table, day, sequence number) first:
    a task writes a contiguous, sorted sequence range of one partition, so a
    batch adds few files instead of one per task and partition, a partition
    that holds much of a large backfill is split across tasks, and the
    row-group statistics let a later sequence-range filter (the duplicate
    check of ingestion) skip most of the log.
    """
    dated = with_event_date(events)
    (
        dated.repartitionByRange("table_name", "event_date", "sequence_number")
        .sortWithinPartitions("table_name", "event_date", "sequence_number")
        .write.mode("append")
        .partitionBy("table_name", "event_date")
        .parquet(path)
    )


def check_messages(messages: DataFrame, contract: DataFrame, enums: DataFrame) -> DataFrame:
    """Check a batch of messages in the bus's own encoding before any of it is appended.

    Raises ``ContractViolation`` when the report has rows; returns the empty report otherwise.
    """
    return enforce_contracts(bus_contract_report(messages, contract, enums))


def lag_seconds(messages: DataFrame) -> DataFrame:
    """Per message with a value: seconds from source commit to arrival on the bus."""
    v = parse_image("msg_value")
    commit_ms = F.try_variant_get(v, "$.source.ts_ms", "bigint")
    return messages.where(F.col("msg_value").isNotNull()).select(
        "topic",
        ((F.unix_micros("kafka_timestamp") - commit_ms * 1000) / 1_000_000.0).alias("lag_seconds"),
    )
