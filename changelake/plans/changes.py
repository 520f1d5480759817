"""Queries over the change log itself: feed monitoring and row-level inspection.

Every function takes a session and the folder holding the tables (one
Parquet dataset per table, ``<folder>/<table>.parquet``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.images import is_json_object, parse_image
from changelake.functions.time import utc_date
from changelake.operators.contracts import malformed_images as malformed
from changelake.operators.latest import deleted_keys as deleted
from changelake.operators.latest import latest_events as latest
from changelake.operators.latest import snapshot
from changelake.operators.ordered import running_prior_max, segment_keys
from changelake.session import configure
from changelake.sources.changes import encode_changes
from changelake.sources.log import distinct_events, read_log_at, redelivered
from changelake.sources.log import high_water_mark as hwm
from changelake.sources.tables import write_fresh
from changelake.spec import IDENTITY, INSERT, SHOP

KEY = ["table_name", "primary_key"]


def log_at(spark: SparkSession, root: str, until: str | None = None) -> DataFrame:
    """The change log of a table folder, with the session configured for image parsing.

    ``until``, a UTC time, spares reading the days after it.
    """
    configure(spark)
    return read_log_at(spark, root, until)


def bronze_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """The change log with its envelope schema, redelivered copies removed."""
    return distinct_events(log_at(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Highest log position; zero for an empty log."""
    return hwm(log_at(spark, root))


def redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Log positions delivered more than once, with their number of copies."""
    return redelivered(log_at(spark, root))


def events_per_table_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per table, operation and UTC day, for feed monitoring."""
    events = distinct_events(
        log_at(spark, root).select(*IDENTITY, "operation", "event_timestamp")
    )
    return events.groupBy(
        "table_name", "operation", utc_date("event_timestamp").alias("event_date")
    ).agg(F.count(F.lit(1)).alias("n_events"))


def busiest_keys(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The row keys with the most distinct events (a skew watch), ranked."""
    counts = (
        distinct_events(log_at(spark, root).select("sequence_number", *KEY))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    ordering = [F.col("n_events").desc(), F.col("table_name"), F.col("primary_key")]
    top_rows = counts.orderBy(*ordering).limit(top)
    w = Window.orderBy(*ordering)
    return top_rows.select(F.row_number().over(w).alias("rank"), *KEY, "n_events")


def approx_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct row keys per table (HyperLogLog++, mergeable per task)."""
    return (
        log_at(spark, root)
        .groupBy("table_name")
        .agg(F.approx_count_distinct("primary_key", rsd).cast("double").alias("approx_keys"))
    )


def late_clock_events(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """Events whose commit time is earlier than that of an earlier log position
    of the same row, with that latest earlier time."""
    events = log_at(spark, root).select(*KEY, "sequence_number", "event_timestamp")
    seg = segment_keys(events, KEY, "sequence_number", rows_per_segment)
    scanned = running_prior_max(seg, KEY, "sequence_number", "event_timestamp", "prior_max")
    late = scanned.where(F.col("event_timestamp") < F.col("prior_max"))
    return late.select(*KEY, "sequence_number", "event_timestamp", "prior_max").dropDuplicates(IDENTITY)


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The winning event of every live row key of every table."""
    return latest(log_at(spark, root)).select(
        *KEY, "sequence_number", "operation", "event_timestamp"
    )


def deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Row keys whose latest change is a delete."""
    return deleted(log_at(spark, root))


def after_image_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each event's after image as (field, value) rows, values as text."""
    events = distinct_events(
        log_at(spark, root).select(*IDENTITY, "after_image")
    ).where(is_json_object("after_image"))
    fields = events.select(
        "sequence_number",
        "table_name",
        F.explode(
            F.try_variant_get(parse_image("after_image"), "$", "map<string,variant>")
        ).alias("field", "_value"),
    )
    return fields.select(
        "sequence_number",
        "table_name",
        "field",
        F.try_variant_get("_value", "$", "string").alias("value"),
    )


def compacted_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log compacted to one INSERT per live row key.

    Each key keeps its winning log position, commit time and key text; the
    image is the typed latest-state row written back as JSON; tables without a
    typed layout keep their image as it is.  Replaying the compacted log gives the
    same latest-state tables as the full log, so it can seed a new consumer.  It
    holds no deletes, so it cannot stand in for old partitions of a log that
    still receives late events.
    """
    log = log_at(spark, root)
    parts = []
    for spec in SHOP:
        rows = snapshot(log, spec, with_meta=True)
        changes = rows.select(
            "sequence_number",
            F.lit(INSERT).alias("operation"),
            "primary_key",
            F.lit(None).cast(spec.schema).alias("before"),
            F.struct(*spec.column_names).alias("after"),
            "event_timestamp",
        )
        parts.append(encode_changes(changes, spec))
    others = latest(log.where(~F.col("table_name").isin([s.name for s in SHOP])))
    inserts = {"operation": F.lit(INSERT), "before_image": F.lit(None).cast("string")}
    parts.append(others.withColumns(inserts))
    return reduce(lambda a, b: a.unionByName(b), parts)


def malformed_images(spark: SparkSession, root: str) -> DataFrame:
    """Events whose images are not JSON objects, written to a quarantine table.

    The change log itself is never modified; the quarantine is a separate
    dataset that points at the events by sequence number.
    """
    bad = malformed(log_at(spark, root))
    return write_fresh(bad, "quarantine_malformed_images")
