"""The change log ("Bronze"): an append-only Parquet dataset of change events.

At scale the log is partitioned by ``table_name`` and ``event_date`` so that a
table filter or a time cut-off prunes whole directories; readers always apply
the fixed envelope schema, so no file listing or inference is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.spec import ENVELOPE, ENVELOPE_COLUMNS, IDENTITY


def table_path(root: str, name: str) -> str:
    """Location of one dataset in a folder that holds one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One dataset of a table folder."""
    return spark.read.parquet(table_path(root, name))


def read_log(spark: SparkSession, path: str, until: str | None = None, dated: bool = False) -> DataFrame:
    """Scan the change log with the envelope schema; partition columns are dropped.

    With ``until``, a UTC wall-clock time, a log partitioned by day is read only up to
    that day.  Later events of the day itself stay, so a cut-off still needs ``before``.
    ``dated`` keeps the partition column ``event_date`` of a log that has one.
    """
    log = spark.read.schema(ENVELOPE).parquet(path)
    if until and "event_date" in log.columns:
        log = log.where(F.col("event_date") <= F.lit(dt.datetime.fromisoformat(until).date()))
    return log.select(*ENVELOPE_COLUMNS, *(["event_date"] if dated and "event_date" in log.columns else []))


def read_log_at(spark: SparkSession, root: str, until: str | None = None) -> DataFrame:
    """The change log (``cdc_events``) of a table folder; ``until`` as in ``read_log``."""
    return read_log(spark, table_path(root, "cdc_events"), until)


def for_table(log: DataFrame, table: str) -> DataFrame:
    """Events of one source table, matched exactly (pushed down to the scan)."""
    return log.where(F.col("table_name") == table)


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event: redelivered copies collapse.

    Snapshot reads of many rows share one log position, so an event is named by
    its table, key and position.  Copies are exact, so any of them may survive.
    """
    return log.dropDuplicates(IDENTITY)


def before(log: DataFrame, cutoff: Column, inclusive: bool = True) -> DataFrame:
    """Events up to a time cut-off on ``event_timestamp``."""
    ts = F.col("event_timestamp")
    return log.where(ts <= cutoff if inclusive else ts < cutoff)


def high_water_mark(log: DataFrame) -> DataFrame:
    """Highest log position; 0 for an empty log."""
    return log.agg(
        F.coalesce(F.max("sequence_number"), F.lit(0).cast("bigint")).alias("high_water_mark")
    )


def redelivered(log: DataFrame) -> DataFrame:
    """Events held by more than one row: log position, table and number of copies."""
    copies = log.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return copies.select("sequence_number", "table_name", "copies")
