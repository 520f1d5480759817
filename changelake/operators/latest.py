"""Latest state per key: the winning event of every row and the typed snapshot.

The winner of a key is its event with the highest ``sequence_number``,
whatever its ``event_timestamp``.  ``row_number() == 1`` over a window is
planned as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so each map task sends at most one row per key: a key holding a
large share of the log (a constantly repriced product) costs one row per map
task in the shuffle, not all of its events.  Copies of one event are
identical, so no separate de-duplication is needed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.images import image_columns, parse_image
from changelake.sources.log import before, for_table
from changelake.spec import DELETE, SHOP, TableSpec

#: Row keys come first, as Spark sorts rows that differ in the first column fastest.
KEY = ("primary_key", "table_name")


def latest_events(log: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """The highest-sequence event of every (table_name, primary_key)."""
    w = Window.partitionBy(*KEY).orderBy(F.col("sequence_number").desc())
    winners = log.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    if keep_deletes:
        return winners
    return winners.where(F.col("operation") != DELETE)


def deleted_keys(log: DataFrame) -> DataFrame:
    """Keys whose latest change is a DELETE, with when it happened."""
    return (
        latest_events(log, keep_deletes=True)
        .where(F.col("operation") == DELETE)
        .select(
            "table_name",
            "primary_key",
            F.col("event_timestamp").alias("deleted_at"),
            "sequence_number",
        )
    )


def snapshot(
    log: DataFrame,
    spec: TableSpec,
    as_of=None,
    with_meta: bool = False,
    deletes: str = "drop",
) -> DataFrame:
    """Latest live rows of one table, typed, without audit timestamps.

    ``as_of`` (a timestamp Column) keeps only events at or before it.  The
    image is parsed after ranking, so only winners pay for JSON parsing.
    ``with_meta`` keeps ``primary_key``, ``sequence_number`` and
    ``event_timestamp`` of the winner.  ``deletes="ignore"`` ranks only
    INSERT and UPDATE events, giving the last written image of deleted keys.
    """
    events = for_table(log, spec.name)
    if as_of is not None:
        events = before(events, as_of)
    if deletes == "ignore":
        events = events.where(F.col("operation") != DELETE)
    winners = latest_events(
        events.select("table_name", "primary_key", "sequence_number", "operation",
                      "after_image", "event_timestamp")
    )
    return typed_rows(winners, spec, with_meta)


def typed_rows(winners: DataFrame, spec: TableSpec, with_meta: bool = False) -> DataFrame:
    """The typed rows of one table's winning events, as ``snapshot`` returns them."""
    # The parsed image is its own column, so each image is parsed once however
    # many fields are read from it.
    parsed = winners.withColumn("_image", parse_image("after_image"))
    meta = [F.col("primary_key"), F.col("sequence_number"), F.col("event_timestamp")]
    return parsed.select(*image_columns(F.col("_image"), spec), *(meta if with_meta else []))


def snapshots(log: DataFrame, specs=SHOP, **kwargs) -> dict[str, DataFrame]:
    """``snapshot`` of every table, keyed by table name."""
    return {s.name: snapshot(log, s, **kwargs) for s in specs}


def first_event_time(log: DataFrame, table: str) -> DataFrame:
    """Commit time of each key's lowest-sequence event."""
    return (
        for_table(log, table)
        .groupBy("primary_key")
        .agg(F.min_by("event_timestamp", "sequence_number").alias("first_at"))
    )


def one_per_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Of latest-state rows sharing an id (keys written as '1' and '01'), keep the
    one whose winning event is latest; rows with a NULL id are dropped.

    Needs ``sequence_number`` (``snapshot(..., with_meta=True)``).
    """
    w = Window.partitionBy(id_column).orderBy(F.col("sequence_number").desc())
    return (
        rows.where(F.col(id_column).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .drop("_rank")
    )
