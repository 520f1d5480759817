"""Orders that wait too long for their next step, watched while change events stream in.

An order's event waits until the order's next event by log position.  The job keeps every
wait that is still open or that was too long; which open ones are too long depends only on
the stream's clock, the highest event time seen in any table.  So an alert appears once the
clock passes the limit, without a further event of its order, and goes when a late event
shows that the order moved on in time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.images import parse_image, typed_field
from changelake.operators.ordered import with_previous
from changelake.session import configure
from changelake.sources.log import for_table
from changelake.sources.tables import read_if_present
from changelake.spec import ENVELOPE, ORDERS
from changelake.streaming.buckets import BUCKET, Bucketed, bucket_of, touched_buckets
from changelake.streaming.jobs import FIVE_MINUTES, Versioned, read_stream, run

# Statuses that another step must follow.
UNFINISHED = ("CREATED", "PAID", "SHIPPED")

EVENT = ["sequence_number", "order_status", "event_timestamp"]
EVENTS = T.StructType(
    [
        T.StructField("primary_key", T.StringType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)
WAITS = T.StructType(
    [
        T.StructField("primary_key", T.StringType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("waiting_since", T.TimestampType()),
        T.StructField("resolved_at", T.TimestampType()),
    ]
)
CLOCK = T.StructType([T.StructField("event_timestamp", T.TimestampType())])


def longer(start: Column, end: Column, limit: dt.timedelta) -> Column:
    """Whether more than ``limit`` lies between two instants, in any session time zone."""
    return F.unix_micros(end) - F.unix_micros(start) > limit // dt.timedelta(microseconds=1)


def order_waits(events: DataFrame) -> DataFrame:
    """The waits of unfinished orders: from each event to the order's next one, NULL for the last.

    ``events`` holds all events of its orders; copies count once.  Orders with very many
    events are scanned in several tasks.
    """
    steps = with_previous(events, ["primary_key"], "sequence_number", EVENT).where("previous IS NOT NULL")
    ended = steps.select("primary_key", "previous.*", F.col("event_timestamp").alias("resolved_at"))
    last = events.groupBy("primary_key").agg(F.max_by(F.struct(*EVENT), "sequence_number").alias("last"))
    waits = ended.unionByName(last.select("primary_key", "last.*"), allowMissingColumns=True)
    return waits.where(F.col("order_status").isin(*UNFINISHED)).withColumnRenamed("event_timestamp", "waiting_since")


@dataclass
class StuckOrders:
    """The waits that a stream keeps and its clock; ``read`` gives the alerts in force."""

    waits: Bucketed
    clock: Versioned
    limit: dt.timedelta

    def now(self) -> dt.datetime | None:
        """Highest event time seen so far."""
        return self.clock.read().agg(F.max("event_timestamp")).first()[0]

    def read(self) -> DataFrame:
        now = F.lit(self.now()).cast("timestamp")
        return self.waits.read().where(longer(F.col("waiting_since"), F.coalesce("resolved_at", now), self.limit))


def stuck_orders_stream(
    spark: SparkSession,
    log_path: str,
    state_folder: str,
    checkpoint: str,
    limit: dt.timedelta = dt.timedelta(hours=72),
    trigger: str = FIVE_MINUTES,
    files_per_batch: int | None = None,
    buckets: int = 16,
) -> tuple[object, StuckOrders]:
    """Keep alerts on orders whose next step takes longer than ``limit``.

    A micro-batch appends its order events to the job's own narrow log and works out the
    waits of its orders anew, reading and rewriting only their buckets.  A batch repeated
    after a crash leaves copies in that log, which count once, so no alert is lost or doubled.
    """
    configure(spark)
    source = read_stream(spark, log_path, ENVELOPE, files_per_batch)
    log_folder = f"{state_folder}/events"
    alerts = StuckOrders(
        Bucketed(spark, f"{state_folder}/waits", WAITS, buckets), Versioned(spark, f"{state_folder}/clock", CLOCK), limit
    )

    def process(batch: DataFrame, epoch: int) -> None:
        latest = batch.agg(F.max("event_timestamp")).first()[0]
        if latest is None:
            return
        status = typed_field(parse_image("after_image"), "order_status", "string").alias("order_status")
        events = for_table(batch, ORDERS.name).select("primary_key", "sequence_number", status, "event_timestamp")
        staged = f"{state_folder}/staged/{epoch}-{uuid.uuid4().hex}"
        events.dropDuplicates(["primary_key", "sequence_number"]).write.parquet(staged)
        events = spark.read.schema(T.StructType(EVENTS.fields[:-1])).parquet(staged)
        touched = touched_buckets(events, buckets)
        if touched:
            placed = events.withColumn(BUCKET, bucket_of(buckets))
            placed.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(log_folder)
            keys = events.select("primary_key").distinct()
            log = read_if_present(spark, log_folder, EVENTS).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
            waits = order_waits(log.join(keys, "primary_key", "left_semi"))
            resolved = F.col("resolved_at")
            waits = waits.where(resolved.isNull() | longer(F.col("waiting_since"), resolved, limit))
            kept = alerts.waits.read(touched).join(keys, "primary_key", "left_anti")
            alerts.waits.replace(kept.unionByName(waits), touched)
        # Written last: alerts never rest on a time whose events are not in yet.
        now = alerts.now()
        if now is None or latest > now:
            alerts.clock.write(spark.createDataFrame([(latest,)], CLOCK))

    return run(source, process, checkpoint, trigger), alerts
