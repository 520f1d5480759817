"""Audits of the change log and exports to those who hold copies of its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.images import canonical_image, image_columns, keep_fields, parse_image
from changelake.functions.time import utc
from changelake.operators.intermediate import materialize
from changelake.operators.latest import latest_events
from changelake.operators.ordered import with_previous
from changelake.plans.changes import KEY, log_at
from changelake.session import run_dir
from changelake.sources.bus import append_log, decode
from changelake.sources.log import before, distinct_events, for_table, read_log, read_table
from changelake.sources.tables import write_fresh
from changelake.spec import CUSTOMERS, DELETE, INSERT, PRODUCTS, SHOP, UPDATE, TableSpec

EARLIER, LATER = "2024-06-17 00:00:00", "2024-06-24 00:00:00"

# What may stay of a customer who was deleted at the source.
IMPERSONAL_FIELDS = ["customer_id", "customer_status", "created_at", "updated_at"]
PERSONAL_COLUMNS = ["email", "first_name", "last_name", "phone"]


def downstream_delta(spark: SparkSession, root: str, since: str = EARLIER, until: str = LATER) -> DataFrame:
    """Net row changes between two moments: what a copy made at the first needs to reach the second.

    Both states come out of one aggregation over the log.  Each row has the change
    (INSERT, UPDATE or DELETE), the columns that an UPDATE changed, and the winning
    event's position and image.  Audit timestamps alone make no change.
    """
    log = before(log_at(spark, root, until=until), utc(until))
    return reduce(DataFrame.unionByName, [table_delta(log, spec, utc(since)) for spec in SHOP])


def table_delta(log: DataFrame, spec: TableSpec, since: Column) -> DataFrame:
    """Net row changes of one table between ``since`` and the end of ``log``."""
    event = F.struct("sequence_number", "operation", "after_image")
    states = for_table(log, spec.name).groupBy(*KEY).agg(
        F.max(F.when(F.col("event_timestamp") <= since, event)).alias("old"), F.max(event).alias("new")
    )
    # A key whose winning event is the same at both moments has not changed; it is not parsed.
    moved = states.where(~F.col("old.sequence_number").eqNullSafe(F.col("new.sequence_number")))
    was, now = (F.coalesce(F.col(f"{side}.operation") != DELETE, F.lit(False)) for side in ("old", "new"))
    for side in ("old", "new"):
        moved = moved.withColumn(f"_{side}", parse_image(F.when(was & now, F.col(f"{side}.after_image"))))
        moved = moved.withColumn(f"{side}_row", F.struct(*image_columns(F.col(f"_{side}"), spec)))
    changed = [F.when(~F.col(f"old_row.{c}").eqNullSafe(F.col(f"new_row.{c}")), F.lit(c)) for c in sorted(spec.column_names)]
    changed = F.array_compact(F.array(*changed))
    change = F.when(now & ~was, INSERT).when(was & ~now, DELETE).when(was & now & (F.size(changed) > 0), UPDATE)
    rows = moved.select(
        *KEY, change.alias("change"), F.when(was & now, changed).alias("changed_columns"), "new.sequence_number", "new.after_image"
    )
    return rows.where(F.col("change").isNotNull())


def log_continuity_audit(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """Breaks in each row's chain of changes, which reveal events that were lost or filed under a wrong key.

    An event can follow only some others, and the image before a change must equal the one
    that the change before it left.  Images with the same text are equal; only others are
    parsed and compared by their values.
    """
    events = log_at(spark, root).select(*KEY, "sequence_number", "operation", "before_image", "after_image")
    chained = with_previous(events, KEY, "sequence_number", ["sequence_number", "operation", "after_image"], rows_per_segment)
    old, left = F.col("before_image"), F.col("previous.after_image")
    differs = F.when(old != left, canonical_image(old) != canonical_image(left))
    inserts, follows_delete = F.col("operation") == INSERT, F.col("previous.operation") == DELETE
    first = F.col("previous").isNull()
    issue = F.when(first & ~inserts, "NO_INSERT").when(follows_delete & ~inserts, "ABSENT_ROW")
    issue = issue.when(~first & ~follows_delete & inserts, "LIVE_ROW")
    issue = issue.when(~first & ~follows_delete & differs, "BEFORE_MISMATCH")
    found = chained.select("sequence_number", *KEY, issue.alias("issue"), F.col("previous.sequence_number").alias("previous_sequence"))
    return found.where(F.col("issue").isNotNull())


def field_change_audit(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """Which event set which column from which old value to which new one, for every column of every table.

    Values are compared as typed columns, so another notation is no change.  A deleted row
    has only NULLs.
    """
    log = log_at(spark, root)
    return reduce(DataFrame.unionByName, [table_changes(log, spec, rows_per_segment) for spec in SHOP])


def table_changes(log: DataFrame, spec: TableSpec, rows_per_segment: int | None = None) -> DataFrame:
    """The changed fields of one table's events."""
    image = parse_image(F.when(F.col("operation") != DELETE, F.col("after_image")))
    rows = for_table(log, spec.name).select(*KEY, "sequence_number", image.alias("_image"))
    rows = rows.select(*KEY, "sequence_number", *image_columns(F.col("_image"), spec))
    chained = with_previous(rows, KEY, "sequence_number", spec.column_names, rows_per_segment)
    text = lambda column: F.col(column).cast("string")
    fields = [
        F.when(
            ~F.col(c).eqNullSafe(F.col(f"previous.{c}")),
            F.struct(F.lit(c).alias("column_name"), text(f"previous.{c}").alias("old_value"), text(c).alias("new_value")),
        )
        for c in spec.column_names
    ]
    changed = F.explode(F.array_compact(F.array(*fields)))
    return chained.select("sequence_number", *KEY, changed.alias("_change")).select("sequence_number", *KEY, "_change.*")


def plain_key(key: Column | str) -> Column:
    """A key's text without leading zeros."""
    return F.regexp_replace(key, "^0+(?=.)", "")


def erased_customers(log: DataFrame) -> DataFrame:
    """``customer``: the keys, without leading zeros, of customers whose last change is a DELETE."""
    last = F.max(F.col("sequence_number") * 2 + (F.col("operation") == DELETE).cast("int"))
    keys = for_table(log, CUSTOMERS.name).groupBy(plain_key("primary_key").alias("customer")).agg(last.alias("_last"))
    return keys.where(F.col("_last") % 2 == 1).select("customer")


def erase_customers(log: DataFrame, erased: DataFrame) -> DataFrame:
    """The log without the personal fields of ``erased`` customers; all other events stay as they are.

    Their images keep only the fields known to be impersonal, so that a renamed or new
    field cannot leave anything behind.  An image that cannot be read is dropped.
    """
    customers = for_table(log, CUSTOMERS.name).join(
        erased.withColumn("_erased", F.lit(True)), plain_key("primary_key") == F.col("customer"), "left"
    )
    images = {c: F.when(F.col("_erased"), keep_fields(c, IMPERSONAL_FIELDS)).otherwise(F.col(c)) for c in ("before_image", "after_image")}
    others = log.where(F.col("table_name") != CUSTOMERS.name)
    return others.unionByName(customers.withColumns(images).select(*log.columns))


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """The change log rewritten so that customers deleted at the source leave no personal data.

    The stored customer dimension is rewritten too, with their personal columns cleared.
    Both are new tables; the caller retires the old ones.
    """
    log = distinct_events(log_at(spark, root))
    erased = materialize(erased_customers(log_at(spark, root)), "erased_customers")
    path = run_dir(spark, "bronze/erased")
    append_log(erase_customers(log, erased), path)

    dimension = read_table(spark, root, f"{CUSTOMERS.dimension}_prior")
    known = erased.select(F.expr("try_cast(customer AS bigint)").alias("_id"), F.lit(True).alias("_erased")).distinct()
    cleared = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in PERSONAL_COLUMNS}
    cleaned = dimension.join(known, F.col(CUSTOMERS.key) == F.col("_id"), "left").withColumns(cleared)
    write_fresh(cleaned.select(*dimension.columns), "warehouse/dim_customer_erased")
    return read_log(spark, path)


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Products that the source sent again in a snapshot, against those rebuilt from their changes.

    Each product is rebuilt up to the moment of its own snapshot row; one without such a
    row up to the last of them.  A row is MISSING (not rebuilt), EXTRA (not in the
    snapshot) or DIFFERENT in a column.
    """
    log = log_at(spark, root)
    messages = read_table(spark, root, "wal_messages")
    is_snapshot = F.get_json_object("msg_value", "$.op").eqNullSafe(F.lit("r"))
    sent = for_table(decode(messages.where(is_snapshot)), PRODUCTS.name)
    sent = materialize(latest_events(sent, keep_deletes=True).select("primary_key", "sequence_number", "after_image"), "snapshot_rows")
    last = sent.agg(F.max("sequence_number")).first()[0]

    events = for_table(log, PRODUCTS.name).withColumn("logged", F.lit(True))
    events = events.unionByName(for_table(decode(messages.where(~is_snapshot)), PRODUCTS.name).withColumn("logged", F.lit(False)))
    limits = sent.select("primary_key", F.col("sequence_number").alias("limit"))
    events = events.join(limits, "primary_key", "left").where(F.col("sequence_number") < F.coalesce("limit", F.lit(last)))
    # Of a change that both the log and the bus hold, the log's form counts.
    latest = F.max(F.struct("sequence_number", "logged", "operation", "after_image")).alias("event")
    rebuilt = events.groupBy("primary_key").agg(latest).where(F.col("event.operation") != DELETE)

    def side(rows: DataFrame, image: str, name: str) -> DataFrame:
        parsed = rows.select("primary_key", parse_image(image).alias("_image"))
        return parsed.select("primary_key", F.struct(*image_columns(F.col("_image"), PRODUCTS)).alias(name))

    both = side(sent, "after_image", "snapshot").join(side(rebuilt, "event.after_image", "replayed"), "primary_key", "full_outer")
    none = F.lit(None).cast("string")

    def issue(name: str, column: Column = none, one: Column = none, other: Column = none) -> Column:
        return F.struct(F.lit(name).alias("issue"), column.alias("column_name"), one.alias("snapshot_value"), other.alias("replayed_value"))

    def difference(c: str) -> Column:
        one, other = F.col(f"snapshot.{c}"), F.col(f"replayed.{c}")
        return F.when(~one.eqNullSafe(other), issue("DIFFERENT", F.lit(c), one.cast("string"), other.cast("string")))

    found = F.when(F.col("replayed").isNull(), F.array(issue("MISSING"))).when(F.col("snapshot").isNull(), F.array(issue("EXTRA")))
    found = found.otherwise(F.array_compact(F.array(*[difference(c) for c in PRODUCTS.tracked])))
    return both.select("primary_key", F.explode(found).alias("_f")).select("primary_key", "_f.*")
