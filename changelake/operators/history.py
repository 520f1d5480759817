"""Type 2 slowly changing dimensions.

``scd2_merge`` folds a snapshot into an existing dimension at one run time:
a single null-safe full outer join of the current versions with the incoming
rows on (key, tracked columns) classifies every version at once, and closed
versions bypass the join entirely.

``scd2_from_log`` rebuilds the whole history from the change log alone: per
key, in log order, an event opens a version when none is open or its tracked
values differ from the previous event's, and a DELETE closes the open one.
Only neighbouring events are compared, so the work is window functions over
the key's events; effective times are the running maximum of the commit
clock, so a version never ends before it starts even when clocks run back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.images import parse_image, typed_field
from changelake.operators.latest import one_per_id, snapshot
from changelake.operators.ordered import segment_keys, with_carry
from changelake.sources.log import before, for_table
from changelake.spec import DELETE, WRITES, TableSpec


def _and(preds: list[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def incoming_rows(log: DataFrame, spec: TableSpec, as_of=None, inclusive: bool = True) -> DataFrame:
    """Latest live rows of ``spec`` with NULL keys dropped and one row per key value."""
    events = log
    if as_of is not None:
        events = before(log, as_of, inclusive=inclusive)
    rows = snapshot(events, spec, with_meta=True)
    return one_per_id(rows, spec.key).select(*spec.column_names)


def scd2_merge(
    existing: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    effective_at: Column,
    tracked: list[str] | None = None,
    close_missing: bool = True,
) -> DataFrame:
    """Merge a snapshot into an SCD2 dimension at time ``effective_at``.

    Closed versions pass unchanged.  A current version equal (null-safe) to
    its key's incoming row stays; any other current version closes at
    ``effective_at`` (with ``close_missing=False`` only keys present in the
    snapshot close, for partial batches).  An incoming row with no equal
    current version opens a version at ``effective_at``.  Exact copy rows of
    the existing dimension are removed first.
    """
    tracked = tracked if tracked is not None else spec.tracked
    cols = spec.column_names
    match_cols = [spec.key] + tracked
    existing = existing.select(*cols, "effective_from", "effective_to", "is_current").dropDuplicates()
    closed = existing.where(~F.coalesce(F.col("is_current"), F.lit(False)))
    current = existing.where(F.coalesce(F.col("is_current"), F.lit(False)))

    cur = current.select(
        *[F.col(c).alias(f"_o_{c}") for c in cols], "effective_from", F.lit(True).alias("_old")
    )
    new = incoming.select(*[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_new"))
    cond = _and([cur[f"_o_{c}"].eqNullSafe(new[f"_n_{c}"]) for c in match_cols])
    joined = cur.join(new, cond, "full_outer")
    t = effective_at.cast("timestamp")
    closes = F.col("_new").isNull()
    if not close_missing:
        present = incoming.select(F.col(spec.key).alias("_k")).distinct().withColumn("_present", F.lit(True))
        joined = joined.join(present, joined[f"_o_{spec.key}"].eqNullSafe(present["_k"]), "left")
        closes &= F.col("_present").isNotNull()
    is_old = F.col("_old").isNotNull()
    merged = joined.select(
        *[F.when(is_old, F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}")).alias(c) for c in cols],
        F.when(is_old, F.col("effective_from")).otherwise(t).alias("effective_from"),
        F.when(is_old & closes, t).alias("effective_to"),
        (~(is_old & closes)).alias("is_current"),
    )
    return closed.unionByName(merged)


def scd2_from_log(
    log: DataFrame,
    spec: TableSpec,
    as_of=None,
    tracked: list[str] | None = None,
    rows_per_segment: int | None = None,
    with_key: bool = False,
) -> DataFrame:
    """The full SCD2 history of ``spec`` rebuilt from the change log.

    ``with_key`` keeps the row key text (``primary_key``) of each version, so
    that an incremental refresh can replace the versions of touched keys.

    Events are one per ``sequence_number`` and grouped by ``primary_key``
    text.  Keys with very many events are split into contiguous segments of
    their log order, and each segment starts from a carry of the segments
    before it, so no single task walks a hot key's whole history.
    """
    tracked = tracked if tracked is not None else spec.tracked
    events = for_table(log, spec.name)
    if as_of is not None:
        events = before(events, as_of)
    events = events.where(F.col("operation").isin(*WRITES, DELETE)).select(
        "primary_key", "sequence_number", "operation", "event_timestamp", "after_image"
    )
    keys = ["primary_key"]
    seg = segment_keys(events, keys, "sequence_number", rows_per_segment)

    # Copies of one event share a sequence_number; keep one.
    w_seg = Window.partitionBy(*keys, "_seg").orderBy("sequence_number")
    seg = seg.withColumn("_prev_seq", F.lag("sequence_number").over(w_seg))
    seg = seg.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("sequence_number")))

    v = parse_image("after_image")
    is_write = F.col("operation").isin(*WRITES)
    values = F.struct(*[F.col(c) for c in tracked])
    rows = seg.withColumn("_v", v).select(
        *keys,
        "_seg",
        "sequence_number",
        "operation",
        "event_timestamp",
        *[F.when(is_write, typed_field(F.col("_v"), n, t)).alias(n) for n, t in spec.columns],
    )

    # Carry into each segment: the last event before it and the latest clock so far.
    carried = with_carry(
        rows.withColumn("_values", values),
        keys,
        "sequence_number",
        last_of=["operation", "_values"],
        max_of=["event_timestamp"],
    )
    w = Window.partitionBy(*keys, "_seg").orderBy("sequence_number")
    prev_op = F.coalesce(F.lag("operation").over(w), F.col("_carry_operation"))
    prev_values = F.coalesce(F.lag("_values").over(w), F.col("_carry__values"))
    first_in_key = F.lag("operation").over(w).isNull() & F.col("_carry_operation").isNull()
    clock = F.greatest(
        F.max("event_timestamp").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.col("_carry_event_timestamp"),
    )
    flagged = carried.select(
        "*",
        clock.alias("_time"),
        first_in_key.alias("_first"),
        prev_op.alias("_prev_op"),
        prev_values.alias("_prev_values"),
    )
    open_before = ~F.col("_first") & (F.col("_prev_op") != DELETE)
    opens = F.col("operation").isin(*WRITES) & (
        ~open_before | ~F.col("_values").eqNullSafe(F.col("_prev_values"))
    )
    closes = (F.col("operation") == DELETE) & open_before
    bounds = flagged.where(opens | closes).withColumn("_opens", opens)

    # Each opened version ends at the next boundary of its key.
    ends = with_carry(bounds, keys, "sequence_number", first_of=["_time"])
    w2 = Window.partitionBy(*keys, "_seg").orderBy("sequence_number")
    next_time = F.coalesce(F.lead("_time").over(w2), F.col("_next__time"))
    versions = ends.select("*", next_time.alias("_end")).where("_opens")
    return versions.select(
        *(["primary_key"] if with_key else []),
        *spec.column_names,
        F.col("_time").alias("effective_from"),
        F.col("_end").alias("effective_to"),
        F.col("_end").isNull().alias("is_current"),
    )


def versions_at(history: DataFrame, moment: Column) -> DataFrame:
    """Versions valid at ``moment``: started at or before it, not ended by it."""
    return history.where(
        (F.col("effective_from") <= moment)
        & (F.col("effective_to").isNull() | (F.col("effective_to") > moment))
    )
