"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

Window functions partitioned by a key put all of a key's rows in one task.
In a change log one row key can hold a tenth or more of all events (a product
repriced all the time), so the ordered operators here split such keys:

1. ``segment_keys`` counts rows per key (a partial aggregation, cheap even for
   a hot key).  Keys above ``rows_per_segment`` rows are cut at approximate
   quantiles of their order column, so that every segment holds about as many
   rows however unevenly the order values lie; all other keys form a single
   segment 0.
2. ``with_carry`` summarises every segment (last value, running maximum,
   first value) and passes the summaries along each key's segments with a
   small window, so a segment's rows can finish a scan that began in the
   segments before it.

Windows are then partitioned by (key, segment), which bounds the rows of any
single task.  When no key is hot, both steps reduce to a plain window.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.operators.intermediate import materialize

DEFAULT_ROWS_PER_SEGMENT = 1_000_000
SEGMENT = "_seg"
# A cut may miss its quantile by this share of a segment.
CUT_ERROR = 0.1


def _hot_count(df: DataFrame) -> int | None:
    """Number of hot keys recorded on the segment column, if known."""
    return df.schema[SEGMENT].metadata.get("hot_keys")


def segment_keys(
    df: DataFrame, keys: list[str], order: str, rows_per_segment: int | None = None
) -> DataFrame:
    """Add ``_seg``: 0 for ordinary keys, contiguous order ranges for hot keys.

    Rows that share an order value stay in one segment.  The cuts of hot keys are
    written to the shared work folder: a recomputed task finds the same ones, and the
    planner sees how large the table is when it chooses the join.  With no hot key
    the rows are returned unchanged with segment 0, and the column records that, so
    later carries cost nothing.
    """
    rps = rows_per_segment or DEFAULT_ROWS_PER_SEGMENT
    counts = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rps), "hot_keys")
    hot_keys, most = counts.agg(F.count(F.lit(1)), F.max("_n")).first()
    if not hot_keys:
        return df.withColumn(SEGMENT, F.lit(0).alias(SEGMENT, metadata={"hot_keys": 0}))
    # Quantiles as fine as the largest key needs; smaller keys take every few of them.
    parts = math.ceil(most / rps)
    shares = [i / parts for i in range(1, parts)]
    quantiles = F.percentile_approx(order, shares, math.ceil(parts / CUT_ERROR))
    found = df.join(counts, keys).groupBy(*keys, "_n").agg(quantiles.alias("_q"))
    own = F.ceil(F.col("_n") / F.lit(rps))
    cuts = F.transform(F.sequence(F.lit(1), own - 1), lambda i: F.get("_q", F.round(i * parts / own).cast("int") - 1))
    cuts = materialize(found.select(*keys, F.array_distinct(cuts).alias("_cuts")), "hot_key_cuts")
    passed = F.size(F.filter("_cuts", lambda cut: cut < F.col(order)))
    seg = F.when(F.col("_cuts").isNull(), 0).otherwise(passed)
    return (
        df.join(cuts, keys, "left")
        .withColumn(SEGMENT, seg.cast("int").alias(SEGMENT, metadata={"hot_keys": hot_keys}))
        .drop("_cuts")
    )


def with_carry(
    df: DataFrame,
    keys: list[str],
    order: str,
    last_of: list[str] = (),
    max_of: list[str] = (),
    first_of: list[str] = (),
) -> DataFrame:
    """Add per-segment carries computed from the other segments of the same key.

    - ``_carry_<c>`` for ``last_of``: the last non-NULL ``c`` before the segment.
    - ``_carry_<c>`` for ``max_of``: maximum of ``c`` over all previous segments.
    - ``_next_<c>`` for ``first_of``: the first non-NULL ``c`` after the segment.

    Carries are NULL for a key's first (or last) segment, so for ordinary keys,
    which have one segment, they are all NULL; with no hot key at all they are
    NULL columns and no summary is computed.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if _hot_count(df) == 0:
        nulls = [F.lit(None).cast(types[c]).alias(f"_carry_{c}") for c in (*last_of, *max_of)]
        nulls += [F.lit(None).cast(types[c]).alias(f"_next_{c}") for c in first_of]
        return df.select("*", *nulls)

    def where_set(c: str):
        return F.when(F.col(c).isNotNull(), F.col(order))

    aggs = [F.max_by(F.col(c), where_set(c)).alias(f"_l_{c}") for c in last_of]
    aggs += [F.max(F.col(c)).alias(f"_m_{c}") for c in max_of]
    aggs += [F.min_by(F.col(c), where_set(c)).alias(f"_f_{c}") for c in first_of]
    summary = df.groupBy(*keys, SEGMENT).agg(*aggs)
    w = Window.partitionBy(*keys).orderBy(SEGMENT)
    carries = summary.select(
        *keys,
        SEGMENT,
        *[
            F.last(f"_l_{c}", ignorenulls=True)
            .over(w.rowsBetween(Window.unboundedPreceding, -1))
            .alias(f"_carry_{c}")
            for c in last_of
        ],
        *[
            F.max(f"_m_{c}").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_carry_{c}")
            for c in max_of
        ],
        *[
            F.first(f"_f_{c}", ignorenulls=True)
            .over(w.rowsBetween(1, Window.unboundedFollowing))
            .alias(f"_next_{c}")
            for c in first_of
        ],
    )
    # Only segments of hot keys carry anything (an ordinary key has one segment), so
    # the carries are few.  Written down, their size lets the planner join them without
    # shuffling the scanned rows.
    names = carries.columns[len(keys) + 1:]
    carries = carries.where(reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in names]))
    return df.join(materialize(carries, "carries"), [*keys, SEGMENT], "left")


def with_previous(
    df: DataFrame, keys: list[str], order: str, columns: list[str], rows_per_segment: int | None = None
) -> DataFrame:
    """One row per key and ``order`` value, with ``previous``: a struct of ``columns`` of
    the row before it, NULL for a key's first row.  Rows equal in ``order`` are copies."""
    seg = segment_keys(df, keys, order, rows_per_segment)
    w = Window.partitionBy(*keys, SEGMENT).orderBy(order)
    seg = seg.withColumn("_before", F.lag(order).over(w))
    seg = seg.where(F.col("_before").isNull() | (F.col("_before") != F.col(order))).drop("_before")
    carried = with_carry(seg.withColumn("_row", F.struct(*columns)), keys, order, last_of=["_row"])
    previous = F.coalesce(F.lag("_row").over(w), F.col("_carry__row"))
    return carried.withColumn("previous", previous).drop("_row", "_carry__row", SEGMENT)


def running_prior_max(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """``out`` = maximum of ``value`` over the key's rows with a lower ``order``
    (rows sharing an ``order`` value are copies and never see each other)."""
    carried = with_carry(df, keys, order, max_of=[value])
    w = Window.partitionBy(*keys, SEGMENT).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return carried.withColumn(out, F.greatest(F.max(value).over(w), F.col(f"_carry_{value}"))).drop(
        f"_carry_{value}"
    )


def as_of(
    points: DataFrame, events: DataFrame, keys: list[str], order: str, value: str, rows_per_segment: int | None = None
) -> DataFrame:
    """``points`` with ``value`` of the last event before each, NULL where there is none.

    Both sides have ``keys`` and ``order``, and ``value`` is never NULL in ``events``.  They
    are scanned together in order, so points and events are never paired, and busy keys
    are split.  Points with a NULL key keep out of the scan, as they match nothing.
    """
    rest = [c for c in points.columns if c not in (*keys, order)]
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    value_type = events.schema[value].dataType
    one = points.where(keyed).select(*keys, order, F.struct(*rest).alias("_point"), F.lit(None).cast(value_type).alias("_event"))
    other = events.select(*keys, order, F.lit(None).cast(one.schema["_point"].dataType).alias("_point"), F.col(value).alias("_event"))
    carried = with_carry(segment_keys(one.unionByName(other), keys, order, rows_per_segment), keys, order, last_of=["_event"])
    w = Window.partitionBy(*keys, SEGMENT).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    found = F.coalesce(F.last("_event", ignorenulls=True).over(w), F.col("_carry__event"))
    matched = carried.withColumn(value, found).where(F.col("_point").isNotNull()).select(*keys, order, "_point.*", value)
    return matched.unionByName(points.where(~keyed).withColumn(value, F.lit(None).cast(value_type)))
