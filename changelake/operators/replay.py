"""Many dimension runs at once: what regular full-snapshot merges would have left.

A run merges the latest rows of that moment into a dimension.  Between two runs most
rows stay as they are, so the runs are not carried out one by one.  For each row id only
the runs at which its incoming values change are looked at; every unbroken stretch of
equal values is one version.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.images import image_columns, parse_image
from changelake.functions.time import utc
from changelake.spec import DELETE, TableSpec, dimension_schema


@dataclass(frozen=True)
class Runs:
    """``count`` runs, one every ``days`` days from ``first`` (a UTC time) on."""

    first: str
    days: int
    count: int

    @classmethod
    def between(cls, first: str, last: str, days: int) -> Runs:
        span = dt.datetime.fromisoformat(last) - dt.datetime.fromisoformat(first)
        return cls(first, days, span.days // days + 1)

    @property
    def _step(self) -> int:
        return self.days * 86_400_000_000

    def time(self, run: Column) -> Column:
        """When a run starts; runs are numbered from 0."""
        return F.timestamp_micros(F.unix_micros(utc(self.first)) + run.cast("bigint") * self._step)

    def seen_from(self, moment: Column) -> Column:
        """The first run that starts after ``moment``."""
        since = F.floor((F.unix_micros(moment) - F.unix_micros(utc(self.first))) / self._step).cast("int") + 1
        return F.greatest(since, F.lit(0))


def incoming_stretches(events: DataFrame, spec: TableSpec, runs: Runs) -> DataFrame:
    """For each id the stretches of runs over which its incoming row keeps the same values.

    Columns: those of the table, ``start`` (first run) and ``end`` (first run with other
    values or no row; ``runs.count`` if none).  ``events`` are changes of one table.  Per
    row key the highest position counts; where several keys hold one id, the higher
    position of theirs, and of equal ones that with ``preferred`` true, if there is such a column.
    """
    preferred = F.col("preferred") if "preferred" in events.columns else F.lit(True)
    change = F.struct("sequence_number", preferred.alias("preferred"), "operation", "after_image")
    seen = events.select("primary_key", runs.seen_from(F.col("event_timestamp")).alias("start"), change.alias("change"))
    # At most one change for each key and run is left before anything is ordered.
    steps = seen.where(F.col("start") < runs.count).groupBy("primary_key", "start").agg(F.max("change").alias("change"))
    w = Window.partitionBy("primary_key").orderBy("start")
    steps = steps.select(
        "start", F.coalesce(F.lead("start").over(w), F.lit(runs.count)).alias("end"),
        F.max("change").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("change"),
    )
    live = steps.where(F.col("change.operation") != DELETE).withColumn("image", parse_image("change.after_image"))
    live = live.select("start", "end", "change.sequence_number", "change.preferred", F.struct(*image_columns(F.col("image"), spec)).alias("row"))

    step = F.struct("start", "end", "sequence_number", "preferred", "row")
    # An id has no more steps than runs times the spellings of its key.
    by_id = live.where(F.col(f"row.{spec.key}").isNotNull()).groupBy(F.col(f"row.{spec.key}").alias("_id")).agg(F.collect_list(step).alias("steps"))
    bounds = F.array_sort(F.array_union(F.col("steps.start"), F.col("steps.end")))

    def incoming(at: Column) -> Column:
        held = F.filter("steps", lambda s: (s["start"] <= at) & (at < s["end"]))
        rows = F.transform(held, lambda s: F.struct(s["sequence_number"], s["preferred"], s["row"].alias("row")))
        return F.struct(at.alias("at"), F.array_max(rows)["row"].alias("row"))

    states = by_id.select(F.transform(F.filter(bounds, lambda b: b < runs.count), incoming).alias("states"))
    new = lambda s, i: (i == 0) | ~s["row"].eqNullSafe(F.get("states", i - 1)["row"])
    changes = states.select(F.filter("states", new).alias("changes"))
    until = lambda i: F.coalesce(F.get("changes", i + 1)["at"], F.lit(runs.count))
    found = changes.select(F.explode(F.transform("changes", lambda s, i: F.struct(s["row"].alias("row"), s["at"].alias("start"), until(i).alias("end")))).alias("s"))
    return found.where(F.col("s.row").isNotNull()).select("s.row.*", "s.start", "s.end")


def merge_runs(existing: DataFrame, events: DataFrame, spec: TableSpec, runs: Runs) -> DataFrame:
    """The dimension that ``runs`` merges leave of ``existing``, exact copies removed.

    Besides the dimension's columns each version has ``opened`` and ``closed``: the runs
    that did so.  ``opened`` is -1 for a version that was current before the first run
    and NULL for one that was closed already; ``closed`` is NULL for one still open.
    """
    columns = dimension_schema(spec).fieldNames()
    existing = existing.select(*columns).dropDuplicates()
    current = F.coalesce("is_current", F.lit(False))
    before = existing.where(~current).select("*", F.lit(None).cast("int").alias("opened"), F.lit(None).cast("int").alias("closed"))

    stretches = incoming_stretches(events, spec, runs)
    closed = F.when(F.col("end") < runs.count, F.col("end"))
    values = F.struct(*spec.column_names)
    first = stretches.where("start = 0").select(F.col(spec.key).alias("_id"), values.alias("_incoming"), closed.alias("_closed"))
    held = existing.where(current).join(first, F.col(spec.key) == F.col("_id"), "left")
    same = F.coalesce(F.struct(*spec.column_names).eqNullSafe(F.col("_incoming")), F.lit(False))
    held = held.select(*columns, F.lit(-1).alias("opened"), F.when(same, F.col("_closed")).otherwise(0).alias("closed"), same.alias("_same"))

    # The first stretch of an id opens nothing where a current version has its values already.
    kept = held.where("_same").select(F.col(spec.key).alias("_id"), F.lit(0).alias("_start")).distinct()
    opened = stretches.join(kept, (F.col(spec.key) == F.col("_id")) & (F.col("start") == F.col("_start")), "left_anti")
    opened = opened.select(*spec.column_names, runs.time(F.col("start")).alias("effective_from"), F.col("start").alias("opened"), closed.alias("closed"))
    merged = held.drop("_same").unionByName(opened, allowMissingColumns=True).withColumns({
        "effective_to": F.when(F.col("closed").isNotNull(), runs.time(F.col("closed"))),
        "is_current": F.col("closed").isNull(),
    })
    return before.unionByName(merged)


def run_counts(versions: DataFrame, runs: Runs) -> DataFrame:
    """Per run of ``merge_runs`` how many versions it opened and closed, and how many were current after it."""
    sides = [versions.where(f"{c} IS NOT NULL").groupBy(F.col(c).alias("run")).agg(F.count("*").alias(f"n_{c}")) for c in ("opened", "closed")]
    every = versions.sparkSession.range(-1, runs.count).select(F.col("id").cast("int").alias("run"))
    counts = reduce(lambda a, b: a.join(b, "run", "left"), sides, every).fillna(0)
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("n_current", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far))
    return counts.where("run >= 0").select(runs.time(F.col("run")).alias("run_time"), "n_opened", "n_closed", "n_current")
