"""Data quality rules over the latest-state tables.

Each rule returns its failing rows as a DataFrame instead of raising, so one
report can list every failure.  ``rule_summary`` counts them per rule, table
and column, and ``enforce_quality`` is the gate that blocks publication.
Row rules of one table are fused into a single aggregation pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.images import field_text, parse_image
from changelake.operators.ordered import SEGMENT, segment_keys, with_carry
from changelake.sources.log import for_table
from changelake.sources.tables import folder_of, write_fresh
from changelake.spec import ORDER_ITEMS, ORDERS, SHOP, SPECS, UPDATE, TableSpec


class QualityGateFailed(RuntimeError):
    """Raised when a data quality rule fails; nothing may be published."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(tables: dict[str, DataFrame], specs=SHOP) -> DataFrame:
    """Key values held by more than one row of a table; NULL counts as one value."""
    frames = [
        tables[s.name]
        .groupBy(F.col(s.key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where("n_rows > 1")
        .select(F.lit(s.name).alias("table_name"), "key_value", "n_rows")
        for s in specs
    ]
    return _union(frames)


def _unpivot_counts(df: DataFrame, spec: TableSpec, columns: list[str], value: str) -> DataFrame:
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value)) for c in columns])
        ).alias("_c"),
    ).select("table_name", "_c.column_name", f"_c.{value}")


def null_required(tables: dict[str, DataFrame], specs=SHOP) -> DataFrame:
    """NULL counts of required columns, one pass per table; only columns with NULLs."""
    frames = []
    for s in specs:
        counts = tables[s.name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in s.required]
        )
        frames.append(_unpivot_counts(counts, s, s.required, "n_null").where("n_null > 0"))
    return _union(frames)


def orphans(tables: dict[str, DataFrame], specs=SHOP) -> DataFrame:
    """Child rows whose foreign key is NULL or matches no parent row's key."""
    frames = []
    for s in specs:
        for column, parent in s.foreign_keys:
            parent_key = SPECS[parent].key
            parents = (
                tables[parent]
                .select(F.col(parent_key).alias("_parent"))
                .where(F.col("_parent").isNotNull())
                .distinct()
            )
            child = tables[s.name]
            missing = child.join(parents, child[column] == parents["_parent"], "left_anti")
            frames.append(
                missing.select(
                    F.lit(s.name).alias("child_table"),
                    F.lit(column).alias("fk_column"),
                    F.col(s.key).alias("child_id"),
                    F.col(column).alias("fk_value"),
                )
            )
    return _union(frames)


def negative_amounts(tables: dict[str, DataFrame], specs=SHOP) -> DataFrame:
    """One row per row and money column below zero; zero and NULL pass."""
    frames = []
    for s in specs:
        if not s.money:
            continue
        df = tables[s.name]
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("amount")) for c in s.money])
        )
        frames.append(
            df.where(reduce(lambda a, b: a | b, [F.col(c) < 0 for c in s.money]))
            .select(F.col(s.key).alias("record_id"), cells.alias("_c"))
            .where(F.col("_c.amount") < 0)
            .select(
                F.lit(s.name).alias("table_name"), "_c.column_name", "record_id", "_c.amount"
            )
        )
    return _union(frames)


def order_total_mismatches(orders: DataFrame, items: DataFrame, strict: bool = False) -> DataFrame:
    """Orders whose total differs from the exact sum of their lines.

    Lines are summed per order first (partial aggregation), so the join sees
    one row per order.  By default orders without lines and NULL totals pass;
    ``strict=True`` reports them too.
    """
    totals = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("line_amount").alias("calculated_total"))
    )
    if strict:
        joined = orders.join(totals, "order_id", "left").withColumn(
            "calculated_total", F.coalesce("calculated_total", F.lit(0).cast("decimal(28,2)"))
        )
        bad = ~F.col("total_amount").eqNullSafe(F.col("calculated_total"))
    else:
        joined = orders.where(F.col("total_amount").isNotNull()).join(totals, "order_id")
        bad = F.col("total_amount") != F.col("calculated_total")
    return joined.where(bad).select(
        "order_id",
        "total_amount",
        "calculated_total",
        (F.col("total_amount") - F.col("calculated_total")).alias("difference"),
    )


def status_changes(log: DataFrame) -> DataFrame:
    """Order UPDATE events with the status before and after, one per event."""
    updates = for_table(log, ORDERS.name).where(F.col("operation") == UPDATE)
    # Statuses are read first so that only narrow rows are shuffled to drop copies.
    return updates.select(
        "sequence_number",
        "primary_key",
        "event_timestamp",
        field_text(parse_image("before_image"), "order_status").alias("old_status"),
        field_text(parse_image("after_image"), "order_status").alias("new_status"),
    ).dropDuplicates(["primary_key", "sequence_number"])


def illegal_transitions(
    log: DataFrame, workflow: DataFrame, allow_same: bool = False, accepted_until: int = 0
) -> DataFrame:
    """Order updates whose status change breaks the workflow.

    The log is append-only, so an illegal change stays in it.  ``accepted_until`` is the
    log position up to which changes were looked at and accepted; only later ones count.

    Skipped when the old status is NULL.  Fails when the old status is no
    status of the workflow, the new status is NULL or equals the old one, or
    the pair is not a permitted edge.  The workflow is a small rule table,
    read once into literal predicates; the events are never collected.
    """
    return _illegal(status_changes(_later(log, accepted_until)), workflow, allow_same)


def _later(events: DataFrame, accepted_until: int) -> DataFrame:
    return events.where(F.col("sequence_number") > accepted_until) if accepted_until else events


def _illegal(changes: DataFrame, workflow: DataFrame, allow_same: bool = False) -> DataFrame:
    return transition_failures(changes, workflow, allow_same).select("sequence_number", "primary_key", "old_status", "new_status")


def workflow_edges(workflow: DataFrame) -> set[tuple[str, str]]:
    """The permitted (from, to) status changes, read once."""
    rows = workflow.select("from_status", "to_status").distinct().collect()
    return {(r.from_status, r.to_status) for r in rows}


def transition_failures(changes: DataFrame, workflow: DataFrame, allow_same: bool = False) -> DataFrame:
    """Status changes that break the workflow, as plain column predicates.

    The workflow is a small configuration table: its statuses and edges
    become literal sets, so checking needs no join and no shuffle.
    """
    edges = workflow_edges(workflow)
    known = sorted({s for edge in edges for s in edge if s is not None})
    pairs = sorted(f"{a}\u0000{b}" for a, b in edges if a is not None and b is not None)
    old, new = F.col("old_status"), F.col("new_status")
    same = new == old
    is_edge = F.concat(old, F.lit("\u0000"), new).isin(*pairs) if pairs else F.lit(False)
    fails = (
        ~old.isin(*known)
        | new.isNull()
        | (F.lit(False) if allow_same else same)
        | (~is_edge & (~same if allow_same else F.lit(True)))
    )
    return changes.where(old.isNotNull() & fails)


def dimension_validity(dim: DataFrame, key: str, name: str, rows_per_segment: int | None = None) -> DataFrame:
    """Broken validity in a stored SCD2 dimension, per key and issue.

    A version covers ``[effective_from, effective_to)``; NULL ``effective_to``
    is open.  Overlaps are found with one sorted sweep per key (running
    maximum of earlier ends, next start), never by pairing versions; keys with
    very many versions are swept in segments that carry the running maximum
    and the next start across.  An empty or inverted range covers nothing and
    so overlaps nothing.  Flag counts are plain aggregates per key.
    """
    d = dim.dropDuplicates()
    start = F.col("effective_from")
    end = F.col("effective_to")
    valid = end.isNull() | (end > start)
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    ranges = d.where(valid).select(
        key, "effective_from", F.coalesce(end, far).alias("_end"), F.unix_micros("effective_from").alias("_o")
    )
    seg = segment_keys(ranges, [key], "_o", rows_per_segment)
    carried = with_carry(seg, [key], "_o", max_of=["_end"], first_of=["effective_from"])
    w = Window.partitionBy(key, SEGMENT).orderBy("effective_from", "_end")
    prev_end = F.greatest(
        F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry__end")
    )
    next_start = F.coalesce(F.lead("effective_from").over(w), F.col("_next_effective_from"))
    swept = carried.select(key, "effective_from", "_end", prev_end.alias("_prev_end"), next_start.alias("_next"))
    overlap = (
        swept.where((F.col("_prev_end") > F.col("effective_from")) | (F.col("_next") < F.col("_end")))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("issue", F.lit("OVERLAP"))
    )
    flags = d.groupBy(key).agg(
        F.count_if(F.col("is_current")).alias("MULTIPLE_CURRENT"),
        F.count_if(end.isNotNull() & (end <= start)).alias("BAD_RANGE"),
        F.count_if(F.col("is_current") != end.isNull()).alias("CURRENT_FLAG"),
    )
    per_issue = flags.select(
        key,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("issue"), F.col(i).alias("n_rows"))
                    for i in ("MULTIPLE_CURRENT", "BAD_RANGE", "CURRENT_FLAG")
                ]
            )
        ).alias("_i"),
    ).select(key, "_i.issue", "_i.n_rows")
    per_issue = per_issue.where(
        F.when(F.col("issue") == "MULTIPLE_CURRENT", F.col("n_rows") > 1).otherwise(F.col("n_rows") > 0)
    )
    return per_issue.unionByName(overlap.select(key, "issue", "n_rows")).select(
        F.lit(name).alias("dimension"), F.col(key).alias("key_id"), "issue", "n_rows"
    )


def _row_rule_counts(df: DataFrame, spec: TableSpec) -> list[tuple[str, str, Column]]:
    rules = [("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.required]
    rules += [("negative_amount", c, F.count_if(F.col(c) < 0)) for c in spec.money]
    return rules


def rule_summary(
    tables: dict[str, DataFrame],
    log: DataFrame | None,
    workflow: DataFrame,
    specs=SHOP,
    accepted_until: int = 0,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Failures per rule, table and column, with ``passed``; every rule has a row.

    Illegal status changes up to the log position ``accepted_until`` do not count.
    ``changes``, the ``status_changes`` of the log if they are stored, stand in for the log.

    Tables should be materialised first: each is read by several rules.
    """
    frames = []
    for s in specs:
        df = tables[s.name]
        rules = _row_rule_counts(df, s)
        dup = df.groupBy(s.key).agg(F.count(F.lit(1)).alias("_n"))
        rules_df = df.agg(*[c.alias(f"_r{i}") for i, (_, _, c) in enumerate(rules)])
        frames.append(
            rules_df.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(r).alias("rule_name"),
                                F.lit(col).alias("column_name"),
                                F.col(f"_r{i}").alias("n_failed"),
                            )
                            for i, (r, col, _) in enumerate(rules)
                        ]
                    )
                ).alias("_x")
            ).select(F.lit(s.name).alias("table_name"), "_x.*")
        )
        frames.append(
            dup.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("n_failed"))
            .select(
                F.lit(s.name).alias("table_name"),
                F.lit("duplicate_key").alias("rule_name"),
                F.lit(s.key).alias("column_name"),
                "n_failed",
            )
        )
    orphan_rows = orphans(tables, specs)
    relations = [(s.name, c) for s in specs for c, _ in s.foreign_keys]
    orphan_counts = orphan_rows.groupBy("child_table", "fk_column").agg(F.count(F.lit(1)).alias("_n"))
    skeleton = df_of_pairs(workflow, relations)
    frames.append(
        skeleton.join(
            orphan_counts,
            (skeleton["table_name"] == orphan_counts["child_table"])
            & (skeleton["column_name"] == orphan_counts["fk_column"]),
            "left",
        ).select(
            "table_name",
            F.lit("orphan").alias("rule_name"),
            "column_name",
            F.coalesce("_n", F.lit(0)).alias("n_failed"),
        )
    )
    frames.append(
        order_total_mismatches(tables[ORDERS.name], tables[ORDER_ITEMS.name])
        .agg(F.count(F.lit(1)).alias("n_failed"))
        .select(
            F.lit(ORDERS.name).alias("table_name"),
            F.lit("order_total").alias("rule_name"),
            F.lit("total_amount").alias("column_name"),
            "n_failed",
        )
    )
    frames.append(
        _illegal(_later(changes, accepted_until) if changes is not None else status_changes(_later(log, accepted_until)), workflow)
        .agg(F.count(F.lit(1)).alias("n_failed"))
        .select(
            F.lit(ORDERS.name).alias("table_name"),
            F.lit("illegal_transition").alias("rule_name"),
            F.lit("order_status").alias("column_name"),
            "n_failed",
        )
    )
    out = _union([f.select("rule_name", "table_name", "column_name", F.col("n_failed").cast("bigint")) for f in frames])
    return out.withColumn("passed", F.col("n_failed") == 0)


def failure_records(
    tables: dict[str, DataFrame], log: DataFrame, workflow: DataFrame, checked_at, specs=SHOP
) -> DataFrame:
    """Every failing record of every rule, as one validation-failure row each:
    rule_name, table_name, record_id (the row's own key value as text; the
    row key for transitions), failure_reason and event_timestamp (the check
    time).  Built from the same rules as ``rule_summary``.
    """
    at = checked_at.cast("timestamp")
    frames = []
    for s in specs:
        df = tables[s.name]
        dups = df.groupBy(F.col(s.key).alias("_dup")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        frames.append(
            df.select(s.key).join(dups, F.col(s.key).eqNullSafe(F.col("_dup")), "inner").select(
                F.lit("duplicate_key").alias("rule_name"),
                F.lit(s.name).alias("table_name"),
                F.col(s.key).cast("string").alias("record_id"),
                F.format_string("%s occurs %d times", F.coalesce(F.col(s.key).cast("string"), F.lit("NULL")), "_n")
                .alias("failure_reason"),
            )
        )
        cells = [
            F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("r"), F.format_string("%s is NULL", F.lit(c)).alias("m")))
            for c in s.required
        ] + [
            F.when(F.col(c) < 0, F.struct(F.lit("negative_amount").alias("r"),
                                          F.format_string("%s is negative: %s", F.lit(c), F.col(c).cast("string")).alias("m")))
            for c in s.money
        ]
        frames.append(
            df.select(F.col(s.key).cast("string").alias("record_id"), F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("_f"))
            .select(F.col("_f.r").alias("rule_name"), F.lit(s.name).alias("table_name"), "record_id", F.col("_f.m").alias("failure_reason"))
        )
    frames.append(
        orphans(tables, specs).select(
            F.lit("orphan").alias("rule_name"),
            F.col("child_table").alias("table_name"),
            F.col("child_id").cast("string").alias("record_id"),
            F.format_string("%s %s has no parent", "fk_column", F.coalesce(F.col("fk_value").cast("string"), F.lit("NULL")))
            .alias("failure_reason"),
        )
    )
    frames.append(
        order_total_mismatches(tables[ORDERS.name], tables[ORDER_ITEMS.name]).select(
            F.lit("order_total").alias("rule_name"),
            F.lit(ORDERS.name).alias("table_name"),
            F.col("order_id").cast("string").alias("record_id"),
            F.format_string("total %s differs from line sum %s", F.col("total_amount").cast("string"),
                            F.col("calculated_total").cast("string")).alias("failure_reason"),
        )
    )
    frames.append(
        illegal_transitions(log, workflow).select(
            F.lit("illegal_transition").alias("rule_name"),
            F.lit(ORDERS.name).alias("table_name"),
            F.col("primary_key").alias("record_id"),
            F.format_string("status %s -> %s breaks the workflow (event %d)",
                            F.coalesce("old_status", F.lit("NULL")), F.coalesce("new_status", F.lit("NULL")),
                            "sequence_number").alias("failure_reason"),
        )
    )
    return _union(frames).withColumn("event_timestamp", at)


def failing_rows(tables: dict[str, DataFrame], log: DataFrame, workflow: DataFrame, specs=SHOP) -> DataFrame:
    """One row per rule, table, column and record that fails, named so that two runs can be compared.

    ``record_id`` is the row's key in the log; for a status change it is its log position.
    ``tables`` are snapshots with ``primary_key``.
    """

    def rows(df: DataFrame, rule: str, table: str, column: str, record: str = "primary_key") -> DataFrame:
        names = [F.lit(v).alias(n) for n, v in (("rule_name", rule), ("table_name", table), ("column_name", column))]
        return df.select(*names, F.col(record).cast("string").alias("record_id"))

    frames = []
    for s in specs:
        df = tables[s.name]
        fault = lambda rule, c, fails: F.when(fails, F.struct(F.lit(rule).alias("rule_name"), F.lit(c).alias("column_name")))
        cells = [fault("not_null", c, F.col(c).isNull()) for c in s.required] + [fault("negative_amount", c, F.col(c) < 0) for c in s.money]
        found = df.select("primary_key", F.explode(F.array_compact(F.array(*cells))).alias("_f"))
        frames.append(found.select("_f.rule_name", F.lit(s.name).alias("table_name"), "_f.column_name", F.col("primary_key").alias("record_id")))
        repeated = df.groupBy(F.col(s.key).alias("_key")).count().where("count > 1")
        frames.append(rows(df.join(repeated, F.col(s.key).eqNullSafe(F.col("_key")), "left_semi"), "duplicate_key", s.name, s.key))
        for column, parent in s.foreign_keys:
            parents = tables[parent].select(F.col(SPECS[parent].key).alias("_parent")).where("_parent IS NOT NULL")
            frames.append(rows(df.join(parents, F.col(column) == F.col("_parent"), "left_anti"), "orphan", s.name, column))
    wrong = order_total_mismatches(tables[ORDERS.name], tables[ORDER_ITEMS.name]).select("order_id", "total_amount")
    wrong = tables[ORDERS.name].join(wrong.distinct(), ["order_id", "total_amount"], "left_semi")
    frames.append(rows(wrong, "order_total", ORDERS.name, "total_amount"))
    frames.append(rows(illegal_transitions(log, workflow), "illegal_transition", ORDERS.name, "order_status", "sequence_number"))
    return _union(frames)


def compare_failures(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The ``failing_rows`` of two moments with ``status``: NEW, OPEN (still failing) or FIXED."""
    both = earlier.withColumn("_then", F.lit(True)).unionByName(later.withColumn("_then", F.lit(False)))
    seen = both.groupBy(*earlier.columns).agg(F.bool_or("_then").alias("then"), F.bool_or(~F.col("_then")).alias("now"))
    status = F.when(~F.col("then"), "NEW").when(F.col("now"), "OPEN").otherwise("FIXED")
    return seen.select(*earlier.columns, status.alias("status"))


def df_of_pairs(anchor: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """A small literal DataFrame of (table_name, column_name) pairs."""
    spark = anchor.sparkSession
    return spark.createDataFrame(pairs, "table_name string, column_name string")


def enforce_quality(summary: DataFrame) -> DataFrame:
    """Raise ``QualityGateFailed`` when any rule failed; return the summary otherwise.

    The whole summary is written to the shared work folder first, and the error names it.
    """
    kept = write_fresh(summary, "violations/quality")
    if count := kept.where(~F.col("passed")).count():
        raise QualityGateFailed(f"data quality rules failed: {count}, listed in {folder_of(kept)}")
    return kept
