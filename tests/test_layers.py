"""Writing and publishing layers: fresh folders, repointing, gates and first runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changelake.operators.quality import QualityGateFailed, enforce_quality
from changelake.plans import changes, checks, layers
from changelake.plans.changes import log_at
from changelake.sources.bus import append_log
from changelake.spec import CUSTOMERS, PRODUCTS, SHOP, dimension_schema


def location(spark, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0].data_type


def test_refresh_writes_fresh_folders_and_repoints(spark, sf0001):
    first = {r.table_name: r.n_rows for r in layers.silver_refresh(spark, sf0001).collect()}
    before = {s.name: location(spark, f"silver.{s.name}") for s in SHOP}
    second = {r.table_name: r.n_rows for r in layers.silver_refresh(spark, sf0001).collect()}
    after = {s.name: location(spark, f"silver.{s.name}") for s in SHOP}
    assert first == second and set(first) == {s.name for s in SHOP}
    assert all(before[n] != after[n] for n in before)
    # The previous run's folders are still readable.
    for path in before.values():
        assert spark.read.parquet(path).count() >= 0


def test_quality_gate_blocks_publication(spark, sf0001):
    layers.silver_refresh(spark, sf0001)
    published = {s.name: location(spark, f"silver.{s.name}") for s in SHOP}
    summary = checks.quality_gate(spark, sf0001)
    assert summary.where(~F.col("passed")).count() > 0
    with pytest.raises(QualityGateFailed):
        enforce_quality(summary)
    assert not any(r.published for r in layers.publish_catalog(spark, sf0001).collect())
    assert {s.name: location(spark, f"silver.{s.name}") for s in SHOP} == published


def test_publish_catalog_lists_eleven_tables(spark, sf0001):
    out = {r.name: r for r in layers.publish_catalog(spark, sf0001).collect()}
    assert set(out) == {d.name for d in layers.DATASETS}
    assert out["warehouse.dim_customer"].data_owner == "analytics"
    assert out["silver.orders"].refresh_frequency == "5 minutes"



def test_first_run_merges_into_an_empty_dimension(spark, sf0001):
    log = log_at(spark, sf0001)
    for spec in (CUSTOMERS, PRODUCTS):
        empty = spark.createDataFrame([], dimension_schema(spec))
        merged = layers.merge_dimension(log, empty, spec)
        n_current = merged.where("is_current").count()
        assert n_current == merged.count() > 0


def test_bootstrap_creates_empty_typed_tables(spark, sf0001):
    out = layers.bootstrap_tables(spark, sf0001).collect()
    tables = {r.table_name for r in out}
    assert {"customers", "orders", "dim_customer", "dim_product"} <= tables
    assert spark.table("bootstrap.dim_customer").count() == 0
    types = {(r.table_name, r.column_name): r.data_type for r in out}
    assert types[("order_items", "quantity")] == "int"
    assert types[("dim_product", "is_current")] == "boolean"


def test_failure_records_agree_with_the_rule_counts(spark, sf001):
    summary = checks.quality_gate(spark, sf001)
    expected = {
        (r.rule_name, r.table_name): r.n
        for r in summary.groupBy("rule_name", "table_name").agg(F.sum("n_failed").alias("n")).collect()
        if r.n
    }
    failures = checks.dq_failures(spark, sf001)
    got = {(r.rule_name, r.table_name): r["count"] for r in failures.groupBy("rule_name", "table_name").count().collect()}
    assert got == expected
    assert failures.where(F.col("failure_reason").isNull() | F.col("event_timestamp").isNull()).count() == 0


def test_failures_of_every_run_are_kept(spark, sf0001):
    count = checks.dq_failures(spark, sf0001).count()
    kept = spark.read.parquet(checks.failures_path(spark)).count()
    assert checks.dq_failures(spark, sf0001).count() == count > 0
    assert spark.read.parquet(checks.failures_path(spark)).count() == kept + count


def test_past_states_read_only_the_days_before(spark, sf0001, tmp_path):
    append_log(log_at(spark, sf0001), str(tmp_path / "cdc_events.parquet"))
    found = layers.orders_as_of(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    expected = layers.orders_as_of(spark, sf0001)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and not found.isEmpty()


def test_compacted_log_holds_every_live_key(spark, sf0001):
    compact = changes.compacted_log(spark, sf0001).select("table_name", "primary_key")
    live = changes.latest_events(spark, sf0001).select("table_name", "primary_key")
    assert live.where("table_name = 'cart_sessions'").count() > 0
    assert compact.exceptAll(live).isEmpty() and live.exceptAll(compact).isEmpty()


def test_line_versions_read_images_once(spark, sf0001):
    """Counting busy products must not rebuild the lines and versions."""
    found = layers.order_line_product_version(spark, sf0001)
    assert "after_image" not in found._jdf.queryExecution().executedPlan().toString()
