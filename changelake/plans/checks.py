"""Contract and data quality checks as queries: reports, gates and dimension audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators import contracts, quality
from changelake.operators.latest import snapshot, snapshots
from changelake.operators.intermediate import materialize_all
from changelake.functions.time import utc
from changelake.plans.changes import log_at
from changelake.plans.layers import refresh_silver
from changelake.session import shared_dir
from changelake.sources.log import before, read_table
from changelake.sources.tables import write_fresh
from changelake.spec import ORDER_ITEMS, ORDERS, SHOP


def _latest_tables(log: DataFrame) -> dict[str, DataFrame]:
    """The five latest-state tables, materialised once for the rules that share them."""
    return materialize_all(snapshots(log), "checks")


def dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one latest-state row."""
    return quality.duplicate_keys(snapshots(log_at(spark, root)))


def dq_null_required(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of required columns in the latest-state tables."""
    return quality.null_required(snapshots(log_at(spark, root)))


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Latest-state rows whose foreign key has no live parent."""
    return quality.orphans(snapshots(log_at(spark, root)))


def dq_negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Negative money values in the latest-state tables."""
    return quality.negative_amounts(snapshots(log_at(spark, root)))


def dq_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Live orders whose total differs from the exact sum of their live lines."""
    tables = snapshots(log_at(spark, root), specs=(ORDERS, ORDER_ITEMS))
    return quality.order_total_mismatches(tables[ORDERS.name], tables[ORDER_ITEMS.name])


def dq_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Order updates whose status change breaks the workflow."""
    return quality.illegal_transitions(log_at(spark, root), read_table(spark, root, "status_workflow"))


def dq_dimension_validity(spark: SparkSession, root: str) -> DataFrame:
    """Broken validity ranges and current flags in the stored SCD2 dimensions."""
    customer = quality.dimension_validity(
        read_table(spark, root, "dim_customer_prior"), "customer_id", "dim_customer_prior"
    )
    product = quality.dimension_validity(
        read_table(spark, root, "dim_product_prior"), "product_id", "dim_product_prior"
    )
    return customer.unionByName(product)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every data quality rule with its failure count and verdict.

    Publication code calls ``quality.enforce_quality`` on this report, which
    raises when any rule failed so that nothing is published.
    """
    log = log_at(spark, root)
    return quality.rule_summary(_latest_tables(log), log, read_table(spark, root, "status_workflow"))


def failures_path(spark: SparkSession) -> str:
    """Folder of the lasting table of validation failures."""
    return f"{shared_dir(spark)}/changelake/checks/all_failures"


def dq_failures(spark: SparkSession, root: str, checked_at: str = "2024-06-24 00:00:00") -> DataFrame:
    """Every failing record of every quality rule, appended to the failures log.

    One row per failure with the rule, table, record id, a readable reason
    and the check time.  This run's rows are returned; the table in the shared
    work folder (``failures_path``) keeps those of every run.
    """
    log = log_at(spark, root)
    failures = quality.failure_records(
        _latest_tables(log), log, read_table(spark, root, "status_workflow"), utc(checked_at)
    )
    failures = write_fresh(failures, "checks/failures")
    failures.write.mode("append").parquet(failures_path(spark))
    return failures


def regressions_path(spark: SparkSession) -> str:
    """Folder of the lasting table of failures as each regression gate found them."""
    return f"{shared_dir(spark)}/changelake/checks/all_regressions"


def quality_regression_gate(
    spark: SparkSession, root: str, published: str = "2024-06-17 00:00:00", until: str = "2024-06-24 00:00:00"
) -> DataFrame:
    """Block publication only on quality failures that are new since the last one.

    Old faults stay in an append-only log, so a gate that counts them never opens again.
    The state at ``until`` is published unless a failure is NEW against the state at
    ``published``.  The failures are appended to the table at ``regressions_path``.
    """
    log, workflow = log_at(spark, root, until), read_table(spark, root, "status_workflow")

    def failures(moment: str) -> DataFrame:
        past = before(log, utc(moment))
        tables = {s.name: snapshot(past, s, with_meta=True) for s in SHOP}
        return quality.failing_rows(materialize_all(tables, "checks/regression"), past, workflow)

    report = write_fresh(quality.compare_failures(failures(published), failures(until)), "checks/regressions")
    report.withColumn("checked_until", utc(until)).write.mode("append").parquet(regressions_path(spark))
    if report.where("status = 'NEW'").isEmpty():
        refresh_silver(spark, before(log, utc(until)))
    return report


def _contract(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        log_at(spark, root),
        read_table(spark, root, "schema_contract"),
        read_table(spark, root, "enum_contract"),
    )


def drift_tables(spark: SparkSession, root: str) -> DataFrame:
    """Contract tables without any change event."""
    log, contract, _ = _contract(spark, root)
    return contracts.drift_tables(log, contract)


def drift_columns(spark: SparkSession, root: str) -> DataFrame:
    """Contract columns missing from change events."""
    log, contract, _ = _contract(spark, root)
    return contracts.drift_columns(log, contract)


def drift_types(spark: SparkSession, root: str) -> DataFrame:
    """Contract columns whose values arrive as another JSON type."""
    log, contract, _ = _contract(spark, root)
    return contracts.drift_types(log, contract)


def drift_enums(spark: SparkSession, root: str) -> DataFrame:
    """Status values the enum contract does not allow."""
    log, contract, enums = _contract(spark, root)
    return contracts.drift_enums(log, contract, enums)


def drift_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Nullability, key and reference drift in change events."""
    log, contract, _ = _contract(spark, root)
    return contracts.drift_constraints(log, contract)


def contract_gate(spark: SparkSession, root: str) -> DataFrame:
    """The full contract report of the change events.

    The ingestion path calls ``contracts.enforce_contracts`` on it before any
    append, so a non-empty report blocks the write.
    """
    log, contract, enums = _contract(spark, root)
    return contracts.contract_report(log, contract, enums)
