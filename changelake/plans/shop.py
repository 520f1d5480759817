"""Business questions answered from the change log: orders, payments, revenue.

All of them start from latest-state rows (the highest-sequence event per row
key, deletes dropped) or from the order events themselves, and use only
built-in aggregates, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.images import field_text, parse_image, typed_field
from changelake.functions.time import utc, utc_date
from changelake.operators.intermediate import materialize
from changelake.operators.latest import first_event_time, one_per_id, snapshot
from changelake.operators.ordered import SEGMENT, segment_keys, with_carry
from changelake.operators.quality import status_changes
from changelake.plans.changes import log_at
from changelake.sources.log import for_table
from changelake.spec import (
    CUSTOMERS,
    DELETE,
    ORDER_ITEMS,
    ORDERS,
    PAID_STATUSES,
    PAYMENT_ATTEMPTS,
    PRODUCTS,
    WRITES,
)

WORKFLOW_STAGES = ("CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED")
MONTH_ENDS = ("2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01", "2024-07-01")


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per status with their exact total value."""
    orders = snapshot(log_at(spark, root), ORDERS)
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("total_amount")
    )


def order_events(log: DataFrame) -> DataFrame:
    """Order events with the status written in their after image."""
    return for_table(log, ORDERS.name).select(
        "primary_key",
        "sequence_number",
        "operation",
        "event_timestamp",
        field_text(parse_image("after_image"), "order_status").alias("order_status"),
    )


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and status, how many orders first reached that status."""
    events = order_events(log_at(spark, root)).where(F.col("order_status").isNotNull())
    first = events.groupBy("primary_key", "order_status").agg(
        F.min_by("event_timestamp", "sequence_number").alias("entered_at")
    )
    return first.groupBy(utc_date("entered_at").alias("event_date"), "order_status").agg(
        F.count(F.lit(1)).alias("n_orders")
    )


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per order key, when it first entered each workflow stage."""
    events = order_events(log_at(spark, root))
    stage_at = [
        F.min_by(
            "event_timestamp",
            F.when(F.col("order_status") == stage, F.col("sequence_number")),
        ).alias(f"{stage.lower()}_at")
        for stage in WORKFLOW_STAGES
    ]
    return events.groupBy("primary_key").agg(*stage_at)


def payment_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day of first attempt, how live payment attempts ended."""
    log = log_at(spark, root)
    attempts = snapshot(log, PAYMENT_ATTEMPTS, with_meta=True)
    days = first_event_time(log, PAYMENT_ATTEMPTS.name)
    joined = attempts.join(days, "primary_key")
    status = F.col("payment_status")
    out = joined.groupBy(utc_date("first_at").alias("attempt_date")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(status == "SUCCESS").alias("n_success"),
        F.count_if(status == "FAILED").alias("n_failed"),
        F.count_if(status == "PENDING").alias("n_pending"),
    )
    return out.withColumn("success_rate", F.col("n_success") / F.col("n_attempts"))


def _paid_lines(log: DataFrame) -> DataFrame:
    """Live order lines of paid orders (one order row per order_id)."""
    orders = one_per_id(snapshot(log, ORDERS, with_meta=True), "order_id")
    paid = orders.where(F.col("order_status").isin(*PAID_STATUSES)).select("order_id")
    lines = snapshot(log, ORDER_ITEMS)
    return lines.join(paid, "order_id", "left_semi")


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and quantity of paid orders per product category."""
    log = log_at(spark, root)
    products = one_per_id(snapshot(log, PRODUCTS, with_meta=True), "product_id").select(
        "product_id", "category"
    )
    lines = _paid_lines(log).join(products, "product_id")
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("line_amount").alias("revenue"),
    )


def customer_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: live orders, cancelled ones, and value of the others."""
    orders = snapshot(log_at(spark, root), ORDERS)
    cancelled = F.col("order_status") == "CANCELLED"
    not_cancelled = ~F.coalesce(cancelled, F.lit(False))
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(cancelled).alias("n_cancelled"),
        F.coalesce(
            F.sum(F.when(not_cancelled, F.col("total_amount"))),
            F.lit(0).cast("decimal(28,2)"),
        ).alias("order_value"),
    )


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Paid, shipped or delivered live orders whose successful payments do not
    add up to the order total (or whose total is NULL).

    Payments are summed per order first, so the join sees one row per order.
    """
    log = log_at(spark, root)
    orders = snapshot(log, ORDERS).where(F.col("order_status").isin(*PAID_STATUSES))
    paid = (
        snapshot(log, PAYMENT_ATTEMPTS)
        .where((F.col("payment_status") == "SUCCESS") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("n_success"))
    )
    joined = orders.join(paid, "order_id", "left").select(
        "order_id",
        "order_status",
        "total_amount",
        F.coalesce("paid", F.lit(0).cast("decimal(28,2)")).alias("paid"),
        F.coalesce("n_success", F.lit(0).cast("bigint")).alias("n_success"),
    )
    return joined.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("paid")))


def top_products_by_revenue(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The products with the highest revenue from live, not cancelled orders."""
    log = log_at(spark, root)
    orders = snapshot(log, ORDERS).where(
        ~F.coalesce(F.col("order_status") == "CANCELLED", F.lit(False))
    )
    lines = (
        snapshot(log, ORDER_ITEMS)
        .where(F.col("product_id").isNotNull())
        .join(orders.select("order_id").where(F.col("order_id").isNotNull()), "order_id", "left_semi")
    )
    revenue = lines.groupBy("product_id").agg(F.sum("line_amount").alias("revenue"))
    ordering = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    best = revenue.orderBy(*ordering).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("rank"), "product_id", "revenue"
    )


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Order status changes counted by old and new status, NULLs included."""
    return (
        status_changes(log_at(spark, root))
        .groupBy("old_status", "new_status")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def product_price_changes(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """Per product key: how often its price moved, its range and its last price.

    A change is an event whose non-NULL price differs from the previous
    non-NULL price of the key.  Products repriced constantly are split into
    segments, each starting from the last price of the segments before it.
    """
    log = log_at(spark, root)
    events = (
        for_table(log, PRODUCTS.name)
        .where(F.col("operation").isin(*WRITES))
        .select(
            "primary_key",
            "sequence_number",
            typed_field(parse_image("after_image"), "unit_price", "decimal(18,2)").alias("price"),
        )
        .where(F.col("price").isNotNull())
    )
    keys = ["primary_key"]
    seg = segment_keys(events, keys, "sequence_number", rows_per_segment)
    w = Window.partitionBy(*keys, SEGMENT).orderBy("sequence_number")
    # Copies share a sequence number and a price: they never count as a change.
    carried = with_carry(seg, keys, "sequence_number", last_of=["price"])
    prev = F.coalesce(F.lag("price").over(w), F.col("_carry_price"))
    flagged = carried.withColumn("_changed", prev.isNotNull() & (F.col("price") != prev))
    return flagged.groupBy("primary_key").agg(
        F.count_if("_changed").alias("n_changes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max_by("price", "sequence_number").alias("last_price"),
    )


def customer_status_month_end(spark: SparkSession, root: str, cutoffs=MONTH_ENDS) -> DataFrame:
    """Live customers per status at each month end, rebuilt from the log.

    Each event is copied once into every cut-off it precedes (a fixed, small
    list), and the latest event per (cut-off, key) is taken in one pass.
    """
    log = log_at(spark, root)
    events = for_table(log, CUSTOMERS.name).select(
        "primary_key", "sequence_number", "operation", "event_timestamp", "after_image"
    )
    cuts = F.array(*[utc(f"{c} 00:00:00") for c in cutoffs])
    exploded = events.select(
        "*",
        F.explode(F.filter(cuts, lambda c: F.col("event_timestamp") < c)).alias("_cutoff"),
    )
    w = Window.partitionBy("_cutoff", "primary_key").orderBy(F.col("sequence_number").desc())
    winners = (
        exploded.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .where(F.col("operation") != DELETE)
    )
    return winners.groupBy(
        F.date_sub(utc_date("_cutoff"), 1).alias("month_end"),
        field_text(parse_image("after_image"), "customer_status").alias("customer_status"),
    ).agg(F.count(F.lit(1)).alias("n_customers"))


def order_customer_version(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """For each live order, the customer's state when the order was created.

    An as-of join without pairing rows: order creation points and customer
    events are unioned per customer key text and scanned in log order; each
    order point takes the last customer event before it.  Busy customers are
    split into segments with a carry of the last event before each segment.
    """
    log = log_at(spark, root)
    orders = snapshot(log, ORDERS, with_meta=True)
    created = (
        for_table(log, ORDERS.name)
        .groupBy("primary_key")
        .agg(F.min("sequence_number").alias("_point"))
    )
    points = orders.join(created, "primary_key").select(
        F.col("customer_id").cast("string").alias("_ckey"),
        F.col("_point").alias("_seq"),
        "order_id",
        "customer_id",
        F.lit(None).cast("struct<op:string,image:string>").alias("_event"),
    )
    customer_events = for_table(log, CUSTOMERS.name).select(
        F.col("primary_key").alias("_ckey"),
        F.col("sequence_number").alias("_seq"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.struct(F.col("operation").alias("op"), F.col("after_image").alias("image")).alias("_event"),
    )
    both = points.where(F.col("_ckey").isNotNull()).unionByName(customer_events)
    keys = ["_ckey"]
    seg = segment_keys(both, keys, "_seq", rows_per_segment)
    carried = with_carry(seg, keys, "_seq", last_of=["_event"])
    w = (
        Window.partitionBy(*keys, SEGMENT)
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before_point = F.coalesce(
        F.last("_event", ignorenulls=True).over(w), F.col("_carry__event")
    )
    matched = carried.withColumn("_match", before_point).where(F.col("_event").isNull())
    matched = matched.withColumn(
        "_image", parse_image(F.when(F.col("_match.op") != DELETE, F.col("_match.image")))
    )
    image = F.col("_image")
    with_customer = matched.select(
        "order_id",
        "customer_id",
        field_text(image, "customer_status").alias("customer_status"),
        field_text(image, "email").alias("email"),
    )
    # Orders with a NULL customer_id have no customer key; they still give a row.
    no_key = orders.join(created, "primary_key").where(F.col("customer_id").isNull()).select(
        "order_id",
        "customer_id",
        F.lit(None).cast("string").alias("customer_status"),
        F.lit(None).cast("string").alias("email"),
    )
    return with_customer.unionByName(no_key)


def order_payment_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per live order: when it was created, when a payment for it first succeeded,
    and the seconds in between (NULL while no payment has succeeded).

    Creation is the commit time of the order key's lowest-sequence event; the
    first success is the earliest commit time of a payment-attempt event whose
    after image shows SUCCESS for that order.  Both sides are aggregated to one
    row per order before the join.
    """
    log = log_at(spark, root)
    orders = one_per_id(snapshot(log, ORDERS, with_meta=True), "order_id")
    created = first_event_time(log, ORDERS.name).withColumnRenamed("first_at", "created_at")
    payments = for_table(log, PAYMENT_ATTEMPTS.name).where(F.col("operation").isin(*WRITES))
    payments = payments.withColumn("_image", parse_image("after_image")).select(
        typed_field(F.col("_image"), "order_id", "bigint").alias("order_id"),
        field_text(F.col("_image"), "payment_status").alias("payment_status"),
        "event_timestamp",
    )
    first_success = (
        payments.where((F.col("payment_status") == "SUCCESS") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("event_timestamp").alias("first_success_at"))
    )
    out = orders.join(created, "primary_key").join(first_success, "order_id", "left")
    return out.select(
        "order_id",
        "created_at",
        "first_success_at",
        ((F.unix_micros("first_success_at") - F.unix_micros("created_at")) / 1_000_000.0).alias(
            "latency_seconds"
        ),
    )


def _quantile_rows(df: DataFrame, column: str, quantiles, accuracy: int, keys=()) -> DataFrame:
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(column, qs, accuracy).alias("_values")
    )
    return agg.select(
        *keys,
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("_z"),
    ).select(*keys, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


def order_total_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and upper quantiles of live order totals."""
    totals = snapshot(log_at(spark, root), ORDERS).where(F.col("total_amount").isNotNull())
    return _quantile_rows(totals, "total_amount", (0.5, 0.9, 0.99), accuracy)


def delivery_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of hours from first payment to first delivery per order."""
    events = order_events(log_at(spark, root))

    def first(status: str):
        return F.min_by(
            "event_timestamp", F.when(F.col("order_status") == status, F.col("sequence_number"))
        )

    per_key = events.groupBy("primary_key").agg(
        first("PAID").alias("paid_at"), first("DELIVERED").alias("delivered_at")
    )
    lags = per_key.where(F.col("paid_at").isNotNull() & F.col("delivered_at").isNotNull()).select(
        ((F.unix_micros("delivered_at") - F.unix_micros("paid_at")) / 3_600_000_000.0).alias("lag_hours")
    )
    return _quantile_rows(lags, "lag_hours", (0.5, 0.9, 0.99), accuracy)


__all__ = [
    "order_payment_latency",
    "payment_reconciliation",
    "customer_order_value",
    "customer_status_month_end",
    "delivery_lag_quantiles",
    "order_customer_version",
    "order_lifecycle_durations",
    "order_status_funnel",
    "order_total_quantiles",
    "orders_by_status",
    "payment_outcomes_daily",
    "product_price_changes",
    "revenue_by_category",
    "status_transition_matrix",
    "top_products_by_revenue",
]


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance they do.

    A basket is the set of products of one live order that was not cancelled.  Pairs are
    made within each basket and counted on both sides of the shuffle, so a product that
    is in nearly every basket never has its baskets in one place.
    """
    log = log_at(spark, root)
    orders = snapshot(log, ORDERS).where(~F.col("order_status").eqNullSafe(F.lit("CANCELLED"))).select("order_id").distinct()
    lines = snapshot(log, ORDER_ITEMS).where("product_id IS NOT NULL").join(orders, "order_id", "left_semi")
    baskets = materialize(lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")), "baskets")

    holding = materialize(baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n")), "basket_counts")
    first = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    # Only the products after the first one of a pair, so that no basket is held as all of its pairs.
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("n_orders") * F.lit(baskets.count()) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "n_orders", lift.alias("lift"))
