"""Sales over time: who comes back, what was sold as what, and how closed months changed later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.images import field_text, image_columns, parse_image, typed_field
from changelake.functions.time import utc_date
from changelake.operators.intermediate import materialize
from changelake.operators.latest import one_per_id, snapshot
from changelake.operators.ordered import as_of
from changelake.plans.changes import log_at
from changelake.sources.log import for_table
from changelake.spec import CUSTOMERS, DELETE, MONEY, ORDER_ITEMS, ORDERS, PAID_STATUSES, PAYMENT_ATTEMPTS, PRODUCTS

SUM = "decimal(28,2)"


def month_of(ts: Column | str) -> Column:
    """First day of the UTC month that holds an instant."""
    return F.trunc(utc_date(ts), "month")


def total(amount: Column | str) -> Column:
    """Exact sum of the known amounts, 0 when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM)


def dated_orders(log: DataFrame) -> DataFrame:
    """Live orders with the log position (``created``) and ``month`` of their first event.

    First and last event of a key come out of one aggregation.
    """
    last = F.max(F.struct("sequence_number", "operation", "after_image")).alias("last")
    keys = for_table(log, ORDERS.name).groupBy("primary_key").agg(F.min(F.struct("sequence_number", "event_timestamp")).alias("first"), last)
    live = keys.where(F.col("last.operation") != DELETE).withColumn("_image", parse_image("last.after_image"))
    return live.select(
        *image_columns(F.col("_image"), ORDERS), "last.sequence_number",
        F.col("first.sequence_number").alias("created"), month_of("first.event_timestamp").alias("month"),
    )


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month, and for how much.

    Cancelled orders do not count.
    """
    orders = dated_orders(log_at(spark, root)).where(~F.col("order_status").eqNullSafe(F.lit("CANCELLED")))
    active = orders.where("customer_id IS NOT NULL").groupBy("customer_id", "month").agg(total("total_amount").alias("revenue"))
    # A customer has at most one row per month here, however many orders they placed.
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    months = active.groupBy("cohort_month", later).agg(F.count("*").alias("n_customers"), total("revenue").alias("revenue"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    months = months.withColumn("cohort_size", size)
    return months.select(
        "cohort_month", "months_later", "cohort_size", "n_customers", (F.col("n_customers") / F.col("cohort_size")).alias("retention"), "revenue"
    )


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each closed month's revenue changed after its books were closed, and through what.

    An order belongs to the month of its first event and counts while it is paid.  Its
    closed value is the last one written before that month ended.
    """
    log = log_at(spark, root)
    image = F.col("_image")
    paid = F.when(field_text(image, "order_status").isin(*PAID_STATUSES), typed_field(image, "total_amount", MONEY))
    events = for_table(log, ORDERS.name).withColumn("_image", parse_image("after_image")).select(
        "primary_key", "sequence_number", month_of("event_timestamp").alias("written"), F.coalesce(paid, F.lit(0).cast(MONEY)).alias("value")
    )
    # One row per order and month written: an order that changes all the time stays small.
    monthly = events.groupBy("primary_key", "written").agg(
        F.min("sequence_number").alias("first"), F.max(F.struct("sequence_number", "value")).alias("last")
    )
    month = F.min(F.struct("first", "written")).over(Window.partitionBy("primary_key"))["written"]
    orders = monthly.withColumn("month", month).groupBy("primary_key", "month").agg(
        F.max(F.when(F.col("written") <= F.col("month"), F.col("last")))["value"].alias("closed"), F.max("last")["value"].alias("current")
    )
    latest = log.agg(F.max("event_timestamp").alias("latest")).select(month_of("latest")).scalar()
    closed, current = F.col("closed"), F.col("current")
    return orders.where(F.col("month") < latest).groupBy("month").agg(
        total(closed).alias("closed_revenue"),
        total(F.when(closed == 0, current)).alias("added"),
        total(F.when(current == 0, closed)).alias("removed"),
        total(F.when((closed != 0) & (current != 0), current - closed)).alias("repriced"),
        total(current).alias("current_revenue"),
        F.count_if(closed != current).alias("n_changed"),
    )


def field_history(log: DataFrame, table: str, key: str, field: str) -> DataFrame:
    """Each event of ``table`` with the value it left in ``field``, as a struct; a deleted row has none."""
    image = parse_image(F.when(F.col("operation") != DELETE, F.col("after_image")))
    value = F.struct(field_text(image, field).alias("value")).alias(field)
    return for_table(log, table).select(F.col("primary_key").alias(key), F.col("sequence_number").alias("created"), value)


def monthly_sales_as_sold(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """Monthly sales by the category and customer status that were valid when each order was placed.

    The status is looked up once per order, the category once per line.
    """
    log = log_at(spark, root)
    orders = one_per_id(dated_orders(log), "order_id").where(F.col("order_status").isin(*PAID_STATUSES))
    orders = materialize(orders.select("order_id", "month", "created", F.col("customer_id").cast("string").alias("customer")), "paid_orders")
    orders = as_of(orders, field_history(log, CUSTOMERS.name, "customer", "customer_status"), ["customer"], "created", "customer_status", rows_per_segment)
    lines = snapshot(log, ORDER_ITEMS).select("order_id", F.col("product_id").cast("string").alias("product"), "quantity", "line_amount")
    lines = materialize(lines.join(orders.drop("customer"), "order_id"), "sold_lines")
    lines = as_of(lines, field_history(log, PRODUCTS.name, "product", "category"), ["product"], "created", "category", rows_per_segment)
    groups = ["month", F.col("category.value").alias("category"), F.col("customer_status.value").alias("customer_status")]
    return lines.groupBy(*groups).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        total("line_amount").alias("revenue"),
    )


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each live order with its customer, lines, products and payments as one nested document.

    Lines and payments come in the order in which they were last written.
    """
    log = log_at(spark, root)
    live = lambda spec: snapshot(log, spec, with_meta=True)
    customers = one_per_id(live(CUSTOMERS), "customer_id").select("customer_id", F.struct(*CUSTOMERS.column_names).alias("customer"))
    products = one_per_id(live(PRODUCTS), "product_id").select("product_id", "product_name", "category")

    def of_order(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        written = F.array_sort(F.collect_list(F.struct("sequence_number", F.struct(*columns).alias("row"))))
        return rows.where("order_id IS NOT NULL").groupBy("order_id").agg(written["row"].alias(name))

    lines = live(ORDER_ITEMS).join(products, "product_id", "left")
    line = ["order_item_id", "product_id", "product_name", "category", "quantity", "unit_price", "line_amount"]
    payment = ["payment_attempt_id", "payment_status", "gateway_transaction_id", "amount"]
    documents = live(ORDERS).join(customers, "customer_id", "left")
    documents = documents.join(of_order(lines, "lines", line), "order_id", "left")
    documents = documents.join(of_order(live(PAYMENT_ATTEMPTS), "payments", payment), "order_id", "left")
    filled = [F.coalesce(c, F.array()).alias(c) for c in ("lines", "payments")]
    return documents.select("sequence_number", "order_id", "order_status", "total_amount", "customer", *filled)
