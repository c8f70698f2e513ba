"""Stock history and age, month-close comparison, stock reconciliation and customer profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import cents, upper_trim
from tallyhouse.operators.dedup import dedup_smallest
from tallyhouse.schemas import SALES_KEY, UNKNOWN_CUSTOMER_KEY


def signed_quantity() -> Column:
    """Stock movement with its direction: outward movements count negative."""
    quantity = F.col("qty_change").cast("long")
    return F.when(F.col("movement_type") == "OUTWARD", -quantity).otherwise(quantity)


def stock_levels(warehouse: DataFrame) -> DataFrame:
    """Net change and closing stock per warehouse, product and calendar date.

    Every date from a pair's first movement to the latest movement of the table
    has a row.  Movements are summed per day first, so the running sum sees at
    most one row per date; days without movement are filled in after it.
    """
    pair = ["warehouse_id", "product_id"]
    daily = warehouse.groupBy(*pair, F.to_date("log_timestamp").alias("_from")).agg(F.sum(signed_quantity()).alias("_net"))
    last = warehouse.agg(F.to_date(F.max("log_timestamp"))).scalar()
    by_date = Window.partitionBy(*pair).orderBy("_from")
    spans = daily.select(
        *pair,
        "_from",
        "_net",
        F.sum("_net").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("closing_stock"),
        F.date_sub(F.lead("_from").over(by_date), 1).alias("_until"),
    )
    dates = F.sequence("_from", F.coalesce("_until", last), F.expr("interval 1 day"))
    return spans.withColumn("stock_date", F.explode(dates)).select(
        *pair,
        "stock_date",
        F.when(F.col("stock_date") == F.col("_from"), F.col("_net")).otherwise(F.lit(0)).cast("long").alias("net_change"),
        "closing_stock",
    )


def stock_ageing(warehouse: DataFrame) -> DataFrame:
    """Receipts of which something is still in stock, first in, first out per warehouse and product.

    The issues of a pair use up its receipts from the earliest on.  Receipts
    are summed per day first, and a running sum over the days finds the day the
    issues reach to; only receipts from that day on are put in order, each day
    for itself.
    """
    pair = ["warehouse_id", "product_id"]
    moves = warehouse.withColumn("received_qty", signed_quantity()).withColumn("_day", F.to_date("log_timestamp"))
    last = warehouse.agg(F.to_date(F.max("log_timestamp"))).scalar()
    incoming = F.when(F.col("received_qty") > 0, F.col("received_qty")).otherwise(0)
    daily = moves.groupBy(*pair, "_day").agg(F.sum(incoming).alias("_in"), F.sum(incoming - F.col("received_qty")).alias("_out"))
    days = Window.partitionBy(*pair)
    until = F.sum("_in").over(days.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = (
        daily.select(*[F.col(c).alias("_" + c) for c in pair], F.col("_day").alias("_left_day"), (until - F.sum("_out").over(days)).alias("_left"), "_in")
        .where((F.col("_left") > 0) & (F.col("_in") > 0))
    )
    same = F.col("warehouse_id").eqNullSafe(F.col("_warehouse_id")) & (F.col("product_id") == F.col("_product_id")) & (F.col("_day") == F.col("_left_day"))
    in_turn = Window.partitionBy(*pair, "_day").orderBy("log_timestamp", F.col("log_id").asc_nulls_last())
    received = F.sum("received_qty").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        moves.where("received_qty > 0")
        .join(left, same)
        .withColumn("remaining_qty", F.least(F.col("received_qty"), F.col("_left") - F.col("_in") + received))
        .where("remaining_qty > 0")
        .select(
            "log_id", *pair, "batch_id", F.col("log_timestamp").alias("received_at"), "received_qty", "remaining_qty",
            F.datediff(last, F.col("_day")).alias("age_days"),
        )
    )


def match_cancellations(web_lines: DataFrame) -> DataFrame:
    """Pair each cancelled web line with the order line it undoes; what stands keeps its amount.

    ``web_lines`` are conformed lines before deduplication.  A line and its
    cancellation share invoice, product and absolute quantity; the first
    cancels the first, and so on.  One shuffle on invoice and product serves
    the deduplication and both windows.
    """
    rows = dedup_smallest(web_lines.repartition("invoice_id", "product_id"), [*SALES_KEY, "is_cancelled"])
    group = ["invoice_id", "product_id", "_size"]
    turn = Window.partitionBy(*group, "is_cancelled").orderBy("order_timestamp", "quantity")
    ranked = rows.withColumn("_size", F.abs(F.col("quantity").cast("long"))).withColumn("_turn", F.row_number().over(turn))
    two = Window.partitionBy(*group, "_turn")
    cancelled = F.col("is_cancelled")
    other = F.when(cancelled, F.max(F.when(~cancelled, F.col("order_timestamp"))).over(two)).otherwise(
        F.max(F.when(cancelled, F.col("order_timestamp"))).over(two)
    )
    paired = F.col("matched_at").isNotNull()
    status = F.when(cancelled, F.when(paired, "cancels").otherwise("stray")).otherwise(F.when(paired, "undone").otherwise("stands"))
    return (
        ranked.withColumn("matched_at", other)
        .withColumn("status", status)
        .select(
            *SALES_KEY, "is_cancelled", "status", "matched_at",
            F.when(F.col("status") == "stands", F.col("total_amount")).otherwise(0.0).alias("net_amount"),
        )
    )


def landed_by_month_close(rows: DataFrame, event_time: str) -> DataFrame:
    """Lines that had landed before the month of their event time was over."""
    next_month = F.add_months(F.trunc(event_time, "month"), 1).cast("timestamp_ntz")
    return rows.filter(F.col("landed_at") < next_month)


def month_restatement(closed_sales: DataFrame, final_sales: DataFrame) -> DataFrame:
    """Lines and revenue per month and channel at the month's close and now."""
    month = ["year", "month", "source_channel"]

    def summed(sales: DataFrame, lines: str, amount: str) -> DataFrame:
        return sales.groupBy(*month).agg(F.count(F.lit(1)).alias(lines), F.coalesce(F.sum(cents("total_amount")), F.lit(0)).alias(amount))

    both = summed(final_sales, "final_lines", "_final").join(summed(closed_sales, "_lines", "_closed"), month, "left")
    closed = F.coalesce("_closed", F.lit(0))
    return both.select(
        *month,
        F.coalesce("_lines", F.lit(0)).alias("closed_lines"),
        "final_lines",
        (closed / F.lit(100.0)).alias("closed_revenue"),
        (F.col("_final") / F.lit(100.0)).alias("final_revenue"),
        ((F.col("_final") - closed) / F.lit(100.0)).alias("restated"),
    )


def stock_reconciliation(fact_inventory: DataFrame, web_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Stock from warehouse movements against the web shop's first known level, per product description.

    A code's level is that of its earliest line with a whole number, ties to
    the smallest.  A side without data is NULL, and so is the drift then.
    """
    stock = (
        fact_inventory.groupBy("product_key")
        .agg(F.sum(signed_quantity()).alias("stock_on_hand"))
        .join(dim_product, "product_key")
        .select("product_description", "stock_on_hand", F.lit(None).cast("long").alias("initial_stock"))
    )
    text = F.trim("Initial_Stock_Level")
    level = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("long"))
    levels = (
        web_lines.select(upper_trim("StockCode").alias("product_id"), F.struct("InvoiceDate", level.alias("level")).alias("_first"))
        .filter(F.col("_first.level").isNotNull())
        .groupBy("product_id")
        .agg(F.min("_first").alias("_first"))
        .join(dim_product, "product_id")
        .select("product_description", F.lit(None).cast("long").alias("stock_on_hand"), F.col("_first.level").alias("initial_stock"))
    )
    both = stock.unionByName(levels).groupBy("product_description")
    return both.agg(F.sum("stock_on_hand").alias("stock_on_hand"), F.sum("initial_stock").alias("initial_stock")).withColumn(
        "drift", F.col("stock_on_hand") - F.col("initial_stock")
    )


def customer_profiles(
    fact_sales: DataFrame, fact_shipments: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, residences: DataFrame
) -> DataFrame:
    """One row per identified person with a sale: home, spending, favourite product, delivery time.

    ``residences`` is a customer dimension whose current versions give city and
    country.  Facts are summed per dimension key before they meet the
    dimension, so a customer with very many sales reaches the joins reduced.
    """
    people = dim_customer.filter(F.col("customer_key") != UNKNOWN_CUSTOMER_KEY).select("customer_key", "customer_id")
    amount = cents("total_amount")
    invoices = fact_sales.groupBy("customer_key", "invoice_id").agg(
        F.min("date_key").alias("_first"),
        F.max("date_key").alias("_last"),
        F.sum(amount).alias("_all"),
        F.sum(F.when(F.col("source_channel") == "Online", amount)).alias("_online"),
        F.count_if("is_cancelled").alias("_cancelled"),
    )
    # An invoice may span two versions of one person, so it is counted after both are put together.
    orders = (
        invoices.join(people, "customer_key")
        .groupBy("customer_id", "invoice_id")
        .agg(*[f("_" + c).alias("_" + c) for f, c in ((F.min, "first"), (F.max, "last"), (F.sum, "all"), (F.sum, "online"), (F.sum, "cancelled"))])
    )

    def day(key: Column) -> Column:
        return F.to_date(key.cast("string"), "yyyyMMdd")

    spending = orders.groupBy("customer_id").agg(
        day(F.min("_first")).alias("first_sale"),
        day(F.max("_last")).alias("last_sale"),
        F.count(F.lit(1)).alias("orders"),
        (F.sum("_all") / F.lit(100.0)).alias("revenue"),
        (F.coalesce(F.sum("_online"), F.lit(0)) / F.lit(100.0)).alias("online_revenue"),
        F.sum("_cancelled").alias("cancelled_lines"),
    )
    name = F.col("product_description")
    favourites = (
        fact_sales.groupBy("customer_key", "product_key")
        .agg(F.sum(F.col("quantity").cast("long")).alias("_q"))
        .join(people, "customer_key")
        .join(dim_product.select("product_key", "product_description"), "product_key")
        .groupBy("customer_id", "product_description")
        .agg(F.sum("_q").alias("_q"))
        .groupBy("customer_id")
        .agg(F.min(F.struct((-F.col("_q")).alias("q"), name.isNull().alias("none"), name.alias("name"))).alias("_top"))
        .select("customer_id", F.col("_top.name").alias("top_product"))
    )
    deliveries = (
        fact_shipments.groupBy("customer_key")
        .agg(F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_n"))
        .join(people, "customer_key")
        .groupBy("customer_id")
        .agg(F.try_divide(F.sum("_days"), F.sum("_n")).alias("avg_delivery_days"))
    )
    homes = residences.filter("is_current").select("customer_id", "city", "country")
    profile = spending.join(homes, "customer_id", "left").join(favourites, "customer_id", "left").join(deliveries, "customer_id", "left")
    return profile.select(
        "customer_id", "city", "country", "first_sale", "last_sale", "orders", "revenue", "online_revenue",
        "cancelled_lines", "top_product", "avg_delivery_days",
    )
