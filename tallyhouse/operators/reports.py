"""Headline figures and KPI reports over the gold tables.

Money is always summed as whole cents (exact and order-independent) and
rounded half-up with integer arithmetic.  Every report is an aggregate whose
partial phase runs before the shuffle; the top-k reports end in a
``TakeOrderedAndProject`` that keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cents, exact_money_sum, ratio_half_up

MONEY = "total_amount"


def kpi_summary(fact_sales: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    """Total revenue (exact, signed), distinct invoices and distinct customer keys."""
    f = fact_sales.filter(~F.col("is_cancelled")) if exclude_cancelled else fact_sales
    return f.agg(
        exact_money_sum(MONEY).alias("total_revenue"),
        F.countDistinct("invoice_id").alias("total_orders"),
        F.countDistinct("customer_key").alias("total_customers"),
    )


def revenue_trend(fact_sales: DataFrame, period: str = "month", periods: int = 12) -> DataFrame:
    """Revenue of the latest ``periods`` groups, returned oldest first.

    ``month`` groups by (year, month); ``day`` by (year, day of month), so the
    same day number of different months merges; ``date`` by calendar date.
    """
    if period == "month":
        keys = ["year", "month"]
        f = fact_sales
    elif period == "day":
        keys = ["year", "day"]
        f = fact_sales
    elif period == "date":
        keys = ["sale_date"]
        f = fact_sales.withColumn("sale_date", F.make_date("year", "month", "day"))
    else:
        raise ValueError("period must be 'month', 'day' or 'date'")
    g = f.groupBy(*keys).agg(exact_money_sum(MONEY).alias("revenue"))
    latest = g.orderBy(*[F.col(k).desc() for k in keys]).limit(periods)
    return latest.orderBy(*keys)


def top_products(fact_sales: DataFrame, dim_product: DataFrame, limit: int = 5) -> DataFrame:
    """Top products by revenue, grouped by description, with quantity sold."""
    per_key = fact_sales.groupBy("product_key").agg(
        F.sum(F.col("quantity").cast("long")).alias("_q"), F.sum(cents(MONEY)).alias("_c")
    )
    j = per_key.join(dim_product.select("product_key", "product_description"), on="product_key", how="inner")
    g = j.groupBy("product_description").agg(
        F.sum("_q").alias("total_quantity"), (F.sum("_c") / F.lit(100.0)).alias("total_revenue")
    )
    return g.orderBy(F.col("total_revenue").desc(), F.col("product_description").asc_nulls_first()).limit(limit)


def gross_margin(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, cost and their difference per product description and month.

    Cancelled and returned lines count with their sign.  A line without a cost
    price adds revenue but neither cost nor margin, and is counted in
    ``uncosted_lines``; where no line has one, cost and margin are NULL.
    """
    cost = F.round(F.col("cost_price").try_cast("decimal(20,6)") * F.col("quantity") * 100).cast("long")
    lines = fact_sales.select("product_key", "year", "month", cents(MONEY).alias("_r"), cost.alias("_c"))
    per_key = lines.groupBy("product_key", "year", "month").agg(
        F.sum("_r").alias("_r"),
        F.sum("_c").alias("_c"),
        F.sum(F.col("_r") - F.col("_c")).alias("_m"),
        F.count_if(F.col("_c").isNull()).alias("_n"),
    )
    named = per_key.join(dim_product.select("product_key", "product_description"), on="product_key", how="inner")
    return named.groupBy("product_description", "year", "month").agg(
        (F.sum("_r") / F.lit(100.0)).alias("revenue"),
        (F.sum("_c") / F.lit(100.0)).alias("cost"),
        (F.sum("_m") / F.lit(100.0)).alias("gross_margin"),
        F.sum("_n").alias("uncosted_lines"),
    )


def basket_sizes(fact_sales: DataFrame) -> DataFrame:
    """Mean lines and distinct products per invoice, by channel and month.

    An invoice counts once, in the month of its earliest line.
    """
    basket = ["source_channel", "invoice_id"]
    products = fact_sales.groupBy(*basket, "product_key").agg(F.count(F.lit(1)).alias("_l"), F.min("date_key").alias("_d"))
    sizes = products.groupBy(*basket).agg(F.sum("_l").alias("_l"), F.count(F.lit(1)).alias("_p"), F.min("_d").alias("_d"))
    year, month = F.floor(F.col("_d") / 10000), F.floor(F.col("_d") / 100) % 100
    return sizes.groupBy("source_channel", year.cast("int").alias("year"), month.cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("baskets"), F.avg("_l").alias("avg_lines"), F.avg("_p").alias("avg_products")
    )


def city_sales(fact_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Top cities by revenue, ``Unknown`` included."""
    g = fact_sales.groupBy("city").agg(exact_money_sum(MONEY).alias("revenue"))
    return g.orderBy(F.col("revenue").desc(), F.col("city").asc_nulls_first()).limit(limit)


def avg_delivery_days(fact_shipments: DataFrame) -> DataFrame:
    """Mean delivery days, half-up to 2 decimals; 0 with no delivered shipment."""
    d = F.col("delivery_days")
    return fact_shipments.agg(
        F.coalesce(ratio_half_up(F.sum(d), F.count(d)), F.lit(0.0)).alias("avg_delivery_days")
    )


def inventory_turnover(fact_sales: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """All revenue over the total absolute quantity moved (1 when that is 0 or missing)."""
    revenue = fact_sales.agg(F.sum(cents(MONEY)).alias("rev_cents")).scalar()
    moved = fact_inventory.agg(F.sum(F.abs(F.col("qty_change").cast("long"))).alias("moved"))
    divisor = F.when(F.col("moved").isNull() | (F.col("moved") == 0), F.lit(1)).otherwise(F.col("moved"))
    ratio = ratio_half_up(revenue, divisor, decimals=2, numerator_scale=2)
    return moved.select(
        F.when(revenue.isNull() | (revenue == 0), F.lit(0.0)).otherwise(ratio).alias("turnover_ratio")
    )


def seasonal_demand(fact_sales: DataFrame) -> DataFrame:
    """Revenue per calendar month across all years, in month order."""
    return fact_sales.groupBy("month").agg(exact_money_sum(MONEY).alias("revenue")).orderBy("month")


def sales_channel_revenue(fact_sales: DataFrame) -> DataFrame:
    """Revenue per sales channel."""
    return fact_sales.groupBy("source_channel").agg(exact_money_sum(MONEY).alias("revenue"))


def customer_segments(fact_sales: DataFrame, dim_customer: DataFrame | None = None, grain: str = "customer_key") -> DataFrame:
    """New (one order) versus Returning (more) customers.

    ``grain="customer_key"`` counts each dimension version; ``"customer_id"``
    maps keys to people first.  Orders are distinct invoices.
    """
    f = fact_sales.select("customer_key", "invoice_id").distinct()  # before any join, so a hot key shrinks first
    if grain == "customer_id":
        if dim_customer is None:
            raise ValueError("grain='customer_id' needs the customer dimension")
        ids = dim_customer.select("customer_key", "customer_id")
        f = f.join(ids, on="customer_key", how="inner").select(F.col("customer_id").alias("_who"), "invoice_id")
    elif grain == "customer_key":
        f = f.select(F.col("customer_key").alias("_who"), "invoice_id")
    else:
        raise ValueError("grain must be 'customer_key' or 'customer_id'")
    # Distinct (customer, invoice) first: a plain hash aggregate, so a hot
    # customer is pre-reduced on the map side before its count.
    orders = f.distinct().groupBy("_who").agg(F.count(F.lit(1)).alias("_orders"))
    seg = F.when(F.col("_orders") > 1, F.lit("Returning")).otherwise(F.lit("New"))
    return orders.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("count"))


def customer_lifetime_value(fact_sales: DataFrame) -> DataFrame:
    """Mean of each customer key's exact revenue, half-up to 2 decimals."""
    per = fact_sales.groupBy("customer_key").agg(F.sum(cents(MONEY)).alias("_c"))
    mean = ratio_half_up(F.sum("_c"), F.count(F.lit(1)), decimals=2, numerator_scale=2)
    return per.agg(F.coalesce(mean, F.lit(0.0)).alias("clv"))


def market_basket(fact_sales: DataFrame, dim_product: DataFrame, limit: int = 5) -> DataFrame:
    """The most frequent pairs of product descriptions on one invoice.

    A pair is two lines of an invoice with the first line's product key below
    the second's; it is oriented by description so (A, B) has one form.
    Lines are first counted per (invoice, product): a pair's line-pair count
    is the product of the two counts, so repeated lines never multiply rows
    and the self-join sees one row per distinct product of an invoice.
    """
    per = fact_sales.groupBy("invoice_id", "product_key").agg(F.count(F.lit(1)).alias("n"))
    a = per.select("invoice_id", F.col("product_key").alias("ka"), F.col("n").alias("na"))
    b = per.select("invoice_id", F.col("product_key").alias("kb"), F.col("n").alias("nb"))
    pairs = a.join(b, on="invoice_id", how="inner").filter(F.col("ka") < F.col("kb"))
    # Descriptions are long: attach them to the summed pairs, not to every pair of every invoice.
    summed = pairs.groupBy("ka", "kb").agg(F.sum(F.col("na") * F.col("nb")).alias("w"))
    first = dim_product.select(F.col("product_key").alias("ka"), F.col("product_description").alias("da"))
    second = dim_product.select(F.col("product_key").alias("kb"), F.col("product_description").alias("db"))
    named = summed.join(first, on="ka", how="inner").join(second, on="kb", how="inner")
    g = named.groupBy(F.least("da", "db").alias("item_a"), F.greatest("da", "db").alias("item_b")).agg(F.sum("w").alias("frequency"))
    return g.orderBy(F.col("frequency").desc(), F.col("item_a").asc_nulls_first(), F.col("item_b").asc_nulls_first()).limit(limit)


def inventory_status(fact_inventory: DataFrame, dim_product: DataFrame, limit: int = 10, signed_movements: bool = False) -> DataFrame:
    """Descriptions with the largest positive summed stock movement."""
    q = F.col("qty_change").cast("long")
    if signed_movements:
        q = F.when(F.col("movement_type") == "OUTWARD", -q).otherwise(q)
    per_key = fact_inventory.groupBy("product_key").agg(F.sum(q).alias("_s"))
    j = per_key.join(dim_product.select("product_key", "product_description"), on="product_key", how="inner")
    g = j.groupBy("product_description").agg(F.sum("_s").alias("current_stock")).filter(F.col("current_stock") > 0)
    return g.orderBy(F.col("current_stock").desc(), F.col("product_description").asc_nulls_first()).limit(limit)


def unshipped_orders(online: DataFrame, shipments: DataFrame) -> DataFrame:
    """Non-cancelled web invoices with no shipment, with their earliest order time."""
    open_orders = online.filter(~F.col("is_cancelled")).groupBy("invoice_id").agg(
        F.min("order_timestamp").alias("order_timestamp")
    )
    return open_orders.join(shipments.select("invoice_id"), on="invoice_id", how="left_anti")
