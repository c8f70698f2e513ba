"""Operational breakdowns and sketch-based estimates over silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cents, exact_money_sum, ratio_half_up
from tallyhouse.schemas import UNKNOWN


def cancellation_rate_by_country_month(online: DataFrame) -> DataFrame:
    """Share of web sale lines that are cancellations, per country and month."""
    g = online.groupBy("country", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_cancelled")).alias("cancelled_lines")
    )
    return g.withColumn("cancel_rate", F.col("cancelled_lines") / F.col("lines"))


def store_returns_by_city(pos: DataFrame) -> DataFrame:
    """Returned lines and returned amount per store city and month."""
    ret = F.col("is_cancelled")
    return pos.groupBy("city", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ret).alias("returned_lines"),
        F.coalesce(F.sum(F.when(ret, cents("total_amount"))) / F.lit(100.0), F.lit(0.0)).alias("returned_amount"),
    )


def stock_on_hand_by_warehouse(warehouse: DataFrame) -> DataFrame:
    """Net signed stock per warehouse and product, with the last movement time."""
    q = F.col("qty_change").cast("long")
    signed = F.when(F.col("movement_type") == "OUTWARD", -q).otherwise(q)
    return warehouse.groupBy("warehouse_id", "product_id").agg(
        F.sum(signed).alias("net_stock"),
        F.count(F.lit(1)).alias("movements"),
        F.max("log_timestamp").alias("last_movement"),
    )


def delivery_sla_by_city(fact_shipments: DataFrame) -> DataFrame:
    """Shipments, deliveries, mean (half-up, 2 decimals) and longest delivery per city."""
    d = F.col("delivery_days")
    return fact_shipments.groupBy("city").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(d).alias("delivered"),
        ratio_half_up(F.sum(d), F.count(d)).alias("avg_delivery_days"),
        F.max(d).alias("max_delivery_days"),
    )


def revenue_by_city_month(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, orders and weekend revenue per sales city and month."""
    days = dim_date.select("date_key", "is_weekend")
    j = fact_sales.join(days, on="date_key", how="inner")
    weekend_cents = F.sum(F.when(F.col("is_weekend"), cents("total_amount")).otherwise(F.lit(0)))
    return j.groupBy("city", "year", "month").agg(
        exact_money_sum("total_amount").alias("revenue"),
        F.countDistinct("invoice_id").alias("orders"),
        (weekend_cents / F.lit(100.0)).alias("weekend_revenue"),
    )


def approx_distinct_customers_by_month(online: DataFrame, pos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of identified customers per month.

    ``rsd`` is the relative standard deviation of the sketch; 1% keeps every
    estimate well inside a 5% error band while each partial sketch stays a
    few kilobytes, however many customers there are.
    """
    rows = online.select("year", "month", "customer_id").unionByName(pos.select("year", "month", "customer_id"))
    known = F.when(F.col("customer_id") != UNKNOWN, F.col("customer_id"))
    return rows.groupBy("year", "month").agg(F.approx_count_distinct(known, rsd).cast("double").alias("est_customers"))


def delivery_days_quantiles(fact_shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of delivery days per country (Greenwald-Khanna sketch).

    With ``accuracy`` 10,000 the rank error is at most n / 10,000, well inside
    1% of the count.
    """
    d = fact_shipments.filter(F.col("delivery_days").isNotNull())
    return d.groupBy("country").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("delivery_days", 0.5, accuracy).cast("long").alias("p50_days"),
        F.percentile_approx("delivery_days", 0.9, accuracy).cast("long").alias("p90_days"),
    )


def heavy_hitter_products(fact_sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all sales lines, with their share.

    Counting per product is a hash aggregate combined on the map side, whose
    state is one row per product of the (fixed-size) catalog, so the exact
    count costs no more than a sketch here and the shares carry no error.
    The total is an uncorrelated scalar subquery.
    """
    total = fact_sales.agg(F.count(F.lit(1)).alias("n")).scalar()
    per = fact_sales.groupBy("product_key").agg(F.count(F.lit(1)).alias("c"))
    share = F.col("c") / total
    return per.filter(share >= F.lit(min_share)).select("product_key", share.alias("est_share"))


def frequent_itemsets(fact_sales: DataFrame, dim_product: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every set of products found together on at least ``min_support`` of invoices.

    Baskets are the distinct products of each invoice.  Spark ML's parallel
    FP-growth mines them: conditional pattern bases are sharded by item across
    executors, so no basket or candidate list is gathered in one place.  The
    threshold is applied as a count: ceil(min_support * baskets).
    """
    from pyspark.ml.fpm import FPGrowth

    lines = fact_sales.select("invoice_id", "product_key").join(
        dim_product.select("product_key", "product_id"), on="product_key", how="inner"
    )
    baskets = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.collect_set("product_id").alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    total = baskets.agg(F.count(F.lit(1))).scalar()
    need = F.ceil(total * F.lit(min_support))
    sets = model.freqItemsets
    return sets.filter(F.col("freq") >= need).select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("long").alias("support_count")
    )

