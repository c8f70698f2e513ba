"""Gold star schema: product and date dimensions and the three fact tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import date_key, parse_timestamp, strip_cancel_prefix, surrogate_key, timestamp_text
from tallyhouse.operators.dedup import dedup_smallest, keep_first, survivor_order
from tallyhouse.operators.scd import order_customer_keys
from tallyhouse.schemas import (
    DELIVERY_TIME_FORMATS,
    DIM_DATE_COLUMNS,
    FACT_INVENTORY_COLUMNS,
    FACT_SALES_COLUMNS,
    FACT_SHIPMENT_COLUMNS,
    UNKNOWN,
    UNKNOWN_CUSTOMER_KEY,
)

# Which system's description wins for a product, best first.
SOURCE_PRIORITY = ("WMS", "POS", "ERP")

# So many first characters of invoice, product and quantity help to deal out sales; a day of sales without a time would be one task otherwise.
KEY_START = 6


def product_candidates(online: DataFrame, pos: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Distinct (product_id, product_description, source_system) across the three systems."""
    erp = online.select("product_id", "product_description", F.lit("ERP").alias("source_system"))
    store = pos.select("product_id", "product_description", F.lit("POS").alias("source_system"))
    wms = warehouse.select("product_id", F.col("product_name").alias("product_description"), F.lit("WMS").alias("source_system"))
    return erp.unionByName(store).unionByName(wms).distinct()


def _priority():
    rank = F.lit(len(SOURCE_PRIORITY))
    for i, name in reversed(list(enumerate(SOURCE_PRIORITY))):
        rank = F.when(F.col("source_system") == name, F.lit(i)).otherwise(rank)
    return rank


def choose_products(candidates: DataFrame) -> DataFrame:
    """One row per product: the best source, then the smallest description."""
    ranked = candidates.withColumn("_p", _priority())
    best = dedup_smallest(
        ranked.select("product_id", "_p", "product_description", "source_system"),
        ["product_id"],
        [F.col("_p").asc(), F.col("product_description").asc_nulls_last()],
    )
    return best.select(
        surrogate_key("product_id").alias("product_key"), "product_id", "product_description", "source_system"
    )


def build_dim_product(online: DataFrame, pos: DataFrame, warehouse: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The product dimension; a stored dimension's rows compete as candidates too,
    so a description never flips with the order in which sources arrive."""
    cands = product_candidates(online, pos, warehouse)
    if stored is not None:
        cands = cands.unionByName(stored.select("product_id", "product_description", "source_system")).distinct()
    return choose_products(cands)


def _calendar(dates: DataFrame, weekend_days: Iterable[int]) -> DataFrame:
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.dayofweek(d).isin(list(weekend_days)).alias("is_weekend"),
    ).select(*DIM_DATE_COLUMNS)


# Spark's dayofweek numbers Sunday 1 through Saturday 7.
SUNDAY, SATURDAY = 1, 7


def build_dim_date(sales: Iterable[DataFrame], weekend_days: Iterable[int] = (SUNDAY,)) -> DataFrame:
    """One row per calendar date on which a sale happened."""
    frames = [s.select(F.to_date("order_timestamp").alias("full_date")) for s in sales]
    dates = frames[0]
    for f in frames[1:]:
        dates = dates.unionByName(f)
    return _calendar(dates.filter(F.col("full_date").isNotNull()).distinct(), weekend_days)


def build_dim_date_continuous(timestamps: Iterable[DataFrame], weekend_days: Iterable[int] = (SATURDAY, SUNDAY)) -> DataFrame:
    """Every date from the earliest to the latest input time, gaps filled.

    Each frame holds one timestamp column.  Only the global minimum and maximum
    are aggregated; the spine is generated with ``sequence`` and ``explode``,
    so its size is the span in days, independent of the data volume.
    """
    frames = [t.select(F.to_date(t.columns[0]).alias("d")) for t in timestamps]
    dates = frames[0]
    for f in frames[1:]:
        dates = dates.unionByName(f)
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    return _calendar(spine, weekend_days)


def sales_union(online: DataFrame, pos: DataFrame) -> DataFrame:
    """Both channels' silver sales in one frame."""
    return online.unionByName(pos)


def sales_key(invoice: Column, separator: str = "") -> Column:
    """Hash of invoice (without its cancel prefix), product, quantity and time of a sale."""
    parts = [invoice, F.col("product_id"), F.col("quantity").cast("string"), timestamp_text("order_timestamp")]
    joined = parts[:1]
    for part in parts[1:]:
        joined += [F.lit(separator), part]
    return F.md5(F.concat(*joined))


def build_fact_sales(
    online: DataFrame,
    pos: DataFrame,
    shipments: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    unmatched: str = "drop",
    key_separator: str = "",
) -> DataFrame:
    """The sales fact of both channels.

    ``sales_key`` hashes invoice, product, quantity and time.  The customer
    key is the version valid at the sale (as-of join); with
    ``unmatched="unknown"`` a sale that no version covers takes the Unknown
    member instead of being dropped.  The city falls back to the shipment's
    city of the invoice, then ``Unknown``.
    """
    sales = sales_union(online, pos).withColumn("invoice_id", strip_cancel_prefix("invoice_id"))
    # Customer and shipment are the same for all lines of an order, so they are looked up once per order.
    order = ["invoice_id", "customer_id", "order_timestamp"]
    ship_city = shipments.select("invoice_id", F.col("city").alias("_ship_city"))
    orders = order_customer_keys(sales.select(*order).distinct(), dim_customer).join(ship_city, on="invoice_id", how="left")
    same_order = reduce(and_, [F.col(f"s.{c}").eqNullSafe(F.col(f"o.{c}")) for c in order])
    keyed = sales.alias("s").join(orders.alias("o"), same_order, "left").select("s.*", "customer_key", "_ship_city")
    if unmatched == "unknown":
        keyed = keyed.withColumn("customer_key", F.coalesce("customer_key", F.lit(UNKNOWN_CUSTOMER_KEY).cast("long")))
    elif unmatched == "drop":
        keyed = keyed.filter(F.col("customer_key").isNotNull())
    else:
        raise ValueError("unmatched must be 'drop' or 'unknown'")
    products = dim_product.select("product_id", "product_key")
    needs_city = F.col("city").isNull() | (F.col("city") == UNKNOWN)
    facts = keyed.join(products, on="product_id", how="inner").withColumn(
        "city", F.when(needs_city, F.coalesce("_ship_city", F.lit(UNKNOWN))).otherwise(F.col("city"))
    )
    # Sales of one key agree in their second and in how invoice, product and quantity begin.  Dealt by
    # these, the lines of an order stay together, and the key itself is made only where they arrive.
    parts = [F.col("invoice_id"), F.lit(key_separator), F.col("product_id"), F.lit(key_separator), F.col("quantity").cast("string")]
    near = {"_second": F.date_trunc("second", F.col("order_timestamp")), "_begins": F.substring(F.concat(*parts), 1, KEY_START)}
    carried = [c for c in FACT_SALES_COLUMNS if c not in ("sales_key", "date_key")]
    dealt = facts.select(*carried, "product_id", "order_timestamp", *[c.alias(name) for name, c in near.items()]).repartition(*near)
    keys = {"sales_key": sales_key(F.col("invoice_id"), key_separator), "date_key": date_key("order_timestamp")}
    out = dealt.withColumns(keys).select(*FACT_SALES_COLUMNS, *near)
    return keep_first(out, [*near, "sales_key"], survivor_order(out.drop(*near), ["sales_key"])).select(*FACT_SALES_COLUMNS)


def build_fact_inventory(warehouse: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Warehouse movements with product and date keys (inner match on product)."""
    products = dim_product.select("product_id", "product_key")
    j = warehouse.join(products, on="product_id", how="inner")
    return j.select(
        "log_id",
        "product_key",
        date_key("log_timestamp").alias("date_key"),
        "movement_type",
        "qty_change",
        "warehouse_id",
        "supplier",
        "weight_kg",
        "year",
        "month",
        "day",
    ).select(*FACT_INVENTORY_COLUMNS)


def build_fact_shipments(shipments: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Shipments with the customer of their invoice and the delivery time in days.

    The customer is the smallest key among the invoice's sales (aggregated to
    one row per invoice before the join, so nothing fans out), else the
    Unknown member.  ``delivery_days`` counts midnights crossed.  Of shipments
    whose invoice numbers are equal without their cancel prefix, the latest stays.
    """
    per_invoice = fact_sales.groupBy("invoice_id").agg(F.min("customer_key").alias("_ck"))
    s = keep_first(
        shipments.withColumn("invoice_id", strip_cancel_prefix("invoice_id")),
        ["invoice_id"],
        [F.col("ship_timestamp").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ("delivery_timestamp", "city", "country")]],
    )
    delivered = parse_timestamp("delivery_timestamp", DELIVERY_TIME_FORMATS, trim=False)
    j = s.join(per_invoice, on="invoice_id", how="left").withColumn("_delivered", delivered)
    return j.select(
        "invoice_id",
        F.coalesce("_ck", F.lit(UNKNOWN_CUSTOMER_KEY).cast("long")).alias("customer_key"),
        date_key("_delivered").alias("date_key"),
        "ship_timestamp",
        F.col("_delivered").alias("delivery_timestamp"),
        F.datediff(F.to_date("_delivered"), F.to_date("ship_timestamp")).cast("long").alias("delivery_days"),
        "city",
        "country",
        "year",
        "month",
        "day",
    ).select(*FACT_SHIPMENT_COLUMNS)
