"""Silver: type, trim and conform bronze rows, then keep one row per business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    blank_to,
    clean_customer_id,
    lenient_double,
    lenient_int,
    round_money,
    strict_int,
    strip_cancel_prefix,
    upper_trim,
)
from tallyhouse.operators.bronze import add_date_parts
from tallyhouse.operators.dedup import dedup_smallest
from tallyhouse.schemas import SALES_KEY, UNKNOWN, UNKNOWN_DESCRIPTION


def _total(qty: str, price: str):
    return round_money(F.col(qty).cast("decimal(12,0)") * F.col(price).try_cast("decimal(20,6)"))


def conform_online(bronze: DataFrame, use_feed_city: bool = False) -> DataFrame:
    """Web order lines in the silver sales schema, before deduplication.

    A ``C`` prefix marks a cancellation twin: it is stripped from the id and
    flagged; a lower-case ``c`` is stripped but not flagged.  Quantities must
    be whole numbers; a bad value drops only its row.  The feed's own city is
    ignored (``Unknown``) unless ``use_feed_city`` is set.
    """
    projected = bronze.select(
        strip_cancel_prefix("InvoiceNo").alias("invoice_id"),
        upper_trim("StockCode").alias("product_id"),
        blank_to(upper_trim("Description"), UNKNOWN_DESCRIPTION).alias("product_description"),
        strict_int("Quantity").alias("quantity"),
        F.col("InvoiceDate").alias("order_timestamp"),
        lenient_double("UnitPrice").alias("unit_price"),
        clean_customer_id("CustomerID", UNKNOWN).alias("customer_id"),
        F.trim("Country").alias("country"),
        F.lit("Online").alias("source_channel"),
        lenient_double("Cost_Price").alias("cost_price"),
        F.trim("InvoiceNo").startswith("C").alias("is_cancelled"),
        (F.trim("City") if use_feed_city else F.lit(UNKNOWN)).alias("city"),
    )
    kept = projected.filter(
        (F.col("invoice_id") != "") & (F.col("unit_price") > 0) & F.col("quantity").isNotNull()
    )
    return _sales_shape(kept)


def conform_pos(bronze: DataFrame) -> DataFrame:
    """Store bill lines in the silver sales schema, before deduplication.

    Quantities and prices are read leniently ('3.0' is 3); garbage gives NULL
    and drops the row.  A negative quantity is a return and is flagged.
    """
    projected = bronze.select(
        F.trim("BillNo").alias("invoice_id"),
        upper_trim("ItemCode").alias("product_id"),
        blank_to(upper_trim("ProductName"), UNKNOWN_DESCRIPTION).alias("product_description"),
        lenient_int("Qty").alias("quantity"),
        F.col("BillDate").alias("order_timestamp"),
        lenient_double("Rate").alias("unit_price"),
        clean_customer_id("LoyaltyID", UNKNOWN).alias("customer_id"),
        F.trim("Nation").alias("country"),
        F.lit("Store").alias("source_channel"),
        lenient_double("BuyPrice").alias("cost_price"),
        F.trim("StoreCity").alias("city"),
    ).withColumn("is_cancelled", F.col("quantity") < 0)
    kept = projected.filter(
        (F.col("invoice_id") != "") & (F.col("unit_price") > 0) & F.col("quantity").isNotNull()
    )
    return _sales_shape(kept)


def _sales_shape(df: DataFrame) -> DataFrame:
    df = df.withColumn("total_amount", _total("quantity", "unit_price"))
    df = add_date_parts(df, "order_timestamp")
    return df.select(
        "invoice_id", "product_id", "product_description", "quantity", "order_timestamp",
        "unit_price", "customer_id", "country", "source_channel", "total_amount",
        "cost_price", "is_cancelled", "city", "year", "month", "day",
    )


def dedup_sales(df: DataFrame) -> DataFrame:
    """One row per sale key; the survivor is the smallest by the other columns.

    Rows are dealt by order rather than by line: lines of an order have much in
    common, so they take less room side by side, here and in the stored table.
    """
    return dedup_smallest(df.repartition("invoice_id", "order_timestamp"), SALES_KEY)


def clean_online(bronze: DataFrame, use_feed_city: bool = False) -> DataFrame:
    """Silver ``online_retail`` from bronze web order rows."""
    return dedup_sales(conform_online(bronze, use_feed_city))


def clean_pos(bronze: DataFrame) -> DataFrame:
    """Silver ``pos_billing`` from bronze store bill rows."""
    return dedup_sales(conform_pos(bronze))


def conform_warehouse(bronze: DataFrame) -> DataFrame:
    """Warehouse movements renamed and typed; logs without a SKU are dropped.

    The SKU filter runs before deduplication, so a log re-sent without a SKU
    keeps its earlier row.  Quantities keep the sign they were sent with.
    """
    projected = bronze.select(
        F.col("LogID").alias("log_id"),
        F.col("WarehouseCode").alias("warehouse_id"),
        upper_trim("SKU_ID").alias("product_id"),
        upper_trim("Item_Name").alias("product_name"),
        F.col("BatchNo").alias("batch_id"),
        upper_trim("MovementType").alias("movement_type"),
        strict_int("Quantity_Change").alias("qty_change"),
        F.col("EventDate").alias("log_timestamp"),
        F.col("SupplierName").alias("supplier"),
        lenient_double("PackageWeight_kg").alias("weight_kg"),
    )
    kept = projected.filter(
        F.col("product_id").isNotNull() & (F.col("product_id") != "") & F.col("qty_change").isNotNull()
    )
    return add_date_parts(kept, "log_timestamp")


def dedup_warehouse(df: DataFrame) -> DataFrame:
    """One row per log: the latest movement time, ties to the smallest row."""
    return dedup_smallest(df, ["log_id"], [F.col("log_timestamp").desc_nulls_last()])


def clean_warehouse(bronze: DataFrame) -> DataFrame:
    """Silver ``warehouse_logs`` from bronze warehouse rows."""
    return dedup_warehouse(conform_warehouse(bronze))


def conform_shipments(bronze: DataFrame) -> DataFrame:
    """Shipment events with a normalised invoice id; the delivery time stays text."""
    projected = bronze.select(
        strip_cancel_prefix("invoice_id").alias("invoice_id"),
        F.col("ship_timestamp"),
        F.col("delivery_timestamp"),
        F.trim("city").alias("city"),
        F.trim("country").alias("country"),
    )
    return add_date_parts(projected, "ship_timestamp")


def dedup_shipments(df: DataFrame) -> DataFrame:
    """One row per invoice: the latest shipment, ties to the smallest row."""
    return dedup_smallest(df, ["invoice_id"], [F.col("ship_timestamp").desc_nulls_last()])


def clean_shipments(bronze: DataFrame) -> DataFrame:
    """Silver ``shipments`` from bronze shipment rows."""
    return dedup_shipments(conform_shipments(bronze))
