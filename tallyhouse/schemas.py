"""Column lists, event-time columns and timestamp formats of every table."""

from __future__ import annotations

from dataclasses import dataclass

# Landing columns that every feed carries after its business columns.
LANDING_COLUMNS = ("landing_file", "line_no", "landed_at")

# Formats an event time may arrive in, tried in this order; the first one
# that matches the whole trimmed text as a real calendar time wins.
EVENT_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "yyyy/MM/dd",
    "MMM d, yyyy",
)

# Formats accepted for a carrier's delivery time when the shipment fact is built.
DELIVERY_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss[.SSSSSS]", "yyyy-MM-dd")

DATE_PARTS = ("year", "month", "day")


@dataclass(frozen=True)
class Feed:
    """A landing feed: its short name, stored table name and columns."""

    name: str
    table: str
    columns: tuple[str, ...]
    event_time: str

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.columns + LANDING_COLUMNS


WEB = Feed(
    "web",
    "web_feed",
    (
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
        "UnitPrice", "CustomerID", "Country", "City", "Cost_Price",
        "Initial_Stock_Level", "Delivery_Date",
    ),
    "InvoiceDate",
)

POS = Feed(
    "pos",
    "pos_feed",
    (
        "BillNo", "ItemCode", "ProductName", "Qty", "BillDate", "Rate",
        "LoyaltyID", "Nation", "StoreCity", "BuyPrice", "StockAtHand",
        "PayMode", "CashierID", "ShopTaxRate",
    ),
    "BillDate",
)

WAREHOUSE = Feed(
    "warehouse",
    "warehouse_feed",
    (
        "LogID", "WarehouseCode", "SKU_ID", "Item_Name", "BatchNo",
        "MovementType", "Quantity_Change", "EventDate", "SupplierName",
        "CountryOfOrigin", "PackageWeight_kg", "StorageTemp_C", "BinLocation",
    ),
    "EventDate",
)

SHIPMENTS = Feed(
    "shipments",
    "shipment_feed",
    (
        "invoice_id", "order_timestamp", "ship_timestamp", "delivery_timestamp",
        "city", "country",
    ),
    "ship_timestamp",
)

FEEDS = {f.name: f for f in (WEB, POS, WAREHOUSE, SHIPMENTS)}

# Silver sales schema shared by both channels.
SALES_COLUMNS = (
    "invoice_id", "product_id", "product_description", "quantity",
    "order_timestamp", "unit_price", "customer_id", "country",
    "source_channel", "total_amount", "cost_price", "is_cancelled", "city",
    "year", "month", "day",
)
SALES_KEY = ("invoice_id", "product_id", "quantity", "order_timestamp")

WAREHOUSE_COLUMNS = (
    "log_id", "warehouse_id", "product_id", "product_name", "batch_id",
    "movement_type", "qty_change", "log_timestamp", "supplier", "weight_kg",
    "year", "month", "day",
)

SHIPMENT_COLUMNS = (
    "invoice_id", "ship_timestamp", "delivery_timestamp", "city", "country",
    "year", "month", "day",
)

DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_description", "source_system")

DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "city", "country", "source", "valid_from",
    "valid_to", "is_current",
)

DIM_DATE_COLUMNS = ("date_key", "full_date", "day", "month", "year", "is_weekend")

FACT_SALES_COLUMNS = (
    "sales_key", "invoice_id", "customer_key", "product_key", "date_key",
    "quantity", "unit_price", "cost_price", "total_amount", "source_channel",
    "is_cancelled", "city", "year", "month", "day",
)

FACT_INVENTORY_COLUMNS = (
    "log_id", "product_key", "date_key", "movement_type", "qty_change",
    "warehouse_id", "supplier", "weight_kg", "year", "month", "day",
)

FACT_SHIPMENT_COLUMNS = (
    "invoice_id", "customer_key", "date_key", "ship_timestamp",
    "delivery_timestamp", "delivery_days", "city", "country", "year", "month",
    "day",
)

KPI_COLUMNS = ("total_revenue", "total_orders", "total_customers")

# Sentinels for missing members.
UNKNOWN = "Unknown"
UNKNOWN_DESCRIPTION = "UNKNOWN"
UNKNOWN_CUSTOMER_KEY = 0
START_OF_TIME = "1900-01-01 00:00:00"

# Spark DDL of the silver tables, for empty frames when a table is not stored yet.
SILVER_DDL = {
    "web": (
        "invoice_id string, product_id string, product_description string, quantity int, "
        "order_timestamp timestamp_ntz, unit_price double, customer_id string, country string, "
        "source_channel string, total_amount double, cost_price double, is_cancelled boolean, city string, "
        "year int, month int, day int"
    ),
    "warehouse": (
        "log_id string, warehouse_id string, product_id string, product_name string, batch_id string, "
        "movement_type string, qty_change int, log_timestamp timestamp_ntz, supplier string, weight_kg double, "
        "year int, month int, day int"
    ),
    "shipments": (
        "invoice_id string, ship_timestamp timestamp_ntz, delivery_timestamp string, city string, country string, "
        "year int, month int, day int"
    ),
}
SILVER_DDL["pos"] = SILVER_DDL["web"]

# Spark DDL of the gold tables that reports read.
GOLD_DDL = {
    "dim_product": "product_key long, product_id string, product_description string, source_system string",
    "dim_customer": (
        "customer_key long, customer_id string, city string, country string, source string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    ),
    "fact_sales": (
        "sales_key string, invoice_id string, customer_key long, product_key long, date_key int, quantity int, "
        "unit_price double, cost_price double, total_amount double, source_channel string, is_cancelled boolean, "
        "city string, year int, month int, day int"
    ),
    "fact_inventory": (
        "log_id string, product_key long, date_key int, movement_type string, qty_change int, warehouse_id string, "
        "supplier string, weight_kg double, year int, month int, day int"
    ),
    "fact_shipments": (
        "invoice_id string, customer_key long, date_key int, ship_timestamp timestamp_ntz, "
        "delivery_timestamp timestamp_ntz, delivery_days long, city string, country string, year int, month int, day int"
    ),
    "kpi_summary": "total_revenue double, total_orders long, total_customers long",
}
