"""Hand-built landing lines for rule tests.

Every value here is made up for the tests; rows are given as dicts of the
business columns and completed with landing columns.
"""

from __future__ import annotations

from datetime import datetime

from tallyhouse.schemas import FEEDS
from tallyhouse.sources.feeds import feed_schema

LANDED = datetime(2025, 12, 31, 0, 0, 0)


def make_feed(spark, feed: str, rows: list[dict], landing_file: str | None = None):
    f = FEEDS[feed]
    out = []
    for i, r in enumerate(rows, start=1):
        values = [r.get(c) for c in f.columns]
        values += [r.get("landing_file", landing_file or f"{feed}/test.csv"), r.get("line_no", i), r.get("landed_at", LANDED)]
        out.append(tuple(values))
    return spark.createDataFrame(out, feed_schema(f))


def empty_feeds(spark) -> dict:
    return {name: make_feed(spark, name, []) for name in FEEDS}


def web(invoice, code, qty, ts, price, customer, description="WIDGET", country="Norland", city="Port Alder", **extra):
    row = {
        "InvoiceNo": invoice, "StockCode": code, "Description": description, "Quantity": qty,
        "InvoiceDate": ts, "UnitPrice": price, "CustomerID": customer, "Country": country, "City": city,
        "Cost_Price": "1.00", "Initial_Stock_Level": "100", "Delivery_Date": ts,
    }
    row.update(extra)
    return row


def pos(bill, item, qty, ts, rate, loyalty, city="Gransby", name="LAMP", nation="Estavia", **extra):
    row = {
        "BillNo": bill, "ItemCode": item, "ProductName": name, "Qty": qty, "BillDate": ts, "Rate": rate,
        "LoyaltyID": loyalty, "Nation": nation, "StoreCity": city, "BuyPrice": "1.00", "StockAtHand": "10",
        "PayMode": "CASH", "CashierID": "STAFF_101", "ShopTaxRate": "0.05",
    }
    row.update(extra)
    return row


def wh(log, sku, movement, qty, day, name="LAMP", **extra):
    row = {
        "LogID": log, "WarehouseCode": "WH-1", "SKU_ID": sku, "Item_Name": name, "BatchNo": "BATCH-2025-001",
        "MovementType": movement, "Quantity_Change": qty, "EventDate": day, "SupplierName": "S",
        "CountryOfOrigin": "X", "PackageWeight_kg": "1.0", "StorageTemp_C": "20.0", "BinLocation": "AISLE-1-A1",
    }
    row.update(extra)
    return row


def ship(invoice, ship_ts, delivered, city="Dunmere", country="Norland", **extra):
    row = {
        "invoice_id": invoice, "order_timestamp": ship_ts, "ship_timestamp": ship_ts,
        "delivery_timestamp": delivered, "city": city, "country": country,
    }
    row.update(extra)
    return row
