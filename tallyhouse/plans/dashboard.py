"""Dashboard reports served from a lake that is already stored.

:class:`StoredLake` offers the stored tables under the names that
:class:`~tallyhouse.plans.layers.Lakehouse` uses, so a report runs on either;
reading a stored table derives and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import audits as A
from tallyhouse.operators import reports as R
from tallyhouse.operators.bronze import line_times
from tallyhouse.plans.pipeline import LakePaths
from tallyhouse.schemas import FEEDS, GOLD_DDL, SILVER_DDL
from tallyhouse.sources.feeds import read_feed_table
from tallyhouse.sources.tables import has_data, read_table


@dataclass(frozen=True)
class StoredLake:
    """The tables stored under ``paths``; ``data_dir`` holds the landing tables, read only to count them."""

    spark: SparkSession
    paths: LakePaths
    data_dir: str

    def landing(self, feed: str) -> DataFrame:
        return read_feed_table(self.spark, self.data_dir, feed)

    def bronze(self, feed: str) -> DataFrame | None:
        """A feed's bronze table, ``None`` while nothing is stored."""
        path = self.paths.bronze(feed)
        return read_table(self.spark, path) if has_data(self.spark, path) else None

    counted_bronze = bronze

    def line_times(self, feed: str) -> DataFrame:
        return line_times(self.landing(feed), feed)

    def silver(self, feed: str) -> DataFrame:
        return read_table(self.spark, self.paths.silver(feed), schema=SILVER_DDL[feed])

    silver_online = property(lambda self: self.silver("web"))
    silver_pos = property(lambda self: self.silver("pos"))
    silver_warehouse = property(lambda self: self.silver("warehouse"))
    silver_shipments = property(lambda self: self.silver("shipments"))

    def gold(self, table: str) -> DataFrame:
        return read_table(self.spark, self.paths.gold(table), schema=GOLD_DDL[table])

    dim_product = property(lambda self: self.gold("dim_product"))
    dim_customer = property(lambda self: self.gold("dim_customer"))
    fact_sales = property(lambda self: self.gold("fact_sales"))
    fact_inventory = property(lambda self: self.gold("fact_inventory"))
    fact_shipments = property(lambda self: self.gold("fact_shipments"))
    kpi_summary = property(lambda self: self.gold("kpi_summary"))


def lineage_tables(lake) -> list[tuple[str, str, DataFrame | None]]:
    """Layer, label and rows of each table in the lineage view."""
    landing_names = {"web": "Online Retail", "pos": "POS Billing", "warehouse": "Warehouse", "shipments": "Shipments"}
    stored_names = {"web": "Retail", "pos": "POS", "warehouse": "WH", "shipments": "Ship"}
    silver = dict(zip(FEEDS, (lake.silver_online, lake.silver_pos, lake.silver_warehouse, lake.silver_shipments)))
    tables = [
        ("Landing", f"{label} (Landing)", lake.line_times(feed))
        for feed, label in landing_names.items()
    ]
    tables += [("Bronze", f"{label} (Bronze)", lake.counted_bronze(feed)) for feed, label in stored_names.items()]
    tables += [("Silver", f"{label} (Silver)", silver[feed]) for feed, label in stored_names.items()]
    gold = ("dim_product", "dim_customer", "fact_sales", "fact_inventory")
    return tables + [("Gold", f"{name} (Gold)", getattr(lake, name)) for name in gold]


def _figures(report: str, rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """A report as one row per figure: its name, key values as text, measure and value."""
    item = F.array(*[F.col(k).cast("string") for k in keys]).cast("array<string>")
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return rows.select(F.lit(report).alias("report"), item.alias("item"), F.inline(figures))


def dashboard_figures(lake: StoredLake) -> DataFrame:
    """Every figure of the dashboard's reports: ``report, item, measure, value``."""
    sales, stock, products = lake.fact_sales, lake.fact_inventory, lake.dim_product
    reports = [
        ("gold_kpi_summary", lake.kpi_summary, [], ["total_revenue", "total_orders", "total_customers"]),
        ("revenue_trend_month", R.revenue_trend(sales, "month"), ["year", "month"], ["revenue"]),
        ("top_products", R.top_products(sales, products), ["product_description"], ["total_quantity", "total_revenue"]),
        ("city_sales", R.city_sales(sales), ["city"], ["revenue"]),
        ("avg_delivery_days", R.avg_delivery_days(lake.fact_shipments), [], ["avg_delivery_days"]),
        ("inventory_turnover", R.inventory_turnover(sales, stock), [], ["turnover_ratio"]),
        ("seasonal_demand", R.seasonal_demand(sales), ["month"], ["revenue"]),
        ("customer_segments", R.customer_segments(sales), ["segment"], ["count"]),
        ("customer_lifetime_value", R.customer_lifetime_value(sales), [], ["clv"]),
        ("market_basket", R.market_basket(sales, products), ["item_a", "item_b"], ["frequency"]),
        ("sales_channel_revenue", R.sales_channel_revenue(sales), ["source_channel"], ["revenue"]),
        ("inventory_status", R.inventory_status(stock, products), ["product_description"], ["current_stock"]),
        ("lineage_stats", A.row_counts(lineage_tables(lake)), ["name"], ["count"]),
    ]
    return reduce(DataFrame.unionByName, [_figures(*report) for report in reports])
