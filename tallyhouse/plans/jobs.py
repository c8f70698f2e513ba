"""Named jobs over a folder of landing tables.

Each job takes ``(spark, data_dir)``, builds what it needs from the landing
tables in that folder (``web_feed``, ``pos_feed``, ``warehouse_feed``,
``shipment_feed``, ``ingest_offsets``) and returns a lazy DataFrame.  Jobs
that maintain stored tables write under the session's shared folder
(``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import analytics as N
from tallyhouse.operators import audits as A
from tallyhouse.operators import insight as I
from tallyhouse.operators import cleanse as C
from tallyhouse.operators import clusters, cohorts, forecast
from tallyhouse.operators import reports as R
from tallyhouse.operators import scd as S
from tallyhouse.operators import star as G
from tallyhouse.plans.dashboard import StoredLake, dashboard_figures, lineage_tables
from tallyhouse.plans.layers import Lakehouse, Options
from tallyhouse.plans.pipeline import LakePaths, refresh_views, store_batch
from tallyhouse.schemas import DATE_PARTS, FEEDS
from tallyhouse.session import scratch_dir
from tallyhouse.sources import tables as T
from tallyhouse.sources.feeds import lines_after_offsets
from tallyhouse.streaming.revenue import daily_revenue as per_day

# Cut-off that splits the sales history into an earlier stored state and a
# later batch for the incremental Type 2 jobs.
SPLIT_TIME = datetime(2025, 7, 1)


def _lake(spark: SparkSession, data_dir: str, **options) -> Lakehouse:
    return Lakehouse(spark, data_dir, Options(**options))


# bronze ------------------------------------------------------------------

def bronze_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web order lines with a parsed event time and date parts."""
    return _lake(spark, data_dir).bronze("web")


def bronze_pos_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bill lines with a parsed event time and date parts."""
    return _lake(spark, data_dir).bronze("pos")


def bronze_warehouse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse movement lines with a parsed event time and date parts."""
    return _lake(spark, data_dir).bronze("warehouse")


def bronze_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment lines with a parsed ship time and date parts."""
    return _lake(spark, data_dir).bronze("shipments")


def event_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines of all four feeds whose event time cannot be parsed."""
    lake = _lake(spark, data_dir)
    out = None
    for name in FEEDS:
        r = lake.rejects(name)
        out = r if out is None else out.unionByName(r)
    return out


# silver ------------------------------------------------------------------

def silver_online_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed web order lines, one row per sale key."""
    return _lake(spark, data_dir).silver_plan("web")


def silver_pos_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed store bill lines, one row per sale key."""
    return _lake(spark, data_dir).silver_plan("pos")


def silver_warehouse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned warehouse movements, latest row per log."""
    return _lake(spark, data_dir).silver_plan("warehouse")


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned shipments, latest row per invoice."""
    return _lake(spark, data_dir).silver_plan("shipments")


# gold dimensions and facts -----------------------------------------------

def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension across web, store and warehouse systems."""
    return _lake(spark, data_dir).dim_product_plan()


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 customer dimension with the Unknown member."""
    return _lake(spark, data_dir).dim_customer_plan()


def dim_customer_feed_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension tracking the web feed's city, with normalised city and country."""
    return _lake(spark, data_dir, use_feed_city=True, normalize_city=True).dim_customer_plan()


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the days with sales (Sunday is the weekend)."""
    return _lake(spark, data_dir).dim_date


def dim_date_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free date dimension over sales and warehouse dates (Saturday and Sunday weekend)."""
    return _lake(spark, data_dir).dim_date_continuous


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact of both channels with as-of customer keys."""
    return _lake(spark, data_dir).fact_sales_plan()


def gold_fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory fact: warehouse movements with product and date keys."""
    return _lake(spark, data_dir).fact_inventory


def gold_fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment fact with the invoice's customer and delivery days."""
    return _lake(spark, data_dir).fact_shipments


def gold_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, orders and customers."""
    return R.kpi_summary(_lake(spark, data_dir).fact_sales)


def kpi_summary_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures without cancelled or returned lines."""
    return R.kpi_summary(_lake(spark, data_dir).fact_sales, exclude_cancelled=True)


def _stale_dimension(lake: Lakehouse) -> DataFrame:
    """Customer dimension as it stood before the split time."""
    early = lake.observations.filter(F.col("order_timestamp") < F.lit(SPLIT_TIME))
    return S.build_dim_customer(early, lake.options.bucket_unit)


def fact_sales_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact against a stale customer dimension, uncovered sales on the Unknown member."""
    lake = _lake(spark, data_dir)
    return G.build_fact_sales(
        lake.silver_online,
        lake.silver_pos,
        lake.silver_shipments,
        _stale_dimension(lake),
        lake.dim_product,
        unmatched="unknown",
    )


def point_in_time_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the customer version valid at its time."""
    lake = _lake(spark, data_dir)
    sales = G.sales_union(lake.silver_online, lake.silver_pos).select(
        "source_channel", "invoice_id", "product_id", "quantity", "order_timestamp", "customer_id"
    )
    keyed = S.point_in_time_keys(sales, lake.dim_customer, bucket_unit=lake.options.bucket_unit)
    return keyed.select("source_channel", "invoice_id", "product_id", "quantity", "order_timestamp", "customer_key")


def after_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations newer than the stored dimension's high-water mark."""
    lake = _lake(spark, data_dir)
    all_obs = S.customer_observations(lake.silver_online, lake.silver_pos, include_unknown=True)
    return S.after_watermark(all_obs, _stale_dimension(lake))


def scd2_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of the observations from the split time on."""
    lake = _lake(spark, data_dir)
    batch = lake.observations.filter(F.col("order_timestamp") >= F.lit(SPLIT_TIME))
    return S.scd2_changes(batch, lake.options.bucket_unit)


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged changes labelled against the stale stored dimension."""
    lake = _lake(spark, data_dir)
    staged = scd2_changes(spark, data_dir)
    return S.scd2_classify(staged, _stale_dimension(lake))


# reports -----------------------------------------------------------------

def revenue_trend_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest 12 (year, month) revenue groups, oldest first."""
    return R.revenue_trend(_lake(spark, data_dir).fact_sales, "month")


def revenue_trend_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest 12 (year, day-of-month) revenue groups, oldest first."""
    return R.revenue_trend(_lake(spark, data_dir).fact_sales, "day")


def revenue_trend_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest 12 calendar dates with sales, oldest first."""
    return R.revenue_trend(_lake(spark, data_dir).fact_sales, "date")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 product descriptions by revenue."""
    lake = _lake(spark, data_dir)
    return R.top_products(lake.fact_sales, lake.dim_product, 5)


def gross_margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus cost per product description and month."""
    lake = _lake(spark, data_dir)
    return R.gross_margin(lake.fact_sales_plan(), lake.dim_product)


def basket_size_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lines and distinct products per invoice, by channel and month."""
    return R.basket_sizes(_lake(spark, data_dir).fact_sales)


def city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 cities by revenue."""
    return R.city_sales(_lake(spark, data_dir).fact_sales, 10)


def avg_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days over all shipments."""
    return R.avg_delivery_days(_lake(spark, data_dir).fact_shipments)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over total absolute stock movement."""
    lake = _lake(spark, data_dir)
    return R.inventory_turnover(lake.fact_sales, lake.fact_inventory)


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month across years."""
    return R.seasonal_demand(_lake(spark, data_dir).fact_sales)


def sales_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sales channel."""
    return R.sales_channel_revenue(_lake(spark, data_dir).fact_sales)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versus Returning customer keys."""
    return R.customer_segments(_lake(spark, data_dir).fact_sales)


def customer_segments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versus Returning customers counted per person."""
    lake = _lake(spark, data_dir)
    return R.customer_segments(lake.fact_sales, lake.dim_customer, grain="customer_id")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per customer key."""
    return R.customer_lifetime_value(_lake(spark, data_dir).fact_sales)


def market_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 description pairs bought on the same invoice, over all invoices."""
    lake = _lake(spark, data_dir)
    return R.market_basket(lake.fact_sales, lake.dim_product, limit=5)


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 descriptions by summed stock movement as sent."""
    lake = _lake(spark, data_dir)
    return R.inventory_status(lake.fact_inventory, lake.dim_product, 10)


def inventory_status_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 descriptions by stock with outward movements subtracted."""
    lake = _lake(spark, data_dir)
    return R.inventory_status(lake.fact_inventory, lake.dim_product, 10, signed_movements=True)


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled web invoices without a shipment."""
    lake = _lake(spark, data_dir)
    return R.unshipped_orders(lake.silver_online, lake.silver_shipments)


# audits ------------------------------------------------------------------

def lineage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per table and layer, landing to gold."""
    return A.row_counts(lineage_tables(_lake(spark, data_dir)))


def lineage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows per layer (gold counts facts only)."""
    return A.lineage_funnel(lineage_stats(spark, data_dir))


def scd2_multi_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one version."""
    return A.scd2_multi_version(_lake(spark, data_dir).dim_customer)


def customer_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month who moved to another city, web customers included."""
    return A.customer_moves(_lake(spark, data_dir, use_feed_city=True, normalize_city=True).dim_customer)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of customers with more than one version."""
    return A.scd2_history(_lake(spark, data_dir).dim_customer)


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the Type 2 invariants per rule."""
    return A.scd2_integrity(_lake(spark, data_dir).dim_customer)


def unknown_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales on the Unknown customer, count and percentage."""
    return A.unknown_customer_share(_lake(spark, data_dir).fact_sales)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dimension key is missing."""
    lake = _lake(spark, data_dir)
    return A.orphan_keys(
        [
            ("fact_sales", "customer_key", lake.fact_sales, lake.dim_customer),
            ("fact_sales", "product_key", lake.fact_sales, lake.dim_product),
            ("fact_inventory", "product_key", lake.fact_inventory, lake.dim_product),
            ("fact_shipments", "customer_key", lake.fact_shipments, lake.dim_customer),
        ]
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing-to-silver data-quality funnel per feed."""
    lake = _lake(spark, data_dir)
    names = list(FEEDS)
    silver = {
        "web": lake.silver_online,
        "pos": lake.silver_pos,
        "warehouse": lake.silver_warehouse,
        "shipments": lake.silver_shipments,
    }
    return A.feed_quality(
        {n: lake.landing(n) for n in names},
        {n: lake.line_times(n).where("event_time IS NULL") for n in names},
        {n: lake.counted_bronze(n) for n in names},
        silver,
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness of landing lines per feed."""
    lake = _lake(spark, data_dir)
    return A.late_arrival({n: lake.counted_bronze(n) for n in FEEDS})


# analytics ---------------------------------------------------------------

def cancellation_rate_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share of web lines per country and month."""
    return N.cancellation_rate_by_country_month(_lake(spark, data_dir).silver_online)


def store_returns_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store returns per city and month."""
    return N.store_returns_by_city(_lake(spark, data_dir).silver_pos)


def stock_on_hand_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed stock per warehouse and product."""
    return N.stock_on_hand_by_warehouse(_lake(spark, data_dir).silver_warehouse)


def delivery_sla_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance per destination city."""
    return N.delivery_sla_by_city(_lake(spark, data_dir).fact_shipments)


def revenue_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and weekend revenue per city and month."""
    lake = _lake(spark, data_dir)
    return N.revenue_by_city_month(lake.fact_sales, lake.dim_date)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified customers per month."""
    lake = _lake(spark, data_dir)
    return N.approx_distinct_customers_by_month(lake.silver_online, lake.silver_pos)


def delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per country."""
    return N.delivery_days_quantiles(_lake(spark, data_dir).fact_shipments)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of sales lines."""
    return N.heavy_hitter_products(_lake(spark, data_dir).fact_sales)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets bought together on at least 1% of invoices."""
    lake = _lake(spark, data_dir)
    return N.frequent_itemsets(lake.fact_sales, lake.dim_product, 0.01)


def resume_after_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines of all feeds not yet covered by the previous run's markers."""
    lake = _lake(spark, data_dir)
    lines = None
    for name in FEEDS:
        part = lake.landing(name).select(F.lit(name).alias("feed"), "landing_file", "line_no", "landed_at")
        lines = part if lines is None else lines.unionByName(part)
    offsets = spark.read.parquet(os.path.join(data_dir, "ingest_offsets.parquet"))
    return lines_after_offsets(lines, offsets)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and channel as known when the month closed, against today's."""
    lake = _lake(spark, data_dir)
    closed = C.clean_online(I.landed_by_month_close(lake.silver_rows("web"), "InvoiceDate")).unionByName(
        C.clean_pos(I.landed_by_month_close(lake.silver_rows("pos"), "BillDate"))
    )
    return I.month_restatement(closed, lake.silver_plan("web").unionByName(lake.silver_plan("pos")))


def warehouse_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock from warehouse movements against the web shop's initial stock level, per product description."""
    lake = _lake(spark, data_dir)
    return I.stock_reconciliation(lake.fact_inventory, lake.silver_rows("web"), lake.dim_product)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per person over sales, returns and shipments of both channels."""
    lake = _lake(spark, data_dir)
    sightings = S.customer_observations(lake.silver_online_feed_city, lake.silver_pos, normalize_city=True)
    homes = S.build_dim_customer(sightings)
    return I.customer_profiles(lake.fact_sales, lake.fact_shipments, lake.dim_customer, lake.dim_product, homes)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's expected quantity and revenue of every product."""
    lake = _lake(spark, data_dir)
    return forecast.demand_forecast(lake.fact_sales, lake.dim_product)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identified customer with a segment by recency, frequency and spend."""
    lake = _lake(spark, data_dir)
    return clusters.customer_clusters(lake.fact_sales, lake.dim_customer)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers and revenue of each month's new customers, month by month."""
    lake = _lake(spark, data_dir)
    return cohorts.customer_cohorts(lake.fact_sales, lake.dim_customer)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales figures at every subtotal level of channel, city, year and month."""
    return cohorts.sales_cube(_lake(spark, data_dir).fact_sales)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts still in stock, with what is left of them and their age."""
    return I.stock_ageing(_lake(spark, data_dir).silver_warehouse)


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web lines with the cancellation that undoes each, and the revenue that remains."""
    return I.match_cancellations(C.conform_online(_lake(spark, data_dir).silver_rows("web")))


# stored tables -------------------------------------------------------------

def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and bytes per date partition of the stored sales fact."""
    path = os.path.join(scratch_dir(spark, "file-inventory"), "fact_sales")
    T.write_partitioned(_lake(spark, data_dir).fact_sales_plan(), path, DATE_PARTS, mode="overwrite")
    return T.file_inventory(spark, path)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every layer, expose the 15 reporting views and count their rows."""
    paths = LakePaths(scratch_dir(spark, "lakehouse"))
    store_batch(spark, data_dir, paths)
    names = refresh_views(spark, paths)
    return T.view_row_counts(spark, names)


def stored_lake_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lake once, then serve every dashboard figure from its tables."""
    paths = LakePaths(scratch_dir(spark, "lakehouse"))
    store_batch(spark, data_dir, paths)
    return dashboard_figures(StoredLake(spark, paths, data_dir))


def stock_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock per warehouse, product and day, stored partitioned by date."""
    levels = I.stock_levels(_lake(spark, data_dir).silver_warehouse)
    path = os.path.join(scratch_dir(spark, "stock-levels"), "stock_level_daily")
    T.write_partitioned(levels, path, ["stock_date"], mode="overwrite")
    return T.read_table(spark, path, schema=levels.schema).select(*levels.columns)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and exact revenue per sale date and channel, the batch form of the revenue stream."""
    lake = _lake(spark, data_dir)
    return per_day(lake.silver_plan("web").unionByName(lake.silver_plan("pos")))
