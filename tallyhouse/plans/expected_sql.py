"""Expected results as SQL (DuckDB dialect): what the jobs in :mod:`jobs` return.

The tests run these statements over the same landing tables, registered as
views under their table names, and compare the results with the Spark jobs.
Shared layers are common table expressions, so each statement is standalone.
"""

from __future__ import annotations


def _parse(col: str) -> str:
    """Event-time parse: first wholly matching format of the trimmed text."""
    t = f"trim({col})"
    fmts = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d", "%d-%m-%Y", "%Y/%m/%d", "%b %d, %Y"]
    return "coalesce(" + ", ".join(f"try_strptime({t}, '{f}')" for f in fmts) + ")"


def _ymd(ts: str) -> str:
    return (
        f"CAST(year({ts}) AS INTEGER) AS year, CAST(month({ts}) AS INTEGER) AS month, "
        f"CAST(day({ts}) AS INTEGER) AS day"
    )


def _bronze(table: str, cols: list[str], event: str) -> str:
    sel = ", ".join("_ts AS " + c if c == event else c for c in cols)
    return (
        f"SELECT {sel}, landing_file, line_no, landed_at, {_ymd('_ts')} FROM "
        f"(SELECT *, {_parse(event)} AS _ts FROM (SELECT DISTINCT * FROM {table})) WHERE _ts IS NOT NULL"
    )


def _rejects(table: str, feed: str, event: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, landing_file, line_no, {event} AS raw_event_time FROM "
        f"(SELECT DISTINCT * FROM {table}) WHERE {_parse(event)} IS NULL"
    )


WEB_COLS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
    "Country", "City", "Cost_Price", "Initial_Stock_Level", "Delivery_Date",
]
POS_COLS = [
    "BillNo", "ItemCode", "ProductName", "Qty", "BillDate", "Rate", "LoyaltyID", "Nation", "StoreCity",
    "BuyPrice", "StockAtHand", "PayMode", "CashierID", "ShopTaxRate",
]
WH_COLS = [
    "LogID", "WarehouseCode", "SKU_ID", "Item_Name", "BatchNo", "MovementType", "Quantity_Change",
    "EventDate", "SupplierName", "CountryOfOrigin", "PackageWeight_kg", "StorageTemp_C", "BinLocation",
]
SHIP_COLS = ["invoice_id", "order_timestamp", "ship_timestamp", "delivery_timestamp", "city", "country"]

_DESC = "CASE WHEN {x} IS NULL OR {x} = '' THEN 'UNKNOWN' ELSE {x} END"
_CUST = "CASE WHEN {x} IS NULL OR {x} = '' THEN 'Unknown' ELSE {x} END"
_SALE_ORDER = (
    "product_description ASC NULLS LAST, unit_price ASC NULLS LAST, customer_id ASC NULLS LAST, "
    "country ASC NULLS LAST, source_channel ASC NULLS LAST, total_amount ASC NULLS LAST, "
    "cost_price ASC NULLS LAST, is_cancelled ASC NULLS LAST, city ASC NULLS LAST, year ASC NULLS LAST, "
    "month ASC NULLS LAST, day ASC NULLS LAST"
)
_SALE_COLS = (
    "invoice_id, product_id, product_description, quantity, order_timestamp, unit_price, customer_id, "
    "country, source_channel, total_amount, cost_price, is_cancelled, city, year, month, day"
)

# Layers as common table expressions, in dependency order.
LAYER_CTES = f"""
bronze_web AS ({_bronze('web_feed', WEB_COLS, 'InvoiceDate')}),
bronze_pos AS ({_bronze('pos_feed', POS_COLS, 'BillDate')}),
bronze_wh AS ({_bronze('warehouse_feed', WH_COLS, 'EventDate')}),
bronze_ship AS ({_bronze('shipment_feed', SHIP_COLS, 'ship_timestamp')}),
online_pre AS (
  SELECT regexp_replace(trim(InvoiceNo), '^[Cc]', '') AS invoice_id,
         upper(trim(StockCode)) AS product_id,
         {_DESC.format(x='upper(trim(Description))')} AS product_description,
         CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS quantity,
         InvoiceDate AS order_timestamp,
         TRY_CAST(trim(UnitPrice) AS DOUBLE) AS unit_price,
         {_CUST.format(x="regexp_replace(trim(CustomerID), '\\.0$', '')")} AS customer_id,
         trim(Country) AS country,
         'Online' AS source_channel,
         TRY_CAST(trim(Cost_Price) AS DOUBLE) AS cost_price,
         starts_with(trim(InvoiceNo), 'C') AS is_cancelled,
         'Unknown' AS city
  FROM bronze_web),
pos_pre AS (
  SELECT trim(BillNo) AS invoice_id,
         upper(trim(ItemCode)) AS product_id,
         {_DESC.format(x='upper(trim(ProductName))')} AS product_description,
         TRY_CAST(round(TRY_CAST(trim(Qty) AS DOUBLE)) AS INTEGER) AS quantity,
         BillDate AS order_timestamp,
         TRY_CAST(trim(Rate) AS DOUBLE) AS unit_price,
         {_CUST.format(x="regexp_replace(trim(LoyaltyID), '\\.0$', '')")} AS customer_id,
         trim(Nation) AS country,
         'Store' AS source_channel,
         TRY_CAST(trim(BuyPrice) AS DOUBLE) AS cost_price,
         TRY_CAST(round(TRY_CAST(trim(Qty) AS DOUBLE)) AS INTEGER) < 0 AS is_cancelled,
         trim(StoreCity) AS city
  FROM bronze_pos),
silver_online AS (
  SELECT {_SALE_COLS} FROM (
    SELECT *, round(CAST(quantity AS DECIMAL(12,0)) * TRY_CAST(unit_price AS DECIMAL(20,6)), 2)::DOUBLE AS total_amount,
           {_ymd('order_timestamp')}
    FROM online_pre WHERE invoice_id <> '' AND unit_price > 0 AND quantity IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id, quantity, order_timestamp ORDER BY {_SALE_ORDER}) = 1),
silver_pos AS (
  SELECT {_SALE_COLS} FROM (
    SELECT *, round(CAST(quantity AS DECIMAL(12,0)) * TRY_CAST(unit_price AS DECIMAL(20,6)), 2)::DOUBLE AS total_amount,
           {_ymd('order_timestamp')}
    FROM pos_pre WHERE invoice_id <> '' AND unit_price > 0 AND quantity IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id, quantity, order_timestamp ORDER BY {_SALE_ORDER}) = 1),
silver_wh AS (
  SELECT * FROM (
    SELECT LogID AS log_id, WarehouseCode AS warehouse_id, upper(trim(SKU_ID)) AS product_id,
           upper(trim(Item_Name)) AS product_name, BatchNo AS batch_id, upper(trim(MovementType)) AS movement_type,
           CASE WHEN regexp_full_match(trim(Quantity_Change), '[+-]?[0-9]+') THEN TRY_CAST(trim(Quantity_Change) AS INTEGER) END AS qty_change,
           EventDate AS log_timestamp, SupplierName AS supplier, TRY_CAST(trim(PackageWeight_kg) AS DOUBLE) AS weight_kg,
           {_ymd('EventDate')}
    FROM bronze_wh)
  WHERE product_id IS NOT NULL AND product_id <> '' AND qty_change IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY log_timestamp DESC NULLS LAST, warehouse_id ASC NULLS LAST,
    product_id ASC NULLS LAST, product_name ASC NULLS LAST, batch_id ASC NULLS LAST, movement_type ASC NULLS LAST,
    qty_change ASC NULLS LAST, supplier ASC NULLS LAST, weight_kg ASC NULLS LAST) = 1),
silver_ship AS (
  SELECT * FROM (
    SELECT regexp_replace(trim(invoice_id), '^[Cc]', '') AS invoice_id, ship_timestamp, delivery_timestamp,
           trim(city) AS city, trim(country) AS country, {_ymd('ship_timestamp')}
    FROM bronze_ship)
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY ship_timestamp DESC NULLS LAST,
    delivery_timestamp ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) = 1),
observations AS (
  SELECT customer_id, city, country, order_timestamp, 'Online' AS source FROM silver_online WHERE customer_id <> 'Unknown'
  UNION ALL
  SELECT customer_id, city, country, order_timestamp, 'POS' AS source FROM silver_pos WHERE customer_id <> 'Unknown'),
versions AS (
  SELECT customer_id, city, country, source, order_timestamp AS valid_from FROM (
    SELECT *, row_number() OVER w AS rn, lag(city) OVER w AS pc, lag(country) OVER w AS pn FROM (
      SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY customer_id, order_timestamp
        ORDER BY city ASC NULLS LAST, country ASC NULLS LAST, source ASC NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp))
  WHERE rn = 1 OR NOT (city IS NOT DISTINCT FROM pc AND country IS NOT DISTINCT FROM pn)),
dim_customer AS (
  SELECT ('0x' || substr(md5(customer_id || strftime(valid_from, '%Y-%m-%d %H:%M:%S')), 1, 15))::BIGINT AS customer_key,
         customer_id, city, country, source, valid_from,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
  FROM versions
  UNION ALL
  SELECT 0, 'Unknown', 'Unknown', 'Unknown', 'SYSTEM', TIMESTAMP '1900-01-01 00:00:00', NULL, true),
dim_product AS (
  SELECT ('0x' || substr(md5(product_id), 1, 15))::BIGINT AS product_key, product_id, product_description, source_system
  FROM (
    SELECT product_id, product_description, 'ERP' AS source_system FROM silver_online
    UNION SELECT product_id, product_description, 'POS' FROM silver_pos
    UNION SELECT product_id, product_name, 'WMS' FROM silver_wh)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
    CASE source_system WHEN 'WMS' THEN 0 WHEN 'POS' THEN 1 ELSE 2 END, product_description ASC NULLS LAST) = 1),
sales_all AS (
  SELECT * REPLACE (regexp_replace(trim(invoice_id), '^[Cc]', '') AS invoice_id) FROM (
    SELECT * FROM silver_online UNION ALL SELECT * FROM silver_pos)),
sales_keyed AS (
  SELECT s.*, CASE WHEN s.customer_id = 'Unknown' THEN 0 ELSE d.customer_key END AS customer_key
  FROM sales_all s LEFT JOIN dim_customer d
    ON d.customer_id = s.customer_id AND s.customer_id <> 'Unknown'
   AND d.valid_from <= s.order_timestamp AND (d.valid_to IS NULL OR s.order_timestamp < d.valid_to)),
fact_sales AS (
  SELECT * FROM (
    SELECT md5(k.invoice_id || k.product_id || CAST(k.quantity AS VARCHAR) || strftime(k.order_timestamp, '%Y-%m-%d %H:%M:%S')) AS sales_key,
           k.invoice_id, k.customer_key, p.product_key,
           CAST(year(k.order_timestamp) * 10000 + month(k.order_timestamp) * 100 + day(k.order_timestamp) AS INTEGER) AS date_key,
           k.quantity, k.unit_price, k.cost_price, k.total_amount, k.source_channel, k.is_cancelled,
           CASE WHEN k.city IS NULL OR k.city = 'Unknown' THEN coalesce(sh.city, 'Unknown') ELSE k.city END AS city,
           k.year, k.month, k.day
    FROM sales_keyed k JOIN dim_product p ON p.product_id = k.product_id
    LEFT JOIN silver_ship sh ON sh.invoice_id = k.invoice_id
    WHERE k.customer_key IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY sales_key ORDER BY invoice_id ASC NULLS LAST, customer_key ASC NULLS LAST,
    product_key ASC NULLS LAST, date_key ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
    cost_price ASC NULLS LAST, total_amount ASC NULLS LAST, source_channel ASC NULLS LAST, is_cancelled ASC NULLS LAST,
    city ASC NULLS LAST) = 1),
fact_inventory AS (
  SELECT w.log_id, p.product_key,
         CAST(year(w.log_timestamp) * 10000 + month(w.log_timestamp) * 100 + day(w.log_timestamp) AS INTEGER) AS date_key,
         w.movement_type, w.qty_change, w.warehouse_id, w.supplier, w.weight_kg, w.year, w.month, w.day
  FROM silver_wh w JOIN dim_product p ON p.product_id = w.product_id),
fact_shipments AS (
  SELECT s.invoice_id, coalesce(c.ck, 0) AS customer_key,
         CAST(year(s.dt) * 10000 + month(s.dt) * 100 + day(s.dt) AS INTEGER) AS date_key,
         s.ship_timestamp, s.dt AS delivery_timestamp,
         CAST(date_diff('day', CAST(s.ship_timestamp AS DATE), CAST(s.dt AS DATE)) AS BIGINT) AS delivery_days,
         s.city, s.country, s.year, s.month, s.day
  FROM (SELECT * REPLACE (regexp_replace(trim(invoice_id), '^[Cc]', '') AS invoice_id),
          coalesce(try_strptime(delivery_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(delivery_timestamp, '%Y-%m-%d %H:%M:%S.%f'),
                   try_strptime(delivery_timestamp, '%Y-%m-%d')) AS dt
        FROM silver_ship
        QUALIFY row_number() OVER (PARTITION BY regexp_replace(trim(silver_ship.invoice_id), '^[Cc]', '') ORDER BY ship_timestamp DESC NULLS LAST,
          silver_ship.delivery_timestamp ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) = 1) s
  LEFT JOIN (SELECT invoice_id, min(customer_key) AS ck FROM fact_sales GROUP BY invoice_id) c ON c.invoice_id = s.invoice_id)
"""


def _half_up(num: str, den: str, decimals: int = 2, num_scale: int = 0) -> str:
    """Exact half-up rounding of num / den / 10**num_scale with integer arithmetic."""
    shift = decimals - num_scale
    top = f"(abs(CAST({num} AS HUGEINT)) * {10 ** shift})"
    bottom = f"abs(CAST({den} AS HUGEINT))"
    whole = f"((2 * {top} + {bottom}) // (2 * {bottom}))"
    sign = f"(CASE WHEN (CAST({num} AS HUGEINT) < 0) <> (CAST({den} AS HUGEINT) < 0) THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN NULL "
        f"ELSE CAST({sign} * {whole} AS DOUBLE) / {10 ** decimals} END)"
    )


CENTS = "CAST(round(CAST(total_amount AS DECIMAL(38,10)) * 100) AS BIGINT)"


def _with(body: str, extra_ctes: str = "") -> str:
    ctes = LAYER_CTES.strip() + (",\n" + extra_ctes.strip() if extra_ctes else "")
    return f"WITH {ctes}\n{body}"


MONEY = "CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)"

BRONZE_WEB_ORDERS_SQL = _with("SELECT * FROM bronze_web")
BRONZE_POS_BILLS_SQL = _with("SELECT * FROM bronze_pos")
BRONZE_WAREHOUSE_LOG_SQL = _with("SELECT * FROM bronze_wh")
BRONZE_SHIPMENTS_SQL = _with("SELECT * FROM bronze_ship")
EVENT_TIME_REJECTS_SQL = " UNION ALL ".join(
    [
        _rejects("web_feed", "web", "InvoiceDate"),
        _rejects("pos_feed", "pos", "BillDate"),
        _rejects("warehouse_feed", "warehouse", "EventDate"),
        _rejects("shipment_feed", "shipments", "ship_timestamp"),
    ]
)
SILVER_ONLINE_RETAIL_SQL = _with("SELECT * FROM silver_online")
SILVER_POS_BILLING_SQL = _with("SELECT * FROM silver_pos")
SILVER_WAREHOUSE_LOGS_SQL = _with("SELECT * FROM silver_wh")
SILVER_SHIPMENTS_SQL = _with("SELECT * FROM silver_ship")
GOLD_DIM_PRODUCT_SQL = _with("SELECT * FROM dim_product")
GOLD_DIM_CUSTOMER_SQL = _with("SELECT * FROM dim_customer")
GOLD_DIM_DATE_SQL = _with(
    """SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       dayofweek(d) = 0 AS is_weekend
FROM (SELECT DISTINCT CAST(order_timestamp AS DATE) AS d FROM silver_online
      UNION SELECT DISTINCT CAST(order_timestamp AS DATE) FROM silver_pos)"""
)
DIM_DATE_CONTINUOUS_SQL = _with(
    """SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM (
  SELECT CAST(order_timestamp AS DATE) AS d FROM silver_online
  UNION ALL SELECT CAST(order_timestamp AS DATE) FROM silver_pos
  UNION ALL SELECT CAST(log_timestamp AS DATE) FROM silver_wh))"""
)
GOLD_FACT_SALES_SQL = _with("SELECT * FROM fact_sales")
GOLD_FACT_INVENTORY_SQL = _with("SELECT * FROM fact_inventory")
GOLD_FACT_SHIPMENTS_SQL = _with("SELECT * FROM fact_shipments")
GOLD_KPI_SUMMARY_SQL = _with(
    f"SELECT {MONEY} AS total_revenue, count(DISTINCT invoice_id) AS total_orders, "
    "count(DISTINCT customer_key) AS total_customers FROM fact_sales"
)
KPI_SUMMARY_NET_SQL = _with(
    f"SELECT {MONEY} AS total_revenue, count(DISTINCT invoice_id) AS total_orders, "
    "count(DISTINCT customer_key) AS total_customers FROM fact_sales WHERE NOT is_cancelled"
)
POINT_IN_TIME_CUSTOMER_SQL = _with(
    """SELECT source_channel, invoice_id, product_id, quantity, order_timestamp,
       CASE WHEN customer_id = 'Unknown' THEN 0 ELSE customer_key END AS customer_key
FROM (SELECT s.*, d.customer_key FROM (SELECT * FROM silver_online UNION ALL SELECT * FROM silver_pos) s
      LEFT JOIN dim_customer d ON d.customer_id = s.customer_id AND s.customer_id <> 'Unknown'
       AND d.valid_from <= s.order_timestamp AND (d.valid_to IS NULL OR s.order_timestamp < d.valid_to))"""
)
REVENUE_TREND_MONTH_SQL = _with(
    f"""SELECT * FROM (SELECT year, month, {MONEY} AS revenue FROM fact_sales GROUP BY year, month
      ORDER BY year DESC, month DESC LIMIT 12) ORDER BY year, month"""
)
REVENUE_TREND_DAY_SQL = _with(
    f"""SELECT * FROM (SELECT year, day, {MONEY} AS revenue FROM fact_sales GROUP BY year, day
      ORDER BY year DESC, day DESC LIMIT 12) ORDER BY year, day"""
)
REVENUE_TREND_DATE_SQL = _with(
    f"""SELECT * FROM (SELECT make_date(year, month, day) AS sale_date, {MONEY} AS revenue FROM fact_sales
      GROUP BY 1 ORDER BY 1 DESC LIMIT 12) ORDER BY sale_date"""
)
TOP_PRODUCTS_SQL = _with(
    f"""SELECT p.product_description, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_description ORDER BY total_revenue DESC, p.product_description LIMIT 5"""
)
GROSS_MARGIN_BY_PRODUCT_SQL = _with(
    """SELECT product_description, year, month, CAST(sum(amount) AS DOUBLE) AS revenue, CAST(sum(cost) AS DOUBLE) AS cost,
       CAST(sum(amount - cost) AS DOUBLE) AS gross_margin, count(*) - count(cost) AS uncosted_lines
FROM (SELECT p.product_description, f.year, f.month, CAST(f.total_amount AS DECIMAL(18,2)) AS amount,
             round(CAST(f.cost_price AS DECIMAL(18,6)) * f.quantity, 2) AS cost
      FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key)
GROUP BY product_description, year, month"""
)
BASKET_SIZE_BY_CHANNEL_SQL = _with(
    """SELECT source_channel, first // 10000 AS year, first // 100 % 100 AS month, count(*) AS baskets,
       avg(lines) AS avg_lines, avg(products) AS avg_products
FROM (SELECT source_channel, min(date_key) AS first, count(*) AS lines, count(DISTINCT product_key) AS products
      FROM fact_sales GROUP BY source_channel, invoice_id) GROUP BY 1, 2, 3"""
)
CITY_SALES_SQL = _with(
    f"SELECT city, {MONEY} AS revenue FROM fact_sales GROUP BY city ORDER BY revenue DESC, city LIMIT 10"
)
AVG_DELIVERY_DAYS_SQL = _with(
    f"SELECT coalesce({_half_up('sum(delivery_days)', 'count(delivery_days)')}, 0.0) AS avg_delivery_days "
    "FROM fact_shipments"
)
INVENTORY_TURNOVER_SQL = _with(
    f"""SELECT CASE WHEN r IS NULL OR r = 0 THEN 0.0
            ELSE {_half_up('r', 'CASE WHEN m IS NULL OR m = 0 THEN 1 ELSE m END', 2, 2)} END AS turnover_ratio
FROM (SELECT sum({CENTS}) AS r FROM fact_sales),
     (SELECT sum(abs(qty_change)) AS m FROM fact_inventory)"""
)
SEASONAL_DEMAND_SQL = _with(f"SELECT month, {MONEY} AS revenue FROM fact_sales GROUP BY month ORDER BY month")
SALES_CHANNEL_REVENUE_SQL = _with(f"SELECT source_channel, {MONEY} AS revenue FROM fact_sales GROUP BY source_channel")
CUSTOMER_SEGMENTS_SQL = _with(
    """SELECT CASE WHEN n > 1 THEN 'Returning' ELSE 'New' END AS segment, count(*) AS count
FROM (SELECT customer_key, count(DISTINCT invoice_id) AS n FROM fact_sales GROUP BY customer_key) GROUP BY 1"""
)
CUSTOMER_SEGMENTS_BY_ID_SQL = _with(
    """SELECT CASE WHEN n > 1 THEN 'Returning' ELSE 'New' END AS segment, count(*) AS count
FROM (SELECT d.customer_id, count(DISTINCT f.invoice_id) AS n FROM fact_sales f
      JOIN dim_customer d ON d.customer_key = f.customer_key GROUP BY d.customer_id) GROUP BY 1"""
)
CUSTOMER_LIFETIME_VALUE_SQL = _with(
    f"""SELECT coalesce({_half_up('sum(s)', 'count(*)', 2, 2)}, 0.0) AS clv
FROM (SELECT customer_key, sum({CENTS}) AS s FROM fact_sales GROUP BY customer_key)"""
)
MARKET_BASKET_SQL = _with(
    """SELECT least(pa.product_description, pb.product_description) AS item_a,
       greatest(pa.product_description, pb.product_description) AS item_b, count(*) AS frequency
FROM fact_sales a JOIN fact_sales b ON a.invoice_id = b.invoice_id AND a.product_key < b.product_key
JOIN dim_product pa ON pa.product_key = a.product_key JOIN dim_product pb ON pb.product_key = b.product_key
GROUP BY 1, 2 ORDER BY frequency DESC, item_a, item_b LIMIT 5"""
)
INVENTORY_STATUS_SQL = _with(
    """SELECT p.product_description, CAST(sum(i.qty_change) AS BIGINT) AS current_stock
FROM fact_inventory i JOIN dim_product p ON p.product_key = i.product_key
GROUP BY 1 HAVING sum(i.qty_change) > 0 ORDER BY current_stock DESC, p.product_description LIMIT 10"""
)
INVENTORY_STATUS_SIGNED_SQL = _with(
    """SELECT p.product_description,
       CAST(sum(CASE WHEN i.movement_type = 'OUTWARD' THEN -i.qty_change ELSE i.qty_change END) AS BIGINT) AS current_stock
FROM fact_inventory i JOIN dim_product p ON p.product_key = i.product_key
GROUP BY 1 HAVING current_stock > 0 ORDER BY current_stock DESC, p.product_description LIMIT 10"""
)
UNSHIPPED_ORDERS_SQL = _with(
    """SELECT invoice_id, min(order_timestamp) AS order_timestamp FROM silver_online
WHERE NOT is_cancelled AND invoice_id NOT IN (SELECT invoice_id FROM silver_ship WHERE invoice_id IS NOT NULL)
GROUP BY invoice_id"""
)
SCD2_MULTI_VERSION_SQL = _with(
    "SELECT customer_id, count(*) AS versions FROM dim_customer GROUP BY customer_id HAVING count(*) > 1"
)
SCD2_HISTORY_SQL = _with(
    """SELECT customer_id, customer_key, city, country, valid_from, valid_to, is_current FROM dim_customer
WHERE customer_id IN (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
ORDER BY customer_id, valid_from"""
)
UNKNOWN_CUSTOMER_SHARE_SQL = _with(
    f"""SELECT count(*) AS total, count(*) FILTER (WHERE customer_key = 0) AS unknown,
       {_half_up('100 * count(*) FILTER (WHERE customer_key = 0)', 'count(*)')} AS pct
FROM fact_sales"""
)
ORPHAN_KEYS_SQL = _with(
    """SELECT 'fact_sales' AS fact_table, 'customer_key' AS key_column, count(*) AS orphans FROM fact_sales f
  WHERE f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'product_key', count(*) FROM fact_sales f
  WHERE f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)
UNION ALL SELECT 'fact_inventory', 'product_key', count(*) FROM fact_inventory f
  WHERE f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)
UNION ALL SELECT 'fact_shipments', 'customer_key', count(*) FROM fact_shipments f
  WHERE f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)"""
)
CANCELLATION_RATE_BY_COUNTRY_MONTH_SQL = _with(
    """SELECT country, year, month, count(*) AS lines, count(*) FILTER (WHERE is_cancelled) AS cancelled_lines,
       count(*) FILTER (WHERE is_cancelled) / count(*) AS cancel_rate
FROM silver_online GROUP BY country, year, month"""
)
STORE_RETURNS_BY_CITY_SQL = _with(
    """SELECT city, year, month, count(*) AS lines, count(*) FILTER (WHERE is_cancelled) AS returned_lines,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE is_cancelled) AS DOUBLE), 0.0) AS returned_amount
FROM silver_pos GROUP BY city, year, month"""
)
STOCK_ON_HAND_BY_WAREHOUSE_SQL = _with(
    """SELECT warehouse_id, product_id,
       CAST(sum(CASE WHEN movement_type = 'OUTWARD' THEN -qty_change ELSE qty_change END) AS BIGINT) AS net_stock,
       count(*) AS movements, max(log_timestamp) AS last_movement
FROM silver_wh GROUP BY warehouse_id, product_id"""
)
DELIVERY_SLA_BY_CITY_SQL = _with(
    f"""SELECT city, count(*) AS shipments, count(delivery_days) AS delivered,
       {_half_up('sum(delivery_days)', 'count(delivery_days)')} AS avg_delivery_days,
       max(delivery_days) AS max_delivery_days
FROM fact_shipments GROUP BY city"""
)
REVENUE_BY_CITY_MONTH_SQL = _with(
    f"""SELECT f.city, f.year, f.month, {MONEY.replace('total_amount', 'f.total_amount')} AS revenue,
       count(DISTINCT f.invoice_id) AS orders,
       coalesce(CAST(sum(CAST(f.total_amount AS DECIMAL(18,2))) FILTER (WHERE d.is_weekend) AS DOUBLE), 0.0) AS weekend_revenue
FROM fact_sales f JOIN (SELECT DISTINCT CAST(year(x) * 10000 + month(x) * 100 + day(x) AS INTEGER) AS date_key,
                               dayofweek(x) = 0 AS is_weekend
                        FROM (SELECT CAST(order_timestamp AS DATE) AS x FROM silver_online
                              UNION SELECT CAST(order_timestamp AS DATE) FROM silver_pos)) d ON d.date_key = f.date_key
GROUP BY f.city, f.year, f.month"""
)

def _stale_versions_cte() -> str:
    return """stale_obs AS (SELECT * FROM observations WHERE order_timestamp < TIMESTAMP '2025-07-01 00:00:00'),
stale_versions AS (
  SELECT customer_id, city, country, source, order_timestamp AS valid_from FROM (
    SELECT *, row_number() OVER w AS rn, lag(city) OVER w AS pc, lag(country) OVER w AS pn FROM (
      SELECT * FROM stale_obs QUALIFY row_number() OVER (PARTITION BY customer_id, order_timestamp
        ORDER BY city ASC NULLS LAST, country ASC NULLS LAST, source ASC NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp))
  WHERE rn = 1 OR NOT (city IS NOT DISTINCT FROM pc AND country IS NOT DISTINCT FROM pn)),
stale_dim AS (
  SELECT ('0x' || substr(md5(customer_id || strftime(valid_from, '%Y-%m-%d %H:%M:%S')), 1, 15))::BIGINT AS customer_key,
         customer_id, city, country, source, valid_from,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
  FROM stale_versions
  UNION ALL
  SELECT 0, 'Unknown', 'Unknown', 'Unknown', 'SYSTEM', TIMESTAMP '1900-01-01 00:00:00', NULL, true),
batch_obs AS (SELECT * FROM observations WHERE order_timestamp >= TIMESTAMP '2025-07-01 00:00:00'),
staged AS (
  SELECT customer_id, city, country, source, order_timestamp AS valid_from FROM (
    SELECT *, row_number() OVER w AS rn, lag(city) OVER w AS pc, lag(country) OVER w AS pn FROM (
      SELECT * FROM batch_obs QUALIFY row_number() OVER (PARTITION BY customer_id, order_timestamp
        ORDER BY city ASC NULLS LAST, country ASC NULLS LAST, source ASC NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp))
  WHERE rn = 1 OR NOT (city IS NOT DISTINCT FROM pc AND country IS NOT DISTINCT FROM pn))"""


def _with_stale(body: str) -> str:
    return f"WITH {LAYER_CTES.strip()},\n{_stale_versions_cte()}\n{body}"


AFTER_WATERMARK_SQL = _with_stale(
    """SELECT customer_id, city, country, order_timestamp, source FROM (
  SELECT customer_id, city, country, order_timestamp, 'Online' AS source FROM silver_online
  UNION ALL SELECT customer_id, city, country, order_timestamp, 'POS' FROM silver_pos)
WHERE order_timestamp > (SELECT coalesce(max(valid_from), TIMESTAMP '1900-01-01 00:00:00') FROM stale_dim)"""
)
SCD2_CHANGES_SQL = _with_stale("SELECT * FROM staged")
SCD2_CLASSIFY_SQL = _with_stale(
    """SELECT s.*, CASE WHEN c.customer_id IS NULL THEN 'INSERT_NEW'
  WHEN NOT (s.city IS NOT DISTINCT FROM c.city AND s.country IS NOT DISTINCT FROM c.country) THEN 'UPDATE_INSERT'
  ELSE 'IGNORE' END AS action
FROM staged s LEFT JOIN (SELECT * FROM stale_dim WHERE is_current) c ON c.customer_id = s.customer_id"""
)
FACT_SALES_KEEP_UNMATCHED_SQL = _with_stale(
    """SELECT * FROM (
    SELECT md5(k.invoice_id || k.product_id || CAST(k.quantity AS VARCHAR) || strftime(k.order_timestamp, '%Y-%m-%d %H:%M:%S')) AS sales_key,
           k.invoice_id, coalesce(k.ck, 0) AS customer_key, p.product_key,
           CAST(year(k.order_timestamp) * 10000 + month(k.order_timestamp) * 100 + day(k.order_timestamp) AS INTEGER) AS date_key,
           k.quantity, k.unit_price, k.cost_price, k.total_amount, k.source_channel, k.is_cancelled,
           CASE WHEN k.city IS NULL OR k.city = 'Unknown' THEN coalesce(sh.city, 'Unknown') ELSE k.city END AS city,
           k.year, k.month, k.day
    FROM (SELECT s.*, CASE WHEN s.customer_id = 'Unknown' THEN 0 ELSE d.customer_key END AS ck
          FROM sales_all s LEFT JOIN stale_dim d
            ON d.customer_id = s.customer_id AND s.customer_id <> 'Unknown'
           AND d.valid_from <= s.order_timestamp AND (d.valid_to IS NULL OR s.order_timestamp < d.valid_to)) k
    JOIN dim_product p ON p.product_key IS NOT NULL AND p.product_id = k.product_id
    LEFT JOIN silver_ship sh ON sh.invoice_id = k.invoice_id)
  QUALIFY row_number() OVER (PARTITION BY sales_key ORDER BY invoice_id ASC NULLS LAST, customer_key ASC NULLS LAST,
    product_key ASC NULLS LAST, date_key ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
    cost_price ASC NULLS LAST, total_amount ASC NULLS LAST, source_channel ASC NULLS LAST, is_cancelled ASC NULLS LAST,
    city ASC NULLS LAST) = 1"""
)
RESUME_AFTER_OFFSETS_SQL = """WITH lines AS (
  SELECT DISTINCT 'web' AS feed, landing_file, line_no, landed_at FROM web_feed
  UNION SELECT DISTINCT 'pos', landing_file, line_no, landed_at FROM pos_feed
  UNION SELECT DISTINCT 'warehouse', landing_file, line_no, landed_at FROM warehouse_feed
  UNION SELECT DISTINCT 'shipments', landing_file, line_no, landed_at FROM shipment_feed),
marks AS (SELECT feed, landing_file, rows_consumed FROM ingest_offsets
  QUALIFY row_number() OVER (PARTITION BY feed, landing_file ORDER BY recorded_at DESC NULLS LAST, rows_consumed DESC NULLS LAST) = 1),
per_file AS (SELECT feed, landing_file, max(line_no) AS rows_after FROM lines GROUP BY feed, landing_file)
SELECT l.feed, l.landing_file, l.line_no, l.landed_at, CAST(p.rows_after AS INTEGER) AS rows_after
FROM lines l LEFT JOIN marks m ON m.feed = l.feed AND m.landing_file = l.landing_file
JOIN per_file p ON p.feed = l.feed AND p.landing_file = l.landing_file
WHERE m.rows_consumed IS NULL OR l.line_no > m.rows_consumed"""


def _lateness(bronze: str, feed: str, event: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, CAST(epoch(landed_at) AS BIGINT) - CAST(epoch({event}) AS BIGINT) AS lateness "
        f"FROM {bronze}"
    )


LATE_ARRIVAL_REPORT_SQL = _with(
    """SELECT s.feed, s.lines, s.late_lines, s.max_lateness_s, p.p99 AS p99_lateness_s
FROM (SELECT feed, count(*) AS lines, count(*) FILTER (WHERE lateness > 86400) AS late_lines,
             max(lateness) AS max_lateness_s FROM lat GROUP BY feed) s
JOIN (SELECT feed, min(lateness) AS p99 FROM run WHERE cum >= (total * 99 + 99) // 100 GROUP BY feed) p
  ON p.feed = s.feed""",
    f"""lat AS ({_lateness('bronze_web', 'web', 'InvoiceDate')}
  UNION ALL {_lateness('bronze_pos', 'pos', 'BillDate')}
  UNION ALL {_lateness('bronze_wh', 'warehouse', 'EventDate')}
  UNION ALL {_lateness('bronze_ship', 'shipments', 'ship_timestamp')}),
hist AS (SELECT feed, lateness, count(*) AS n FROM lat GROUP BY feed, lateness),
run AS (SELECT feed, lateness, sum(n) OVER (PARTITION BY feed ORDER BY lateness) AS cum,
               sum(n) OVER (PARTITION BY feed) AS total FROM hist)""",
)


def _feed_row(feed: str, table: str, rejects: str, bronze: str, silver: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {table}) AS landed_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM {table})) AS distinct_lines, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM {table})) AS repeated_rows, "
        f"(SELECT count(*) FROM ({rejects})) AS time_rejects, (SELECT count(*) FROM {bronze}) AS bronze_rows, "
        f"(SELECT count(*) FROM {silver}) AS silver_rows"
    )


FEED_QUALITY_REPORT_SQL = _with(
    " UNION ALL ".join(
        [
            _feed_row("web", "web_feed", _rejects("web_feed", "web", "InvoiceDate"), "bronze_web", "silver_online"),
            _feed_row("pos", "pos_feed", _rejects("pos_feed", "pos", "BillDate"), "bronze_pos", "silver_pos"),
            _feed_row("warehouse", "warehouse_feed", _rejects("warehouse_feed", "warehouse", "EventDate"), "bronze_wh", "silver_wh"),
            _feed_row("shipments", "shipment_feed", _rejects("shipment_feed", "shipments", "ship_timestamp"), "bronze_ship", "silver_ship"),
        ]
    )
)

_LINEAGE_ROWS = """SELECT 'Landing' AS layer, 'Online Retail (Landing)' AS name, (SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM web_feed)) AS count
UNION ALL SELECT 'Landing', 'POS Billing (Landing)', (SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM pos_feed))
UNION ALL SELECT 'Landing', 'Warehouse (Landing)', (SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM warehouse_feed))
UNION ALL SELECT 'Landing', 'Shipments (Landing)', (SELECT count(*) FROM (SELECT DISTINCT landing_file, line_no FROM shipment_feed))
UNION ALL SELECT 'Bronze', 'Retail (Bronze)', (SELECT count(*) FROM bronze_web)
UNION ALL SELECT 'Bronze', 'POS (Bronze)', (SELECT count(*) FROM bronze_pos)
UNION ALL SELECT 'Bronze', 'WH (Bronze)', (SELECT count(*) FROM bronze_wh)
UNION ALL SELECT 'Bronze', 'Ship (Bronze)', (SELECT count(*) FROM bronze_ship)
UNION ALL SELECT 'Silver', 'Retail (Silver)', (SELECT count(*) FROM silver_online)
UNION ALL SELECT 'Silver', 'POS (Silver)', (SELECT count(*) FROM silver_pos)
UNION ALL SELECT 'Silver', 'WH (Silver)', (SELECT count(*) FROM silver_wh)
UNION ALL SELECT 'Silver', 'Ship (Silver)', (SELECT count(*) FROM silver_ship)
UNION ALL SELECT 'Gold', 'dim_product (Gold)', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'Gold', 'dim_customer (Gold)', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'Gold', 'fact_sales (Gold)', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'Gold', 'fact_inventory (Gold)', (SELECT count(*) FROM fact_inventory)"""

LINEAGE_STATS_SQL = _with(_LINEAGE_ROWS)
LINEAGE_FUNNEL_SQL = _with(
    f"""SELECT layer, CAST(sum(count) AS BIGINT) AS count FROM ({_LINEAGE_ROWS})
WHERE layer <> 'Gold' OR starts_with(name, 'fact') GROUP BY layer"""
)
SCD2_INTEGRITY_CHECK_SQL = _with(
    """SELECT 'one_current' AS rule, (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id
        HAVING count(*) FILTER (WHERE is_current) <> 1)) AS violations
UNION ALL SELECT 'flag_matches_end', (SELECT count(*) FROM dim_customer WHERE is_current <> (valid_to IS NULL))
UNION ALL SELECT 'contiguous', (SELECT count(*) FROM (SELECT valid_from, valid_to,
        lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS nxt FROM dim_customer)
      WHERE (nxt IS NOT NULL AND valid_to IS DISTINCT FROM nxt) OR (valid_to IS NOT NULL AND valid_to <= valid_from))
UNION ALL SELECT 'unique_key', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT customer_key, count(*) AS n FROM dim_customer GROUP BY customer_key))
UNION ALL SELECT 'unknown_member', CASE WHEN (SELECT count(*) FROM dim_customer WHERE customer_key = 0
      AND customer_id = 'Unknown' AND source = 'SYSTEM') = 1 THEN 0 ELSE 1 END"""
)
_FEED_CITY_CTES = (
    LAYER_CTES[LAYER_CTES.index("online_pre AS ("):LAYER_CTES.index("pos_pre AS (")]
    .replace("online_pre AS (", "online_pre_fc AS (")
    .replace("'Unknown' AS city", "trim(City) AS city")
    + LAYER_CTES[LAYER_CTES.index("silver_online AS ("):LAYER_CTES.index("silver_pos AS (")]
    .replace("silver_online AS (", "silver_online_fc AS (")
    .replace("FROM online_pre WHERE", "FROM online_pre_fc WHERE")
).strip().rstrip(",")

DIM_CUSTOMER_FEED_CITY_SQL = _with(
    """SELECT ('0x' || substr(md5(customer_id || strftime(valid_from, '%Y-%m-%d %H:%M:%S')), 1, 15))::BIGINT AS customer_key,
       customer_id, city, country, source, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM (
  SELECT customer_id, city, country, source, order_timestamp AS valid_from FROM (
    SELECT *, row_number() OVER w AS rn, lag(city) OVER w AS pc, lag(country) OVER w AS pn FROM (
      SELECT * FROM (
        SELECT customer_id, upper(trim(city)) AS city, upper(trim(country)) AS country, order_timestamp, 'Online' AS source
        FROM silver_online_fc WHERE customer_id <> 'Unknown'
        UNION ALL
        SELECT customer_id, upper(trim(city)), upper(trim(country)), order_timestamp, 'POS' FROM silver_pos WHERE customer_id <> 'Unknown')
      QUALIFY row_number() OVER (PARTITION BY customer_id, order_timestamp
        ORDER BY city ASC NULLS LAST, country ASC NULLS LAST, source ASC NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp))
  WHERE rn = 1 OR NOT (city IS NOT DISTINCT FROM pc AND country IS NOT DISTINCT FROM pn))
UNION ALL
SELECT 0, 'Unknown', 'Unknown', 'Unknown', 'SYSTEM', TIMESTAMP '1900-01-01 00:00:00', NULL, true""",
    _FEED_CITY_CTES,
)

REGISTER_VIEWS_SQL = _with(
    """SELECT 'bronze_retail' AS view_name, (SELECT count(*) FROM bronze_web) AS row_count
UNION ALL SELECT 'bronze_pos', (SELECT count(*) FROM bronze_pos)
UNION ALL SELECT 'bronze_wh', (SELECT count(*) FROM bronze_wh)
UNION ALL SELECT 'bronze_ship', (SELECT count(*) FROM bronze_ship)
UNION ALL SELECT 'silver_retail', (SELECT count(*) FROM silver_online)
UNION ALL SELECT 'silver_pos', (SELECT count(*) FROM silver_pos)
UNION ALL SELECT 'silver_wh', (SELECT count(*) FROM silver_wh)
UNION ALL SELECT 'silver_ship', (SELECT count(*) FROM silver_ship)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM fact_inventory)
UNION ALL SELECT 'fact_shipments', (SELECT count(*) FROM fact_shipments)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (SELECT DISTINCT CAST(order_timestamp AS DATE) FROM silver_online
                                                   UNION SELECT DISTINCT CAST(order_timestamp AS DATE) FROM silver_pos))
UNION ALL SELECT 'kpi_summary', 1"""
)

DAILY_REVENUE_SQL = _with(
    f"""SELECT make_date(year, month, day) AS sale_date, source_channel, count(*) AS lines, {MONEY} AS revenue
FROM (SELECT * FROM silver_online UNION ALL SELECT * FROM silver_pos) GROUP BY 1, 2"""
)
CUSTOMER_CITY_MOVES_SQL = f"""SELECT CAST(year(valid_from) AS INTEGER) AS year, CAST(month(valid_from) AS INTEGER) AS month, count(*) AS customers
FROM (SELECT *, lag(city) OVER w AS old_city, row_number() OVER w AS version
      FROM ({DIM_CUSTOMER_FEED_CITY_SQL}) WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
WHERE is_current AND version > 1 AND upper(trim(city)) IS DISTINCT FROM upper(trim(old_city)) GROUP BY 1, 2"""

STOCK_LEVEL_DAILY_SQL = _with(
    """SELECT p.warehouse_id, p.product_id, CAST(d.day AS DATE) AS stock_date, CAST(coalesce(m.net, 0) AS BIGINT) AS net_change,
       CAST(sum(coalesce(m.net, 0)) OVER (PARTITION BY p.warehouse_id, p.product_id ORDER BY d.day) AS BIGINT) AS closing_stock
FROM (SELECT warehouse_id, product_id, min(day) AS first FROM moves GROUP BY ALL) p
JOIN (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM moves) d ON d.day >= p.first
LEFT JOIN moves m ON m.warehouse_id IS NOT DISTINCT FROM p.warehouse_id AND m.product_id = p.product_id AND m.day = d.day""",
    """moves AS (SELECT warehouse_id, product_id, CAST(log_timestamp AS DATE) AS day,
  sum(CASE WHEN movement_type = 'OUTWARD' THEN -qty_change ELSE qty_change END) AS net FROM silver_wh GROUP BY ALL)""",
)

# Sales as the silver rules give them from the lines landed before their month was over.
_CLOSED_CTES = LAYER_CTES[LAYER_CTES.index("online_pre AS ("):LAYER_CTES.index("silver_wh AS (")].strip().rstrip(",")
for _name, _source, _time in (("online", "web", "InvoiceDate"), ("pos", "pos", "BillDate")):
    _CLOSED_CTES = (
        _CLOSED_CTES.replace(f"{_name}_pre", f"closed_{_name}_pre")
        .replace(f"silver_{_name} AS", f"closed_{_name} AS")
        .replace(f"FROM bronze_{_source})", f"FROM bronze_{_source} WHERE landed_at < date_trunc('month', {_time}) + INTERVAL 1 MONTH)")
    )

MONTH_CLOSE_RESTATEMENT_SQL = _with(
    """SELECT year, month, source_channel, coalesce(c.lines, 0) AS closed_lines, f.lines AS final_lines,
       CAST(coalesce(c.amount, 0) AS DOUBLE) AS closed_revenue, CAST(f.amount AS DOUBLE) AS final_revenue,
       CAST(f.amount - coalesce(c.amount, 0) AS DOUBLE) AS restated
FROM (SELECT year, month, source_channel, count(*) AS lines, sum(CAST(total_amount AS DECIMAL(18,2))) AS amount
      FROM (SELECT * FROM silver_online UNION ALL SELECT * FROM silver_pos) GROUP BY ALL) f
LEFT JOIN (SELECT year, month, source_channel, count(*) AS lines, sum(CAST(total_amount AS DECIMAL(18,2))) AS amount
      FROM (SELECT * FROM closed_online UNION ALL SELECT * FROM closed_pos) GROUP BY ALL) c USING (year, month, source_channel)""",
    _CLOSED_CTES,
)

WAREHOUSE_STOCK_RECONCILIATION_SQL = _with(
    """SELECT product_description, stock_on_hand, initial_stock, stock_on_hand - initial_stock AS drift FROM (
  SELECT product_description, CAST(sum(stock) AS BIGINT) AS stock_on_hand, CAST(sum(level) AS BIGINT) AS initial_stock FROM (
    SELECT p.product_description, CASE WHEN i.movement_type = 'OUTWARD' THEN -i.qty_change ELSE i.qty_change END AS stock, NULL AS level
    FROM fact_inventory i JOIN dim_product p ON p.product_key = i.product_key
    UNION ALL
    SELECT p.product_description, NULL, w.level FROM dim_product p JOIN (
      SELECT upper(trim(StockCode)) AS code, CAST(trim(Initial_Stock_Level) AS BIGINT) AS level FROM bronze_web
      WHERE regexp_full_match(trim(Initial_Stock_Level), '[+-]?[0-9]+')
      QUALIFY row_number() OVER (PARTITION BY code ORDER BY InvoiceDate, level) = 1) w ON w.code = p.product_id)
  GROUP BY product_description)"""
)

CUSTOMER_PROFILE_SQL = _with(
    f"""SELECT s.customer_id, h.city, h.country, s.first_sale, s.last_sale, s.orders, s.revenue, s.online_revenue, s.cancelled_lines,
       t.product_description AS top_product, d.days AS avg_delivery_days
FROM (SELECT customer_id, CAST(strptime(CAST(min(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS first_sale,
             CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS last_sale, count(DISTINCT invoice_id) AS orders, {MONEY} AS revenue,
             CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE source_channel = 'Online'), 0) AS DOUBLE) AS online_revenue,
             count(*) FILTER (WHERE is_cancelled) AS cancelled_lines FROM persons GROUP BY customer_id) s
LEFT JOIN ({DIM_CUSTOMER_FEED_CITY_SQL}) h ON h.customer_id = s.customer_id AND h.is_current
LEFT JOIN (SELECT customer_id, product_description FROM persons JOIN dim_product USING (product_key) GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, product_description ASC NULLS LAST) = 1) t
       ON t.customer_id = s.customer_id
LEFT JOIN (SELECT c.customer_id, avg(f.delivery_days) AS days FROM fact_shipments f JOIN dim_customer c USING (customer_key) GROUP BY 1) d
       ON d.customer_id = s.customer_id""",
    """persons AS (SELECT c.customer_id, f.* FROM fact_sales f JOIN dim_customer c USING (customer_key) WHERE c.customer_id <> 'Unknown')""",
)

CUSTOMER_COHORTS_SQL = _with(
    """SELECT make_date(CAST(c.cohort // 12 AS INTEGER), CAST(c.cohort % 12 + 1 AS INTEGER), 1) AS cohort_month, CAST(m.month - c.cohort AS INTEGER) AS months_since,
       c.customers, count(DISTINCT p.customer_id) AS active_customers, count(DISTINCT p.customer_id) / c.customers AS retention,
       CAST(coalesce(sum(CAST(p.total_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort) c
JOIN (SELECT unnest(generate_series(min(year * 12 + month - 1), max(year * 12 + month - 1))) AS month FROM fact_sales) m ON m.month >= c.cohort
LEFT JOIN (SELECT * FROM persons JOIN firsts USING (customer_id)) p ON p.cohort = c.cohort AND p.year * 12 + p.month - 1 = m.month
GROUP BY c.cohort, m.month, c.customers""",
    """persons AS (SELECT c.customer_id, f.* FROM fact_sales f JOIN dim_customer c USING (customer_key) WHERE c.customer_id <> 'Unknown'),
firsts AS (SELECT customer_id, min(year * 12 + month - 1) AS cohort FROM persons GROUP BY customer_id)""",
)

SALES_CUBE_SQL = _with(
    f"""SELECT source_channel, city, year, month, {MONEY} AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_key) AS customers
FROM fact_sales GROUP BY CUBE (source_channel, city, year, month)"""
)

STOCK_AGEING_SQL = _with(
    """SELECT log_id, warehouse_id, product_id, batch_id, log_timestamp AS received_at, CAST(q AS BIGINT) AS received_qty,
       CAST(least(q, received - issued) AS BIGINT) AS remaining_qty, CAST(date_diff('day', CAST(log_timestamp AS DATE), CAST(latest AS DATE)) AS INTEGER) AS age_days
FROM (SELECT *, sum(greatest(q, 0)) OVER (PARTITION BY warehouse_id, product_id ORDER BY log_timestamp, log_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS received,
             sum(greatest(-q, 0)) OVER (PARTITION BY warehouse_id, product_id) AS issued, max(log_timestamp) OVER () AS latest
      FROM (SELECT *, CASE WHEN movement_type = 'OUTWARD' THEN -qty_change ELSE qty_change END AS q FROM silver_wh))
WHERE q > 0 AND received > issued"""
)

MATCH_CANCELLATIONS_SQL = _with(
    """SELECT a.invoice_id, a.product_id, a.quantity, a.order_timestamp, a.is_cancelled,
       CASE WHEN a.is_cancelled THEN CASE WHEN b.turn IS NULL THEN 'stray' ELSE 'cancels' END
            WHEN b.turn IS NULL THEN 'stands' ELSE 'undone' END AS status,
       b.order_timestamp AS matched_at, CASE WHEN b.turn IS NULL AND NOT a.is_cancelled THEN a.total_amount ELSE 0 END AS net_amount
FROM turns a LEFT JOIN turns b ON a.invoice_id = b.invoice_id AND a.product_id IS NOT DISTINCT FROM b.product_id
  AND abs(a.quantity) = abs(b.quantity) AND a.turn = b.turn AND a.is_cancelled <> b.is_cancelled""",
    LAYER_CTES[LAYER_CTES.index("silver_online AS ("):LAYER_CTES.index("silver_pos AS (")]
    .replace("silver_online AS", "web_lines AS")
    .replace("PARTITION BY invoice_id,", "PARTITION BY is_cancelled, invoice_id,")
    + """turns AS (SELECT *, row_number() OVER (PARTITION BY invoice_id, product_id, abs(quantity), is_cancelled
  ORDER BY order_timestamp, quantity) AS turn FROM web_lines)""",
)


def _figures(report: str, sql: str, keys: str, *measures: str) -> str:
    """A report's statement as one row per figure."""
    item = "[" + ", ".join(f"CAST({k} AS VARCHAR)" for k in keys.split()) + "]"
    return " UNION ALL ".join(
        f"SELECT '{report}' AS report, CAST({item} AS VARCHAR[]) AS item, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({sql})"
        for m in measures
    )


STORED_LAKE_REPORTS_SQL = " UNION ALL ".join(
    [
        _figures("gold_kpi_summary", GOLD_KPI_SUMMARY_SQL, "", "total_revenue", "total_orders", "total_customers"),
        _figures("revenue_trend_month", REVENUE_TREND_MONTH_SQL, "year month", "revenue"),
        _figures("top_products", TOP_PRODUCTS_SQL, "product_description", "total_quantity", "total_revenue"),
        _figures("city_sales", CITY_SALES_SQL, "city", "revenue"),
        _figures("avg_delivery_days", AVG_DELIVERY_DAYS_SQL, "", "avg_delivery_days"),
        _figures("inventory_turnover", INVENTORY_TURNOVER_SQL, "", "turnover_ratio"),
        _figures("seasonal_demand", SEASONAL_DEMAND_SQL, "month", "revenue"),
        _figures("customer_segments", CUSTOMER_SEGMENTS_SQL, "segment", "count"),
        _figures("customer_lifetime_value", CUSTOMER_LIFETIME_VALUE_SQL, "", "clv"),
        _figures("market_basket", MARKET_BASKET_SQL, "item_a item_b", "frequency"),
        _figures("sales_channel_revenue", SALES_CHANNEL_REVENUE_SQL, "source_channel", "revenue"),
        _figures("inventory_status", INVENTORY_STATUS_SQL, "product_description", "current_stock"),
        _figures("lineage_stats", LINEAGE_STATS_SQL, "name", "count"),
    ]
)
