"""Business rules on small hand-built inputs with hand-worked answers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyhouse.functions.columns import parse_event_time
from tallyhouse.operators import reports as R
from tallyhouse.operators.bronze import split_event_time
from tallyhouse.plans import jobs
from tallyhouse.plans.layers import Lakehouse
from tallyhouse.schemas import UNKNOWN_CUSTOMER_KEY

from .conftest import table_dir
from .feeds import empty_feeds, make_feed, pos, ship, web, wh


def lake(spark, **feeds):
    all_feeds = empty_feeds(spark)
    for name, rows in feeds.items():
        all_feeds[name] = make_feed(spark, name, rows)
    return Lakehouse(spark, "unused", feeds=all_feeds)


def test_event_time_formats_and_rejects(spark):
    texts = ["03-02-2026", "2026/02/13", "Feb 13, 2026", "31-02-2026", "junk", None, " 2026-02-13 10:11:12 "]
    feed = make_feed(spark, "web", [web("1", "A", "1", t, "1.00", "7") for t in texts])
    split = split_event_time(feed, "web")
    got = {r.line_no: r.InvoiceDate for r in split.rows.collect()}
    assert got == {
        1: datetime(2026, 2, 3),
        2: datetime(2026, 2, 13),
        3: datetime(2026, 2, 13),
        7: datetime(2026, 2, 13, 10, 11, 12),
    }
    assert sorted(r.line_no for r in split.rejects.collect()) == [4, 5, 6]


def test_plain_times_are_read_without_a_format_pattern(spark):
    texts = ["2026-02-13 10:11:12", "2026-02-30 10:11:12", "2026-02-13 24:00:00", "2026-02-13 10:11:12\n", "2026-2-13 10:11:12", "2026-02-13T10:11:12"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t").alias("t"))
    assert [r.t for r in times.collect()] == [datetime(2026, 2, 13, 10, 11, 12), None, None, None, None, None]
    plan = times._jdf.queryExecution().optimizedPlan().toString()
    assert "try_cast" in plan and plan.index("try_cast") < plan.index("gettimestamp")


def test_repeated_delivery_counts_once(spark):
    row = web("1", "A", "1", "2025-01-01 10:00:00", "1.00", "7")
    feed = make_feed(spark, "web", [row, row])  # same landing file and line number
    feed = feed.withColumn("line_no", F.lit(1))
    assert split_event_time(feed, "web").rows.count() == 1


def test_copies_are_removed_after_lines_are_dealt_out(spark):
    feed = make_feed(spark, "web", [web("1", "A", "1", "2025-01-01 10:00:00", "1.00", "7")])
    plan = split_event_time(feed, "web").rows._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_sales_are_keyed_after_their_last_shuffle(spark):
    lk = lake(spark, web=[web("1", p, "1", "2025-01-01 10:00:00", "1.00", "7") for p in ("A", "B", "A")])
    plan = lk.fact_sales_plan()
    assert sorted((r.invoice_id, r.quantity) for r in plan.collect()) == [("1", 1), ("1", 1)]
    text = plan._jdf.queryExecution().sparkPlan().toString()
    assert "md5" in text and "md5" not in text[text.index("Repartition" if "Repartition" in text else "Exchange"):]


def test_online_cancellation_and_filters(spark):
    lk = lake(
        spark,
        web=[
            web("C100", "a1 ", "2", "2025-01-01 10:00:00", "1.50", "12345.0"),
            web("c101", "B2", "1", "2025-01-01 10:00:00", "2.00", " "),
            web("C", "B3", "1", "2025-01-01 10:00:00", "2.00", "1"),
            web("102", "B4", "1", "2025-01-01 10:00:00", "0.00", "1"),
            web("103", "B5", "1", "2025-01-01 10:00:00", None, "1"),
            web("104", "B6", "ten", "2025-01-01 10:00:00", "1.00", "1"),
            web("105", "B7", "2.0", "2025-01-01 10:00:00", "1.00", "1"),
        ],
    )
    rows = {r.invoice_id: r for r in lk.silver_online.collect()}
    assert set(rows) == {"100", "101"}
    c = rows["100"]
    assert (c.is_cancelled, c.total_amount, c.city, c.product_id, c.customer_id) == (True, 3.0, "Unknown", "A1", "12345")
    assert (rows["101"].is_cancelled, rows["101"].customer_id) == (False, "Unknown")


def test_pos_lenient_numbers_and_returns(spark):
    lk = lake(
        spark,
        pos=[
            pos("POS-1", "POS_0001", "?", "2025-01-01 10:00:00", "10.00", "1"),
            pos("POS-2", "POS_0001", "3.0", "2025-01-01 10:00:00", "10.00", "12345.0"),
            pos("POS-3", "POS_0001", "-2", "2025-01-01 10:00:00", "10", ""),
            pos("POS-4", "POS_0001", "1", "2025-01-01 10:00:00", "MISSING", "1"),
        ],
    )
    rows = {r.invoice_id: r for r in lk.silver_pos.collect()}
    assert set(rows) == {"POS-2", "POS-3"}
    assert (rows["POS-2"].quantity, rows["POS-2"].customer_id) == (3, "12345")
    assert (rows["POS-3"].is_cancelled, rows["POS-3"].total_amount, rows["POS-3"].customer_id) == (True, -20.0, "Unknown")


def test_warehouse_filter_runs_before_dedup(spark):
    lk = lake(spark, warehouse=[wh("LOG-1", "POS_0001", "INWARD", "5", "2025/01/01"), wh("LOG-1", None, "INWARD", "9", "2025/01/02")])
    rows = lk.silver_warehouse.collect()
    assert [(r.log_id, r.qty_change, r.log_timestamp) for r in rows] == [("LOG-1", 5, datetime(2025, 1, 1))]


def test_shipment_ids_merge_and_latest_wins(spark):
    lk = lake(
        spark,
        shipments=[ship("100", "2025-01-01 10:00:00", "2025-01-03 10:00:00"), ship("C100 ", "2025-01-02 10:00:00", "pending")],
    )
    rows = lk.silver_shipments.collect()
    assert [(r.invoice_id, r.ship_timestamp) for r in rows] == [("100", datetime(2025, 1, 2, 10))]


def test_product_priority(spark):
    lk = lake(
        spark,
        web=[web("1", "POS_0001", "1", "2025-01-01 10:00:00", "1.00", "7", description="erp name")],
        pos=[pos("POS-1", "POS_0001", "1", "2025-01-01 10:00:00", "1.00", "7", name="pos name")],
        warehouse=[wh("LOG-1", "POS_0001", "INWARD", "5", "2025/01/01", name="wms name")],
    )
    rows = lk.dim_product.collect()
    assert [(r.product_id, r.product_description, r.source_system) for r in rows] == [("POS_0001", "WMS NAME", "WMS")]


def test_customer_versions_and_unknown_member(spark):
    lk = lake(
        spark,
        pos=[
            pos("POS-1", "POS_0001", "1", "2025-01-01 10:00:00", "1.00", "7", city="A"),
            pos("POS-2", "POS_0001", "1", "2025-01-02 10:00:00", "1.00", "7", city="A"),
            pos("POS-3", "POS_0001", "1", "2025-01-03 10:00:00", "1.00", "7", city="B"),
            pos("POS-4", "POS_0001", "1", "2025-01-01 10:00:00", "1.00", "8", city="A"),
            pos("POS-5", "POS_0001", "1", "2025-01-02 10:00:00", "1.00", "8", city=None),
            pos("POS-6", "POS_0001", "1", "2025-01-03 10:00:00", "1.00", "8", city=None),
        ],
    )
    dim = {(r.customer_id, r.valid_from): r for r in lk.dim_customer.collect()}
    a = dim[("7", datetime(2025, 1, 1, 10))]
    b = dim[("7", datetime(2025, 1, 3, 10))]
    assert (a.city, a.valid_to, a.is_current) == ("A", datetime(2025, 1, 3, 10), False)
    assert (b.city, b.valid_to, b.is_current) == ("B", None, True)
    assert sorted(v for (c, v) in dim if c == "8") == [datetime(2025, 1, 1, 10), datetime(2025, 1, 2, 10)]
    unknown = dim[("Unknown", datetime(1900, 1, 1))]
    assert (unknown.customer_key, unknown.source, unknown.is_current) == (0, "SYSTEM", True)
    assert len(dim) == 5


def test_sale_at_valid_to_takes_next_version_and_anonymous_gets_unknown(spark):
    lk = lake(
        spark,
        pos=[
            pos("POS-1", "POS_0001", "1", "2025-01-01 10:00:00", "1.00", "7", city="A"),
            pos("POS-2", "POS_0001", "1", "2025-01-03 10:00:00", "1.00", "7", city="B"),
        ],
        web=[web("9", "12345", "1", "2025-01-02 10:00:00", "1.00", None)],
        shipments=[ship("9", "2025-01-02 12:00:00", "2025-01-04 10:00:00", city="A")],
    )
    fact = {r.invoice_id: r for r in lk.fact_sales.collect()}
    dim = {r.valid_from: r.customer_key for r in lk.dim_customer.collect()}
    assert fact["POS-2"].customer_key == dim[datetime(2025, 1, 3, 10)]
    assert (fact["9"].customer_key, fact["9"].city) == (UNKNOWN_CUSTOMER_KEY, "A")


def test_shipment_fact_delivery_days(spark):
    lk = lake(spark, shipments=[ship("77", "2025-01-01 23:00:00", "2025-01-02 01:00:00")])
    rows = lk.fact_shipments.collect()
    assert [(r.invoice_id, r.delivery_days, r.customer_key, r.date_key) for r in rows] == [("77", 1, 0, 20250102)]


def test_weekend_is_sunday_by_default(spark):
    lk = lake(
        spark,
        pos=[
            pos("POS-1", "POS_0001", "1", "2024-01-06 10:00:00", "1.00", "7"),
            pos("POS-2", "POS_0001", "1", "2024-01-07 10:00:00", "1.00", "7"),
        ],
    )
    got = {r.full_date: r.is_weekend for r in lk.dim_date.collect()}
    assert got == {date(2024, 1, 6): False, date(2024, 1, 7): True}
    cont = {r.full_date: r.is_weekend for r in lk.dim_date_continuous.collect()}
    assert cont == {date(2024, 1, 6): True, date(2024, 1, 7): True}


def test_turnover_without_inventory(spark):
    lk = lake(spark, pos=[pos("POS-1", "POS_0001", "10", "2025-01-01 10:00:00", "10.00", "7")])
    assert R.inventory_turnover(lk.fact_sales, lk.fact_inventory).collect()[0].turnover_ratio == 100.0


def test_segments_count_versions_or_people(spark):
    lk = lake(
        spark,
        pos=[
            pos("POS-1", "POS_0001", "1", "2025-01-01 10:00:00", "1.00", "7", city="A"),
            pos("POS-2", "POS_0001", "1", "2025-01-03 10:00:00", "1.00", "7", city="B"),
        ],
    )
    by_key = {r.segment: r["count"] for r in R.customer_segments(lk.fact_sales).collect()}
    by_id = {r.segment: r["count"] for r in R.customer_segments(lk.fact_sales, lk.dim_customer, "customer_id").collect()}
    assert by_key == {"New": 2}
    assert by_id == {"Returning": 1}


def test_basket_counts_line_pairs(spark):
    lk = lake(
        spark,
        pos=[
            pos("POS-1", "POS_000X", "1", "2025-01-01 10:00:00", "1.00", "7", name="X"),
            pos("POS-1", "POS_000X", "2", "2025-01-01 10:00:00", "1.00", "7", name="X"),
            pos("POS-1", "POS_000Y", "1", "2025-01-01 10:00:00", "1.00", "7", name="Y"),
        ],
    )
    rows = R.market_basket(lk.fact_sales, lk.dim_product).collect()
    assert [(r.item_a, r.item_b, r.frequency) for r in rows] == [("X", "Y", 2)]


def test_stock_status_signed_and_unsigned(spark):
    lk = lake(
        spark,
        warehouse=[wh("LOG-1", "POS_0001", "INWARD", "10", "2025/01/01"), wh("LOG-2", "POS_0001", "OUTWARD", "4", "2025/01/02")],
    )
    plain = R.inventory_status(lk.fact_inventory, lk.dim_product).collect()
    signed = R.inventory_status(lk.fact_inventory, lk.dim_product, signed_movements=True).collect()
    assert [r.current_stock for r in plain] == [14]
    assert [r.current_stock for r in signed] == [6]


def stored_layers(monkeypatch):
    """Names of the layers that are written from now on."""
    names, stage = [], Lakehouse._stage
    monkeypatch.setattr(Lakehouse, "_stage", lambda self, name, df: names.append(name) or stage(self, name, df))
    return names


def test_web_sales_are_cleaned_once_for_both_kinds_of_city(spark, monkeypatch):
    when = "2026-02-13 10:11:12"
    lines = [web("1", "A", "1", when, price, "7", city=city) for price, city in (("2.00", "Aford"), ("1.00", "Zell"), ("1.00", None), ("1.00", " Byton "))]
    lines += [web("C1", "A", "1", when, "1.00", "7", city="Aford"), web("2", "A", "3", when, "1.00", "7")]
    alone, both = lake(spark, web=lines).silver_online.collect(), lake(spark, web=lines)
    names = stored_layers(monkeypatch)
    assert {r.city for r in both.silver_online_feed_city.collect()} == {"Byton", "Port Alder"}
    assert sorted(both.silver_online.collect()) == sorted(alone)
    assert both.silver_online.columns == lake(spark, web=lines).silver_plan("web").columns
    assert names == ["silver_online_feed_city"]


def test_a_sales_fact_that_is_read_once_is_not_stored_first(spark, monkeypatch):
    names = stored_layers(monkeypatch)
    assert jobs.file_inventory(spark, table_dir("sf0.001")).agg(F.sum("rows")).first()[0] > 0
    jobs.gross_margin_by_product(spark, table_dir("sf0.001"))
    assert "dim_customer" in names and "fact_sales" not in names
