"""Estimating reports stay within their error bounds of the exact answers,
and the incremental-state reports equal brute-force recomputations."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import functions as F

from tallyhouse.plans import jobs
from tallyhouse.plans.layers import Lakehouse

from .conftest import table_dir


def test_distinct_customers_within_five_percent(spark):
    folder = table_dir("sf0.001")
    got = {(r.year, r.month): r.est_customers for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    lk = Lakehouse(spark, folder)
    rows = lk.silver_plan("web").unionByName(lk.silver_plan("pos"))
    exact = {
        (r.year, r.month): r.n
        for r in rows.groupBy("year", "month")
        .agg(F.count_distinct(F.when(F.col("customer_id") != "Unknown", F.col("customer_id"))).alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_delivery_quantiles_within_rank_error(spark):
    folder = table_dir("sf0.001")
    got = {r.country: r for r in jobs.delivery_days_quantiles(spark, folder).collect()}
    ships = jobs.gold_fact_shipments(spark, folder).filter(F.col("delivery_days").isNotNull())
    values: dict = {}
    for r in ships.select("country", "delivery_days").collect():
        values.setdefault(r.country, []).append(r.delivery_days)
    assert set(got) == set(values)
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country].shipments == n
        for q, v in ((0.5, got[country].p50_days), (0.9, got[country].p90_days)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark):
    folder = table_dir("sf0.001")
    got = {r.product_key: r.est_share for r in jobs.heavy_hitter_products(spark, folder).collect()}
    fact = jobs.gold_fact_sales(spark, folder)
    n = fact.count()
    exact = {r.product_key: r.c / n for r in fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("c")).collect()}
    for key, share in exact.items():
        if share >= 0.01:
            assert key in got
        if share < 0.009:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001


def test_frequent_itemsets_match_brute_force(spark):
    folder = table_dir("sf0.001")
    got = {tuple(r["items"]): r.support_count for r in jobs.frequent_itemsets(spark, folder).collect()}
    lk = Lakehouse(spark, folder)
    lines = lk.fact_sales.join(lk.dim_product.select("product_key", "product_id"), "product_key")
    baskets = [set(r.items) for r in lines.groupBy("invoice_id").agg(F.collect_set("product_id").alias("items")).collect()]
    need = math.ceil(0.01 * len(baskets))
    counts: dict = {}
    for b in baskets:
        items = sorted(b)
        for size in range(1, len(items) + 1):
            for combo in combinations(items, size):
                counts[combo] = counts.get(combo, 0) + 1
    want = {k: v for k, v in counts.items() if v >= need}
    assert got == want
