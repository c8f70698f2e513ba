"""Customer segments on made-up customers of three clearly different kinds."""

import random

from tallyhouse.operators.clusters import customer_clusters

SALES = "customer_key long, invoice_id string, date_key int, total_amount double, is_cancelled boolean"


def test_kinds_of_customers_are_told_apart(spark):
    pick, rows = random.Random(3), []
    kinds = {0: (40, 900.0, 20251200), 1: (6, 60.0, 20251000), 2: (1, 8.0, 20240300)}  # orders, amount, month
    for key in range(1, 181):
        orders, amount, month = kinds[key % 3]
        rows += [(key, f"{key}-{i}", month + pick.randint(1, 28), amount * pick.uniform(0.8, 1.2), False) for i in range(max(1, orders + pick.randint(-2, 2) * (orders > 2)))]
    rows += [(0, "anonymous", 20251231, 9e6, False), (1, "cancelled", 20251231, -9e6, True)]
    sales = spark.createDataFrame(rows, SALES)
    people = spark.createDataFrame([(0, "Unknown"), *[(k, f"C{k}") for k in range(1, 181)]], "customer_key long, customer_id string")
    found = customer_clusters(sales, people).collect()
    assert len(found) == len({r.customer_id for r in found}) == 180
    segments = {kind: {r.segment for r in found if int(r.customer_id[1:]) % 3 == kind} for kind in kinds}
    assert segments == {0: {1}, 1: {2}, 2: {3}}
    assert sorted(customer_clusters(sales.repartition(7), people).collect()) == sorted(found)


def test_no_or_equal_customers(spark):
    people = spark.createDataFrame([(1, "C1"), (2, "C2")], "customer_key long, customer_id string")
    assert customer_clusters(spark.createDataFrame([], SALES), people).count() == 0
    same = spark.createDataFrame([(k, f"{k}", 20250101, 5.0, False) for k in (1, 2)], SALES)
    assert {r.segment for r in customer_clusters(same, people).collect()} == {1}
