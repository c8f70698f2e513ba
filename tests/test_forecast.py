"""The forecast on made-up seasonal sales whose next month is known."""

import math
import random

from tallyhouse.operators.forecast import demand_forecast

SALES = "product_key long, year int, month int, quantity int, total_amount double, is_cancelled boolean"


def seasonal_sales(months: int) -> tuple[list[tuple], dict[int, float], dict[int, int]]:
    """Sales of all but the last month, the last month's demand, and that of the month before."""
    pick, rows, coming, before = random.Random(2), [], {}, {}
    for product in range(60):
        size = pick.choice((2, 10, 50))
        for month in range(months):
            wanted = size * (1 + 0.8 * math.sin(2 * math.pi * month / 12))
            sold = max(0, round(pick.gauss(wanted, math.sqrt(wanted))))
            if month == months - 1:
                coming[product] = sold
            elif sold:  # months without sales have no rows
                rows.append((product, 2023 + month // 12, month % 12 + 1, sold, 2.5 * sold, False))
                before[product] = sold if month == months - 2 else 0
    return [*rows, (1, 2023, 5, 9999, 9999.0, True)], coming, before


def test_forecast_beats_last_month(spark):
    """Over months at the peak of the season, after it and at its end."""
    products = spark.createDataFrame([(i, f"P{i}", "LAMP") for i in range(60)], "product_key long, product_id string, product_description string")
    error = naive = 0
    for months, forecast_month in ((28, "2025-04-01"), (30, "2025-06-01"), (32, "2025-08-01")):
        rows, coming, before = seasonal_sales(months)
        found = demand_forecast(spark.createDataFrame(rows, SALES), products).collect()
        assert {str(r.forecast_month) for r in found} == {forecast_month} and len(found) == 60
        assert all(abs(r.revenue - 2.5 * r.quantity) < 0.05 for r in found)
        missed, last = sum(abs(r.quantity - coming[int(r.product_id[1:])]) for r in found), sum(abs(before.get(i, 0) - coming[i]) for i in coming)
        assert missed < last
        error, naive = error + missed, naive + last
    assert error < 0.7 * naive


def test_no_sales_give_no_forecast(spark):
    products = spark.createDataFrame([], "product_key long, product_id string, product_description string")
    assert demand_forecast(spark.createDataFrame([], SALES), products).count() == 0
