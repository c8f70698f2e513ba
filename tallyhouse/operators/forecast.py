"""Next month's demand per product from its sales history.

A product's months are freed from the season, which all products share, and averaged with
recent months counting more.  How much more is chosen by forecasting the last known month
from those before it.  Months without sales count as zero from a product's first sale on.
Everything is an aggregate over at most one row per product and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of a month relative to the month after it; the one that forecasts best is taken.
DECAYS = (0.5, 0.7, 0.85, 0.95, 1.0)
#: Average months that pull a calendar month's share towards an even one.
SEASON_PRIOR = 0.2


def monthly_demand(sales: DataFrame) -> DataFrame:
    """``product_key, month, quantity, revenue`` of sales that were not cancelled; ``month`` counts from year 0.

    Each product has all months from its first sale to the last month of the table.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("month")
    sold = sales.where(~F.col("is_cancelled")).groupBy("product_key", month).agg(F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("revenue"))
    first = sold.groupBy("product_key").agg(F.min("month").alias("first"))
    last = sold.agg(F.max("month").alias("last"))
    months = first.crossJoin(last).select("product_key", F.explode(F.sequence("first", "last")).alias("month"))  # ``last`` is one row
    return months.join(sold, ["product_key", "month"], "left").na.fill(0)


def season(history: DataFrame) -> DataFrame:
    """``calendar_month, factor``: demand in a calendar month relative to an average month."""
    totals = history.groupBy("month").agg(F.sum("quantity").alias("total"))
    average = totals.agg(F.avg("total").alias("average"))
    shares = totals.crossJoin(average).groupBy((F.col("month") % 12).alias("calendar_month"))  # one row, at most as many as months
    prior = F.lit(SEASON_PRIOR)
    factor = (F.sum(F.col("total") / F.col("average")) + prior) / (F.count(F.lit(1)) + prior)
    return shares.agg(F.greatest(factor, F.lit(0.05)).alias("factor"))


def forecast_month(demand: DataFrame, target: int, decays: tuple[float, ...] = DECAYS) -> DataFrame:
    """Forecast month ``target`` from the months before it: ``product_key``, ``price``, and ``quantity_<i>`` for each decay."""
    history = demand.where(F.col("month") < target)
    factors = season(history).checkpoint(eager=True)  # twelve rows
    coming = factors.where(F.col("calendar_month") == target % 12).first()
    level = history.withColumn("calendar_month", F.col("month") % 12).join(factors, "calendar_month")
    age = F.lit(target - 1) - F.col("month")
    quantities = [
        F.greatest(F.sum(F.pow(F.lit(d), age) * F.col("quantity") / F.col("factor")) / F.sum(F.pow(F.lit(d), age)), F.lit(0.0)) * (coming.factor if coming else 1.0)
        for d in decays
    ]
    recent = F.pow(F.lit(0.8), age)
    price = F.try_divide(F.sum(recent * F.col("revenue")), F.sum(recent * F.col("quantity")))
    return level.groupBy("product_key").agg(price.alias("price"), *[q.alias(f"quantity_{i}") for i, q in enumerate(quantities)])


def demand_forecast(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Expected quantity and revenue of each product in the month after the last one in ``sales``.

    Returns ``product_id, product_description, forecast_month, quantity, revenue``; no rows without sales.
    """
    demand = monthly_demand(sales).checkpoint(eager=True)
    last = demand.agg(F.max("month")).first()[0]
    if last is None:
        last, best = 0, 0
    else:
        tried = forecast_month(demand, last).join(demand.where(F.col("month") == last), "product_key")
        errors = tried.agg(*[F.sum(F.abs(F.col(f"quantity_{i}") - F.col("quantity"))) for i in range(len(DECAYS))]).first()
        best = min(range(len(DECAYS)), key=lambda i: (errors[i] or 0.0, i))
    found = forecast_month(demand, last + 1, (DECAYS[best],)).join(products, "product_key")
    coming = F.make_date(F.lit((last + 1) // 12), F.lit((last + 1) % 12 + 1), F.lit(1))
    revenue = F.coalesce(F.col("quantity_0") * F.col("price"), F.lit(0.0))
    return found.select(
        "product_id", "product_description", coming.alias("forecast_month"), F.round("quantity_0", 2).alias("quantity"), F.round(revenue, 2).alias("revenue")
    )
