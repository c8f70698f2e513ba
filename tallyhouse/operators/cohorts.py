"""Customer cohorts over time, and the sales cube behind dashboard slicing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import cents
from tallyhouse.schemas import UNKNOWN_CUSTOMER_KEY

CUBE_LEVELS = ("source_channel", "city", "year", "month")


def customer_cohorts(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """How many of each month's new customers buy again in later months, and for how much.

    A person's sales count under all versions of the customer dimension; the
    Unknown member is left out.  Every cohort has a row for each month up to the
    latest month with sales.  Sales are summed per customer key and month before
    anything else, so a customer with very many sales is one row per month from
    there on.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("_month")
    people = dim_customer.where(F.col("customer_key") != UNKNOWN_CUSTOMER_KEY).select("customer_key", "customer_id")
    monthly = (
        fact_sales.groupBy("customer_key", month)
        .agg(F.sum(cents("total_amount")).alias("_cents"))
        .join(people, "customer_key")
        .groupBy("customer_id", "_month")
        .agg(F.sum("_cents").alias("_cents"))
        .withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    active = monthly.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents")
    )
    # From here on there is one row per cohort and month.
    last = fact_sales.select(month).agg(F.max("_month")).scalar()
    cohorts = active.where("months_since = 0").select(
        "_cohort", F.col("active_customers").alias("customers"), F.explode(F.sequence(F.lit(0), last - F.col("_cohort"))).alias("months_since")
    )
    present = F.coalesce("active_customers", F.lit(0))
    return cohorts.join(active, ["_cohort", "months_since"], "left").select(
        F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), F.col("_cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since",
        "customers",
        present.alias("active_customers"),
        (present / F.col("customers")).alias("retention"),
        (F.coalesce("_cents", F.lit(0)) / F.lit(100.0)).alias("revenue"),
    )


def sales_cube(fact_sales: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and customers at all 16 subtotal levels of channel, city, year and month.

    A column that a level leaves out is NULL.  Each measure is reduced to the
    finest level before the levels multiply its rows: sums to one row per group,
    the two distinct counts to the distinct ids per group.
    """
    measures = {
        "_cents": fact_sales.groupBy(*CUBE_LEVELS).agg(F.sum(cents("total_amount")).alias("_cents"), F.sum(F.col("quantity").cast("long")).alias("quantity")),
        "orders": fact_sales.select(*CUBE_LEVELS, "invoice_id").distinct(),
        "customers": fact_sales.select(*CUBE_LEVELS, "customer_key").distinct(),
    }
    level = F.grouping_id().alias("_level")
    parts = [
        measures["_cents"].cube(*CUBE_LEVELS).agg(level, F.sum("_cents").alias("_cents"), F.sum("quantity").alias("quantity")),
        measures["orders"].cube(*CUBE_LEVELS).agg(level, F.count_distinct("invoice_id").alias("orders")),
        measures["customers"].cube(*CUBE_LEVELS).agg(level, F.count_distinct("customer_key").alias("customers")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*CUBE_LEVELS, "_level")
    return together.agg(*[F.sum(c).alias(c) for c in ("_cents", "quantity", "orders", "customers")]).select(
        *CUBE_LEVELS, (F.col("_cents") / F.lit(100.0)).alias("revenue"), "quantity", "orders", "customers"
    )
