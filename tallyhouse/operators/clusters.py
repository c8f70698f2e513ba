"""Customer segments by recency, frequency and spend, found by k-means.

Customers fall into cells of a fixed grid over the logarithms of the three
measures, so that equal factors count alike in each.  The number of cells
depends on the range of the measures, not on the number of customers: the
iterations run over the small table of cells and their counts, in a fixed order
and with a fixed seed, and reruns give the same segments.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cents
from tallyhouse.schemas import UNKNOWN_CUSTOMER_KEY

MEASURES = ("recency_days", "orders", "revenue")
#: Steps of the grid per unit of the natural logarithm.
STEPS = 10
CELL = ["_" + m for m in MEASURES]


def customer_measures(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """``customer_id``, days since the last sale, number of invoices and revenue of sales that were not cancelled."""
    people = dim_customer.where(F.col("customer_key") != UNKNOWN_CUSTOMER_KEY).select("customer_key", "customer_id")
    day = lambda key: F.to_date(key.cast("string"), "yyyyMMdd")
    last = fact_sales.agg(day(F.max("date_key"))).scalar()
    invoices = (
        fact_sales.where(~F.col("is_cancelled"))
        .groupBy("customer_key", "invoice_id")
        .agg(F.max("date_key").alias("_last"), F.sum(cents("total_amount")).alias("_cents"))
        .join(people, "customer_key")
        .groupBy("customer_id", "invoice_id")
        .agg(F.max("_last").alias("_last"), F.sum("_cents").alias("_cents"))
    )
    return invoices.groupBy("customer_id").agg(
        F.datediff(last, day(F.max("_last"))).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        (F.coalesce(F.sum("_cents"), F.lit(0)) / F.lit(100.0)).alias("revenue"),
    )


def _place(measure: str) -> Column:
    """Grid coordinate of a measure; negative revenue counts as none."""
    return (F.round(F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0))) * STEPS) / STEPS).alias("_" + measure)


def segment_cells(cells: DataFrame, max_segments: int) -> DataFrame:
    """Segment of every cell; ``cells`` has the coordinates and ``n``, the number of customers.

    Of all numbers of segments up to ``max_segments``, the one with the best
    silhouette counts: how much nearer customers are to their own segment than
    to the next one.
    """
    few = VectorAssembler(inputCols=CELL, outputCol="_at").transform(cells.coalesce(1).sortWithinPartitions(*CELL)).checkpoint(eager=True)
    quality = ClusteringEvaluator(featuresCol="_at", predictionCol="_cluster", weightCol="n")
    best, best_score = few.withColumn("_cluster", F.lit(0)), 0.0
    for k in range(2, min(max_segments, few.count() - 1) + 1):
        found = KMeans(k=k, seed=1, maxIter=50, featuresCol="_at", predictionCol="_cluster", weightCol="n").fit(few).transform(few)
        if (score := quality.evaluate(found)) > best_score:
            best, best_score = found, score
    spend = F.sum(F.col("_revenue") * F.col("n")) / F.sum("n")
    order = best.groupBy("_cluster").agg(spend.alias("spend")).orderBy(F.desc("spend"), "_cluster").collect()  # one row per segment
    number = F.lit(None).cast("int")
    for place, row in enumerate(order, 1):
        number = F.when(F.col("_cluster") == row["_cluster"], F.lit(place)).otherwise(number)
    return best.select(*CELL, number.alias("segment"))


def customer_clusters(fact_sales: DataFrame, dim_customer: DataFrame, max_segments: int = 8) -> DataFrame:
    """One row per identified customer with a sale: measures and ``segment``, 1 being the one that spends most.

    No rows without sales.
    """
    customers = customer_measures(fact_sales, dim_customer).select("*", *[_place(m) for m in MEASURES]).checkpoint(eager=True)
    cells = customers.groupBy(*CELL).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return customers.join(segment_cells(cells, max_segments), CELL).select("customer_id", *MEASURES, "segment")
