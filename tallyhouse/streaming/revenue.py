"""Revenue per day and channel, kept current by the order streams.

Each micro-batch upserts its sales into silver, then recomputes the figures of
just the dates it touched from the stored silver table (a partition-pruned
read) and upserts them.  Because the figure is recomputed from silver rather
than added to, a re-sent line counts once, a corrected line replaces its
earlier value, and a line however late still lands in its day.  The table is
partitioned by channel, so the web and store streams never rewrite each
other's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import exact_money_sum
from tallyhouse.sources.tables import partition_filter, read_table, upsert
from tallyhouse.streaming.ingest import IngestPaths, start_ingest


def daily_revenue(sales: DataFrame) -> DataFrame:
    """``sale_date, source_channel, lines, revenue`` of silver sales rows."""
    return sales.groupBy(F.make_date("year", "month", "day").alias("sale_date"), "source_channel").agg(
        F.count(F.lit(1)).alias("lines"), exact_money_sum("total_amount").alias("revenue")
    )


def refresh_daily_revenue(spark: SparkSession, new_sales: DataFrame, silver_path: str, revenue_path: str) -> None:
    """Recompute and upsert the figures of the dates present in ``new_sales``."""
    days = [tuple(r) for r in new_sales.select("year", "month", "day").distinct().collect()]
    if not days:
        return
    silver = read_table(spark, silver_path).filter(partition_filter(days, ["year", "month", "day"]))
    figures = daily_revenue(silver).checkpoint(eager=True)
    upsert(spark, revenue_path, figures, ["sale_date", "source_channel"], ["source_channel"], key_fixes_partition=True)


def start_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    paths: IngestPaths,
    revenue_path: str,
    checkpoint: str,
    trigger: str = "60 seconds",
    once: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest one order feed (web or pos) and keep its daily revenue current."""
    if paths.silver is None:
        raise ValueError("the revenue stream needs a silver table")

    def on_silver(new: DataFrame, batch_id: int) -> None:
        refresh_daily_revenue(spark, new, paths.silver, revenue_path)

    return start_ingest(
        spark, landing_dir, feed, paths, checkpoint, trigger=trigger, once=once,
        files_per_trigger=files_per_trigger, on_silver=on_silver,
    )
