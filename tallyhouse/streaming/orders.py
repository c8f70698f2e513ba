"""Web orders followed live, from order to delivery.

The order stream and the shipment stream each bring silver up to date and note what they
brought in one log of changes.  This stream reads that log.  Each of its batches works
out the invoices it names anew from silver, which holds all earlier orders and shipments.
So either side may come first, however late, and a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import parse_timestamp
from tallyhouse.operators.bronze import add_date_parts
from tallyhouse.plans.pipeline import LakePaths
from tallyhouse.schemas import DATE_PARTS, DELIVERY_TIME_FORMATS, SILVER_DDL
from tallyhouse.session import plan_by_size
from tallyhouse.sources.keyed import KeyDates
from tallyhouse.sources.tables import has_data, read_partitions, upsert
from tallyhouse.streaming.gold import change_log_schema

ORDER_DDL = "invoice_id string, ordered_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, hours_to_ship double"


def order_status(online: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per web invoice with a line that is not cancelled: when it was ordered, shipped and delivered.

    ``ordered_at`` is its earliest such line.  Without a shipment the other columns are
    NULL; ``hours_to_ship`` is negative for an order shipped before its own time.
    """
    ordered = online.where(~F.col("is_cancelled")).groupBy("invoice_id").agg(F.min("order_timestamp").alias("ordered_at"))
    shipped = shipments.select(
        "invoice_id",
        F.col("ship_timestamp").alias("shipped_at"),
        parse_timestamp("delivery_timestamp", DELIVERY_TIME_FORMATS, trim=False).alias("delivered_at"),
    )
    hours = F.expr("timestampdiff(MICROSECOND, ordered_at, shipped_at)") / F.lit(3.6e9)
    return ordered.join(shipped, "invoice_id", "left").withColumn("hours_to_ship", hours)


def refresh_orders(spark: SparkSession, paths: LakePaths, invoices: DataFrame) -> None:
    """Work out the stored status of some invoices anew; one that no longer has an order goes."""
    table = paths.gold("order_status")
    invoices = invoices.where("invoice_id IS NOT NULL").distinct().checkpoint(eager=True)

    def lines(feed: str) -> DataFrame:
        if not has_data(spark, paths.silver(feed)):
            return spark.createDataFrame([], SILVER_DDL[feed])
        dates = KeyDates(spark, paths.silver(feed), ["invoice_id"]).of(invoices)
        rows = read_partitions(spark, paths.silver(feed), [tuple(r) for r in dates.collect()], schema=SILVER_DDL[feed])
        return rows.join(invoices, "invoice_id", "left_semi")

    status = add_date_parts(order_status(lines("web"), lines("shipments")), "ordered_at").checkpoint(eager=True)
    stored = KeyDates(spark, table, ["invoice_id"])
    stored.add(status)
    upsert(
        spark, table, status, ["invoice_id"], DATE_PARTS,
        resolve=lambda old, new: old.join(invoices, "invoice_id", "left_anti").unionByName(new),
        moved_dates=lambda _: stored.of(invoices),
    )


def start_order_stream(
    spark: SparkSession, paths: LakePaths, checkpoint: str, trigger: str = "60 seconds", once: bool = False, batch_files: int | None = None
) -> StreamingQuery:
    """Keep the order status table current from the log of silver changes."""
    reader = spark.readStream.schema(change_log_schema())
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    changes = reader.parquet(paths.changes()).where(F.col("feed").isin("web", "shipments"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        plan_by_size(batch)
        named = batch.select("invoice_id", "feed", *DATE_PARTS).checkpoint(eager=True)
        if has_data(spark, paths.silver("web")):
            # Sales are stored by their own date, so only this stream keeps their dates by invoice.
            KeyDates(spark, paths.silver("web"), ["invoice_id"]).add(named.where("feed = 'web'"))
        refresh_orders(spark, paths, named.select("invoice_id"))

    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)).start()
