"""Bronze, silver and gold built from the landing tables of one folder.

:class:`Lakehouse` wires the transforms together.  Bronze and reports are
lazy plans; silver tables, the dimensions and the sales fact are staged once
as Parquet under the shared folder (``spark.checkpoint.dir``) when first
used, as the stored pipeline keeps them, so no layer is re-derived for each
of its uses and later joins see measured table sizes.  ``Options`` select the
documented variants of the business rules.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import bronze as B
from tallyhouse.operators import cleanse as C
from tallyhouse.operators import scd as S
from tallyhouse.operators import star as G
from tallyhouse.schemas import FEEDS, POS, SHIPMENTS, UNKNOWN, WAREHOUSE, WEB
from tallyhouse.session import ensure_utc, scratch_dir
from tallyhouse.sources.feeds import read_feed_table


@dataclass
class Options:
    """Variants of the business rules; the defaults reproduce the standard build."""

    use_feed_city: bool = False
    normalize_city: bool = False
    unmatched: str = "drop"
    bucket_unit: str = "hour"
    # Write silver, dimensions and the sales fact once to the shared folder and
    # read them back, as the stored pipeline does; otherwise every use of a
    # layer re-derives it from the landing tables inside one large plan.
    stage_layers: bool = True


@dataclass
class Lakehouse:
    """All layers of the lakehouse over the landing tables in ``data_dir``.

    ``feeds`` may override a feed's landing lines (for example a subset that
    has arrived so far); missing entries are read from ``data_dir``.
    """

    spark: SparkSession
    data_dir: str
    options: Options = field(default_factory=Options)
    feeds: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)
        self._stage_root: str | None = None

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a layer once as Parquet under the shared folder and read it back.

        Later plans scan the stored files with column pruning, and joins see
        their measured size, so a small dimension is broadcast on evidence.
        """
        if not self.options.stage_layers:
            return df
        if self._stage_root is None:
            self._stage_root = scratch_dir(self.spark, "layers")
        path = os.path.join(self._stage_root, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    # landing -------------------------------------------------------------
    def landing(self, feed: str) -> DataFrame:
        if feed not in self.feeds:
            self.feeds[feed] = read_feed_table(self.spark, self.data_dir, FEEDS[feed])
        return self.feeds[feed]

    # bronze --------------------------------------------------------------
    def bronze_split(self, feed: str) -> B.BronzeSplit:
        return B.split_event_time(self.landing(feed), FEEDS[feed])

    def bronze(self, feed: str) -> DataFrame:
        return self.bronze_split(feed).rows

    def rejects(self, feed: str) -> DataFrame:
        return self.bronze_split(feed).rejects

    def line_times(self, feed: str) -> DataFrame:
        return B.line_times(self.landing(feed), FEEDS[feed])

    def counted_bronze(self, feed: str) -> DataFrame:
        """As many rows as bronze, without its text columns."""
        return self.line_times(feed).where("event_time IS NOT NULL")

    # silver --------------------------------------------------------------
    def silver_rows(self, feed: str) -> DataFrame:
        """Event-time-parsed lines for silver.

        Copies of a landing line are verbatim, so the silver key dedup
        collapses them anyway; skipping the line-level ``distinct`` here saves
        a full shuffle of the raw feed.
        """
        return B.split_event_time(self.landing(feed), FEEDS[feed], dedup_lines=False).rows

    def silver_plan(self, feed: str, use_feed_city: bool = False) -> DataFrame:
        """The silver table of a feed as a lazy plan over the landing lines."""
        rows = self.silver_rows(feed)
        if feed == WEB.name:
            return C.clean_online(rows, use_feed_city=use_feed_city)
        if feed == POS.name:
            return C.clean_pos(rows)
        if feed == WAREHOUSE.name:
            return C.clean_warehouse(rows)
        return C.clean_shipments(rows)

    @cached_property
    def silver_online(self) -> DataFrame:
        if "silver_online_feed_city" in self.__dict__:
            # The city decides last which line of a sale survives, so both tables keep the same lines.
            return self.silver_online_feed_city.withColumn("city", F.lit(UNKNOWN))
        return self._stage("silver_online", self.silver_plan(WEB.name))

    @cached_property
    def silver_online_feed_city(self) -> DataFrame:
        return self._stage("silver_online_feed_city", self.silver_plan(WEB.name, use_feed_city=True))

    @cached_property
    def silver_pos(self) -> DataFrame:
        return self._stage("silver_pos", self.silver_plan(POS.name))

    @cached_property
    def silver_warehouse(self) -> DataFrame:
        return self._stage("silver_warehouse", self.silver_plan(WAREHOUSE.name))

    @cached_property
    def silver_shipments(self) -> DataFrame:
        return self._stage("silver_shipments", self.silver_plan(SHIPMENTS.name))

    # gold ----------------------------------------------------------------
    @cached_property
    def observations(self) -> DataFrame:
        online = self.silver_online_feed_city if self.options.use_feed_city else self.silver_online
        return S.customer_observations(online, self.silver_pos, normalize_city=self.options.normalize_city)

    def dim_customer_plan(self) -> DataFrame:
        return S.build_dim_customer(self.observations, self.options.bucket_unit)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._stage("dim_customer", self.dim_customer_plan())

    def dim_product_plan(self) -> DataFrame:
        return G.build_dim_product(self.silver_online, self.silver_pos, self.silver_warehouse)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._stage("dim_product", self.dim_product_plan())

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.build_dim_date([self.silver_online, self.silver_pos])

    @cached_property
    def dim_date_continuous(self) -> DataFrame:
        return G.build_dim_date_continuous(
            [
                self.silver_online.select("order_timestamp"),
                self.silver_pos.select("order_timestamp"),
                self.silver_warehouse.select("log_timestamp"),
            ]
        )

    def fact_sales_plan(self) -> DataFrame:
        return G.build_fact_sales(
            self.silver_online,
            self.silver_pos,
            self.silver_shipments,
            self.dim_customer,
            self.dim_product,
            unmatched=self.options.unmatched,
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._stage("fact_sales", self.fact_sales_plan())

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return G.build_fact_inventory(self.silver_warehouse, self.dim_product)

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return G.build_fact_shipments(self.silver_shipments, self.fact_sales)
