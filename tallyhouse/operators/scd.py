"""Type 2 customer dimension: observations, change detection, versions, as-of lookup.

A customer's version changes whenever the (city, country) of an observation
differs, NULL-safely, from the observation just before it in time.  All
per-customer sequencing goes through :mod:`tallyhouse.operators.sequence`, so
a customer with a huge share of the sales does not end up in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import surrogate_key, timestamp_text
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.sequence import (
    DEFAULT_BUCKET,
    asof_join,
    interval_join,
    next_values,
    previous_values,
    time_bucket,
)
from tallyhouse.schemas import DIM_CUSTOMER_COLUMNS, START_OF_TIME, UNKNOWN, UNKNOWN_CUSTOMER_KEY

OBSERVATION_COLUMNS = ("customer_id", "city", "country", "order_timestamp", "source")


def customer_observations(
    online: DataFrame,
    pos: DataFrame,
    normalize_city: bool = False,
    include_unknown: bool = False,
) -> DataFrame:
    """Customer sightings from the silver sales of both channels.

    Web rows are tagged ``Online`` and store rows ``POS``.  Anonymous sales are
    left out unless ``include_unknown``.  With ``normalize_city`` the city and
    country are trimmed and upper-cased, so case and spacing open no version.
    """
    def tag(df: DataFrame, source: str) -> DataFrame:
        return df.select("customer_id", "city", "country", "order_timestamp", F.lit(source).alias("source"))

    obs = tag(online, "Online").unionByName(tag(pos, "POS"))
    if not include_unknown:
        obs = obs.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != UNKNOWN))
    if normalize_city:
        obs = obs.withColumns({"city": F.upper(F.trim("city")), "country": F.upper(F.trim("country"))})
    return obs


def _changes_with_bucket(obs: DataFrame, bucket_unit: str) -> DataFrame:
    """Change rows of each customer, still carrying the time bucket column."""
    bucketed = obs.withColumn("_b", time_bucket("order_timestamp", bucket_unit)).repartition("customer_id", "_b")
    # One observation per (customer, instant): the smallest by city, country, source.
    once = keep_first(
        bucketed,
        ["customer_id", "_b", "order_timestamp"],
        [F.col("city").asc_nulls_last(), F.col("country").asc_nulls_last(), F.col("source").asc_nulls_last()],
    )
    seq = previous_values(once, ["customer_id"], "order_timestamp", ["city", "country"], "_b")
    same = F.col("city").eqNullSafe(F.col("prev_city")) & F.col("country").eqNullSafe(F.col("prev_country"))
    return seq.filter(~F.col("_has_prev") | ~same).select(
        "customer_id", "city", "country", "source", F.col("order_timestamp").alias("valid_from"), "_b"
    )


def scd2_changes(obs: DataFrame, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Reduce observations to those where city or country changed.

    Each customer's first observation is always a change.  Output:
    ``customer_id, city, country, source, valid_from``.
    """
    return _changes_with_bucket(obs, bucket_unit).drop("_b")


def versions_from_changes(changes: DataFrame, bucket_col: str | None = None, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Validity intervals, current flag and hashed key for a set of change rows."""
    if bucket_col is None:
        changes = changes.withColumn("_b", time_bucket("valid_from", bucket_unit))
        bucket_col = "_b"
    nxt = next_values(changes, ["customer_id"], "valid_from", ["valid_from"], bucket_col, prefix="_next_")
    return nxt.select(
        surrogate_key("customer_id", timestamp_text("valid_from")).alias("customer_key"),
        "customer_id",
        "city",
        "country",
        "source",
        "valid_from",
        F.col("_next_valid_from").alias("valid_to"),
        F.col("_next_valid_from").isNull().alias("is_current"),
    )


def unknown_member(spark) -> DataFrame:
    """The member that anonymous sales point to: key 0, current since 1900."""
    row = [(UNKNOWN_CUSTOMER_KEY, UNKNOWN, UNKNOWN, UNKNOWN, "SYSTEM", datetime(1900, 1, 1), None, True)]
    schema = (
        "customer_key bigint, customer_id string, city string, country string, source string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    )
    return spark.createDataFrame(row, schema)


def build_versions(obs: DataFrame, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """The versions of every observed customer."""
    return versions_from_changes(_changes_with_bucket(obs, bucket_unit), "_b")


def build_dim_customer(obs: DataFrame, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Full build of the Type 2 customer dimension from observations."""
    return build_versions(obs, bucket_unit).unionByName(unknown_member(obs.sparkSession)).select(*DIM_CUSTOMER_COLUMNS)


def high_water_mark(dim: DataFrame) -> Column:
    """Largest ``valid_from`` of a stored dimension as a one-row frame's column."""
    return F.coalesce(F.max("valid_from"), F.lit(START_OF_TIME).cast("timestamp_ntz"))


def after_watermark(obs: DataFrame, dim: DataFrame) -> DataFrame:
    """Observations strictly newer than the dimension's largest ``valid_from``.

    The watermark is an uncorrelated scalar subquery, so the observations are
    filtered where they are read, with no join at all.
    """
    mark = dim.agg(high_water_mark(dim).alias("_w")).scalar()
    return obs.filter(F.col("order_timestamp") > mark).select(
        "customer_id", "city", "country", "order_timestamp", "source"
    )


def scd2_classify(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Label staged changes against the stored current versions.

    ``INSERT_NEW`` without a current version, ``UPDATE_INSERT`` when city or
    country differs NULL-safely from it, otherwise ``IGNORE``.
    """
    current = dim.filter(F.col("is_current")).select(
        "customer_id", F.col("city").alias("_cur_city"), F.col("country").alias("_cur_country"), F.lit(True).alias("_has")
    )
    j = staged.join(current, on="customer_id", how="left")
    same = F.col("city").eqNullSafe(F.col("_cur_city")) & F.col("country").eqNullSafe(F.col("_cur_country"))
    action = (
        F.when(F.col("_has").isNull(), F.lit("INSERT_NEW"))
        .when(~same, F.lit("UPDATE_INSERT"))
        .otherwise(F.lit("IGNORE"))
    )
    return j.select(*staged.columns, action.alias("action"))


def point_in_time_keys(
    facts: DataFrame,
    dim: DataFrame,
    time_col: str = "order_timestamp",
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``customer_key``: the version valid at each row's time.

    Valid means ``valid_from <= t`` and ``t < valid_to`` (or an open end), so a
    row exactly at ``valid_to`` takes the next version.  Anonymous rows get
    key 0 without touching the join, which keeps the hottest key out of it.
    Rows no version covers get NULL and are kept.  The lookup is a bucketed
    interval join, so a customer or an hour holding a large share of the
    sales is split across tasks rather than sorted in one.
    """
    known = facts.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != UNKNOWN))
    anonymous = facts.filter(F.col("customer_id").isNull() | (F.col("customer_id") == UNKNOWN))
    versions = dim.filter(F.col("customer_id") != UNKNOWN).select(
        "customer_id",
        F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        F.col("customer_key").alias("_ck"),
    )
    matched = interval_join(known, versions, "customer_id", time_col, "_vf", "_vt", ["_ck"], bucket_unit)
    keyed = matched.withColumnRenamed("_ck", "customer_key")
    return keyed.unionByName(anonymous.withColumn("customer_key", F.lit(UNKNOWN_CUSTOMER_KEY).cast("long")))


def order_customer_keys(orders: DataFrame, dim: DataFrame, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``customer_key`` to orders, under the rules of :func:`point_in_time_keys`.

    For frames of few, narrow rows, such as one per invoice: these are sorted
    together with the versions by customer and time bucket, which takes fewer
    shuffles than the interval join that spares wide rows a sort.
    """
    anonymous = F.col("customer_id").isNull() | (F.col("customer_id") == UNKNOWN)
    versions = dim.filter(F.col("customer_id") != UNKNOWN).select(
        "customer_id", "valid_from", F.col("valid_to").alias("_vt"), F.col("customer_key").alias("_ck")
    )
    found = asof_join(orders.filter(~anonymous), versions, "customer_id", "order_timestamp", "valid_from", ["_vt", "_ck"], bucket_unit)
    valid = F.col("_vt").isNull() | (F.col("order_timestamp") < F.col("_vt"))
    known = found.select(*orders.columns, F.when(valid, F.col("_ck")).alias("customer_key"))
    return known.unionByName(orders.filter(anonymous).withColumn("customer_key", F.lit(UNKNOWN_CUSTOMER_KEY).cast("long")))
