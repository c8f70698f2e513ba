"""Ordered-neighbour and as-of operators that stay parallel under hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
customer holding a third of all sales would serialise the job.  These
operators split each key's timeline into time buckets (an hour by default):
the window runs per ``(key, bucket)``, and a small per-bucket summary — one row
per key and bucket — carries values across bucket borders.  Results are exact;
only the unit of parallel work changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "hour"


def time_bucket(ts: Column | str, unit: str = DEFAULT_BUCKET) -> Column:
    """The bucket a time falls in; NULL times share one bucket."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_trunc(unit, t), F.lit("0001-01-01").cast("timestamp")).cast("timestamp_ntz")


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bucket_col: str,
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's values per key, in ``order_col`` order.

    ``order_col`` must be unique within a key and ``bucket_col`` must be a
    non-decreasing function of it.  Adds ``<prefix><col>`` for each value and
    ``_has_prev``.  The input is expected to be clustered by
    ``(*keys, bucket_col)``; otherwise the window shuffles it that way.
    """
    keys = list(keys)
    part = keys + [bucket_col]
    w = Window.partitionBy(*part).orderBy(order_col)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    vals = F.struct(*[F.col(c) for c in value_cols])
    inner = df.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lag(vals).over(w).alias("_lag"),
        F.last(vals).over(w_all).alias("_bucket_last"),
    )
    # One row per (key, bucket): the bucket's last values, then the previous
    # bucket's last values per key.  A hot key contributes one row per bucket.
    summary = inner.filter(F.col("_rn") == 1).select(*part, "_bucket_last")
    ws = Window.partitionBy(*keys).orderBy(bucket_col)
    carry = summary.select(*part, F.lag("_bucket_last").over(ws).alias("_carry"))
    joined = inner.join(carry, on=part, how="left")
    first = F.col("_rn") == 1
    prev = F.when(first, F.col("_carry")).otherwise(F.col("_lag"))
    out = joined.withColumn("_prev", prev).withColumn("_has_prev", F.col("_prev").isNotNull())
    for c in value_cols:
        out = out.withColumn(prefix + c, F.col("_prev")[c])
    return out.drop("_rn", "_lag", "_bucket_last", "_carry", "_prev")


def next_values(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bucket_col: str,
    prefix: str = "next_",
) -> DataFrame:
    """Add the next row's values per key, in ``order_col`` order (see :func:`previous_values`)."""
    keys = list(keys)
    part = keys + [bucket_col]
    w = Window.partitionBy(*part).orderBy(order_col)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    vals = F.struct(*[F.col(c) for c in value_cols])
    inner = df.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lead(vals).over(w).alias("_lead"),
        F.first(vals).over(w_all).alias("_bucket_first"),
        F.count(F.lit(1)).over(w_all).alias("_n"),
    )
    summary = inner.filter(F.col("_rn") == 1).select(*part, "_bucket_first")
    ws = Window.partitionBy(*keys).orderBy(bucket_col)
    carry = summary.select(*part, F.lead("_bucket_first").over(ws).alias("_carry"))
    joined = inner.join(carry, on=part, how="left")
    last = F.col("_rn") == F.col("_n")
    nxt = F.when(last, F.col("_carry")).otherwise(F.col("_lead"))
    out = joined.withColumn("_next", nxt)
    for c in value_cols:
        out = out.withColumn(prefix + c, F.col("_next")[c])
    return out.drop("_rn", "_lead", "_bucket_first", "_n", "_carry", "_next")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Attach to each left row the right row of the same key with the greatest
    ``right_time <= left_time``.

    Left rows without such a right row get NULLs.  Right times must be unique
    per key.  Both sides are unioned and sorted per ``(key, time bucket)``; the
    last right row seen before a left row is its match, and a per-bucket
    summary supplies the match carried over from earlier buckets.  No
    key-only partition, no range join, no fan-out.
    """
    left_cols = left.columns
    lt = left.select(
        F.col(key).alias("_k"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*right_cols).alias("s")).schema["s"].dataType).alias("_r"),
    )
    rt = right.select(
        F.col(key).alias("_k"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(lt.schema["_l"].dataType).alias("_l"),
        F.struct(*[F.col(c) for c in right_cols]).alias("_r"),
    )
    u = lt.unionByName(rt).withColumn("_b", time_bucket("_t", bucket_unit))
    part = ["_k", "_b"]
    order = [F.col("_t").asc_nulls_first(), F.col("_side")]
    w = Window.partitionBy(*part).orderBy(*order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    u = u.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.last("_r", ignorenulls=True).over(w_run).alias("_match"),
        F.last("_r", ignorenulls=True).over(w_all).alias("_bucket_last"),
    )
    summary = u.filter(F.col("_rn") == 1).select(*part, "_bucket_last")
    ws = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, F.last("_bucket_last", ignorenulls=True).over(ws).alias("_carry"))
    lefts = u.filter(F.col("_side") == 1).join(carry, on=part, how="left")
    matched = F.coalesce(F.col("_match"), F.col("_carry"))
    # A NULL key or time matches nothing.
    matched = F.when(F.col("_t").isNotNull() & F.col("_k").isNotNull(), matched)
    return lefts.select(
        *[F.col("_l")[c].alias(c) for c in left_cols],
        *[matched[c].alias(c) for c in right_cols],
    )


def interval_join(
    left: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    value_cols: Sequence[str],
    bucket_unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Attach to each left row the interval of the same key containing its time.

    Intervals are ``[start, end)`` with a NULL end meaning open, and must not
    overlap within a key, so at most one matches and no row fans out; left
    rows with no containing interval keep NULLs.

    The work on left rows is one equi-join on ``(key, time bucket)`` with a
    range condition: no sort, no window over them, and adaptive execution can
    split a hot ``(key, bucket)``.  The candidate intervals of each bucket
    (the one in force at the bucket's start plus those starting inside it)
    are found on the distinct buckets only, with :func:`asof_join`.
    """
    t = F.col(time_col)
    lb = left.withColumn("_lb", time_bucket(t, bucket_unit))
    spans = intervals.select(
        F.col(key).alias("_ik"), F.col(start_col).alias("_s"), F.col(end_col).alias("_e"), *[F.col(c) for c in value_cols]
    )
    buckets = lb.select(F.col(key).alias("_ik"), "_lb").distinct()
    # The interval in force at each bucket's start (the as-of match at that instant).
    carried = asof_join(buckets, spans, "_ik", "_lb", "_s", ["_s", "_e", *value_cols], "day")
    carried = carried.filter(F.col("_s").isNotNull())
    # Intervals that start inside a bucket.
    inside = spans.withColumn("_lb", time_bucket("_s", bucket_unit)).join(buckets, ["_ik", "_lb"], "left_semi")
    cols = ["_ik", "_lb", "_s", "_e", *value_cols]
    candidates = carried.select(*cols).unionByName(inside.select(*cols)).distinct()
    cond = (
        (F.col("_lk") == F.col("_ik"))
        & (F.col("_lb") == F.col("_cb"))
        & (F.col("_s") <= t)
        & (F.col("_e").isNull() | (t < F.col("_e")))
    )
    joined = lb.withColumnRenamed(key, "_lk").join(
        candidates.withColumnRenamed("_lb", "_cb"), cond, "left"
    )
    return joined.select(
        *[F.col("_lk").alias(key) if c == key else F.col(c) for c in left.columns],
        *[F.col(c) for c in value_cols],
    )
