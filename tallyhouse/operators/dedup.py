"""Keep one row per key under a total order.

``row_number() == 1`` over a key window is planned as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a key with
many copies is cut down to one row per map task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survivor_order(df: DataFrame, keys: Sequence[str], first: Sequence[Column] = ()) -> list[Column]:
    """Ordering that makes a survivor deterministic.

    ``first`` comes first (for example latest time first); then every
    remaining column in schema order, ascending, NULLs last.
    """
    taken = set(keys)
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in taken]
    return list(first) + rest


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``.

    NULL key values group together (window partitioning is NULL-safe).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_smallest(df: DataFrame, keys: Sequence[str], first: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the smallest by ``first``, then the other columns in order."""
    return keep_first(df, keys, survivor_order(df, keys, first))
