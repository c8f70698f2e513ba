"""Helpers the corpus operations share: stored steps, comparison groups, components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the lineage: what follows survives a lost executor without
    computing the frame again, and several readers share one computation.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def comparison_groups(rows: DataFrame, key: Sequence[str], spread: Column, group_rows: int, total_rows: int) -> DataFrame:
    """Deal rows that share a key into groups small enough for one task each.

    Every two rows with an equal key meet in at least one group.  Rows alone
    under their key are left out.  Small keys are bundled, so a group may hold
    several keys.  The rows of a key with more than ``group_rows`` rows are cut
    into parts by ``spread``, and each two parts form a group: no key, however
    common, ends up whole in one task, and none of its rows is dropped.

    ``total_rows`` (about the number of rows) sets the number of bundles.
    Adds ``bundle``, ``part_a``, ``part_b`` (the group), ``part`` (the row's
    own part) and ``parts`` (the parts of its key).
    """
    half = max(1, group_rows // 2)
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("key_rows")).where("key_rows > 1")
    bundles = max(1, -(-total_rows // group_rows))
    parts = F.when(F.col("key_rows") > group_rows, F.ceil(F.col("key_rows") / half)).otherwise(1).cast("int")
    hashed = F.xxhash64(*key)
    return (
        rows.join(sizes, list(key))
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(spread), F.col("parts")).cast("int"))
        .withColumn(
            "other",
            F.explode(
                F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
                    F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part"))
                )
            ),
        )
        .withColumn("part_a", F.least("part", "other"))
        .withColumn("part_b", F.greatest("part", "other"))
        .withColumn("bundle", F.when(F.col("parts") == 1, F.pmod(hashed, F.lit(bundles))).otherwise(hashed))
        .drop("key_rows", "other")
    )


def star_edges(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links between positions to one edge per linked row, to its group's smallest id.

    At most one edge per row comes out, however dense the links are.
    """
    rank = np.empty(len(ids), dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    rank[order] = np.arange(len(ids))
    a, b = rank[left], rank[right]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = np.flatnonzero(root != np.arange(len(ids)))
    by_rank = ids[order]
    return by_rank[moved], by_rank[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two long columns ``a`` and ``b``.  Rounds of joins hang the
    neighbours of each node under the smallest of them until only stars are
    left, in a number of rounds that grows with the logarithm of the longest
    chain.  Each round is stored; nothing but its row count and checksum
    reaches the driver.  Nodes without a link to another node have no row.
    """

    def kept(df: DataFrame) -> tuple[DataFrame, tuple]:
        out = stored(df.where("a > b").distinct(), "component-links")
        return out, tuple(out.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges, sign = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while sign[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = kept(small.union(least))
        if now == sign:
            break
        sign = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
