"""Random-projection trees over vectors: recursive random splits near the median.

A split projects a node's vectors on a random direction and cuts at the median.
With a spill, the vectors nearest to the cut go to both sides, so that close
vectors are seldom parted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Tree:
    """Splits in an implicit binary tree: children of node i are 2i + 1 and 2i + 2."""

    directions: np.ndarray
    low: np.ndarray  # the right child takes projections from here on
    high: np.ndarray  # the left child takes projections up to here
    depth: int
    seed: int = field(default=0)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they belong to; rows in a spill belong to several."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for _ in range(self.depth):
            at = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes])
            left, right = at <= self.high[nodes], at >= self.low[nodes]
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        return rows, nodes


def grow(vectors: np.ndarray, depth: int, spill: float, seed: int) -> Tree:
    """Fit a tree of the given depth; ``spill`` is the share of a node's rows that both children take."""
    random = np.random.default_rng(seed)
    inner = 2**depth - 1
    width = vectors.shape[1]
    tree = Tree(random.standard_normal((inner, width)), np.zeros(inner), np.zeros(inner), depth, seed)
    members = {0: np.arange(len(vectors))}
    for node in range(inner):
        rows = members.pop(node)
        if not len(rows):
            members[2 * node + 1] = members[2 * node + 2] = rows
            continue
        at = vectors[rows] @ tree.directions[node]
        tree.low[node], tree.high[node] = np.quantile(at, [0.5 - spill / 2, 0.5 + spill / 2])
        members[2 * node + 1] = rows[at <= tree.high[node]]
        members[2 * node + 2] = rows[at >= tree.low[node]]
    return tree


def small_leaves(vectors: np.ndarray, leaf_rows: int, spill: float, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Split one task's rows further until every leaf has at most ``leaf_rows``."""
    waiting = [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_rows:
            yield rows
            continue
        order = rows[np.argsort(vectors[rows] @ random.standard_normal(vectors.shape[1]), kind="stable")]
        extra = int(len(rows) * spill / 2)
        waiting += [order[: len(rows) // 2 + extra], order[len(rows) // 2 - extra :]]


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows with a finite vector other than zero."""
    vector = F.col(vector_column).cast("array<double>")
    finite: Column = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x)
    return table.where(F.col(id_column).isNotNull() & vector.isNotNull() & finite & (length > 0)).select(
        F.col(id_column).alias("id"), vector.alias("vector")
    )
