"""Near-duplicate and nearest vectors through forests of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import comparison_groups, connected_components, star_edges, stored
from tallyhouse.llm.forest import Tree, grow, small_leaves, usable_vectors

COMPARED_ROWS = 2048
MEASURED_ROWS = 2048  # about so many vectors are compared with all others to measure the links found

#: Tables too small for this many full shards are dealt into up to so many smaller ones, to be searched side by side.
FEWEST_SHARDS, SMALLEST_SHARD = 8, 1024


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy())
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_share(rows: DataFrame, total: int, threshold: float) -> float:
    """Share of true links that ``component`` holds together, for a fixed set of vectors compared with all ``rows``.

    Every vector with links counts the same, however many it has.
    """
    some = rows.where(F.pmod(F.xxhash64("first_id"), F.lit(max(total, 1))) < MEASURED_ROWS).select("first_id", "vector", "component").toPandas()
    if some.empty:
        return 1.0
    queries, ids, components = _units(some["vector"]), some["first_id"].to_numpy(), some["component"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, found = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            for first in range(0, len(batch), COMPARED_ROWS):
                part = batch.iloc[first : first + COMPARED_ROWS]
                linked = (_units(part["vector"]) @ queries.T >= threshold) & (part["first_id"].to_numpy()[:, None] != ids)
                links += linked.sum(axis=0)
                found += (linked & (part["component"].to_numpy()[:, None] == components)).sum(axis=0)
        yield pd.DataFrame({"query": ids, "links": links, "found": found})

    counted = rows.select("first_id", "vector", "component").mapInPandas(compare, "query long, links long, found long")
    each = counted.groupBy("query").agg(F.sum("links").alias("links"), F.sum("found").alias("found"))
    share = each.where("links > 0").agg(F.avg(F.col("found") / F.col("links"))).first()[0]
    return 1.0 if share is None else share


def near_duplicates(
    table: DataFrame,
    threshold: float = 0.9,
    trees: int = 12,
    spill: float = 0.05,
    group_rows: int = 16384,
    recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Links of cosine ``threshold`` or more: ``id``, ``n_links``, ``component`` for every row with an id.

    Equal vectors are compared once, and all at length 1.  The upper splits of each tree are fitted on
    a sample of 256 rows per node, every row is routed through them, and each
    task splits its node further and compares whole leaves.  Verified links are
    united into components (named by their smallest id).  So many more ``trees``
    follow each time until the components hold the share ``recall`` of the links
    of some vectors, measured by brute force on the whole table.  Links are then counted
    by comparing each component completely, so no pair is counted twice and none
    inside a component is missed.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing.  Rows that repeat an id get the same result, and count as
    links of each other if their vectors link.
    """
    vectors = stored(usable_vectors(table, id_column, vector_column), "vectors")
    distinct = stored(vectors.groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    total = distinct.count()
    depth = max(0, math.ceil(math.log2(max(total, 1) / group_rows)))
    sample = distinct.where(F.pmod(F.xxhash64("first_id"), F.lit(max(total, 1))) < 256 << depth).select("vector")
    fitted_on = _units(sample.toPandas()["vector"]) if depth else np.empty((0, 1))

    def router(forest: list[Tree]):
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = _units(batch["vector"]) if len(batch) else np.empty((0, 1))
                for tree in forest:
                    at, leaves = tree.leaves(rows)
                    yield pd.DataFrame({"tree": tree.seed, "leaf": leaves, "first_id": batch["first_id"].to_numpy()[at], "vector": batch["vector"].to_numpy()[at]})

        return route

    def link(group: pd.DataFrame) -> pd.DataFrame:
        units, ids = _units(group["vector"]), group["first_id"].to_numpy()
        edges = []
        for rows in small_leaves(units, COMPARED_ROWS, spill, np.random.default_rng(int(group["tree"].iloc[0]))):
            left, right = np.nonzero(np.triu(units[rows] @ units[rows].T >= threshold, 1))
            edges.append(np.column_stack(star_edges(ids[rows], left, right)))
        return pd.DataFrame(np.concatenate(edges), columns=["a", "b"])

    width = "tree int, leaf long, first_id long, vector array<double>"
    found, grown = None, 0
    while True:
        forest = [grow(fitted_on, depth, spill, seed) for seed in range(grown, grown + trees)]
        grown += trees
        links = distinct.select("first_id", "vector").mapInPandas(router(forest), width).groupBy("tree", "leaf").applyInPandas(link, "a long, b long")
        known = links if found is None else links.union(found.select("node", "component"))
        found = stored(connected_components(known), "vector-components")
        united = distinct.join(found, F.col("first_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "first_id"))
        if total <= COMPARED_ROWS and not depth or linked_share(united, total, threshold) >= recall:
            break

    def count(group: pd.DataFrame) -> pd.DataFrame:
        units, part, parts = _units(group["vector"]), group["part"].to_numpy(), group["parts"].to_numpy()
        component, copies = group["component"].to_numpy(), group["copies"].to_numpy()
        other = group["part_a"].to_numpy() + group["part_b"].to_numpy() - part
        # Rows of one part meet in several groups; their own links count in one of them.
        inside = (parts == 1) | (other == (part + 1) % parts)
        counted = np.zeros(len(group), dtype=np.int64)
        for first in range(0, len(group), COMPARED_ROWS):
            rows = np.arange(first, min(first + COMPARED_ROWS, len(group)))
            linked = (units[rows] @ units.T >= threshold) & (component[rows, None] == component)
            linked &= (part[rows, None] != part) | inside[rows, None]
            linked[np.arange(len(rows)), rows] = False
            counted[rows] = linked @ copies
        return pd.DataFrame({"first_id": group["first_id"], "links": counted})

    members = distinct.join(found, F.col("first_id") == F.col("node")).drop("node")
    groups = comparison_groups(members, ["component"], F.col("first_id"), COMPARED_ROWS, found.count())
    counts = groups.groupBy("bundle", "part_a", "part_b").applyInPandas(count, "first_id long, links long").groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, "first_id", "left")
        .join(found, F.col("first_id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    )
    linked = vectors.join(classes, "vector").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    everyone = table.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"))
    return everyone.join(linked, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


class Shard:
    """Rows of one shard under a forest, searched best leaf first over all trees together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_rows: int, neighbours: int, recall: float) -> None:
        self.ids, self.vectors = ids, vectors
        depth = max(0, math.ceil(math.log2(len(ids) / leaf_rows)))
        self.trees = [grow(vectors, depth, 0.0, seed) for seed in range(trees)]
        self.leaves: list[dict[int, np.ndarray]] = []
        for tree in self.trees:
            rows, nodes = tree.leaves(vectors)
            order = np.argsort(nodes, kind="stable")
            kinds, firsts = np.unique(nodes[order], return_index=True)
            self.leaves.append(dict(zip(kinds.tolist(), np.split(rows[order], firsts[1:]), strict=True)))
        self.visits = self.needed_visits(neighbours, recall)

    def by_priority(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Leaves in the order of how far inside them the query lies at its worst split."""
        margins = [tree.directions @ query - tree.low for tree in self.trees]
        waiting = [(-math.inf, number, 0) for number in range(len(self.trees))]
        while waiting:
            worst, number, node = heapq.heappop(waiting)
            if node >= len(margins[number]):
                if node in self.leaves[number]:
                    yield self.leaves[number][node]
                continue
            margin = margins[number][node]
            heapq.heappush(waiting, (max(worst, margin), number, 2 * node + 1))
            heapq.heappush(waiting, (max(worst, -margin), number, 2 * node + 2))

    def needed_visits(self, neighbours: int, recall: float) -> int:
        """Leaves to visit so that this share of true neighbours is among their rows, measured on some rows."""
        found_at = []
        for row in np.linspace(0, len(self.ids) - 1, 48).astype(int):
            apart = np.square(self.vectors - self.vectors[row]).sum(axis=1)
            waiting = set(np.argsort(apart, kind="stable")[: neighbours + 1].tolist())
            for visit, rows in enumerate(self.by_priority(self.vectors[row]), 1):
                here = waiting.intersection(rows.tolist())
                found_at += [visit] * len(here)
                waiting -= here
                if not waiting:
                    break
        return int(np.quantile(found_at, recall, method="higher"))

    def search(self, query_id: int, query: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact distances of the nearest rows in the leaves visited."""
        chosen = np.zeros(len(self.ids), dtype=bool)
        for _, rows in zip(range(self.visits), self.by_priority(query), strict=False):
            chosen[rows] = True
        chosen &= self.ids != query_id
        ids, distances = self.ids[chosen], np.sqrt(np.square(self.vectors[chosen] - query).sum(axis=1))
        best = np.lexsort((ids, distances))[:neighbours]
        return ids[best], distances[best]


def nearest_vectors(
    table: DataFrame,
    is_query: F.Column,
    neighbours: int = 10,
    trees: int = 8,
    leaf_rows: int = 128,
    shard_rows: int = 65536,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Nearest other rows of the rows for which ``is_query`` (over ``id``) holds.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``distance`` (Euclidean),
    ties by smaller id; fewer rows if there are fewer candidates.  Rows are dealt
    into shards, each under a forest of its own.  Queries stream past every
    shard, which visits as many leaves as it needs to hold the ``recall`` measured
    against brute force on its own rows, and reranks their rows exactly.

    Vectors that are null, empty, zero or hold a null or non-finite component take
    no part.  Rows that share the query's id are not its neighbours.
    """
    vectors = stored(usable_vectors(table, id_column, vector_column), "searched-vectors")
    total = vectors.count()
    # By the number of rows alone, so that a table gives the same neighbours on every cluster.
    shards = max(1, math.ceil(total / shard_rows), min(FEWEST_SHARDS, total // SMALLEST_SHARD))
    rows = vectors.select(F.pmod(F.hash("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("query"), "id", "vector")
    queries = vectors.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("query"), "id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sorted by shard, a shard's rows before its queries: only one shard is held at a time.
        current, held, index = None, [], None
        for batch in batches:
            for (shard, query), part in batch.groupby(["shard", "query"], sort=True):
                if shard != current:
                    current, held, index = shard, [], None
                if not query:
                    held.append(part)
                    continue
                if not held and index is None:
                    continue  # a shard without rows
                if index is None:
                    own = pd.concat(held)
                    index, held = Shard(own["id"].to_numpy(), np.stack(own["vector"].to_numpy()), trees, leaf_rows, neighbours, recall), []
                for number, vector in zip(part["id"], part["vector"], strict=True):
                    ids, distances = index.search(number, vector, neighbours)
                    yield pd.DataFrame({"query_id": number, "id": ids, "distance": distances})

    dealt = rows.union(queries).repartition(shards, "shard").sortWithinPartitions("shard", "query", "id")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    found = dealt.mapInPandas(search, "query_id long, id long, distance double").distinct()
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "distance")
