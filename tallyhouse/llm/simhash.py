"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint is 64 bits wide.  Two documents link when their fingerprints
differ in at most ``radius`` bits; linked documents form components.

Exactness: the 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints
within the radius agree on at least two blocks, so they share a bucket for one
pair of blocks.  Buckets are compared completely, large ones in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import comparison_groups, connected_components, star_edges, stored

SEED = 42
GROUP_ROWS = 1024
TASK_GROUPS = 16  # many rows are alone in their bucket and drop out, so a task gets fewer
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words than a shingle is one shingle; without words it gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, 32768):
        part = hashes[first : first + 32768]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a long) of every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in batch), dtype=np.uint64, count=len(batch))
            yield pd.Series(prints.view(np.int64))

    return documents.select(F.col(id_column).alias("id"), simhash(F.col(text_column)).alias("fingerprint"))


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions whose 64-bit values differ in at most ``radius`` bits.

    The values are stored as 64 bit planes, so one word operation updates 64
    distances.  Distances run in carry-save counters that start just so high
    that the carry out of the top bit means "beyond the radius".  A block of
    comparisons is abandoned once every one of them is beyond it.
    """
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((64, width * 64), dtype=np.uint8)
    bits[:, :n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    depth = radius.bit_length()
    start = 2**depth - 1 - radius
    columns = np.arange(width * 64)
    left, right = [], []
    for first in range(0, n, 256):
        rows = np.arange(first, min(first + 256, n))
        skip = first // 64
        seen = (columns[None, skip * 64 :] <= rows[:, None]) | (columns[None, skip * 64 :] >= n)
        beyond = np.packbits(seen, axis=1, bitorder="little").view(np.uint64)
        counters = [np.full(beyond.shape, _ALL if start >> i & 1 else np.uint64(0)) for i in range(depth)]
        for plane in range(64):
            own = np.where(bits[plane, rows] == 1, _ALL, np.uint64(0))
            carry = planes[plane, None, skip:] ^ own[:, None]
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            beyond |= carry
            if plane % 8 == 7 and (beyond == _ALL).all():
                break
        else:
            near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            left.append(i + first)
            right.append(j + skip * 64)
    if not left:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(left), np.concatenate(right)


def block_masks(radius: int) -> list[int]:
    """Bit masks of each two of ``radius + 2`` blocks, as signed longs."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns ``id``, ``fingerprint`` (long) and ``component`` (the smallest id
    reachable by links, its own included), one row per input row.  Documents
    with equal fingerprints are compared once, through their smallest id.
    Texts without words share fingerprint 0 and link like any other.  Rows
    with a null id keep a null component unless a non-null id is reachable.
    Other columns of the input play no part.
    """
    prints = stored(fingerprints(documents, shingle_words, id_column, text_column), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    known = classes.where("first_id is not null")
    masks = block_masks(radius)
    buckets = known.select(
        "fingerprint",
        "first_id",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("blocks", "bucket"),
    )

    def edges(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("first_id")
        pairs = close_pairs(group["fingerprint"].to_numpy().view(np.uint64), radius)
        a, b = star_edges(group["first_id"].to_numpy(), *pairs)
        return pd.DataFrame({"a": a, "b": b})

    rows = known.count() * len(masks)
    groups = comparison_groups(buckets, ["blocks", "bucket"], F.col("first_id"), GROUP_ROWS, rows)
    links = (
        groups.select("bundle", "part_a", "part_b", "first_id", "fingerprint")
        # Groups are few bytes but much work, so the number of tasks follows the rows, not the bytes.
        .repartition(max(1, -(-rows // (TASK_GROUPS * GROUP_ROWS))), "bundle", "part_a", "part_b")
        .groupBy("bundle", "part_a", "part_b")
        .applyInPandas(edges, "a long, b long")
    )
    found = connected_components(links)
    resolved = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("class_print"), F.coalesce("component", "first_id").alias("component")
    )
    return prints.join(resolved, F.col("fingerprint") == F.col("class_print")).select("id", "fingerprint", "component")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate component, the one with the smallest id.

    Columns and their order stay as they are.  Rows that repeat an id count as
    one document; rows without an id stay.
    """
    found = simhash_components(documents, shingle_words, radius, id_column, text_column)
    surplus = found.where("id <> component").select(F.col("id").alias("surplus_id")).distinct()
    rest = documents.join(surplus, documents[id_column] == surplus["surplus_id"], "left_anti")
    twice = found.groupBy("id").count().where("count > 1 and id is not null").select(F.col("id").alias("twice_id"))
    once = rest.join(twice, rest[id_column] == twice["twice_id"], "left_anti")
    again = rest.join(twice, rest[id_column] == twice["twice_id"], "left_semi").dropDuplicates([id_column])
    return once.unionByName(again)
