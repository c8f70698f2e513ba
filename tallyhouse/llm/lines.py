"""Boilerplate removal: drop lines that fill a large share of one site's pages.

For each host, the pages that contain a line are divided by the host's pages.
Lines above the ratio (menus, footers, banners) are dropped from that host's
pages and stay elsewhere.  Copies and near copies of a page count as one page,
so a text is not boilerplate for being copied.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored


#: A page is a near copy of others if lines common on its host fill at least this share of it.
COPIED_SHARE = 0.8


def _line_key(line: Column) -> Column:
    """Lines compare without surrounding white space, by a 64-bit hash; blank lines have no key."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _frequent_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Lines on at least ``min_pages`` and more than ``max_ratio`` of a host's pages: ``host``, ``line``, ``pages``.

    ``pages`` has ``host``, ``page`` and ``line``; one row per page without a line counts the host's pages.
    """
    counts = pages.groupBy("host", "line").agg(F.count_distinct("page").alias("pages"))
    counts = stored(counts.where((F.col("pages") >= min_pages) | F.col("line").isNull()), "line-counts")
    totals = counts.where("line is null").select(F.col("host").alias("total_host"), F.col("pages").alias("host_pages"))
    return (
        counts.where("line is not null")
        .join(totals, F.col("host").eqNullSafe(F.col("total_host")))
        .where(F.col("pages") > F.col("host_pages") * max_ratio)
        .select("host", "line", "pages")
    )


def boilerplate_lines(
    documents: DataFrame, max_ratio: float = 0.1, min_pages: int = 10, host_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """Keys of the lines to drop per host: ``host``, ``line_keys`` (array of longs).

    A line is boilerplate on a host if at least ``min_pages`` of its pages and
    more than ``max_ratio`` of them contain it, both when pages with equal text
    count once and when near copies do.  Near copies are pages that consist, for
    ``COPIED_SHARE`` of their characters or more, of lines frequent by the first
    count; those whose rarest such line is the same count as one page.  A host
    has at most (mean lines per page / ``max_ratio``) frequent lines.  Null hosts
    form a host of their own; null texts are no pages.
    """
    texts = documents.where(F.col(text_column).isNotNull()).select(F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    page_total = F.array(F.lit(None).cast("long"))  # one line without a key per page counts the pages
    lines = F.split("text", "\n")
    pages = texts.select("host", F.xxhash64("text").alias("page"), F.explode(F.array_union(page_total, F.transform(lines, _line_key))).alias("line"))
    frequent = _frequent_lines(pages, max_ratio, min_pages).groupBy("host")
    known = stored(frequent.agg(F.map_from_entries(F.collect_list(F.struct("line", "pages"))).alias("known")), "frequent-lines")

    keyed = F.transform(lines, lambda line: F.struct(_line_key(line).alias("line"), F.length(line).alias("size")))
    found = texts.join(known.withColumnRenamed("host", "known_host"), F.col("host").eqNullSafe(F.col("known_host"))).select(
        "host", F.xxhash64("text").alias("page"), F.length("text").alias("size"), "known",
        F.filter(keyed, lambda x: x["line"].isNotNull() & F.map_contains_key("known", F.coalesce(x["line"], F.lit(0)))).alias("common"),
    )
    rarest = F.array_min(F.transform("common", lambda x: F.struct(F.element_at("known", x["line"]).alias("pages"), x["line"].alias("line"))))
    copied = F.aggregate("common", F.lit(0), lambda total, x: total + x["size"]) >= F.col("size") * COPIED_SHARE
    page = F.when((F.size("common") > 0) & copied, rarest["line"]).otherwise(F.col("page"))
    again = found.select("host", page.alias("page"), F.explode(F.array_union(page_total, F.col("common.line"))).alias("line"))
    return _frequent_lines(again, max_ratio, min_pages).groupBy("host").agg(F.collect_set("line").alias("line_keys"))


def drop_boilerplate(
    documents: DataFrame, max_ratio: float = 0.1, min_pages: int = 10, host_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """The documents without their host's boilerplate lines; rows, columns and their order stay.

    A text whose lines all go becomes empty; null and empty texts stay as they
    are.  Kept lines keep their order, repeats and white space.  Columns may have
    any names.
    """
    found = stored(boilerplate_lines(documents, max_ratio, min_pages, host_column, text_column), "boilerplate")
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    text = F.col("row")[text_column]
    dropped = lambda line: F.coalesce(F.array_contains("line_keys", _line_key(line)), F.lit(False))
    cleaned = F.when(F.col("line_keys").isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), lambda line: ~dropped(line)), "\n"))
    return rows.join(found, F.col("row")[host_column].eqNullSafe(F.col("host")), "left").select(
        *[(cleaned if c == text_column else F.col("row")[c]).alias(c) for c in documents.columns]
    )
