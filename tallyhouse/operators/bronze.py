"""Bronze: parse the event time of landing lines, set aside failures, add date parts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import parse_event_time
from tallyhouse.schemas import FEEDS, Feed
from tallyhouse.sources.feeds import landing_lines

_PARSED = "_event_time"


@dataclass
class BronzeSplit:
    """Rows that reached bronze, and landing lines whose event time failed."""

    rows: DataFrame
    rejects: DataFrame


def _resolve(feed: Feed | str) -> Feed:
    return FEEDS[feed] if isinstance(feed, str) else feed


def add_date_parts(df: DataFrame, ts_col: str) -> DataFrame:
    """Append ``year``, ``month`` and ``day`` of a timestamp column."""
    t = F.col(ts_col)
    return df.withColumns(
        {"year": F.year(t).cast("int"), "month": F.month(t).cast("int"), "day": F.dayofmonth(t).cast("int")}
    )


def with_event_time(lines: DataFrame, feed: Feed | str) -> DataFrame:
    """Landing lines with the parsed event time in a helper column.

    Fails when the feed lacks its event-time column, since every later layer
    partitions and versions by it.
    """
    feed = _resolve(feed)
    if feed.event_time not in lines.columns:
        raise ValueError(f"feed {feed.name!r} has no event-time column {feed.event_time!r}")
    return lines.withColumn(_PARSED, parse_event_time(feed.event_time))


def split_event_time(feed_df: DataFrame, feed: Feed | str, dedup_lines: bool = True) -> BronzeSplit:
    """Bronze rows and rejected lines of a feed.

    Bronze keeps every column's raw text except the event time, which becomes
    a zone-less timestamp, followed by the landing columns and ``year``,
    ``month``, ``day``.  Lines whose event time is NULL or fits no format are
    the rejects: ``landing_file``, ``line_no``, ``raw_event_time``.
    Both outputs together cover each distinct landing line exactly once.
    """
    feed = _resolve(feed)
    lines = landing_lines(feed_df) if dedup_lines else feed_df
    parsed = with_event_time(lines, feed)
    ok = parsed.filter(F.col(_PARSED).isNotNull())
    cols = [F.col(_PARSED).alias(c) if c == feed.event_time else F.col(c) for c in feed.all_columns]
    rows = add_date_parts(ok.select(*cols), feed.event_time)
    rejects = parsed.filter(F.col(_PARSED).isNull()).select(
        F.lit(feed.name).alias("feed"),
        "landing_file",
        "line_no",
        F.col(feed.event_time).alias("raw_event_time"),
    )
    return BronzeSplit(rows, rejects)


def line_times(feed_df: DataFrame, feed: Feed | str) -> DataFrame:
    """When each distinct landing line landed and happened: ``landing_file, line_no, landed_at, event_time``.

    For counts and delays: a line that fails has a NULL ``event_time``.  Copies of a line
    are verbatim, so these few columns tell lines apart and no text is shuffled.
    """
    feed = _resolve(feed)
    return with_event_time(feed_df, feed).select("landing_file", "line_no", "landed_at", F.col(_PARSED).alias("event_time")).distinct()


def to_bronze(feed_df: DataFrame, feed: Feed | str) -> DataFrame:
    """Bronze rows of a feed (see :func:`split_event_time`)."""
    return split_event_time(feed_df, feed).rows


def event_time_rejects(feed_df: DataFrame, feed: Feed | str) -> DataFrame:
    """Distinct landing lines of a feed whose event time cannot be parsed."""
    return split_event_time(feed_df, feed).rejects
