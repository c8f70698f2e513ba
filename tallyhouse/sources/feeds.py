"""Landing feed sources.

A landing line is identified by ``(landing_file, line_no)``; a line delivered
twice arrives as two verbatim copies.  Feeds come either as CSV files in a
landing folder (the production layout) or as a table of landing lines
already carrying the three landing columns.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.dedup import keep_first
from tallyhouse.schemas import FEEDS, Feed
from tallyhouse.sources.tables import path_exists


def feed_schema(feed: Feed, with_landing: bool = True) -> T.StructType:
    """All business columns as nullable strings, then the landing columns."""
    fields = [T.StructField(c, T.StringType(), True) for c in feed.columns]
    if with_landing:
        fields += [
            T.StructField("landing_file", T.StringType(), True),
            T.StructField("line_no", T.IntegerType(), True),
            T.StructField("landed_at", T.TimestampNTZType(), True),
        ]
    return T.StructType(fields)


def read_feed_table(spark: SparkSession, data_dir: str, feed: Feed | str) -> DataFrame:
    """The table of landing lines of one feed, stored as ``<data_dir>/<table>.parquet``; empty if it is absent."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    path = os.path.join(data_dir, f"{feed.table}.parquet")
    if not path_exists(spark, path):
        return spark.createDataFrame([], feed_schema(feed))
    return spark.read.parquet(path).select(*feed.all_columns)


def landing_name(spark: SparkSession, landing_dir: str) -> Column:
    """Name of the file a line was read from: its path below the parent of the landing folder.

    The whole path counts, so files of one name in different folders stay apart.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir).toUri().getPath().rstrip("/")
    above = root.rpartition("/")[0]
    below_authority = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.regexp_replace(below_authority, "^.*?" + re.escape(above + "/"), "")


def read_feed_csv(spark: SparkSession, path: str, feed: Feed | str) -> DataFrame:
    """Read landing CSV files of a feed with its declared column list.

    The header line is replaced by the declared names and every value is
    read as text, so no per-file type guessing can corrupt ids.  The landing
    columns come from the file metadata: the file name, the 1-based line
    within the file (header excluded) and the file's modification time.
    A missing folder or one without files yields an empty frame.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    schema = feed_schema(feed, with_landing=False)
    if not path_exists(spark, path):
        return spark.createDataFrame([], feed_schema(feed))
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
        .select("*", landing_name(spark, path).alias("_path"), F.col("_metadata.file_modification_time").alias("_mtime"))
    )
    # Line numbers follow the physical order within each file.  A file is read
    # by one task unless it is larger than a split, so the ordinal within the
    # file is the row number ordered by the reader's monotonically increasing id.
    numbered = raw.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.partitionBy("_path").orderBy("_pos")
    return numbered.select(
        *feed.columns,
        F.col("_path").alias("landing_file"),
        F.row_number().over(w).cast("int").alias("line_no"),
        F.col("_mtime").cast("timestamp_ntz").alias("landed_at"),
    )


def landing_lines(feed_df: DataFrame) -> DataFrame:
    """One row per distinct landing line.

    Copies of a line are verbatim.  They are few, so lines are dealt by file and
    number first: removing copies where a file is read would keep all of its
    lines in the memory of one task.
    """
    return feed_df.repartition("landing_file", "line_no").distinct()


def latest_markers(offsets: DataFrame) -> DataFrame:
    """The valid progress marker per (feed, landing_file): latest ``recorded_at``,
    ties to the larger ``rows_consumed``."""
    return keep_first(
        offsets.select("feed", "landing_file", "rows_consumed", "recorded_at"),
        ["feed", "landing_file"],
        [F.col("recorded_at").desc_nulls_last(), F.col("rows_consumed").desc_nulls_last()],
    ).select("feed", "landing_file", "rows_consumed")


def lines_after_offsets(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Landing lines not yet ingested according to the progress markers.

    ``lines`` holds ``feed, landing_file, line_no, landed_at`` of every landing
    line (copies allowed).  A line is new when its file has no marker or its
    number exceeds the marker.  ``rows_after`` is the highest line number of
    the file, the marker to record once the new lines are written.  Markers of
    files that are not in the landing area are ignored.
    """
    distinct = lines.select("feed", "landing_file", "line_no", "landed_at").distinct()
    per_file = distinct.groupBy("feed", "landing_file").agg(F.max("line_no").alias("rows_after"))
    marked = distinct.join(latest_markers(offsets), on=["feed", "landing_file"], how="left")
    fresh = marked.filter(F.col("rows_consumed").isNull() | (F.col("line_no") > F.col("rows_consumed")))
    return fresh.join(per_file, on=["feed", "landing_file"], how="inner").select(
        "feed", "landing_file", "line_no", "landed_at", F.col("rows_after").cast("int")
    )


def read_new_csv_lines(spark: SparkSession, path: str, feed: Feed | str, offsets: DataFrame) -> DataFrame:
    """Lines of growing landing CSV files that the progress markers do not cover yet.

    Files are read with :func:`read_feed_csv`; each line's number within its
    file is compared with the file's valid marker (latest ``recorded_at``), so
    an interrupted ingest resumes where it stopped.  New marker values are
    ``max(line_no)`` per file of the result, to be saved after the rows are
    written.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    lines = read_feed_csv(spark, path, feed)
    marks = latest_markers(offsets.filter(F.col("feed") == feed.name)).drop("feed")
    joined = lines.join(marks, on="landing_file", how="left")
    fresh = joined.filter(F.col("rows_consumed").isNull() | (F.col("line_no") > F.col("rows_consumed")))
    return fresh.select(*feed.all_columns)
