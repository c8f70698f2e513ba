"""Stored tables on plain Parquet: partitioned writes, keyed upsert, schema
evolution, compaction, file inventory and SQL views.

There is no table format with transactions here, so each operation is built
from Spark's own write modes: dynamic partition overwrite replaces exactly the
partitions a write touches, and a static overwrite with an empty result clears
a partition whose last row moved away.  A dynamic overwrite writes to a staging
folder and swaps partitions only when every task is done, so it may read the
partitions it replaces.  A single writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import DATE_PARTS
from tallyhouse.session import list_in_few_tasks


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a stored table holds at least one data file or partition folder.

    Marker files (names starting with ``_`` or ``.``) do not count, so a
    table written from an empty result reads as absent.
    """
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def read_table(spark: SparkSession, path: str, merge_schema: bool = False, schema: StructType | str | None = None) -> DataFrame:
    """Snapshot scan of a stored table; partition columns come from the folder names.

    With a ``schema``, a table stored without any row reads as empty.
    """
    reader = spark.read.option("mergeSchema", merge_schema)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partitions(
    spark: SparkSession, path: str, values: Sequence[tuple], partition_cols: Sequence[str] = DATE_PARTS, schema: str | None = None
) -> DataFrame:
    """Rows of the listed partitions; one that does not exist holds no rows.

    When the partition values are numbers, only their folders are listed,
    however many the table has.
    """
    if any(isinstance(v, str) for vals in values for v in vals):
        return read_table(spark, path).filter(partition_filter(values, partition_cols))
    names = ["/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_cols, vals)) for vals in values]
    folders = [f"{path}/{n}" for n in names if path_exists(spark, f"{path}/{n}")]
    list_in_few_tasks(spark)
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
        if not folders:
            return spark.createDataFrame([], schema)
    if not folders:
        return reader.parquet(path).limit(0)
    return reader.parquet(*folders)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = DATE_PARTS,
    mode: str = "append",
    merge_schema: bool = False,
) -> None:
    """Write rows partitioned by ``partition_cols``.

    The ``rebalance`` hint asks adaptive execution for evenly sized output
    tasks clustered by partition, splitting a hot partition over several
    tasks instead of sending it all to one.
    """
    out = df.hint("rebalance", *partition_cols) if partition_cols else df
    w = out.write.mode(mode)
    if merge_schema:
        w = w.option("mergeSchema", True)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Fully overwrite a small table."""
    df.write.mode("overwrite").parquet(path)


def _null_safe(keys: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def _partition_key(partition_cols: Sequence[str]) -> Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in partition_cols]
    return F.concat_ws("\u0001", *parts)


def partition_filter(values: list[tuple], partition_cols: Sequence[str]) -> Column:
    """Rows of the listed partitions.

    One ``IN`` over a rendering of the partition columns: it references
    partition columns only, so the scan prunes to those folders, and it stays
    a flat hash-set test however many partitions are listed.
    """
    if not values:
        return F.lit(False)
    rendered = ["\u0001".join("\u0000" if v is None else str(v) for v in vals) for vals in values]
    return _partition_key(partition_cols).isin(rendered)


def source_wins(old: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take the source row; other stored rows stay (NULL-safe match)."""
    keys_df = source.select(*keys).distinct().alias("s")
    kept = old.alias("t").join(keys_df, _null_safe(keys, "t", "s"), "left_anti")
    return kept.unionByName(source)


def upsert(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str] = DATE_PARTS,
    resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    key_fixes_partition: bool = False,
    match_partitions: bool = False,
    noted: bool = False,
    moved_dates: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Keyed upsert of ``source`` into the table at ``path``.

    ``resolve(stored_rows, source)`` returns the new content of the touched
    partitions; by default the source wins on matched keys.  Keys match on
    the business key alone, NULL-safely, never on the partition, so a key
    whose date moved is removed from its old partition.  Only partitions that
    hold source rows or rows of matched keys are rewritten; a partition left
    without rows is cleared.  ``key_fixes_partition`` says the partition is a
    function of the key (for example a key containing the event time), which
    skips the search for moved keys.  ``match_partitions`` matches a key only
    within its own partition, so a key whose date moved is kept in both (the
    behaviour of a merge that also matches on the date columns).  ``noted`` keeps
    a note of the partitions while they are replaced, so that a run that dies
    in between can be followed up (see :func:`interrupted_partitions`).
    ``moved_dates`` gives the partitions that may hold rows of the source's keys,
    in place of a search through the keys of the whole table.  The table is
    created when absent; an empty source changes nothing.  Returns whether
    anything was written.
    """
    if match_partitions:
        keys = [*keys, *[c for c in partition_cols if c not in keys]]
        key_fixes_partition = True
    resolve = resolve or (lambda old, src: source_wins(old, src, keys))
    columns = source.columns
    touched = source.select(*partition_cols)
    if not has_data(spark, path):
        if source.isEmpty():
            return False
        staged = resolve(source.limit(0), source)
        write_partitioned(staged.select(*columns), path, partition_cols, mode="overwrite")
        return True
    if moved_dates:
        touched = touched.unionByName(moved_dates(source))
    elif not key_fixes_partition:
        target = read_table(spark, path)
        keys_df = source.select(*keys).distinct().alias("s")
        moved = target.select(*keys, *partition_cols).alias("t").join(keys_df, _null_safe(keys, "t", "s"), "left_semi")
        touched = touched.unionByName(moved.select(*partition_cols))
    # The set of touched partitions is bounded by the calendar, not the data.
    parts = [tuple(r) for r in touched.distinct().collect()]
    if not parts:
        return False
    old = read_partitions(spark, path, parts, partition_cols).select(*columns)
    merged = resolve(old, source).select(*columns)
    note = spark.createDataFrame(parts, touched.schema) if noted else None
    if noted:
        replace_table(note.coalesce(1), f"{path}/{_NOTE}")
    if key_fixes_partition:
        # No key leaves its partition, so none ends empty.
        overwrite_partitions(merged, path, partition_cols)
        if noted:
            replace_table(note.limit(0), f"{path}/{_NOTE}")
        return True
    staged = merged.checkpoint(eager=True)
    written = {tuple(r) for r in staged.select(*partition_cols).distinct().collect()}
    if written:
        overwrite_partitions(staged, path, partition_cols)
    emptied = [p for p in parts if p not in written]
    if emptied:
        clear_partitions(spark, path, staged.schema, partition_cols, emptied)
    if noted:
        replace_table(note.limit(0), f"{path}/{_NOTE}")
    return True


#: Folder inside a table, skipped by its readers, that lists the partitions being replaced.
_NOTE = "_replacing"


def interrupted_partitions(spark: SparkSession, path: str, partition_cols: Sequence[str] = DATE_PARTS) -> list[tuple]:
    """Partitions that a noted upsert was replacing when it died; any of them may be missing."""
    note = f"{path}/{_NOTE}"
    if not has_data(spark, note):
        return []
    ddl = ", ".join(f"{c} int" for c in partition_cols)
    return [tuple(r) for r in read_table(spark, note, schema=ddl).collect()]


def forget_interruption(spark: SparkSession, path: str, partition_cols: Sequence[str] = DATE_PARTS) -> None:
    """Say that interrupted partitions are whole again."""
    replace_table(spark.createDataFrame([], ", ".join(f"{c} int" for c in partition_cols)), f"{path}/{_NOTE}")


def overwrite_partitions(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions that ``rows`` hold."""
    (
        rows.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def clear_partitions(spark: SparkSession, path: str, schema, partition_cols: Sequence[str], values: list[tuple]) -> None:
    """Remove every row of the given partitions with Spark's static overwrite.

    A temporary external table over ``path`` receives an empty static
    ``INSERT OVERWRITE`` per partition; Spark deletes that partition's files.
    Dropping the external table afterwards leaves the data alone.
    """
    if not values:
        return
    name = f"_tallyhouse_clear_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data_cols = [f for f in schema.fields if f.name not in partition_cols]
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'"
    )
    try:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for vals in values:
            spec = ", ".join(f"{c} = {_sql_literal(v)}" for c, v in zip(partition_cols, vals))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("'", "''") + "'"


def append_evolving(df: DataFrame, path: str, partition_cols: Sequence[str] = DATE_PARTS) -> None:
    """Append rows whose schema may add columns; earlier files are not rewritten.

    Readers merge the Parquet footers (``mergeSchema``), so older rows read
    NULL for a column they never had.
    """
    write_partitioned(df, path, partition_cols, mode="append", merge_schema=True)


def _data_files(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """Every data file of a stored table with its partition, size and rows."""
    file, size = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    return read_table(spark, path).groupBy(*partition_cols, file, size).agg(F.count(F.lit(1)).alias("rows"))


def file_inventory(spark: SparkSession, path: str, partition_cols: Sequence[str] = DATE_PARTS) -> DataFrame:
    """Live data files, rows and bytes per partition of a stored table.

    Built from the hidden ``_metadata`` columns of a scan, so it is an
    ordinary distributed aggregate: rows are counted per file, then files are
    rolled up per partition.
    """
    return _data_files(spark, path, partition_cols).groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("size").alias("bytes")
    )


def compact_table(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str] = DATE_PARTS,
    min_files: int = 2,
    target_file_bytes: int = 128 * 1024 * 1024,
) -> list[tuple]:
    """Rewrite partitions holding ``min_files`` or more small files into fewer, larger ones.

    A file is small below half the target size.  The rows of the picked
    partitions are read and written back in one pass with a dynamic partition
    overwrite, so each partition switches from its old files to its new ones
    in one step and others are not touched.  A partition larger than the
    target is dealt over several tasks and ends in several files near it.
    Returns the rewritten partition values.
    """
    files = _data_files(spark, path, partition_cols).groupBy(*partition_cols).agg(
        F.count_if(F.col("size") < target_file_bytes / 2).alias("small"), F.ceil(F.sum("size") / target_file_bytes).alias("_files")
    )
    picked = files.filter(F.col("small") >= min_files).drop("small").checkpoint(eager=True)
    parts = [tuple(r) for r in picked.select(*partition_cols).collect()]
    if not parts:
        return []
    rows = read_table(spark, path).filter(partition_filter(parts, partition_cols))
    total = int(picked.agg(F.sum("_files")).first()[0])
    piece = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in partition_cols]), F.col("_files"))
    (
        rows.join(picked, list(partition_cols))
        .withColumn("_piece", piece)
        .repartition(total, *partition_cols, "_piece")
        .select(*rows.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return parts


# Stored tables of the lakehouse and the views they are exposed as.
VIEW_NAMES = (
    "bronze_retail", "bronze_pos", "bronze_wh", "bronze_ship",
    "silver_retail", "silver_pos", "silver_wh", "silver_ship",
    "fact_sales", "fact_inventory", "fact_shipments",
    "dim_product", "dim_customer", "dim_date", "kpi_summary",
)


def register_views(spark: SparkSession, tables: dict[str, str]) -> list[str]:
    """Register or replace a temp view per stored table; missing tables are skipped.

    ``tables`` maps view names to table paths.  Cached file listings of each
    path are refreshed first, so re-registering after new data shows it.
    Returns the names registered.
    """
    done = []
    for name, path in tables.items():
        if not has_data(spark, path):
            continue
        spark.catalog.refreshByPath(path)
        read_table(spark, path).createOrReplaceTempView(name)
        done.append(name)
    return done


def view_row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``view_name, row_count`` of registered views, counted through SQL in one job."""
    if not names:
        return spark.createDataFrame([], "view_name string, row_count long")
    parts = [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))
