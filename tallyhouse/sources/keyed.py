"""Small companions of a stored table, looked up by key instead of scanning the table.

A companion lives in a hidden folder of its table, split into buckets by a hash of the
key; a lookup lists only the buckets of the keys in question.  Replacing the whole table
removes its companions, and the next use builds them again.

* The dates of a key: in which date partitions its rows may lie.  Dates are only ever
  added, and before the table is written, so a run that breaks off leaves at most a date
  too many.
* Running counts of a key: how many rows a table has for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import DATE_PARTS
from tallyhouse.sources.tables import has_data, overwrite_partitions, path_exists, read_partitions, read_table

#: Possible numbers of buckets; a new companion takes the least that keeps a bucket near BUCKET_KEYS keys.
BUCKET_COUNTS = (16, 64, 256, 1024, 4096)
BUCKET_KEYS = 50_000


def _slot(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")


def _slots(rows: DataFrame, keys: Sequence[str], buckets: int) -> list[tuple]:
    """The buckets of some keys: at most as many as there are buckets."""
    return [tuple(r) for r in rows.select(_slot(keys, buckets)).distinct().collect()]


def _folder(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """The companion's folder, whose name says how many buckets it has."""
    return next(((f"{root}-{n}", n) for n in BUCKET_COUNTS if path_exists(spark, f"{root}-{n}/_SUCCESS")), None)


def _create(rows: DataFrame, root: str, keys: Sequence[str]) -> tuple[str, int]:
    total = rows.count()
    buckets = next((n for n in BUCKET_COUNTS if n * BUCKET_KEYS >= total), BUCKET_COUNTS[-1])
    bucketed = rows.withColumn("bucket", _slot(keys, buckets))
    bucketed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{root}-{buckets}")
    return f"{root}-{buckets}", buckets


class KeyDates:
    """In which date partitions the rows of a table's keys lie."""

    def __init__(self, spark: SparkSession, table: str, keys: Sequence[str]) -> None:
        self.spark, self.table, self.keys = spark, table, list(keys)
        self.root = f"{table}/_dates-by-{'-'.join(keys)}"
        self.columns = [*self.keys, *DATE_PARTS]

    def _open(self) -> tuple[str, int]:
        found = _folder(self.spark, self.root)
        return found or _create(read_table(self.spark, self.table).select(*self.columns).distinct(), self.root, self.keys)

    def of(self, wanted: DataFrame) -> DataFrame:
        """Distinct dates that may hold rows of the wanted keys; null is a key like any other."""
        if not has_data(self.spark, self.table):
            return self.spark.createDataFrame([], ", ".join(f"{c} int" for c in DATE_PARTS))
        path, buckets = self._open()
        wanted = wanted.select(*self.keys).distinct()
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema) + "".join(f", {c} int" for c in DATE_PARTS)
        known = read_partitions(self.spark, path, _slots(wanted, self.keys, buckets), ["bucket"], schema=ddl).alias("known")
        same = [F.col(f"known.{k}").eqNullSafe(F.col(f"wanted.{k}")) for k in self.keys]
        return known.join(wanted.alias("wanted"), same, "left_semi").select(*DATE_PARTS).distinct()

    def add(self, rows: DataFrame) -> None:
        """Note the dates of rows that are about to be stored."""
        if has_data(self.spark, self.table):
            path, buckets = self._open()
            new = rows.select(*self.columns).distinct().withColumn("bucket", _slot(self.keys, buckets))
            new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


def count_changes(spark: SparkSession, table: str, key: str, changes: DataFrame) -> int:
    """Apply ``changes`` (the key and by how many rows it grew) to the running counts of a table.

    Returns by how many the number of keys with rows grew.  The counts must exist (see
    :func:`start_counts`); rows without a key do not count.
    """
    path, buckets = _folder(spark, f"{table}/_counts-by-{key}")
    changes = changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("rows").alias("rows")).where("rows != 0").checkpoint(eager=True)
    slots = _slots(changes, [key], buckets)
    if not slots:
        return 0
    ddl = f"`{key}` {changes.schema[key].dataType.simpleString()}, rows long"
    old = read_partitions(spark, path, slots, ["bucket"], schema=ddl).select(key, "rows")
    both = old.withColumn("was", F.col("rows")).unionByName(changes.withColumn("was", F.lit(0).cast("long")))
    new = both.groupBy(key).agg(F.sum("rows").alias("rows"), F.sum("was").alias("was")).checkpoint(eager=True)
    grown = new.agg(F.sum((F.col("rows") > 0).cast("long") - (F.col("was") > 0).cast("long"))).first()[0]
    overwrite_partitions(new.select(key, "rows").withColumn("bucket", _slot([key], buckets)), path, ["bucket"])
    return grown


def start_counts(rows: DataFrame, table: str, key: str) -> None:
    """Count the rows of each key of a whole table."""
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    _create(counted, f"{table}/_counts-by-{key}", [key])
