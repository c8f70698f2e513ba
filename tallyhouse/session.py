"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so zone-less times parse and print exactly."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def plan_by_size(batch: DataFrame) -> None:
    """Let the work on a micro-batch follow its size.

    A stream turns adaptive execution off for its session, but what ``foreachBatch`` does with one batch is a batch job.
    """
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", True)


def keep(df: DataFrame) -> DataFrame:
    """Cache a result in partitions that follow its size.

    By default a cached result keeps every shuffle partition, and each later step over it runs that many tasks however few rows there are.
    """
    df.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)
    return df.persist()


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let a scan of many files or folders list them in a few tasks instead of one task for each."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor sees; the
    jobs stage tables and cut lineage there.  Only a local session without the
    setting gets a folder of its own under the system temp directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running these jobs"
            )
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tallyhouse-")
        root = _LOCAL_ROOTS[key]
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of one job.

    Nothing is created here; Spark creates the folder on the first write.
    """
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
