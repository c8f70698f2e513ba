"""The bucketed neighbour and as-of operators equal their brute-force forms.

Inputs mix one hot key holding most rows, keys spanning many buckets, keys
with a single row and rows exactly on bucket borders.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.sequence import asof_join, next_values, previous_values, time_bucket


def _rows(seed=7, n=400):
    rng = random.Random(seed)
    base = datetime(2025, 1, 1)
    rows, seen = [], set()
    for i in range(n):
        key = "hot" if i % 3 else f"k{rng.randint(0, 20)}"
        # Minutes over three days; borders of hours appear often.
        t = base + timedelta(minutes=rng.choice([0, 60, 120, rng.randint(0, 3 * 24 * 60)]))
        if (key, t) in seen:
            continue
        seen.add((key, t))
        rows.append((key, t, rng.choice(["A", "B", None]), rng.randint(0, 3)))
    return rows


def test_previous_and_next_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, t timestamp_ntz, city string, n int")
    b = df.withColumn("_b", time_bucket("t", "hour"))
    got_prev = previous_values(b, ["k"], "t", ["city", "n"], "_b").select("k", "t", "prev_city", "prev_n", "_has_prev")
    got_next = next_values(b, ["k"], "t", ["t"], "_b").select("k", "t", "next_t")
    w = Window.partitionBy("k").orderBy("t")
    want_prev = df.select(
        "k", "t", F.lag("city").over(w).alias("prev_city"), F.lag("n").over(w).alias("prev_n"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    want_next = df.select("k", "t", F.lead("t").over(w).alias("next_t"))
    assert sorted(got_prev.collect()) == sorted(want_prev.collect())
    assert sorted(got_next.collect()) == sorted(want_next.collect())


def test_asof_join_matches_range_join(spark):
    rng = random.Random(3)
    base = datetime(2025, 1, 1)
    versions, seen = [], set()
    for i in range(120):
        key = "hot" if i % 2 else f"k{rng.randint(0, 10)}"
        t = base + timedelta(minutes=rng.randint(0, 3 * 24 * 60))
        if (key, t) in seen:
            continue
        seen.add((key, t))
        versions.append((key, t, i))
    facts = [("hot" if i % 2 else f"k{rng.randint(0, 12)}", base + timedelta(minutes=rng.randint(-60, 3 * 24 * 60 + 60)), i) for i in range(500)]
    facts += [(key, t, 10_000 + j) for j, (key, t, _) in enumerate(versions[:30])]  # exactly on a version start
    facts.append((None, base, 99_999))
    facts.append(("hot", None, 99_998))
    v = spark.createDataFrame(versions, "k string, vt timestamp_ntz, vid int")
    f = spark.createDataFrame(facts, "k string, t timestamp_ntz, fid int")
    got = asof_join(f, v, "k", "t", "vt", ["vid"]).select("fid", "vid")
    best = (
        f.alias("f")
        .join(v.alias("v"), (F.col("f.k") == F.col("v.k")) & (F.col("v.vt") <= F.col("f.t")), "left")
        .groupBy("fid")
        .agg(F.max_by("vid", "vt").alias("vid"))
    )
    assert sorted(got.collect()) == sorted(best.collect())


def test_interval_join_matches_range_join(spark):
    from tallyhouse.operators.sequence import interval_join

    rng = random.Random(11)
    base = datetime(2025, 1, 1)
    intervals = []
    for key in ["hot"] + [f"k{i}" for i in range(12)]:
        starts = sorted({base + timedelta(minutes=rng.randint(0, 3 * 24 * 60)) for _ in range(rng.randint(1, 12))})
        for i, s in enumerate(starts):
            e = starts[i + 1] if i + 1 < len(starts) else None
            intervals.append((key, s, e, len(intervals)))
    facts = [("hot" if i % 2 else f"k{rng.randint(0, 14)}", base + timedelta(minutes=rng.randint(-120, 3 * 24 * 60 + 60)), i) for i in range(600)]
    facts += [(k, s, 10_000 + j) for j, (k, s, _e, _v) in enumerate(intervals[:40])]
    facts += [("hot", base + timedelta(hours=30), 20_000 + j) for j in range(50)]  # one hot bucket
    facts += [(None, base, 99_999), ("hot", None, 99_998)]
    iv = spark.createDataFrame(intervals, "k string, s timestamp_ntz, e timestamp_ntz, vid int")
    f = spark.createDataFrame(facts, "k string, t timestamp_ntz, fid int")
    got = interval_join(f, iv, "k", "t", "s", "e", ["vid"]).select("fid", "vid")
    cond = (F.col("f.k") == F.col("v.k")) & (F.col("v.s") <= F.col("f.t")) & (F.col("v.e").isNull() | (F.col("f.t") < F.col("v.e")))
    want = f.alias("f").join(iv.alias("v"), cond, "left").select("fid", "vid")
    assert got.count() == f.count()
    assert sorted(got.collect()) == sorted(want.collect())
