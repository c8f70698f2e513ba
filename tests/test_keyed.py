"""Companions of stored tables: dates by key and running counts."""

import os

from tallyhouse.sources import keyed, tables

SCHEMA = "k string, v long, year int, month int, day int"


def test_dates_are_found_by_key_from_its_buckets_only(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(f"k{i}", i, 2025, 1, 1 + i % 20) for i in range(200)] + [(None, 0, 2025, 2, 1)]
    tables.write_partitioned(spark.createDataFrame(rows, SCHEMA), path)
    dates = keyed.KeyDates(spark, path, ["k"])
    wanted = spark.createDataFrame([("k3",), ("k3",), ("k25",), (None,), ("new",)], "k string")
    assert {tuple(r) for r in dates.of(wanted).collect()} == {(2025, 1, 4), (2025, 1, 6), (2025, 2, 1)}
    dates.add(spark.createDataFrame([("k3", 1, 2025, 3, 3)], SCHEMA))
    one = spark.createDataFrame([("k3",)], "k string")
    assert {tuple(r) for r in dates.of(one).collect()} == {(2025, 1, 4), (2025, 3, 3)}
    buckets = {os.path.basename(os.path.dirname(f)) for f in tables.read_partitions(spark, *bucket_of(dates, one)).inputFiles()}
    assert len(buckets) == 1
    assert tables.read_table(spark, path).count() == 201  # readers of the table skip its companions


def bucket_of(dates, rows):
    folder, buckets = dates._open()
    return folder, keyed._slots(rows, ["k"], buckets), ["bucket"]


def test_counts_tell_new_and_gone_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    start = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "k string, v long")
    keyed.start_counts(start, path, "k")

    def change(*rows):
        return keyed.count_changes(spark, path, "k", spark.createDataFrame(rows, "k string, rows long"))

    assert change(("a", -1), ("b", -1), ("c", 1), ("d", 2), (None, 5)) == 1  # b goes, c and d come
    assert change(("a", -1), ("b", 1), ("e", 1), ("e", -1)) == 0
    assert change(("b", -1), ("c", -1), ("d", -2)) == -3
    assert change(("x", 1), ("x", -1)) == 0
