"""Stored-table operations and incremental refresh on hand-built rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from tallyhouse.sources import tables as T

from .feeds import pos


def fresh_dir(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tallyhouse-test-"), name)


def test_upsert_moves_key_and_clears_old_partition(spark):
    path = fresh_dir("t")
    schema = "k string, v string, year int, month int, day int"
    T.upsert(spark, path, spark.createDataFrame([("a", "1", 2025, 1, 1), ("b", "1", 2025, 1, 3)], schema), ["k"])
    T.upsert(spark, path, spark.createDataFrame([("a", "2", 2025, 1, 2)], schema), ["k"])
    rows = sorted(tuple(r) for r in T.read_table(spark, path).collect())
    assert rows == [("a", "2", 2025, 1, 2), ("b", "1", 2025, 1, 3)]
    inv = {tuple(r)[:3] for r in T.file_inventory(spark, path).collect()}
    assert (2025, 1, 1) not in inv


def test_upsert_null_key_twice_is_one_row_and_empty_source_is_noop(spark):
    path = fresh_dir("t")
    schema = "k string, v string, year int, month int, day int"
    src = spark.createDataFrame([(None, "x", 2025, 1, 1)], schema)
    T.upsert(spark, path, src, ["k"])
    T.upsert(spark, path, src, ["k"])
    T.upsert(spark, path, src.limit(0), ["k"])
    assert T.read_table(spark, path).count() == 1


def test_append_with_new_column_reads_null_for_old_rows(spark):
    path = fresh_dir("t")
    T.write_partitioned(spark.createDataFrame([("a", 2025, 1, 1)], "k string, year int, month int, day int"), path)
    T.append_evolving(spark.createDataFrame([("b", "x", 2025, 1, 2)], "k string, extra string, year int, month int, day int"), path)
    rows = {r.k: r.extra for r in T.read_table(spark, path, merge_schema=True).collect()}
    assert rows == {"a": None, "b": "x"}


def test_compaction_keeps_rows(spark):
    path = fresh_dir("t")
    df = spark.range(200).selectExpr("id", "2025 AS year", "1 AS month", "CAST(id % 2 + 1 AS INT) AS day")
    for _ in range(3):
        df.repartition(4).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    before = sorted(T.read_table(spark, path).collect())
    rewritten = T.compact_table(spark, path)
    assert sorted(rewritten) == [(2025, 1, 1), (2025, 1, 2)]
    assert sorted(T.read_table(spark, path).collect()) == before
    assert all(r.files == 1 for r in T.file_inventory(spark, path).collect())


GOLD = ("dim_customer", "dim_product", "dim_date", "fact_sales", "fact_inventory", "fact_shipments", "kpi_summary")


def gold_rows(spark, paths):
    tables = {t: T.read_table(spark, paths.gold(t)) for t in GOLD if T.has_data(spark, paths.gold(t))}
    return {t: sorted(map(str, df.select(*sorted(df.columns)).collect())) for t, df in tables.items()}


def test_csv_landing_files_read_with_declared_columns(spark):
    """Landing CSV files: declared names replace the header, every value is text,
    line numbers count from 1 after the header, a missing folder is empty."""
    from tallyhouse.sources.feeds import read_feed_csv

    folder = fresh_dir("landing")
    os.makedirs(os.path.join(folder, "web"))
    # Made-up landing lines for the test.
    header = "a,b,c,d,e,f,g,h,i,j,k,l\n"
    with open(os.path.join(folder, "web", "batch1.csv"), "w") as fh:
        fh.write(header)
        fh.write("100,85123A,LAMP,6,2025-01-01 10:00:00,2.55,12345.0,Norland,Port Alder,1.00,100,2025-01-01 10:00:00\n")
        fh.write("C100,85123A,LAMP,-6,2025-01-01 10:00:00,2.55,,Norland,Port Alder,1.00,100,2025-01-01 10:00:00\n")
    rows = read_feed_csv(spark, os.path.join(folder, "web"), "web").orderBy("line_no").collect()
    assert [(r.landing_file, r.line_no, r.InvoiceNo, r.CustomerID) for r in rows] == [
        ("web/batch1.csv", 1, "100", "12345.0"),
        ("web/batch1.csv", 2, "C100", None),
    ]
    assert read_feed_csv(spark, os.path.join(folder, "missing"), "web").count() == 0


def test_upsert_matching_within_partitions_keeps_moved_key_twice(spark):
    path = fresh_dir("t")
    schema = "k string, v string, year int, month int, day int"
    T.upsert(spark, path, spark.createDataFrame([("a", "1", 2025, 1, 1)], schema), ["k"], match_partitions=True)
    T.upsert(spark, path, spark.createDataFrame([("a", "2", 2025, 1, 2)], schema), ["k"], match_partitions=True)
    assert sorted(tuple(r) for r in T.read_table(spark, path).collect()) == [("a", "1", 2025, 1, 1), ("a", "2", 2025, 1, 2)]


def test_new_csv_lines_after_markers(spark):
    from datetime import datetime as dt

    from tallyhouse.sources.feeds import read_new_csv_lines

    folder = fresh_dir("landing")
    os.makedirs(os.path.join(folder, "pos"))
    # Made-up store bill lines for the test.
    body = "".join(
        f"POS-{i},POS_0001,LAMP,1,2025-01-01 10:00:00,10.00,7,Estavia,Gransby,1.00,5,CASH,STAFF_101,0.05\n" for i in range(1, 6)
    )
    with open(os.path.join(folder, "pos", "grow.csv"), "w") as fh:
        fh.write("h1,h2,h3,h4,h5,h6,h7,h8,h9,h10,h11,h12,h13,h14\n" + body)
    offsets = spark.createDataFrame(
        [("pos", "pos/grow.csv", 2, dt(2025, 1, 1)), ("pos", "pos/grow.csv", 3, dt(2025, 1, 2)), ("web", "pos/grow.csv", 5, dt(2025, 1, 3))],
        "feed string, landing_file string, rows_consumed bigint, recorded_at timestamp_ntz",
    )
    rows = read_new_csv_lines(spark, os.path.join(folder, "pos"), "pos", offsets).orderBy("line_no").collect()
    assert [(r.line_no, r.BillNo) for r in rows] == [(4, "POS-4"), (5, "POS-5")]
