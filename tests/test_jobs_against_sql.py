"""Every job that has expected-result SQL returns the same rows as that SQL.

Run at the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys), order-insensitively, floats to six decimals.
"""

from __future__ import annotations

import pytest

from tallyhouse.plans import expected_sql, jobs

from .conftest import assert_same_rows, duck_for, table_dir

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(expected_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_for(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    sql = getattr(expected_sql, name.upper() + "_SQL")
    want = duck.execute(sql).fetchall()
    assert_same_rows(got, want, df.columns)


def test_every_sql_has_a_job():
    names = [n[: -len("_SQL")].lower() for n in dir(expected_sql) if n.endswith("_SQL")]
    missing = [n for n in names if not hasattr(jobs, n)]
    assert not missing, missing
