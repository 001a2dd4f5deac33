"""Each job with reference SQL gives the same rows as that SQL in DuckDB,
on the regular tables and on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import os

import pytest

import candlewatch
from candlewatch.plans import jobs

from .compare import assert_same
from .conftest import duck_for

SQL_DIR = os.path.join(os.path.dirname(candlewatch.__file__), "operators")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        sql = fh.read()
    df = getattr(jobs, name)(spark, folder)
    con = duck_for(folder)
    assert_same(df, con, sql)
