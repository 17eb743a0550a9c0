"""Every query that has reference SQL returns exactly what the SQL states, over the sf0.01
tables and over the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from scorelake.plans import queries
from scorelake.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_over
from tests.conftest import data_dir

SQL = reference_sql()
ODD = data_dir("odd")


def _check(spark, folder: str, name: str) -> None:
    df = getattr(queries, name)(spark, folder)
    rows = df.collect()
    con = duckdb_over(folder)
    expected = con.sql(f"SELECT {', '.join(df.columns)} FROM ({SQL[name]})").fetchall()
    problem = diff(rows, expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name):
    _check(spark, data_dir("sf0.01"), name)


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd-row table copy in the test data folder")
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, name):
    _check(spark, ODD, name)
