"""Each query with DuckDB SQL returns the rows that SQL states, on the small and the odd tables."""

import os

import pytest

from gondola import queries
from gondola.reference_sql import all_sql

from .compare import duck, rows_equal
from .conftest import data_root

SQL = all_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    got = getattr(queries, name)(spark, path)
    expected = duck(path).execute(SQL[name]).fetchall()
    cols = [d[0] for d in duck(path).execute(SQL[name]).description]
    assert got.columns == cols
    ok, why = rows_equal(got.collect(), expected)
    assert ok, why
