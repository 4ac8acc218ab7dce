"""Every table-level query equals its reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck, duck_rows, spark_rows
from tagmart.plans import from_tables as ft
from tagmart.plans.reference_sql import BY_QUERY

# Query name -> table-level function, where the function name differs.
FUNCTIONS = {"floor_metric": ft.floor_views, "stable_key_hash": ft.key_hash}


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, snapshot, name):
    from conftest import data_dir

    root = str(data_dir() / snapshot)
    fn = FUNCTIONS.get(name) or getattr(ft, name)
    df = fn(spark, root)
    expected = duck_rows(duck(root), BY_QUERY[name], df.columns)
    assert_same(spark_rows(df), expected)
