"""Every job with reference SQL returns exactly the SQL's rows on the test tables."""

from __future__ import annotations

import os

import pytest

from keyloom.plans import catalog
from keyloom.plans.reference_sql import by_query
from tests.helpers import duckdb_rows, rows_of

QUERIES = sorted(by_query())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(catalog, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, by_query()[name])
    assert got.columns == cols
    assert rows_of(got) == expected
