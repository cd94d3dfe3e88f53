"""Check that every query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

import inspect

import pytest

from tests.compare import assert_matches_sql
from tidymill.queries.catalog import catalog

STATED_IN_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in catalog().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("tables", ["tiny", "awkward", "empty"])
@pytest.mark.parametrize(("query", "statement"), STATED_IN_SQL)
def test_query_matches_reference_sql(spark, data_dirs, query, statement, tables):
    assert_matches_sql(query(spark, data_dirs[tables]), statement, data_dirs[tables])
