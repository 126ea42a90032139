"""Verify that every query with reference SQL matches it on the sample tables."""

import pytest

from fleetjolt.queries.catalog import QUERIES
from fleetjolt.queries.plain_sql import has_statement
from tests.comparing import assert_matches_reference_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(spark, samples, name):
    data_dir = samples / "sf0.01"
    assert_matches_reference_sql(QUERIES[name](spark, str(data_dir)), data_dir, name)
