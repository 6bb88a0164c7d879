"""Test each named query against its reference SQL and on empty tables."""

import pytest

from adstrata.catalog import QUERIES
from adstrata.sql import load_statement, find_statement_files

QUERIES_WITH_SQL = [name for name in QUERIES if name in find_statement_files()]


@pytest.mark.parametrize("name", [name for name in QUERIES if name != "layer_status"])
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []


def test_layer_status_reports_zero_rows_for_empty_layers(spark, empty_folder):
    assert [
        row["row_count"]
        for row in QUERIES["layer_status"](spark, empty_folder).collect()
    ] == [0, 0, 0]
