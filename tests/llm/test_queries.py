"""Check the corpus queries that can be expressed in SQL against their reference SQL statements."""

import pytest

from adstrata.llm.exact_search import exact_top_k
from adstrata.llm.jaccard import jaccard_classes
from adstrata.llm.lines import line_dedup
from adstrata.sql import load_statement
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("query", [exact_top_k, jaccard_classes, line_dedup])
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder), load_statement(query.__name__), sample_folder
    )
