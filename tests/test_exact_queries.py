"""Compare the result of each exact query with its reference SQL."""

import pytest

from tests.query_cases import EXACT_QUERY_CASES
from tests.support import (
    EDGE_CASE_DATASET,
    assert_same_rows,
    parametrize_queries,
    run_sql,
)


@parametrize_queries(*EXACT_QUERY_CASES)
@pytest.mark.parametrize("tables", ["sf0.001", EDGE_CASE_DATASET])
def test_query_matches_reference_sql(query, result, folder):
    assert len(result) > 0
    assert_same_rows(result, run_sql(EXACT_QUERY_CASES[query], folder))
