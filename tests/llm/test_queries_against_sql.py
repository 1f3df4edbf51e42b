import pytest

from claimsift.llm import queries, queries_sql
from tests.helpers import assert_same_rows, records, run_sql

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        records(query(spark, data_dir)), run_sql(data_dir, SQL_BY_QUERY[query])
    )
