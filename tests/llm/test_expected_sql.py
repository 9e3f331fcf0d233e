"""Test that the exact (non-approximate) reports match their reference SQL."""

import duckdb
import pytest

from marketflow.llm import expected, queries
from tests.support.compare import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, expected.REPEATED_PASSAGES_SQL),
        (queries.benchmark_overlap, expected.BENCHMARK_OVERLAP_SQL),
        (queries.similar_documents, expected.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["repeated_passages", "benchmark_overlap", "similar_documents"],
)
def test_matches_reference_sql(spark, small_tables, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{small_tables}/{table}.parquet").create_view(
                table
            )
        assert_tables_equal(
            query(spark, small_tables), connection.sql(sql).to_arrow_table()
        )
