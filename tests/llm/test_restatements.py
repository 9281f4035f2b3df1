"""Compare the corpus queries with their reference SQL implementations in DuckDB."""

import duckdb
import pytest

from orderloom.llm import queries, queries_sql
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "near_duplicate_classes", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, small_data, name):
    result = getattr(queries, name)(spark, small_data)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
