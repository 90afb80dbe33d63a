"""Test corpus queries expressible in SQL against their reference SQL definitions."""

import duckdb
import pytest

from clustercost.definitions import load_definition
from clustercost.llm import queries
from clustercost.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.near_duplicates])
def test_query_matches_sql_definition(spark, medium_data, query):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_data, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(load_definition(query.__name__)).to_arrow_table()
    result = query(spark, medium_data)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))
