import duckdb
import pytest

from margenta.llm.queries import benchmark_overlap, deduplicated_lines
from margenta.llm.queries_sql import BENCHMARK_OVERLAP, DEDUPLICATED_LINES
from margenta.sources.tables import table_path
from tests.support import assert_rows_equal

QUERIES_WITH_SQL = {
    "lines": (deduplicated_lines, DEDUPLICATED_LINES),
    "overlap": (benchmark_overlap, BENCHMARK_OVERLAP),
}


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(table_path(corpus_dir, table_name)).create_view(
                table_name
            )
        expected = connection.sql(sql).to_arrow_table()
    result_df = query(spark, corpus_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())
