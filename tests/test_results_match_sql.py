"""Test that each query with a DuckDB reference statement returns the same result as that SQL."""

import importlib.util
import re

import pytest

from margenta.catalog import discover_queries
from tests.support import assert_matches_sql

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)


def find_queries_with_sql():
    for name, query in discover_queries().items():
        if importlib.util.find_spec(sql_module_name := f"{query.__module__}_sql"):
            if sql := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_sql_and_has_scalable_plan(spark, data_dir, query, sql, capsys):
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, sql)
    result.explain()
    assert not UNSCALABLE_PLAN_PATTERN.search(capsys.readouterr().out)
