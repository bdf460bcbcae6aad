"""Test that column profiling stays exact while each task holds only a subset of the values."""

import re

from margenta.quality.ledger import profile_columns
from tests.support import assert_rows_equal, get_final_plan


def test_partition_count_scales_with_input_and_shuffle_precedes_aggregation(spark):
    def count_shuffle_partitions(n_rows):
        df = spark.range(0, n_rows, 1, 1).selectExpr(
            *[f"id % 7 AS c{n}" for n in range(10)]
        )
        plan = get_final_plan(profile_columns(df))
        assert "Aggregate" not in (first_stage := plan.rpartition("Exchange")[2])
        return int(re.search(r", (\d+)\)", first_stage)[1])

    assert count_shuffle_partitions(2_000_000) == 2 * count_shuffle_partitions(
        1_000_000
    )


def test_distinct_counts_deduplicate_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    df = spark.range(0, 100, 1, 2).selectExpr(
        "int(id % 30) AS whole",
        "double(IF(id < 45, '-0.0', '0.0')) AS zero",
        "CASE WHEN id >= 60 THEN 'año' WHEN id >= 25 THEN '' END AS text",
        "double(NULL) AS number",
    )
    expected = [
        ("whole", 100, 0, 30, 0.0, 29.0, None),
        ("zero", 100, 0, 1, 0.0, 0.0, None),
        ("text", 100, 25, 2, None, None, 3),
        ("number", 100, 100, 0, None, None, None),
    ]
    assert_rows_equal(profile_columns(df), expected)
