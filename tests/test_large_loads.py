"""Tests that the number of rows written per task is capped regardless of load size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lpad,
)

from margenta.jobs.etl import LONG_TABLES, load_stage, open_stage, run_etl
from margenta.jobs.loading import NotNullError, append_months, load_costs
from margenta.plans.ledger_reports import monthly_costs
from margenta.schema import COSTS_TABLE, MONTH_LABELS
from margenta.sources.serving import ServingStore
from tests.support import cost, make_df, sale


def make_ledger(spark, templates, n_lines):
    """Build a ledger that repeats each template row for product lines 1 to ``n_lines``."""
    df = make_df(spark, templates).withColumn(
        "linea", expr(f"explode(sequence(1, {n_lines}))")
    )
    return df.withColumn("linea", lpad("linea", 6, "0"))


def max_rows_per_file(directory):
    return max(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def assert_loaded(table, n_lines, loads=1):
    """Assert that each load has one row per (month, line), with contiguous IDs in that order."""
    rows_per_load = 12 * n_lines
    month = array_position(lit(list(MONTH_LABELS)), col("mes"))
    has_expected_id = (col("id") - 1) % rows_per_load + 1 == (
        month - 1
    ) * n_lines + col("linea").cast("int")
    metrics = [count("*"), count_if(has_expected_id), count_distinct("id"), F.max("id")]
    assert list(table.read().agg(*metrics).first()) == [loads * rows_per_load] * 4


def test_large_load_from_single_partition_is_written_by_multiple_tasks(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": 1})
    store = ServingStore(spark, tmp_path)
    load_costs(make_ledger(spark, [cost(1.0)], 50_000), store)
    assert_loaded(store.table(COSTS_TABLE), 50_000)
    assert max_rows_per_file(tmp_path) <= 2**19


@pytest.fixture
def short_runs(monkeypatch):
    monkeypatch.setattr("margenta.jobs.loading._ROWS_PER_WRITER", 120, raising=False)


@pytest.fixture
def stage(spark, tmp_path):
    make_ledger(spark, [cost(1.0), sale(2.0)], 25).write.parquet(f"{tmp_path}/ledger")
    stage = open_stage(spark, f"{tmp_path}/staging")
    stage.adopt_ledger(f"{tmp_path}/ledger")
    return stage


def test_each_etl_run_writes_both_tables_in_batches(spark, tmp_path, stage, short_runs):
    store = ServingStore(spark, tmp_path / "serving")
    for _ in range(2):
        run_etl(spark, f"{tmp_path}/landing", f"{tmp_path}/staging", store.root)
    for name in LONG_TABLES:
        assert_loaded(store.table(name), 25, loads=2)
    assert max_rows_per_file(tmp_path / "serving") == 120


def test_multi_batch_load_is_rejected_atomically(spark, tmp_path, short_runs):
    table = ServingStore(spark, tmp_path).table(COSTS_TABLE)
    costs_df = monthly_costs(
        make_ledger(spark, [cost(1.0), cost(1.0, ano=None)], 30), long=False
    )
    with pytest.raises(NotNullError, match="360 of 720"):
        append_months(table, costs_df)
    assert not list(tmp_path.rglob("*.parquet"))
    append_months(table, costs_df.filter("ano IS NOT NULL"))
    assert_loaded(table, 30)
    assert max_rows_per_file(tmp_path) == 120


def test_exposed_views_include_all_loaded_batches(spark, tmp_path, stage, short_runs):
    store = ServingStore(spark, tmp_path / "serving")
    store.expose("loaded_in_runs")
    try:
        load_stage(stage, store)
        assert [
            spark.table(f"loaded_in_runs.{name}").count() for name in LONG_TABLES
        ] == [300, 300]
    finally:
        spark.sql("DROP DATABASE IF EXISTS loaded_in_runs CASCADE")
    assert max_rows_per_file(tmp_path / "serving") == 120
