"""Scalability tests: efficient query plans, data skew handling and idempotent task retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from margenta.jobs.loading import append_long
from margenta.jobs.restatement import apply_feed
from margenta.jobs.staging import stage_exports
from margenta.models.sampling import draw_sample
from margenta.models.seasonality import fill_missing_months
from margenta.operators.filters import Filter
from margenta.operators.joins import tiled_skew_join, look_up
from margenta.plans.ledger_reports import (
    filter_ledger_rows,
    ledger_query_wide_sorted,
    month_slice,
)
from margenta.plans.saved import SavedReport, run_reports, saved_reports
from margenta.plans.shares import cost_share_by_business_line
from margenta.plans.structure import drill_down_cost, rank_top_accounts
from margenta.quality.exports import find_duplicate_files
from margenta.schema import FEED_SCHEMA
from margenta.sources.exports import parse_exports
from margenta.sources.files import read_files, write_files
from margenta.sources.scratch import materialize
from margenta.sources.serving import ServingStore
from margenta.sources.tables import read_ledger, read_table
from tests.support import assert_rows_equal, cost, get_final_plan, make_df, sample_dir

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def full_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})


def test_cost_share_uses_one_pruned_scan_and_two_shuffles(spark, full_plans):
    plan = get_final_plan(cost_share_by_business_line(spark, sample_dir("sf0.001")))
    (scan,) = re.findall("FileScan.*", plan)
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert "Not(EqualTo(nombre_cia,PRESUPUESTOS))" in scan and "In(nivel1," in scan
    assert not re.search("variaciones|nivel5|vr_t1_sum", scan)


def test_month_slice_prunes_other_month_columns(spark, full_plans):
    plan = get_final_plan(month_slice(spark, sample_dir("sf0.001"), "mayo"))
    assert set(re.findall(r"vr_\w+_sum", plan)) == {"vr_may_sum"}


def test_all_filters_are_pushed_down(spark, full_plans):
    pushed_filters = get_final_plan(
        filter_ledger_rows(spark, sample_dir("sf0.001"))
    ).split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(ano,2020)" in pushed_filters
        and "GreaterThan(linea,010)" in pushed_filters
    )
    assert "LessThan(vr_mar_sum,0.0)" in pushed_filters


def test_saved_reports_share_one_scan(spark):
    assert (
        get_final_plan(saved_reports(spark, sample_dir("sf0.001"))).count("FileScan")
        == 1
    )


def test_filters_are_pushed_down_when_all_saved_reports_have_filters(spark, full_plans):
    reports = [
        SavedReport(n, "ok", (Filter("ano", "=", 2020 + n % 2),)) for n in range(3)
    ]
    result = run_reports(read_ledger(spark, sample_dir("sf0.001")), reports)
    assert "PushedFilters: [Or(EqualTo(ano,2020),EqualTo(ano,2021))]" in get_final_plan(
        result
    )
    assert_rows_equal(
        *(result.filter(f"spec_id = {n}").drop("spec_id") for n in (0, 2))
    )


def test_year_filter_prunes_staging_partitions(spark, full_plans):
    plan = get_final_plan(
        stage_exports(spark, sample_dir("sf0.001")).filter("ano = 2024")
    )
    assert re.search(r"PartitionFilters: \[[^]]*ano#\d+ = 2024", plan)


def test_sorted_report_is_ordered_across_range_partitions(spark, many_ranges):
    positions = [
        row.position for row in ledger_query_wide_sorted(spark, sample_dir()).collect()
    ]
    assert positions == list(range(1, len(positions) + 1))


def test_merge_without_broadcast_shuffles_only_restatement_candidates(spark, settings):
    ledger, feed = (
        read_table(spark, sample_dir(), name) for name in ("ledger", "ledger_feed")
    )
    expected = apply_feed(ledger, feed).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    merged_df = apply_feed(ledger, feed)
    assert_rows_equal(merged_df, expected)
    plan_prefix, _, plan_suffix = get_final_plan(merged_df).partition("ledger.parquet")
    assert "Exchange" not in plan_prefix and "ledger.parquet" not in plan_suffix


def test_lookup_splits_hot_key_with_three_percent_of_rows(spark, settings):
    df = spark.range(0, 100_000, 1, 4).selectExpr("IF(id % 33 = 0, 0, id) AS key")
    lookup_df = materialize(df.distinct())
    settings(
        {
            "spark.sql.shuffle.partitions": 100,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    partition_ids = look_up(df, lookup_df, ["key"], "inner").select(
        spark_partition_id()
    )
    partition_sizes = Counter(partition_ids.toArrow()[0].to_pylist())
    assert partition_sizes.total() == 100_000 and max(partition_sizes.values()) < 1500


def test_many_to_many_join_splits_hot_key_into_tiles(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    left, right = (
        spark.range(200).selectExpr(f"id AS {x}", "greatest(id, 150) AS k")
        for x in "ab"
    )
    joined_df = tiled_skew_join(left, right, "k", tile_rows=16)
    assert_rows_equal(joined_df, left.join(right, "k"))
    partition_sizes = Counter(
        joined_df.select(spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()


def test_parser_codegen_stays_within_jit_method_size_limit(spark, capsys):
    parse_exports(read_table(spark, sample_dir("sf0.001"), "export_files")).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.fixture(scope="module")
def hot_ledger(spark):
    """Return distinct ledger rows, half with the same year, business, line and account code."""
    is_hot_key = col("id") % 2 == 0
    template = make_df(spark, [cost([None] + [1.0] * 11, nivel2="A")])
    column_overrides = {
        "ano": when(is_hot_key, 2024).otherwise(col("id") % 50).cast("int"),
        "negocio": when(is_hot_key, "0042").otherwise(col("id").cast("string")),
        "nivel9": concat(lit("ACCOUNT "), "id"),
        "vr_ene_sum": when(col("id") < 100, 1.0),
        "vr_feb_sum": col("id").cast("double"),
    }
    df = template.withColumn("id", explode(sequence(lit(1), lit(20_000))))
    return materialize(df.withColumns(column_overrides).drop("id").repartition(8))


SKEWED_JOINS = {
    "restatements": lambda ledger: apply_feed(
        ledger, make_df(ledger.sparkSession, [cost(1.0, change_id=1)], FEED_SCHEMA)
    ),
    "resent files": lambda ledger: find_duplicate_files(
        ledger.selectExpr(
            "nivel9 AS file_id", "ano AS arrived_at", "negocio AS content"
        )
    ),
    "imputation": fill_missing_months,
    "cost structure": lambda ledger: drill_down_cost(ledger).filter("depth = 5"),
}


@pytest.mark.parametrize("job", SKEWED_JOINS.values(), ids=SKEWED_JOINS)
def test_hot_key_is_distributed_across_partitions_without_aqe(
    hot_ledger, settings, job
):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.files.openCostInBytes": 2**27,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    result = job(hot_ledger).withColumn("task", spark_partition_id())
    partition_sizes = Counter(result.toArrow()["task"].to_pylist())
    assert partition_sizes.total() >= 20_000 and max(partition_sizes.values()) < 3000


def test_prefiltering_does_not_change_sample(hot_ledger, monkeypatch):
    ledger = hot_ledger.withColumn("vr_feb_sum", col("vr_feb_sum") % 100)
    sample = draw_sample(ledger)
    monkeypatch.setattr("margenta.models.sampling._BUCKETS", 1)
    assert_rows_equal(sample, draw_sample(ledger))


def test_top_accounts_limit_is_applied_before_shuffle(hot_ledger):
    plan = get_final_plan(rank_top_accounts(hot_ledger))
    assert re.search("WindowGroupLimit.*Partial", plan) and plan.count("FileScan") <= 1


def fail_first_task_attempts(df):
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_do_not_duplicate_files(spark, tmp_path):
    files = spark.range(0, 20, 1, 2).selectExpr(
        "id", "'a.csv' AS name", "X'01' AS content"
    )
    assert (
        write_files(fail_first_task_attempts(files), tmp_path, "id", "name").count()
        == 20
    )
    written_df = read_files(spark, tmp_path).select("file_id", "file_name", "content")
    assert_rows_equal(written_df, files)


def test_task_retries_keep_ids_consecutive(spark, tmp_path):
    df = spark.range(0, 50, 1, 2).selectExpr(
        "2024 AS ano", "'MAYO' AS mes", "id AS total_mes"
    )
    table = ServingStore(spark, tmp_path).table("t")
    append_long(table, fail_first_task_attempts(df))
    assert_rows_equal(
        table.read().select("id", "total_mes"), [(n + 1, float(n)) for n in range(50)]
    )
