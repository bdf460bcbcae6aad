"""Tests for the batch ETL, loads, maintenance and serving store: IDs, atomicity and reruns."""

import re
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from margenta.jobs.etl import (
    etl_full_run,
    load_stage,
    open_stage,
    rejected_archives_table,
    resume_load,
    run_etl,
)
from margenta.jobs.loading import (
    NotNullError,
    append_long,
    append_wide,
    load_costs,
    load_sales,
)
from margenta.jobs.reporting import refresh_model, yearly_report
from margenta.jobs.restatement import apply_feed
from margenta.jobs.upkeep import deduplicate_table, reload_cost_year, upsert_long
from margenta.operators.ledger_query import query_ledger
from margenta.plans.ledger_reports import monthly_costs, monthly_sales
from margenta.schema import (
    COST_ACCOUNT,
    COST_KEYS,
    COSTS_TABLE,
    LEDGER_COLUMNS,
    SALES_ACCOUNT,
    SALES_KEYS,
    SALES_TABLE,
    SERVED_LONG_SCHEMA,
)
from margenta.sources import storage
from margenta.sources.published import ConcurrentWriteError, PublishedTable, held_back
from margenta.sources.serving import ServingStore
from margenta.sources.tables import read_ledger, read_table, table_path
from tests.brute_force import archive_rows, compute_long_totals
from tests.odd_data import make_export, make_zip
from tests.support import (
    KEY,
    OTHER_KEY,
    assert_rows_equal,
    cost,
    make_df,
    read_input_rows,
    records,
    sale,
)


@pytest.fixture
def store(spark, tmp_path):
    return ServingStore(spark, tmp_path / "serving")


def make_long_df(spark, *rows):
    columns = ("Ano", "MES", "TOTAL_MES")
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    return make_df(spark, row_dicts, "Ano int, MES string, TOTAL_MES double")


def read_monthly_totals(store, name="t"):
    return store.table(name).read().select("id", "ano", "mes", "total_mes")


def test_full_etl_matches_reference_implementation(spark, data_dir, fernet):
    rows = archive_rows(
        [row["content"] for row in read_input_rows(data_dir, "sealed_archives")], fernet
    )
    costs = compute_long_totals(rows, COST_ACCOUNT, COST_KEYS)
    sales = [
        (*x[:5], *[None] * 4, *x[5:])
        for x in compute_long_totals(rows, SALES_ACCOUNT, SALES_KEYS)
    ]
    expected = [
        (name, row_id, *row)
        for name, table in ((COSTS_TABLE, costs), (SALES_TABLE, sales))
        for row_id, row in enumerate(table, 1)
    ]
    assert_rows_equal(etl_full_run(spark, data_dir, KEY), expected)


def test_etl_reports_counts_quarantines_bad_input_and_reuses_stage(
    spark, tmp_path, store, fernet
):
    source = tmp_path / "source"
    staging = tmp_path / "staging"
    source.mkdir()
    export = make_export([cost(1.0), cost(2.0, ano=None), sale(-4.0)]) + b"ragged\n"
    (source / "good.zip.enc").write_bytes(fernet.seal(make_zip(("a.csv", export))))
    (source / "empty.zip.enc").write_bytes(b"")

    first = run_etl(spark, source, staging, store.root, KEY)
    assert (first.stage.action, first.stage.staged, first.stage.rejected) == (
        "built",
        3,
        1,
    )
    assert (first.costs.inserted, first.costs.set_aside, first.sales.inserted) == (
        12,
        1,
        12,
    )
    rejected_df = (
        rejected_archives_table(spark, staging).read().select("path", "status")
    )
    assert_rows_equal(rejected_df, [(f"file:{source}/empty.zip.enc", "bad_token")])
    assert_rows_equal(
        open_stage(spark, staging).quarantine().select("record"), [("ragged",)]
    )
    assert_rows_equal(
        store.set_aside(COSTS_TABLE).read().select("vr_ene_sum"), [(2.0,)]
    )

    with pytest.raises(ValueError, match="key is probably wrong"):
        run_etl(spark, source, staging, store.root, OTHER_KEY, force=True)
    (tmp_path / "bare").mkdir()
    with pytest.raises(ValueError, match="no delivery gave a file"):
        run_etl(spark, tmp_path / "bare", staging, store.root, KEY, force=True)
    second = run_etl(spark, tmp_path / "gone", staging, store.root)
    assert (second.stage.action, second.stage.staged) == ("skipped", 3)
    assert_rows_equal(store.inventory(), [(COSTS_TABLE, 1, 24), (SALES_TABLE, 2, 24)])


def test_costs_are_not_committed_if_sales_load_fails(
    spark, tmp_path, store, odd_dir, monkeypatch
):
    def failing_load(*args, **kwargs):
        raise OSError("a failure made up for the test")

    monkeypatch.setattr("margenta.jobs.etl.load_sales", failing_load)
    open_stage(spark, tmp_path).adopt_ledger(table_path(odd_dir, "ledger"))
    with pytest.raises(OSError, match="made up"):
        run_etl(spark, tmp_path / "source", tmp_path, store.root)
    assert store.names() == []


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that makes the nth subsequent `publish_text` call raise OSError."""
    publish_text = storage.publish_text

    def inject_failure(fail_at):
        calls = count(1)

        def publish_or_fail(*args):
            if next(calls) == fail_at:
                raise OSError("a stop made up for the test")
            publish_text(*args)

        monkeypatch.setattr(storage, "publish_text", publish_or_fail)

    return inject_failure


def test_failure_at_any_commit_step_keeps_costs_and_sales_consistent(
    spark, tmp_path, store, stop_at
):
    make_df(spark, [cost(1.0), sale(2.0)]).write.parquet(f"{tmp_path}/given")
    open_stage(spark, tmp_path).adopt_ledger(f"{tmp_path}/given")
    for fail_at in range(1, 8):
        stop_at(fail_at)
        with pytest.raises(OSError, match="made up"):
            run_etl(spark, tmp_path / "source", tmp_path, store.root)
        assert store.names() == []
    run_etl(spark, tmp_path / "source", tmp_path, store.root)
    moved_root = (tmp_path / "serving").rename(tmp_path / "moved")
    assert_rows_equal(
        ServingStore(spark, moved_root).inventory(),
        [(COSTS_TABLE, 1, 12), (SALES_TABLE, 2, 12)],
    )


@pytest.fixture
def small_stage(spark, tmp_path):
    make_df(spark, [cost(1.0), sale(-4.0)]).write.parquet(f"{tmp_path}/given")
    stage = open_stage(spark, tmp_path)
    stage.adopt_ledger(f"{tmp_path}/given")
    return stage


def assert_yearly_report(spark, database: str, load_count: int) -> None:
    row_count = 12 * load_count
    assert_rows_equal(
        yearly_report(spark, database),
        [(2024, row_count, row_count, 1.0 * row_count, 4.0 * row_count, 0.25)],
    )


def test_resumed_load_is_counted_once_in_yearly_report(
    spark, store, small_stage, stop_at
):
    store.expose("attached")
    load_stage(small_stage, store)
    for load_count, fail_at in enumerate((2, 4, 7), 1):
        stop_at(fail_at)
        with pytest.raises(OSError, match="made up"):
            load_stage(small_stage, store)
        assert_yearly_report(spark, "attached", load_count)
        assert len(resume_load(ServingStore(spark, store.root))) == 2
        assert resume_load(store) == []
        assert_yearly_report(spark, "attached", load_count + 1)


@pytest.mark.parametrize(("views_renewed", "loads_shown"), [(0, 1), (1, 2), (2, 2)])
def test_failure_between_view_updates_keeps_views_consistent(
    spark, store, small_stage, monkeypatch, views_renewed, loads_shown
):
    database = f"stopped_{views_renewed}"
    define = ServingStore._define
    calls = count()
    load_stage(small_stage, store)
    store.expose(database)

    def define_or_fail(*args):
        if next(calls) == views_renewed:
            raise OSError("a stop made up for the test")
        define(*args)

    monkeypatch.setattr(ServingStore, "_define", define_or_fail)
    with pytest.raises(OSError, match="made up"):
        load_stage(small_stage, store)
    assert_yearly_report(spark, database, loads_shown)
    assert resume_load(store) == []
    assert_yearly_report(spark, database, 2)


def test_view_query_prunes_tables_partitions_and_columns(
    spark, store, small_stage, capsys
):
    load_stage(small_stage, store)
    store.expose("pruned")
    spark.sql(f"SELECT mes FROM pruned.{SALES_TABLE} WHERE ano = 2024").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert COSTS_TABLE not in plan and "ReadSchema: struct<mes:string>" in plan
    assert re.search(r"PartitionFilters: .*= 2024", plan)


def test_failed_model_refresh_preserves_previous_model(spark, store, stop_at):
    df = make_df(spark, [{"id": 1, "ano": 2024, "mes": "MARZO"}], SERVED_LONG_SCHEMA)
    refresh_model(df, df, store.root)
    for fail_at in range(1, 5):
        stop_at(fail_at)
        with pytest.raises(OSError, match="made up"):
            refresh_model(df.limit(0), df.limit(0), store.root)
        assert [store.count(name) for name in store.names()] == [1, 1, 1]


def test_write_to_table_opened_mid_commit_is_rejected(spark, store, monkeypatch):
    publish_text = storage.publish_text
    stale_tables = []

    def publish(spark, path, text):
        if text == "committed":
            stale_tables.append(store.table("t"))
        publish_text(spark, path, text)

    monkeypatch.setattr(storage, "publish_text", publish)
    with held_back() as pending:
        load_sales(
            make_df(spark, [sale(1.0)]), ServingStore(spark, store.root, pending), "t"
        )
    with pytest.raises(ConcurrentWriteError):
        append_long(stale_tables[0], make_long_df(spark, (2024, "MAYO", 2.0)))
    assert store.count("t") == 12


def test_failed_load_preserves_previously_quarantined_rows(spark, store, monkeypatch):
    load_costs(make_df(spark, [cost(1.0, ano=None)]), store)
    monkeypatch.setattr(
        PublishedTable, "append", Mock(side_effect=OSError("made up for the test"))
    )
    with pytest.raises(OSError, match="made up"):
        load_costs(make_df(spark, [cost(2.0, ano=None)]), store)
    assert_rows_equal(
        store.set_aside(COSTS_TABLE).read().select("vr_ene_sum"), [(1.0,)]
    )


def test_superseded_data_from_this_process_is_deleted_one_version_later(
    spark, tmp_path, store
):
    load_costs(make_df(spark, [cost(1.0, ano=2023), cost(1.0)]), store, "t")
    for _ in range(4):
        reload_cost_year(store.table("t"), make_df(spark, [cost(5.0)]), 2024)
    assert sorted(path.name for path in tmp_path.rglob("ano=*")) == [
        "ano=2023",
        *["ano=2024"] * 2,
    ]
    assert store.count("t") == 24


def test_exposed_views_reflect_later_loads_and_drops(spark, store):
    store.expose("live")
    for load_count in (1, 2):
        with held_back() as pending:
            load_sales(
                make_df(spark, [sale(1.0)]), ServingStore(spark, store.root, pending)
            )
        assert spark.table(f"live.{SALES_TABLE}").count() == 12 * load_count
    store.drop(SALES_TABLE)
    assert not spark.catalog.tableExists(f"live.{SALES_TABLE}")


def test_ids_continue_across_appends_and_missing_columns_are_null(spark, store):
    initial_df = make_long_df(
        spark, (2024, "TOTAL_ANUAL", 3.0), (2025, "ABRIL", 2.0), (2025, "ENERO", 1.0)
    )
    assert append_long(store.table("t"), initial_df) == 3
    assert append_long(store.table("t"), make_long_df(spark)) == 0
    assert append_long(store.table("t"), make_long_df(spark, (2020, "ENERO", 4.0))) == 1
    assert_rows_equal(
        read_monthly_totals(store).select("id", "total_mes"),
        [(n, float(n)) for n in (1, 2, 3, 4)],
    )
    assert (
        store.table("t").read().dtypes == make_df(spark, [], SERVED_LONG_SCHEMA).dtypes
    )


def test_ids_assigned_by_group_match_ids_assigned_by_row(
    spark, store, odd_dir, many_ranges
):
    ledger_df = read_ledger(spark, odd_dir)
    load_costs(ledger_df, store, "by_group")
    append_long(
        store.table("by_row"), monthly_costs(ledger_df).filter("ano IS NOT NULL")
    )
    assert_rows_equal(store.table("by_group").read(), store.table("by_row").read())


@pytest.mark.parametrize("bad_row", [(None, "ENERO", 1.0), (2024, None, 1.0)])
def test_null_year_or_month_fails_entire_load(spark, store, bad_row):
    with pytest.raises(NotNullError, match="1 of 2 rows"):
        append_long(
            store.table("t"), make_long_df(spark, (2024, "ENERO", 1.0), bad_row)
        )
    assert store.names() == []


def test_wide_load_requires_all_columns(spark, store):
    wide_df = query_ledger(
        make_df(spark, [cost(1.0)]), group_by=COST_KEYS, annual=False
    )
    with pytest.raises(ValueError, match="total_anual"):
        append_wide(store.table("t"), wide_df)


@pytest.mark.parametrize("change", ["append", "replace"])
def test_mid_write_failure_leaves_table_unchanged(spark, tmp_path, change):
    PublishedTable(spark, tmp_path).replace(spark.range(1))
    failing_df = spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        getattr(PublishedTable(spark, tmp_path), change)(failing_df)
    assert_rows_equal(PublishedTable(spark, tmp_path).read(), [(0,)])


def test_drop_in_failed_transaction_preserves_data(spark, tmp_path):
    PublishedTable(spark, tmp_path).replace(spark.range(1))
    with pytest.raises(OSError), held_back() as pending:
        PublishedTable(spark, tmp_path, pending=pending).drop()
        raise OSError("a failure made up for the test")
    assert_rows_equal(PublishedTable(spark, tmp_path).read(), [(0,)])


def test_table_opens_at_latest_version(spark, tmp_path):
    for expected_version in range(10):
        table = PublishedTable(spark, tmp_path)
        assert table.version.number == expected_version
        table.publish(table.version)


def test_second_concurrent_load_is_rejected(spark, store):
    first_writer = store.table("t")
    second_writer = store.table("t")
    append_long(first_writer, make_long_df(spark, (2024, "ENERO", 1.0)))
    with pytest.raises(ConcurrentWriteError):
        append_long(second_writer, make_long_df(spark, (2024, "MAYO", 2.0)))
    assert_rows_equal(read_monthly_totals(store), [(1, 2024, "ENERO", 1.0)])


def test_upsert_is_idempotent(spark, store, odd_dir):
    store.table("t").adopt(table_path(odd_dir, "served_sales"), SERVED_LONG_SCHEMA)
    updates_df = monthly_sales(read_ledger(spark, odd_dir)).filter("ano IS NOT NULL")
    first_df = upsert_long(store.table("t"), updates_df)
    second_df = upsert_long(store.table("t"), updates_df)
    assert {row["action"] for row in records(first_df)} == {
        "kept",
        "updated",
        "inserted",
    }
    assert {row["action"] for row in records(second_df)} == {"kept", "updated"}
    assert_rows_equal(second_df.drop("action"), first_df.drop("action"))


def test_deduplication_removes_rerun_duplicates_and_is_idempotent(spark, store):
    for _ in range(2):
        load_sales(make_df(spark, [sale(1.0)]), store, "t")
    for copies in (2, 1):
        deduplicated_df = deduplicate_table(store.table("t")).select("id", "copies")
        assert_rows_equal(
            deduplicated_df, [(row_id, copies) for row_id in range(13, 25)]
        )
    assert store.count("t") == 12


def test_reloading_year_does_not_rewrite_other_partitions(spark, store):
    load_costs(make_df(spark, [cost(1.0, ano=2023), cost(2.0, ano=2024)]), store, "t")
    before_df = store.table("t").read()
    reload_cost_year(
        store.table("t"), make_df(spark, [cost(9.0, ano=2023), cost(5.0)]), 2024
    )
    after_df = store.table("t").read()
    assert {path for path in before_df.inputFiles() if "ano=2023" in path} < set(
        after_df.inputFiles()
    )
    assert_rows_equal(after_df.filter("ano = 2023"), before_df.filter("ano = 2023"))
    reloaded_df = after_df.filter("ano = 2024").select("id", "total_mes")
    assert_rows_equal(reloaded_df, [(row_id, 5.0) for row_id in range(25, 37)])


def test_apply_feed_is_idempotent(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "ledger_feed")
    restated_df = apply_feed(read_ledger(spark, odd_dir), feed_df).select(
        *LEDGER_COLUMNS
    )
    assert_rows_equal(
        apply_feed(restated_df, feed_df).select(*LEDGER_COLUMNS), restated_df
    )


def test_model_refresh_replaces_previous_model(spark, store):
    for year in (2023, 2024):
        rows = [
            {"id": 1, "ano": year, "mes": label} for label in ("MARZO", "TRIMESTRE_1")
        ]
        refresh_model(
            make_df(spark, rows, SERVED_LONG_SCHEMA),
            make_df(spark, [], SERVED_LONG_SCHEMA),
            store.root,
        )
    assert_rows_equal(
        store.inventory(),
        [("calendario", 1, 1), (COSTS_TABLE, 2, 1), (SALES_TABLE, 3, 0)],
    )
    assert_rows_equal(
        store.table("calendario").read().select("idperiodo"), [("2024-03-01",)]
    )


def test_sql_resolves_tables_by_name_until_dropped(spark, store):
    append_long(
        store.table("t"), make_long_df(spark, (2023, "MAYO", 1.0), (2024, "MAYO", 2.0))
    )
    assert_rows_equal(
        store.sql("SELECT total_mes FROM t WHERE ano = :year", year=2024), [(2.0,)]
    )
    store.drop("t")
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        store.sql("SELECT * FROM t")


def test_exposed_views_match_published_tables(spark, store, odd_dir):
    load_costs(make_df(spark, [cost(1.0, ano=2023), cost(2.0)]), store, "reloaded")
    reload_cost_year(store.table("reloaded"), make_df(spark, [cost(5.0)]), 2024)
    store.table("adopted").adopt(
        table_path(odd_dir, "served_sales"), SERVED_LONG_SCHEMA
    )
    append_long(store.table("adopted"), make_long_df(spark, (2024, "MAYO", 1.0)))
    store.table("unloaded").create(SERVED_LONG_SCHEMA)
    store.expose("finance")
    for name in store.names():
        assert spark.table(f"finance.{name}").dtypes == store.table(name).read().dtypes
        assert_rows_equal(spark.table(f"finance.{name}"), store.table(name).read())


def test_drop_deletes_only_owned_data(spark, tmp_path, store):
    make_df(
        spark, [{"id": 1, "ano": 1, "mes": "MAYO"}], SERVED_LONG_SCHEMA
    ).write.parquet(f"{tmp_path}/old")
    store.table("t").adopt(tmp_path / "old", SERVED_LONG_SCHEMA)
    append_long(store.table("t"), make_long_df(spark, (2024, "MAYO", 1.0)))
    other_run_dir = tmp_path / "serving" / "t" / "data" / "from-another-run"
    other_run_dir.mkdir()
    store.drop("t")
    storage.discard(spark, str(tmp_path))
    assert store.names() == []
    assert {path.parent.name for path in tmp_path.rglob("*.parquet")} == {"old"}
    assert store.table("t").unused_folders() == [str(other_run_dir)]
    append_long(store.table("t"), make_long_df(spark, (2024, "MAYO", 1.0)))
    assert_rows_equal(read_monthly_totals(store), [(1, 2024, "MAYO", 1.0)])


@pytest.mark.parametrize("name", ["../t", "t; DROP", "", "set-aside"])
def test_unsafe_table_names_are_rejected(store, name):
    with pytest.raises(ValueError):
        store.drop(name)
