"""End-to-end batch ETL: stage encrypted deliveries and load long-format cost and sales tables."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from margenta.jobs.extraction import (
    extract_folder,
    read_extracted_exports,
    fetch_deliveries,
)
from margenta.jobs.loading import LoadReport, last_id, load_costs, load_sales
from margenta.jobs.staging import StageReport, reuse_stage, write_stage
from margenta.operators.fernet import KeyLike, resolve_key
from margenta.schema import COSTS_TABLE, SALES_TABLE
from margenta.session import run_concurrently
from margenta.sources import storage
from margenta.sources.published import Changes, PublishedTable, TableVersion
from margenta.sources.scratch import new_scratch_folder
from margenta.sources.serving import ServingStore
from margenta.sources.stage import StagingArea
from margenta.sources.tables import create_local_df, table_path

log = logging.getLogger(__name__)

LONG_TABLES = (COSTS_TABLE, SALES_TABLE)


@dataclass(frozen=True)
class EtlReport:
    """Staging and load results for one ETL run."""

    stage: StageReport
    costs: LoadReport
    sales: LoadReport


def open_stage(
    spark: SparkSession, staging: str, pending: Changes | None = None
) -> StagingArea:
    """Return the ledger staging area under the job's staging folder."""
    return StagingArea(spark, f"{staging}/ledger", pending)


def rejected_archives_table(
    spark: SparkSession, staging: str, pending: Changes | None = None
) -> PublishedTable:
    """Return the table of archives that yielded no files in the last staging run, with reasons."""
    return PublishedTable(spark, f"{staging}/refused-archives", pending=pending)


def _quarantine_rejected_archives(
    manifest: DataFrame, staging: str, allow_empty: bool
) -> None:
    status_counts = dict(manifest.groupBy("status").count().collect())
    if "ok" not in status_counts and not allow_empty:
        hint = (
            ", so the key is probably wrong"
            if set(status_counts) == {"bad_token"}
            else ""
        )
        raise ValueError(
            f"no delivery gave a file; archives refused: {status_counts or 'none'}{hint}"
        )
    rejected_archives_table(manifest.sparkSession, staging).replace(
        manifest.filter("status != 'ok'")
    )
    log.info(
        "%d files extracted; archives refused: %s",
        status_counts.pop("ok", 0),
        status_counts or "none",
    )


def stage_deliveries(
    spark: SparkSession,
    source: str,
    staging: str,
    key: KeyLike = None,
    allow_empty: bool = False,
) -> StageReport:
    """Rebuild the staging area from a folder of encrypted archives, then delete extracted files."""
    extract_dir = storage.unique_folder_path(f"{staging}/extracted", "run")
    try:
        manifest = extract_folder(spark, source, extract_dir, key)
        _quarantine_rejected_archives(manifest, staging, allow_empty)
        return write_stage(open_stage(spark, staging), read_extracted_exports(manifest))
    finally:
        storage.discard(spark, extract_dir)


def _record_pending_load(store: ServingStore, pending_load: dict | None) -> None:
    store.journal().publish(
        TableVersion(0, StructType().jsonValue()), unfinished=pending_load
    )


def load_stage(
    stage: StagingArea, store: ServingStore, overwrite: bool = False
) -> list[LoadReport]:
    """Load costs and sales from a staging area in a single commit and return their load reports.

    The load is recorded as pending in the store's journal before it starts. The commit that
    publishes the data also clears that record.
    """
    spark, ledger = stage.spark, stage.ledger()
    _record_pending_load(
        store,
        {"stage": storage.qualify_path(spark, stage.root), "overwrite": overwrite},
    )
    with store.all_at_once() as transaction:
        reports = run_concurrently(
            spark,
            partial(load_costs, ledger, transaction, overwrite=overwrite),
            partial(load_sales, ledger, transaction, overwrite=overwrite),
        )
        _record_pending_load(transaction, None)
    return reports


def resume_load(store: ServingStore) -> list[LoadReport]:
    """Resume the last load if it was interrupted, using the current contents of its staging area.

    The load is applied exactly once wherever it failed. If it had already committed, this only
    refreshes the views and returns no reports, whereas rerunning the job would append duplicates.
    """
    if pending_load := store.journal().version.notes.get("unfinished"):
        return load_stage(
            StagingArea(store.spark, pending_load["stage"]),
            store,
            pending_load["overwrite"],
        )
    store.refresh_views()
    log.info("no load is unfinished")
    return []


def run_etl(
    spark: SparkSession,
    source: str,
    staging: str,
    serving: str,
    key: KeyLike = None,
    force: bool = False,
    overwrite: bool = False,
    allow_empty: bool = False,
) -> EtlReport:
    """Extract and stage the deliveries, then append costs and sales to the serving store.

    Both tables are committed atomically, since cost-to-sales ratios need them to be consistent.

    Args:
        source: folder of encrypted ZIP archives.
        staging: folder for the staged ledger, the quarantine tables and the temporary
            extracted files.
        serving: folder of the serving store.
        key: decryption key for the deliveries; read from the environment by default.
        force: extract and stage again even if the staging area is complete. Otherwise a complete
            staging area is reused, and neither the source nor the key is accessed.
        overwrite: replace the contents of both tables. By default each run appends its rows again.
        allow_empty: continue even if no files are extracted. By default that is an error, so that
            a wrong folder or key cannot overwrite valid staged data with an empty result.
    """
    stage = open_stage(spark, staging)
    if stage.is_whole() and not force:
        stage_report = reuse_stage(stage)
    else:
        stage_report = stage_deliveries(spark, source, staging, key, allow_empty)
        stage = open_stage(spark, staging)
    return EtlReport(
        stage_report, *load_stage(stage, ServingStore(spark, serving), overwrite)
    )


def etl_full_run(spark: SparkSession, data_dir: str, key: KeyLike = None) -> DataFrame:
    """Run the ETL on all encrypted deliveries; return cost and sales rows labeled by ``tabla``."""
    key = resolve_key(key)
    source = fetch_deliveries(spark, data_dir, "sealed_archives")
    store = ServingStore(spark, new_scratch_folder(spark, "serving"))
    run_etl(
        spark,
        source,
        new_scratch_folder(spark, "staging"),
        store.root,
        key,
        allow_empty=True,
    )
    costs, sales = (
        store.table(name).read().selectExpr(f"'{name}' AS tabla", "*")
        for name in LONG_TABLES
    )
    return costs.unionByName(sales)


def etl_rerun_from_stage(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Rerun the ETL on a complete staging area and report what each run appends to each table."""
    source = new_scratch_folder(spark, "landing")
    staging = new_scratch_folder(spark, "staging")
    store = ServingStore(spark, new_scratch_folder(spark, "serving"))
    open_stage(spark, staging).adopt_ledger(table_path(data_dir, "ledger"))
    metrics = []
    for run_no in range(1, num_runs + 1):
        last_ids = {name: last_id(store.table(name)) for name in LONG_TABLES}
        run_etl(spark, source, staging, store.root)
        metrics += [
            (run_no, name, *_get_table_growth(store.table(name), last_ids[name]))
            for name in last_ids
        ]
    return create_local_df(
        spark,
        metrics,
        "run_no int, tabla string, inserted bigint, first_id bigint, last_id bigint,"
        " rows_after bigint, amount_after double",
    )


def _get_table_growth(table: PublishedTable, after_id: int) -> tuple:
    """Return the count and id range of rows above ``after_id``, then the total count and amount."""
    new_row_aggs = [
        f"{agg}(id) FILTER (WHERE id > {after_id}L)" for agg in ("count", "min", "max")
    ]
    return (
        table.read()
        .selectExpr(*new_row_aggs, "count(*)", "coalesce(sum(total_mes), 0D)")
        .first()
    )
