"""Stage raw exports as a typed ledger with accents stripped."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from margenta.jobs.extraction import fetch_deliveries
from margenta.sources.exports import (
    REJECT_REASONS,
    validate_records,
    read_export_table,
    read_exports,
)
from margenta.sources.files import list_files
from margenta.sources.published import PublishedTable
from margenta.sources.scratch import materialize, new_scratch_folder
from margenta.sources.stage import StagingArea, to_staged_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """The action taken (``built`` or ``skipped``) and the staged and rejected record counts."""

    action: str
    staged: int
    rejected: int


def _build_stage_report(action: str, df: DataFrame) -> StageReport:
    total_count, rejected_count = df.selectExpr(
        "count(*)", "count_if(outcome = 'rejected')"
    ).first()
    log.info(
        "stage %s: %d records staged, %d rejected",
        action,
        total_count - rejected_count,
        rejected_count,
    )
    return StageReport(action, total_count - rejected_count, rejected_count)


def reuse_stage(stage: StagingArea) -> StageReport:
    """Return the report for a completed stage without modifying it."""
    return _build_stage_report("skipped", stage.read())


def write_stage(stage: StagingArea, files_df: DataFrame) -> StageReport:
    """Overwrite the stage with the records parsed from ``file_id, path, content`` rows.

    The new version is published only if its record count matches the number of records read.
    """
    if stage.is_streamed():
        raise ValueError(
            f"a stream feeds {stage.root}; rebuild into another staging folder"
        )
    observation = Observation()
    version = stage.write(
        to_staged_records(files_df).observe(observation, expr("count(*) AS records"))
    )
    report = _build_stage_report("built", stage.read(version))
    if report.staged + report.rejected != observation.get["records"]:
        raise RuntimeError(
            f"{observation.get['records']} records were read, but the stage has {report}"
        )
    stage.publish(version)
    return report


def build_stage(
    stage: StagingArea, source_dir: str, pattern: str = "*", force: bool = False
) -> StageReport:
    """Stage the exports under ``source_dir``. A complete stage is reused unless ``force`` is set."""
    if stage.is_whole() and not force:
        return reuse_stage(stage)
    return write_stage(stage, read_exports(stage.spark, source_dir, pattern))


def audit_and_quarantine_records(
    files_df: DataFrame, quarantine: PublishedTable
) -> DataFrame:
    """Count each file's records by validation result and quarantine the rejected ones."""
    validated_df = materialize(
        validate_records(
            files_df.select("file_id", "content"), keep_empty_files=True
        ).selectExpr(
            "file_id",
            "IF(record IS NULL, NULL, coalesce(reason, 'accepted')) AS reason",
            "IF(reason IS NULL, NULL, record) AS record",
        )
    )
    quarantine.replace(validated_df.filter("reason != 'accepted'"))
    count_exprs = [
        expr(f"count_if(reason = '{reason}') AS {reason}")
        for reason in ("accepted", *REJECT_REASONS)
    ]
    return validated_df.groupBy("file_id").agg(
        expr("count(reason) AS n_records"), *count_exprs
    )


def stage_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all delivered exports and return the staged ledger."""
    stage = StagingArea(spark, new_scratch_folder(spark, "stage"))
    build_stage(stage, fetch_deliveries(spark, data_dir, "export_files"))
    return stage.ledger()


def stage_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of the stage with that of the raw exports, for capacity planning."""
    source_dir = fetch_deliveries(spark, data_dir, "export_files")
    stage = StagingArea(spark, new_scratch_folder(spark, "stage"))
    report = build_stage(stage, source_dir)
    sizes_df = list_files(spark, source_dir).agg(
        lit(report.staged + report.rejected).cast("bigint").alias("n_records"),
        expr("coalesce(sum(length), 0) AS raw_bytes"),
        lit(stage.size()).cast("bigint").alias("stage_bytes"),
    )
    return sizes_df.withColumn(
        "saved_pct", expr("100 * (1 - try_divide(stage_bytes, raw_bytes))")
    )


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file counts of accepted records and of rejected records by reason."""
    quarantine = PublishedTable(spark, new_scratch_folder(spark, "quarantine"))
    return audit_and_quarantine_records(read_export_table(spark, data_dir), quarantine)
