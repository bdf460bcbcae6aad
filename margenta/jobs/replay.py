"""Replay quarantined records to recover those rejected for locale-formatted amounts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, encode, regexp_replace, translate, when

from margenta.jobs.extraction import fetch_deliveries
from margenta.jobs.staging import build_stage
from margenta.schema import LEDGER_COLUMNS
from margenta.sources.exports import NUMBER_PATTERN
from margenta.sources.scratch import materialize_with_count, new_scratch_folder
from margenta.sources.stage import StagingArea, to_staged_records

log = logging.getLogger(__name__)

# Digits with optional dot thousands separators and an optional decimal comma.
_LOCAL_NUMBER = r"(?:[0-9]++|[0-9]{1,3}(?:\.[0-9]{3})++)(?:,[0-9]++)?"
_LOCAL_AMOUNT = rf"\A(?:(?:-|\$ )?{_LOCAL_NUMBER}|\({_LOCAL_NUMBER}\))\z"


def from_local_notation(amount: Column) -> Column:
    """Normalize a locale-formatted amount to the export number format.

    Handles forms such as ``1.204.330``, ``-1,5``, ``$ 20`` and the negative ``(8500)``. Numbers
    that are already valid, such as ``1.204``, and any other text are left unchanged.
    """
    is_localized = ~amount.rlike(rf"\A{NUMBER_PATTERN}\z") & amount.rlike(_LOCAL_AMOUNT)
    normalized = translate(regexp_replace(amount, "[$ .)]", ""), "(,", "-.")
    return when(is_localized, normalized).otherwise(amount)


def replay_rejected(stage: StagingArea) -> DataFrame:
    """Move records rejected only for locale-formatted amounts from the quarantine to the ledger.

    Only the quarantine is read and rewritten, as the source exports may no longer exist. The ledger
    and quarantine are updated in one commit, so a repeated or interrupted replay adds no duplicates.

    Returns ``file_id``, ``status`` and the ledger columns for every record that was quarantined.
    The status is ``recovered``, or the remaining reject reason with the ledger columns set to null.
    """
    rejected_df = stage.read().filter("outcome = 'rejected'")
    if "header" not in rejected_df.columns:
        raise ValueError(
            f"the quarantine of {stage.root} has no headers; stage its files again"
        )
    exports_df = rejected_df.filter("reason = 'bad_number'").withColumn(
        "content", encode(concat_ws("\r\n", "header", "record"), "ISO-8859-1")
    )
    reparsed_df = to_staged_records(exports_df, from_local_notation)
    replayed_df, recovered_count = materialize_with_count(
        rejected_df.filter("reason != 'bad_number'").unionByName(reparsed_df),
        "reason IS NULL",
    )
    rejected_count = rejected_df.count()
    replayed_count = replayed_df.count()
    if rejected_count != replayed_count:
        raise RuntimeError(
            f"{rejected_count} records are in quarantine, but the replay gave {replayed_count}"
        )
    if recovered_count:
        stage.replace_partitions(replayed_df, ["rejected"])
    log.info(
        "%d records recovered, %d stay in quarantine",
        recovered_count,
        rejected_count - recovered_count,
    )
    status_expr = "coalesce(reason, 'recovered') AS status"
    return replayed_df.selectExpr("file_id", status_expr, *LEDGER_COLUMNS)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all exports, then reparse rejected records that have locale-formatted amounts."""
    stage = StagingArea(spark, new_scratch_folder(spark, "stage"))
    build_stage(stage, fetch_deliveries(spark, data_dir, "export_files"))
    return replay_rejected(stage)
