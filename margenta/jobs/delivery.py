"""Export a ledger as encrypted deliveries, the input format of the batch job.

Records are formatted in the JVM. Each task streams its partition through ZIP and Fernet into one
file, so there is no shuffle, no plaintext is stored, and delivery size is not limited by memory.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from margenta.jobs.etl import open_stage, stage_deliveries
from margenta.operators.fernet import Key, KeyLike, resolve_key
from margenta.sources import storage
from margenta.sources.archives import zip_chunks
from margenta.sources.exports import HEADER, format_records
from margenta.sources.files import file_path, create_target_folder, write_file
from margenta.sources.scratch import new_scratch_folder
from margenta.sources.sealed import seal_chunks
from margenta.sources.tables import read_repartitioned

log = logging.getLogger(__name__)

# File listings and streaming sources ignore folders with this name.
_TEMP_DIR_NAME = "_temporary"


@dataclass(frozen=True)
class DeliveryReport:
    """Counts of exported rows, lossily encoded values, and rows staged or rejected on read-back."""

    exported: int
    lossy_values: int
    staged: int
    rejected: int


def _write_delivery(
    folder: str, key: Key, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one encrypted archive, named by partition id so that task retries are idempotent."""
    partition_id = TaskContext.get().partitionId()
    counts = {"n_rows": 0, "n_lossy": 0}

    def iter_csv_chunks() -> Iterator[bytes]:
        yield HEADER
        for batch in batches:
            counts["n_rows"] += batch.num_rows
            counts["n_lossy"] += pc.sum(batch["n_lossy"], min_count=0).as_py()
            yield b"".join(batch["record"].to_pylist())

    archive = zip_chunks(f"ledger-{partition_id}.csv", iter_csv_chunks())
    write_file(
        file_path(folder, partition_id, "ledger.zip.enc"), seal_chunks(archive, key)
    )
    yield pa.RecordBatch.from_pylist([counts])


def write_deliveries(
    ledger: DataFrame, target: str, key: KeyLike = None, deliveries: int | None = None
) -> tuple[int, int]:
    """Write encrypted deliveries to an empty folder; return the row and lossy value counts.

    By default each ledger partition becomes one delivery. Setting ``deliveries`` shuffles the
    rows into that many partitions, with one task each. The files are published together, so an
    interrupted job leaves no partial output that could be mistaken for the full ledger.
    """
    spark, key = ledger.sparkSession, resolve_key(key)
    if deliveries is not None and deliveries < 1:
        raise ValueError(f"a ledger needs at least one delivery, not {deliveries}")
    if set(storage.list_names(spark, target)) - {_TEMP_DIR_NAME}:
        raise ValueError(
            f"{target} is not empty; its files would be loaded along with these"
        )
    records = format_records(ledger)
    records = records.repartition(deliveries) if deliveries else records
    temp_dir = storage.unique_folder_path(f"{target}/{_TEMP_DIR_NAME}", "run")
    try:
        write_partition = partial(
            _write_delivery, create_target_folder(spark, temp_dir), key
        )
        counts = records.mapInArrow(write_partition, "n_rows bigint, n_lossy bigint")
        totals = counts.selectExpr(
            "coalesce(sum(n_rows), 0)", "coalesce(sum(n_lossy), 0)"
        ).first()
        storage.rename(spark, temp_dir, f"{target}/ledger")
    finally:
        storage.discard(spark, temp_dir)
    return tuple(totals)


def deliver(
    ledger: DataFrame,
    target: str,
    staging: str,
    key: KeyLike = None,
    deliveries: int | None = None,
) -> DeliveryReport:
    """Run ``write_deliveries`` and verify the output by reading it into a new staging area.

    A row is rejected only if the export format cannot represent it, such as a negative year.
    """
    spark, key = ledger.sparkSession, resolve_key(key)
    if open_stage(spark, staging).exists():
        raise ValueError(
            f"{staging} has a stage already; the proof needs a folder of its own"
        )
    exported, lossy_values = write_deliveries(ledger, target, key, deliveries)
    stage_report = stage_deliveries(spark, target, staging, key, allow_empty=True)
    report = DeliveryReport(
        exported, lossy_values, stage_report.staged, stage_report.rejected
    )
    if stage_report.staged + stage_report.rejected != exported:
        raise RuntimeError(
            f"the deliveries in {target} do not read back whole: {report}"
        )
    log.info(
        "%d rows exported, %d values lost a character; read back: %d staged, %d rejected",
        *vars(report).values(),
    )
    return report


def deliver_ledger(
    spark: SparkSession, data_dir: str, key: KeyLike = None
) -> DataFrame:
    """Export the full ledger as encrypted deliveries and return the ledger staged from them."""
    staging = new_scratch_folder(spark, "staging")
    deliver(
        read_repartitioned(spark, data_dir, "ledger"),
        new_scratch_folder(spark, "outbox"),
        staging,
        key,
    )
    return open_stage(spark, staging).ledger().drop("file_id")
