"""Staging area for the typed, cleaned ledger and its rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StringType, StructField, StructType

from margenta.schema import LEDGER_SCHEMA, LEDGER_COLUMNS
from margenta.sources.exports import TextDecoder, parse_exports
from margenta.sources.published import Changes, PublishedTable

# A record's source file and, if it was rejected, the rejection reason and raw text.
PROVENANCE_COLUMNS = ("file_id", "path", "reason", "record")

STAGED_SCHEMA = StructType(
    [StructField("file_id", LongType())]
    + [StructField(name, StringType()) for name in (*PROVENANCE_COLUMNS[1:], "header")]
    + LEDGER_SCHEMA.fields
    + [StructField("outcome", StringType())]
)


def to_staged_records(
    files_df: DataFrame, decoder: TextDecoder | None = None
) -> DataFrame:
    """Parse ``file_id, path, content`` rows into staged records labeled with an ``outcome``."""
    outcome_expr = (
        "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN ano IS NULL THEN 'undated'"
        " ELSE 'dated' END"
    )
    parsed_df = parse_exports(files_df.select("file_id", "path", "content"), decoder)
    return parsed_df.withColumn("outcome", expr(outcome_expr))


class StagingArea(PublishedTable):
    """Staged records, partitioned by outcome and year.

    This lets a single pass write both the ledger and the quarantine, and lets jobs that read one
    year, or only undated rows, prune the other partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, pending: Changes | None = None
    ) -> None:
        super().__init__(spark, root, ["outcome", "ano"], pending)

    def is_streamed(self) -> bool:
        """Return whether a stream appends here, in which case a rebuild would duplicate records."""
        return "batch_id" in self.version.notes

    def is_whole(self) -> bool:
        """Return whether the staged data is reusable. Streams recover their own partial writes."""
        return self.is_intact() and (
            self.is_streamed() or not self.has_unfinished_write()
        )

    def open_for_stream(self) -> None:
        """Create an empty staging table for streaming if it does not exist."""
        self.create(STAGED_SCHEMA, batch_id=-1)
        if not self.is_streamed():
            raise ValueError(
                f"{self.root} was staged in one go; a stream would double its records"
            )

    def adopt_ledger(self, path: str) -> None:
        """Register an externally staged ledger as the completed staging table."""
        self.adopt(path, STAGED_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the accepted records, with ``file_id`` and the ledger columns."""
        accepted_df = self.read().filter("outcome IS DISTINCT FROM 'rejected'")
        return accepted_df.selectExpr("file_id", *LEDGER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their source file, rejection reason and raw text."""
        return (
            self.read().filter("outcome = 'rejected'").selectExpr(*PROVENANCE_COLUMNS)
        )
