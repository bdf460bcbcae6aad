"""Helpers for reading corpus tables and applying per-document decisions to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from margenta.operators.bloom import broadcast_filter, might_contain
from margenta.session import set_defaults
from margenta.sources.tables import repartition_if_few_splits, table_path

_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MB for the rest of the session, unless a limit is already set.

    By default a batch can reach 64 MB. The JVM and the Python worker each hold several off-heap
    copies of it, and their allocators retain that memory after the task ends.
    """
    set_defaults(spark, _BATCH_SETTINGS)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table such as ``labels`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    path = table_path(data_dir, "documents")
    return repartition_if_few_splits(spark.read.parquet(path), path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty())


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_columns`` to avoid name collisions."""
    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership by CRC-32 of the ``doc_id`` string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name.lower() in existing_columns:
        name += "_"
    return name


def apply_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    transform_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Transform the documents that have a matching decision and pass the rest through unchanged.

    ``decisions`` must be materialized, with at most one row per ``(doc_id, text_hash)``.
    ``transform_fn`` receives the documents and their decision as a struct column, null if unmatched.
    A Bloom filter on the ids in ``decisions`` keeps nearly all other documents out of the shuffle.
    """
    bloom_filter = broadcast_filter(decisions.select(xxhash64("doc_id")))
    is_candidate = might_contain(bloom_filter, xxhash64(col("doc_id").cast("long")))
    column_name = unique_column_name(documents, "decision")
    decision = col(column_name)
    joined_df = documents.filter(is_candidate).join(
        decisions.select(struct("*").alias(column_name)),
        col("doc_id").eqNullSafe(decision["doc_id"])
        & (text_hash() == decision["text_hash"]),
        "left",
    )
    return documents.filter(~is_candidate).union(
        transform_fn(joined_df, decision).drop(column_name)
    )


def drop_rejected_documents(
    documents: DataFrame, rejected_keys: DataFrame
) -> DataFrame:
    """Drop documents listed in a materialized ``(doc_id, text_hash)`` table, keeping all columns."""
    return apply_decisions(
        documents, rejected_keys, lambda df, decision: df.filter(decision.isNull())
    )
