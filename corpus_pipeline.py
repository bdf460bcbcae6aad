"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized as Parquet in shared
scratch storage and read back, so losing an executor never forces an earlier stage to be recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from margenta.llm.corpus import (
    in_fold,
    read_corpus_table,
    read_documents,
    use_small_batches,
)
from margenta.llm.decontamination import drop_contaminated
from margenta.llm.line_dedup import find_repeated_lines, remove_lines
from margenta.llm.near_dedup import drop_near_duplicates
from margenta.llm.packing import split_into_pieces, pack_pieces
from margenta.llm.toxicity import drop_toxic, train_toxicity
from margenta.sources.scratch import materialize_scoped


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. A quarter of the labels is held out for evaluation."""
    use_small_batches(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(4, 2))
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by 3+ documents, keeping the newest copy, and update ``n_chars``."""
    use_small_batches(spark)
    cleaned = remove_lines(docs, find_repeated_lines(docs, keep="last"))
    if "n_chars" not in docs.columns:
        return cleaned
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", coalesce(length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, checksum and sequence position."""
    use_small_batches(spark)
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, which must also hold labels and a benchmark.

    Null or empty text passes every filter and is packed as a single end token. Duplicate rows that
    contain words are deduplicated. Extra columns are preserved until packing, and an empty input
    produces no rows.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
    return docs
