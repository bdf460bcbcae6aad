"""Named queries that each apply one operator to the corpus tables in a data directory.

Texts, spans and ids returned by an operator are reported as digests, so that two runs can be
compared without transferring the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    split,
    transform,
)

from margenta.llm.corpus import in_fold, read_corpus_table, read_documents, select_texts
from margenta.llm.decontamination import find_contamination
from margenta.llm.language_model import score_texts, train_language_model
from margenta.llm.line_dedup import find_repeated_lines, remove_lines
from margenta.llm.near_dedup import find_near_duplicates
from margenta.llm.packing import split_into_pieces, pack_pieces
from margenta.llm.quality import REPETITIVE, TOO_SHORT, evaluate_quality
from margenta.llm.secrets import SECRET_PATTERNS, scan_secrets
from margenta.llm.toxicity import THRESHOLD, toxicity, train_toxicity


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a language model trained on six of seven folds."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, detected by known patterns or high entropy."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and its failed quality rules."""
    base_rules = lit([TOO_SHORT.name, REPETITIVE.name])
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using four-word shingles and flag each cluster's representative."""
    components = find_near_duplicates(read_documents(spark, data_dir), shingle_words=4)
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and text digests, keeping shared lines only in the highest-id document."""
    texts = select_texts(read_documents(spark, data_dir))
    with_line_counts = texts.withColumn(
        "n_lines", size(split("text", "\n")).cast("long")
    )
    deduplicated = remove_lines(
        with_line_counts, find_repeated_lines(texts, keep="last"), count_as="n_dropped"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence id and offset in 1,024-token training sequences."""
    pieces = split_into_pieces(read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on three of four label folds."""
    documents = select_texts(read_documents(spark, data_dir))
    held_out = in_fold(4, 2)
    model = train_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity(spark, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
