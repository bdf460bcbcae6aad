"""Profiling and data-quality checks on the raw exports, before staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from margenta.operators.joins import with_group_totals
from margenta.schema import LEDGER_COLUMNS, PERCENT_COLUMNS
from margenta.sources.exports import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    explode_records,
    read_export_table,
    read_headers,
    split_records,
)
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_table

# Declared column types that override type inference.
FORCED_TYPES = {
    **dict.fromkeys(("negocio", "cia", "objeto", "variaciones"), "string"),
    **dict.fromkeys(PERCENT_COLUMNS, "double"),
}


def compare_headers(files: DataFrame) -> DataFrame:
    """Return each file's header names, a collision flag, and its missing and extra columns."""
    expected = f"array({', '.join(map(repr, LEDGER_COLUMNS))})"
    return read_headers(files.select("file_id", "content")).selectExpr(
        "file_id",
        "names",
        "collides",
        f"array_except({expected}, columns) AS missing",
        f"filter(names, (name, n) -> NOT array_contains({expected}, columns[n])) AS extra",
    )


def _explode_fields(files: DataFrame) -> DataFrame:
    """Return a ``(file_id, column_name, value)`` row for every field that maps to a column.

    Records with the wrong field count and header-only files yield a null value for each column.
    """
    parsed = split_records(files.select("file_id", "content"))
    file_records = parsed.selectExpr(
        "file_id", "IF(collides, NULL, columns) AS columns", "records"
    )
    return explode_records(file_records, keep_empty_files=True).selectExpr(
        "file_id",
        "inline(arrays_zip(columns, IF(size(fields) = size(columns), fields, array())))"
        " AS (column_name, value)",
    )


def count_null_tokens(files: DataFrame) -> DataFrame:
    """Count each null token per column, plus null-like strings that are not parsed as null."""
    is_null_like = (
        rf"value NOT IN {NULL_TOKENS} AND value RLIKE r'(?i)\A *+(null)? *+\z'"
    )
    return (
        _explode_fields(files)
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            expr("count(*) AS n_values"),
            expr("count_if(value = 'NULL') AS n_upper"),
            expr("count_if(value = 'null') AS n_lower"),
            expr("count_if(value = '') AS n_empty"),
            expr(f"count_if({is_null_like}) AS n_lookalike"),
        )
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer each file's column types and flag columns that would lose leading zeros."""
    # Rank each value as integer (1), double (2) or string (3); the column takes the widest type.
    type_rank = rf"""
        CASE WHEN value IS NULL OR value IN {NULL_TOKENS} THEN NULL
             WHEN value RLIKE r'\A[+-]?[0-9]++\z' THEN 1
             WHEN value RLIKE r'\A{NUMBER_PATTERN}\z' THEN 2
             ELSE 3 END"""
    is_zero_padded = r"startswith(value, '0') AND value RLIKE r'\A0[0-9]'"
    overrides = " ".join(
        f"WHEN '{column}' THEN '{dtype}'" for column, dtype in FORCED_TYPES.items()
    )
    return (
        _explode_fields(files)
        .groupBy("file_id", "column_name")
        .agg(
            expr(f"max({type_rank}) AS width"),
            expr(f"count_if({is_zero_padded}) AS padded"),
        )
        .selectExpr(
            "file_id",
            "column_name",
            "CASE width WHEN 1 THEN 'integer' WHEN 2 THEN 'double' ELSE 'string' END AS inferred",
            f"CASE column_name {overrides} ELSE inferred END AS applied",
            "applied != 'string' AND padded > 0 AS loses_zeros",
        )
    )


def detect_encodings(files: DataFrame) -> DataFrame:
    """Classify each file as ``ascii``, ``latin-1`` or ``utf-8`` and count its non-ASCII bytes.

    Staging reads every file as Latin-1, which garbles the non-ASCII bytes of a UTF-8 file. Latin-1
    text is almost never valid UTF-8: each accent would have to be followed by a rare symbol.
    """
    non_ascii_bytes = "octet_length(decode(content, 'ISO-8859-1')) - length(content)"
    encoding = """CASE WHEN high_bytes = 0 THEN 'ascii'
                       WHEN is_valid_utf8(string(content)) THEN 'utf-8' ELSE 'latin-1' END"""
    return files.withColumn(
        "high_bytes", expr(f"bigint({non_ascii_bytes})")
    ).selectExpr(
        "file_id",
        f"{encoding} AS encoding",
        "high_bytes",
        "startswith(content, X'EFBBBF') AS byte_order_mark",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Match each file to the earliest file with identical content. Only digests are shuffled."""
    digests = materialize(
        files.selectExpr("file_id", "arrived_at", "sha2(content, 256) AS digest")
    )
    return with_group_totals(
        digests,
        ["digest"],
        ["file_id"],
        expr("min_by(file_id, struct(arrived_at, file_id)) AS original_id"),
        expr("count(*) AS copies"),
    ).selectExpr("file_id", "original_id", "copies", "file_id != original_id AS resent")


def export_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header collisions and drift from the ledger schema, per export."""
    return compare_headers(read_table(spark, data_dir, "export_files"))


def export_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null token counts for each export column."""
    return count_null_tokens(read_export_table(spark, data_dir))


def export_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred and applied types of every export column."""
    return infer_types(read_export_table(spark, data_dir))


def export_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's encoding, to catch UTF-8 files before staging reads them as Latin-1."""
    return detect_encodings(read_table(spark, data_dir, "export_files"))


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exports that were delivered more than once and would duplicate ledger rows."""
    return find_duplicate_files(read_table(spark, data_dir, "export_files"))
