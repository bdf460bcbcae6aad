"""Parse and write the export format using native Spark SQL expressions.

Exports are pipe-delimited Latin-1 text, with double quotes around fields that contain delimiters
or line breaks, and a header whose columns and order vary between files. Spark's CSV reader binds
columns by position and supports only one null token, so it cannot read a folder of exports.
This module maps each file to the ledger schema by its own header, without shuffling records.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    encode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    when,
)

from margenta.functions.text import (
    LATIN_CAPITALS,
    REPLACEMENT_CHARACTER,
    without_accents,
)
from margenta.schema import DOUBLE_COLUMNS, LEDGER_COLUMNS, TEXT_COLUMNS
from margenta.sources.files import materialize_files, list_files
from margenta.sources.pieces import SPLIT_BYTES, read_file_splits
from margenta.sources.tables import read_repartitioned, read_table

CSV_FILES = "*.[cC][sS][vV]"
NULL_TOKENS = "('NULL', 'null', '')"
YEAR_PATTERN = "[0-9]{1,9}"
NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# Record rejection reasons, in the order they are checked.
REJECT_REASONS = ("bad_header", "ragged", "bad_number")

# Header line for generated exports.
HEADER = ("|".join(LEDGER_COLUMNS).replace("_", " ").title() + "\n").encode("latin-1")

# Transforms a raw amount string before validation.
TextDecoder = Callable[[Column], Column]

_DECODED_CONTENT = "decode(content, 'ISO-8859-1')"
# Internal field delimiter used after unquoting. It cannot occur in Latin-1 text.
_SEPARATOR = "\N{SYMBOL FOR UNIT SEPARATOR}"
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^|\n])"{_QUOTED_TEXT_PATTERN}"|"|\r(?!\n))++'
_FIELD_PATTERN = rf'\|(?:"({_QUOTED_TEXT_PATTERN})"(?![^|])|([^|]*+))'
_NEEDS_QUOTES_PATTERN = r'[|"\r\n]'
_NON_LATIN1_PATTERN = r"[^\x00-\xff]"


def read_exports(
    spark: SparkSession, path: str, pattern: str = "*", split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the exports under a path as ``file_id, path, content``.

    A file larger than ``split_bytes`` is split into several rows, each a small export with the
    same header, so that it can be parsed in parallel.
    """
    return read_file_splits(list_files(spark, path, pattern), split_bytes)


def read_export_table(
    spark: SparkSession, data_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read exports stored as table rows as ``file_id, content``, splitting the large ones.

    A column value cannot be read partially, so large exports are first written to splittable files.
    """
    is_large = length("content") > split_bytes
    small_df = read_repartitioned(spark, data_dir, "export_files").filter(~is_large)
    large_df = read_table(spark, data_dir, "export_files").filter(is_large)
    exports_df = small_df.select("file_id", "content")
    if large_df.isEmpty():
        return exports_df
    splits_df = read_file_splits(
        materialize_files(large_df.select("file_id", "content")), split_bytes
    )
    return exports_df.unionByName(splits_df.drop("path"))


def _split_fields_sql(record_sql: str) -> str:
    """Build SQL to split a record into unquoted fields.

    Most records contain no quotes, so a plain split is used as a fast path.
    """
    delimited_sql = f"regexp_replace(concat('|', {record_sql}), r'{_FIELD_PATTERN}', '{_SEPARATOR}$1$2')"
    unquoted_sql = (
        f"""split(replace(substring({delimited_sql}, 2), '""', '"'), '{_SEPARATOR}')"""
    )
    return rf"""IF(contains({record_sql}, '"'), {unquoted_sql}, split({record_sql}, r'\|'))"""


def _with_header(files_df: DataFrame, header_sql: str) -> DataFrame:
    return (
        files_df.withColumn("_header", expr(f"replace({header_sql}, ' ', '_')"))
        .withColumn(
            "_lower", translate("_header", LATIN_CAPITALS, LATIN_CAPITALS.lower())
        )
        .selectExpr(
            "* EXCEPT (content, _header, _lower)",
            f"coalesce({_split_fields_sql('_header')}, array()) AS names",
            f"coalesce({_split_fields_sql('_lower')}, array()) AS columns",
        )
        .withColumn("collides", expr("size(array_distinct(columns)) < size(columns)"))
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its parsed header.

    ``names`` holds the header names with spaces replaced by underscores, ``columns`` holds their
    lowercase forms, and ``collides`` flags duplicates in ``columns``.
    """
    return _with_header(
        files_df, f"regexp_substr({_DECODED_CONTENT}, r'{_RECORD_PATTERN}')"
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Parse headers like ``read_headers`` and add each file's raw ``records``, header first."""
    lines_sql = (
        rf"array_remove(split(replace({_DECODED_CONTENT}, '\r\n', '\n'), '\n'), '')"
    )
    records_sql = f"regexp_extract_all({_DECODED_CONTENT}, r'{_RECORD_PATTERN}', 0)"
    records = expr(f"IF(contains(content, X'22'), {records_sql}, {lines_sql})")
    return _with_header(files_df.withColumn("records", records), "get(records, 0)")


def explode_records(files_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode ``split_records`` output to one row per data ``record``, with unquoted ``fields``."""
    explode_func = "explode_outer" if keep_empty_files else "explode"
    return files_df.selectExpr(
        "* EXCEPT (records)",
        f"{explode_func}(slice(records, 2, size(records))) AS record",
    ).withColumn("fields", expr(_split_fields_sql("record")))


def _places(columns: Sequence[str]) -> str:
    """Build SQL for the zero-based header index of each column, or -1 if it is missing."""
    column_literals = ", ".join(f"'{column}'" for column in columns)
    return f"transform(array({column_literals}), name -> int(array_position(columns, name)) - 1)"


def _values(indices_sql: str) -> str:
    """Build SQL to select a record's fields by index, converting null tokens to null."""
    value_sql = "get(fields, place)"
    return f"transform({indices_sql}, place -> IF({value_sql} IN {NULL_TOKENS}, NULL, {value_sql}))"


def validate_records(
    files_df: DataFrame,
    keep_empty_files: bool = False,
    reread: TextDecoder | None = None,
) -> DataFrame:
    """Return every data record with its rejection ``reason``, if any, and its values as strings.

    The values are ``ano`` and the arrays ``texts`` and ``numbers``. Using 37 separate columns
    would generate a method too large for the JVM to compile, making parsing 50% slower.
    With ``keep_empty_files``, a file without records produces one row with a null ``record``.
    """
    passthrough_columns = [column for column in files_df.columns if column != "content"]
    indexed_df = split_records(files_df).selectExpr(
        "* EXCEPT (names, columns)",
        "get(records, 0) AS header",
        "size(columns) AS width",
        f"{_places(['ano'])} AS year_place",
        f"{_places(TEXT_COLUMNS)} AS text_places",
        f"{_places(DOUBLE_COLUMNS)} AS number_places",
    )
    values_df = explode_records(indexed_df, keep_empty_files).selectExpr(
        *passthrough_columns,
        "header",
        "record",
        "collides",
        "size(fields) != width AS ragged",
        f"{_values('year_place')}[0] AS ano",
        f"{_values('text_places')} AS texts",
        f"{_values('number_places')} AS numbers",
    )
    if reread:
        values_df = values_df.withColumn("numbers", transform("numbers", reread))
    numbers_sql = f"concat_ws('{_SEPARATOR}', numbers, '')"
    reason_sql = rf"""
        CASE WHEN record IS NULL THEN NULL
             WHEN collides THEN 'bad_header'
             WHEN ragged THEN 'ragged'
             WHEN ano NOT RLIKE r'\A{YEAR_PATTERN}\z'
               OR {numbers_sql} NOT RLIKE r'\A(?:{NUMBER_PATTERN}{_SEPARATOR})*+\z' THEN 'bad_number'
        END AS reason"""
    return values_df.selectExpr(
        *passthrough_columns, "header", "record", reason_sql, "ano", "texts", "numbers"
    )


def parse_exports(files_df: DataFrame, reread: TextDecoder | None = None) -> DataFrame:
    """Parse exports into one row per data record, keeping all input columns except ``content``.

    Valid records have typed ledger columns with accents removed. Rejected records instead have
    a ``reason``, the raw ``record`` and the file's ``header``, so that they can be reprocessed.
    """
    typed_df = validate_records(files_df, reread=reread).withColumns(
        {
            "header": expr("IF(reason IS NULL, NULL, header)"),
            "record": expr("IF(reason IS NULL, NULL, record)"),
            "ano": expr("int(IF(reason IS NULL, ano, NULL))"),
            "texts": transform(
                expr("IF(reason IS NULL, texts, NULL)"), without_accents
            ),
            "numbers": expr("CAST(IF(reason IS NULL, numbers, NULL) AS array<double>)"),
        }
    )
    column_exprs = {
        "ano": "ano",
        **{name: f"texts[{i}] AS {name}" for i, name in enumerate(TEXT_COLUMNS)},
        **{name: f"numbers[{i}] AS {name}" for i, name in enumerate(DOUBLE_COLUMNS)},
    }
    passthrough_columns = [column for column in files_df.columns if column != "content"]
    ledger_exprs = map(column_exprs.get, LEDGER_COLUMNS)
    return typed_df.selectExpr(
        *passthrough_columns, "reason", "record", "header", *ledger_exprs
    )


def _format_field(value: Column) -> Column:
    text = regexp_replace(
        replace(value, lit(REPLACEMENT_CHARACTER)), _NON_LATIN1_PATTERN, "?"
    )
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(text)


def format_records(ledger_df: DataFrame) -> DataFrame:
    """Serialize each ledger row to a newline-terminated binary ``record`` matching ``HEADER``.

    Numbers round-trip exactly, and nulls become empty fields. U+FFFD is removed and any other
    non-Latin-1 character becomes ``?``; ``n_lossy`` counts the affected values in each row.
    """
    values = array(*[col(name).cast("string") for name in LEDGER_COLUMNS])
    # Check once per row so that most rows skip per-field escaping.
    needs_escaping = concat_ws("", *TEXT_COLUMNS).rlike(
        f"{_NEEDS_QUOTES_PATTERN}|{_NON_LATIN1_PATTERN}"
    )
    fields = when(col("special"), transform("texts", _format_field)).otherwise(
        col("texts")
    )
    lossy_values = F.filter("texts", lambda text: text.rlike(_NON_LATIN1_PATTERN))
    line = concat(array_join(fields, "|", ""), lit("\n"))
    return ledger_df.select(
        values.alias("texts"), needs_escaping.alias("special")
    ).select(
        encode(line, "ISO-8859-1").alias("record"),
        when(col("special"), size(lossy_values)).otherwise(0).alias("n_lossy"),
    )
