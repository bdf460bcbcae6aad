"""Data repairs intentionally excluded from staging because they change which rows reports count.

Each repair depends only on the value itself, so no join or shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    encode,
    length,
    lpad,
    regexp_replace,
    transform,
    translate,
    try_validate_utf8,
    when,
)

from margenta.functions.text import LATIN_CAPITALS, normalize_label
from margenta.schema import CODE_DIGITS, LABEL_COLUMNS

# Matches labels that need no repair: single-spaced words of printable ASCII with no lowercase.
_CLEAN_LABEL_PATTERN = r"\A[!-`{-~]++(?: [!-`{-~]++)*+\z"


def fix_mojibake(text: Column) -> Column:
    """Repair UTF-8 text that was incorrectly decoded as Latin-1, leaving other text unchanged."""
    latin1_bytes = when(text.rlike(r"\A[\x00-\xff]*+\z"), encode(text, "ISO-8859-1"))
    return coalesce(try_validate_utf8(latin1_bytes.cast("string")), text)


def repaired_label(text: Column) -> Column:
    """Normalize a label to the chart of accounts format: uppercase, unaccented, single-spaced."""
    without_marks = regexp_replace(fix_mojibake(text), r"\p{Mn}", "")
    uppercased = translate(without_marks, LATIN_CAPITALS.lower(), LATIN_CAPITALS)
    return when(text.rlike(_CLEAN_LABEL_PATTERN), text).otherwise(
        normalize_label(uppercased)
    )


def zero_pad_code(code: Column, width: int) -> Column:
    """Restore leading zeros lost when a code was parsed as a number."""
    needs_padding = (length(code) < width) & code.rlike(r"\A[0-9]+\z")
    return when(needs_padding, lpad(code, width, "0")).otherwise(code)


def repair_rows(df: DataFrame) -> DataFrame:
    """Repair any code and label columns present and flag changed rows in ``repaired``."""
    code_cols = [name for name in CODE_DIGITS if name in df.columns]
    label_cols = [name for name in LABEL_COLUMNS if name in df.columns]

    def to_string_array(columns: list) -> Column:
        return array(*columns).cast("array<string>")

    repaired_values = concat(
        to_string_array(
            [zero_pad_code(col(name), CODE_DIGITS[name]) for name in code_cols]
        ),
        transform(to_string_array(label_cols), repaired_label),
    )
    return (
        df.withColumn("_values", repaired_values)
        .withColumn(
            "repaired", col("_values") != to_string_array(code_cols + label_cols)
        )
        .withColumns(
            {name: col("_values")[i] for i, name in enumerate(code_cols + label_cols)}
        )
        .drop("_values")
    )
