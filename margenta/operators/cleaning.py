"""Schema-agnostic DataFrame cleaning operations."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from margenta.functions.text import quoted, without_accents


def strip_column_accents(df: DataFrame) -> DataFrame:
    """Strip accents from all string columns. Other columns and column names are unchanged."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: without_accents(col(quoted(name))) for name in string_cols}
    )


def underscore_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores; raise ``ValueError`` on a collision."""
    names = [name.replace(" ", "_") for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"column names collide once spaces are replaced: {duplicates}")
    return df.toDF(*names)
