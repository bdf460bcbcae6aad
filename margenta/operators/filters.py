"""Declarative row filters, validated against the schema before execution."""

import math
import operator
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from margenta.functions.text import quoted
from margenta.schema import (
    BUDGET_COMPANY,
    COST_ACCOUNT,
    DOUBLE_COLUMNS,
    LEDGER_SCHEMA,
    SALES_ACCOUNT,
)

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# Restrict operand types to prevent implicit casts, which would make the code "0007" equal 7.
_VALUE_TYPES = {
    "string": (str,),
    "int": (int,),
    "bigint": (int,),
    "double": (int, float),
    "boolean": (bool,),
    "date": (date,),
    "timestamp": (datetime,),
}
_INTEGER = re.compile(r"[+-]?[0-9]+")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Filter(NamedTuple):
    """A predicate comparing a column with a value. Nulls never match, even with ``!=``."""

    column: str
    op: str
    value: Any


Filters = Mapping[str, Any] | Iterable[tuple[str, str, Any]] | None

NOT_BUDGET = Filter("nombre_cia", "!=", BUDGET_COMPANY)
ACTUAL_COST = (Filter("nivel1", "=", COST_ACCOUNT), NOT_BUDGET)
ACTUAL_SALES = (Filter("nivel1", "=", SALES_ACCOUNT), NOT_BUDGET)


def get_field(schema: StructType, column: str) -> StructField:
    """Look up a field case-insensitively, matching Spark's name resolution."""
    for field in schema:
        if field.name.lower() == str(column).lower():
            return field
    raise ValueError(
        f"unknown column {column!r}; the table has {', '.join(schema.names)}"
    )


def parse_operand(column: str, text: str | None) -> str | int | float | None:
    """Parse text as the ledger column's type, returning None if it is invalid."""
    if text is None:
        return None
    if column == "ano":
        # Clamping integers beyond 32 bits does not change how they compare with a year.
        return (
            max(-(2**32), min(2**32, int(text))) if _INTEGER.fullmatch(text) else None
        )
    if column in DOUBLE_COLUMNS:
        return (
            float(text)
            if _NUMBER.fullmatch(text) and math.isfinite(float(text))
            else None
        )
    return text


def parse_filter(column: str, op: str, text: str) -> Filter:
    """Build a ledger filter from user-supplied text."""
    field = get_field(LEDGER_SCHEMA, column)
    value = parse_operand(field.name, text)
    if value is None:
        raise ValueError(
            f"{field.name} is {field.dataType.simpleString()}, and {text!r} is not"
        )
    return Filter(field.name, op, value)


def _normalize_filters(filters: Filters) -> list[Filter]:
    if isinstance(filters, Mapping):
        return [
            (
                Filter(column, *spec)
                if isinstance(spec, tuple)
                else Filter(column, "=", spec)
            )
            for column, spec in filters.items()
        ]
    return [Filter(*spec) for spec in filters or ()]


def _build_comparison(schema: StructType, spec: Filter) -> Column:
    field = get_field(schema, spec.column)
    if spec.op not in COMPARISONS:
        raise ValueError(
            f"unknown operator {spec.op!r}; use one of {' '.join(COMPARISONS)}"
        )
    data_type = field.dataType.simpleString()
    if type(spec.value) not in _VALUE_TYPES.get(data_type, ()):
        raise TypeError(
            f"{field.name} is {data_type} and cannot be compared with {spec.value!r}"
        )
    if isinstance(spec.value, float) and not math.isfinite(spec.value):
        raise ValueError(f"{field.name} cannot be compared with {spec.value!r}")
    return COMPARISONS[spec.op](col(quoted(field.name)), spec.value)


def build_condition(schema: StructType, filters: Filters) -> Column:
    """Combine the filters with AND, returning a true literal if there are none.

    Filters are ``(column, op, value)`` triples, or a mapping from column to a value (equality)
    or to an ``(op, value)`` pair.
    """
    predicates = [
        _build_comparison(schema, spec) for spec in _normalize_filters(filters)
    ]
    return reduce(operator.and_, predicates) if predicates else lit(True)


def filter_rows(df: DataFrame, filters: Filters = None) -> DataFrame:
    """Return rows matching all filters. Every filter supports Parquet predicate pushdown."""
    return df.filter(build_condition(df.schema, filters))


def exclude_budget(ledger: DataFrame) -> DataFrame:
    """Drop budget rows from the ledger. Rows with a null company are also dropped."""
    return ledger.filter(f"nombre_cia != '{BUDGET_COMPANY}'")


def filter_actuals(ledger: DataFrame) -> DataFrame:
    """Return the actuals used in reports: rows with a non-budget company and a non-null year."""
    return exclude_budget(ledger).filter("ano IS NOT NULL")
