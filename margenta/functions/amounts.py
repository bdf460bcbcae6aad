"""Column expressions for ledger amounts.

These helpers take column names and build SQL strings: a query uses dozens of them, and parsing an
expression takes a tenth of the JVM calls needed to build the same tree with the Column API.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from margenta.schema import MONTH_COLUMNS

# Amounts that differ by no more than this are considered equal.
TOLERANCE = 0.01


def signed_total(amount_col: str) -> Column:
    """Sum a column over a group, ignoring nulls and returning 0 if there are no values."""
    return expr(f"coalesce(sum({amount_col}), 0D)")


def absolute_total(amount_col: str) -> Column:
    """Return the absolute value of a group's sum, so amounts are netted only within the group."""
    return expr(f"abs(coalesce(sum({amount_col}), 0D))")


def row_total(columns: Sequence[str] = MONTH_COLUMNS) -> Column:
    """Return the signed sum of a row's amounts, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({column}, 0D)" for column in columns))


def row_absolute_total(columns: Sequence[str] = MONTH_COLUMNS) -> Column:
    """Sum the absolute values of a row's amounts, treating nulls as 0."""
    return expr(" + ".join(f"coalesce(abs({column}), 0D)" for column in columns))


def has_null_month() -> Column:
    """Check whether any month is null, which excludes the ledger row from the annual total."""
    return expr(" OR ".join(f"{column} IS NULL" for column in MONTH_COLUMNS))


def share(cost_col: str = "cost", sales_col: str = "sales") -> Column:
    """Return the cost-to-sales ratio: 0 if sales are null or 0, otherwise null if cost is null."""
    return expr(
        f"CASE WHEN coalesce({sales_col}, 0D) = 0 THEN 0D ELSE {cost_col} / {sales_col} END"
    )
