"""Pivot and unpivot amounts between wide and long formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from margenta.functions.periods import is_month
from margenta.functions.text import quoted
from margenta.schema import AMOUNTS, MONTHS


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot amount columns to ``(mes, total_mes)`` rows, keeping nulls and all other columns."""
    amount_cols = [column for column in AMOUNTS if column in wide_df.columns]
    id_cols = [
        quoted(column) for column in wide_df.columns if column not in amount_cols
    ]
    value_cols = [expr(f"{column} AS {column.upper()}") for column in amount_cols]
    return wide_df.unpivot(id_cols, value_cols, "mes", "total_mes")


def to_wide(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per key and one column per month; ``n_rows`` counts the input month rows."""
    month_totals = [
        expr(f"sum(total_mes) FILTER (WHERE mes = '{month.upper()}') AS {month}")
        for month in MONTHS
    ]
    return (
        long_df.filter(is_month())
        .groupBy(*keys)
        .agg(*month_totals, expr("count(*) AS n_rows"))
    )


def unpivot_by_period(
    wide_df: DataFrame, keep: Sequence[str], number: str, **series: Sequence[str]
) -> DataFrame:
    """Unpivot several parallel series at once, with a 1-based period index in column ``number``.

    Each keyword argument maps an output column to its SQL expressions, one per period.
    Input partitioning is preserved, so a window over ``keep`` columns needs no extra shuffle.
    """
    periods = list(zip(*series.values(), strict=True))
    stack_args = ", ".join(
        f"{n}, {', '.join(values)}" for n, values in enumerate(periods, 1)
    )
    aliases = ", ".join([number, *series])
    return wide_df.selectExpr(
        *keep, f"stack({len(periods)}, {stack_args}) AS ({aliases})"
    )
