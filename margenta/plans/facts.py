"""Reported cost and sales aggregates, used by every cost share calculation.

Amounts are aggregated in two stages. They are first netted at the *serving grain* (product line,
year and territory, plus account for cost), then the absolute group totals are summed. Both sides
(cost and sales) come from one scan and are aggregated into the same rows, so no join is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr

from margenta.functions.amounts import share
from margenta.operators.filters import filter_actuals
from margenta.operators.ledger_query import amount_totals
from margenta.operators.reshape import unpivot_by_period
from margenta.schema import (
    COST_ACCOUNT,
    COST_LEVELS,
    LINE_YEAR,
    MONTHS,
    PRODUCT_LINE,
    SALES_ACCOUNT,
    SALES_KEYS,
)

ACCOUNT_BY_SIDE = {"cost": COST_ACCOUNT, "sales": SALES_ACCOUNT}
YEAR_TOTAL = " + ".join(MONTHS)

# Minimum number of data points required to compute statistics for a product line.
MIN_POINTS = 12


def matches_sides(sides: Sequence[str] = tuple(ACCOUNT_BY_SIDE)) -> Column:
    """Return a predicate matching rows posted to the top-level account of any of ``sides``."""
    return col("nivel1").isin([ACCOUNT_BY_SIDE[side] for side in sides])


def side_name() -> Column:
    """Label a row as ``cost`` or ``sales``. Assumes it belongs to one of the two accounts."""
    return expr(f"IF(nivel1 = '{COST_ACCOUNT}', 'cost', 'sales')")


def aggregate_monthly_amounts(
    ledger: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ledger rows into twelve absolute monthly totals at the serving grain."""
    levels = [
        expr(f"IF(nivel1 = '{COST_ACCOUNT}', {level}, NULL) AS {level}")
        for level in COST_LEVELS
    ]
    return ledger.groupBy(*extra_keys, *SALES_KEYS, *levels).agg(*amount_totals(MONTHS))


def aggregate_actuals(
    ledger: DataFrame, sides: Sequence[str] = tuple(ACCOUNT_BY_SIDE)
) -> DataFrame:
    """Aggregate actual cost, actual sales or both, as in ``aggregate_monthly_amounts``."""
    actuals = filter_actuals(ledger).filter(matches_sides(sides))
    if "cost" not in sides:
        return actuals.groupBy(*SALES_KEYS).agg(*amount_totals(MONTHS))
    return aggregate_monthly_amounts(actuals)


def _side_total(side: str, amount_expr: str, alias: str) -> Column:
    return expr(
        f"sum({amount_expr}) FILTER (WHERE nivel1 = '{ACCOUNT_BY_SIDE[side]}') AS {alias}"
    )


def totals_by(
    ledger: DataFrame,
    keys: Sequence[str],
    sides: Sequence[str] = tuple(ACCOUNT_BY_SIDE),
) -> DataFrame:
    """Sum ``cost`` and ``sales`` over all months per key; a side with no rows is null."""
    agg_exprs = [_side_total(side, YEAR_TOTAL, side) for side in sides]
    return aggregate_actuals(ledger, sides).groupBy(*keys).agg(*agg_exprs)


def _aggregate_line_years(monthly_totals: DataFrame) -> DataFrame:
    agg_exprs = [
        _side_total(side, month, f"{side}_{month}")
        for side in ACCOUNT_BY_SIDE
        for month in MONTHS
    ]
    return monthly_totals.groupBy(*LINE_YEAR).agg(*agg_exprs)


def _unpivot_months(line_years: DataFrame) -> DataFrame:
    columns_by_side = {
        side: [f"{side}_{month}" for month in MONTHS] for side in ACCOUNT_BY_SIDE
    }
    return unpivot_by_period(
        line_years, LINE_YEAR, "month_no", **columns_by_side
    ).withColumn("share", share())


def line_months(monthly_totals: DataFrame) -> DataFrame:
    """Return twelve monthly rows of ``cost``, ``sales`` and ``share`` per product line and year."""
    return _unpivot_months(_aggregate_line_years(monthly_totals))


def build_line_series(ledger: DataFrame) -> DataFrame:
    """Return ``line_months`` for the actuals, partitioned by product line, with a ``month_index``.

    Each series has twelve rows per fiscal year regardless of ledger row count, so per-line windows
    and arrays stay small. Repartitioning before the unpivot shuffles yearly rows, not monthly ones.
    """
    line_years = _aggregate_line_years(aggregate_actuals(ledger)).repartition(
        *PRODUCT_LINE
    )
    return _unpivot_months(line_years).withColumn(
        "month_index", expr("12L * ano + month_no")
    )


def get_share_points(ledger: DataFrame) -> DataFrame:
    """Filter ``build_line_series`` to months with a valid share: non-null cost, positive sales."""
    return build_line_series(ledger).filter("cost IS NOT NULL AND sales > 0")


def line_window() -> WindowSpec:
    """Return a window over ``build_line_series`` output, partitioned by product line."""
    return Window.partitionBy(*PRODUCT_LINE)


def ordered_line_window() -> WindowSpec:
    """Return ``line_window`` ordered chronologically by ``month_index``."""
    return line_window().orderBy("month_index")
