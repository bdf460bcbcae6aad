"""General-purpose ledger query: filter, group and aggregate, in wide or long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from margenta.functions.amounts import absolute_total
from margenta.functions.periods import label_order
from margenta.functions.text import quoted
from margenta.operators.filters import Filters, get_field, filter_rows
from margenta.operators.reshape import to_long
from margenta.schema import ANNUAL, MONTH_COLUMNS, MONTHS, QUARTER_COLUMNS, QUARTERS

# Source expression for each amount. Quarters use their stored columns, and ``+`` propagates nulls,
# excluding rows with a null month from the annual total. Both may differ from the sum of months.
_AMOUNT_SOURCES = {
    **dict(zip(MONTHS, MONTH_COLUMNS, strict=True)),
    **dict(zip(QUARTERS, QUARTER_COLUMNS, strict=True)),
    ANNUAL: " + ".join(MONTH_COLUMNS),
}


def amount_totals(amount_cols: Sequence[str]) -> list[Column]:
    """Build an aggregate for each amount column: the absolute value of its sum."""
    return [absolute_total(_AMOUNT_SOURCES[name]).alias(name) for name in amount_cols]


def _select_months(months: Sequence[str]) -> list[str]:
    requested_months = {month.lower() for month in months}
    if not requested_months or not requested_months <= set(MONTHS):
        raise ValueError(f"months must be a list of ENERO..DICIEMBRE, not {months!r}")
    return [month for month in MONTHS if month in requested_months]


def query_ledger(
    ledger: DataFrame,
    filters: Filters = None,
    group_by: Sequence[str] | None = None,
    *,
    months: Sequence[str] = MONTHS,
    quarters: bool = True,
    annual: bool = True,
    long: bool = False,
    sort: bool = False,
) -> DataFrame:
    """Aggregate the filtered ledger by group, using one scan and one shuffle of partial sums.

    Args:
        ledger: DataFrame with the ledger's amount columns.
        filters: predicates that rows must match; see ``filters.build_condition``.
        group_by: grouping columns; null keys form their own groups. Without keys there is
            exactly one group, with all-zero totals if no rows match.
        months: months to aggregate. Selecting fewer allows column pruning.
        quarters: add ``trimestre_1`` .. ``trimestre_4``.
        annual: add ``total_anual``.
        long: unpivot to one ``(mes, total_mes)`` row per amount column.
        sort: sort by the keys, nulls first. Long output sorts by month first. Adds a shuffle.
    """
    keys = [quoted(get_field(ledger.schema, key).name) for key in group_by or ()]
    if len(set(keys)) < len(keys):
        raise ValueError(f"a group key repeats in {list(group_by)}")
    amount_cols = _select_months(months)
    if quarters:
        amount_cols.extend(QUARTERS)
    if annual:
        amount_cols.append(ANNUAL)
    result = (
        filter_rows(ledger, filters).groupBy(*keys).agg(*amount_totals(amount_cols))
    )
    order_by = keys
    if long:
        result = to_long(result)
        order_by = [label_order(), *keys]
    return result.orderBy(*order_by) if sort and order_by else result
