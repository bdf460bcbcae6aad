"""Month labels, period dates and period keys, independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from margenta.schema import AMOUNT_LABELS, MONTH_LABELS, TERRITORY

# Range of years that reporting tools can display as dates.
FIRST_YEAR, LAST_YEAR = 1900, 9999

MONTH_LIST = ", ".join(f"'{label}'" for label in MONTH_LABELS)
_LABEL_LIST = ", ".join(f"'{label}'" for label in AMOUNT_LABELS)


def is_month(label_col: str = "mes") -> Column:
    """Check whether a label is a month. Quarterly and annual rows would double-count amounts."""
    return expr(f"{label_col} IN ({MONTH_LIST})")


def month_label(month_no_col: str = "month_no") -> Column:
    """Map month numbers 1..12 to the labels ENERO..DICIEMBRE."""
    return expr(f"element_at(array({MONTH_LIST}), {month_no_col})")


def label_order(label_col: str = "mes") -> Column:
    """Return a label's sort position (months, quarters, then annual total), or 0 if unknown."""
    return expr(f"array_position(array({_LABEL_LIST}), {label_col})")


def period_date(year_col: str = "ano", label_col: str = "mes") -> Column:
    """Return the first day of the month, or null for non-month labels and out-of-range years."""
    return expr(
        f"CASE WHEN {year_col} BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND {label_col} IN ({MONTH_LIST})"
        f" THEN make_date({year_col}, int(array_position(array({MONTH_LIST}), {label_col})), 1) END"
    )


def period_text(year_col: str = "ano", label_col: str = "mes") -> Column:
    """Format the period as a Spanish date string, such as ``1/MARZO/2023``."""
    return expr(f"concat('1/', {label_col}, '/', string({year_col}))")


def period_key(territory_col: str = TERRITORY, period_col: str = "periodo") -> Column:
    """Concatenate territory and ISO date into the join key between fact tables and the calendar."""
    return expr(f"concat(coalesce({territory_col}, ''), string({period_col}))")
