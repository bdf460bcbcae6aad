"""Predefined reports built on the row filters and the generic ledger query."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from margenta.operators.filters import (
    ACTUAL_COST,
    ACTUAL_SALES,
    NOT_BUDGET,
    Filter,
    Filters,
    filter_rows,
)
from margenta.operators.ledger_query import amount_totals, query_ledger
from margenta.operators.ordering import number_rows
from margenta.schema import AMOUNTS, COST_KEYS, LINE_YEAR, SALES_KEYS
from margenta.sources.tables import read_ledger

MARCH_CREDITS = (
    *ACTUAL_COST,
    Filter("ano", ">=", 2020),
    Filter("ano", "<=", 2024),
    Filter("linea", ">", "010"),
    Filter("vr_mar_sum", "<", 0),
)

# The full ledger, and far-future years that can only be data entry errors.
CONTROL_SCOPES = {"all": (), "future": (Filter("ano", ">", 2090),)}


def compute_control_totals(
    ledger: DataFrame, scopes: Mapping[str, Filters]
) -> DataFrame:
    """Compute the row count and totals for each named filter set, with zeros if no rows match."""
    agg_exprs = [expr("count(*) AS total"), *amount_totals(AMOUNTS)]
    scope_totals = [
        filter_rows(ledger, filters).agg(lit(scope).alias("scope"), *agg_exprs)
        for scope, filters in scopes.items()
    ]
    return reduce(DataFrame.unionByName, scope_totals)


def monthly_costs(ledger: DataFrame, long: bool = True) -> DataFrame:
    """Aggregate actual cost by month, line, territory and account for the cost serving table."""
    return query_ledger(
        ledger, ACTUAL_COST, COST_KEYS, quarters=False, annual=False, long=long
    )


def monthly_sales(ledger: DataFrame, long: bool = True) -> DataFrame:
    """Aggregate actual sales by month, line and territory for the sales serving table."""
    return query_ledger(
        ledger, ACTUAL_SALES, SALES_KEYS, quarters=False, annual=False, long=long
    )


def filter_ledger_rows(
    spark: SparkSession, data_dir: str, filters: Filters = MARCH_CREDITS
) -> DataFrame:
    """Return ledger rows matching the filters (default: March credits on actual cost accounts)."""
    return filter_rows(read_ledger(spark, data_dir), filters)


def ledger_query_wide_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all amounts by line, year and top-level account, with ``position`` in key order."""
    keys = (*LINE_YEAR, "nivel1")
    numbered = number_rows(
        query_ledger(read_ledger(spark, data_dir), group_by=keys), keys
    )
    return numbered.rows.orderBy("position")


def ledger_query_long_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, quarterly and annual total rows per year, company and top-level account."""
    ledger = read_ledger(spark, data_dir)
    return query_ledger(ledger, [NOT_BUDGET], ["ano", "cia", "nivel1"], long=True)


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the full ledger and for implausible future years."""
    return compute_control_totals(read_ledger(spark, data_dir), CONTROL_SCOPES)


def global_totals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual sales across all years, one row per month, quarter and annual total."""
    return query_ledger(read_ledger(spark, data_dir), ACTUAL_SALES, long=True)


def month_slice(spark: SparkSession, data_dir: str, month: str = "MARZO") -> DataFrame:
    """Return one month of actual cost to check a month-end close. Other months are not read."""
    ledger = read_ledger(spark, data_dir)
    return query_ledger(
        ledger,
        ACTUAL_COST,
        COST_KEYS,
        months=[month],
        quarters=False,
        annual=False,
        long=True,
    )


def costs_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cost load in long format, including undated rows, without writing it."""
    return monthly_costs(read_ledger(spark, data_dir))


def sales_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sales load in long format, including undated rows, without writing it."""
    return monthly_sales(read_ledger(spark, data_dir))
