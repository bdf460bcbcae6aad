"""Reconciliation checks that report mismatches between related amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from margenta.functions.amounts import (
    TOLERANCE,
    has_null_month,
    row_absolute_total,
    row_total,
    signed_total,
)
from margenta.functions.periods import is_month
from margenta.operators.filters import filter_actuals, exclude_budget
from margenta.operators.ledger_query import amount_totals
from margenta.operators.reshape import unpivot_by_period
from margenta.plans.facts import matches_sides, totals_by
from margenta.schema import (
    ANNUAL,
    BUSINESS_YEAR,
    COST_KEYS,
    LINE_KEY,
    LINE_YEAR,
    MONTH_COLUMNS,
    PERCENT_COLUMNS,
    QUARTER_COLUMNS,
)
from margenta.sources.tables import read_ledger, read_table


def _signed_month_totals() -> list[Column]:
    return [signed_total(month).alias(month) for month in MONTH_COLUMNS]


def reconcile_quarters(ledger_df: DataFrame) -> DataFrame:
    """Return each ledger row's stored quarters that differ from the sum of their three months."""
    month_sum_exprs = [
        " + ".join(
            f"coalesce({month}, 0D)" for month in MONTH_COLUMNS[start : start + 3]
        )
        for start in range(0, 12, 3)
    ]
    return (
        unpivot_by_period(
            ledger_df,
            LINE_KEY,
            "quarter_no",
            stored=QUARTER_COLUMNS,
            from_months=month_sum_exprs,
        )
        .withColumn("gap", expr("coalesce(stored, 0D) - from_months"))
        .filter(F.abs("gap") > TOLERANCE)
    )


def reconcile_percentages(ledger_df: DataFrame) -> DataFrame:
    """Return stored percentages that differ from the quarter's share of the row's annual total.

    Null percentages are not reported. If the annual total is 0, all percentages should be 0.
    """
    share_exprs = [
        f"try_divide(100 * coalesce({quarter}, 0D), year)"
        for quarter in QUARTER_COLUMNS
    ]
    annual_df = ledger_df.withColumn("year", row_total(QUARTER_COLUMNS))
    return unpivot_by_period(
        annual_df,
        LINE_KEY,
        "quarter_no",
        stored=PERCENT_COLUMNS,
        from_quarters=share_exprs,
    ).filter(f"abs(stored - coalesce(from_quarters, 0D)) > {TOLERANCE}D")


def reconcile_annual_totals(ledger_df: DataFrame) -> DataFrame:
    """Return groups whose annual total differs from the sum of their reported months.

    ``net_total`` differs from ``sum_of_months`` when months of opposite sign offset each other.
    ``total_anual`` differs from ``net_total`` because it excludes the ``incomplete_rows``.
    """
    group_keys = (*LINE_YEAR, "nivel1")
    incomplete_count = count_if(has_null_month()).alias("incomplete_rows")
    return (
        exclude_budget(ledger_df)
        .groupBy(*group_keys)
        .agg(*_signed_month_totals(), *amount_totals([ANNUAL]), incomplete_count)
        .withColumns(
            {"sum_of_months": row_absolute_total(), "net_total": F.abs(row_total())}
        )
        .filter(f"abs({ANNUAL} - sum_of_months) > {TOLERANCE}D")
        .selectExpr(
            *group_keys, "sum_of_months", "net_total", ANNUAL, "incomplete_rows"
        )
    )


def compute_netting_gap(ledger_df: DataFrame) -> DataFrame:
    """Compute the excess of reported over net cost caused by counting credit groups as cost."""
    cost_groups_df = (
        filter_actuals(ledger_df)
        .filter(matches_sides(["cost"]))
        .groupBy(*COST_KEYS)
        .agg(*_signed_month_totals())
    )
    return (
        unpivot_by_period(
            cost_groups_df, BUSINESS_YEAR, "month_no", amount=MONTH_COLUMNS
        )
        .groupBy("ano", "month_no", "negocio")
        .agg(
            expr("sum(greatest(amount, 0D)) AS debits"),
            expr("sum(greatest(-amount, 0D)) AS credits"),
            expr("count_if(amount < 0) AS credit_groups"),
        )
        .selectExpr(
            "ano",
            "month_no",
            "negocio",
            "debits + credits AS reported",
            "abs(debits - credits) AS netted",
            "2 * least(debits, credits) AS gap",
            "credit_groups",
        )
    )


def reconcile_served(ledger_df: DataFrame, served_costs_df: DataFrame) -> DataFrame:
    """Compare each product line's annual cost between the ledger and the long-format cost table."""
    ledger_costs_df = totals_by(ledger_df, LINE_YEAR, ["cost"]).withColumnRenamed(
        "cost", "ledger_cost"
    )
    served_monthly_df = served_costs_df.filter(is_month()).selectExpr(
        *LINE_YEAR, "coalesce(total_mes, 0D) AS served_cost"
    )
    status_sql = f"""
        CASE WHEN served_cost IS NULL THEN 'ledger_only'
             WHEN ledger_cost IS NULL THEN 'served_only'
             WHEN abs(ledger_cost - served_cost) <= {TOLERANCE}D THEN 'equal'
             ELSE 'differs' END"""
    return (
        ledger_costs_df.unionByName(served_monthly_df, allowMissingColumns=True)
        .groupBy(*LINE_YEAR)
        .agg(
            expr("sum(ledger_cost) AS ledger_cost"),
            expr("sum(served_cost) AS served_cost"),
        )
        .withColumn("status", expr(status_sql))
    )


def quarter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored quarterly totals that do not match their monthly amounts."""
    return reconcile_quarters(read_ledger(spark, data_dir))


def percentage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored quarterly percentages that do not match the stored quarterly totals."""
    return reconcile_percentages(read_ledger(spark, data_dir))


def annual_total_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why the annual total differs from the sum of the months."""
    return reconcile_annual_totals(read_ledger(spark, data_dir))


def netting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much summing absolute values overstates each business's monthly cost."""
    return compute_netting_gap(read_ledger(spark, data_dir))


def served_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served cost table with the ledger to detect stale, duplicate or missing loads."""
    served_costs_df = read_table(spark, data_dir, "served_costs")
    return reconcile_served(read_ledger(spark, data_dir), served_costs_df)
