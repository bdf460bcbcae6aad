"""Cost and sales breakdowns: account rollups, top accounts, ABC analysis and budget variance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, when

from margenta.functions.amounts import signed_total
from margenta.operators.filters import filter_actuals
from margenta.operators.joins import null_safe_join, with_group_totals
from margenta.operators.ledger_query import amount_totals
from margenta.operators.ordering import with_distributed_window
from margenta.operators.reshape import unpivot_by_period
from margenta.plans.facts import (
    YEAR_TOTAL,
    aggregate_monthly_amounts,
    matches_sides,
    side_name,
    totals_by,
)
from margenta.schema import (
    BUDGET_COMPANY,
    BUSINESS_YEAR,
    COST_LEVELS,
    LEVELS,
    LINE_YEAR,
    MONTH_COLUMNS,
    MONTHS,
    PRODUCT_LINE,
    QUARTERS,
)
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger

SERVED_LEVELS = ("nivel1", *COST_LEVELS)


def _roll_up(
    leaves: DataFrame, keys: Sequence[str], levels: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate at every prefix of ``levels``; ``depth`` distinguishes subtotals from null keys."""
    grouping_sets = [[*keys, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    return leaves.groupingSets(grouping_sets, *keys, *levels).agg(depth, *agg_exprs)


def drill_down_cost(ledger: DataFrame) -> DataFrame:
    """Compute yearly cost per business at each served account level, and its ratio to the parent."""
    group_keys = [*BUSINESS_YEAR, *SERVED_LEVELS]
    nodes = _roll_up(
        totals_by(ledger, group_keys, ["cost"]),
        [*BUSINESS_YEAR, "nivel1"],
        COST_LEVELS,
        expr("sum(cost) AS cost"),
    ).selectExpr(*BUSINESS_YEAR, "depth + 1 AS depth", *SERVED_LEVELS, "cost")
    # A parent's cost equals the sum of its children's costs.
    parent = expr(f"slice(array({', '.join(SERVED_LEVELS)}), 1, depth - 1)")
    return with_group_totals(
        nodes.withColumn("parent", parent),
        [*BUSINESS_YEAR, "parent"],
        COST_LEVELS,
        expr("sum(cost) FILTER (WHERE depth > 1) AS parent_cost"),
    ).selectExpr(*nodes.columns, "try_divide(cost, parent_cost) AS of_parent")


def consolidate_income(ledger: DataFrame) -> DataFrame:
    """Roll up signed monthly amounts over the account hierarchy; depth 0 is the year's net result.

    The ledger is pre-aggregated by account path, so only those rows fan out to ten grouping sets.
    """
    monthly_totals = [
        signed_total(column).alias(month)
        for column, month in zip(MONTH_COLUMNS, MONTHS, strict=True)
    ]
    leaves = (
        filter_actuals(ledger)
        .groupBy("ano", *LEVELS)
        .agg(*monthly_totals, expr("count(*) AS n_rows"))
    )
    agg_exprs = [expr(f"sum({name}) AS {name}") for name in (*MONTHS, "n_rows")]
    return _roll_up(leaves, ["ano"], LEVELS, *agg_exprs).selectExpr(
        "ano", "depth", *LEVELS, *MONTHS, f"{YEAR_TOTAL} AS amount", "n_rows"
    )


def rank_top_accounts(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top leaf accounts by cost per business and year, with their share of total cost.

    Spark applies the rank limit before the shuffle, so each task emits at most ``top_n`` rows per
    business and year, even for a business with many accounts.
    """
    account_totals = totals_by(ledger, [*BUSINESS_YEAR, "nivel9"], ["cost"])
    business_totals = account_totals.groupBy(*BUSINESS_YEAR).agg(
        expr("sum(cost) AS business_cost")
    )
    cost_window = Window.partitionBy(*BUSINESS_YEAR).orderBy(desc("cost"), "nivel9")
    top_accounts = (
        account_totals.filter("cost > 0")
        .withColumn("position", row_number().over(cost_window))
        .filter(col("position") <= top_n)
        .withColumn("cost_so_far", F.sum("cost").over(cost_window))
    )
    return null_safe_join(top_accounts, business_totals, BUSINESS_YEAR).selectExpr(
        *BUSINESS_YEAR,
        "position",
        "nivel9",
        "cost",
        "cost / business_cost AS weight",
        "cost_so_far / business_cost AS cum_weight",
    )


def classify_lines(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC tiers to product lines; tier A covers the first ``a_percent`` of yearly sales."""
    lines = materialize(totals_by(ledger, LINE_YEAR, ["sales"]).filter("sales > 0"))
    ranked = with_distributed_window(
        lines, ["ano"], [desc("sales"), *PRODUCT_LINE], running=["sales"]
    )
    scaled_prior_sales = 100 * col("sales_before")
    total = col("sales_total")
    tier = when(scaled_prior_sales < a_percent * total, "A").when(
        scaled_prior_sales < b_percent * total, "B"
    )
    return ranked.withColumn("tier", tier.otherwise("C")).selectExpr(
        *LINE_YEAR,
        "sales",
        "position",
        "(sales_before + sales) / sales_total AS cum_weight",
        "tier",
    )


def compute_quarter_distribution(ledger: DataFrame) -> DataFrame:
    """Compute each quarter's percentage of the yearly total per line and top-level account.

    The percentages stored on ledger rows are not additive, so they are recomputed from the sums.
    """
    keys = (*LINE_YEAR, "nivel1")
    quarter_totals = filter_actuals(ledger).groupBy(*keys).agg(*amount_totals(QUARTERS))
    percentages = [
        f"try_divide(100 * {quarter}, {' + '.join(QUARTERS)})" for quarter in QUARTERS
    ]
    return unpivot_by_period(
        quarter_totals, keys, "quarter_no", amount=QUARTERS, pct=percentages
    )


def compare_with_budget(ledger: DataFrame) -> DataFrame:
    """Compare actual and budgeted cost and sales per product line and month."""
    flagged = (
        ledger.filter("ano IS NOT NULL AND nombre_cia IS NOT NULL")
        .filter(matches_sides())
        .withColumn("planned", col("nombre_cia") == BUDGET_COMPANY)
    )
    scenarios = {"actual": "NOT planned", "budget": "planned"}
    agg_exprs = [
        expr(f"sum({month}) FILTER (WHERE {predicate}) AS {scenario}_{month}")
        for scenario, predicate in scenarios.items()
        for month in MONTHS
    ]
    monthly_totals = (
        aggregate_monthly_amounts(flagged, ["planned"])
        .groupBy(side_name().alias("measure"), *LINE_YEAR)
        .agg(*agg_exprs)
    )
    series = {
        scenario: [f"{scenario}_{month}" for month in MONTHS] for scenario in scenarios
    }
    return unpivot_by_period(
        monthly_totals, ["measure", *LINE_YEAR], "month_no", **series
    ).selectExpr(
        "measure",
        "ano",
        "month_no",
        *PRODUCT_LINE,
        "actual",
        "budget",
        "coalesce(actual, 0) - coalesce(budget, 0) AS variance",
        "try_divide(actual, budget) AS attainment",
    )


def cost_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's yearly cost broken down by the served account levels."""
    return drill_down_cost(read_ledger(spark, data_dir))


def income_statement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated income statement across all nine account levels."""
    return consolidate_income(read_ledger(spark, data_dir))


def top_cost_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest cost accounts per business and year."""
    return rank_top_accounts(read_ledger(spark, data_dir))


def line_sales_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify product lines as A, B or C by their cumulative share of yearly sales."""
    return classify_lines(read_ledger(spark, data_dir))


def quarter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly distribution of each product line's yearly amounts."""
    return compute_quarter_distribution(read_ledger(spark, data_dir))


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly budget variance and attainment per product line."""
    return compare_with_budget(read_ledger(spark, data_dir))
