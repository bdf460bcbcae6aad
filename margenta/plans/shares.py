"""Cost as a share of sales by line, business and territory, and its year-over-year drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from margenta.functions.amounts import share
from margenta.functions.periods import month_label
from margenta.operators.joins import with_group_totals
from margenta.operators.ordering import with_distributed_window
from margenta.plans.facts import line_months, aggregate_actuals, totals_by
from margenta.schema import BUSINESS_YEAR, LINE_YEAR, PRODUCT_LINE, TERRITORY
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger


def monthly_cost_share(ledger: DataFrame) -> DataFrame:
    """Compute monthly cost, sales and cost share per business and product line."""
    return line_months(aggregate_actuals(ledger)).select(
        "ano",
        month_label().alias("mes"),
        *PRODUCT_LINE,
        "cost",
        "sales",
        "share",
        expr("100 * share AS share_pct"),
    )


def rank_businesses(ledger: DataFrame) -> DataFrame:
    """Rank businesses and product lines by all-time cost share, lowest first.

    Businesses are ranked against each other, and lines within their business. Rows without cost or
    sales get a null rank, since their share does not measure efficiency.
    """
    totals = materialize(
        totals_by(ledger, PRODUCT_LINE)
        .groupingSets([["negocio"], list(PRODUCT_LINE)], *PRODUCT_LINE)
        .agg(
            expr("IF(grouping(linea) = 1, 'business', 'line') AS grain"),
            expr("sum(cost) AS cost"),
            expr("sum(sales) AS sales"),
        )
        .withColumns(
            {
                "share": share(),
                "peers_of": expr("IF(grain = 'line', negocio, NULL)"),
                "ranked": expr("cost IS NOT NULL AND coalesce(sales, 0) > 0"),
            }
        )
    )
    return with_distributed_window(
        totals, ["grain", "peers_of", "ranked"], ["share"]
    ).selectExpr(
        "grain",
        *PRODUCT_LINE,
        "cost",
        "sales",
        "share",
        "IF(ranked, position, NULL) AS share_rank",
    )


def compare_territories(ledger: DataFrame) -> DataFrame:
    """Compute each territory's yearly cost share and its fraction of that year's sales."""
    totals = totals_by(ledger, ["ano", TERRITORY]).withColumn("share", share())
    year_sales = expr("sum(sales) AS year_sales")
    return with_group_totals(totals, ["ano"], [TERRITORY], year_sales).selectExpr(
        *totals.columns, "try_divide(sales, year_sales) AS sales_weight"
    )


def allocate_cost(ledger: DataFrame) -> DataFrame:
    """Compute each line's yearly cost share after allocating cost posted without a line.

    Unassigned cost is allocated within its business pro rata by sales and offset on the null-line
    row, so ``allocated`` sums to 0. If no line has sales, the cost stays unallocated.
    """
    line_totals = with_group_totals(
        totals_by(ledger, LINE_YEAR),
        BUSINESS_YEAR,
        ["linea"],
        expr("coalesce(sum(cost) FILTER (WHERE linea IS NULL), 0D) AS unassigned"),
        expr("coalesce(sum(sales) FILTER (WHERE linea IS NOT NULL), 0D) AS line_sales"),
    )
    allocated = """CASE WHEN line_sales = 0 OR unassigned = 0 THEN 0D
                        WHEN linea IS NULL THEN -unassigned
                        ELSE unassigned * coalesce(sales, 0D) / line_sales END"""
    return (
        line_totals.selectExpr(*LINE_YEAR, "cost", "sales", f"{allocated} AS allocated")
        .withColumn("full_cost", expr("coalesce(cost, 0D) + allocated"))
        .withColumns({"share": share(), "full_share": share("full_cost")})
    )


def _with_prior_year(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return cost and sales per key for ``ano`` (``*_now``) and the prior year (``*_before``).

    Each yearly total is emitted for its own year and the next to avoid a self-join.
    """
    amount_columns = ("cost_now", "sales_now", "cost_before", "sales_before")
    stack_expr = (
        "stack(2, ano, cost, sales, NULL, NULL, try_add(ano, 1), NULL, NULL, cost, sales)"
        f" AS (ano, {', '.join(amount_columns)})"
    )
    return (
        totals_by(ledger, ["ano", *keys])
        .selectExpr(*keys, stack_expr)
        .groupBy("ano", *keys)
        .agg(*[expr(f"sum({name}) AS {name}") for name in amount_columns])
    )


def attribute_change_by_category(ledger: DataFrame) -> DataFrame:
    """Attribute each business's year-over-year change in share to its cost categories."""
    category_totals = with_group_totals(
        _with_prior_year(ledger, ["negocio", "nivel2"]),
        BUSINESS_YEAR,
        ["nivel2"],
        expr("sum(sales_now) AS business_now"),
        expr("sum(sales_before) AS business_before"),
    )
    return (
        category_totals.filter("business_now > 0 AND business_before > 0")
        .filter("cost_now IS NOT NULL OR cost_before IS NOT NULL")
        .selectExpr(
            *BUSINESS_YEAR,
            "nivel2",
            "coalesce(cost_before, 0) / business_before AS share_before",
            "coalesce(cost_now, 0) / business_now AS share_now",
            "share_now - share_before AS contribution",
        )
    )


def decompose_mix_and_rate(ledger: DataFrame) -> DataFrame:
    """Compute the prior-year share, the current mix at prior-year rates, and the current share.

    The first difference is the mix effect (a shift in sales between lines); the second is the rate
    effect (a change in each line's own cost share). Only lines with sales in both years are included.
    """
    cost_before = "coalesce(cost_before, 0)"
    return (
        _with_prior_year(ledger, PRODUCT_LINE)
        .filter("sales_now > 0 AND sales_before > 0")
        .groupBy(*BUSINESS_YEAR)
        .agg(
            expr("count(*) AS n_lines"),
            expr(f"sum({cost_before}) / sum(sales_before) AS share_before"),
            expr(
                f"sum({cost_before} / sales_before * sales_now) / sum(sales_now)"
                " AS share_at_old_rates"
            ),
            expr("sum(coalesce(cost_now, 0)) / sum(sales_now) AS share_now"),
        )
    )


def cost_share_by_business_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary metric: each line's monthly cost as a share of its sales."""
    return monthly_cost_share(read_ledger(spark, data_dir))


def share_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses and their lines ranked by cost share."""
    return rank_businesses(read_ledger(spark, data_dir))


def share_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly cost share and sales weight per territory."""
    return compare_territories(read_ledger(spark, data_dir))


def share_after_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's yearly cost share after allocating unassigned cost."""
    return allocate_cost(read_ledger(spark, data_dir))


def share_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost categories driving each business's year-over-year change in share."""
    return attribute_change_by_category(read_ledger(spark, data_dir))


def share_mix_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each business's year-over-year change in share into mix and rate effects."""
    return decompose_mix_and_rate(read_ledger(spark, data_dir))
