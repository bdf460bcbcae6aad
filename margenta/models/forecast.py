"""Forecasts of monthly cost and sales per product line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, get, lead, shiftright, size, struct, when

from margenta.operators.filters import filter_actuals
from margenta.operators.reshape import unpivot_by_period
from margenta.plans.facts import (
    YEAR_TOTAL,
    line_window,
    matches_sides,
    aggregate_actuals,
    side_name,
)
from margenta.schema import LINE_YEAR, MONTHS, PRODUCT_LINE
from margenta.sources.tables import read_ledger

SERIES = ("measure", *PRODUCT_LINE)

# Weight of each year's level relative to the following year's.
_DECAY_FACTOR = 0.2
# Growth is estimated from only a few years, so it is clamped and damped.
_GROWTH_DAMPING = 0.5
_GROWTH_BOUNDS = (0.8, 1.25)


def _yearly_series(ledger: DataFrame) -> DataFrame:
    """Return twelve month columns per series and year, plus ``age`` (0 for the latest year)."""
    latest_year = (
        filter_actuals(ledger)
        .filter(matches_sides())
        .selectExpr("bigint(max(ano))")
        .scalar()
    )
    return (
        aggregate_actuals(ledger)
        .groupBy(side_name().alias("measure"), *LINE_YEAR)
        .agg(*[expr(f"sum({month}) AS {month}") for month in MONTHS])
        .withColumn("age", latest_year - col("ano"))
        .repartition(*PRODUCT_LINE)
    )


def _row_median(expressions: Sequence[str]) -> Column:
    sorted_values = expr(f"sort_array(array_compact(array({', '.join(expressions)})))")
    lower, upper = (
        get(sorted_values, shiftright(size(sorted_values) - n, 1)) for n in (1, 0)
    )
    return (lower + upper) / 2


def _decompose(yearly_series: DataFrame) -> DataFrame:
    """Add each series' ``season_*``, each past year's ``level`` and each line's ``growth``.

    All are medians of historical data, making them robust to outliers. A product line's cost and
    sales grow together, so pooling them doubles the sample size for its growth estimate.
    """
    series_window = Window.partitionBy(*SERIES)
    seasonal_factors = {
        f"season_{month}": expr(f"median(try_divide({month}, past_total))").over(
            series_window
        )
        for month in MONTHS
    }
    level = _row_median([f"try_divide({month}, season_{month})" for month in MONTHS])
    annual_growth_sql = "pow(try_divide(level, earlier.level), 1 / (earlier.age - age))"
    return (
        yearly_series.withColumn("past_total", expr(f"IF(age > 0, {YEAR_TOTAL}, NULL)"))
        .withColumns(seasonal_factors)
        .withColumn("level", when(col("age") > 0, level))
        .withColumn(
            "earlier", lead(struct("age", "level")).over(series_window.orderBy("age"))
        )
        .withColumn("growth", expr(f"median({annual_growth_sql})").over(line_window()))
    )


def forecast_newest_year(ledger: DataFrame) -> DataFrame:
    """Backtest the latest year, returning forecasts from prior years alongside actuals.

    Each forecast is the seasonal factor times a weighted mean of growth-adjusted past levels.
    Window partitions cover a single product line, which has two rows per year.
    """
    clamped_growth_sql = "least(greatest(coalesce(growth, 1), {}D), {}D)".format(
        *_GROWTH_BOUNDS
    )
    weight_sql = f"IF(age > 0, pow({_DECAY_FACTOR}D, age), NULL)"
    adjusted_weight_sql = f"pow({_DECAY_FACTOR}D * (1 + {_GROWTH_DAMPING}D * ({clamped_growth_sql} - 1)), age)"
    components = (
        _decompose(_yearly_series(ledger))
        .groupBy(*SERIES)
        .agg(
            expr("any(age = 1) AS was_active"),
            expr(
                f"try_divide(sum({adjusted_weight_sql} * level), sum({weight_sql})) AS level"
            ),
            *[expr(f"max(season_{month}) AS season_{month}") for month in MONTHS],
            *[
                expr(f"max({month}) FILTER (WHERE age = 0) AS {month}")
                for month in MONTHS
            ],
        )
        .filter("was_active")
    )
    forecasts = [f"coalesce(level * season_{month}, 0D)" for month in MONTHS]
    return unpivot_by_period(
        components, SERIES, "month_no", actual=MONTHS, forecast=forecasts
    )


def forecast_cost_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual cost and sales per product line for the latest year."""
    return forecast_newest_year(read_ledger(spark, data_dir))
