"""Time series analysis of each product line's cost share.

Each window partition holds a single line's months (twelve rows per year) and reuses the
partitioning from ``build_line_series``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    least,
    lit,
    median,
    row_number,
    struct,
    when,
)

from margenta.functions.amounts import share
from margenta.plans.facts import (
    MIN_POINTS,
    ACCOUNT_BY_SIDE,
    build_line_series,
    ordered_line_window,
    line_window,
    get_share_points,
)
from margenta.schema import PRODUCT_LINE
from margenta.sources.tables import read_ledger

LINE_MONTH = (*PRODUCT_LINE, "ano", "month_no")

# Scales a distance in median absolute deviations to standard deviations of a normal sample.
_MAD_TO_SIGMA = 0.6745
_EPSILON = 1e-9


def _share_change_over(months: int) -> Column:
    """Return the share change from ``months`` calendar months earlier, or null across a gap."""
    month_diff = col("month_index") - lag("month_index", months).over(
        ordered_line_window()
    )
    return when(
        month_diff == months,
        col("share") - lag("share", months).over(ordered_line_window()),
    )


def compute_share_trend(ledger: DataFrame) -> DataFrame:
    """Compute the monthly share with its month-over-month and year-over-year changes."""
    return build_line_series(ledger).select(
        *LINE_MONTH,
        "share",
        _share_change_over(1).alias("change_month"),
        _share_change_over(12).alias("change_year"),
    )


def compute_cumulative_share(ledger: DataFrame) -> DataFrame:
    """Compute year-to-date (``*_ytd``) and trailing 12-month (``*_12m``) cost, sales and share."""
    windows = {
        "ytd": Window.partitionBy(*PRODUCT_LINE, "ano").orderBy("month_no"),
        "12m": ordered_line_window().rangeBetween(-11, 0),
    }
    sums = {
        f"{side}_{period}": F.sum(side).over(windows[period])
        for period in windows
        for side in ACCOUNT_BY_SIDE
    }
    shares = {
        f"share_{period}": share(f"cost_{period}", f"sales_{period}")
        for period in windows
    }
    metric_columns = [
        f"{metric}_{period}"
        for period in windows
        for metric in (*ACCOUNT_BY_SIDE, "share")
    ]
    series = build_line_series(ledger).fillna(0.0, list(ACCOUNT_BY_SIDE))
    return (
        series.withColumns(sums)
        .withColumns(shares)
        .selectExpr(*LINE_MONTH, *metric_columns)
    )


def find_rising_streaks(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive monthly share increases per line, dated by the first increase."""
    increases = (
        get_share_points(ledger)
        .withColumn(
            "previous", lag(struct("month_index", "share")).over(ordered_line_window())
        )
        .filter("previous.month_index = month_index - 1 AND previous.share < share")
    )
    # Gaps and islands: month index minus row number is constant within a streak.
    streak_id = col("month_index") - row_number().over(ordered_line_window())
    return (
        increases.withColumn("run", streak_id)
        .groupBy(*PRODUCT_LINE, "run")
        .agg(
            expr("min(ano) AS ano"),
            expr("min_by(month_no, month_index) AS month_no"),
            expr("int(count(*)) AS n_months"),
            expr("min(previous.share) AS share_before"),
            expr("max(share) AS share_end"),
        )
        .filter(col("n_months") >= min_months)
        .drop("run")
    )


def flag_anomalies(ledger: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find each line's outlier months using the modified z-score (Iglewicz and Hoaglin).

    Uses the median and median absolute deviation because the mean is sensitive to outliers.
    """
    window = line_window()
    return (
        get_share_points(ledger)
        .withColumns(
            {
                "n_points": count("*").over(window),
                "median_share": median("share").over(window),
            }
        )
        .filter(f"n_points >= {MIN_POINTS}")
        .withColumn("mad", expr("median(abs(share - median_share))").over(window))
        .filter(f"mad >= {_EPSILON}")
        .withColumn(
            "score", expr(f"try_divide({_MAD_TO_SIGMA}D * (share - median_share), mad)")
        )
        .filter(F.abs("score") > threshold)
        .selectExpr(*LINE_MONTH, "share", "median_share", "mad", "score")
    )


def detect_change_points(ledger: DataFrame, min_segment_size: int = 6) -> DataFrame:
    """Find the best mean-shift change point in each line's share; ties go to the earliest month.

    Minimising the within-segment sum of squares is equivalent to maximising the between-segment
    sum of squares, which needs only running sums and avoids subtracting large squared values.
    """
    window = line_window()
    preceding_window = ordered_line_window().rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        get_share_points(ledger)
        .withColumns(
            {
                "n_before": count("*").over(preceding_window),
                "sum_before": F.sum("share").over(preceding_window),
                "n_points": count("*").over(window),
                "sum_all": F.sum("share").over(window),
            }
        )
        .withColumn("n_after", expr("n_points - n_before"))
        .filter(least("n_before", "n_after") >= min_segment_size)
        .selectExpr(
            *LINE_MONTH,
            "month_index",
            "sum_before / n_before AS mean_before",
            "(sum_all - sum_before) / n_after AS mean_after",
            "n_before * n_after / n_points * pow(mean_after - mean_before, 2) AS explained",
        )
    )
    output_columns = ("ano", "month_no", "mean_before", "mean_after")
    return (
        splits.withColumn("best", F.max("explained").over(window))
        .filter(f"explained >= best - {_EPSILON}")
        .groupBy(*PRODUCT_LINE)
        .agg(
            *[expr(f"min_by({name}, month_index) AS {name}") for name in output_columns]
        )
    )


def smooth_share(ledger: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smooth each line's share, weighting the current observation by ``alpha``."""
    if not 0 < alpha <= 1:
        raise ValueError(
            f"the smoothing weight must be above 0 and at most 1, not {alpha}"
        )

    def update_level(level: Column, value: Column) -> Column:
        return coalesce(level + alpha * (value - level), value)

    share_history = collect_list("share").over(ordered_line_window())
    smoothed = aggregate(share_history, lit(None).cast("double"), update_level)
    return get_share_points(ledger).select(
        *LINE_MONTH, "share", smoothed.alias("smoothed")
    )


def share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month and year-over-year changes in each line's cost share."""
    return compute_share_trend(read_ledger(spark, data_dir))


def share_ytd_and_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date and trailing 12-month cost share of each line."""
    return compute_cumulative_share(read_ledger(spark, data_dir))


def share_rising_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of margin erosion: three or more consecutive monthly cost share increases."""
    return find_rising_streaks(read_ledger(spark, data_dir))


def share_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose cost share is an outlier for their line."""
    return flag_anomalies(read_ledger(spark, data_dir))


def share_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month in which each line's mean cost share shifted."""
    return detect_change_points(read_ledger(spark, data_dir))


def share_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's exponentially smoothed cost share."""
    return smooth_share(read_ledger(spark, data_dir))
