"""Linear regression models per product line."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from margenta.plans.facts import MIN_POINTS, get_share_points
from margenta.schema import PRODUCT_LINE
from margenta.sources.tables import read_ledger

# Huber loss has zero curvature for outliers; a small substitute keeps the Newton step defined.
_OUTLIER_CURVATURE = 1e-3
_BISECTIONS = 60


def fit_fixed_variable_cost(ledger: DataFrame) -> DataFrame:
    """Estimate fixed cost and variable rate by OLS regression of monthly cost on sales."""
    return (
        get_share_points(ledger)
        .groupBy(*PRODUCT_LINE)
        .agg(
            expr("count(*) AS n_points"),
            expr("regr_intercept(cost, sales) AS fixed_cost"),
            expr("regr_slope(cost, sales) AS variable_rate"),
            expr(
                "IF(min(cost) < max(cost), least(regr_r2(cost, sales), 1D), NULL) AS r2"
            ),
            expr("min(sales) < max(sales) AS sales_vary"),
        )
        .filter(f"n_points >= {MIN_POINTS} AND sales_vary")
        .drop("sales_vary")
    )


def _huber_loss(residuals: np.ndarray, delta: float) -> np.ndarray:
    clipped = np.minimum(np.abs(residuals), delta)
    return (clipped * (np.abs(residuals) - clipped / 2)).sum(axis=1)


def _newton_step(
    t: np.ndarray, residuals: np.ndarray, mask: np.ndarray, delta: float
) -> np.ndarray:
    """Return the Newton update to the intercept and slope, using a bisection line search."""

    def row_sum(values: np.ndarray) -> np.ndarray:
        return values.sum(axis=1, keepdims=True)

    magnitude = np.maximum(np.abs(residuals), delta)
    clipped = residuals.clip(-delta, delta)
    weights = mask * np.where(
        magnitude > delta, _OUTLIER_CURVATURE * delta / magnitude, 1.0
    )
    t_mean = row_sum(weights * t) / row_sum(weights)
    slope = row_sum(clipped * (t - t_mean)) / row_sum(weights * (t - t_mean) ** 2)
    intercept = row_sum(clipped) / row_sum(weights) - slope * t_mean
    direction = mask * (intercept + slope * t)

    low = np.zeros_like(slope)
    high = np.full_like(slope, 1 / _OUTLIER_CURVATURE)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        is_decreasing = (
            row_sum((residuals - mid * direction).clip(-delta, delta) * direction) > 0
        )
        low = np.where(is_decreasing, mid, low)
        high = np.where(is_decreasing, high, mid)
    return low * np.hstack([intercept, slope])


def fit_huber(
    t: np.ndarray, y: np.ndarray, mask: np.ndarray, delta: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(intercept, slope)`` and Huber loss for each row; ``mask`` is false for padding."""
    coeffs = np.zeros((len(y), 2))
    residuals = mask * y
    losses = _huber_loss(residuals, delta)
    active = np.arange(len(y))
    while active.size:
        coeffs[active] += _newton_step(
            t[active], residuals[active], mask[active], delta
        )
        residuals[active] = mask[active] * (
            y[active] - coeffs[active, :1] - coeffs[active, 1:] * t[active]
        )
        prev_losses, losses[active] = losses[active], _huber_loss(
            residuals[active], delta
        )
        active = active[losses[active] < prev_losses * (1 - 1e-12) - 1e-15]
    return coeffs, losses


def _to_padded_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = lists.value_lengths().to_numpy()
    mask = np.arange(sizes.max(initial=1)) < sizes[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix, mask


def fit_share_drift(ledger: DataFrame, delta: float = 0.1) -> DataFrame:
    """Fit a Huber regression of each line's cost share on years since its first observation.

    Residuals beyond ``delta`` are penalized linearly, so outliers cannot dominate the slope. Spark
    collects one short series per product line, and tasks fit a whole Arrow batch at a time.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            months, mask = _to_padded_matrix(batch["month_index"])
            shares, _ = _to_padded_matrix(batch["share"])
            coeffs, losses = fit_huber(
                (months - months[:, :1]) / 12, shares, mask, delta
            )
            passthrough = {name: batch[name] for name in (*PRODUCT_LINE, "n_points")}
            yield pa.record_batch(
                dict(
                    passthrough, intercept=coeffs[:, 0], slope=coeffs[:, 1], loss=losses
                )
            )

    return (
        get_share_points(ledger)
        .groupBy(*PRODUCT_LINE)
        .agg(
            expr("count(*) AS n_points"),
            expr("sort_array(collect_list(struct(month_index, share))) AS points"),
        )
        .filter(f"n_points >= {MIN_POINTS}")
        .selectExpr(*PRODUCT_LINE, "n_points", "points.month_index", "points.share")
        .mapInArrow(
            fit,
            "negocio string, linea string, n_points bigint,"
            " intercept double, slope double, loss double",
        )
    )


def fixed_variable_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each product line's monthly cost as a fixed amount plus a rate per unit of sales."""
    return fit_fixed_variable_cost(read_ledger(spark, data_dir))


def robust_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product line's long-term cost share trend, robust to outliers."""
    return fit_share_drift(read_ledger(spark, data_dir))
