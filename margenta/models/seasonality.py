"""Product line seasonality: clustering by seasonal profile and imputing missing months."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from margenta.functions.amounts import has_null_month, row_absolute_total, row_total
from margenta.operators.joins import look_up
from margenta.plans.facts import YEAR_TOTAL, aggregate_actuals
from margenta.schema import ANNUAL, MONTH_COLUMNS, MONTHS, PRODUCT_LINE
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger

Centres = Sequence[Sequence[float]]

# Maximum centroid shift at convergence. No other centroid can then be closer to a product line
# than its assigned centroid by more than twice this value.
_CONVERGENCE_TOLERANCE = 0.0004


def sales_profiles(ledger: DataFrame) -> DataFrame:
    """Compute each product line's ``profile``: its share of sales in each calendar month."""
    monthly_shares_sql = ", ".join(f"{month} / total" for month in MONTHS)
    return (
        aggregate_actuals(ledger, ["sales"])
        .groupBy(*PRODUCT_LINE)
        .agg(*[expr(f"sum({month}) AS {month}") for month in MONTHS])
        .withColumn("total", expr(YEAR_TOTAL))
        .filter("total > 0")
        .selectExpr(*PRODUCT_LINE, f"array({monthly_shares_sql}) AS profile")
    )


def _distances_sql(centroids: Centres) -> str:
    """Build SQL for the array of Euclidean distances from ``profile`` to each centroid."""
    arrays_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in c)})" for c in centroids
    )
    squares = "zip_with(profile, centre, (x, y) -> (x - y) * (x - y))"
    return f"transform(array({arrays_sql}), centre -> sqrt(aggregate({squares}, 0D, (a, b) -> a + b)))"


def _assign_clusters(profiles: DataFrame, centroids: Centres) -> DataFrame:
    return profiles.withColumn("distances", expr(_distances_sql(centroids))).selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        "array_min(distances) AS distance",
    )


def refine_clusters(profiles: DataFrame, centroids: Centres, k: int) -> DataFrame:
    """Run Lloyd's algorithm to convergence on ``k`` non-empty clusters, or one per profile.

    Each iteration collects one row per cluster. Fitted centroids usually need only one iteration.
    """
    mean_sql = ", ".join(f"avg(profile[{month}])" for month in range(len(MONTHS)))
    while True:
        assigned_df = _assign_clusters(profiles, centroids)
        clusters = sorted(
            assigned_df.groupBy("cluster")
            .agg(
                expr(f"array({mean_sql}) AS mean"),
                expr("max(struct(distance, profile)) AS farthest"),
                expr("min(profile) != max(profile) AS mixed"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        active_centroids = [centroids[cluster.cluster] for cluster in clusters]
        outliers = [cluster.farthest for cluster in clusters if cluster.mixed]
        if len(clusters) < k and outliers:
            centroids = [*active_centroids, max(outliers).profile]
        elif 0 < len(active_centroids) < len(centroids):
            centroids = active_centroids
        elif max(map(math.dist, centroids, means), default=0) > _CONVERGENCE_TOLERANCE:
            centroids = means
        else:
            distance_to_mean = expr(f"{_distances_sql(means or centroids)}[cluster]")
            return assigned_df.withColumn("distance", distance_to_mean)


def cluster_lines(ledger: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster sales profiles with k-means and add each line's distance to its cluster mean."""
    profiles = materialize(sales_profiles(ledger))
    centroids = [[1 / len(MONTHS)] * len(MONTHS)]
    if k > 1 and not profiles.isEmpty():
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        model = KMeans(k=k, seed=seed, tol=_CONVERGENCE_TOLERANCE / 4, maxIter=200).fit(
            vectors
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return refine_clusters(profiles, centroids, k)


def fill_missing_months(ledger: DataFrame) -> DataFrame:
    """Impute null months and add each row's imputed month count and annual total.

    The estimate is the row's level, derived from its non-null months, times the month's seasonal
    weight among complete rows with the same product line and top-level account. Without seasonal
    weights, it falls back to the mean of the non-null months. Rows with only null months are not
    imputed.
    """
    keys = (*PRODUCT_LINE, "nivel1")
    complete_df = ledger.filter(~has_null_month())
    weights_df = materialize(
        complete_df.withColumn("size", row_absolute_total())
        .filter("size > 0")
        .groupBy(*keys)
        .agg(
            *[
                expr(f"avg(abs({month}) / size) AS weight_{month}")
                for month in MONTH_COLUMNS
            ]
        )
    )
    n_known = " + ".join(f"int({month} IS NOT NULL)" for month in MONTH_COLUMNS)
    known_weight = " + ".join(
        f"IF({month} IS NULL, 0, weight_{month})" for month in MONTH_COLUMNS
    )
    estimates = {
        month: expr(
            f"coalesce({month}, level * weight_{month}, try_divide(known, n_known))"
        )
        for month in MONTH_COLUMNS
    }
    # Join only the incomplete rows, which are a small fraction of the ledger.
    imputed_df = (
        look_up(ledger.filter(has_null_month()), weights_df, keys, "left")
        .withColumns({"known": row_total(), "n_known": expr(n_known)})
        .withColumn("level", expr(f"try_divide(known, {known_weight})"))
        .withColumns(estimates)
        .selectExpr(
            *ledger.columns, f"IF(n_known = 0, 0, {len(MONTHS)} - n_known) AS n_imputed"
        )
    )
    return (
        complete_df.withColumn("n_imputed", lit(0))
        .unionByName(imputed_df)
        .withColumn(ANNUAL, expr(" + ".join(MONTH_COLUMNS)))
    )


def cluster_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and cluster product lines by sales seasonality."""
    return cluster_lines(read_ledger(spark, data_dir))


def impute_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and impute null months so annual totals can include incomplete rows."""
    return fill_missing_months(read_ledger(spark, data_dir))
