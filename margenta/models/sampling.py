"""Probability-proportional-to-size (PPS) audit sampling, weighted by absolute amount."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, pmod

from margenta.functions.amounts import row_absolute_total
from margenta.operators.filters import filter_actuals
from margenta.operators.joins import look_up
from margenta.schema import LINE_KEY
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger

# Hash buckets per year, which also caps the row count of each year's window partition.
_BUCKETS = 8192
_COPIES_PER_BLOCK = 100_000


def _uniform_random_sql(seed: int, draw_sql: str) -> str:
    """Return SQL for a uniform value in (0, 1), determined by the seed, row and draw index."""
    key_sql = ", ".join(f"{column}, {column} IS NULL" for column in LINE_KEY)
    return f"((shiftrightunsigned(xxhash64({seed:d}L, {key_sql}, size, {draw_sql}), 12) + 0.5D) / {2**52})"


def _with_probability(population: DataFrame, rows_per_year: int) -> DataFrame:
    """Add each row's inclusion ``probability`` and ``bucket_rows``, an upper bound on its copies.

    Duplicate rows hash to the same bucket, and buckets are cheap to count.
    """
    population = population.withColumn(
        "bucket", pmod(F.hash(*population.columns), lit(_BUCKETS))
    )
    buckets = population.groupBy("ano", "bucket").agg(
        expr("count(*) AS bucket_rows"), expr("sum(size) AS bucket_size")
    )
    year_size = F.sum("bucket_size").over(Window.partitionBy("ano"))
    bucket_stats = materialize(
        buckets.withColumn("year_size", year_size).drop("bucket_size")
    )
    return look_up(population, bucket_stats, ["ano", "bucket"], "inner").withColumn(
        "probability", least(lit(1.0), rows_per_year * col("size") / col("year_size"))
    )


def draw_sample(
    ledger: DataFrame, rows_per_year: int = 400, seed: int = 0
) -> DataFrame:
    """Draw a Poisson sample of about ``rows_per_year`` actuals per year, with ``probability``.

    Random draws hash a row's values and its index among duplicates, so the sample depends only on
    the seed and the data, not on row order, partitioning or task retries.

    A single geometric draw gives the number of duplicates to skip before the first selection, which
    filters out nearly all rows before the shuffle. The remaining duplicates are sampled
    individually, in blocks distributed across partitions.
    """
    population = (
        filter_actuals(ledger)
        .select(*LINE_KEY, row_absolute_total().alias("size"))
        .filter("size > 0")
    )
    skip_count_sql = f"IF(probability = 1, 0, try_divide(ln({_uniform_random_sql(seed, '0L')}), log1p(-probability)))"
    return (
        _with_probability(population, rows_per_year)
        .withColumn("skipped", expr(skip_count_sql))
        .filter("skipped < bucket_rows")
        .groupBy(*LINE_KEY, "size", "probability", "skipped")
        .agg(expr("count(*) AS copies"))
        .filter("skipped < copies")
        .withColumn("first", expr("floor(skipped) + 1"))
        .withColumn(
            "block", expr(f"explode(sequence(first, copies, {_COPIES_PER_BLOCK}L))")
        )
        .repartition(*LINE_KEY, "size", "block")
        .withColumn("last", expr(f"least(copies, block + {_COPIES_PER_BLOCK - 1})"))
        .withColumn("copy", expr("explode(sequence(block, last))"))
        .filter(f"copy = first OR {_uniform_random_sql(seed, 'copy')} < probability")
        .selectExpr(*LINE_KEY, "size", "probability")
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw the yearly audit sample from the ledger."""
    return draw_sample(read_ledger(spark, data_dir), seed=seed)
