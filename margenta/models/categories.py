"""Suggest an account's cost category from the words in its name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    row_number,
)

from margenta.functions.text import normalize_label
from margenta.operators.joins import null_safe_join, look_up
from margenta.plans.facts import matches_sides
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger


def recorded_categories(ledger: DataFrame) -> DataFrame:
    """Return each cost account's most frequent category and its count of uncategorized rows."""
    mode_sql = "min_by(nivel2, struct(-uses, nivel2)) FILTER (WHERE nivel2 IS NOT NULL)"
    return (
        ledger.filter(matches_sides(["cost"]))
        .filter("nivel9 IS NOT NULL")
        .groupBy("nivel9", "nivel2")
        .agg(expr("count(*) AS uses"))
        .groupBy("nivel9")
        .agg(
            expr(f"{mode_sql} AS recorded"),
            expr("sum(IF(nivel2 IS NULL, uses, 0)) AS unmapped_rows"),
        )
    )


def suggest_categories(ledger: DataFrame) -> DataFrame:
    """Suggest a category for each cost account from the most predictive word in its name.

    This is a decision list (Yarowsky, 1994). ``confidence`` is the fraction of *other* accounts
    with that word that belong to the category, with one added to the denominator to downweight rare
    words. The account's own vote is subtracted, which makes every suggestion an exact leave-one-out
    prediction. Removing one vote can only promote the second-ranked category to first, so only the
    top two categories per word need to be joined.
    """
    accounts = materialize(recorded_categories(ledger))
    # Every name also gets an empty token, which provides a fallback to the most frequent category.
    words = regexp_extract_all(normalize_label(col("nivel9")), lit(r"\p{L}+|\d+"), 0)
    account_words = accounts.withColumn(
        "word", explode(array_union(words, array(lit(""))))
    )
    votes = (
        account_words.filter("recorded IS NOT NULL")
        .groupBy("word", col("recorded").alias("category"))
        .agg(expr("count(*) AS votes"))
    )
    rank = row_number().over(
        Window.partitionBy("word").orderBy(desc("votes"), "category")
    )
    word_totals = votes.groupBy("word").agg(expr("sum(votes) AS voters"))
    top_two = votes.withColumn("place", rank).filter("place <= 2")
    candidates = materialize(null_safe_join(top_two, word_totals, ["word"]))
    support_sql = "nullif(votes - int(category <=> recorded), 0)"
    other_votes_sql = "voters - int(recorded IS NOT NULL)"
    best_category_sql = "min_by(category, struct(-confidence, category)) FILTER (WHERE confidence IS NOT NULL)"
    return (
        look_up(account_words, candidates, ["word"], "left")
        .withColumn("confidence", expr(f"{support_sql} / ({other_votes_sql} + 1)"))
        .groupBy(*accounts.columns)
        .agg(
            expr(f"{best_category_sql} AS suggested"),
            expr("max(confidence) AS confidence"),
        )
    )


def suggest_cost_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every cost account, to fill in or validate the recorded one."""
    return suggest_categories(read_ledger(spark, data_dir))
