"""Graph reports on the chart of accounts, derived from the hierarchy paths in ledger rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from margenta.operators.graph import connected_components, shortest_paths
from margenta.operators.joins import with_group_totals
from margenta.schema import LEVELS
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger


def build_account_edges(ledger: DataFrame) -> DataFrame:
    """Build edges from each label (``source``) to the next non-null label (``target``) in a path."""
    stack_args = ", ".join(
        f"{level}, coalesce({', '.join(LEVELS[depth:])})"
        for depth, level in enumerate(LEVELS[:-1], 1)
    )
    paths = ledger.selectExpr(*LEVELS).distinct()
    return paths.selectExpr(
        f"stack({len(LEVELS) - 1}, {stack_args}) AS (source, target)"
    )


def build_account_closure(ledger: DataFrame) -> DataFrame:
    """Build the transitive closure of the account hierarchy, including all historical parents."""
    return shortest_paths(build_account_edges(ledger)).toDF(
        "ancestor", "descendant", "distance"
    )


def find_account_families(ledger: DataFrame) -> DataFrame:
    """Group account codes into families: connected components over shared leaf labels.

    Each (code, label) pair produces one edge to that label's smallest code. A label shared by
    many codes therefore forms a star graph, avoiding a quadratic number of edges.
    """
    pairs = materialize(
        ledger.filter("objeto IS NOT NULL").select("objeto", "nivel9").distinct()
    )
    pairs = with_group_totals(
        pairs, ["nivel9"], ["objeto"], expr("min(objeto) AS first_code")
    )
    edges = pairs.filter("nivel9 IS NOT NULL").selectExpr(
        "objeto AS source", "first_code AS target"
    )
    # Count each label only for its smallest code, so it is counted exactly once per family.
    label_counts = pairs.groupBy("objeto").agg(
        expr("count(nivel9) FILTER (WHERE objeto = first_code) AS labels")
    )
    members = label_counts.join(
        connected_components(edges).toDF("objeto", "root"), "objeto", "left"
    ).selectExpr("objeto", "coalesce(root, objeto) AS family", "labels")
    agg_exprs = (expr("count(*) AS n_codes"), expr("sum(labels) AS n_labels"))
    return with_group_totals(members, ["family"], ["objeto"], *agg_exprs).drop("labels")


def account_tree_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ancestor-descendant bridge table for the account hierarchy."""
    return build_account_closure(read_ledger(spark, data_dir))


def account_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related account codes and labels for year-over-year comparison."""
    return find_account_families(read_ledger(spark, data_dir))
