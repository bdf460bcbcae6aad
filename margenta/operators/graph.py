"""Graph operators over ``(source, target)`` edges, implemented with joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after executor loss to one iteration. Neither operator collects a node's neighbours into one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from margenta.operators.joins import tiled_skew_join, null_safe_join, look_up
from margenta.sources.scratch import materialize, materialize_with_count


def _extend_paths(paths: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Prepend prefixes to paths and keep the shortest existing or extended path per node pair."""
    segments = prefixes.toDF("source", "via", "first_leg"), paths.toDF(
        "via", "target", "second_leg"
    )
    extended_paths = (
        tiled_skew_join(*segments, "via")
        .filter("source != target")
        .selectExpr("source", "target", "first_leg + second_leg AS distance")
    )
    min_distance = expr("min(distance) AS distance")
    return (
        paths.unionByName(extended_paths).groupBy("source", "target").agg(min_distance)
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``(source, target, distance)`` for each reachable pair of nodes.

    Uses path doubling: a shortest path longer than ``max_hops`` starts with a shortest path of
    exactly that length. Depth ``d`` takes about log2(d) iterations, and cycles need no special
    handling. Leaves, which make up most of a hierarchy, are joined once after the loop.
    """
    direct_paths = materialize(
        edges.filter("source != target")
        .selectExpr("source", "target", "1 AS distance")
        .distinct()
    )
    parents = direct_paths.selectExpr("source AS target").distinct()
    max_hops = 1
    paths, frontier_size = materialize_with_count(
        null_safe_join(direct_paths, parents, ["target"], "left_semi")
    )
    while frontier_size:
        extended_paths = _extend_paths(paths, paths.filter(f"distance = {max_hops}"))
        max_hops *= 2
        paths, frontier_size = materialize_with_count(
            extended_paths, f"distance = {max_hops}"
        )
    return _extend_paths(direct_paths, paths)


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined_df = look_up(
        df, roots.selectExpr(f"node AS {column}", "root AS moved"), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("moved", column))


def _find_roots(edges: DataFrame) -> DataFrame:
    """Point each node at its smallest lower-ID neighbour, then find roots by pointer jumping."""
    roots = materialize(
        edges.groupBy("source").agg(F.min("target")).toDF("node", "root")
    )
    changed = True
    while changed:
        new_roots = _replace_with_root(
            _replace_with_root(roots, "root", roots).drop("moved"), "root", roots
        )
        roots, changed = materialize_with_count(new_roots, "moved IS NOT NULL")
        roots = roots.drop("moved")
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a component's root is its smallest node.

    Edges are treated as undirected. Trees are contracted into their roots until no edges remain.
    The number of iterations is logarithmic in the size of the largest component.
    """
    edges, num_edges = materialize_with_count(_orient_edges(edges))
    if not num_edges:
        return edges.toDF("node", "root")
    components = roots = _find_roots(edges)
    while True:
        for endpoint in ("source", "target"):
            edges = _replace_with_root(edges, endpoint, roots).drop("moved")
        edges, num_edges = materialize_with_count(_orient_edges(edges))
        if not num_edges:
            return components
        roots = _find_roots(edges)
        components = materialize(
            _replace_with_root(components, "root", roots).drop("moved").union(roots)
        )
