"""Test distributed ordering, join and graph operators against Spark built-ins and BFS."""

import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    lag,
    lead,
    lit,
    rank,
    row_number,
)

from margenta.operators.graph import connected_components, shortest_paths
from margenta.operators.joins import (
    can_broadcast,
    null_safe_join,
    look_up,
    with_group_totals,
)
from margenta.operators.ordering import with_distributed_window, number_rows
from margenta.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows share a hot key and a quarter have null keys."""
    rng = random.Random(3)
    rows = [
        {
            "g": rng.choice(["hot", "hot", None, f"cold {n % 20}"]),
            "tie": rng.choice([None, 1, 2, 3, 4, 5]),
            "n": n,
            "x": rng.choice([None, 1.5, -2.0, 7.0]),
        }
        for n in range(400)
    ]
    return make_df(spark, rows, "g string, tie int, n int, x double")


def test_row_numbers_are_consecutive_across_range_partitions(skewed, many_ranges):
    numbered_df, row_count = number_rows(skewed, ["g", "tie", "n"])
    expected = skewed.select(row_number().over(Window.orderBy("g", "tie", "n")), "*")
    assert row_count == 400 and len(numbered_df.inputFiles()) == 7
    assert_rows_equal(numbered_df, expected)


def test_running_totals_lag_and_lead_cross_partition_boundaries(skewed, many_ranges):
    group_window = Window.partitionBy("g")
    ordered_window = group_window.orderBy("tie", "n")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        row_number().over(ordered_window),
        count("*").over(group_window),
        coalesce(F.sum("x").over(preceding_window), lit(0.0)),
        F.sum("x").over(group_window),
        lag("x").over(ordered_window),
        lead("x").over(ordered_window),
    )
    assert_rows_equal(
        with_distributed_window(
            skewed, ["g"], ["tie", "n"], running=["x"], neighbours=["x"]
        ),
        expected,
    )


def test_tied_rows_have_same_rank(skewed, many_ranges):
    expected = skewed.select(
        "n", rank().over(Window.partitionBy("g").orderBy(desc("tie")))
    )
    assert_rows_equal(
        with_distributed_window(skewed, ["g"], [desc("tie")]).select("n", "position"),
        expected,
    )


def test_salted_group_totals_match_window_aggregation(skewed):
    expected = skewed.select("*", F.sum("x").over(Window.partitionBy("g")))
    assert_rows_equal(with_group_totals(skewed, ["g"], ["n"], F.sum("x")), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("50", False), ("-1", False)]
)
def test_lookup_matches_null_safe_join(spark, skewed, settings, how, limit, fits):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_rows = [
        {"g": group, "y": n} for n, group in enumerate([None, "cold 1", "unused"])
    ]
    lookup_df = materialize(make_df(spark, lookup_rows, "g string, y int"))
    assert can_broadcast(lookup_df) == fits
    assert_rows_equal(
        look_up(skewed, lookup_df, ["g"], how),
        null_safe_join(skewed, lookup_df, ["g"], how),
    )


def shortest_distances(start, edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def make_graph_edges(shape):
    rng = random.Random(5)
    nodes = [f"{n:03d}" for n in rng.sample(range(70), 70)]
    return {
        "chain": list(zip(nodes, nodes[1:], strict=False)),
        "cycle": list(zip(sorted(nodes), sorted(nodes)[1:] + ["000"], strict=True)),
        "star": [("999", node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)] * 2,
    }[shape]


@pytest.mark.parametrize("shape", ["chain", "cycle", "star", "random"])
def test_graph_operators_match_breadth_first_search(spark, shape):
    edges = make_graph_edges(shape)
    nodes = {node for edge in edges for node in edge}
    rows = [{"source": source, "target": target} for source, target in edges]
    edges_df = make_df(spark, rows, "source string, target string")
    paths = [
        (a, b, d) for a in nodes for b, d in shortest_distances(a, edges).items() if d
    ]
    assert_rows_equal(shortest_paths(edges_df), paths)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = [(node, min(shortest_distances(node, undirected_edges))) for node in nodes]
    assert_rows_equal(
        connected_components(edges_df), [pair for pair in roots if pair[0] != pair[1]]
    )


def test_connected_components_handles_star_graph_without_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        {"source": source, "target": target}
        for source, target in make_graph_edges("star")
    ]
    components = connected_components(
        make_df(spark, rows, "source string, target string")
    )
    assert_rows_equal(components, [(f"{n:03d}", "000") for n in (*range(1, 70), 999)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in uri for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scope_files = materialize(spark.range(3)).inputFiles()
    assert scope_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in scope_files
    )
    assert outer_df.count() == materialize(spark.range(3)).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
