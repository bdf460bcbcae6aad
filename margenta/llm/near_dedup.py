"""Cluster near-duplicate documents using MinHash LSH and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into a single *node*.
2. Each member of an LSH bucket is paired only with the bucket's centre, so a bucket of ``m`` nodes
   yields ``m - 1`` candidate edges. Each candidate is verified against the full shingle sets.
3. Star edges miss pairs that are similar to each other but not to the centre. When a bucket's
   non-centre members span several components, they are re-bucketed by rare shingle, and size bounds
   prune nearly all candidates. Further rounds of star edges check the rest, so no match is lost.

A bucket is never collected into one task: its centre is computed by aggregation and joined back.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from margenta.llm.arrays import Batches, split_batches
from margenta.llm.corpus import (
    apply_decisions,
    unique_column_name,
    text_hash,
    select_texts,
)
from margenta.llm.minhash import Banding, OnePermutationHasher, shingle_sets
from margenta.operators.bloom import broadcast_filter
from margenta.operators.graph import connected_components
from margenta.operators.joins import look_up
from margenta.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_scoped,
)

# Replicate a centre's shingle set once per this many members to spread skewed buckets across tasks.
_MEMBERS_PER_SALT = 128
# Initial centres per unresolved bucket, and the growth factor that keeps the number of rounds low.
_FIRST_CENTRES, _CENTRE_GROWTH = 4, 16


def _compute_digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def _compute_signatures(width: int, banding: Banding, batches: Batches) -> Batches:
    hasher = OnePermutationHasher(banding)
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], width))
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, sets), pa.int64()))
            .append_column("digest", _compute_digests(sets))
            .append_column(
                "buckets", pa.array(map(hasher.buckets, sets), pa.list_(pa.int64()))
            )
        )


def _compute_shingle_sets(width: int, wanted: Broadcast, batches: Batches) -> Batches:
    filtered = (
        batch.filter(wanted.value.might_contain(batch["key"].to_numpy()))
        for batch in batches
    )
    for batch in split_batches(filtered):
        sets = list(shingle_sets(batch["text"], width))
        serialized = [shingles.tobytes() for shingles in sets]
        yield pa.record_batch(
            {"digest": _compute_digests(sets), "shingles": serialized}
        )


def _load_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Return ``(node, shingles)`` for the given nodes, rescanning without shuffling other texts."""
    nodes = materialize(nodes.select("node", "digest", "first.doc_id"))
    shingle_fn = partial(
        _compute_shingle_sets, width, broadcast_filter(nodes.select(xxhash64("doc_id")))
    )
    keyed_texts = texts.select("text", xxhash64("doc_id").alias("key"))
    sets = keyed_texts.mapInArrow(
        shingle_fn, "digest binary, shingles binary"
    ).dropDuplicates(["digest"])
    return materialize(sets.join(nodes, "digest").select("node", "shingles"))


def _decode_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), np.uint64) for value in column)


def _compare_shingle_sets(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        is_similar = []
        for left, right in zip(
            _decode_shingle_sets(batch["left"]),
            _decode_shingle_sets(batch["right"]),
            strict=True,
        ):
            combined = np.sort(np.concatenate([left, right]))
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            is_similar.append(
                100 * intersection_size >= percent * (len(combined) - intersection_size)
            )
        yield batch.select(["source", "target"]).filter(
            pa.array(is_similar, pa.bool_())
        )


def _verify_candidate_edges(
    edges: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``(source, target)`` where ``centre`` and ``node`` meet the Jaccard threshold."""
    salt_expr = (
        f"max(pmod(xxhash64(node), ceil(members / {_MEMBERS_PER_SALT}))) AS salt"
    )
    pairs = materialize(
        edges.groupBy("centre", "node", "source", "target").agg(expr(salt_expr))
    )
    centres = (
        pairs.select("centre", "salt")
        .distinct()
        .join(sets.toDF("centre", "left"), "centre")
    )
    return (
        pairs.join(sets.toDF("node", "right"), "node")
        .join(centres, ["centre", "salt"])
        .select("source", "target", "left", "right")
        .mapInArrow(partial(_compare_shingle_sets, percent), "source long, target long")
    )


def _build_lsh_star_edges(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, centre, members)`` for each non-centre member of a bucket."""
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    centres = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("members")
    )
    star_edges = look_up(
        members, materialize(centres.filter("members > 1")), ["bucket"], "inner"
    )
    return materialize(star_edges.filter("node != centre"))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = look_up(df.drop("root"), roots, ["node"], "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _update_roots(df: DataFrame, root_updates: DataFrame) -> DataFrame:
    joined = look_up(df, root_updates.toDF("root", "new_root"), ["root"], "left")
    return joined.withColumn("root", coalesce("new_root", "root")).drop("new_root")


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for non-centre nodes that share a bucket but not a component."""
    members = materialize(_with_roots(star_edges.select("bucket", "node"), roots))
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    return (
        look_up(members, materialize(mixed_buckets), ["bucket"], "left_semi")
        .drop("bucket")
        .distinct()
    )


def _unpack_shingles(batches: Batches) -> Batches:
    for batch in split_batches(batches, 2**22, "shingles"):
        arrays = [
            shingles.view(np.int64)
            for shingles in _decode_shingle_sets(batch["shingles"])
        ]
        yield batch.drop_columns("shingles").append_column("shingles", pa.array(arrays))


def _rare_shingle_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(bucket, node, root, size, reach)`` such that any two similar nodes share a bucket.

    Uses prefix filtering, with each set sorted rarest first. If the first common shingle is at index
    ``i``, the overlap is at most ``size - i``, so a matching set has at most ``reach`` shingles.
    """
    unpacked = sets.mapInArrow(
        _unpack_shingles, "node long, root long, shingles array<long>"
    )
    postings = unpacked.selectExpr(
        "node", "root", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    # Shingles found in the same nodes would produce identical buckets, so key buckets by node set.
    bucket_expr = "if(min(root) < max(root), bit_xor(xxhash64(node)), NULL) AS bucket"
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), expr(bucket_expr)
    )
    rarest_first_expr = "sort_array(collect_list(struct(holders, bucket))) AS shared"
    return (
        look_up(
            postings,
            materialize(shingle_stats.filter("bucket IS NOT NULL")),
            ["shingle"],
            "inner",
        )
        .groupBy("node", "root", "size")
        .agg(expr(rarest_first_expr))
        .selectExpr(
            "node",
            "root",
            "size",
            "size(shared) AS n_shared",
            "posexplode(shared.bucket)",
        )
        .filter(f"100L * (n_shared - pos) >= {percent}L * size")
        .groupBy(col("col").alias("bucket"), "node", "root", "size")
        .agg(
            expr(
                f"max(n_shared - pos) * {100 + percent}L div {percent} - size AS reach"
            )
        )
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return statistics for each bucket that could still contain a cross-component match."""
    return (
        members.groupBy("bucket", "root")
        .agg(
            expr("count(*) AS members"),
            expr("min(size) AS smallest"),
            expr("max(struct(reach, node)) AS best"),
        )
        .groupBy("bucket")
        .agg(
            expr("sum(members) AS members"),
            expr("sum(members) - max(members) AS outsiders"),
            expr("max(struct(members, root)).root AS main_root"),
            expr("min(smallest) AS smallest"),
            expr("max(best) AS best"),
        )
        .filter("outsiders > 0 AND smallest <= best.reach")
    )


def _merge_remaining_components(
    members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int
) -> DataFrame:
    """Merge components until all buckets are resolved, and return the updated roots.

    Each round compares the centres with their possible matches in other components, then removes
    them. Members whose ``reach`` rules out any match are pruned. The member with the largest
    ``reach`` is always a centre; more are sampled from outside the bucket's largest component.
    """
    members = materialize(members)
    n_centres = _FIRST_CENTRES
    while True:
        buckets, n_unresolved = materialize_with_count(
            _find_unresolved_buckets(members)
        )
        if not n_unresolved:
            return roots
        is_sampled = (
            f"pmod(xxhash64(node), {2**31}) / {2**31} < {n_centres} / outsiders"
        )
        members = materialize(
            look_up(members, buckets, ["bucket"], "inner")
            .filter("smallest <= reach AND size <= best.reach")
            .withColumn(
                "is_centre",
                expr(f"node = best.node OR root != main_root AND {is_sampled}"),
            )
            .select(*members.columns, "members", "is_centre")
        )
        centres = members.filter("is_centre").selectExpr(
            "bucket",
            "node AS centre",
            "root AS source",
            "size AS needs",
            "reach AS allows",
        )
        edges = look_up(members, centres, ["bucket"], "inner").withColumnRenamed(
            "root", "target"
        )
        edges = edges.filter("source != target AND needs <= reach AND size <= allows")
        verified_edges = _verify_candidate_edges(
            edges.filter("NOT is_centre OR centre < node"), sets, percent
        )
        root_updates = connected_components(verified_edges)
        members = members.filter("NOT is_centre").drop("is_centre", "members")
        if not root_updates.isEmpty():
            members = _update_roots(members, root_updates)
            roots = materialize(_update_roots(roots, root_updates).union(root_updates))
        n_centres *= _CENTRE_GROWTH


def _find_components(
    texts: DataFrame, nodes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``(node, root)`` for each node that is not the root of its connected component."""
    star_edges = _build_lsh_star_edges(nodes)
    candidate_nodes = star_edges.selectExpr(
        "explode(array(centre, node)) AS node"
    ).distinct()
    sets = _load_shingle_sets(
        texts, nodes.join(candidate_nodes, "node", "left_semi"), width
    )
    edges = star_edges.selectExpr("*", "centre AS source", "node AS target")
    roots = connected_components(_verify_candidate_edges(edges, sets, percent))
    unresolved_nodes, n_unresolved = materialize_with_count(
        _find_unresolved_nodes(star_edges, roots)
    )
    if not n_unresolved:
        return roots
    members = _rare_shingle_buckets(unresolved_nodes.join(sets, "node"), percent)
    return _merge_remaining_components(members, sets, roots, percent)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, is_first)`` per row, materialized.

    Words are split on ASCII whitespace, with A-Z lowercased. Two texts match if the Jaccard
    similarity of their shingle sets is at least ``min_percent``. ``component_id`` is the smallest
    id in the connected component, and ``is_first`` marks the component's representative text.
    There are no false positives; with the default banding, the false negative rate at exactly 80%
    similarity is three in a million (``Banding.miss_rate``).

    Null texts and texts without words have no shingles and never match; long texts are not
    truncated. Rows with duplicate ids are each clustered by their own text, and ``component_id`` is
    null only if all ids in the component are. Empty input yields no rows. Other columns are ignored.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError("min_percent must be 1 to 100, and shingle_words positive")
    texts = select_texts(documents, text_hash().alias("text_hash"))

    def assign_components() -> DataFrame:
        signatures = materialize(
            texts.mapInArrow(
                partial(_compute_signatures, shingle_words, banding),
                "doc_id long, text_hash long, size long, digest binary, buckets array<long>",
            )
        )
        nodes = materialize(
            signatures.filter("size > 0")
            .groupBy("digest", "buckets")
            .agg(
                expr(
                    "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"
                )
            )
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _find_components(texts, nodes, shingle_words, min_percent)
        nodes_with_roots = materialize(_with_roots(nodes.drop("buckets"), roots))
        representatives = materialize(
            nodes_with_roots.groupBy("root").agg(F.min("first").alias("name"))
        )
        assignments = materialize(
            look_up(nodes_with_roots, representatives, ["root"], "inner").select(
                "digest", "name"
            )
        )
        return look_up(
            signatures.drop("buckets"), assignments, ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "text_hash",
            "size AS n_shingles",
            "coalesce(name.doc_id, doc_id) AS component_id",
            "name IS NULL OR doc_id <=> name.doc_id AND text_hash = name.text_hash AS is_first",
        )

    return materialize_scoped(documents.sparkSession, assign_components)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    The row with the smallest id is kept. If several rows share that id, exactly one is kept.
    """
    components = find_near_duplicates(documents, **options).filter("n_shingles > 0")
    version_counts = components.groupBy("doc_id", "text_hash", "is_first").agg(
        count("*").alias("copies")
    )
    decisions = materialize(version_counts.filter("NOT is_first OR copies > 1"))
    has_duplicate_representatives = not decisions.filter("is_first").isEmpty()

    def deduplicate(df: DataFrame, decision: Column) -> DataFrame:
        unique_rows = df.filter(decision.isNull())
        if not has_duplicate_representatives:
            return unique_rows
        key_col = unique_column_name(df, "key")
        representatives = (
            df.filter(decision["is_first"])
            .withColumn(key_col, decision)
            .dropDuplicates([key_col])
        )
        return unique_rows.union(representatives.drop(key_col))

    return apply_decisions(documents, decisions, deduplicate)
