"""Graph root resolution and connected components, with an iteration count logarithmic in path length.

Each iteration is materialized as a table. Joins between these tables are broadcast if their actual size allows it;
otherwise both sides are shuffled, and adaptive query execution splits partitions skewed by high-degree nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quarterbook.functions.sql import exprs
from quarterbook.operators.skew import join_lookup
from quarterbook.scratch import (
    IterationCheckpoint,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from quarterbook.session import BROADCAST_ENTRIES

_POINTER_JUMPS_PER_ITERATION = 3


def find_roots(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Follow ``node`` -> ``target`` edges and return each source node's ``root`` and the number of ``hops`` to it.

    Each node must have at most one outgoing edge within its ``scope``. If a path leads into a cycle, ``in_cycle``
    is true and ``root`` and ``hops`` are null. Each iteration performs several rounds of pointer jumping. Once an
    iteration resolves no new nodes, all remaining nodes lead into cycles.
    """
    scope = list(scope)
    paths = IterationCheckpoint(
        edges.selectExpr(*scope, "node", "target", "1L AS hops", "false AS ended")
    )
    unresolved_count = None
    while True:
        successors_df = paths.rows.selectExpr(
            *scope, "node AS target", "struct(target, hops, ended) AS ahead"
        )
        active_df = paths.rows.filter("NOT ended")
        for _ in range(_POINTER_JUMPS_PER_ITERATION):
            active_df = active_df.join(
                successors_df, [*scope, "target"], "left"
            ).selectExpr(
                *scope,
                "node",
                "coalesce(ahead.target, target) AS target",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.ended, true) AS ended",
            )
        paths.replace(active_df.union(paths.rows.filter("ended")))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.rows.filter("NOT ended").count()
        if unresolved_count in (0, prev_unresolved_count):
            return paths.rows.selectExpr(
                *scope,
                "node",
                "IF(ended, target, NULL) AS root",
                "IF(ended, hops, NULL) AS hops",
                "NOT ended AS in_cycle",
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with a representative node of its ``component``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each node is relabeled to the node with the lowest
    hash within two hops. Each iteration shrinks any graph by a constant fraction and fully contracts a star graph.
    """
    output_dir = create_scratch_folder(edges.sparkSession)
    with scratch_scope():
        remaining_edges = IterationCheckpoint(_deduplicate_edges(edges))
        label_mappings = []
        while edge_count := remaining_edges.rows.count():
            # The label table has at most two entries per edge endpoint.
            can_broadcast = 4 * edge_count <= BROADCAST_ENTRIES
            labels_df = materialize(
                _find_two_hop_minimum(
                    remaining_edges.rows, seed=len(label_mappings), small=can_broadcast
                )
            )
            lookup_df = broadcast(labels_df) if can_broadcast else labels_df
            relabeled_df = remaining_edges.rows.join(
                lookup_df.selectExpr("node AS a", "component AS name_a"), "a"
            )
            relabeled_df = relabeled_df.join(
                lookup_df.selectExpr("node AS b", "component AS name_b"), "b"
            )
            remaining_edges.replace(
                _deduplicate_edges(
                    relabeled_df.selectExpr("name_a AS a", "name_b AS b")
                )
            )
            label_mappings.append(lookup_df if label_mappings else labels_df)
        components_df = (
            label_mappings[0]
            if label_mappings
            else remaining_edges.rows.selectExpr("a AS node", "b AS component")
        )
        for labels_df in label_mappings[1:]:
            joined_df = components_df.join(
                labels_df.selectExpr("node AS component", "component AS later"),
                "component",
                "left",
            )
            components_df = joined_df.selectExpr(
                "node", "coalesce(later, component) AS component"
            )
        return materialize(components_df, output_dir)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_two_hop_minimum(edges: DataFrame, seed: int, small: bool) -> DataFrame:
    min_by_hash = exprs(f"min_by(component, xxhash64({seed}, component)) AS component")
    bidirectional_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_endpoint_expr = f"IF(xxhash64({seed}, node) < xxhash64({seed}, neighbour), node, neighbour) AS component"
    one_hop_df = (
        bidirectional_df.selectExpr("neighbour", min_endpoint_expr)
        .groupBy("neighbour")
        .agg(*min_by_hash)
    )
    two_hop_df = join_lookup(
        bidirectional_df,
        broadcast(one_hop_df) if small else one_hop_df,
        ["neighbour"],
        "inner",
    )
    return two_hop_df.groupBy("node").agg(*min_by_hash)
