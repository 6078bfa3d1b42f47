"""Community detection for co-browsed products, using a parallel Louvain method.

Nodes move to the neighboring community with the highest modularity gain (Blondel et al., 2008). On
convergence, each community is contracted to one node and the process repeats on the smaller graph.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.ratios import sum_if
from shoptrail.mining.graphs import Edges, symmetrize_edges, count_product_transitions
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import IterationState, materialize, materialize_with_metrics

# Convergence threshold for both the local-move and contraction loops.
MIN_MODULARITY_GAIN = 0.01

# Only a hash-based sample of nodes may move per sweep; otherwise neighbors could oscillate forever.
MOVE_SAMPLE_PERCENT = 80


def product_communities(actions: DataFrame) -> DataFrame:
    """Label each clicked product with the smallest product id in its community."""
    transitions = count_product_transitions(actions)
    labels = louvain(transitions.filter("target IS NOT NULL"))
    communities = labels.groupBy("community").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    assignments = lookup_join(labels, communities, "community", weight="size")
    return (
        transitions.select(col("source").alias("node"))
        .distinct()
        .join(assignments, "node", "left")
        .select(
            col("node").alias("product_id"),
            coalesce("name", "node").alias("community_id"),
        )
    )


def louvain(edges: DataFrame) -> DataFrame:
    """Deterministically assign a ``community`` to each ``node``. Requires integer ``weight``."""
    graph = _merge_parallel_edges(symmetrize_edges(edges))
    level_labels, gain = _move_nodes(graph)
    labels = level_labels
    while gain >= MIN_MODULARITY_GAIN:
        graph = _merge_parallel_edges(
            _relabel(_relabel(graph, "source", level_labels), "target", level_labels)
        )
        level_labels, gain = _move_nodes(graph)
        labels = materialize(_relabel(labels, "community", level_labels))
    return labels


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    relabeled = lookup_join(df, labels.toDF(column, "_label"), column)
    return relabeled.withColumn(column, col("_label")).select(df.columns)


def _move_nodes(graph: DataFrame) -> tuple[DataFrame, float]:
    """Run local moves from singleton communities to convergence; return the labels and gain."""
    is_self_loop = col("source") == col("target")
    nodes, metrics = materialize_with_metrics(
        graph.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("degree"),
            sum_if(is_self_loop, col("weight")).alias("inner"),
        ),
        count=count("*"),
        weight=F.sum("degree"),
    )
    state = nodes.withColumn("community", col("node"))
    if not metrics["count"]:
        return state.select("node", "community"), 0.0

    degrees = nodes.select(col("node").alias("target"), "degree")
    neighbor_edges = materialize(
        lookup_join(graph.filter(~is_self_loop), degrees, "target")
    )
    states = IterationState(graph.sparkSession, "communities", generations=3)
    total_weight = metrics["weight"]
    with Edges(neighbor_edges, metrics["count"]) as edges:
        # Each sweep also measures its input state, so modularity lags one sweep behind.
        candidate = states.advance(
            _run_local_move_sweep(
                edges, state, total_weight, _is_move_to_heavier_node()
            )
        )
        initial_modularity = best_modularity = _modularity_before_sweep(
            candidate, total_weight
        )
        for sweep in itertools.count():
            next_state = states.advance(
                _run_local_move_sweep(
                    edges, candidate, total_weight, _is_sampled_to_move(sweep)
                )
            )
            gain = _modularity_before_sweep(next_state, total_weight) - best_modularity
            if gain > 0:
                state, best_modularity = candidate, best_modularity + gain
            if gain < MIN_MODULARITY_GAIN:
                break
            candidate = next_state
    return state.select("node", "community"), best_modularity - initial_modularity


def _is_move_to_heavier_node() -> Column:
    """Allow a singleton to join only a higher-degree node, breaking ties by smaller id."""
    return expr("volume > degree OR (volume = degree AND community < node)")


def _is_sampled_to_move(sweep: int) -> Column:
    return pmod(xxhash64(lit(sweep), "node"), lit(100)) < MOVE_SAMPLE_PERCENT


def with_community_volumes(nodes: DataFrame, use_broadcast: bool = False) -> DataFrame:
    """Add each node's community ``volume`` (total degree), handling skew from large communities."""
    volumes = nodes.groupBy("community").agg(
        F.sum("degree").alias("volume"), count("*").alias("size")
    )
    if use_broadcast:
        return nodes.join(broadcast(volumes.drop("size")), "community")
    return lookup_join(nodes, volumes, "community", weight="size").drop("size")


def _run_local_move_sweep(
    edges: Edges, state: DataFrame, total_weight: int, can_move: Column
) -> DataFrame:
    """Assign each node its best eligible community, which may be its current one.

    ``inside`` and ``volume`` refer to the node's community before the sweep: the node's edge weight
    within that community, and the community's total degree.
    """
    nodes = with_community_volumes(
        state.select("node", "degree", "inner", "community"), edges.has_few_nodes
    )
    messages = edges.carrying(nodes.select("node", "community", "volume")).select(
        col("target").alias("node"), "degree", "community", "volume", "weight"
    )
    candidates = (
        messages.unionByName(
            nodes.withColumn("weight", lit(0)), allowMissingColumns=True
        )
        .groupBy("node", "degree", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.max("inner").alias("inner"))
    )
    is_current = col("inner").isNotNull()
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - col("degree") / total_weight * volume_without_node
    best_move = F.max(
        when(is_current | can_move, struct(gain, is_current, "community"))
    )
    return candidates.groupBy("node", "degree").agg(
        F.max("inner").alias("inner"),
        best_move["community"].alias("community"),
        F.max(col("weight") + col("inner")).alias("inside"),
        F.max(when(is_current, col("volume"))).alias("volume"),
    )


def _modularity_before_sweep(sweep_result: DataFrame, total_weight: int) -> float:
    """Compute pre-sweep modularity from integer sums, so that convergence is deterministic."""
    internal_weight, squared_volume_sum = sweep_result.selectExpr(
        "sum(inside)", "sum(cast(degree AS decimal(19, 0)) * volume)"
    ).first()
    return (internal_weight * total_weight - int(squared_volume_sum)) / total_weight**2
