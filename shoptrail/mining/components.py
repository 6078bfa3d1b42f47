"""Connected components of accounts linked by shared sessions."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptrail.mining.graphs import symmetrize_edges
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with a representative node of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbors, with a new hash per iteration. The graph
    shrinks by a constant factor each time, so even a long chain takes O(log n) iterations. Edges
    of high-degree nodes are spread across tasks in each join to avoid skew.
    """
    edge_state = IterationState(edges.sparkSession, "contracted_edges")
    mappings = []
    for step in itertools.count():
        edges = edge_state.advance(edges)
        if edges.isEmpty():
            break
        priorities = [
            struct(xxhash64(lit(step), endpoint), col(endpoint).alias("node"))
            for endpoint in edges.columns
        ]
        mapping = materialize(
            symmetrize_edges(edges)
            .groupBy(col("source").alias("node"))
            .agg(
                F.min(least(*priorities))["node"].alias("component"),
                count("*").alias("degree"),
            )
        )
        mappings.append(mapping.drop("degree"))
        edges = (
            with_endpoint_components(edges, mapping)
            .filter("a <> b")
            .select(least("a", "b").alias("source"), greatest("a", "b").alias("target"))
            .distinct()
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = lookup_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return materialize(labels)


def with_endpoint_components(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add endpoint components ``a`` and ``b`` from a (node, component, degree) ``mapping``."""
    for endpoint, label in (("source", "a"), ("target", "b")):
        lookup = mapping.toDF(endpoint, label, "degree")
        edges = lookup_join(edges, lookup, endpoint, weight="degree").drop("degree")
    return edges


def linked_accounts(actions: DataFrame) -> DataFrame:
    """Return each active user's group id (the smallest user id in the group) and group size.

    Users in a session are linked to its smallest user id, which connects them without generating
    all pairs.
    """
    session_users = materialize(
        actions.filter("user_id IS NOT NULL").select("session_id", "user_id").distinct()
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("source"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = (
        lookup_join(session_users, shared_sessions, "session_id", weight="users")
        .filter("source <> user_id")
        .select("source", col("user_id").alias("target"))
        .distinct()
    )
    labels = connected_components(edges)
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_users = lookup_join(labels, groups, "component", weight="group_size")
    return (
        session_users.select("user_id")
        .distinct()
        .join(linked_users.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
