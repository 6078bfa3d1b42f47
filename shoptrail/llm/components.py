"""Connected components by iterative graph contraction, with a local union-find in each task."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, greatest, least, min_by

from shoptrail.llm.frames import checkpoint_to_storage
from shoptrail.llm.hamming import PairBatches, chunk_pairs
from shoptrail.llm.text import mix64
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize_with_metrics

EDGES_PER_TASK = 1 << 19
STAR_SCHEMA = "node long, center long, lot long"


def stars(
    edges: PairBatches, seed: int = 0, chunk: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of edges to star graphs with the same connectivity, one row per node.

    Each star is centered on its node with the lowest ``seed``-dependent hash, stored as ``lot``.
    """
    for endpoints in chunk_pairs(edges, chunk):
        hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed)).view(np.int64)
        priorities, first_indices, inverse = np.unique(
            hashes.ravel(), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        roots = _find_roots(inverse.reshape(2, -1), len(priorities))
        yield pa.record_batch(
            {"node": nodes, "center": nodes[roots], "lot": priorities[roots]}
        )


def _find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the lowest node in its component."""
    roots = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` must have two long columns. Each task contracts its partition of edges to stars. A
    node is assigned to its lowest-hash center, and its other centers are linked to that one for the
    next iteration. Hashes are reseeded every iteration, so even a path graph converges in
    logarithmically many steps. Edges of high-degree nodes are spread across tasks to avoid skew.
    """
    mappings = []
    for iteration in itertools.count(1):
        edges = checkpoint_to_storage(edges.toDF("one", "other"), "component_edges")
        num_partitions = edges.count() // edges_per_task + 1

        def contract_partition(
            batches: Iterator[pa.RecordBatch], seed: int = iteration
        ):
            endpoints = (
                (batch["one"].to_numpy(), batch["other"].to_numpy())
                for batch in batches
            )
            return stars(endpoints, seed, edges_per_task)

        star_edges = checkpoint_to_storage(
            edges.repartition(num_partitions).mapInArrow(
                contract_partition, STAR_SCHEMA
            ),
            "stars",
        )
        mapping, metrics = materialize_with_metrics(
            star_edges.groupBy("node").agg(
                min_by("center", "lot").alias("component"),
                count("*").alias("spokes"),
                (F.min("lot") < F.max("lot")).alias("is_torn"),
            ),
            torn=count_if("is_torn"),
        )
        mappings.append(mapping.select("node", "component"))
        if not metrics["torn"]:
            break
        center_edges = lookup_join(
            star_edges, mapping, "node", weight="spokes"
        ).selectExpr("component AS one", "center AS node")
        edges = (
            lookup_join(center_edges.distinct(), mappings[-1], "node")
            .filter("one <> component")
            .select(least("one", "component"), greatest("one", "component"))
            .distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = lookup_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels
