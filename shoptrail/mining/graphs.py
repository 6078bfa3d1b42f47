"""The product transition graph and helpers for iterative message passing along edges."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, nullif, stack

from shoptrail.operators.joins import (
    HOT_KEY_FRACTION,
    Salting,
    fits_broadcast,
    find_frequent_values,
)
from shoptrail.operators.ordering import with_neighbors
from shoptrail.workspace import materialize

# Estimated size of a row with a node id and up to four numeric columns.
_NODE_BYTES = 48


def click_successors(actions: DataFrame) -> DataFrame:
    """Pair each distinct click's ``source`` product with the session's next click, ``target``.

    Clicks are ordered by time, then product. The target is null for a session's last click and
    where the next click is on the same product.
    """
    clicks = (
        actions.filter("click_product_id IS NOT NULL")
        .select(
            "session_id", "action_time", col("click_product_id").alias("product_id")
        )
        .distinct()
    )
    return with_neighbors(
        clicks, ["session_id"], ["action_time", "product_id"], next=1
    ).select(
        "session_id",
        col("product_id").alias("source"),
        nullif("next.product_id", "product_id").alias("target"),
    )


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions from each ``source`` product to each ``target`` as the edge ``weight``.

    Clicks with no successor get a null target with weight 0, so every clicked product is a source.
    """
    return materialize(
        click_successors(actions)
        .groupBy("source", "target")
        .agg(count("target").alias("weight"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    endpoints = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.select(endpoints, *other_cols)


class Edges:
    """Materialized edges that are joined with updated ``source`` node values in every iteration.

    The edges are never reshuffled. Node values are broadcast if small enough. Otherwise the edges
    are partitioned by source, with hot keys salted, and cached so only the values are shuffled.
    """

    def __init__(self, edges: DataFrame, node_count: int):
        self._edges = edges
        self._salting = None
        self.has_few_nodes = fits_broadcast(
            edges.sparkSession, node_count * _NODE_BYTES
        )
        if not self.has_few_nodes:
            self._salting = Salting(
                find_frequent_values(edges, "source", HOT_KEY_FRACTION), "source"
            )
            self._edges = (
                self._salting.spread(edges)
                .repartition(self._salting.salts, *self._salting.keys)
                .sortWithinPartitions(*self._salting.keys)
                .persist(StorageLevel.MEMORY_AND_DISK)
            )

    def __enter__(self) -> "Edges":
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def carrying(self, node_values: DataFrame) -> DataFrame:
        """Join each edge with the numeric columns in ``node_values`` for its source ``node``."""
        node_values = node_values.withColumnRenamed("node", "source")
        if not self._salting:
            return self._edges.join(broadcast(node_values), "source")
        return self._salting.join(self._edges, node_values)
