"""Incremental connected components of a distributed graph.

See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018.
Each step labels every node with its lowest-hash neighbour, then contracts the graph by label.
Cliques and stars collapse within two steps, and chains shrink by a fraction of their length.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.operators.joins import lookup_join, size_in_bytes
from drivegauge.sources.scratch import materialize


@dataclass(frozen=True)
class Components:
    """A materialized mapping from ``node`` to ``label``. Unmapped nodes are their own label."""

    labels: DataFrame | None = None
    table_bytes: int = 0

    @classmethod
    def of(cls, labels: DataFrame) -> "Components":
        """Materialize a label table and record its size in bytes."""
        materialized = materialize(labels, "labels")
        return cls(
            materialized, materialized.agg(size_in_bytes(materialized)).first()[0]
        )

    def label(self, df: DataFrame, node_col: str, label_col: str) -> DataFrame:
        """Write each node's label to ``label_col``, which may overwrite ``node_col``."""
        if self.labels is None:
            return df.withColumn(label_col, F.col(node_col))
        lookup = self.labels.toDF(node_col, "_label")
        joined = lookup_join(
            df, lookup, [node_col], spread_by=node_col, table_bytes=self.table_bytes
        )
        return joined.withColumn(label_col, F.coalesce("_label", node_col)).drop(
            "_label"
        )

    def merge(self, new_edges: DataFrame) -> "Components":
        """Return the components after adding ``new_edges``, each labelled by its smallest node."""
        edges, steps = self._contract(new_edges), []
        while not edges.isEmpty():
            # Reseed every two steps: stars need the same hash order twice to collapse, while
            # chains need a new order to keep shrinking.
            steps.append(
                Components.of(_min_neighbour_labels(edges, seed=len(steps) // 2))
            )
            edges = steps[-1]._contract(edges)
        if not steps:
            return self

        relabelled = steps[0].labels
        for step in steps[1:]:
            relabelled = step.label(relabelled, "label", "label")
        min_nodes = Components.of(
            relabelled.groupBy("label").agg(F.min("node").alias("smallest"))
        )
        updates = Components.of(min_nodes.label(relabelled, "label", "label"))
        if self.labels is None:
            return updates
        new_nodes = updates.labels.join(self.labels, "node", "left_anti")
        return Components.of(
            updates.label(self.labels, "label", "label").unionByName(new_nodes)
        )

    def _contract(self, edges: DataFrame) -> DataFrame:
        """Replace edge endpoints with their labels and drop self-loops."""
        relabelled = self.label(
            self.label(edges.select("left", "right"), "left", "left"), "right", "right"
        )
        return materialize(relabelled.filter(F.col("left") != F.col("right")), "edges")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("left", "right")
    sort_keys = (
        F.struct(F.xxhash64(name, F.lit(seed)), F.col(name).alias("node"))
        for name in endpoints
    )
    return (
        edges.select(
            F.explode(F.array(*endpoints)).alias("node"),
            F.least(*sort_keys).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("label"))
    )
