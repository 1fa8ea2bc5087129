"""Connected components of graphs of any size and shape.

Each task first joins what its own edges join, ``TASK_EDGES`` at most, which leaves a star
for each component among them.  A graph that fits in one task is then done.  For larger
ones, edges are rewritten until every component is a star around its smallest node:
in turn, each node's larger neighbours and then its smaller ones are linked to
its smallest neighbour.  Distances shrink by a factor each time, so the number
of rounds grows with the logarithm of the longest chain, and the number of
edges never grows.  Every step is a join or an aggregation that combines before
it shuffles, so a node with very many neighbours is not gathered in one task.
``checkpoint()`` cuts the lineage after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir


TASK_EDGES = 1 << 20


def _joined_within_tasks(links: DataFrame, tasks: int) -> DataFrame:
    """``links`` (u, v) as edges from each node to the smallest that the edges of one of ``tasks`` join it to."""
    def stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = [batch.to_numpy() for batch in batches]
        if not edges:
            return
        nodes, ends = np.unique(np.concatenate(edges), return_inverse=True)
        u, v = ends.reshape(-1, 2).T
        label = np.arange(len(nodes))
        while (label[u] != label[v]).any():
            np.minimum.at(label, np.maximum(label[u], label[v]), np.minimum(label[u], label[v]))
            while (label != label[label]).any():
                label = label[label]
        larger = np.flatnonzero(label != np.arange(len(nodes)))
        yield pd.DataFrame({"u": nodes[larger], "v": nodes[label[larger]]})

    return links.coalesce(tasks).mapInPandas(stars, links.schema)


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label): each node that ``edges`` links to another, and the smallest node of its component.

    Edges have no direction; repeated edges, loops and nulls do no harm.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    tasks = -(-links.count() // TASK_EDGES)
    links = _joined_within_tasks(links, max(1, tasks)).checkpoint()
    before = None
    while tasks > 1:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = _smallest_neighbour(both).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(nearest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        nearest = _smallest_neighbour(large)
        small = large.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(nearest.withColumnRenamed("m", "v")).distinct().checkpoint()
        state = links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())


def shared_value_components(pairs: DataFrame, node: str, via: str) -> DataFrame:
    """(node, label) where nodes that share a ``via`` value are linked.

    Each value links its nodes to the smallest of them, so a value shared by
    very many nodes gives as many edges, not all their pairs.
    """
    smallest = pairs.groupBy(via).agg(F.min(node).alias("_smallest"))
    linked = connected_components(pairs.join(smallest, via), node, "_smallest")
    return (pairs.select(node).where(F.col(node).isNotNull()).distinct()
            .join(linked.withColumnRenamed("node", node), node, "left")
            .withColumn("label", F.coalesce("label", node)))
