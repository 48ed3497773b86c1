"""Connected components of a graph held as an edge table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import checkpoint_root

#: Edges of a partition, and the fewest partitions. Every round shuffles a few times, so a small graph
#: in hundreds of partitions would cost more in files than in data.
PART_EDGES, LEAST_PARTS = 100_000, 8


def saved(frame: DataFrame) -> DataFrame:
    """The frame written to the session's shared checkpoint folder, with its lineage cut."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def lowest_reached(links: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix of links, the smallest node it reaches over any number of links."""
    lowest, unseen = np.arange(len(links)), links.any(axis=1)
    for start in range(len(links)):
        near = np.array([start]) if unseen[start] else np.zeros(0, np.int64)
        while len(near):  # each row is read once, so a long chain costs no more than a star
            lowest[near], unseen[near] = start, False
            near = np.flatnonzero(links[near].any(axis=0) & unseen)
    return lowest


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of the edges (a, b), of any orderable type, with the smallest node it reaches.

    Columns: node, component. Each round ties nodes to the smallest neighbour of a neighbour, so
    long chains shrink fast; only two totals a round reach the Spark driver. Edges from a node to
    itself give it a row. No edges give no rows.
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    stars = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(stars)
    while state[0]:
        parts = max(LEAST_PARTS, state[0] // PART_EDGES)  # edges only get fewer
        stars = stars.coalesce(parts)
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(parts)
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(lowest, "a")
        near = near.select("a", F.col("low").alias("b")).union(near.where("b <> low").select("b", "low"))
        stars = saved(near.coalesce(parts).distinct().coalesce(parts))
        before, state = state, _state(stars)
        if state == before:
            break
    return nodes.join(stars.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
