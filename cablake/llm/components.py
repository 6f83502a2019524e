"""Connected components of a graph held as a table of links.

Links are rewritten by alternating large-star and small-star steps until every
node points at the smallest node it can reach. Each step groups with map-side
minimums and joins tables read from storage, so Spark can split the join of a
node that has very many links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node in ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Links with a NULL end and
    links of a node with itself are ignored.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = work.save(pairs.distinct())
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = work.save(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        large = work.save(
            both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        lowest = work.save(large.groupBy("u").agg(F.min("v").alias("m")))
        small = (
            large.join(lowest, "u")
            .where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
        )
        after = work.save(small.distinct())
        for table in (pairs, low, large, lowest):
            work.drop(table)
        pairs, before, state = after, state, _state(after)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal when a step changed nothing."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce linked pairs to one link per node, to the smallest node of its group.

    Lets a task that compares a dense group return as many rows as the group
    has members instead of one per pair.
    """
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(after, ends, low)
        after = after[after]
        if (after == root).all():
            return nodes, nodes[root]
        root = after
