"""PageRank and cheapest routes over weighted directed graphs, with DataFrames.

Ranks follow ``new(v) = (1-d)/N + d * (sum_u rank(u) * w(u,v) / out(u) + dangling/N)``
where ``dangling`` is the rank of nodes with no outgoing weight.

Rather than carry the dangling mass as a global scalar through every step,
the iteration runs on ``x(v) = d * sum_u x(u) * w(u,v) / out(u) + 1/N``, whose
fixed point is proportional to the ranks; one normalization at the end gives
them. Each step is then a join of the edges with the current vector and a
grouped sum, with no global aggregate inside the loop. The vector has one row
per node and is broadcast only when the counted number of nodes is small; lineage is cut with
checkpoints between blocks of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.operators.joins import MAX_BROADCAST_ROWS, checked_broadcast
from cablake.session import ensure_checkpoint_dir


def transition_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, p) with p = w(src, dst) / out(src), for sources with positive out-weight."""
    out = edges.groupBy("src").agg(F.sum("w").alias("__out"))
    return (
        edges.join(out, "src")
        .where(F.col("__out") > 0)
        .select("src", "dst", (F.col("w") / F.col("__out")).alias("p"))
    )


def _step(x: DataFrame, trans: DataFrame, damping: float, n: int, small: bool) -> DataFrame:
    """One step. ``trans`` holds a zero-weight self edge per node, so every node
    receives a row from the grouped sum and no further join is needed.
    ``small`` says the per-node vector (n rows, counted) may be broadcast."""
    xs = x.withColumnRenamed("node", "src")
    xs = F.broadcast(xs) if small else xs
    return (
        trans.join(xs, "src")
        .groupBy(F.col("dst").alias("node"))
        .agg((F.lit(damping) * F.sum(F.col("p") * F.col("x")) + F.lit(1.0 / n)).alias("x"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    block: int = 10,
) -> DataFrame:
    """(node, rank) for ``nodes`` (column ``node``) and ``edges`` (``src``, ``dst``, ``w``).

    Iterates until the summed absolute change of the normalized ranks over
    one step is below ``tol``. Ranks sum to 1. Ranks that have not settled after
    ``max_iter`` steps are an error.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    small = n <= MAX_BROADCAST_ROWS
    self_edges = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    trans = transition_edges(edges).unionByName(self_edges).checkpoint(eager=True)
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_iter:
        for _ in range(block - 1):
            x = _step(x, trans, damping, n, small)
        prev = x.checkpoint(eager=True)
        x = _step(prev, trans, damping, n, small).checkpoint(eager=True)
        done += block
        # The normalized change is at most twice the raw change over the new total.
        change, total = (
            x.join(prev.withColumnRenamed("x", "__prev"), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("__prev"))), F.sum("x"))
            .first()
        )
        if 2 * change / total < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {done} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


# Sums of the same legs in another order may differ by this share.
ROUNDING = 1e-9


def shortest_distances(legs: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """(src, dst, cost) of the cheapest chain of legs between every two nodes that one joins.

    ``legs`` has ``src``, ``dst`` and a ``cost`` above 0, one row for each pair. Every round joins the known
    distances with themselves, so chains double in length until none gets cheaper.
    """
    ensure_checkpoint_dir(legs.sparkSession)
    # Few rows make very many chains, so they are spread over all cores first.
    tasks = legs.sparkSession.sparkContext.defaultParallelism
    known = legs.select("src", "dst", "cost").repartition(tasks).checkpoint()
    while True:
        onward = checked_broadcast(known.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("cost").alias("more")), limit)
        longer = known.join(onward, "dst").where("src <> end").select("src", F.col("end").alias("dst"), (F.col("cost") + F.col("more")).alias("cost"))
        found = known.unionByName(longer).groupBy("src", "dst").agg(F.min("cost").alias("cost")).repartition(tasks).checkpoint()
        before = known.withColumnRenamed("cost", "before")
        cheaper = F.col("before").isNull() | (F.col("cost") < F.col("before") * (1 - ROUNDING))
        if found.join(before, ["src", "dst"], "left").where(cheaper).isEmpty():
            return found
        known = found


def shortest_routes(legs: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """:func:`shortest_distances` with ``route``: the nodes of one cheapest chain, both ends included."""
    ensure_checkpoint_dir(legs.sparkSession)
    legs = legs.select("src", "dst", "cost").checkpoint()
    costs = shortest_distances(legs, limit)
    # The first leg of a cheapest chain: what is left after it is exactly the rest of the distance.
    rest = costs.select(F.col("src").alias("next"), "dst", F.col("cost").alias("rest"))
    rest = rest.unionByName(costs.select(F.col("dst").alias("next"), "dst", F.lit(0.0).alias("rest")).distinct())
    first = legs.select("src", F.col("dst").alias("next"), F.col("cost").alias("leg"))
    first = first.repartition(legs.sparkSession.sparkContext.defaultParallelism).join(checked_broadcast(rest, limit), "next")
    fits = F.col("leg") + F.col("rest") <= F.col("cost") * (1 + ROUNDING)
    steps = first.join(checked_broadcast(costs, limit), ["src", "dst"]).where(fits).groupBy("src", "dst").agg(F.min("next").alias("next")).checkpoint()
    routes = costs.select("src", "dst", "cost", F.array("src").alias("route"), F.col("src").alias("at"))
    while not routes.where("at <> dst").isEmpty():
        onward = steps.select(F.col("src").alias("at"), "dst", "next")
        routes = routes.join(checked_broadcast(onward, limit), ["at", "dst"], "left").select(
            "src",
            "dst",
            "cost",
            F.when(F.col("next").isNull(), F.col("route")).otherwise(F.concat("route", F.array("next"))).alias("route"),
            F.coalesce("next", "at").alias("at"),
        ).checkpoint()
    return routes.select("src", "dst", "cost", "route")
