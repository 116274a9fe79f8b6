"""Connected components by star contraction, for graphs too large for one machine.

Each round points the neighbours of a node at the smallest of them, first the
larger ones and then the smaller ones, until every component is a star around
its smallest node. The number of rounds grows with the logarithm of a
component's size. Rounds are written to the shared work folder, which cuts
lineage and survives lost executors. Links and nodes are merged, never broadcast:
both grow with the graph, and a broadcast would pass through the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import materialize


def _point_at_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-link each node's larger (or its smaller) neighbours to the smallest of its neighbourhood."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    linked = both.join(smallest.hint("merge"), "node")
    if larger:
        moved = linked.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of one type) that is not its component's smallest."""
    first, second = links.columns
    edges = materialize(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where("a <> b")
        .distinct(),
        "component-links",
    )
    state = _state(edges)
    while state[0]:
        edges = materialize(_point_at_smallest(_point_at_smallest(edges, larger=True), larger=False), "component-round")
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
