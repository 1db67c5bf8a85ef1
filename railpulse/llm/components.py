"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to the smallest node it sees, then its smaller neighbours are.  Long
chains shrink by a factor each time, so the number of rounds grows with the
logarithm of the longest chain.  Each round's edges are checkpointed, which
cuts the lineage and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.session import work_root


def _link_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Replaces the edges (u, v), v < u, by links to the least node each node sees.

    A node with very many neighbours is on the large side of a join with one row
    per node, which adaptive execution can split.
    """
    seen = edges if not both_ways else edges.unionAll(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = seen.groupBy("u").agg(F.min("v").alias("low"))
    least = least.select("u", F.least("u", "low").alias("low"))
    linked = seen.join(least, "u")
    if both_ways:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(least)
    return linked.toDF("u", "v").where("u > v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge that joins two different nodes.

    ``component`` is the smallest node reachable.  Edges may repeat, point either
    way or join a node to itself; nodes must not be null.
    """
    work_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    current = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
               .where("u > v").distinct().checkpoint())
    print_of = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    state = current.agg(F.count("*"), print_of).first()
    while state[0]:
        current = _link_to_least(_link_to_least(current, True), False).checkpoint()
        after = current.agg(F.count("*"), print_of).first()
        if after == state:
            break
        state = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.toDF("node", "component").unionAll(roots)
