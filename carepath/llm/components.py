"""Connected components of a graph too large for one machine.

Edges are rewired towards each component's smallest node, alternately over all
neighbours and over the smaller ones, until every node hangs on it directly.
Only minima are gathered, so a node with very many edges is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.sources.store import materialize


def towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself."""
    if both_ways:
        edges = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    linked = edges.join(least, "u")
    if both_ways:  # the larger neighbours move; the smaller keep their own
        return linked.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    return (linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
            .filter("u > v").distinct())


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """``u`` and ``component`` (the smallest node it reaches) of each node that isn't the smallest of its component.

    ``edges`` has the long columns ``u`` and ``v``. Each step is written to
    ``folder``, which all machines share.
    """
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    now = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct(), folder, f"{name}-0")
    step, last = 0, None
    while (known := state(now)) != last:
        step, last = step + 1, known
        now = materialize(towards_least(towards_least(now, True), False), folder, f"{name}-{step}")
    return now.select("u", F.col("v").alias("component"))
