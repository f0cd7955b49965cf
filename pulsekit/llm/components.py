"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir

EDGES_AT_ONCE = 50_000     # a graph of at most so many edges is handled without shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``(a, b)``: the smallest node
    that it reaches.

    Alternates two steps until nothing changes.  Each node first passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones; the graph turns
    into stars around each component's smallest node in a few rounds.  Edges of a
    node with many neighbours never meet in one task, unless the whole graph is so small
    that shuffling it costs more than the work."""
    ensure_checkpoint_dir(edges.sparkSession)
    current, before = edges.where("a <> b").select("a", "b").distinct().checkpoint(), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return (current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                    .unionByName(current.select(F.least("a", "b").alias("node"), F.least("a", "b").alias("component")))
                    .distinct())
        before, small = state, state[0] <= EDGES_AT_ONCE
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _relink(both.coalesce(1) if small else both, F.col("b") > F.col("a"), small=small)
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current = _relink(down, F.lit(True), keep_own=True, small=small).checkpoint()


def _relink(edges: DataFrame, which, keep_own: bool = False, small: bool = False) -> DataFrame:
    """Connect the chosen neighbours of each node ``a`` with the smallest of ``a``
    and its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = edges.join(F.broadcast(low) if small else low, "a").where(which).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_own:
        moved = moved.unionByName(low.select("a", F.col("low").alias("b")))
        moved = moved.coalesce(1) if small else moved
    return moved.where("a <> b").distinct()
