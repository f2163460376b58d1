"""Connected components of an undirected graph held as a DataFrame of edges.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped minimum and a join, the number of rounds grows with the logarithm of
the component size rather than its diameter, and the graph shrinks to one
star per component around its smallest node.  No component is ever gathered
into one group or one task.  The edge set is cut from its lineage with
``checkpoint()`` after every round, so a lost executor recomputes one round,
not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonescore.session import ensure_checkpoint_dir


def _normalise(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as distinct (u, v) with u < v; self-loops dropped."""
    return (edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    both = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _normalise(both.filter(F.col("b") > F.col("a")).join(smallest, "a"), "b", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = e.groupBy("v").agg(F.min("u").alias("m"))
    linked = e.join(smallest, "v").select("u", "m").unionByName(
        smallest.select(F.col("v").alias("u"), "m"))
    return _normalise(linked, "u", "m")


def _state(e: DataFrame) -> Row:
    """Number and 128-bit checksum of the distinct edges; equal only while a round changes nothing."""
    return e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id of the node's connected set.

    ``nodes`` lists every node (isolated ones form their own component);
    ``edges`` may hold both directions, repeats and self-loops.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _normalise(edges, src, dst).checkpoint()
    before, now = None, _state(e)
    while now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, _state(e)
    # Each component is now a star around its smallest node.
    centre = e.select(F.col("v").alias(node), F.col("u").alias("_c")).groupBy(node).agg(
        F.min("_c").alias("_c"))
    return (nodes.select(node).distinct().join(centre, node, "left")
            .select(node, F.coalesce("_c", node).alias("component")))
