"""Connected communities of users linked by diamond spends to creators.

Components are found by alternating two rewrites of the edge list until it
stops changing. The first links every larger neighbour of a node to the
node's smallest neighbour; the second does the same for the smaller ones.
Both keep components intact and shorten every path, so the number of rounds
grows with the logarithm of the longest chain, whatever its order of ids. At
the end each node has one edge, to the smallest node of its component. Each
round is checkpointed to the shared checkpoint folder, so a lost executor
costs one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import is_settled
from .ledger import DIAMOND_ID_PREFIX


def gift_edges(store: DataFrame) -> DataFrame:
    """Undirected sender-creator edges of settled diamond spends, one row per pair."""
    u, v = F.col("userid"), F.col("touserid")
    return (store.filter(F.col("exttransactionid").startswith(DIAMOND_ID_PREFIX)
                         & is_settled("status") & u.isNotNull() & v.isNotNull()
                         & (u != 0) & (v != 0) & (u != v))
            .select(F.least(u, v).alias("a"), F.greatest(u, v).alias("b"))
            .distinct())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.filter("b > a").join(low, "a")
            .select(F.least("a", "low").alias("a"), "b").distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    low = edges.groupBy("b").agg(F.min("a").alias("low"))
    others = edges.join(low, "b").filter("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.unionByName(low.select(F.col("low").alias("a"), "b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(hashed.cast("decimal(38,0)")),
                           F.bit_xor(hashed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` with label the smallest node of its component.

    ``edges`` has columns ``a`` and ``b``, read as undirected; an edge from a
    node to itself gives a component of one.
    """
    loops = edges.filter("a = b").select("a").distinct()
    edges = (edges.filter("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _fingerprint(edges)
    while True:
        edges = _link_smaller(_link_larger(edges)).checkpoint()
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    labels = edges.select(F.col("b").alias("node"), F.col("a").alias("label"))
    heads = edges.select("a").unionByName(loops.join(edges, loops["a"] == edges["b"], "left_anti"))
    return labels.unionByName(heads.distinct().select(F.col("a").alias("node"), F.col("a").alias("label")))


def gift_network_components(store: DataFrame) -> DataFrame:
    """Each user on a gift edge with its component (smallest id) and component size."""
    labels = connected_components(gift_edges(store))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("userid"), F.col("label").alias("component"),
                    "component_size"))
