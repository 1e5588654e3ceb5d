"""Connected components of graphs held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.workspace import ensure_checkpoint_dir


def components_of_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest connected node for every node that ``pairs`` links.

    Alternates two steps until the links no longer change. The first links
    every larger neighbour of a node to the smallest neighbour, the second
    does so for the node and its smaller neighbours. Both keep what is
    connected, and every component ends as a star around its smallest node.
    Chains shrink to a fraction at each turn, so even long ones need few turns,
    and there are never more links than at the start.

    Returns node and component. Links are checkpointed at each turn, so a lost
    executor repeats only that turn. Null nodes link nothing.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    links = (pairs.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
             .checkpoint(eager=True))

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    before = None
    while (now := mark(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        links = (smaller.unionByName(least.withColumnRenamed("m", "v")).distinct()
                 .checkpoint(eager=True))
    centres = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, link: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` holds one row per node in column ``node``; ``edges`` holds
    (``node``, ``link``) pairs, and two nodes are connected when they share a
    link. Each node is first linked to the smallest node that shares a link
    with it, so a link shared by a huge number of nodes gives one pair per
    node; ``components_of_pairs`` does the rest.
    """
    first = edges.groupBy(link).agg(F.min(node).alias("_first"))
    pairs = edges.select(node, link).join(first, link).select(node, "_first")
    found = components_of_pairs(pairs, node, "_first").withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component", node).alias("label"))
