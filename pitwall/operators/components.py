"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a > b").distinct())


def _flat(links: DataFrame) -> bool:
    """Whether every node hangs on one node only, and that one on none."""
    ends = (F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    nodes = (links.select(F.inline(F.array(*ends))).groupBy("node")
             .agg(F.sum("hangs").alias("parents"), F.min("hangs").alias("least")))
    return not nodes.where("parents > 1 OR (parents = 1 AND least = 0)").agg(F.count("*")).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of integers or two of texts, in either order and with
    repeats; nulls and self-links are ignored. Returns ``node, component`` for
    all nodes but the smallest of each component. Alternating star steps
    roughly halve the depth each time, so a few passes over the links do; each
    pass is checkpointed, and a hub only ever meets a minimum and a join.
    """
    x, y = (F.col(c) for c in links.columns)
    links = (links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
             .where(x.isNotNull() & y.isNotNull() & (x != y)).distinct())
    links = links.checkpoint()
    while not _flat(links):
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
