"""Connected components of a graph, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflake.session import saved


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either is a centre or has exactly one link, to a centre."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        F.col("up") + F.col("down") > 1).isEmpty()


def _closer(links: DataFrame) -> DataFrame:
    """Links of the same components, drawn towards their least nodes.

    First the greater neighbours of every node are linked to its least neighbour instead. A node
    with a great many of them is reduced to one row per task before it is shuffled, and the join
    can be split. Then each node and its smaller neighbours, few by now, are linked to the least.
    """
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = links.join(least, links["low"] == least["node"]).select("high", F.col("least").alias("low"))
    moved = moved.withColumn("lowest", F.min("low").over(Window.partitionBy("high")))
    ends = moved.select(F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low"))
    return ends.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that is linked; a component's name is its least node.

    ``links`` has two columns of integers. Stars form around the least nodes in a few turns, even
    from long chains; each turn is written to the shared folder.
    """
    one, other = links.columns
    links = saved(links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
                  .where("high > low").distinct(), "links")
    while not _are_stars(links):
        links = saved(_closer(links), "links")
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))
