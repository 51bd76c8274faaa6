"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shards import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "node")
    larger = both.where("b > a").join(least, F.col("a") == F.col("node"))
    return larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _below_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node")).where("b != least").select("b", "least")
    return least.union(others).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b`` (long).

    Rounds of star-making until nothing changes; their number grows with the
    logarithm of a component's width. Each round is written to the shared folder.
    """
    links = stored(links.toDF("a", "b").where("a != b"), "links")
    state = None
    while True:
        links = stored(_below_smallest(_toward_smallest(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now
