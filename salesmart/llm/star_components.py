"""Connected components by alternating large-star and small-star steps.

Each step joins every node to the smallest node near it, so that a chain
shortens and ends as a star around the smallest node of its component. A
step is one aggregation and one equi-join: a node with very many links is
combined before the shuffle and no list of neighbours is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node near it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.least("a", "m").alias("a"), "b").where("a < b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Join each node's smaller neighbours, and the node, to the smallest."""
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    moved = links.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return (moved.union(least.select(F.col("m").alias("a"), "b")).where("a < b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of comparable node ids; direction, repeats,
    nulls and links of a node with itself do not matter. Returns one row
    ``node, component`` for each node that has a link to another one, with
    the smallest node of its component. No links: no rows.

    The links are checkpointed after each pair of steps, so a lost executor
    repeats one pair only.
    """
    shared_dir(links.sparkSession)
    x, y = links.columns
    now = (links.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
           .where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col("a") < F.col("b")))
           .distinct().checkpoint())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            centres = now.select("a").distinct()
            return (now.select(F.col("b").alias("node"), F.col("a").alias("component"))
                    .union(centres.select(F.col("a").alias("node"), F.col("a").alias("component"))))
        mark = seen
        now = _small_star(_large_star(now)).checkpoint()
