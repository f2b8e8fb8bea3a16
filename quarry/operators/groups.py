"""Connected groups of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root): for every node of `links` (a, b) that reaches a smaller one, the
    smallest node that it reaches.  Nodes without a row are the smallest of their group.

    Large-star and small-star steps (Kiveris et al., 2014) in turn: every node hands
    its larger neighbours, then its smaller ones, to the smallest neighbour, until
    each group is a star around its root.  Links never grow in number, and each turn
    is written, so a lost executor repeats one turn at most.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = materialize(ordered.distinct(), "links")
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = materialize(both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("m").alias("root"))
                            .distinct(), "links")
        smallest = large.groupBy("node").agg(F.min("root").alias("m"))
        moved = large.join(smallest, "node").where("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        stars = materialize(moved.union(smallest).distinct(), "links")
        again = stars.groupBy("node").count().where("count > 1")
        inner = stars.join(stars.select(F.col("node").alias("root")), "root", "left_semi")
        if again.isEmpty() and inner.isEmpty():
            return stars
