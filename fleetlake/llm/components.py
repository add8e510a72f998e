"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one ordered type.  Each turn every
    node points its larger neighbours, then its smaller ones, at the smallest
    node around it, until the links no longer change; long chains shorten by
    half or more a turn.  Nodes without links are not returned; nulls and links
    of a node to itself are ignored.
    """
    def both(pairs: DataFrame) -> DataFrame:
        return pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def point_at_smallest(around: DataFrame) -> DataFrame:
        """From ``a`` with neighbour ``b`` to ``b`` with the smallest of ``a`` and its neighbours."""
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return around.join(least, "a")

    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b and a is not null and b is not null").distinct(), "links")
    while True:
        large = (point_at_smallest(both(pairs)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        near = point_at_smallest(large)
        small = (near.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(near.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        following = stored(small, "links")
        # The same number of links, none of them new: nothing moved.
        if following.count() == pairs.count() and following.exceptAll(pairs).isEmpty():
            break
        pairs = following
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
