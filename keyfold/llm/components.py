"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.groups import join_groups
from keyfold.sources.paths import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Returns one
    row (``node``, ``component``) for every node that has a link to another.

    Links are rewired in turn to the smallest neighbour of each node (first for
    its larger neighbours, then for its smaller ones) until each component is a
    star around its smallest node. Only keyed minimums and joins are used, and
    the links of a node that has very many are not gathered; every round is
    written to the checkpoint folder, so lost executors cost at most one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = _pairs(links, "a", "b").checkpoint()
    size = stars.count()
    least = F.min("b").alias("least"), F.count("*").alias("size")
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = join_groups(both.where("b > a"), both.groupBy("a").agg(*least), "a", 2 * size)
        large = _pairs(larger.select("b", F.least("a", "least").alias("least")), "b", "least").checkpoint()
        nearest = large.groupBy("a").agg(*least)
        smaller = join_groups(large, nearest, "a", size)
        rewired = smaller.select("b", "least").unionByName(nearest.select(F.col("a").alias("b"), "least"))
        after = _pairs(rewired, "b", "least").checkpoint()
        before, stars = stars, after
        last_size, size = size, after.count()
        if size == last_size and after.join(before, ["a", "b"], "left_anti").isEmpty():
            break
    own = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)


def _pairs(links: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct links between different nodes, the larger node as ``a``."""
    return (
        links.where(F.col(x) != F.col(y))
        .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .distinct()
    )
