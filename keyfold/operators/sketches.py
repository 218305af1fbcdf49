"""Frequent items with bounded memory.

A frequency sketch tracks a fixed number of items. Tasks build their own and only
sketches are shuffled; they can be stored and merged later, as running totals of a
stream are. An estimated count is never below the true one, and above it by at
most ``error`` times all rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Size (log2) of the sketches of distinct items: a relative error of 0.4% (one standard deviation).
THETA_LG_K = 16


def tracked_items(error: float) -> int:
    """How many items a sketch tracks for counts that err by at most ``error`` times all rows.

    The error is 3.5 over the size of the sketch's hash map, which is filled to three quarters.
    """
    if not 0 < error < 1:
        raise ValueError("error must be in (0, 1)")
    return ceil(3.5 * 0.75 / error)


def frequency_sketch(rows: DataFrame, item: str, error: float) -> DataFrame:
    """One row: the ``sketch`` of all non-null items and their number, ``total``."""
    return rows.agg(F.expr(f"approx_top_k_accumulate(`{item}`, {tracked_items(error)})").alias("sketch"),
                    F.count(item).alias("total"))


def merge_sketches(sketches: DataFrame, error: float) -> DataFrame:
    """One row for all rows behind the given sketches, which must have been built for the same ``error``."""
    return sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked_items(error)})").alias("sketch"),
                        F.sum("total").alias("total"))


def frequent_items(sketch: DataFrame, item: str, share: float, error: float) -> DataFrame:
    """Items whose estimated count reaches ``share`` of all rows, as ``item, n_est``.

    None that reaches it is missed as long as ``share`` is above ``error``.
    """
    if share <= error:
        raise ValueError("share must be above error")
    found = sketch.select("total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {tracked_items(error)})")).alias("found"))
    return found.where(F.col("found")["count"] >= F.lit(share) * F.col("total")).select(
        F.col("found")["item"].alias(item), F.col("found")["count"].alias("n_est"))


def most_frequent_by(rows: DataFrame, group: str, item: str, error: float) -> DataFrame:
    """Per group one item that is nearly its most frequent, as ``group, item, n_est``.

    Where no item stands out, none is above ``error`` times the group's rows, and
    any of them will do.
    """
    top = F.expr(f"approx_top_k(`{item}`, 1, {tracked_items(error)})")
    found = rows.groupBy(group).agg(F.get(top, F.lit(0)).alias("top"), F.min(item).alias("other"))
    return found.select(group, F.coalesce(F.col("top")["item"], "other").alias(item),
                        F.coalesce(F.col("top")["count"], F.lit(1)).cast("bigint").alias("n_est"))


def most_frequent(rows: DataFrame, item: str, k: int, error: float) -> DataFrame:
    """k items that are nearly the most frequent, as ``item, n_est``; all there are if fewer.

    Items that don't stand out, none above ``error`` times all rows, may be missing from
    the sketch. Any of them will do then: those with the smallest hashes fill the list.
    """
    sketch = frequency_sketch(rows, item, error)
    top = F.expr(f"approx_top_k_estimate(sketch, {k})")
    found = [(f["item"], f["count"]) for f in sketch.select(top.alias("top")).first()["top"] or []]
    schema = f"{item} {rows.schema[item].dataType.simpleString()}, n_est bigint"
    known = rows.sparkSession.createDataFrame(found, schema)
    if len(found) >= k:
        return known
    others = rows.select(item).where(F.col(item).isNotNull() & ~F.col(item).isin([f[0] for f in found]))
    return known.unionByName(others.distinct().orderBy(F.xxhash64(item), item).limit(k - len(found)).withColumn("n_est", F.lit(1).cast("bigint")))
