"""Ordering operators: top-k, a global order with positions, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.sources.paths import ensure_checkpoint_dir


def top_k(rows: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (which must be total), numbered 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k
    rows per task, so nothing close to the whole input is sorted or moved.
    Ranks are assigned over those k rows only.
    """
    head = rows.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def numbered(rows: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """All rows in one global order with 1-based positions and no gaps.

    A single-partition window would put every row in one task. Instead the
    rows are range-partitioned and sorted, each row gets its index within its
    partition, and each partition's start comes from the counts of the
    partitions before it (one row per partition). The sorted rows are
    checkpointed once so both uses see the same partitioning.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        rows.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_idx").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    )
    # One row per partition: a bounded, known-small side.
    out = ranged.join(F.broadcast(starts), "_part").withColumn(
        pos_col, F.col("_start") + F.col("_idx") - F.col("_first") + 1
    )
    return out.drop("_part", "_idx", "_first", "_start").sortWithinPartitions(pos_col)


def take(rows: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows in ``order``."""
    return rows.orderBy(*order).limit(n)
