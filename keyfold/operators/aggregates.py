"""Keyed aggregates. All of them are declarative, so Spark combines map-side
before the shuffle and a hot key costs one partial row per task, not one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(rows: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(rows: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum(value).alias(name))


def measures_by(rows: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Several named measures in one pass."""
    return rows.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])


def mean_by(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean and count per key, carried as sum and count so partial results can merge."""
    sums = measures_by(rows, keys, {"total": F.sum(value), "n": F.count(F.lit(1))})
    return sums.select(*keys, (F.col("total") / F.col("n")).alias("mean"), "n")


def argmax_by(counts: DataFrame, group: Sequence[str], item: str, measure: str = "n") -> DataFrame:
    """Per group, the item with the greatest measure; a tie goes to the greatest item.

    Comparing (measure, item) pairs gives that rule directly, and the maximum
    of a struct is an ordinary partial aggregate.
    """
    best = counts.groupBy(*group).agg(F.max(F.struct(F.col(measure), F.col(item))).alias("_best"))
    return best.select(*group, F.col("_best")[measure].alias(measure), F.col("_best")[item].alias(item))


def ordered_difference(rows: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """Fold (value, 1) pairs by slot-wise subtraction in ``order``.

    The left fold a1 - a2 - ... - am equals 2*a1 - sum(a), and the count slot
    1 - 1 - ... - 1 equals 2 - m, so the fold needs only the first value in
    order, the sum and the count: all partial aggregates.

    The first value is found one order column at a time, from the last to
    the first (per partition the value at the lowest offset, then per key
    the value of the lowest partition). Each level orders by a single
    primitive column, so every level is a hash aggregate; ordering by a
    struct would force a sort of all input rows.
    """
    order = list(order)
    keys = list(keys)
    level = rows.groupBy(*keys, *order[:-1]).agg(
        F.min_by(F.col(value), F.col(order[-1])).alias("_first"),
        F.sum(value).alias("_sum"),
        F.count(F.lit(1)).alias("_m"),
    )
    for i in range(len(order) - 2, -1, -1):
        level = level.groupBy(*keys, *order[:i]).agg(
            F.min_by("_first", F.col(order[i])).alias("_first"),
            F.sum("_sum").alias("_sum"),
            F.sum("_m").alias("_m"),
        )
    return level.select(
        *keys,
        (2 * F.col("_first") - F.col("_sum")).alias("total"),
        (F.lit(2) - F.col("_m")).cast("bigint").alias("n"),
    )


def ratio(total: str | Column, n: str | Column) -> Column:
    """total / n, null where n is zero."""
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(n) if isinstance(n, str) else n
    return F.try_divide(t, d)


def with_single_row(rows: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a total, a threshold) to every row.

    The one-row side is broadcast and matched on a constant, so each row
    meets exactly that row; nothing is paired beyond it.
    """
    key = "_single_row"
    return rows.withColumn(key, F.lit(1)).join(F.broadcast(single.withColumn(key, F.lit(1))), key).drop(key)
