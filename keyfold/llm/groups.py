"""Joins of rows with results of their groups, where one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is large if it holds more than this fraction (one in so many) of all rows.
LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its number of rows, ``size``.

    Of ``n_rows`` rows fewer than LARGE_GROUPS groups can be large. These are
    broadcast and their rows stay where they are; only rows of other groups are
    shuffled. Rows without a key are left out, and ``size`` is kept.
    """
    large = F.col("size") * LARGE_GROUPS > n_rows
    in_large = rows.join(F.broadcast(groups.where(large)), key)
    others = rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti")
    return in_large.unionByName(others.join(groups.where(~large), key))
