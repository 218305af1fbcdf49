"""Random split of records into parts, e.g. stand-in micro-batches for a replay."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chunk_of(id_columns: Sequence[str], parts: int, seed: int | None = None) -> Column:
    """A chunk number 0..parts-1 drawn from a seeded hash of each record's identity.

    The hash of (seed, id) is uniform and independent of the payload, the
    same seed repeats the split on any partitioning, and no shuffle is needed.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    seed = secrets.randbits(31) if seed is None else int(seed)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_columns])
    return F.pmod(h, F.lit(parts)).cast("int")


def random_split(rows: DataFrame, id_columns: Sequence[str], parts: int = 5, seed: int | None = None,
                 name: str = "chunk") -> DataFrame:
    return rows.withColumn(name, chunk_of(id_columns, parts, seed))
