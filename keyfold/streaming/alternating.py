"""Subtractive running state: s(t) = d(t) - s(t-1), slot by slot.

d(t) is a micro-batch's ordered difference per key, (0, 0) for a key without
rows in it, so an idle key flips its sign on every batch. The previous
micro-batch's snapshot is the state: each batch reads it (one row per key),
joins it with its own d(t) and writes s(t) under its batch id, which keeps a
retried batch harmless and handles idle keys without any per-key callback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators import aggregates
from keyfold.streaming.snapshots import SnapshotWriter


class AlternatingState:
    """A ``foreachBatch`` function keeping s(t) = d(t) - s(t-1) per key."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], value: str,
                 order: Sequence[str], key_schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.value = value
        self.order = list(order)
        self.schema = T.StructType(list(key_schema.fields) + [
            T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType())])
        self.writer = SnapshotWriter(self.root)

    def previous(self, batch_id: int) -> DataFrame:
        # Batch ids are consecutive, so the state is in the folder just before.
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.writer.folder(batch_id - 1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        d = aggregates.ordered_difference(batch, self.keys, self.value, self.order)
        prev = self.previous(batch_id).select(
            *self.keys, F.col("total").alias("_pt"), F.col("n").alias("_pn"))
        state = d.join(prev, self.keys, "full_outer").select(
            *self.keys,
            (F.coalesce(F.col("total"), F.lit(0.0)) - F.coalesce(F.col("_pt"), F.lit(0.0))).alias("total"),
            (F.coalesce(F.col("n"), F.lit(0)) - F.coalesce(F.col("_pn"), F.lit(0))).cast("bigint").alias("n"),
        )
        self.writer(state, batch_id)
