"""Running frequent items with bounded state.

The state is one frequency sketch, however many different items the stream has
brought. Each micro-batch's own sketch is merged with the one stored by the batch
before it, so the state survives restarts, and a retried micro-batch starts from the
same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import sketches
from keyfold.streaming.snapshots import SnapshotWriter


class RunningFrequentItems:
    """A ``foreachBatch`` function storing the items whose share of all rows so far reaches ``share``."""

    def __init__(self, spark: SparkSession, root: str, item: str, share: float, error: float):
        self.spark, self.item, self.share, self.error = spark, item, share, error
        self.state_writer = SnapshotWriter(f"{root}/state")
        self.report_writer = SnapshotWriter(f"{root}/frequent")

    def state(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.state_writer.folder(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = sketches.frequency_sketch(batch, self.item, self.error)
        if batch_id:
            state = sketches.merge_sketches(state.unionByName(self.state(batch_id - 1)), self.error)
        self.state_writer(state, batch_id)
        self.report_writer(sketches.frequent_items(self.state(batch_id), self.item, self.share, self.error), batch_id)
