"""Per-micro-batch output folders that are safe under retries.

``foreachBatch`` runs at least once per batch id: a batch that fails after
writing part of its output runs again with the same id. Each attempt is written
aside and moved to ``batch_no=<id>`` when it is complete, so that folder holds one
whole snapshot or does not exist, for any reader. A batch that runs again after that
replaces what this writer wrote. After a restart it finds the folder of the process
before; its rows are the same, and it is left as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.sources import paths

BATCH_COLUMN = "batch_no"


class SnapshotWriter:
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``root/batch_no=<id>``.

    ``root`` belongs to one checkpoint: a stream that starts anew needs a new folder.
    """

    def __init__(self, root: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 partitions: int | None = None):
        self.root = root.rstrip("/")
        self.transform = transform
        self.partitions = partitions
        self.made: set[str] = set()

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_COLUMN}={int(batch_id)}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, self.folder(batch_id)
        if folder not in self.made and paths.exists(spark, folder):
            # Only the last micro-batch can run again.
            if paths.exists(spark, self.folder(batch_id + 1)) or not _complete(spark, folder):
                raise FileExistsError(f"{folder} was not written by this stream; give a new stream a new folder")
            return
        out = self.transform(batch) if self.transform else batch
        if self.partitions:
            out = out.coalesce(self.partitions)
        attempt = f"{self.root}/_attempts/{int(batch_id)}-{uuid.uuid4().hex}"
        out.write.parquet(attempt)
        if folder in self.made:
            paths.remove_own(spark, folder)
        paths.rename(spark, attempt, folder)
        self.made.add(folder)


def _complete(spark: SparkSession, folder: str) -> bool:
    return paths.exists(spark, f"{folder}/_SUCCESS")


def complete_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every snapshot, by batch id."""
    named = [(d.rstrip("/").rsplit("/", 1)[-1], d) for d in paths.list_dirs(spark, root)]
    return sorted((int(name.split("=", 1)[1]), d) for name, d in named
                  if name.startswith(BATCH_COLUMN + "=") and _complete(spark, d))


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All complete snapshots with their ``batch_no``."""
    folders = complete_folders(spark, root)
    with_batch = T.StructType([T.StructField(BATCH_COLUMN, T.IntegerType())] + list(schema.fields))
    if not folders:
        return spark.createDataFrame([], with_batch)
    # The folder name carries the batch id; partition discovery reads it back.
    df = spark.read.schema(with_batch).option("basePath", root).parquet(*[f for _, f in folders])
    return df.select(F.col(BATCH_COLUMN).cast("int"), *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_last_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The snapshot of the highest complete batch id (empty if none)."""
    folders = complete_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[-1][1])
