"""Stored counts whose rejected records can be taken up again when a rule is mended.

Counts and quarantine are stored side by side. A repair reads the quarantine only,
writes new counts and what is left of the quarantine, and then one small file that
names both. So every record is either counted or in quarantine, whenever a reader
looks and wherever a run stops, and a second repair finds nothing left to add.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.extract import aggregate_with_quarantine
from keyfold.sources import paths


class StoredCounts:
    """Numbers of records by ``keys`` under ``root``, with the records that could not be counted."""

    def __init__(self, root: str, keys: Sequence[str]):
        self.root, self.keys = root.rstrip("/"), list(keys)

    def start(self, parsed: DataFrame, id_columns: Sequence[str]) -> None:
        """Count the accepted rows of ``parsed`` (``reason`` is null) and store the others, in one scan."""
        quarantine = self._new_folder("quarantine")
        counts = aggregate_with_quarantine(
            parsed, self.keys, {"n": F.count("*")}, list(id_columns), f"{self.root}/{quarantine}")
        self._store(counts.withColumn("repaired", F.lit(0).cast("bigint")), quarantine, 0)

    def repair(self, spark: SparkSession, mend: Callable[[DataFrame], DataFrame]) -> int:
        """Count quarantined records that can be read now; returns their number.

        ``mend`` takes the quarantine and adds the keys and a boolean ``readable``.
        """
        paths.ensure_checkpoint_dir(spark)
        stored = self.quarantine(spark)
        tried = mend(stored).checkpoint()
        added = tried.where("readable").groupBy(*self.keys).agg(F.count("*").alias("n")).withColumn("repaired", F.col("n"))
        number = tried.where("readable").count()
        if number:
            counts = self.counts(spark).unionByName(added).groupBy(*self.keys).agg(
                F.sum("n").alias("n"), F.sum("repaired").alias("repaired"))
            quarantine = self._new_folder("quarantine")
            tried.where("readable is not true").select(stored.columns).write.parquet(f"{self.root}/{quarantine}")
            self._store(counts, quarantine, self._versions(spark)[-1][0] + 1)
        return number

    def counts(self, spark: SparkSession) -> DataFrame:
        """The keys, ``n`` (all counted records) and ``repaired`` (those that came from the quarantine)."""
        return spark.read.parquet(f"{self.root}/{self._current(spark)['counts']}")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Records that are not counted."""
        return spark.read.parquet(f"{self.root}/{self._current(spark)['quarantine']}")

    def _new_folder(self, kind: str) -> str:
        return f"{kind}/{uuid.uuid4().hex}"

    def _store(self, counts: DataFrame, quarantine: str, version: int) -> None:
        folder = self._new_folder("counts")
        counts.write.parquet(f"{self.root}/{folder}")
        paths.write_text(counts.sparkSession, f"{self.root}/versions/{version:012d}.json",
                         json.dumps({"counts": folder, "quarantine": quarantine}))

    def _versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        files = [str(s.getPath().toString()) for s in paths.glob(spark, f"{self.root}/versions/*.json")]
        return sorted((int(f.rsplit("/", 1)[1].removesuffix(".json")), f) for f in files)

    def _current(self, spark: SparkSession) -> dict[str, str]:
        return json.loads(paths.read_text(spark, self._versions(spark)[-1][1]))
