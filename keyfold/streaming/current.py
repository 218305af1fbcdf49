"""Stored tables kept up to date by a stream: the current row of every key, or every version of it.

Keys fall into a fixed number of buckets. A micro-batch reads and rewrites only
the buckets that its rows belong to; all others stay as they are. Which folder holds
each bucket is said by a small version file per micro-batch, which is moved into
place when everything else is written. So readers see all of a micro-batch or
nothing of it, and one that runs again after it was complete changes nothing.

The newest row of a key wins, whatever the order of arrival: late rows never replace
newer ones, and any split into micro-batches ends in the same table. A history keeps
all rows, as a late one can part a version in two.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.sources import paths

BUCKET = "_bucket"


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of the rows of each key the one that is greatest in ``order``."""
    others = [c for c in rows.columns if c not in keys]
    found = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_newest"))
    return found.select(*keys, *[F.col("_newest")[c].alias(c) for c in others]).select(*rows.columns)


def versions(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Number the versions of each key and say until when each is valid.

    Rows that follow each other in ``order``, whose first column is the time, and are
    equal in ``values`` form one version. Its first row gets ``version``, from 1, and
    ``valid_to``, the time of the next version (null for the last). Both are null in its other rows.
    """
    by_key = Window.partitionBy(*keys).orderBy(*order)
    state = F.struct(*values)
    marked = rows.withColumn("_new", ~state.eqNullSafe(F.lag(state).over(by_key)))
    # Among first rows alone, the next row is the next version.
    among_new = Window.partitionBy(*keys, "_new").orderBy(*order)
    return marked.withColumns({
        "version": F.when(F.col("_new"), F.row_number().over(among_new)),
        "valid_to": F.when(F.col("_new"), F.lead(order[0]).over(among_new)),
    }).drop("_new")


class CurrentTable:
    """A ``foreachBatch`` function that keeps the newest row of every key under ``root``.

    ``schema`` is that of the stream's rows and ``order`` the columns that say which
    of a key's rows is newer; together with the keys they should tell any two rows
    apart. Choose ``buckets`` once, so that the rows of one fit into a task.
    """

    def __init__(self, root: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str], buckets: int = 64):
        self.root, self.schema = root.rstrip("/"), schema
        self.keys, self.order, self.buckets = list(keys), list(order), buckets

    def _version_file(self, batch_id: int) -> str:
        return f"{self.root}/versions/{batch_id:012d}.json"

    def folders(self, spark: SparkSession) -> dict[int, str]:
        """The folder of every bucket that has rows, by the last complete micro-batch."""
        versions = sorted(str(s.getPath().toString()) for s in paths.glob(spark, f"{self.root}/versions/*.json"))
        return {int(b): f for b, f in json.loads(paths.read_text(spark, versions[-1])).items()} if versions else {}

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it stands."""
        return self._read(spark, self.folders(spark).values())

    def _read(self, spark: SparkSession, folders) -> DataFrame:
        full = [f"{self.root}/{f}" for f in folders]
        return spark.read.schema(self.schema).parquet(*full) if full else spark.createDataFrame([], self.schema)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _prepared(self, batch: DataFrame) -> DataFrame:
        """What a micro-batch brings to the table."""
        return newest(batch, self.keys, self.order)

    def _merged(self, rows: DataFrame) -> DataFrame:
        """The new content of buckets, from their rows before and those that came."""
        return newest(rows, [BUCKET, *self.keys], self.order)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if paths.exists(spark, self._version_file(batch_id)):
            return
        changes = self._in_buckets(self._prepared(batch)).persist()
        try:
            touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]
            folders = self.folders(spark)
            if touched:
                before = self._in_buckets(self._read(spark, [folders[b] for b in touched if b in folders]))
                # Dealt out by bucket, each bucket is merged and written by one task.
                merged = self._merged(changes.unionByName(before).repartition(BUCKET))
                written = f"rows/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
                merged.write.partitionBy(BUCKET).parquet(f"{self.root}/{written}")
                folders |= {b: f"{written}/{BUCKET}={b}" for b in touched}
        finally:
            changes.unpersist()
        paths.write_text(spark, self._version_file(batch_id), json.dumps(folders))


class HistoryTable(CurrentTable):
    """A ``foreachBatch`` function that keeps every version of every key under ``root``.

    ``order`` starts with the time from which a row is valid; see :func:`versions`
    for what the columns ``version`` and ``valid_to``, added to ``schema``, hold.
    """

    def __init__(self, root: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str], buckets: int = 64):
        time = schema[order[0]].dataType
        kept = T.StructType([*schema.fields, T.StructField("version", T.IntegerType()), T.StructField("valid_to", time)])
        super().__init__(root, kept, keys, order, buckets)
        self.values = [c for c in schema.names if c not in {*keys, *order}]

    def _prepared(self, batch: DataFrame) -> DataFrame:
        return batch.withColumns({c: F.lit(None).cast(self.schema[c].dataType) for c in ("version", "valid_to")})

    def _merged(self, rows: DataFrame) -> DataFrame:
        return versions(rows, [BUCKET, *self.keys], self.order, self.values)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per version."""
        return super().read(spark).where("version is not null")
