"""Few large files per day in place of the many small ones that a stream leaves in its table.

The stream's own files are never touched. Their records are written anew by day, and
one small file, moved into place last, says which files hold each day and which of the
stream's files are thereby replaced. Readers go by it and add files that came since,
so they see every record once, also while a run is under way or after one that stopped.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.times import utc_day
from keyfold.sources import paths

# Bytes aimed at per file. What a day will take is estimated from its share of the small
# files, so this leaves room on both sides: files stay between 128 MB and 1 GB.
FILE_BYTES = 400 << 20


class CompactTable:
    """The topic records that a stream appends to the folder ``source``, kept by UTC day under ``root``."""

    def __init__(self, source: str, root: str, schema: T.StructType, file_bytes: int = FILE_BYTES):
        self.source, self.root, self.schema, self.file_bytes = source, root.rstrip("/"), schema, file_bytes

    def _version(self, spark: SparkSession) -> tuple[int, dict]:
        files = sorted(str(s.getPath().toString()) for s in paths.glob(spark, f"{self.root}/versions/*.json"))
        if not files:
            return -1, {"replaced": [], "days": {}}
        return int(files[-1].rsplit("/", 1)[1].removesuffix(".json")), json.loads(paths.read_text(spark, files[-1]))

    def _read(self, spark: SparkSession, files: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*files) if files else spark.createDataFrame([], self.schema)

    def _appended(self, spark: SparkSession) -> list[str]:
        """The stream's files; Spark leaves out those of micro-batches that did not complete."""
        return spark.read.schema(self.schema).parquet(self.source).inputFiles()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record once."""
        _, version = self._version(spark)
        new = sorted(set(self._appended(spark)) - set(version["replaced"]))
        return self._read(spark, [f for files in version["days"].values() for f in files] + new)

    def compact(self, spark: SparkSession) -> list[str]:
        """Rewrite the days that have new files; returns these days."""
        number, version = self._version(spark)
        appended = self._appended(spark)
        new = sorted(set(appended) - set(version["replaced"]))
        if not new:
            return []
        day = utc_day("timestamp").cast("string")
        touched = [r[0] for r in self._read(spark, new).select(day).distinct().collect()]
        old = [f for d in touched for f in version["days"].get(d, [])]
        rows = self._read(spark, new + old).withColumn("_day", day)
        weight = F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + 32)
        weights = {r[0]: r[1] for r in rows.groupBy("_day").agg(weight).collect()}
        size = sum(s.getLen() for f in new + old for s in paths.glob(spark, f)) / max(1, sum(weights.values()))
        parts = {d: int(w * size // self.file_bytes) + 1 for d, w in weights.items()}
        of_day = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("_day")]
        written = f"{self.root}/days/{uuid.uuid4().hex}"
        # Each part of a day goes to one task and has its own folder, so it is one file.
        rows.withColumn("_part", F.pmod(F.xxhash64("topic", "partition", "offset"), of_day)).repartition(
            sum(parts.values()), "_day", "_part").write.partitionBy("_day", "_part").parquet(written)
        days = dict(version["days"])
        for d in parts:
            days[d] = [str(s.getPath().toString()) for s in paths.glob(spark, f"{written}/_day={d}/*/*.parquet")]
        paths.write_text(spark, f"{self.root}/versions/{number + 1:012d}.json", json.dumps({"replaced": appended, "days": days}))
        return sorted(parts)

    def report(self, spark: SparkSession) -> DataFrame:
        """Per UTC day the number of records and of the files that hold them."""
        rows = self.read(spark).select(utc_day("timestamp").alias("day"), F.input_file_name().alias("file"))
        by_file = rows.groupBy("day", "file").agg(F.count("*").alias("n"))
        return by_file.groupBy("day").agg(F.sum("n").alias("records"), F.count("*").alias("files"))
