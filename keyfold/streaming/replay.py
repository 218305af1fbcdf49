"""Replay a stored table as a finite stream, one chunk per micro-batch.

The table is split into chunks in one pass and staged; chunk b is then moved
into the folder the stream watches and the stream processes everything
available before chunk b+1 is released. The file source therefore sees each
chunk as one micro-batch, batch ids follow chunk numbers, and a chunk of any
size is read in parallel from many files. An empty chunk is staged as one
empty file so that it still takes its micro-batch.

Moving a staged folder is a rename, which is atomic on HDFS and local disks;
the stream never sees half a chunk.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyfold.sources import paths, topic

CHUNK = "_chunk"
# How often a running replay stream looks for the next chunk.
POLL_INTERVAL = "50 milliseconds"

PlanBuilder = Callable[[DataFrame], Sequence[DataStreamWriter]]
_PARTITIONS = "spark.sql.shuffle.partitions"


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: the session's shuffle partitions.

    A stream keeps this number for the life of its checkpoint, so it is the
    user's to choose, not derived from the executors present at the start.
    """
    return int(spark.conf.get(_PARTITIONS))


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start queries with ``n`` shuffle (state) partitions; the session keeps its own setting.

    A query copies the session's settings when it starts, and a query that
    resumes from a checkpoint uses the number stored there instead.
    """
    n = default_state_partitions(spark) if n is None else n
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, before)


def start_all(spark: SparkSession, writers: Sequence[DataStreamWriter], n_partitions: int | None = None,
              **trigger) -> list[StreamingQuery]:
    with state_partitions(spark, n_partitions):
        return [w.trigger(**trigger).start() for w in writers]


class Replay:
    """Staged chunks of a table and the folder a stream reads them from."""

    def __init__(self, spark: SparkSession, records: DataFrame, chunk: Column, chunks: int, run_dir: str):
        self.spark = spark
        self.schema = records.schema
        self.chunks = chunks
        self.staging = f"{run_dir}/staging"
        self.input = f"{run_dir}/input"
        records.withColumn(CHUNK, chunk.cast("int")).write.partitionBy(CHUNK).parquet(self.staging)
        expected = {f"{CHUNK}={b}" for b in range(chunks)}
        stray = [d for d in paths.list_dirs(spark, self.staging) if d.rstrip("/").rsplit("/", 1)[-1] not in expected]
        if stray:
            raise ValueError(f"rows outside chunks 0..{chunks - 1} (or with a null chunk) would never be replayed: {stray}")
        empty = spark.createDataFrame([], self.schema)
        for b in range(chunks):
            if not paths.exists(spark, self._staged(b)):
                empty.coalesce(1).write.parquet(self._staged(b))
        paths.mkdirs(spark, self.input)

    def _staged(self, b: int) -> str:
        return f"{self.staging}/{CHUNK}={b}"

    def release(self, b: int) -> None:
        paths.rename(self.spark, self._staged(b), f"{self.input}/chunk_{b:06d}")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.input)


def run_replay(
    spark: SparkSession,
    records: DataFrame,
    chunk: Column,
    chunks: int,
    run_dir: str,
    plan: PlanBuilder,
    restart_after: Sequence[int] = (),
    poll: str = POLL_INTERVAL,
    n_partitions: int | None = None,
) -> None:
    """Replay ``records`` in ``chunks`` micro-batches through the queries ``plan`` builds.

    ``plan`` receives the input stream and returns writers that already carry
    their checkpoint locations. After each chunk in ``restart_after`` the
    queries stop gracefully and new ones resume from the same checkpoints.
    """
    replay = Replay(spark, records, chunk, chunks, run_dir)
    queries: list[StreamingQuery] = []
    try:
        for b in range(chunks):
            if not queries:
                queries = start_all(spark, plan(replay.stream()), n_partitions, processingTime=poll)
            replay.release(b)
            for q in queries:
                q.processAllAvailable()
            if b in restart_after:
                stop_all(queries)
                queries = []
    finally:
        stop_all(queries)


def replay_files(spark: SparkSession, table: str, chunks: int, plan: PlanBuilder, n_partitions: int | None = None) -> None:
    """Replay a stored topic table by its own files, about as many per micro-batch, without copying it.

    For tables of many files, where it does not matter which records share a micro-batch.
    """
    files = len(topic.read_topic_table(spark, table).inputFiles())
    stream = topic.read_topic_table_stream(spark, table, max(1, -(-files // chunks)))
    run_available(spark, plan(stream), n_partitions=n_partitions)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {err}")


def run_available(spark: SparkSession, writers: Sequence[DataStreamWriter], trigger_interval: str | None = None,
                  n_partitions: int | None = None) -> None:
    """Run queries over everything their sources hold now, then stop.

    With no interval the queries use an ``availableNow`` trigger; with one they
    run on that processing-time trigger until all available input is done.
    """
    if not writers:
        return
    if trigger_interval is None:
        queries = start_all(spark, writers, n_partitions, availableNow=True)
        for q in queries:
            q.awaitTermination()
        stop_all(queries)
        return
    queries = start_all(spark, writers, n_partitions, processingTime=trigger_interval)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        stop_all(queries)


def offset_chunks(chunks: int) -> Column:
    """Chunk of a topic record: its offset modulo the number of chunks."""
    return F.pmod(F.col("offset"), F.lit(chunks))
