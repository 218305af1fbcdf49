"""Writers that run a ``KeyedJob`` on a stream.

* ``snapshot_writer``: running state in complete mode; every micro-batch
  writes the finished snapshot (seed merged, ratios, arg-max, top-k ...).
* ``update_writer``: running state in update mode; every micro-batch writes
  only the keys it changed.
* ``per_batch_writer``: no running state; each micro-batch is aggregated on
  its own.

Work after the aggregate runs inside ``foreachBatch`` on the snapshot, because
Spark does not chain a second aggregate after a streaming aggregate. A seed is
merged into each snapshot and never enters the state store, so a restart from
the checkpoint cannot count it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from keyfold.plans.jobs import KeyedJob
from keyfold.streaming.snapshots import SnapshotWriter


def snapshot_writer(job: KeyedJob, stream: DataFrame, out_root: str, checkpoint: str,
                    seed: DataFrame | None = None,
                    after: Callable[[DataFrame], DataFrame] | None = None) -> DataStreamWriter:
    def finish(snapshot: DataFrame) -> DataFrame:
        out = job.finalize(snapshot, seed)
        return after(out) if after else out

    if not job.has_aggregate:
        # Nothing is kept between micro-batches: each one's rows are finished on their own.
        return rows_writer(job.state(stream), out_root, checkpoint, finish)
    return (
        job.state(stream).writeStream.outputMode("complete")
        .foreachBatch(SnapshotWriter(out_root, finish, job.snapshot_files))
        .option("checkpointLocation", checkpoint)
    )


def update_writer(job: KeyedJob, stream: DataFrame, out_root: str, checkpoint: str) -> DataStreamWriter:
    return (
        job.state(stream).writeStream.outputMode("update")
        .foreachBatch(SnapshotWriter(out_root))
        .option("checkpointLocation", checkpoint)
    )


def per_batch_writer(job: KeyedJob, stream: DataFrame, out_root: str, checkpoint: str) -> DataStreamWriter:
    return (
        stream.writeStream.outputMode("append")
        .foreachBatch(SnapshotWriter(out_root, job.run))
        .option("checkpointLocation", checkpoint)
    )


def rows_writer(rows: DataFrame, out_root: str, checkpoint: str,
                transform: Callable[[DataFrame], DataFrame] | None = None,
                output_mode: str = "append") -> DataStreamWriter:
    """Each micro-batch's rows (optionally transformed) to its own folder."""
    return (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(SnapshotWriter(out_root, transform))
        .option("checkpointLocation", checkpoint)
    )


def table_writer(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append rows to a Parquet table; the file sink's log makes each record land once."""
    return (
        rows.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )


def quarantine_writer(rejects: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Rejected records of a stream, appended to a quarantine table."""
    return table_writer(rejects, path, checkpoint)


def console_writer(job: KeyedJob, stream: DataFrame, checkpoint: str, num_rows: int = 10,
                   seed: DataFrame | None = None) -> DataStreamWriter:
    """Print the first ``num_rows`` rows of every finished snapshot (for watching a job).

    The snapshot is computed in full; only the printout is truncated.
    """

    def show(snapshot: DataFrame, batch_id: int) -> None:
        out = job.finalize(snapshot, seed).persist()
        try:
            print(f"-------- batch {batch_id}: {out.count()} rows --------")
            out.show(num_rows, truncate=False)
        finally:
            out.unpersist()

    return (
        job.state(stream).writeStream.outputMode("complete")
        .foreachBatch(show).option("checkpointLocation", checkpoint)
    )


def batch_function_writer(rows: DataFrame, fn: Callable[[DataFrame], DataFrame], out_root: str,
                          checkpoint: str, output_mode: str = "append") -> DataStreamWriter:
    """Apply a whole-batch function ``DataFrame -> DataFrame`` on every micro-batch and store its result."""
    return rows_writer(rows, out_root, checkpoint, fn, output_mode)
