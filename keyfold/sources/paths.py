"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores).

Listing and renaming go through the Hadoop FileSystem of the running session,
so the same code serves a laptop and a cluster with a shared checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports file paths."""
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def glob(spark: SparkSession, pattern: str) -> list:
    """Hadoop file statuses matching a path or glob pattern (empty when none match)."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    return list(found) if found is not None else []


def content_summary(spark: SparkSession, pattern: str) -> tuple[int, int]:
    """(number of files, total bytes) under every path matching ``pattern``."""
    files = size = 0
    for status in glob(spark, pattern):
        _, fs = _fs(spark, str(status.getPath().toString()))
        summary = fs.getContentSummary(status.getPath())
        files += int(summary.getFileCount())
        size += int(summary.getLength())
    return files, size


def copy_from_local(spark: SparkSession, local_file: str, dst: str) -> None:
    """Copy a file from the driver's disk to a (shared) path."""
    jvm = spark.sparkContext._jvm
    d, fs = _fs(spark, dst)
    fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(local_file), d)


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Child folders of ``path`` (full paths), or an empty list if it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder written by this library into place (atomic on HDFS and local disks)."""
    s, fs = _fs(spark, src)
    d, _ = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote since it started; never one that it was given or found."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears at ``path`` only when it is complete."""
    unfinished = f"{path}.{uuid.uuid4().hex}"
    p, fs = _fs(spark, unfinished)
    out = fs.create(p)
    out.write(bytearray(text.encode()))
    out.close()
    rename(spark, unfinished, path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    p, fs = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def work_area(spark: SparkSession) -> str:
    """The shared folder for checkpoints, replay input and snapshots.

    It is the cluster's ``spark.checkpoint.dir``. A local session without one
    gets a fresh folder of its own; a cluster session without one is an error,
    because executors cannot share a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="keyfold-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the work area."""
    return f"{work_area(spark)}/keyfold/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the work area."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_area(spark))
