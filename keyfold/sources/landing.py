"""Landed text files: lines of CSV or text files that arrive in dated folders.

Two forms are supported: a table with one row per line (path, line_no, value),
as a line-oriented landing process stores them, and the files themselves, read
with Spark's text source and numbered per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.text import encode_utf8, rstrip_whitespace
from keyfold.sources import paths

LANDING_COLUMNS = ["path", "line_no", "value"]


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LANDING_COLUMNS)


def under_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of every file whose path starts with ``folder`` (a plain prefix, not a pattern)."""
    return lines.where(F.startswith(F.col("path"), F.lit(folder)))


def kind_folder(kind: str) -> str:
    """The landing prefix of one kind of file: tickets, pickups or notes."""
    return f"landing/{kind}/"


# Most per-split rows (file path and two numbers each) that are broadcast when
# numbering lines; beyond this the join is left to a shuffle.
MAX_BROADCAST_SPLITS = 200_000


def scan_text_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Read every file whose path under ``root`` starts with ``folder`` as plain lines, numbered per file.

    CSV files are read as text too, so quotes and commas are left alone. The
    result has ``path`` relative to ``root``, a 1-based ``line_no`` and the
    line without its line break (only ``\\n`` ends a line, so a carriage
    return stays part of its line).

    Spark splits large files into several input splits, each read in order by
    one task. A line's number is its position inside its split plus the
    number of lines in the earlier splits of the same file. Those offsets come
    from an aggregate with one row per split; when the number of splits is
    known to be small (files plus bytes / split size) that table is broadcast
    and the lines themselves are never shuffled.
    """
    base = paths.qualified(spark, root).rstrip("/") + "/"
    # A prefix that is not a whole folder name matches every path starting with it.
    target = base + folder + ("*" if folder and not folder.endswith("/") else "")
    if not paths.glob(spark, target):
        return spark.createDataFrame([], "path string, line_no bigint, value string")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(target)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    # Rows of one split are consecutive in one task, so their ids are consecutive.
    splits = raw.groupBy("_file", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    files, size = paths.content_summary(spark, target)
    split_bytes = int(spark.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")) or 1
    if files + size // split_bytes <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    # File paths are reported URI-encoded; a literal '+' must survive decoding.
    decoded = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    return raw.join(splits, ["_file", "_split"]).select(
        F.substr(decoded, F.lit(len(base) + 1)).alias("path"),
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "value",
    )


def payloads(lines: DataFrame) -> DataFrame:
    """Landed lines to message payloads: trailing white space removed, UTF-8 bytes."""
    return lines.select("path", "line_no", encode_utf8(rstrip_whitespace("value")).alias("value"))
