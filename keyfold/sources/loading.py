"""Landed files loaded once each into typed tables.

A load takes the lines of files that no earlier load has taken, parses them by the
kind of their file and writes accepted and rejected lines in one pass. A list of the
load's files with their numbers of lines is written last. It is what makes a load
count: tables, quarantine and list are read from loads that have it, so they always
agree, and what an interrupted load has left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.records import with_pickup_fields, with_ticket_fields
from keyfold.functions.text import field, split_literal
from keyfold.sources import paths

KINDS = ("tickets", "pickups", "notes")
REJECTED = "rejected"
_LINE = "path string, line_no bigint"
TABLES = {
    "tickets": f"{_LINE}, fare_class string, amount double",
    "pickups": f"{_LINE}, pickup_hour int, loc string",
    "notes": f"{_LINE}, line string",
    REJECTED: f"{_LINE}, line string, reason string",
}
FILES = "path string, kind string, lines bigint, loaded bigint, rejected bigint"


def parsed(lines: DataFrame) -> DataFrame:
    """Lines of landed files with the fields of their kind and ``part``, the table that they belong to.

    A file's kind is its second folder. A line that breaks the rule of its kind, or
    whose file is of no known kind, is rejected.
    """
    kind = field(split_literal("path", "/"), 1)
    rows = lines.select("path", "line_no", F.col("value").alias("line"), kind.alias("kind"))

    def only(of: str):
        return F.when(F.col("kind") == of, F.col("line"))

    tickets = with_ticket_fields(rows.withColumn("ticket", only("tickets")), "ticket").withColumnRenamed("reason", "ticket_reason")
    both = with_pickup_fields(tickets.withColumn("pickup", only("pickups")), "pickup")
    reason = (
        F.when(F.col("kind") == "tickets", F.col("ticket_reason"))
        .when(F.col("kind") == "pickups", F.col("reason"))
        .when(F.coalesce(F.col("kind") != "notes", F.lit(True)), F.lit("unknown kind of file")))
    return both.withColumn("reason", reason).select(
        "path", "line_no", "kind", "fare_class", "amount", "pickup_hour", "loc",
        # The text is kept where a table needs it.
        F.when(F.col("reason").isNotNull() | (F.col("kind") == "notes"), F.col("line")).alias("line"), "reason",
        F.when(F.col("reason").isNull(), F.col("kind")).otherwise(F.lit(REJECTED)).alias("part"))


class LandedTables:
    """The tables under one folder; one load at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _complete(self, what: str) -> list[str]:
        """Folder ``what`` of every complete load that has it."""
        loads = [d for d in paths.list_dirs(self.spark, f"{self.root}/loads") if paths.exists(self.spark, f"{d}/files/_SUCCESS")]
        return [f"{d}/{what}" for d in loads if paths.exists(self.spark, f"{d}/{what}")]

    def _read(self, what: str, schema: str) -> DataFrame:
        found = self._complete(what)
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def table(self, name: str) -> DataFrame:
        """All loaded lines of a kind, or the rejected ones with their reasons."""
        return self._read(f"rows/part={name}", TABLES[name])

    def files(self) -> DataFrame:
        """One row per loaded file: its kind and how many of its lines were loaded and rejected."""
        return self._read("files", FILES)

    def load(self, lines: DataFrame) -> None:
        """Load the files of ``lines`` (path, line_no, value) that are new.

        All lines of a file must be there: a file is never taken up again.
        """
        load = f"{self.root}/loads/{len(paths.list_dirs(self.spark, f'{self.root}/loads')):06d}-{uuid.uuid4().hex[:12]}"
        new = lines.join(self.files().select("path"), "path", "left_anti")
        parsed(new).write.partitionBy("part").parquet(f"{load}/rows")
        if not paths.list_dirs(self.spark, f"{load}/rows"):
            return
        rows = self.spark.read.schema("path string, kind string, part string").parquet(f"{load}/rows")
        rejected = F.count_if(F.col("part") == REJECTED)
        report = rows.groupBy("path", "kind").agg(
            F.count("*").alias("lines"), (F.count("*") - rejected).alias("loaded"), rejected.alias("rejected"))
        report.write.parquet(f"{load}/files")
