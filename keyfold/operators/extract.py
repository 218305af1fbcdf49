"""Text lines to typed rows, with rejected lines set aside instead of failing the job.

Every function takes a DataFrame with a ``line`` column (plus any identifying
columns, which are carried through) and returns one parsed DataFrame. The
accepted and rejected sides are filters of that one projection, so a record
lands on exactly one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.records import with_hour_of_day, with_pickup_fields, with_ticket_fields, words
from keyfold.functions.text import field, split_literal
from keyfold.sources.paths import ensure_checkpoint_dir


def parse_tickets(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds flight, fare_class, amount and reason (null when accepted)."""
    return with_ticket_fields(lines, line_col)


def parse_pickups(lines: DataFrame, line_col: str = "line", quote_aware: bool = False) -> DataFrame:
    """Adds clock, pickup_hour, loc and reason (null when accepted)."""
    return with_pickup_fields(lines, line_col, quote_aware)


def accepted(parsed: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """Accepted rows. With ``strict`` the job fails at the first rejected record
    instead (the check runs inside the same scan, with no extra pass)."""
    if strict:
        # A predicate is always evaluated, so the check cannot be pruned away.
        check = F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit("rejected record: "), F.col("reason")))).otherwise(F.lit(True))
        return parsed.where(check).select(*columns)
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame, id_columns: list[str], line_col: str = "line") -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*id_columns, line_col, "reason")


def tickets(lines: DataFrame, id_columns: list[str], line_col: str = "line", strict: bool = False) -> DataFrame:
    """Accepted ticket rows: id columns, fare_class, amount (``strict``: fail on a bad record)."""
    return accepted(parse_tickets(lines, line_col), [*id_columns, "fare_class", "amount"], strict)


def pickups(lines: DataFrame, id_columns: list[str], line_col: str = "line", strict: bool = False,
            quote_aware: bool = False) -> DataFrame:
    """Accepted pickup rows: id columns, pickup_hour, loc (``strict``: fail on a bad record;
    ``quote_aware``: read the address as a quoted CSV field)."""
    return accepted(parse_pickups(lines, line_col, quote_aware), [*id_columns, "pickup_hour", "loc"], strict)


def ticket_rejects(lines: DataFrame, id_columns: list[str], line_col: str = "line") -> DataFrame:
    return rejected(parse_tickets(lines, line_col), id_columns, line_col)


def pickup_rejects(lines: DataFrame, id_columns: list[str], line_col: str = "line") -> DataFrame:
    return rejected(parse_pickups(lines, line_col), id_columns, line_col)


def tokens(lines: DataFrame, id_columns: list[str], line_col: str = "line") -> DataFrame:
    """One row per word piece with its 0-based position; null lines give no rows."""
    return lines.select(*id_columns, F.posexplode(words(line_col)).alias("pos", "word"))


def word_column(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Just the words, for counting (no positions, no ids)."""
    return lines.select(F.explode(words(line_col)).alias("word"))


def clock_hours(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each distinct clock text (field 1 of lines with two or more fields) and its hour of day."""
    parts = split_literal(line_col, ",")
    clocks = lines.where(F.size(parts) >= 2).select(field(parts, 1).alias("clock")).distinct()
    return with_hour_of_day(clocks, "clock", "pickup_hour")


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Store rejected records in a new table at ``path`` and return that table."""
    rejects.write.parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def aggregate_with_quarantine(parsed: DataFrame, keys: list[str], measures: dict, id_columns: list[str],
                              quarantine_path: str, line_col: str = "line") -> DataFrame:
    """Aggregate accepted rows by ``keys`` and write rejected rows to quarantine, in one scan.

    One aggregate groups every row either by its key (accepted rows, combined
    map-side as usual) or by the rejected record itself (rare, one group
    each). The small result is checkpointed once; the quarantine is written
    from it and the aggregate is returned from it, so the input is read once.
    """
    ok = F.col("reason").isNull()
    grouped = parsed.groupBy(
        F.when(ok, F.struct(*keys)).alias("_key"),
        F.when(~ok, F.struct(*id_columns, F.col(line_col).alias("line"), "reason")).alias("_reject"),
    ).agg(*[expr.alias(name) for name, expr in measures.items()])
    ensure_checkpoint_dir(parsed.sparkSession)
    both = grouped.checkpoint(eager=True)
    quarantine(both.where(F.col("_reject").isNotNull()).select("_reject.*"), quarantine_path)
    return both.where(F.col("_key").isNotNull()).select("_key.*", *measures)
