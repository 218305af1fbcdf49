"""Audits of stored topics: offsets without a record, records sent again, unreadable values, late records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets of a topic partition that one task compares.
RANGE = 1_000_000


def partition_audit(records: DataFrame, offsets: int = RANGE) -> DataFrame:
    """One row per topic partition of ``records`` (topic, partition, offset, value).

    Each offset occurs once per partition. A record counts as ``resent`` if its value,
    neither null nor empty, equals that of the record at the offset just before.

    Neighbours are compared within ranges of ``offsets``, so no task gets a whole
    partition. The last record of a range also goes to the next one, where its
    successor is, and is counted only in its own. Values travel as digests.
    """
    value, own = F.col("value"), F.floor(F.col("offset") / offsets)
    last = F.col("offset") % offsets == offsets - 1
    ranges = F.when(last, F.array(own, own + 1)).otherwise(F.array(own))
    rows = records.select(
        "topic", "partition", "offset", value.isNull().alias("null"), (F.octet_length(value) == 0).alias("empty"),
        (~F.is_valid_utf8(value.cast("string"))).alias("broken"), own.alias("own"), F.unhex(F.sha2(value, 256)).alias("digest"),
        F.explode(ranges).alias("range"))
    order = Window.partitionBy("topic", "partition", "range").orderBy("offset")
    again = (F.lag("offset").over(order) == F.col("offset") - 1) & (F.lag("digest").over(order) == F.col("digest")) & ~F.col("empty")
    compared = rows.withColumn("resent", again).where(F.col("range") == F.col("own"))
    return compared.groupBy("topic", "partition").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"), F.count_if("null").alias("null_values"),
        F.count_if("empty").alias("empty_values"), F.count_if("broken").alias("not_utf8"), F.count_if("resent").alias("resent"))


def late_records(records: DataFrame, limits: Sequence[int], offsets: int = RANGE) -> DataFrame:
    """For each topic of ``records`` (topic, partition, offset, timestamp) how many are later than each limit.

    A record is late by the time between it and the newest record at a lower offset of
    its partition. Returns ``topic``, ``limit_minutes``, ``records`` (of the topic) and
    ``late`` (those late by more than the limit).

    Records are compared within ranges of ``offsets``, so no task gets a whole
    partition; the newest time of all ranges before comes from one row per range.
    """
    place = ["topic", "partition"]
    rows = records.select(
        *place, "offset", F.floor(F.col("offset") / offsets).alias("range"), F.unix_micros("timestamp").alias("at"))
    before = Window.partitionBy(*place).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*place, "range").agg(F.max("at").alias("newest")).select(
        *place, "range", F.max("newest").over(before).alias("carried"))
    lower = Window.partitionBy(*place, "range").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("at").over(lower), "carried")
    delays = rows.join(carried, [*place, "range"]).select("topic", (newest - F.col("at")).alias("delay"))
    counts = [F.struct(F.lit(m).alias("limit_minutes"), F.count_if(F.col("delay") > m * 60_000_000).alias("late")) for m in limits]
    found = delays.groupBy("topic").agg(F.count("*").alias("records"), F.array(*counts).alias("limits"))
    return found.select("topic", "records", F.inline("limits")).select("topic", "limit_minutes", "records", "late")
