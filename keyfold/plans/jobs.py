"""A keyed-aggregation job defined once and run on a table or on a stream.

A job has three parts, each an ordinary DataFrame step:

* ``prepare``: stateless projection and flattening of input records,
* ``aggregate``: grouping keys and named measures,
* ``finish``: steps over the aggregated snapshot (seed merge, ratios, further
  aggregates, sorting, top-k).

On a table the three run in sequence. On a stream ``prepare`` and
``aggregate`` form the streaming plan, whose running state Spark keeps in its
state store, and ``finish`` runs on each micro-batch's snapshot. Because both
paths call the same functions, a stream's snapshot after micro-batch t equals
the table job over the records of micro-batches 0..t.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyfold.functions.text import decode_utf8
from keyfold.functions.times import hour_start, utc_hour
from keyfold.operators import aggregates, extract, ranking
from keyfold.sources.topic import RECORD_ID

Step = Callable[[DataFrame], DataFrame]

# How a stored measure merges with a seed or another partial result.
MERGE_RULES = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "min": lambda a, b: F.least(a, b),
    "max": lambda a, b: F.greatest(a, b),
    "distinct sketch": lambda a, b: F.coalesce(F.hll_union(a, b), a, b),
    "quantile sketch": lambda a, b: F.coalesce(F.kll_sketch_merge_double(a, b), a, b),
}

# The same rules over any number of partial results.
MERGE_AGGREGATES = {
    "sum": F.sum, "min": F.min, "max": F.max, "distinct sketch": F.hll_union_agg, "quantile sketch": F.kll_merge_agg_double,
}


@dataclass(frozen=True)
class Measure:
    """A named aggregate and the rule that merges two of its values."""

    name: str
    expr: Callable[[], Column]
    merge: str = "sum"

    def __post_init__(self):
        if self.merge not in MERGE_RULES:
            raise ValueError(f"unknown merge rule {self.merge!r}")


def count_measure(name: str = "n") -> Measure:
    return Measure(name, lambda: F.count(F.lit(1)), "sum")


def sum_measure(column: str, name: str = "total") -> Measure:
    return Measure(name, lambda: F.sum(column), "sum")


@dataclass(frozen=True)
class KeyedJob:
    """A job in three optional parts; a job without measures has no aggregate and keeps no state."""

    name: str
    prepare: Step | None
    keys: tuple[str, ...] = ()
    measures: tuple[Measure, ...] = ()
    finish: Step | None = None
    description: str = field(default="", compare=False)
    # Set when ``finish`` returns a result of bounded size (top-k, one row per
    # hour): each snapshot is then written as that many files, not one per
    # state partition.
    snapshot_files: int | None = None
    # The records ``prepare`` rejects (id columns, raw line, reason), for a
    # quarantine table; None when every record is accepted.
    rejects: Step | None = None

    def __post_init__(self):
        if self.prepare is None and not self.measures and self.finish is None:
            raise ValueError(f"job {self.name!r} has no steps: give prepare, an aggregate or finish")
        if self.keys and not self.measures:
            raise ValueError(f"job {self.name!r}: the aggregate step groups by {self.keys} but has no measure")

    @property
    def has_aggregate(self) -> bool:
        return bool(self.measures)

    # --- the parts -------------------------------------------------------
    def aggregate(self, prepared: DataFrame) -> DataFrame:
        if not self.has_aggregate:
            return prepared
        return prepared.groupBy(*self.keys).agg(*[m.expr().alias(m.name) for m in self.measures])

    def merge_states(self, states: DataFrame) -> DataFrame:
        """One state from those of parts of the input, which may repeat keys."""
        return states.groupBy(*self.keys).agg(*[MERGE_AGGREGATES[m.merge](m.name).alias(m.name) for m in self.measures])

    def merge_seed(self, snapshot: DataFrame, seed: DataFrame | None) -> DataFrame:
        """Add a seed's measures to a snapshot; seed-only keys appear with the seed values."""
        if seed is None:
            return snapshot
        if not self.has_aggregate:
            raise ValueError(f"job {self.name!r} has no aggregate to seed")
        s = seed.select(*self.keys, *[F.col(m.name).alias("_seed_" + m.name) for m in self.measures])
        joined = snapshot.join(s, list(self.keys), "full_outer")
        return joined.select(
            *self.keys,
            *[MERGE_RULES[m.merge](F.col(m.name), F.col("_seed_" + m.name)).alias(m.name) for m in self.measures],
        )

    def finalize(self, snapshot: DataFrame, seed: DataFrame | None = None) -> DataFrame:
        merged = self.merge_seed(snapshot, seed)
        return self.finish(merged) if self.finish else merged

    # --- running it ------------------------------------------------------
    def state(self, records: DataFrame) -> DataFrame:
        """prepare + aggregate; on a stream this is the (stateful, if aggregating) streaming plan."""
        prepared = self.prepare(records) if self.prepare else records
        return self.aggregate(prepared)

    def run(self, records: DataFrame, seed: DataFrame | None = None) -> DataFrame:
        """Run on a table. Streams go through ``keyfold.streaming.runner``."""
        if records.isStreaming:
            raise ValueError("run() takes a table; use keyfold.streaming.runner for a stream")
        return self.finalize(self.state(records), seed)


# --- preparation steps over topic records -------------------------------------
def topic_lines(records: DataFrame) -> DataFrame:
    """Topic records to decoded lines, keeping the record identity."""
    return records.select(*RECORD_ID, decode_utf8("value").alias("line"))


def word_rows(records: DataFrame) -> DataFrame:
    return extract.word_column(_lines_of(records))


def nonempty_word_rows(records: DataFrame) -> DataFrame:
    return word_rows(records).where(F.col("word") != "")


def _lines_of(records: DataFrame) -> DataFrame:
    """Lines of topic records, of scanned text files (text in ``value``), or as given in ``line``."""
    if "line" in records.columns:
        return records
    if records.schema["value"].dataType == StringType():
        return records.withColumnRenamed("value", "line")
    return topic_lines(records)


def _ids_of(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "line"]


def ticket_rows(records: DataFrame) -> DataFrame:
    return extract.tickets(_lines_of(records), [])


def ticket_rejects(records: DataFrame) -> DataFrame:
    lines = _lines_of(records)
    return extract.ticket_rejects(lines, _ids_of(lines))


def pickup_rows(records: DataFrame) -> DataFrame:
    return extract.pickups(_lines_of(records), [])


def pickup_rejects(records: DataFrame) -> DataFrame:
    lines = _lines_of(records)
    return extract.pickup_rejects(lines, _ids_of(lines))


# --- finishing steps -----------------------------------------------------------
def with_mean(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "fare_class", aggregates.ratio("total", "n").alias("mean"), "total", "n"
    )


def busiest_per_hour(snapshot: DataFrame) -> DataFrame:
    best = aggregates.argmax_by(snapshot, ["pickup_hour"], "loc", "n")
    return best.select("pickup_hour", "n", "loc").orderBy("pickup_hour")


def top_words(k: int) -> Step:
    def finish(snapshot: DataFrame) -> DataFrame:
        return ranking.top_k(snapshot, [F.col("n").desc(), F.col("word").asc()], k).select(
            F.col("rank").cast("int"), "word", "n"
        )

    return finish


# --- the workloads -------------------------------------------------------------
WORD_COUNT = KeyedJob(
    "word_count", word_rows, ("word",), (count_measure("n"),),
    description="count of every word over all lines",
)
NONEMPTY_WORD_COUNT = KeyedJob(
    "word_count_nonempty", nonempty_word_rows, ("word",), (count_measure("n"),),
    description="count of every non-empty word",
)
FARE_MEAN = KeyedJob(
    "fare_mean", ticket_rows, ("fare_class",), (sum_measure("amount", "total"), count_measure("n")),
    finish=with_mean, description="mean, sum and count of ticket amounts per fare class",
    rejects=ticket_rejects,
)
FARE_RANGE = KeyedJob(
    "fare_range", ticket_rows, ("fare_class",),
    (Measure("low", lambda: F.min("amount"), "min"), Measure("high", lambda: F.max("amount"), "max"),
     count_measure("n")),
    description="lowest and highest ticket amount and ticket count per fare class", rejects=ticket_rejects,
)
PICKUP_COUNTS = KeyedJob(
    "pickup_counts", pickup_rows, ("pickup_hour", "loc"), (count_measure("n"),),
    description="pickups per hour of day and location", rejects=pickup_rejects,
)
BUSIEST_LOCATION = KeyedJob(
    "busiest_location", pickup_rows, ("pickup_hour", "loc"), (count_measure("n"),),
    finish=busiest_per_hour, description="busiest location per hour of day, sorted by hour",
    snapshot_files=1, rejects=pickup_rejects,
)


def distinct_estimate(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(F.hll_sketch_estimate("sketch").cast("bigint").alias("distinct_words"))


# Buckets (log2) of the distinct-word sketch: about 0.4% relative standard error.
DISTINCT_LG_K = 16

DISTINCT_WORDS = KeyedJob(
    "distinct_words", word_rows, (),
    (Measure("sketch", lambda: F.hll_sketch_agg("word", DISTINCT_LG_K), "distinct sketch"),),
    finish=distinct_estimate, description="estimated number of distinct words", snapshot_files=1,
)


# --- tickets by time and by rank ---------------------------------------------------
def timed_lines(records: DataFrame) -> DataFrame:
    return records.select("timestamp", decode_utf8("value").alias("line"))


def hourly_ticket_rows(records: DataFrame) -> DataFrame:
    rows = extract.tickets(timed_lines(records), ["timestamp"])
    return rows.select(utc_hour("timestamp").alias("hour"), "fare_class", "amount")


# Hours that a window of the moving mean covers.
WINDOW_HOURS = 24


def moving_windows(snapshot: DataFrame) -> DataFrame:
    """Hourly sums to windows that end at each full hour: every hour is part of the next 24."""
    ends = snapshot.select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + WINDOW_HOURS)).alias("end"), "fare_class", "total", "n")
    sums = ends.groupBy("end", "fare_class").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return sums.select(hour_start(F.col("end")).alias("window_end"), "fare_class", aggregates.ratio("total", "n").alias("mean"), "n")


MOVING_FARE_MEAN = KeyedJob(
    "moving_fare_mean", hourly_ticket_rows, ("hour", "fare_class"), (sum_measure("amount", "total"), count_measure("n")),
    finish=moving_windows, description="mean ticket amount per fare class over the 24 hours before every full hour",
    rejects=ticket_rejects,
)

# Items that a level of the quantile sketch keeps: ranks err by less than 0.5% of all values.
QUANTILE_K = 800


def fare_quantile_values(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "fare_class", "n", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95"))


FARE_QUANTILES = KeyedJob(
    "fare_quantiles", ticket_rows, ("fare_class",),
    (Measure("sketch", lambda: F.kll_sketch_agg_double("amount", QUANTILE_K), "quantile sketch"), count_measure("n")),
    finish=fare_quantile_values, description="median and 95th percentile of ticket amounts per fare class, from sketches",
    rejects=ticket_rejects,
)


# --- spells of pickups -------------------------------------------------------------
# Neighbours join up to this gap; ten minutes are one microsecond more.
SPELL_GAP = "599999999 microseconds"


def pickup_spell_rows(records: DataFrame) -> DataFrame:
    rows = extract.pickups(timed_lines(records), ["timestamp"])
    return rows.select("loc", "timestamp", F.session_window("timestamp", SPELL_GAP).alias("spell"))


def spell_bounds(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("loc", "spell_start", "spell_end", "n")


BUSY_SPELLS = KeyedJob(
    "busy_spells", pickup_spell_rows, ("loc", "spell"),
    (Measure("spell_start", lambda: F.min("timestamp"), "min"), Measure("spell_end", lambda: F.max("timestamp"), "max"),
     count_measure("n")),
    finish=spell_bounds, description="per location, runs of pickups less than ten minutes apart", rejects=pickup_rejects,
)


def top_k_words_job(k: int = 3) -> KeyedJob:
    return KeyedJob(
        f"top_{k}_words", word_rows, ("word",), (count_measure("n"),), finish=top_words(k),
        description=f"the {k} most frequent words", snapshot_files=1,
    )
