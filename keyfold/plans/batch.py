"""Batch queries over the stored tables of a data folder.

Every function takes the session and the folder holding the tables, reads the
whole tables it needs and returns a DataFrame that the caller collects or
writes. Most are lazy; jobs that must also write a quarantine table, or that
number a global order, run that part when called and checkpoint a small
intermediate so the input is read once. Parameters with defaults are the
knobs a user would change.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.records import with_unmarked_hours
from keyfold.functions.text import UNICODE_WHITESPACE, decode_utf8
from keyfold.functions.times import utc_day
from keyfold.operators import aggregates, audit, extract, ranking, sketches, split, user_functions
from keyfold.operators.recount import StoredCounts
from keyfold.plans import jobs
from keyfold.plans.tables import PICKUP_FEED, TICKET_FEED, TICKET_TOPIC, WORD_FEED, landing_table, topic_table
from keyfold.sources import landing, topic
from keyfold.sources.loading import LandedTables
from keyfold.sources.paths import new_run_dir

ID = topic.RECORD_ID


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return topic.decoded_lines(topic_table(spark, data_dir, name))


def _quarantine_dir(spark: SparkSession, name: str, quarantine_dir: str | None) -> str:
    return quarantine_dir or new_run_dir(spark, name) + "/quarantine"


# --- words ---------------------------------------------------------------------
def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word piece of every word-topic line, with its 0-based position."""
    return extract.tokens(_lines(spark, data_dir, WORD_FEED), ID)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word (empty pieces included) over the word topic."""
    return jobs.WORD_COUNT.run(topic_table(spark, data_dir, WORD_FEED))


def word_count_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-empty word over the word topic."""
    return jobs.NONEMPTY_WORD_COUNT.run(topic_table(spark, data_dir, WORD_FEED))


def top_k_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent words: rank, word, n; ties go to the smaller word."""
    return jobs.top_k_words_job(k).run(topic_table(spark, data_dir, WORD_FEED))


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word count in one global order (n descending, then word) with its position."""
    counts = word_count(spark, data_dir)
    ordered = ranking.numbered(counts, [F.col("n").desc(), F.col("word").asc()], "pos")
    return ordered.select("pos", "word", "n")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-topic records as text lines: key dropped, payload decoded as UTF-8."""
    return _lines(spark, data_dir, WORD_FEED)


# --- tickets -------------------------------------------------------------------
def ticket_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ticket records as typed rows: fare class and amount."""
    return extract.tickets(_lines(spark, data_dir, TICKET_FEED), ID)


def ticket_quarantine(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The table of ticket records the rule rejects, written with the raw line and the failed check."""
    return extract.quarantine(extract.ticket_rejects(_lines(spark, data_dir, TICKET_FEED), ID),
                              _quarantine_dir(spark, "ticket_quarantine", quarantine_dir))


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted ticket as a keyed (amount, 1) pair."""
    return ticket_extract(spark, data_dir).withColumn("one", F.lit(1).cast("bigint"))


def keyed_mean(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Mean amount and count per fare class; rejected records go to quarantine in the same scan."""
    parsed = extract.parse_tickets(_lines(spark, data_dir, TICKET_FEED))
    sums = extract.aggregate_with_quarantine(
        parsed, ["fare_class"], {"total": F.sum("amount"), "n": F.count(F.lit(1))}, ID,
        _quarantine_dir(spark, "keyed_mean", quarantine_dir))
    return sums.select("fare_class", aggregates.ratio("total", "n").alias("mean"), "n")


def _fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare class and amount of accepted tickets; reads nothing but the payload."""
    return extract.tickets(_lines(spark, data_dir, TICKET_FEED).select("line"), [])


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per fare class."""
    return aggregates.sum_by(_fares(spark, data_dir), ["fare_class"], "amount", "total")


def multi_measure_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count, lowest and highest amount per fare class in one pass."""
    return aggregates.measures_by(
        _fares(spark, data_dir), ["fare_class"],
        {"total": F.sum("amount"), "n": F.count(F.lit(1)), "low": F.min("amount"), "high": F.max("amount")},
    )


def argmax_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fare class, the flight with most tickets (ties to the greatest flight text)."""
    rows = extract.accepted(extract.parse_tickets(_lines(spark, data_dir, TICKET_FEED).select("line")), ["fare_class", "flight"])
    counts = aggregates.count_by(rows, ["fare_class", "flight"])
    return aggregates.argmax_by(counts, ["fare_class"], "flight").select("fare_class", "n", "flight")


def ordered_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fare class, amounts folded by subtraction in (partition, offset) order: total, n."""
    return aggregates.ordered_difference(
        ticket_extract(spark, data_dir), ["fare_class"], "amount", ["partition", "offset"]
    )


def difference_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of the two slots of the ordered subtraction fold; null when the count slot is 0."""
    d = ordered_difference(spark, data_dir)
    return d.select("fare_class", aggregates.ratio("total", "n").alias("ratio"), "n")


def take_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n ticket records in partition and offset order, decoded but not parsed."""
    records = topic_table(spark, data_dir, TICKET_FEED)
    first = ranking.take(records, [F.col("partition"), F.col("offset")], n)
    return first.select("partition", "offset", decode_utf8("value").alias("line"))


def split_batches(spark: SparkSession, data_dir: str, parts: int = 5, seed: int | None = 7) -> DataFrame:
    """Each ticket record assigned at random to one of ``parts`` chunks (repeatable per seed)."""
    records = topic_table(spark, data_dir, TICKET_FEED).select(*ID)
    return split.random_split(records, ID, parts, seed, "chunk")


def topic_read_from_offsets(spark: SparkSession, data_dir: str,
                            start: topic.StartingOffsets = "earliest", name: str = TICKET_TOPIC) -> DataFrame:
    """Records of the named topic from a starting position: earliest, latest or offsets per partition."""
    return topic.from_offsets(topic.subscribe(topic_table(spark, data_dir, TICKET_FEED), name), start)


# --- pickups -------------------------------------------------------------------
def pickup_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted pickup records as typed rows: hour of day and location."""
    return extract.pickups(_lines(spark, data_dir, PICKUP_FEED), ID)


def pickup_quarantine(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The table of pickup records the rule rejects, written with the raw line and the failed check."""
    return extract.quarantine(extract.pickup_rejects(_lines(spark, data_dir, PICKUP_FEED), ID),
                              _quarantine_dir(spark, "pickup_quarantine", quarantine_dir))


def clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct clock text of the pickup lines and its hour of day."""
    return extract.clock_hours(_lines(spark, data_dir, PICKUP_FEED))


def count_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per (hour of day, location)."""
    return jobs.PICKUP_COUNTS.run(_lines(spark, data_dir, PICKUP_FEED).select("line")).select("pickup_hour", "loc", "n")


def busiest_location_per_hour(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per hour of day the location with most pickups, sorted by hour; rejects go to quarantine."""
    parsed = extract.parse_pickups(_lines(spark, data_dir, PICKUP_FEED))
    counts = extract.aggregate_with_quarantine(
        parsed, ["pickup_hour", "loc"], {"n": F.count(F.lit(1))}, ID,
        _quarantine_dir(spark, "busiest_location_per_hour", quarantine_dir))
    return jobs.busiest_per_hour(counts)


# --- landed files and messages ----------------------------------------------------
def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines as message payloads: trailing white space removed, UTF-8 bytes."""
    return landing.payloads(landing_table(spark, data_dir))


def landed_lines(spark: SparkSession, data_dir: str, folder: str = "landing/") -> DataFrame:
    """Stored landed lines of every file under a folder prefix."""
    return landing.under_folder(landing_table(spark, data_dir), folder)


def load_landed_files(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load landed files that ``store`` does not have yet into its typed tables; every loaded file with its numbers of lines.

    Without ``store`` the tables go to a new folder in the work area.
    """
    tables = LandedTables(spark, store or new_run_dir(spark, "load_landed_files"))
    tables.load(landing_table(spark, data_dir))
    return tables.files()


# --- words by day, and topics as a whole --------------------------------------------
def daily_words(records: DataFrame) -> DataFrame:
    """The words of a topic with their UTC day."""
    lines = records.select(utc_day("timestamp").alias("day"), decode_utf8("value").alias("line"))
    return extract.tokens(lines, ["day"]).select("day", "word")


def trending_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every day the k words used more often than the day before, by how much.

    Days after one without any words are left out.
    """
    records = topic_table(spark, data_dir, WORD_FEED)
    counts = aggregates.count_by(daily_words(records), ["day", "word"])
    by_day = Window.partitionBy("word").orderBy("day")
    before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("n").over(by_day))
    grown = counts.withColumn("growth", F.col("n") - F.coalesce(before, F.lit(0))).where("growth > 0")
    after_words = records.where("value is not null").select(F.date_add(utc_day("timestamp"), 1).alias("day")).distinct()
    # Each task ranks its own words first and passes on k a day.
    ranks = Window.partitionBy("day").orderBy(F.desc("growth"), "word")
    top = grown.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
    return top.join(after_words, "day", "left_semi").select("day", "rank", "word", "n", "growth")


def returning_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the estimated number of different words, and of those that the day before had too.

    Each day is one theta sketch, built in the tasks and merged; two of them are intersected.
    """
    words = daily_words(topic_table(spark, data_dir, WORD_FEED))
    days = words.groupBy("day").agg(F.theta_sketch_agg("word", sketches.THETA_LG_K).alias("sketch"))
    neighbours = Window.orderBy("day")  # one row per day
    both = days.select("day", "sketch", F.lag("day").over(neighbours).alias("last"), F.lag("sketch").over(neighbours).alias("before"))
    return both.where(F.col("last") == F.date_sub("day", 1)).select(
        "day", F.theta_sketch_estimate("sketch").alias("words_est"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "before")).alias("returning_est"))


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, resent and unreadable records of every partition of all topics."""
    feeds = [topic_table(spark, data_dir, name).select(*ID, "value") for name in (TICKET_FEED, PICKUP_FEED, WORD_FEED)]
    return audit.partition_audit(reduce(DataFrame.unionByName, feeds))


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pickups per (hour, location) after quarantined records with a 24-hour clock were counted too."""
    table = StoredCounts(new_run_dir(spark, "reprocess_quarantine"), ["pickup_hour", "loc"])
    table.start(extract.parse_pickups(_lines(spark, data_dir, PICKUP_FEED)), ID)
    table.repair(spark, with_unmarked_hours)
    return table.counts(spark).select("pickup_hour", "loc", "n", "repaired")


def late_record_losses(spark: SparkSession, data_dir: str, limits=(1, 10, 60, 360, 1440, 2880)) -> DataFrame:
    """How many records of each topic a stream would lose that gives up on late ones after so many minutes."""
    feeds = [topic_table(spark, data_dir, name).select(*ID, "timestamp") for name in (TICKET_FEED, PICKUP_FEED, WORD_FEED)]
    return audit.late_records(reduce(DataFrame.unionByName, feeds), limits)


# --- user functions ---------------------------------------------------------------
_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_ticket_line(line: str) -> tuple[str, float] | None:
    """The ticket rule as a plain Python function of one line (for user-function jobs)."""
    fields = line.split(",")
    if len(fields) < 4:
        return None
    amount = fields[3].strip(UNICODE_WHITESPACE)
    if not _DECIMAL.fullmatch(amount):
        return None
    return fields[2], float(amount)


def split_words(line: str) -> list[str]:
    """The word rule as a plain Python function: split at every single space."""
    return line.split(" ")


def add_slots(a: tuple, b: tuple) -> tuple:
    """Slot-wise addition of two (sum, count) pairs."""
    return a[0] + b[0], a[1] + b[1]


TICKET_TYPE = T.StructType([T.StructField("fare_class", T.StringType()), T.StructField("amount", T.DoubleType())])


def udf_map(spark: SparkSession, data_dir: str, fn=parse_ticket_line, quarantine_dir: str | None = None) -> DataFrame:
    """Ticket records parsed by a user function of declared output type.

    Lines on which it raises or returns nothing go to a quarantine table.
    """
    ok, bad = user_functions.map_rows(_lines(spark, data_dir, TICKET_FEED), "line", fn, TICKET_TYPE, ID,
                                      store=new_run_dir(spark, "udf_map") + "/parsed")
    extract.quarantine(bad, _quarantine_dir(spark, "udf_map", quarantine_dir))
    return ok


def udtf_flat_map(spark: SparkSession, data_dir: str, fn=split_words) -> DataFrame:
    """Word-topic lines split into words by a user function returning many rows per line."""
    rows = user_functions.flat_map_rows(_lines(spark, data_dir, WORD_FEED),
                                        "line", fn, T.StringType(), ID, "word")
    return rows.select(*ID, F.col("pos").cast("int"), "word")


def udaf_reduce(spark: SparkSession, data_dir: str, fn=add_slots) -> DataFrame:
    """(amount, 1) pairs reduced per fare class with a user two-argument function."""
    pairs = ticket_extract(spark, data_dir).select("fare_class", F.col("amount").alias("total"),
                                                   F.lit(1).cast("bigint").alias("n"))
    return user_functions.reduce_by_key(pairs, ["fare_class"], ["total", "n"], fn)


# --- bounded-memory estimates -----------------------------------------------------
def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words from a mergeable HyperLogLog sketch.

    With 2^16 buckets the relative standard error is about 0.4%; the sketch
    is a partial aggregate of a few tens of kilobytes per task, and the
    estimate does not depend on record order or repeated records. The same
    job definition keeps the running estimate of ``stream_distinct_words``.
    """
    return jobs.DISTINCT_WORDS.run(topic_table(spark, data_dir, WORD_FEED))


def approx_top_k_words(spark: SparkSession, data_dir: str, k: int = 3, error: float = 0.0005) -> DataFrame:
    """The k most frequent words from one sketch; counts within ``error`` of all words."""
    words = jobs.word_rows(topic_table(spark, data_dir, WORD_FEED))
    top = ranking.top_k(sketches.most_frequent(words, "word", k, error), [F.col("n_est").desc(), F.col("word").asc()], k)
    return top.select(F.col("rank").cast("int"), "word", "n_est")


def approx_frequent_words(spark: SparkSession, data_dir: str, phi: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Words whose share of all words reaches ``phi``, from one sketch; counts within ``error`` of all words."""
    words = jobs.word_rows(topic_table(spark, data_dir, WORD_FEED))
    return sketches.frequent_items(sketches.frequency_sketch(words, "word", error), "word", phi, error)


def approx_busiest_location_per_hour(spark: SparkSession, data_dir: str, error: float = 0.005) -> DataFrame:
    """Per hour a nearly busiest location, from one sketch per hour; within ``error`` of the hour's pickups."""
    rows = jobs.pickup_rows(_lines(spark, data_dir, PICKUP_FEED).select("line"))
    return sketches.most_frequent_by(rows, "pickup_hour", "loc", error).orderBy("pickup_hour")


# --- the workloads over landed files ---------------------------------------------
def _landed(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    lines = landing.under_folder(landing_table(spark, data_dir), landing.kind_folder(kind))
    return lines.select("path", "line_no", F.col("value").alias("line"))


def landed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the lines of landed notes files."""
    return jobs.WORD_COUNT.run(_landed(spark, data_dir, "notes"))


def landed_fare_mean(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Mean amount and count per fare class over landed ticket files; headers and bad lines quarantined."""
    parsed = extract.parse_tickets(_landed(spark, data_dir, "tickets"))
    sums = extract.aggregate_with_quarantine(
        parsed, ["fare_class"], {"total": F.sum("amount"), "n": F.count(F.lit(1))}, ["path", "line_no"],
        _quarantine_dir(spark, "landed_fare_mean", quarantine_dir))
    return sums.select("fare_class", aggregates.ratio("total", "n").alias("mean"), "n")


def landed_busiest_location_per_hour(spark: SparkSession, data_dir: str,
                                     quarantine_dir: str | None = None) -> DataFrame:
    """Busiest pickup location per hour over landed pickup files, sorted by hour."""
    parsed = extract.parse_pickups(_landed(spark, data_dir, "pickups"))
    counts = extract.aggregate_with_quarantine(
        parsed, ["pickup_hour", "loc"], {"n": F.count(F.lit(1))}, ["path", "line_no"],
        _quarantine_dir(spark, "landed_busiest_location_per_hour", quarantine_dir))
    return jobs.busiest_per_hour(counts)
