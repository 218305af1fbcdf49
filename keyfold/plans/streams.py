"""Stream queries: the keyed jobs run as Structured Streaming queries.

Two kinds of input are used. A stored topic table read as a stream delivers
its records as they are found (the micro-batch split depends on arrival). A
replay delivers a table in fixed chunks, chunk b as micro-batch b, so every
snapshot can be checked against the batch job over chunks 0..b.

Each run gets its own folder in the work area (``spark.checkpoint.dir``)
holding the replay input, the checkpoints, the snapshots and the quarantine.
The returned DataFrames read the snapshots back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.text import decode_utf8
from keyfold.operators import extract
from keyfold.plans import jobs
from keyfold.plans.tables import PICKUP_FEED, TICKET_FEED, WORD_FEED, fare_seed, landing_table, topic_stream, topic_table
from keyfold.sources import landing
from keyfold.sources.paths import new_run_dir
from keyfold.streaming import custom_state, runner
from keyfold.streaming.alternating import AlternatingState
from keyfold.streaming.current import CurrentTable, HistoryTable
from keyfold.streaming.frequent import RunningFrequentItems
from keyfold.streaming.replay import offset_chunks, run_available, run_replay
from keyfold.streaming.snapshots import read_last_snapshot, read_snapshots

CHUNKS = 5


def _output_schema(job: jobs.KeyedJob, records: DataFrame, seed: DataFrame | None = None):
    return job.finalize(job.state(records), seed).schema


def _quarantine(job: jobs.KeyedJob, stream: DataFrame, run: str):
    """The job's rejected records, as their own append-only stream."""
    if job.rejects is None:
        return []
    return [runner.quarantine_writer(job.rejects(stream), f"{run}/quarantine", f"{run}/checkpoint-quarantine")]


def replay_snapshots(spark: SparkSession, records: DataFrame, job: jobs.KeyedJob, name: str,
                     seed: DataFrame | None = None, restart_after=(), quarantine: bool = False,
                     run_dir: str | None = None, read=read_snapshots) -> DataFrame:
    """Replay a topic table in offset-mod-5 chunks; every snapshot, with its batch_no.

    With ``read=read_last_snapshot`` only the last one is read and returned.

    Snapshots, checkpoints and the quarantine go under ``run_dir`` (a fresh
    folder in the work area by default).
    """
    run = run_dir or new_run_dir(spark, name)

    def plan(stream):
        main = runner.snapshot_writer(job, stream, f"{run}/snapshots", f"{run}/checkpoint", seed)
        return [main, *(_quarantine(job, stream, run) if quarantine else [])]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan, restart_after)
    return read(spark, f"{run}/snapshots", _output_schema(job, records, seed))


def stream_final(spark: SparkSession, stream: DataFrame, records: DataFrame, job: jobs.KeyedJob,
                 name: str, seed: DataFrame | None = None, quarantine: bool = False,
                 run_dir: str | None = None) -> DataFrame:
    """Run a job over a stream until its input is exhausted; the last snapshot."""
    run = run_dir or new_run_dir(spark, name)
    writers = [runner.snapshot_writer(job, stream, f"{run}/snapshots", f"{run}/checkpoint", seed)]
    if quarantine:
        writers += _quarantine(job, stream, run)
    run_available(spark, writers)
    return read_last_snapshot(spark, f"{run}/snapshots", _output_schema(job, records, seed))


# --- topic tables read as streams ------------------------------------------------
def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over the word topic; the snapshot after the last micro-batch."""
    return stream_final(spark, topic_stream(spark, data_dir, WORD_FEED), topic_table(spark, data_dir, WORD_FEED),
                        jobs.WORD_COUNT, "stream_word_count")


def stream_top_k_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top k words recomputed from the running counts after every micro-batch; the last one."""
    out = stream_final(spark, topic_stream(spark, data_dir, WORD_FEED), topic_table(spark, data_dir, WORD_FEED),
                       jobs.top_k_words_job(k), "stream_top_k_words")
    return out.orderBy("rank")


def stream_busiest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest location per hour from running counts; the last snapshot, sorted by hour."""
    out = stream_final(spark, topic_stream(spark, data_dir, PICKUP_FEED),
                       topic_table(spark, data_dir, PICKUP_FEED), jobs.BUSIEST_LOCATION,
                       "stream_busiest_location", quarantine=True)
    return out.orderBy("pickup_hour")


def stream_count_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running pickups per (hour, location); the last snapshot."""
    return stream_final(spark, topic_stream(spark, data_dir, PICKUP_FEED),
                        topic_table(spark, data_dir, PICKUP_FEED), jobs.PICKUP_COUNTS,
                        "stream_count_by_composite_key").select("pickup_hour", "loc", "n")


def stream_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running estimate of distinct words over five replayed micro-batches.

    The whole running state is one HyperLogLog sketch (tens of kilobytes),
    however many distinct words the topic holds. Each micro-batch's sketch is
    merged into the running one, so every snapshot estimates the distinct
    words of all chunks so far with the sketch's error (about 0.4%).
    """
    out = replay_snapshots(spark, topic_table(spark, data_dir, WORD_FEED), jobs.DISTINCT_WORDS,
                           "stream_distinct_words")
    return out.orderBy("batch_no")


def stream_frequent_words(spark: SparkSession, data_dir: str, phi: float = 0.001,
                          error: float = 0.0002) -> DataFrame:
    """Words whose share of all words so far reaches ``phi``, after each of five replayed
    micro-batches, from a running sketch of bounded size; counts within ``error``*N."""
    records = topic_table(spark, data_dir, WORD_FEED)
    run = new_run_dir(spark, "stream_frequent_words")
    sink = RunningFrequentItems(spark, f"{run}/out", "word", phi, error)

    def plan(stream):
        return [jobs.word_rows(stream).writeStream.outputMode("append").foreachBatch(sink)
                .option("checkpointLocation", f"{run}/checkpoint")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n_est", T.LongType())])
    return read_snapshots(spark, f"{run}/out/frequent", schema)


def stream_seeded_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum, count and mean per fare class starting from the seed state."""
    return stream_final(spark, topic_stream(spark, data_dir, TICKET_FEED),
                        topic_table(spark, data_dir, TICKET_FEED), jobs.FARE_MEAN, "stream_seeded_mean",
                        seed=fare_seed(spark, data_dir), quarantine=True)


def moving_fare_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per class over the 24 hours before every full hour; the last snapshot.

    The running state holds one sum per hour and class. Windows are put together from
    these sums in every snapshot, so a late record corrects all windows it belongs to.
    """
    return stream_final(spark, topic_stream(spark, data_dir, TICKET_FEED), topic_table(spark, data_dir, TICKET_FEED),
                        jobs.MOVING_FARE_MEAN, "moving_fare_mean", quarantine=True)


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile fare per class from one running sketch per class; the last snapshot."""
    return stream_final(spark, topic_stream(spark, data_dir, TICKET_FEED), topic_table(spark, data_dir, TICKET_FEED),
                        jobs.FARE_QUANTILES, "fare_quantiles", quarantine=True)


def busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's spells of pickups less than ten minutes apart; a late pickup may join two of them."""
    return stream_final(spark, topic_stream(spark, data_dir, PICKUP_FEED), topic_table(spark, data_dir, PICKUP_FEED),
                        jobs.BUSY_SPELLS, "busy_spells", quarantine=True)


def landed_pickup_counts(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    """Pickups per hour and location of landed files, stored under ``run`` to start a stream from.

    ``lines`` has path, line_no and line. Rejected lines go to a quarantine table beside the counts.
    """
    counts = extract.aggregate_with_quarantine(
        extract.parse_pickups(lines), ["pickup_hour", "loc"], {"n": F.count(F.lit(1))}, ["path", "line_no"],
        f"{run}/landed-quarantine")
    counts.write.parquet(f"{run}/landed-counts")
    return spark.read.schema(counts.schema).parquet(f"{run}/landed-counts")


def backfilled_busiest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest location per hour over landed history and the pickup topic after it; the last snapshot.

    History is counted once, before the stream starts. Its counts are added to every
    snapshot and never enter the stream's own state, so no restart counts them again.
    """
    run = new_run_dir(spark, "backfilled_busiest_location")
    history = landing.under_folder(landing_table(spark, data_dir), landing.kind_folder("pickups"))
    start = landed_pickup_counts(spark, history.withColumnRenamed("value", "line"), run)
    out = stream_final(spark, topic_stream(spark, data_dir, PICKUP_FEED), topic_table(spark, data_dir, PICKUP_FEED),
                       jobs.BUSIEST_LOCATION, "backfilled_busiest_location", seed=start, quarantine=True, run_dir=run)
    return out.orderBy("pickup_hour")


# --- tables kept by a stream -------------------------------------------------------
TICKET_VERSION = ["timestamp", "topic", "partition", "offset"]


def ticket_versions(records: DataFrame) -> DataFrame:
    """Accepted tickets with their number and what orders the records of one ticket."""
    lines = records.select(*TICKET_VERSION, decode_utf8("value").alias("line"))
    numbered = lines.withColumn("ticket_no", F.substring_index("line", ",", 1))
    return extract.accepted(extract.parse_tickets(numbered), ["ticket_no", "flight", "fare_class", "amount", *TICKET_VERSION])


def current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of the newest record of every ticket number, updated with each micro-batch of the ticket topic."""
    table = _kept_tickets(spark, data_dir, "current_tickets", CurrentTable)
    return table.read(spark).select("ticket_no", "flight", "fare_class", "amount", "timestamp")


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every ticket with its time of validity, updated with each micro-batch of the ticket topic."""
    table = _kept_tickets(spark, data_dir, "ticket_history", HistoryTable)
    return table.read(spark).select(
        "ticket_no", "version", "flight", "fare_class", "amount", F.col("timestamp").alias("valid_from"), "valid_to")


def _kept_tickets(spark: SparkSession, data_dir: str, name: str, kind: type[CurrentTable]) -> CurrentTable:
    """A stored table of tickets after the whole ticket topic; rejected records go to quarantine."""
    run = new_run_dir(spark, name)
    stream = topic_stream(spark, data_dir, TICKET_FEED)
    rows = ticket_versions(stream)
    table = kind(f"{run}/tickets", rows.schema, ["ticket_no"], TICKET_VERSION)
    keep = rows.writeStream.foreachBatch(table).option("checkpointLocation", f"{run}/checkpoint")
    rejects = runner.quarantine_writer(jobs.ticket_rejects(stream), f"{run}/quarantine", f"{run}/checkpoint-quarantine")
    run_available(spark, [keep, rejects])
    return table


def first_of_each_line(records: DataFrame) -> DataFrame:
    """A topic's records without those whose value an earlier one had; null values are left out.

    On a stream the state keeps a digest of every value, as a line may be sent again
    however late.
    """
    kept = records.where("value is not null").withColumn("_digest", F.unhex(F.sha2("value", 256)))
    return kept.dropDuplicates(["_digest"]).drop("_digest")


def tickets_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket topic with every line once, appended to a table that other jobs can follow."""
    run = new_run_dir(spark, "tickets_without_resends")
    once = first_of_each_line(topic_stream(spark, data_dir, TICKET_FEED))
    run_available(spark, [runner.table_writer(once, f"{run}/table", f"{run}/checkpoint")])
    return spark.read.schema(once.schema).parquet(f"{run}/table")


# --- replays: five chunks, chunk = offset mod 5 ------------------------------------
def stream_word_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts after each of five replayed micro-batches."""
    return replay_snapshots(spark, topic_table(spark, data_dir, WORD_FEED), jobs.WORD_COUNT,
                            "stream_word_count_snapshots")


def stream_top_k_snapshots(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top k words after each of five replayed micro-batches."""
    out = replay_snapshots(spark, topic_table(spark, data_dir, WORD_FEED), jobs.top_k_words_job(k),
                           "stream_top_k_snapshots")
    return out.orderBy("batch_no", "rank")


def stream_busiest_location_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest location per hour after each of five replayed micro-batches."""
    out = replay_snapshots(spark, topic_table(spark, data_dir, PICKUP_FEED), jobs.BUSIEST_LOCATION,
                           "stream_busiest_location_snapshots")
    return out.orderBy("batch_no", "pickup_hour")


def stream_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount and count per fare class after each of five replayed micro-batches."""
    out = replay_snapshots(spark, topic_table(spark, data_dir, TICKET_FEED), jobs.FARE_MEAN,
                           "stream_running_mean", quarantine=True)
    return out.select("batch_no", "fare_class", "mean", "n")


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running fare mean's snapshots, one folder per micro-batch, read back from complete folders."""
    return stream_running_mean(spark, data_dir)


def stream_word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts where each replayed micro-batch emits only the words it changed."""
    records = topic_table(spark, data_dir, WORD_FEED)
    run = new_run_dir(spark, "stream_word_count_updates")

    def plan(stream):
        return [runner.update_writer(jobs.WORD_COUNT, stream, f"{run}/updates", f"{run}/checkpoint")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    return read_snapshots(spark, f"{run}/updates", _output_schema(jobs.WORD_COUNT, records))


def stream_fare_range_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lowest and highest amount and count per fare class over five replayed
    micro-batches; each micro-batch emits only the classes it changed."""
    records = topic_table(spark, data_dir, TICKET_FEED)
    run = new_run_dir(spark, "stream_fare_range_updates")

    def plan(stream):
        return [runner.update_writer(jobs.FARE_RANGE, stream, f"{run}/updates", f"{run}/checkpoint")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    out = read_snapshots(spark, f"{run}/updates", _output_schema(jobs.FARE_RANGE, records))
    return out.select("batch_no", "fare_class", "low", "high", "n")


def stream_pickup_counts_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running pickups per (hour, location) over five replayed micro-batches; each
    micro-batch emits only the keys it changed (the large-key-set form of the
    running counts)."""
    records = topic_table(spark, data_dir, PICKUP_FEED)
    run = new_run_dir(spark, "stream_pickup_counts_updates")

    def plan(stream):
        return [runner.update_writer(jobs.PICKUP_COUNTS, stream, f"{run}/updates", f"{run}/checkpoint")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    out = read_snapshots(spark, f"{run}/updates", _output_schema(jobs.PICKUP_COUNTS, records))
    return out.select("batch_no", "pickup_hour", "loc", "n")


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected ticket records of each of five replayed micro-batches, counted by reason."""
    records = topic_table(spark, data_dir, TICKET_FEED)
    run = new_run_dir(spark, "stream_quarantine_counts")

    def count_reasons(rejects: DataFrame) -> DataFrame:
        return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))

    def plan(stream):
        return [runner.batch_function_writer(jobs.ticket_rejects(stream), count_reasons, f"{run}/counts",
                                             f"{run}/checkpoint")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    schema = T.StructType([T.StructField("reason", T.StringType()), T.StructField("n", T.LongType())])
    return read_snapshots(spark, f"{run}/counts", schema)


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each replayed micro-batch on its own, without running state."""
    records = topic_table(spark, data_dir, WORD_FEED)
    run = new_run_dir(spark, "stream_batch_word_count")

    def plan(stream):
        return [runner.per_batch_writer(jobs.WORD_COUNT, stream, f"{run}/batches", f"{run}/checkpoint")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    return read_snapshots(spark, f"{run}/batches", _output_schema(jobs.WORD_COUNT, records))


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count stopped after micro-batch 2 and resumed from its checkpoint; final snapshot."""
    records = topic_table(spark, data_dir, WORD_FEED)
    return replay_snapshots(spark, records, jobs.WORD_COUNT, "stream_resume", restart_after=(2,),
                            read=read_last_snapshot)


def stream_seeded_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded running fare mean stopped after micro-batch 2 and resumed; final snapshot."""
    records = topic_table(spark, data_dir, TICKET_FEED)
    return replay_snapshots(spark, records, jobs.FARE_MEAN, "stream_seeded_resume",
                            seed=fare_seed(spark, data_dir), restart_after=(2,), quarantine=True,
                            read=read_last_snapshot)


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket topic replayed as five micro-batches; every record with the batch that delivered it."""
    records = topic_table(spark, data_dir, TICKET_FEED)
    run = new_run_dir(spark, "stream_replay")
    cols = ["topic", "partition", "offset", "value"]

    def plan(stream):
        return [runner.rows_writer(stream, f"{run}/delivered", f"{run}/checkpoint", lambda b: b.select(*cols))]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    out = read_snapshots(spark, f"{run}/delivered", records.select(*cols).schema)
    return out.select(F.col("batch_no").cast("bigint").alias("batch_id"), *cols)


def stream_custom_state(spark: SparkSession, data_dir: str,
                        fn: custom_state.StateFunction = custom_state.RUNNING_TOTAL) -> DataFrame:
    """Running (total, n) per fare class kept by a user state function over five replayed micro-batches."""
    records = topic_table(spark, data_dir, TICKET_FEED)
    run = new_run_dir(spark, "stream_custom_state")

    def plan(stream):
        updated = custom_state.keyed_state(jobs.ticket_rows(stream), ["fare_class"], "amount", fn)
        return [runner.rows_writer(updated, f"{run}/updates", f"{run}/checkpoint", output_mode="update")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    schema = T.StructType([T.StructField("fare_class", T.StringType()), *fn.state_type.fields])
    return read_snapshots(spark, f"{run}/updates", schema)


def stream_alternating_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtractive running state per fare class over five replayed micro-batches; final state."""
    records = topic_table(spark, data_dir, TICKET_FEED)
    run = new_run_dir(spark, "stream_alternating_difference")
    key_schema = T.StructType([T.StructField("fare_class", T.StringType())])
    sink = AlternatingState(spark, f"{run}/state", ["fare_class"], "amount", ["partition", "offset"], key_schema)

    def plan(stream):
        rows = extract.tickets(jobs.topic_lines(stream), ["partition", "offset"])
        return [rows.writeStream.outputMode("append").foreachBatch(sink)
                .option("checkpointLocation", f"{run}/checkpoint")]

    run_replay(spark, records, offset_chunks(CHUNKS), CHUNKS, run, plan)
    return read_last_snapshot(spark, f"{run}/state", sink.schema)
