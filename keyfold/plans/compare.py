"""Batch against stream: run one job definition both ways and report per key whether they agree.

The stream side replays the same input in five chunks of a seeded random
split, so the comparison also checks that the result does not depend on how
records are grouped into micro-batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import reconcile, split
from keyfold.plans import batch as batch_queries
from keyfold.plans import jobs, streams
from keyfold.plans.tables import PICKUP_FEED, TICKET_FEED, WORD_FEED, landing_table, topic_table
from keyfold.sources import landing
from keyfold.sources.paths import ensure_checkpoint_dir, new_run_dir
from keyfold.streaming import runner
from keyfold.streaming.replay import offset_chunks, run_replay
from keyfold.streaming.snapshots import read_last_snapshot

CHUNKS = 5
SPLIT_SEED = 11


def landed(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Landed lines of one kind with the line text in ``line``."""
    lines = landing.under_folder(landing_table(spark, data_dir), landing.kind_folder(kind))
    return lines.select("path", "line_no", F.col("value").alias("line"))


def replay_final(spark: SparkSession, lines: DataFrame, job: jobs.KeyedJob, name: str,
                 quarantine: bool = False) -> DataFrame:
    """The job's last snapshot over a five-chunk random replay of ``lines``."""
    run = new_run_dir(spark, name)
    chunk = split.chunk_of(["path", "line_no"], CHUNKS, SPLIT_SEED)

    def plan(stream):
        writers = [runner.snapshot_writer(job, stream, f"{run}/snapshots", f"{run}/checkpoint")]
        if quarantine and job.rejects is not None:
            writers.append(runner.quarantine_writer(job.rejects(stream), f"{run}/quarantine",
                                                    f"{run}/checkpoint-quarantine"))
        return writers

    run_replay(spark, lines, chunk, CHUNKS, run, plan)
    return read_last_snapshot(spark, f"{run}/snapshots", job.run(lines).schema)


def compare_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of landed notes in batch and over a five-chunk replay, per word."""
    lines = landed(spark, data_dir, "notes")
    both = reconcile.side_by_side(jobs.WORD_COUNT.run(lines),
                                  replay_final(spark, lines, jobs.WORD_COUNT, "compare_word_count"),
                                  ["word"], ["n"])
    return both.select("word", "batch_n", "stream_n", reconcile.agree(["n"]).alias("agree"))


def compare_top_k_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top k words of landed notes in batch and over a five-chunk replay, per rank."""
    lines = landed(spark, data_dir, "notes")
    job = jobs.top_k_words_job(k)
    both = reconcile.side_by_side(job.run(lines), replay_final(spark, lines, job, "compare_top_k_words"),
                                  ["rank"], ["word", "n"])
    return both.select("rank", "batch_word", "batch_n", "stream_word", "stream_n",
                       reconcile.agree(["word", "n"]).alias("agree")).orderBy("rank")


def compare_fare_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and count per class of landed ticket files in batch and over a replay."""
    lines = landed(spark, data_dir, "tickets")
    both = reconcile.side_by_side(
        jobs.FARE_MEAN.run(lines),
        replay_final(spark, lines, jobs.FARE_MEAN, "compare_fare_mean", quarantine=True),
        ["fare_class"], ["mean", "n"])
    return both.select("fare_class", "batch_mean", "batch_n", "stream_mean", "stream_n",
                       reconcile.agree(["mean", "n"], ["mean"]).alias("agree"))


def compare_busiest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest location per hour of landed pickup files in batch and over a replay."""
    lines = landed(spark, data_dir, "pickups")
    both = reconcile.side_by_side(
        jobs.BUSIEST_LOCATION.run(lines),
        replay_final(spark, lines, jobs.BUSIEST_LOCATION, "compare_busiest_location", quarantine=True),
        ["pickup_hour"], ["n", "loc"])
    return both.select("pickup_hour", "batch_n", "batch_loc", "stream_n", "stream_loc",
                       reconcile.agree(["n", "loc"]).alias("agree")).orderBy("pickup_hour")


def batch_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch mean fare per class against the last running-mean snapshot, labelled per class."""
    batch = batch_queries.keyed_mean(spark, data_dir)
    last = streams.replay_snapshots(spark, topic_table(spark, data_dir, TICKET_FEED), jobs.FARE_MEAN,
                                    "batch_stream_reconcile", quarantine=True, read=read_last_snapshot)
    both = reconcile.side_by_side(batch, last, ["fare_class"], ["mean", "n"])
    return both.select("fare_class", "batch_mean", "stream_mean", "batch_n", "stream_n",
                       reconcile.status(["mean", "n"], ["mean"]).alias("status"))


def one_definition_table_or_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workload defined once and run both ways, checked after every micro-batch.

    Every topic is replayed as five micro-batches (chunk = offset mod 5) through
    the stream form of a job, and after micro-batch b the snapshot is compared
    with the table form of the same job over chunks 0..b. One row per job,
    micro-batch and key: the key and both results as JSON, and whether they
    agree.
    """
    cases = [
        (jobs.WORD_COUNT, WORD_FEED, ["word"], ["n"], []),
        (jobs.FARE_MEAN, TICKET_FEED, ["fare_class"], ["mean", "total", "n"], ["mean", "total"]),
        (jobs.BUSIEST_LOCATION, PICKUP_FEED, ["pickup_hour"], ["n", "loc"], []),
    ]
    out = None
    for job, table, keys, measures, floats in cases:
        records = topic_table(spark, data_dir, table)
        snapshots = streams.replay_snapshots(spark, records, job, f"one_definition_{job.name}")
        # Every record is parsed and aggregated once, within its chunk; prefixes are put together from that.
        parts = [job.state(records.where(offset_chunks(CHUNKS) == b)).withColumn("_chunk", F.lit(b)) for b in range(CHUNKS)]
        ensure_checkpoint_dir(spark)
        states = reduce(DataFrame.unionByName, parts).checkpoint()
        table_results = reduce(DataFrame.unionByName, [
            job.finalize(job.merge_states(states.where(F.col("_chunk") <= b))).withColumn("batch_no", F.lit(b))
            for b in range(CHUNKS)])
        both = reconcile.side_by_side(table_results, snapshots, ["batch_no", *keys], measures,
                                      ("table_", "stream_"))
        rows = both.select(
            F.lit(job.name).alias("job"),
            F.col("batch_no").cast("int"),
            F.to_json(F.struct(*keys)).alias("key"),
            F.to_json(F.struct(*[F.col("table_" + m).alias(m) for m in measures])).alias("table_result"),
            F.to_json(F.struct(*[F.col("stream_" + m).alias(m) for m in measures])).alias("stream_result"),
            reconcile.agree(measures, floats, ("table_", "stream_")).alias("agree"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
