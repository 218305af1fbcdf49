"""Jobs that follow a message topic and run until stopped.

Each job takes a streaming DataFrame with the Kafka source's columns, so it
runs unchanged on a live topic (``keyfold.sources.topic.read_kafka``) or on a
stored copy of one. ``main`` is the command-line entry point for live topics:

    python -m keyfold.streaming.topic_jobs word-count-per-batch \\
        --brokers host:9092 --topic chat_lines --out /shared/out --checkpoint /shared/ck

``publish`` sends the lines of text files to a topic instead:

    python -m keyfold.streaming.topic_jobs publish --brokers host:9092 --topic chat_lines --files /shared/notes

Both need Spark's Kafka connector on the classpath (``--packages
org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyfold.plans import jobs
from keyfold.sources import landing
from keyfold.sources import seed as seeds
from keyfold.sources import topic as topics
from keyfold.streaming import runner

# The micro-batch interval of the topic-following jobs.
TRIGGER_INTERVAL = "1 second"


def word_count_per_batch(records: DataFrame, out: str, checkpoint: str) -> list[DataStreamWriter]:
    """Counts of each word within each micro-batch only; no state carries over."""

    return [runner.per_batch_writer(jobs.WORD_COUNT, records, f"{out}/batches", checkpoint)]


def seeded_fare_mean(records: DataFrame, seed: DataFrame, out: str, checkpoint: str) -> list[DataStreamWriter]:
    """Running (total, n) per fare class from the seed; mean, total, n each micro-batch; rejects quarantined."""
    return [
        runner.snapshot_writer(jobs.FARE_MEAN, records, f"{out}/snapshots", checkpoint, seed),
        runner.quarantine_writer(jobs.ticket_rejects(records), f"{out}/quarantine",
                                 checkpoint.rstrip("/") + "-quarantine"),
    ]


def busiest_pickup_location(records: DataFrame, out: str, checkpoint: str) -> list[DataStreamWriter]:
    """Running counts per (hour, location); busiest location per hour, sorted, each micro-batch."""
    return [
        runner.snapshot_writer(jobs.BUSIEST_LOCATION, records, f"{out}/snapshots", checkpoint),
        runner.quarantine_writer(jobs.pickup_rejects(records), f"{out}/quarantine",
                                 checkpoint.rstrip("/") + "-quarantine"),
    ]


def copy_topic(records: DataFrame, table: str, checkpoint: str) -> list[DataStreamWriter]:
    """Append every record with its metadata to a Parquet table, exactly once across restarts."""
    return [runner.table_writer(records.select(*topics.TOPIC_COLUMNS), table, checkpoint)]


def follow(writers: Sequence[DataStreamWriter], interval: str = TRIGGER_INTERVAL) -> None:
    """Start the queries on a fixed micro-batch interval and block until one stops or fails."""
    queries = [w.trigger(processingTime=interval).start() for w in writers]
    try:
        queries[0].sparkSession.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def file_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in a folder as a keyless message, trailing white space removed."""
    return landing.payloads(landing.scan_text_files(spark, folder)).select(F.lit(None).cast("binary").alias("key"), "value")


def publish(messages: DataFrame, brokers: str, topic: str) -> int:
    """Send rows with ``key`` and ``value`` to a topic and return how many were sent.

    The count is observed while writing, so the messages are read once. The
    Kafka sink flushes its producers before each task ends.
    """
    from pyspark.sql import Observation

    seen = Observation("published")
    topics.write_kafka(messages.observe(seen, F.count(F.lit(1)).alias("sent")), brokers, topic)
    return int(seen.get["sent"])


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["word-count-per-batch", "seeded-fare-mean", "busiest-pickup-location",
                                        "copy-topic", "publish"])
    parser.add_argument("--brokers", required=True, help="comma-separated bootstrap servers")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--out", help="output folder (snapshots, quarantine or table)")
    parser.add_argument("--checkpoint")
    parser.add_argument("--files", help="folder of text files whose lines publish sends")
    parser.add_argument("--seed", help="seed table (Parquet) for seeded-fare-mean")
    parser.add_argument("--starting-offsets", default=None, help="earliest or latest")
    args = parser.parse_args(argv)
    needed = ("files",) if args.job == "publish" else ("out", "checkpoint")
    if missing := [f"--{name}" for name in needed if not getattr(args, name)]:
        parser.error(f"{args.job} needs {' and '.join(missing)}")

    spark = SparkSession.builder.appName(f"keyfold-{args.job}").getOrCreate()
    if args.job == "publish":
        print(publish(file_messages(spark, args.files), args.brokers, args.topic), "messages sent")
        return
    default_start = "earliest" if args.job in ("word-count-per-batch", "copy-topic") else "latest"
    start = args.starting_offsets or default_start
    if start == "latest":
        # A job's main and quarantine queries must not miss each other's records.
        start = topics.end_offsets(spark, args.brokers, args.topic)
    records = topics.read_kafka(spark, args.brokers, args.topic, start)
    if args.job == "word-count-per-batch":
        writers = word_count_per_batch(records, args.out, args.checkpoint)
    elif args.job == "seeded-fare-mean":
        seed = seeds.read_seed(spark, args.seed) if args.seed else spark.createDataFrame([], seeds.FARE_SEED_SCHEMA)
        writers = seeded_fare_mean(records, seed, args.out, args.checkpoint)
    elif args.job == "busiest-pickup-location":
        writers = busiest_pickup_location(records, args.out, args.checkpoint)
    else:
        writers = copy_topic(records, args.out, args.checkpoint)
    follow(writers)


if __name__ == "__main__":
    main()
