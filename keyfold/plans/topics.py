"""Topic-following jobs run over stored topic tables.

The jobs in ``keyfold.streaming.topic_jobs`` follow live topics until stopped.
Here the same jobs follow a stored copy: "earliest" streams every stored
record; "latest" starts the query first and lets the stored records arrive
afterwards. Each run stops once all records are processed, then its output is
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans import jobs
from keyfold.plans.tables import PICKUP_FEED, TICKET_FEED, WORD_FEED, fare_seed, landing_table, topic_stream, topic_table
from keyfold.sources import landing, topic
from keyfold.sources.paths import new_run_dir
from keyfold.streaming import topic_jobs
from keyfold.streaming.replay import offset_chunks, run_available, run_replay
from keyfold.streaming.snapshots import read_last_snapshot, read_snapshots


def topic_word_count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every one-second micro-batch of the word topic, read from the earliest record."""
    run = new_run_dir(spark, "topic_word_count_per_batch")
    records = topic_stream(spark, data_dir, WORD_FEED)
    run_available(spark, topic_jobs.word_count_per_batch(records, run, f"{run}/checkpoint"),
                  trigger_interval=topic_jobs.TRIGGER_INTERVAL)
    schema = jobs.WORD_COUNT.run(topic_table(spark, data_dir, WORD_FEED)).schema
    out = read_snapshots(spark, f"{run}/batches", schema)
    return out.select(F.col("batch_no").cast("bigint").alias("batch_id"), "word", "n")


def _arriving_later(spark: SparkSession, data_dir: str, table: str, name: str, build, schema) -> DataFrame:
    """Start the queries on an empty topic, let the stored records arrive, and return the last snapshot."""
    run = new_run_dir(spark, name)
    records = topic_table(spark, data_dir, table)
    run_replay(spark, records, F.lit(0), 1, run, lambda stream: build(stream, run),
               poll=topic_jobs.TRIGGER_INTERVAL)
    return read_last_snapshot(spark, f"{run}/snapshots", schema)


def topic_seeded_fare_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded running fare mean following the ticket topic from the latest offset."""
    seed = fare_seed(spark, data_dir)
    records = topic_table(spark, data_dir, TICKET_FEED)
    schema = jobs.FARE_MEAN.finalize(jobs.FARE_MEAN.state(records), seed).schema
    return _arriving_later(
        spark, data_dir, TICKET_FEED, "topic_seeded_fare_mean",
        lambda stream, run: topic_jobs.seeded_fare_mean(stream, seed, run, f"{run}/checkpoint"), schema)


def topic_busiest_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest location per hour following the pickup topic from the latest offset."""
    schema = jobs.BUSIEST_LOCATION.run(topic_table(spark, data_dir, PICKUP_FEED)).schema
    out = _arriving_later(
        spark, data_dir, PICKUP_FEED, "topic_busiest_pickup_location",
        lambda stream, run: topic_jobs.busiest_pickup_location(stream, run, f"{run}/checkpoint"), schema)
    return out.orderBy("pickup_hour")


def topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket topic copied record by record into a table, stopped and restarted midway."""
    run = new_run_dir(spark, "topic_to_table")
    records = topic_table(spark, data_dir, TICKET_FEED)
    run_replay(spark, records, offset_chunks(5), 5, run,
               lambda stream: topic_jobs.copy_topic(stream, f"{run}/table", f"{run}/checkpoint"),
               restart_after=(2,))
    return spark.read.schema(topic.TOPIC_SCHEMA).parquet(f"{run}/table")


LANDED_KINDS = ("tickets", "pickups", "notes")


def publish_file_lines(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = LANDED_KINDS) -> DataFrame:
    """Landed lines as keyless UTF-8 messages, trailing white space removed, one topic per kind.

    Lines under ``landing/<kind>/`` go to topic ``landed_<kind>``. The messages are
    written in one pass to a table in the work area, as rows that the Kafka sink
    takes too, and the number sent per topic is reported beside them. Returns
    every published key and value.
    """
    run = new_run_dir(spark, "publish_file_lines")
    names = [f"landed_{kind}" for kind in kinds]
    lines = landing.payloads(landing_table(spark, data_dir))
    topic_of = F.coalesce(*[
        F.when(F.startswith("path", F.lit(landing.kind_folder(kind))), name) for kind, name in zip(kinds, names)])
    messages = lines.select(F.lit(None).cast("binary").alias("key"), "value", topic_of.alias("topic")).where("topic is not null")
    sent = topic.store_messages(messages, f"{run}/messages", names)
    spark.createDataFrame(list(sent.items()), "topic string, sent bigint").write.parquet(f"{run}/report")
    return spark.read.schema(messages.schema).parquet(f"{run}/messages").select("key", "value")
