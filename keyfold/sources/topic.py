"""Message topics: the Kafka connector and stored topic tables with the same columns.

A stored topic table holds one row per record as Spark's Kafka source returns
it (key, value, topic, partition, offset, timestamp, timestampType). Jobs take a
DataFrame with these columns, so the same job runs on a live topic, on a copy
of a topic kept as Parquet, or on a replay of such a copy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.text import decode_utf8
from keyfold.sources import paths

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

# Kafka's markers for the earliest and latest offset in a JSON offsets map.
EARLIEST_OFFSET = -2
LATEST_OFFSET = -1

StartingOffsets = str | Mapping[int, int]


def kafka_options(
    brokers: str,
    topic: str,
    starting_offsets: StartingOffsets = "latest",
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to one topic by name."""
    if isinstance(starting_offsets, Mapping):
        start = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    elif starting_offsets in ("earliest", "latest"):
        start = starting_offsets
    else:
        raise ValueError(f"starting offsets must be earliest, latest or a map, not {starting_offsets!r}")
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": start,
    }
    opts.update(extra or {})
    return opts


def end_offsets(spark: SparkSession, brokers: str, topic: str) -> dict[int, int]:
    """The offset that the next record of each partition will get.

    Queries that follow a topic from now on take this map, so that all of them start
    at the same record; ``latest`` would be looked up by each at its own start.
    """
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    settings.put("bootstrap.servers", brokers)
    for side in ("key", "value"):
        settings.put(f"{side}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        partitions = jvm.java.util.ArrayList()
        for info in consumer.partitionsFor(topic):
            partitions.add(jvm.org.apache.kafka.common.TopicPartition(topic, info.partition()))
        return {p.partition(): int(offset) for p, offset in dict(consumer.endOffsets(partitions)).items()}
    finally:
        consumer.close()


def read_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: StartingOffsets = "latest",
    streaming: bool = True,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a live topic with Spark's Kafka source (needs the spark-sql-kafka package).

    A batch read from ``latest`` holds no stored record by definition; Kafka's
    batch source refuses that start, so an empty table is returned instead.
    """
    opts = kafka_options(brokers, topic, starting_offsets, extra)
    if not streaming and starting_offsets == "latest":
        return spark.createDataFrame([], TOPIC_SCHEMA)
    reader = spark.readStream if streaming else spark.read
    if not streaming:
        opts.setdefault("endingOffsets", "latest")
    return reader.format("kafka").options(**opts).load()


def write_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish rows with ``key`` and ``value`` columns to a topic; returns after the producer flushes."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def store_messages(messages: DataFrame, path: str, topics: Sequence[str]) -> dict[str, int]:
    """Write rows with ``key``, ``value`` and ``topic`` to a new table; returns how many each topic got.

    The numbers are observed while writing, so the messages are read once.
    """
    sent = Observation("sent")
    counts = [F.count_if(F.col("topic") == t).alias(t) for t in topics]
    messages.select("key", "value", "topic").observe(sent, *counts).write.parquet(path)
    return {t: int(sent.get[t]) for t in topics}


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic table (Parquet file or folder) as a batch DataFrame."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic table as a stream: every stored file is new input.

    A single Parquet file is read through its folder with a file-name filter,
    because a stream source needs a folder to watch.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if paths.is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def subscribe(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, by name, of a table that may hold several."""
    return records.where(F.col("topic") == topic)


def from_offsets(records: DataFrame, start: StartingOffsets) -> DataFrame:
    """Records at or after a starting position, as a Kafka reader would return them.

    ``earliest`` keeps every stored record, ``latest`` none of them (only records
    that arrive later would follow), and a map gives the first offset to keep for
    each partition; ``-2`` in the map means earliest and ``-1`` latest. A
    partition missing from the map starts at its earliest record.

    The condition is a disjunction of (partition = p AND offset >= o) terms,
    which Parquet readers can use to skip row groups by their statistics.
    """
    if start == "earliest":
        return records
    if start == "latest":
        return records.where(F.lit(False))
    if not isinstance(start, Mapping):
        raise ValueError(f"starting offsets must be earliest, latest or a map, not {start!r}")
    mapped = [int(p) for p in start]
    keep = ~F.col("partition").isin(mapped)
    for p, o in start.items():
        o = int(o)
        if o == LATEST_OFFSET:
            continue
        term = F.col("partition") == int(p)
        if o >= 0:
            term = term & (F.col("offset") >= o)
        keep = keep | term
    return records.where(keep)


def decoded_lines(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to text lines: drop the key, decode the payload as UTF-8."""
    keep = RECORD_ID if keep is None else keep
    return records.select(*keep, decode_utf8("value").alias("line"))
