"""Names of the stored tables a data folder holds, and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources import landing, seed, topic

WORD_FEED = "word_feed"
TICKET_FEED = "ticket_feed"
PICKUP_FEED = "pickup_feed"
LANDING_LINES = "landing_lines"
FARE_SEED = "fare_seed"

# The topic that the ticket table holds records of.
TICKET_TOPIC = "fare_tickets"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored topic table."""
    return topic.read_topic_table(spark, table_path(data_dir, name))


# Files a stored-topic stream takes per micro-batch (about 128 GB at 128 MB per file),
# so a large backlog is worked off in several micro-batches rather than one.
FILES_PER_TRIGGER = 1000


def topic_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return topic.read_topic_table_stream(spark, table_path(data_dir, name), files_per_trigger)


def landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_landing_table(spark, table_path(data_dir, LANDING_LINES))


def fare_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed.read_seed(spark, table_path(data_dir, FARE_SEED))
