"""Seed state: starting measures per key for a running aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FARE_SEED_SCHEMA = "fare_class string, total double, n bigint"


def read_seed(spark: SparkSession, path: str, schema: str = FARE_SEED_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
