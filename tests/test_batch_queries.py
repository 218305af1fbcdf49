"""Every batch query against its expected-result SQL, on the small and the odd tables."""

import os

import pytest

import oracle
from keyfold.plans import batch, sql

CASES = [
    ("word_count", sql.WORD_COUNT_SQL, False),
    ("word_count_nonempty", sql.WORD_COUNT_NONEMPTY_SQL, False),
    ("top_k_words", sql.TOP_K_WORDS_SQL, True),
    ("tokenize", sql.TOKENIZE_SQL, False),
    ("message_decode", sql.MESSAGE_DECODE_SQL, False),
    ("keyed_mean", sql.KEYED_MEAN_SQL, False),
    ("sum_by_key", sql.SUM_BY_KEY_SQL, False),
    ("multi_measure_by_key", sql.MULTI_MEASURE_BY_KEY_SQL, False),
    ("argmax_by_key", sql.ARGMAX_BY_KEY_SQL, False),
    ("ordered_difference", sql.ORDERED_DIFFERENCE_SQL, False),
    ("difference_ratio", sql.DIFFERENCE_RATIO_SQL, False),
    ("ticket_extract", sql.TICKET_EXTRACT_SQL, False),
    ("map_values", sql.MAP_VALUES_SQL, False),
    ("ticket_quarantine", sql.TICKET_QUARANTINE_SQL, False),
    ("udaf_reduce", sql.UDAF_REDUCE_SQL, False),
    ("take_n", sql.TAKE_N_SQL, True),
    ("topic_read_from_offsets", sql.TOPIC_READ_FROM_OFFSETS_SQL, False),
    ("pickup_extract", sql.PICKUP_EXTRACT_SQL, False),
    ("pickup_quarantine", sql.PICKUP_QUARANTINE_SQL, False),
    ("count_by_composite_key", sql.COUNT_BY_COMPOSITE_KEY_SQL, False),
    ("busiest_location_per_hour", sql.BUSIEST_LOCATION_PER_HOUR_SQL, True),
    ("clock_hour", sql.CLOCK_HOUR_SQL, False),
    ("message_encode", sql.MESSAGE_ENCODE_SQL, False),
    ("udf_map", sql.TICKET_EXTRACT_SQL, False),
    ("udtf_flat_map", sql.TOKENIZE_SQL, False),
    ("sort_by", sql.SORT_BY_SQL, True),
    ("landed_word_count", sql.LANDED_WORD_COUNT_SQL, False),
    ("landed_fare_mean", sql.LANDED_FARE_MEAN_SQL, False),
    ("landed_busiest_location_per_hour", sql.LANDED_BUSIEST_LOCATION_PER_HOUR_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,expected_sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, scale, name, expected_sql, ordered):
    folder = os.path.join(data_root, scale)
    actual = oracle.rows_of_spark(getattr(batch, name)(spark, folder))
    expected = oracle.rows_of_sql(oracle.duck(folder), expected_sql)
    oracle.assert_same_rows(actual, expected, ordered)


def test_declared_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert batch.top_k_words(spark, folder).dtypes == [("rank", "int"), ("word", "string"), ("n", "bigint")]
    assert batch.busiest_location_per_hour(spark, folder).dtypes == [
        ("pickup_hour", "int"), ("n", "bigint"), ("loc", "string")]
    assert batch.sort_by(spark, folder).dtypes == [("pos", "bigint"), ("word", "string"), ("n", "bigint")]
    assert batch.udtf_flat_map(spark, folder).dtypes == [
        ("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("pos", "int"), ("word", "string")]
    assert batch.keyed_mean(spark, folder).dtypes == [("fare_class", "string"), ("mean", "double"), ("n", "bigint")]


def test_quarantine_and_extract_cover_every_record(spark, data_root):
    folder = os.path.join(data_root, "odd")
    total = spark.read.parquet(os.path.join(folder, "ticket_feed.parquet")).count()
    assert batch.ticket_extract(spark, folder).count() + batch.ticket_quarantine(spark, folder).count() == total
    total = spark.read.parquet(os.path.join(folder, "pickup_feed.parquet")).count()
    assert batch.pickup_extract(spark, folder).count() + batch.pickup_quarantine(spark, folder).count() == total
