"""Topic-following jobs over stored topics, and batch-against-replay comparisons."""

import os

import pytest

import oracle
from keyfold.plans import compare, sql, topics

CASES = [
    (topics, "topic_seeded_fare_mean", sql.TOPIC_SEEDED_FARE_MEAN_SQL, False),
    (topics, "topic_busiest_pickup_location", sql.TOPIC_BUSIEST_PICKUP_LOCATION_SQL, True),
    (topics, "topic_to_table", sql.TOPIC_TO_TABLE_SQL, False),
    (topics, "publish_file_lines", sql.PUBLISH_FILE_LINES_SQL, False),
    (compare, "compare_word_count", sql.COMPARE_WORD_COUNT_SQL, False),
    (compare, "compare_top_k_words", sql.COMPARE_TOP_K_WORDS_SQL, True),
    (compare, "compare_fare_mean", sql.COMPARE_FARE_MEAN_SQL, False),
    (compare, "compare_busiest_location", sql.COMPARE_BUSIEST_LOCATION_SQL, True),
    (compare, "batch_stream_reconcile", sql.BATCH_STREAM_RECONCILE_SQL, False),
]


@pytest.mark.parametrize("module,name,expected_sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_matches_expected_sql(spark, data_root, module, name, expected_sql, ordered):
    folder = os.path.join(data_root, "sf0.001")
    actual = oracle.rows_of_spark(getattr(module, name)(spark, folder))
    oracle.assert_same_rows(actual, oracle.rows_of_sql(oracle.duck(folder), expected_sql), ordered)


def test_word_count_per_batch_sums_to_word_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    per_batch = topics.topic_word_count_per_batch(spark, folder)
    assert per_batch.dtypes == [("batch_id", "bigint"), ("word", "string"), ("n", "bigint")]
    assert per_batch.where("n < 1").count() == 0
    summed = oracle.rows_of_spark(per_batch.groupBy("word").sum("n"))
    oracle.assert_same_rows(summed, oracle.rows_of_sql(oracle.duck(folder), sql.WORD_COUNT_SQL))


def test_one_definition_agrees_everywhere(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = compare.one_definition_table_or_stream(spark, folder)
    assert out.count() > 0
    assert out.where("NOT agree").count() == 0
    assert {r.job for r in out.select("job").distinct().collect()} == {"word_count", "fare_mean", "busiest_location"}
    assert sorted(r.batch_no for r in out.select("batch_no").distinct().collect()) == [0, 1, 2, 3, 4]
