"""Stream queries against expected-result SQL: each snapshot equals the batch answer over the data seen."""

import os

import pytest

import oracle
from keyfold.plans import sql, streams

CASES = [
    ("stream_word_count", sql.WORD_COUNT_SQL, False),
    ("stream_top_k_words", sql.TOP_K_WORDS_SQL, True),
    ("stream_busiest_location", sql.BUSIEST_LOCATION_PER_HOUR_SQL, True),
    ("stream_count_by_composite_key", sql.COUNT_BY_COMPOSITE_KEY_SQL, False),
    ("stream_seeded_mean", sql.STREAM_SEEDED_MEAN_SQL, False),
    ("stream_word_count_snapshots", sql.STREAM_WORD_COUNT_SNAPSHOTS_SQL, False),
    ("stream_top_k_snapshots", sql.STREAM_TOP_K_SNAPSHOTS_SQL, True),
    ("stream_busiest_location_snapshots", sql.STREAM_BUSIEST_LOCATION_SNAPSHOTS_SQL, True),
    ("stream_running_mean", sql.STREAM_RUNNING_MEAN_SQL, False),
    ("snapshot_sink", sql.STREAM_RUNNING_MEAN_SQL, False),
    ("stream_word_count_updates", sql.STREAM_WORD_COUNT_UPDATES_SQL, False),
    ("stream_batch_word_count", sql.STREAM_BATCH_WORD_COUNT_SQL, False),
    ("stream_resume", sql.WORD_COUNT_SQL, False),
    ("stream_seeded_resume", sql.STREAM_SEEDED_MEAN_SQL, False),
    ("stream_replay", sql.STREAM_REPLAY_SQL, False),
    ("stream_custom_state", sql.STREAM_CUSTOM_STATE_SQL, False),
    ("stream_alternating_difference", sql.STREAM_ALTERNATING_DIFFERENCE_SQL, False),
    ("stream_fare_range_updates", sql.STREAM_FARE_RANGE_UPDATES_SQL, False),
    ("stream_pickup_counts_updates", sql.STREAM_PICKUP_COUNTS_UPDATES_SQL, False),
    ("stream_quarantine_counts", sql.STREAM_QUARANTINE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("name,expected_sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_expected_sql(spark, data_root, name, expected_sql, ordered):
    folder = os.path.join(data_root, "sf0.001")
    actual = oracle.rows_of_spark(getattr(streams, name)(spark, folder))
    expected = oracle.rows_of_sql(oracle.duck(folder), expected_sql)
    oracle.assert_same_rows(actual, expected, ordered)


@pytest.mark.parametrize("name,expected_sql", [
    ("stream_running_mean", sql.STREAM_RUNNING_MEAN_SQL),
    ("stream_seeded_resume", sql.STREAM_SEEDED_MEAN_SQL),
    ("stream_alternating_difference", sql.STREAM_ALTERNATING_DIFFERENCE_SQL),
])
def test_stream_on_odd_tables(spark, data_root, name, expected_sql):
    folder = os.path.join(data_root, "odd")
    actual = oracle.rows_of_spark(getattr(streams, name)(spark, folder))
    oracle.assert_same_rows(actual, oracle.rows_of_sql(oracle.duck(folder), expected_sql))


def test_stream_quarantine_holds_exactly_the_rejects(spark, data_root):
    import tempfile

    from keyfold.plans import jobs
    from keyfold.plans.tables import TICKET_FEED, topic_table

    folder = os.path.join(data_root, "odd")
    run = tempfile.mkdtemp(prefix="quarantine-")
    streams.replay_snapshots(spark, topic_table(spark, folder, TICKET_FEED), jobs.FARE_MEAN, "q",
                             quarantine=True, run_dir=run)
    got = oracle.rows_of_spark(spark.read.parquet(f"{run}/quarantine").select("topic", "partition", "offset",
                                                                             "line", "reason"))
    oracle.assert_same_rows(got, oracle.rows_of_sql(oracle.duck(folder), sql.TICKET_QUARANTINE_SQL))


def test_stream_distinct_words_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = [(r.batch_no, r.distinct_words) for r in streams.stream_distinct_words(spark, folder).collect()]
    exact = oracle.rows_of_sql(oracle.duck(folder), sql.STREAM_DISTINCT_WORDS_EXACT_SQL)
    assert [b for b, _ in got] == [b for b, _ in exact]
    for (_, est), (_, true) in zip(got, exact):
        assert abs(est - true) <= 0.02 * true


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_frequent_words_within_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    phi, error = 0.001, 0.0002
    got = {}
    for r in streams.stream_frequent_words(spark, folder, phi, error).collect():
        got.setdefault(r.batch_no, {})[r.word] = r.n_est
    exact = {}
    for b, word, n in oracle.rows_of_sql(oracle.duck(folder), sql.STREAM_WORD_COUNT_SNAPSHOTS_SQL):
        exact.setdefault(b, {})[word] = n
    assert sorted(exact) == [0, 1, 2, 3, 4]
    for b, counts in exact.items():
        total = sum(counts.values())
        reported = got.get(b, {})
        assert {w for w, n in counts.items() if n >= phi * total} <= set(reported)
        for w, est in reported.items():
            assert counts[w] >= (phi - error) * total
            assert abs(est - counts[w]) <= error * total
