"""Stream runners on small streams built by the tests."""

# Ticket, pickup and word lines built in this file are made up for the tests.

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyfold.plans.jobs import FARE_RANGE
from keyfold.streaming import runner
from keyfold.streaming.replay import run_available, run_replay
from keyfold.streaming.snapshots import read_last_snapshot, read_snapshots


def ticket_lines(spark, rows):
    return spark.createDataFrame([(i, line) for i, line in enumerate(rows)], "offset long, line string")


def test_one_definition_with_min_max_seed(spark):
    lines = ticket_lines(spark, ["1,2,A,10", "1,2,A,3", "1,2,B,7", "bad", "1,2,A,12", "1,2,B,1"])
    seed = spark.createDataFrame([("A", 5.0, 20.0, 0), ("C", 1.0, 1.0, 0)], "fare_class string, low double, high double, n long")
    table = {r.fare_class: (r.low, r.high, r.n) for r in FARE_RANGE.run(lines, seed).collect()}
    run = tempfile.mkdtemp(prefix="range-")
    run_replay(spark, lines, F.col("offset") % 3, 3, run,
               lambda s: [runner.snapshot_writer(FARE_RANGE, s, f"{run}/snap", f"{run}/ck", seed)])
    snaps = read_snapshots(spark, f"{run}/snap", FARE_RANGE.run(lines, seed).schema)
    last = {r.fare_class: (r.low, r.high, r.n) for r in snaps.where("batch_no = 2").collect()}
    assert table == last == {"A": (3.0, 20.0, 3), "B": (1.0, 7.0, 2), "C": (1.0, 1.0, 0)}
    first = {r.fare_class: (r.low, r.high, r.n) for r in snaps.where("batch_no = 0").collect()}
    # Chunk 0 holds offsets 0 and 3: one A ticket and the bad line.
    assert first == {"A": (5.0, 20.0, 1), "C": (1.0, 1.0, 0)}


def test_console_writer_prints_every_tick(spark, capfd):
    lines = ticket_lines(spark, ["1,2,A,10", "1,2,B,3"])
    folder = tempfile.mkdtemp(prefix="console-")
    lines.write.parquet(f"{folder}/input")
    stream = spark.readStream.schema(lines.schema).parquet(f"{folder}/input")
    run_available(spark, [runner.console_writer(FARE_RANGE, stream, f"{folder}/ck", num_rows=1)])
    out = capfd.readouterr().out
    assert "batch 0: 2 rows" in out


def test_batch_function_writer(spark):
    lines = ticket_lines(spark, ["1,2,A,10", "1,2,B,3", "1,2,B,4"])
    folder = tempfile.mkdtemp(prefix="fn-")
    lines.write.parquet(f"{folder}/input")
    stream = spark.readStream.schema(lines.schema).parquet(f"{folder}/input")

    def largest(batch):
        return batch.orderBy(F.col("offset").desc()).limit(1)

    run_available(spark, [runner.batch_function_writer(stream, largest, f"{folder}/out", f"{folder}/ck")])
    assert [r.offset for r in read_last_snapshot(spark, f"{folder}/out", lines.schema).collect()] == [2]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=8, max_size=8))
def test_any_chunking_gives_the_batch_answer(spark, chunks):
    rows = ["1,2,A,10", "1,2,A,3.5", "1,2,B,7", "bad", "1,2,A,12", "1,2,B,-1", "1,2,C,1e2", "x,y,A,N/A"]
    lines = spark.createDataFrame([(i, line, c) for i, (line, c) in enumerate(zip(rows, chunks))],
                                  "offset long, line string, chunk int")
    from keyfold.plans.jobs import FARE_MEAN

    batch = sorted(tuple(r) for r in FARE_MEAN.run(lines).collect())
    run = tempfile.mkdtemp(prefix="chunks-")
    run_replay(spark, lines, F.col("chunk"), 4, run,
               lambda s: [runner.snapshot_writer(FARE_MEAN, s, f"{run}/snap", f"{run}/ck")])
    last = sorted(tuple(r) for r in read_last_snapshot(spark, f"{run}/snap", FARE_MEAN.run(lines).schema).collect())
    assert last == batch


def test_empty_chunk_keeps_its_batch_number_and_restart_continues(spark):
    lines = ticket_lines(spark, ["1,2,A,10", "1,2,A,20", "1,2,B,5", "1,2,A,1"])
    # Offsets 0..3 go to chunks 0, 2, 0, 3: chunk 1 is empty.
    chunk = F.element_at(F.array(F.lit(0), F.lit(2), F.lit(0), F.lit(3)), (F.col("offset") + 1).cast("int"))
    run = tempfile.mkdtemp(prefix="empty-chunk-")
    from keyfold.plans.jobs import FARE_MEAN

    run_replay(spark, lines, chunk, 4, run,
               lambda s: [runner.snapshot_writer(FARE_MEAN, s, f"{run}/snap", f"{run}/ck")], restart_after=(1,))
    snaps = read_snapshots(spark, f"{run}/snap", FARE_MEAN.run(lines).schema)
    got = sorted((r.batch_no, r.fare_class, r.n) for r in snaps.collect())
    assert got == [(0, "A", 1), (0, "B", 1), (1, "A", 1), (1, "B", 1),
                   (2, "A", 2), (2, "B", 1), (3, "A", 3), (3, "B", 1)]


def test_replay_refuses_rows_outside_the_chunks(spark):
    import pytest

    lines = ticket_lines(spark, ["1,2,A,10", "1,2,A,20"])
    run = tempfile.mkdtemp(prefix="stray-")
    from keyfold.plans.jobs import FARE_MEAN

    with pytest.raises(ValueError, match="never be replayed"):
        run_replay(spark, lines, F.col("offset") + 1, 2, run,
                   lambda s: [runner.snapshot_writer(FARE_MEAN, s, f"{run}/snap", f"{run}/ck")])


def test_stateless_job_runs_per_micro_batch(spark):
    from keyfold.plans.jobs import KeyedJob, ticket_rows

    job = KeyedJob("tickets", ticket_rows)
    lines = ticket_lines(spark, ["1,2,A,10", "bad", "1,2,B,3"])
    run = tempfile.mkdtemp(prefix="stateless-")
    run_replay(spark, lines, F.col("offset") % 2, 2, run,
               lambda s: [runner.snapshot_writer(job, s, f"{run}/snap", f"{run}/ck")])
    got = sorted((r.batch_no, r.fare_class) for r in read_snapshots(spark, f"{run}/snap", job.run(lines).schema).collect())
    assert got == [(0, "A"), (0, "B")]


def test_state_function_sees_all_new_values_in_one_call(spark):
    from keyfold.streaming.custom_state import RUNNING_TOTAL, StateFunction, keyed_state

    def subtract(new_values, state):
        """The new values' own sum less what was there before."""
        total = n = 0
        for v in new_values:
            total, n = total + v, n + 1
        return total - state[0], n - state[1]

    lines = spark.range(25_003).select(F.lit("A").alias("k"), F.lit(1.0).alias("amount"), F.col("id").alias("offset"))
    once = StateFunction(subtract, RUNNING_TOTAL.state_type, (0.0, 0))
    for fn, last in ((once, (24_997.0, 24_997)), (RUNNING_TOTAL, (25_003.0, 25_003))):
        run = tempfile.mkdtemp(prefix="state-")
        run_replay(spark, lines, (F.col("offset") >= 3).cast("int"), 2, run, lambda s: [runner.rows_writer(
            keyed_state(s, ["k"], "amount", fn), f"{run}/out", f"{run}/ck", output_mode="update")])
        got = read_snapshots(spark, f"{run}/out", spark.createDataFrame([], "k string, total double, n long").schema)
        assert [(r.total, r.n) for r in got.orderBy("batch_no").collect()] == [(3.0, 3), last]


def test_replay_by_files_copies_nothing(spark, data_root):
    from keyfold.plans.tables import WORD_FEED, topic_table
    from keyfold.plans.jobs import WORD_COUNT
    from keyfold.streaming.replay import replay_files

    run = tempfile.mkdtemp(prefix="by-files-")
    records = topic_table(spark, os.path.join(data_root, "sf0.001"), WORD_FEED)
    records.repartition(6).write.parquet(f"{run}/table")
    replay_files(spark, f"{run}/table", 3, lambda s: [runner.per_batch_writer(WORD_COUNT, s, f"{run}/out", f"{run}/ck")])
    got = read_snapshots(spark, f"{run}/out", WORD_COUNT.run(records).schema)
    assert sorted(r[0] for r in got.select("batch_no").distinct().collect()) == [0, 1, 2]
    assert got.groupBy("word").sum("n").exceptAll(WORD_COUNT.run(records)).isEmpty()
    assert sorted(os.listdir(run)) == ["ck", "out", "table"]


@pytest.mark.parametrize("job,queries", [("seeded-fare-mean", 2), ("busiest-pickup-location", 2)])
def test_queries_of_a_live_job_start_at_the_same_offsets(spark, data_root, monkeypatch, job, queries):
    from keyfold.plans.tables import TICKET_FEED, topic_stream
    from keyfold.sources import topic
    from keyfold.streaming import topic_jobs

    starts, followed, looked_up = [], [], iter([{0: 17, 1: 4}, {0: 99, 1: 99}])
    stream = topic_stream(spark, os.path.join(data_root, "sf0.001"), TICKET_FEED)
    monkeypatch.setattr(topic, "end_offsets", lambda *a: next(looked_up))
    monkeypatch.setattr(topic, "read_kafka", lambda s, brokers, name, start: starts.append(start) or stream)
    monkeypatch.setattr(topic_jobs, "follow", lambda writers: followed.extend(writers))
    topic_jobs.main([job, "--brokers", "unused:9092", "--topic", "t", "--out", "/unused", "--checkpoint", "/unused"])
    assert starts == [{0: 17, 1: 4}] and len(followed) == queries
