"""Tables and reports kept by streams and loads: restarts, late records, retries, files loaded once."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from keyfold.operators.audit import late_records, partition_audit
from keyfold.functions.records import with_unmarked_hours
from keyfold.operators.extract import parse_pickups
from keyfold.operators.recount import StoredCounts
from keyfold.plans import batch, jobs, sql, streams
from keyfold.plans.tables import PICKUP_FEED, TICKET_FEED, landing_table, topic_table
from keyfold.sources import paths
from keyfold.sources.compaction import CompactTable
from keyfold.sources.loading import LandedTables
from keyfold.sources.topic import TOPIC_SCHEMA
from keyfold.streaming.current import CurrentTable, HistoryTable
from keyfold.streaming.replay import run_replay

CASES = [
    (streams.current_tickets, sql.CURRENT_TICKETS_SQL, False),
    (streams.ticket_history, sql.TICKET_HISTORY_SQL, False),
    (batch.reprocess_quarantine, sql.REPROCESS_QUARANTINE_SQL, False),
    (batch.late_record_losses, sql.LATE_RECORD_LOSSES_SQL, False),
    (streams.moving_fare_mean, sql.MOVING_FARE_MEAN_SQL, False),
    (streams.busy_spells, sql.BUSY_SPELLS_SQL, False),
    (streams.backfilled_busiest_location, sql.BACKFILLED_BUSIEST_LOCATION_SQL, True),
    (batch.load_landed_files, sql.LOAD_LANDED_FILES_SQL, False),
    (batch.topic_audit, sql.TOPIC_AUDIT_SQL, False),
    (batch.trending_words, sql.TRENDING_WORDS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,expected,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_result_equals_expected_sql(spark, data_root, query, expected, ordered, scale):
    folder = os.path.join(data_root, scale)
    oracle.assert_same_rows(oracle.rows_of_spark(query(spark, folder)), oracle.rows_of_sql(oracle.duck(folder), expected), ordered)


def new_folder():
    return tempfile.mkdtemp(prefix="kept-")


def at(minutes):
    return datetime.datetime(2024, 3, 4) + datetime.timedelta(minutes=minutes)


def records(spark, rows):
    """Topic records from (offset, minutes, line)."""
    return spark.createDataFrame(
        [(None, bytearray(line.encode()), "t", 0, offset, at(minutes), 0) for offset, minutes, line in rows], TOPIC_SCHEMA)


def shuffled(chunks):
    """A chunk per record that has nothing to do with its time."""
    return F.pmod(F.xxhash64("partition", "offset"), F.lit(chunks))


# --- the table of current tickets ----------------------------------------------------
def test_current_rows_do_not_depend_on_arrival_and_survive_a_restart(spark, data_root):
    folder = os.path.join(data_root, "odd")
    feed, run = topic_table(spark, folder, TICKET_FEED), new_folder()
    table = CurrentTable(f"{run}/tickets", streams.ticket_versions(feed).schema, ["ticket_no"], streams.TICKET_VERSION, 8)

    def plan(stream):
        return [streams.ticket_versions(stream).writeStream.foreachBatch(table).option("checkpointLocation", f"{run}/checkpoint")]

    run_replay(spark, feed, shuffled(4), 4, run, plan, restart_after=(0, 2))
    got = table.read(spark).select("ticket_no", "flight", "fare_class", "amount", "timestamp")
    oracle.assert_same_rows(oracle.rows_of_spark(got), oracle.rows_of_sql(oracle.duck(folder), sql.CURRENT_TICKETS_SQL))


def test_only_buckets_with_new_rows_are_written_and_a_retry_changes_nothing(spark):
    root = new_folder()
    rows = spark.createDataFrame([(k, 5, f"old {k}") for k in range(40)], "k int, version int, text string")
    table = CurrentTable(root, rows.schema, ["k"], ["version"], buckets=8)
    table(rows, 0)
    before = table.folders(spark)
    assert len(before) == 8
    news = spark.createDataFrame([(3, 6, "new 3"), (3, 1, "late 3")], rows.schema)
    table(news, 1)
    after = table.folders(spark)
    assert sum(before[b] != after[b] for b in before) == 1
    table(news, 1)
    assert table.folders(spark) == after
    table(spark.createDataFrame([(4, 1, "late 4")], rows.schema), 2)
    table(rows.limit(0), 3)
    assert {r["k"]: r["text"] for r in table.read(spark).collect()} == {k: "new 3" if k == 3 else f"old {k}" for k in range(40)}


def test_late_rows_part_versions_and_any_arrival_gives_the_same_history(spark):
    rows = [(1, 10, "a"), (1, 20, "a"), (1, 15, "b"), (1, 30, "b"), (2, 5, None), (2, 6, None), (2, 7, "c"), (1, 40, "a")]
    schema = "k int, time int, text string"
    expected = [
        (1, 1, "a", 10, 15), (1, 2, "b", 15, 20), (1, 3, "a", 20, 30), (1, 4, "b", 30, 40), (1, 5, "a", 40, None),
        (2, 1, None, 5, 7), (2, 2, "c", 7, None)]
    for batches in ([rows], [rows[:2], rows[2:5], [], rows[5:]], [rows[5:], rows[:5]]):
        table = HistoryTable(new_folder(), spark.createDataFrame([], schema).schema, ["k"], ["time"], buckets=4)
        for i, batch_rows in enumerate(batches):
            table(spark.createDataFrame(batch_rows, schema), i)
            table(spark.createDataFrame(batch_rows, schema), i)  # a retry
        got = table.read(spark).select("k", "version", "text", "time", "valid_to").orderBy("k", "version")
        assert [tuple(r) for r in got.collect()] == expected


# --- windows, spells, quantiles ------------------------------------------------------
def last_snapshot(spark, feed, job, **options):
    return streams.replay_snapshots(spark, feed, job, "kept", read=streams.read_last_snapshot, **options)


def test_late_tickets_correct_windows_and_each_counts_in_24(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feed = topic_table(spark, folder, TICKET_FEED)
    got = last_snapshot(spark, feed, jobs.MOVING_FARE_MEAN, restart_after=(1,))
    rows = oracle.rows_of_spark(got)
    oracle.assert_same_rows(rows, oracle.rows_of_sql(oracle.duck(folder), sql.MOVING_FARE_MEAN_SQL))
    assert sum(r[3] for r in rows) == 24 * jobs.ticket_rows(feed).count()


@pytest.mark.parametrize("merged_in_tasks", ["false", "true"])
def test_a_late_pickup_joins_two_spells(spark, merged_in_tasks):
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", merged_in_tasks)

    def pickup(offset, minutes):
        return offset, minutes, '3/4/2024,1:00:00 AM," 1 Main St, B1",,,'

    # Offsets 0, 2, 3 come first, 4 much later: gaps of 10 minutes part spells, shorter ones don't.
    feed = records(spark, [pickup(0, 0), pickup(2, 10), pickup(3, 25), pickup(4, 17.5)])
    try:
        snapshots = streams.replay_snapshots(spark, feed, jobs.BUSY_SPELLS, "spells").collect()
    finally:
        spark.conf.unset("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition")
    spells = {b: sorted((r.spell_start, r.spell_end, r.n) for r in snapshots if r.batch_no == b) for b in (3, 4)}
    assert spells[3] == [(at(0), at(0), 1), (at(10), at(10), 1), (at(25), at(25), 1)]
    assert spells[4] == [(at(0), at(0), 1), (at(10), at(25), 3)]


@pytest.mark.parametrize("in_chunks", [False, True])
def test_quantiles_are_within_one_percent_of_ranks(spark, data_root, in_chunks):
    folder = os.path.join(data_root, "sf0.01")
    feed = topic_table(spark, folder, TICKET_FEED)
    got = last_snapshot(spark, feed, jobs.FARE_QUANTILES, restart_after=(2,)) if in_chunks else streams.fare_quantiles(spark, folder)
    amounts = {}
    for r in jobs.ticket_rows(feed).collect():
        amounts.setdefault(r.fare_class, []).append(r.amount)
    rows = got.collect()
    assert {r.fare_class: r.n for r in rows} == {c: len(a) for c, a in amounts.items()}
    for r in rows:
        own = amounts[r.fare_class]
        for q, value in ((0.5, r.median), (0.95, r.p95)):
            assert sum(a <= value for a in own) >= (q - 0.01) * len(own) and sum(a < value for a in own) <= (q + 0.01) * len(own)


def test_history_counts_once_after_a_restart(spark, data_root):
    folder, run = os.path.join(data_root, "odd"), new_folder()
    lines = landing_table(spark, folder).where("path like 'landing/pickups/%'").withColumnRenamed("value", "line")
    start = streams.landed_pickup_counts(spark, lines, run)
    got = last_snapshot(spark, topic_table(spark, folder, PICKUP_FEED), jobs.BUSIEST_LOCATION, seed=start, restart_after=(0, 3))
    expected = oracle.rows_of_sql(oracle.duck(folder), sql.BACKFILLED_BUSIEST_LOCATION_SQL)
    oracle.assert_same_rows(oracle.rows_of_spark(got), expected)
    rejected = spark.read.parquet(f"{run}/landed-quarantine").count()
    assert rejected + start.agg(F.sum("n")).first()[0] == lines.count()


# --- lines sent again ----------------------------------------------------------------
def test_every_line_passes_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    feed, run = topic_table(spark, folder, TICKET_FEED), new_folder()
    run_replay(spark, feed, shuffled(3), 3, run, lambda s: [streams.runner.table_writer(
        streams.first_of_each_line(s), f"{run}/table", f"{run}/checkpoint")], restart_after=(0,))
    for got in (spark.read.parquet(f"{run}/table"), streams.tickets_without_resends(spark, folder)):
        assert got.columns == feed.columns and got.exceptAll(feed).isEmpty()
        values = [bytes(r.value) for r in got.select("value").collect()]
        assert len(values) == len(set(values))
        assert set(values) == {bytes(r.value) for r in feed.where("value is not null").select("value").collect()}
        assert streams.first_of_each_line(got).count() == len(values)


# --- landed files --------------------------------------------------------------------
def test_later_loads_take_new_files_only(spark, data_root):
    lines = landing_table(spark, os.path.join(data_root, "odd"))
    some = lines.where("path < 'landing/pickups/dt=2024-03-06'")
    tables = LandedTables(spark, new_folder())
    tables.load(some)
    tables.load(some)
    first = tables.files().collect()
    tables.load(lines)
    tables.load(lines)
    assert 0 < len(first) == some.select("path").distinct().count() < lines.select("path").distinct().count()
    fresh = LandedTables(spark, new_folder())
    fresh.load(lines)
    for name in ("tickets", "pickups", "notes", "rejected"):
        assert tables.table(name).exceptAll(fresh.table(name)).isEmpty() and tables.table(name).count() == fresh.table(name).count()
    oracle.assert_same_rows(oracle.rows_of_spark(tables.files()), oracle.rows_of_spark(fresh.files()))
    assert sum(tables.table(n).count() for n in ("tickets", "pickups", "notes", "rejected")) == lines.count()


def test_an_interrupted_load_is_not_seen_and_taken_up_again(spark):
    lines = spark.createDataFrame([
        ("landing/tickets/a", 1, "1,F,Economy,10"), ("landing/tickets/a", 2, "header"), ("landing/tickets/b", 1, ""),
        ("landing/notes/c", 1, ""), ("landing/other/d", 1, "x"), ("landing/pickups/e", 1, None)], "path string, line_no bigint, value string")
    tables = LandedTables(spark, new_folder())
    lines.write.parquet(f"{tables.root}/loads/000000-lost/rows/part=tickets")
    assert tables.files().count() == 0
    tables.load(lines)
    assert sorted(tuple(r) for r in tables.files().collect()) == [
        ("landing/notes/c", "notes", 1, 1, 0), ("landing/other/d", "other", 1, 0, 1), ("landing/pickups/e", "pickups", 1, 0, 1),
        ("landing/tickets/a", "tickets", 2, 1, 1), ("landing/tickets/b", "tickets", 1, 0, 1)]
    assert [(r.fare_class, r.amount) for r in tables.table("tickets").collect()] == [("Economy", 10.0)]
    assert {r.reason for r in tables.table("rejected").collect()} >= {"unknown kind of file", "null value"}


# --- topics as a whole ---------------------------------------------------------------
def test_neighbours_are_compared_across_ranges(spark, data_root):
    feed = topic_table(spark, os.path.join(data_root, "odd"), TICKET_FEED)
    whole = oracle.rows_of_spark(partition_audit(feed))
    oracle.assert_same_rows(oracle.rows_of_spark(partition_audit(feed, offsets=3)), whole)
    odd = spark.createDataFrame(
        [(o, v) for o, v in [(8, b"a"), (9, b"a"), (10, b"a"), (12, b"a"), (13, None), (14, None), (15, b""), (16, b""), (17, b"\xff")]],
        "offset bigint, value binary").select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "value")
    assert [tuple(r) for r in partition_audit(odd, offsets=10).collect()] == [("t", 0, 9, 8, 17, 1, 2, 2, 1, 2)]


def test_returning_words_are_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = oracle.rows_of_sql(oracle.duck(folder), sql.RETURNING_WORDS_EXACT_SQL)
    got = batch.returning_words(spark, folder).orderBy("day").collect()
    assert [r.day for r in got] == [e[0] for e in exact] and exact
    for r, (_, words, returning, together) in zip(got, exact):
        assert abs(r.words_est - words) <= 0.02 * words and abs(r.returning_est - returning) <= 0.02 * together


def test_late_records_are_found_over_the_borders_of_offset_ranges(spark):
    minutes = [50, 10, 49, 60, 0, 60, 59, 30, 61, 1]
    rows = records(spark, [(3 * i, m, "") for i, m in enumerate(minutes)])
    delays = [max([0, *(m - at_ for m in minutes[:i])]) for i, at_ in enumerate(minutes)]
    limits = (0, 1, 30, 59, 60, 500)
    for offsets in (1, 4, 7, 1000):
        got = {r["limit_minutes"]: (r["records"], r["late"]) for r in late_records(rows, limits, offsets).collect()}
        assert got == {m: (10, sum(d > m for d in delays)) for m in limits}
    assert late_records(rows.limit(0), limits).count() == 0


def test_repaired_records_count_once_and_the_rest_stays_in_quarantine(spark):
    lines = ['d,1:05:00 PM," 1 A St"', 'd,13:05:00," 1 A St"', 'd,13:09:00," 1 A St"', 'd,24:00:00," 1 A St"', 'd,x:00," 1 A St"', "d,7:00", None]
    feed = spark.createDataFrame(list(enumerate(lines)), "offset int, line string")
    table = StoredCounts(new_folder(), ["pickup_hour", "loc"])
    table.start(parse_pickups(feed), ["offset"])
    assert table.quarantine(spark).count() == 6
    assert [table.repair(spark, with_unmarked_hours) for _ in range(3)] == [2, 0, 0]
    assert [tuple(r) for r in table.counts(spark).collect()] == [(13, '1 A St"', 3, 2)]
    assert sorted(r["offset"] for r in table.quarantine(spark).collect()) == [3, 4, 5, 6]


def test_compaction_keeps_every_record_once_also_when_it_stops_half_way(spark, monkeypatch):
    root, day = new_folder(), 24 * 60
    lines = [(i, i * 60, "the same line") for i in range(60)]

    def append(rows):
        records(spark, rows).repartition(5).write.mode("append").parquet(f"{root}/appended")

    def offsets(table):
        return sorted(r["offset"] for r in table.read(spark).collect())

    append(lines)
    table = CompactTable(f"{root}/appended", f"{root}/compact", TOPIC_SCHEMA)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(paths, "write_text", stop)
        with pytest.raises(OSError):
            table.compact(spark)
    assert offsets(table) == list(range(60))
    assert table.compact(spark) == ["2024-03-04", "2024-03-05", "2024-03-06"] and table.compact(spark) == []
    assert sorted((str(r["day"]), r["records"], r["files"]) for r in table.report(spark).collect()) == [
        ("2024-03-04", 24, 1), ("2024-03-05", 24, 1), ("2024-03-06", 12, 1)]
    append([(60, 2 * day, "late")])
    assert offsets(table) == list(range(61))
    assert table.compact(spark) == ["2024-03-06"] and offsets(table) == list(range(61))
    small = CompactTable(f"{root}/appended", f"{root}/small", TOPIC_SCHEMA, file_bytes=2000)
    small.compact(spark)
    assert offsets(small) == list(range(61)) and max(r["files"] for r in small.report(spark).collect()) > 1
