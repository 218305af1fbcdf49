"""Laws of the operators: sketches within their error, splits, user functions, retries, scans."""

# Ticket, pickup and word lines built in this file are made up for the tests.

import os
import tempfile

import pytest
from pyspark.sql import types as T

import oracle
from keyfold.operators import sketches, user_functions
from keyfold.plans import batch, sql
from keyfold.plans.tables import TICKET_FEED, topic_table
from keyfold.sources import landing
from keyfold.streaming.alternating import AlternatingState
from keyfold.streaming.snapshots import SnapshotWriter, complete_folders, read_snapshots


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact_counts(folder):
    return dict(oracle.rows_of_sql(oracle.duck(folder), sql.WORD_COUNT_SQL))


def test_approx_top_k_within_error(spark, folder, exact_counts):
    total = sum(exact_counts.values())
    kth = sorted(exact_counts.values(), reverse=True)[2]
    got = batch.approx_top_k_words(spark, folder).collect()
    assert [r.rank for r in got] == [1, 2, 3] and len({r.word for r in got}) == 3
    for r in got:
        assert abs(r.n_est - exact_counts[r.word]) <= 0.001 * total
        assert exact_counts[r.word] >= kth - 0.002 * total


def test_approx_frequent_words_within_error(spark, folder, exact_counts):
    total = sum(exact_counts.values())
    got = {r.word: r.n_est for r in batch.approx_frequent_words(spark, folder).collect()}
    for w, n in exact_counts.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact_counts[w] >= (0.001 - 0.0002) * total
        assert abs(est - exact_counts[w]) <= 0.0002 * total


def test_approx_distinct_within_two_percent(spark, folder, exact_counts):
    est = batch.approx_distinct_words(spark, folder).first().distinct_words
    assert abs(est - len(exact_counts)) <= 0.02 * len(exact_counts)


def test_approx_busiest_location_within_error(spark, folder):
    counts = oracle.rows_of_sql(oracle.duck(folder), sql.COUNT_BY_COMPOSITE_KEY_SQL)
    per_hour, best = {}, {}
    for h, loc, n in counts:
        per_hour[h] = per_hour.get(h, 0) + n
        best[h] = max(best.get(h, 0), n)
    exact = {(h, loc): n for h, loc, n in counts}
    got = batch.approx_busiest_location_per_hour(spark, folder).collect()
    assert {r.pickup_hour for r in got} == set(per_hour)
    for r in got:
        assert exact[(r.pickup_hour, r.loc)] >= best[r.pickup_hour] - 0.01 * per_hour[r.pickup_hour]
        assert abs(r.n_est - exact[(r.pickup_hour, r.loc)]) <= 0.01 * per_hour[r.pickup_hour]


def test_sketches_merge_within_their_error(spark):
    rows = [("hot",)] * 400 + [(f"w{i}",) for i in range(600)] + [("warm",)] * 100 + [(None,)] * 50
    df = spark.createDataFrame(rows, "word string").repartition(5)
    one = sketches.frequency_sketch(df, "word", 0.02)
    for times, sketch in ((1, one), (2, sketches.merge_sketches(one.union(one), 0.02))):
        est = {r.word: r.n_est for r in sketches.frequent_items(sketch, "word", 0.05, 0.02).collect()}
        assert set(est) == {"hot", "warm"}
        assert 0 <= est["hot"] - 400 * times <= 22 * times and 0 <= est["warm"] - 100 * times <= 22 * times
    with pytest.raises(ValueError):
        sketches.frequent_items(one, "word", 0.01, 0.02)


def test_flat_groups_still_have_a_most_frequent_item(spark):
    df = spark.range(40_000).selectExpr("id % 2 as h", "concat('w', id) as loc").union(
        spark.range(30_000).selectExpr("2 as h", "if(id % 5 = 0, 'top', concat('w', id)) as loc"))
    got = {r.h: (r.loc, r.n_est) for r in sketches.most_frequent_by(df, "h", "loc", 0.005).collect()}
    assert set(got) == {0, 1, 2} and got[0][1] <= 100 and got[1][1] <= 100
    assert got[2][0] == "top" and 6_000 <= got[2][1] <= 6_150


def test_random_split_law(spark, folder):
    parts = batch.split_batches(spark, folder, 5, seed=3)
    sizes = dict(parts.groupBy("chunk").count().collect())
    total = sum(sizes.values())
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert all(abs(n - total / 5) <= 0.1 * total / 5 for n in sizes.values())
    again = batch.split_batches(spark, folder, 5, seed=3)
    assert parts.exceptAll(again).count() == 0
    assert parts.select("topic", "partition", "offset").distinct().count() == total


def test_reduce_by_key_is_independent_of_partitioning(spark):
    rows = [("a", float(i), 1) for i in range(300)] + [("b", 2.0, 1)] * 7
    df = spark.createDataFrame(rows, "k string, total double, n long")
    add = lambda x, y: (x[0] + y[0], x[1] + y[1])
    for parts in (1, 3, 11):
        got = {r.k: (r.total, r.n) for r in user_functions.reduce_by_key(df.repartition(parts), ["k"],
                                                                        ["total", "n"], add).collect()}
        assert got == {"a": (44850.0, 300), "b": (14.0, 7)}


def test_row_function_rejects_failures(spark):
    def fussy(line):
        if line == "boom":
            raise ValueError("bad line")
        return None if line == "skip" else (line, 1.0)

    df = spark.createDataFrame([(1, "x"), (2, "boom"), (3, "skip")], "id int, line string")
    ok, bad = user_functions.map_rows(df, "line", fussy, batch.TICKET_TYPE, ["id"])
    assert [(r.id, r.fare_class) for r in ok.collect()] == [(1, "x")]
    assert sorted((r.id, r.reason.split(":")[0]) for r in bad.collect()) == [(2, "ValueError"), (3, "no result")]


def test_user_function_runs_once_per_row_and_rejects_are_stored(spark, folder):
    calls = spark.sparkContext.accumulator(0)

    def fussy(line):
        calls.add(1)
        if "Business" in line:
            raise ValueError("no business")
        return batch.parse_ticket_line(line)

    root = tempfile.mkdtemp(prefix="rejects-")
    ok = batch.udf_map(spark, folder, fussy, f"{root}/quarantine")
    bad = spark.read.parquet(f"{root}/quarantine")
    total = batch.ticket_extract(spark, folder)
    assert ok.count() == total.where("fare_class not like '%Business%'").count()
    raised = bad.where("reason like 'ValueError%'")
    assert raised.count() > 0 == raised.where("line not like '%Business%' or line is null").count()
    lines = topic_table(spark, folder, TICKET_FEED)
    assert calls.value == lines.where("value is not null").count() and ok.count() + bad.count() == lines.count()


@pytest.mark.parametrize("job,rejects,keys", [
    (batch.keyed_mean, batch.ticket_quarantine, ["topic", "partition", "offset"]),
    (batch.busiest_location_per_hour, batch.pickup_quarantine, ["topic", "partition", "offset"]),
    (batch.landed_fare_mean, None, ["path", "line_no"]),
    (batch.landed_busiest_location_per_hour, None, ["path", "line_no"]),
])
def test_rejected_records_are_in_the_quarantine_table(spark, folder, job, rejects, keys):
    root = tempfile.mkdtemp(prefix="quarantine-")
    job(spark, folder, f"{root}/job")
    stored = spark.read.parquet(f"{root}/job")
    assert stored.columns == [*keys, "line", "reason"] and stored.where("reason is null").count() == 0
    assert stored.count() == stored.select(*keys).distinct().count() > 0
    if rejects:
        rejects(spark, folder, f"{root}/own")
        own = spark.read.parquet(f"{root}/own")
        assert own.count() == stored.count() and own.exceptAll(stored).count() == 0


def test_snapshot_retry_leaves_one_copy(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    writer = SnapshotWriter(root)
    first = spark.createDataFrame([("a", 1)], "k string, n int")
    writer(first, 0)
    writer(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int"), 0)
    # Any reader finds one copy, also after a restart.
    SnapshotWriter(root)(first, 0)
    assert spark.read.parquet(f"{root}/batch_no=0").count() == 2
    os.makedirs(os.path.join(root, "batch_no=1"))
    assert [b for b, _ in complete_folders(spark, "file://" + root)] == [0]
    got = read_snapshots(spark, root, first.schema).collect()
    assert sorted((r.batch_no, r.k, r.n) for r in got) == [(0, "a", 1), (0, "b", 2)]
    with pytest.raises(FileExistsError):
        SnapshotWriter(root)(first, 1)


def test_alternating_state_flips_idle_keys(spark):
    root = tempfile.mkdtemp(prefix="alt-")
    key = T.StructType([T.StructField("k", T.StringType())])
    sink = AlternatingState(spark, root, ["k"], "amount", ["offset"], key)
    schema = "k string, offset long, amount double"
    sink(spark.createDataFrame([("x", 1, 10.0)], schema), 0)
    sink(spark.createDataFrame([], schema), 1)
    sink(spark.createDataFrame([("x", 7, 3.0)], schema), 2)
    got = read_snapshots(spark, root, sink.schema).orderBy("batch_no").collect()
    assert [(r.batch_no, r.total, r.n) for r in got] == [(0, 10.0, 1), (1, -10.0, -1), (2, 13.0, 2)]


def test_text_scan_numbers_lines_per_file(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    # Made-up landed files for the test: CSV with quotes, a CR, an empty last line.
    files = {
        "landing/tickets/dt=2024-03-04/part-000.csv": ["h1,h2", 'a,"b, c"', "x\r", ""],
        "landing/notes/dt=2024-03-04/part-001.txt": ["one two", "", "three"],
    }
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write("".join(v + "\n" for v in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted(tuple(r) for r in landing.scan_text_files(spark, root, "").collect())
        only = sorted(tuple(r) for r in landing.scan_text_files(spark, root, "landing/notes/").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = sorted((rel, i + 1, v) for rel, lines in files.items() for i, v in enumerate(lines))
    assert got == expected
    assert only == [e for e in expected if e[0].startswith("landing/notes/")]


def test_text_scan_keeps_unusual_file_names(spark):
    root = tempfile.mkdtemp(prefix="landed names+")
    rel = "landing/notes/dt=2024-03-04/a b+c%41.txt"
    os.makedirs(os.path.dirname(os.path.join(root, rel)))
    with open(os.path.join(root, rel), "w") as f:
        f.write("x\ny\n")
    got = sorted(tuple(r) for r in landing.scan_text_files(spark, root).collect())
    assert got == [(rel, 1, "x"), (rel, 2, "y")]


def test_empty_snapshots_read_back(spark):
    root = tempfile.mkdtemp(prefix="empty-snap-")
    writer = SnapshotWriter(root)
    schema = "k string, n int"
    writer(spark.createDataFrame([], schema), 0)
    writer(spark.createDataFrame([], schema).repartition(3), 1)
    got = read_snapshots(spark, root, spark.createDataFrame([], schema).schema)
    assert got.count() == 0 and got.columns == ["batch_no", "k", "n"]
    writer(spark.createDataFrame([("a", 1)], schema), 2)
    assert [(r.batch_no, r.k) for r in read_snapshots(spark, root, got.drop("batch_no").schema).collect()] == [(2, "a")]


def test_text_scan_prefixes(spark):
    root = tempfile.mkdtemp(prefix="prefix-scan-")
    for rel in ("landing/tickets/a.csv", "landing/tickets2/b.csv", "landing/notes/c.txt"):
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as f:
            f.write(rel + "\n")
    paths_of = lambda folder: sorted(r.path for r in landing.scan_text_files(spark, root, folder).collect())
    assert paths_of("landing/tickets/") == ["landing/tickets/a.csv"]
    assert paths_of("landing/tick") == ["landing/tickets/a.csv", "landing/tickets2/b.csv"]
    assert paths_of("landing/none/") == [] and paths_of("nothing") == []
    assert len(paths_of("")) == 3
