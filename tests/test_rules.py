"""Edge cases of the record rules and operators, on small rows built here."""

# Ticket, pickup and word lines built in this file are made up for the tests.

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions import records
from keyfold.functions.text import decode_utf8, encode_utf8, rstrip_whitespace
from keyfold.operators import aggregates, extract, ranking
from keyfold.plans import jobs
from keyfold.sources import landing, topic


def lines_df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, line string")


def test_words_keep_empty_pieces_and_tabs(spark):
    df = lines_df(spark, ["a  b ", "", "a\tb", None])
    got = sorted((r.id, r.pos, r.word) for r in extract.tokens(df, ["id"]).collect())
    assert got == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (0, 3, ""), (1, 0, ""), (2, 0, "a\tb")]


def test_pickup_location_cut_at_first_comma_minus_two_characters(spark):
    df = lines_df(spark, [
        '3/4/2024,1:00:00 AM," 5 Elm St Town, XX",,,',
        '3/4/2024,1:00:00 AM," No Comma",,,',
        '3/4/2024,1:00:00 AM,Plain,,,',
        '3/4/2024,1:00:00 AM,"",,,',
    ])
    got = dict((r.id, r.loc) for r in extract.pickups(df, ["id"]).collect())
    assert got == {0: "5 Elm St Town", 1: 'No Comma"', 2: "ain", 3: ""}


@pytest.mark.parametrize("clock,hour", [
    ("12:00:00 AM", 0), ("12:30:00 PM", 12), ("1:05:00 PM", 13), ("1:05:00 pm", 1),
    ("13:00:00 PM", 25), ("11:59:59 AM", 11), ("13:00:00", None), ("x:00:00 PM", None),
    ("7:00:00 PM extra", 19),
])
def test_clock_hour(spark, clock, hour):
    df = spark.createDataFrame([(clock,)], "clock string")
    assert records.with_hour_of_day(df, "clock", "h").first().h == hour


@pytest.mark.parametrize("amount,value", [
    ("42100", 42100.0), ("12e3", 12000.0), ("-4200", -4200.0), ("+1.5", 1.5), (".5", 0.5), ("5.", 5.0),
    (" 42 ", 42.0), ("42\r", 42.0), ("42 ", 42.0), ("123.45", 123.45),
    ("N/A", None), ("", None), ("amount", None), ("1_000", None), ("-", None), ("1d", None), ("inf", None),
])
def test_ticket_amount_rule(spark, amount, value):
    df = lines_df(spark, [f"0001,7,Economy,{amount}"])
    got = extract.tickets(df, ["id"]).collect()
    assert (got[0].amount if got else None) == value


def test_ticket_rejects_name_the_check(spark):
    df = lines_df(spark, ["a,b", None, "1,2,Economy,N/A", "1,2,Economy,10,extra"])
    rejects = {r.id: r.reason for r in extract.ticket_rejects(df, ["id"]).collect()}
    assert set(rejects) == {0, 1, 2}
    assert "fields" in rejects[0] and "null" in rejects[1] and "number" in rejects[2]
    assert [r.id for r in extract.tickets(df, ["id"]).collect()] == [3]


def test_argmax_tie_goes_to_greatest_and_top_k_to_smallest(spark):
    rows = [(0, "B"), (0, "B"), (0, "a"), (0, "a"), (0, "z")]
    df = spark.createDataFrame(rows, "pickup_hour int, loc string")
    counts = aggregates.count_by(df, ["pickup_hour", "loc"])
    assert aggregates.argmax_by(counts, ["pickup_hour"], "loc").first().loc == "a"
    top = ranking.top_k(counts.withColumnRenamed("loc", "word"), [F.col("n").desc(), F.col("word")], 1)
    assert top.first().word == "B"


def test_ordered_difference_is_a_left_fold(spark):
    df = spark.createDataFrame(
        [("x", 0, 1, 10.0), ("x", 0, 2, 3.0), ("x", 1, 0, 2.0), ("y", 0, 5, 10.0), ("y", 0, 9, 3.0)],
        "k string, partition int, offset long, amount double")
    d = aggregates.ordered_difference(df, ["k"], "amount", ["partition", "offset"])
    got = {r.k: (r.total, r.n, r.ratio) for r in d.select("*", aggregates.ratio("total", "n").alias("ratio")).collect()}
    assert got == {"x": (5.0, -1, -5.0), "y": (7.0, 0, None)}


def test_seed_merge(spark):
    snap = spark.createDataFrame([("A", 30.0, 2), ("C", 10.0, 1)], "fare_class string, total double, n long")
    seed = spark.createDataFrame([("A", 0.0, 1), ("B", 0.0, 1)], "fare_class string, total double, n long")
    got = {r.fare_class: (r.mean, r.total, r.n) for r in jobs.FARE_MEAN.finalize(snap, seed).collect()}
    assert got == {"A": (10.0, 30.0, 3), "B": (0.0, 0.0, 1), "C": (10.0, 10.0, 1)}


def test_job_without_steps_is_an_error_and_without_aggregate_is_valid(spark):
    with pytest.raises(ValueError, match="no steps"):
        jobs.KeyedJob("empty", None)
    with pytest.raises(ValueError, match="no measure"):
        jobs.KeyedJob("keys only", jobs.ticket_rows, ("fare_class",))
    extract_only = jobs.KeyedJob("tickets", jobs.ticket_rows)
    rows = extract_only.run(lines_df(spark, ["1,2,A,10", "bad"])).collect()
    assert [(r.fare_class, r.amount) for r in rows] == [("A", 10.0)]


def test_busiest_location_covers_every_hour(spark):
    lines = [f"3/4/2024,{h % 12 or 12}:00:00 {'AM' if h < 12 else 'PM'},\" {h} Main St, BX\",,," for h in range(24)]
    df = lines_df(spark, lines)
    out = jobs.BUSIEST_LOCATION.run(df).collect()
    assert [r.pickup_hour for r in out] == list(range(24))
    assert out[13].loc == "13 Main St"


def test_decode_replaces_invalid_utf8(spark):
    # Made-up payloads for the test: one valid, one with a stray byte.
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"a\xffb"),), (None,), (bytearray(b""),)],
                               "value binary")
    assert [r.line for r in df.select(decode_utf8("value").alias("line")).collect()] == ["ok", "a�b", None, ""]


def test_encode_strips_all_trailing_unicode_white_space(spark):
    df = spark.createDataFrame([("a b \t\r  ",), ("  ",), (" lead",), ("x\x1c",)], "v string")
    got = [bytes(r.b) for r in df.select(encode_utf8(rstrip_whitespace("v")).alias("b")).collect()]
    assert got == [b"a b", b"", b" lead", b"x"]


def test_from_offsets(spark):
    rows = [(None, b"v", "t", p, o, None, 0) for p in (0, 1) for o in range(5)]
    df = spark.createDataFrame(rows, topic.TOPIC_SCHEMA)
    assert topic.from_offsets(df, "earliest").count() == 10
    assert topic.from_offsets(df, "latest").count() == 0
    got = sorted((r.partition, r.offset) for r in topic.from_offsets(df, {0: 3, 1: -2}).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]


def test_kafka_options():
    opts = topic.kafka_options("h:9092", "chat_lines", {0: 5, 1: -2})
    assert opts["subscribe"] == "chat_lines" and opts["kafka.bootstrap.servers"] == "h:9092"
    assert opts["startingOffsets"] == '{"chat_lines": {"0": 5, "1": -2}}'
    assert topic.kafka_options("h", "t", "earliest")["startingOffsets"] == "earliest"
    with pytest.raises(ValueError):
        topic.kafka_options("h", "t", "middle")


def test_numbered_positions_have_no_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("n"), F.col("id").cast("string").alias("word"))
    out = ranking.numbered(df.repartition(7), [F.col("n").desc(), F.col("word")], "pos").collect()
    assert [r.pos for r in out] == list(range(1, 1001))
    expected = sorted(((r.n, r.word) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(r.n, r.word) for r in out] == expected


def test_take_keeps_partition_offset_order(spark):
    rows = [(None, b"v", "t", p, o, None, 0) for p in (1, 0) for o in (9, 3, 5)]
    df = spark.createDataFrame(rows, topic.TOPIC_SCHEMA)
    got = [(r.partition, r.offset) for r in ranking.take(df, [F.col("partition"), F.col("offset")], 4).collect()]
    assert got == [(0, 3), (0, 5), (0, 9), (1, 3)]


def test_struct_type_declared():
    assert isinstance(topic.TOPIC_SCHEMA, T.StructType)


def test_batch_kafka_read_from_latest_is_empty(spark):
    df = topic.read_kafka(spark, "unused:9092", "t", "latest", streaming=False)
    assert df.count() == 0 and df.schema == topic.TOPIC_SCHEMA


def test_stored_messages_are_counted_per_topic(spark):
    import tempfile

    path = tempfile.mkdtemp(prefix="topic-") + "/t"
    rows = [(None, b"b", "x"), (None, b"a", "x"), (None, b"a", "y")]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string")
    assert topic.store_messages(messages, path, ["x", "y", "z"]) == {"x": 2, "y": 1, "z": 0}
    stored = spark.read.parquet(path)
    assert sorted(bytes(r.value) for r in topic.subscribe(stored, "x").collect()) == [b"a", b"b"]


def test_publishing_needs_a_folder_of_files(capsys):
    from keyfold.streaming import topic_jobs

    with pytest.raises(SystemExit):
        topic_jobs.main(["publish", "--brokers", "unused:9092", "--topic", "t"])
    assert "publish needs --files" in capsys.readouterr().err


def test_lines_of_files_become_messages_and_word_counts(spark, tmp_path):
    from keyfold.plans.jobs import WORD_COUNT
    from keyfold.streaming.topic_jobs import file_messages

    # Lines made up for the test.
    (tmp_path / "a.txt").write_text("one two \none\n")
    counts = WORD_COUNT.run(landing.scan_text_files(spark, str(tmp_path)))
    assert {r.word: r.n for r in counts.collect()} == {"one": 2, "two": 1, "": 1}
    assert sorted(bytes(r.value) for r in file_messages(spark, str(tmp_path)).collect()) == [b"one", b"one two"]


def test_topic_job_command_line_lists_the_jobs(capsys):
    from keyfold.streaming import topic_jobs

    with pytest.raises(SystemExit):
        topic_jobs.main(["--help"])
    out = capsys.readouterr().out
    for job in ("word-count-per-batch", "seeded-fare-mean", "busiest-pickup-location", "copy-topic"):
        assert job in out


def test_kafka_reader_names_the_source(spark):
    # Without the connector on the classpath the reader fails at load, naming the kafka source.
    with pytest.raises(Exception, match="(?i)kafka"):
        topic.read_kafka(spark, "localhost:1", "t", "earliest", streaming=True)


def test_command_line_knows_every_query():
    from keyfold.__main__ import query_names

    names = set(query_names())
    for name in ("word_count", "keyed_mean", "stream_running_mean", "topic_to_table", "compare_fare_mean",
                 "one_definition_table_or_stream", "landed_word_count"):
        assert name in names


def test_strict_extraction_fails_on_a_bad_record(spark):
    good = lines_df(spark, ["1,2,A,10", "1,2,B,3"])
    assert extract.tickets(good, ["id"], strict=True).count() == 2
    bad = lines_df(spark, ["1,2,A,10", "ticket_no,flight_id,fare_conditions,amount"])
    with pytest.raises(Exception, match="rejected record: amount is not a decimal number"):
        extract.tickets(bad, ["id"], strict=True).collect()


def test_quote_aware_pickup_location_is_opt_in(spark):
    df = lines_df(spark, [
        '3/4/2024,1:00:00 AM," 5 Elm St Town, XX",,,',
        '3/4/2024,1:00:00 AM," No Comma",,,',
        '3/4/2024,1:00:00 AM,Plain,,,',
        '3/4/2024,1:00:00 AM,"",,,',
        '3/4/2024,1:00:00 PM,"  Two Spaces, X",B02512,,',
    ])
    got = {r.id: (r.pickup_hour, r.loc) for r in extract.pickups(df, ["id"], quote_aware=True).collect()}
    assert got == {0: (1, "5 Elm St Town"), 1: (1, "No Comma"), 2: (1, "Plain"), 3: (1, ""), 4: (13, "Two Spaces")}
    default = {r.id: r.loc for r in extract.pickups(df, ["id"]).collect()}
    assert default[2] == "ain" and default[1] == 'No Comma"'
