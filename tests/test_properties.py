"""Column rules against plain-Python versions of the same rules, on generated lines."""

# Ticket, pickup and word lines built in this file are made up for the tests.

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.functions import records
from keyfold.functions.text import UNICODE_WHITESPACE, rstrip_whitespace
from keyfold.operators import extract
from keyfold.plans.batch import parse_ticket_line

ALPHABET = st.sampled_from(list("aZ0159 ,:.-+eE_\t\r") + ["AM", "PM", "pm", "12", " ", "é", "　"])
LINES = st.lists(st.lists(ALPHABET, max_size=14).map("".join), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_hour(clock: str):
    """The clock rule written out in plain Python."""
    if " " not in clock:
        return None
    head, marker = clock.split(" ")[0], clock.split(" ")[1]
    text = head.split(":")[0].strip(UNICODE_WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", text) or abs(int(text)) >= 2**31 - 12:
        return None
    hour = int(text)
    if marker == "PM" and hour != 12:
        hour += 12
    if marker == "AM" and hour == 12:
        hour = 0
    return hour


@SETTINGS
@given(LINES)
def test_words_rejoin_to_the_line(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, line string")
    pieces = extract.tokens(df, ["id"]).collect()
    rebuilt = {}
    for r in sorted(pieces, key=lambda r: (r.id, r.pos)):
        rebuilt.setdefault(r.id, []).append(r.word)
    assert {i: " ".join(ws) for i, ws in rebuilt.items()} == dict(enumerate(lines))


@SETTINGS
@given(LINES)
def test_ticket_rule_equals_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, line string")
    got = {r.id: (r.fare_class, r.amount) for r in extract.tickets(df, ["id"]).collect()}
    want = {i: parse_ticket_line(v) for i, v in enumerate(lines) if parse_ticket_line(v) is not None}
    assert got == want


@SETTINGS
@given(st.lists(st.lists(ALPHABET, max_size=10).map("".join), min_size=1, max_size=40))
def test_clock_rule_equals_python(spark, clocks):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(clocks)], "id int, clock string")
    got = {r.id: r.h for r in records.with_hour_of_day(df, "clock", "h").collect()}
    assert got == {i: python_hour(c) for i, c in enumerate(clocks)}


@SETTINGS
@given(LINES)
def test_rstrip_equals_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, line string")
    got = {r.id: r.s for r in df.select("id", rstrip_whitespace("line").alias("s")).collect()}
    assert got == {i: v.rstrip() for i, v in enumerate(lines)}
