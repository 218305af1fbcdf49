"""Physical plans keep the shapes that matter at scale."""

import contextlib
import io
import os
import tempfile

import pytest

from keyfold.plans import batch
from keyfold.sources import landing

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["word_count", "top_k_words", "keyed_mean", "busiest_location_per_hour",
                                  "count_by_composite_key", "multi_measure_by_key", "ordered_difference"])
def test_core_workloads_stay_in_the_jvm(spark, folder, name):
    plan = plan_of(getattr(batch, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_is_a_take_ordered(spark, folder):
    assert "TakeOrderedAndProject" in plan_of(batch.top_k_words(spark, folder))


def test_ordered_fold_uses_hash_aggregates_only(spark, folder):
    plan = plan_of(batch.ordered_difference(spark, folder))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_of(batch.word_count(spark, folder))
    assert "ReadSchema: struct<value:binary>" in plan


def test_offsets_filter_reaches_the_scan(spark, folder):
    from keyfold.plans.tables import TICKET_FEED, topic_table
    from keyfold.sources import topic

    df = topic.from_offsets(topic_table(spark, folder, TICKET_FEED), {0: 10, 1: -2, 2: -1})
    plan = plan_of(df)
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [Or (" in plan, plan


def test_text_scan_does_not_shuffle_lines(spark):
    root = tempfile.mkdtemp(prefix="plan-scan-")
    os.makedirs(os.path.join(root, "landing/notes"))
    with open(os.path.join(root, "landing/notes/a.txt"), "w") as f:
        f.write("x\ny\n")
    plan = plan_of(landing.scan_text_files(spark, root))
    assert "BroadcastHashJoin" in plan
    # The only exchanges are the per-split aggregate's, below the broadcast.
    top = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in top


@pytest.mark.parametrize("query", ["sum_by_key", "multi_measure_by_key", "argmax_by_key", "count_by_composite_key"])
def test_aggregates_read_only_the_payload(spark, data_root, query):
    from keyfold.plans import batch

    plan = plan_of(getattr(batch, query)(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:binary>" in plan


def test_take_returns_any_number_of_rows(spark, data_root):
    from keyfold.plans import batch

    rows = batch.take_n(spark, f"{data_root}/sf0.01", 2000).collect()
    places = [(r["partition"], r["offset"]) for r in rows]
    assert len(places) == 2000 and places == sorted(places)


def test_stream_keeps_the_session_partitions(spark):
    from keyfold.streaming.replay import default_state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        assert default_state_partitions(spark) == 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_trailing_white_space_is_removed_in_linear_time(spark):
    from pyspark.sql import functions as F

    from keyfold.functions.text import rstrip_whitespace

    texts = ["a" + " " * 200_000 + "b \t", "  ", "", "x\u00a0\n", " y"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", rstrip_whitespace(F.col("t")).alias("r"))
    assert all(r["r"] == r["t"].rstrip() for r in rows.collect())


def test_command_line_writes_a_result(spark, folder):
    from keyfold.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    main(["top_k_words", folder, "--out", out])
    assert [r.rank for r in spark.read.parquet(out).orderBy("rank").collect()] == [1, 2, 3]
