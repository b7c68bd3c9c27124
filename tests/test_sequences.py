"""Chunked sequence operators agree with the plain per-key windows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.sequences import run_lengths, sessionize, with_previous


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        # A hot key with most rows, a few small keys and a null key.
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        rows.append((key, rng.randrange(0, 2000), i, rng.random() < 0.6))
    return spark.createDataFrame(rows, "k string, t long, id long, f boolean")


def order():
    return [F.col("t"), F.col("id")]


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("width", [1, 7, 50, 5000])
def test_previous_rows(spark, events, width):
    cols = ["id", "prev1_id", "prev2_id", "prev3_t"]
    plain = with_previous(events, ["k"], order(), ["id", "t"], steps=3)
    chunked = with_previous(events, ["k"], order(), ["id", "t"], steps=3,
                            chunk=F.floor(F.col("t") / width))
    assert collect(chunked, cols) == collect(plain, cols)


@pytest.mark.parametrize("width", [1, 13, 5000])
def test_sessions(spark, events, width):
    plain = sessionize(events, ["k"], F.col("t"), order(), F.lit(20))
    chunked = sessionize(events, ["k"], F.col("t"), order(), F.lit(20), chunk=F.floor(F.col("t") / width))
    assert collect(chunked, ["id", "session_start"]) == collect(plain, ["id", "session_start"])


@pytest.mark.parametrize("width", [1, 9, 5000])
def test_runs(spark, events, width):
    want, seen = [], {}
    for k, _, i, flag in sorted(events.collect(), key=lambda r: (r["t"], r["id"])):
        run, last = seen.get(k, ([], None))
        want.append((i, len(run), run[0] if run else None, last))
        seen[k] = (run + [i] if flag else [], i)
    got = run_lengths(events, ["k"], order(), F.col("f"), "run", "first", F.col("id"), previous=("id",),
                      chunk=F.floor(F.col("t") / width))
    assert collect(got, ["id", "run", "first", "prev1_id"]) == sorted(want)


def test_runs_and_sessions_join_one_small_table(spark, events):
    chunk = F.floor(F.col("t") / 50)
    for out in (run_lengths(events, ["k"], order(), F.col("f"), "run", "first", F.col("id"), previous=("id",), chunk=chunk),
                sessionize(events, ["k"], F.col("t"), order(), F.lit(20), chunk=chunk)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") <= 4 and plan.count("Join") == 1


@pytest.mark.parametrize("width", [1, 3, 5000])
def test_runs_keep_nulls(spark, width):
    rows = [(None, 1, None, True), (None, 2, 12, True), (None, 3, 13, None), (None, 4, None, True), (None, 5, 15, False),
            ("a", 1, 21, True), ("a", 2, None, True), ("a", 9, 23, True), ("a", 10, 24, False)]
    table = spark.createDataFrame(rows, "k string, t long, v long, f boolean")
    got = run_lengths(table, ["k"], [F.col("t")], F.col("f"), "run", "first", F.col("v"), previous=("v",),
                      chunk=F.floor(F.col("t") / width))
    assert got.columns == ["k", "t", "v", "f", "run", "prev1_v", "first"]
    assert {(r.k, r.t): (r.run, r["first"], r.prev1_v) for r in got.collect()} == {
        (None, 1): (0, None, None), (None, 2): (1, None, None), (None, 3): (2, None, 12), (None, 4): (0, None, 13),
        (None, 5): (1, None, None), ("a", 1): (0, None, None), ("a", 2): (1, 21, 21), ("a", 9): (2, 21, None),
        ("a", 10): (3, 21, 23)}
    assert run_lengths(table.limit(0), ["k"], [F.col("t")], F.col("f"), chunk=F.floor(F.col("t") / width)).count() == 0


def test_runs_shuffle_no_copies_of_columns(spark, events):
    runs = run_lengths(events, ["k"], order(), F.col("f"), "run", "first", F.col("id"), previous=("id",),
                       chunk=F.floor(F.col("t") / 50))
    lines = runs._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = [below for line, below in zip(lines, lines[1:]) if re.search(r"Exchange hashpartitioning\(_k#\d+, _b#", line)]
    # The key is the only struct that rows take along.
    assert dealt and all(below.count("struct(") <= 1 for below in dealt)
