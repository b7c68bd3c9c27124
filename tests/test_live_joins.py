"""Live joins of two streams equal their batch forms across a stop, on made-up payments and clicks."""

import random
from collections import Counter

import pytest

from live import run_in_batches
from trafficlens.operators.joins import interval_join
from trafficlens.plans.payments import reconcile_payments
from trafficlens.streaming.clicks import start_order_clicks
from trafficlens.streaming.payments import report_waiting, reported, start_reconciliation
from trafficlens.streaming.routes import routed_rows, start_routes

APP, PROVIDER = "order_id string, channel string, ts_ms long", "order_id string, channel string, status string, ts_ms long"


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_reconciliation(spark, tmp_path):
    rng = random.Random(1)
    batches = []
    for b in range(6):
        at = lambda: 20_000 * b + rng.choice([rng.randrange(20_000), rng.randrange(3000), 17_000 + rng.randrange(3000), 19_000])
        order = lambda: rng.choice(["a", "b", "c", None, *map(str, range(20))])
        app = [(order(), rng.choice(["card", None]), at()) for _ in range(60)]
        provider = [(order(), rng.choice(["card", "wallet"]), rng.choice(["success", None]), at()) for _ in range(60)]
        batches.append((app + app[:3], provider + provider[:3]) if b != 2 else ([], []))
    root = str(tmp_path / "out")
    run_in_batches(spark, str(tmp_path), [APP, PROVIDER], batches,
                   lambda app, provider: start_reconciliation(app, provider, root, str(tmp_path / "checkpoint")))
    report_waiting(spark, root)
    expected = reconcile_payments(*(spark.createDataFrame([r for b in batches for r in b[k]], s) for k, s in enumerate([APP, PROVIDER])))
    matched, unmatched = (rows_of(reported(spark, root, part)) for part in ("matched", "unmatched"))
    assert matched and unmatched
    assert matched + unmatched == rows_of(expected)


def test_order_clicks(spark, tmp_path):
    rng = random.Random(2)
    orders, clicks = "user_name string, order_id string, ts_ms long", "user_name string, url string, ts_ms long"
    user = lambda: rng.choice(["busy", "busy", "u1", "u2", "U1 "])
    batches = [([(user(), str(i), 30_000 * b + rng.randrange(30_000)) for i in range(20)],
                [(user(), rng.choice(["/a", None]), 30_000 * b + rng.randrange(30_000)) for _ in range(60)] * 2) for b in range(4)]
    out = str(tmp_path / "out")
    run_in_batches(spark, str(tmp_path), [orders, clicks], batches,
                   lambda o, c: start_order_clicks(o, c, out, str(tmp_path / "checkpoint")))
    o, c = (spark.createDataFrame([r for b in batches for r in b[k]], s) for k, s in enumerate([orders, clicks]))
    expected = interval_join(o.withColumnRenamed("ts_ms", "order_ts_ms"), c.withColumnRenamed("ts_ms", "click_ts_ms"), "user_name",
                             "order_ts_ms", "click_ts_ms", -5000, 10_000)
    got = spark.read.parquet(out)
    assert got.count() and rows_of(got) == rows_of(expected.select(*got.columns))


def test_order_clicks_keep_state_for_each_core_only(spark, tmp_path):
    orders, clicks = "user_name string, order_id string, ts_ms long", "user_name string, url string, ts_ms long"
    queries, usual = [], spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        def start(o, c):
            queries.append(start_order_clicks(o, c, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
            return queries[-1]
        run_in_batches(spark, str(tmp_path), [orders, clicks], [([("u", "1", 0)], [("u", "/a", 1)])] * 2, start)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    partitions = {s["numShufflePartitions"] for q in queries for p in q.recentProgress for s in p["stateOperators"]}
    assert partitions == {spark.sparkContext.defaultParallelism}


def test_routes(spark, tmp_path):
    schema, root = "route string, n long", str(tmp_path / "out")
    batches = [([("a", 1), ("b", 2), ("a", 1)],), ([("b", None)],), ([("a", 3)],)]
    start = lambda rows: start_routes(rows, ["a", "b", "c"], root, str(tmp_path / "checkpoint"))
    run_in_batches(spark, str(tmp_path), [schema], batches, start)
    assert {r: sorted(x.n or 0 for x in routed_rows(spark, root, r).collect()) for r in "abc"} == {"a": [1, 1, 3], "b": [0, 2], "c": []}
    with pytest.raises(Exception, match="no output for the route"):
        run_in_batches(spark, str(tmp_path / "stray"), [schema], [([("d", 1)],)] * 2,
                       lambda rows: start_routes(rows, ["a"], str(tmp_path / "x"), str(tmp_path / "y")))
