"""Jobs and operators on small hand-built rows, including odd ones."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import json_records as J
from trafficlens.functions.tokens import split_tokens
from trafficlens.functions.urls import is_static_asset, normalize_url
from trafficlens.operators.joins import interval_join
from trafficlens.plans import clicks, logins, payments


def env(message, platform="dsmp"):
    import json
    return json.dumps({"fields": {"source_platform": platform, "log_topic": "http"}, "message": message})


def test_routing_cases(spark):
    rows = [
        (1, env('{"method":"GET"}')), (2, env('{"method":null}')),
        (3, env('{"statusCode":200}')), (4, env("{}")), (5, env('{"header":{"method":["x"]}}')),
        (6, env("{bad")), (7, env("[1]")), (8, None), (9, env('{"method":"GET"}', "DSMP")),
        (10, '{"fields":{},"message":"{}"}'), (11, ""),
    ]
    df = spark.createDataFrame(rows, "record_id long, value string")
    got = dict(J.route_records(df).select("record_id", "route").collect())
    assert got == {1: "request", 2: "request", 3: "response", 4: "response", 5: "response",
                   6: "invalid", 7: "invalid", 8: "invalid", 9: "other_platform",
                   10: "invalid", 11: "invalid"}


def test_url_rules(spark):
    uris = ["/api/v1/test?id=1&?=5", "?a", "/a.js", "/a.css?v=2", "/x\ny", "/a.JS", "/a.json",
            "/a.woff2", "/a.jpg", "/a.js/b", "/a.js#x", "/a?f=b.js", None]
    df = spark.createDataFrame([(u,) for u in uris], "uri string").select(
        "uri", normalize_url(F.col("uri")).alias("url"))
    out = {r["uri"]: (r["url"], r["asset"]) for r in
           df.select("uri", "url", is_static_asset(F.col("url")).alias("asset")).collect()}
    assert out["/api/v1/test?id=1&?=5"] == ("/api/v1/test", False)
    assert out["?a"] == ("", False)
    for u in ["/a.js", "/a.css?v=2", "/x\ny"]:
        assert out[u][1] is True, u
    for u in ["/a.JS", "/a.json", "/a.woff2", "/a.jpg", "/a.js/b", "/a.js#x", "/a?f=b.js"]:
        assert out[u][1] is False, u
    assert out[None] == (None, None)


def test_event_time_text(spark):
    df = spark.createDataFrame([("2024-01-01T10:20:30.123456+08:00",), ("2024-01-01T10:20:30",),
                                ("yesterday",), (None,)], "t string")
    got = [r[0] for r in df.select(J.event_time_from_text(F.col("t"), "+08:00")).collect()]
    want = dt.datetime(2024, 1, 1, 2, 20, 30)
    assert got[0] == want and got[1] == want and got[2] is None and got[3] is None


def test_tokens(spark):
    df = spark.createDataFrame([("a b a",), (" A  b  ",), ("",), ("  ",), ("a\tb",), (None,)], "v string")
    got = [r[0] for r in df.select(split_tokens(F.col("v"))).collect()]
    assert got == [["a", "b", "a"], ["", "A", "", "b"], [""], [], ["a\tb"], None]


def test_click_top_two(spark, tmp_path):
    rows = [("Mary", "/a", 1000), ("Bob", "/a", 2000), ("Alice", "/b", 3000), ("Cary", "/c", 6000),
            ("Bob", "/c", 10000), ("Bob", None, 10000)]
    df = spark.createDataFrame(rows, "user_name string, url string, ts_ms long")
    got = sorted((r["window_end"], r["rank"], r["url"], r["clicks"]) for r in clicks.top_clicked(df).collect())
    def ts(s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    assert got == [(ts(5), 1, "/a", 2), (ts(5), 2, "/b", 1), (ts(10), 1, "/a", 2), (ts(10), 2, "/b", 1),
                   (ts(15), 1, "/c", 2), (ts(20), 1, "/c", 1)]


def login_rows(spark, events):
    """Made-up login events: (user, status, seconds) in input order."""
    rows = [(i + 1, u, "10.0.0.1", s, dt.datetime(2025, 6, 2) + dt.timedelta(seconds=t), s == "fail")
            for i, (u, s, t) in enumerate(events)]
    return spark.createDataFrame(
        rows, "line_no long, user_id long, ip string, status string, ts timestamp, is_failure boolean")


def test_failure_runs_and_pairs(spark):
    base = 1000
    ev = [(1035, "fail", base + 842), (1035, "fail", base + 847), (1035, "fail", base + 843),
          (1035, "fail", base + 845), (1, "fail", 0), (1, "fail", 2), (1, "fail", 5),
          (2, "fail", 0), (2, "fail", 1), (2, "success", 2), (2, "fail", 3)]
    df = login_rows(spark, ev)
    runs = sorted((r["user_id"], r["first_line_no"], r["last_line_no"]) for r in logins.failure_runs(df).collect())
    assert runs == [(1035, 1, 4), (1035, 3, 2)]


def test_interval_join_bounds(spark):
    o = spark.createDataFrame([("u", "o1", 20000)], "user_name string, order_id string, ots long")
    c = spark.createDataFrame([("u", t) for t in (14999, 15000, 30000, 30001)] + [("v", 20000)],
                              "user_name string, cts long")
    got = sorted(r["cts"] for r in interval_join(o, c, "user_name", "ots", "cts", -5000, 10000).collect())
    assert got == [15000, 30000]


def reconcile_model(app, prov, timeout=5000):
    """Straight per-key scan with one waiting slot per side."""
    out = []
    keys = {a[0] for a in app} | {p[0] for p in prov}
    for k in keys:
        recs = [(a[2], 0, a[1], None, a) for a in app if a[0] == k] + \
               [(p[3], 1, p[1], p[2], p) for p in prov if p[0] == k]
        recs.sort(key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or "")))
        slot = {0: None, 1: None}
        for r in recs:
            side, other = r[1], 1 - r[1]
            w = slot[other]
            if w is not None and r[0] - w[0] <= timeout:
                a, p = (r, w) if side == 0 else (w, r)
                out.append((k, "matched", a[0], a[2], p[0], p[2], p[3]))
                slot[other] = None
                continue
            if w is not None:
                out.append(lone(k, w))
                slot[other] = None
            if slot[side] is not None:
                out.append(lone(k, slot[side]))
            slot[side] = r
        for s in (0, 1):
            if slot[s] is not None:
                out.append(lone(k, slot[s]))
    return sorted(out, key=str)


def lone(k, r):
    if r[1] == 0:
        return (k, "provider_missing", r[0], r[2], None, None, None)
    return (k, "app_missing", None, None, r[0], r[2], r[3])


def run_reconcile(spark, app, prov):
    a = spark.createDataFrame(app, "order_id string, channel string, ts_ms long")
    p = spark.createDataFrame(prov, "order_id string, channel string, status string, ts_ms long")
    return sorted((tuple(r) for r in payments.reconcile_payments(a, p).collect()), key=str)


def test_reconcile_fixture(spark):
    app = [("Order-1", "card", 1000), ("Order-2", "card", 2000), ("o3", "card", 3000),
           ("o5", "card", 5000), ("o6", "card", 5000), ("o7", "card", 7000),
           ("o8", "card", 1000), ("o8", "card", 2000)]
    prov = [("Order-1", "card", "success", 1000), ("Order-2", "card", "success", 2000),
            ("o4", "card", "success", 4000), ("o5", "card", "success", 10000),
            ("o6", "card", "success", 10001), ("o7", "card", "fail", 6000), ("o8", "card", None, 3000)]
    got = run_reconcile(spark, app, prov)
    assert got == reconcile_model(app, prov)
    outcomes = {(r[0], r[1]) for r in got}
    assert ("o5", "matched") in outcomes and ("o7", "matched") in outcomes
    assert ("o6", "provider_missing") in outcomes and ("o6", "app_missing") in outcomes
    assert sum(1 for r in got if r[0] == "o8" and r[1] == "matched" and r[2] == 2000) == 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reconcile_random_against_model(spark, seed):
    rng = random.Random(seed)
    app, prov = [], []
    for i in range(60):
        k = f"k{rng.randrange(8)}"
        t = rng.randrange(0, 40000, 500)
        ch = rng.choice(["card", "wallet", None])
        if rng.random() < 0.5:
            app.append((k, ch, t))
        else:
            prov.append((k, ch, rng.choice(["success", "fail", None]), t))
    assert run_reconcile(spark, app, prov) == reconcile_model(app, prov)
