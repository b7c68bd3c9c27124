"""Jobs without reference SQL, checked against small Python models or their
stated error bounds on the small tables."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from test_fixtures import reconcile_model
from trafficlens.plans import clicks, http, logins, payments, words


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(data_root, request):
    return os.path.join(data_root, request.param)


def test_shared_ip_groups_match_union_find(spark, base):
    ev = logins.events(spark, base).select("user_id", "ip").collect()
    users = {r[0] for r in ev}
    by_ip = defaultdict(set)
    for u, ip in ev:
        if ip is not None:
            by_ip[ip].add(u)
    parent = {u: u for u in users}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u
    for members in by_ip.values():
        if len(members) <= 20:
            first, *rest = sorted(members)
            for m in rest:
                a, b = find(first), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in users:
        groups[find(u)].append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r[0]: (r[1], r[2]) for r in logins.shared_ip_user_groups(spark, base).collect()}
    assert got == want


def test_reconciliation_matches_model(spark, base):
    app = [tuple(r) for r in payments.app_payments(spark, base).collect()]
    prov = [tuple(r) for r in payments.provider_payments(spark, base).collect()]
    got = sorted((tuple(r) for r in payments.reconciliation(spark, base).collect()), key=str)
    assert got == reconcile_model(app, prov)
    assert sum(1 for r in got if r[1] == "matched") * 2 + sum(1 for r in got if r[1] != "matched") \
        == len(app) + len(prov)


def within_rank(values, v, q):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - exact) for r in ranks) <= tol


def test_latency_quantiles_within_bounds(spark, base):
    pairs = http.latency_pairs(http.records(spark, base)).select("url", "latency_ms").collect()
    by_url = defaultdict(list)
    for u, v in pairs:
        by_url[u].append(v)
    for r in http.request_latency_quantiles(spark, base).collect():
        vals = by_url[r["url"]]
        assert r["pairs"] == len(vals)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert within_rank(vals, r[col], q), (r["url"], col)
        assert r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"]


def close_count(approx, exact, rel):
    return approx == exact if exact <= 10 else abs(approx - exact) <= rel * exact


def test_approx_distinct_counts(spark, base):
    reqs = http.client_requests(http.records(spark, base)).where(F.col("url").isNotNull())
    exact = {r[0]: r[1] for r in reqs.groupBy("url").agg(F.count_distinct("client")).collect()}
    for r in http.approx_unique_clients_per_url(spark, base).collect():
        assert close_count(r["approx_clients"], exact[r["url"]], 0.05)
        assert r["approx_clients"] <= r["requests"]
    c = clicks.clicks(spark, base).where(F.col("url").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in c.groupBy("url", (F.col("ts_ms") / 86400000).cast("int"))
             .agg(F.count_distinct("user_name")).collect()}
    for r in clicks.approx_distinct_users_per_url(spark, base).collect():
        day = (r["day"].toordinal() - 719163)
        assert close_count(r["approx_users"], exact[(r["url"], day)], 0.05)
    toks = words.tokens_of(words.lines(spark, base)).where(F.col("word") != "")
    n_distinct = toks.select("word").distinct().count()
    row = words.approx_distinct_words(spark, base).first()
    assert row["tokens"] == toks.count()
    assert abs(row["approx_words"] - n_distinct) <= 0.03 * n_distinct


def test_funnel_counts(spark, base):
    c = clicks.clicks(spark, base).collect()
    o = clicks.orders(spark, base).collect()
    paid = {r["order_id"] for r in payments.app_payments(spark, base).collect()}
    conf = {r["order_id"] for r in payments.reconciliation(spark, base).collect()
            if r["outcome"] == "matched" and r["status"] == "success"}
    days = defaultdict(lambda: [set(), set(), set()])
    for r in c:
        days[r["ts_ms"] // 86400000][0].add(r["user_name"])
    for r in o:
        days[r["ts_ms"] // 86400000][1].add(r["user_name"])
        days[r["ts_ms"] // 86400000][2].add(r["order_id"])
    want = {d: (len(a), len(b), len(oid), len(oid & paid), len(oid & paid & conf))
            for d, (a, b, oid) in days.items()}
    got = {r["day"].toordinal() - 719163: tuple(r[1:]) for r in clicks.order_funnel_daily(spark, base).collect()}
    assert got == want


def test_checkpointed_ingest_keeps_every_record_once(spark, base):
    from trafficlens.streaming.ingest import checkpointed_topic_ingest
    out = checkpointed_topic_ingest(spark, base)
    src = http.records(spark, base).select(*out.columns)
    assert out.count() == src.count()
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_hourly_forecast_beats_same_hour_yesterday(spark, data_root):
    from trafficlens.plans import http_models
    base = os.path.join(data_root, "sf0.01")
    f = http_models.url_hourly_forecast(spark, base)
    assert f.count() == 50 * 24
    assert f.where(F.col("predicted") < 0).count() == 0
    reqs = http.page_requests(http.records(spark, base))
    actual = reqs.groupBy("url", http.utc_hour(F.col("event_ts")).alias("hour")).agg(F.count(F.lit(1)).alias("a"))
    yesterday = actual.select("url", (F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("hour"),
                              F.col("a").alias("b"))
    j = f.join(actual, ["url", "hour"], "left").join(yesterday, ["url", "hour"], "left").fillna(0, ["a", "b"])
    ours, naive = j.agg(F.sum(F.abs(F.col("predicted") - F.col("a"))),
                        F.sum(F.abs(F.col("b") - F.col("a")))).first()
    assert ours <= naive


def test_login_scoring_auc(spark, data_root):
    from trafficlens.plans import login_models
    base = os.path.join(data_root, "sf0.01")
    scored = login_models.login_failure_scoring(spark, base).join(
        logins.events(spark, base).select("line_no", "is_failure"), "line_no").collect()
    pos = [r["p_fail"] for r in scored if r["is_failure"]]
    neg = [r["p_fail"] for r in scored if not r["is_failure"]]
    import bisect
    neg_sorted = sorted(neg)
    wins = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p)
                                                          - bisect.bisect_left(neg_sorted, p)) for p in pos)
    assert wins / (len(pos) * len(neg)) >= 0.75
