"""Model reports and whole-table positions on small made-up inputs with known answers."""

import datetime as dt
import random

from pyspark.sql import functions as F
from trafficlens.plans.behavior import bot_scores, unusual_windows


def test_windows_stand_out_against_their_hour(spark):
    steady = [("/a", d, 0, 5, 0) for d in range(30)] + [("/b", d, 3, 4, 4) for d in range(10)] + [("/b", d, 4, 4, 0) for d in range(10)]
    rows = steady + [("/a", 30, 0, 100, 0), ("/b", 10, 4, 4, 4)]
    windows = spark.createDataFrame(rows, "url string, d long, h long, requests long, errors long").select(
        "url", F.timestamp_seconds(F.col("d") * 86400 + F.col("h") * 3600 + 10).alias("window_end"), "requests", "errors")
    got = sorted((r["url"], r["requests"], r["reason"]) for r in unusual_windows(windows).collect())
    assert got == [("/a", 100, "volume"), ("/b", 4, "errors")]


def test_scripted_clients_score_higher(spark):
    clients = spark.createDataFrame([("script", 1.0, 0.0, 1.0, 3600.0, 86400), ("person", 0.0, 1.2, 0.2, 10.0, 30)],
                                    "client string, agent_share double, gap_cv double, top_url_share double, "
                                    "requests_per_hour double, requests long")
    got = {r["client"]: r["bot_score"] for r in bot_scores(clients).collect()}
    assert got["script"] > 0.95 and got["person"] < 0.3
