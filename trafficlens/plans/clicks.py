"""Click-stream jobs over ``click_log`` and ``order_log``.

Times are epoch milliseconds (``ts_ms``); user names and URLs are exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import epoch_ms_day
from ..operators.joins import asof_last, interval_join
from ..operators.ranking import top_n
from ..operators.sequences import sessionize, with_previous
from ..operators.windows import sliding_counts
from ..sources.tables import read_table

CLICK_WINDOW_S = 10
CLICK_SLIDE_S = 5
CLICK_TOP = 2
USER_A = "svc-monitor"
USER_B = "guest"
FOLLOWUP_DELAY_MS = 10_000
BAND_BEFORE_MS = 5_000
BAND_AFTER_MS = 10_000
JOIN_WINDOW_MS = 100_000
SESSION_GAP_MS = 1_800_000
ATTRIBUTION_LOOKBACK_MS = 1_800_000
HLL_LG_K = 14
# Time chunks that split a busy user's clicks over many tasks.
USER_CHUNK_MS = 600_000


def user_chunk():
    return F.floor(F.col("ts_ms") / F.lit(USER_CHUNK_MS))


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_log")


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_log")


def top_clicked(click_rows: DataFrame, n: int = CLICK_TOP) -> DataFrame:
    """Top ``n`` URLs per 10 s window sliding by 5 s."""
    with_ts = (click_rows.where(F.col("url").isNotNull())
               .withColumn("_ts", F.timestamp_millis("ts_ms")))
    counts = sliding_counts(with_ts, "_ts", ["url"], CLICK_WINDOW_S, CLICK_SLIDE_S, "clicks")
    return (top_n(counts, ["window_end"], [F.col("clicks").desc(), F.col("url").asc()], n)
            .select("window_end", F.col("rank").cast("int").alias("rank"), "url", "clicks"))


def top_clicked_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 2 clicked URLs in every 10 s window sliding by 5 s."""
    return top_clicked(clicks(spark, base_dir))


def route_clicks(click_rows: DataFrame, user_a: str = USER_A, user_b: str = USER_B) -> DataFrame:
    """Label every click with exactly one route: user_a, user_b or rest."""
    u = F.col("user_name")
    route = (F.when(u == F.lit(user_a), F.lit("user_a"))
             .when(u == F.lit(user_b), F.lit("user_b")).otherwise(F.lit("rest")))
    return click_rows.select("user_name", "url", "ts_ms", route.alias("route"))


def click_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with its route; write routes apart with ``partitionBy``."""
    return route_clicks(clicks(spark, base_dir))


def click_followup_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow-ups due 10 s of event time after each click, merged per user and due time."""
    c = clicks(spark, base_dir)
    return (c.groupBy("user_name", (F.col("ts_ms") + F.lit(FOLLOWUP_DELAY_MS)).alias("due_ms"))
            .agg(F.count(F.lit(1)).alias("requests")))


def order_click_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the same user's clicks from 5 s before to 10 s after it."""
    o = orders(spark, base_dir).select("user_name", "order_id", F.col("ts_ms").alias("order_ts_ms"))
    c = clicks(spark, base_dir).select("user_name", "url", F.col("ts_ms").alias("click_ts_ms"))
    return (interval_join(o, c, "user_name", "order_ts_ms", "click_ts_ms",
                          -BAND_BEFORE_MS, BAND_AFTER_MS)
            .select("user_name", "order_id", "order_ts_ms", "url", "click_ts_ms"))


def click_order_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and orders of a user in the same 100 s tumbling window, paired."""
    win = F.floor(F.col("ts_ms") / F.lit(JOIN_WINDOW_MS))
    c = clicks(spark, base_dir).select("user_name", win.alias("_w"),
                                       F.col("ts_ms").alias("click_ts_ms"), "url")
    o = orders(spark, base_dir).select("user_name", win.alias("_w"), "order_id",
                                       F.col("ts_ms").alias("order_ts_ms"))
    return (c.join(o, ["user_name", "_w"])
            .select("user_name",
                    F.timestamp_millis((F.col("_w") + 1) * F.lit(JOIN_WINDOW_MS)).alias("window_end"),
                    "click_ts_ms", "url", "order_id", "order_ts_ms"))


def click_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's clicks cut into sessions at gaps over 30 minutes."""
    c = clicks(spark, base_dir)
    tagged = sessionize(c, ["user_name"], F.col("ts_ms"), [F.col("ts_ms")],
                        F.lit(SESSION_GAP_MS), session_col="start_ms", chunk=user_chunk())
    return (tagged.groupBy("user_name", "start_ms")
            .agg(F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("url").alias("distinct_urls")))


def url_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often users go from one URL to the next, with each next URL's share."""
    from pyspark.sql import Window
    c = clicks(spark, base_dir).where(F.col("url").isNotNull())
    prev = with_previous(c, ["user_name"], [F.col("ts_ms"), F.col("url")], ["url"], chunk=user_chunk())
    steps = (prev.select(F.col("prev1_url").alias("from_url"), F.col("url").alias("to_url"))
             .where(F.col("from_url").isNotNull()))
    counts = steps.groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_url")))


def order_last_click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct order credited to the user's last click in the 30 minutes before it."""
    o = orders(spark, base_dir).distinct().select(
        "order_id", F.col("ts_ms").alias("order_ts_ms"), "user_name")
    c = clicks(spark, base_dir).where(F.col("url").isNotNull())
    got = asof_last(o, c, "user_name", "order_ts_ms", "ts_ms", ATTRIBUTION_LOOKBACK_MS,
                    ["url"], ["url"])
    return got.select("order_id", "order_ts_ms", "user_name", "url",
                      F.col("ts_ms_matched").alias("click_ts_ms"))


def approx_distinct_users_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per URL and day from mergeable HLL sketches."""
    c = clicks(spark, base_dir).where(F.col("url").isNotNull())
    agg = (c.groupBy("url", epoch_ms_day("ts_ms").alias("day"))
           .agg(F.count(F.lit(1)).alias("clicks"),
                F.hll_sketch_estimate(F.hll_sketch_agg("user_name", HLL_LG_K)).alias("_est")))
    return agg.select("url", "day", "clicks", F.least("_est", "clicks").alias("approx_users"))


def distinct_clicks(click_rows: DataFrame) -> DataFrame:
    """One row per distinct click (nulls equal) with its number of copies."""
    return click_rows.groupBy("user_name", "url", "ts_ms").agg(F.count(F.lit(1)).alias("copies"))


def stream_dedupe_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clicks with copy counts (batch form of the streaming job)."""
    return distinct_clicks(clicks(spark, base_dir))


def order_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily funnel: clicking users, ordering users, orders, paid and confirmed orders."""
    from .payments import app_payments, reconciliation
    c = clicks(spark, base_dir)
    o = orders(spark, base_dir)
    click_days = (c.groupBy(epoch_ms_day("ts_ms").alias("day"))
                  .agg(F.count_distinct("user_name").alias("clicking_users")))
    order_days = o.select(epoch_ms_day("ts_ms").alias("day"), "user_name", "order_id")
    paid = app_payments(spark, base_dir).select("order_id").distinct().withColumn("_paid", F.lit(True))
    confirmed = (reconciliation(spark, base_dir)
                 .where((F.col("outcome") == "matched") & (F.col("status") == "success"))
                 .select("order_id").distinct().withColumn("_confirmed", F.lit(True)))
    per_order = (order_days.select("day", "order_id").distinct()
                 .join(paid, "order_id", "left").join(confirmed, "order_id", "left"))
    order_agg = (per_order.groupBy("day")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.count(F.when(F.col("_paid"), 1)).alias("paid_orders"),
                      F.count(F.when(F.col("_paid") & F.col("_confirmed"), 1)).alias("confirmed_orders")))
    users = order_days.groupBy("day").agg(F.count_distinct("user_name").alias("ordering_users"))
    out = click_days.join(users, "day", "full_outer").join(order_agg, "day", "full_outer")
    zero = F.lit(0).cast("long")
    return out.select("day", F.coalesce("clicking_users", zero).alias("clicking_users"),
                      F.coalesce("ordering_users", zero).alias("ordering_users"),
                      F.coalesce("orders", zero).alias("orders"),
                      F.coalesce("paid_orders", zero).alias("paid_orders"),
                      F.coalesce("confirmed_orders", zero).alias("confirmed_orders"))
