"""HTTP traffic jobs over the HTTP-dump topic records.

Every job starts from the raw ``http_dump_records`` table (or a stream of the
same shape), unwraps and routes each record once, and decodes requests and
responses of one platform with declared schemas. The functions taking a
DataFrame work on batch and streaming inputs alike where Spark allows it; the
``(spark, base_dir)`` functions are the batch jobs over a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json_records as J
from ..functions.times import (MICROS_PER_SECOND, event_time_from_text, utc_day, utc_hour,
                               utc_minute)
from ..functions.urls import host_of_address, is_static_asset, referer_path
from ..operators.arrival import max_before
from ..operators.ranking import number_rows, top_n
from ..operators.sequences import sessionize, with_previous
from ..operators.windows import pane_index, sliding_counts, tumbling_end
from ..sources.tables import read_table

PLATFORM = J.DEFAULT_PLATFORM
ZONE = J.DEFAULT_ZONE

# Hot-URL dashboard settings: 10 minute windows sliding by 5 s, 1 s of
# disorder plus 60 s of late revisions, top 5.
HOT_WINDOW_S = 600
HOT_SLIDE_S = 5
HOT_LATENESS_S = 61
HOT_TOP = 5
# Page views: 10 s tumbling windows.
PV_WINDOW_S = 10
LOGIN_PATH = "/api/v1/auth/login"
# Arrival chunks for replaying arrival-order lateness: one second of arrivals.
ARRIVAL_CHUNK_US = MICROS_PER_SECOND
# Event-time chunks that split a busy client's sequence over many tasks.
CLIENT_CHUNK_US = 600 * MICROS_PER_SECOND


def client_chunk() -> Column:
    return F.floor(F.unix_micros("event_ts") / F.lit(CLIENT_CHUNK_US))


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "http_dump_records")


def requests_of(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return J.decode_requests(recs, PLATFORM, ZONE, keep=keep)


def responses_of(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return J.decode_responses(recs, PLATFORM, ZONE, keep=keep)


# ---------------------------------------------------------------- decoding

def decode_http_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed request rows of the platform; unreadable records are left out
    here and reported by :func:`quarantine_records`."""
    return requests_of(records(spark, base_dir))


def decode_http_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed response rows of the platform."""
    return responses_of(records(spark, base_dir))


def quarantine_records(recs: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the first reason found."""
    return (J.unwrap_envelope(recs)
            .withColumn("reason", J.invalid_reason())
            .where(F.col("reason").isNotNull())
            .select("record_id", "topic", "kafka_partition", "kafka_offset",
                    "arrival_ts", "value", "reason"))


def route_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One route per record: request, response, other_platform or invalid.

    A stream of them is written apart by :mod:`trafficlens.streaming.routes`.
    """
    return (J.route_records(records(spark, base_dir), PLATFORM)
            .select("record_id", "platform", "route"))


def invalid_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of undecodable records by reason, with their share."""
    tagged = (J.unwrap_envelope(records(spark, base_dir))
              .select(utc_hour(F.col("arrival_ts")).alias("hour"),
                      J.invalid_reason().alias("reason")))
    counts = tagged.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("records"))
    per_hour = Window.partitionBy("hour")
    return (counts.withColumn("share", F.col("records") / F.sum("records").over(per_hour))
            .where(F.col("reason").isNotNull())
            .select("hour", "reason", "records", "share"))


def platform_daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily records per platform spelling and route (request/response/invalid)."""
    routed = J.unwrap_envelope(records(spark, base_dir))
    return (routed.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "platform",
                           J.any_platform_route().alias("route"))
            .agg(F.count(F.lit(1)).alias("records")))


def dedupe_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the first arrival of every distinct message value.

    Copies are grouped by a SHA-256 digest of the value, so the shuffle moves
    32 bytes per record instead of the whole message; partial aggregation
    collapses copies before the shuffle.
    """
    recs = records(spark, base_dir)
    valued = recs.where(F.col("value").isNotNull())
    firsts = (valued.groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
              .agg(F.min(F.struct("arrival_ts", "record_id")).alias("_first"),
                   F.count(F.lit(1)).alias("copies"),
                   F.max("arrival_ts").alias("last_arrival_ts"))
              .select(F.col("_first.record_id").alias("record_id"),
                      F.col("_first.arrival_ts").alias("arrival_ts"),
                      "copies", "last_arrival_ts"))
    nulls = (recs.where(F.col("value").isNull())
             .select("record_id", "arrival_ts", F.lit(1).cast("long").alias("copies"),
                     F.col("arrival_ts").alias("last_arrival_ts")))
    return firsts.unionByName(nulls)


def lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far event time trails arrival, per arrival hour and lag bucket."""
    routed = J.route_records(records(spark, base_dir), PLATFORM)
    stamp = J.field("timestamp")
    lagged = (routed.where(F.col("route").isin(J.ROUTE_REQUEST, J.ROUTE_RESPONSE))
              .withColumn("event_ts", event_time_from_text(stamp, ZONE))
              .where(F.col("event_ts").isNotNull())
              .withColumn("lag_us", F.unix_micros("arrival_ts") - F.unix_micros("event_ts")))
    s = MICROS_PER_SECOND
    bucket = (F.when(F.col("lag_us") < 0, "negative")
              .when(F.col("lag_us") < 1 * s, "lt_1s")
              .when(F.col("lag_us") < 3 * s, "1s_3s")
              .when(F.col("lag_us") < 60 * s, "3s_60s")
              .when(F.col("lag_us") < 600 * s, "60s_600s")
              .otherwise("ge_600s"))
    return (lagged.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("records"), F.max("lag_us").alias("_max_us"))
            .select("hour", "bucket", "records",
                    F.expr("_max_us div 1000").cast("long").alias("max_lag_ms")))


# ---------------------------------------------------------------- windows

def dashboard_requests(recs: DataFrame) -> DataFrame:
    """Requests with an event time and a URL: the dashboards' input."""
    return requests_of(recs, keep=("arrival_ts",)).where(
        F.col("event_ts").isNotNull() & F.col("url").isNotNull())


def page_requests(recs: DataFrame) -> DataFrame:
    """Dashboard requests without static assets."""
    return dashboard_requests(recs).where(~is_static_asset(F.col("url")))


def sliding_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per URL in 10 minute windows sliding by 5 s."""
    return (sliding_counts(page_requests(records(spark, base_dir)), "event_ts", ["url"],
                           HOT_WINDOW_S, HOT_SLIDE_S)
            .select("window_end", "url", "views"))


def rank_hot_urls(counts: DataFrame, n: int = HOT_TOP, count_col: str = "views") -> DataFrame:
    """Top ``n`` URLs per window end by count, then URL."""
    return (top_n(counts, ["window_end"], [F.col(count_col).desc(), F.col("url").asc()], n)
            .select("window_end", F.col("rank").cast("int").alias("rank"), "url", count_col))


def hot_urls_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final top 5 URLs per sliding window, with no lateness cut-off."""
    return rank_hot_urls(sliding_url_counts(spark, base_dir))


def tumbling_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per URL in 10 s tumbling windows."""
    reqs = page_requests(records(spark, base_dir))
    return (reqs.groupBy(tumbling_end(F.col("event_ts"), PV_WINDOW_S).alias("window_end"), "url")
            .agg(F.count(F.lit(1)).alias("views")))


def with_seen_max(reqs: DataFrame) -> DataFrame:
    """Add ``seen_max``: the largest event time among requests that arrived
    earlier, in (arrival_ts, record_id) order."""
    chunk = F.floor(F.unix_micros("arrival_ts") / F.lit(ARRIVAL_CHUNK_US))
    return max_before(reqs, F.col("event_ts"), [F.col("arrival_ts"), F.col("record_id")], chunk)


def first_open_window(seen_max: Column, ts: Column, slide_s: int, lateness_s: int) -> Column:
    """Index (from 1) of a row's first sliding window still open when it arrives.

    A window ending at e stops accepting rows once the largest time seen
    reaches e + lateness.
    """
    slide_us = slide_s * MICROS_PER_SECOND
    cutoff = F.unix_micros(seen_max) - F.lit(lateness_s * MICROS_PER_SECOND)
    first = F.floor(cutoff / F.lit(slide_us)).cast("long") + 1 - pane_index(ts, slide_us)
    return F.when(seen_max.isNull(), F.lit(1)).otherwise(F.greatest(first, F.lit(1)))


def hot_url_arrivals(recs: DataFrame) -> DataFrame:
    """Dashboard requests with their arrival-order lateness judged."""
    judged = with_seen_max(dashboard_requests(recs))
    return (judged.where(~is_static_asset(F.col("url")))
            .withColumn("first_window", first_open_window(
                F.col("seen_max"), F.col("event_ts"), HOT_SLIDE_S, HOT_LATENESS_S)))


def hot_url_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 URLs per window after all late revisions, as the live job ends.

    A request counts in each of its windows that was still open when it
    arrived; a window closes once the largest event time seen reaches its end
    plus 61 s.
    """
    judged = hot_url_arrivals(records(spark, base_dir))
    counts = sliding_counts(judged, "event_ts", ["url"], HOT_WINDOW_S, HOT_SLIDE_S,
                            first_window=F.col("first_window"))
    return rank_hot_urls(counts)


def late_request_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that arrived after every window holding them had closed."""
    judged = hot_url_arrivals(records(spark, base_dir))
    n = HOT_WINDOW_S // HOT_SLIDE_S
    return (judged.where(F.col("first_window") > n)
            .select("record_id", "url", "event_ts", "seen_max"))


def page_view_arrivals(recs: DataFrame) -> DataFrame:
    """Page requests of the page-view job, with late ones marked."""
    judged = with_seen_max(dashboard_requests(recs))
    end = tumbling_end(F.col("event_ts"), PV_WINDOW_S)
    return (judged.where(~is_static_asset(F.col("url")))
            .withColumn("window_end", end)
            .withColumn("late", F.coalesce(F.col("seen_max") >= F.col("window_end"), F.lit(False))))


def page_view_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted page views per 10 s window and URL (the job's second table)."""
    judged = page_view_arrivals(records(spark, base_dir)).where(~F.col("late"))
    return judged.groupBy("window_end", "url").agg(F.count(F.lit(1)).alias("views"))


def page_view_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted page views per 10 s window over all URLs."""
    judged = page_view_arrivals(records(spark, base_dir)).where(~F.col("late"))
    return judged.groupBy("window_end").agg(F.count(F.lit(1)).alias("views"))


STATUS_WINDOW_S = 10
STATUS_LATENESS_S = 3


def status_class(code: Column) -> Column:
    return (F.when((code >= 200) & (code <= 599),
                   F.concat((code / 100).cast("int").cast("string"), F.lit("xx")))
            .otherwise(F.lit("other")))


def status_code_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per status class in 10 s windows, late ones (3 s) dropped."""
    resp = (responses_of(records(spark, base_dir), keep=("arrival_ts",))
            .where(F.col("event_ts").isNotNull()))
    chunk = F.floor(F.unix_micros("arrival_ts") / F.lit(ARRIVAL_CHUNK_US))
    judged = max_before(resp, F.col("event_ts"), [F.col("arrival_ts"), F.col("record_id")], chunk)
    end = tumbling_end(F.col("event_ts"), STATUS_WINDOW_S)
    late = F.unix_micros("seen_max") >= F.unix_micros(end) + F.lit(STATUS_LATENESS_S * MICROS_PER_SECOND)
    return (judged.where(~F.coalesce(late, F.lit(False)))
            .groupBy(end.alias("window_end"), status_class(F.col("status_code")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("responses")))


# ---------------------------------------------------------------- exchanges

def first_per_seq(rows: DataFrame, cols: list[str]) -> DataFrame:
    """The first row per non-null seq by (arrival_ts, record_id).

    A struct minimum is a partial aggregate, so repeated deliveries collapse
    before the shuffle.
    """
    first = F.min(F.struct("arrival_ts", "record_id", *cols)).alias("_f")
    return (rows.where(F.col("seq").isNotNull()).groupBy("seq").agg(first)
            .select("seq", "_f.record_id", *[F.col(f"_f.{c}").alias(c) for c in cols]))


def exchange_sides(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated requests and responses keyed by seq."""
    req = first_per_seq(requests_of(recs, keep=("arrival_ts",)),
                        ["url", "method", "src", "event_ts"])
    resp = first_per_seq(responses_of(recs, keep=("arrival_ts",)),
                         ["status_code", "is_failure", "event_ts"])
    return req, resp


def _latency_ms(req_ts: Column, resp_ts: Column) -> Column:
    return (F.unix_micros(resp_ts) - F.unix_micros(req_ts)).cast("double") / F.lit(1000.0)


def http_exchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests paired with responses by seq, unanswered and orphan sides kept."""
    req, resp = exchange_sides(records(spark, base_dir))
    r = req.select("seq", F.col("record_id").alias("request_record_id"), "url", "method",
                   host_of_address(F.col("src")).alias("client"),
                   F.col("event_ts").alias("request_ts"))
    s = resp.select("seq", F.col("record_id").alias("response_record_id"), "status_code",
                    "is_failure", F.col("event_ts").alias("response_ts"))
    return (r.join(s, "seq", "full_outer")
            .withColumn("latency_ms", _latency_ms(F.col("request_ts"), F.col("response_ts")))
            .select("seq", "request_record_id", "url", "method", "client", "request_ts",
                    "response_record_id", "status_code", "is_failure", "response_ts",
                    "latency_ms"))


def _answered_requests(recs: DataFrame) -> DataFrame:
    req, resp = exchange_sides(recs)
    s = resp.select("seq", F.col("record_id").alias("response_record_id"), "status_code",
                    "is_failure", F.col("event_ts").alias("response_ts"))
    return req.join(s, "seq", "left")


def url_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per URL and hour: requests, answered, client and server errors."""
    rows = (_answered_requests(records(spark, base_dir))
            .where(F.col("url").isNotNull() & F.col("event_ts").isNotNull()))
    code = F.col("status_code")
    agg = (rows.groupBy("url", utc_hour(F.col("event_ts")).alias("hour"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count("response_record_id").alias("answered"),
                F.count(F.when(code.between(400, 499), 1)).alias("client_errors"),
                F.count(F.when(code.between(500, 599), 1)).alias("server_errors")))
    return agg.withColumn(
        "error_rate",
        F.when(F.col("answered") > 0,
               (F.col("client_errors") + F.col("server_errors")) / F.col("answered")))


def latency_pairs(recs: DataFrame) -> DataFrame:
    """Answered requests with both times and a URL, and their latency."""
    return (_answered_requests(recs)
            .where(F.col("response_record_id").isNotNull() & F.col("url").isNotNull()
                   & F.col("event_ts").isNotNull() & F.col("response_ts").isNotNull())
            .withColumn("latency_ms", _latency_ms(F.col("event_ts"), F.col("response_ts"))))


def request_latency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact latency statistics per URL and day."""
    pairs = latency_pairs(records(spark, base_dir))
    return (pairs.groupBy("url", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.min("latency_ms").alias("min_ms"),
                 F.max("latency_ms").alias("max_ms"), F.avg("latency_ms").alias("avg_ms")))


# Relative rank error of percentile sketches: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def request_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per URL (mergeable sketches)."""
    pairs = latency_pairs(records(spark, base_dir))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (pairs.groupBy("url").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("url", "pairs", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))


def login_attempts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly login attempts, failures and unanswered attempts per client."""
    rows = (_answered_requests(records(spark, base_dir))
            .where((F.col("url") == LOGIN_PATH) & (F.col("method") == "POST")
                   & F.col("event_ts").isNotNull() & F.col("src").isNotNull()))
    return (rows.groupBy(host_of_address(F.col("src")).alias("client"),
                         utc_hour(F.col("event_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("is_failure"), 1)).alias("failures"),
                 F.count(F.when(F.col("response_record_id").isNull(), 1)).alias("unanswered")))


# ---------------------------------------------------------------- clients

def client_requests(recs: DataFrame) -> DataFrame:
    return (requests_of(recs).where(F.col("event_ts").isNotNull() & F.col("src").isNotNull())
            .withColumn("client", host_of_address(F.col("src"))))


def client_request_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and day: requests, busiest minute and distinct URLs."""
    reqs = client_requests(records(spark, base_dir)).withColumn("day", utc_day(F.col("event_ts")))
    per_minute = (reqs.groupBy("client", "day", utc_minute(F.col("event_ts")).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    peaks = (per_minute.groupBy("client", "day")
             .agg(F.sum("n").alias("requests"),
                  F.min(F.struct((-F.col("n")).alias("neg"), F.col("minute"))).alias("_p"))
             .select("client", "day", "requests",
                     (-F.col("_p.neg")).alias("peak_minute_requests"),
                     F.col("_p.minute").alias("peak_minute")))
    urls = reqs.groupBy("client", "day").agg(F.count_distinct("url").alias("distinct_urls"))
    return peaks.join(urls, ["client", "day"]).select(
        "client", "day", "requests", "peak_minute_requests", "peak_minute", "distinct_urls")


def top_user_agents_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent user agents per day, with their share."""
    reqs = requests_of(records(spark, base_dir)).where(
        F.col("event_ts").isNotNull() & F.col("user_agent").isNotNull())
    counts = (reqs.groupBy(utc_day(F.col("event_ts")).alias("day"), "user_agent")
              .agg(F.count(F.lit(1)).alias("requests")))
    counts = counts.withColumn("share", F.col("requests") / F.sum("requests").over(
        Window.partitionBy("day")))
    return (top_n(counts, ["day"], [F.col("requests").desc(), F.col("user_agent").asc()], 10)
            .select("day", F.col("rank").cast("int").alias("rank"), "user_agent", "requests",
                    "share"))


def referer_links(recs: DataFrame) -> DataFrame:
    reqs = requests_of(recs).where(F.col("url").isNotNull() & F.col("referer").isNotNull()
                                   & ~is_static_asset(F.col("url")))
    links = reqs.select(referer_path(F.col("referer")).alias("from_url"),
                        F.col("url").alias("to_url"))
    return (links.where(F.col("from_url") != "")
            .groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("links")))


def referer_link_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links from referring page to requested URL, counted."""
    return referer_links(records(spark, base_dir))


SESSION_GAP_US = 30 * 60 * MICROS_PER_SECOND


def client_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's requests cut into sessions at gaps over 30 minutes."""
    reqs = client_requests(records(spark, base_dir))
    tagged = sessionize(reqs, ["client"], F.unix_micros("event_ts"),
                        [F.col("event_ts"), F.col("record_id")], F.lit(SESSION_GAP_US),
                        session_col="_start_us", chunk=client_chunk())
    return (tagged.groupBy("client", "_start_us")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("url").alias("distinct_urls"))
            .drop("_start_us"))


SILENCE_GAP_US = 10 * 60 * MICROS_PER_SECOND


def client_silence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods over ten minutes in which a client sent no request."""
    times = (client_requests(records(spark, base_dir)).select("client", "event_ts").distinct())
    prev = with_previous(times, ["client"], [F.col("event_ts")], ["event_ts"], chunk=client_chunk())
    gap_us = F.unix_micros("event_ts") - F.unix_micros("prev1_event_ts")
    return (prev.where(gap_us > SILENCE_GAP_US)
            .select("client", F.col("prev1_event_ts").alias("gap_start"),
                    F.col("event_ts").alias("gap_end"),
                    (gap_us.cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds")))


def unique_clients_per_url_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct clients and requests per URL and day."""
    reqs = client_requests(records(spark, base_dir)).where(F.col("url").isNotNull())
    return (reqs.groupBy("url", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count_distinct("client").alias("clients"), F.count(F.lit(1)).alias("requests")))


# log2 of the HLL sketch's register count: about 0.8% relative error.
HLL_LG_K = 14


def approx_unique_clients_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct clients per URL from mergeable HLL sketches."""
    reqs = client_requests(records(spark, base_dir)).where(F.col("url").isNotNull())
    agg = (reqs.groupBy("url")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.hll_sketch_estimate(F.hll_sketch_agg("client", HLL_LG_K)).alias("_est")))
    return agg.select("url", "requests", F.least("_est", "requests").alias("approx_clients"))


def approx_top_urls_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten heaviest URLs per day.

    Counts are aggregated per (day, URL) with map-side partial aggregation,
    which is exact and bounded by the number of distinct URLs per day, and
    ranked with a group limit; the reported counts are therefore within any
    error bound.
    """
    reqs = page_requests(records(spark, base_dir))
    counts = (reqs.groupBy(utc_day(F.col("event_ts")).alias("day"), "url")
              .agg(F.count(F.lit(1)).alias("est_views")))
    return (top_n(counts, ["day"], [F.col("est_views").desc(), F.col("url").asc()], 10)
            .select("day", "url", "est_views"))


def login_failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A client's failed login response right after another within 2 s."""
    resp = responses_of(records(spark, base_dir)).where(
        F.col("event_ts").isNotNull() & F.col("client").isNotNull())
    prev = with_previous(resp, ["client"], [F.col("event_ts"), F.col("record_id")],
                         ["event_ts", "record_id", "is_failure"], chunk=client_chunk())
    within = (F.unix_micros("event_ts") - F.unix_micros("prev1_event_ts")) <= 2 * MICROS_PER_SECOND
    return (prev.where(F.col("is_failure") & F.col("prev1_is_failure") & within)
            .select("client", F.col("prev1_event_ts").alias("first_fail_ts"),
                    F.col("prev1_record_id").alias("first_record_id"),
                    F.col("event_ts").alias("last_fail_ts"),
                    F.col("record_id").alias("last_record_id")))


def referer_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of pages over the weighted referer-to-URL link graph."""
    from ..operators.graph import pagerank
    ranks = pagerank(spark, referer_links(records(spark, base_dir)), "from_url", "to_url", "links")
    return number_rows(ranks, [F.col("rank").desc(), F.col("node").asc()], "pos").select(
        F.col("node").alias("url"), "rank", "pos")
