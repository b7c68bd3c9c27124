"""Reference SQL (DuckDB dialect) for the click jobs of
:mod:`trafficlens.plans.clicks`."""

TOP_CLICKED_URLS = """
WITH expanded AS (
  SELECT url, to_timestamp((floor(ts_ms / 5000) + k) * 5) AS window_end
  FROM click_log, range(1, 3) t(k) WHERE url IS NOT NULL
), counted AS (SELECT window_end, url, count(*) AS clicks FROM expanded GROUP BY ALL)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY clicks DESC, url) AS rank FROM counted)
WHERE rank <= 2
"""

CLICK_ROUTING = """
SELECT user_name, url, ts_ms,
       CASE WHEN user_name = 'svc-monitor' THEN 'user_a' WHEN user_name = 'guest' THEN 'user_b'
            ELSE 'rest' END AS route
FROM click_log
"""

CLICK_FOLLOWUP_TIMERS = """
SELECT user_name, ts_ms + 10000 AS due_ms, count(*) AS requests FROM click_log GROUP BY ALL
"""

ORDER_CLICK_INTERVAL_JOIN = """
SELECT o.user_name, o.order_id, o.ts_ms AS order_ts_ms, c.url, c.ts_ms AS click_ts_ms
FROM order_log o JOIN click_log c
  ON o.user_name = c.user_name AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""

CLICK_ORDER_WINDOW_JOIN = """
SELECT c.user_name, to_timestamp((c.ts_ms // 100000 + 1) * 100) AS window_end, c.ts_ms AS click_ts_ms,
       c.url, o.order_id, o.ts_ms AS order_ts_ms
FROM click_log c JOIN order_log o
  ON c.user_name = o.user_name AND c.ts_ms // 100000 = o.ts_ms // 100000
"""

CLICK_SESSIONS = """
WITH g AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
  FROM click_log WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms)
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY ts_ms
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks,
       count(DISTINCT url) AS distinct_urls
FROM n GROUP BY user_name, sid
"""

URL_TRANSITION_COUNTS = """
WITH steps AS (
  SELECT url AS from_url, lead(url) OVER (PARTITION BY user_name ORDER BY ts_ms, url) AS to_url
  FROM click_log WHERE url IS NOT NULL
), c AS (SELECT from_url, to_url, count(*) AS transitions FROM steps WHERE to_url IS NOT NULL GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_url) AS share FROM c
"""

ORDER_LAST_CLICK_ATTRIBUTION = """
WITH o AS (SELECT DISTINCT user_name, order_id, ts_ms FROM order_log),
cand AS (
  SELECT o.order_id, o.ts_ms AS order_ts_ms, o.user_name, c.url, c.ts_ms AS click_ts_ms,
         row_number() OVER (PARTITION BY o.user_name, o.order_id, o.ts_ms
                            ORDER BY c.ts_ms DESC, c.url) AS k
  FROM o LEFT JOIN click_log c
    ON c.user_name = o.user_name AND c.url IS NOT NULL
   AND c.ts_ms BETWEEN o.ts_ms - 1800000 AND o.ts_ms
)
SELECT order_id, order_ts_ms, user_name, url, click_ts_ms FROM cand WHERE k = 1
"""

STREAM_DEDUPE_CLICKS = """
SELECT user_name, url, ts_ms, count(*) AS copies FROM click_log GROUP BY ALL
"""

ORACLES = {
    "top_clicked_urls": TOP_CLICKED_URLS,
    "click_routing": CLICK_ROUTING,
    "click_followup_timers": CLICK_FOLLOWUP_TIMERS,
    "order_click_interval_join": ORDER_CLICK_INTERVAL_JOIN,
    "click_order_window_join": CLICK_ORDER_WINDOW_JOIN,
    "click_sessions": CLICK_SESSIONS,
    "url_transition_counts": URL_TRANSITION_COUNTS,
    "order_last_click_attribution": ORDER_LAST_CLICK_ATTRIBUTION,
    "stream_dedupe_clicks": STREAM_DEDUPE_CLICKS,
}
