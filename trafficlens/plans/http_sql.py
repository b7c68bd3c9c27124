"""Reference SQL (DuckDB dialect) for the HTTP traffic jobs.

Each constant states, over the raw ``http_dump_records`` table, what one job
of :mod:`trafficlens.plans.http` returns. They share no code with the Spark
jobs and are used to test them.
"""

# Unwrap, route and decode every record of platform 'dsmp' (times at UTC+8).
DECODED_HTTP_RECORDS = r"""
WITH parsed AS (
  SELECT record_id, arrival_ts, value,
         CASE WHEN json_valid(value) THEN
              CASE WHEN json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END END AS v
  FROM http_dump_records
), env AS (
  SELECT record_id, arrival_ts, value, v,
         CASE WHEN json_type(v, '$.fields.source_platform') = 'VARCHAR'
              THEN json_extract_string(v, '$.fields.source_platform') END AS platform,
         CASE WHEN json_type(v, '$.message') = 'OBJECT' THEN json_extract(v, '$.message')
              WHEN json_type(v, '$.message') = 'VARCHAR' THEN
                CASE WHEN json_valid(json_extract_string(v, '$.message')) THEN
                  CASE WHEN json_type(json_extract_string(v, '$.message')) = 'OBJECT'
                       THEN CAST(json_extract_string(v, '$.message') AS JSON) END END
         END AS m
  FROM parsed
), routed AS (
  SELECT *,
         CASE WHEN platform IS NULL OR m IS NULL THEN 'invalid'
              WHEN platform <> 'dsmp' THEN 'other_platform'
              WHEN list_contains(json_keys(m), 'method') THEN 'request'
              ELSE 'response' END AS route,
         CASE WHEN platform IS NULL OR m IS NULL THEN 'invalid'
              WHEN list_contains(json_keys(m), 'method') THEN 'request'
              ELSE 'response' END AS any_route
  FROM env
), fields AS (
  SELECT record_id, arrival_ts, route, m,
         CASE WHEN json_type(m, '$.seq') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(m, '$.seq') AS BIGINT)
              WHEN json_type(m, '$.seq') = 'VARCHAR' AND regexp_full_match(json_extract_string(m, '$.seq'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(m, '$.seq') AS BIGINT) END AS seq,
         CASE WHEN json_type(m, '$.statusCode') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(m, '$.statusCode') AS INTEGER)
              WHEN json_type(m, '$.statusCode') = 'VARCHAR' AND regexp_full_match(json_extract_string(m, '$.statusCode'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(m, '$.statusCode') AS INTEGER) END AS status_code,
         json_extract_string(m, '$.src') AS src,
         json_extract_string(m, '$.dest') AS dest,
         json_extract_string(m, '$.method') AS method,
         json_extract_string(m, '$.requestUri') AS request_uri,
         json_extract_string(m, '$.appName') AS app_name,
         json_extract_string(m, '$.body') AS body,
         try_strptime(substr(json_extract_string(m, '$.timestamp'), 1, 19), '%Y-%m-%dT%H:%M:%S')
           - INTERVAL 8 HOUR AS event_ts,
         json_extract(m, '$.header') AS h
  FROM routed WHERE route IN ('request', 'response')
), heads AS (
  SELECT *,
         list_filter(CASE WHEN json_type(h) = 'OBJECT' THEN json_keys(h) END, lambda k: lower(k) = 'user-agent')[1] AS ua_key,
         list_filter(CASE WHEN json_type(h) = 'OBJECT' THEN json_keys(h) END, lambda k: lower(k) = 'referer')[1] AS ref_key
  FROM fields
), requests AS (
  SELECT record_id, arrival_ts, seq, src, dest, method, request_uri,
         split_part(request_uri, '?', 1) AS url, event_ts,
         CASE WHEN json_type(json_extract(h, '$."' || ua_key || '"')) = 'ARRAY'
              THEN json_extract_string(json_extract(h, '$."' || ua_key || '"'), '$[0]') END AS user_agent,
         CASE WHEN json_type(json_extract(h, '$."' || ref_key || '"')) = 'ARRAY'
              THEN json_extract_string(json_extract(h, '$."' || ref_key || '"'), '$[0]') END AS referer,
         app_name
  FROM heads WHERE route = 'request'
), responses AS (
  SELECT record_id, arrival_ts, seq, src, dest,
         CASE WHEN strpos(dest, ':') > 0 THEN dest[1:length(dest) - strpos(reverse(dest), ':')] ELSE dest END AS client,
         event_ts, status_code, body, coalesce(body = 'fail', false) AS is_failure
  FROM fields WHERE route = 'response'
), page_requests AS (
  SELECT * FROM requests
  WHERE event_ts IS NOT NULL AND url IS NOT NULL
    AND NOT regexp_matches(url, '\.(css|js|png|ico|woff)$|[\n\r\x{85}\x{2028}\x{2029}]')
)
"""

DECODE_HTTP_REQUESTS = DECODED_HTTP_RECORDS + """
SELECT record_id, seq, src, dest, method, request_uri, url, event_ts, user_agent, referer, app_name
FROM requests
"""

DECODE_HTTP_RESPONSES = DECODED_HTTP_RECORDS + """
SELECT record_id, seq, src, dest, client, event_ts, status_code, body, is_failure FROM responses
"""

ROUTE_TOPIC_RECORDS = DECODED_HTTP_RECORDS + """
SELECT record_id, platform, route FROM routed
"""

PLATFORM_DAILY_TRAFFIC = DECODED_HTTP_RECORDS + """
SELECT CAST(arrival_ts AS DATE) AS day, platform, any_route AS route, count(*) AS records
FROM routed GROUP BY ALL
"""

SLIDING_URL_COUNTS = DECODED_HTTP_RECORDS + """
, expanded AS (
  SELECT url, to_timestamp((floor(epoch_us(event_ts) / 5000000) + k) * 5) AS window_end
  FROM page_requests, range(1, 121) t(k)
)
SELECT window_end, url, count(*) AS views FROM expanded GROUP BY ALL
"""

HOT_URLS_BY_WINDOW = SLIDING_URL_COUNTS.replace(
    "SELECT window_end, url, count(*) AS views FROM expanded GROUP BY ALL", """
, counted AS (SELECT window_end, url, count(*) AS views FROM expanded GROUP BY ALL)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, url) AS rank FROM counted)
WHERE rank <= 5
""")

TUMBLING_URL_COUNTS = DECODED_HTTP_RECORDS + """
SELECT to_timestamp((floor(epoch_us(event_ts) / 10000000) + 1) * 10) AS window_end, url, count(*) AS views
FROM page_requests GROUP BY ALL
"""

# Arrival-order judgement shared by the dashboard replays.
_SEEN = """
, judged AS (
  SELECT *, max(event_ts) OVER (ORDER BY arrival_ts, record_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM requests WHERE event_ts IS NOT NULL AND url IS NOT NULL
), kept AS (
  SELECT * FROM judged
  WHERE NOT regexp_matches(url, '\\.(css|js|png|ico|woff)$|[\\n\\r\\x{85}\\x{2028}\\x{2029}]')
)
"""

HOT_URL_DASHBOARD = DECODED_HTTP_RECORDS + _SEEN + """
, expanded AS (
  SELECT url, to_timestamp((floor(epoch_us(event_ts) / 5000000) + k) * 5) AS window_end, seen_max
  FROM kept, range(1, 121) t(k)
), counted AS (
  SELECT window_end, url, count(*) AS views FROM expanded
  WHERE seen_max IS NULL OR seen_max < window_end + INTERVAL 61 SECOND
  GROUP BY ALL
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, url) AS rank FROM counted)
WHERE rank <= 5
"""

LATE_REQUEST_ROWS = DECODED_HTTP_RECORDS + _SEEN + """
SELECT record_id, url, event_ts, seen_max FROM kept
WHERE seen_max >= to_timestamp(floor(epoch_us(event_ts) / 5000000) * 5) + INTERVAL 661 SECOND
"""

PAGE_VIEW_DASHBOARD = DECODED_HTTP_RECORDS + _SEEN + """
, ended AS (SELECT *, to_timestamp((floor(epoch_us(event_ts) / 10000000) + 1) * 10) AS window_end FROM kept)
SELECT window_end, count(*) AS views FROM ended
WHERE seen_max IS NULL OR seen_max < window_end GROUP BY ALL
"""

STATUS_CODE_WINDOWS = DECODED_HTTP_RECORDS + """
, judged AS (
  SELECT *, max(event_ts) OVER (ORDER BY arrival_ts, record_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max,
         to_timestamp((floor(epoch_us(event_ts) / 10000000) + 1) * 10) AS window_end
  FROM responses WHERE event_ts IS NOT NULL
)
SELECT window_end,
       CASE WHEN status_code BETWEEN 200 AND 599 THEN CAST(status_code // 100 AS VARCHAR) || 'xx'
            ELSE 'other' END AS status_class,
       count(*) AS responses
FROM judged WHERE seen_max IS NULL OR seen_max < window_end + INTERVAL 3 SECOND
GROUP BY ALL
"""

_EXCHANGE = """
, req1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY arrival_ts, record_id) AS k
                 FROM requests WHERE seq IS NOT NULL) WHERE k = 1
), resp1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY arrival_ts, record_id) AS k
                 FROM responses WHERE seq IS NOT NULL) WHERE k = 1
)
"""

HTTP_EXCHANGES = DECODED_HTTP_RECORDS + _EXCHANGE + """
SELECT coalesce(q.seq, r.seq) AS seq, q.record_id AS request_record_id, q.url, q.method,
       CASE WHEN strpos(q.src, ':') > 0 THEN q.src[1:length(q.src) - strpos(reverse(q.src), ':')] ELSE q.src END AS client,
       q.event_ts AS request_ts, r.record_id AS response_record_id, r.status_code, r.is_failure,
       r.event_ts AS response_ts,
       (epoch_us(r.event_ts) - epoch_us(q.event_ts)) / 1000.0 AS latency_ms
FROM req1 q FULL OUTER JOIN resp1 r ON q.seq = r.seq
"""

URL_STATUS_SUMMARY = DECODED_HTTP_RECORDS + _EXCHANGE + """
SELECT q.url, date_trunc('hour', q.event_ts) AS hour, count(*) AS requests,
       count(r.record_id) AS answered,
       count(*) FILTER (WHERE r.status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE r.status_code BETWEEN 500 AND 599) AS server_errors,
       CASE WHEN count(r.record_id) > 0 THEN
         (count(*) FILTER (WHERE r.status_code BETWEEN 400 AND 599)) / count(r.record_id) END AS error_rate
FROM req1 q LEFT JOIN resp1 r ON q.seq = r.seq
WHERE q.url IS NOT NULL AND q.event_ts IS NOT NULL
GROUP BY ALL
"""

REQUEST_LATENCY_STATS = DECODED_HTTP_RECORDS + _EXCHANGE + """
, pairs AS (
  SELECT q.url, CAST(q.event_ts AS DATE) AS day, (epoch_us(r.event_ts) - epoch_us(q.event_ts)) / 1000.0 AS latency_ms
  FROM req1 q JOIN resp1 r ON q.seq = r.seq
  WHERE q.url IS NOT NULL AND q.event_ts IS NOT NULL AND r.event_ts IS NOT NULL
)
SELECT url, day, count(*) AS pairs, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       avg(latency_ms) AS avg_ms
FROM pairs GROUP BY ALL
"""

LOGIN_ATTEMPTS_HOURLY = DECODED_HTTP_RECORDS + _EXCHANGE + """
SELECT CASE WHEN strpos(q.src, ':') > 0 THEN q.src[1:length(q.src) - strpos(reverse(q.src), ':')] ELSE q.src END AS client,
       date_trunc('hour', q.event_ts) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE r.is_failure) AS failures,
       count(*) FILTER (WHERE r.record_id IS NULL) AS unanswered
FROM req1 q LEFT JOIN resp1 r ON q.seq = r.seq
WHERE q.url = '/api/v1/auth/login' AND q.method = 'POST' AND q.event_ts IS NOT NULL AND q.src IS NOT NULL
GROUP BY ALL
"""

_CLIENTS = """
, creq AS (
  SELECT *, CASE WHEN strpos(src, ':') > 0 THEN src[1:length(src) - strpos(reverse(src), ':')] ELSE src END AS client
  FROM requests WHERE event_ts IS NOT NULL AND src IS NOT NULL
)
"""

CLIENT_REQUEST_RATES = DECODED_HTTP_RECORDS + _CLIENTS + """
, per_minute AS (
  SELECT client, CAST(event_ts AS DATE) AS day, date_trunc('minute', event_ts) AS minute, count(*) AS n
  FROM creq GROUP BY ALL
), peaks AS (
  SELECT client, day, sum(n) AS requests, max(n) AS peak_minute_requests,
         arg_min(minute, struct_pack(a := -n, b := minute)) AS peak_minute
  FROM per_minute GROUP BY ALL
), urls AS (
  SELECT client, CAST(event_ts AS DATE) AS day, count(DISTINCT url) AS distinct_urls FROM creq GROUP BY ALL
)
SELECT p.client, p.day, p.requests, p.peak_minute_requests, p.peak_minute, u.distinct_urls
FROM peaks p JOIN urls u USING (client, day)
"""

TOP_USER_AGENTS_DAILY = DECODED_HTTP_RECORDS + """
, counted AS (
  SELECT CAST(event_ts AS DATE) AS day, user_agent, count(*) AS requests
  FROM requests WHERE event_ts IS NOT NULL AND user_agent IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, user_agent) AS rank,
         requests / sum(requests) OVER (PARTITION BY day) AS share
  FROM counted
)
SELECT day, CAST(rank AS INTEGER) AS rank, user_agent, requests, share FROM ranked WHERE rank <= 10
"""

REFERER_LINK_COUNTS = DECODED_HTTP_RECORDS + r"""
, links AS (
  SELECT split_part(regexp_replace(referer, '^https?://[^/]*', ''), '?', 1) AS from_url, url AS to_url
  FROM requests WHERE referer IS NOT NULL AND url IS NOT NULL
    AND NOT regexp_matches(url, '\.(css|js|png|ico|woff)$|[\n\r\x{85}\x{2028}\x{2029}]')
)
SELECT from_url, to_url, count(*) AS links FROM links WHERE from_url <> '' GROUP BY ALL
"""

CLIENT_SESSIONS = DECODED_HTTP_RECORDS + _CLIENTS + """
, gaps AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                  OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM creq WINDOW w AS (PARTITION BY client ORDER BY event_ts, record_id)
), sess AS (
  SELECT *, sum(new_s) OVER (PARTITION BY client ORDER BY event_ts, record_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM gaps
)
SELECT client, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS requests,
       count(DISTINCT url) AS distinct_urls
FROM sess GROUP BY client, sid
"""

CLIENT_SILENCE_GAPS = DECODED_HTTP_RECORDS + _CLIENTS + """
, times AS (SELECT DISTINCT client, event_ts FROM creq), prev AS (
  SELECT client, lag(event_ts) OVER (PARTITION BY client ORDER BY event_ts) AS gap_start, event_ts AS gap_end
  FROM times
)
SELECT client, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM prev WHERE gap_end - gap_start > INTERVAL 10 MINUTE
"""

UNIQUE_CLIENTS_PER_URL_DAILY = DECODED_HTTP_RECORDS + _CLIENTS + """
SELECT url, CAST(event_ts AS DATE) AS day, count(DISTINCT client) AS clients, count(*) AS requests
FROM creq WHERE url IS NOT NULL GROUP BY ALL
"""

LOGIN_FAILURE_ALERTS = DECODED_HTTP_RECORDS + """
, prev AS (
  SELECT *, lag(event_ts) OVER w AS p_ts, lag(record_id) OVER w AS p_id, lag(is_failure) OVER w AS p_fail
  FROM responses WHERE event_ts IS NOT NULL AND client IS NOT NULL
  WINDOW w AS (PARTITION BY client ORDER BY event_ts, record_id)
)
SELECT client, p_ts AS first_fail_ts, p_id AS first_record_id, event_ts AS last_fail_ts,
       record_id AS last_record_id
FROM prev WHERE is_failure AND p_fail AND event_ts - p_ts <= INTERVAL 2 SECOND
"""

INVALID_RECORD_REPORT = DECODED_HTTP_RECORDS + """
, reasons AS (
  SELECT date_trunc('hour', arrival_ts) AS hour,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN v IS NULL THEN 'not_json_object'
              WHEN platform IS NULL THEN 'no_platform'
              WHEN m IS NULL THEN 'bad_message' END AS reason
  FROM routed
)
SELECT * FROM (
  SELECT hour, reason, count(*) AS records,
         count(*) / sum(count(*)) OVER (PARTITION BY hour) AS share
  FROM reasons GROUP BY hour, reason)
WHERE reason IS NOT NULL
"""

DEDUPE_TOPIC_RECORDS = """
SELECT arg_min(record_id, struct_pack(a := arrival_ts, b := record_id)) AS record_id,
       min(arrival_ts) AS arrival_ts, count(*) AS copies, max(arrival_ts) AS last_arrival_ts
FROM http_dump_records WHERE value IS NOT NULL GROUP BY value
UNION ALL
SELECT record_id, arrival_ts, 1, arrival_ts FROM http_dump_records WHERE value IS NULL
"""

LATENESS_PROFILE = DECODED_HTTP_RECORDS + """
, both_sides AS (
  SELECT arrival_ts, epoch_us(arrival_ts) - epoch_us(event_ts) AS lag_us
  FROM fields WHERE route IN ('request', 'response') AND event_ts IS NOT NULL
)
SELECT date_trunc('hour', arrival_ts) AS hour,
       CASE WHEN lag_us < 0 THEN 'negative' WHEN lag_us < 1000000 THEN 'lt_1s'
            WHEN lag_us < 3000000 THEN '1s_3s' WHEN lag_us < 60000000 THEN '3s_60s'
            WHEN lag_us < 600000000 THEN '60s_600s' ELSE 'ge_600s' END AS bucket,
       count(*) AS records, CAST(trunc(max(lag_us) / 1000) AS BIGINT) AS max_lag_ms
FROM both_sides GROUP BY ALL
"""

APPROX_TOP_URLS_DAILY = DECODED_HTTP_RECORDS + """
, counted AS (SELECT CAST(event_ts AS DATE) AS day, url, count(*) AS est_views FROM page_requests GROUP BY ALL)
SELECT day, url, est_views FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY est_views DESC, url) AS k FROM counted)
WHERE k <= 10
"""

CHECKPOINTED_TOPIC_INGEST = """
SELECT record_id, topic, kafka_partition, kafka_offset, arrival_ts, value FROM http_dump_records
"""

PUBLISH_DECODED_REQUESTS = DECODED_HTTP_RECORDS + """
SELECT CASE WHEN strpos(src, ':') > 0 THEN src[1:length(src) - strpos(reverse(src), ':')] ELSE src END AS key,
       '{"record_id":' || record_id || ',"seq":' || coalesce(CAST(seq AS VARCHAR), 'null')
       || ',"url":' || coalesce(to_json(url)::VARCHAR, 'null')
       || ',"event_ts":' || coalesce('"' || strftime(event_ts, '%Y-%m-%d %H:%M:%S.%f') || '"', 'null') || '}' AS value
FROM requests
"""

ORACLES = {
    "checkpointed_topic_ingest": CHECKPOINTED_TOPIC_INGEST,
    "publish_decoded_requests": PUBLISH_DECODED_REQUESTS,
    "decode_http_requests": DECODE_HTTP_REQUESTS,
    "decode_http_responses": DECODE_HTTP_RESPONSES,
    "route_topic_records": ROUTE_TOPIC_RECORDS,
    "platform_daily_traffic": PLATFORM_DAILY_TRAFFIC,
    "invalid_record_report": INVALID_RECORD_REPORT,
    "dedupe_topic_records": DEDUPE_TOPIC_RECORDS,
    "lateness_profile": LATENESS_PROFILE,
    "sliding_url_counts": SLIDING_URL_COUNTS,
    "hot_urls_by_window": HOT_URLS_BY_WINDOW,
    "tumbling_url_counts": TUMBLING_URL_COUNTS,
    "hot_url_dashboard": HOT_URL_DASHBOARD,
    "late_request_rows": LATE_REQUEST_ROWS,
    "page_view_dashboard": PAGE_VIEW_DASHBOARD,
    "status_code_windows": STATUS_CODE_WINDOWS,
    "http_exchanges": HTTP_EXCHANGES,
    "url_status_summary": URL_STATUS_SUMMARY,
    "request_latency_stats": REQUEST_LATENCY_STATS,
    "login_attempts_hourly": LOGIN_ATTEMPTS_HOURLY,
    "client_request_rates": CLIENT_REQUEST_RATES,
    "top_user_agents_daily": TOP_USER_AGENTS_DAILY,
    "referer_link_counts": REFERER_LINK_COUNTS,
    "client_sessions": CLIENT_SESSIONS,
    "client_silence_gaps": CLIENT_SILENCE_GAPS,
    "unique_clients_per_url_daily": UNIQUE_CLIENTS_PER_URL_DAILY,
    "login_failure_alerts": LOGIN_FAILURE_ALERTS,
    "approx_top_urls_daily": APPROX_TOP_URLS_DAILY,
}
