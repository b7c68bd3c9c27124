"""Reference SQL (DuckDB dialect) for the login jobs of
:mod:`trafficlens.plans.logins`, stated over the raw ``login_csv_lines``."""

# Valid login events parsed from the raw CSV lines.
LOGIN_EVENTS = r"""
WITH split AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM login_csv_lines
), events AS (
  SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS ip, f[3] AS status,
         to_timestamp(TRY_CAST(f[4] AS BIGINT)) AS ts, f[3] = 'fail' AS is_failure
  FROM split
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) >= 946684800 AND TRY_CAST(f[4] AS BIGINT) < 4102444800
)
"""

PARSE_LOGIN_CSV = LOGIN_EVENTS + """
SELECT line_no, user_id, ip, status, ts, is_failure FROM events
"""

LOGIN_FAILURE_RUNS = LOGIN_EVENTS + """
, judged AS (
  SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM events
), kept AS (SELECT * FROM judged WHERE seen IS NULL OR ts >= seen - INTERVAL 3 SECOND),
seqs AS (
  SELECT *, lag(is_failure, 1) OVER w AS f1, lag(is_failure, 2) OVER w AS f2,
         lag(ts, 2) OVER w AS t2, lag(line_no, 2) OVER w AS l2
  FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY ts, line_no)
)
SELECT user_id, t2 AS first_fail_time, l2 AS first_line_no, ts AS last_fail_time,
       line_no AS last_line_no, 'login fail 3 times' AS warning_msg
FROM seqs WHERE is_failure AND f1 AND f2 AND ts - t2 < INTERVAL 5 SECOND
"""

FAILED_LOGIN_PAIRS = LOGIN_EVENTS + """
, seqs AS (
  SELECT *, lag(is_failure) OVER w AS f1, lag(ts) OVER w AS t1, lag(line_no) OVER w AS l1
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts, line_no)
)
SELECT user_id, t1 AS first_ts, l1 AS first_line_no, ts AS last_ts, line_no AS last_line_no
FROM seqs WHERE is_failure AND f1 AND ts - t1 <= INTERVAL 2 SECOND
"""

CREDENTIAL_STUFFING_IPS = LOGIN_EVENTS + """
SELECT * FROM (
  SELECT ip, date_trunc('minute', ts) AS minute, count(*) FILTER (WHERE is_failure) AS failures,
         count(DISTINCT user_id) FILTER (WHERE is_failure) AS users, count(*) AS attempts
  FROM events GROUP BY ip, date_trunc('minute', ts))
WHERE failures >= 5 AND users >= 2
"""

IP_USER_FANOUT = LOGIN_EVENTS + """
SELECT ip, CAST(ts AS DATE) AS day, count(*) AS attempts, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE is_failure) AS failing_users,
       count(*) FILTER (WHERE is_failure) AS failures
FROM events GROUP BY ALL
"""

SUCCESS_AFTER_FAILURE_RUNS = LOGIN_EVENTS + """
, numbered AS (
  SELECT *, sum(CASE WHEN is_failure THEN 0 ELSE 1 END) OVER (
              PARTITION BY user_id ORDER BY ts, line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS breaks_before,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, line_no) AS prev_ts
  FROM events
), runs AS (
  SELECT user_id, coalesce(breaks_before, 0) AS grp, count(*) AS n, min(ts) AS first_ts
  FROM numbered WHERE is_failure GROUP BY ALL
)
SELECT s.user_id, s.line_no AS success_line_no, s.ts AS success_ts, s.ip,
       r.n AS run_failures, r.first_ts AS first_fail_ts
FROM numbered s JOIN runs r ON r.user_id = s.user_id AND r.grp = coalesce(s.breaks_before, 0)
WHERE s.status = 'success' AND r.n >= 3 AND s.ts - s.prev_ts <= INTERVAL 60 SECOND
"""

LOGIN_DAILY_SUMMARY = LOGIN_EVENTS + """
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'fail') AS failures,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status NOT IN ('fail', 'success')) AS other_status,
       count(DISTINCT ip) AS distinct_ips, min(ts) AS first_ts, max(ts) AS last_ts
FROM events GROUP BY ALL
"""

SHARED_IP_USER_GROUPS = LOGIN_EVENTS.replace("WITH split AS", "WITH RECURSIVE split AS", 1) + """
, links AS (SELECT DISTINCT user_id, ip FROM events WHERE ip IS NOT NULL),
kept AS (
  SELECT * FROM links WHERE ip IN (SELECT ip FROM links GROUP BY ip HAVING count(*) <= 20)
), pairs AS (
  SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM kept a JOIN kept b ON a.ip = b.ip
), reach(u, v) AS (
  SELECT DISTINCT user_id, user_id FROM events
  UNION
  SELECT r.u, p.v FROM reach r JOIN pairs p ON p.u = r.v
), groups AS (SELECT u AS user_id, min(v) AS group_id FROM reach GROUP BY u)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""

ORACLES = {
    "shared_ip_user_groups": SHARED_IP_USER_GROUPS,
    "parse_login_csv": PARSE_LOGIN_CSV,
    "login_failure_runs": LOGIN_FAILURE_RUNS,
    "failed_login_pairs": FAILED_LOGIN_PAIRS,
    "credential_stuffing_ips": CREDENTIAL_STUFFING_IPS,
    "ip_user_fanout": IP_USER_FANOUT,
    "success_after_failure_runs": SUCCESS_AFTER_FAILURE_RUNS,
    "login_daily_summary": LOGIN_DAILY_SUMMARY,
}
