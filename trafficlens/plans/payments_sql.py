"""Reference SQL (DuckDB dialect) for the payment jobs of
:mod:`trafficlens.plans.payments`.

The reconciliation is stated as the slot scan itself: a recursive query walks
each order's records in order, carrying the waiting record, and emits a pair
or a lone record at each step.
"""

RECONCILIATION = """
WITH RECURSIVE recs AS (
  SELECT order_id, ts_ms AS ts, 0 AS side, channel, CAST(NULL AS VARCHAR) AS status FROM app_payments
  UNION ALL
  SELECT order_id, ts_ms, 1, channel, status FROM provider_payments
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY ts, side, channel NULLS FIRST, status NULLS FIRST) AS i,
         count(*) OVER (PARTITION BY order_id) AS n
  FROM recs
), scan AS (
  SELECT order_id, i, n, TRUE AS has_w, side AS w_side, ts AS w_ts, channel AS w_ch, status AS w_st,
         CAST(NULL AS VARCHAR) AS e_kind, CAST(NULL AS BIGINT) AS e_app_ts, CAST(NULL AS VARCHAR) AS e_app_ch,
         CAST(NULL AS BIGINT) AS e_prov_ts, CAST(NULL AS VARCHAR) AS e_prov_ch, CAST(NULL AS VARCHAR) AS e_st
  FROM numbered WHERE i = 1
  UNION ALL
  SELECT r.order_id, r.i, r.n,
         NOT m.is_match AS has_w,
         CASE WHEN m.is_match THEN NULL ELSE r.side END,
         CASE WHEN m.is_match THEN NULL ELSE r.ts END,
         CASE WHEN m.is_match THEN NULL ELSE r.channel END,
         CASE WHEN m.is_match THEN NULL ELSE r.status END,
         CASE WHEN m.is_match THEN 'matched'
              WHEN s.has_w AND s.w_side = 0 THEN 'provider_missing'
              WHEN s.has_w THEN 'app_missing' END,
         CASE WHEN m.is_match THEN (CASE WHEN r.side = 0 THEN r.ts ELSE s.w_ts END)
              WHEN s.has_w AND s.w_side = 0 THEN s.w_ts END,
         CASE WHEN m.is_match THEN (CASE WHEN r.side = 0 THEN r.channel ELSE s.w_ch END)
              WHEN s.has_w AND s.w_side = 0 THEN s.w_ch END,
         CASE WHEN m.is_match THEN (CASE WHEN r.side = 1 THEN r.ts ELSE s.w_ts END)
              WHEN s.has_w AND s.w_side = 1 THEN s.w_ts END,
         CASE WHEN m.is_match THEN (CASE WHEN r.side = 1 THEN r.channel ELSE s.w_ch END)
              WHEN s.has_w AND s.w_side = 1 THEN s.w_ch END,
         CASE WHEN m.is_match THEN (CASE WHEN r.side = 1 THEN r.status ELSE s.w_st END)
              WHEN s.has_w AND s.w_side = 1 THEN s.w_st END
  FROM scan s JOIN numbered r ON r.order_id = s.order_id AND r.i = s.i + 1,
       LATERAL (SELECT coalesce(s.has_w AND s.w_side <> r.side AND r.ts - s.w_ts <= 5000, FALSE) AS is_match) m
)
SELECT order_id, e_kind AS outcome, e_app_ts AS app_ts_ms, e_app_ch AS app_channel,
       e_prov_ts AS provider_ts_ms, e_prov_ch AS provider_channel, e_st AS status
FROM scan WHERE e_kind IS NOT NULL
UNION ALL
SELECT order_id, CASE WHEN w_side = 0 THEN 'provider_missing' ELSE 'app_missing' END,
       CASE WHEN w_side = 0 THEN w_ts END, CASE WHEN w_side = 0 THEN w_ch END,
       CASE WHEN w_side = 1 THEN w_ts END, CASE WHEN w_side = 1 THEN w_ch END,
       CASE WHEN w_side = 1 THEN w_st END
FROM scan WHERE i = n AND has_w
"""

_REC = "WITH rec AS (" + RECONCILIATION + ")\n"

SETTLEMENT_DELAY_BY_CHANNEL = _REC + """
SELECT app_channel AS channel, date_trunc('hour', to_timestamp(app_ts_ms / 1000)) AS hour,
       count(*) AS matched, avg(provider_ts_ms - app_ts_ms) AS avg_delay_ms,
       max(provider_ts_ms - app_ts_ms) AS max_delay_ms,
       count(*) FILTER (WHERE provider_ts_ms < app_ts_ms) AS negative,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'success') AS not_success
FROM rec WHERE outcome = 'matched' GROUP BY ALL
"""

UNMATCHED_PAYMENTS_DAILY = _REC + """
SELECT CAST(to_timestamp(CASE WHEN outcome = 'provider_missing' THEN app_ts_ms ELSE provider_ts_ms END / 1000) AS DATE) AS day,
       outcome,
       CASE WHEN outcome = 'provider_missing' THEN app_channel ELSE provider_channel END AS channel,
       count(*) AS records, count(DISTINCT order_id) AS orders
FROM rec WHERE outcome <> 'matched' GROUP BY ALL
"""

FAILED_PROVIDER_PAYMENTS = _REC + """
SELECT order_id, app_ts_ms, provider_ts_ms, app_channel, provider_channel, status,
       CASE WHEN status IS DISTINCT FROM 'success' AND app_channel IS DISTINCT FROM provider_channel THEN 'both'
            WHEN status IS DISTINCT FROM 'success' THEN 'status' ELSE 'channel' END AS reason
FROM rec
WHERE outcome = 'matched'
  AND (status IS DISTINCT FROM 'success' OR app_channel IS DISTINCT FROM provider_channel)
"""

ORDER_FUNNEL_DAILY = _REC + """
, clicks_d AS (
  SELECT CAST(to_timestamp(ts_ms / 1000) AS DATE) AS day, count(DISTINCT user_name) AS clicking_users
  FROM click_log GROUP BY 1
), users_d AS (
  SELECT CAST(to_timestamp(ts_ms / 1000) AS DATE) AS day, count(DISTINCT user_name) AS ordering_users
  FROM order_log GROUP BY 1
), orders_d AS (
  SELECT DISTINCT CAST(to_timestamp(ts_ms / 1000) AS DATE) AS day, order_id FROM order_log
), paid AS (SELECT DISTINCT order_id FROM app_payments),
conf AS (SELECT DISTINCT order_id FROM rec WHERE outcome = 'matched' AND status = 'success'),
oagg AS (
  SELECT o.day, count(*) AS orders, count(p.order_id) AS paid_orders,
         count(CASE WHEN p.order_id IS NOT NULL AND c.order_id IS NOT NULL THEN 1 END) AS confirmed_orders
  FROM orders_d o LEFT JOIN paid p ON p.order_id = o.order_id LEFT JOIN conf c ON c.order_id = o.order_id
  GROUP BY o.day
)
SELECT day, coalesce(clicking_users, 0) AS clicking_users, coalesce(ordering_users, 0) AS ordering_users,
       coalesce(orders, 0) AS orders, coalesce(paid_orders, 0) AS paid_orders,
       coalesce(confirmed_orders, 0) AS confirmed_orders
FROM clicks_d FULL JOIN users_d USING (day) FULL JOIN oagg USING (day)
"""

ORACLES = {
    "order_funnel_daily": ORDER_FUNNEL_DAILY,
    "payment_reconciliation": RECONCILIATION,
    "settlement_delay_by_channel": SETTLEMENT_DELAY_BY_CHANNEL,
    "unmatched_payments_daily": UNMATCHED_PAYMENTS_DAILY,
    "failed_provider_payments": FAILED_PROVIDER_PAYMENTS,
}
