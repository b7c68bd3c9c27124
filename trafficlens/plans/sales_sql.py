"""Reference SQL (DuckDB dialect) for the sales jobs of
:mod:`trafficlens.plans.sales`."""

_SALES = """
WITH s AS (
  SELECT category, price, TRY_CAST(price AS DECIMAL(18, 6)) AS amount, ts,
         CAST(ts + INTERVAL 8 HOUR AS DATE) AS day
  FROM product_sales WHERE category IS NOT NULL AND price IS NOT NULL
    AND lower(CAST(price AS VARCHAR)) NOT IN ('nan', '-nan')
)
"""

DAILY_CATEGORY_TOTALS = _SALES + """
SELECT category, day, CAST(round(sum(amount), 2) AS DECIMAL(28, 2)) AS total,
       count(*) FILTER (WHERE price > 0) AS sales, count(*) FILTER (WHERE price < 0) AS refunds,
       count(*) FILTER (WHERE price = 0) AS zero_price
FROM s GROUP BY ALL
"""

HOURLY_CATEGORY_RANK = _SALES + """
, t AS (SELECT date_trunc('hour', ts) AS hour, category,
               CAST(round(sum(amount), 2) AS DECIMAL(28, 2)) AS total FROM s GROUP BY ALL)
SELECT hour, category, total,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY total DESC, category) AS INTEGER) AS rank
FROM t
"""

_TICKS = _SALES + """
, per_sec AS (
  SELECT category, day, epoch_us(ts) // 1000000 AS sec, sum(amount) AS amount FROM s GROUP BY ALL
), running AS (
  SELECT category, day, sec,
         sum(amount) OVER (PARTITION BY category, day ORDER BY sec) AS total,
         coalesce(lead(sec) OVER (PARTITION BY category, day ORDER BY sec),
                  CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + 86400 - 28800) AS until_s
  FROM per_sec
), ticks AS (
  SELECT category, total, unnest(range(sec + 1, until_s + 1)) AS end_s FROM running
), snaps AS (
  SELECT to_timestamp(end_s) AS as_of, category, CAST(round(total, 2) AS DECIMAL(28, 2)) AS total,
         strftime(to_timestamp(end_s) AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS as_of_text
  FROM ticks
)
"""

CATEGORY_SALES_TO_DATE = _TICKS + "SELECT as_of, category, total, as_of_text FROM snaps"

SALES_BOARD = _TICKS + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY total DESC, category) AS rank,
         CAST(round(sum(total) OVER (PARTITION BY as_of), 2) AS DECIMAL(28, 2)) AS grand_total
  FROM snaps
)
SELECT as_of, as_of_text, CAST(rank AS INTEGER) AS rank, category, total, grand_total
FROM ranked WHERE rank <= 3
"""

ORACLES = {
}
