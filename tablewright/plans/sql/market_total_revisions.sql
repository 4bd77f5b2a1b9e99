-- The daily market totals after each month of landed lines, where they differ from the month before.
WITH f AS (SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS landed, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day, upper(trim(order_status, ' ')) AS status FROM order_feed),
     m AS (SELECT DISTINCT landed AS run_month FROM f WHERE landed IS NOT NULL),
     c AS (SELECT m.run_month, f.* FROM m JOIN f ON f.landed <= m.run_month
           QUALIFY row_number() OVER (PARTITION BY m.run_month, order_id, line_no ORDER BY event_time DESC NULLS LAST) = 1),
     t AS (SELECT run_month, market, order_day, count(*) AS lines, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
           FROM c WHERE status IS NULL OR status <> 'CANCELLED' GROUP BY ALL),
     g AS (SELECT m.run_month, k.market, k.order_day, coalesce(t.lines, 0) AS lines, t.amount
           FROM m CROSS JOIN (SELECT DISTINCT market, order_day FROM t) k
           LEFT JOIN t ON t.run_month = m.run_month AND t.market IS NOT DISTINCT FROM k.market AND t.order_day IS NOT DISTINCT FROM k.order_day),
     p AS (SELECT *, coalesce(lag(lines) OVER w, 0) AS previous_lines, lag(amount) OVER w AS previous_amount
           FROM g WINDOW w AS (PARTITION BY market, order_day ORDER BY run_month))
SELECT * FROM p WHERE lines <> previous_lines OR amount IS DISTINCT FROM previous_amount
