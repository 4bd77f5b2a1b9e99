-- Seven-row and seven-day moving averages of daily line counts per market.
WITH d AS (SELECT market, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day, count(*) AS lines FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)
           WHERE CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY ALL)
SELECT market, order_day, lines,
       avg(lines) OVER (PARTITION BY market ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7_rows,
       avg(lines) OVER (PARTITION BY market ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7_days
FROM d
