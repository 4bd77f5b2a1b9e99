-- Current, non-cancelled lines per market and order day.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day, upper(trim(order_status, ' ')) AS status FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1))
SELECT market, order_day, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount,
       max(total_amount) AS max_amount
FROM l WHERE status IS NULL OR status <> 'CANCELLED'
GROUP BY market, order_day
