-- Ranges between consecutive distinct order days of a store more than a day apart.
WITH d AS (SELECT DISTINCT store_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day FROM order_feed WHERE CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END IS NOT NULL),
     g AS (SELECT store_id, order_day, lag(order_day) OVER (PARTITION BY store_id ORDER BY order_day) AS prev FROM d)
SELECT store_id, prev + 1 AS gap_start, order_day - 1 AS gap_end, CAST(order_day - prev - 1 AS INTEGER) AS gap_days
FROM g WHERE order_day - prev > 1
